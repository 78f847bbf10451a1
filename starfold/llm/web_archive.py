"""Web archives: WARC records in ZIP packages, written and range-read by Spark tasks.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in which every
record is a gzip member of its own, and ``indexes/index.cdxj``, one line per record with its
offset and length. A reader seeks to the end of the package, follows the ZIP or ZIP64
directory to the members, reads the index, and then reads single records by their byte range;
nothing is unpacked.

Tasks write packages under names that no other attempt uses and report them; only reported
packages are read, so files left by a lost executor do no harm. Paths may name any file
system that Arrow reads (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import checkpoint_root, new_work_dir

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
#: Size at which a task starts its next package.
PACKAGE_BYTES = 64 << 20

_CRLF = b"\r\n"
_LOCAL, _CENTRAL, _END, _END64, _LOCATOR64, _EXTRA64 = 0x04034B50, 0x02014B50, 0x06054B50, 0x06064B50, 0x07064B50, 1
_FULL = 0xFFFFFFFF


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record of a page: a response, or a revisit of page ``refers_to`` without the payload.

    The HTTP header of a revisit still states the full payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url or "about:blank")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {uri}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[3:3] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + 2 * _CRLF + block + 2 * _CRLF


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of one record, names in lower case."""

    def headers(part: bytes) -> dict[str, str]:
        pairs = (line.split(b":", 1) for line in part.split(_CRLF)[1:])
        return {k.strip().lower().decode(): v.strip().decode() for k, v in pairs}

    head, _, rest = data.partition(2 * _CRLF)
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(2 * _CRLF)
    return warc, headers(http), payload


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class PackageWriter:
    """Writes one package front to back, so it works on stores that cannot seek while writing."""

    def __init__(self, out: pa.NativeFile) -> None:
        self.out = out
        self.at = 0
        self.members: list[tuple[bytes, int, int, int]] = []
        self.lines: list[str] = []
        self._begin(ARCHIVE)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _begin(self, name: str) -> None:
        self.name, self.start, self.crc = name.encode(), self.at, 0
        self._put(struct.pack("<IHHHHHIIIHH", _LOCAL, 45, 8, 0, 0, 33, 0, 0, 0, len(self.name), 0) + self.name)
        self.first = self.at

    def _member(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self._put(data)

    def _finish(self) -> None:
        size = self.at - self.first
        self.members.append((self.name, self.start, size, self.crc))
        self._put(struct.pack("<IIQQ", 0x08074B50, self.crc, size, size))

    def add(self, key: str, data: bytes) -> None:
        """Append one record; ``key`` leads its line in the index."""
        packed = _gzip(data)
        place = {"offset": self.at - self.first, "length": len(packed)}
        self._member(packed)
        self.lines.append(f"{key} {json.dumps(place)}\n")

    def close(self) -> None:
        """Write the index and the directory; sizes and offsets use the ZIP64 fields throughout."""
        self._finish()
        self._begin(INDEX)
        for line in self.lines:
            self._member(line.encode())
        self._finish()
        start = self.at
        for name, offset, size, crc in self.members:
            extra = struct.pack("<HHQQQ", _EXTRA64, 24, size, size, offset)
            fixed = struct.pack("<IHHHHHHIIIHHHHHII", _CENTRAL, 45, 45, 8, 0, 0, 33, crc, _FULL, _FULL, len(name), len(extra), 0, 0, 0, 0, _FULL)
            self._put(fixed + name + extra)
        size, n = self.at - start, len(self.members)
        end64 = self.at
        self._put(struct.pack("<IQHHIIQQQQ", _END64, 44, 45, 45, 0, 0, n, n, size, start))
        self._put(struct.pack("<IIQI", _LOCATOR64, 0, end64, 1))
        self._put(struct.pack("<IHHHHIIH", _END, 0, 0, n, n, min(size, _FULL), _FULL, 0))
        self.out.close()


@dataclass
class Member:
    """A stored member: its data are ``size`` bytes from ``start`` of the package."""

    start: int
    size: int


class PackageReader:
    """Finds the members of a ZIP package and reads byte ranges of them."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        self.members = dict(self._directory())

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _directory(self) -> Iterator[tuple[str, Member]]:
        length = self.source.size()
        tail_at = max(0, length - 65557)
        tail = self._read(tail_at, length - tail_at)
        end = tail.rfind(struct.pack("<I", _END))
        if end < 0:
            raise ValueError("not a ZIP package: it has no end-of-directory record")
        count, size, start = struct.unpack_from("<HII", tail, end + 10)
        locator = tail_at + end - 20
        if locator >= 0 and (found := self._read(locator, 20))[:4] == struct.pack("<I", _LOCATOR64):
            (end64,) = struct.unpack_from("<Q", found, 8)
            count, size, start = struct.unpack("<QQQ", self._read(end64, 56)[32:56])
        data, at = self._read(start, size), 0
        for _ in range(count):
            flags, method = struct.unpack_from("<HH", data, at + 8)
            packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", data, at + 20)
            (offset,) = struct.unpack_from("<I", data, at + 42)
            name = data[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
            extra, k = data[at + 46 + name_size : at + 46 + name_size + extra_size], 0
            while k + 4 <= len(extra):
                kind, width = struct.unpack_from("<HH", extra, k)
                if kind == _EXTRA64:
                    wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, k + 4))
                    full, packed, offset = (next(wide) if v == _FULL else v for v in (full, packed, offset))
                k += 4 + width
            at += 46 + name_size + extra_size + note_size
            if method == 0:
                own_name, own_extra = struct.unpack("<HH", self._read(offset, 30)[26:30])
                yield name, Member(offset + 30 + own_name + own_extra, packed)

    def index(self) -> Iterator[tuple[int, int]]:
        """(offset, length) of every record, from the index member."""
        member = self.members[INDEX]
        for line in self._read(member.start, member.size).decode().splitlines():
            place = json.loads(line[line.index("{") :])
            yield place["offset"], place["length"]

    def record(self, offset: int, length: int) -> bytes:
        """One record, read by its range alone."""
        return zlib.decompress(self._read(self.members[ARCHIVE].start + offset, length), 31)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path on it."""
    return fs.FileSystem.from_uri(uri if re.match(r"[a-z0-9+]+:", uri) else f"file://{uri}")


def _written(folder: str, package_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        names, counts = [], []
        package, n = None, 0
        for batch in batches:
            for page in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                if package is None:
                    names.append(f"{uuid.uuid4().hex}.wacz")
                    package, n = PackageWriter(store.open_output_stream(f"{path}/{names[-1]}")), 0
                page_id, url, payload, refers_to = page
                package.add(str(page_id), record(page_id, url, (payload or "").encode("utf-8", "surrogatepass"), refers_to))
                n += 1
                if package.at >= package_bytes:
                    package.close()
                    counts.append(n)
                    package = None
        if package:
            package.close()
            counts.append(n)
        yield pa.RecordBatch.from_pydict({"package": pa.array(names, pa.string()), "records": pa.array(counts, pa.int64())})

    return run


def first_copies(pages: DataFrame, id_col: str, html_col: str, least_bytes: int = 0) -> DataFrame:
    """(page, digest, refers_to): pages whose payload also occurs under a smaller id, and the smallest such id.

    Only checksums are compared, and only payloads of at least ``least_bytes`` bytes.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    sums = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(id_col).alias("page"), F.sha1(payload.cast("binary")).alias("digest"))
    first = sums.groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("_last")).where("refers_to < _last").drop("_last")
    return sums.join(first, "digest").where("page > refers_to").select("page", "digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write every row of ``pages`` as a WARC record into packages under ``folder``; (package, records) written.

    Of pages with equal payloads the one with the smallest id is a response, the others
    revisit it. A null payload is empty, a null URL becomes ``about:blank``. Pages without an
    id are responses. Rows with equal ids and payloads are all responses or all revisits.
    """
    checkpoint_root(pages.sparkSession)
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    copies = first_copies(pages, id_col, html_col, least_bytes).checkpoint()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    same = (F.col("id") == F.col("page")) & (F.sha1(F.col("payload").cast("binary")) == F.col("digest"))
    records = rows.join(copies, same, "left").select("id", "url", "payload", "refers_to")
    return records.mapInArrow(_written(folder, package_bytes), "package string, records long").checkpoint()


def _read_back(folder: str, id_type: pa.DataType):
    def rows(name: str, store: fs.FileSystem, path: str) -> Iterator[tuple]:
        with store.open_input_file(f"{path}/{name}") as source:
            package = PackageReader(source)
            for place in package.index():
                warc, http, payload = parse_record(package.record(*place))
                digest = warc["warc-payload-digest"].removeprefix("sha1:")
                if warc["warc-type"] == "response" and (payload_digest(payload) != digest or len(payload) != int(http["content-length"])):
                    raise ValueError(f"{name}: the payload of {warc['warc-record-id']} is damaged")
                number = lambda key: warc.get(key, "")[10:-1] or None
                yield number("warc-record-id"), warc["warc-target-uri"], int(http["content-length"]), digest, warc["warc-type"], number("warc-refers-to"), payload.decode("utf-8", "surrogatepass")

    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        made = [pa.array(v, k) for v, k in zip(zip(*held), kinds)]
        made[0], made[5] = made[0].cast(id_type), made[5].cast(id_type)
        return pa.RecordBatch.from_arrays(made, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for packages in batches:
            for name in packages.column("package").to_pylist():
                held, size = [], 0
                for row in rows(name, store, path):
                    held.append(row)
                    size += len(row[-1])
                    if len(held) == 1000 or size > 4 << 20:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    return run


def read_archive(packages: DataFrame, folder: str, id_type: pa.DataType = pa.int64()) -> DataFrame:
    """All records of ``packages`` (as ``write_archive`` returned them), one package per task.

    (id, url, payload_bytes, payload_digest, record_type, refers_to, payload); length and digest
    are those of the full payload, which a revisit does not carry itself. Responses are checked
    against their digest and length. No packages give an empty result.
    """
    kind = {pa.int64(): "long", pa.int32(): "int"}.get(id_type, "string")
    tasks = max(1, packages.count())
    return packages.repartition(tasks, "package").mapInArrow(
        _read_back(folder, id_type),
        f"id {kind}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {kind}, payload string",
    )


def archive_folder(pages: DataFrame) -> str:
    """A new folder for packages under the session's shared folder."""
    return new_work_dir(pages.sparkSession, "archive")
