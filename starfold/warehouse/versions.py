"""Versioned folders: publish a table without ever overwriting the one readers use.

Parquet folders have no transactions. A table here is a folder of numbered
snapshots ``v=00000001/``, ``v=00000002/``...; a snapshot counts once Spark's
commit has written its ``_SUCCESS`` marker. Writers always write a new number
and readers take the highest committed one, so a failed write leaves the
previous snapshot in place and nothing is deleted. File-system calls go through
Hadoop's ``FileSystem`` so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"
#: Comes before the name of the change that a folder belongs to, at the end of the folder's name.
CHANGE = "~"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (replacing none: an existing marker is kept)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    if text:
        out.write(bytearray(text.encode("utf-8")))
    out.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a single atomic rename on HDFS and local disk)."""
    fs, p = _fs(spark, src)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def read_text(spark: SparkSession, path: str) -> str:
    """Whole content of a small text file (a marker), as UTF-8."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def child_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the direct sub-folders of ``path`` starting with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def file_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the files directly in ``path`` starting with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile() and st.getPath().getName().startswith(prefix))


def modified(spark: SparkSession, path: str) -> int:
    """When ``path`` was last changed, in milliseconds."""
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file that is not blank, as UTF-8 without a byte order mark; empty if there is none."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip("\ufeff \t"):
            line = reader.readLine()
        return (line or "").removeprefix("\ufeff")
    finally:
        stream.close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether Spark's commit marker exists in ``folder``."""
    return path_exists(spark, f"{folder}/{SUCCESS}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in child_names(spark, path, "v="):
        try:
            out.append(int(name[2:]))
        except ValueError:
            continue
    return sorted(out)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the snapshots under ``path`` whose write committed, ascending."""
    return [v for v in _versions(spark, path) if is_committed(spark, version_path(path, v))]


def version_path(path: str, version: int) -> str:
    """Folder of snapshot number ``version`` under ``path``."""
    return f"{path.rstrip('/')}/v={version:08d}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, or ``None`` when there is none."""
    done = committed_versions(spark, path)
    return version_path(path, done[-1]) if done else None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for a new snapshot, numbered above every existing one (committed or not)."""
    existing = [int(n[2:].split(CHANGE)[0]) for n in child_names(spark, path, "v=") if n[2:].split(CHANGE)[0].isdigit()]
    return version_path(path, max(existing, default=0) + 1)


def attempt_folder(spark: SparkSession, base: str, name: str) -> tuple[str, bool]:
    """(folder, already committed) for writing ``name`` under ``base`` exactly once.

    A committed attempt is returned as is. Otherwise a fresh folder is named:
    ``name`` itself, or ``name.retry<n>`` when earlier attempts left folders
    behind without committing (those are left alone and never read).
    """
    attempts = [n for n in child_names(spark, base, name) if n == name or n.startswith(f"{name}.retry")]
    for n in attempts:
        if is_committed(spark, f"{base}/{n}"):
            return f"{base}/{n}", True
    return f"{base}/{name if not attempts else f'{name}.retry{len(attempts)}'}", False


def fresh_folder(spark: SparkSession, base: str, name: str) -> str:
    """A folder for ``name`` under ``base`` that no earlier write has used, committed or not."""
    names = [n.split(CHANGE)[0] for n in child_names(spark, base, name)]
    used = [n for n in names if n == name or n.startswith(f"{name}.retry")]
    return f"{base}/{name if not used else f'{name}.retry{len(used)}'}"


def committed_attempts(spark: SparkSession, base: str, prefix: str) -> list[tuple[str, str]]:
    """(name, folder) of the committed attempt of every name under ``base`` starting with ``prefix``, sorted."""
    seen, out = set(), []
    for n in child_names(spark, base, prefix):
        name = n.split(".retry")[0]
        if name in seen or not is_committed(spark, f"{base}/{n}"):
            continue
        seen.add(name)
        out.append((name, f"{base}/{n}"))
    return sorted(out)
