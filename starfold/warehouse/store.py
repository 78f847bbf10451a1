"""The star-schema warehouse on plain Parquet folders.

Layout under the warehouse root::

    dim_customer/v=00000001/ ...   one full snapshot per upsert; newest committed wins
    dim_product/v=00000001/ ...
    fact_sales/load=<name>/ ...    one folder per append; the table is every committed load
    fact_sales/v=00000001/load=... a rewritten table and its later appends; newest committed wins
    _changes/<change>              marker written when all folders of a change are complete
    _ledger/batches-<ids>.done     marker written after a span of batches fully loaded

Existing tables can be attached in place as the warehouse's base (``base``):
they are read as the first state of their table and never written, so a
warehouse can take over tables left by earlier loads without copying them.
An attached table must hold every column in its files (a Parquet file or a
folder of them); values kept only in partition folder names are not read.

Write rules:

* Dimensions are upserted: incoming rows replace whole rows with the same key
  (nulls included), other rows stay. The new table is written as a new
  snapshot, so a failed write leaves the old one readable and nothing is lost.
* Facts are insert-if-absent: incoming rows are appended when their key is
  not yet loaded and their required columns are not null; loads never change
  or delete facts. Keys compare null-safely, so reruns add nothing.
* Writes inside ``change()`` go to folders named after the change, ``...~<change>``. Readers
  pass over them until the change's one marker exists, so they see all its tables
  switch together; a change that stopped is never seen, and running it again starts a new one.
* Corrections rewrite the fact table as a new version beside the old one,
  which stays the current one until the new version is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.sources.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starfold.warehouse import layout, versions

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}
TABLE_KEYS: dict[str, str] = {"dim_customer": "customer_id", "dim_product": "product_id", "fact_sales": "order_id"}
FACT_REQUIRED: tuple[str, ...] = ("customer_id", "product_id")
DIMENSIONS: tuple[str, ...] = ("dim_customer", "dim_product")
#: Load name of the rows that a rewrite of the fact table starts with.
REWRITTEN = "0-rewritten"


class Warehouse:
    """Dimensions and facts of one warehouse root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._change: str | None = None

    # ------------------------------------------------------------ changes

    @contextmanager
    def change(self) -> Iterator[None]:
        """All writes of the block become visible to readers at once, when it ends; after an error none does.

        Only this object sees them before, while the block runs.
        """
        self._change = uuid.uuid4().hex[:12]
        try:
            yield
            versions.touch(self.spark, f"{self.root}/_changes/{self._change}")
        finally:
            self._change = None

    def _staged(self, path: str) -> str:
        return f"{path}{versions.CHANGE}{self._change}" if self._change else path

    def _visible(self, base: str, prefix: str) -> list[str]:
        """Names of the complete folders under ``base`` that readers may see, in order."""
        names = versions.child_names(self.spark, base, prefix)
        if any(versions.CHANGE in n for n in names):
            done = {self._change, *versions.file_names(self.spark, f"{self.root}/_changes")}
            names = [n for n in names if versions.CHANGE not in n or n.rsplit(versions.CHANGE, 1)[1] in done]
        return [n for n in names if versions.is_committed(self.spark, f"{base}/{n}")]

    # ------------------------------------------------------------ layout

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _facts_dir(self) -> str:
        """The folder of the current fact loads: that of the newest complete rewrite, if any."""
        base = self.table_dir("fact_sales")
        rewritten = [f"{base}/{n}" for n in sorted(versions.child_names(self.spark, base, "v="), reverse=True)]
        return next((v for v in rewritten if versions.is_committed(self.spark, f"{v}/load={REWRITTEN}")), base)

    def _fact_loads(self, passed_over: tuple[str, str] | None = None) -> list[str]:
        """Folders of the fact loads; ``passed_over`` is a series of loads and the name before which they are left out."""
        base = self._facts_dir()
        names = self._visible(base, "load=")
        if passed_over:
            series, end = passed_over
            names = [n for n in names if not (n.startswith(f"load={series}") and n < f"load={end}")]
        return [f"{base}/{n}" for n in names]

    def snapshot(self, name: str) -> str | None:
        """The folder of a dimension's current snapshot, if one was written."""
        base = self.table_dir(name)
        names = self._visible(base, "v=")
        return f"{base}/{names[-1]}" if names else None

    def exists(self, name: str) -> bool:
        """Whether the table has rows or a declared empty state (attached, created or loaded)."""
        if name in self.base:
            return True
        if name == "fact_sales":
            return bool(self._fact_loads())
        return self.snapshot(name) is not None

    def read(self, name: str, with_load: bool = False, passed_over: tuple[str, str] | None = None) -> DataFrame:
        """The current contents of a table (empty with its schema when absent).

        With ``with_load`` the fact table also carries ``_load`` (the load name,
        also for a retried write) and ``_batch`` (the batch sub-folder of a batch
        load, else null). ``passed_over`` leaves out a series of fact loads up to a name.
        """
        schema = TABLE_SCHEMAS[name]
        attached = [self.base[name]] if name in self.base else []
        if name == "fact_sales":
            rewritten = self._facts_dir() != self.table_dir(name)
            paths = ([] if rewritten else attached) + self._fact_loads(passed_over)
        else:
            latest = self.snapshot(name)
            paths = [latest] if latest else attached
        if not paths:
            df = self.spark.createDataFrame([], schema)
            if with_load:
                df = df.withColumns({"_load": F.lit(None).cast("string"), "_batch": F.lit(None).cast("string")})
            return df
        df = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
        if with_load:
            path = F.col("_metadata.file_path")
            df = df.withColumns(
                {
                    "_load": F.regexp_replace(F.regexp_extract(path, r"/load=([^/]+)/", 1), r"(\.retry[0-9]+)?(~[0-9a-f]+)?$", ""),
                    "_batch": F.nullif(F.regexp_extract(path, r"/batch_id=([^/]+)/", 1), F.lit("")),
                }
            )
        return df

    # ------------------------------------------------------------ creation

    def _write_new(self, name: str, df: DataFrame, load_name: str | None = None, partition_by: str | None = None) -> str:
        extra = [partition_by] if partition_by else []
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields], *extra)
        if name == "fact_sales":
            path = self._staged(f"{self._facts_dir()}/load={load_name}")
        else:
            path = self._staged(versions.next_version(self.spark, self.table_dir(name)))
        if partition_by:
            df = layout.for_partitioned_write(df, partition_by)
        writer = df.write.mode("errorifexists").options(**layout.PARQUET_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def ensure_tables(self) -> DataFrame:
        """Create absent tables empty with their declared schemas; existing tables are untouched.

        Returns one row per table with its row count after the step.
        """
        for name, schema in TABLE_SCHEMAS.items():
            if not self.exists(name):
                self._write_new(name, self.spark.createDataFrame([], schema), load_name="0-created")
        return self.row_counts()

    def seed(self, name: str, df: DataFrame) -> None:
        """Start an absent table from existing rows (the state left by earlier loads)."""
        if not self.exists(name):
            self._write_new(name, df, load_name="0-seed")

    def row_counts(self) -> DataFrame:
        parts = [self.read(n).select(F.lit(n).alias("table_name")) for n in TABLE_SCHEMAS]
        union = parts[0].unionByName(parts[1]).unionByName(parts[2])
        counted = union.groupBy("table_name").agg(F.count("*").alias("rows"))
        names = self.spark.createDataFrame([(n,) for n in TABLE_SCHEMAS], "table_name string")
        return names.join(counted, "table_name", "left").select(
            "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
        )

    # ------------------------------------------------------------ writes

    def upsert_dimension(self, name: str, incoming: DataFrame) -> str:
        """Replace rows by key with ``incoming`` (one row per key) and publish a new snapshot."""
        key = TABLE_KEYS[name]
        merged = upsert_rows(self.read(name), incoming, key)
        return self._write_new(name, merged)

    def insert_facts(
        self, incoming: DataFrame, load_name: str, partition_by: str | None = None, series: str | None = None
    ) -> str:
        """Append facts whose key is not loaded yet; returns the folder written.

        The folder is named after ``load_name``. A name used before gets a folder of its own:
        only the keys decide what is new, so repeating a load adds nothing and a load under a
        reused name loses nothing. ``partition_by`` names a column of ``incoming`` that
        splits the load into sub-folders (a batch id).

        ``series`` is the beginning of the names of loads that never repeat each other's keys, in
        the order of their names. Their earlier loads are not read, so a long series does not make
        its next load slower; a repeated load is still compared with what it wrote before.
        """
        loaded = self.read("fact_sales", passed_over=(series, load_name) if series else None)
        return self.append_facts(new_facts(loaded, incoming), load_name, partition_by)

    def append_facts(self, fresh: DataFrame, load_name: str, partition_by: str | None = None) -> str:
        """Append facts that ``new_facts`` has already compared with the table; returns the folder written."""
        folder = versions.fresh_folder(self.spark, self._facts_dir(), f"load={load_name}")
        return self._write_new("fact_sales", fresh, load_name=folder.rsplit("/load=", 1)[1], partition_by=partition_by)

    def rewrite_facts(self, facts: DataFrame) -> str:
        """Replace the whole fact table; until the write is complete, readers see the old one."""
        schema = TABLE_SCHEMAS["fact_sales"]
        path = f"{versions.next_version(self.spark, self.table_dir('fact_sales'))}/load={REWRITTEN}"
        facts.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(path)
        return path

    # ------------------------------------------------------------ batch ledger

    def mark_batches_done(self, batch_ids: Sequence[int]) -> None:
        """Record that the loads of ``batch_ids`` are complete, all or none.

        One marker file lists the batches; it is written under a temporary
        name and renamed into place, so a reader never sees part of it.
        """
        ids = sorted(int(b) for b in batch_ids)
        if not ids:
            return
        ledger = f"{self.root}/_ledger"
        final = f"{ledger}/batches-{ids[0]}-{ids[-1]}-{len(ids)}.done"
        if versions.path_exists(self.spark, final):
            return
        tmp = f"{ledger}/_writing-{uuid.uuid4().hex}"
        versions.touch(self.spark, tmp, "\n".join(str(b) for b in ids))
        versions.rename(self.spark, tmp, final)

    def done_batches(self) -> list[int]:
        """Every batch recorded as complete."""
        ledger = f"{self.root}/_ledger"
        done: set[int] = set()
        for name in versions.file_names(self.spark, ledger, "batches-"):
            if name.endswith(".done"):
                done.update(int(x) for x in versions.read_text(self.spark, f"{ledger}/{name}").split())
        return sorted(done)


def upsert_rows(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Every incoming row plus every current row whose key is not incoming (null-safe)."""
    keys = incoming.select(F.col(key).alias("_k"))
    kept = current.join(keys, current[key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def new_facts(
    existing: DataFrame, incoming: DataFrame, key: str = "order_id", required: Sequence[str] = FACT_REQUIRED
) -> DataFrame:
    """Incoming rows with all ``required`` columns set and a key not present in ``existing``.

    The existing table is first reduced to the keys that are incoming, a join in which Spark
    can broadcast the incoming keys when they are small; a left anti join alone would always
    shuffle the whole fact table's keys. Null keys equal each other; they are looked for apart, so that
    rows already brought together by key are joined where they are.
    """
    candidates = incoming.dropna(subset=list(required))
    keys = candidates.select(F.col(key).alias("_k"))
    loaded = existing.select(F.col(key).alias("_k"))
    loaded = loaded.join(keys, loaded["_k"].eqNullSafe(keys["_k"]), "left_semi")
    fresh = candidates.join(loaded, candidates[key] == loaded["_k"], "left_anti")
    null_is_loaded = not existing.filter(F.col(key).isNull()).isEmpty()
    return fresh.filter(F.col(key).isNotNull()) if null_is_loaded else fresh
