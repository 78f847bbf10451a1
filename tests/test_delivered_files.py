"""Extract files with different headers, reject files of quiet batches, and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from starfold.operators import profiles, reconcile
from starfold.session import new_work_dir
from starfold.sources.csv import read_csv_extract
from starfold.sources.tables import ORDER_REJECTS
from starfold.warehouse.outputs import read_batch_rejects_csv, write_batch_rejects_csv

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


def test_columns_are_matched_by_each_files_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,n\n"two\nlines",1\nNA,2\n')
    (tmp_path / "b b.csv").write_text('n,extra,id\n3,x,"with ""quotes"""\n')
    (tmp_path / "empty.csv").write_text("")
    extract = read_csv_extract(spark, str(tmp_path), SCHEMA)
    assert sorted((r.n, r.id) for r in extract.rows.collect()) == [(1, "two\nlines"), (2, None), (3, 'with "quotes"')]
    assert extract.malformed.isEmpty()


def test_a_file_without_an_expected_column_stops_the_run(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n\nx,1\n")
    (tmp_path / "b.csv").write_text("id,m\ny,2\n")
    with pytest.raises(ValueError, match="lacks n"):
        read_csv_extract(spark, str(tmp_path), SCHEMA)


def test_every_batch_has_a_reject_file_and_the_newest_counts(spark):
    out = new_work_dir(spark, "t-rejects")
    row = ("o1", " c", None, None, 1.5, None, None, "", "unknown_customer", 2)
    schema = T.StructType([*ORDER_REJECTS.fields, T.StructField("batch_id", T.LongType())])
    rejects = spark.createDataFrame([row], schema)
    first = write_batch_rejects_csv(rejects, f"{out}/1-3", [1, 2, 3])
    heads = [r.value for r in spark.read.text(f"{first}/batch_id=3").collect()]
    assert heads == [",".join(ORDER_REJECTS.names)]
    write_batch_rejects_csv(rejects, f"{out}/2-2", [2])
    write_batch_rejects_csv(rejects.limit(0), f"{out}/4-4", [4])
    assert [tuple(r) for r in read_batch_rejects_csv(spark, [f"{out}/{n}" for n in ("1-3", "2-2", "4-4")]).collect()] == [(2, *row[:-1])]
    assert read_batch_rejects_csv(spark, [f"{out}/4-4"]).isEmpty()


def test_empty_tables_are_counted_as_zero(spark):
    none = spark.createDataFrame([], "k string, reject_reason string")
    one = spark.createDataFrame([("a", "x"), ("a", None)], none.schema)
    assert {tuple(r) for r in reconcile.duplicate_key_counts([("none", none, "k"), ("one", one, "k")]).collect()} == {("none", 0, 0), ("one", 1, 1)}
    assert {tuple(r) for r in profiles.reject_summary(none, ["x", "y"]).collect()} == {("x", 0, None), ("y", 0, None)}
    assert {tuple(r) for r in profiles.reject_summary(one, ["x", "y"]).collect()} == {("x", 1, 0.5), ("y", 0, 0.0)}
