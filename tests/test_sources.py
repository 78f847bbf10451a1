"""Sources: nested JSON records round trip and flatten; Parquet extracts read with declared schemas."""

from __future__ import annotations

from pyspark.sql import functions as F

from starfold.plans import retail
from starfold.session import new_work_dir
from starfold.sources.json import flatten_struct, read_json_records, write_json_lines
from starfold.sources.tables import RAW_PRODUCTS, read_table


def test_products_as_json_lines_round_trip(spark, sf_odd):
    products = read_table(spark, sf_odd, "raw_products")
    path = new_work_dir(spark, "t-json")
    write_json_lines(products, path)
    back = read_json_records(spark, path, RAW_PRODUCTS)
    assert back.exceptAll(products).isEmpty() and products.exceptAll(back).isEmpty()
    flat = flatten_struct(back)
    assert flat.columns == ["product_id", "product_name", "category.name", "pricing.price", "batch_id", "src_seq", "ingested_at"]
    renamed = flat.withColumnsRenamed({"category.name": "category_name", "pricing.price": "price_text"})
    expected = retail.flatten_products(products)
    assert renamed.exceptAll(expected).isEmpty() and expected.exceptAll(renamed).isEmpty()


def test_json_array_file_with_missing_objects(spark, tmp_path):
    # made-up catalogue records: a missing category object, a null price, a comma-grouped price
    (tmp_path / "products.json").write_text(
        '[{"product_id": "P1", "product_name": "a", "pricing": {"price": "1,299.00"}},\n'
        ' {"product_id": "P2", "product_name": "b", "category": {"name": "None"}, "pricing": {"price": null}}]',
        encoding="utf-8",
    )
    df = read_json_records(spark, str(tmp_path), RAW_PRODUCTS, one_array_per_file=True)
    cleaned = retail.product_columns(retail.flatten_products(df)).select(*retail.PRODUCT_COLUMNS)
    assert sorted(map(tuple, cleaned.collect())) == [("P1", "a", "Unknown", 1299.0), ("P2", "b", "Unknown", None)]


def test_declared_schema_prunes_columns(spark, sf_small):
    plan = read_table(spark, sf_small, "raw_orders").select("order_id").filter(F.col("order_id") > "O")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string>" in text
    assert "PushedFilters" in text and "GreaterThan(order_id" in text


def test_extract_files_in_every_supported_form(spark, sf_small, tmp_path):
    from starfold.sources.extracts import read_extracts
    from starfold.sources.json import write_json_lines

    orders = read_table(spark, sf_small, "raw_orders")
    customers = read_table(spark, sf_small, "raw_customers")
    products = read_table(spark, sf_small, "raw_products")
    orders.write.parquet(str(tmp_path / "orders.parquet"))
    customers.write.parquet(str(tmp_path / "customers.parquet"))
    write_json_lines(products.drop("batch_id", "src_seq", "ingested_at"), str(tmp_path / "products.jsonl"))
    got = read_extracts(spark, str(tmp_path / "orders.parquet"), str(tmp_path / "customers.parquet"),
                        str(tmp_path / "products.jsonl"))
    assert got.orders.exceptAll(orders).isEmpty() and orders.exceptAll(got.orders).isEmpty()
    assert got.customers.count() == customers.count()
    assert got.malformed.isEmpty()
    # JSON Lines records get delivery columns from the files; the product rows themselves are unchanged
    cols = ["product_id", "product_name", "category", "pricing"]
    assert got.products.select(*cols).exceptAll(products.select(*cols)).isEmpty()
    assert got.products.filter(F.col("ingested_at").isNull() | F.col("src_seq").isNull()).isEmpty()
