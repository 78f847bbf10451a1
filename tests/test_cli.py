"""The command-line run over extract files: first run PASS, rerun changes nothing, malformed lines stop it."""

from __future__ import annotations

import json

import pytest

from starfold import cli
from starfold.warehouse import outputs
from starfold.warehouse.store import Warehouse

# Made-up extracts in the shape the source system delivers: CSV with a header,
# products as one JSON array with nested objects.
ORDERS = """order_id,customer_id,product_id,order_date,qty,unit_price,discount_pct,status
O1,C1,P1,2026/08/02,2,50.0,10,paid
O2,C2,P2,01/08/2026,1,1299.00,0,PAID
O3,C1,P1,2026-08-01,-2,50.0,0,paid
O4,C2,P1,03-Aug-2026,1,10.0,0,cancelled
O5,C9,P1,2026-08-01,1,10.0,0,completed
O6,C1,P9,2026-08-01,1,10.0,0,completed
O7,C1,P2,not-a-date,1,10.0,0,paid
O1,C1,P1,2026/08/02,9,50.0,10,paid
"""
CUSTOMERS = """customer_id,name,province,email
C1,Somchai,bkk,somchai@example.com
C2,สมหญิง, ชลบุรี ,
C1,Again,Rayong,x@example.com
"""
PRODUCTS = json.dumps([
    {"product_id": "P1", "product_name": "Fan", "category": {"name": "Home"}, "pricing": {"price": "1,299.00"}},
    {"product_id": "P2", "product_name": "Rice", "category": None, "pricing": {"price": 35}},
], indent=2)


@pytest.fixture()
def files(tmp_path):
    (tmp_path / "orders.csv").write_text(ORDERS, encoding="utf-8")
    (tmp_path / "customers.csv").write_text(CUSTOMERS, encoding="utf-8")
    (tmp_path / "products.json").write_text(PRODUCTS, encoding="utf-8")
    return tmp_path


def _args(files, name):
    return ["--orders", str(files / "orders.csv"), "--customers", str(files / "customers.csv"),
            "--products", str(files / "products.json"), "--warehouse", str(files / "wh"),
            "--output", str(files / name)]


def test_run_and_rerun(spark, files):
    first = cli.main(_args(files, "run1"), spark)
    assert first == {"source_valid_rows": 2, "warehouse_rows": 2, "duplicate_order_ids": 0,
                     "source_total_sales": 1389.0, "warehouse_total_sales": 1389.0, "status": "PASS"}
    rejects = {r.order_id: r.reject_reason for r in outputs.read_rejects_csv(spark, str(files / "run1" / "rejects")).collect()}
    assert rejects == {"O3": "invalid_order_fields", "O4": "status_not_paid_or_completed", "O5": "unknown_customer",
                       "O6": "unknown_product", "O7": "invalid_order_fields"}
    second = cli.main(_args(files, "run2"), spark)
    assert second == first
    wh = Warehouse(spark, str(files / "wh"))
    facts = {r.order_id: r.qty for r in wh.read("fact_sales").collect()}
    assert facts == {"O1": 2.0, "O2": 1.0}
    dims = {r.customer_id: (r.name, r.province, r.email) for r in wh.read("dim_customer").collect()}
    assert dims == {"C1": ("Somchai", "Bangkok", "somchai@example.com"), "C2": ("สมหญิง", "Chonburi", "unknown@example.com")}
    products = {r.product_id: (r.category, r.price) for r in wh.read("dim_product").collect()}
    assert products == {"P1": ("Home", 1299.0), "P2": ("Unknown", 35.0)}


def test_malformed_lines_stop_the_run(spark, files):
    (files / "orders.csv").write_text(ORDERS + "O8,C1,P1,2026-08-01,1\n", encoding="utf-8")
    with pytest.raises(SystemExit):
        cli.main(_args(files, "run-bad"), spark)
    record = cli.main(_args(files, "run-skip") + ["--allow-malformed"], spark)
    assert record["source_valid_rows"] == 2
