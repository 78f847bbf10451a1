"""Command-line run of the whole job over extract files.

    python -m starfold --orders orders.csv --customers customers.csv \\
        --products products.json [--stores stores.csv] --warehouse WAREHOUSE_DIR --output RUN_DIR

Reads the extracts, routes orders to sales and rejects, publishes the
reject file under ``RUN_DIR/rejects``, loads the warehouse at
``WAREHOUSE_DIR`` (creating its tables when absent), reconciles, publishes the
validation record under ``RUN_DIR/validation`` and prints it as JSON. Lines of
the CSV extracts with the wrong number of fields stop the run unless
``--allow-malformed`` is given, in which case they are listed and skipped.
"""

from __future__ import annotations

import argparse
import json
import sys
import uuid

from pyspark.sql import SparkSession

from starfold.plans.runs import run_etl
from starfold.session import build_session, new_work_dir
from starfold.sources.extracts import read_extracts
from starfold.warehouse.store import Warehouse


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="starfold", description=__doc__.split("\n\n")[0])
    p.add_argument("--orders", required=True, help="orders extract (CSV, or Parquet with delivery columns)")
    p.add_argument("--customers", required=True, help="customers extract (CSV, or Parquet)")
    p.add_argument("--products", required=True, help="products extract (JSON array or JSON Lines, or Parquet)")
    p.add_argument("--stores", default=None, help="stores extract (CSV, or Parquet), if delivered")
    p.add_argument("--warehouse", required=True, help="warehouse root folder")
    p.add_argument("--output", required=True, help="folder for the reject file and the validation record")
    p.add_argument("--load-name", default=None, help="name of this load (default: a fresh id)")
    p.add_argument("--allow-malformed", action="store_true", help="skip malformed CSV lines instead of stopping")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from the environment)")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Run the job; returns the validation record as a dict (also printed)."""
    args = parse_args(argv)
    spark = spark or build_session(master=args.master)
    extracts = read_extracts(spark, args.orders, args.customers, args.products, new_work_dir(spark, "extracts"), args.stores)
    if not args.allow_malformed:
        shown = extracts.malformed.limit(20).collect()
        if shown:
            for r in shown:
                print(f"malformed line in {r.file}: {r.line!r}", file=sys.stderr)
            total = extracts.malformed.count()
            raise SystemExit(f"{total} malformed CSV line(s); rerun with --allow-malformed to skip them")
    wh = Warehouse(spark, args.warehouse)
    load_name = args.load_name or f"run-{uuid.uuid4().hex[:12]}"
    result = run_etl(spark, extracts.orders, extracts.customers, extracts.products, wh, args.output, load_name, extracts.stores)
    record = result.validation.first().asDict()
    print(json.dumps(record, ensure_ascii=False, indent=2))
    return record
