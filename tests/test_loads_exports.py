"""Loads of a delivery into the raw tables, and CSV / JSON export round trips."""

from collections import Counter

import pytest

from ratioflow.functions import NA_TOKENS
from ratioflow.plans import jobs, loads
from ratioflow.plans.database import Database
from tests.conftest import data_dir


def _tables(spark, base):
    db = Database.fresh(spark, "test")
    db.adopt({n: f"{base}/{n}.parquet" for n in loads.RAW_TABLES})
    return db


def test_ingest_replaces_all_tables_and_is_repeatable(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(f"{base}/landing_csv_lines.parquet")
    files = spark.read.parquet(f"{base}/landing_claim_json.parquet")
    db = _tables(spark, base)
    first = loads.ingest_raw_files(db, lines, files)
    second = loads.ingest_raw_files(db, lines, files)
    assert first == second
    assert first["raw_policies"] == jobs.read_policies_csv(spark, base).count()
    stamps = db.read("raw_premium_payments").select("ingested_at").distinct().count()
    assert stamps == 1


def _nulled(v):
    return None if isinstance(v, str) and (v == "" or v in NA_TOKENS) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_policies_csv_round_trip(spark, folder):
    base = data_dir(folder)
    raw = spark.read.parquet(f"{base}/raw_policies.parquet").drop("ingested_at")
    back = jobs.export_policies_csv(spark, base)
    assert back.columns == raw.columns
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(_nulled(v) for v in r) for r in raw.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claims_json_round_trip(spark, folder):
    base = data_dir(folder)
    raw = spark.read.parquet(f"{base}/raw_claims.parquet").drop("ingested_at")
    back = jobs.export_claims_json(spark, base)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in raw.collect())
