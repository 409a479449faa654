"""End to end: a synthetic delivery written as files, read back as landing
tables, loaded and refreshed into staging and marts."""

import datetime as dt
from decimal import Decimal

import pytest

from ratioflow.plans import loads, pipeline
from ratioflow.plans.database import Database
from ratioflow.schemas import RAW_CLAIMS, RAW_POLICIES, RAW_PREMIUM_PAYMENTS
from ratioflow.synth import delivery


def test_refresh_after_a_stop_gives_the_same_tables(spark, tmp_path):
    from collections import Counter

    from ratioflow.sources.tables import read_raw
    from tests.conftest import data_dir

    raw = read_raw(spark, data_dir("odd"))
    clean_db = Database.fresh(spark, "clean")
    pipeline.full_refresh(clean_db, raw)

    db = Database.fresh(spark, "stopped")
    pipeline.full_refresh(db, raw)
    # A later run that wrote its staging tables and stopped before publishing them.
    pipeline.write_staging(db, raw["raw_policies"], raw["raw_premium_payments"].where("amount > 100"), raw["raw_claims"])
    names = pipeline.STAGING_TABLES + pipeline.MART_TABLES
    for n in names:
        assert Counter(map(tuple, db.read(n).collect())) == Counter(map(tuple, clean_db.read(n).collect()))
    pipeline.full_refresh(db, raw)  # the rerun
    for n in names:
        assert Counter(map(tuple, db.read(n).collect())) == Counter(map(tuple, clean_db.read(n).collect()))


def test_refresh_from_a_folder_of_files(spark, tmp_path):
    # Made-up delivery files for the test.
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "policies_1.csv").write_text("state,policy_id,issue_date\nca,P1,2020-01-10\n")
    (folder / "premium_payments_1.csv").write_text("policy_id,payment_date,amount\nP1,2020-02-01,100\n")
    (folder / "claims_1.json").write_text(
        '[{"claim_id": "C1", "policy_id": "P1", "loss_date": "2020-03-01", "paid_amount": 25}]')
    db = Database.fresh(spark, "db")
    mart = [(r.policy_id, r.state, float(r.loss_ratio)) for r in pipeline.refresh_from_files(db, str(folder)).collect()]
    assert mart == [("P1", "CA", 0.25)]
    (folder / "notes.csv").write_text("a\n1\n")
    (folder / "claims_2.json").write_text("{}")
    names = [*pipeline.RAW_TABLES, *pipeline.STAGING_TABLES, *pipeline.MART_TABLES]
    rows = lambda: {name: sorted(map(str, db.read(name).collect())) for name in names}
    before = rows()
    with pytest.raises(loads.BadLandingFiles) as refused:
        pipeline.refresh_from_files(db, str(folder))
    assert sorted(name.split("/")[-1] for name, _ in refused.value.bad) == ["claims_2.json", "notes.csv"]
    assert rows() == before


def test_months_changed_by_a_batch(spark, tmp_path):
    db = Database.fresh(spark, "db")
    at = dt.datetime(2020, 6, 1)
    day = dt.date(2020, 3, 5)
    rows = {"raw_policies": [("P1", dt.date(2020, 1, 1), "CA", "Term", None, None, None, "Inforce", at)],
            "raw_premium_payments": [("P1", day, Decimal(10), "ACH", at), ("P1", None, Decimal(10), "ACH", at)],
            "raw_claims": [("C1", "P2", day, day, Decimal(7), "Other", at)]}
    schemas = {"raw_policies": RAW_POLICIES, "raw_premium_payments": RAW_PREMIUM_PAYMENTS, "raw_claims": RAW_CLAIMS}
    db.add_load("first", {name: spark.createDataFrame(rows[name], schemas[name]) for name in rows})
    # The batch brings a payment in a new month, and the policy of the earlier claim.
    lines = spark.createDataFrame(
        [("policies_1.csv", 1, "policy_id,issue_date"), ("policies_1.csv", 2, "P2,2020-01-01"),
         ("premium_payments_1.csv", 1, "policy_id,payment_date,amount"), ("premium_payments_1.csv", 2, "P1,2020-04-01,5")],
        "file_name string, line_no int, line string")
    bodies = spark.createDataFrame([("claims_1.json", "no array")], "file_name string, body string")
    changed = {r.month: tuple(r)[1:] for r in pipeline.apply_batch(db, lines, bodies).collect()}
    assert changed == {dt.date(2020, 3, 1): (10, 10, 0, 7, 0, Decimal("0.7")), dt.date(2020, 4, 1): (0, 5, 0, 0, None, 0)}
    assert db.read("quarantined_claim_json").count() == 1
