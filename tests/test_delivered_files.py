"""Odd delivered files: each is loaded whole or refused, never lost."""

from decimal import Decimal

import pytest

from ratioflow.plans import loads
from ratioflow.plans.database import Database
from ratioflow.streaming.jobs import load_landing_batch

HEADER = "policy_id,payment_date,amount"


def csv(spark, **bodies):
    rows = [(name, i, line) for name, lines in bodies.items() for i, line in lines]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def verdicts(checks):
    return {r.file_name: (r.n_rows, r.problem) for r in checks.collect()}


def test_a_refused_load_names_every_bad_file(spark):
    lines = csv(spark, **{f"policies_{i}": [(1, "colour")] for i in range(30)})
    none = spark.createDataFrame([], "file_name string, body string")
    with pytest.raises(loads.BadLandingFiles) as refused:
        loads.ingest_raw_files(Database.fresh(spark, "t"), lines, none)
    assert all(f"policies_{i} " in str(refused.value) for i in range(30))


def test_two_streams_keep_their_rows_in_one_database(spark):
    db = Database.fresh(spark, "t")
    for stream, policy in (("a", "P1"), ("b", "P2"), ("b", "P2")):  # the last is a replayed batch
        lines = csv(spark, **{f"policies_{stream}": [(1, "policy_id"), (2, policy)]})
        arrivals = lines.selectExpr("*", "cast(null as string) as body")
        load_landing_batch(db, f"/checkpoints/{stream}")(arrivals, 0)
    assert sorted(r.policy_id for r in db.read("raw_policies").collect()) == ["P1", "P2"]
