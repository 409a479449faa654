"""Marts kept current by changed policies equal marts built anew."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratioflow.plans import pipeline, upkeep
from ratioflow.plans.database import Database
from ratioflow.plans.staged import Staged
from tests.conftest import data_dir

RAW = pipeline.RAW_TABLES
SINCE, UNTIL = (dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((6, 30), (7, 2)))


def counted(df):
    return Counter(map(str, df.collect()))


def marts_of(db):
    return counted(db.read(upkeep.POLICY_MART)), counted(db.read(upkeep.MONTHLY_MART))


def built_anew(tables):
    built = Staged(*tables)
    return counted(built.policy_mart), counted(built.monthly_mart)


@pytest.fixture(params=["sf0.001", "odd"])
def raw(spark, request):
    """The raw tables' rows, and whether each belongs to the part that comes or goes."""
    rows = [spark.read.parquet(f"{data_dir(request.param)}/{name}.parquet") for name in RAW]
    late = (F.col("ingested_at") >= F.lit(SINCE)) & (F.col("ingested_at") < F.lit(UNTIL))
    return rows, late


def test_loads_come_and_go(spark, raw):
    rows, late = raw
    early = [r.where(~late) for r in rows]
    db = Database.fresh(spark, "db")
    db.add_load("first", dict(zip(RAW, early)))
    upkeep.update_marts(db)
    without = marts_of(db)
    assert without == built_anew(early)

    db.add_load("second", {name: r.where(late) for name, r in zip(RAW, rows)})
    upkeep.update_marts(db)
    whole = marts_of(db)
    assert whole == built_anew(rows) and whole != without

    upkeep.withdraw_rows(db, SINCE, UNTIL)
    assert marts_of(db) == without
    assert [db.read(name).count() for name in RAW] == [r.count() for r in early]

    db.add_load("again", {name: r.where(late) for name, r in zip(RAW, rows)})
    upkeep.update_marts(db)
    assert marts_of(db) == whole


def test_a_stopped_update_is_made_good(spark, raw, monkeypatch):
    rows, late = raw
    db = Database.fresh(spark, "db")
    db.add_load("first", {name: r.where(~late) for name, r in zip(RAW, rows)})
    upkeep.update_marts(db)
    db.add_load("second", {name: r.where(late) for name, r in zip(RAW, rows)})
    publish, calls = db.publish, []

    def stops(versions):
        calls.append(versions)
        if len(calls) == 3:  # the marts are published, the loads they cover aren't
            raise InterruptedError
        publish(versions)

    monkeypatch.setattr(db, "publish", stops)
    with pytest.raises(InterruptedError):
        upkeep.update_marts(db)
    monkeypatch.undo()
    upkeep.update_marts(db)
    assert marts_of(db) == built_anew(rows)


def test_a_replacing_load_builds_the_marts_anew(spark, raw):
    rows, late = raw
    db = Database.fresh(spark, "db")
    db.add_load("first", dict(zip(RAW, rows)))
    upkeep.update_marts(db)
    later = [r.where(late) for r in rows]
    db.add_load("second", dict(zip(RAW, later)), replaces=True)
    upkeep.update_marts(db)
    assert marts_of(db) == built_anew(later)
