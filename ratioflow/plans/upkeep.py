"""Keeping both marts current when loads join or leave the raw tables.

Marts remember which loads they cover.  Rows of other loads name the policies to
work out again: a delivered policy version can also make claims of earlier loads
clean, and a withdrawn one can undo that.  All other policies keep their mart
rows.  The monthly mart is kept as sums with a row count, to which changes are
added; a month leaves it with its last clean row.

A run stopped at any point leaves marts that cover their loads, or marts without
such a record, which the next run builds anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ratioflow.functions import loss_ratio
from ratioflow.operators import marts, staging
from ratioflow.plans.database import Database
from ratioflow.plans.staged import Staged
from ratioflow.schemas import MONEY_SUM

POLICY_MART, MONTHLY_MART = "mart_policy_performance", "mart_monthly_trends"
_SUMS, _COVERED = "monthly_sums", "mart_loads"
_RAW = ["raw_policies", "raw_premium_payments", "raw_claims"]


def forget_covered_loads(db: Database) -> None:
    """Have the next update build the marts anew."""
    db.publish({_COVERED: db.build(_COVERED, db.current_loads().limit(0))})


def _publish(db: Database, versions: dict[str, str], covered: str) -> None:
    forget_covered_loads(db)
    db.publish(versions)
    db.publish({_COVERED: covered})


def _sums(flows: DataFrame, sign: int = 1) -> DataFrame:
    """Premiums, claims and number of clean rows a month, to add or take off."""
    return flows.groupBy("month").agg((F.sum("premium") * sign).cast(MONEY_SUM).alias("premiums"),
                                      (F.sum("claim") * sign).cast(MONEY_SUM).alias("claims"),
                                      (F.count("*") * sign).alias("n_rows"))


def _build(db: Database, policy_mart: DataFrame, sums: DataFrame) -> dict[str, str]:
    """Write both marts and the monthly sums, without publishing them."""
    written = db.build(_SUMS, sums)
    trends = db.read(written).select("month", "premiums", "claims", loss_ratio(F.col("claims"), F.col("premiums")).alias("loss_ratio"))
    return {_SUMS: written, MONTHLY_MART: db.build(MONTHLY_MART, trends), POLICY_MART: db.build(POLICY_MART, policy_mart)}


def _revise(db: Database, was: list[DataFrame], now: list[DataFrame], changed: list[DataFrame], sign: int) -> dict[str, str]:
    """Both marts over the raw tables ``now``, from the published ones over
    ``was``.  ``changed`` are the rows that came (sign 1) or went (sign -1)."""
    ids = changed[0].select("policy_id")
    for rows in changed[1:]:
        ids = ids.union(rows.select("policy_id"))
    touched = db.read(db.build("touched_policies", ids.distinct().withColumnRenamed("policy_id", "touched_id")))
    same = F.col("policy_id").eqNullSafe(F.col("touched_id"))
    before, after = (Staged(*(rows.join(touched, same, "left_semi") for rows in tables)) for tables in (was, now))
    parts = [db.read(_SUMS), _sums(marts.premium_flows(staging.stage_payments(changed[1])), sign),
             _sums(marts.claim_flows(after.claims)), _sums(marts.claim_flows(before.claims), -1)]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    sums = (sums.groupBy("month").agg(*(F.sum(c).cast(MONEY_SUM).alias(c) for c in ("premiums", "claims")),
                                      F.sum("n_rows").alias("n_rows")).where("n_rows > 0"))
    untouched = db.read(POLICY_MART).join(touched, same, "left_anti")
    return _build(db, untouched.unionByName(after.policy_mart), sums)


def update_marts(db: Database) -> None:
    """Bring both marts up to date with the loads of the raw tables."""
    loads = db.build(_COVERED, db.current_loads())  # loads that finish from here on wait for the next update
    current = db.read(loads)
    rows_of = lambda chosen: [db.read_with_loads(name).join(chosen, "load_id", "left_semi").drop("load_id") for name in _RAW]
    covered = db.read(_COVERED) if db.exists(_COVERED) else None
    if covered is None or covered.isEmpty() or not covered.join(current, "load_id", "left_anti").isEmpty():
        tables = Staged(*rows_of(current))
        flows = marts.monthly_flows(tables.payments, tables.claims)
        _publish(db, _build(db, tables.policy_mart, _sums(flows)), loads)
        return
    new = current.join(covered, "load_id", "left_anti")
    if not new.isEmpty():
        _publish(db, _revise(db, rows_of(covered), rows_of(current), rows_of(new), 1), loads)


def withdraw_rows(db: Database, since: dt.datetime, until: dt.datetime) -> None:
    """Take the rows loaded from ``since`` until before ``until`` out of all raw
    tables, or of none, and bring both marts up to date."""
    update_marts(db)
    covered = db.build(_COVERED, db.read(_COVERED))
    at = F.col("ingested_at")
    faulty = F.coalesce((at >= F.lit(since).cast("timestamp")) & (at < F.lit(until).cast("timestamp")), F.lit(False))
    rows = [db.read_with_loads(name).join(db.read(covered), "load_id", "left_semi") for name in _RAW]
    gone = [r.where(faulty) for r in rows]
    stamps = [r.select("load_id", "ingested_at").distinct() for r in gone]
    plain = lambda tables: [r.drop("load_id") for r in tables]
    versions = _revise(db, plain(rows), plain([r.where(~faulty) for r in rows]), plain(gone), -1)
    forget_covered_loads(db)
    db.withdraw(stamps[0].union(stamps[1]).union(stamps[2]).distinct())
    _publish(db, versions, covered)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each month whose premiums or claims differ between two states of the
    monthly mart, with both; a month absent from one has 0, 0 and no ratio there."""
    figures = ["premiums", "claims", "loss_ratio"]
    side = lambda mart, when: mart.select("month", *(F.col(c).alias(f"{c}_{when}") for c in figures))
    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    columns = [f"{c}_{when}" for c in figures for when in ("before", "after")]
    zero = F.lit(0).cast(MONEY_SUM)
    months = both.groupBy("month").agg(*(
        (F.max(c) if c.startswith("loss_ratio") else F.coalesce(F.max(c), zero)).alias(c) for c in columns))
    return months.where("premiums_before <> premiums_after or claims_before <> claims_after")
