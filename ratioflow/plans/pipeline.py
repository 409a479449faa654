"""The full refresh: raw tables -> staging tables -> marts, written as tables.

Staging tables are written first and the marts are built from the written
staging tables, which cuts the lineage and lets every mart read the staged
rows once instead of recomputing the joins.  Tables are published when all are
written, so a rerun, or a run restarted after a stop, leaves the same tables and
an interrupted run leaves the previous ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ratioflow.operators import marts, staging
from ratioflow.plans import upkeep
from ratioflow.plans.database import Database
from ratioflow.sources.files import read_delivery

STAGING_TABLES = ["stg_policies", "stg_premium_payments", "stg_claims"]
MART_TABLES = ["mart_policy_performance", "mart_monthly_trends"]
RAW_TABLES = ["raw_policies", "raw_premium_payments", "raw_claims"]


def write_staging(db: Database, raw_policies: DataFrame, raw_payments: DataFrame, raw_claims: DataFrame) -> dict[str, str]:
    """Build the three staging tables without publishing them; table -> version.

    Policies are bucketed by policy_id, so neither claims nor the mart shuffle
    them again.  Payments aren't: a policy with many would fill one bucket.
    Claims are staged against the *written* staged policies."""
    policies = db.build("stg_policies", staging.stage_policies(raw_policies), bucket_by="policy_id")
    return {"stg_policies": policies,
            "stg_premium_payments": db.build("stg_premium_payments", staging.stage_payments(raw_payments)),
            "stg_claims": db.build("stg_claims", staging.stage_claims(raw_claims, db.read(policies)))}


def write_marts(db: Database, staged: dict[str, str]) -> dict[str, str]:
    pol, pay, clm = (db.read(staged[name]) for name in STAGING_TABLES)
    return {"mart_policy_performance": db.build("mart_policy_performance", marts.policy_performance(pol, pay, clm)),
            "mart_monthly_trends": db.build("mart_monthly_trends", marts.monthly_trends(pay, clm))}


def full_refresh(db: Database, raw: dict[str, DataFrame]) -> DataFrame:
    """Rebuild staging and marts from ``raw`` (raw_policies, raw_premium_payments,
    raw_claims) into ``db``, and return the row count of every layer.

    The five derived tables are published after all are written; the raw tables
    are inputs and are only counted."""
    versions = write_staging(db, *(raw[n] for n in RAW_TABLES))
    versions |= write_marts(db, versions)
    upkeep.forget_covered_loads(db)
    db.publish(versions)
    return layer_counts({name: db.read(version) for name, version in versions.items()} | {n: raw[n] for n in RAW_TABLES})


def layer_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n), by name.  Counting a Parquet table reads only footers,
    and all counts run as one job over the union."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def run_pipeline(db: Database, lines: DataFrame, files: DataFrame) -> DataFrame:
    """The whole flow from a delivery to the marts: reload the raw tables
    from the landing files (all or nothing), then rebuild staging and marts
    from them; the row count of every layer."""
    from ratioflow.plans import loads

    loads.ingest_raw_files(db, lines, files)
    return full_refresh(db, {name: db.read(name) for name in RAW_TABLES})


def refresh_from_files(db: Database, folder: str) -> DataFrame:
    """Replace the raw tables by the CSV and JSON files under ``folder``,
    rebuild staging and marts, and return the policy mart.  If any file can't
    be loaded, every bad one is named and all tables stay as they were."""
    run_pipeline(db, *read_delivery(db.spark, folder))
    return db.read("mart_policy_performance")


def _months_changed_by(db: Database, change: Callable[[], object]) -> DataFrame:
    """Run ``change``, which alters the raw tables, bring the marts and any
    staging tables up to date, and return each month whose figures changed."""
    upkeep.update_marts(db)
    before = db.read(upkeep.MONTHLY_MART)
    change()
    upkeep.update_marts(db)
    if all(db.exists(name) for name in STAGING_TABLES):
        db.publish(write_staging(db, *(db.read(name) for name in RAW_TABLES)))
    return upkeep.changed_months(before, db.read(upkeep.MONTHLY_MART))


def apply_batch(db: Database, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Append a delivery to the raw tables, bring the marts up to date, and
    return each month whose premiums or claims changed, before and after."""
    from ratioflow.plans import loads

    return _months_changed_by(db, lambda: loads.append_raw_batch(db, lines, files))


def withdraw_load(db: Database, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Take the rows loaded from ``since`` until before ``until`` back out of the
    raw tables, bring the marts up to date, and return each month whose premiums
    or claims changed, before and after."""
    return _months_changed_by(db, lambda: upkeep.withdraw_rows(db, since, until))


def table_row_counts(db: Database, pattern: str = "raw_*") -> DataFrame:
    """Row-count audit of the database's tables whose names match ``pattern``."""
    from ratioflow.operators.reports import row_counts

    return row_counts({name: db.read(name) for name in db.tables(pattern)})
