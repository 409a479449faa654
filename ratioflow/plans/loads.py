"""Loading a delivery of landing files into the raw tables.

Both loads validate every file before any table changes, stamp all rows of
a run with one load time taken once on the driver, and add one load to the
database, which counts for all raw tables or for none.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.plans.database import Database, new_run_id
from ratioflow.sources import landing

log = logging.getLogger(__name__)

RAW_TABLES = ["raw_claims", "raw_policies", "raw_premium_payments"]


class BadLandingFiles(Exception):
    """Raised by an all-or-nothing load when some delivered file cannot be loaded."""

    def __init__(self, bad: list[tuple[str, str]]):
        names = ", ".join(f"{f} ({p})" for f, p in bad)
        super().__init__(f"{len(bad)} landing file(s) cannot be loaded: {names}")
        self.bad = bad


def load_time() -> dt.datetime:
    """The run's load stamp: now, in UTC, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc)


def parsed_tables(lines: DataFrame, files: DataFrame, checks: DataFrame, at: dt.datetime) -> dict[str, DataFrame]:
    """Rows of the loadable files per raw table, stamped with ``at``."""
    ok = checks.where("ok").select("file_name")
    stamp = F.lit(at).cast("timestamp").alias("ingested_at")
    pol = landing.read_csv_rows(lines, "policies", ok).drop("file_name", "line_no")
    pay = landing.read_csv_rows(lines, "premium_payments", ok).drop("file_name", "line_no")
    clm = landing.read_claim_rows(files, ok).drop("file_name", "position")
    return {"raw_policies": pol.select("*", stamp), "raw_premium_payments": pay.select("*", stamp),
            "raw_claims": clm.select("*", stamp)}


def _bad_files(checks: DataFrame) -> list[tuple[str, str]]:
    """Every file that can't be loaded, with its problem: one short row a file."""
    return sorted(map(tuple, checks.where(~F.col("ok")).select("file_name", "problem").collect()))


def _counts(db: Database, names: list[str]) -> dict[str, int]:
    counts = {}
    for name in names:
        counts[name] = db.read(name).count() if db.exists(name) else 0
        log.info("%s: %d rows", name, counts[name])
    return counts


def raw_counts(db: Database) -> dict[str, int]:
    """Row count of each raw table as it stands."""
    return _counts(db, RAW_TABLES)


def ingest_raw_files(db: Database, lines: DataFrame, files: DataFrame) -> dict[str, int]:
    """Replace the three raw tables of ``db`` by the rows of a delivery, all
    or nothing.  Raises :class:`BadLandingFiles` (and changes nothing) unless
    every file is loadable.  Returns the row count of each raw table."""
    checks = landing.check_landing_files(lines, files).cache()
    try:
        bad = _bad_files(checks)
        if bad:
            raise BadLandingFiles(bad)
        db.add_load(new_run_id(), parsed_tables(lines, files, checks, load_time()), replaces=True)
    finally:
        checks.unpersist()
    return _counts(db, RAW_TABLES)


def append_raw_batch(db: Database, lines: DataFrame, files: DataFrame) -> dict[str, int]:
    """Append the rows of a delivery's loadable files to the raw tables of
    ``db`` and set the other files aside whole, with their problem, in the
    quarantine tables.  Returns the row count of each raw table after the run
    and the number of files quarantined by this run."""
    checks = landing.check_landing_files(lines, files).cache()
    try:
        bad = checks.where(~F.col("ok")).select("file_name", "problem")
        n_bad = bad.count()
        tables = parsed_tables(lines, files, checks, load_time())
        if n_bad:
            tables["quarantined_csv_lines"] = lines.join(bad, "file_name")
            tables["quarantined_claim_json"] = files.join(bad, "file_name")
        db.add_load(new_run_id(), tables)
    finally:
        checks.unpersist()
    counts = _counts(db, RAW_TABLES)
    counts["quarantined_files"] = n_bad
    return counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, n bigint")
