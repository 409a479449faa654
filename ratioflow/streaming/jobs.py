"""Streaming versions of the staging, mart and load jobs.

Sources are folders of Parquet files read with ``readStream``; each new file
is an arrival.  Every query keeps its progress in a checkpoint folder, so it
can be stopped at any point and started again without losing or repeating a
row:

* staged payments and claims are stateless row labels written with the
  Parquet file sink, whose commit log makes the output exactly once;
* the monthly mart and the issue counts are streaming aggregates whose state
  (one row per month or issue) lives in the checkpoint's state store, so a late
  row updates its own key however late it comes and no watermark drops it.  Keys
  are few, so the whole table is replaced after every micro-batch;
* policies are many, so the policy mart keeps no state: each micro-batch is
  summed per policy as a batch job, where adaptive execution applies, and added
  as a load of its own, which a replayed batch replaces; the mart table is then
  written anew from the sums;
* landing files are validated and loaded one micro-batch at a time, each
  batch stamped with its own load time and added under its batch id.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ratioflow.functions import loss_ratio, month_start
from ratioflow.operators import marts, staging
from ratioflow.operators.quality import clean, flagged
from ratioflow.plans import loads
from ratioflow.plans.database import Database
from ratioflow.schemas import MONEY, MONEY_SUM
from ratioflow.sources import landing

LANDING_ARRIVAL = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("body", T.StringType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                bytes_per_batch: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files arriving anywhere under
    ``path``, oldest first.  A micro-batch takes at most ``files_per_batch`` files
    or about ``bytes_per_batch`` bytes, not both; bytes suit small files, since
    each micro-batch has a cost of its own."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def fixed_policy_lookup(db: Database, raw_policies: DataFrame) -> DataFrame:
    """Stage the policies once, write them to ``db`` and return the written
    table.  The static side of a stream-static join is evaluated again in
    every micro-batch; joining against a written table makes that a scan
    instead of a fresh de-duplication of all policies per batch."""
    version = db.build("stg_policies", staging.stage_policies(raw_policies), bucket_by="policy_id")
    db.publish({"stg_policies": version})
    return db.read(version)


# Stateless staging --------------------------------------------------------------------

def start_stage_payments(payments: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Label arriving payments as in batch staging and append them to the
    staged payment files at ``out_path`` (exactly once)."""
    staged = staging.stage_payments(payments)
    w = staged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start(out_path)


def start_stage_claims(claims: DataFrame, stg_policies: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Pair arriving claims with the fixed staged policies (a stream-static
    left join), label them and append them to ``out_path`` (exactly once)."""
    staged = staging.stage_claims(claims, stg_policies)
    w = staged.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start(out_path)


# Stateful aggregates ----------------------------------------------------------------------

def monthly_updates(payments: DataFrame, claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Running clean premiums and claims per month over both streams."""
    zero = F.lit(0).cast(MONEY)
    prem = clean(staging.stage_payments(payments)).select(
        month_start(F.col("payment_date")).alias("month"), F.col("amount").alias("premium"), zero.alias("claim"))
    clm = clean(staging.stage_claims(claims, stg_policies)).select(
        month_start(F.col("reported_date")).alias("month"), zero.alias("premium"), F.col("paid_amount").alias("claim"))
    return (prem.unionByName(clm).groupBy("month")
            .agg(F.sum("premium").alias("premiums"), F.sum("claim").alias("claims")))


def issue_updates(payments: DataFrame, claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Running flagged-row counts per dataset and issue over both streams."""
    prem = flagged(staging.stage_payments(payments)).select(F.lit("premiums").alias("dataset"), "dq_issue")
    clm = flagged(staging.stage_claims(claims, stg_policies)).select(F.lit("claims").alias("dataset"), "dq_issue")
    return prem.unionByName(clm).groupBy("dataset", "dq_issue").agg(F.count(F.lit(1)).alias("n"))


def policy_flows(payments: DataFrame, claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Clean payments and clean claims of both streams as (policy_id, premium,
    is_payment, claim, is_claim) rows."""
    zero = F.lit(0).cast(MONEY)
    prem = clean(staging.stage_payments(payments)).select(
        "policy_id", F.col("amount").alias("premium"), F.lit(1).alias("is_payment"),
        zero.alias("claim"), F.lit(0).alias("is_claim"))
    clm = clean(staging.stage_claims(claims, stg_policies)).select(
        "policy_id", zero.alias("premium"), F.lit(0).alias("is_payment"),
        F.col("paid_amount").alias("claim"), F.lit(1).alias("is_claim"))
    return prem.unionByName(clm)


def _batch_run(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of one stream: a replayed batch replaces its own rows only."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id:012d}"


def start_policy_mart(flows: DataFrame, stg_policies: DataFrame, db: Database, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Keep the table mart_policy_performance in ``db`` current: after every
    micro-batch it holds each staged policy row with the totals of all rows
    that have arrived."""
    figures = {"total_premiums": "premium", "n_payments": "is_payment", "total_claims": "claim", "n_claims": "is_claim"}

    def update(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("policy_id").agg(*(F.sum(source).alias(name) for name, source in figures.items()))
        db.add_load(_batch_run(checkpoint, batch_id), {"policy_flows": sums})
        totals = db.read("policy_flows").groupBy("policy_id").agg(*(F.sum(name).alias(name) for name in figures))
        db.replace("mart_policy_performance", marts.with_policy_totals(
            stg_policies, totals.select("policy_id", "total_premiums", "n_payments"),
            totals.select("policy_id", "total_claims", "n_claims")))

    return _trigger(flows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now).start()


def monthly_mart_columns(totals: DataFrame) -> DataFrame:
    """Monthly mart columns from running (month, premiums, claims) totals."""
    prem = F.col("premiums").cast(MONEY_SUM)
    clm = F.col("claims").cast(MONEY_SUM)
    return totals.select("month", prem.alias("premiums"), clm.alias("claims"), loss_ratio(clm, prem).alias("loss_ratio"))


def issue_summary_columns(counts: DataFrame) -> DataFrame:
    return counts.select("dataset", "dq_issue", "n")


def start_snapshots(totals: DataFrame, db: Database, table: str, checkpoint: str,
                    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
                    available_now: bool = False) -> StreamingQuery:
    """Run a streaming aggregate whose keys are few and bounded (calendar
    months, issue names) in complete mode, and replace ``table`` in
    ``db`` with the whole current result after every micro-batch, so the
    table is always the current mart.  A replayed batch commits the same
    rows again."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        db.replace(table, shape(batch))

    w = totals.writeStream.outputMode("complete").foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def monthly_mart_view(db: Database, table: str = "mart_monthly_trends") -> DataFrame:
    """The monthly mart as of the last batch, by month (NULL last)."""
    return db.read(table).orderBy(F.asc_nulls_last("month"))


def dq_summary_view(db: Database, table: str = "dq_summary") -> DataFrame:
    """The issue counts as of the last batch, in report order."""
    return db.read(table).orderBy(F.asc("dataset"), F.desc("n"), F.asc("dq_issue"))


# Landing loads -------------------------------------------------------------------------------

def load_landing_batch(db: Database, checkpoint: str, clock: Callable[[], dt.datetime] = loads.load_time):
    """A foreachBatch function: validate the files of one micro-batch of
    arrivals (each file arrives whole, in one Parquet file), append the rows of
    loadable files to the raw tables stamped with the batch's load time, and
    set the other files aside with their problem, all in one load.  The
    stream's ``checkpoint`` folder tells its batches from another stream's."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = batch.where(F.col("body").isNull()).select("file_name", "line_no", "line")
        files = batch.where(F.col("body").isNotNull()).select("file_name", "body")
        checks = landing.check_landing_files(lines, files).cache()
        try:
            tables = loads.parsed_tables(lines, files, checks, clock())
            bad = checks.where(~F.col("ok")).select("file_name", "kind", "problem")
            if bad.count():
                tables["quarantined_files"] = bad
                tables["quarantined_csv_lines"] = lines.join(bad.select("file_name", "problem"), "file_name")
                tables["quarantined_claim_json"] = files.join(bad.select("file_name", "problem"), "file_name")
            db.add_load(_batch_run(checkpoint, batch_id), tables)
        finally:
            checks.unpersist()
            batch.unpersist()
    return run


def start_landing_loads(arrivals: DataFrame, db: Database, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    w = arrivals.writeStream.foreachBatch(load_landing_batch(db, checkpoint)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def landing_counts(db: Database) -> dict[str, int]:
    """Rows loaded per raw table and files set aside, as of the last batch."""
    return {n: db.read(n).count() if db.exists(n) else 0 for n in [*loads.RAW_TABLES, "quarantined_files"]}
