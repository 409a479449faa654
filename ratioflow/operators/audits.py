"""Audits of the raw and staged tables: copies, versions, orphans and
other rows that staging keeps on purpose but that a data team wants to see.

Facts are aggregated to one row per key before any join, so a single policy
holding a large share of the payments reaches the join as a handful of rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from ratioflow.functions.dates import utc_date
from ratioflow.functions import title_case
from ratioflow.operators.quality import clean
from ratioflow.schemas import MONEY_SUM


def policy_conflicting_versions(stg_policies: DataFrame) -> DataFrame:
    """Policy ids (non-NULL) that keep two or more staged rows, with how many
    issue dates and statuses the versions carry and when they arrived."""
    return (stg_policies.where(F.col("policy_id").isNotNull())
            .groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.countDistinct("issue_date").alias("n_issue_dates"),
                 F.countDistinct("status").alias("n_statuses"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_versions") >= 2))


def duplicate_payments(raw_payments: DataFrame) -> DataFrame:
    """(policy_id, payment_date, amount) delivered two or more times, all three
    non-NULL, with the money counted more than once (amount x (n_rows - 1)).

    Repeated keys are few, so the keys are counted first (a partial
    aggregate) and the distinct methods and loads are counted only over the
    rows of repeated keys, found by a semi join that adaptive execution
    broadcasts when the repeated keys prove small.  Counting distinct values
    over every payment would expand each row once per distinct column before
    the shuffle."""
    keys = ["policy_id", "payment_date", "amount"]
    rows = raw_payments.where(F.col("policy_id").isNotNull() & F.col("payment_date").isNotNull()
                              & F.col("amount").isNotNull())
    repeated = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") >= 2))
    detail = (rows.join(repeated.select(*keys), keys, "left_semi")
              .groupBy(*keys)
              .agg(F.countDistinct("payment_method").alias("n_methods"),
                   F.countDistinct("ingested_at").alias("n_loads")))
    return repeated.join(detail, keys).select(
        *keys, "n_rows", "n_methods", "n_loads",
        (F.col("amount") * (F.col("n_rows") - 1)).cast(MONEY_SUM).alias("extra_amount"))


def repeated_claims(raw_claims: DataFrame) -> DataFrame:
    """claim_ids (non-NULL) delivered two or more times, with how their
    amounts and loads differ."""
    return (raw_claims.where(F.col("claim_id").isNotNull())
            .groupBy("claim_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("paid_amount").alias("n_amounts"),
                 F.countDistinct("ingested_at").alias("n_loads"),
                 F.min("paid_amount").alias("min_paid"),
                 F.max("paid_amount").alias("max_paid"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_rows") >= 2))


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """(table_name, n_rows, n_distinct, n_repeats) over whole rows, NULLs
    equal, exactly.

    Rows are first counted per 64-bit hash of the whole row: an 8-byte key
    with a map-side partial count, instead of shuffling every full row.  A
    row whose hash occurs once is certainly unique; only rows sharing a hash
    (the copies, and the rare colliding rows) are grouped on all columns."""
    cols = df.columns
    hashed = df.select(F.xxhash64(*[F.col(c) for c in cols]).alias("_h"), *cols)
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    shared = per_hash.where(F.col("_c") >= 2).select("_h")
    exact = (hashed.join(shared, "_h", "left_semi")
             .groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")))
    groups = per_hash.where(F.col("_c") == 1).select("_c").unionByName(exact.select("_c"))
    return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct")) \
        .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))


def raw_duplicate_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_title_case_map(raw_policies: DataFrame) -> DataFrame:
    """Every raw status spelling (NULL included), its staged form and its
    row count.  Counting first means the text function runs once per
    spelling, not once per row."""
    counts = raw_policies.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_status", title_case(F.col("raw_status")).alias("staged_status"), "n_rows")


def orphan_payments(stg_policies: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Clean payments per policy_id that equals no staged policy_id; NULL
    policy_id is one row.  Aggregated per policy_id before the anti join."""
    per_policy = (clean(stg_payments).groupBy("policy_id")
                  .agg(F.count(F.lit(1)).alias("n_payments"),
                       F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                       F.min("payment_date").alias("first_payment_date"),
                       F.max("payment_date").alias("last_payment_date")))
    known = stg_policies.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return per_policy.join(known, "policy_id", "left_anti")


def payments_before_issue(stg_policies: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per staged (policy_id, issue_date): clean payments of that policy_id
    dated strictly before issue_date.

    Payments are first reduced to (policy_id, payment_date) totals, which the
    fixed calendar bounds per policy, so the range condition afterwards runs
    over at most one row per policy and day however many payments a policy
    holds."""
    daily = (clean(stg_payments).groupBy("policy_id", "payment_date")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")))
    versions = (stg_policies.where(F.col("issue_date").isNotNull() & F.col("policy_id").isNotNull())
                .select("policy_id", "issue_date").distinct())
    pairs = versions.join(daily, "policy_id").where(F.col("payment_date") < F.col("issue_date"))
    return (pairs.groupBy("policy_id", "issue_date")
            .agg(F.sum("_n").cast("bigint").alias("n_payments"),
                 F.sum("_amt").cast(MONEY_SUM).alias("amount"),
                 F.min("payment_date").alias("earliest_payment_date")))


def dq_by_load(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset and load stamp: staged rows, flagged rows and clean rows."""
    parts = []
    for name, df in staged.items():
        parts.append(df.groupBy("ingested_at")
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.count("dq_issue").alias("n_flagged"))
                     .select(F.lit(name).alias("dataset"), "ingested_at", "n_rows", "n_flagged",
                             (F.col("n_rows") - F.col("n_flagged")).alias("n_clean")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_loaded_payments(stg_payments: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per payment month: clean payments, and those loaded more than
    ``late_after_days`` after their payment date.  Late rows change months
    the monthly mart has already reported, so this sizes the restatement."""
    load_date = utc_date(F.col("ingested_at"))
    lag = F.datediff(load_date, F.col("payment_date"))
    late = lag > late_after_days
    return (clean(stg_payments)
            .groupBy(F.trunc("payment_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("late_amount"),
                 F.max(lag).cast("bigint").alias("max_load_lag_days")))


def claim_load_lag(stg_claims: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per reported month: clean staged claim rows, and those loaded more than
    ``late_after_days`` after being reported, with their amount and the
    longest lag.  Such claims change months already reported by the monthly
    mart.  A NULL reported date is its own month and never late."""
    load_date = utc_date(F.col("ingested_at"))
    lag = F.datediff(load_date, F.col("reported_date"))
    late = lag > late_after_days
    return (clean(stg_claims)
            .groupBy(F.trunc("reported_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_claims"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.coalesce(F.sum(F.when(late, F.col("paid_amount"))), F.lit(0)).cast(MONEY_SUM).alias("late_amount"),
                 F.max(lag).cast("bigint").alias("max_load_lag_days")))
