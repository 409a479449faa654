"""Analytical roll-ups over the marts and the clean staged rows."""

from pyspark.sql import DataFrame, Window, functions as F

from ratioflow.functions import loss_ratio, month_start, zero_if_null
from ratioflow.operators.marts import premiums_by_policy
from ratioflow.operators.quality import clean
from ratioflow.schemas import MONEY_SUM


def loss_ratio_by_state_product(policy_mart: DataFrame) -> DataFrame:
    """Policy mart rolled up by (state, product), NULL its own value."""
    agg = (policy_mart.groupBy("state", "product")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.countDistinct("policy_id").alias("n_policies"),
                F.sum("total_premiums").cast(MONEY_SUM).alias("total_premiums"),
                F.sum("total_claims").cast(MONEY_SUM).alias("total_claims")))
    return agg.withColumn("loss_ratio", loss_ratio(F.col("total_claims"), F.col("total_premiums")))


def cumulative_monthly_loss_ratio(monthly_mart: DataFrame) -> DataFrame:
    """Running premiums, claims and loss ratio through each non-NULL month.

    The monthly mart has one row per calendar month, so its size is set by
    the span of dates, not by the volume of data; a running window over it
    is a single small task."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = (monthly_mart.where(F.col("month").isNotNull())
           .select("month",
                   F.sum("premiums").over(w).cast(MONEY_SUM).alias("cum_premiums"),
                   F.sum("claims").over(w).cast(MONEY_SUM).alias("cum_claims")))
    return run.withColumn("cum_loss_ratio", loss_ratio(F.col("cum_claims"), F.col("cum_premiums")))


def policyholder_exposure(stg_policies: DataFrame, stg_payments: DataFrame, claim_totals: DataFrame) -> DataFrame:
    """Per non-NULL policyholder: distinct policies, face amount over distinct
    (policy_id, face_amount) pairs, and the clean premiums and claims of each
    of its distinct policy ids (an id staged under two holders counts for
    both).  Facts are aggregated per policy before they meet the holders."""
    holders = stg_policies.where(F.col("policyholder_id").isNotNull())
    face = (holders.select("policyholder_id", "policy_id", "face_amount").distinct()
            .groupBy("policyholder_id").agg(F.sum("face_amount").alias("total_face")))
    ids = holders.where(F.col("policy_id").isNotNull()).select("policyholder_id", "policy_id").distinct()
    money = (ids.join(premiums_by_policy(stg_payments), "policy_id", "left")
             .join(claim_totals, "policy_id", "left")
             .groupBy("policyholder_id")
             .agg(F.count(F.lit(1)).alias("n_policies"),
                  F.sum("total_premiums").alias("total_premiums"),
                  F.sum("total_claims").alias("total_claims")))
    out = face.join(money, "policyholder_id", "left")
    prem = zero_if_null(F.col("total_premiums")).cast(MONEY_SUM)
    clm = zero_if_null(F.col("total_claims")).cast(MONEY_SUM)
    return out.select("policyholder_id",
                      zero_if_null(F.col("n_policies")).cast("bigint").alias("n_policies"),
                      zero_if_null(F.col("total_face")).cast(MONEY_SUM).alias("total_face"),
                      prem.alias("total_premiums"), clm.alias("total_claims"),
                      loss_ratio(clm, prem).alias("loss_ratio"))


def claims_by_cause_month(stg_claims: DataFrame) -> DataFrame:
    """Clean claim counts and amounts per cause (as stored) and reported month."""
    return (clean(stg_claims)
            .groupBy("cause", month_start(F.col("reported_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("paid_amount").cast(MONEY_SUM).alias("total_paid")))


def claim_reporting_lag(stg_claims: DataFrame, late_after_days: int = 45) -> DataFrame:
    """Per cause: days from loss to report over clean claims with both dates."""
    lag = F.datediff("reported_date", "loss_date")
    rows = (clean(stg_claims).where(F.col("loss_date").isNotNull() & F.col("reported_date").isNotNull())
            .select("cause", lag.alias("lag")))
    return (rows.groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n_claims"),
                 F.min("lag").cast("bigint").alias("min_lag_days"),
                 F.max("lag").cast("bigint").alias("max_lag_days"),
                 F.avg("lag").cast("double").alias("mean_lag_days"),
                 F.count(F.when(F.col("lag") > late_after_days, 1)).alias("n_over_45")))


def premiums_by_method_month(stg_payments: DataFrame) -> DataFrame:
    """Clean premiums per payment month and method (as stored, NULL its own)."""
    return (clean(stg_payments)
            .groupBy(month_start(F.col("payment_date")).alias("month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").cast(MONEY_SUM).alias("premiums")))


def approx_claim_severity_quantiles(stg_claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cause: exact clean claim count and approximate 50th, 90th and 99th
    percentiles of paid_amount.  ``percentile_approx`` keeps a bounded
    quantile sketch per group and merges sketches across tasks, so a cause
    holding most claims never gathers its values in one place; with
    accuracy 10000 the rank error is at most 0.01% of the group."""
    q = F.percentile_approx("paid_amount", [0.5, 0.9, 0.99], accuracy)
    agg = clean(stg_claims).groupBy("cause").agg(F.count(F.lit(1)).alias("n_claims"), q.alias("_q"))
    return agg.select("cause", "n_claims", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def approx_paying_policies_by_month(stg_payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per payment month: exact clean payment count and a HyperLogLog++
    estimate of distinct non-NULL policy ids (relative standard error
    ``rsd``), mergeable across tasks with no per-month set of ids."""
    return (clean(stg_payments)
            .groupBy(month_start(F.col("payment_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.approx_count_distinct("policy_id", rsd).alias("approx_policies")))


def reconciliation(stg_policies: DataFrame, stg_payments: DataFrame, stg_claims: DataFrame,
                   policy_mart: DataFrame, monthly_mart: DataFrame) -> DataFrame:
    """One row checking that the marts account for all clean money.

    Each total is a global aggregate tagged with its name; the tagged rows are
    folded into one row by a final aggregate (no join of one-row frames)."""
    from ratioflow.operators.audits import orphan_payments

    def total(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.agg(F.sum(col).alias("v")).select(F.lit(name).alias("k"), F.col("v").cast(MONEY_SUM).alias("v"))

    parts = [
        total(clean(stg_payments), "amount", "clean_premiums"),
        total(monthly_mart, "premiums", "monthly_premiums"),
        total(policy_mart, "total_premiums", "mart_premiums"),
        total(orphan_payments(stg_policies, stg_payments), "total_amount", "orphan_premiums"),
        total(clean(stg_claims), "paid_amount", "clean_claims"),
        total(monthly_mart, "claims", "monthly_claims"),
        total(policy_mart, "total_claims", "mart_claims"),
    ]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)
    names = ["clean_premiums", "monthly_premiums", "mart_premiums", "orphan_premiums",
             "clean_claims", "monthly_claims", "mart_claims"]
    return tall.agg(*[zero_if_null(F.sum(F.when(F.col("k") == n, F.col("v")))).cast(MONEY_SUM).alias(n)
                      for n in names])


def policy_status_mix(stg_policies: DataFrame) -> DataFrame:
    """Portfolio by staged status and product: staged rows, distinct policy
    ids and face amount on those rows (NULL status or product its own value)."""
    return (stg_policies.groupBy("status", "product")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("policy_id").alias("n_policies"),
                 F.coalesce(F.sum("face_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_face")))
