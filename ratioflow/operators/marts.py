"""Aggregates over clean staged rows and the two loss-ratio marts.

Every aggregate is written so that Spark aggregates *before* it joins: facts
are reduced to one row per policy (or month) with a map-side partial
aggregate, so a policy holding a large share of all payments costs one row
per task in the shuffle, and payments never multiply with claims.
"""

from pyspark.sql import DataFrame, functions as F

from ratioflow.functions import loss_ratio, month_start, zero_if_null
from ratioflow.operators.quality import before, clean
from ratioflow.schemas import MONEY, MONEY_SUM


def premiums_by_policy(stg_payments: DataFrame) -> DataFrame:
    """total_premiums and n_payments per policy_id over clean payments
    (NULL policy_id is one group; repeats count each time)."""
    return (clean(stg_payments)
            .groupBy("policy_id")
            .agg(F.sum("amount").alias("total_premiums"), F.count(F.lit(1)).alias("n_payments")))


def claims_by_policy(stg_claims: DataFrame) -> DataFrame:
    """total_claims and n_claims per policy_id over clean staged claim rows
    (a claim paired with two policy versions counts twice)."""
    return (clean(stg_claims)
            .groupBy("policy_id")
            .agg(F.sum("paid_amount").alias("total_claims"), F.count(F.lit(1)).alias("n_claims")))


def claims_by_policy_from_raw(raw_claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """What :func:`claims_by_policy` returns, without staging each claim.

    Claims are summed per policy and loss date, and policy versions counted
    per issue date, before the two meet, so the join sees a few rows of a
    policy however many claims it holds."""
    losses = (raw_claims.where("policy_id is not null and paid_amount >= 0").groupBy("policy_id", "loss_date")
              .agg(F.sum("paid_amount").alias("paid"), F.count("*").alias("n")))
    versions = (stg_policies.where("policy_id is not null").groupBy("policy_id", "issue_date")
                .agg(F.count("*").alias("n_versions")))
    early = F.coalesce(before(F.col("loss_date"), F.col("issue_date")), F.lit(False))
    return (losses.join(versions, "policy_id").where(~early).groupBy("policy_id")
            .agg(F.sum(F.col("paid") * F.col("n_versions")).cast(MONEY_SUM).alias("total_claims"),
                 F.sum(F.col("n") * F.col("n_versions")).alias("n_claims")))


def premiums_by_month(stg_payments: DataFrame) -> DataFrame:
    """Clean premiums per month of payment_date."""
    return (clean(stg_payments)
            .groupBy(month_start(F.col("payment_date")).alias("month"))
            .agg(F.sum("amount").alias("premiums")))


def claims_by_month(stg_claims: DataFrame) -> DataFrame:
    """Clean claims per month of reported_date (not loss_date); a NULL
    reported_date is its own NULL month."""
    return (clean(stg_claims)
            .groupBy(month_start(F.col("reported_date")).alias("month"))
            .agg(F.sum("paid_amount").alias("claims")))


def policy_performance(stg_policies: DataFrame, stg_payments: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """One row per staged policy row, whatever its status: clean premiums and
    claims received with their counts (0 when none) and the loss ratio.

    Both fact sides are aggregated by policy_id first; the two left joins
    then share that hash partitioning, so each side shuffles once.  A policy
    with two staged versions gets the same totals on both rows.
    """
    return with_policy_totals(stg_policies, premiums_by_policy(stg_payments), claims_by_policy(stg_claims))


def with_policy_totals(stg_policies: DataFrame, prem: DataFrame, clm: DataFrame) -> DataFrame:
    """The policy mart from totals per policy_id, as the two functions above return them."""
    pol = stg_policies.select("policy_id", "issue_date", "state", "product", "face_amount", "annual_premium", "status")
    joined = pol.join(prem, "policy_id", "left").join(clm, "policy_id", "left")
    total_premiums = zero_if_null(F.col("total_premiums")).cast(MONEY_SUM)
    total_claims = zero_if_null(F.col("total_claims")).cast(MONEY_SUM)
    return joined.select(
        "policy_id", "issue_date", "state", "product", "face_amount", "annual_premium", "status",
        total_premiums.alias("total_premiums"),
        zero_if_null(F.col("n_payments")).cast("bigint").alias("n_payments"),
        total_claims.alias("total_claims"),
        zero_if_null(F.col("n_claims")).cast("bigint").alias("n_claims"),
        loss_ratio(total_claims, total_premiums).alias("loss_ratio"),
    )


def premium_flows(stg_payments: DataFrame) -> DataFrame:
    """Clean payments as (month, premium, claim) amounts."""
    return clean(stg_payments).select(month_start(F.col("payment_date")).alias("month"),
                                      F.col("amount").alias("premium"), F.lit(0).cast(MONEY).alias("claim"))


def claim_flows(stg_claims: DataFrame) -> DataFrame:
    """Clean claims as (month, premium, claim) amounts."""
    return clean(stg_claims).select(month_start(F.col("reported_date")).alias("month"),
                                    F.lit(0).cast(MONEY).alias("premium"), F.col("paid_amount").alias("claim"))


def monthly_flows(stg_payments: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Clean payments and clean claims as one stream of (month, premium, claim)
    amounts; the unit both the batch and the streaming monthly marts sum."""
    return premium_flows(stg_payments).unionByName(claim_flows(stg_claims))


def monthly_totals(flows: DataFrame) -> DataFrame:
    """Sum (month, premium, claim) flows into the monthly mart's columns."""
    agg = flows.groupBy("month").agg(F.sum("premium").alias("premiums"), F.sum("claim").alias("claims"))
    return agg.select("month", F.col("premiums").cast(MONEY_SUM).alias("premiums"),
                      F.col("claims").cast(MONEY_SUM).alias("claims"),
                      loss_ratio(F.col("claims"), F.col("premiums")).alias("loss_ratio"))


def monthly_trends(stg_payments: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """One row per month with a clean payment (by payment month) or a clean
    claim (by reported month), ordered by month with the NULL month last.

    This is the full outer join of premiums-by-month with claims-by-month on
    a merged month key, written as a union followed by one aggregate: same
    rows (a missing side sums to 0, a NULL month is one row) with a single
    shuffle of pre-aggregated rows instead of two aggregates and a join.
    """
    return monthly_totals(monthly_flows(stg_payments, stg_claims)).orderBy(F.asc_nulls_last("month"))
