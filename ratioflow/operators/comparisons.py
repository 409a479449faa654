"""Loss ratios as they stood at past closes, and by the age of policies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratioflow.functions import loss_ratio, month_start
from ratioflow.functions.dates import utc_date
from ratioflow.operators.quality import before, clean
from ratioflow.schemas import MONEY_SUM


def first_close(stamp: Column) -> Column:
    """The first month-end close that sees a row loaded at ``stamp``: the start (UTC) of the next month."""
    return F.add_months(month_start(utc_date(stamp)), 1)


def trends_at_close(stg_policies: DataFrame, stg_payments: DataFrame, raw_claims: DataFrame,
                    last_load: dt.datetime | None) -> DataFrame:
    """The monthly mart as it stood at every close until the first one after
    ``last_load``, the latest load stamp of the raw tables (None: no rows).

    Rows never leave the mart, so each clean amount is counted once, at the
    close that first sees it; a claim waits for its policy version.  Running
    sums per month then give every close.  Claims and versions are counted
    before they meet, so a policy with many claims costs the join few rows."""
    seen = first_close(F.col("ingested_at"))
    premiums = (clean(stg_payments).groupBy(seen.alias("close_date"), month_start(F.col("payment_date")).alias("month"))
                .agg(F.sum("amount").alias("premium")))
    losses = (raw_claims.where("policy_id is not null and paid_amount >= 0")
              .groupBy("policy_id", "loss_date", month_start(F.col("reported_date")).alias("month"), seen.alias("claim_seen"))
              .agg(F.sum("paid_amount").alias("paid")))
    versions = (stg_policies.where("policy_id is not null")
                .groupBy("policy_id", "issue_date", seen.alias("policy_seen")).agg(F.count("*").alias("n_versions")))
    early = F.coalesce(before(F.col("loss_date"), F.col("issue_date")), F.lit(False))
    claims = (losses.join(versions, "policy_id").where(~early)
              .groupBy(F.greatest("claim_seen", "policy_seen").alias("close_date"), "month")
              .agg(F.sum(F.col("paid") * F.col("n_versions")).alias("claim")))
    added = (premiums.unionByName(claims, allowMissingColumns=True).groupBy("close_date", "month")
             .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("premium", "claim"))))
    closes = Window.partitionBy("month").orderBy("close_date")
    last = first_close(F.lit(last_load).cast("timestamp"))
    until = F.coalesce(F.add_months(F.lead("close_date").over(closes), -1), last)
    standing = added.select("month", F.sequence("close_date", until, F.expr("interval 1 month")).alias("closes"),
                            F.sum("premium").over(closes).cast(MONEY_SUM).alias("premiums"),
                            F.sum("claim").over(closes).cast(MONEY_SUM).alias("claims"))
    return standing.select(F.explode("closes").alias("close_date"), "month", "premiums", "claims",
                           loss_ratio(F.col("claims"), F.col("premiums")).alias("loss_ratio"))


def policy_year(day: Column, issued: Column) -> Column:
    """1 before the first anniversary of issue, 2 from that day on, and so on;
    29 February has its anniversary on the 28th in common years."""
    years = F.year(day) - F.year(issued)
    return F.greatest(years + (day >= F.add_months(issued, years * 12)).cast("int"), F.lit(1))


def cohort_loss_ratios(history: DataFrame, stg_payments: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Per product, issue year and policy year: clean premiums, claims from the
    issue date on, and their ratio for the year and up to it.

    ``history`` is the policy history; its current rows with an issue date
    count.  Money is summed per policy and day before it meets the policies."""
    policies = history.where("is_current and issue_date is not null").select("policy_id", "product", "issue_date")
    paid = (clean(stg_payments).groupBy("policy_id", F.col("payment_date").alias("day"))
            .agg(F.sum("amount").alias("premium")))
    lost = (raw_claims.where("paid_amount >= 0 and loss_date is not null").groupBy("policy_id", F.col("loss_date").alias("day"))
            .agg(F.sum("paid_amount").alias("claim")))
    money = (paid.unionByName(lost, allowMissingColumns=True).join(policies, "policy_id")
             .where("claim is null or day >= issue_date"))
    cells = (money.groupBy("product", F.year("issue_date").alias("issue_year"),
                           policy_year(F.col("day"), F.col("issue_date")).alias("policy_year"))
             .agg(F.coalesce(F.sum("premium"), F.lit(0)).cast(MONEY_SUM).alias("premiums"),
                  F.coalesce(F.sum("claim"), F.lit(0)).cast(MONEY_SUM).alias("claims")))
    so_far = Window.partitionBy("product", "issue_year").orderBy("policy_year")
    total = lambda c: F.sum(c).over(so_far).cast(MONEY_SUM)
    return (cells.withColumn("all_premiums", total("premiums")).withColumn("all_claims", total("claims"))
            .select("product", "issue_year", "policy_year", "premiums", "claims",
                    loss_ratio(F.col("claims"), F.col("premiums")).alias("loss_ratio"),
                    loss_ratio(F.col("all_claims"), F.col("all_premiums")).alias("cumulative_loss_ratio")))
