"""The book of policies over time: histories, lapses, collections and key repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratioflow.functions import month_start
from ratioflow.functions.dates import utc_date
from ratioflow.operators.quality import clean
from ratioflow.schemas import MONEY, MONEY_SUM, RATIO

_STATE = ["issue_date", "state", "product", "face_amount", "annual_premium", "policyholder_id", "status"]


def premium_collection_gap(stg_policies: DataFrame, stg_payments: DataFrame, run_date: str) -> DataFrame:
    """Per policy_id, the instalments due every 30 days from issue until before
    ``run_date`` against the clean payments dated before it.  Issue date and
    premium come from the last loaded version that has both."""
    run = F.lit(run_date).cast("date")
    known = F.when(F.col("issue_date").isNotNull() & F.col("annual_premium").isNotNull(),
                   F.struct("ingested_at", "issue_date", "annual_premium"))
    policies = (stg_policies.where("policy_id is not null").groupBy("policy_id").agg(F.max(known).alias("v"))
                .select("policy_id", "v.issue_date", "v.annual_premium"))
    received = (clean(stg_payments).where(F.col("payment_date") < run).groupBy("policy_id")
                .agg(F.count("*").alias("n_received"), F.sum("amount").alias("received_amount")))
    days = F.datediff(run, "issue_date")
    expected = F.when(days <= 0, 0).when(days > 0, F.floor((days - 1) / 30) + 1).cast("bigint")
    instalment = F.round(F.col("annual_premium") / 12, 2).cast(MONEY)
    return (policies.join(received, "policy_id", "left")
            .withColumn("n_expected", expected)
            .withColumn("expected_amount", (F.col("n_expected") * instalment).cast(MONEY_SUM))
            .withColumn("received_amount", F.coalesce("received_amount", F.lit(0)).cast(MONEY_SUM))
            .select("policy_id", "issue_date", "annual_premium", "n_expected", "expected_amount",
                    F.coalesce("n_received", F.lit(0)).alias("n_received"), "received_amount",
                    (F.col("expected_amount") - F.col("received_amount")).cast(MONEY_SUM).alias("gap_amount")))


def lapse_rate_by_month(stg_policies: DataFrame) -> DataFrame:
    """Per month with loaded versions: policies whose latest earlier version is
    in force, how many of them a version of the month turns Lapsed or
    Surrendered, and the ratio.

    A policy is in force from the month after a load that says so until the
    month of the next load that says otherwise, so each load adds one to a
    running count or takes one off; only months, not policies by month, meet
    in the end."""
    versions = stg_policies.where("policy_id is not null")
    loads = (versions.groupBy("policy_id", "ingested_at")
             .agg(F.max((F.coalesce("status", F.lit("")) == "Inforce").cast("int")).alias("in_force"),
                  F.max(F.coalesce("status", F.lit("")).isin("Lapsed", "Surrendered").cast("int")).alias("ended")))
    months = (loads.withColumn("month", month_start(utc_date(F.col("ingested_at")))).groupBy("policy_id", "month")
              .agg(F.max_by("in_force", "ingested_at").alias("in_force"), F.max("ended").alias("ended")))
    before = F.coalesce(F.lag("in_force").over(Window.partitionBy("policy_id").orderBy("month")), F.lit(0))
    changes = (months.withColumn("before", before).groupBy("month")
               .agg(F.sum(F.col("in_force") - F.col("before")).alias("change"),
                    F.sum(F.col("before") * F.col("ended")).alias("n_lapsed")))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar month
    counted = changes.withColumn("n_in_force", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    rate = F.round(F.col("n_lapsed").cast("decimal(18,0)") / F.when(F.col("n_in_force") > 0, F.col("n_in_force")), 4)
    return counted.select("month", "n_in_force", "n_lapsed", rate.cast(RATIO).alias("lapse_rate"))


def ultimate_claims_by_loss_month(stg_claims: DataFrame) -> DataFrame:
    """Per loss month, its clean claims and their projected final cost (the
    chain-ladder method).

    A month that is u months old at the last report has yet to grow as older
    months did beyond age u.  Growth from age a-1 to a is the amount reported
    at age a over what the months that reached age a had reported before.
    That divisor is a running sum: all amounts reported at younger ages, less
    the totals of months too young to have reached age a.  So one row per age
    and per month is enough, and no month-by-age triangle is filled in."""
    reported, lost = month_start(F.col("reported_date")), month_start(F.col("loss_date"))
    months_apart = lambda a, b: ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
    cells = (clean(stg_claims).where("loss_date is not null and reported_date is not null")
             .groupBy(F.least(lost, reported).alias("loss_month"), reported.alias("report_month"))
             .agg(F.count("*").alias("n"), F.sum("paid_amount").alias("paid")))
    ages = (cells.groupBy(months_apart(F.col("report_month"), F.col("loss_month")).alias("age"))
            .agg(F.sum("paid").alias("change")))
    months = (cells.groupBy("loss_month")
              .agg(F.sum("n").alias("n_claims"), F.sum("paid").alias("paid"), F.max("report_month").alias("last"))
              .withColumn("last", F.max("last").over(Window.partitionBy()))  # one row per calendar month
              .select("loss_month", "n_claims", "paid", months_apart(F.col("last"), F.col("loss_month")).alias("age"),
                      (-F.col("paid")).alias("change")))
    younger = Window.orderBy("age").rangeBetween(Window.unboundedPreceding, -1)
    older = Window.orderBy(F.desc("age")).rangeBetween(Window.unboundedPreceding, -1)
    base = F.sum("change").over(younger).cast("double")
    growth = F.when(F.col("loss_month").isNull() & (F.col("base") > 0), 1 + F.col("change").cast("double") / F.col("base"))
    return (months.unionByName(ages, allowMissingColumns=True).withColumn("base", base)
            .withColumn("growth", F.coalesce(growth, F.lit(1.0)))
            .withColumn("development_factor", F.coalesce(F.product("growth").over(older), F.lit(1.0)))
            .where("loss_month is not null")
            .select("loss_month", "n_claims", F.col("paid").cast(MONEY_SUM).alias("reported_claims"), "development_factor",
                    (F.col("paid").cast("double") * F.col("development_factor")).alias("ultimate_claims")))


def policy_history(stg_policies: DataFrame) -> DataFrame:
    """One row per period in which a policy's columns stayed the same: the
    columns, valid_from, valid_to (NULL: still valid) and is_current.  Of
    several rows in one load, the first in column order counts, NULLs last."""
    first = F.min(F.struct(*(x for c in _STATE for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))).alias("v")
    loads = (stg_policies.where("policy_id is not null").groupBy("policy_id", "ingested_at").agg(first)
             .select("policy_id", "ingested_at", F.struct(*(F.col(f"v.{c}") for c in _STATE)).alias("v")))
    in_time = Window.partitionBy("policy_id").orderBy("ingested_at")
    periods = (loads.withColumn("before", F.lag("v").over(in_time))
               .where(F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before")))
               .withColumn("valid_to", F.lead("ingested_at").over(in_time)))
    return periods.select("policy_id", "v.*", F.col("ingested_at").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def _plain_key(key: Column) -> Column:
    """The key without outer white space, no-break spaces included, in one case."""
    return F.lower(F.upper(F.regexp_replace(key, r"\A[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+\z", "")))


def orphan_key_repairs(stg_policies: DataFrame, stg_payments: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Per dataset and policy key that matches no policy: its rows and money, the
    policies alike but for case and outer white space, and which one if only
    one is.  Keys are summed before they are compared."""
    ids = stg_policies.where("policy_id is not null").select("policy_id").distinct()
    payments = (clean(stg_payments).where("policy_id is not null").groupBy("policy_id")
                .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount")).join(ids, "policy_id", "left_anti"))
    claims = (stg_claims.where("dq_issue = 'unknown_policy_id' and policy_id is not null").groupBy("policy_id")
              .agg(F.count("*").alias("n_rows"), F.sum("paid_amount").alias("amount")))
    orphans = (payments.select(F.lit("premiums").alias("dataset"), "*")
               .unionByName(claims.select(F.lit("claims").alias("dataset"), "*")))
    alike = (ids.groupBy(_plain_key(F.col("policy_id")).alias("plain"))
             .agg(F.count("*").alias("n_candidates"), F.min("policy_id").alias("only")))
    return (orphans.withColumn("plain", _plain_key(F.col("policy_id"))).join(alike, "plain", "left")
            .select("dataset", "policy_id", "n_rows", F.col("amount").cast(MONEY_SUM).alias("amount"),
                    F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
                    F.when(F.col("n_candidates") == 1, F.col("only")).alias("matched_policy_id")))
