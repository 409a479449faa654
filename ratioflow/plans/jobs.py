"""Jobs over a data folder holding the raw tables as Parquet.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
and returns a DataFrame; jobs that produce a table write it to a fresh
:class:`Database` under the session's shared checkpoint folder and return the
table as written.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.operators import analytics, audits, comparisons, marts, portfolio, reports
from ratioflow.plans import pipeline
from ratioflow.plans.staged import Staged
from ratioflow.plans import loads
from ratioflow.plans.database import Database, new_run_id, shared_dir
from ratioflow.sources import files
from ratioflow.sources import landing, quarantine
from ratioflow.sources.tables import read_table
from ratioflow.synth import delivery, generate

log = logging.getLogger(__name__)


def _staged(spark: SparkSession, base_dir: str) -> Staged:
    return Staged.from_dir(spark, base_dir)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` of a fresh database and return it as written."""
    return Database.fresh(spark, name).replace(name, df)


# Staging tables -------------------------------------------------------------

def stage_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised, de-duplicated policies, written as stg_policies."""
    return _written(spark, "stg_policies", _staged(spark, base_dir).policies)


def stage_premium_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment labelled with its first issue, written as stg_premium_payments."""
    return _written(spark, "stg_premium_payments", _staged(spark, base_dir).payments)


def stage_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims paired with staged policies and labelled, written as stg_claims."""
    return _written(spark, "stg_claims", _staged(spark, base_dir).claims)


# Marts ------------------------------------------------------------------------

def mart_policy_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy mart, written as mart_policy_performance."""
    return _written(spark, "mart_policy_performance", _staged(spark, base_dir).policy_mart)


def mart_monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly mart, written as mart_monthly_trends, by month (NULL last)."""
    written = _written(spark, "mart_monthly_trends", _staged(spark, base_dir).monthly_mart)
    return written.orderBy(F.asc_nulls_last("month"))


def premiums_by_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean premiums received and payment count per policy id (NULL id one group): the premium side of the policy mart."""
    return marts.premiums_by_policy(_staged(spark, base_dir).payments)


def claims_by_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean claim amounts and staged claim rows per policy id: the claim side of the policy mart."""
    return _staged(spark, base_dir).claim_totals


def premiums_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean premiums per month of payment date."""
    return marts.premiums_by_month(_staged(spark, base_dir).payments)


def claims_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean claim amounts per month of reported date (NULL date its own month)."""
    return marts.claims_by_month(_staged(spark, base_dir).claims)


# Reports -----------------------------------------------------------------------

def dq_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged staged rows per dataset and issue, by dataset then count descending."""
    s = _staged(spark, base_dir)
    return reports.dq_summary({"claims": s.claims, "premiums": s.payments})


def raw_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count audit of the three raw tables, by table name."""
    s = _staged(spark, base_dir)
    return reports.row_counts({"raw_policies": s.raw_policies, "raw_premium_payments": s.raw_payments,
                               "raw_claims": s.raw_claims})


def staging_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-count audit of the three staged tables, by table name."""
    s = _staged(spark, base_dir)
    return reports.row_counts({"stg_policies": s.policies, "stg_premium_payments": s.payments,
                               "stg_claims": s.claims})


def mart_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the policy mart: one per staged policy row, so the count is
    taken on the staged policies (the mart's left joins keep that count)."""
    return _staged(spark, base_dir).policy_mart.agg(F.count(F.lit(1)).alias("n_policies_in_mart"))


def top_loss_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten policy-mart rows with the highest loss ratio (NULL ratios last, ties fixed)."""
    return reports.top_loss_ratios(_staged(spark, base_dir).policy_mart, 10)


def top_paying_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among policy-mart rows that received premiums, the fifteen with the highest loss ratio."""
    return reports.top_paying_policies(_staged(spark, base_dir).policy_mart, 15)


def latest_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve latest months of the monthly mart, a NULL month first."""
    return reports.latest_months(_staged(spark, base_dir).monthly_mart, 12)


def latest_flagged_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 most recently loaded flagged payments, for inspection."""
    return reports.latest_flagged(_staged(spark, base_dir).payments, 25)


def latest_flagged_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 most recently loaded flagged staged claims, for inspection."""
    return reports.latest_flagged(_staged(spark, base_dir).claims, 25)


# Analytics -----------------------------------------------------------------------

def loss_ratio_by_state_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy mart rolled up by state and product, with segment loss ratios."""
    return analytics.loss_ratio_by_state_product(_staged(spark, base_dir).policy_mart)


def cumulative_monthly_loss_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running premiums, claims and loss ratio through each month of the monthly mart."""
    return analytics.cumulative_monthly_loss_ratio(_staged(spark, base_dir).monthly_mart)


def policyholder_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policyholder: policies, face amount, clean premiums and claims and the loss ratio."""
    s = _staged(spark, base_dir)
    return analytics.policyholder_exposure(s.policies, s.payments, s.claim_totals)


def claims_by_cause_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean claim counts and amounts per cause and reported month."""
    return analytics.claims_by_cause_month(_staged(spark, base_dir).claims)


def claim_reporting_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cause, days from loss to report over clean claims: count, extremes, mean, and over 45 days."""
    return analytics.claim_reporting_lag(_staged(spark, base_dir).claims)


def premiums_by_method_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean premiums per payment month and payment method, for collections reporting."""
    return analytics.premiums_by_method_month(_staged(spark, base_dir).payments)


def approx_claim_severity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cause, approximate median, 90th and 99th percentile of clean claim amounts."""
    return analytics.approx_claim_severity_quantiles(_staged(spark, base_dir).claims)


def approx_paying_policies_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, approximate distinct paying policies next to the exact payment count."""
    return analytics.approx_paying_policies_by_month(_staged(spark, base_dir).payments)


def mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row checking that the marts account for all clean money, orphans included."""
    s = _staged(spark, base_dir)
    return analytics.reconciliation(s.policies, s.payments, s.claims, s.policy_mart, s.monthly_mart)


# Audits ----------------------------------------------------------------------------

def policy_conflicting_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy ids with more than one staged row, and how their versions differ."""
    return audits.policy_conflicting_versions(_staged(spark, base_dir).policies)


def duplicate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments delivered more than once (same policy, date and amount), which the marts still sum."""
    return audits.duplicate_payments(read_table(spark, base_dir, "raw_premium_payments"))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean payments whose policy id matches no staged policy: in the monthly mart only."""
    s = _staged(spark, base_dir)
    return audits.orphan_payments(s.policies, s.payments)


def payments_before_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean payments dated before the issue date of their staged policy version."""
    s = _staged(spark, base_dir)
    return audits.payments_before_issue(s.policies, s.payments)


def dq_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load stamp and dataset: staged, flagged and clean rows, to watch nightly loads."""
    s = _staged(spark, base_dir)
    return audits.dq_by_load({"premiums": s.payments, "claims": s.claims})


def raw_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw table, rows that exactly repeat another row, before staging merges them."""
    s = _staged(spark, base_dir)
    return audits.raw_duplicate_audit({"raw_policies": s.raw_policies, "raw_premium_payments": s.raw_payments,
                                       "raw_claims": s.raw_claims})


def repeated_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim ids delivered more than once, with how amounts and loads differ."""
    return audits.repeated_claims(read_table(spark, base_dir, "raw_claims"))


def status_title_case_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw status spelling with its staged form and row count."""
    return audits.status_title_case_map(read_table(spark, base_dir, "raw_policies"))


# Refresh ---------------------------------------------------------------------------

def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild staging and marts from the folder's raw tables into a fresh
    database; the row count of every layer."""
    s = _staged(spark, base_dir)
    raw = {"raw_policies": s.raw_policies, "raw_premium_payments": s.raw_payments, "raw_claims": s.raw_claims}
    return pipeline.full_refresh(Database.fresh(spark, "full_refresh"), raw)


# The book over time ------------------------------------------------------------------

def premium_collection_gap(spark: SparkSession, base_dir: str, run_date: str = "2026-06-30") -> DataFrame:
    """Per policy, instalments due before the run date against payments received."""
    s = _staged(spark, base_dir)
    return portfolio.premium_collection_gap(s.policies, s.payments, run_date)


def lapse_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the share of policies in force at its start that then lapsed."""
    return portfolio.lapse_rate_by_month(_staged(spark, base_dir).policies)


def ultimate_claims_by_loss_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each loss month's claims will finally cost, judged by how earlier months developed."""
    return portfolio.ultimate_claims_by_loss_month(_staged(spark, base_dir).claims)


def policy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every policy with its period, written as policy_history."""
    return _written(spark, "policy_history", portfolio.policy_history(_staged(spark, base_dir).policies))


def orphan_key_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown policy keys that differ from a known one only by case or outer white space."""
    s = _staged(spark, base_dir)
    return portfolio.orphan_key_repairs(s.policies, s.payments, s.claims)


def monthly_trends_at_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly mart as it stood at every past month-end close, to explain
    why figures reported then differ from today's."""
    s = _staged(spark, base_dir)
    stamps = [t.select("ingested_at") for t in (s.raw_policies, s.raw_payments, s.raw_claims)]
    last = stamps[0].union(stamps[1]).union(stamps[2]).agg(F.max("ingested_at")).first()[0]
    return comparisons.trends_at_close(s.policies, s.payments, s.raw_claims, last)


def cohort_loss_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss ratios of policies issued in different years at the same policy age, per product."""
    s = _staged(spark, base_dir)
    return comparisons.cohort_loss_ratios(portfolio.policy_history(s.policies), s.payments, s.raw_claims)


# Landing files ---------------------------------------------------------------------

def _landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "landing_csv_lines"), read_table(spark, base_dir, "landing_claim_json")


def check_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each delivered file can be loaded, and if not, why."""
    lines, files = _landing(spark, base_dir)
    return landing.check_landing_files(lines, files)


def read_policies_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed policy rows of the loadable policy CSV files."""
    return landing.read_csv_rows(_landing(spark, base_dir)[0], "policies")


def read_payments_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payment rows of the loadable premium-payment CSV files."""
    return landing.read_csv_rows(_landing(spark, base_dir)[0], "premium_payments")


def read_claims_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed claim rows of the loadable claim JSON files."""
    return landing.read_claim_rows(_landing(spark, base_dir)[1])


def quarantine_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files of two deliveries that can't be loaded, written as file_faults,
    with their sender, problem and first offending line or claim."""
    found = [quarantine.file_faults(*(read_table(spark, base_dir, f"{tables}_{part}") for part in ("csv_lines", "claim_json")))
             .withColumn("delivery", F.lit(delivery))
             for delivery, tables in (("landing", "landing"), ("senders", "sender"))]
    faults = _written(spark, "file_faults", found[0].unionByName(found[1]))
    return quarantine.with_alike(faults).select("delivery", "file_name", "sender", "kind", "problem", "place",
                                                "offender", "n_alike")


# Loads and exports -------------------------------------------------------------------

def _raw_tables(spark: SparkSession, base_dir: str, label: str) -> Database:
    """A fresh database whose raw tables are, to begin with, the folder's."""
    db = Database.fresh(spark, label)
    db.adopt({n: f"{base_dir.rstrip('/')}/{n}.parquet" for n in loads.RAW_TABLES})
    return db


def ingest_raw_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer the folder's two deliveries to the raw tables in turn, each loaded
    whole or not at all; per delivery and raw table, whether it was loaded and
    the table's row count after its turn."""
    db, rows = _raw_tables(spark, base_dir, "ingest"), []
    for delivery in ("landing", "reload"):
        lines, files = (read_table(spark, base_dir, f"{delivery}_{part}") for part in ("csv_lines", "claim_json"))
        try:
            counts, loaded = loads.ingest_raw_files(db, lines, files), True
        except loads.BadLandingFiles as refused:
            log.warning("delivery %s refused: %s", delivery, refused)
            counts, loaded = loads.raw_counts(db), False
        rows += [(delivery, name, loaded, n) for name, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "delivery string, table_name string, loaded boolean, n bigint")


def append_raw_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the loadable landing files to the folder's raw tables and
    quarantine the rest; counts after the run."""
    lines, files = _landing(spark, base_dir)
    counts = loads.append_raw_batch(_raw_tables(spark, base_dir, "append"), lines, files)
    return loads.counts_frame(spark, counts)


def apply_batch_to_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the loadable landing files, bring both marts up to date, and
    return each month whose figures the batch changed, before and after."""
    lines, files = _landing(spark, base_dir)
    return pipeline.apply_batch(_raw_tables(spark, base_dir, "apply"), lines, files)


def withdraw_faulty_load(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2026, 6, 30),
                         last: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Take the rows loaded on the days ``first`` to ``last`` (UTC) back out of
    the raw tables, bring both marts up to date, and return each month whose
    figures changed, before and after."""
    midnight = lambda day: dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return pipeline.withdraw_load(_raw_tables(spark, base_dir, "withdraw"), midnight(first), midnight(last + dt.timedelta(1)))


def export_policies_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write raw policies as CSV files and return them as read back."""
    from ratioflow.schemas import RAW_POLICIES
    from pyspark.sql import types as T

    schema = T.StructType([f for f in RAW_POLICIES.fields if f.name != "ingested_at"])
    out = f"{shared_dir(spark)}/ratioflow/exports/policies-csv-{new_run_id()}"
    files.write_csv(read_table(spark, base_dir, "raw_policies").select(*schema.fieldNames()), out)
    return files.read_csv(spark, out, schema)


def export_claims_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write raw claims as JSON array files and return them as read back."""
    cols = ["claim_id", "policy_id", "loss_date", "reported_date", "paid_amount", "cause"]
    out = f"{shared_dir(spark)}/ratioflow/exports/claims-json-{new_run_id()}"
    files.write_json_arrays(read_table(spark, base_dir, "raw_claims").select(*cols), out)
    return files.read_claim_json_files(spark, out).select(*cols)


# Synthetic data -----------------------------------------------------------------------

# Seed of the synthetic data and the run date of the delivered history.
SYNTH_SEED = 7
AS_OF = dt.date(2026, 6, 30)


def synth_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many synthetic policies as the folder's raw policy table has rows."""
    n = read_table(spark, base_dir, "raw_policies").count()
    return generate.generate_policies(spark, n, SYNTH_SEED, AS_OF)


def synth_payment_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic monthly instalments of every raw policy up to the run date."""
    return generate.payment_schedules(read_table(spark, base_dir, "raw_policies"), SYNTH_SEED, AS_OF)


def synth_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """One synthetic claim for each of exactly a tenth of the raw policy ids."""
    return generate.generate_claims(read_table(spark, base_dir, "raw_policies"), SYNTH_SEED, AS_OF)


def inject_payment_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payments with amounts negated, nulled and rows duplicated at 1% each."""
    return generate.inject_payment_faults(read_table(spark, base_dir, "raw_premium_payments"), SYNTH_SEED)


def inject_claim_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw claims with amounts negated, losses moved before issue and policies
    made unknown at set rates."""
    return generate.inject_claim_faults(read_table(spark, base_dir, "raw_claims"),
                                        read_table(spark, base_dir, "raw_policies"), SYNTH_SEED)


def generate_raw_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """A synthetic delivery the size of the folder's raw policy table, written
    as policy and payment CSV files and claim JSON array files; rows per
    dataset as read back from the files."""
    n = read_table(spark, base_dir, "raw_policies").count()
    out = f"{shared_dir(spark)}/ratioflow/deliveries/synthetic-{new_run_id()}"
    counts = delivery.write_delivery(spark, out, n, SYNTH_SEED, AS_OF)
    return spark.createDataFrame(sorted(counts.items()), "dataset string, n_rows bigint")


# Further reports -------------------------------------------------------------------------

def late_loaded_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment month, clean payments loaded more than 30 days late."""
    return audits.late_loaded_payments(_staged(spark, base_dir).payments)


def policy_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged policies by status and product."""
    return analytics.policy_status_mix(_staged(spark, base_dir).policies)


def claim_load_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reported month, clean claims loaded more than 30 days after being reported."""
    return audits.claim_load_lag(_staged(spark, base_dir).claims)
