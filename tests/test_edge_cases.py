"""Hand-worked cases for staging and both marts: rule order, zero and NULL
handling, exact rounding, policy versions, orphans and the NULL month."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ratioflow.operators import marts, reports, staging
from ratioflow.schemas import RAW_CLAIMS, RAW_POLICIES, RAW_PREMIUM_PAYMENTS

d = dt.date
AT = dt.datetime(2024, 1, 1)


def policies(spark, extra=()):
    rows = [
        ("P1", d(2020, 1, 10), "ca", "inforce"),
        ("P1", d(2020, 1, 10), "CA", "INFORCE"),
        ("P2", d(2020, 2, 1), "TX", "paid-up"),
        ("P3", d(2020, 3, 1), "NY", "Lapsed"),
        ("P4", d(2020, 1, 1), "WA", "Inforce"),
        *extra,
    ]
    return spark.createDataFrame([(p, i, s, "UL", D("100.00"), D("10.00"), "H1", st, AT) for p, i, s, st in rows],
                                 RAW_POLICIES)


def payments(spark):
    rows = [
        ("P1", d(2020, 1, 8), D("16.00")),
        ("P1", d(2020, 1, 8), D("16.00")),
        ("P1", d(2020, 2, 10), None),
        ("P1", None, D("-5.00")),
        ("P1", None, D("5.00")),
        ("P2", d(2020, 2, 15), D("0.00")),
        ("P4", d(2020, 3, 5), D("20000.01")),
        ("P9", d(2020, 5, 1), D("50.00")),
    ]
    return spark.createDataFrame([(p, dt_, a, "ACH", AT) for p, dt_, a in rows], RAW_PREMIUM_PAYMENTS)


def claims(spark):
    rows = [
        ("C1", "P1", d(2020, 1, 10), d(2020, 1, 20), D("1.00")),
        ("C2", "P1", d(2020, 1, 9), d(2020, 1, 20), D("10.00")),
        ("C3", "P9", d(2020, 2, 1), d(2020, 2, 2), D("-1.00")),
        ("C4", "P9", d(2020, 2, 1), d(2020, 2, 2), D("7.00")),
        ("C5", None, d(2020, 2, 1), d(2020, 2, 2), D("7.00")),
        ("C6", "P2", d(2020, 2, 5), d(2020, 2, 6), None),
        ("C7", "P2", None, None, D("40.00")),
        ("C8", "P4", d(2020, 3, 20), d(2020, 3, 25), D("1.00")),
        ("C9", "P2", d(2020, 5, 30), d(2020, 6, 2), D("60.00")),
    ]
    return spark.createDataFrame([(c, p, l, r, a, "Natural", AT) for c, p, l, r, a in rows], RAW_CLAIMS)


def test_stage_policies_normalises_and_merges(spark):
    got = sorted((r.policy_id, r.state, r.status) for r in staging.stage_policies(policies(spark)).collect())
    assert got == [("P1", "CA", "Inforce"), ("P2", "TX", "Paid-Up"), ("P3", "NY", "Lapsed"), ("P4", "WA", "Inforce")]


def test_payment_rules_in_order(spark):
    got = [r.dq_issue for r in staging.stage_payments(payments(spark)).collect()]
    assert got == [None, None, "missing_amount", "negative_amount", "missing_payment_date", None, None, None]


def test_claim_rules_in_order(spark):
    stg = staging.stage_claims(claims(spark), staging.stage_policies(policies(spark)))
    got = {r.claim_id: r.dq_issue for r in stg.collect()}
    assert got == {"C1": None, "C2": "loss_before_issue", "C3": "negative_paid_amount", "C4": "unknown_policy_id",
                   "C5": "unknown_policy_id", "C6": "missing_paid_amount", "C7": None, "C8": None, "C9": None}


def _marts(spark, pol):
    stg_pol = staging.stage_policies(pol)
    stg_pay = staging.stage_payments(payments(spark))
    stg_clm = staging.stage_claims(claims(spark), stg_pol)
    return marts.policy_performance(stg_pol, stg_pay, stg_clm), marts.monthly_trends(stg_pay, stg_clm)


def test_policy_mart(spark):
    mart, _ = _marts(spark, policies(spark))
    got = {r.policy_id: (r.total_premiums, r.n_payments, r.total_claims, r.n_claims, r.loss_ratio)
           for r in mart.collect()}
    assert got == {
        "P1": (D("32.00"), 2, D("1.00"), 1, D("0.0313")),
        "P2": (D("0.00"), 1, D("100.00"), 2, None),
        "P3": (D("0.00"), 0, D("0.00"), 0, None),
        "P4": (D("20000.01"), 1, D("1.00"), 1, D("0.0000")),
    }


def test_monthly_mart_and_latest_months(spark):
    _, monthly = _marts(spark, policies(spark))
    got = [(r.month, r.premiums, r.claims, r.loss_ratio) for r in monthly.collect()]
    assert got == [
        (d(2020, 1, 1), D("32.00"), D("1.00"), D("0.0313")),
        (d(2020, 2, 1), D("0.00"), D("0.00"), None),
        (d(2020, 3, 1), D("20000.01"), D("1.00"), D("0.0000")),
        (d(2020, 5, 1), D("50.00"), D("0.00"), D("0.0000")),
        (d(2020, 6, 1), D("0.00"), D("60.00"), None),
        (None, D("0.00"), D("40.00"), None),
    ]
    latest = [r.month for r in reports.latest_months(monthly, 12).collect()]
    assert latest == [None, d(2020, 6, 1), d(2020, 5, 1), d(2020, 3, 1), d(2020, 2, 1), d(2020, 1, 1)]


def test_conflicting_versions_double_claims(spark):
    pol = policies(spark, extra=[("P1", d(2020, 1, 5), "CA", "Inforce")])
    stg_clm = staging.stage_claims(claims(spark), staging.stage_policies(pol))
    assert stg_clm.count() == 11
    c1 = sorted(str(r.dq_issue) for r in stg_clm.where(F.col("claim_id") == "C1").collect())
    c2 = sorted(str(r.dq_issue) for r in stg_clm.where(F.col("claim_id") == "C2").collect())
    assert c1 == ["None", "None"] and c2 == ["None", "loss_before_issue"]
    mart, _ = _marts(spark, pol)
    p1 = [(r.total_premiums, r.n_payments, r.total_claims, r.n_claims, r.loss_ratio)
          for r in mart.where(F.col("policy_id") == "P1").collect()]
    assert p1 == [(D("32.00"), 2, D("12.00"), 3, D("0.3750"))] * 2


def test_empty_inputs(spark):
    pol = spark.createDataFrame([], RAW_POLICIES)
    pay = spark.createDataFrame([], RAW_PREMIUM_PAYMENTS)
    clm = spark.createDataFrame([], RAW_CLAIMS)
    stg_pol = staging.stage_policies(pol)
    stg_pay = staging.stage_payments(pay)
    stg_clm = staging.stage_claims(clm, stg_pol)
    assert marts.policy_performance(stg_pol, stg_pay, stg_clm).count() == 0
    assert marts.monthly_trends(stg_pay, stg_clm).count() == 0
    assert reports.dq_summary({"claims": stg_clm, "premiums": stg_pay}).count() == 0
    counts = reports.row_counts({"raw_policies": pol, "raw_premium_payments": pay, "raw_claims": clm}).collect()
    assert [(r.table_name, r.n) for r in counts] == [("raw_claims", 0), ("raw_policies", 0), ("raw_premium_payments", 0)]


def test_loss_ratio_rounds_once(spark):
    from ratioflow.functions import loss_ratio

    df = spark.createDataFrame([(D("1.00"), D("20000.01")), (D("1.00"), D("20000.00")), (D("2.00"), D("3.00")),
                                (D("5.00"), D("0.00")), (D("5.00"), None)], "c decimal(28,2), p decimal(28,2)")
    got = [r[0] for r in df.select(loss_ratio(F.col("c"), F.col("p"))).collect()]
    assert got == [D("0.0000"), D("0.0001"), D("0.6667"), None, None]
