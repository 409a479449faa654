"""Approximate aggregates stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from ratioflow.plans import jobs
from ratioflow.plans.staged import Staged
from ratioflow.operators.quality import clean
from tests.conftest import data_dir


def test_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    approx = {r.cause: r for r in jobs.approx_claim_severity_quantiles(spark, base).collect()}
    values = {}
    for r in clean(Staged.from_dir(spark, base).claims).select("cause", "paid_amount").collect():
        values.setdefault(r.cause, []).append(r.paid_amount)
    assert set(approx) == set(values)
    for cause, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[cause].n_claims == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(approx[cause], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_payers_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {r.month: r for r in jobs.approx_paying_policies_by_month(spark, base).collect()}
    exact = (clean(Staged.from_dir(spark, base).payments)
             .groupBy(F.trunc("payment_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("policy_id").alias("d")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.month]
        assert a.n_payments == r.n
        assert abs(a.approx_policies - r.d) <= 0.05 * r.d
