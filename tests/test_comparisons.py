"""Marts at past closes and loss ratios by policy age, against plain Python rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ratioflow.operators import comparisons
from ratioflow.plans import jobs
from tests.test_expected_rows import book, ratio, same

__all__ = ["book"]  # a fixture


def next_month(day):
    return (day.replace(day=1) + dt.timedelta(31)).replace(day=1)


def raw_rows(spark, book, name):
    return [r.asDict() for r in spark.read.parquet(f"{book['base']}/{name}.parquet").collect()]


def test_every_close_is_the_mart_over_rows_loaded_before_it(spark, book):
    claims = [c for c in raw_rows(spark, book, "raw_claims") if c["paid_amount"] is not None and c["paid_amount"] >= 0]
    stamps = [r["ingested_at"] for name in ("raw_policies", "raw_premium_payments", "raw_claims")
              for r in raw_rows(spark, book, name)]
    versions = defaultdict(list)
    for p in book["policies"]:
        versions[p["policy_id"]].append(p)
    versions.pop(None, None)
    close, expected = next_month(min(stamps).date()), []
    while close <= next_month(max(stamps).date()):
        at, months = dt.datetime(close.year, close.month, 1), defaultdict(lambda: [Decimal(0), Decimal(0)])
        for p in book["payments"]:
            if p["dq_issue"] is None and p["ingested_at"] < at:
                months[p["payment_date"].replace(day=1)][0] += p["amount"]
        for c in claims:
            for p in versions.get(c["policy_id"], []) if c["ingested_at"] < at else []:
                late = not (p["issue_date"] and c["loss_date"]) or c["loss_date"] >= p["issue_date"]
                if p["ingested_at"] < at and late:
                    months[c["reported_date"] and c["reported_date"].replace(day=1)][1] += c["paid_amount"]
        expected += [{"close_date": close, "month": m, "premiums": premium, "claims": claim, "loss_ratio": ratio(claim, premium)}
                     for m, (premium, claim) in months.items()]
        close = next_month(close)
    same(jobs.monthly_trends_at_close(spark, book["base"]), expected)


def test_cohorts(spark, book):
    issued = {r.policy_id: r for r in jobs.policy_history(spark, book["base"]).where("is_current").collect() if r.issue_date}

    def age(day, issue):
        """Anniversaries passed, counted one by one, and one more."""
        year = 1
        while True:
            try:
                anniversary = issue.replace(year=issue.year + year)
            except ValueError:
                anniversary = dt.date(issue.year + year, 2, 28)
            if day < anniversary:
                return year
            year += 1

    cells = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for p in book["payments"]:
        if p["dq_issue"] is None and p["policy_id"] in issued:
            policy = issued[p["policy_id"]]
            cells[policy.product, policy.issue_date.year, age(p["payment_date"], policy.issue_date)][0] += p["amount"]
    for c in raw_rows(spark, book, "raw_claims"):
        policy = issued.get(c["policy_id"])
        if policy and c["paid_amount"] is not None and c["paid_amount"] >= 0 and c["loss_date"] and c["loss_date"] >= policy.issue_date:
            cells[policy.product, policy.issue_date.year, age(c["loss_date"], policy.issue_date)][1] += c["paid_amount"]
    expected = []
    for (product, year, n), (premium, claim) in cells.items():
        earlier = [v for (p, y, k), v in cells.items() if (p, y) == (product, year) and k <= n]
        expected.append({"product": product, "issue_year": year, "policy_year": n, "premiums": premium, "claims": claim,
                         "loss_ratio": ratio(claim, premium),
                         "cumulative_loss_ratio": ratio(sum(c for _, c in earlier), sum(p for p, _ in earlier))})
    same(jobs.cohort_loss_ratios(spark, book["base"]), expected)


@pytest.mark.parametrize("issued, day, year", [
    ("2020-02-29", "2021-02-27", 1), ("2020-02-29", "2021-02-28", 2), ("2020-02-29", "2024-02-28", 4),
    ("2020-02-29", "2024-02-29", 5), ("2020-05-10", "2019-01-01", 1), ("2020-05-10", "2020-05-10", 1)])
def test_anniversaries(spark, issued, day, year):
    dates = spark.sql(f"SELECT DATE'{issued}' AS issued, DATE'{day}' AS day")
    assert dates.select(comparisons.policy_year(dates.day, dates.issued)).first()[0] == year


def test_no_rows_have_no_closes(spark, book):
    tables = [spark.read.parquet(f"{book['base']}/{name}.parquet").limit(0)
              for name in ("raw_policies", "raw_premium_payments", "raw_claims")]
    payments = tables[1].selectExpr("*", "CAST(NULL AS STRING) AS dq_issue")
    assert comparisons.trends_at_close(tables[0], payments, tables[2], None).collect() == []
