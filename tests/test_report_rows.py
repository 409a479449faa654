"""Rows of reports, audits and roll-ups against the same counts over plain Python rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ratioflow.functions import title_case
from ratioflow.plans import jobs
from tests.test_expected_rows import book, mart_rows, month_rows, ratio, same, title

__all__ = ["book"]  # a fixture

ZERO = Decimal(0)


def clean(rows):
    return [r for r in rows if r["dq_issue"] is None]


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def month(day):
    return day and day.replace(day=1)


def total(rows, column):
    return sum((r[column] for r in rows if r[column] is not None), ZERO)


def listed(rows, columns, first, k):
    """The k greatest rows by a column, nulls last; ties in order of the other columns."""
    rows = sorted(rows, key=lambda r: [(r[c] is None, r[c] if r[c] is not None else 0) for c in columns if c != first])
    known = sorted((r for r in rows if r[first] is not None), key=lambda r: r[first], reverse=True)
    return [tuple(r[c] for c in columns) for r in (known + [r for r in rows if r[first] is None])[:k]]


def test_top_lists(spark, book):
    found = jobs.top_paying_policies(spark, book["base"])
    paying = [r for r in mart_rows(book) if r["total_premiums"] > 0]
    assert list(map(tuple, found.collect())) == listed(paying, found.columns, "loss_ratio", 15)
    for job, rows in ((jobs.latest_flagged_payments, book["payments"]), (jobs.latest_flagged_claims, book["claims"])):
        found = job(spark, book["base"])
        flagged = [r for r in rows if r["dq_issue"]]
        assert list(map(tuple, found.collect())) == listed(flagged, found.columns, "ingested_at", 25)


def test_running_totals(spark, book):
    rows, premiums, claims = [], ZERO, ZERO
    for r in sorted((r for r in month_rows(book) if r["month"]), key=lambda r: r["month"]):
        premiums, claims = premiums + r["premiums"], claims + r["claims"]
        rows.append({"month": r["month"], "cum_premiums": premiums, "cum_claims": claims,
                     "cum_loss_ratio": ratio(claims, premiums)})
    same(jobs.cumulative_monthly_loss_ratio(spark, book["base"]), rows)


def test_policyholders(spark, book):
    rows = []
    for holder, own in grouped(book["policies"], lambda p: p["policyholder_id"]).items():
        if holder is not None:
            ids = {p["policy_id"] for p in own} - {None}
            faces = {(p["policy_id"], p["face_amount"]) for p in own}
            premiums, claims = (sum((book[side][i][1] for i in ids if i in book[side]), ZERO) for side in ("premiums", "losses"))
            rows.append({"policyholder_id": holder, "n_policies": len(ids), "total_face": sum((f for _, f in faces if f), ZERO),
                         "total_premiums": premiums, "total_claims": claims, "loss_ratio": ratio(claims, premiums)})
    same(jobs.policyholder_exposure(spark, book["base"]), rows)


def test_claims_by_cause(spark, book):
    by_month = grouped(clean(book["claims"]), lambda c: (c["cause"], month(c["reported_date"])))
    same(jobs.claims_by_cause_month(spark, book["base"]),
         [{"cause": c, "month": m, "n_claims": len(own), "total_paid": total(own, "paid_amount")}
          for (c, m), own in by_month.items()])
    dated = [c for c in clean(book["claims"]) if c["loss_date"] and c["reported_date"]]
    rows = []
    for cause, own in grouped(dated, lambda c: c["cause"]).items():
        days = [(c["reported_date"] - c["loss_date"]).days for c in own]
        rows.append({"cause": cause, "n_claims": len(days), "min_lag_days": min(days), "max_lag_days": max(days),
                     "mean_lag_days": sum(days) / len(days), "n_over_45": sum(d > 45 for d in days)})
    same(jobs.claim_reporting_lag(spark, book["base"]), rows)


def test_premiums_by_method(spark, book):
    groups = grouped(clean(book["payments"]), lambda p: (month(p["payment_date"]), p["payment_method"]))
    same(jobs.premiums_by_method_month(spark, book["base"]),
         [{"month": m, "payment_method": how, "n_payments": len(own), "premiums": total(own, "amount")}
          for (m, how), own in groups.items()])


def test_reconciliation(spark, book):
    known = {p["policy_id"] for p in book["policies"]} - {None}
    premiums, claims = total(clean(book["payments"]), "amount"), total(clean(book["claims"]), "paid_amount")
    same(jobs.mart_reconciliation(spark, book["base"]), [{
        "clean_premiums": premiums, "monthly_premiums": premiums, "mart_premiums": total(mart_rows(book), "total_premiums"),
        "orphan_premiums": total([p for p in clean(book["payments"]) if p["policy_id"] not in known], "amount"),
        "clean_claims": claims, "monthly_claims": claims, "mart_claims": total(mart_rows(book), "total_claims")}])


def test_versions_and_early_payments(spark, book):
    versions = grouped([p for p in book["policies"] if p["policy_id"] is not None], lambda p: p["policy_id"])
    some = lambda own, column: {p[column] for p in own} - {None}
    same(jobs.policy_conflicting_versions(spark, book["base"]),
         [{"policy_id": key, "n_versions": len(own), "n_issue_dates": len(some(own, "issue_date")),
           "n_statuses": len(some(own, "status")), "first_ingested_at": min(some(own, "ingested_at")),
           "last_ingested_at": max(some(own, "ingested_at"))} for key, own in versions.items() if len(own) > 1])
    paid, rows = grouped(clean(book["payments"]), lambda p: p["policy_id"]), []
    for key, own in versions.items():
        for issue in some(own, "issue_date"):
            early = [p for p in paid.get(key, []) if p["payment_date"] < issue]
            if early:
                rows.append({"policy_id": key, "issue_date": issue, "n_payments": len(early), "amount": total(early, "amount"),
                             "earliest_payment_date": min(p["payment_date"] for p in early)})
    same(jobs.payments_before_issue(spark, book["base"]), rows)


def test_loads(spark, book):
    rows = []
    for name, staged in (("premiums", book["payments"]), ("claims", book["claims"])):
        for at, own in grouped(staged, lambda r: r["ingested_at"]).items():
            rows.append({"dataset": name, "ingested_at": at, "n_rows": len(own), "n_flagged": len(own) - len(clean(own)),
                         "n_clean": len(clean(own))})
    same(jobs.dq_by_load(spark, book["base"]), rows)
    same(jobs.staging_row_counts(spark, book["base"]),
         [{"table_name": name, "n": len(book[part])} for name, part in (
             ("stg_policies", "policies"), ("stg_premium_payments", "payments"), ("stg_claims", "claims"))])
    for job, part, day, amount, count in ((jobs.late_loaded_payments, "payments", "payment_date", "amount", "n_payments"),
                                          (jobs.claim_load_lag, "claims", "reported_date", "paid_amount", "n_claims")):
        rows = []
        for first, own in grouped(clean(book[part]), lambda r: month(r[day])).items():
            lags = [(r["ingested_at"].date() - r[day]).days if r[day] else None for r in own]
            late = [r for r, lag in zip(own, lags) if lag is not None and lag > 30]
            rows.append({"month": first, count: len(own), "n_late": len(late), "late_amount": total(late, amount),
                         "max_load_lag_days": max((lag for lag in lags if lag is not None), default=None)})
        same(job(spark, book["base"]), rows)


def test_statuses(spark, book):
    raw = spark.read.parquet(f"{book['base']}/raw_policies.parquet").select("status").collect()
    same(jobs.status_title_case_map(spark, book["base"]),
         [{"raw_status": s, "staged_status": title(s), "n_rows": len(own)} for s, own in grouped(raw, lambda r: r.status).items()])
    rows = [{"status": s, "product": p, "n_rows": len(own), "n_policies": len({r["policy_id"] for r in own} - {None}),
             "total_face": total(own, "face_amount")}
            for (s, p), own in grouped(book["policies"], lambda r: (r["status"], r["product"])).items()]
    same(jobs.policy_status_mix(spark, book["base"]), rows)


def test_title_case_twice_changes_nothing(spark):
    texts = {"paid-up": "Paid-Up", "RÉINSTATED x2Y": "Réinstated X2y", "ßx": "ßx", "ŉAB": "ŉab", "xİAB": "Xİab", "ǆA": "Ǆa",
             "": "", None: None}
    once = spark.createDataFrame([(t,) for t in texts], "t string").select("t", title_case(F.col("t")).alias("once"))
    found = once.select("t", "once", title_case(F.col("once")).alias("twice")).collect()
    assert {r.t: r.once for r in found} == texts
    assert all(r.once == r.twice for r in found)


def test_payment_schedules_name_their_policy(spark, book):
    found = jobs.synth_payment_schedules(spark, book["base"])
    assert found.columns == ["policy_id", "issue_date", "annual_premium", "instalment", "payment_date", "amount",
                             "payment_method"]
    schedules = grouped(found.collect(), lambda r: (r.policy_id, r.issue_date, r.annual_premium))
    triples = {(p["policy_id"], p["issue_date"], p["annual_premium"]) for p in book["policies"]}
    until = dt.date(2026, 6, 30)
    assert {t for t in triples if None not in t and t[1] < until - dt.timedelta(3)} <= schedules.keys() <= triples
    for (_, issue, premium), own in schedules.items():
        own.sort(key=lambda r: r.instalment)
        assert [r.instalment for r in own] == list(range(len(own))) and len(own) <= 48
        assert all(abs((r.payment_date - issue).days - 30 * r.instalment) <= 3 and r.payment_date < until
                   and abs(12 * r.amount - premium) <= Decimal("0.06") for r in own)
