"""Staging, marts and reports against the same rules written over plain Python rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratioflow.plans import jobs
from tests.compare import norm
from tests.conftest import data_dir

CENT = Decimal("0.01")


def ratio(claims, premiums):
    return (claims / premiums).quantize(Decimal("0.0001"), ROUND_HALF_UP) if premiums else None


def title(text):
    return text and re.sub(r"[^\W_]+", lambda m: m[0][:1].upper() + m[0][1:].lower(), text)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def book(spark, request):
    """The folder and its staged rows and totals, computed without Spark's operators."""
    base = data_dir(request.param)
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]
    policies = {tuple({**r, "state": r["state"] and r["state"].upper(), "status": title(r["status"])}.items())
                for r in read("raw_policies")}
    policies = [dict(p) for p in policies]
    issued = defaultdict(list)
    for p in policies:
        if p["policy_id"] is not None:
            issued[p["policy_id"]].append(p["issue_date"])
    payments = read("raw_premium_payments")
    for p in payments:
        p["dq_issue"] = ("missing_amount" if p["amount"] is None else "negative_amount" if p["amount"] < 0
                         else "missing_payment_date" if p["payment_date"] is None else None)
    claims = []
    for c in read("raw_claims"):
        for issue in issued.get(c["policy_id"]) or ["unknown"]:
            early = issue not in (None, "unknown") and c["loss_date"] is not None and c["loss_date"] < issue
            claims.append({**c, "dq_issue": "missing_paid_amount" if c["paid_amount"] is None
                           else "negative_paid_amount" if c["paid_amount"] < 0
                           else "unknown_policy_id" if issue == "unknown" else "loss_before_issue" if early else None})
    book = {"base": base, "policies": policies, "payments": payments, "claims": claims}
    for side, rows, amount, day in (("premiums", payments, "amount", "payment_date"),
                                    ("losses", claims, "paid_amount", "reported_date")):
        by_policy, by_month = defaultdict(lambda: [0, Decimal(0)]), defaultdict(Decimal)
        for r in rows:
            if r["dq_issue"] is None:
                by_policy[r["policy_id"]][0] += 1
                by_policy[r["policy_id"]][1] += r[amount]
                by_month[r[day] and r[day].replace(day=1)] += r[amount]
        book[side], book[side + "_by_month"] = by_policy, by_month
    return book


def same(df, expected, columns=None):
    columns = columns or df.columns
    rows = lambda found: Counter(tuple(norm(r[c]) for c in columns) for r in found)
    assert rows(df.select(*columns).collect()) == rows(expected)


def mart_rows(book):
    rows = []
    for p in book["policies"]:
        known = p["policy_id"] is not None
        n_paid, premiums = book["premiums"].get(p["policy_id"], (0, Decimal(0))) if known else (0, Decimal(0))
        n_claims, claims = book["losses"].get(p["policy_id"], (0, Decimal(0))) if known else (0, Decimal(0))
        rows.append({**p, "total_premiums": premiums, "n_payments": n_paid, "total_claims": claims,
                     "n_claims": n_claims, "loss_ratio": ratio(claims, premiums)})
    return rows


def month_rows(book):
    premiums, claims = book["premiums_by_month"], book["losses_by_month"]
    return [{"month": m, "premiums": premiums.get(m, Decimal(0)), "claims": claims.get(m, Decimal(0)),
             "loss_ratio": ratio(claims.get(m, Decimal(0)), premiums.get(m, Decimal(0)))} for m in {*premiums, *claims}]


def test_staging(spark, book):
    same(jobs.stage_policies(spark, book["base"]), book["policies"])
    same(jobs.stage_premium_payments(spark, book["base"]), book["payments"])
    same(jobs.stage_claims(spark, book["base"]), book["claims"])


def test_marts(spark, book):
    same(jobs.mart_policy_performance(spark, book["base"]), mart_rows(book))
    same(jobs.mart_monthly_trends(spark, book["base"]), month_rows(book))


def test_reports(spark, book):
    base = book["base"]
    issues = Counter((name, r["dq_issue"]) for name, rows in (("premiums", book["payments"]), ("claims", book["claims"]))
                     for r in rows if r["dq_issue"])
    same(jobs.dq_summary(spark, base), [{"dataset": d, "dq_issue": i, "n": n} for (d, i), n in issues.items()])
    assert jobs.mart_row_count(spark, base).first()[0] == len(book["policies"])
    latest = sorted(month_rows(book), key=lambda r: (r["month"] is None, r["month"] or dt.date.min), reverse=True)[:12]
    same(jobs.latest_months(spark, base), latest)
    ratios = sorted((r["loss_ratio"] for r in mart_rows(book) if r["loss_ratio"] is not None), reverse=True)
    assert [r.loss_ratio for r in jobs.top_loss_ratios(spark, base).collect()][:len(ratios)] == ratios[:10]


def test_roll_ups(spark, book):
    base, segments, holders = book["base"], defaultdict(lambda: [Decimal(0), Decimal(0)]), defaultdict(Decimal)
    for r in mart_rows(book):
        segments[r["state"], r["product"]][0] += r["total_premiums"]
        segments[r["state"], r["product"]][1] += r["total_claims"]
    same(jobs.loss_ratio_by_state_product(spark, base),
         [{"state": s, "product": p, "loss_ratio": ratio(c, m)} for (s, p), (m, c) in segments.items()],
         ["state", "product", "loss_ratio"])
    known = {p["policy_id"] for p in book["policies"]} - {None}
    orphans = {k: v for k, v in book["premiums"].items() if k not in known}
    found = {r.policy_id: r.total_amount for r in jobs.orphan_payments(spark, base).collect()}
    assert found == {k: v[1] for k, v in orphans.items()}
    repairs = jobs.orphan_key_repairs(spark, base).where("dataset = 'premiums'").collect()
    plain = lambda key: key.strip().lower()
    alike = defaultdict(set)
    for key in known:
        alike[plain(key)].add(key)
    assert {(r.policy_id, r.n_rows, r.amount, r.n_candidates, r.matched_policy_id) for r in repairs} == {
        (k, n, amount, len(alike[plain(k)]), *(alike[plain(k)] if len(alike[plain(k)]) == 1 else [None]))
        for k, (n, amount) in orphans.items() if k is not None}


def test_premium_collection_gap(spark, book):
    run, expected = dt.date(2026, 6, 30), []
    received = defaultdict(lambda: [0, Decimal(0)])
    for p in book["payments"]:
        if p["dq_issue"] is None and p["payment_date"] < run:
            received[p["policy_id"]][0] += 1
            received[p["policy_id"]][1] += p["amount"]
    for key in {p["policy_id"] for p in book["policies"]} - {None}:
        versions = [(p["ingested_at"], p["issue_date"], p["annual_premium"]) for p in book["policies"]
                    if p["policy_id"] == key and p["issue_date"] and p["annual_premium"] is not None]
        n, amount = received[key]
        row = {"policy_id": key, "issue_date": None, "annual_premium": None, "n_expected": None, "gap_amount": None,
               "n_received": n, "received_amount": amount}
        if versions:
            _, issue, premium = max(versions)
            due = sum(1 for i in range(200) if issue + dt.timedelta(30 * i) < run)
            row |= {"issue_date": issue, "annual_premium": premium, "n_expected": due,
                    "gap_amount": due * (premium / 12).quantize(CENT, ROUND_HALF_UP) - amount}
        expected.append(row)
    same(jobs.premium_collection_gap(spark, book["base"]), expected, list(expected[0]))


def test_history_and_lapses(spark, book):
    loads = defaultdict(lambda: defaultdict(list))
    state = ["issue_date", "state", "product", "face_amount", "annual_premium", "policyholder_id", "status"]
    for p in book["policies"]:
        if p["policy_id"] is not None:
            loads[p["policy_id"]][p["ingested_at"]].append(p)
    history, in_force, lapsed = [], Counter(), Counter()
    months = {at.date().replace(day=1) for versions in loads.values() for at in versions}
    for key, versions in loads.items():
        periods = []
        for at in sorted(versions):
            first = min((tuple((p[c] is None, p[c]) if p[c] is not None else (True, 0) for c in state), i)
                        for i, p in enumerate(versions[at]))[1]
            values = {c: versions[at][first][c] for c in state}
            if not periods or any(periods[-1][c] != values[c] for c in state):
                if periods:
                    periods[-1]["valid_to"] = at
                periods.append({"policy_id": key, **values, "valid_from": at, "valid_to": None})
        history += periods
        for month in months:
            earlier = [at for at in versions if at.date() < month]
            if earlier and any(p["status"] == "Inforce" for p in versions[max(earlier)]):
                in_force[month] += 1
                lapsed[month] += any(p["status"] in ("Lapsed", "Surrendered") for at, own in versions.items()
                                     if at.date().replace(day=1) == month for p in own)
    same(jobs.policy_history(spark, book["base"]), [{**p, "is_current": p["valid_to"] is None} for p in history])
    same(jobs.lapse_rate_by_month(spark, book["base"]),
         [{"month": m, "n_in_force": in_force[m], "n_lapsed": lapsed[m],
           "lapse_rate": ratio(Decimal(lapsed[m]), Decimal(in_force[m]))} for m in months])


def test_claim_totals_per_policy(spark, book):
    same(jobs.claims_by_policy(spark, book["base"]),
         [{"policy_id": k, "total_claims": paid, "n_claims": n} for k, (n, paid) in book["losses"].items()])


def test_ultimate_claims(spark, book):
    """The projection over a month-by-age triangle that is filled in whole."""
    number = lambda day: day.year * 12 + day.month - 1
    paid, count = defaultdict(lambda: defaultdict(Decimal)), Counter()
    for c in book["claims"]:
        if c["dq_issue"] is None and c["loss_date"] and c["reported_date"]:
            reported = number(c["reported_date"])
            lost = min(number(c["loss_date"]), reported)
            paid[lost][reported - lost] += c["paid_amount"]
            count[lost] += 1
    last, first = max(m + age for m, ages in paid.items() for age in ages), min(paid)
    by_age = lambda m, k: sum(v for age, v in paid[m].items() if age <= k)
    growth = []
    for k in range(last - first):
        old = [m for m in paid if m + k + 1 <= last]
        base = sum(by_age(m, k) for m in old)
        growth.append(sum(by_age(m, k + 1) for m in old) / base if base else Decimal(1))
    found = {number(r.loss_month): r for r in jobs.ultimate_claims_by_loss_month(spark, book["base"]).collect()}
    assert set(found) == set(count)
    for m, r in found.items():
        factor, total = math.prod(growth[last - m:], start=Decimal(1)), sum(paid[m].values())
        assert (r.n_claims, r.reported_claims) == (count[m], total)
        assert r.development_factor == pytest.approx(float(factor), rel=1e-9)
        assert r.ultimate_claims == pytest.approx(float(factor * total), rel=1e-9)
