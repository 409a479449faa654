"""Laws of the synthetic generators and fault injection."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ratioflow.synth import generate

AS_OF = dt.date(2026, 6, 30)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_policies_are_reproducible_and_in_domain(spark):
    a = generate.generate_policies(spark, 2000, 7, AS_OF)
    b = generate.generate_policies(spark, 2000, 7, AS_OF).repartition(5)
    assert bag(a) == bag(b)
    rows = a.collect()
    assert len({r.policy_id for r in rows}) == 2000
    assert all(r.state in generate.STATES and r.product in generate.PRODUCTS for r in rows)
    assert all(AS_OF - dt.timedelta(days=2190) <= r.issue_date <= AS_OF - dt.timedelta(days=30) for r in rows)
    assert all(0.004 * float(r.face_amount) - 0.01 <= float(r.annual_premium) <= 0.02 * float(r.face_amount) + 0.01
               for r in rows)
    share = Counter(r.status for r in rows)["Inforce"] / 2000
    assert abs(share - 0.70) < 0.05


def test_payment_schedule_laws(spark):
    pol = generate.generate_policies(spark, 12000, 11, AS_OF)
    sched = generate.payment_schedules(pol, 11, AS_OF)
    per = (sched.groupBy("policy_id")
           .agg(F.count(F.lit(1)).alias("n"), F.min("instalment").alias("lo"), F.max("instalment").alias("hi"))
           .collect())
    assert all(r.lo == 0 and r.hi == r.n - 1 and r.n <= 48 for r in per)
    assert sched.where(F.col("payment_date") >= F.lit(AS_OF)).count() == 0
    # Policies issued long enough ago keep all k instalments: mean k is near 27.
    old = pol.where(F.col("issue_date") < F.lit(AS_OF - dt.timedelta(days=48 * 30 + 10))).select("policy_id")
    ks = sched.join(old, "policy_id").groupBy("policy_id").count().agg(F.avg("count")).first()[0]
    assert abs(ks - 27) < 0.5 + 0.6  # sampling error of the mean over the older policies
    methods = Counter(r.payment_method for r in sched.select("payment_method").collect())
    total = sum(methods.values())
    assert all(abs(v / total - 1 / 3) < 0.02 for v in methods.values())
    assert bag(sched) == bag(generate.payment_schedules(pol.repartition(7), 11, AS_OF))


def test_sample_exact_picks_exactly_k(spark):
    df = spark.range(50000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("key"))
    a = generate.sample_exact(df, "key", 5000, 3)
    b = generate.sample_exact(df.repartition(9), "key", 5000, 3)
    keys = [r.key for r in a.collect()]
    assert len(keys) == len(set(keys)) == 5000
    assert set(keys) == {r.key for r in b.collect()}


def test_claims_one_per_tenth_of_policies(spark):
    pol = generate.generate_policies(spark, 3000, 5, AS_OF)
    clm = generate.generate_claims(pol, 5, AS_OF)
    rows = clm.join(pol.select("policy_id", "issue_date"), "policy_id").collect()
    assert len(rows) == 300 and len({r.policy_id for r in rows}) == 300
    assert all(r.issue_date <= r.loss_date < AS_OF for r in rows)
    assert all(0 <= (r.reported_date - r.loss_date).days <= 45 for r in rows)


def _payments(spark, n):
    # Made-up payments, with many exact copies of one row.
    return spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("P"), (F.col("id") % 997).cast("string")))
        .alias("policy_id"),
        F.when(F.col("id") % 10 == 0, F.lit(dt.date(2021, 1, 1))).otherwise(F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 700).cast("int")))
        .alias("payment_date"),
        F.when(F.col("id") % 10 == 0, F.lit(5)).otherwise(F.col("id") % 1000 + 1).cast("decimal(18,2)").alias("amount"),
        F.lit("ACH").alias("payment_method"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("ingested_at"))


def test_payment_fault_rates_and_shape(spark):
    src = _payments(spark, 120000)
    out = generate.inject_payment_faults(src, 9)
    n = src.count()
    m = out.count()
    assert n <= m <= 2 * n
    assert abs((m - n) / n - 0.01) < 0.002
    nulls = out.where(F.col("amount").isNull()).count()
    negs = out.where(F.col("amount") < 0).count()
    assert abs(nulls / m - 0.01) < 0.002
    assert abs(negs / m - 0.01 * 0.99) < 0.002
    key = ["policy_id", "payment_date", "ingested_at"]
    assert out.select(*key).subtract(src.select(*key)).count() == 0
    assert bag(out) == bag(generate.inject_payment_faults(src.repartition(13), 9))


def test_faults_in_distinct_rows_need_no_numbering(spark, tmp_path):
    pol = generate.generate_policies(spark, 500, 3, AS_OF)
    pay = generate.payment_schedules(pol, 3, AS_OF).select("policy_id", "payment_date", "amount", "payment_method")
    assert pay.count() == pay.distinct().count()
    pay.write.parquet(f"{tmp_path}/pay")
    pay = spark.read.parquet(f"{tmp_path}/pay")
    faulty = generate.inject_payment_faults(pay, 3, distinct=True)
    assert bag(faulty) == bag(generate.inject_payment_faults(pay, 3))
    assert "Exchange" not in faulty._jdf.queryExecution().executedPlan().toString()
    claims = generate.generate_claims(pol, 3, AS_OF)
    assert bag(generate.inject_claim_faults(claims, pol, 3, distinct=True)) == bag(generate.inject_claim_faults(claims, pol, 3))


def test_claim_fault_rates(spark):
    pol = generate.generate_policies(spark, 1000, 4, AS_OF)
    # Made-up claims on those policies.
    clm = spark.range(110000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("claim_id"),
        F.concat(F.lit("P"), (F.col("id") % 1000 + 100000).cast("string")).alias("policy_id"),
        F.lit(dt.date(2026, 1, 1)).alias("loss_date"), F.lit(dt.date(2026, 1, 5)).alias("reported_date"),
        F.lit(100).cast("decimal(18,2)").alias("paid_amount"), F.lit("Natural").alias("cause"),
        F.lit(dt.datetime(2026, 2, 1)).cast("timestamp").alias("ingested_at"))
    out = generate.inject_claim_faults(clm, pol, 4).join(
        pol.select(F.col("policy_id").alias("_p"), F.col("issue_date")), F.col("policy_id") == F.col("_p"), "left")
    n = out.count()
    assert n == 110000
    assert abs(out.where(F.col("paid_amount") < 0).count() / n - 0.03) < 0.003
    assert abs(out.where(F.col("_p").isNull()).count() / n - 0.02) < 0.003
    moved = out.where(F.col("loss_date") != F.lit(dt.date(2026, 1, 1)))
    assert abs(moved.count() / n - 0.02) < 0.003
    assert moved.where(F.col("_p").isNotNull() & (F.col("loss_date") >= F.col("issue_date"))).count() == 0


def test_sample_exact_edges(spark):
    df = spark.range(300).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("key"))
    assert generate.sample_exact(df, "key", 0, 1).count() == 0
    assert generate.sample_exact(df, "key", 300, 1).count() == 300
    assert generate.sample_exact(df, "key", 1, 1).count() == 1
