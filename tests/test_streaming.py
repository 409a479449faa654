"""Streaming jobs on small made-up arrivals: stopped after the first arrival
and restarted from the checkpoint, they end with the batch result."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

from ratioflow.operators import marts, reports, staging
from ratioflow.plans.database import Database
from ratioflow.schemas import RAW_CLAIMS, RAW_POLICIES, RAW_PREMIUM_PAYMENTS
from ratioflow.streaming import jobs as sj

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 6, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _data(spark):
    pol = spark.createDataFrame([
        ("P1", dt.date(2020, 1, 10), "ca", "UL", D("1.00"), D("1.00"), "H", "inforce", T1),
        ("P1", dt.date(2020, 1, 5), "CA", "UL", D("1.00"), D("1.00"), "H", "Inforce", T2),
        ("P2", dt.date(2020, 2, 1), "TX", "UL", D("1.00"), D("1.00"), "H", "Lapsed", T1),
    ], RAW_POLICIES)
    pay = [
        [("P1", dt.date(2020, 1, 8), D("16.00"), "ACH", T1), ("P1", dt.date(2020, 1, 8), D("16.00"), "ACH", T1),
         ("P2", None, D("5.00"), "ACH", T1), ("P9", dt.date(2020, 5, 1), D("50.00"), None, T1)],
        # A late row for an earlier month, and a reversal.
        [("P1", dt.date(2020, 1, 20), D("4.00"), "Card", T2), ("P2", dt.date(2020, 2, 3), D("-3.00"), "ACH", T2)],
    ]
    clm = [
        [("C1", "P1", dt.date(2020, 1, 10), dt.date(2020, 1, 20), D("1.00"), "Natural", T1),
         ("C2", None, dt.date(2020, 2, 1), None, D("7.00"), "Other", T1)],
        [("C3", "P1", dt.date(2020, 1, 7), dt.date(2020, 3, 2), D("9.00"), "Natural", T2),
         ("C4", "P2", None, None, D("2.00"), None, T2)],
    ]
    return pol, pay, clm


def _arrive(spark, root, rows, schema, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"arrival-{i}"))


def test_stage_and_aggregate_streams_restart_exactly(spark, tmp_path):
    pol, pay, clm = _data(spark)
    stg_pol = staging.stage_policies(pol)
    pay_dir, clm_dir = str(tmp_path / "pay"), str(tmp_path / "clm")
    db = Database.fresh(spark, "db")

    def run_all():
        p = sj.read_stream(spark, pay_dir, RAW_PREMIUM_PAYMENTS)
        c = sj.read_stream(spark, clm_dir, RAW_CLAIMS)
        queries = [
            sj.start_stage_payments(p, str(tmp_path / "stg_pay"), str(tmp_path / "ck1"), available_now=True),
            sj.start_stage_claims(c, stg_pol, str(tmp_path / "stg_clm"), str(tmp_path / "ck2"), available_now=True),
            sj.start_snapshots(sj.monthly_updates(p, c, stg_pol), db, "mart_monthly_trends", str(tmp_path / "ck3"),
                               sj.monthly_mart_columns, available_now=True),
            sj.start_snapshots(sj.issue_updates(p, c, stg_pol), db, "dq_summary", str(tmp_path / "ck4"),
                               sj.issue_summary_columns, available_now=True),
            sj.start_policy_mart(sj.policy_flows(p, c, stg_pol), stg_pol, db, str(tmp_path / "ck5"), available_now=True),
        ]
        for q in queries:
            q.awaitTermination()

    for i in range(2):
        _arrive(spark, pay_dir, pay[i], RAW_PREMIUM_PAYMENTS, i)
        _arrive(spark, clm_dir, clm[i], RAW_CLAIMS, i)
        run_all()
        part_pay = staging.stage_payments(spark.createDataFrame(sum(pay[:i + 1], []), RAW_PREMIUM_PAYMENTS))
        part_clm = staging.stage_claims(spark.createDataFrame(sum(clm[:i + 1], []), RAW_CLAIMS), stg_pol)
        assert bag(db.read("mart_policy_performance")) == bag(marts.policy_performance(stg_pol, part_pay, part_clm))
    run_all()  # a restart with nothing new changes nothing

    raw_pay = spark.createDataFrame(pay[0] + pay[1], RAW_PREMIUM_PAYMENTS)
    raw_clm = spark.createDataFrame(clm[0] + clm[1], RAW_CLAIMS)
    b_pay = staging.stage_payments(raw_pay)
    b_clm = staging.stage_claims(raw_clm, stg_pol)
    assert bag(spark.read.parquet(str(tmp_path / "stg_pay"))) == bag(b_pay)
    assert bag(spark.read.parquet(str(tmp_path / "stg_clm"))) == bag(b_clm)
    assert bag(sj.monthly_mart_view(db)) == bag(marts.monthly_trends(b_pay, b_clm))
    assert bag(sj.dq_summary_view(db)) == bag(reports.dq_summary({"claims": b_clm, "premiums": b_pay}))
    assert bag(db.read("mart_policy_performance")) == bag(marts.policy_performance(stg_pol, b_pay, b_clm))


def test_small_files_share_a_batch_when_limited_by_bytes(spark, tmp_path):
    source, sizes = str(tmp_path / "in"), []
    spark.range(40).repartition(20).write.parquet(source)
    stream = sj.read_stream(spark, source, spark.range(1).schema, bytes_per_batch=1 << 20)
    query = (stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sizes == [40]
