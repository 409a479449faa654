"""Every job with reference SQL returns the same rows as that SQL."""

import pytest

from ratioflow.plans import jobs
from ratioflow.plans.oracle import reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SQL = {k: v for k, v in reference_sql().items() if hasattr(jobs, k)}

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    cols, rows = duck(base, SQL[name])
    assert_same_rows(df, cols, rows)


def test_landing_stream_counts_match_sql(spark):
    from ratioflow.plans import loads
    from ratioflow.plans.database import Database

    base = data_dir("sf0.1")
    lines = spark.read.parquet(f"{base}/landing_csv_lines.parquet")
    files = spark.read.parquet(f"{base}/landing_claim_json.parquet")
    got = loads.counts_frame(spark, loads.append_raw_batch(Database.fresh(spark, "empty"), lines, files))
    cols, rows = duck(base, reference_sql()["stream_ingest_landing"])
    assert_same_rows(got, cols, rows, ordered=True)


def test_results_do_not_depend_on_session_time_zone(spark):
    base = data_dir("sf0.001")
    expected = [jobs.late_loaded_payments(spark, base).collect(), jobs.lapse_rate_by_month(spark, base).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = [jobs.late_loaded_payments(spark, base).collect(), jobs.lapse_rate_by_month(spark, base).collect()]
        assert [sorted(map(str, rows)) for rows in found] == [sorted(map(str, rows)) for rows in expected]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
