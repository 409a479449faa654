"""A whole synthetic delivery: policies, payments with faults and claims with
faults, written as the files a source system would send."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, types as T

from ratioflow.schemas import RAW_POLICIES, RAW_PREMIUM_PAYMENTS
from ratioflow.sources import files
from ratioflow.synth import generate


def write_delivery(spark: SparkSession, out_dir: str, n_policies: int, seed: int, as_of: dt.date) -> dict[str, int]:
    """Write ``policies/`` and ``premium_payments/`` CSV folders and a
    ``claims/`` folder of JSON array files under ``out_dir``; returns the rows
    of each as read back.  The same seed and size give the same files'
    rows on any cluster."""
    pol = generate.generate_policies(spark, n_policies, seed, as_of)
    pay = generate.payment_schedules(pol, seed, as_of).drop("issue_date", "annual_premium", "instalment")
    # Each policy id comes once, its instalments on different days, and at most one claim.
    pay = generate.inject_payment_faults(pay, seed, distinct=True)
    clm = generate.generate_claims(pol, seed, as_of)
    clm = generate.inject_claim_faults(clm, pol, seed, distinct=True)
    files.write_csv(pol, f"{out_dir}/policies")
    files.write_csv(pay, f"{out_dir}/premium_payments")
    files.write_json_arrays(clm, f"{out_dir}/claims")
    pol_schema = T.StructType([f for f in RAW_POLICIES.fields if f.name != "ingested_at"])
    pay_schema = T.StructType([f for f in RAW_PREMIUM_PAYMENTS.fields if f.name != "ingested_at"])
    return {
        "policies": files.read_csv(spark, f"{out_dir}/policies", pol_schema).count(),
        "premium_payments": files.read_csv(spark, f"{out_dir}/premium_payments", pay_schema).count(),
        "claims": files.read_claim_json_files(spark, f"{out_dir}/claims").count(),
    }

