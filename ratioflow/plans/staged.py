"""The staged view of a set of raw tables, built lazily and shared by jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratioflow.operators import marts, staging
from ratioflow.sources.tables import read_table


class Staged:
    """Raw tables of one folder and the staged tables and marts over them.

    Each property is a lazy DataFrame; nothing runs until an action.  Jobs
    that only need some tables only plan those (Catalyst prunes the rest)."""

    def __init__(self, raw_policies: DataFrame, raw_payments: DataFrame, raw_claims: DataFrame):
        self.raw_policies = raw_policies
        self.raw_payments = raw_payments
        self.raw_claims = raw_claims

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> Staged:
        return cls(read_table(spark, base_dir, "raw_policies"),
                   read_table(spark, base_dir, "raw_premium_payments"),
                   read_table(spark, base_dir, "raw_claims"))

    @cached_property
    def policies(self) -> DataFrame:
        return staging.stage_policies(self.raw_policies)

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_payments(self.raw_payments)

    @cached_property
    def claims(self) -> DataFrame:
        return staging.stage_claims(self.raw_claims, self.policies)

    @cached_property
    def claim_totals(self) -> DataFrame:
        return marts.claims_by_policy_from_raw(self.raw_claims, self.policies)

    @cached_property
    def policy_mart(self) -> DataFrame:
        return marts.with_policy_totals(self.policies, marts.premiums_by_policy(self.payments), self.claim_totals)

    @cached_property
    def monthly_mart(self) -> DataFrame:
        return marts.monthly_trends(self.payments, self.claims)
