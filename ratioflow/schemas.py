"""Typed schemas of the raw, staged and mart tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATIO = T.DecimalType(23, 4)

RAW_POLICIES = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("face_amount", MONEY),
    T.StructField("annual_premium", MONEY),
    T.StructField("policyholder_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_PREMIUM_PAYMENTS = T.StructType([
    T.StructField("policy_id", T.StringType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_CLAIMS = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("loss_date", T.DateType()),
    T.StructField("reported_date", T.DateType()),
    T.StructField("paid_amount", MONEY),
    T.StructField("cause", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "raw_policies": RAW_POLICIES,
    "raw_premium_payments": RAW_PREMIUM_PAYMENTS,
    "raw_claims": RAW_CLAIMS,
}

# Which raw table a delivered file feeds, by the prefix of its base name.
FILE_KINDS = {
    "policies": "raw_policies",
    "premium_payments": "raw_premium_payments",
    "claims": "raw_claims",
}


def file_columns(table: str) -> list[str]:
    """Columns a delivered file may carry: all but the load stamp."""
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name != "ingested_at"]


def column_types(table: str) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}

