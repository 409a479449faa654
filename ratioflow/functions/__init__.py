"""Column expressions built only from Spark's built-in functions (JVM side)."""

from ratioflow.functions.text import title_case, upper_case, null_if_missing_token, NA_TOKENS
from ratioflow.functions.money import loss_ratio, parse_money, zero_if_null
from ratioflow.functions.dates import month_start, parse_iso_date

__all__ = [
    "title_case", "upper_case", "null_if_missing_token", "NA_TOKENS",
    "loss_ratio", "parse_money", "zero_if_null", "month_start", "parse_iso_date",
]
