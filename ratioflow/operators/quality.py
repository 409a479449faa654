"""Ordered data-quality rules.

Rows are never dropped for being bad: each row is labelled with the name of
the first rule that holds, or NULL when it is clean.  A rule whose test is NULL
(for instance a date comparison with a NULL side) does not fire.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

Rule = tuple[str, Column]


def missing(col: str | Column) -> Column:
    return F.col(col).isNull() if isinstance(col, str) else col.isNull()


def negative(col: str | Column) -> Column:
    """Strictly below zero; zero is clean."""
    return (F.col(col) if isinstance(col, str) else col) < 0


def unmatched(parent_key: Column) -> Column:
    """After a left lookup join, no parent row matched (a NULL key never matches)."""
    return parent_key.isNull()


def before(a: Column, b: Column) -> Column:
    """Strictly before; the same day is clean and a NULL side does not fire."""
    return a < b


def first_issue(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that is true, else NULL."""
    expr = None
    for name, test in rules:
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def flag(df: DataFrame, rules: Sequence[Rule], out: str = "dq_issue") -> DataFrame:
    """Keep every row and add ``out``, the first rule that holds."""
    return df.withColumn(out, first_issue(rules).cast("string"))


def clean(df: DataFrame, col: str = "dq_issue") -> DataFrame:
    """Rows that no rule flagged: the only rows that feed the marts."""
    return df.where(F.col(col).isNull())


def flagged(df: DataFrame, col: str = "dq_issue") -> DataFrame:
    """Rows with an issue: the rows the quality reports look at."""
    return df.where(F.col(col).isNotNull())


def payment_rules() -> list[Rule]:
    """Payment rules, in order: missing_amount, negative_amount, missing_payment_date."""
    return [
        ("missing_amount", missing("amount")),
        ("negative_amount", negative("amount")),
        ("missing_payment_date", missing("payment_date")),
    ]
