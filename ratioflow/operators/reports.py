"""Reports: data-quality summaries, row-count audits and top-k listings.

Top-k listings use ``orderBy(...).limit(k)``, which Spark plans as
TakeOrderedAndProject: each task keeps its own k best rows and only those
reach the final merge, with no global sort.  Ties are broken by every other
output column so the listing is fixed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from ratioflow.operators.quality import flagged


def _tie_break(df: DataFrame, first: list[Column], used: set[str]) -> list[Column]:
    return first + [F.asc_nulls_last(c) for c in df.columns if c not in used]


def top_k(df: DataFrame, order: list[Column], used: set[str], k: int) -> DataFrame:
    return df.orderBy(*_tie_break(df, order, used)).limit(k)


def top_loss_ratios(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k policy-mart rows with the highest loss ratio, NULL ratios last."""
    return top_k(mart, [F.desc_nulls_last("loss_ratio")], {"loss_ratio"}, k)


def top_paying_policies(mart: DataFrame, k: int = 15) -> DataFrame:
    """Among rows that received premiums, the k with the highest loss ratio,
    with the key business columns."""
    cols = ["policy_id", "product", "state", "status", "total_premiums", "total_claims", "loss_ratio"]
    paying = mart.where(F.col("total_premiums") > 0).select(*cols)
    return top_k(paying, [F.desc_nulls_last("loss_ratio")], {"loss_ratio"}, k)


def latest_months(monthly: DataFrame, k: int = 12) -> DataFrame:
    """The k latest months, the NULL month first when present."""
    return monthly.orderBy(F.desc_nulls_first("month")).limit(k)


def latest_flagged(staged: DataFrame, k: int = 25) -> DataFrame:
    """The k most recently loaded flagged rows of a staged table."""
    return top_k(flagged(staged), [F.desc_nulls_last("ingested_at")], {"ingested_at"}, k)


def issue_counts(staged: DataFrame, dataset: str) -> DataFrame:
    """(dataset, dq_issue, n) over flagged rows; issues with no rows are absent."""
    return (flagged(staged).groupBy("dq_issue").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(dataset).alias("dataset"), "dq_issue", "n"))


def dq_summary(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Flagged-row counts per dataset and issue, ordered by dataset, then n
    descending (issue name as a final tie-break)."""
    parts = [issue_counts(df, name) for name, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.asc("dataset"), F.desc("n"), F.asc("dq_issue"))


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row (table_name, n); 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("table_name"), "n")


def row_counts(tables: Mapping[str, DataFrame], ordered: bool = True) -> DataFrame:
    """Row-count audit (table_name, n), one row per table, by name."""
    parts = [row_count(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name") if ordered else out

