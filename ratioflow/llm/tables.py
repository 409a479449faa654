"""Intermediate tables and joins shared by the operators of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.plans.database import shared_dir

#: A table with at most this many rows of a few numbers (some 32 MB) may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name not used before, under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/ratioflow/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to shared storage and read back: later steps neither
    repeat its work nor depend on the executors that did it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; beyond
    that it takes part in a shuffled join.  ``df`` should be a saved table
    with narrow rows, since its rows are counted here."""
    return F.broadcast(df) if df.count() <= max_rows else df
