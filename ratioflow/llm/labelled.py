"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label, text) of up to ``most`` labelled documents, chosen by hashed id.
    Rows whose label is null are left out."""
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id")  # never more than ``most`` rows
            .select("label", "text"))
