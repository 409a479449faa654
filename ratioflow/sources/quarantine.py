"""What is wrong with the files that a load sets aside, for their senders."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from ratioflow.sources.landing import judged_csv_files, judged_json_files

_BETWEEN = re.compile(r"[\s,]*")


def nth_element(body: str, n: int) -> str:
    """Element ``n`` (from 0) of a JSON array, exactly as the text spells it."""
    decoder, start, end = json.JSONDecoder(strict=False), 0, body.index("[") + 1
    for _ in range(n + 1):
        start = _BETWEEN.match(body, end).end()
        end = decoder.raw_decode(body, start)[1]
    return body[start:end]


@F.pandas_udf(T.StringType())
def _element_text(bodies: pd.Series, positions: pd.Series) -> pd.Series:
    return pd.Series([nth_element(b, int(n)) for b, n in zip(bodies, positions)], dtype=object)


def file_faults(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file that can't be loaded: file_name, sender (the name up to
    its first slash), kind, problem, and the first place with that problem.

    In a CSV file, place is the line number and offender the line; in a JSON
    file, the element's position from 0 and its text as delivered.  Both are
    NULL where no one place is at fault, as in a body that is no array."""
    csv = (judged_csv_files(lines).where(~F.col("ok"))
           .withColumn("place", F.when(F.col("problem") == "unknown_column", F.lit(1)).otherwise(F.col("bad_line"))))
    text = lines.select("file_name", F.col("line_no").cast("bigint").alias("place"), F.col("line").alias("offender"))
    csv = csv.join(text, ["file_name", "place"], "left")

    bad = judged_json_files(files).where(~F.col("ok")).withColumnRenamed("bad_element", "place")
    found = (files.join(bad.where("place is not null").select("file_name", "place"), "file_name")
             .select("file_name", _element_text("body", "place").alias("offender")))
    claims = bad.join(found, "file_name", "left")

    columns = ["file_name", "kind", "problem", "place", "offender"]
    return (csv.select(columns).unionByName(claims.select(columns))
            .withColumn("sender", F.substring_index("file_name", "/", 1)))


def with_alike(faults: DataFrame) -> DataFrame:
    """``faults`` with n_alike, the files that share a row's sender and problem.
    Counted first and joined back, so that no task holds all files of a sender."""
    alike = faults.groupBy("sender", "problem").agg(F.count("*").alias("n_alike"))
    return faults.join(alike, ["sender", "problem"])
