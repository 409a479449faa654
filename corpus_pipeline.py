"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next one, so a failed stage can be repeated
on what its predecessor kept.  All but the last return documents with the
columns that they came with.  Decisions are taken by id, so a document without
one is never dropped by the first three stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.llm.contamination import contaminated_words
from ratioflow.llm.jobs import held_out
from ratioflow.llm.mixing import mix_sources
from ratioflow.llm.quality import score_quality, train_quality
from ratioflow.llm.similar_sets import near_duplicates
from ratioflow.llm.tables import saved, small_side
from ratioflow.llm.token_files import token_round_trip
from ratioflow.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents whose ids ``dropped`` lists."""
    return docs.join(small_side(saved(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out(3, 1)))
    return _without(docs, score_quality(docs, model).where("predicted = 0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text, any one stays."""
    groups = saved(near_duplicates(docs), "groups")
    kept = _without(docs, groups.where("doc_id <> component_id"))
    repeated = saved(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"),
                     "repeated")
    if repeated.isEmpty():
        return kept
    again = small_side(repeated)
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return _without(docs, contaminated_words(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, as often as the mix of sources holds them."""
    copies = saved(mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id"))
                   .agg(F.max("copies").alias("mix_copies")), "copies")
    return (docs.join(small_side(copies), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix as token files, one row per document as read back from them.

    Workers keep fewer encoded words than by default, since executors still
    hold memory from the stages before."""
    return token_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), kept_words=200_000)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
