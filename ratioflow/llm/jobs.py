"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.llm.chunk_recipes import exact_duplicates
from ratioflow.llm.contamination import contaminated_words
from ratioflow.llm.domain_scores import cross_entropy_difference
from ratioflow.llm.mixing import mix_sources
from ratioflow.llm.quality import score_quality, train_quality
from ratioflow.llm.similar_sets import near_duplicates
from ratioflow.llm.text_fingerprints import fingerprint_edits
from ratioflow.llm.token_alignment import align_tokens
from ratioflow.llm.token_files import token_round_trip
from ratioflow.llm.token_lengths import byte_vocabulary, token_counts
from ratioflow.llm.toxicity import score_toxicity, train_toxicity
from ratioflow.llm.web_archive import archive_round_trip
from ratioflow.llm.whitening import whiten
from ratioflow.sources.tables import read_table


def held_out(parts: int, part: int):
    """Whether a document is kept from training: by its id, one in ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def conversation_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like conversations, for choosing chat training text."""
    return cross_entropy_difference(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives, as the archives hold them."""
    found = archive_round_trip(read_table(spark, data_dir, "pages"))
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_quality(docs, labels.where(~held_out(3, 1)))
    return score_quality(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by longest match over a byte-level vocabulary."""
    vocabulary = byte_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_counts(read_table(spark, data_dir, "documents"), vocabulary)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by near-duplicate links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out(4, 2)))
    return score_toxicity(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")


def token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, as the files hold them."""
    return token_round_trip(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    byte_level, pieces = (Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
                          for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, data_dir, "documents"), byte_level, pieces)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 16 main components, each with variance 1.  A
    deviation too large for a long is null."""
    return (whiten(read_table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
