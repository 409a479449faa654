"""Exact duplicates by content-defined chunks.

Each normalised text is cut where its own content says so, which gives the
same chunks wherever the same passage occurs.  A chunk is known by a short
identifier, verified against a cryptographic digest over all documents, and a
text by its recipe: the ordered list of its chunks' identifiers.  Equal
recipes mean equal texts, so long documents are read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratioflow.llm.tables import saved

#: A chunk has 256 characters or more and ends just after a word's first letter,
#: where that letter and the end of the word before lie in these ranges (about
#: one word in twenty); without such a place, it ends after 8,192 characters.
_CHUNK = r"(?s).{256,8191}?(?:(?<=[n-r] [n-t]).|\z)|.{1,8192}"


def normalised(text):
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id (smallest id among equal
    texts), group_size, kept (whether the row has that id) and text_sha256 of
    the normalised text in UTF-8, in lower-case hex.

    Null equals the empty text.  Rows that repeat the kept id with the same
    text are all kept.  Other columns play no part.
    """
    chunks = F.regexp_extract_all("whole", F.lit(_CHUNK), F.lit(0))
    recipes = saved(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    normalised(F.col(text_col)).alias("whole"))
        .select("row", "id", F.sha2("whole", 256).alias("text_sha256"),
                F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("name"),
                                                       F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")),
        "recipes")

    # A name that stands for two different chunks is no identifier; documents
    # that hold one are compared by digests instead.
    uses = recipes.select("row", F.explode("chunks").alias("chunk")).select("row", "chunk.*")
    ambiguous = (uses.groupBy("name").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                 .where("low < high").select("name"))
    unclear = uses.join(ambiguous, "name").select("row").distinct().withColumn("unclear", F.lit(True))
    named = (recipes.join(unclear, "row", "left")
             .select("id", "text_sha256",
                     F.col("chunks.name").alias("recipe"),
                     F.when(F.col("unclear"), F.col("chunks.digest")).alias("digests")))

    named = named.withColumn("digests", F.coalesce("digests", F.array()))
    copies = saved(named.groupBy("recipe", "digests").agg(F.min("id").alias("least"), F.count("*").alias("size"))
                   .where("size > 1"), "copies")
    keep = F.coalesce("least", "id")
    return (named.join(copies, ["recipe", "digests"], "left")
            .select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))
