"""Benchmark passages in documents: a prefix-filtered set join on word shingles.

A benchmark item is cut into windows of consecutive words.  A window occurs
in a document only if each of its shingles does, at matching places.  So one
shingle, the one that the documents hold least often, is enough to find the window's
candidates; the bounds of the document and an exact comparison of the words
then settle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratioflow.llm.tables import saved, small_side

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    """Runs of ASCII letters and digits and of all non-ASCII characters, with
    A-Z in lower case; null has none."""
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(  # all ASCII: much faster
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.coalesce(F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside any occurrence of
    a window), n_items (items with such windows), items_sha256 (of their ids,
    sorted as strings and joined by commas) and contaminated (n_hit > 0).

    An item with fewer words than ``window`` is one window; one without words
    has none.  Rows of ``items`` with equal ids count as one item, and an item
    without an id marks words but isn't listed.  Every row of ``docs`` is judged by
    its own text, also if its id is null or repeats.  Other columns play no part.
    """
    windows = (items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("all"))
               .where(F.size("all") > 0)
               .select("item", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1)))
                       .alias("at"))
               .select("item", F.slice("all", F.col("at"), F.lit(window)).alias("words")))
    windows = saved(windows.distinct(), "windows")
    # Shingles are shorter where the whole item is.
    pieces = saved(
        windows.select("words").distinct()
        .withColumn("length", F.least(F.size("words"), F.lit(shingle)))
        .select("words", "length", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("offset"))
        .withColumn("piece", F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("length")))), "window-shingles")
    lengths = [r[0] for r in pieces.select("length").distinct().orderBy("length").collect()]  # at most ``shingle``

    # Steps know a row by two hashes of its id and text; rows equal in both share their marks.
    row = F.struct(F.xxhash64(id_col, text_col).alias("one"), F.xxhash64(F.lit(1), text_col, id_col).alias("two"))
    docs = docs.select(row.alias("id"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sought = small_side(saved(pieces.select("piece", "length").distinct(), "shingles"))
    # Texts are cut into words once, for their shingles of all lengths and for
    # the number of words, which goes along as a row without a length.
    places = [F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("length"), F.size("all").cast("long").alias("piece")))]
    for length in lengths:
        last = F.size("all") - length
        places.append(F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"),
                               F.xxhash64(F.slice("all", i + 1, length)).alias("piece"))))
            .otherwise(F.array().cast("array<struct<at:int,length:int,piece:bigint>>")))
    seen = (docs.select("id", "doc", words_of(F.col("text")).alias("all"))
            .select("id", "doc", F.inline(F.concat(*places)))
            .join(sought.withColumn("sought", F.lit(True)), ["piece", "length"], "left").where("length = 0 or sought"))
    seen = saved(seen.select("id", "doc", "at", "length", "piece"), "shingle-places")
    counts = seen.where("length = 0").select("id", "doc", F.col("piece").alias("n_words"))
    found = seen.where("length > 0").select("id", "at", "length", "piece")

    rarity = found.groupBy("piece", "length").agg(F.count("*").alias("places"))
    rarest = (pieces.join(rarity, ["piece", "length"], "left")
              .groupBy("words").agg(F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "piece", "length",
                                                   "offset")).alias("key"))
              .where("key.places > 0").select("words", "key.piece", "key.length", "key.offset"))
    candidates = saved(found.join(rarest, ["piece", "length"])
                       .select("id", (F.col("at") - F.col("offset")).alias("start"), "words").where("start >= 0"),
                       "candidates")
    suspects = small_side(saved(candidates.select("id").distinct(), "suspects"))
    texts = docs.join(suspects, "id").select("id", words_of(F.col("text")).alias("all"))
    end = F.col("start") + F.size("words")
    occurrences = saved(
        candidates.join(texts, "id").where(end <= F.size("all"))
        .where(F.slice("all", F.col("start") + 1, F.size("words")) == F.col("words"))
        .select("id", "start", end.alias("end"), "words").distinct(), "occurrences")

    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hits = (occurrences.select("id", "start", "end").distinct()
            .withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", covered)))
            .groupBy("id").agg(F.sum("fresh").alias("n_hit")))
    named = (occurrences.select("id", "words").distinct().join(windows, "words").select("id", "item").distinct()
             .groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return _report(counts, hits.join(named, "id"), id_col)


def _report(counts: DataFrame, marks: DataFrame, id_col: str) -> DataFrame:
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (counts.join(marks, "id", "left")
            .select(F.col("doc").alias(id_col), "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated")))
