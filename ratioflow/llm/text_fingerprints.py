"""Document fingerprints by one-permutation MinHash.

Each run of five words is hashed once.  The top bits of the hash choose a bin,
and a bin keeps its least hash.  Bins that stay empty take the value of another
bin, found by probing in an order that depends on the empty bin alone (optimal
densification: Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017).  Only the lowest bits of each bin are stored, packed
into 64-bit words.  The share of equal bins, corrected for those that are equal
by chance (Li and Koenig, "b-Bit Minwise Hashing", 2010), estimates how many
runs of words two texts share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratioflow.llm.tables import saved, small_side

BINS = 256
BITS = 4  # kept of each bin
_SHINGLE = 5
_IN_BIN = 63 - 8  # bits of a hash below those that choose one of the 256 bins
_PER_WORD = 64 // BITS
#: Probes by formula; a bin that finds nothing in them takes the nearest filled bin in a hashed order.
_PROBES = 10
_SPACE = " \t\n\x0b\x0c\r"


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def with_fingerprint(texts: DataFrame, text_col: str, out: str) -> DataFrame:
    """``texts`` with the fingerprint of a text column, as an array of packed
    64-bit words, in its place.

    Steps that one expression looks up element by element are columns of their
    own and named twice where they are used, since Spark would otherwise repeat
    them for every element.

    Words are runs between ASCII white space, in lower case.  A text of fewer
    than five words is one run; one without words has an empty run of its own."""
    others = [c for c in texts.columns if c != text_col]
    # The greatest value of a bin marks it as empty.
    last = lambda number: F.shiftleft(number.cast("long"), _IN_BIN).bitwiseOR(_long((1 << _IN_BIN) - 1))
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), last)
    words = texts.select(*others, F.split(F.btrim(F.lower(text_col), F.lit(_SPACE)), r"[\x20\x09-\x0D]+").alias("_words"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - _SHINGLE + 1)),
                       lambda at: F.shiftrightunsigned(F.xxhash64(F.slice("_words", at, _SHINGLE)), 1))
    hashes = words.select(*others, F.sort_array(F.concat(runs, ends)).alias("_hashes"))
    bin_of = lambda value: F.shiftright(value, _IN_BIN)
    least = hashes.select(*others, F.filter("_hashes", lambda value, i: (i == 0) | (
        bin_of(value) != bin_of(F.get("_hashes", i - 1)))).alias("_least"))
    filled = least.select(*others, F.transform("_least", lambda value, i: F.when(value != last(i), value)).alias("_bins"))
    filled = filled.select(*others, "_bins", F.filter("_bins", lambda value: value.isNotNull()).alias("_held"))

    def dense(value: Column, i: Column) -> Column:
        probes = [F.get("_bins", F.pmod(F.xxhash64(i, F.lit(turn)), F.lit(BINS)).cast("int")) for turn in range(_PROBES)]
        nearest = F.array_min(F.transform("_held", lambda v: F.struct(F.xxhash64(i, bin_of(v)).alias("far"), v.alias("v"))))
        return F.coalesce(value, *probes, nearest["v"])

    full = F.when(F.size("_held") == BINS, F.col("_bins")).otherwise(F.transform("_bins", dense))
    # Bins with one value must not be equal by chance all at once, so each scrambles it in its own way.
    full = filled.select(*others, F.transform(full, lambda value, i: F.xxhash64(value, i)).alias("_dense"))
    pack = lambda word: F.aggregate(F.slice("_dense", word * _PER_WORD + 1, _PER_WORD), _long(0),
                                    lambda packed, v: F.shiftleft(packed, BITS).bitwiseOR(v.bitwiseAND(_long(2 ** BITS - 1))))
    return full.select(*others, F.transform(F.sequence(F.lit(0), (F.size("_dense") / _PER_WORD - 1).cast("int")), pack).alias(out))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""))


def likeness(one: str, other: str) -> Column:
    """Estimated share (0 to 1) of runs of words that two texts have in common."""
    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        any_bit = reduce(lambda x, shift: x.bitwiseOR(F.shiftrightunsigned(bits, shift)), range(1, BITS), bits)
        return F.bit_count(any_bit.bitwiseAND(_long(0x1111111111111111)))

    apart = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (1 - apart / F.lit(BINS) - by_chance) / (1 - by_chance))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, to see how
    fingerprints follow a known change.

    In the edited text, the last half of the characters (rounded down) gives way
    to as many from the start of the next document by descending id, or to all
    that it has; the first document follows the last.  One row per row of
    ``docs``: id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document).  A null text is empty.  Null ids come last; among equal ids, texts
    follow in a fixed order.  Rows that repeat id and text count as one document
    and get equal results.  Other columns play no part.
    """
    key = ["key", "key2"]  # names a row by id and text
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("id", "text").alias("key"), F.xxhash64(F.lit(1), "text", "id").alias("key2"), "id", "text")
    own = saved(with_fingerprint(texts.withColumn("n_chars", F.length("text").cast("long")), "text", "fingerprint"),
                "fingerprints")
    after = saved(_followers(own.select(*key, "id", "n_chars").distinct()), "followers")
    if own.count() > after.count():
        texts = texts.dropDuplicates(key)

    after_small = small_side(after)
    heads = texts.join(after_small.select(*key, "n_chars", "half"), key).select(
        *key, F.substring("text", F.lit(1), (F.col("n_chars") - F.col("half")).cast("int")).alias("head"))
    tails = (texts.select(F.col("key").alias("next_key"), F.col("key2").alias("next_key2"), "text")
             .join(after_small.select(*key, "half", "next_key", "next_key2"), ["next_key", "next_key2"])
             .select(*key, F.substring("text", F.lit(1), F.col("half").cast("int")).alias("tail")))
    edited = heads.join(tails, key).select(*key, F.concat("head", "tail").alias("edited"))
    edited = saved(with_fingerprint(edited.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_fingerprint"),
                   "edited-fingerprints")

    following = own.select(F.col("key").alias("next_key"), F.col("key2").alias("next_key2"),
                           F.col("fingerprint").alias("next_fingerprint")).dropDuplicates(["next_key", "next_key2"])
    return (own.join(edited, key).join(after.select(*key, "next_key", "next_key2"), key)
            .join(following, ["next_key", "next_key2"])
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                    as_text("edited_fingerprint").alias("edited_fingerprint"),
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))


def _followers(rows: DataFrame) -> DataFrame:
    """``rows`` with half their number of characters and the key of the row that follows by
    descending id.  Neighbours are found within ranges of ids; only the first
    row of each range is looked at beyond it."""
    first = [F.desc_nulls_last("id"), F.desc("key"), F.desc("key2")]
    ranges = saved(rows.repartitionByRange(*first).withColumn("part", F.spark_partition_id()), "id-ranges")
    heads = ranges.groupBy("part").agg(F.max(F.struct("id", "key", "key2")).alias("head"))
    in_order = Window.orderBy("part")  # one row a range
    borders = saved(heads.select("part", F.coalesce(F.lead("head").over(in_order),
                                                    F.first("head").over(in_order)).alias("beyond")), "range-borders")
    follower = F.lead(F.struct("id", "key", "key2")).over(Window.partitionBy("part").orderBy(*first))
    return (ranges.withColumn("next", follower).join(small_side(borders), "part")
            .withColumn("next", F.coalesce("next", "beyond"))
            .select("key", "key2", "n_chars", F.floor(F.col("n_chars") / 2).alias("half"),
                    F.col("next.key").alias("next_key"), F.col("next.key2").alias("next_key2")))
