"""Mixing sources to target weights.

Every source gets a budget of words and is read in a random but repeatable
order until its budget is spent, as often as needed.  The order is a range
sort on hashed keys, and the words before each document come from distributed
prefix sums, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ratioflow.llm.tables import saved

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_size, target) from one row per source with its size.

    The sources, in code-point order with null last, take the weights in turn
    and share the total of all sizes by weight.  No target exceeds ``most``
    times its source's size: the excess goes to the other sources by weight.

    In order of size per unit of weight, the sources that reach their limit
    come first.  What they leave, divided by the weights still to serve, is
    the level that all others get; so running sums over the sources (one
    small row each) settle every target.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                .withColumn("limit", F.col("source_size") * most)
                .withColumn("fill", F.col("limit") / F.col("weight")))
    earlier = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    levels = weighted.withColumn("level", level)
    # While sources reach their limit the level rises, and it falls once it is below theirs.
    shared = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("limit").cast("double"), F.col("weight") * shared).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, size (words; null text: 0), source_size and
    target of its source, taken (words that the mix takes from it, repeats
    counted) and copies (how often the mix holds the whole document, the
    document at a source's cut rounded to the nearer side).

    A source's taken words add up to its target, rounded to a word; the
    document where the budget ends is taken in part.  The order depends only
    on ids, sizes and ``seed``, so reruns agree.  Documents without a source
    form a source of their own.  Rows without an id, and rows that repeat one, are
    documents of their own; other columns play no part.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("key", F.xxhash64(F.lit(seed), "id")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)

    order = ["key", "id", "size"]
    dealt = saved(sized.repartitionByRange("source", *order).withColumn("part", F.spark_partition_id()), "mix-order")
    part_sizes = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = part_sizes.select("source", "part",
                              F.coalesce(F.sum("part_size").over(earlier_parts), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    plan = (bases.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
            .drop("source").withColumnRenamed("part", "of_part"))

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("base") - F.col("ahead")
    part = F.greatest(F.lit(0), F.least("size", "rest"))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
            .withColumn("epochs", epochs).withColumn("rest", rest)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).alias("taken"),
                    (F.col("epochs") + ((F.col("rest") > 0) & (2 * F.col("rest") >= F.col("size"))).cast("int"))
                    .cast("int").alias("copies")))
