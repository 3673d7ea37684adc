"""Mixing sources to target weights by cutting a random order at a token budget.

Every document gets a random key from its id. Within a source, documents are
taken in the order of their keys until the budget is used up; budgets above the
source's size repeat it. Running sums over a hot source are split: sizes are first summed by
ranges of the key, then within each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading bits of the key that name its range.
RANGE_BITS = 12
SPACE = r"[\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """The words each source gives to the mix.

    ``sizes`` has (source, source_size). Sources in code point order, null last,
    take the weights in turn. They share ``budget`` times all words by weight; none gives more than
    ``most`` times its size, and what it can't give is shared by the others.

    The share per unit of weight at which the limits fit the total is found from running
    sums over the sources in the order in which they reach their limit.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1) % len(weights)
    full = Window.orderBy("_ratio", "source")
    every = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    limited = (sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
               .withColumn("_limit", F.col("source_size") * float(most))
               .withColumn("_ratio", F.col("_limit") / F.col("_weight")))
    shared = (limited
              .withColumn("_left", F.sum("source_size").over(every) * float(budget) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
              .withColumn("_weights", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.col("_weights")))
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(every)["_level"]
    return shared.withColumn("_share", level).select(
        "source", "source_size",
        F.coalesce(F.least("_limit", F.col("_share") * F.col("_weight")), F.col("_limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.5, most: float = 2.0,
                doc_id: str = "doc_id", source: str = "source", text: str = "text", row_key: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words its source gives) and ``taken``, counted with repeats. Each
    source gives its target exactly, rounded down: whole rounds take every document, and the
    last round ends within the document at which the budget is used up. A null source is a source of its own.
    Rows with the same id, source and size are ordered among themselves at random, with the same totals;
    rows without an id are ordered by their texts. ``row_key`` names a column that differs in every row
    and is returned too, so that ``take_words`` can tell rows with equal ids apart.
    """
    own = [row_key] if row_key else []
    # A null adds nothing to the hash.
    order = F.xxhash64(F.lit("mix"), F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))
    placed = docs.select(F.col(doc_id).alias("_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
                         order.alias("_key"), *own).withColumn("_range", F.shiftright("_key", 64 - RANGE_BITS))
    ranges = placed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, budget, most)
    bases = ranges.withColumn("_base", F.sum("_sum").over(Window.partitionBy("source").orderBy("_range")) - F.col("_sum"))
    plan = bases.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("b._range").alias("_r"), "_base", "source_size", "target")
    inside = Window.partitionBy("source", "_range").orderBy("_key", "_id", "size", *own)
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor("target") - rounds * F.col("source_size")
    return (placed.withColumn("_start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
            .select(F.col("_id").alias(doc_id), *own, "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("_start") - F.col("_base"))))
                    .cast("bigint").alias("taken")))


def take_words(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as ``plan`` takes it.

    A document taken in part has its text cut after the last word taken.
    Documents of which nothing is taken are left out; other columns are kept.
    ``doc_id`` names a column that differs in every row: the plan's ``row_key`` where ids may repeat or be null.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.struct("*").alias("doc"))
    taken = plan.where("taken > 0").select(F.col(doc_id).alias("of"), "taken", "size")
    parts = rows.join(taken, F.col("id").eqNullSafe(F.col("of"))).withColumn(
        "part", F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("taken") / F.col("size")))))
    left = F.least(F.col("size"), F.col("taken") - (F.col("part") - 1) * F.col("size")).cast("int")
    whole = F.col("doc")[text]
    words = F.split(whole, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(left < F.col("size"), F.array_join(F.slice(words, 1, left), "")).otherwise(whole)
    return parts.select(*[(cut if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
