"""Table operators for testing QC rules and comparing runs.

Dose-schedule expansion, planting known miscodings, gap-free id assignment,
scoring a detector against known faults and order-insensitive table diffs.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import date_lit
from cohortkit.sources.io import materialize

# Dose schedules: day offsets of each dose by the number of doses in the series.
DOSE_SCHEDULES: dict[int, tuple[int, ...]] = {2: (0, 180), 3: (0, 60, 180)}


def series_starts(registry: DataFrame) -> DataFrame:
    """Per member: first dose date and a 3-dose series if three or more distinct dose dates, else 2."""
    return registry.groupBy("member_id").agg(
        F.min("dose_date").alias("start"),
        F.when(F.countDistinct("dose_date") >= 3, 3).otherwise(2).alias("n_doses"))


def expand_schedule(starts: DataFrame, until: dt.date, schedules: dict[int, tuple[int, ...]] = DOSE_SCHEDULES
                    ) -> DataFrame:
    """One row per scheduled dose (member_id, dose_number, dose_date) on or before ``until``."""
    offsets = F.create_map(*[x for n, offs in schedules.items()
                             for x in (F.lit(n), F.array(*[F.lit(o) for o in offs]))])
    exploded = starts.select("member_id", "start", F.posexplode(offsets[F.col("n_doses")]).alias("pos", "offset"))
    return (exploded.select("member_id", (F.col("pos") + 1).cast("int").alias("dose_number"),
                            F.date_add("start", F.col("offset")).alias("dose_date"))
            .where(F.col("dose_date") <= date_lit(until)))


def _bucketed_rank_threshold(keyed: DataFrame, k: int, order_cols: list[str], prefix_len: int = 4) -> DataFrame:
    """Rows of ``keyed`` among the ``k`` smallest by ``order_cols`` (first column a hex string).

    Exact distributed selection without a global sort: rows are counted per
    hex prefix of the first order column (at most 16**prefix_len buckets), a
    running count over those buckets finds the bucket holding the k-th row,
    and only that bucket is ranked row by row.
    """
    if k <= 0:
        return keyed.limit(0)
    first = order_cols[0]
    with_b = keyed.withColumn("_bucket", F.substring(first, 1, prefix_len))
    counts = with_b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select("_bucket", "_n", (F.sum("_n").over(w) - F.col("_n")).alias("_before"))
    cut = cum.where((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k)).select(
        "_bucket", (F.lit(k) - F.col("_before")).alias("_need")).collect()
    if not cut:
        return keyed
    bucket, need = cut[0]["_bucket"], int(cut[0]["_need"])
    below = with_b.where(F.col("_bucket") < F.lit(bucket))
    inside = with_b.where(F.col("_bucket") == F.lit(bucket))
    inside = inside.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    inside = inside.where(F.col("_r") <= need).drop("_r")
    return below.unionByName(inside).drop("_bucket")


def inject_miscoding(registry: DataFrame, eligible: F.Column, col: str, value, rate: float, seed: str,
                     key: str = "registry_id") -> DataFrame:
    """Plant ``value`` into ``col`` of k eligible rows and mark them ``planted``.

    k = min(round_half_even(rate * all rows), eligible rows). The planted rows
    are the eligible ones with the smallest MD5 of ``seed:key`` (ties by key),
    so the choice is reproducible and independent of partitioning.
    """
    rows = registry.distinct()
    n_all = rows.count()
    cand = rows.where(eligible).select(key, F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))).alias("_h"))
    n_eligible = cand.count()
    k = min(int((Decimal(str(rate)) * n_all).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)), n_eligible)
    chosen = _bucketed_rank_threshold(cand, k, ["_h", key]).select(key, F.lit(True).alias("planted"))
    out = rows.join(chosen, key, "left")
    planted = F.coalesce(F.col("planted"), F.lit(False))
    cols = [F.when(planted, F.lit(value).cast(rows.schema[col].dataType)).otherwise(F.col(col)).alias(col)
            if c == col else F.col(c) for c in rows.columns]
    return out.select(*cols, planted.alias("planted"))


def assign_ids(df: DataFrame, order_by: list[str], prefix: str, width: int, out_col: str = "new_id",
               n_partitions: int | None = None) -> DataFrame:
    """Gap-free ids ``prefix`` + zero-padded 1-based position in ``order_by`` order.

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index within its partition plus the row count of all
    earlier partitions (a table with one row per partition). No single task
    sees all rows. ``order_by`` must be unique per row.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Partition ids and row indexes are positional; store them once so the size table and
    # the rows agree even if adaptive execution would partition a second evaluation differently.
    tagged = materialize(tagged, "assign_ids")
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_size").over(w) - F.col("_size")).alias("_offset"))
    pos = F.col("_offset") + F.col("_idx") + 1
    digits = F.greatest(F.lit(width), F.length(pos.cast("string")))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, F.concat(F.lit(prefix), F.lpad(pos.cast("string"), digits, "0")).alias(out_col))


def score_detector(detected: DataFrame, truth: DataFrame, key: str) -> DataFrame:
    """Hits, false alarms and misses of a detector against known faults, as sets of ``key``."""
    d = detected.select(F.col(key).alias("k")).distinct().withColumn("d", F.lit(True))
    t = truth.select(F.col(key).alias("k")).distinct().withColumn("t", F.lit(True))
    j = d.join(t, "k", "full")
    dd, tt = F.col("d").isNotNull(), F.col("t").isNotNull()
    return j.agg(
        F.count_if(tt).cast("bigint").alias("n_truth"), F.count_if(dd).cast("bigint").alias("n_detected"),
        F.count_if(dd & tt).cast("bigint").alias("hits"), F.count_if(dd & ~tt).cast("bigint").alias("false_alarms"),
        F.count_if(tt & ~dd).cast("bigint").alias("misses"))


def table_diff(left: DataFrame, right: DataFrame, left_label: str = "left", right_label: str = "right") -> DataFrame:
    """Rows of ``left`` not matched in ``right`` and vice versa, as multisets.

    Equal rows of both sides cancel in one aggregation, so each side is computed once.
    """
    both = left.withColumn("_sign", F.lit(1)).union(right.withColumn("_sign", F.lit(-1)))
    spare = both.groupBy(*left.columns).agg(F.sum("_sign").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, left_label).otherwise(right_label).alias("side")
    return spare.select(side, *left.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))).alias("_copy")).drop("_copy")
