"""Claim-line maintenance and profiling: current versions, heavy billers, load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_claims(claims: DataFrame, key: str = "claim_id", version: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (latest load wins).

    A max over a struct led by the version column keeps the whole row and
    aggregates partially on the map side, so a key repeated many times costs
    one buffer, not one sort. Rows tied on (key, version) are exact copies.
    """
    cols = [c for c in claims.columns if c != key]
    latest = claims.groupBy(key).agg(F.max(F.struct(version, *[c for c in cols if c != version])).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def top_providers(claims: DataFrame, providers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` providers with most claim lines, with specialty and share of all lines.

    Counts aggregate map-side; the top ``k`` is a distributed top-k (no global
    sort); the share's denominator comes from the same aggregation (the
    ``rollup`` total row).
    """
    counts = claims.rollup("provider_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.grouping("provider_id").alias("g"))
    # The total row sorts first, so one top-k gives it and the providers.
    top = (counts.where((F.col("g") == 1) | F.col("provider_id").isNotNull())
           .orderBy(F.col("g").desc(), F.col("n_lines").desc(), F.col("provider_id").asc()).limit(k + 1))
    ranked = top.select("provider_id", "n_lines", F.max(F.when(F.col("g") == 1, F.col("n_lines"))).over(Window.partitionBy()).alias("total"),
                        "g").where("g = 0")
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_lines").desc(), F.col("provider_id").asc())).cast("int"))
    spec = providers.select("provider_id", "specialty").dropDuplicates(["provider_id"])
    j = ranked.join(spec, "provider_id", "left")
    return j.select("rank", "provider_id", "specialty", "n_lines",
                    (F.col("n_lines") / F.col("total")).alias("share")).orderBy("rank")


def exact_quantiles(values: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Exact q-quantiles per group of an integer column with few distinct values.

    The q-quantile is the smallest v with at least q * n values <= v. Values
    are counted per (group, value) with map-side partial aggregation; the
    cumulative window then runs over distinct values only (for day counts, a
    few thousand per group), so the cost is one cheap shuffle however many
    rows there are.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))
    return histogram_quantiles(hist, group, value, qs)


def histogram_quantiles(hist: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """The quantiles of ``exact_quantiles`` from the number of rows, ``cnt``, of each group and value.

    Null values count in ``n_rows`` alone, not in ``n``.
    """
    known = F.when(F.col(value).isNotNull(), F.col("cnt")).otherwise(0)
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(group, value, "cnt", F.sum(known).over(w).alias("cum"), F.sum(known).over(Window.partitionBy(group)).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col(value))).cast("double").alias(name)
            for name, q in qs.items()]
    return cum.groupBy(group).agg(F.max("n").cast("bigint").alias("n"), F.sum("cnt").cast("bigint").alias("n_rows"), *aggs)


def load_delays(tables) -> DataFrame:
    """Days from service date to load date for every row of the three claim-like feeds."""
    def part(name, date_col):
        return tables[name].select(F.lit(name).alias("table_name"),
                                   F.datediff(F.to_date("received_at"), F.col(date_col)).alias("delay"))
    return (part("medical_claims", "claim_date").unionByName(part("pharmacy_claims", "fill_date"))
            .unionByName(part("vaccine_registry", "dose_date")))


def load_delay_quantiles(tables) -> DataFrame:
    """Median, 90th and 99th percentile load delay per feed, with exact row counts.

    An empty feed has 0 rows and NULL delays.
    """
    d = load_delays(tables)
    feeds = d.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, ("medical_claims", "pharmacy_claims", "vaccine_registry")))).alias("table_name"),
        F.lit(None).cast("int").alias("delay"), F.lit(0).cast("bigint").alias("cnt"))
    hist = d.groupBy("table_name", "delay").agg(F.count(F.lit(1)).alias("cnt")).unionByName(feeds)
    return histogram_quantiles(hist, "table_name", "delay", {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}).drop("n")
