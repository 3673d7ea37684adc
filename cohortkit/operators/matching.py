"""Newly vaccinated members matched to similar members who are not yet vaccinated.

Who is free on a day is decided from counts: each group of one birth year and region is reduced to the number of
members who enter on one day and leave on another, and to the number vaccinated each day. One sweep over these counts
says how many members, of those that leave on a given day, serve each day's vaccinated members. Its size depends on the calendar,
not on the number of members, and the members themselves are then found by joins on unique keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("birth_year", "region")
#: Parts in which the members of one day are numbered.
PARTS = 64


def numbered(df: DataFrame, keys: list[str], order: list[str], id_column: str, name: str) -> DataFrame:
    """Number the rows of each group from 1 in the given order, ties in any fixed order.

    Each value of ``order`` is numbered in parts by the id's hash, and the parts' counts give their offsets, so no task sorts a whole group.
    """
    part = [*keys, *order, "_part"]
    df = df.withColumn("_part", F.pmod(F.xxhash64(id_column), F.lit(PARTS)))
    before = Window.partitionBy(*keys).orderBy(*order, "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*part).orderBy(id_column))
    return df.join(offsets, part).withColumn(name, F.col("_before") + own).drop("_part", "_before")


ALLOTTED = "birth_year bigint, region string, until int, first_number bigint, day int, first_place bigint, n bigint"


def allot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Share each day's free members among those vaccinated that day, from counts sorted by group and day.

    Free members are drawn at random over their last days, so that the choice tells nothing about how long they stay;
    of those with the same last day, the earliest entered go first. All are taken if there are too few.
    """
    group, free, used = None, {}, {}
    columns = [c.split()[0] for c in ALLOTTED.split(", ")]
    for batch in batches:
        out = []
        for birth_year, region, day, until, vaccinated, n in batch.itertuples(index=False, name=None):
            if group != (birth_year, region):
                group, free, used = (birth_year, region), {}, {}
            if not vaccinated:
                free[until] = free.get(until, 0) + n
                continue
            free = {end: k for end, k in free.items() if end > day and k}
            ends = sorted(free)
            taken = [free[end] for end in ends]
            if sum(taken) > n:
                rng = np.random.default_rng([day % 2**32, zlib.crc32(f"{birth_year} {region}".encode())])
                taken = rng.multivariate_hypergeometric(taken, n, method="marginals").tolist()
            place = 1
            for end, k in zip(ends, taken, strict=True):
                if k:
                    out.append((birth_year, region, end, used.get(end, 0) + 1, day, place, k))
                    free[end] -= k
                    used[end] = used.get(end, 0) + k
                    place += k
        yield pd.DataFrame(out, columns=columns)


def match_new_vaccinees(members: DataFrame) -> DataFrame:
    """One row per member vaccinated during follow-up, with a comparator of the same birth year and region.

    ``members`` has one row per member: member_id, birth_year, region, index_date, exit_date, event and first_dose (null if never
    vaccinated); it is read several times, so pass a stored table. A comparator is in follow-up and unvaccinated on the match date, and its
    own follow-up ends with its first dose. Nobody serves twice, and a row stays unmatched only if no one is left for it;
    without a birth year or region it always does.
    """
    vaccinated = members.where("index_date < first_dose AND first_dose < exit_date").select(
        F.col("member_id").alias("vaccinated_id"), *GROUP, F.col("first_dose").alias("match_date"),
        F.col("exit_date").alias("vaccinated_exit"), F.col("event").alias("vaccinated_event"))
    known = "birth_year IS NOT NULL AND region IS NOT NULL"
    pool = members.where(known).withColumn("until", F.least("exit_date", "first_dose")).where("index_date < until")
    seekers = vaccinated.where(known).select("vaccinated_id", *GROUP, "match_date")

    group = ["CAST(birth_year AS BIGINT) AS birth_year", "region"]
    free = pool.selectExpr(*group, "unix_date(index_date) AS day", "unix_date(until) AS until", "false AS vaccinated")
    sought = seekers.selectExpr(*group, "unix_date(match_date) AS day", "unix_date(match_date) AS until", "true AS vaccinated")
    counts = free.unionByName(sought).groupBy(*GROUP, "day", "until", "vaccinated").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.repartition(*GROUP).sortWithinPartitions(*GROUP, "day", "vaccinated", "until").mapInPandas(allot, ALLOTTED)
    pairs = shares.withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1))).select(
        *GROUP, F.date_from_unix_date("until").alias("until"), (F.col("first_number") + F.col("i")).alias("number"),
        F.date_from_unix_date("day").alias("match_date"), (F.col("first_place") + F.col("i")).alias("place"))

    comparators = numbered(pool, [*GROUP, "until"], ["index_date"], "member_id", "number").select(
        *GROUP, "until", "number", F.col("member_id").alias("comparator_id"), F.col("until").alias("comparator_exit"),
        F.when(F.col("exit_date") == F.col("until"), F.col("event")).otherwise(0).alias("comparator_event"))
    served = numbered(seekers, [*GROUP, "match_date"], [], "vaccinated_id", "place")
    found = (pairs.join(comparators, [*GROUP, "until", "number"]).join(served, [*GROUP, "match_date", "place"])
             .select("vaccinated_id", "comparator_id", "comparator_exit", "comparator_event"))
    return vaccinated.drop(*GROUP).join(found, "vaccinated_id", "left")
