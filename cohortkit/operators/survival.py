"""Counting-process intervals, incidence rates, Kaplan-Meier and risk sets.

Per-member work (splitting follow-up at the exposure onset) is a narrow
projection with no shuffle. Time-indexed summaries aggregate first by day, so
their windows run over at most one row per distinct follow-up day (bounded by
the study length, about 6,600 days for an 18-year window), never over
members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.study import DEFAULT_STUDY, Study

INTERVAL_COVARIATES = ("member_id", "age_at_index", "region", "baseline_screen_n")


def split_intervals(analysis: DataFrame) -> DataFrame:
    """Split follow-up into (start, stop] rows at the protection onset.

    With o = onset - index and t = time_days: o NULL or o >= t gives one
    unexposed row (0, t]; o <= 0 one exposed row (0, t]; otherwise (0, o]
    unexposed without the event and (o, t] exposed with the member's event.
    """
    o = F.datediff("exposure_onset_date", "index_date")
    t = F.col("time_days")
    ev = F.col("event")

    def row(start, stop, event, exposed):
        return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"),
                        event.cast("int").alias("event"), F.lit(exposed).alias("exposed"))

    rows = (F.when(o.isNull() | (o >= t), F.array(row(F.lit(0), t, ev, 0)))
            .when(o <= 0, F.array(row(F.lit(0), t, ev, 1)))
            .otherwise(F.array(row(F.lit(0), o, F.lit(0), 0), row(o, t, ev, 1))))
    return analysis.select(*INTERVAL_COVARIATES, F.inline(rows))


def incidence_rates(intervals: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Events, person-years and rate per 1,000 person-years by time-varying exposure."""
    g = intervals.groupBy("exposed").agg(
        F.sum("event").cast("bigint").alias("events"),
        F.sum(F.col("stop") - F.col("start")).alias("days"))
    py = F.col("days") / F.lit(study.days_per_year)
    return g.select(
        F.when(F.col("exposed") == 1, "exposed (vaccinated) PT").otherwise("unexposed PT").alias("group"),
        "events",
        py.alias("person_years"),
        F.try_divide(F.lit(study.rate_per) * F.col("events"), py).alias("rate_per_1000py"),
    )


def kaplan_meier(analysis: DataFrame, time: str = "time_days", event: str = "event",
                 by: str = "exposure_status", study: Study = DEFAULT_STUDY) -> DataFrame:
    """Product-limit estimate per group, reported as cumulative incidence (percent).

    One row per group and distinct exit time (censor-only times included):
    n_risk = members with time >= t, n_event = events at t,
    cum_inc_pct = 100 * (1 - S(t)).
    """
    per_time = analysis.groupBy(by, time).agg(
        F.count(F.lit(1)).alias("n_exit"), F.sum(event).cast("bigint").alias("n_event"))
    from_end = Window.partitionBy(by).orderBy(F.col(time).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    from_start = Window.partitionBy(by).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_time.withColumn("n_risk", F.sum("n_exit").over(from_end).cast("bigint"))
    surv = F.product(F.lit(1.0) - F.col("n_event") / F.col("n_risk")).over(from_start)
    return with_risk.select(
        F.col(by).alias("group"),
        (F.col(time) / F.lit(study.days_per_year)).alias("time_years"),
        "n_risk", "n_event",
        (F.lit(100.0) * (F.lit(1.0) - surv)).alias("cum_inc_pct"),
    )


def risk_sets(intervals: DataFrame) -> DataFrame:
    """Number at risk (start < t <= stop) and events at each event day, overall and exposed.

    Each interval adds +1 at its stop day and -1 at its start day; a running
    sum from the last day down gives the number at risk with no
    interval-by-day join.
    """
    exp = F.col("exposed") == 1
    deltas = intervals.select(F.inline(F.array(
        F.struct(F.col("stop").alias("day"), F.lit(1).alias("d_all"), exp.cast("int").alias("d_exp"),
                 F.col("event").alias("ev_all"), (F.col("event") * exp.cast("int")).alias("ev_exp")),
        F.struct(F.col("start").alias("day"), F.lit(-1).alias("d_all"), (-exp.cast("int")).alias("d_exp"),
                 F.lit(0).alias("ev_all"), F.lit(0).alias("ev_exp")),
    )))
    daily = deltas.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("d_all", "d_exp", "ev_all", "ev_exp")])
    w = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select(
        "day",
        F.sum("d_all").over(w).cast("bigint").alias("n_at_risk"),
        F.col("ev_all").cast("bigint").alias("n_events"),
        F.sum("d_exp").over(w).cast("bigint").alias("n_at_risk_exposed"),
        F.col("ev_exp").cast("bigint").alias("n_events_exposed"),
    ).where(F.col("n_events") > 0))
