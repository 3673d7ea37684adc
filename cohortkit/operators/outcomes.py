"""Outcome ascertainment and the analysis set.

Claim lines are first reduced to one row per (member, claim day) with a line
count, so joining them to the one-row-per-member cohort touches at most one
row per member and calendar day however many lines a member has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.study import DEFAULT_STUDY, Study


def daily_lines(claims: DataFrame, column: str, codes) -> DataFrame:
    """Lines whose ``column`` is exactly one of ``codes``, counted per member and day."""
    return (claims.where(F.col(column).isin(list(codes)))
            .groupBy("member_id", "claim_date").agg(F.count(F.lit(1)).alias("n_lines")))


def has_study_code(study: Study = DEFAULT_STUDY) -> Column:
    """Whether a claim line has an outcome diagnosis, a screening procedure or a vaccine CPT."""
    return F.col("dx_code").isin(list(study.outcome_dx)) | F.col("proc_code").isin([*study.screening_proc, *study.vaccine_cpt])


def study_claim_days(claims: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One pass over the claim lines the study needs, reduced to one row per member and day.

    Keeps lines with an outcome diagnosis, a screening procedure or a vaccine
    CPT (one pushed-down filter), and per (member_id, claim_date) counts the
    outcome lines (n_outcome) and screening lines (n_screen) and keeps the
    lowest vaccine CPT of the day (vaccine_cpt, NULL if none). Every later
    step (washout, first event, screening count, claims evidence) reads this
    table instead of rescanning the claim lines.
    """
    dx = F.col("dx_code").isin(list(study.outcome_dx))
    scr = F.col("proc_code").isin(list(study.screening_proc))
    vac = F.col("proc_code").isin(list(study.vaccine_cpt))
    return (claims.where(has_study_code(study)).groupBy("member_id", "claim_date").agg(
        F.count_if(dx).alias("n_outcome"), F.count_if(scr).alias("n_screen"),
        F.min(F.when(vac, F.col("proc_code"))).alias("vaccine_cpt")))


def days_with(claim_days: DataFrame, count_col: str) -> DataFrame:
    """(member_id, claim_date, n_lines) rows of the days with at least one counted line."""
    return claim_days.where(F.col(count_col) > 0).select(
        "member_id", "claim_date", F.col(count_col).alias("n_lines"))


def first_event(cohort: DataFrame, claims: DataFrame, codes, days: DataFrame | None = None) -> DataFrame:
    """Earliest listed diagnosis with index_date < claim_date <= followup_end, per member.

    ``days`` may give precomputed (member_id, claim_date, n_lines) outcome days.
    """
    days = (daily_lines(claims, "dx_code", codes) if days is None else days).alias("l")
    c = cohort.select("member_id", "index_date", "followup_end").alias("c")
    j = c.join(days, (F.col("c.member_id") == F.col("l.member_id"))
               & (F.col("l.claim_date") > F.col("c.index_date"))
               & (F.col("l.claim_date") <= F.col("c.followup_end")), "inner")
    return j.groupBy(F.col("c.member_id").alias("member_id")).agg(F.min("l.claim_date").alias("event_date"))


def baseline_count(cohort: DataFrame, claims: DataFrame, codes, days: DataFrame | None = None) -> DataFrame:
    """Listed procedure lines on or before the index date per cohort member (0 if none).

    ``days`` may give precomputed (member_id, claim_date, n_lines) procedure days.
    """
    days = (daily_lines(claims, "proc_code", codes) if days is None else days).alias("l")
    c = cohort.select("member_id", "index_date").alias("c")
    j = c.join(days, (F.col("c.member_id") == F.col("l.member_id"))
               & (F.col("l.claim_date") <= F.col("c.index_date")), "left")
    return j.groupBy(F.col("c.member_id").alias("member_id")).agg(
        F.coalesce(F.sum("l.n_lines"), F.lit(0)).cast("bigint").alias("baseline_screen_n"))


ANALYSIS_COLUMNS = ("member_id", "index_date", "exposure_status", "exposure_onset_date", "age_at_index",
                    "region", "baseline_screen_n", "event", "exit_date", "time_days")


def analysis_set(followup: DataFrame, cohort: DataFrame, events: DataFrame, screening: DataFrame) -> DataFrame:
    """One row per member with time at risk: event, exit date, days and covariates.

    Members whose exit is on or before the index date (time_days <= 0) are
    dropped, so the set can be smaller than the cohort.
    """
    j = (followup.join(cohort.select("member_id", "age_at_index", "region"), "member_id", "inner")
         .join(events, "member_id", "left")
         .join(screening, "member_id", "left"))
    exit_date = F.coalesce("event_date", "followup_end")
    out = j.select(
        "member_id", "index_date", "exposure_status", "exposure_onset_date", "age_at_index", "region",
        F.coalesce("baseline_screen_n", F.lit(0).cast("bigint")).alias("baseline_screen_n"),
        F.col("event_date").isNotNull().cast("int").alias("event"),
        exit_date.alias("exit_date"),
        F.datediff(exit_date, F.col("index_date")).alias("time_days"),
    )
    return out.where(F.col("time_days") > 0)


def outcome_summary(analysis: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Members, events and person-years by ever-vaccinated status plus a 'total' row.

    One pass: ``rollup`` computes the groups and the grand total together. An
    empty analysis set has the 'total' row alone, with zeros.
    """
    counts = analysis.rollup("exposure_status").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.sum("event").cast("bigint").alias("n_events"),
        F.sum("time_days").cast("bigint").alias("days"),
        F.grouping("exposure_status").cast("int").alias("is_total"),
    )
    nothing = analysis.sparkSession.range(1).selectExpr(
        "cast(null as string) AS exposure_status", "0L AS n_members", "0L AS n_events", "0L AS days", "1 AS is_total")
    g = counts.unionByName(nothing).groupBy("exposure_status", "is_total").agg(
        *[F.sum(c).alias(c) for c in ("n_members", "n_events", "days")])
    return g.select(
        F.when(F.col("is_total") == 1, F.lit("total")).otherwise(F.col("exposure_status")).alias("exposure_status"),
        "n_members", "n_events",
        F.round(F.col("days") / F.lit(study.days_per_year), 1).alias("person_years"),
    )


#: Diagnoses (ICD-10-CM) of the baseline table: hypertension, diabetes, anxiety, reflux, asthma.
COMORBIDITIES = ("I10", "E11.9", "F41.1", "K21.9", "J45.909")


def baseline_characteristics(analysis: DataFrame, claims: DataFrame, diagnoses: tuple[str, ...] = COMORBIDITIES) -> DataFrame:
    """Means and shares of vaccinated and unvaccinated members at index, with standardized differences.

    One row per characteristic and level: the means of age and screening count, and the share of members in each region
    and with each of ``diagnoses`` on or before the index date. ``std_diff`` is the difference over the root of the
    groups' mean variance, null where that is 0 or undefined; an empty group has null values.
    """
    groups = {"vaccinated": F.col("exposure_status") == "vaccinated", "unvaccinated": F.col("exposure_status") != "vaccinated"}
    means = ("age_at_index", "baseline_screen_n")
    only = lambda own, c: F.when(own, F.col(c))
    total = analysis.agg(*[F.count_if(own).alias(f"n_{g}") for g, own in groups.items()],
                         *[f(only(own, c)).alias(f"{name}_{c}_{g}") for g, own in groups.items() for c in means
                           for name, f in (("mean", F.avg), ("var", F.var_samp))]).first()
    spark = analysis.sparkSession
    numbers = spark.createDataFrame(
        [(c, "mean", *[total[f"{k}_{c}_{g}"] for g in groups for k in ("mean", "var")]) for c in means],
        "characteristic string, level string, vaccinated double, var1 double, unvaccinated double, var0 double")

    first = (claims.where(F.col("dx_code").isin(list(diagnoses))).groupBy("member_id", F.col("dx_code").alias("level"))
             .agg(F.min("claim_date").alias("since")))
    ill = (analysis.select("member_id", "index_date", "exposure_status").join(first, "member_id")
           .where("since <= index_date").select(F.lit("diagnosis").alias("characteristic"), "level", "exposure_status"))
    living = analysis.where("region IS NOT NULL").select(F.lit("region").alias("characteristic"), F.col("region").alias("level"), "exposure_status")
    always = spark.createDataFrame([("diagnosis", d, None) for d in diagnoses], "characteristic string, level string, exposure_status string")
    share = lambda g: F.count_if(groups[g]) / F.lit(float(total[f"n_{g}"]) or None).cast("double")
    shares = ill.unionByName(living).unionByName(always).groupBy("characteristic", "level").agg(*[share(g).alias(g) for g in groups])
    variance = lambda g: F.col(g) * (1 - F.col(g))
    every = shares.withColumn("var1", variance("vaccinated")).withColumn("var0", variance("unvaccinated")).unionByName(numbers)
    root = F.sqrt((F.col("var1") + F.col("var0")) / 2)
    return every.select("characteristic", "level", "vaccinated", "unvaccinated",
                        F.when(root > 0, (F.col("vaccinated") - F.col("unvaccinated")) / root).alias("std_diff"))
