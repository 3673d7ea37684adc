"""Cohort jobs: coverage periods, entry, eligibility filters, the cohort and its funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import date_lit
from cohortkit.operators import cohort as C
from cohortkit.plans.study import StudyRun
from cohortkit.sources.io import output_path, write_csv, write_table
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY, Study


def merge_coverage_periods(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Continuous coverage periods per member (gaps up to ``gap_days`` bridged)."""
    return C.merge_spans(load_tables(spark, data_dir).enrollment, gap_days=study.gap_days)


def index_dates(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cohort entry per member: first period with a full baseline ending in the study window."""
    return C.study_entries(load_tables(spark, data_dir).enrollment, study)


def demographic_filter(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Entries of female members aged at least 18 at index, with demographics."""
    t = load_tables(spark, data_dir)
    out = C.demographic_filter(C.study_entries(t.enrollment, study), t.member_demographics, study)
    return out.select("member_id", "index_date", "birth_year", "age_at_index", "sex", "region")


def washout_filter(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Entries without an outcome diagnosis on or before the index date."""
    t = load_tables(spark, data_dir)
    return C.washout(C.study_entries(t.enrollment, study), t.medical_claims, study.outcome_dx).select(
        "member_id", "index_date")


def alive_at_index(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Entries of members not dead on or before the index date, with their death date."""
    t = load_tables(spark, data_dir)
    return C.alive_at_index(C.study_entries(t.enrollment, study), t.mortality).select(
        "member_id", "index_date", "death_date")


def censor_dates(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """End of follow-up per entry: earliest of period end, study end and death."""
    t = load_tables(spark, data_dir)
    e = C.study_entries(t.enrollment, study).join(C.death_dates(t.mortality), "member_id", "left")
    return C.censor_date(e, study).select("member_id", "index_date", "followup_end")


def eligibility_flags(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Five eligibility flags for every member."""
    return C.eligibility_flags(load_tables(spark, data_dir), study)


def cohort_attrition(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Six-step attrition funnel."""
    return StudyRun(load_tables(spark, data_dir), study).attrition


def cohort_audit(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Consistency checks of the cohort against its funnel and its own rules."""
    run = StudyRun(load_tables(spark, data_dir), study)
    return C.cohort_audit(run.cohort, run.attrition, study)


class CohortSizeMismatch(AssertionError):
    """The cohort row count differs from the last attrition step."""


def build_cohort(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                 out_dir: str | None = None) -> DataFrame:
    """Build and write the cohort table, the attrition table and its CSV export.

    Fails if the written cohort's size differs from the funnel's last step.
    Returns the written cohort.
    """
    return write_cohort(StudyRun(load_tables(spark, data_dir), study), out_dir)


def write_cohort(run: StudyRun, out_dir: str | None = None) -> DataFrame:
    """Write a run's cohort and funnel as ``build_cohort`` does; returns the written cohort."""
    spark = run.tables.spark
    cohort = write_table(run.cohort, output_path(spark, "cohort", out_dir))
    attr = write_table(run.attrition, output_path(spark, "attrition", out_dir))
    write_csv(attr, output_path(spark, "attrition_csv", out_dir), order_by=["step"])
    final = attr.where(F.col("step") == 6).select("n_remaining").collect()
    n_final = final[0][0] if final else 0
    n_cohort = cohort.count()
    if n_final != n_cohort:
        raise CohortSizeMismatch(f"cohort has {n_cohort} rows but the funnel ends at {n_final}")
    return cohort


def cohort_parameter_grid(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                          gaps: tuple[int, ...] = (0, 30, 45, 60, 90),
                          baselines: tuple[int, ...] = (180, 365, 730)) -> DataFrame:
    """Attrition counts for every (bridged gap, baseline length) pair in one plan.

    The spans are replicated once per gap and merged with the gap as part of
    the key, periods are replicated once per baseline length, and the funnel
    counts are grouped by (gap, baseline): each raw table is scanned once for
    the whole grid.
    """
    t = load_tables(spark, data_dir)
    spans = t.enrollment.select("member_id", "enroll_start", "enroll_end").withColumn(
        "gap_days", F.explode(F.array(*[F.lit(g) for g in gaps])))
    periods = C.merge_spans(spans, key=["member_id", "gap_days"], gap_days="gap_days")
    periods = periods.withColumn("baseline_days", F.explode(F.array(*[F.lit(b) for b in baselines])))
    b = F.col("baseline_days")
    qualifying = periods.where(
        (F.datediff("cov_end", "cov_start") >= b)
        & F.date_add("cov_start", b).between(date_lit(study.study_start), date_lit(study.study_end)))
    entries = (qualifying.groupBy("member_id", "gap_days", "baseline_days")
               .agg(F.min("cov_start").alias("cov_start"))
               .select("member_id", "gap_days", "baseline_days",
                       F.date_add("cov_start", F.col("baseline_days")).alias("index_date")))
    members = C.distinct_members(t.member_demographics).select("member_id", "birth_year", "sex")
    first = C.first_outcome_dates(t.medical_claims, study.outcome_dx)
    deaths = C.death_dates(t.mortality)
    j = entries.join(members, "member_id").join(first, "member_id", "left").join(deaths, "member_id", "left")
    female = F.coalesce(F.col("sex") == F.lit(study.sex), F.lit(False))
    adult = female & F.coalesce((F.year("index_date") - F.col("birth_year")) >= study.min_age, F.lit(False))
    clean = adult & (F.col("first_outcome_date").isNull() | (F.col("first_outcome_date") > F.col("index_date")))
    alive = clean & (F.col("death_date").isNull() | (F.col("death_date") > F.col("index_date")))
    per_cell = j.groupBy("gap_days", "baseline_days").agg(
        F.count_if(female).alias("n3"), F.count_if(adult).alias("n4"), F.count_if(clean).alias("n5"),
        F.count_if(alive).alias("n6"))
    base = members.agg(F.count(F.lit(1)).alias("n1"),
                       F.count_if(F.coalesce(F.col("sex") == F.lit(study.sex), F.lit(False))).alias("n2")).collect()[0]
    grid = spark.createDataFrame([(g, bl) for g in gaps for bl in baselines], "gap_days int, baseline_days int")
    cells = grid.join(per_cell, ["gap_days", "baseline_days"], "left")
    steps = [F.lit(int(base["n1"])), F.lit(int(base["n2"]))] + [F.coalesce(F.col(f"n{i}"), F.lit(0)) for i in (3, 4, 5, 6)]
    return cells.select("gap_days", "baseline_days", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), s.cast("bigint").alias("n_remaining")) for i, s in enumerate(steps)])))
