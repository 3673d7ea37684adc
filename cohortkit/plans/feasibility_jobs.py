"""Feasibility jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import feasibility as FE
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY, Study

PROFILE_COLUMNS = ("member_id", "sex", "attained_age", "days_covered", "in_registry", "in_claims")


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members covered by each data source."""
    return FE.source_coverage(load_tables(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Members with vaccine evidence by source family."""
    return FE.source_overlap(load_tables(spark, data_dir), study)


def member_profile(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                   as_of_year: int | None = None) -> DataFrame:
    """Per-member feasibility profile."""
    return FE.member_profile(load_tables(spark, data_dir), study, as_of_year).select(*PROFILE_COLUMNS)


def demographic_coverage(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Members by sex, age band and region."""
    return FE.demographic_coverage(FE.member_profile(load_tables(spark, data_dir), study))


def feasibility_funnel(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rough feasibility funnel from raw tables."""
    return FE.feasibility_funnel(FE.member_profile(load_tables(spark, data_dir), study), study)


def feasibility_report(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                       view_name: str = "feasibility_counts") -> DataFrame:
    """The 26-row feasibility report, published as the temporary view ``view_name``."""
    out = FE.feasibility_report(load_tables(spark, data_dir), study)
    out.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per table."""
    return FE.approx_source_coverage(load_tables(spark, data_dir))
