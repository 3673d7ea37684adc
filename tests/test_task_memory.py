"""What a task holds in memory: tables dealt out by their size, and stages that aren't computed anew within a task."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from cohortkit.plans.data_jobs import OPEN_WRITERS, write_clean_tables
from cohortkit.plans.study import StudyRun
from cohortkit.sources import io
from tests.helpers import d, tables_from_rows


def _members(spark, n: int = 40):
    """Made-up women who are insured for five years; every fourth one has no region."""
    return tables_from_rows(
        spark, member_demographics=[(f"m{i}", 1980, "F", "South" if i % 4 else None) for i in range(n)],
        enrollment=[(f"e{i}", f"m{i}", d("2010-01-01"), d("2015-01-01"), "Commercial") for i in range(n)])


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_analysis_set_starts_from_a_stored_cohort(spark):
    run = StudyRun(_members(spark))
    plan = _plan(run.analysis_set)
    assert "enroll_start" not in plan and "dx_code" not in plan


def test_members_are_dealt_to_more_tasks_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(io, "TASK_ROWS", 2)
    run = StudyRun(_members(spark))
    assert run.cohort.count() == 40 and run.cohort.rdd.getNumPartitions() == 20
    assert io.dealt_by(spark.range(100), ["id"], 200).rdd.getNumPartitions() == 100


def test_clean_and_quarantined_rows_are_written_without_a_sort(spark, scratch, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: seen.append(spark.conf.get(OPEN_WRITERS)) or write(self, *a, **b))
    before = spark.conf.get(OPEN_WRITERS)
    tables, counts = write_clean_tables(_members(spark), f"{scratch}/unsorted")
    assert set(seen) == {"2"} and spark.conf.get(OPEN_WRITERS) == before
    members = counts["member_demographics"]
    assert tables["member_demographics"].count() == 30 and (members["n_rows"], members["n_quarantined"]) == (40, 10)
