"""Whole jobs: laws that tie their outputs together, on the small data folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators import cohort
from cohortkit.operators import contracts as V
from cohortkit.operators import survival as SV
from cohortkit.plans import analysis_jobs as A
from cohortkit.plans import cohort_jobs as C
from cohortkit.plans import data_jobs as D
from cohortkit.plans import feasibility_jobs as FJ
from cohortkit.plans.study import StudyRun
from cohortkit.sources.schemas import TABLE_NAMES
from cohortkit.sources.tables import load_tables


def test_parameter_grid_contains_the_preset_funnel(spark, sf001):
    grid = C.cohort_parameter_grid(spark, sf001)
    preset = sorted((r.step, r.n_remaining) for r in grid.where("gap_days = 45 AND baseline_days = 365").collect())
    attrition = sorted((r.step, r.n_remaining) for r in C.cohort_attrition(spark, sf001).collect())
    assert preset == attrition
    assert grid.count() == 5 * 3 * 6
    for (g, b), steps in _by_cell(grid).items():
        assert steps == sorted(steps, reverse=True), (g, b)


def _by_cell(grid):
    cells = {}
    for r in grid.orderBy("step").collect():
        cells.setdefault((r.gap_days, r.baseline_days), []).append(r.n_remaining)
    return cells


def test_cohort_audit_passes(spark, odd):
    rows = C.cohort_audit(spark, odd).collect()
    assert len(rows) == 6 and all(r.passed for r in rows)


def test_build_cohort_writes_and_matches_funnel(spark, sf001, scratch):
    cohort = C.build_cohort(spark, sf001, out_dir=f"{scratch}/cohort-job")
    final = [r.n_remaining for r in spark.read.parquet(f"{scratch}/cohort-job/attrition").collect() if r.step == 6]
    assert final == [cohort.count()]
    csv = spark.read.option("header", True).csv(f"{scratch}/cohort-job/attrition_csv")
    assert [int(r.step) for r in csv.collect()] == [1, 2, 3, 4, 5, 6]


def test_outcome_summary_total_row(spark, sf001, scratch):
    rows = {r.exposure_status: r for r in A.outcome_summary(spark, sf001, out_dir=f"{scratch}/os").collect()}
    parts = [r for k, r in rows.items() if k != "total"]
    assert rows["total"].n_members == sum(r.n_members for r in parts)
    assert rows["total"].n_events == sum(r.n_events for r in parts)


def test_incidence_totals_equal_analysis_set(spark, odd):
    run = StudyRun(load_tables(spark, odd))
    rates = SV.incidence_rates(run.intervals).collect()
    a = run.analysis_set.agg(F.sum("event").alias("e"), F.sum("time_days").alias("d")).collect()[0]
    assert sum(r.events for r in rates) == a.e
    assert abs(sum(r.person_years for r in rates) * 365.25 - a.d) < 1e-6


def test_feasibility_funnel_split_adds_up(spark, odd):
    rows = {r.seq: r.n_members for r in FJ.feasibility_funnel(spark, odd).collect()}
    assert rows[34] + rows[35] == rows[33]


def test_quarantine_counts_add_up(spark, odd, scratch):
    rows = D.validate_and_quarantine(spark, odd, out_dir=f"{scratch}/vq").collect()
    assert len(rows) == 8
    for r in rows:
        assert r.n_clean + r.n_quarantined == r.n_rows
    t, root = load_tables(spark, odd), f"{scratch}/vq/validation"
    q = spark.read.parquet(f"{root}/tables/member_demographics").where("state = 'quarantined'")
    assert q.count() > 0 and q.where((F.size("broken_rules") == 0) | F.col("broken_rules").isNull() | F.col("table_name").isNull()).count() == 0
    same = lambda a, b: sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert same(spark.read.parquet(f"{root}/report/not_null"), V.check_not_null(t))
    assert same(spark.read.parquet(f"{root}/report/value_rules"), V.check_value_rules(t))
    assert {r.table_name: r.n_rows for r in rows} == {name: t[name].count() for name in TABLE_NAMES}


def test_full_study_run_builds_its_cohort_once(spark, sf001, scratch, monkeypatch):
    built, build = [], cohort.build_cohort
    monkeypatch.setattr(cohort, "build_cohort", lambda *a: built.append(a) or build(*a))
    n = {r["output_name"]: r["n_rows"] for r in D.full_study_run(spark, sf001, out_dir=f"{scratch}/full").collect()}
    written, analysed = (spark.read.parquet(f"{scratch}/full/full_study_run/{p}cohort") for p in ("", "analysis/"))
    assert len(built) == 1 and n["build_cohort"] == written.count() > 0
    assert written.exceptAll(analysed).isEmpty() and analysed.exceptAll(written).isEmpty()


def test_clean_tables_keep_their_rows_and_columns(spark, odd, scratch):
    t = load_tables(spark, odd)
    t = t.replace(mortality=t.mortality.limit(0))
    clean, counts = D.write_clean_tables(t, f"{scratch}/clean")
    assert counts["mortality"]["n_rows"] == 0 and clean["mortality"].count() == 0
    for name, df in clean.items():
        want = V.annotate_violations(t, name).where(F.size("broken_rules") == 0).drop("broken_rules")
        assert df.columns == t[name].columns and df.exceptAll(want).isEmpty() and want.exceptAll(df).isEmpty()


def test_profiles_read_each_feed_once(spark, odd):
    for job, feeds in ((D.top_providers_by_claim_lines, 2), (D.approx_load_delay_quantiles, 3)):
        plan = job(spark, odd)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == feeds


def test_approximate_coverage_within_tolerance(spark, odd):
    approx = {r.table_name: r.approx_members for r in FJ.approx_source_coverage(spark, odd).collect()}
    t = load_tables(spark, odd)
    for name, est in approx.items():
        exact = t[name].select("member_id").where(F.col("member_id").isNotNull()).distinct().count()
        assert abs(est - exact) <= 0.05 * exact, name
