"""Runs of the study compared with each other, the baseline table and corrected registry products (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortkit.operators import cohort
from cohortkit.operators.outcomes import baseline_characteristics
from cohortkit.operators.quality import correct_products, reconcile
from cohortkit.plans import analysis_jobs, comparison_jobs
from cohortkit.plans.cohort_jobs import cohort_parameter_grid
from cohortkit.plans.study import StudyRun
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY
from tests.helpers import PRODUCT_ROWS, d, tables_from_rows, ts


@pytest.fixture(scope="module")
def effects(spark, sf001):
    return {r["model"]: tuple(r)[1:] for r in analysis_jobs.vaccine_effectiveness(spark, sf001).collect()}


def _same(a, b):
    return all(x == y or x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b, strict=True))


def test_grid_cell_of_the_study_equals_its_estimates(spark, sf001, effects):
    rows = comparison_jobs.cohort_parameter_grid_effectiveness(spark, sf001, gaps=(0, 45), baselines=(365, 730)).collect()
    assert len(rows) == 8
    for r in rows:
        if (r["gap_days"], r["baseline_days"]) == (45, 365):
            assert _same(tuple(r)[4:], effects[r["model"]])
    last = {(r["gap_days"], r["baseline_days"]): r["n_remaining"] for r in cohort_parameter_grid(spark, sf001).where("step = 6").collect()}
    assert all(0 < r["n_members"] <= last[r["gap_days"], r["baseline_days"]] for r in rows)


def test_snapshot_of_all_rows_has_no_bias(spark, sf001, effects):
    rows = comparison_jobs.late_load_bias(spark, sf001, dates=(dt.date(2016, 7, 1), dt.date(2090, 1, 1))).collect()
    assert len(rows) == 4 and all(r["n_events_snapshot"] <= r["n_events_full"] for r in rows)
    for r in rows:
        if r["extract_date"].year == 2090:
            assert r["n_events_full"] == effects[r["model"]][0] and _same([r["hr_full"]], effects[r["model"]][1:2])
            assert r["hr_full"] is None or r["hr_ratio"] == pytest.approx(1)


def test_runs_on_the_same_enrollment_merge_it_once(spark, monkeypatch):
    merged, merge = [], cohort.merge_spans
    monkeypatch.setattr(cohort, "merge_spans", lambda *a, **b: merged.append(b["gap_days"]) or merge(*a, **b))
    claim = lambda i, member, loaded: (i, member, d("2009-05-01"), "N87.1", None, "11", "P1", ts(loaded))
    base = StudyRun(tables_from_rows(
        spark, member_demographics=[(m, 1980, "F", "South") for m in "abc"],
        enrollment=[(f"{m}{k}", m, d(f"20{y}-01-01"), d(f"20{y + 1}-12-01"), "Commercial") for m in "abc" for k, y in enumerate((10, 12))],
        medical_claims=[claim("1", "a", "2009-06-01"), claim("2", "b", "2016-01-01")]))
    narrow = DEFAULT_STUDY.with_(gap_days=0)
    members = lambda run: sorted(r["member_id"] for r in run.cohort.collect())
    assert members(base.snapshot(DEFAULT_STUDY, "2015-01-01 00:00:00")) == ["b", "c"]
    assert [members(base.variant(s)) for s in (DEFAULT_STUDY, narrow, narrow)] == [["c"]] * 3
    assert merged == [DEFAULT_STUDY.gap_days, 0]


def test_raw_variant_equals_the_study(spark, sf001, effects):
    rows = comparison_jobs.quarantined_analysis(spark, sf001).collect()
    assert sorted((r["model"], r["variant"]) for r in rows) == sorted((m, v) for m in effects for v in ("clean", "raw"))
    assert all(_same(tuple(r)[3:], effects[r["model"]]) for r in rows if r["variant"] == "raw")


def test_corrected_registry_flags_the_unresolved_rows(spark, sf001):
    t = load_tables(spark, sf001)
    judged = correct_products(t.vaccine_registry, t.medical_claims, t.product_availability).cache()
    columns = ["corrected_cvx_code AS cvx_code" if c == "cvx_code" else c for c in t.vaccine_registry.columns]
    again = reconcile(judged.selectExpr(*columns), t.medical_claims, t.product_availability)
    flagged = again.where("flagged").select("registry_id").exceptAll(judged.where("action = 'unresolved'").select("registry_id"))
    assert judged.count() == t.vaccine_registry.count() and flagged.isEmpty()
    assert again.where("flagged").count() == judged.where("action = 'unresolved'").count()


def test_products_are_corrected_only_if_one_code_fits(spark):
    dose = lambda i, member, date, code: (i, member, d(date), code, 1, "WESTIIS", ts("2020-01-01"))
    claim = lambda member, cpt: ("c" + member + cpt, member, d("2012-01-01"), "Z23", cpt, "11", "P1", ts("2012-02-01"))
    t = tables_from_rows(
        spark, product_availability=PRODUCT_ROWS,
        vaccine_registry=[dose("1", "A", "2012-01-01", 165), dose("2", "A", "2012-01-01", 62), dose("3", "B", "2012-01-01", 165), dose("3", "B", "2012-01-01", 165),
                          dose("4", "C", "2012-01-01", None), dose("5", "C", "2018-01-01", 62), dose("6", "D", "2012-01-01", 165)],
        medical_claims=[claim("A", "90649"), claim("B", "90649"), claim("B", "90650"), claim("C", "90650")])
    got = correct_products(t.vaccine_registry, t.medical_claims, t.product_availability).collect()
    assert sorted((r["registry_id"], r["corrected_cvx_code"], r["action"]) for r in got) == [
        ("1", 62, "corrected"), ("2", 62, "kept"), ("3", 165, "unresolved"), ("3", 165, "unresolved"), ("4", 118, "corrected"),
        ("5", 62, "unresolved"), ("6", 165, "unresolved")]


def test_baseline_table(spark):
    members = [("a", "vaccinated", 20, 1, "West"), ("b", "vaccinated", 24, 3, None), ("c", "unvaccinated", 30, 2, "West"),
               ("e", "unvaccinated", 40, 2, "South"), ("f", "unvaccinated", 50, 2, "West")]
    df = spark.createDataFrame([(m, d("2015-01-01"), s, a, n, r) for m, s, a, n, r in members],
                               "member_id string, index_date date, exposure_status string, age_at_index int, baseline_screen_n bigint, region string")
    claims = spark.createDataFrame([("a", "I10", d("2015-01-01")), ("a", "I10", d("2010-01-01")), ("b", "I10", d("2015-01-02")), ("c", "K21.9", d("2001-01-01")),
                                    ("c", "i10", d("2001-01-01")), ("x", "I10", d("2001-01-01"))], "member_id string, dx_code string, claim_date date")
    got = {(r[0], r[1]): r[2:] for r in baseline_characteristics(df, claims).collect()}
    assert got["age_at_index", "mean"] == pytest.approx((22, 40, -18 / math.sqrt((8 + 100) / 2)))
    assert got["baseline_screen_n", "mean"] == pytest.approx((2, 2, 0))
    assert got["region", "West"] == pytest.approx((1 / 2, 2 / 3, (1 / 2 - 2 / 3) / math.sqrt((1 / 4 + 2 / 9) / 2)))
    assert got["diagnosis", "I10"] == pytest.approx((1 / 2, 0, (1 / 2) / math.sqrt(1 / 8)))
    assert got["diagnosis", "E11.9"] == (0, 0, None) and len(got) == 2 + 2 + 5
    one = {(r[0], r[1]): r[2:] for r in baseline_characteristics(df.where("member_id = 'a'"), claims).collect()}
    assert one["age_at_index", "mean"] == (20, None, None) and one["diagnosis", "I10"] == (1, None, None)
