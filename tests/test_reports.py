"""Feasibility report, table checks, registry summaries and cohort audit against values worked out by hand (all rows made up for the tests)."""

from __future__ import annotations

import pytest

from cohortkit.operators import contracts as V
from cohortkit.operators import feasibility as FE
from cohortkit.operators import quality as Q
from cohortkit.operators.cohort import cohort_audit
from cohortkit.operators.exposure import exposure_summary
from cohortkit.sources.io import preview, table_counts
from cohortkit.sources.tables import load_tables
from tests.helpers import PRODUCT_ROWS, d, tables_from_rows, ts

AT = ts("2020-01-01")


@pytest.fixture(scope="module")
def tables(spark):
    dose = lambda i, member, date, code, source="WESTIIS", number=1: (i, member, d(date), code, number, source, AT)
    claim = lambda i, member, cpt, provider="P1": (i, member, d("2012-01-01"), "Z23", cpt, "11", provider, AT)
    return tables_from_rows(
        spark, product_availability=PRODUCT_ROWS, provider=[("P1", "Pediatrics", "West"), ("P2", None, "")],
        member_demographics=[("a", 2000, "F", "West"), ("a", 2000, "F", "West"), ("b", 1899, "M", "west"), ("c", 1990, "F", None), ("e", 1980, "F", "South"),
                             ("g", 2010, "F", "Northeast")],
        enrollment=[("1", "a", d("2010-01-01"), d("2011-01-01"), "Medicaid"), ("2", "c", d("2010-01-01"), d("2010-12-31"), "medicaid"),
                    ("3", "e", d("2010-01-01"), d("2015-01-01"), None), ("3", "gone", d("2010-01-02"), d("2010-01-01"), "Commercial")],
        vaccine_registry=[dose("1", "a", "2012-01-01", 62), dose("2", "a", "2012-01-01", 165), dose("2", "a", "2012-01-01", 165),
                          dose("3", "b", "2013-01-01", 118, "EASTIIS", 0), dose("4", "gone", "2013-01-01", None, "MIDIIS")],
        medical_claims=[claim("1", "a", "90649"), claim("2", "c", "99213", None), claim("3", "c", "99213", "P9"), claim("4", "gone", "99213")],
        pharmacy_claims=[("1", "gone", d("2012-01-01"), "58160-0830-11", -1, AT), ("2", "c", d("2012-01-01"), "other", None, AT)],
        mortality=[("b", d("2020-01-01"), "NDI"), ("b", d("2020-01-01"), "ndi")])


def test_feasibility_report(tables):
    rows = FE.feasibility_report(tables).collect()
    assert [r["seq"] for r in rows] == [*range(1, 6), *range(10, 15), *range(20, 30), *range(30, 36)]
    assert [r["n_members"] for r in rows] == [5, 3, 2, 3, 1, 3, 1, 0, 2, 2, 4, 1, 1, 1, 2, 1, 1, 0, 1, 1, 5, 4, 3, 2, 1, 1]
    assert [r["pct_of_total"] for r in rows[:5]] == [100, 60, 40, 60, 20]
    parts = [FE.source_coverage(tables), FE.source_overlap(tables), FE.demographic_coverage(FE.member_profile(tables)), FE.feasibility_funnel(FE.member_profile(tables))]
    assert [tuple(r)[:4] for r in rows] == [tuple(r) for part in parts for r in part.orderBy("seq").collect()]


def test_report_of_empty_tables(spark):
    rows = FE.feasibility_report(tables_from_rows(spark)).collect()
    assert len(rows) == 26 and all(r["n_members"] == 0 and r["pct_of_total"] is None for r in rows)


def test_report_reads_each_table_once(spark, sf001):
    plan = FE.feasibility_report(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6
    assert FE.source_coverage(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 5


def test_nulls_in_required_columns(tables):
    found = V.check_not_null(tables).collect()
    assert len(found) == 32
    assert {tuple(r) for r in found if r["n_null"]} == {
        ("member_demographics", "region", 1), ("enrollment", "plan_type", 1), ("provider", "specialty", 1),
        ("pharmacy_claims", "days_supply", 1), ("vaccine_registry", "cvx_code", 1)}


def test_repeated_and_missing_keys(spark, tables):
    found = {r["table_name"]: tuple(r)[2:] for r in V.check_primary_keys(tables).collect()}
    assert found["member_demographics"] == (0, 1, 2) and found["enrollment"] == (0, 1, 2) and found["provider"] == (0, 0, 0)
    df = spark.createDataFrame([(None,), (None,), ("x",), ("x",), ("x",), ("y",), ("y",), ("z",)], "k string")
    assert tuple(V.check_primary_key(df, "t", "k").first()) == ("t", "k", 2, 2, 5)


def test_references_without_a_parent(tables):
    assert {tuple(r) for r in V.check_foreign_keys(tables).collect()} == {
        ("enrollment", "member_id", "member_demographics", 1, 1), ("medical_claims", "member_id", "member_demographics", 1, 1),
        ("medical_claims", "provider_id", "provider", 1, 1), ("pharmacy_claims", "member_id", "member_demographics", 1, 1),
        ("vaccine_registry", "member_id", "member_demographics", 1, 1), ("mortality", "member_id", "member_demographics", 0, 0)}


def test_broken_value_rules(tables):
    assert {r["rule_name"]: r["n_violations"] for r in V.check_value_rules(tables).collect()} == {
        "birth_year_range": 1, "sex_values": 0, "region_values": 1, "enroll_order": 1, "plan_values": 1, "days_supply_nonneg": 1,
        "dose_number_min": 1, "death_source_values": 1}


def test_registry_summaries(tables):
    # Flagged: the two equal 165 doses (before the product's market, and claims show another), b's unsupported dose and the dose without a code.
    recon = Q.reconcile(tables.vaccine_registry, tables.medical_claims, tables.product_availability)
    assert tuple(Q.qc_summary(recon).first()) == (5, 4, 80.0, 3, 3, 100.0, "EASTIIS, MIDIIS, WESTIIS")
    assert {tuple(r) for r in Q.qc_breakdown(recon).collect()} == {
        ("source", "WESTIIS", 2), ("source", "EASTIIS", 1), ("source", "MIDIIS", 1), ("reason", "availability+cross-source", 2),
        ("reason", "cross-source", 1), ("product", "HPV9", 2), ("product", "HPV2", 1)}
    assert [(r["registry_id"], r["reg_product"]) for r in Q.flagged_records(recon).collect()] == [("2", "HPV9"), ("2", "HPV9"), ("3", "HPV2"), ("4", None)]
    assert {tuple(r) for r in Q.doses_by_year(tables.vaccine_registry).collect()} == {(2012, "HPV4", 1), (2012, "HPV9", 2), (2013, "HPV2", 1)}
    assert tuple(Q.qc_summary(recon.limit(0)).first()) == (0, 0, None, 0, 0, None, "")


def test_preview_and_counts(tables):
    assert [r["claim_id"] for r in preview(tables.medical_claims, ["claim_id"], 2).collect()] == ["1", "2"]
    counts = table_counts({t: tables[t] for t in ("mortality", "member_demographics", "provider")}).collect()
    assert {tuple(r) for r in counts} == {("mortality", 2), ("member_demographics", 6), ("provider", 2)}


def test_exposure_summary(spark):
    df = spark.createDataFrame([("vaccinated", "incident"), ("vaccinated", "prevalent"), ("vaccinated", "incident"), ("unvaccinated", None)],
                               "exposure_status string, exposure_timing string")
    assert {tuple(r) for r in exposure_summary(df).collect()} == {("vaccinated", "incident", 2), ("vaccinated", "prevalent", 1), ("unvaccinated", "n/a", 1)}


@pytest.mark.parametrize(("check", "member", "steps"), [
    (None, {}, {}), ("all_female", {"sex": "M"}, {}), ("all_female", {"sex": None}, {}), ("all_adult", {"age_at_index": 17}, {}),
    ("followup_not_before_index", {"followup_end": d("2009-12-31")}, {}), ("final_step_equals_cohort", {}, {6: (0, 0.0)}),
    ("funnel_non_increasing", {}, {2: (3, 50.0), 3: (4, 50.0)}), ("pct_in_range", {}, {1: (5, 100.1)})])
def test_each_audit_check_can_fail(spark, check, member, steps):
    row = {"sex": "F", "age_at_index": 18, "followup_end": d("2010-01-01"), "index_date": d("2010-01-01")} | member
    cohort = spark.createDataFrame([tuple(row.values())], "sex string, age_at_index int, followup_end date, index_date date")
    funnel = {1: (5, 100.0), 2: (4, 80.0), 3: (3, 60.0), 4: (2, 40.0), 5: (1, 20.0), 6: (1, 20.0)} | steps
    attrition = spark.createDataFrame([(k, *v) for k, v in funnel.items()], "step int, n_remaining bigint, pct_of_source double")
    assert {r["check_name"] for r in cohort_audit(cohort, attrition).collect() if not r["passed"]} == ({check} if check else set())
