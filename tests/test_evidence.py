"""Vaccine evidence, screening counts, risk sets and source coverage on hand-made tables (all rows made up for the tests)."""

from __future__ import annotations

import pytest

from cohortkit.operators import exposure as X
from cohortkit.operators import feasibility as FE
from cohortkit.operators.outcomes import baseline_count
from cohortkit.operators.survival import risk_sets
from tests.helpers import d, tables_from_rows, ts

AT = ts("2020-01-01")


@pytest.fixture(scope="module")
def tables(spark):
    dose = lambda i, member, date, code: (i, member, d(date), code, 1, "WESTIIS", AT)
    claim = lambda i, member, date, cpt, dx=None: (i, member, d(date), dx, cpt, "11", "P1", AT)
    fill = lambda i, member, date, ndc: (i, member, d(date), ndc, 0, AT)
    return tables_from_rows(
        spark,
        member_demographics=[("a", 2000, "F", "West"), ("a", 2000, "F", "West"), ("b", 1990, "M", "South"), ("c", None, "f", None), ("e", 1970, "F", "Midwest")],
        enrollment=[("1", "a", d("2010-01-01"), d("2010-01-31"), "Medicaid"), ("2", "a", d("2010-01-11"), d("2010-01-21"), None),
                    ("3", "b", d("2010-01-10"), d("2010-01-01"), None), ("4", "b", d("2010-01-01"), None, None)],
        # b's earliest dose has no code, and two codes share the next date; one row is repeated.
        vaccine_registry=[dose("1", "a", "2012-05-01", 62), dose("1", "a", "2012-05-01", 62), dose("2", "b", "2010-01-01", None),
                          dose("3", "b", "2011-01-01", 165), dose("4", "b", "2011-01-01", 62)],
        medical_claims=[claim("1", "a", "2012-04-01", "90651"), claim("2", "a", "2012-04-01", "90649"), claim("3", "a", "2011-01-01", " 90649"),
                        claim("4", "c", "2015-01-01", "90650"), claim("5", "c", "2014-01-01", "88175"), claim("6", "e", "2014-01-01", None)],
        pharmacy_claims=[fill("1", "c", "2013-01-01", "00006-4045-41"), fill("2", "e", "2013-01-01", "00006404541"), fill("3", "x", "2013-01-01", "58160-0830-11")],
        mortality=[("b", d("2020-01-01"), "NDI"), ("b", d("2020-01-05"), "SSA_DMF"), ("y", d("2020-01-01"), "NDI")])


def _evidence(t):
    return X.exposure_evidence(t.vaccine_registry, t.medical_claims, t.pharmacy_claims)


def test_evidence_keeps_every_record_of_a_vaccine(tables):
    got = sorted(((r["member_id"], str(r["exposure_date"]), r["src"], r["cvx"], r["cpt"]) for r in _evidence(tables).collect()), key=str)
    assert got == sorted([
        ("a", "2012-05-01", "registry", 62, None), ("a", "2012-05-01", "registry", 62, None), ("b", "2010-01-01", "registry", None, None),
        ("b", "2011-01-01", "registry", 165, None), ("b", "2011-01-01", "registry", 62, None), ("a", "2012-04-01", "claims", None, "90651"),
        ("a", "2012-04-01", "claims", None, "90649"), ("c", "2015-01-01", "claims", None, "90650"), ("c", "2013-01-01", "pharmacy", None, None),
        ("x", "2013-01-01", "pharmacy", None, None)], key=str)


def test_rollup_and_first_product(tables):
    got = {r["member_id"]: (str(r[1]), *r[2:]) for r in X.exposure_rollup(_evidence(tables)).collect()}
    assert got == {"a": ("2012-04-01", True, True, False, 2, 62, "90649"), "b": ("2010-01-01", True, False, False, 3, 62, None),
                   "c": ("2013-01-01", False, True, True, 0, None, "90650"), "x": ("2013-01-01", False, False, True, 0, None, None)}
    first = {r["member_id"]: tuple(r)[1:] for r in X.first_product(tables.vaccine_registry, tables.medical_claims).collect()}
    assert first == {"a": (62, "90649"), "b": (62, None), "c": (None, "90650")}


def test_screening_lines_up_to_the_index_date(spark):
    cohort = spark.createDataFrame([("a", d("2015-01-10")), ("b", d("2015-01-10"))], "member_id string, index_date date")
    lines = [("a", d("2015-01-10"), "88175"), ("a", d("2015-01-10"), "87624"), ("a", d("2001-01-01"), "88175"), ("a", d("2015-01-11"), "88175"),
             ("a", d("2001-01-01"), "90649"), ("z", d("2001-01-01"), "88175")]
    claims = spark.createDataFrame(lines, "member_id string, claim_date date, proc_code string")
    assert {r[0]: r[1] for r in baseline_count(cohort, claims, ("88175", "87624")).collect()} == {"a": 3, "b": 0}


def test_risk_sets_respect_delayed_entry(spark):
    # The member who enters on day 5 isn't at risk on that day, the one who leaves then still is.
    rows = [(0, 5, 1, 0), (0, 5, 0, 1), (5, 9, 1, 1), (5, 12, 0, 1), (0, 9, 1, 0), (0, 3, 0, 0)]
    got = risk_sets(spark.createDataFrame(rows, "start int, stop int, event int, exposed int")).orderBy("day").collect()
    assert list(map(tuple, got)) == [(5, 3, 1, 1, 0), (9, 3, 2, 2, 1)]


def test_sources_and_their_overlap(tables):
    numbers = lambda df: [r["n_members"] for r in df.orderBy("seq").collect()]
    assert numbers(FE.source_coverage(tables)) == [4, 3, 3, 2, 2]
    assert numbers(FE.source_overlap(tables)) == [4, 1, 2, 1, 0]


def test_profiles_and_demographic_coverage(tables):
    profile = FE.member_profile(tables)
    got = {r["member_id"]: tuple(r)[1:6] for r in profile.collect()}
    assert got == {"a": ("F", 23, 40, True, True), "b": ("M", 33, -9, True, False), "c": ("f", None, 0, False, True), "e": ("F", 53, 0, False, False)}
    assert [r["n_members"] for r in FE.demographic_coverage(profile).orderBy("seq").collect()] == [2, 1, 0, 1, 1, 1, 0, 1, 1, 1]
