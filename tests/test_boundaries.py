"""Hand-worked boundary cases of the study rules (inputs made up for the test).

Unless stated, a member is female, born 1990, with one span 2010-01-01 to
2012-12-31, so the index date is 2011-01-01.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import cohort as C
from cohortkit.operators import quality as Q
from cohortkit.operators import survival as SV
from cohortkit.plans.study import StudyRun
from tests.helpers import PRODUCT_ROWS, d, tables_from_rows, ts

LOAD = ts("2024-01-01 00:00:00")


def _member(i, sex="F", born=1990):
    return (f"M{i:02d}", born, sex, "South")


def _span(i, member, start, end):
    return (f"E{i:03d}", member, d(start), d(end), "Commercial")


@pytest.fixture(scope="module")
def run(spark):
    members = [_member(i) for i in range(1, 15) if i not in (6, 9)]
    members += [_member(6, born=1995), _member(9, sex="M")]
    default = ("2010-01-01", "2012-12-31")
    spans_by_member = {
        1: [("2010-01-01", "2010-06-30"), ("2010-08-14", "2012-12-31")],
        2: [("2010-01-01", "2010-06-30"), ("2010-08-15", "2012-12-31")],
        3: [default, ("2010-02-01", "2010-03-01"), ("2011-06-01", "2013-06-30")],
        4: [("2010-01-01", "2011-01-01")],
        5: [("2010-01-01", "2010-12-31")],
        6: [("2010-01-01", "2011-06-30"), ("2015-01-01", "2018-12-31")],
    }
    spans, k = [], 0
    for i in range(1, 15):
        for s, e in spans_by_member.get(i, [default]):
            k += 1
            spans.append(_span(k, f"M{i:02d}", s, e))
    claims = [
        ("C7", "M07", d("2011-01-01"), "N87.1", None, "11", None, LOAD),
        ("C11", "M11", d("2011-03-15"), "N87.1", None, "11", None, LOAD),
        ("C12", "M12", d("2011-03-16"), "N87.1", None, "11", None, LOAD),
    ]
    doses = [
        ("R10", "M10", d("2011-01-01"), 62, 1, "WESTIIS", LOAD),
        ("R11", "M11", d("2011-03-01"), 62, 1, "WESTIIS", LOAD),
        ("R12", "M12", d("2011-03-01"), 62, 1, "WESTIIS", LOAD),
        ("R13", "M13", d("2015-01-05"), 165, 1, "WESTIIS", LOAD),
    ]
    deaths = [("M08", d("2011-01-01"), "NDI"), ("M14", d("2011-07-01"), "NDI")]
    t = tables_from_rows(spark, member_demographics=members, enrollment=spans, medical_claims=claims,
                         vaccine_registry=doses, mortality=deaths, product_availability=PRODUCT_ROWS)
    return StudyRun(t)


def test_gap_of_45_days_is_bridged_and_46_is_not(run):
    periods = {(r.member_id, r.period_id): r for r in C.merge_spans(run.tables.enrollment).collect()}
    assert ("M01", 2) not in periods
    assert periods[("M02", 2)].cov_start == d("2010-08-15")
    assert periods[("M03", 1)].cov_end == d("2013-06-30")


def test_attrition_steps(run):
    rows = sorted(run.attrition.collect(), key=lambda r: r.step)
    assert [r.n_remaining for r in rows] == [14, 13, 12, 11, 10, 9]
    assert rows[0].n_excluded is None
    assert [r.n_excluded for r in rows[1:]] == [1, 1, 1, 1, 1]


def test_cohort_members_and_follow_up(run):
    cohort = {r.member_id: r for r in run.cohort.collect()}
    assert sorted(cohort) == ["M01", "M02", "M03", "M04", "M10", "M11", "M12", "M13", "M14"]
    assert cohort["M02"].index_date == d("2011-08-15")
    assert cohort["M14"].followup_end == d("2011-07-01")


def test_analysis_set(run):
    a = {r.member_id: r for r in run.analysis_set.collect()}
    assert len(a) == 8 and "M04" not in a
    assert a["M01"].time_days == 730
    assert a["M02"].time_days == 504
    assert a["M03"].time_days == 911
    assert a["M14"].time_days == 181 and a["M14"].event == 0
    assert a["M13"].exposure_status == "vaccinated"


def test_exposure_timing(run):
    e = {r.member_id: r for r in run.exposure.collect()}
    assert e["M10"].exposure_timing == "prevalent"
    assert e["M13"].exposure_timing == "incident"
    assert e["M01"].exposure_status == "unvaccinated" and e["M01"].exposure_timing is None
    assert e["M01"].n_registry_doses == 0 and e["M01"].exposed_registry is False


def test_intervals(run):
    iv = sorted((r.member_id, r.start, r.stop, r.event, r.exposed) for r in run.intervals.collect())
    assert len(iv) == 9
    assert ("M10", 0, 730, 0, 1) in iv
    assert ("M11", 0, 73, 1, 0) in iv
    assert ("M12", 0, 73, 0, 0) in iv and ("M12", 73, 74, 1, 1) in iv
    assert ("M13", 0, 730, 0, 0) in iv


def test_intervals_conserve_days_and_events(run):
    a = {r.member_id: (r.time_days, r.event) for r in run.analysis_set.collect()}
    sums = {}
    for r in run.intervals.collect():
        days, ev = sums.get(r.member_id, (0, 0))
        sums[r.member_id] = (days + r.stop - r.start, ev + r.event)
        assert r.stop > r.start
    assert sums == a


def test_reconciliation_cases(spark):
    cases = [  # (cvx, dose date, claim CPT or None, flagged, reason)
        (165, "2014-12-10", "90651", False, None),
        (165, "2014-12-09", "90651", True, "availability"),
        (165, "2013-05-01", "90649", True, "availability+cross-source"),
        (118, "2016-12-31", "90650", False, None),
        (118, "2017-01-01", "90650", True, "availability"),
        (62, "2012-01-01", None, True, "cross-source"),
        (999, "2012-01-01", "90649", True, None),
    ]
    reg, claims = [], []
    for i, (cvx, day, cpt, _, _) in enumerate(cases):
        reg.append((f"R{i}", f"M{i}", d(day), cvx, 1, "WESTIIS", LOAD))
        if cpt:
            claims.append((f"C{i}", f"M{i}", d(day), "Z23", cpt, "11", None, LOAD))
    t = tables_from_rows(spark, vaccine_registry=reg, medical_claims=claims, product_availability=PRODUCT_ROWS)
    out = {r.registry_id: r for r in Q.reconcile(t.vaccine_registry, t.medical_claims, t.product_availability)
           .collect()}
    for i, (_, _, _, flagged, reason) in enumerate(cases):
        assert out[f"R{i}"].flagged is flagged, i
        assert out[f"R{i}"].reason == reason, i


def test_kaplan_meier_hand_case(spark):
    rows = [(f"M{i}", t, e) for i, (t, e) in enumerate([(2, 1), (2, 1), (3, 0), (5, 1), (5, 0), (8, 1)])]
    a = spark.createDataFrame(rows, "member_id string, time_days int, event int").withColumn(
        "exposure_status", F.lit("all"))
    km = sorted(SV.kaplan_meier(a).collect(), key=lambda r: r.time_years)
    assert [r.n_risk for r in km] == [6, 4, 3, 1]
    surv = [1 - r.cum_inc_pct / 100 for r in km]
    assert surv == pytest.approx([2 / 3, 2 / 3, 4 / 9, 0.0], abs=1e-12)
