"""Analysis queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortkit.plans import analysis_jobs as A
from cohortkit.plans import cohort_jobs as C
from cohortkit.plans.study import StudyRun
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY


@pytest.mark.parametrize("gap,baseline", [(0, 180), (90, 730)])
def test_grid_cell_equals_a_direct_run(spark, odd, gap, baseline):
    grid = C.cohort_parameter_grid(spark, odd).where(f"gap_days = {gap} AND baseline_days = {baseline}")
    got = sorted((r.step, r.n_remaining) for r in grid.collect())
    run = StudyRun(load_tables(spark, odd), DEFAULT_STUDY.with_(gap_days=gap, baseline_days=baseline))
    assert got == sorted((r.step, r.n_remaining) for r in run.attrition.collect())


def test_snapshot_after_every_load_changes_nothing(spark, sf001):
    assert A.snapshot_diff_analysis_set(spark, sf001, cutoff="2100-01-01 00:00:00").count() == 0


def test_followup_quantiles_are_exact(spark, odd):
    a = StudyRun(load_tables(spark, odd)).analysis_set.select("exposure_status", "time_days").collect()
    got = {r.exposure_status: r for r in A.approx_followup_quantiles(spark, odd).collect()}
    for status in {r.exposure_status for r in a}:
        v = np.sort([r.time_days for r in a if r.exposure_status == status])
        n = len(v)
        for q, col in ((0.25, "p25_days"), (0.5, "p50_days"), (0.75, "p75_days")):
            want = v[max(0, math.ceil(q * n) - 1)]
            assert got[status][col] == want and got[status].n_members == n


def _aalen_johansen(times, status):
    """Cumulative incidence of cause 1 and 2 (status 0 censored) at each distinct time."""
    out, surv, cif1, cif2 = {}, 1.0, 0.0, 0.0
    for t in sorted(set(times)):
        at_risk = sum(1 for x in times if x >= t)
        d1 = sum(1 for x, s in zip(times, status) if x == t and s == 1)
        d2 = sum(1 for x, s in zip(times, status) if x == t and s == 2)
        cif1 += surv * d1 / at_risk
        cif2 += surv * d2 / at_risk
        surv *= 1 - (d1 + d2) / at_risk
        out[t] = (at_risk, d1, d2, 100 * cif1, 100 * cif2)
    return out


def test_competing_risk_incidence_matches_brute_force(spark, odd):
    run = StudyRun(load_tables(spark, odd))
    a = run.analysis_set.join(run.cohort.select("member_id", "death_date"), "member_id").collect()
    got = A.competing_risk_incidence(spark, odd).collect()
    for group in {r.exposure_status for r in a}:
        rows = [r for r in a if r.exposure_status == group]
        status = [1 if r.event else (2 if r.death_date is not None and r.exit_date == r.death_date else 0)
                  for r in rows]
        want = _aalen_johansen([r.time_days for r in rows], status)
        mine = {round(r.time_years * DEFAULT_STUDY.days_per_year): r for r in got if r.group == group}
        assert set(mine) == set(want)
        for t, (n, d1, d2, c1, c2) in want.items():
            r = mine[t]
            assert (r.n_risk, r.n_event, r.n_competing) == (n, d1, d2)
            assert r.cum_inc_pct == pytest.approx(c1, abs=1e-9)
            assert r.cum_inc_death_pct == pytest.approx(c2, abs=1e-9)


def test_reestimate_all_records_equals_effectiveness(spark, sf001, scratch):
    both = A.reestimate_excluding_flagged(spark, sf001, out_dir=f"{scratch}/reest").collect()
    base = {r.model: r for r in A.vaccine_effectiveness(spark, sf001).collect()}
    assert sorted((r.model, r.variant) for r in both) == sorted(
        (m, v) for m in base for v in ("all records", "flagged excluded"))
    for r in both:
        if r.variant == "all records":
            b = base[r.model]
            assert r.n_events == b.n_events
            assert (r.hr is None and b.hr is None) or r.hr == pytest.approx(b.hr, rel=1e-9)
