"""Cox fitting against a brute-force NumPy partial likelihood (data made up for the test)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import cox


def brute_force(beta, X, start, stop, event):
    """Efron log-likelihood, score and information by direct loops over event days."""
    p = X.shape[1]
    ll, u, info = 0.0, np.zeros(p), np.zeros((p, p))
    w = np.exp(X @ beta)
    for t in np.unique(stop[event == 1]):
        dead = (event == 1) & (stop == t)
        risk = (start < t) & (t <= stop)
        d = dead.sum()
        ll += (X[dead] @ beta).sum()
        u += X[dead].sum(axis=0)
        r0, r1 = w[risk].sum(), (w[risk, None] * X[risk]).sum(0)
        r2 = (w[risk, None, None] * X[risk, :, None] * X[risk, None, :]).sum(0)
        e0, e1 = w[dead].sum(), (w[dead, None] * X[dead]).sum(0)
        e2 = (w[dead, None, None] * X[dead, :, None] * X[dead, None, :]).sum(0)
        for k in range(d):
            f = k / d
            a0, a1, a2 = r0 - f * e0, r1 - f * e1, r2 - f * e2
            ll -= np.log(a0)
            u -= a1 / a0
            info += a2 / a0 - np.outer(a1, a1) / a0 ** 2
    return ll, u, info


def newton(X, start, stop, event, iters=30):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        _, u, info = brute_force(beta, X, start, stop, event)
        beta = beta + np.linalg.solve(info, u)
    _, _, info = brute_force(beta, X, start, stop, event)
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n = 300
    start = rng.integers(0, 30, n)
    stop = start + rng.integers(1, 60, n)
    exposed = rng.integers(0, 2, n)
    age = rng.integers(18, 45, n)
    screen = rng.poisson(1.0, n)
    region = rng.choice(["Midwest", "South", "West"], n)
    hazard = np.exp(-0.6 * exposed + 0.02 * (age - 30))
    event = (rng.random(n) < 0.35 * hazard).astype(int)
    rows = [(f"M{i}", int(start[i]), int(stop[i]), int(event[i]), int(exposed[i]), int(age[i]), int(screen[i]),
             str(region[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "member_id string, start int, stop int, event int, exposed int, "
                                     "age_at_index int, baseline_screen_n bigint, region string")
    X = np.column_stack([exposed, age, screen, region == "South", region == "West"]).astype(float)
    return df, X, start, stop, event


def test_hand_worked_efron_case(spark):
    rows = [(0, 5, 1, 0), (0, 5, 1, 0), (0, 8, 0, 0), (0, 5, 1, 1), (0, 12, 0, 1), (0, 5, 0, 0),
            (5, 10, 1, 1), (0, 3, 0, 0), (3, 12, 0, 1), (0, 10, 1, 0)]
    fit = cox.cox_crude(spark.createDataFrame(rows, "start int, stop int, event int, exposed int"))
    term, coef, se, hr, _, _, _, p, n_events, status = fit.rows()[0]
    assert status == "converged" and n_events == 5
    assert coef == pytest.approx(-0.715252, abs=1e-6)
    assert se == pytest.approx(1.009495, abs=1e-6)
    assert hr == pytest.approx(0.489069, abs=1e-6)
    assert p == pytest.approx(0.478620, abs=1e-6)
    assert fit.loglik[0] == pytest.approx(-8.302018, abs=1e-6)
    assert fit.loglik[-1] == pytest.approx(-8.043900, abs=1e-6)


def test_step_sums_match_brute_force(spark, data, monkeypatch):
    monkeypatch.setattr(cox, "TIE_BLOCK", 2)
    df, X, start, stop, event = data
    names = ["exposed", "age_at_index", "baseline_screen_n", "regionSouth", "regionWest"]
    groups = cox.group_intervals(df, ["exposed", "age_at_index", "baseline_screen_n", "region"])
    covs = [(n, F.col(n)) for n in names[:3]] + [(n, (F.col("region") == n[6:]).cast("int")) for n in names[3:]]
    for binary, exclusive in (((), ()), (("exposed", *names[3:]), names[3:])):
        sums = cox._Sums(groups, covs, binary, exclusive)
        for beta in (np.zeros(5), np.array([-0.5, 0.03, 0.1, -0.2, 0.3])):
            ll, u, info = sums.step(list(range(5)), {0: (beta, [0.0, 30.0, 1.0, 0.0, 0.0], [None] * 5)})[0]
            ll0, u0, info0 = brute_force(beta, X, start, stop, event)
            assert ll == pytest.approx(ll0, rel=1e-10)
            np.testing.assert_allclose(u, u0, rtol=1e-8, atol=1e-9)
            np.testing.assert_allclose(info, info0, rtol=1e-8, atol=1e-9)
        sums.release()


def test_adjusted_fit_matches_brute_force_newton(spark, data):
    df, X, start, stop, event = data
    fit = cox.cox_adjusted(df)
    beta, se = newton(X, start, stop, event)
    assert fit.status == "converged"
    assert fit.terms == ["exposed", "age_at_index", "baseline_screen_n", "regionSouth", "regionWest"]
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(fit.se, se, rtol=1e-6)


def test_no_events_fails_cleanly(spark):
    df = spark.createDataFrame([(0, 5, 0, 1), (0, 7, 0, 0)], "start int, stop int, event int, exposed int")
    fit = cox.cox_crude(df)
    assert fit.status == "failed"
    assert fit.rows()[0][1] is None


def test_result_does_not_depend_on_partitioning(spark, data):
    df = data[0]
    a = cox.cox_crude(df).coef[0]
    b = cox.cox_crude(df.repartition(7, "member_id")).coef[0]
    assert a == pytest.approx(b, rel=1e-12)


def test_null_region_rows_are_dropped(spark, data):
    df = data[0]
    with_null = df.unionByName(df.limit(5).withColumn("region", F.lit(None).cast("string")))
    assert cox.cox_adjusted(with_null).coef == pytest.approx(cox.cox_adjusted(df).coef, rel=1e-12)


def test_case_and_white_space_of_region_do_not_matter(spark, data):
    df = data[0]
    odd = df.withColumn("region", F.when(F.col("start") % 3 == 0, F.concat(F.lit(" \t"), F.upper("region"), F.lit(" ")))
                        .when(F.col("start") % 3 == 1, F.lower("region")).otherwise(F.col("region")))
    blank = df.limit(9).withColumn("region", F.lit(" \n"))
    a, b = cox.cox_adjusted(df), cox.cox_adjusted(odd.unionByName(blank))
    assert a.terms == b.terms and a.coef == pytest.approx(b.coef, rel=1e-12)


def test_terms_without_a_maximum_leave_the_others_right(spark, data):
    df, X, start, stop, event = data
    plain = cox.cox_adjusted(df)
    # A region without events: the others are as if its members were never at risk.
    quiet = df.limit(60).withColumn("region", F.lit("Quiet")).withColumn("event", F.lit(0))
    fit = cox.cox_adjusted(df.unionByName(quiet))
    assert fit.status == "converged" and fit.terms == ["exposed", "age_at_index", "baseline_screen_n", "regionQuiet", "regionSouth", "regionWest"]
    assert fit.coef[3] is None and fit.iterations == plain.iterations
    assert fit.coef[:3] + fit.coef[4:] == pytest.approx(plain.coef, rel=1e-9)
    # A constant exposure, and a count that repeats the age.
    rest, rest_se = newton(X[:, [1, 2, 3, 4]], start, stop, event)
    fit = cox.cox_adjusted(df.withColumn("exposed", F.lit(0)))
    assert fit.status == "converged" and fit.coef[0] is None and fit.rows()[0][-1] == "converged"
    np.testing.assert_allclose(fit.coef[1:], rest, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(fit.se[1:], rest_se, rtol=1e-6)
    rest, _ = newton(X[:, [0, 1, 3, 4]], start, stop, event)
    fit = cox.cox_adjusted(df.withColumn("baseline_screen_n", F.col("age_at_index") * 2))
    assert fit.coef[1:3] == [None, None]
    np.testing.assert_allclose([fit.coef[k] for k in (0, 3, 4)], rest[[0, 2, 3]], rtol=1e-6, atol=1e-8)


def test_no_event_in_exposed_time(spark, data):
    df, X, start, stop, event = data
    fit = cox.cox_adjusted(df.withColumn("event", F.when(F.col("exposed") == 0, F.col("event")).otherwise(0)))
    own = X[:, 0] == 0
    want, _ = newton(X[own][:, 1:], start[own], stop[own], event[own])
    assert fit.status == "converged" and fit.coef[0] is None
    np.testing.assert_allclose(fit.coef[1:], want, rtol=1e-6, atol=1e-8)


def test_many_data_sets_are_fitted_as_one_by_one(spark, data):
    df = data[0]
    parts = [df, df.where("region <> 'Midwest'"), df.where("event = 0"), df.where("age_at_index > 25")]
    both = parts[0].withColumn("part", F.lit(0))
    for k in (1, 2, 3):
        both = both.unionByName(parts[k].withColumn("part", F.lit(k)))
    for many, one in ((cox.crude_fits, cox.cox_crude), (cox.adjusted_fits, cox.cox_adjusted)):
        fits = many(both, 5, "part")
        assert fits[2].status == fits[4].status == "failed" and fits[4].n_events == 0
        for k in (0, 1, 3):
            alone = one(parts[k])
            assert fits[k].terms == alone.terms and fits[k].coef == pytest.approx(alone.coef, rel=1e-9) and fits[k].se == pytest.approx(alone.se, rel=1e-9)


def test_effectiveness_swaps_the_bounds():
    fit = cox.CoxFit(["exposed"], [-0.5], [0.2], 9, "converged")
    (label, n, hr, low, high, ve, ve_low, ve_high, p), = cox.effectiveness_rows([("crude", fit)])
    assert (label, n) == ("crude", 9) and hr == pytest.approx(0.6065307) and (low, high) == pytest.approx((0.4098382, 0.8976211), abs=1e-6)
    assert (ve, ve_low, ve_high) == pytest.approx((39.34693, 10.23789, 59.01618), abs=1e-4) and p == pytest.approx(0.0124193, abs=1e-5)
