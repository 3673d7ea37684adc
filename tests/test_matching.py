"""Matched cohort and dose histories (all members and doses are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortkit.operators import exposure as X
from cohortkit.operators.matching import match_new_vaccinees
from cohortkit.plans import analysis_jobs
from tests.helpers import d, tables_from_rows, ts

MEMBER = "member_id string, birth_year bigint, region string, index_date date, exit_date date, event int, first_dose date"


def _eligible(row, other) -> bool:
    """Whether member ``other`` may serve the vaccinated member ``row``."""
    day = row["first_dose"]
    return (other["member_id"] != row["member_id"] and None not in (row["birth_year"], row["region"])
            and (other["birth_year"], other["region"]) == (row["birth_year"], row["region"])
            and other["index_date"] <= day < other["exit_date"] and (other["first_dose"] is None or other["first_dose"] > day))


def check_matches(members: list[dict], matched: list) -> int:
    """Assert the laws of a matching; returns the number of matched rows."""
    by_id = {m["member_id"]: m for m in members}
    new = {m["member_id"] for m in members if m["first_dose"] and m["index_date"] < m["first_dose"] < m["exit_date"]}
    assert sorted(r["vaccinated_id"] for r in matched) == sorted(new)
    taken = [r["comparator_id"] for r in matched if r["comparator_id"] is not None]
    assert len(taken) == len(set(taken))
    spare = [m for m in members if m["member_id"] not in set(taken)]
    for r in matched:
        own = by_id[r["vaccinated_id"]]
        assert (r["match_date"], r["vaccinated_exit"], r["vaccinated_event"]) == (own["first_dose"], own["exit_date"], own["event"])
        if r["comparator_id"] is None:
            assert r["comparator_exit"] is None and r["comparator_event"] is None
            assert not any(_eligible(own, m) for m in spare)
        else:
            other = by_id[r["comparator_id"]]
            assert _eligible(own, other)
            assert r["comparator_exit"] == min(other["exit_date"], other["first_dose"] or dt.date.max)
            assert r["comparator_event"] == (other["event"] if other["exit_date"] == r["comparator_exit"] else 0)
    return len(taken)


def _random_members(n: int, rng: random.Random, share_vaccinated: float) -> list[dict]:
    """Half of the members share one birth year and region; some have no region."""
    day = lambda k: dt.date(2010, 1, 1) + dt.timedelta(days=k)
    rows = []
    for i in range(n):
        start = rng.randrange(60)
        year, region = (1980, "West") if i % 2 else (1980 + rng.randrange(3), rng.choice(["West", "west", "", None]))
        dose = day(rng.randrange(-20, 150)) if rng.random() < share_vaccinated else None
        rows.append({"member_id": f"m{i}", "birth_year": year, "region": region, "index_date": day(start),
                     "exit_date": day(start + rng.randrange(1, 90)), "event": rng.randrange(2), "first_dose": dose})
    return rows


@pytest.mark.parametrize("share_vaccinated", [0.2, 0.9])
def test_nobody_serves_twice_and_no_one_is_left_out(spark, share_vaccinated):
    members = _random_members(1500, random.Random(7), share_vaccinated)
    df = spark.createDataFrame([tuple(m.values()) for m in members], MEMBER)
    first = match_new_vaccinees(df).collect()
    assert check_matches(members, first) > 50
    again = match_new_vaccinees(df.repartition(5)).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_edges_of_eligibility(spark):
    row = lambda i, start, end, dose=None, region="West", event=1: (i, 1980, region, d(start), d(end), event, dose and d(dose))
    last, lone = "2012-12-31", [row("v", "2010-01-01", "2012-12-31", "2011-01-01")]
    match = lambda rows: {r["vaccinated_id"]: r["comparator_id"] for r in match_new_vaccinees(spark.createDataFrame(lone + rows, MEMBER)).collect()}
    assert match([]) == {"v": None}
    assert match([row("enters that day", "2011-01-01", last)]) == {"v": "enters that day"}
    assert match([row("leaves that day", "2010-01-01", "2011-01-01"), row("late", "2011-01-02", last), row("other", "2010-01-01", last, region="west"),
                  row("vaccinated before", "2010-06-01", last, "2010-05-01")]) == {"v": None}
    assert match([row("w", "2010-01-01", last, "2011-01-01")]) == {"v": None, "w": None}
    assert match([row("later", "2010-01-01", last, "2011-01-02")]) == {"v": "later", "later": None}
    assert match_new_vaccinees(spark.createDataFrame([], MEMBER)).collect() == []


def test_matched_cohort_of_the_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        run = analysis_jobs._run(spark, folder, analysis_jobs.DEFAULT_STUDY)
        rows = (run.analysis_set.drop("region").join(run.cohort.select("member_id", "birth_year", "region"), "member_id")
                .join(run.exposure.selectExpr("member_id", "exposure_start_date AS first_dose"), "member_id").collect())
        check_matches([r.asDict() for r in rows], analysis_jobs.match_new_vaccinees(spark, folder).collect())


def test_dose_history(spark, scratch):
    dose = lambda i, member, date, code: (i, member, d(date), code, 9, "WESTIIS", ts("2020-01-01"))
    claim = lambda member, date, cpt: ("c" + date, member, d(date), "Z23", cpt, "11", "P1", ts("2020-01-01"))
    t = tables_from_rows(
        spark,
        vaccine_registry=[dose("1", "A", "2012-01-01", 62), dose("1", "A", "2012-01-01", 62), dose("2", "A", "2012-03-01", None),
                          dose("3", "B", "2012-01-01", 165), dose("4", "B", "2012-02-01", 999)],
        medical_claims=[claim("A", "2012-01-01", "90649"), claim("A", "2011-01-01", "90650"), claim("A", "2010-01-01", "99213"),
                        claim("B", "2012-01-01", "90649"), claim("B", "2012-02-01", "90651")],
        pharmacy_claims=[("p1", "A", d("2012-03-01"), "58160-0830-11", 1, ts("2020-01-01")),
                         ("p2", "A", d("2012-03-02"), "58160083011", 1, ts("2020-01-01"))])
    got = X.dose_history(analysis_jobs.product_evidence(t)).orderBy("member_id", "dose_date").collect()
    assert [tuple(r) for r in got] == [
        ("A", d("2011-01-01"), 1, False, True, False, "HPV2", False), ("A", d("2012-01-01"), 2, True, True, False, "HPV4", False),
        ("A", d("2012-03-01"), 3, True, False, True, "HPV2", False),
        ("B", d("2012-01-01"), 1, True, True, False, None, True), ("B", d("2012-02-01"), 2, True, True, False, "HPV9", False)]


def test_dose_history_keeps_what_the_registry_lacks(spark, sf001, scratch):
    out = analysis_jobs.consolidate_dose_history(spark, sf001, out_dir=f"{scratch}/doses")
    missing = spark.read.parquet(f"{scratch}/doses/dose_history/missing_from_registry")
    assert 0 < missing.count() == out.where("NOT in_registry").count()
    assert out.count() == analysis_jobs.exposure_evidence(spark, sf001).select("member_id", "exposure_date").distinct().count()
