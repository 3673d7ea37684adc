"""Reports keep their rows when the tables they read are empty."""

from cohortkit.operators.claims import load_delay_quantiles
from cohortkit.operators.feasibility import approx_source_coverage
from cohortkit.operators.outcomes import outcome_summary


def test_outcome_summary_has_a_total(spark):
    shape = "exposure_status string, event int, time_days int"
    assert [tuple(r) for r in outcome_summary(spark.createDataFrame([], shape)).collect()] == [("total", 0, 0, 0.0)]
    rows = [("vaccinated", 1, 365), ("vaccinated", 0, 366), ("unvaccinated", 0, 1000)]
    got = {r[0]: tuple(r)[1:] for r in outcome_summary(spark.createDataFrame(rows, shape)).collect()}
    assert got == {"vaccinated": (2, 1, 2.0), "unvaccinated": (1, 0, 2.7), "total": (3, 1, 4.7)}


def test_each_source_has_a_row(spark):
    empty = spark.createDataFrame([], "member_id string")
    names = ["member_demographics", "medical_claims", "pharmacy_claims", "vaccine_registry", "mortality", "enrollment"]
    tables = {n: empty for n in names} | {"mortality": spark.createDataFrame([("a",), ("a",), ("b",)], "member_id string")}
    got = {r[0]: r[1] for r in approx_source_coverage(tables).collect()}
    assert got == {n: 2.0 if n == "mortality" else 0.0 for n in names}


def test_each_feed_has_a_row(spark):
    shape = "{} date, received_at timestamp"
    dates = {"medical_claims": "claim_date", "pharmacy_claims": "fill_date", "vaccine_registry": "dose_date"}
    tables = {n: spark.createDataFrame([], shape.format(d)) for n, d in dates.items()}
    got = sorted(tuple(r) for r in load_delay_quantiles(tables).collect())
    assert got == [(n, 0, None, None, None) for n in sorted(dates)]
