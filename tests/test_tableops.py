"""Table operators: id assignment, planted faults, schedules, diffs, CSV round trips.
Inputs are made up for the tests unless read from the data folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators import quality as Q
from cohortkit.operators.claims import current_claims
from cohortkit.operators import tableops as TO
from cohortkit.plans import qc_jobs as QJ
from cohortkit.sources.io import read_csv, write_csv
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.tables import load_tables
from tests.conftest import rows_of
from tests.helpers import PRODUCT_ROWS, d, tables_from_rows, ts


def test_assign_ids_gap_free_and_ordered(spark, odd):
    rows = load_tables(spark, odd).vaccine_registry.distinct()
    order = ["member_id", "dose_date", "registry_id", "received_at"]
    out = TO.assign_ids(rows, order, "VR", 8, n_partitions=5).collect()
    n = len(out)
    assert sorted(int(r.new_id[2:]) for r in out) == list(range(1, n + 1))
    assert all(len(r.new_id) == 10 for r in out)
    by_pos = sorted(out, key=lambda r: int(r.new_id[2:]))
    keys = [tuple(r[c] for c in order) for r in by_pos]
    assert keys == sorted(keys)


def test_assign_ids_widens_past_width(spark):
    df = spark.range(0, 120).select(F.col("id").cast("string").alias("k"))
    ids = sorted(r.new_id for r in TO.assign_ids(df.select(F.lpad("k", 4, "0").alias("k")), ["k"], "X", 2).collect())
    assert ids[0] == "X01" and "X100" in ids and "X120" in ids


def test_planted_miscodings_are_recovered_exactly(spark):
    # A clean registry made up for the test: every dose is an HPV4 dose in its market
    # window, confirmed by an HPV4 claim of the same member.
    load = ts("2024-01-01 00:00:00")
    reg, claims = [], []
    for m in range(200):
        for k in range(1 + m % 3):
            day = dt.date(2008, 1, 1) + dt.timedelta(days=7 * m + 90 * k)
            reg.append((f"R{m:04d}{k}", f"M{m:04d}", day, 62, k + 1, "WESTIIS" if m % 2 else "GULFIIS", load))
            claims.append((f"C{m:04d}{k}", f"M{m:04d}", day, "Z23", "90649", "11", None, load))
    t = tables_from_rows(spark, vaccine_registry=reg, medical_claims=claims, product_availability=PRODUCT_ROWS)
    planted = QJ.planted_registry(t.vaccine_registry)
    truth = planted.where("planted")
    assert truth.count() == round(0.03 * len(reg))
    recon = Q.reconcile(planted.drop("planted"), t.medical_claims, t.product_availability)
    detected = recon.where("flagged")
    for key in ("registry_id", "member_id"):
        s = TO.score_detector(detected, truth, key).collect()[0]
        assert s.hits == s.n_truth == s.n_detected and s.false_alarms == 0 and s.misses == 0


def test_planting_caps_at_eligible_rows(spark):
    load = ts("2024-01-01 00:00:00")
    reg = [(f"R{i:03d}", f"M{i:03d}", d("2010-01-01"), 62 if i == 0 else 165, 1, "WESTIIS", load) for i in range(100)]
    t = tables_from_rows(spark, vaccine_registry=reg)
    assert QJ.planted_registry(t.vaccine_registry).where("planted").count() == 1


def test_expand_schedule(spark):
    starts = spark.createDataFrame(
        [("A", d("2023-01-01"), 3), ("B", d("2023-10-01"), 2)], "member_id string, start date, n_doses int")
    got = sorted((r.member_id, r.dose_number, r.dose_date) for r in
                 TO.expand_schedule(starts, dt.date(2023, 12, 31)).collect())
    assert got == [("A", 1, d("2023-01-01")), ("A", 2, d("2023-03-02")), ("A", 3, d("2023-06-30")),
                   ("B", 1, d("2023-10-01"))]


def test_table_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    got = sorted((r.side, r.x) for r in TO.table_diff(a, b, "a", "b").collect())
    assert got == [("a", 1), ("a", 2), ("b", 3)]


def test_csv_round_trip_keeps_nulls_and_microseconds(spark, scratch):
    # Rows made up for the test, with NULLs and sub-second load times.
    rows = [("R1", "M1", d("2010-01-01"), None, 1, "WESTIIS", ts("2010-01-02 03:04:05.123456")),
            ("R2", None, d("2011-02-03"), 62, None, "", ts("2011-02-03 00:00:00")),
            ("R2", None, d("2011-02-03"), 62, None, "", ts("2011-02-03 00:00:00"))]
    df = spark.createDataFrame(rows, SCHEMAS["vaccine_registry"])
    path = f"{scratch}/csv-round-trip"
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMAS["vaccine_registry"])
    assert back.schema == df.schema
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(df), key=repr)


def test_read_csv_of_missing_folder_is_empty(spark, scratch):
    back = read_csv(spark, f"{scratch}/no-such-folder", SCHEMAS["vaccine_registry"])
    assert back.count() == 0 and back.schema == SCHEMAS["vaccine_registry"]


def test_current_claims_latest_version_wins(spark):
    rows = [("C1", "M1", d("2010-01-01"), "A", "1", "11", "P1", ts("2010-01-05 00:00:00")),
            ("C1", "M1", d("2010-01-01"), "A", "1", "22", "P1", ts("2011-01-05 00:00:00")),
            ("C1", "M1", d("2010-01-01"), "A", "1", "22", "P1", ts("2011-01-05 00:00:00")),
            ("C2", "M2", d("2012-01-01"), None, None, None, None, ts("2012-01-05 00:00:00"))]
    out = {r.claim_id: r for r in current_claims(spark.createDataFrame(rows, SCHEMAS["medical_claims"])).collect()}
    assert len(out) == 2 and out["C1"].place_of_service == "22"
