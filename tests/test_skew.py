"""Results stay exact when one key holds a large share of the rows (data made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators import cohort as C
from cohortkit.operators.claims import current_claims, top_providers
from tests.conftest import rows_of
from tests.helpers import ts


def _brute_force_periods(spans, gap):
    """Reference merge: walk each member's spans in start order keeping the greatest end."""
    out = []
    by_member = {}
    for m, s, e in spans:
        if s is not None and e is not None and e >= s:
            by_member.setdefault(m, []).append((s, e))
    for m, rows in by_member.items():
        rows.sort()
        pid, cur_s, cur_e = 0, None, None
        for s, e in rows:
            if cur_e is None or (s - cur_e).days > gap:
                if cur_e is not None:
                    out.append((m, pid, cur_s, cur_e))
                pid, cur_s, cur_e = pid + 1, s, e
            else:
                cur_e = max(cur_e, e)
        out.append((m, pid, cur_s, cur_e))
    return sorted(out)


def test_merge_spans_with_a_hot_member(spark):
    base = dt.date(2005, 1, 1)
    spans = []
    # One member holds a third of all spans, with many repeats, nested spans and gaps.
    for i in range(3000):
        s = base + dt.timedelta(days=(i * 13) % 4000)
        spans.append(("HOT", s, s + dt.timedelta(days=(i * 7) % 50)))
    for m in range(2000):
        for k in range(3):
            s = base + dt.timedelta(days=(m * 31 + k * 400) % 5000)
            spans.append((f"M{m:05d}", s, s + dt.timedelta(days=(m + k * 17) % 420)))
    spans.append(("BAD", base, base - dt.timedelta(days=1)))
    spans.append(("NULL", base, None))
    df = spark.createDataFrame([(f"E{i}", m, s, e, "Commercial") for i, (m, s, e) in enumerate(spans)],
                               "enroll_id string, member_id string, enroll_start date, enroll_end date, "
                               "plan_type string")
    for gap in (0, 45):
        got = sorted(tuple(r) for r in C.merge_spans(df, gap_days=gap).collect())
        assert got == _brute_force_periods(spans, gap)


def test_hot_claim_and_provider_keys(spark):
    rows = []
    for i in range(6000):
        cid = "HOTCLAIM" if i % 3 == 0 else f"C{i:06d}"
        prov = "PHOT" if i % 3 == 0 else f"P{i % 50:03d}"
        rows.append((cid, f"M{i % 97}", dt.date(2010, 1, 1), "A", "1", str(i % 5), prov,
                     ts("2010-01-01 00:00:00") + dt.timedelta(seconds=i)))
    claims = spark.createDataFrame(rows, "claim_id string, member_id string, claim_date date, dx_code string, "
                                         "proc_code string, place_of_service string, provider_id string, "
                                         "received_at timestamp_ntz")
    cur = {r.claim_id: r for r in current_claims(claims).collect()}
    assert len(cur) == 1 + 4000
    assert cur["HOTCLAIM"].received_at == ts("2010-01-01 00:00:00") + dt.timedelta(seconds=5997)
    providers = spark.createDataFrame([("PHOT", "Laboratory", "West")], "provider_id string, specialty string, "
                                                                        "region string")
    top = top_providers(claims, providers, 3).collect()
    assert top[0].provider_id == "PHOT" and top[0].n_lines == 2000 and top[0].share == 2000 / 6000
    assert top[0].specialty == "Laboratory" and top[1].specialty is None
    assert [r.rank for r in top] == [1, 2, 3]


def test_result_independent_of_row_order(spark, odd):
    from cohortkit.sources.tables import load_tables
    e = load_tables(spark, odd).enrollment
    a = rows_of(C.merge_spans(e))
    b = rows_of(C.merge_spans(e.repartition(13).orderBy(F.rand(5))))
    assert sorted(a) == sorted(b)
