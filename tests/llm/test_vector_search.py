"""Vector search against brute force (vectors made up for the test)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from cohortkit.llm import vector_search
from cohortkit.llm.vector_search import index_vectors, nearest_vectors


def _brute_force(rows, queries, k):
    out = {}
    for q in queries:
        own = np.array(rows[q], float)
        scores = [(-float(own @ np.array(v, float)), i) for i, v in rows.items() if i != q and len(v) == len(own)]
        out[q] = sorted(scores)[:k]
    return out


def _search(df, k=20, every=20):
    found = {}
    for r in nearest_vectors(index_vectors(df), F.col("id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def test_finds_nearly_all_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 48))
    rows = rng.normal(size=(6000, 48)) * rng.uniform(0.2, 4, size=(6000, 1))
    rows[::3] = centres[rng.integers(0, 10, 2000)] + 0.1 * rng.normal(size=(2000, 48))
    rows = rows.astype(np.float32)
    given = dict(enumerate(rows.tolist()))
    found = _search(spark.createDataFrame(list(given.items()), "vec_id long, embedding array<float>"))
    want = _brute_force(given, range(0, 6000, 20), 20)
    assert found.keys() == want.keys()
    hits = sum(len({i for _, i in want[q]} & {i for _, i, _ in found[q]}) for q in want)
    assert hits >= 0.98 * 20 * len(want)
    for q, own in found.items():
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert all(abs(s - np.dot(rows[q].astype(float), rows[i].astype(float))) < 1e-9 for _, i, s in own)


def test_odd_vectors_ties_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []),
            (9, [2.0, 1.0]), (8, [2.0, -1.0]), (7, [2.0, 0.0]), (10, [-3.0, 5.0]), (None, [9.0, 9.0]), (11, [1.0, 2.0, 3.0]),
            (7, [2.0, 0.0]), (20, [4.0, 4.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("code", F.lit(1))
    found = _search(df)
    assert found == {0: [(1, 7, 2.0), (2, 8, 2.0), (3, 9, 2.0), (4, 10, -3.0)], 20: [(1, 11, 24.0)]}
    assert _search(df.where("vec_id > 100")) == {}


def test_very_common_vector(spark):
    """A third of all rows hold the same vector; the smallest ids of it come first."""
    rng = np.random.default_rng(4)
    rows = [(i, [1.0] * 8 if i % 3 == 0 else rng.normal(size=8).tolist()) for i in range(3000)]
    found = _search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5, every=600)
    want = _brute_force(dict(rows), range(0, 3000, 600), 5)
    assert {q: [i for _, i, _ in own] for q, own in found.items()} == {q: [i for _, i in own] for q, own in want.items()}


def test_only_vectors_that_may_be_near_are_sorted(monkeypatch):
    rng = np.random.default_rng(5)
    ids, vectors = pa.array(range(8000)), pa.array(rng.normal(size=(8000, 64)).tolist(), pa.list_(pa.float32()))
    rows = pa.Table.from_batches(vector_search._encode([pa.record_batch([ids, vectors], ["id", "vector"])])).to_pandas()
    ranked, best = [], vector_search._best
    monkeypatch.setattr(vector_search, "_best", lambda k, asked, *rest: ranked.append(len(asked)) or best(k, asked, *rest))
    block = pd.concat([rows.assign(is_query=False), rows[::4].assign(is_query=True)], ignore_index=True)
    assert len(vector_search._search_block(20)(block)) == 2000 * 20
    assert sum(ranked) < 0.1 * 8000 * 2000
