"""Nearest vectors by inner product, with one-bit codes and error bounds.

Every vector is rotated at random in a space of more dimensions and kept as the signs of its components, one bit each, with two numbers
that correct the estimate: its length over how well the signs stand for its direction, and the
largest error to expect. A query estimates its inner product with a vector from the signs alone. Only a vector whose
estimate, with the error added, reaches the query's k-th best so far is opened, and its exact inner product taken.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored

#: Rows of a block, the queries that go through it together, the estimates held at once, and the vectors opened at once.
BLOCK, QUERIES, ESTIMATES, OPENED = 65_536, 512, 2_000_000, 50_000
#: Signs kept for each component: four times the signs halve the errors of the estimates, so fewer vectors are opened.
SIGNS = 4
#: Standard errors by which an estimate may be off before a near vector is missed.
ERRORS = 2.5
MOST_TASKS = 20_000


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    """Turns vectors of ``size`` components into ``SIGNS`` times as many, rounded up to whole 64-bit words."""
    bits = -(-SIGNS * size // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, bits)))[0][:size]


def _usable(vector: Column) -> Column:
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.size(vector) > 0) & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        sizes = np.diff(whole.column("vector").offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            b = whole.filter(pa.array(sizes == size))
            rows = _matrix(b.column("vector"))
            turned = rows @ _rotation(size)
            bits = turned.shape[1]
            length = np.linalg.norm(rows, axis=1)
            fit = np.abs(turned).sum(axis=1) / (length * np.sqrt(bits))
            error = ERRORS * length * np.sqrt(np.maximum(1 - fit ** 2, 0) / (bits - 1)) / fit
            codes = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("vector"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(length / (fit * np.sqrt(bits))), pa.array(error)], ["id", "vector", "code", "scale", "error"])


def index_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The stored index: id, vector, code, scale and error of every usable vector.

    Vectors that are null, empty, zero, or hold null or non-finite components are left out, and so are those
    without an id. Of rows that repeat an id, that with the smallest vector counts.
    """
    given = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    once = given.where(F.col("id").isNotNull() & _usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
    kinds = [once.schema[c].dataType.simpleString() for c in ("id", "vector")]
    return stored(once.mapInArrow(_encode, f"id {kinds[0]}, vector {kinds[1]}, code binary, scale double, error double"), "vectors")


def _best(k: int, asked: np.ndarray, score: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, nearest first and ties to the smaller id, with their ranks from 0."""
    order = np.lexsort((found, -score, asked))
    asked = asked[order]
    rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
    top = rank < k
    return asked[top], score[order][top], found[order][top], rank[top]


def _search_some(k: int, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, scale: np.ndarray, error: np.ndarray,
                 asked_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of the vectors (in order of ``ids``) for each of a few queries: the queries' ids, the scores and the vectors' ids."""
    length = np.linalg.norm(queries, axis=1)
    turned = (queries / length[:, None] @ _rotation(queries.shape[1])).astype(np.float32).T
    itself = np.searchsorted(ids, asked_ids)
    asked, score, found = np.zeros(0, np.int64), np.zeros(0), ids[:0]
    # What an estimate must reach, and what an exact score must reach once k are known.
    limit, least = np.full(len(queries), np.finfo(np.float32).min, np.float32), np.full(len(queries), -np.inf)
    step = max(ESTIMATES // len(queries), k + 1)
    for start in range(0, len(ids), step):
        at = slice(start, start + step)
        signs = np.unpackbits(codes[at], axis=1).astype(np.float32) * 2 - 1
        estimate = signs @ turned
        estimate *= scale[at]
        here = np.flatnonzero((itself >= start) & (itself < min(start + step, len(ids))))
        here = here[ids[itself[here]] == asked_ids[here]]
        estimate[itself[here] - start, here] = -np.inf
        if start == 0 and len(estimate) > k:
            limit = np.maximum(limit, np.partition(estimate - error[at], len(estimate) - k, axis=0)[len(estimate) - k])
        estimate += error[at]
        v, q = np.nonzero(estimate >= limit)
        for i in range(0, len(v), OPENED):
            a, b = v[i:i + OPENED] + start, q[i:i + OPENED]
            exact = np.einsum("ij,ij->i", vectors[a].astype(float), queries[b])
            near = exact >= least[b]
            if near.any():
                asked, score, found, rank = _best(k, np.append(asked, b[near]), np.append(score, exact[near]), np.append(found, ids[a[near]]))
                last = rank == k - 1
                least[asked[last]] = score[last]
        # A little lower, as the estimates are in single precision.
        limit = np.maximum(limit, (least / length - 1e-5 * np.abs(least / length)).clip(np.finfo(np.float32).min).astype(np.float32))
    return asked_ids[asked], score, found


def _search_block(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        is_query, ids = rows["is_query"].to_numpy(), rows["id"].to_numpy()
        own, ask = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        best = [(ids[:0], np.zeros(0), ids[:0])]
        if len(own) and len(ask):
            own = own[np.argsort(ids[own], kind="stable")]
            vectors = np.stack(rows["vector"].to_numpy()[own])
            codes = np.frombuffer(b"".join(rows["code"].to_numpy()[own]), np.uint8).reshape(len(own), -1)
            scale, error = (rows[c].to_numpy(np.float32)[own, None] for c in ("scale", "error"))
            for start in range(0, len(ask), QUERIES):
                some = ask[start:start + QUERIES]
                queries = np.stack(rows["vector"].to_numpy()[some]).astype(float)
                best.append(_search_some(k, ids[own], vectors, codes, scale, error, ids[some], queries))
        return pd.DataFrame({name: np.concatenate(part) for name, part in zip(("query_id", "score", "vec_id"), zip(*best))})[["query_id", "vec_id", "score"]]

    return search


def nearest_vectors(index: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest vectors of each query, by inner product.

    ``index`` comes from ``index_vectors``; ``is_query`` says by the column ``id`` which of its rows are searched for. Every other
    row of the same number of components is a candidate. Returns query_id, rank (from 1), vec_id and score, the exact inner product in
    double precision; ties go to the smaller id. A near vector is missed only if its estimate is off by more than ``ERRORS`` standard errors.
    """
    queries = index.where(is_query)
    # A small table is still spread over all cores.
    v_parts = max(index.count() // BLOCK + 1, 2 * index.sparkSession.sparkContext.defaultParallelism)
    q_parts = queries.count() // BLOCK + 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = (index.select("*", F.lit(False).alias("is_query"), part(v_parts).alias("v_part")).withColumn("q_part", every(q_parts))
             .unionByName(queries.select("*", F.lit(True).alias("is_query"), part(q_parts).alias("q_part")).withColumn("v_part", every(v_parts))))
    keys = ["size", "v_part", "q_part"]
    kind = index.schema["id"].dataType.simpleString()
    found = (sides.withColumn("size", F.size("vector")).repartition(min(v_parts * q_parts, MOST_TASKS), *keys).groupBy(*keys)
             .applyInPandas(_search_block(k), f"query_id {kind}, vec_id {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
