"""Toxicity scores from a classifier chain over word stems.

The categories are predicted one after another. Each category has a linear
(logistic) model on the word stems of a document and on the probabilities of
the categories before it. In training those earlier probabilities are
out-of-fold predictions, so a later model learns from scores as uncertain as
the ones it gets for new documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.storage import bound_batches

STEM_SPACE = 1 << 22
WORDS = re.compile(r"[^\W\d_]{3,}")
SYMBOL_RUNS = re.compile(r"[^\w\s]{2,}")


class _StemIds(dict):
    """Feature ids by stem, filled as stems are met."""

    def __missing__(self, stem: str) -> int:
        if len(self) > 100_000:
            self.clear()
        self[stem] = code = zlib.crc32(stem.encode()) % STEM_SPACE
        return code


_IDS = _StemIds()


def stem_ids(text: str | None) -> np.ndarray:
    """Distinct feature ids of a whole text.

    The features are the first four and the first seven letters of each
    lower-cased word, which cover inflected forms, and runs of two or more symbols.
    """
    text = text or ""
    words = set(WORDS.findall(text.lower()))
    stems = {w[:4] for w in words} | {w[:7] for w in words if len(w) > 4}
    stems |= {s[:8] for s in set(SYMBOL_RUNS.findall(text))}
    return np.unique(np.fromiter(map(_IDS.__getitem__, stems), np.int32, len(stems)))


@dataclass
class _Linear:
    """A logistic model: weights of sorted stem ids, of the earlier categories, and a constant."""

    stems: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    constant: float

    def predict(self, flat: np.ndarray, rows: np.ndarray, n: int, earlier: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.stems, flat), max(len(self.stems) - 1, 0))
        hit = self.stems[at] == flat if len(self.stems) else np.zeros(len(flat), bool)
        score = np.bincount(rows[hit], self.weights[at[hit]], n) + self.constant + earlier @ self.chained
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit_linear(flat: np.ndarray, rows: np.ndarray, width: int, y: np.ndarray, earlier: np.ndarray,
                steps: int = 300, ridge: float = 1e-3) -> _Linear:
    """Logistic regression on the stems that are associated with the label.

    ``flat`` numbers the stems below ``width``. Stems are kept when their positive documents
    differ from the expected number by more than four standard deviations.
    """
    n, share = len(y), float(y.mean()) if len(y) else 0.0
    seen, positive = np.bincount(flat, minlength=width), np.bincount(flat[y[rows] > 0], minlength=width)
    keep = (np.abs(positive - seen * share) > 4 * np.sqrt(seen * share * (1 - share) + 1e-9)) & (seen > 0)
    use = keep[flat]
    col, row, k = (np.cumsum(keep) - 1)[flat[use]], rows[use], int(keep.sum())
    w, c, b = np.zeros(k), np.zeros(earlier.shape[1]), float(np.log((share + 1e-4) / (1 - share + 1e-4)))
    size = np.bincount(row, minlength=n).max(initial=0) + earlier.shape[1] + 1
    rate = 4.0 / np.maximum(np.bincount(col, minlength=k), 1) / np.sqrt(size)
    rest = 4.0 / max(n, 1) / np.sqrt(size)
    back_w, back_c, back_b = w, c, b
    for step in range(steps if 0 < share < 1 else 0):
        push = step / (step + 3)  # accelerated gradient steps, scaled by how often a stem occurs
        at_w, at_c, at_b = w + push * (w - back_w), c + push * (c - back_c), b + push * (b - back_b)
        back_w, back_c, back_b = w, c, b
        score = np.bincount(row, at_w[col], n) + earlier @ at_c + at_b
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - y
        w = at_w - rate * (np.bincount(col, error[row], k) + ridge * n * at_w / max(k, 1))
        c = at_c - rest * (earlier.T @ error + ridge * at_c)
        b = at_b - rest * error.sum()
    return _Linear(np.flatnonzero(keep).astype(np.int32), w, c, b)


def fit_chain(features: list[np.ndarray], labels: np.ndarray, folds: int = 3, least: int = 4) -> list[_Linear]:
    """Fit one model per column of ``labels`` (0/1), in order.

    ``features`` holds the stem ids of each training document; stems in fewer than ``least`` documents are ignored.
    """
    n, fold = len(features), np.arange(len(features)) % folds
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(x) for x in features])
    flat = np.concatenate(features) if n else np.zeros(0, np.int32)
    common = np.bincount(flat, minlength=STEM_SPACE) >= least
    stems, place = np.flatnonzero(common).astype(np.int32), (np.cumsum(common) - 1).astype(np.int32)
    use = common[flat]
    flat, rows = place[flat[use]], rows[use]
    earlier, chain = np.zeros((n, 0)), []
    for k in range(labels.shape[1]):
        y = labels[:, k].astype(float)
        chain.append(_fit_linear(flat, rows, len(stems), y, earlier))
        if k + 1 < labels.shape[1]:
            out = np.zeros(n)
            for f in range(folds):
                train, test = fold != f, fold == f
                number, own = np.cumsum(train) - 1, train[rows]
                part = _fit_linear(flat[own], number[rows[own]], len(stems), y[train], earlier[train])
                out[test] = part.predict(flat, rows, n, earlier)[test]
            earlier = np.column_stack([earlier, out])
    for model in chain:
        model.stems = stems[model.stems]
    return chain


def score_batch(chain: list[_Linear], texts: list[str | None]) -> np.ndarray:
    """Probabilities of each text (rows) and category (columns)."""
    features = [stem_ids(t) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in features])
    flat = np.concatenate(features) if features else np.zeros(0, np.int32)
    earlier = np.zeros((len(texts), 0))
    for model in chain:
        earlier = np.column_stack([earlier, model.predict(flat, rows, len(texts), earlier)])
    return earlier


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 12_000,
                doc_id: str = "doc_id", text: str = "text") -> list[_Linear]:
    """Fit the chain on at most ``sample_rows`` labelled documents.

    ``labels`` has the document's id and one 0/1 column per category; rows with
    a null label are not used. The sample is the rows whose hashed id is
    smallest, so a rerun takes the same ones.
    """
    bound_batches(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("_id"), *[F.col(c).cast("int").alias(f"_y{k}") for k, c in enumerate(categories)])
    known = (known.dropna().withColumn("_at", F.xxhash64("_id")).orderBy("_at", *[f"_y{k}" for k in range(len(categories))])
             .limit(sample_rows))
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(known), "_id")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [stem_ids(t).tobytes() for t in b.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), b.column("_at"), *[b.column(f"_y{k}") for k in range(len(categories))]],
                ["ids", "_at", *[f"_y{k}" for k in range(len(categories))]])

    shape = "ids binary, _at long, " + ", ".join(f"_y{k} int" for k in range(len(categories)))
    got = rows.mapInArrow(featurize, shape).toArrow().sort_by("_at")
    features = [np.frombuffer(x.as_py(), np.int32) for x in got.column("ids")]
    y = np.column_stack([got.column(f"_y{k}").to_numpy() for k in range(len(categories))])
    return fit_chain(features, y)


def score_documents(docs: DataFrame, chain: list[_Linear], categories: list[str], text: str = "text") -> DataFrame:
    """Add a double column ``p_<category>`` per category to every document.

    A null text counts as empty. Columns of ``docs`` with these names are replaced.
    """
    bound_batches(docs.sparkSession)
    names = [f"p_{c}" for c in categories]
    kept = docs.drop(*names)
    given = kept.columns
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                b = whole.slice(start, 200)
                p = score_batch(sent.value, b.column(given.index(text)).to_pylist())
                yield pa.RecordBatch.from_arrays([*b.columns, *[pa.array(p[:, k]) for k in range(len(names))]],
                                                 [*given, *names])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, *[T.StructField(c, T.DoubleType()) for c in names]]))
