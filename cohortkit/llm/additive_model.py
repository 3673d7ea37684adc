"""A generalised additive model with pairwise interactions for text quality.

Boosting goes through the features in turn. Each step fits a shallow tree to one
binned feature, or to one pair of features, and adds it to that feature's lookup
table. A document's score is the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import bound_batches

BINS, PAIR_BINS = 32, 8
FEATURES = ("words", "word_length", "distinct_words", "distinct_triples", "lines", "distinct_lines", "upper", "digits",
            "stops", "symbols", "doubled_marks", "most_frequent_byte")
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "symbols": b"#*$%&|<>!=_~^@{}[]\\/"}


def text_features(text: str | None) -> np.ndarray:
    """The features of a whole text, all zero for one without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(FEATURES))
    raw = text.encode()
    counts, n, size = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(words), len(raw)
    lines = text.split("\n")
    share = {name: counts[np.frombuffer(chars, np.uint8)].sum() / size for name, chars in _CLASSES.items()}
    return np.array([np.log1p(n), len(text) / n, len(set(words)) / n, len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1),
                     len(lines) / n, len(set(lines)) / len(lines), share["upper"], share["digits"], share["stops"], share["symbols"],
                     sum(map(raw.count, (b"!!", b"??", b"$$", b"%%", b"&&", b"##", b"**"))) / n, counts.max() / size])


def _steps(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """A tree over ordered bins: splits where gradient sums gain most, and each leaf's Newton step."""
    cuts = [0, len(g)]
    total_g, total_h = np.append(0, np.cumsum(g)), np.append(0, np.cumsum(h)) + np.arange(len(g) + 1) * 1e-6
    gain = lambda a, b: (total_g[b] - total_g[a]) ** 2 / (total_h[b] - total_h[a] + 1)
    for _ in range(leaves - 1):
        best = max(((gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(cuts, cuts[1:]) for c in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted({*cuts, best[1]})
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (total_g[b] - total_g[a]) / (total_h[b] - total_h[a] + 1)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of each feature, and tables of each chosen pair."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    constant: float

    def _bins(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins, wide = self._bins(x, self.edges), self._bins(x, self.pair_edges)
        score = self.constant + self.tables[np.arange(x.shape[1]), bins].sum(axis=1)
        for k, (a, b) in enumerate(self.pairs):
            score += self.pair_tables[k, wide[:, a], wide[:, b]]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15, pairs: int = 8) -> AdditiveModel:
    """Fit to rows ``x`` with labels ``y`` (0/1): first single features, then the pairs that explain most of what is left."""
    n, width = x.shape
    quantiles = lambda bins: [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for k in range(width)]
    share = (y.sum() + 0.5) / (n + 1)
    model = AdditiveModel(quantiles(BINS), quantiles(PAIR_BINS), np.zeros((width, BINS)), [],
                          np.zeros((pairs, PAIR_BINS, PAIR_BINS)), float(np.log(share / (1 - share))))
    bins, wide, score = model._bins(x, model.edges), model._bins(x, model.pair_edges), np.full(n, model.constant)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(width):
            g, h = left()
            step = rate * _steps(np.bincount(bins[:, k], g, BINS), np.bincount(bins[:, k], h, BINS), 3)
            model.tables[k] += step
            score += step[bins[:, k]]
    cells = {(a, b): wide[:, a] * PAIR_BINS + wide[:, b] for a, b in combinations(range(width), 2)}
    g, h = left()
    gain = {p: (np.bincount(c, g, PAIR_BINS ** 2) ** 2 / (np.bincount(c, h, PAIR_BINS ** 2) + 1)).sum() for p, c in cells.items()}
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:pairs]
    for _ in range(rounds // 4):
        for k, p in enumerate(model.pairs):
            g, h = left()
            sums = [np.bincount(cells[p], v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in (g, h)]
            rows = _steps(sums[0].sum(axis=1), sums[1].sum(axis=1), 2)  # split one feature, then the other on each side
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for value in np.unique(rows):
                side = rows == value
                step[side] = rate * _steps(sums[0][side].sum(axis=0), sums[1][side].sum(axis=0), 2)
            model.pair_tables[k] += step
            score += step.ravel()[cells[p]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        x = np.array([text_features(t) for t in b.column("text").to_pylist()]).reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays([b.column("id"), b.column("y"), *[pa.array(x[:, k]) for k in range(len(FEATURES))]],
                                         ["id", "y", *FEATURES])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000,
                  doc_id: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Fit to at most ``sample_rows`` labelled documents: those whose hashed id is smallest. Null labels are not used."""
    bound_batches(docs.sparkSession)
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).dropna().orderBy(F.xxhash64("id"), "y").limit(sample_rows)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").select(
        F.xxhash64("id").alias("id"), "y", "text")
    got = rows.mapInArrow(_features, "id long, y int, " + ", ".join(f"{f} double" for f in FEATURES)).toArrow().sort_by("id")
    return fit_additive(np.column_stack([got.column(f).to_numpy() for f in FEATURES]), got.column("y").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text; an empty or null text is scored by its zero features."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                b = whole.slice(start, 1000)
                x = np.array([text_features(t) for t in b.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sent.value.predict(x))], [doc_id, "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")
