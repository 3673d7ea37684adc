"""Group the spelling variants of words: words that differ by one letter inserted, deleted or replaced.

The letters are dealt into a few groups. One edit changes how often a word uses the groups by at most one
letter too many and one too few. The words are arranged in a trie by the count of each group in turn, and
a depth-first search follows, for all words asked for at once, the counts that are equal, one higher or one lower,
while its surplus and deficit of one each last. The words at the leaves it reaches are compared letter by letter.

One edit leaves a word's first letters or its last ones as they are. So the trie begins with a level for these ends, and
Spark spreads the words by it: a task searches the subtrees of many ends at once, and a subtree with very many words is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import WorkTables, stored

#: Letter groups; a letter's group is its code modulo their number, which spreads the frequent letters.
GROUPS = 12
#: The words that one task arranges, the most of them that share an end, and the most tasks at once.
TASK_WORDS, PART_WORDS, MOST_TASKS = 25_000, 10_000, 20_000
#: Bytes compared at once.
CHUNK = 4_000_000
LETTERS = "[A-Za-zÀ-ÿ]+"


def altered_runs(docs: DataFrame, every: int = 199, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each occurrence of a run of letters (column ``word``), with A-Z in lower case and some letters left out.

    A run whose checksum with its document's id is divisible by ``every`` loses one letter, at all its places in the
    document; this plants spelling errors whose right form is known. A null text has no runs; a null id
    counts as empty.
    """
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"),
                       F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))
    sum_ = F.crc32(F.concat("id", F.lit(":"), "run"))
    at = (F.col("sum") % F.length("run")).cast("int")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.withColumn("sum", sum_).select(F.when(F.col("sum") % every == 0, short).otherwise(F.col("run")).alias("word"))


def count_words(runs: DataFrame, least: int = 5) -> DataFrame:
    """(word, n) for the distinct words that occur at least ``least`` times."""
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


class _Letters:
    """Words as one array of Latin-1 letters."""

    def __init__(self, words: list[str]):
        coded = [w.encode("latin-1") for w in words]
        self.size = np.fromiter(map(len, coded), np.int64, len(coded))
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(coded), np.uint8)

    def counts(self) -> np.ndarray:
        """Letters of each word (rows) in each group (columns)."""
        cell = np.repeat(np.arange(len(self.size)) * GROUPS, self.size) + self.flat % GROUPS
        return np.bincount(cell, minlength=len(self.size) * GROUPS).reshape(-1, GROUPS)

    def _equal(self, a: np.ndarray, b: np.ndarray, other: _Letters, width: int, backwards: bool) -> np.ndarray:
        """Letters up to the first difference, from the front or the back."""
        step = np.arange(width)
        places = lambda x, i: (x.start[i] + x.size[i] - 1)[:, None] - step if backwards else x.start[i][:, None] + step
        pick = lambda x, i: x.flat[np.clip(places(x, i), 0, len(x.flat) - 1)]
        same = (pick(self, a) == pick(other, b)) & (step < np.minimum(self.size[a], other.size[b])[:, None])
        return np.where(same.all(axis=1), width, same.argmin(axis=1))

    def near(self, a: np.ndarray, b: np.ndarray, other: _Letters) -> np.ndarray:
        """Which pairs of own words ``a`` and the other's words ``b`` differ by exactly one edit."""
        out = np.zeros(len(a), bool)
        width = np.maximum(self.size[a], other.size[b])
        order = np.argsort(width, kind="stable")
        start = 0
        while start < len(order):
            stop = min(start + max(CHUNK // int(width[order[start]]), 1), len(order))
            while stop > start + 1 and (stop - start) * int(width[order[stop - 1]]) > 2 * CHUNK:
                stop = start + (stop - start) // 2
            i = order[start:stop]
            most = int(width[i[-1]])
            kept = self._equal(a[i], b[i], other, most, False) + self._equal(a[i], b[i], other, most, True)
            gap = np.abs(self.size[a[i]] - other.size[b[i]])
            differ = (gap == 1) | ((gap == 0) & (kept < 2 * width[i]))
            out[i] = differ & (gap <= 1) & (kept >= width[i] - 1)
            start = stop
        return out


class CountTrie:
    """Words arranged by the subtree they are given, then by how many letters of each group they have, one group a level."""

    def __init__(self, words: list[str], subtrees: np.ndarray):
        self.letters = _Letters(words)
        counts = self.letters.counts()
        self.base = int(counts.max(initial=0)) + 2
        self.levels, node = [], subtrees
        for g in range(GROUPS):
            keys, node = np.unique(node * self.base + counts[:, g], return_inverse=True)
            self.levels.append(keys)
        self.order = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.order], np.arange(len(self.levels[-1]) + 1))

    def search(self, asked: _Letters, subtrees: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word asked for and a word of its subtree that are one edit apart, by their places."""
        counts = asked.counts()
        todo = [(0, np.arange(len(counts)), subtrees, 1, 1)]
        while todo:
            level, rows, nodes, surplus, deficit = todo.pop()
            if level == GROUPS:
                size = self.first[nodes + 1] - self.first[nodes]
                at = np.repeat(self.first[nodes] - np.cumsum(size) + size, size) + np.arange(size.sum())
                a, b = np.repeat(rows, size), self.order[at]
                hit = asked.near(a, b, self.letters)
                yield a[hit], b[hit]
                continue
            keys = self.levels[level]
            for more in range(-deficit, surplus + 1):
                count = counts[rows, level] + more
                key = nodes * self.base + count
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = (count >= 0) & (count < self.base) & (keys[at] == key)
                if hit.any():
                    todo.append((level + 1, rows[hit], at[hit], surplus - (more > 0), deficit - (more < 0)))


def _search_subtrees(end: int):
    """Near pairs within each subtree; those with the same first ``end`` letters only from subtrees named by these."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        member = rows["member"].to_numpy()
        words, sums, last = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["last"].to_numpy()
        subtrees = np.unique(rows["subtree"].to_numpy(), return_inverse=True)[1]
        own = np.flatnonzero(member)
        out = [pd.DataFrame({"word": pd.Series(dtype=str), "near": pd.Series(dtype=str), "near_n": pd.Series(dtype="int64")})]
        heads = np.unique([w[:end] for w in words], return_inverse=True)[1]
        for a, b in CountTrie(words[own].tolist(), subtrees[own]).search(_Letters(words.tolist()), subtrees):
            b = own[b]
            new = ~(last[a] & (heads[a] == heads[b]))
            out.append(pd.DataFrame({"word": words[a[new]], "near": words[b[new]], "near_n": sums[b[new]]}))
        return pd.concat(out)

    return search


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words in (word, n) that are one edit apart, in both directions.

    Words have at least ``shortest`` letters, of which half name a subtree.
    """
    end = shortest // 2
    ends = words.select("word", "n", F.inline(F.array(
        F.struct(F.lit(False).alias("last"), F.substring("word", 1, end).alias("end")),
        F.struct(F.lit(True).alias("last"), F.substring("word", -end, end).alias("end")))))
    sizes = ends.groupBy("last", "end").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).alias("parts"))
    tasks = words.count() * 2 // TASK_WORDS + 1
    placed = (ends.join(sizes, ["last", "end"])
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
              .select("word", "n", "last", F.xxhash64("last", "end", "part").alias("subtree"),
                      (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("member")))
    return (placed.withColumn("task", F.pmod("subtree", F.lit(tasks))).repartition(min(tasks, MOST_TASKS), "task").groupBy("task")
            .applyInPandas(_search_subtrees(end), "word string, near string, near_n long"))


def group_variants(words: DataFrame, times: int = 5, shortest: int = 6) -> DataFrame:
    """The usual form of each word in (word, n), whose words are distinct and of letters up to U+00FF.

    A word's ``form`` is the most frequent word one edit away (of equal ones the first in code point order), if it is at least
    ``times`` as frequent; else null. Words of fewer than ``shortest`` letters take no part. ``root`` follows the forms to the last. Also returns ``n``, ``n_near`` (words one edit
    away) and ``form_n`` (how often the form occurs).
    """
    with WorkTables(words.sparkSession) as work:
        return stored(_follow_forms(work.stored(words.select("word", "n").where(F.length("word") >= shortest), "words"), times, shortest, work), "variants")


def _follow_forms(words: DataFrame, times: int, shortest: int, work: WorkTables) -> DataFrame:
    best = near_words(words, shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    forms = work.stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")

    # Forms are ever more frequent, so they make no circles; each step doubles the length of the way followed.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = work.stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
