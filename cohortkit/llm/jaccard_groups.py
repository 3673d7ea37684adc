"""Similarity join of documents on the Jaccard similarity of their word shingles.

Documents are partitioned into groups of similar ones, and the union of each group's
shingles is stored. A document can only be similar to a member of a group if it shares enough
shingles with the union; the members' own shingles are read only where a document does.

1. Documents with equal shingle sets are represented by one of them.
2. Banded minimum hashes say which representatives may be similar; a pair at the
   threshold shares no band with a probability below 1e-9.
3. Each representative joins the group of the neighbour that shares most bands
   with others, and is compared with that leader.
4. Documents that may be similar to members of a group, but aren't linked to it
   through its leader, are held against the group's union, and those within the bound
   are compared with its members.
5. The links found give the connected components.

Groups are split into parts of bounded size, each with a union of its own, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import components
from cohortkit.llm.shingles import shingle_sets
from cohortkit.llm.storage import WorkTables, bound_batches, stored

BANDS, BAND_ROWS = 40, 4
#: Most documents in a part of a group, and most shingles (8 bytes each) on average.
PART_SIZE, PART_SHINGLES = 256, 1 << 21
PART = ["grp", "m_part", "q_part"]
#: Most bits of the filter that is sent to the executors (32 MB).
FILTER_BITS = 1 << 28
#: Most placed documents that are sent to every executor (about 50 MB).
SENT_ROWS = 500_000
_RNG = np.random.default_rng(11)
_SEEDS = _RNG.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)
_FACTORS = _RNG.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Hashed groups of minimum hashes, one row per non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BANDS * BAND_ROWS):
        least = np.minimum.reduceat((flat ^ _SEEDS[k]) * _FACTORS[k], starts)
        out[:, k // BAND_ROWS] = (out[:, k // BAND_ROWS] ^ (least >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ np.arange(BANDS, dtype=np.uint64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest and bands of each document."""
    for whole in batches:
        for start in range(0, whole.num_rows, 300):
            b = whole.slice(start, 300)
            sets = list(shingle_sets(b.column("_text").to_pylist()))
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = [np.array([s.sum(), np.bitwise_xor.reduce(s * (s >> np.uint64(32))), len(s)], np.uint64).tobytes()
                       if len(s) else None for s in sets]
            full = [s for s in sets if len(s)]
            flat = _bands(full).view(np.int64).ravel() if full else np.zeros(0, np.int64)
            ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
            bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([b.column("_id"), pa.array(sizes), pa.array(digests, pa.binary()), bands],
                                             ["id", "n_shingles", "digest", "bands"])


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each hashed id, by which texts are picked where they are read; about one in 16 others passes.

    It has at most ``FILTER_BITS`` bits, so with very many ids more of the others pass.
    """
    bits = min(FILTER_BITS, max(1 << 15, 1 << (16 * ids.count()).bit_length()))
    place = F.xxhash64("id").bitwiseAND(bits - 1) + 1
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, own in found.toLocalIterator():
        out[part - 1] = np.frombuffer(own, np.uint8)
    return out.ravel()


def _tokens(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingles of at least the documents in ``ids``; texts aren't moved between tasks for it."""
    sent = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sent.value
        for every in batches:
            at = every.column("_hash").to_numpy() & (8 * len(bits) - 1)
            whole = every.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))
            for start in range(0, whole.num_rows, 300):
                b = whole.slice(start, 300)
                sets = shingle_sets(b.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays([b.column("_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["id", "tokens"])

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.withColumn("_hash", F.xxhash64("_id")).mapInArrow(find, f"id {kind}, tokens binary")


def _with_tokens(placed: DataFrame, tokens: DataFrame) -> DataFrame:
    """Placed documents with their shingles, which aren't moved to meet a few documents."""
    few = placed.limit(SENT_ROWS + 1).count() <= SENT_ROWS
    return tokens.join(F.broadcast(placed) if few else placed, "id")


def _union(rows: pd.DataFrame) -> pd.DataFrame:
    """The distinct shingles of a part's members."""
    tokens = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]]))
    return rows[["grp", "m_part"]].head(1).assign(shingles=[tokens.tobytes()])


def _within_bound(percent: int):
    """The queries that share enough shingles with a part's union to be similar to one of its members."""

    def check(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or part.empty:
            return queries[[*PART, "id", "tokens"]].head(0)
        union = np.frombuffer(part["shingles"].iloc[0], np.uint64)
        near = []
        for tokens in queries["tokens"]:
            own = np.frombuffer(tokens, np.uint64)
            at = np.minimum(np.searchsorted(union, own), len(union) - 1)
            near.append(100 * np.count_nonzero(union[at] == own) >= percent * len(own))
        return queries.loc[near, [*PART, "id", "tokens"]]

    return check


def _open_parts(percent: int):
    """Compare the queries of a part with its members; gives links that connect all similar ones."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        member = rows["is_query"].to_numpy() == 0
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        own = np.flatnonzero(member)
        links: list[tuple] = []
        if len(own) and len(own) < len(rows):
            sizes = np.array([len(sets[i]) for i in own])
            flat = np.concatenate([sets[i] for i in own])
            order = np.argsort(flat, kind="stable")
            holder = np.repeat(np.arange(len(own)), sizes)[order]
            union, first = np.unique(flat[order], return_index=True)
            ends = np.append(first[1:], len(flat))
            root = np.arange(len(rows))

            def find(i: int) -> int:
                while root[i] != i:
                    root[i] = root[root[i]]
                    i = root[i]
                return i

            for q in np.flatnonzero(~member):
                at = np.searchsorted(union, sets[q])
                at = at[at < len(union)] if len(at) and at[-1] == len(union) else at
                at = at[union[at] == sets[q][:len(at)]]
                spans = ends[at] - first[at]
                where = np.repeat(first[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                shared = np.bincount(holder[where], minlength=len(own))
                for m in own[100 * shared >= percent * (len(sets[q]) + sizes - shared)]:
                    a, b = find(q), find(m)
                    if a != b and ids[q] != ids[m]:
                        root[a] = b
                        links.append((ids[q], ids[m]))
        return pd.DataFrame(links, columns=["a", "b"]).astype({"a": ids.dtype, "b": ids.dtype})

    return compare


def _parts(rows: DataFrame, name: str) -> DataFrame:
    """Into how many parts the rows (grp, id, n_shingles) of each group are split."""
    return rows.groupBy("grp").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / PART_SIZE), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).alias(name))


def _placed(members: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members and queries of each group, so that each part of the members meets each part of the queries."""
    parts = _parts(members, "m_parts").join(_parts(queries, "q_parts"), "grp")
    split = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    return (members.join(parts, "grp").withColumn("m_part", split("m_parts")).withColumn("q_part", spread("q_parts")).select(*PART, "id"),
            queries.join(parts, "grp").withColumn("q_part", split("q_parts")).withColumn("m_part", spread("m_parts")).select(*PART, "id"))


def _qualifying(members: DataFrame, queries: DataFrame, tokens: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """The placed queries that may be similar to a member of their part, by the part's stored union, with their shingles."""
    kind = members.schema["id"].dataType.simpleString()
    unions = work.stored(_with_tokens(members.where("q_part = 0"), tokens).groupBy("grp", "m_part")
                         .applyInPandas(_union, f"grp {kind}, m_part long, shingles binary"), "unions")
    # Both sides come from the same rows, so one gets names of its own.
    asked = queries.select(*PART).distinct().join(unions, ["grp", "m_part"]).toDF("of_grp", "of_m_part", "of_q_part", "shingles")
    return work.stored(_with_tokens(queries, tokens).groupBy(*PART).cogroup(asked.groupBy("of_grp", "of_m_part", "of_q_part"))
                       .applyInPandas(_within_bound(percent), f"grp {kind}, m_part long, q_part long, id {kind}, tokens binary"), "qualifying")


def _compare(members: DataFrame, queries: DataFrame, percent: int) -> DataFrame:
    """Links between the placed members and queries of each part; both come with their shingles."""
    kind = members.schema["id"].dataType.simpleString()
    both = members.withColumn("is_query", F.lit(0)).unionByName(queries.withColumn("is_query", F.lit(1)))
    return both.groupBy(*PART).applyInPandas(_open_parts(percent), f"a {kind}, b {kind}")


def _link(docs: DataFrame, percent: int, doc_id: str, text: str, work: WorkTables) -> DataFrame:
    given = docs.select(F.col(doc_id).alias("_id"), F.encode(F.col(text), "utf-8").alias("_text"))
    kind = given.schema["_id"].dataType.simpleString()
    profiles = work.stored(given.mapInArrow(_profiles, f"id {kind}, n_shingles long, digest binary, bands array<long>"), "profiles")
    classes = profiles.where("digest is not null and id is not null")
    leads = classes.groupBy("digest").agg(F.min("id").alias("lead"), F.any_value("bands").alias("bands"),
                                            F.any_value("n_shingles").alias("n_shingles"))

    keys = leads.select(F.col("lead").alias("id"), "n_shingles", F.explode("bands").alias("band"))
    common = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    near = work.stored(keys.join(common, "band"), "near")
    rank = near.groupBy("id").agg(F.struct(F.sum("n").alias("n"), F.min(F.xxhash64("id")).alias("tie"), F.col("id")).alias("rank"))
    heads = near.join(rank, "id").groupBy("band").agg(F.max("rank").alias("head"))
    groups = work.stored(near.join(heads, "band").groupBy("id", "n_shingles").agg(F.max("head")["id"].alias("grp")), "groups")
    tokens = work.stored(_tokens(given, groups.select("id")), "tokens")

    leaders = groups.select(F.col("grp").alias("id"), "grp").distinct()
    placed = _placed(groups.where("id <> grp"), leaders.withColumn("n_shingles", F.lit(0)))
    stars = work.stored(_compare(*[_with_tokens(side, tokens) for side in placed], percent), "stars")
    linked = stars.select(F.col("b").alias("id"), F.col("a").alias("grp")).unionByName(leaders).distinct()

    sizes = groups.groupBy("grp").agg(F.count(F.lit(1)).alias("size"))
    homes = near.select("band", "id").join(groups, "id").join(sizes, "grp").select(
        "band", "id", "n_shingles", F.struct("size", "grp").alias("home"))
    others = (homes.join(homes.select("band", F.col("home").alias("other")).distinct(), "band")
              .where("other > home").select(F.col("other.grp").alias("grp"), "id", "n_shingles").distinct())
    loose = groups.join(linked, ["grp", "id"], "left_anti").select("grp", "id", "n_shingles")
    members, queries = _placed(groups, work.stored(others.unionByName(loose).distinct(), "queries"))
    near_union = _qualifying(members, queries, tokens, percent, work)
    rest = _compare(_with_tokens(members.join(near_union, PART, "left_semi"), tokens), near_union, percent)

    found = components(stars.unionByName(rest), work)
    joined = (leads.select("digest", "lead").join(found.withColumnRenamed("node", "lead"), "lead", "left")
              .select("digest", F.coalesce("component", "lead").alias("component_id")))
    return (profiles.join(joined, "digest", "left")
            .select(F.col("id").alias(doc_id), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def similar_documents(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have ``percent`` of their union in common.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct 5-word
    shingles, lower case) and ``component_id`` (the smallest id reachable by
    links, itself included). Documents without words link with nothing. Rows that
    repeat an id count as one document; a null id links with nothing and has a
    null component. Other columns of ``docs`` are not used. ``percent`` is at
    least 80, the similarity for which the bands find every pair.
    """
    if percent < 80:
        raise ValueError("bands are laid out for a similarity of 80 percent or more")
    bound_batches(docs.sparkSession)
    with WorkTables(docs.sparkSession) as work:
        return stored(_link(docs, percent, doc_id, text, work), "similar")
