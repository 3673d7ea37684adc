"""Token ids in binary shards with constant-time access by document key.

A store is a folder on shared storage with

- ``ids-*.bin``: the ids of consecutive documents as little-endian unsigned
  16-bit integers (32-bit where the vocabulary needs them), each document closed by an end id;
- ``ends-*.bin``: the end of each document in its shard, as 64-bit integers counted in ids;
- ``keys-*.npz``: a minimal perfect hash of a share of the keys; its slots hold a
  fingerprint of the key, the first shard that has it, its place there and the number of documents with that key there;
- ``documents``, ``shards``, ``indexes``: Parquet tables that name the files in force;
- ``heads``: the first key of each shard, by which documents of one key are found that fill several shards.

Documents are stored in ascending order of their keys. Each task writes files
under a name of its own, and a file counts only if the Parquet table of its stage
names it, so tasks may be repeated or lost.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.perfect_hash import PerfectHash
from cohortkit.llm.piece_encoder import shared_encoder
from cohortkit.llm.storage import bound_batches

KEYS_PER_INDEX = 250_000
SLICE = 200
#: Ids that are read before they are handed on.
READ_BYTES = 4_000_000


def _place(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/{name}"


def _read_all(folder: str, name: str) -> bytes:
    system, path = _place(folder, name)
    with system.open_input_file(path) as f:
        return f.read()


def _hashes(key: str) -> list:
    """Two independent 64-bit hashes of a key column."""
    return [F.xxhash64(F.lit(1), key).alias("low"), F.xxhash64(F.lit(2), key).alias("high")]


def write_store(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0,
                key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the store.

    ``vocabulary`` is the content of a tokenizers file. A null text counts as
    empty and has the end id only; a null key is a key like others. Documents may share a key.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}"
        tool, ends, ids_file, place = shared_encoder(sent.value), 0, None, 0
        kind = np.dtype("<u2" if tool.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        all_ends = []
        for whole in batches:
            if ids_file is None:
                system, path = _place(folder, f"ids-{name}.bin")
                ids_file = system.open_output_stream(path)
            for start in range(0, whole.num_rows, SLICE):
                b = whole.slice(start, SLICE)
                found = tool.encode(b.column("text").to_pylist())
                ids_file.write(np.concatenate([x for own in found for x in (own, [end_id])]).astype(kind).tobytes())
                sizes = np.array([len(own) + 1 for own in found], np.int64)
                all_ends.append(ends + np.cumsum(sizes))
                ends = int(all_ends[-1][-1])
                yield pa.RecordBatch.from_arrays(
                    [b.column("low"), b.column("high"), pa.array([context.partitionId()] * len(found), pa.int32()),
                     pa.array(np.arange(place, place + len(found))), pa.array(sizes), pa.array([name] * len(found))],
                    ["low", "high", "shard", "place", "size", "file"])
                place += len(found)
        if ids_file is not None:
            ids_file.close()
            system, path = _place(folder, f"ends-{name}.bin")
            with system.open_output_stream(path) as f:
                f.write(np.concatenate(all_ends).astype("<i8").tobytes())

    # The rows' numbers spread the documents of one key over several tasks.
    numbered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = numbered.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    (ordered.select(*_hashes("key"), "text")
     .mapInArrow(encode, "low long, high long, shard int, place long, size long, file string").write.parquet(f"{folder}/documents"))
    stored = spark.read.parquet(f"{folder}/documents")
    shards = stored.groupBy("shard", "file").agg(F.sum("size").alias("size"))
    shards.write.parquet(f"{folder}/shards")

    spans = stored.groupBy("low", "high", "shard").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"))
    spans.where("place = 0").write.parquet(f"{folder}/heads")
    keys = spans.groupBy("low", "high").agg(F.min(F.struct("shard", "place", "copies")).alias("at"))
    parts = stored.count() // KEYS_PER_INDEX + 1

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].to_numpy().view(np.uint64), rows["high"].to_numpy().view(np.uint64)
        table = PerfectHash.build(low, high)
        order = np.argsort(table.slots(low, high))
        out = io.BytesIO()
        np.savez(out, sizes=table.sizes, words=table.words, prints=(high[order] >> np.uint64(32)).astype(np.uint32),
                 **{c: rows[c].to_numpy()[order] for c in ("shard", "place", "copies")})
        part = int(rows["part"].iloc[0])
        name = f"keys-{part:06d}-{TaskContext.get().taskAttemptId()}.npz"
        system, path = _place(folder, name)
        with system.open_output_stream(path) as f:
            f.write(out.getvalue())
        return pd.DataFrame({"part": [part], "index_file": [name], "parts": [parts]})

    (keys.select(F.pmod("low", F.lit(parts)).alias("part"), "low", "high", "at.*")
     .groupBy("part").applyInPandas(index, "part long, index_file string, parts long").write.parquet(f"{folder}/indexes"))


def find_keys(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up distinct keys (one column) in the store: (key, shard, place, copies).

    A key has a row for each shard with documents of it; unknown keys have none.
    """
    key = keys.columns[0]
    kind = keys.schema[key].dataType.simpleString()
    indexes = spark.read.parquet(f"{folder}/indexes")
    found = indexes.agg(F.max("parts")).first()[0] or 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = None
        for batch in batches:
            for file, rows in batch.groupby("index_file", sort=False):
                if file != name:
                    data = np.load(io.BytesIO(_read_all(folder, file)))
                    name, index = file, {k: data[k] for k in data.files}
                    table = PerfectHash(index["sizes"], index["words"])
                low, high = rows["low"].to_numpy().view(np.uint64), rows["high"].to_numpy().view(np.uint64)
                slots = table.slots(low, high)
                hit = (slots >= 0) & (index["prints"][slots] == (high >> np.uint64(32)).astype(np.uint32))
                yield pd.DataFrame({"key": rows["key"].to_numpy()[hit],
                                    **{c: index[c][slots[hit]] for c in ("shard", "place", "copies")}})

    asked = keys.select(F.col(key).alias("key"), *_hashes(key)).withColumn("part", F.pmod("low", F.lit(found)))
    first = (asked.join(indexes, "part").repartition("index_file").sortWithinPartitions("index_file")
             .select("key", "low", "high", "index_file")
             .mapInPandas(search, f"key {kind}, shard int, place long, copies long"))
    # There is one head per shard.
    heads = (spark.read.parquet(f"{folder}/heads").groupBy("low", "high")
             .agg(F.collect_list(F.struct("shard", "place", "copies")).alias("heads")))
    later = F.filter(F.coalesce("heads", F.array()), lambda x: x["shard"] > F.col("shard"))
    return (first.select("*", *_hashes("key")).join(F.broadcast(heads), ["low", "high"], "left")
            .select("key", F.inline(F.concat(F.array(F.struct("shard", "place", "copies")), later))))


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Read the documents of distinct keys back from the shards.

    Returns the key, ``start`` (ids of all documents stored before it) and
    ``ids`` (its ids with the end id, as little-endian unsigned 32-bit integers),
    one row per stored document.
    """
    key = keys.columns[0]
    kind = keys.schema[key].dataType.simpleString()
    shards = spark.read.parquet(f"{folder}/shards")
    # One row per shard: a running sum over them is small at any size of the corpus.
    starts = shards.withColumn("base", F.sum("size").over(Window.orderBy("shard")) - F.col("size"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = ids_file = None
        names, begins, found, held = [], [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.concat_arrays(names), pa.array(begins, pa.int64()), pa.array(found, pa.binary())],
                                              [key, "start", "ids"])

        for b in batches:
            rows = [b.column(c).to_pylist() for c in ("file", "place", "copies", "base", "size")]
            for i, (file, place, copies, base, size) in enumerate(zip(*rows, strict=True)):
                if file != name:
                    if ids_file:
                        ids_file.close()
                    name, ends = file, np.append(0, np.frombuffer(_read_all(folder, f"ends-{file}.bin"), "<i8"))
                    system, path = _place(folder, f"ids-{file}.bin")
                    ids_file = system.open_input_file(path)
                    kind = np.dtype(f"<u{ids_file.size() // size}")
                for own in range(place, place + copies):
                    raw = ids_file.read_at(int(ends[own + 1] - ends[own]) * kind.itemsize, int(ends[own]) * kind.itemsize)
                    names.append(b.column("key").slice(i, 1))
                    begins.append(base + int(ends[own]))
                    found.append(np.frombuffer(raw, kind).astype("<u4").tobytes())
                    held += len(found[-1])
                    if held > READ_BYTES:
                        yield batch()
                        names, begins, found, held = [], [], [], 0
        if found:
            yield batch()
        if ids_file:
            ids_file.close()

    return (find_keys(spark, folder, keys).join(starts, "shard")
            .repartition("shard").sortWithinPartitions("shard", "place")
            .select("key", "file", "place", "copies", "base", "size").mapInArrow(read, f"`{key}` {kind}, start long, ids binary"))
