"""The corpus pipeline on a small folder (all texts made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["_id", "_size", "_taken", "_part", "_row_key", "_doc", "p_toxic", "id", "size", "taken", "c1", "rank", "words"]


def _documents(n=240):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghilmnorst") for _ in range(rng.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(40)
    rows = [(i, text(60), f"s{i % 3}") for i in range(n)]
    rows += [(n, rows[5][1], "s1"), (n + 1, f"{text(20)} {passage} {text(20)}", "s0"), (None, text(70), None), (None, None, "s1"), (n + 2, "", "s2")]
    return rows, passage


def test_stages_keep_columns_and_take_effect(spark, scratch):
    rows, passage = _documents()
    folder = f"{scratch}/corpus"
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *[F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 100, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    at = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, at, folder).write.parquet(f"{folder}/{name}")
        at = spark.read.parquet(f"{folder}/{name}")
        assert at.columns == docs.columns
        for c in CLASHING:
            assert at.where(F.col(c) != F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1)))).isEmpty(), (name, c)
        ids = {r["doc_id"] for r in at.select("doc_id").collect()}
        # The copy goes with the near duplicates, the document with the passage of the benchmark one stage later.
        assert (240 in ids, 241 in ids) == (k < 1, k < 2)
    assert corpus_pipeline.STAGES[-1][1](spark, at, folder).count() == at.count()


def test_run_gives_each_stored_document(spark, scratch):
    got = corpus_pipeline.run(spark, f"{scratch}/corpus").orderBy("start").collect()
    assert len(got) > 200 and got[0]["start"] == 0
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:]))
