"""An exact histogram of encoded document lengths.

Documents are counted by length first. Everything else is a running sum over the
lengths, from the longest down: how many documents and tokens exceed a context
limit, and how many tokens are left when documents are cut at it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.piece_encoder import PieceEncoder
from cohortkit.llm.storage import bound_batches


def encoded_lengths(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The number of ids (``n_tokens``) of every whole text; a null text has none."""
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = PieceEncoder(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                found = tool.encode(whole.column(0).slice(start, 200).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([len(ids) for ids in found], pa.int64())], ["n_tokens"])

    return docs.select(text).mapInArrow(measure, "n_tokens long")


def length_report(lengths: DataFrame) -> DataFrame:
    """What each possible context limit keeps, one row per length that occurs.

    ``n_tokens`` is the limit. ``n_docs`` documents have exactly that length.
    ``docs_fitting`` and ``quantile`` are the number and share of documents no
    longer than it, ``docs_over`` and ``tokens_over`` the number and tokens of longer ones,
    ``tokens_truncated`` all tokens left when longer documents are cut at the
    limit, and ``tokens_total`` all tokens. An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per distinct length, so the running sums need no partitions.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (counts
            .withColumn("docs_over", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_over", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("tokens_total", F.sum(tokens).over(everything))
            .withColumn("docs_fitting", F.sum("n_docs").over(everything) - F.col("docs_over"))
            .withColumn("quantile", F.col("docs_fitting") / (F.col("docs_fitting") + F.col("docs_over")))
            .withColumn("tokens_truncated", F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens"))
            .select("n_tokens", "n_docs", "docs_fitting", "quantile", "docs_over", "tokens_over", "tokens_truncated", "tokens_total"))
