"""The training corpus, from raw documents to token shards.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the data folder, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import jobs
from cohortkit.llm.storage import stored

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_contaminated),
    ("source_mix", jobs.mix_documents),
    ("token_store", jobs.store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns where each document's ids are stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
