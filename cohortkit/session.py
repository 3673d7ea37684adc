"""Session settings the jobs are designed for.

The jobs leave partitioning to adaptive execution: shuffles start with
``spark.sql.shuffle.partitions`` partitions and are coalesced or split at run
time, skewed join partitions are split, and small sides are broadcast when
their measured size allows. ``configure`` applies those settings to a session
builder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Recommended settings for large runs; partition sizes are targets per task.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and optionally the initial shuffle width) to ``builder``."""
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
