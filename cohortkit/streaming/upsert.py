"""A keyed table kept as the changes that batches bring.

Each batch adds its own rows in a new folder and leaves all earlier ones as they
are, so a small batch costs a small write. Readers take the row with the greatest
version of each key, which makes the table independent of the order of arrival.

A batch counts once its name stands in the folder ``_applied``; a batch that is
applied again after a restart changes nothing. To shorten a long history, merge
``table.read()`` into a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortkit.operators.claims import current_claims
from cohortkit.streaming import fs


class UpsertTable:
    """Keyed table where a row replaces the row of its key if its version is greater."""

    def __init__(self, spark: SparkSession, path: str, key: str, version: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version
        self.schema = schema

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply ``batch`` as batch number ``batch_id`` (safe to repeat)."""
        name = f"batch-{batch_id}"
        if fs.exists(self.spark, f"{self.path}/_applied/{name}"):
            return
        rows = current_claims(batch.select(*self.schema.fieldNames()), self.key, self.version)
        # What an interrupted attempt left behind are copies of the same rows, which readers merge.
        rows.write.mode("append").parquet(f"{self.path}/{name}")
        fs.touch(self.spark, f"{self.path}/_applied/{name}")

    def read(self) -> DataFrame:
        """Current contents; empty before the first batch. Fails if the rows of an applied batch are missing."""
        names = fs.list_names(self.spark, f"{self.path}/_applied")
        if not names:
            return self.spark.createDataFrame([], self.schema)
        changes = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in names])
        return current_claims(changes, self.key, self.version).select(*self.schema.fieldNames())
