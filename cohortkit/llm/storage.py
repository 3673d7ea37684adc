"""Work folders that every executor can read, keys for rows, and batches that fit an executor's memory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


#: Column that tells rows apart whose ids are null or repeated, and the column with all that a row holds.
ROW, DOC = "_row_key", "_doc"
#: Rows of one file that keys leave room for, as a power of two.
FILE_ROWS = 40


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python a few megabytes at a time, unless the session names a batch size itself.

    Spark's default of 64 MB is held several times over by each task, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path on shared storage: under ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and return the written table.

    Later steps start from the files, so a lost executor costs a re-read and
    not a recomputation.
    """
    return _write(df, new_folder(df.sparkSession, name))


class WorkTables:
    """Tables that an operator writes on its way to its result; they are deleted when it has stored that."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *error) -> None:
        for folder in self.folders:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        self.folders.append(new_folder(self.spark, name))
        return _write(df, self.folders[-1])


def with_row_keys(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as a struct in the column ``DOC``, with a number of its own in the column ``ROW``.

    The number comes from the row's place in its file, so it is the same whenever the table is
    read. Anything but a table read from files is written first.
    """
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        df = stored(df, "rows")
    place = df.metadataColumn("_metadata")
    placed = df.select(F.struct(*[df[c] for c in df.columns]).alias(DOC), F.xxhash64(place["file_path"]).alias("_file"), place["row_index"].alias("_at"))
    # One row per file: the driver lists the files anyway.
    files = stored(placed.select("_file").distinct().select("_file", F.row_number().over(Window.orderBy("_file")).alias("_n")), "files")
    key = F.col("_n") * F.lit(1 << FILE_ROWS) + F.col("_at")
    return placed.join(F.broadcast(files), "_file").select(DOC, key.alias(ROW))
