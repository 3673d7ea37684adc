"""Writers, readers and small table utilities.

Stage outputs are written under an output root. The root comes from the
session setting ``cohortkit.output.dir``; when that is unset it is a folder in
the session's warehouse directory, which on a cluster is shared storage.
Writes replace the previous run of the same output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "cohortkit.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortkit_outputs"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Returning the re-read table cuts the lineage: later stages start from
    the stored files instead of recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Export ``df`` as a headered CSV folder, NULL as an empty field, ISO dates.

    With ``order_by`` the rows are globally sorted first; Spark writes the
    sorted range partitions as part files in order, so the folder reads back in
    that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", 2_000_000)  # a file with line breaks in values is read by one task
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    A folder that does not exist gives an empty DataFrame with ``schema``
    instead of an error, so optional inputs can be read unconditionally.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    # An unquoted empty field is NULL and a quoted "" is the empty string; the null
    # marker is set to a character that never occurs so that "" is not read as NULL.
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("escape", '"')
            .option("multiLine", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "FAILFAST")
            .csv(path))


def preview(df: DataFrame, order_by: list[str], n: int = 50) -> DataFrame:
    """First ``n`` rows of ``df`` in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, one row per table (every row counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` for reuse by several later actions.

    Uses a reliable checkpoint in the session's ``spark.checkpoint.dir`` (shared
    storage on a cluster, so a lost executor does not lose the data). Without a
    checkpoint folder the result is written to the output root instead.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    path = output_path(spark, f"_stages/{name}-{uuid.uuid4().hex}")
    return write_table(df, path)


#: Rows of a key's tables that a task takes when it has to hold them sorted for several joins.
TASK_ROWS = 50_000


def dealt_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Deal ``df`` to tasks by ``keys``, one for every ``TASK_ROWS`` of the ``rows`` behind it.

    Joins and windows on the same keys keep these tasks, so what each holds in memory doesn't grow with the
    tables. Few rows are left to adaptive execution.
    """
    tasks = rows // TASK_ROWS
    spark = df.sparkSession
    if tasks < spark.sparkContext.defaultParallelism:
        return df
    # Spark deals both sides of a join anew if this side has fewer partitions than the session's shuffles.
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast-hint ``df`` only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large table is left to the planner
    (sort-merge or shuffled hash join).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
