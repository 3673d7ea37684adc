"""Streaming jobs over the raw feeds.

Each job reads a table folder as a file stream (new files are new batches),
keeps its progress in a checkpoint folder and writes to a sink that survives
restarts. The ``run_*`` functions take explicit paths; the query functions
place checkpoints and outputs under the output root, in a folder derived
from the input path and the study, so different inputs and settings never share state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import exposure as X
from cohortkit.operators import quality as Q
from cohortkit.sources.io import output_path
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.tables import load_tables, table_path
from cohortkit.streaming import fs
from cohortkit.streaming.upsert import UpsertTable
from cohortkit.study import DEFAULT_STUDY, Study


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table (a folder of Parquet files, or a single file)."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return r.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return r.option("pathGlobFilter", name).parquet(parent)


class ChangedSource(ValueError):
    """A file that a stream has already read was changed."""


def check_sources(spark: SparkSession, checkpoint: str) -> None:
    """Fail if a file that the stream has read was changed since, as the stream would ignore the change."""
    if not fs.exists(spark, f"{checkpoint}/sources"):
        return
    entries = spark.read.option("recursiveFileLookup", True).text(f"{checkpoint}/sources").where("value like '{%'")
    seen = entries.select(F.from_json("value", "path string, timestamp long").alias("f")).select("f.*").distinct()
    for path, timestamp in seen.toLocalIterator():
        if fs.modified(spark, path) not in (None, timestamp):
            raise ChangedSource(f"{path} has changed since the stream read it; start again with a new checkpoint and output")


def _state_dir(spark: SparkSession, name: str, data_dir: str, out_dir: str | None, study: Study | None = None) -> str:
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {study}".encode("utf-8")).hexdigest()[:12]
    return output_path(spark, f"streams/{name}/{tag}", out_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- registry QC

def run_registry_qc_stream(spark: SparkSession, registry_path: str, claims: DataFrame, windows: DataFrame,
                           out_path: str, checkpoint: str, study: Study = DEFAULT_STUDY,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Reconcile registry rows as they arrive, appending them to a Parquet sink.

    The stream is joined to static availability and claim-product tables;
    the file sink records committed batches, so a restart neither loses nor
    repeats rows. Returns the started query (already finished when
    ``available_now``).
    """
    check_sources(spark, checkpoint)
    stream = read_stream(spark, registry_path, "vaccine_registry", max_files_per_trigger)
    recon = Q.reconcile(stream, claims, windows, study)
    w = recon.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    q = w.trigger(availableNow=True).start(out_path) if available_now else w.start(out_path)
    if available_now:
        _run(q)
    return q


def read_registry_qc_output(spark: SparkSession, out_path: str) -> DataFrame:
    schema = T.StructType([f for f in Q.reconcile(
        spark.createDataFrame([], SCHEMAS["vaccine_registry"]),
        spark.createDataFrame([], SCHEMAS["medical_claims"]),
        spark.createDataFrame([], SCHEMAS["product_availability"])).schema.fields])
    if not fs.exists(spark, out_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_path)


def streaming_registry_qc(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                          out_dir: str | None = None) -> DataFrame:
    """Registry rows reconciled as they stream in; returns everything the sink holds."""
    t = load_tables(spark, data_dir)
    root = _state_dir(spark, "registry_qc", data_dir, out_dir, study)
    run_registry_qc_stream(spark, table_path(data_dir, "vaccine_registry"), t.medical_claims,
                           t.product_availability, f"{root}/output", f"{root}/checkpoint", study)
    return read_registry_qc_output(spark, f"{root}/output")


# ------------------------------------------------------------- claims upsert

def claims_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, "claim_id", "received_at", SCHEMAS["medical_claims"])


def _start(writer, available_now: bool):
    """Run to the end of the available files, or start a continuous query and return it."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        _run(q)
        return q
    return writer.start()


def run_claims_upsert_stream(spark: SparkSession, claims_path: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Merge arriving claim lines into a current-state table keyed by claim_id.

    A newer received_at replaces the stored row; older versions and exact
    copies change nothing, so batch boundaries, replays and restarts give the
    same table.
    """
    table = claims_table(spark, target)
    check_sources(spark, checkpoint)
    stream = read_stream(spark, claims_path, "medical_claims", max_files_per_trigger)
    _start(stream.writeStream.option("checkpointLocation", checkpoint)
           .foreachBatch(lambda df, batch_id: table.merge(df, batch_id)), available_now)
    return table


def claims_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current version of every claim line, maintained by streaming upserts."""
    root = _state_dir(spark, "claims_upsert", data_dir, out_dir)
    src = table_path(data_dir, "medical_claims")
    table = run_claims_upsert_stream(spark, src, f"{root}/target", f"{root}/checkpoint")
    return table.read()


# ---------------------------------------------------- streaming exposure rollup

ROLLUP_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()), T.StructField("_version", T.LongType()),
    T.StructField("first_exposure_date", T.DateType()), T.StructField("exposed_registry", T.BooleanType()),
    T.StructField("exposed_claims", T.BooleanType()), T.StructField("exposed_pharmacy", T.BooleanType()),
    T.StructField("n_registry_doses", T.LongType()), T.StructField("registry_first_cvx", T.LongType()),
    T.StructField("claims_first_cpt", T.StringType()),
])


def run_exposure_rollup_stream(spark: SparkSession, registry_path: str, claims_path: str, pharmacy_path: str,
                               target: str, checkpoint: str, study: Study = DEFAULT_STUDY,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> UpsertTable:
    """Keep the per-member exposure rollup current as the three feeds stream in.

    A stateful streaming aggregation (state in the checkpoint) emits the
    updated rollup of every member touched by a batch; those rows are upserted
    into the summary table, the batch id serving as the version.
    """
    check_sources(spark, checkpoint)
    reg = read_stream(spark, registry_path, "vaccine_registry", max_files_per_trigger)
    med = read_stream(spark, claims_path, "medical_claims", max_files_per_trigger)
    rx = read_stream(spark, pharmacy_path, "pharmacy_claims", max_files_per_trigger)
    evidence = X.exposure_evidence(reg, med, rx, study)
    rollup = X.exposure_rollup(evidence)
    table = UpsertTable(spark, target, "member_id", "_version", ROLLUP_SCHEMA)

    def apply(df: DataFrame, batch_id: int) -> None:
        table.merge(df.withColumn("_version", F.lit(batch_id).cast("long")), batch_id)

    _start(rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
           .foreachBatch(apply), available_now)
    return table


def streaming_exposure_rollup(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                              out_dir: str | None = None) -> DataFrame:
    """The exposure rollup as maintained by the streaming job."""
    root = _state_dir(spark, "exposure_rollup", data_dir, out_dir, study)
    srcs = [table_path(data_dir, t) for t in ("vaccine_registry", "medical_claims", "pharmacy_claims")]
    table = run_exposure_rollup_stream(spark, *srcs, f"{root}/target", f"{root}/checkpoint", study)
    return table.read().drop("_version")


# ------------------------------------------------------ weekly registry doses

WEEKLY_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()), T.StructField("_version", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_late", T.LongType()),
])


def weekly_doses(registry: DataFrame, late_days: int = 180) -> DataFrame:
    """Doses per feed and Monday-starting week, with the count loaded ``late_days`` or more late."""
    late = F.datediff(F.to_date("received_at"), F.col("dose_date")) >= late_days
    return (registry.groupBy("source", F.to_date(F.date_trunc("week", "dose_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(late).alias("n_late")))


def run_weekly_doses_stream(spark: SparkSession, registry_path: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> UpsertTable:
    """Weekly counts per feed kept current from the registry stream.

    No watermark: a backfilled dose, however late, updates its week. The
    state holds one row per (feed, week), which the data's date range bounds.
    """
    check_sources(spark, checkpoint)
    stream = read_stream(spark, registry_path, "vaccine_registry", max_files_per_trigger)
    counts = weekly_doses(stream)
    table = UpsertTable(spark, target, "_key", "_version", WEEKLY_SCHEMA)

    def apply(df: DataFrame, batch_id: int) -> None:
        keyed = df.select(F.concat_ws("|", F.coalesce("source", F.lit("\u0000")),
                                      F.col("week_start").cast("string")).alias("_key"),
                          F.lit(batch_id).cast("long").alias("_version"), "*")
        table.merge(keyed, batch_id)

    _start(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
           .foreachBatch(apply), available_now)
    return table


def registry_weekly_doses_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly dose counts per feed as maintained by the streaming job."""
    root = _state_dir(spark, "weekly_doses", data_dir, out_dir)
    table = run_weekly_doses_stream(spark, table_path(data_dir, "vaccine_registry"), f"{root}/target",
                                    f"{root}/checkpoint")
    return table.read().drop("_key", "_version")
