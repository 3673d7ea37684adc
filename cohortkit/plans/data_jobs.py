"""Data jobs: typed loads, CSV export, previews, contract checks, quarantine,
current claim versions and feed profiling, and the full study run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import claims as CL
from cohortkit.operators import contracts as V
from cohortkit.operators import feasibility as FE
from cohortkit.operators import quality as Q
from cohortkit.plans.analysis_jobs import write_analysis
from cohortkit.plans.cohort_jobs import write_cohort
from cohortkit.plans.study import StudyRun
from cohortkit.sources.io import output_path, preview, read_csv, table_counts, write_csv, write_table
from cohortkit.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, TABLE_NAMES
from cohortkit.sources.tables import Tables, load_tables
from cohortkit.study import DEFAULT_STUDY, Study


def load_base_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight raw tables with their declared schemas, write each as a typed
    table (replacing an earlier run) and report rows per table."""
    t = load_tables(spark, data_dir)
    root = output_path(spark, "base_tables", out_dir)
    written = {name: write_table(t[name], f"{root}/{name}") for name in TABLE_NAMES}
    return table_counts(written)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry as a headered CSV folder and read it back with its schema."""
    path = output_path(spark, "vaccine_registry_csv", out_dir)
    write_csv(load_tables(spark, data_dir).vaccine_registry, path)
    return read_csv(spark, path, SCHEMAS["vaccine_registry"])


def preview_table(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """First ``n`` medical claim lines in (claim_id, received_at) order."""
    return preview(load_tables(spark, data_dir).medical_claims, ["claim_id", "received_at"], n)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per required column."""
    return V.check_not_null(load_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated primary keys per table."""
    return V.check_primary_keys(load_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references per declared foreign key."""
    return V.check_foreign_keys(load_tables(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared value or range rule."""
    return V.check_value_rules(load_tables(spark, data_dir))


#: Session setting: files of different folders that a task may write at once.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_clean_tables(t: Tables, root: str) -> tuple[dict[str, DataFrame], dict[str, dict[str, int]]]:
    """Write every table once, its rows split into the folders ``state=clean`` and ``state=quarantined``.

    Quarantined rows also hold ``table_name`` and ``broken_rules``, which are null in clean rows. Returns the
    clean tables, with their own columns only, and per table what was counted during the write: ``n_rows``,
    ``n_quarantined`` and the counts of ``row_rule_counts``.
    """
    tables, counts = {}, {}
    # Each task writes to both folders at once; by default it would first sort all its rows by folder.
    writers = t.spark.conf.get(OPEN_WRITERS)
    t.spark.conf.set(OPEN_WRITERS, "2")
    try:
        for name in TABLE_NAMES:
            tables[name], counts[name] = _write_clean_table(t, name, f"{root}/{name}")
    finally:
        t.spark.conf.set(OPEN_WRITERS, writers)
    return tables, counts


def _write_clean_table(t: Tables, name: str, path: str) -> tuple[DataFrame, dict[str, int]]:
    bad, seen = F.size("broken_rules") > 0, Observation()
    (V.annotate_violations(t, name)
     .observe(seen, F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_quarantined"), *V.row_rule_counts(name))
     .select(*t[name].columns, F.when(bad, F.lit(name)).alias("table_name"), F.when(bad, F.col("broken_rules")).alias("broken_rules"),
             F.when(bad, "quarantined").otherwise("clean").alias("state"))
     .write.mode("overwrite").partitionBy("state").parquet(path))
    written = t.spark.read.schema(T.StructType([*t[name].schema, T.StructField("state", T.StringType())])).parquet(path)
    return written.where("state = 'clean'").drop("state"), seen.get


def validate_and_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split every table into clean and quarantined rows (with the rules they break),
    write both and the rule report, and return row counts per table."""
    t = load_tables(spark, data_dir)
    root = output_path(spark, "validation", out_dir)
    _, counts = write_clean_tables(t, f"{root}/tables")
    nulls = [(name, c, counts[name][f"null {c}"]) for name, columns in REQUIRED_COLUMNS.items() for c in columns]
    values = [(name, rule, counts[name][f"rule {rule}"]) for name, rule, _ in V.VALUE_RULES]
    write_table(spark.createDataFrame(nulls, "table_name string, column_name string, n_null bigint"), f"{root}/report/not_null")
    write_table(spark.createDataFrame(values, "table_name string, rule_name string, n_violations bigint"), f"{root}/report/value_rules")
    write_table(V.check_primary_keys(t), f"{root}/report/primary_keys")
    write_table(V.check_foreign_keys(t), f"{root}/report/foreign_keys")
    return spark.createDataFrame(
        [(name, n["n_rows"], n["n_rows"] - n["n_quarantined"], n["n_quarantined"]) for name, n in counts.items()],
        "table_name string, n_rows bigint, n_clean bigint, n_quarantined bigint")


def current_medical_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of each medical claim line."""
    return CL.current_claims(load_tables(spark, data_dir).medical_claims)


def top_providers_by_claim_lines(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` providers with the most claim lines."""
    t = load_tables(spark, data_dir)
    return CL.top_providers(t.medical_claims, t.provider, k)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-delay percentiles per feed."""
    return CL.load_delay_quantiles(load_tables(spark, data_dir))


def full_study_run(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                   out_dir: str | None = None) -> DataFrame:
    """Validation, cohort, analysis, QC and feasibility with every output written.

    Analysis reads the raw tables, not the quarantined copies. Returns one row
    per output with its row count.
    """
    root = output_path(spark, "full_study_run", out_dir)
    t = load_tables(spark, data_dir)
    n = {}
    n["validate_and_quarantine"] = validate_and_quarantine(spark, data_dir, f"{root}/validation").count()
    run = StudyRun(t, study, stage_dir=f"{root}/analysis")
    n["build_cohort"] = write_cohort(run, root).count()
    n["cohort_attrition"] = spark.read.parquet(f"{root}/attrition").count()
    n["survival_analysis_job"] = write_analysis(run, f"{root}/analysis").count()
    recon = write_table(Q.reconcile(t.vaccine_registry, t.medical_claims, t.product_availability, study),
                        f"{root}/reconciled_registry")
    write_csv(Q.flagged_records(recon), f"{root}/flagged_records_csv", order_by=["registry_id"])
    n["reconcile_registry"] = recon.count()
    n["qc_summary"] = write_table(Q.qc_summary(recon), f"{root}/qc_summary").count()
    n["qc_breakdown"] = write_table(Q.qc_breakdown(recon), f"{root}/qc_breakdown").count()
    n["feasibility_report"] = write_table(FE.feasibility_report(t, study), f"{root}/feasibility_report").count()
    return spark.createDataFrame(list(n.items()), "output_name string, n_rows bigint")
