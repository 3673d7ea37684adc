"""Registry quality-control jobs and the QC test tools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import quality as Q
from cohortkit.operators import tableops as TO
from cohortkit.sources.io import output_path, write_csv, write_table
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY, Study


def _recon(spark, data_dir, study) -> DataFrame:
    t = load_tables(spark, data_dir)
    return Q.reconcile(t.vaccine_registry, t.medical_claims, t.product_availability, study)


def map_product_codes(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each registry record with its product (NULL for an unknown code)."""
    r = load_tables(spark, data_dir).vaccine_registry
    return Q.map_codes(r, study).select("registry_id", "member_id", "cvx_code", "reg_product")


def availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry doses dated outside their product's market window."""
    t = load_tables(spark, data_dir)
    out = Q.availability_check(t.vaccine_registry, t.product_availability)
    return out.select("registry_id", "member_id", "dose_date", "cvx_code", "available_from", "available_to",
                      "avail_violation")


def cross_source_check(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Registry doses whose product no medical claim of the member supports."""
    t = load_tables(spark, data_dir)
    out = Q.cross_source_check(Q.map_codes(t.vaccine_registry, study), t.medical_claims, study)
    return out.select("registry_id", "member_id", "reg_product", "cross_discordant")


def reconcile_registry(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                       out_dir: str | None = None) -> DataFrame:
    """Reconcile the registry; write the reconciled rows, the flagged list (CSV, registry
    id order) and the QC summary and breakdown. Returns the reconciled rows."""
    recon = write_table(_recon(spark, data_dir, study), output_path(spark, "reconciled_registry", out_dir))
    write_csv(Q.flagged_records(recon), output_path(spark, "flagged_records_csv", out_dir), order_by=["registry_id"])
    write_table(Q.qc_summary(recon), output_path(spark, "qc_summary", out_dir))
    write_table(Q.qc_breakdown(recon), output_path(spark, "qc_breakdown", out_dir))
    return recon


def correct_registry_products(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                              out_dir: str | None = None) -> DataFrame:
    """Reclassify miscoded doses to the product that the member's claims show.

    Writes the corrected registry and the doses that stay unresolved, as a list to ask the feeds about.
    """
    t = load_tables(spark, data_dir)
    judged = write_table(Q.correct_products(t.vaccine_registry, t.medical_claims, t.product_availability, study),
                         output_path(spark, "corrected_products", out_dir))
    columns = [F.col("corrected_cvx_code").alias(c) if c == "cvx_code" else F.col(c) for c in t.vaccine_registry.columns]
    write_table(judged.select(*columns), output_path(spark, "corrected_registry", out_dir))
    write_csv(judged.where("action = 'unresolved'").select(*t.vaccine_registry.columns),
              output_path(spark, "unresolved_doses_csv", out_dir), order_by=["source", "registry_id"])
    return judged.select("registry_id", "member_id", "dose_date", "source", "cvx_code", "corrected_cvx_code", "action")


def qc_summary(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Headline QC numbers."""
    return Q.qc_summary(_recon(spark, data_dir, study))


def qc_breakdown(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Flagged records by feed, reason and product."""
    return Q.qc_breakdown(_recon(spark, data_dir, study))


def flagged_records(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Flagged registry records in registry id order."""
    return Q.flagged_records(_recon(spark, data_dir, study))


def doses_by_year(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Registry doses per calendar year and product."""
    return Q.doses_by_year(load_tables(spark, data_dir).vaccine_registry, study)


def late_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry records by feed and load-delay band."""
    return Q.late_registry_records(load_tables(spark, data_dir).vaccine_registry)


def expand_dose_schedule(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Scheduled doses from each member's series start in the registry."""
    starts = TO.series_starts(load_tables(spark, data_dir).vaccine_registry)
    return TO.expand_schedule(starts, until)


# Planting rule used to test the QC detector: feed, cut-off date, eligible codes,
# planted code, share of all registry rows and the hashing seed.
MISCODING_FEED = "WESTIIS"
MISCODING_BEFORE = dt.date(2014, 12, 10)
MISCODING_FROM_CVX = (62, 118)
MISCODING_TO_CVX = 165
MISCODING_RATE = 0.03
MISCODING_SEED = "20260528"


def planted_registry(registry: DataFrame) -> DataFrame:
    """The registry with the test miscodings planted and marked."""
    eligible = ((F.col("source") == MISCODING_FEED) & (F.col("dose_date") < F.lit(MISCODING_BEFORE))
                & F.col("cvx_code").isin(*MISCODING_FROM_CVX))
    return TO.inject_miscoding(registry, eligible, "cvx_code", MISCODING_TO_CVX, MISCODING_RATE, MISCODING_SEED)


def inject_miscoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with a known share of early doses in one feed recoded to the 9-valent code."""
    return planted_registry(load_tables(spark, data_dir).vaccine_registry)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free, zero-padded registry ids in member and date order."""
    rows = load_tables(spark, data_dir).vaccine_registry.distinct()
    out = TO.assign_ids(rows, ["member_id", "dose_date", "registry_id", "received_at"], "VR", 8)
    return out.select("registry_id", "received_at", "new_id")


def score_planted_faults(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Hits, false alarms and misses of the QC rules against planted miscodings."""
    t = load_tables(spark, data_dir)
    planted = planted_registry(t.vaccine_registry)
    recon = Q.reconcile(planted.drop("planted"), t.medical_claims, t.product_availability, study)
    detected = recon.where("flagged")
    truth = planted.where("planted")
    rec = TO.score_detector(detected, truth, "registry_id").select(F.lit("record").alias("level"), "*")
    mem = TO.score_detector(detected, truth, "member_id").select(F.lit("member").alias("level"), "*")
    return rec.unionByName(mem)
