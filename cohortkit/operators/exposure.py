"""Vaccine exposure from three feeds: registry doses, medical claims, pharmacy fills.

Evidence is stacked without de-duplication and rolled up per member in one
aggregation whose partial (map-side) phase runs before the shuffle, so a
member with very many records costs no more than one aggregation buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.study import DEFAULT_STUDY, Study

EVIDENCE_COLUMNS = ("member_id", "exposure_date", "src", "cvx", "cpt")


def registry_evidence(registry: DataFrame) -> DataFrame:
    """Every registry row as evidence (src 'registry')."""
    return registry.select("member_id", F.col("dose_date").alias("exposure_date"), F.lit("registry").alias("src"),
                           F.col("cvx_code").alias("cvx"), F.lit(None).cast("string").alias("cpt"))


def claims_evidence(claims: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Medical claim lines with a vaccine CPT (exact) as evidence (src 'claims')."""
    return (claims.where(F.col("proc_code").isin(list(study.vaccine_cpt)))
            .select("member_id", F.col("claim_date").alias("exposure_date"), F.lit("claims").alias("src"),
                    F.lit(None).cast("bigint").alias("cvx"), F.col("proc_code").alias("cpt")))


def pharmacy_evidence(pharmacy: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Pharmacy fills with a vaccine NDC (exact, hyphens included) as evidence (src 'pharmacy')."""
    return (pharmacy.where(F.col("ndc").isin(list(study.vaccine_ndc)))
            .select("member_id", F.col("fill_date").alias("exposure_date"), F.lit("pharmacy").alias("src"),
                    F.lit(None).cast("bigint").alias("cvx"), F.lit(None).cast("string").alias("cpt")))


def exposure_evidence(registry: DataFrame, claims: DataFrame, pharmacy: DataFrame,
                      study: Study = DEFAULT_STUDY) -> DataFrame:
    """One dated row per vaccine record: every registry row, claims with a vaccine
    CPT and fills with a vaccine NDC (exact codes). Columns member_id,
    exposure_date, src, cvx (registry only), cpt (claims only)."""
    return (registry_evidence(registry).unionByName(claims_evidence(claims, study))
            .unionByName(pharmacy_evidence(pharmacy, study)))


def _first_code(src: str, code: str) -> F.Column:
    """Code on the earliest date among ``src`` rows with a code; lowest code on a tie."""
    cond = (F.col("src") == src) & F.col(code).isNotNull()
    return F.min(F.when(cond, F.struct(F.col("exposure_date").alias("d"), F.col(code).alias("c"))))["c"]


def exposure_rollup(evidence: DataFrame) -> DataFrame:
    """Per member with evidence: first date, a flag per source, registry dose count
    (repeats counted) and the first registry CVX and first claims CPT."""
    return evidence.groupBy("member_id").agg(
        F.min("exposure_date").alias("first_exposure_date"),
        (F.count_if(F.col("src") == "registry") > 0).alias("exposed_registry"),
        (F.count_if(F.col("src") == "claims") > 0).alias("exposed_claims"),
        (F.count_if(F.col("src") == "pharmacy") > 0).alias("exposed_pharmacy"),
        F.count_if(F.col("src") == "registry").cast("bigint").alias("n_registry_doses"),
        _first_code("registry", "cvx").alias("registry_first_cvx"),
        _first_code("claims", "cpt").alias("claims_first_cpt"),
    )


def first_product(registry: DataFrame, claims: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Earliest registry CVX and earliest claims CPT per member with either."""
    ev = registry_evidence(registry).unionByName(claims_evidence(claims, study))
    return ev.groupBy("member_id").agg(
        _first_code("registry", "cvx").alias("registry_first_cvx"),
        _first_code("claims", "cpt").alias("claims_first_cpt"),
    )


EXPOSURE_COLUMNS = ("member_id", "index_date", "exposure_status", "exposure_start_date", "exposure_timing",
                    "exposed_registry", "exposed_claims", "exposed_pharmacy", "n_registry_doses",
                    "registry_first_cvx", "claims_first_cpt")


def classify_exposure(cohort: DataFrame, rollup: DataFrame) -> DataFrame:
    """Ever-vaccinated status and prevalent / incident timing per cohort member.

    Prevalent: first evidence on or before the index date. Doses after
    follow-up still count (status means "ever"). Missing flags are false and
    a missing dose count is 0.
    """
    j = cohort.select("member_id", "index_date").join(rollup, "member_id", "left")
    vacc = F.col("first_exposure_date").isNotNull()
    return j.select(
        "member_id", "index_date",
        F.when(vacc, "vaccinated").otherwise("unvaccinated").alias("exposure_status"),
        F.col("first_exposure_date").alias("exposure_start_date"),
        F.when(~vacc, F.lit(None).cast("string"))
        .when(F.col("first_exposure_date") <= F.col("index_date"), "prevalent")
        .otherwise("incident").alias("exposure_timing"),
        F.coalesce("exposed_registry", F.lit(False)).alias("exposed_registry"),
        F.coalesce("exposed_claims", F.lit(False)).alias("exposed_claims"),
        F.coalesce("exposed_pharmacy", F.lit(False)).alias("exposed_pharmacy"),
        F.coalesce("n_registry_doses", F.lit(0).cast("bigint")).alias("n_registry_doses"),
        "registry_first_cvx", "claims_first_cpt",
    )


def followup_window(cohort: DataFrame, exposure: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Follow-up per cohort member with the protection onset date.

    Onset is NULL for the unvaccinated, the index date for prevalent users
    and first evidence + ``onset_lag_days`` for incident users.
    """
    j = cohort.select("member_id", "index_date", "followup_end").join(
        exposure.select("member_id", "exposure_status", "exposure_start_date", "exposure_timing"),
        "member_id", "inner")
    onset = (F.when(F.col("exposure_timing") == "prevalent", F.col("index_date"))
             .when(F.col("exposure_timing") == "incident",
                   F.date_add("exposure_start_date", study.onset_lag_days)))
    return j.select("member_id", "index_date", "followup_end", "exposure_status", "exposure_start_date",
                    "exposure_timing", onset.alias("exposure_onset_date"))


def exposure_summary(followup: DataFrame) -> DataFrame:
    """Cohort members by exposure status and timing (NULL timing shown as 'n/a')."""
    return (followup.groupBy("exposure_status",
                             F.coalesce("exposure_timing", F.lit("n/a")).alias("exposure_timing"))
            .agg(F.count(F.lit(1)).alias("n_members")))


def dose_history(evidence: DataFrame) -> DataFrame:
    """One row per member and day with vaccine evidence, which counts as one dose however many rows report it.

    ``evidence`` has member_id, d (date), src and product (null if the code names none). ``product`` is the only one
    that the day's rows name; with several, it is null and ``product_conflict`` is true.
    """
    seen = lambda src: F.count_if(F.col("src") == src) > 0
    days = evidence.groupBy("member_id", F.col("d").alias("dose_date")).agg(
        seen("registry").alias("in_registry"), seen("claims").alias("in_medical"), seen("pharmacy").alias("in_pharmacy"),
        F.min("product").alias("low"), F.max("product").alias("high"))
    return days.select(
        "member_id", "dose_date", F.row_number().over(Window.partitionBy("member_id").orderBy("dose_date")).alias("dose_seq"),
        "in_registry", "in_medical", "in_pharmacy", F.when(F.col("low") == F.col("high"), F.col("low")).alias("product"),
        F.coalesce(F.col("low") != F.col("high"), F.lit(False)).alias("product_conflict"))
