"""Cross-source quality control of the immunization registry.

A registry dose is suspicious when its product was not on the market on the
dose date, or when no medical claim of the same member names the same
product. Availability is a small fixed lookup joined by broadcast (after a
size check); the claims side is reduced to distinct (member, product) pairs,
at most one row per member and product, before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import cpt_product, cvx_product
from cohortkit.sources.io import broadcast_if_small
from cohortkit.study import DEFAULT_STUDY, Study

REGISTRY_COLUMNS = ("registry_id", "member_id", "dose_date", "cvx_code", "dose_number", "source", "received_at")
RECONCILED_COLUMNS = REGISTRY_COLUMNS + ("reg_product", "available_from", "available_to", "avail_violation",
                                         "cross_discordant", "flagged", "reason")


def map_codes(registry: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Adds reg_product: the product of each registry CVX code, NULL if unknown."""
    return registry.withColumn("reg_product", cvx_product("cvx_code", study))


def availability_check(records: DataFrame, windows: DataFrame) -> DataFrame:
    """Adds available_from, available_to and avail_violation (dose outside the
    product's market window, bounds inclusive; NULL when the code has no window)."""
    win = broadcast_if_small(windows.select(
        F.col("cvx_code").alias("_w_cvx"), "available_from", "available_to").dropDuplicates(["_w_cvx"]))
    j = records.join(win, F.col("cvx_code") == F.col("_w_cvx"), "left")
    violation = (F.when(F.col("_w_cvx").isNull(), F.lit(None).cast("boolean"))
                 .otherwise((F.col("dose_date") < F.col("available_from"))
                            | (F.col("available_to").isNotNull() & (F.col("dose_date") > F.col("available_to")))))
    return j.withColumn("avail_violation", violation).drop("_w_cvx")


def claim_products(claims: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Distinct (member, product) pairs named by medical claims (exact CPT)."""
    return (claims.where(F.col("proc_code").isin(list(study.vaccine_cpt)))
            .select(F.col("member_id").alias("_c_member"), cpt_product("proc_code", study).alias("_c_product"))
            .distinct())


def cross_source_check(records: DataFrame, claims: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Adds cross_discordant: no medical claim of the member names the record's
    product (dates ignored); true when the product is unknown. ``records``
    must carry reg_product."""
    pairs = claim_products(claims, study)
    j = records.join(pairs, (F.col("member_id") == F.col("_c_member"))
                     & (F.col("reg_product") == F.col("_c_product")), "left")
    return j.withColumn("cross_discordant", F.col("_c_member").isNull()).drop("_c_member", "_c_product")


def reconcile(registry: DataFrame, claims: DataFrame, windows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Every registry row with its product, availability and cross-source flags.

    flagged = avail_violation or cross_discordant, and true when the code has
    no availability window. reason names the failed checks, and is NULL when
    neither failed or when the code has no window.
    """
    rec = map_codes(registry.select(*REGISTRY_COLUMNS), study)
    rec = availability_check(rec, windows)
    rec = cross_source_check(rec, claims, study)
    av, cs = F.col("avail_violation"), F.col("cross_discordant")
    flagged = F.when(av.isNull(), F.lit(True)).otherwise(av | cs)
    reason = (F.when(av.isNull(), F.lit(None).cast("string"))
              .when(av & cs, "availability+cross-source")
              .when(av, "availability")
              .when(cs, "cross-source"))
    return rec.select(*REGISTRY_COLUMNS, "reg_product", "available_from", "available_to", "avail_violation",
                      "cross_discordant", flagged.alias("flagged"), reason.alias("reason"))


def qc_summary(recon: DataFrame) -> DataFrame:
    """Headline numbers in one aggregation: records and members flagged, their
    shares (unrounded) and the affected feeds sorted and comma-joined."""
    f = F.col("flagged")
    g = recon.agg(
        F.count(F.lit(1)).alias("n_records_total"),
        F.count_if(f).alias("n_records_flagged"),
        F.countDistinct("member_id").alias("n_members_total"),
        F.countDistinct(F.when(f, F.col("member_id"))).alias("n_members_flagged"),
        F.collect_set(F.when(f, F.col("source"))).alias("srcs"),
    )
    def share(a, b):
        return F.try_divide(F.lit(100.0) * F.col(a), F.col(b).cast("double"))

    return g.select(
        F.col("n_records_total").cast("bigint"), F.col("n_records_flagged").cast("bigint"),
        share("n_records_flagged", "n_records_total").alias("pct_records"),
        F.col("n_members_total").cast("bigint"), F.col("n_members_flagged").cast("bigint"),
        share("n_members_flagged", "n_members_total").alias("pct_members"),
        F.array_join(F.sort_array("srcs"), ", ").alias("affected_sources"),
    )


def qc_breakdown(recon: DataFrame) -> DataFrame:
    """Flagged records by feed, by reason and by product; NULL categories omitted."""
    dims = F.array(
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("reason").alias("dimension"), F.col("reason").alias("value")),
        F.struct(F.lit("product").alias("dimension"), F.col("reg_product").alias("value")),
    )
    return (recon.where("flagged").select(F.inline(dims)).where(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_records")))


FLAGGED_COLUMNS = ("registry_id", "member_id", "dose_date", "cvx_code", "reg_product", "source", "reason")


def flagged_records(recon: DataFrame) -> DataFrame:
    """Flagged rows for review, sorted by registry_id."""
    return recon.where("flagged").select(*FLAGGED_COLUMNS).orderBy("registry_id")


def doses_by_year(registry: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Registry doses per calendar year and known product."""
    return (map_codes(registry, study).where(F.col("reg_product").isNotNull())
            .groupBy(F.year("dose_date").alias("year"), F.col("reg_product").alias("product"))
            .agg(F.count(F.lit(1)).alias("n_doses")))


def delay_band(delay: F.Column) -> F.Column:
    return (F.when(delay < 7, "same week").when(delay < 30, "within 30 days")
            .when(delay < 180, "within 180 days").otherwise("backfill"))


def late_registry_records(registry: DataFrame) -> DataFrame:
    """Registry load delay (load date minus dose date) by feed and delay band."""
    delay = F.datediff(F.to_date("received_at"), F.col("dose_date"))
    r = registry.select("source", "member_id", delay.alias("delay"))
    return (r.groupBy("source", delay_band(F.col("delay")).alias("band"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("member_id").alias("n_members"),
                 F.max("delay").alias("max_delay_days")))


def correct_products(registry: DataFrame, claims: DataFrame, windows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Every registry row with corrected_cvx_code and action.

    A flagged dose is 'corrected' if exactly one code would clear it: a medical claim of the member shows that product, and
    the dose lies within its availability. Other flagged doses are 'unresolved', the rest 'kept'; both keep their code.
    Copies of a row get the same action.
    """
    judged = reconcile(registry, claims, windows, study).select(*REGISTRY_COLUMNS, "flagged")
    codes = broadcast_if_small(windows.select(
        F.col("cvx_code").alias("code"), cvx_product("cvx_code", study).alias("_c_product"), "available_from", "available_to"))
    shown = (judged.where("flagged").select("member_id", "dose_date").distinct()
             .join(claim_products(claims, study), F.col("member_id") == F.col("_c_member")).join(codes, "_c_product"))
    within = (F.col("dose_date") >= F.col("available_from")) & (F.col("available_to").isNull() | (F.col("dose_date") <= F.col("available_to")))
    clearing = shown.where(within).groupBy("member_id", "dose_date").agg(F.collect_set("code").alias("codes"))
    found = F.col("flagged") & F.coalesce(F.size("codes") == 1, F.lit(False))
    return judged.join(clearing, ["member_id", "dose_date"], "left").select(
        *REGISTRY_COLUMNS, F.when(found, F.get("codes", F.lit(0))).otherwise(F.col("cvx_code")).alias("corrected_cvx_code"),
        F.when(found, "corrected").when(F.col("flagged"), "unresolved").otherwise("kept").alias("action"))
