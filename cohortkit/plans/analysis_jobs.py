"""Exposure, outcome and time-to-event jobs, up to vaccine effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.codes import cpt_product, cvx_product, map_codes
from cohortkit.operators import cox
from cohortkit.operators import exposure as X
from cohortkit.operators import outcomes as O
from cohortkit.operators import survival as SV
from cohortkit.operators import matching
from cohortkit.operators.claims import exact_quantiles
from cohortkit.operators.quality import reconcile
from cohortkit.operators.tableops import table_diff
from cohortkit.plans.study import StudyRun, received_before
from cohortkit.sources.io import materialize, output_path, write_csv, write_table
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY, Study


def _run(spark, data_dir, study, stage_dir=None) -> StudyRun:
    return StudyRun(load_tables(spark, data_dir), study, stage_dir)


def exposure_evidence(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """All vaccine evidence rows from the three feeds."""
    return _run(spark, data_dir, study).evidence


def exposure_rollup(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per-member exposure summary over all evidence."""
    return _run(spark, data_dir, study).rollup


def first_product(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Earliest registry CVX and claims CPT per member."""
    t = load_tables(spark, data_dir)
    return X.first_product(t.vaccine_registry, t.medical_claims, study)


def _written(run: StudyRun, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table."""
    return write_table(df, path)


def classify_exposure(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                      out_dir: str | None = None) -> DataFrame:
    """Exposure status and timing per cohort member; writes the exposure table."""
    run = _run(spark, data_dir, study)
    return _written(run, run.exposure, output_path(spark, "exposure", out_dir))


def followup_windows(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                     out_dir: str | None = None) -> DataFrame:
    """Follow-up window and protection onset per cohort member; writes the followup table."""
    run = _run(spark, data_dir, study)
    return _written(run, run.followup, output_path(spark, "followup", out_dir))


def exposure_summary(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cohort members by exposure status and timing."""
    return X.exposure_summary(_run(spark, data_dir, study).followup)


def first_outcome(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """First outcome diagnosis in follow-up per cohort member."""
    return _run(spark, data_dir, study).events


def baseline_screening_count(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Screening lines on or before index per cohort member."""
    return _run(spark, data_dir, study).screening


def build_analysis_set(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                       out_dir: str | None = None) -> DataFrame:
    """Analysis set with event, exit date, days at risk and covariates; writes it."""
    run = _run(spark, data_dir, study)
    return _written(run, run.analysis_set, output_path(spark, "analysis_set", out_dir))


def baseline_characteristics(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                             out_dir: str | None = None) -> DataFrame:
    """Age, region, screening and comorbidities of vaccinated and unvaccinated members; writes a CSV."""
    run = _run(spark, data_dir, study)
    members = write_table(run.analysis_set, output_path(spark, "baseline_members", out_dir))
    out = write_table(O.baseline_characteristics(members, run.tables.medical_claims), output_path(spark, "baseline_characteristics", out_dir))
    write_csv(out, output_path(spark, "baseline_characteristics_csv", out_dir), order_by=["characteristic", "level"])
    return out


def outcome_summary(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                    out_dir: str | None = None) -> DataFrame:
    """Members, events and person-years by ever-vaccinated status; writes a CSV."""
    run = _run(spark, data_dir, study)
    out = _written(run, O.outcome_summary(run.analysis_set, study), output_path(spark, "outcome_summary", out_dir))
    write_csv(out, output_path(spark, "outcome_summary_csv", out_dir), order_by=["exposure_status"])
    return out


def split_intervals(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Counting-process intervals split at the protection onset."""
    return _run(spark, data_dir, study).intervals


def incidence_rates(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                    out_dir: str | None = None) -> DataFrame:
    """Incidence per 1,000 person-years by time-varying exposure; writes a CSV."""
    run = _run(spark, data_dir, study)
    out = _written(run, SV.incidence_rates(run.intervals, study), output_path(spark, "incidence_rates", out_dir))
    write_csv(out, output_path(spark, "incidence_rates_csv", out_dir), order_by=["group"])
    return out


def kaplan_meier_curve(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                       out_dir: str | None = None) -> DataFrame:
    """Kaplan-Meier cumulative incidence by ever-vaccinated status; writes the curve data."""
    run = _run(spark, data_dir, study)
    out = _written(run, SV.kaplan_meier(run.analysis_set, study=study), output_path(spark, "km_curve", out_dir))
    write_csv(out, output_path(spark, "km_curve_csv", out_dir), order_by=["group", "time_years"])
    return out


def risk_sets(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Number at risk and events at each event day."""
    return SV.risk_sets(_run(spark, data_dir, study).intervals)


def _fit_run(spark, data_dir, study) -> StudyRun:
    """A run whose intervals are persisted, so both models are fitted from one computation."""
    run = _run(spark, data_dir, study)
    run.__dict__["intervals"] = run.keep(run.intervals)
    return run


def _fitted(spark, data_dir, study, result):
    """Fit on a run and return ``result(run)`` (driver-side rows)."""
    return result(_fit_run(spark, data_dir, study))


def cox_crude(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Crude Cox hazard ratio for time-varying exposure."""
    return _fitted(spark, data_dir, study, lambda run: run.crude_fit.to_df(spark))


def cox_adjusted(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cox hazard ratios adjusted for age, region and baseline screening."""
    return _fitted(spark, data_dir, study, lambda run: run.adjusted_fit.to_df(spark))


def vaccine_effectiveness(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """HR and VE with 95% intervals for the crude and adjusted models."""
    return _fitted(spark, data_dir, study, lambda run: run.effectiveness())


def cox_coefficients(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                     out_dir: str | None = None) -> DataFrame:
    """Every fitted term of both models; writes the coefficient table."""
    out = _fitted(spark, data_dir, study, lambda run: run.coefficients())
    return write_table(out, output_path(spark, "cox_coefficients", out_dir))


def run_survival_analysis(spark: SparkSession, tables, study: Study, out_dir: str) -> DataFrame:
    """Raw tables to effectiveness estimates, writing every stage under ``out_dir``."""
    return write_analysis(StudyRun(tables, study, stage_dir=out_dir), out_dir)


def write_analysis(run: StudyRun, out_dir: str) -> DataFrame:
    """Write rates, curve, estimates and coefficients of a run under ``out_dir``; returns the estimates."""
    study = run.study
    rates = write_table(SV.incidence_rates(run.intervals, study), f"{out_dir}/incidence_rates")
    write_csv(rates, f"{out_dir}/incidence_rates_csv", order_by=["group"])
    curve = write_table(SV.kaplan_meier(run.analysis_set, study=study), f"{out_dir}/km_curve")
    write_csv(curve, f"{out_dir}/km_curve_csv", order_by=["group", "time_years"])
    est = write_table(run.effectiveness(), f"{out_dir}/ve_estimates")
    write_csv(est, f"{out_dir}/ve_estimates_csv", order_by=["model"])
    write_table(run.coefficients(), f"{out_dir}/cox_coefficients")
    return est


def survival_analysis_job(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                          out_dir: str | None = None) -> DataFrame:
    """Whole analysis: cohort, exposure, follow-up, analysis set, intervals, rates,
    curve and effectiveness estimates, all written. Returns the estimates."""
    return run_survival_analysis(spark, load_tables(spark, data_dir), study,
                                 output_path(spark, "survival_analysis", out_dir))


def reestimate_excluding_flagged(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                                 out_dir: str | None = None) -> DataFrame:
    """Effectiveness with all registry records and with QC-flagged registry ids removed."""
    t = load_tables(spark, data_dir)
    recon = reconcile(t.vaccine_registry, t.medical_claims, t.product_availability, study)
    flagged_ids = recon.where("flagged").select("registry_id").distinct()
    kept = t.vaccine_registry.join(flagged_ids, "registry_id", "left_anti")
    root = output_path(spark, "reestimate_excluding_flagged", out_dir)
    variants = [("all records", t), ("flagged excluded", t.replace(vaccine_registry=kept))]
    parts = []
    for i, (label, tables) in enumerate(variants):
        est = run_survival_analysis(spark, tables, study, f"{root}/variant={i}")
        parts.append(est.select("model", F.lit(label).alias("variant"), *[c for c in est.columns if c != "model"]))
    return parts[0].unionByName(parts[1])


def snapshot_diff_analysis_set(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                               cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Analysis-set rows that differ between a snapshot of rows loaded before
    ``cutoff`` and the full tables, compared as multisets."""
    t = load_tables(spark, data_dir)
    snap = t.replace(medical_claims=received_before(t.medical_claims, cutoff),
                     pharmacy_claims=received_before(t.pharmacy_claims, cutoff),
                     vaccine_registry=received_before(t.vaccine_registry, cutoff))
    # Stored, so that no task holds the joins of both sets at once.
    a, b = (run.keep(run.analysis_set) for run in (StudyRun(snap, study), StudyRun(t, study)))
    return table_diff(a, b, "snapshot_only", "full_only")


def approx_followup_quantiles(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Quartiles of days at risk by ever-vaccinated status (exact, from a day histogram)."""
    a = _run(spark, data_dir, study).analysis_set
    q = exact_quantiles(a, "exposure_status", "time_days", {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75})
    return q.select("exposure_status", F.col("n").alias("n_members"), "p25_days", "p50_days", "p75_days")


def product_evidence(tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Vaccine evidence rows with their source and the product each names (NULL for an unknown code)."""
    ndc_map = {p.ndc: p.name for p in study.products}
    reg = tables.vaccine_registry.select("member_id", F.col("dose_date").alias("d"), F.lit("registry").alias("src"),
                                         cvx_product("cvx_code", study).alias("product"))
    med = (X.claims_evidence(tables.medical_claims, study)
           .select("member_id", F.col("exposure_date").alias("d"), "src", cpt_product("cpt", study).alias("product")))
    rx = (tables.pharmacy_claims.where(F.col("ndc").isin(list(study.vaccine_ndc)))
          .select("member_id", F.col("fill_date").alias("d"), F.lit("pharmacy").alias("src"), map_codes("ndc", ndc_map).alias("product")))
    return reg.unionByName(med).unionByName(rx)


def product_specific_effectiveness(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Effectiveness per vaccine product.

    A vaccinated member's product is the one named by the earliest evidence
    with a known product (lowest name on a tie). For each product the crude
    and adjusted Cox models are fitted on all unexposed time, including that
    of members vaccinated later, and on the exposed time of members whose first
    product is that one.
    """
    t = load_tables(spark, data_dir)
    run = StudyRun(t, study)
    firsts = (product_evidence(t, study).where(F.col("product").isNotNull())
              .groupBy("member_id").agg(F.min(F.struct("d", "product"))["product"].alias("first_product")))
    iv = materialize(run.intervals.join(firsts, "member_id", "left"), "product_intervals")
    rows = []
    for p in study.products:
        sub = iv.where((F.col("exposed") == 0) | (F.col("first_product") == p.name))
        fits = [(cox.CRUDE_LABEL, cox.cox_crude(sub)), (cox.ADJUSTED_LABEL, cox.cox_adjusted(sub))]
        n_members = sub.select("member_id").distinct().count()
        for r in cox.effectiveness_rows(fits):
            rows.append((p.name, r[0], n_members) + tuple(r[1:]))
    schema = T.StructType([T.StructField("product", T.StringType()), T.StructField("model", T.StringType()),
                           T.StructField("n_members", T.LongType())] + list(cox.EFFECT_SCHEMA.fields[1:]))
    return spark.createDataFrame(rows, schema)


def competing_risk_incidence(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Cumulative incidence of the outcome with death as a competing event (Aalen-Johansen).

    A member without an outcome whose follow-up ends on the death date has the
    competing event; others without an outcome are censored. Per
    ever-vaccinated group and distinct exit day: n_risk, n_event, n_competing,
    the outcome's cumulative incidence (percent) and the death's, and the naive
    1 - Kaplan-Meier value that treats deaths as censored, for comparison.
    """
    run = _run(spark, data_dir, study)
    a = run.analysis_set.join(run.cohort.select("member_id", "death_date"), "member_id")
    died = (F.col("event") == 0) & F.col("death_date").isNotNull() & (F.col("exit_date") == F.col("death_date"))
    per = a.groupBy("exposure_status", "time_days").agg(
        F.count(F.lit(1)).alias("n_exit"), F.sum("event").cast("bigint").alias("n_event"),
        F.count_if(died).cast("bigint").alias("n_competing"))
    g = "exposure_status"
    desc = Window.partitionBy(g).orderBy(F.col("time_days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    asc = Window.partitionBy(g).orderBy("time_days").rowsBetween(Window.unboundedPreceding, 0)
    asc_prev = Window.partitionBy(g).orderBy("time_days").rowsBetween(Window.unboundedPreceding, -1)
    r = per.withColumn("n_risk", F.sum("n_exit").over(desc).cast("bigint"))
    all_cause = F.lit(1.0) - (F.col("n_event") + F.col("n_competing")) / F.col("n_risk")
    r = r.withColumn("s_prev", F.coalesce(F.product(all_cause).over(asc_prev), F.lit(1.0)))
    r = r.withColumn("km_outcome", F.product(F.lit(1.0) - F.col("n_event") / F.col("n_risk")).over(asc))
    cif1 = F.sum(F.col("s_prev") * F.col("n_event") / F.col("n_risk")).over(asc)
    cif2 = F.sum(F.col("s_prev") * F.col("n_competing") / F.col("n_risk")).over(asc)
    return r.select(
        F.col(g).alias("group"), (F.col("time_days") / F.lit(study.days_per_year)).alias("time_years"),
        "n_risk", "n_event", "n_competing",
        (F.lit(100.0) * cif1).alias("cum_inc_pct"), (F.lit(100.0) * cif2).alias("cum_inc_death_pct"),
        (F.lit(100.0) * (F.lit(1.0) - F.col("km_outcome"))).alias("naive_km_cum_inc_pct"))


def consolidate_dose_history(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, out_dir: str | None = None) -> DataFrame:
    """Dose history per member from all three feeds; writes it, and the doses that the registry lacks."""
    path = output_path(spark, "dose_history", out_dir)
    doses = write_table(X.dose_history(product_evidence(load_tables(spark, data_dir), study)), f"{path}/doses")
    write_table(doses.where("NOT in_registry"), f"{path}/missing_from_registry")
    return doses


def match_new_vaccinees(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, out_dir: str | None = None) -> DataFrame:
    """New-user cohort: members vaccinated during follow-up, each with a comparator not yet vaccinated that day; writes the table."""
    run = _run(spark, data_dir, study)
    members = (run.analysis_set.select("member_id", "index_date", "exit_date", "event")
               .join(run.cohort.select("member_id", "birth_year", "region"), "member_id")
               .join(run.rollup.select("member_id", F.col("first_exposure_date").alias("first_dose")), "member_id", "left"))
    matched = matching.match_new_vaccinees(materialize(members, "matching_members"))
    return write_table(matched.select("vaccinated_id", "match_date", "vaccinated_exit", "vaccinated_event",
                                      "comparator_id", "comparator_exit", "comparator_event"),
                       output_path(spark, "matched_cohort", out_dir))
