"""Feasibility profile of the raw tables, independent of the cohort.

Every metric is an aggregate over one row per member, so a section, or the whole report, is
one aggregation whose counts are laid out as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import pct
from cohortkit.operators.cohort import distinct_members
from cohortkit.operators.exposure import claims_evidence, pharmacy_evidence
from cohortkit.study import DEFAULT_STUDY, Study

#: A report row: its number, section and name, and the aggregate that counts its members.
Metric = tuple[int, str, str, Column]


def _report(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Compute all metrics in one aggregation and return a row (seq, section, metric, n_members) for each."""
    counts = df.agg(*[n.cast("bigint").alias(f"c{seq}") for seq, _, _, n in metrics])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(seq).alias("seq"), F.lit(section).alias("section"), F.lit(metric).alias("metric"), F.col(f"c{seq}").alias("n_members"))
        for seq, section, metric, _ in metrics])))


def member_sources(tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per member that any feed names, with a flag for each feed and for vaccine evidence; reads each feed once."""
    flags = ("in_medical", "in_pharmacy", "in_registry", "in_mortality", "in_claims")
    yes = F.lit(True)

    def named(table: str, **own: Column) -> DataFrame:
        return tables[table].select("member_id", *[own.get(f, F.lit(False)).alias(f) for f in flags])

    tagged = (named("medical_claims", in_medical=yes, in_claims=F.col("proc_code").isin(list(study.vaccine_cpt)))
              .unionByName(named("pharmacy_claims", in_pharmacy=yes, in_claims=F.col("ndc").isin(list(study.vaccine_ndc))))
              .unionByName(named("vaccine_registry", in_registry=yes)).unionByName(named("mortality", in_mortality=yes)))
    return tagged.where("member_id IS NOT NULL").groupBy("member_id").agg(*[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in flags])


def _coverage_metrics() -> list[Metric]:
    return [(1, "source_population", "all_members", F.count_if("known"))] + [
        (seq, "data_source_coverage", f"with_{name}", F.count_if(flag)) for seq, name, flag in (
            (2, "medical_claim", "in_medical"), (3, "pharmacy_claim", "in_pharmacy"),
            (4, "registry_record", "in_registry"), (5, "mortality_record", "in_mortality"))]


def _known_members(tables) -> DataFrame:
    return distinct_members(tables.member_demographics).select(F.lit(True).alias("known"))


def source_coverage(tables) -> DataFrame:
    """seq 1-5: all members, then distinct members in medical, pharmacy, registry, mortality."""
    return _report(_known_members(tables).unionByName(member_sources(tables), allowMissingColumns=True), _coverage_metrics())


def evidence_flags(tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per member_id with any vaccine evidence: in_registry and in_claims (medical or pharmacy)."""
    reg = tables.vaccine_registry.select("member_id", F.lit(True).alias("r"), F.lit(False).alias("c"))
    clm = (claims_evidence(tables.medical_claims, study).select("member_id")
           .unionByName(pharmacy_evidence(tables.pharmacy_claims, study).select("member_id"))
           .select("member_id", F.lit(False).alias("r"), F.lit(True).alias("c")))
    return (reg.unionByName(clm).groupBy("member_id")
            .agg(F.bool_or("r").alias("in_registry"), F.bool_or("c").alias("in_claims")))


def _overlap_metrics() -> list[Metric]:
    r, c = F.col("in_registry"), F.col("in_claims")
    return [(seq, "cross_source_vaccine", name, n) for seq, name, n in (
        (10, "hpv_any_source", F.count_if(r | c)), (11, "hpv_registry_only", F.count_if(r & ~c)), (12, "hpv_claims_only", F.count_if(~r & c)),
        (13, "hpv_both_sources", F.count_if(r & c)), (14, "hpv_no_evidence", F.count_if("known") - F.count_if(r | c)))]


def source_overlap(tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """seq 10-14: members with evidence from any source, registry only, claims only, both, none."""
    return _report(_known_members(tables).unionByName(evidence_flags(tables, study), allowMissingColumns=True), _overlap_metrics())


def _people(tables, flags: DataFrame, year: int, how: str) -> DataFrame:
    """Members with their age in ``year``, summed span days and ``flags``; a full join also keeps members that only a feed names."""
    days = (tables.enrollment.where(F.col("enroll_end").isNotNull() & F.col("enroll_start").isNotNull())
            .groupBy("member_id").agg(F.sum(F.datediff("enroll_end", "enroll_start")).alias("days_covered")))
    j = (distinct_members(tables.member_demographics).withColumn("known", F.lit(True))
         .join(days, "member_id", "left").join(flags, "member_id", how))
    return j.withColumns({
        "attained_age": (F.lit(year) - F.col("birth_year")).cast("int"),
        "days_covered": F.coalesce("days_covered", F.lit(0)).cast("bigint"),
        "in_registry": F.coalesce("in_registry", F.lit(False)), "in_claims": F.coalesce("in_claims", F.lit(False))})


def member_profile(tables, study: Study = DEFAULT_STUDY, as_of_year: int | None = None) -> DataFrame:
    """Per member: sex, attained age in ``as_of_year``, summed raw span days and evidence flags.

    Spans are summed as given: overlaps count twice, reversed spans count
    negative, spans without an end are skipped.
    """
    year = study.as_of_year if as_of_year is None else as_of_year
    return _people(tables, evidence_flags(tables, study), year, "left").select(
        "member_id", "sex", "attained_age", "days_covered", "in_registry", "in_claims", "region")


def _demographic_metrics() -> list[Metric]:
    age, sex, region = F.col("attained_age"), F.col("sex"), F.col("region")
    return [(seq, "demographic_coverage", name, F.count_if(test)) for seq, name, test in (
        (20, "sex_female", sex == "F"), (21, "sex_male", sex == "M"), (22, "age_lt_18", age < 18), (23, "age_18_26", age.between(18, 26)),
        (24, "age_27_45", age.between(27, 45)), (25, "age_46_plus", age >= 46), (26, "region_northeast", region == "Northeast"),
        (27, "region_midwest", region == "Midwest"), (28, "region_south", region == "South"), (29, "region_west", region == "West"))]


def demographic_coverage(profile: DataFrame) -> DataFrame:
    """seq 20-29: members by sex, attained-age band and region; empty categories give 0."""
    return _report(profile, _demographic_metrics())


def _funnel_metrics(study: Study, everyone: Column) -> list[Metric]:
    f = F.col("sex") == F.lit(study.sex)
    a = f & (F.col("attained_age") >= study.min_age)
    e = a & (F.col("days_covered") >= study.baseline_days)
    v = F.col("in_registry") | F.col("in_claims")
    return [(seq, "cohort_attrition", name, n) for seq, name, n in (
        (30, "step0_all_members", everyone), (31, "step1_female", F.count_if(f)), (32, "step2_female_adult", F.count_if(a)),
        (33, "step3_continuous_enroll_365d", F.count_if(e)), (34, "step4_eligible_vaccinated", F.count_if(e & v)),
        (35, "step4_eligible_unvaccinated", F.count_if(e & ~v)))]


def feasibility_funnel(profile: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """seq 30-35: all, female, adult, >= 365 summed days, then split by vaccine evidence."""
    return _report(profile, _funnel_metrics(study, F.count(F.lit(1))))


def feasibility_report(tables, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The 26 feasibility rows ordered by seq with percent of all members (1 decimal); reads each table once."""
    people = _people(tables, member_sources(tables, study), study.as_of_year, "full")
    rows = _report(people, _coverage_metrics() + _overlap_metrics() + _demographic_metrics() + _funnel_metrics(study, F.count_if("known")))
    total = F.max(F.when(F.col("seq") == 1, F.col("n_members"))).over(Window.partitionBy())
    return rows.withColumn("pct_of_total", pct(F.col("n_members"), total, 1)).orderBy("seq")


def approx_source_coverage(tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per table (HyperLogLog++, relative error ``rsd``); 0 for an empty table."""
    names = ["member_demographics", "medical_claims", "pharmacy_claims", "vaccine_registry", "mortality",
             "enrollment"]
    # A NULL member for each table, which isn't counted, gives empty tables a row.
    tagged = tables[names[0]].sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, names))).alias("table_name"), F.lit(None).cast("string").alias("member_id"))
    for n in names:
        tagged = tagged.unionByName(tables[n].select(F.lit(n).alias("table_name"), "member_id"))
    return (tagged.groupBy("table_name")
            .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members")))
