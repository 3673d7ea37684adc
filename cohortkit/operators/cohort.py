"""Cohort construction: coverage periods, index dates, eligibility and attrition.

Coverage spans are merged with an event sweep instead of a row-by-row scan:
each span opens at its start and closes ``gap_days`` after its end, opens and
closes are first summed per (member, day), and a running balance over those
daily totals finds where coverage (with bridged gaps) begins and ends. Because
the sweep runs on daily totals, the rows a single member can contribute to the
window are bounded by the number of distinct calendar days, however many
(repeated) spans that member holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import date_lit, pct
from cohortkit.sources.io import dealt_by
from cohortkit.study import DEFAULT_STUDY, Study

ATTRITION_CRITERIA: tuple[str, ...] = (
    "Source population (all members)",
    "Female (cervical-outcome population)",
    "+ Continuous enrollment >= 365d, index in study window",
    "+ Adult (>= 18 years) at index",
    "+ No prior CIN2+/cervical cancer (washout)",
    "+ Alive at index (final cohort)",
)


def merge_spans(spans: DataFrame, key="member_id", start: str = "enroll_start",
                end: str = "enroll_end", gap_days=45) -> DataFrame:
    """Merge each key's date spans into periods, bridging gaps of up to ``gap_days``.

    A span joins the current period when its start is at most ``gap_days``
    after the greatest end seen so far (nested and overlapping spans join).
    Spans with a NULL bound or an end before the start are ignored.
    ``key`` may be a list of columns and ``gap_days`` an int or the name of an
    integer key column, so one pass can merge the same spans under several
    gap rules.
    Returns the key columns, period_id (1 = earliest), cov_start, cov_end.
    """
    keys = [key] if isinstance(key, str) else list(key)
    gap = F.lit(gap_days) if isinstance(gap_days, int) else F.col(gap_days)
    valid = spans.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    events = valid.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col(start).alias("day"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
            F.struct(F.date_add(F.col(end), gap).alias("day"), F.lit(0).alias("opens"),
                     F.lit(1).alias("closes")),
        )),
    )
    daily = events.groupBy(*keys, "day").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    daily = dealt_by(daily, keys, spans.count())
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance_after = F.sum(F.col("opens") - F.col("closes")).over(w)
    swept = daily.withColumn("balance_before", balance_after - (F.col("opens") - F.col("closes")))
    swept = swept.withColumn(
        "is_start", ((F.col("balance_before") == 0) & (F.col("opens") > 0)).cast("int"))
    swept = swept.withColumn("period_id", F.sum("is_start").over(w).cast("int"))
    out = (swept.groupBy(*keys, "period_id")
           .agg(F.min("day").alias("cov_start"), F.max("day").alias("ext_end")))
    return out.select(*keys, "period_id", "cov_start", F.date_sub("ext_end", gap).alias("cov_end"))


def index_dates(periods: DataFrame, study: Study = DEFAULT_STUDY, key: str = "member_id") -> DataFrame:
    """Cohort entry per key: the earliest period with ``baseline_days`` of coverage
    whose baseline ends inside the study window.

    Later qualifying periods never get a second chance. Returns key,
    index_date, baseline_start, enrollment_end.
    """
    b = study.baseline_days
    qualifying = periods.where(
        (F.datediff("cov_end", "cov_start") >= b)
        & F.date_add("cov_start", b).between(date_lit(study.study_start), date_lit(study.study_end)))
    first = qualifying.groupBy(key).agg(F.min(F.struct("cov_start", "cov_end")).alias("p"))
    return first.select(
        key,
        F.date_add("p.cov_start", b).alias("index_date"),
        F.col("p.cov_start").alias("baseline_start"),
        F.col("p.cov_end").alias("enrollment_end"),
    )


def distinct_members(members: DataFrame) -> DataFrame:
    """Distinct member rows; exact copies count once."""
    return members.distinct()


def attach_demographics(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join of entries to distinct members, with age = year(index) - birth_year."""
    m = distinct_members(members).select("member_id", "birth_year", "sex", "region")
    return (entries.join(m, "member_id", "inner")
            .withColumn("age_at_index", (F.year("index_date") - F.col("birth_year")).cast("int")))


def demographic_filter(entries: DataFrame, members: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Keep entries of members with the study sex (exact) and at least ``min_age`` at index."""
    out = attach_demographics(entries, members)
    return out.where((F.col("sex") == F.lit(study.sex)) & (F.col("age_at_index") >= study.min_age))


def outcome_lines(claims: DataFrame, codes) -> DataFrame:
    """Medical claim lines whose diagnosis code is exactly one of ``codes``."""
    return claims.where(F.col("dx_code").isin(list(codes)))


def first_outcome_dates(claims: DataFrame, codes) -> DataFrame:
    """Earliest listed diagnosis date per member (partial aggregation before the shuffle)."""
    return (outcome_lines(claims, codes).groupBy("member_id")
            .agg(F.min("claim_date").alias("first_outcome_date")))


def washout(entries: DataFrame, claims: DataFrame, codes, first: DataFrame | None = None) -> DataFrame:
    """Drop entries with a listed diagnosis on or before the index date (unbounded look-back).

    ``first`` may give precomputed (member_id, first_outcome_date) rows.
    """
    first = first_outcome_dates(claims, codes) if first is None else first
    return (entries.join(first, "member_id", "left")
            .where(F.col("first_outcome_date").isNull() | (F.col("first_outcome_date") > F.col("index_date")))
            .drop("first_outcome_date"))


def death_dates(mortality: DataFrame) -> DataFrame:
    """Earliest reported death per member."""
    return mortality.groupBy("member_id").agg(F.min("death_date").alias("death_date"))


def alive_at_index(entries: DataFrame, mortality: DataFrame) -> DataFrame:
    """Keep entries with no death or a death strictly after the index date; adds death_date."""
    return (entries.join(death_dates(mortality), "member_id", "left")
            .where(F.col("death_date").isNull() | (F.col("death_date") > F.col("index_date"))))


def censor_date(entries: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """followup_end = earliest of enrollment_end, study end and death_date (NULL ignored)."""
    return entries.withColumn(
        "followup_end", F.least("enrollment_end", date_lit(study.study_end), "death_date"))


def study_entries(enrollment: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Entries (index dates) straight from raw enrollment spans."""
    return index_dates(merge_spans(enrollment, gap_days=study.gap_days), study)


COHORT_COLUMNS = ("member_id", "index_date", "baseline_start", "baseline_end", "enrollment_end",
                  "birth_year", "age_at_index", "sex", "region", "death_date", "followup_end")


def build_cohort(tables, study: Study = DEFAULT_STUDY, first_outcome: DataFrame | None = None,
                 entries: DataFrame | None = None) -> DataFrame:
    """The study cohort: entry, demographics, washout, alive at index and censoring.

    ``tables`` provides enrollment, member_demographics, medical_claims and
    mortality; ``first_outcome`` and ``entries`` optionally give each member's
    first outcome date and cohort entry already. One row per cohort member.
    """
    entries = study_entries(tables.enrollment, study) if entries is None else entries
    kept = demographic_filter(entries, tables.member_demographics, study)
    kept = washout(kept, tables.medical_claims, study.outcome_dx, first_outcome)
    kept = alive_at_index(kept, tables.mortality)
    kept = censor_date(kept, study).withColumn("baseline_end", F.col("index_date"))
    return kept.select(*COHORT_COLUMNS)


def eligibility_flags(tables, study: Study = DEFAULT_STUDY, first_outcome: DataFrame | None = None,
                      entries: DataFrame | None = None) -> DataFrame:
    """Five eligibility flags for every distinct member; never NULL.

    Without an entry the four index-dependent flags are false.
    """
    members = distinct_members(tables.member_demographics).select("member_id", "birth_year", "sex")
    entries = study_entries(tables.enrollment, study) if entries is None else entries
    first = first_outcome_dates(tables.medical_claims, study.outcome_dx) if first_outcome is None else first_outcome
    deaths = death_dates(tables.mortality)
    j = (members.join(entries, "member_id", "left")
         .join(first, "member_id", "left")
         .join(deaths, "member_id", "left"))
    has = F.col("index_date").isNotNull()
    return j.select(
        "member_id",
        F.coalesce(F.col("sex") == F.lit(study.sex), F.lit(False)).alias("is_female"),
        has.alias("has_baseline"),
        (has & F.coalesce((F.year("index_date") - F.col("birth_year")) >= study.min_age, F.lit(False)))
        .alias("is_adult"),
        (has & (F.col("first_outcome_date").isNull() | (F.col("first_outcome_date") > F.col("index_date"))))
        .alias("no_prior_outcome"),
        (has & (F.col("death_date").isNull() | (F.col("death_date") > F.col("index_date"))))
        .alias("alive_at_index"),
    )


def attrition(flags: DataFrame, criteria: tuple[str, ...] = ATTRITION_CRITERIA) -> DataFrame:
    """Six-step funnel: members remaining after each cumulative rule.

    One aggregation over the flags, then the counts are laid out as rows.
    n_excluded is NULL at step 1; pct_of_source is rounded half up to 1 decimal.
    """
    order = ["is_female", "has_baseline", "is_adult", "no_prior_outcome", "alive_at_index"]
    conds = [F.lit(True)]
    for c in order:
        conds.append(conds[-1] & F.col(c))
    counts = flags.agg(*[F.count_if(c).alias(f"n{i + 1}") for i, c in enumerate(conds)])
    rows = []
    for i in range(len(conds)):
        n = F.col(f"n{i + 1}")
        prev = F.lit(None).cast("bigint") if i == 0 else F.col(f"n{i}") - n
        rows.append(F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(criteria[i]).alias("criterion"),
            n.cast("bigint").alias("n_remaining"),
            prev.cast("bigint").alias("n_excluded"),
            pct(n, F.col("n1"), 1).alias("pct_of_source"),
        ))
    return counts.select(F.inline(F.array(*rows)))


def cohort_audit(cohort: DataFrame, attr: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Six consistency checks of a cohort against its attrition table; one row per check."""
    c = cohort.agg(
        F.count(F.lit(1)).alias("n_cohort"),
        F.count_if(~F.coalesce(F.col("sex") == F.lit(study.sex), F.lit(False))).alias("bad_sex"),
        F.count_if(F.col("age_at_index") < study.min_age).alias("bad_age"),
        F.count_if(F.col("followup_end") < F.col("index_date")).alias("bad_followup"),
    )
    w = Window.orderBy("step")
    a = (attr.select("step", "n_remaining", "pct_of_source",
                     F.lag("n_remaining").over(w).alias("prev"))
         .agg(F.max(F.when(F.col("step") == 6, F.col("n_remaining"))).alias("n_final"),
              F.count_if(F.col("n_remaining") > F.col("prev")).alias("bad_funnel"),
              F.count_if((F.col("pct_of_source") < 0) | (F.col("pct_of_source") > 100)).alias("bad_pct")))
    stats = c.unionByName(a, allowMissingColumns=True).agg(
        *[F.max(x).alias(x) for x in ("n_cohort", "bad_sex", "bad_age", "bad_followup",
                                      "n_final", "bad_funnel", "bad_pct")])
    checks = [
        ("final_step_equals_cohort", F.abs(F.coalesce(F.col("n_final"), F.lit(0)) - F.col("n_cohort"))),
        ("funnel_non_increasing", F.col("bad_funnel")),
        ("pct_in_range", F.col("bad_pct")),
        ("all_female", F.col("bad_sex")),
        ("all_adult", F.col("bad_age")),
        ("followup_not_before_index", F.col("bad_followup")),
    ]
    out = stats.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), v.cast("bigint").alias("n_failing")) for n, v in checks])))
    return out.withColumn("passed", F.col("n_failing") == 0)
