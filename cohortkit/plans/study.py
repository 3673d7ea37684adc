"""The study's stage graph: cohort -> exposure -> follow-up -> analysis set -> intervals.

A :class:`StudyRun` builds each stage once, lazily, from a set of raw tables.
With a ``stage_dir`` every stage is written as a table and read back, which
both publishes it and cuts the lineage, so later stages (and the iterative Cox
fit) start from stored files rather than the raw feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import cohort as C
from cohortkit.operators import exposure as X
from cohortkit.operators import outcomes as O
from cohortkit.operators import survival as SV
from cohortkit.operators import cox
from cohortkit.sources.io import dealt_by, materialize, write_table
from cohortkit.sources.tables import Tables
from cohortkit.study import DEFAULT_STUDY, Study


class StudyRun:
    """Lazily built stages of one analysis over ``tables``."""

    def __init__(self, tables, study: Study = DEFAULT_STUDY, stage_dir: str | None = None):
        self.tables = tables
        self.study = study
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.shared = {}
        self.periods_by_gap = {}

    def variant(self, study: Study) -> StudyRun:
        """The same tables under another study with the same code sets; what doesn't depend on the cohort is computed once."""
        if not self.shared:
            self.shared = {"claim_days": self.claim_days, "rollup": self.keep(self.rollup)}
        run = StudyRun(self.tables, study)
        run.__dict__.update(self.shared, periods=self.kept_periods(study.gap_days))
        return run

    def snapshot(self, study: Study, cutoff: str) -> StudyRun:
        """Another study with the same code sets on the claims and registry rows loaded before ``cutoff``."""
        names = ("medical_claims", "pharmacy_claims", "vaccine_registry")
        run = StudyRun(self.tables.replace(**{t: received_before(self.tables[t], cutoff) for t in names}), study)
        run.__dict__["periods"] = self.kept_periods(study.gap_days)
        return run

    def kept_periods(self, gap_days: int) -> DataFrame:
        """Coverage periods with gaps of up to ``gap_days`` bridged, stored for all runs on the same enrollment."""
        if gap_days not in self.periods_by_gap:
            self.periods_by_gap[gap_days] = self.keep(C.merge_spans(self.tables.enrollment, gap_days=gap_days))
        return self.periods_by_gap[gap_days]

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if self.stage_dir is None:
            return df
        return write_table(df, f"{self.stage_dir}/{name}")

    def _shared_stage(self, name: str, df: DataFrame) -> DataFrame:
        """A stage that several others read; it is stored, or each of them would compute it anew within the same tasks."""
        return self._stage(name, df) if self.stage_dir else self.keep(df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once for several fits and cut its lineage.

        Nothing stays cached in the session: Spark would reuse it for later jobs on
        the same paths, also after the files have changed.
        """
        return materialize(df)

    @cached_property
    def claim_days(self) -> DataFrame:
        """Outcome, screening and vaccine claim lines per member and day (one claims scan)."""
        return self._shared_stage("claim_days", O.study_claim_days(self.tables.medical_claims, self.study))

    @cached_property
    def first_outcome(self) -> DataFrame:
        return (O.days_with(self.claim_days, "n_outcome").groupBy("member_id")
                .agg(F.min("claim_date").alias("first_outcome_date")))

    @cached_property
    def periods(self) -> DataFrame:
        return C.merge_spans(self.tables.enrollment, gap_days=self.study.gap_days)

    @cached_property
    def entries(self) -> DataFrame:
        """Cohort entry per member (shared by the cohort and the eligibility flags)."""
        return self._stage("entries", C.index_dates(self.periods, self.study))

    @cached_property
    def flags(self) -> DataFrame:
        return C.eligibility_flags(self.tables, self.study, self.first_outcome, self.entries)

    @cached_property
    def attrition(self) -> DataFrame:
        return C.attrition(self.flags)

    @cached_property
    def cohort(self) -> DataFrame:
        members = self._shared_stage("cohort", C.build_cohort(self.tables, self.study, self.first_outcome, self.entries))
        return dealt_by(members, ["member_id"], members.count())

    @cached_property
    def evidence(self) -> DataFrame:
        t = self.tables
        return X.exposure_evidence(t.vaccine_registry, t.medical_claims, t.pharmacy_claims, self.study)

    @cached_property
    def rollup(self) -> DataFrame:
        """Exposure rollup; claims evidence comes from the claim days (one row per member
        and day with the day's lowest vaccine CPT), which gives the same first date,
        flags and first CPT as the claim lines."""
        t = self.tables
        days = self.claim_days.where(F.col("vaccine_cpt").isNotNull()).select(
            "member_id", F.col("claim_date").alias("exposure_date"), F.lit("claims").alias("src"),
            F.lit(None).cast("bigint").alias("cvx"), F.col("vaccine_cpt").alias("cpt"))
        ev = (X.registry_evidence(t.vaccine_registry).unionByName(days)
              .unionByName(X.pharmacy_evidence(t.pharmacy_claims, self.study)))
        return X.exposure_rollup(ev)

    @cached_property
    def exposure(self) -> DataFrame:
        return self._stage("exposure", X.classify_exposure(self.cohort, self.rollup))

    @cached_property
    def followup(self) -> DataFrame:
        return self._stage("followup", X.followup_window(self.cohort, self.exposure, self.study))

    @cached_property
    def events(self) -> DataFrame:
        return O.first_event(self.cohort, self.tables.medical_claims, self.study.outcome_dx,
                             O.days_with(self.claim_days, "n_outcome"))

    @cached_property
    def screening(self) -> DataFrame:
        return O.baseline_count(self.cohort, self.tables.medical_claims, self.study.screening_proc,
                                O.days_with(self.claim_days, "n_screen"))

    @cached_property
    def analysis_set(self) -> DataFrame:
        return self._stage("analysis_set", O.analysis_set(self.followup, self.cohort, self.events, self.screening))

    @cached_property
    def intervals(self) -> DataFrame:
        return self._stage("intervals", SV.split_intervals(self.analysis_set))

    @cached_property
    def crude_fit(self) -> cox.CoxFit:
        return cox.cox_crude(self.intervals)

    @cached_property
    def adjusted_fit(self) -> cox.CoxFit:
        return cox.cox_adjusted(self.intervals)

    def fits(self) -> list[tuple[str, cox.CoxFit]]:
        return [(cox.CRUDE_LABEL, self.crude_fit), (cox.ADJUSTED_LABEL, self.adjusted_fit)]

    def effectiveness(self) -> DataFrame:
        return cox.effectiveness(self.tables.spark, self.fits())

    def coefficients(self) -> DataFrame:
        return cox.coefficients(self.tables.spark, self.fits())


def with_study_claims(tables: Tables, study: Study = DEFAULT_STUDY) -> Tables:
    """The same tables with only those claims that have a code of the study, stored for runs that each read them."""
    medical = tables.medical_claims.where(O.has_study_code(study)).select("member_id", "claim_date", "dx_code", "proc_code", "received_at")
    pharmacy = tables.pharmacy_claims.where(F.col("ndc").isin(list(study.vaccine_ndc))).select("member_id", "fill_date", "ndc", "received_at")
    return tables.replace(medical_claims=materialize(medical), pharmacy_claims=materialize(pharmacy))


def received_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows loaded before ``cutoff`` (a timestamp literal)."""
    return df.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
