"""Jobs that compare effectiveness estimates between runs of the study on other parameters or other rows.

Both models are fitted to all runs at once: each Newton step is one job for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import cox
from cohortkit.plans.data_jobs import write_clean_tables
from cohortkit.plans.study import StudyRun, with_study_claims
from cohortkit.sources.io import output_path, write_csv
from cohortkit.sources.tables import load_tables
from cohortkit.study import DEFAULT_STUDY, Study


def estimate_runs(runs: Iterable[StudyRun]) -> list[tuple[int, list[tuple]]]:
    """Members of each run's analysis set, and its rows of estimates as in ``cox.EFFECT_SCHEMA``.

    Give many runs one by one: a run that is still referred to keeps its plans and broadcast tables in the driver's memory.
    """
    parts = [run.keep(run.intervals).withColumn("run", F.lit(k)) for k, run in enumerate(runs)]
    intervals = reduce(DataFrame.unionByName, parts)
    # Every member has one interval that starts at the index date.
    members = {r["run"]: r["n"] for r in intervals.where("start = 0").groupBy("run").agg(F.count(F.lit(1)).alias("n")).collect()}
    fits = zip(cox.crude_fits(intervals, len(parts), "run"), cox.adjusted_fits(intervals, len(parts), "run"), strict=True)
    return [(members.get(k, 0), cox.effectiveness_rows([(cox.CRUDE_LABEL, crude), (cox.ADJUSTED_LABEL, adjusted)]))
            for k, (crude, adjusted) in enumerate(fits)]


def _report(spark: SparkSession, rows: list[tuple], schema: T.StructType | str, name: str, keys: list[str], out_dir: str | None) -> DataFrame:
    out = spark.createDataFrame(rows, schema)
    write_csv(out, output_path(spark, f"{name}_csv", out_dir), order_by=keys)
    return out


def _with_effects(head: str) -> T.StructType:
    return T.StructType(T._parse_datatype_string(head).fields + cox.EFFECT_SCHEMA.fields[1:])


def cohort_parameter_grid_effectiveness(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY,
                                        gaps: tuple[int, ...] = (0, 30, 45, 60, 90), baselines: tuple[int, ...] = (180, 365, 730),
                                        out_dir: str | None = None) -> DataFrame:
    """Effectiveness for every pair of bridged gap and baseline length; writes a CSV."""
    base = StudyRun(load_tables(spark, data_dir), study)
    cells = [(g, b) for g in gaps for b in baselines]
    found = estimate_runs(base.variant(study.with_(gap_days=g, baseline_days=b)) for g, b in cells)
    rows = [(*cell, model, n, *rest) for cell, (n, own) in zip(cells, found, strict=True) for model, *rest in own]
    return _report(spark, rows, _with_effects("gap_days int, baseline_days int, model string, n_members bigint"),
                   "cohort_parameter_grid_effectiveness", ["gap_days", "baseline_days", "model"], out_dir)


#: Dates on which the feeds are taken to have been extracted.
EXTRACT_DATES = tuple(dt.date(year, 7, 1) for year in range(2016, 2025, 2))


def late_load_bias(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, dates: tuple[dt.date, ...] = EXTRACT_DATES,
                   out_dir: str | None = None) -> DataFrame:
    """Hazard ratios from the rows loaded before each extract date against those from all rows; writes a CSV.

    Both runs end the day before the extract date, or with the study if that is earlier.
    """
    base = StudyRun(with_study_claims(load_tables(spark, data_dir), study), study)

    def runs() -> Iterator[StudyRun]:
        for date in dates:
            own = study.with_(study_end=min(study.study_end, date - dt.timedelta(days=1)))
            yield base.snapshot(own, f"{date} 00:00:00")
            yield base.variant(own)

    found = [own for _, own in estimate_runs(runs())]
    rows = []
    for k, date in enumerate(dates):
        for (model, n_part, *part), (_, n_full, *full) in zip(found[2 * k], found[2 * k + 1], strict=True):
            ratio = part[0] / full[0] if part[0] is not None and full[0] else None
            rows.append((date, model, n_part, n_full, *part[:3], *full[:3], ratio))
    schema = ("extract_date date, model string, n_events_snapshot bigint, n_events_full bigint, "
              + ", ".join(f"hr_{c} double" for c in ("snapshot", "snapshot_lci", "snapshot_uci", "full", "full_lci", "full_uci", "ratio")))
    return _report(spark, rows, schema, "late_load_bias", ["extract_date", "model"], out_dir)


def quarantined_analysis(spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, out_dir: str | None = None) -> DataFrame:
    """Effectiveness on the raw tables and on their clean rows alone; writes clean and quarantined rows, and a CSV."""
    tables = load_tables(spark, data_dir)
    clean, _ = write_clean_tables(tables, output_path(spark, "quarantined_analysis", out_dir))
    found = estimate_runs([StudyRun(tables, study), StudyRun(tables.replace(**clean), study)])
    rows = [(model, variant, n, *rest) for variant, (n, own) in zip(("raw", "clean"), found, strict=True) for model, *rest in own]
    return _report(spark, rows, _with_effects("model string, variant string, n_members bigint"),
                   "quarantined_analysis", ["model", "variant"], out_dir)
