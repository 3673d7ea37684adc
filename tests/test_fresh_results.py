"""Jobs see changed input files, CSV exports lose nothing, and product fits keep all unexposed time."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from cohortkit.plans import analysis_jobs, cohort_jobs
from cohortkit.sources.io import read_csv, write_csv


def _copy(source: str, target: str) -> None:
    """Copy the files of a folder without their modes, so that the copies can be replaced."""
    for at, _, names in os.walk(source):
        to = Path(target, os.path.relpath(at, source))
        to.mkdir(parents=True)
        for name in names:
            shutil.copyfile(Path(at, name), to / name)


def test_replaced_files_give_new_results(spark, sf001, scratch):
    folder = f"{scratch}/replaced"
    _copy(sf001, folder)
    jobs = [cohort_jobs.index_dates, cohort_jobs.build_cohort, cohort_jobs.cohort_attrition, analysis_jobs.classify_exposure,
            analysis_jobs.build_analysis_set, analysis_jobs.risk_sets]
    read = lambda data_dir: [sorted(map(str, job(spark, data_dir).collect())) for job in jobs]
    before = read(folder)
    half = spark.read.parquet(f"{sf001}/enrollment.parquet").where(F.crc32("member_id") % 2 == 0)
    half.toPandas().to_parquet(f"{folder}/enrollment.parquet", coerce_timestamps="us")
    after = read(folder)
    other = f"{scratch}/elsewhere"
    _copy(folder, other)
    assert after == read(other) and all(a != b for a, b in zip(after, before, strict=True))


def test_csv_keeps_odd_values(spark, scratch):
    # Made-up values that CSV files easily lose.
    values = [" a ", "line\nbreak", 'quote " inside', '"', "back\\slash\\", '\\"', "a,b", "", None, "\t", "é"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    write_csv(df, f"{scratch}/odd_csv")
    got = {r["i"]: r["v"] for r in read_csv(spark, f"{scratch}/odd_csv", df.schema).collect()}
    assert got == dict(enumerate(values))


def test_product_fits_keep_unexposed_time_of_later_vaccinees(spark, sf001):
    unexposed = analysis_jobs.split_intervals(spark, sf001).where("exposed = 0").select("member_id").distinct().count()
    rows = analysis_jobs.product_specific_effectiveness(spark, sf001).collect()
    assert rows and all(r["n_members"] >= unexposed for r in rows)
