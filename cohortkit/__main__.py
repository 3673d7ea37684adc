"""Run one job from the command line (for spark-submit or python -m).

    python -m cohortkit <job> <data_dir> [--out DIR] [--show N] [--save PATH]

<job> is the name of a job function in cohortkit.plans or cohortkit.streaming
(for example build_cohort, survival_analysis_job, reconcile_registry,
feasibility_report, full_study_run). Jobs that publish outputs write them
under --out (default: the session's cohortkit.output.dir or warehouse
folder); --save also writes the returned rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cohortkit.plans import analysis_jobs, cohort_jobs, comparison_jobs, data_jobs, feasibility_jobs, qc_jobs
from cohortkit.session import configure
from cohortkit.sources.io import OUTPUT_DIR_CONF
from cohortkit.streaming import jobs as stream_jobs

JOB_MODULES = (cohort_jobs, analysis_jobs, comparison_jobs, qc_jobs, feasibility_jobs, data_jobs, stream_jobs)


def jobs() -> dict:
    """Job functions by name: public functions whose first two parameters are (spark, data_dir)."""
    found = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    p = argparse.ArgumentParser(prog="cohortkit", description="Run one cohortkit job.")
    p.add_argument("job", choices=sorted(available))
    p.add_argument("data_dir", help="folder holding one <table>.parquet per raw table")
    p.add_argument("--out", help="output folder for the job's published tables")
    p.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    p.add_argument("--save", help="also write the returned rows as Parquet here")
    args = p.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"cohortkit {args.job}")).getOrCreate()
    if args.out:
        spark.conf.set(OUTPUT_DIR_CONF, args.out)
    result = available[args.job](spark, args.data_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
