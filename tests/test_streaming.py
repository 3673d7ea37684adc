"""Streaming jobs give the batch answers whatever the batch boundaries, stops and restarts."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cohortkit.operators import claims as CL
from cohortkit.operators import exposure as X
from cohortkit.operators import quality as Q
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.sources.tables import load_tables
from cohortkit.streaming import jobs as SJ
from cohortkit.streaming.upsert import UpsertTable
from tests.conftest import rows_of


def _chunks(df, n: int, order):
    """Split ``df`` into ``n`` roughly equal slices along ``order``."""
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(*order)))
    return [ranked.where(F.col("_slice") == i + 1).drop("_slice") for i in range(n)]


def _drop_files(parts, folder, first, last):
    """Append slices ``first``..``last - 1`` to ``folder`` as new files, one file per slice."""
    for i in range(first, last):
        parts[i].coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b, a.columns), key=repr)


@pytest.fixture
def work(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex}"


def test_registry_qc_survives_restart(spark, sf001, work):
    t = load_tables(spark, sf001)
    parts = _chunks(t.vaccine_registry, 4, ["received_at", "registry_id"])
    src = f"{work}/src"
    _drop_files(parts, src, 0, 2)
    run = dict(registry_path=src, claims=t.medical_claims, windows=t.product_availability,
               out_path=f"{work}/out", checkpoint=f"{work}/ck", max_files_per_trigger=1)
    SJ.run_registry_qc_stream(spark, **run)
    _drop_files(parts, src, 2, 4)
    SJ.run_registry_qc_stream(spark, **run)
    SJ.run_registry_qc_stream(spark, **run)
    got = SJ.read_registry_qc_output(spark, f"{work}/out")
    _same(got, Q.reconcile(t.vaccine_registry, t.medical_claims, t.product_availability))


def test_claims_upsert_ignores_older_versions_and_restarts(spark, odd, work):
    claims = load_tables(spark, odd).medical_claims
    parts = _chunks(claims, 5, [F.col("received_at").desc(), "claim_id"])
    src = f"{work}/src"
    _drop_files(parts, src, 0, 3)
    SJ.run_claims_upsert_stream(spark, src, f"{work}/target", f"{work}/ck", max_files_per_trigger=1)
    _drop_files(parts, src, 3, 5)
    table = SJ.run_claims_upsert_stream(spark, src, f"{work}/target", f"{work}/ck",
                                        max_files_per_trigger=2)
    _same(table.read(), CL.current_claims(claims))


def test_upsert_replay_is_idempotent(spark, odd, work):
    claims = load_tables(spark, odd).medical_claims
    table = SJ.claims_table(spark, f"{work}/t")
    first, second = _chunks(claims, 2, ["claim_id", "received_at"])
    table.merge(first, 0)
    table.merge(second, 1)
    table.merge(second, 1)
    table.merge(first, 0)
    _same(table.read(), CL.current_claims(claims))


def test_exposure_rollup_stream_matches_batch(spark, odd, work):
    t = load_tables(spark, odd)
    paths = {}
    for name in ("vaccine_registry", "medical_claims", "pharmacy_claims"):
        key = {"vaccine_registry": "registry_id", "medical_claims": "claim_id",
               "pharmacy_claims": "pharmacy_claim_id"}[name]
        parts = _chunks(t[name], 3, [F.col("received_at").desc(), key])
        _drop_files(parts, f"{work}/{name}", 0, 3)
        paths[name] = f"{work}/{name}"
    table = SJ.run_exposure_rollup_stream(spark, paths["vaccine_registry"], paths["medical_claims"],
                                          paths["pharmacy_claims"], f"{work}/target", f"{work}/ck",
                                          max_files_per_trigger=1)
    batch = X.exposure_rollup(X.exposure_evidence(t.vaccine_registry, t.medical_claims, t.pharmacy_claims))
    _same(table.read().drop("_version"), batch)


def test_weekly_doses_stream_counts_late_rows(spark, odd, work):
    reg = load_tables(spark, odd).vaccine_registry
    parts = _chunks(reg, 3, ["received_at", "registry_id"])
    _drop_files(parts, f"{work}/src", 0, 3)
    table = SJ.run_weekly_doses_stream(spark, f"{work}/src", f"{work}/target", f"{work}/ck",
                                       max_files_per_trigger=1)
    _same(table.read().drop("_key", "_version"), SJ.weekly_doses(reg))


def test_empty_upsert_table_reads_empty(spark, work):
    t = UpsertTable(spark, f"{work}/empty", "claim_id", "received_at", SCHEMAS["medical_claims"])
    assert t.read().count() == 0


def test_upsert_writes_only_the_batch_and_misses_nothing_silently(spark, odd, work):
    claims = load_tables(spark, odd).medical_claims
    table = SJ.claims_table(spark, f"{work}/t")
    table.merge(claims, 0)
    few = claims.where("claim_id is not null").orderBy("claim_id").limit(3)
    table.merge(few, 1)
    assert spark.read.parquet(f"{work}/t/batch-1").count() <= 3
    _same(table.read(), CL.current_claims(claims))
    os.rename(f"{work}/t/batch-1", f"{work}/elsewhere")
    with pytest.raises(AnalysisException):
        table.read()


def test_stream_refuses_a_file_changed_after_reading(spark, odd, work):
    reg = load_tables(spark, odd).vaccine_registry
    reg.coalesce(1).write.parquet(f"{work}/src")
    run = lambda: SJ.run_weekly_doses_stream(spark, f"{work}/src", f"{work}/target", f"{work}/ck")
    run()
    run()
    (file,) = glob.glob(f"{work}/src/*.parquet")
    os.utime(file, (1, 1))
    with pytest.raises(SJ.ChangedSource):
        run()


def test_streaming_queries_are_idempotent_on_rerun(spark, sf001, work):
    for job in (SJ.claims_upsert_stream, SJ.streaming_registry_qc, SJ.registry_weekly_doses_stream):
        first = sorted(rows_of(job(spark, sf001, out_dir=work)), key=repr)
        second = sorted(rows_of(job(spark, sf001, out_dir=work)), key=repr)
        assert first == second and len(first) > 0, job.__name__
