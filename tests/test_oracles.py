"""Each job against an independent DuckDB formulation of what it returns,
on a small folder and on a folder with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cohortkit.operators import contracts_sql as VS
from cohortkit.operators import quality_sql as QS
from cohortkit.plans import data_jobs as D
from cohortkit.plans import qc_jobs as QJ
from tests.conftest import assert_same_rows

CASES = [
    (QJ.map_product_codes, QS.MAP_PRODUCT_CODES_SQL),
    (QJ.availability_check, QS.AVAILABILITY_CHECK_SQL),
    (QJ.cross_source_check, QS.CROSS_SOURCE_CHECK_SQL),
    (QJ.reconcile_registry, QS.RECONCILED_REGISTRY_SQL),
    (QJ.qc_summary, QS.QC_SUMMARY_SQL),
    (QJ.qc_breakdown, QS.QC_BREAKDOWN_SQL),
    (QJ.doses_by_year, QS.DOSES_BY_YEAR_SQL),
    (QJ.late_registry_records, QS.LATE_REGISTRY_RECORDS_SQL),
    (QJ.expand_dose_schedule, QS.EXPAND_DOSE_SCHEDULE_SQL),
    (QJ.inject_miscoding, QS.INJECT_MISCODING_SQL),
    (QJ.assign_ids, QS.ASSIGN_IDS_SQL),
    (D.check_not_null, VS.CHECK_NOT_NULL_SQL),
    (D.check_primary_keys, VS.CHECK_PRIMARY_KEYS_SQL),
    (D.check_foreign_keys, VS.CHECK_FOREIGN_KEYS_SQL),
    (D.check_value_rules, VS.CHECK_VALUE_RULES_SQL),
    (D.load_base_tables, VS.LOAD_BASE_TABLES_SQL),
    (D.current_medical_claims, VS.CURRENT_MEDICAL_CLAIMS_SQL),
    (D.top_providers_by_claim_lines, VS.TOP_PROVIDERS_SQL),
    (D.csv_round_trip, VS.CSV_ROUND_TRIP_SQL),
    (D.approx_load_delay_quantiles, VS.LOAD_DELAY_QUANTILES_SQL),
]
ORDERED = [
    (QJ.flagged_records, QS.FLAGGED_RECORDS_SQL),
    (D.preview_table, VS.PREVIEW_MEDICAL_CLAIMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_job_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=True)
