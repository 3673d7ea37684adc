"""Reference SQL (DuckDB dialect) for the data-contract checks and claim-line queries."""

from cohortkit.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column,
       coalesce(sum(n) FILTER (WHERE {k} IS NULL), 0) AS n_null_keys,
       count(*) FILTER (WHERE {k} IS NOT NULL AND n >= 2) AS n_duplicate_keys,
       coalesce(sum(n) FILTER (WHERE {k} IS NOT NULL AND n >= 2), 0) AS n_rows_with_duplicate_key
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})""" for t, k in PRIMARY_KEYS.items())

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
       count(*) AS n_orphan_rows, count(DISTINCT ch.{cc}) AS n_orphan_values
FROM {c} ch WHERE ch.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{pc} = ch.{cc})"""
                                          for c, cc, p, pc in FOREIGN_KEYS)

CHECK_VALUE_RULES_SQL = """
SELECT 'member_demographics' AS table_name, 'birth_year_range' AS rule_name,
       count(*) FILTER (WHERE NOT (birth_year BETWEEN 1900 AND 2025)) AS n_violations FROM member_demographics
UNION ALL SELECT 'member_demographics', 'sex_values', count(*) FILTER (WHERE NOT (sex IN ('F', 'M')))
  FROM member_demographics
UNION ALL SELECT 'member_demographics', 'region_values',
  count(*) FILTER (WHERE NOT (region IN ('Northeast', 'Midwest', 'South', 'West'))) FROM member_demographics
UNION ALL SELECT 'enrollment', 'enroll_order', count(*) FILTER (WHERE NOT (enroll_end >= enroll_start)) FROM enrollment
UNION ALL SELECT 'enrollment', 'plan_values',
  count(*) FILTER (WHERE NOT (plan_type IN ('Commercial', 'Medicaid', 'Medicare Advantage'))) FROM enrollment
UNION ALL SELECT 'pharmacy_claims', 'days_supply_nonneg', count(*) FILTER (WHERE NOT (days_supply >= 0))
  FROM pharmacy_claims
UNION ALL SELECT 'vaccine_registry', 'dose_number_min', count(*) FILTER (WHERE NOT (dose_number >= 1))
  FROM vaccine_registry
UNION ALL SELECT 'mortality', 'death_source_values', count(*) FILTER (WHERE NOT (source IN ('NDI', 'SSA_DMF')))
  FROM mortality"""

LOAD_BASE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in REQUIRED_COLUMNS)

CURRENT_MEDICAL_CLAIMS_SQL = """
SELECT DISTINCT * FROM medical_claims m
WHERE received_at = (SELECT max(received_at) FROM medical_claims x WHERE x.claim_id = m.claim_id)"""

PREVIEW_MEDICAL_CLAIMS_SQL = "SELECT * FROM medical_claims ORDER BY claim_id, received_at LIMIT 50"

TOP_PROVIDERS_SQL = """
WITH c AS (SELECT provider_id, count(*) AS n_lines FROM medical_claims WHERE provider_id IS NOT NULL
           GROUP BY provider_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_lines DESC, provider_id) AS rank FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.provider_id, p.specialty, r.n_lines,
       r.n_lines / (SELECT count(*) FROM medical_claims)::DOUBLE AS share
FROM r LEFT JOIN (SELECT DISTINCT provider_id, specialty FROM provider) p ON p.provider_id = r.provider_id
WHERE r.rank <= 20 ORDER BY rank"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM vaccine_registry"

WEEKLY_REGISTRY_DOSES_SQL = """
SELECT source, CAST(date_trunc('week', dose_date) AS DATE) AS week_start, count(*) AS n_records,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - dose_date >= 180) AS n_late
FROM vaccine_registry GROUP BY 1, 2"""

LOAD_DELAY_QUANTILES_SQL = """
WITH d AS (
  SELECT 'medical_claims' AS table_name, CAST(received_at AS DATE) - claim_date AS delay FROM medical_claims
  UNION ALL SELECT 'pharmacy_claims', CAST(received_at AS DATE) - fill_date FROM pharmacy_claims
  UNION ALL SELECT 'vaccine_registry', CAST(received_at AS DATE) - dose_date FROM vaccine_registry),
h AS (SELECT table_name, delay, count(*) AS cnt FROM d GROUP BY 1, 2),
c AS (SELECT *, sum(cnt) OVER (PARTITION BY table_name ORDER BY delay) AS cum,
             sum(cnt) OVER (PARTITION BY table_name) AS n FROM h)
SELECT table_name, CAST(max(n) AS BIGINT) AS n_rows,
       CAST(min(delay) FILTER (WHERE cum >= 0.5 * n) AS DOUBLE) AS p50_delay,
       CAST(min(delay) FILTER (WHERE cum >= 0.9 * n) AS DOUBLE) AS p90_delay,
       CAST(min(delay) FILTER (WHERE cum >= 0.99 * n) AS DOUBLE) AS p99_delay
FROM c GROUP BY table_name"""
