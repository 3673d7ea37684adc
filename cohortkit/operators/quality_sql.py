"""Reference SQL (DuckDB dialect) for the registry QC queries."""

PRODUCT_OF_CVX = "CASE cvx_code WHEN 62 THEN 'HPV4' WHEN 165 THEN 'HPV9' WHEN 118 THEN 'HPV2' END"
PRODUCT_OF_CPT = "CASE proc_code WHEN '90649' THEN 'HPV4' WHEN '90651' THEN 'HPV9' WHEN '90650' THEN 'HPV2' END"

RECON_CTES = f"""
WITH reg AS (SELECT *, {PRODUCT_OF_CVX} AS reg_product FROM vaccine_registry),
pairs AS (SELECT DISTINCT member_id, {PRODUCT_OF_CPT} AS product FROM medical_claims
          WHERE proc_code IN ('90649', '90651', '90650')),
checked AS (
  SELECT r.registry_id, r.member_id, r.dose_date, r.cvx_code, r.dose_number, r.source, r.received_at,
         r.reg_product, a.available_from, a.available_to,
         CASE WHEN a.cvx_code IS NULL THEN NULL
              ELSE r.dose_date < a.available_from OR (a.available_to IS NOT NULL AND r.dose_date > a.available_to)
         END AS avail_violation,
         p.member_id IS NULL AS cross_discordant
  FROM reg r
  LEFT JOIN product_availability a ON a.cvx_code = r.cvx_code
  LEFT JOIN pairs p ON p.member_id = r.member_id AND p.product = r.reg_product),
recon AS (
  SELECT *, CASE WHEN avail_violation IS NULL THEN true ELSE avail_violation OR cross_discordant END AS flagged,
         CASE WHEN avail_violation IS NULL THEN NULL
              WHEN avail_violation AND cross_discordant THEN 'availability+cross-source'
              WHEN avail_violation THEN 'availability'
              WHEN cross_discordant THEN 'cross-source' END AS reason
  FROM checked)"""

MAP_PRODUCT_CODES_SQL = f"SELECT registry_id, member_id, cvx_code, {PRODUCT_OF_CVX} AS reg_product FROM vaccine_registry"
AVAILABILITY_CHECK_SQL = RECON_CTES + """
SELECT registry_id, member_id, dose_date, cvx_code, available_from, available_to, avail_violation FROM recon"""
CROSS_SOURCE_CHECK_SQL = RECON_CTES + "\nSELECT registry_id, member_id, reg_product, cross_discordant FROM recon"
RECONCILED_REGISTRY_SQL = RECON_CTES + "\nSELECT * FROM recon"
QC_SUMMARY_SQL = RECON_CTES + """
SELECT count(*) AS n_records_total, count(*) FILTER (WHERE flagged) AS n_records_flagged,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE flagged) / count(*) END AS pct_records,
       count(DISTINCT member_id) AS n_members_total,
       count(DISTINCT member_id) FILTER (WHERE flagged) AS n_members_flagged,
       CASE WHEN count(DISTINCT member_id) = 0 THEN NULL
            ELSE 100.0 * count(DISTINCT member_id) FILTER (WHERE flagged) / count(DISTINCT member_id) END
         AS pct_members,
       coalesce(array_to_string(list_sort(list(DISTINCT source) FILTER (WHERE flagged)), ', '), '')
         AS affected_sources
FROM recon"""
QC_BREAKDOWN_SQL = RECON_CTES + """
SELECT 'source' AS dimension, source AS value, count(*) AS n_records FROM recon
WHERE flagged AND source IS NOT NULL GROUP BY source
UNION ALL
SELECT 'reason', reason, count(*) FROM recon WHERE flagged AND reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'product', reg_product, count(*) FROM recon WHERE flagged AND reg_product IS NOT NULL GROUP BY reg_product"""
FLAGGED_RECORDS_SQL = RECON_CTES + """
SELECT registry_id, member_id, dose_date, cvx_code, reg_product, source, reason FROM recon WHERE flagged
ORDER BY registry_id"""
DOSES_BY_YEAR_SQL = f"""
SELECT CAST(year(dose_date) AS INTEGER) AS year, {PRODUCT_OF_CVX} AS product, count(*) AS n_doses
FROM vaccine_registry WHERE {PRODUCT_OF_CVX} IS NOT NULL GROUP BY 1, 2"""
LATE_REGISTRY_RECORDS_SQL = """
WITH d AS (SELECT source, member_id, CAST(CAST(received_at AS DATE) - dose_date AS INTEGER) AS delay
           FROM vaccine_registry)
SELECT source, CASE WHEN delay < 7 THEN 'same week' WHEN delay < 30 THEN 'within 30 days'
                    WHEN delay < 180 THEN 'within 180 days' ELSE 'backfill' END AS band,
       count(*) AS n_records, count(DISTINCT member_id) AS n_members, max(delay) AS max_delay_days
FROM d GROUP BY 1, 2"""
EXPAND_DOSE_SCHEDULE_SQL = """
WITH starts AS (SELECT member_id, min(dose_date) AS start,
                       CASE WHEN count(DISTINCT dose_date) >= 3 THEN 3 ELSE 2 END AS n_doses
                FROM vaccine_registry GROUP BY member_id),
sched AS (SELECT 2 AS n_doses, 1 AS dose_number, 0 AS offs UNION ALL SELECT 2, 2, 180
          UNION ALL SELECT 3, 1, 0 UNION ALL SELECT 3, 2, 60 UNION ALL SELECT 3, 3, 180)
SELECT s.member_id, CAST(c.dose_number AS INTEGER) AS dose_number, s.start + c.offs AS dose_date
FROM starts s JOIN sched c ON c.n_doses = s.n_doses WHERE s.start + c.offs <= DATE '2023-12-31'"""
INJECT_MISCODING_SQL = """
WITH rows AS (SELECT DISTINCT * FROM vaccine_registry),
elig AS (SELECT registry_id, md5('20260528:' || registry_id) AS h FROM rows
         WHERE source = 'WESTIIS' AND dose_date < DATE '2014-12-10' AND cvx_code IN (62, 118)),
k AS (SELECT least(CAST(round_even(0.03 * (SELECT count(*) FROM rows), 0) AS BIGINT), (SELECT count(*) FROM elig))
      AS k),
chosen AS (SELECT registry_id FROM (SELECT registry_id, row_number() OVER (ORDER BY h, registry_id) AS rn FROM elig)
           WHERE rn <= (SELECT k FROM k))
SELECT r.registry_id, r.member_id, r.dose_date,
       CASE WHEN c.registry_id IS NOT NULL THEN 165 ELSE r.cvx_code END AS cvx_code,
       r.dose_number, r.source, r.received_at, c.registry_id IS NOT NULL AS planted
FROM rows r LEFT JOIN chosen c ON c.registry_id = r.registry_id"""
ASSIGN_IDS_SQL = """
SELECT registry_id, received_at,
       'VR' || lpad(CAST(rn AS VARCHAR), CAST(greatest(8, length(CAST(rn AS VARCHAR))) AS INTEGER), '0') AS new_id
FROM (SELECT *, row_number() OVER (ORDER BY member_id, dose_date, registry_id, received_at) AS rn
      FROM (SELECT DISTINCT * FROM vaccine_registry))"""
