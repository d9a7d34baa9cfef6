"""Reference SQL for the batch-level jobs.

Plain DuckDB SQL over the input tables registered as views under their own
names; tests compare the Spark jobs with it on small data.
"""

from __future__ import annotations

from cutover.plans.risk_sql import CONVERTED_RISK_ROWS

# Every problem of every sheet rule.
SHEET_PROBLEMS = r"""
WITH r AS (
  SELECT table_nm, rule_seq, trim(source_colum) AS src, coalesce(trim(transform_function), '') AS fn,
         trim(target_column) AS tgt, trim(target_data_type_len) AS len
  FROM mapping_rules QUALIFY row_number() OVER (PARTITION BY table_nm, rule_seq) = 1),
cols(x_table, x_col) AS (VALUES
  ('risk_master', 'risk_id'), ('risk_master', 'active'), ('risk_master', 'create_time'),
  ('risk_master', 'status'), ('risk_master', 'risk_dmn'),
  ('risk_exposure', 'exposure_id'), ('risk_exposure', 'risk_id'), ('risk_exposure', 'cpty_nm'),
  ('risk_exposure', 'ccy'), ('risk_exposure', 'amount'), ('risk_exposure', 'snap_dt'), ('risk_exposure', 'data_dt')),
x AS (
  SELECT r.*,
    row_number() OVER (PARTITION BY table_nm, tgt ORDER BY rule_seq) AS write_no,
    starts_with(fn, 'gen_') AS is_gen,
    fn IN ('gen_str_prefix', 'gen_trim', 'gen_convert_flag_func', 'gen_code_lookup', 'gen_normalize', 'gen_timestamp_date') AS is_known,
    NOT starts_with(fn, 'gen_') AND fn NOT IN ('hard_coded', 'etl_system_generated', 'custom') AS is_fallback
  FROM r)
SELECT table_nm, rule_seq, 'unknown_gen_function' AS problem, 'error' AS severity FROM x WHERE is_gen AND NOT is_known
UNION ALL SELECT table_nm, rule_seq, 'missing_length', 'error' FROM x
  WHERE fn = 'gen_str_prefix' AND NOT coalesce(regexp_full_match(len, '-?[0-9]+'), false)
UNION ALL SELECT table_nm, rule_seq, 'unknown_audit_column', 'error' FROM x
  WHERE fn = 'etl_system_generated' AND NOT coalesce(lower(tgt) IN ('load_dt', 'system_id', 'target_tbl_nm', 'publn_id'), false)
UNION ALL SELECT table_nm, rule_seq, 'unregistered_custom', 'error' FROM x
  WHERE fn = 'custom' AND NOT (table_nm = 'risk_exposure' AND coalesce(lower(tgt), '') = 'exposure_amt')
UNION ALL SELECT table_nm, rule_seq, 'missing_source_column', 'error' FROM x
  WHERE (is_known OR fn = 'custom' OR is_fallback) AND table_nm IN ('risk_master', 'risk_exposure')
    AND NOT EXISTS (SELECT 1 FROM cols WHERE cols.x_table = x.table_nm AND cols.x_col = x.src)
UNION ALL SELECT table_nm, rule_seq, 'repeated_target', 'error' FROM x WHERE write_no > 1
UNION ALL SELECT table_nm, rule_seq, 'fallback_copy', 'warning' FROM x WHERE is_fallback
"""

# Each sheet's distinct targets in first-seen order with their last declared type.
TARGET_LAYOUT = r"""
WITH r AS (SELECT * FROM mapping_rules QUALIFY row_number() OVER (PARTITION BY table_nm, rule_seq) = 1),
t AS (
  SELECT table_nm, target_column, min(rule_seq) AS first_seq,
    arg_max(struct_pack(t := target_data_type, l := target_data_type_len), rule_seq) AS last,
    count(*) AS rule_count
  FROM r GROUP BY table_nm, target_column)
SELECT table_nm,
  CAST(row_number() OVER (PARTITION BY table_nm ORDER BY first_seq) AS INTEGER) AS position,
  target_column, last.t AS target_data_type,
  CASE WHEN trim(last.l) <> '' THEN last.l END AS target_data_type_len,
  CAST(rule_count AS BIGINT) AS rule_count
FROM t
"""

# Per driver-list table and run date: conversion status and rows written.
CONVERT_TABLES = (
    r"""
WITH dates AS (SELECT run_date FROM risk_extract UNION SELECT run_date FROM exposure_extract),
problems AS ("""
    + SHEET_PROBLEMS
    + r"""),
tables AS (SELECT DISTINCT table_nm FROM driver_list),
sheets AS (SELECT DISTINCT table_nm FROM mapping_rules),
invalid AS (SELECT DISTINCT table_nm FROM problems WHERE severity = 'error'),
present AS (
  SELECT DISTINCT 'risk_master' AS table_nm, run_date FROM risk_extract
  UNION SELECT DISTINCT 'risk_exposure', run_date FROM exposure_extract),
written AS (
  SELECT 'risk_master' AS table_nm, run_date, count(*) AS n FROM ("""
    + CONVERTED_RISK_ROWS
    + r""") GROUP BY run_date
  UNION ALL SELECT 'risk_exposure', run_date, count(*) FROM exposure_extract GROUP BY run_date),
s AS (
  SELECT t.table_nm, d.run_date,
    CASE WHEN sh.table_nm IS NULL THEN 'no_sheet'
         WHEN i.table_nm IS NOT NULL THEN 'invalid_sheet'
         WHEN p.run_date IS NULL THEN 'no_extract' END AS reason,
    w.n
  FROM tables t CROSS JOIN dates d
  LEFT JOIN sheets sh ON sh.table_nm = t.table_nm
  LEFT JOIN invalid i ON i.table_nm = t.table_nm
  LEFT JOIN present p ON p.table_nm = t.table_nm AND p.run_date = d.run_date
  LEFT JOIN written w ON w.table_nm = t.table_nm AND w.run_date = d.run_date)
SELECT table_nm, run_date,
  CASE WHEN reason IS NULL THEN 'converted' ELSE 'failed' END AS status, reason,
  CASE WHEN reason IS NULL THEN CAST(coalesce(n, 0) AS BIGINT) END AS rows_written
FROM s
"""
)

# Converted risk rows against the sheet's declared types and lengths.
TARGET_TYPE_CHECK = (
    "WITH conv AS ("
    + CONVERTED_RISK_ROWS
    + r"""),
layout AS (SELECT * FROM ("""
    + TARGET_LAYOUT
    + r""") WHERE table_nm = 'risk_master'),
v AS (
  SELECT target_column, value FROM (
    SELECT risk_id, risk_dmn_cd, system_id, load_dt, active_ind, created_dt, status_cd, publn_id FROM conv)
  UNPIVOT INCLUDE NULLS (value FOR target_column IN (risk_id, risk_dmn_cd, system_id, load_dt, active_ind, created_dt, status_cd, publn_id))),
f AS (
  SELECT l.target_column, l.target_data_type, l.target_data_type_len, v.value,
    coalesce(v.value, '') = '' AS blank,
    CASE lower(trim(l.target_data_type))
      WHEN 'numeric' THEN regexp_full_match(v.value,
        '-?[0-9]' || CASE WHEN l.target_data_type_len IS NULL THEN '+' ELSE '{1,' || trim(l.target_data_type_len) || '}' END)
      WHEN 'smallint' THEN regexp_full_match(v.value, '-?[0-9]+') AND coalesce(try_cast(v.value AS INTEGER) BETWEEN -32768 AND 32767, false)
      WHEN 'char' THEN l.target_data_type_len IS NULL OR length(v.value) <= CAST(trim(l.target_data_type_len) AS INTEGER)
      WHEN 'varchar' THEN l.target_data_type_len IS NULL OR length(v.value) <= CAST(trim(l.target_data_type_len) AS INTEGER)
      WHEN 'date' THEN CASE WHEN trim(l.target_data_type_len) = '8'
        THEN regexp_full_match(v.value, '[0-9]{8}') AND try_strptime(v.value, '%Y%m%d') IS NOT NULL
        ELSE regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v.value AS DATE) IS NOT NULL END
      ELSE true END AS fits
  FROM v JOIN layout l ON l.target_column = v.target_column)
SELECT target_column, target_data_type, target_data_type_len,
  CAST(count(*) AS BIGINT) AS rows_checked,
  CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE NOT blank AND NOT coalesce(fits, false)) AS BIGINT) AS bad,
  min(value) FILTER (WHERE NOT blank AND NOT coalesce(fits, false)) AS example_bad
FROM f GROUP BY target_column, target_data_type, target_data_type_len
"""
)

# Converted risk domain codes through the code map as of each load date.
DOMAIN_CODES_AS_OF = (
    "WITH conv AS ("
    + CONVERTED_RISK_ROWS
    + r"""),
cm AS (
  SELECT DISTINCT upper(trim(src_value)) AS k, eff_from_dt, tgt_code
  FROM code_map WHERE code_set = 'RISK_DMN' AND src_value IS NOT NULL)
SELECT c.risk_id, c.risk_dmn_cd, c.load_dt,
  coalesce((SELECT tgt_code FROM cm
            WHERE cm.k = upper(trim(c.risk_dmn_cd)) AND cm.eff_from_dt <= c.load_dt
            ORDER BY cm.eff_from_dt DESC, cm.tgt_code LIMIT 1), 'UNKNOWN') AS dmn_code
FROM conv c
"""
)

# Per run date, table and stage: attempts, final status, failures, seconds and rows.
RUN_STATUS = r"""
WITH l AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, table_nm, stage ORDER BY attempt DESC, started_at DESC) AS rn
  FROM l)
SELECT run_date, table_nm, stage,
  CAST(count(*) AS BIGINT) AS attempts,
  max(status) FILTER (WHERE rn = 1) AS final_status,
  CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failures,
  CAST(coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) // 1000000) FILTER (WHERE ended_at IS NOT NULL), 0) AS BIGINT) AS seconds,
  CAST(max(rows_out) FILTER (WHERE rn = 1) AS BIGINT) AS rows_out
FROM r GROUP BY run_date, table_nm, stage
"""

# Table runs to redo after a stop.
RUNS_TO_REDO = r"""
WITH l AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
latest AS (
  SELECT * FROM l WHERE table_nm IN (SELECT table_nm FROM driver_list)
  QUALIFY row_number() OVER (PARTITION BY run_date, table_nm, stage ORDER BY attempt DESC, started_at DESC) = 1)
SELECT run_date, table_nm, stage, attempt AS last_attempt, status AS last_status, started_at AS last_started_at
FROM latest WHERE status <> 'SUCCESS'
UNION ALL
SELECT c.run_date, c.table_nm, 'reconcile', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP)
FROM latest c
WHERE c.table_nm = 'risk_master' AND c.stage = 'convert' AND c.status = 'SUCCESS'
  AND NOT EXISTS (SELECT 1 FROM latest r WHERE r.run_date = c.run_date AND r.table_nm = c.table_nm AND r.stage = 'reconcile')
"""

# Domain lookup keys that hold several codes on one effective date.
LOOKUP_CONFLICTS = r"""
SELECT upper(trim(src_value)) AS lookup_key, eff_from_dt, min(tgt_code) AS tgt_code,
  CAST(count(DISTINCT tgt_code) AS BIGINT) AS codes, list_sort(list(DISTINCT tgt_code)) AS all_codes
FROM code_map WHERE code_set = 'RISK_DMN' AND src_value IS NOT NULL
GROUP BY upper(trim(src_value)), eff_from_dt
HAVING count(DISTINCT tgt_code) > 1
"""
