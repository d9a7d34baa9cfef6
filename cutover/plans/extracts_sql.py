"""Reference SQL for the extract profiling jobs.

Plain DuckDB SQL over the input tables registered as views under their own
names; tests compare the Spark jobs with it on small data.
"""

from __future__ import annotations

# Every column of both extracts as (table, column, value) rows.
_EXTRACT_VALUES = r"""
  SELECT 'risk_extract' AS table_name, column_name, value
  FROM risk_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (run_date, risk_id, active, create_time, status, risk_dmn))
  UNION ALL
  SELECT 'exposure_extract', column_name, value
  FROM exposure_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (run_date, exposure_id, risk_id, cpty_nm, ccy, amount, snap_dt, data_dt))
"""

# Nulls, blanks, exact distinct values and longest value per extract column.
EXTRACT_COLUMN_PROFILE = (
    "WITH v AS (" + _EXTRACT_VALUES + r""")
SELECT table_name, column_name,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS BIGINT) AS blanks,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CAST(max(length(value)) AS INTEGER) AS max_chars
FROM v GROUP BY table_name, column_name
"""
)

# risk_extract rows sent more than once, with their number of copies.
REPEATED_EXTRACT_LINES = r"""
SELECT run_date, risk_id, active, create_time, status, risk_dmn, CAST(count(*) AS BIGINT) AS copies
FROM risk_extract
GROUP BY run_date, risk_id, active, create_time, status, risk_dmn
HAVING count(*) >= 2
"""

# The exposure extract's compact dates as ISO dates.
COMPACT_DATES_TO_ISO = r"""
SELECT run_date, exposure_id,
  CASE WHEN regexp_full_match(snap_dt, '[0-9]{8}') THEN strftime(try_strptime(snap_dt, '%Y%m%d'), '%Y-%m-%d') END AS snap_iso,
  CASE WHEN regexp_full_match(data_dt, '[0-9]{8}') THEN strftime(try_strptime(data_dt, '%Y%m%d'), '%Y-%m-%d') END AS data_iso
FROM exposure_extract
"""

# Present source values and the ones each risk_master rule could not convert.
RULE_NULL_YIELD = r"""
WITH x AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(create_time), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
      THEN try_cast(
        regexp_extract(trim(create_time), '^([0-9]{4})', 1) || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
        AS DATE) END AS created
  FROM risk_extract)
SELECT 'risk_id' AS target_column,
  CAST(count(*) FILTER (WHERE risk_id IS NOT NULL AND trim(risk_id) <> '') AS BIGINT) AS present,
  CAST(0 AS BIGINT) AS unconverted FROM x
UNION ALL
SELECT 'active_ind',
  CAST(count(*) FILTER (WHERE active IS NOT NULL AND trim(active) <> '') AS BIGINT),
  CAST(count(*) FILTER (WHERE active IS NOT NULL AND trim(active) <> ''
    AND upper(trim(active)) NOT IN ('YES', 'Y', 'TRUE', 'NO', 'N', 'FALSE')) AS BIGINT) FROM x
UNION ALL
SELECT 'created_dt',
  CAST(count(*) FILTER (WHERE create_time IS NOT NULL AND trim(create_time) <> '') AS BIGINT),
  CAST(count(*) FILTER (WHERE create_time IS NOT NULL AND trim(create_time) <> '' AND created IS NULL) AS BIGINT) FROM x
UNION ALL
SELECT 'status_cd',
  CAST(count(*) FILTER (WHERE status IS NOT NULL AND trim(status) <> '') AS BIGINT),
  CAST(count(*) FILTER (WHERE status IS NOT NULL AND trim(status) <> ''
    AND NOT regexp_full_match(trim(status), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) FROM x
"""

# Per run date: rows, rows created after the run date, rows without a creation date.
LATE_EXTRACT_ROWS = r"""
WITH x AS (
  SELECT run_date,
    CASE WHEN regexp_full_match(trim(create_time), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
      THEN try_cast(
        regexp_extract(trim(create_time), '^([0-9]{4})', 1) || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
        lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
        AS DATE) END AS created,
    CASE WHEN regexp_full_match(run_date, '[0-9]{8}') THEN CAST(try_strptime(run_date, '%Y%m%d') AS DATE) END AS run
  FROM risk_extract)
SELECT run_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE created > run) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE created IS NULL) AS BIGINT) AS undated_rows
FROM x GROUP BY run_date
"""

# Per run date: exposure rows and those whose parent risk is not in that day's extract.
ORPHAN_EXPOSURES = r"""
WITH r AS (SELECT DISTINCT run_date, trim(risk_id) AS id FROM risk_extract WHERE risk_id IS NOT NULL)
SELECT e.run_date, CAST(count(*) AS BIGINT) AS exposure_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM r WHERE r.run_date = e.run_date AND r.id = trim(e.risk_id))) AS BIGINT) AS orphan_rows
FROM exposure_extract e GROUP BY e.run_date
"""
