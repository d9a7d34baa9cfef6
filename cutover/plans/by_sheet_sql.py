"""Reference SQL for the exposure comparison: plain DuckDB over the input tables."""

from __future__ import annotations

from cutover.plans.risk_sql import RECONCILE_RISK_COUNTS

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# The risk_exposure conversion: one row per extract row.
CONVERTED_EXPOSURES = rf"""
SELECT run_date, trim(substring(exposure_id, 1, 12)) AS exposure_id, trim(risk_id) AS risk_id, trim(cpty_nm) AS cpty_nm,
  trim(ccy) AS ccy_cd,
  CASE WHEN regexp_full_match(trim(amount), {_NUMBER}) THEN CAST(try_cast(trim(amount) AS DECIMAL(38,2)) AS VARCHAR) END AS exposure_amt,
  trim(snap_dt) AS snap_dt, trim(data_dt) AS data_dt, run_date AS load_dt, 'risk_exposure' AS target_tbl_nm, 'RSK' AS src_sys_cd
FROM exposure_extract
"""

_VALUES = ("cpty_nm", "ccy_cd", "exposure_amt", "snap_dt", "data_dt", "load_dt", "target_tbl_nm", "src_sys_cd")
# NULL as '', and integers without leading zeros, so that equal text means a match.
_PLAIN = ", ".join(
    f"coalesce(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN CAST(try_cast({c} AS HUGEINT) AS VARCHAR) END, {c}, '') AS {c}" for c in _VALUES
)


def _ranked(rows: str) -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY run_date, k1, k2 ORDER BY {", ".join(_VALUES)}) AS r FROM (
    SELECT run_date, coalesce(exposure_id, '') AS k1, coalesce(risk_id, '') AS k2, {_PLAIN} FROM ({rows}))"""


# Counts and verdict per table and run date, each table by its declared key.
RECONCILE_BY_SHEET = f"""
WITH l AS ({_ranked("SELECT * FROM legacy_exposure")}),
c AS ({_ranked(CONVERTED_EXPOSURES)}),
pairs AS (
  SELECT coalesce(l.run_date, c.run_date) AS run_date, l.r IS NULL AS no_l, c.r IS NULL AS no_c,
    {" AND ".join(f"l.{v} = c.{v}" for v in _VALUES)} AS same
  FROM l FULL JOIN c ON l.run_date = c.run_date AND l.k1 = c.k1 AND l.k2 = c.k2 AND l.r = c.r),
exposures AS (
  SELECT run_date, count(*) FILTER (WHERE same) AS equal, count(*) FILTER (WHERE NOT same) AS changed,
    count(*) FILTER (WHERE no_c) AS legacy_only, count(*) FILTER (WHERE no_l) AS converted_only
  FROM pairs GROUP BY run_date)
SELECT 'risk_exposure' AS table_nm, *, changed + legacy_only + converted_only = 0 AS verdict FROM exposures
UNION ALL
SELECT 'risk_master', * EXCLUDE (mismatches) FROM ({RECONCILE_RISK_COUNTS})
"""


def _totals(rows: str) -> str:
    return rf"""SELECT run_date, coalesce(ccy_cd, '') AS ccy_cd, count(*) AS n,
    count(*) FILTER (WHERE coalesce(regexp_full_match(exposure_amt, {_NUMBER}), false) = false) AS no_amt,
    coalesce(sum(CASE WHEN regexp_full_match(exposure_amt, {_NUMBER}) THEN try_cast(exposure_amt AS DECIMAL(28,2)) END), 0) AS total
  FROM ({rows}) GROUP BY ALL"""


# Rows and amounts of both sides per run date and currency.
EXPOSURE_CONTROL_TOTALS = f"""
WITH l AS ({_totals("SELECT * FROM legacy_exposure")}), c AS ({_totals(CONVERTED_EXPOSURES)})
SELECT run_date, ccy_cd, coalesce(l.n, 0) AS legacy_rows, coalesce(c.n, 0) AS converted_rows,
  coalesce(l.no_amt, 0) AS legacy_no_amt, coalesce(c.no_amt, 0) AS converted_no_amt,
  coalesce(l.total, 0) AS legacy_total, coalesce(c.total, 0) AS converted_total,
  coalesce(c.total, 0) - coalesce(l.total, 0) AS difference
FROM l FULL JOIN c USING (run_date, ccy_cd)
"""
