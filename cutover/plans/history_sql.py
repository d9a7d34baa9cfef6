"""Reference SQL for the history of converted risks."""

from __future__ import annotations

from cutover.plans.risk_sql import CONVERTED_RISK_ROWS

# Dates are numbered; a version's stretch is a run of successive numbers.
RISK_PERIODS = f"""
WITH dates AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM (SELECT DISTINCT run_date FROM risk_extract)),
versions AS (SELECT DISTINCT risk_id, risk_dmn_cd, active_ind, created_dt, status_cd, run_date FROM ({CONVERTED_RISK_ROWS})),
runs AS (
  SELECT v.*, n - row_number() OVER (PARTITION BY risk_id, risk_dmn_cd, active_ind, created_dt, status_cd ORDER BY n) AS run
  FROM versions v JOIN dates USING (run_date))
SELECT risk_id, risk_dmn_cd, active_ind, created_dt, status_cd, min(run_date) AS valid_from, max(run_date) AS valid_to,
  max(run_date) = (SELECT max(run_date) FROM dates) AS is_current
FROM runs GROUP BY risk_id, risk_dmn_cd, active_ind, created_dt, status_cd, run
"""
