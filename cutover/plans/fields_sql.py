"""Reference SQL for the single-step jobs: each field rule over a whole extract.

Plain DuckDB SQL over the input tables registered as views under their own
names; tests compare the Spark jobs with it on small data.
"""

from __future__ import annotations

# First 18 characters of every risk id, then trimmed.
RISK_ID_PREFIX = r"""
SELECT run_date, risk_id, trim(substring(risk_id, 1, 18)) AS value FROM risk_extract
"""

# Counterparty names without surrounding spaces.
TRIMMED_NAMES = r"""
SELECT run_date, exposure_id, cpty_nm, trim(cpty_nm) AS value FROM exposure_extract
"""

# Free-text active flags as Y or N.
ACTIVE_FLAGS = r"""
SELECT run_date, risk_id, active, CASE WHEN upper(trim(active)) = 'YES' THEN 'Y' ELSE 'N' END AS value FROM risk_extract
"""

# Status amounts as the low or high code.
STATUS_CODES = r"""
SELECT run_date, risk_id, status,
  CASE WHEN regexp_full_match(trim(status), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(try_cast(trim(status) AS DECIMAL(38,10)) < 10000, try_cast(trim(status) AS DOUBLE) < 10000)
       THEN '100' ELSE '200' END AS value
FROM risk_extract
"""

# One row per domain list token.
DOMAIN_TOKENS = r"""
SELECT e.run_date, e.risk_id, t.tok AS value
FROM risk_extract e, unnest(string_split(e.risk_dmn, '|')) AS t(tok)
WHERE e.risk_dmn IS NOT NULL
"""

# Creation stamps as yyyy-MM-dd text.
CREATION_DATES = r"""
SELECT run_date, risk_id, create_time,
  CASE WHEN regexp_full_match(trim(create_time), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
    THEN CAST(try_cast(
      regexp_extract(trim(create_time), '^([0-9]{4})', 1) || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim(create_time), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
      AS DATE) AS VARCHAR) END AS value
FROM risk_extract
"""

# The risk_master sheet's hard-coded value on every risk row.
HARD_CODED_VALUES = r"""
SELECT run_date, risk_id, '46' AS system_id FROM risk_extract
"""

# Currencies copied through trimmed.
TRIMMED_CURRENCIES = r"""
SELECT run_date, exposure_id, ccy, trim(ccy) AS value FROM exposure_extract
"""

# Exposure amounts as two-place decimal text.
EXPOSURE_AMOUNTS = r"""
SELECT run_date, exposure_id, amount,
  CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(try_cast(trim(amount) AS DECIMAL(38,2)) AS VARCHAR) END AS exposure_amt
FROM exposure_extract
"""

# The legacy output without its publication stamp.
LEGACY_WITHOUT_STAMP = r"""
SELECT * EXCLUDE (publn_id) FROM legacy_output
"""
