"""Reference SQL for the risk_master conversion and reconciliation.

Plain DuckDB SQL over the input tables registered as views under their own
names. It states the same rules row by row (a window per key, a full join),
with none of the scale machinery, so tests can compare the Spark jobs with it
on small data. The publication stamp is fixed at 20230101000000.
"""

from __future__ import annotations

# The risk_master conversion: one row per extract row and list token.
CONVERTED_RISK_ROWS = r"""
SELECT
  coalesce(trim(substring(e.risk_id, 1, 18)), '') AS risk_id,
  coalesce(t.tok, '') AS risk_dmn_cd,
  '46' AS system_id,
  coalesce(e.run_date, '') AS load_dt,
  CASE WHEN upper(trim(e.active)) = 'YES' THEN 'Y' ELSE 'N' END AS active_ind,
  coalesce(CASE WHEN regexp_full_match(trim(e.create_time), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
    THEN CAST(try_cast(
      regexp_extract(trim(e.create_time), '^([0-9]{4})', 1) || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim(e.create_time), '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim(e.create_time), '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
      AS DATE) AS VARCHAR) END, '') AS created_dt,
  CASE WHEN regexp_full_match(trim(e.status), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(try_cast(trim(e.status) AS DECIMAL(38,10)) < 10000,
                     try_cast(trim(e.status) AS DOUBLE) < 10000)
       THEN '100' ELSE '200' END AS status_cd,
  '20230101000000' AS publn_id,
  e.run_date AS run_date
FROM risk_extract e,
     unnest(string_split(e.risk_dmn, '|')) AS t(tok)
WHERE e.risk_dmn IS NOT NULL
"""

_COMPARED = ("system_id", "load_dt", "active_ind", "created_dt", "status_cd")


def _rank_order(*traced: str) -> str:
    """Blanks first, then text with integers without leading zeros; ties by key text, then spelling."""
    values = [
        f"coalesce(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN CAST(try_cast({c} AS HUGEINT) AS VARCHAR) END, {c}, '')"
        for c in _COMPARED
    ]
    return ", ".join([*values, *[f"{c} NULLS FIRST" for c in ("risk_id", "risk_dmn_cd", *traced, *_COMPARED)]])


def _pairs(converted: str, *traced: str) -> str:
    """Both sides, ranked within (run date, key) by their compared columns, fully joined.
    ``traced`` columns of the converted side order rows that still tie, and are kept."""
    part = "PARTITION BY {date}, coalesce(risk_id, ''), coalesce(risk_dmn_cd, '')"
    rows = "coalesce(risk_id, '') AS k1, coalesce(risk_dmn_cd, '') AS k2, risk_id, risk_dmn_cd, " + ", ".join(_COMPARED)
    return (
        f"""
WITH conv AS ({converted}),
side_l AS (
  SELECT run_date, {rows}, row_number() OVER ({part.format(date="run_date")} ORDER BY {_rank_order()}) AS r
  FROM legacy_output),
side_c AS (
  SELECT load_dt AS run_date, {", ".join([rows, *traced])},
         row_number() OVER ({part.format(date="load_dt")} ORDER BY {_rank_order(*traced)}) AS r
  FROM conv),
"""
        + _JOINED.replace("/*traced*/", "".join(f"c.{t}, " for t in traced))
    )


# Pairs of ranked rows, which of their columns match, and their status.
_JOINED = r"""joined AS (
  SELECT /*traced*/coalesce(l.run_date, c.run_date) AS run_date,
         coalesce(l.k1, c.k1) AS k1, coalesce(l.k2, c.k2) AS k2,
         CASE WHEN l.r IS NOT NULL THEN l.risk_id ELSE c.risk_id END AS risk_id,
         CASE WHEN l.r IS NOT NULL THEN l.risk_dmn_cd ELSE c.risk_dmn_cd END AS risk_dmn_cd,
         coalesce(l.r, c.r) AS pair_rank,
         l.r IS NOT NULL AS in_legacy, c.r IS NOT NULL AS in_converted,
         l.system_id AS l_system_id, c.system_id AS c_system_id,
         l.load_dt AS l_load_dt, c.load_dt AS c_load_dt,
         l.active_ind AS l_active_ind, c.active_ind AS c_active_ind,
         l.created_dt AS l_created_dt, c.created_dt AS c_created_dt,
         l.status_cd AS l_status_cd, c.status_cd AS c_status_cd
  FROM side_l l FULL JOIN side_c c
    ON l.run_date = c.run_date AND l.k1 = c.k1 AND l.k2 = c.k2 AND l.r = c.r),
matched AS (
  SELECT *,
    (coalesce(l_system_id, '') = '' AND coalesce(c_system_id, '') = '') OR coalesce(l_system_id = c_system_id, false)
      OR coalesce(regexp_full_match(l_system_id, '-?[0-9]+') AND regexp_full_match(c_system_id, '-?[0-9]+')
         AND try_cast(l_system_id AS HUGEINT) = try_cast(c_system_id AS HUGEINT), false) AS m_system_id,
    (coalesce(l_load_dt, '') = '' AND coalesce(c_load_dt, '') = '') OR coalesce(l_load_dt = c_load_dt, false)
      OR coalesce(regexp_full_match(l_load_dt, '-?[0-9]+') AND regexp_full_match(c_load_dt, '-?[0-9]+')
         AND try_cast(l_load_dt AS HUGEINT) = try_cast(c_load_dt AS HUGEINT), false) AS m_load_dt,
    (coalesce(l_active_ind, '') = '' AND coalesce(c_active_ind, '') = '') OR coalesce(l_active_ind = c_active_ind, false)
      OR coalesce(regexp_full_match(l_active_ind, '-?[0-9]+') AND regexp_full_match(c_active_ind, '-?[0-9]+')
         AND try_cast(l_active_ind AS HUGEINT) = try_cast(c_active_ind AS HUGEINT), false) AS m_active_ind,
    (coalesce(l_created_dt, '') = '' AND coalesce(c_created_dt, '') = '') OR coalesce(l_created_dt = c_created_dt, false)
      OR coalesce(regexp_full_match(l_created_dt, '-?[0-9]+') AND regexp_full_match(c_created_dt, '-?[0-9]+')
         AND try_cast(l_created_dt AS HUGEINT) = try_cast(c_created_dt AS HUGEINT), false) AS m_created_dt,
    (coalesce(l_status_cd, '') = '' AND coalesce(c_status_cd, '') = '') OR coalesce(l_status_cd = c_status_cd, false)
      OR coalesce(regexp_full_match(l_status_cd, '-?[0-9]+') AND regexp_full_match(c_status_cd, '-?[0-9]+')
         AND try_cast(l_status_cd AS HUGEINT) = try_cast(c_status_cd AS HUGEINT), false) AS m_status_cd
  FROM joined)
SELECT *,
  CASE WHEN in_legacy AND in_converted THEN
         CASE WHEN m_system_id AND m_load_dt AND m_active_ind AND m_created_dt AND m_status_cd
              THEN 'equal' ELSE 'changed' END
       WHEN in_legacy THEN 'legacy_only' ELSE 'converted_only' END AS status
FROM matched
"""

# Every pair or one-sided row of the risk_master comparison.
RISK_PAIRS = _pairs(CONVERTED_RISK_ROWS)

# Per run date pairing counts, mismatches and verdict.
RECONCILE_RISK_COUNTS = (
    "WITH pairs AS ("
    + RISK_PAIRS
    + r""")
SELECT run_date,
  CAST(count(*) FILTER (WHERE status = 'equal') AS BIGINT) AS equal,
  CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
  CAST(count(*) FILTER (WHERE status = 'legacy_only') AS BIGINT) AS legacy_only,
  CAST(count(*) FILTER (WHERE status = 'converted_only') AS BIGINT) AS converted_only,
  CAST(count(*) FILTER (WHERE status IN ('legacy_only', 'converted_only')) AS BIGINT) AS mismatches,
  count(*) FILTER (WHERE status <> 'equal') = 0 AS verdict
FROM pairs GROUP BY run_date
"""
)

# Every pair or one-sided row with its rank and status.
RISK_ALIGNMENT = (
    "WITH pairs AS ("
    + RISK_PAIRS
    + r""")
SELECT run_date, risk_id, risk_dmn_cd, CAST(pair_rank AS INTEGER) AS pair_rank, status FROM pairs
"""
)


def _with_pairs(select: str) -> str:
    return "WITH pairs AS (" + RISK_PAIRS + ")\n" + select


# Legacy rows without a converted counterpart, with their values.
LEGACY_ONLY_ROWS = _with_pairs(r"""
SELECT run_date, risk_id, risk_dmn_cd, l_system_id AS system_id, l_load_dt AS load_dt,
       l_active_ind AS active_ind, l_created_dt AS created_dt, l_status_cd AS status_cd
FROM pairs WHERE status = 'legacy_only'
""")

# Converted rows without a legacy counterpart, with their values.
CONVERTED_ONLY_ROWS = _with_pairs(r"""
SELECT run_date, risk_id, risk_dmn_cd, c_system_id AS system_id, c_load_dt AS load_dt,
       c_active_ind AS active_ind, c_created_dt AS created_dt, c_status_cd AS status_cd
FROM pairs WHERE status = 'converted_only'
""")

# One-sided counts per run date and in total (run_date NULL), changed beside them.
MISMATCH_COUNTS = _with_pairs(r"""
SELECT run_date,
  CAST(count(*) FILTER (WHERE status = 'legacy_only') AS BIGINT) AS legacy_only,
  CAST(count(*) FILTER (WHERE status = 'converted_only') AS BIGINT) AS converted_only,
  CAST(count(*) FILTER (WHERE status IN ('legacy_only', 'converted_only')) AS BIGINT) AS mismatches,
  CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed
FROM pairs GROUP BY ROLLUP (run_date)
""")

# One verdict per run date (both sides have the same seven compared-or-key columns).
VERDICTS = _with_pairs(r"""
SELECT run_date, count(*) FILTER (WHERE status <> 'equal') = 0 AS verdict
FROM pairs GROUP BY run_date
""")

# Every differing cell of a changed pair.
CELL_DIFFS = _with_pairs(r"""
SELECT run_date, risk_id, risk_dmn_cd, CAST(pair_rank AS INTEGER) AS pair_rank, column_name, legacy_value, converted_value
FROM (
  SELECT run_date, risk_id, risk_dmn_cd, pair_rank, 'system_id' AS column_name, l_system_id AS legacy_value, c_system_id AS converted_value, m_system_id AS m FROM pairs WHERE status = 'changed'
  UNION ALL SELECT run_date, risk_id, risk_dmn_cd, pair_rank, 'load_dt', l_load_dt, c_load_dt, m_load_dt FROM pairs WHERE status = 'changed'
  UNION ALL SELECT run_date, risk_id, risk_dmn_cd, pair_rank, 'active_ind', l_active_ind, c_active_ind, m_active_ind FROM pairs WHERE status = 'changed'
  UNION ALL SELECT run_date, risk_id, risk_dmn_cd, pair_rank, 'created_dt', l_created_dt, c_created_dt, m_created_dt FROM pairs WHERE status = 'changed'
  UNION ALL SELECT run_date, risk_id, risk_dmn_cd, pair_rank, 'status_cd', l_status_cd, c_status_cd, m_status_cd FROM pairs WHERE status = 'changed'
) WHERE NOT m
""")

# Keys with more than one row on some side and how they paired.
DUPLICATE_KEYS = _with_pairs(r"""
SELECT run_date,
  coalesce(max(risk_id) FILTER (WHERE in_legacy), max(risk_id)) AS risk_id,
  coalesce(max(risk_dmn_cd) FILTER (WHERE in_legacy), max(risk_dmn_cd)) AS risk_dmn_cd,
  CAST(count(*) FILTER (WHERE in_legacy) AS BIGINT) AS legacy_rows,
  CAST(count(*) FILTER (WHERE in_converted) AS BIGINT) AS converted_rows,
  CAST(least(count(*) FILTER (WHERE in_legacy), count(*) FILTER (WHERE in_converted)) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE status = 'equal') AS BIGINT) AS equal_pairs,
  CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed_pairs
FROM pairs GROUP BY run_date, k1, k2
HAVING count(*) FILTER (WHERE in_legacy) > 1 OR count(*) FILTER (WHERE in_converted) > 1
""")

# Rows, columns and pairing outcome per run date.
ROW_SUMMARY = _with_pairs(r"""
SELECT run_date,
  CAST(count(*) FILTER (WHERE in_legacy) AS BIGINT) AS legacy_rows,
  CAST(count(*) FILTER (WHERE in_converted) AS BIGINT) AS converted_rows,
  7 AS legacy_columns, 7 AS converted_columns,
  CAST(count(*) FILTER (WHERE status IN ('equal', 'changed')) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE status = 'equal') AS BIGINT) AS equal,
  CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
  max(pair_rank) > 1 AS keys_repeat
FROM pairs GROUP BY run_date
""")

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _column_stat(c: str) -> str:
    return f"""
  SELECT '{c}' AS column_name,
    CAST(count(*) FILTER (WHERE NOT m_{c}) AS BIGINT) AS unequal,
    CAST(count(*) FILTER (WHERE (coalesce(l_{c}, '') = '') <> (coalesce(c_{c}, '') = '')) AS BIGINT) AS null_one_side,
    max(abs(try_cast(l_{c} AS DOUBLE) - try_cast(c_{c} AS DOUBLE))) FILTER (
      WHERE NOT m_{c} AND regexp_full_match(l_{c}, {_NUMBER}) AND regexp_full_match(c_{c}, {_NUMBER})) AS max_abs_diff
  FROM pairs WHERE in_legacy AND in_converted"""


# Per compared column over all pairs.
COLUMN_STATS = _with_pairs(
    "\nUNION ALL".join(_column_stat(c) for c in ("system_id", "load_dt", "active_ind", "created_dt", "status_cd"))
)

# Rows written per run date, then the reconciliation counts and verdict.
CONVERT_AND_RECONCILE = _with_pairs(r"""
, written AS (
  SELECT run_date, CAST(count(*) AS BIGINT) AS converted_rows FROM (""" + CONVERTED_RISK_ROWS + r""") GROUP BY run_date),
dates AS (SELECT DISTINCT run_date FROM risk_extract),
counts AS (
  SELECT run_date,
    CAST(count(*) FILTER (WHERE status = 'equal') AS BIGINT) AS equal,
    CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
    CAST(count(*) FILTER (WHERE status = 'legacy_only') AS BIGINT) AS legacy_only,
    CAST(count(*) FILTER (WHERE status = 'converted_only') AS BIGINT) AS converted_only
  FROM pairs GROUP BY run_date)
SELECT d.run_date, coalesce(w.converted_rows, 0) AS converted_rows,
  coalesce(c.equal, 0) AS equal, coalesce(c.changed, 0) AS changed,
  coalesce(c.legacy_only, 0) AS legacy_only, coalesce(c.converted_only, 0) AS converted_only,
  coalesce(c.changed, 0) + coalesce(c.legacy_only, 0) + coalesce(c.converted_only, 0) = 0 AS verdict
FROM dates d LEFT JOIN written w USING (run_date) LEFT JOIN counts c USING (run_date)
""")

# Pairing counts per run date (what the streaming reconciliation ends with).
PAIRING_COUNTS = _with_pairs(r"""
SELECT run_date,
  CAST(count(*) FILTER (WHERE status = 'equal') AS BIGINT) AS equal,
  CAST(count(*) FILTER (WHERE status = 'changed') AS BIGINT) AS changed,
  CAST(count(*) FILTER (WHERE status = 'legacy_only') AS BIGINT) AS legacy_only,
  CAST(count(*) FILTER (WHERE status = 'converted_only') AS BIGINT) AS converted_only
FROM pairs GROUP BY run_date
""")

# As the pairs, with the source values behind each converted row.
_TRACED_PAIRS = _pairs(
    CONVERTED_RISK_ROWS.replace("e.run_date AS run_date", "e.run_date AS run_date, e.active AS s_active, e.create_time AS s_created, e.status AS s_status"),
    "s_active", "s_created", "s_status",
)

# Unequal pairs per compared column and shape of the source value.
CAUSES = f"""
WITH pairs AS ({_TRACED_PAIRS}),
cells AS (
  {" UNION ALL ".join(
      f"SELECT run_date, '{c}' AS column_name, {s} AS source, NOT m_{c} AS differs FROM pairs WHERE in_legacy AND in_converted"
      for c, s in (("active_ind", "s_active"), ("created_dt", "s_created"), ("status_cd", "s_status"))
  )})
SELECT column_name, regexp_replace(source, '[0-9]', '9', 'g') AS source_shape, count(*) AS pairs,
  count(*) FILTER (WHERE differs) AS unequal, count(DISTINCT run_date) FILTER (WHERE differs) AS run_dates,
  min(source) FILTER (WHERE differs) AS example_source
FROM cells GROUP BY ALL HAVING count(*) FILTER (WHERE differs) > 0
"""

# Per run date and compared column: unequal pairs, their share, and its change since the last date with pairs.
TREND = _with_pairs(f"""
, cells AS (
  {" UNION ALL ".join(
      f"SELECT run_date, '{c}' AS column_name, count(*) FILTER (WHERE in_legacy AND in_converted) AS pairs, "
      f"count(*) FILTER (WHERE in_legacy AND in_converted AND NOT m_{c}) AS unequal FROM pairs GROUP BY run_date"
      for c in _COMPARED
  )}),
shares AS (SELECT *, unequal / nullif(pairs, 0) AS unequal_share FROM cells)
SELECT *, unequal_share - (
  SELECT max_by(e.unequal_share, e.run_date) FROM shares e
  WHERE e.column_name = s.column_name AND e.run_date < s.run_date AND e.pairs > 0) AS share_change
FROM shares s
""")

# One-sided rows by the first cause that holds, looking at all rows of the other side.
ONE_SIDED_CAUSES = _with_pairs(r"""
, sided AS (
  SELECT *, 'legacy_only' AS side, in_converted AS there FROM pairs UNION ALL
  SELECT *, 'converted_only' AS side, in_legacy AS there FROM pairs),
other AS (
  SELECT DISTINCT side, run_date, k1, k2, lower(translate(k1, ' ' || chr(9), '')) AS s1, lower(translate(k2, ' ' || chr(9), '')) AS s2
  FROM sided WHERE there),
judged AS (
  SELECT p.run_date, p.status AS side, p.risk_id, CASE
    WHEN (p.status, p.run_date, p.k1, p.k2) IN (SELECT (side, run_date, k1, k2) FROM other) THEN 'surplus'
    WHEN (p.status, p.run_date, lower(translate(p.k1, ' ' || chr(9), '')), lower(translate(p.k2, ' ' || chr(9), '')))
      IN (SELECT (side, run_date, s1, s2) FROM other) THEN 'spelling'
    WHEN (p.status, p.run_date, p.k1) IN (SELECT (side, run_date, k1) FROM other) THEN 'domain'
    WHEN (p.status, p.k1, p.k2) IN (SELECT (side, k1, k2) FROM other) THEN 'other_date'
    ELSE 'absent' END AS cause
  FROM pairs p WHERE status IN ('legacy_only', 'converted_only'))
SELECT run_date, side, cause, count(*) AS rows, min(risk_id) AS example_risk_id FROM judged GROUP BY ALL
""")

# The conversion with the first characters of the source in place of the flag and date rules.
_PREFIXED_ROWS = f"""
SELECT * REPLACE (coalesce(trim(substring(s_active, 1, 1)), '') AS active_ind, coalesce(trim(substring(s_created, 1, 10)), '') AS created_dt),
  active_ind AS was_active_ind, created_dt AS was_created_dt
FROM ({CONVERTED_RISK_ROWS.replace("e.run_date AS run_date", "e.run_date AS run_date, e.active AS s_active, e.create_time AS s_created")})
"""


def _unequal(c: str) -> str:
    return f"count(*) FILTER (WHERE in_legacy AND in_converted AND NOT m_{c})"


# What those two rules change, per run date and compared column.
PREFIX_IMPACT = f"""
WITH before_pairs AS ({RISK_PAIRS}), after_pairs AS ({_pairs(_PREFIXED_ROWS)}), changed AS ({_PREFIXED_ROWS}),
{", ".join(
    f"{name}_cells AS (" + " UNION ALL ".join(f"SELECT run_date, '{c}' AS column_name, {_unequal(c)} AS n FROM {name}_pairs GROUP BY run_date" for c in _COMPARED) + ")"
    for name in ("before", "after")
)},
altered AS ({" UNION ALL ".join(
    f"SELECT run_date, '{c}' AS column_name, count(*) AS n, "
    + (f"count(*) FILTER (WHERE {c} <> was_{c})" if c in ("active_ind", "created_dt") else "0") + " AS altered FROM changed GROUP BY run_date"
    for c in _COMPARED
)})
SELECT run_date, column_name, coalesce(a.n, 0) AS converted_rows, coalesce(a.altered, 0) AS altered, b.n AS unequal_before, f.n AS unequal_after
FROM before_cells b JOIN after_cells f USING (run_date, column_name) LEFT JOIN altered a USING (run_date, column_name)
"""
