"""Reference SQL for drafted mapping sheets: every rule on every source column, one by one."""

from __future__ import annotations

from cutover.plans.convert import RISK_EXPOSURE, RISK_MASTER, TableSpec

_RULES = {
    3: "trim({s})",
    4: "CASE WHEN upper(trim({s})) = 'YES' THEN 'Y' ELSE 'N' END",
    5: r"""CASE WHEN regexp_full_match(trim({s}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(try_cast(trim({s}) AS DECIMAL(38,10)) < 10000, try_cast(trim({s}) AS DOUBLE) < 10000) THEN '100' ELSE '200' END""",
    6: r"""CASE WHEN regexp_full_match(trim({s}), '(?s)[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?') THEN CAST(try_cast(
      regexp_extract(trim({s}), '^([0-9]{{4}})', 1) || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim({s}), '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') || '-' ||
      lpad(coalesce(nullif(regexp_extract(trim({s}), '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') AS DATE) AS VARCHAR) END""",
    7: "unnest(string_split({s}, '|'))",
    8: "trim(substring({s}, 1, (SELECT max(length({t})) FROM {legacy})))",
}
_NAMES = (
    "etl_system_generated", "hard_coded", "gen_trim", "gen_convert_flag_func", "gen_code_lookup", "gen_timestamp_date", "gen_normalize", "gen_str_prefix",
)


def _column(table: TableSpec, target: str) -> str:
    """The best rule for one legacy column."""
    stamp = {"load_dt": "run_date", "system_id": "'46'", "target_tbl_nm": f"'{table.table_nm}'"}.get(target.lower())
    tried = [f"SELECT run_date, 1 AS f, 0 AS s, {stamp} AS v FROM {table.extract}"] if stamp else []
    only = f"(SELECT CASE WHEN count(DISTINCT nullif({target}, '')) = 1 THEN max({target}) END FROM {table.legacy})"
    tried.append(f"SELECT run_date, 2, 0, {only} FROM {table.extract} WHERE {only} IS NOT NULL")
    for f, rule in _RULES.items():
        for s, source in enumerate(table.extract_columns, 1):
            value = rule.format(s=source, t=target, legacy=table.legacy)
            tried.append(f"SELECT run_date, {f}, {s}, {value} FROM {table.extract}")
    names = ", ".join(f"'{n}'" for n in _NAMES)
    sources = ", ".join(f"'{c}'" for c in table.extract_columns)
    return f"""
SELECT '{table.table_nm}' AS table_nm, '{target}' AS target_column, [{names}][f] AS transform_function,
  CASE WHEN f = 2 THEN {only} WHEN s > 0 THEN [{sources}][s] END AS source_column,
  (SELECT coalesce(max(length({target})), 0) FROM {table.legacy}) AS target_data_type_len,
  coalesce(n, 0) AS reproduced, (SELECT count(*) FROM {table.legacy}) AS legacy_rows
FROM (SELECT 1) LEFT JOIN (
  SELECT f, s, sum(least(a.n, b.n)) AS n
  FROM (SELECT run_date, f, s, coalesce(v, '') AS v, count(*) AS n FROM ({" UNION ALL ".join(tried)}) AS t(run_date, f, s, v) GROUP BY ALL) a
  JOIN (SELECT run_date, coalesce({target}, '') AS v, count(*) AS n FROM {table.legacy} GROUP BY ALL) b USING (run_date, v)
  GROUP BY f, s ORDER BY n DESC, f, s LIMIT 1) ON true"""


_TARGETS = [
    (RISK_MASTER, ("risk_id", "risk_dmn_cd", "system_id", "load_dt", "active_ind", "created_dt", "status_cd")),
    (RISK_EXPOSURE, (
        "exposure_id", "risk_id", "cpty_nm", "ccy_cd", "exposure_amt", "snap_dt", "data_dt", "load_dt", "target_tbl_nm", "src_sys_cd",
    )),
]
DRAFTED_SHEETS = " UNION ALL ".join(f"({_column(t, c)})" for t, columns in _TARGETS for c in columns)
