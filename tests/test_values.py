"""Values of the sampled rows, the report, the run stamps and the exposure conversion."""

from __future__ import annotations

from compare import diff, duck, rows_of_duck, rows_of_spark
from cutover.plans import batch, fields, risk, risk_sql

# The lowest rows of each differing column and of each side alone, numbered.
SAMPLED = f"""
WITH shown AS (
  SELECT column_name AS grp, run_date, risk_id, risk_dmn_cd FROM ({risk_sql.CELL_DIFFS}) UNION ALL
  SELECT status, run_date, risk_id, risk_dmn_cd FROM ({risk_sql.RISK_ALIGNMENT}) WHERE status IN ('legacy_only', 'converted_only'))
SELECT * FROM (
  SELECT grp, row_number() OVER (PARTITION BY grp ORDER BY run_date NULLS FIRST, risk_id NULLS FIRST, risk_dmn_cd NULLS FIRST) AS rank,
    run_date, risk_id, risk_dmn_cd FROM shown)
WHERE rank <= 4
"""
EXPOSURES = r"""
SELECT coalesce(trim(substring(exposure_id, 1, 12)), ''), coalesce(CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN CAST(try_cast(trim(amount) AS DECIMAL(38,2)) AS VARCHAR) END, ''), coalesce(trim(ccy), ''), run_date, 'risk_exposure', '20230101000000'
FROM exposure_extract
"""


def test_samples_are_the_lowest_rows(spark, odd):
    samples = risk.recon_samples(spark, odd, n=4)
    got = rows_of_spark(samples.select("group", "rank", "run_date", "risk_id", "risk_dmn_cd"))
    want = rows_of_duck(duck(odd), SAMPLED)
    assert want and got == want, diff(got, want)


def test_report_holds_the_values_of_its_parts(spark, odd, work):
    report = risk.recon_report(spark, odd, out=f"{work}/report-values")
    got = {(r.section, r.item, r.metric): r.value for r in report.where("section IN ('summary', 'verdict', 'columns')").collect()}
    con = duck(odd)

    def texts(section, sql):
        rows = con.execute(sql)
        names = [d[0] for d in rows.description]
        cell = lambda v: str(v).lower() if isinstance(v, bool) else None if v is None else str(v)
        return {(section, row[0], name): cell(v) for row in rows.fetchall() for name, v in zip(names[1:], row[1:])}

    want = texts("summary", risk_sql.ROW_SUMMARY) | texts("verdict", risk_sql.VERDICTS) | texts("columns", risk_sql.COLUMN_STATS)
    wrong = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert want and got.keys() == want.keys() and not wrong, list(wrong.items())[:5]


def test_run_stamps(spark, odd):
    got = rows_of_spark(fields.audit_columns(spark, odd, publn_id="20230101000000"))
    want = rows_of_duck(duck(odd), "SELECT run_date, exposure_id, run_date, '46', 'risk_exposure', '20230101000000' FROM exposure_extract")
    assert got == want, diff(got, want)


def test_exposures_convert(spark, odd):
    converted = batch.convert_risk_exposure(spark, odd, publn_id="20230101000000")
    names = {c.strip().lower(): c for c in converted.columns}
    got = rows_of_spark(converted.select(*[f"`{names[c]}`" for c in ("exposure_id", "exposure_amt", "ccy_cd", "load_dt", "target_tbl_nm", "publn_id")]))
    want = rows_of_duck(duck(odd), EXPOSURES)
    assert got == want, diff(got, want)
