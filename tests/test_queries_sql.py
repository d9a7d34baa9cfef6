"""Each job whose result is exactly stated, against its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from cutover.plans import  fields
from cutover.plans import  risk, risk_sql


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_conversion_matches_sql(spark, sf001, con):
    got = rows_of_spark(risk.convert_risk_master(spark, sf001, publn_id="20230101000000"))
    want = rows_of_duck(con, "SELECT * EXCLUDE (run_date) FROM (" + risk_sql.CONVERTED_RISK_ROWS + ")")
    assert got == want, diff(got, want)


def test_applied_sheet_matches_sql(spark, sf001, con):
    got = rows_of_spark(fields.blank_sheet_nulls(spark, sf001, publn_id="20230101000000"))
    want = rows_of_duck(con, "SELECT * EXCLUDE (run_date) FROM (" + risk_sql.CONVERTED_RISK_ROWS + ")")
    assert got == want, diff(got, want)
