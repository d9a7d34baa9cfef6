"""Field rules, sheet validation and the mapping plan on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cutover.functions import rules as R
from cutover.plans.convert import convert
from cutover.plans.mapping import RunContext, apply_mapping, blank_nulls
from cutover.plans.sheet import Rule, SheetError, check_rules, load_rules, sheet_frame, validate_sheets


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    return [r[0] for r in df.orderBy("id").select(expr(F.col("v"))).collect()]


def test_string_prefix_then_trim(spark):
    assert one_column(spark, ["  abcdef", "abc def", None], lambda c: R.string_prefix(c, 4)) == ["ab", "abc", None]


def test_trim_keeps_tabs(spark):
    assert one_column(spark, [" a ", "\ta ", None], R.string_trim) == ["a", "\ta", None]


def test_yes_flag(spark):
    assert one_column(spark, [" yes ", "Y", "true", "", None, "YES"], R.yes_flag) == ["Y", "N", "N", "N", "N", "Y"]


def test_threshold_code(spark):
    low = ["9999", "12.7", "1e3", "-3000000000", "-1e50", " 5 "]
    high = ["10000", "zz", None, "9,500", "N/A", "1e50", "NaN", "Infinity"]
    assert one_column(spark, low, R.threshold_code) == ["100"] * len(low)
    assert one_column(spark, high, R.threshold_code) == ["200"] * len(high)


def test_list_tokens_keep_empty_and_padding(spark):
    df = spark.createDataFrame([(1, "a|| b|"), (2, ""), (3, None)], "id int, v string")
    rows = df.select("id", F.explode(R.list_tokens(F.col("v"))).alias("t")).collect()
    assert [(r.id, r.t) for r in rows] == [(1, "a"), (1, ""), (1, " b"), (1, ""), (2, "")]


def test_timestamp_to_date(spark):
    values = ["2024-01-31T23:59:59-08:00", "2024-1-5", "2024-02-30", "20240131", "2024", " 2024-03-01 ", "junk", None]
    assert one_column(spark, values, R.timestamp_to_date) == [
        "2024-01-31", "2024-01-05", None, None, "2024-01-01", "2024-03-01", None, None,
    ]


def test_compact_date_to_iso(spark):
    values = ["20240131", "20240230", "2024131", " 20240131", "2024-01-31", None]
    assert one_column(spark, values, R.compact_date_to_iso) == ["2024-01-31", None, None, None, None, None]


SAMPLE_SHEET = [
    Rule("test_risk", 1, "risk_id", "gen_str_prefix", "risk_id", "numeric", "18"),
    Rule("test_risk", 2, "risk_dmn", "gen_normalize", "risk_dmn_cd", "char", "5"),
    Rule("test_risk", 3, "46", "hard_coded", "system id", "smallint", "5"),
    Rule("test_risk", 4, None, "etl_system_generated", "load_dt", "date", "8"),
    Rule("test_risk", 5, "active", "gen_convert_flag_func", "active_ind", "char", "1"),
    Rule("test_risk", 6, "create_time", "gen_timestamp_date", "created_dt", "date", None),
    Rule("test_risk", 7, "status", "gen_code_lookup", "status_cd", "char", "5"),
    Rule("test_risk", 8, "publn_id", "etl_system_generated", "publn_id", "numeric", "18"),
]

SAMPLE_ROWS = [
    ("20230414", "100", "YES", "2019-06-24 12:01:19.000", "5000", "45|50"),
    ("20230414", "101", "NO", "2022-06-25 12:01:19.000", "50000", "55|60"),
    ("20230414", "200", "NO", "2023-03-25 12:01:19.000", "20000", "55"),
    ("20230414", "500", "YES", "2015-03-25 12:01:19.000", "10000", "70|80"),
]


def test_sample_conversion_gives_seven_rows(spark):
    extract = spark.createDataFrame(SAMPLE_ROWS, "run_date string, risk_id string, active string, create_time string, status string, risk_dmn string")
    out = convert(extract, sheet_frame(spark, SAMPLE_SHEET), "test_risk", publn_id="20230414000000")
    assert out.columns == ["risk_id", "risk_dmn_cd", "system id", "load_dt", "active_ind", "created_dt", "status_cd", "publn_id", "run_date"]
    got = sorted(tuple(r)[:8] for r in out.collect())
    stamp = "20230414000000"
    assert got == sorted([
        ("100", "45", "46", "20230414", "Y", "2019-06-24", "100", stamp),
        ("100", "50", "46", "20230414", "Y", "2019-06-24", "100", stamp),
        ("101", "55", "46", "20230414", "N", "2022-06-25", "200", stamp),
        ("101", "60", "46", "20230414", "N", "2022-06-25", "200", stamp),
        ("200", "55", "46", "20230414", "N", "2023-03-25", "200", stamp),
        ("500", "70", "46", "20230414", "Y", "2015-03-25", "200", stamp),
        ("500", "80", "46", "20230414", "Y", "2015-03-25", "200", stamp),
    ])


def test_rule_sees_earlier_rule_and_repeated_target_keeps_first_position(spark):
    rules = [
        Rule("t", 1, "v", "gen_trim", "a"),
        Rule("t", 2, "a", "gen_convert_flag_func", "b"),
        Rule("t", 3, "v", "gen_str_prefix", "a", "char", "1"),
    ]
    df = spark.createDataFrame([(" yes ",)], "v string")
    out = apply_mapping(df, rules, RunContext("t", run_date="20240101"))
    assert out.columns == ["a", "b"]
    assert tuple(out.first()) == ("", "Y")


def test_blank_nulls_only_touches_text(spark):
    df = spark.createDataFrame([(None, None)], "s string, n int")
    assert tuple(blank_nulls(df).first()) == ("", None)


def test_sheet_errors_raise(spark):
    df = spark.createDataFrame([("x",)], "v string")
    bad_sheets = [
        [Rule("t", 1, "v", "gen_lookup_code", "a")],
        [Rule("t", 1, "v", "gen_str_prefix", "a", "char", None)],
        [Rule("t", 1, None, "etl_system_generated", "batch_id")],
        [Rule("t", 1, "v", "custom", "owner_nm")],
        [Rule("t", 1, "missing", "gen_trim", "a")],
    ]
    for sheet in bad_sheets:
        with pytest.raises(SheetError):
            check_rules(sheet_frame(spark, sheet), "t", ["v"])
    with pytest.raises(SheetError):
        check_rules(sheet_frame(spark, [Rule("t", 1, "v", "gen_trim", "a")]), "other", ["v"])
    # A valid sheet passes and its rules load in order.
    sheet = sheet_frame(spark, [Rule("t", 2, "v", "gen_trim", "b"), Rule("t", 1, "v", "gen_trim", "a")])
    check_rules(sheet, "t", df.columns)
    assert [r.target for r in load_rules(sheet, "t")] == ["a", "b"]


def test_validation_reports_every_problem(spark):
    sheet = sheet_frame(spark, [
        Rule("t", 1, "v", "Gen_Trim", "a"),
        Rule("t", 2, "v", "gen_trim", "a"),
        Rule("t", 3, None, "etl_system_generated", " Load_Dt "),
        Rule("t", 4, "v", None, "c"),
        Rule("t", 5, "w", "gen_trim", "d"),
    ])
    got = sorted(tuple(r) for r in validate_sheets(sheet, {"t": ["v"]}).collect())
    assert got == [
        ("t", 1, "fallback_copy", "warning"),
        ("t", 2, "repeated_target", "error"),
        ("t", 4, "fallback_copy", "warning"),
        ("t", 5, "missing_source_column", "error"),
    ]


def test_convert_extract_files(spark, work):
    import os

    from cutover.plans.convert import convert_extract_files

    # Made-up landed extract files in the comma-separated dialect.
    folder = os.path.join(work, "landing")
    os.makedirs(folder, exist_ok=True)
    good = os.path.join(folder, "20230414_test_risk_source_file_nm.csv")
    with open(good, "w") as f:
        f.write("risk_id,active,create_time,status,risk_dmn\n")
        for row in SAMPLE_ROWS:
            f.write(",".join(f'"{v}"' if i in (2, 3) else v for i, v in enumerate(row[1:], start=1)) + "\n")
    sheet = sheet_frame(spark, SAMPLE_SHEET)
    out = os.path.join(work, "converted_files")
    rows = convert_extract_files(spark, [good], "20230414", sheet, "test_risk", out, publn_id="20230414000000")
    assert rows.count() == 7
    assert {r["system id"] for r in rows.collect()} == {"46"}
    bad = os.path.join(folder, "20230415_test_risk_source_file_nm.csv")
    with open(bad, "w") as f:
        f.write("risk_id,active,create_time,status,risk_dmn\n1,YES,2023-04-15,5,11\n2,NO,2023-04-15\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        convert_extract_files(spark, [bad], "20230415", sheet, "test_risk", out).collect()
