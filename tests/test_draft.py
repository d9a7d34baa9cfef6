"""A drafted mapping sheet converts an extract like the platform it was drafted from."""

from __future__ import annotations

import re

from cutover.plans.convert import convert
from cutover.plans.draft import _candidates, draft_mapping_sheet, draft_sheet

EXTRACT = [("20230103", "1", "yes", "a|b"), ("20230103", "2", "no", "c"), ("20230104", "3", None, None)]
LEGACY = [("20230103", "1", "a", "Y", "X", "z1"), ("20230103", "1", "b", "Y", "X", "z2"), ("20230103", "2", "c", "N", None, "z3")]


def test_rules_are_found_in_made_up_rows(spark):
    extract = spark.createDataFrame(EXTRACT, "run_date string, id string, flag string, codes string")
    legacy = spark.createDataFrame(LEGACY, "run_date string, id string, code string, flag_ind string, fixed string, unknown string")
    got = {r.target_column: tuple(r)[2:] for r in draft_sheet(extract, legacy, "t").collect()}
    assert got == {
        "id": ("gen_trim", "id", 1, 2, 3),
        "code": ("gen_normalize", "codes", 1, 3, 3),
        "flag_ind": ("gen_convert_flag_func", "flag", 1, 2, 3),
        "fixed": ("hard_coded", "X", 1, 2, 3),
        "unknown": (None, None, 2, 0, 3),
    }
    assert {r.reproduced for r in draft_sheet(extract, legacy.limit(0), "t").collect()} == {0}


def test_rules_are_compiled(spark, sf0001, capsys):
    # The JVM leaves methods of more than 8,000 bytes uncompiled, which makes them many times slower.
    extract = spark.read.parquet(f"{sf0001}/risk_extract.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else there is no code before the query runs
    try:
        _candidates(extract, "risk_master", [1, 3, 5, 8, 10, 18]).explain(mode="codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_the_conversion_reads_the_draft(spark, sf0001, work):
    draft_mapping_sheet(spark, sf0001, out=f"{work}/draft")
    sheet = spark.read.parquet(f"{work}/draft/mapping_rules.parquet")
    converted = convert(spark.read.parquet(f"{sf0001}/risk_extract.parquet"), sheet, "risk_master")
    assert {"risk_id", "risk_dmn_cd", "status_cd"} <= set(converted.columns) and converted.count() > 0
