"""Landed extract files, and conversions that fail in parts. All lines are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cutover.plans import batch
from cutover.plans.convert import TABLES, TableSpec, convert_and_write, rows_per_run_date
from cutover.plans.landed import convert_files, convert_landed_files, read_quarantine
from cutover.plans.sheet import sheet_frame
from cutover.sources import landing

EXPOSURES = "exposure_id,risk_id,cpty_nm,ccy,amount,snap_dt,data_dt"


def pieces(spark, files):
    rows = [(name, chunk, n, text) for (name, chunk), texts in files.items() for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_name string, chunk_no int, line_no int, line_text string")


@pytest.fixture(scope="module")
def sheet(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/mapping_rules.parquet")


FILES = {
    ("20230103_risk_exposure_source_file_nm.csv", 0): [EXPOSURES, "E1,1,A,EUR,1.5,20230101,20230101", "", "E2,2,too few"],
    ("20230103_risk_exposure_source_file_nm.csv", 1): [
        "﻿" + "CCY,exposure_id,risk_id,cpty_nm,amount,snap_dt,data_dt\r", 'USD,E3,3," B, C ","1,250.00",20230101,20230101\r', 'USD,E4,"4,x,1,,\r',
    ],
    ("20230104_risk_exposure_source_file_nm.csv", 0): ["exposure_id,risk_id,other", "E5,5,x", "E6,6,y"],
    ("20230104_unheard_of_source_file_nm.csv", 0): ["a,b", "1,2"],
    ("20230105_risk_exposure_source_file_nm.csv", 0): [EXPOSURES],
}


def test_files_convert_and_bad_lines_are_set_aside(spark, sheet, work):
    out = f"{work}/landed-a"
    landing.land_pieces(pieces(spark, FILES), f"{out}/in")
    got = {(r.table_nm, r.run_date): tuple(r)[2:] for r in convert_files(spark, f"{out}/in", sheet, out).collect()}
    assert got == {
        ("risk_exposure", "20230103"): (2, 4, 2, 2),
        ("risk_exposure", "20230104"): (1, 2, 2, 0),
        ("risk_exposure", "20230105"): (1, 0, 0, 0),
        ("unheard_of", "20230104"): (1, 1, 1, 0),
    }
    bad = sorted((r.run_date, r.line_no, r.reason, r.line_text) for r in read_quarantine(spark, out).collect())
    assert bad == [
        ("20230103", 3, "unbalanced_quote", 'USD,E4,"4,x,1,,\r'), ("20230103", 4, "field_count", "E2,2,too few"),
        ("20230104", 2, "header", "1,2"), ("20230104", 2, "header", "E5,5,x"), ("20230104", 3, "header", "E6,6,y"),
    ]
    # A later run without the bad line replaces what was set aside for its date.
    mended = {k: v[:2] for k, v in FILES.items() if k[0].startswith("20230103_risk")}
    landing.land_pieces(pieces(spark, mended), f"{out}/again")
    assert [tuple(r) for r in convert_files(spark, f"{out}/again", sheet, out).collect()] == [("risk_exposure", "20230103", 2, 2, 0, 2)]
    assert read_quarantine(spark, out).select("run_date").distinct().collect() == [("20230104",)]


def test_row_count_law(spark, sf0001):
    for r in convert_landed_files(spark, sf0001).where("table_nm = 'risk_exposure'").collect():
        assert r.rows_written == r.data_lines - r.quarantined > 0


def broken(df, rule, context):
    """A custom rule that fails on one run date."""
    return df.withColumn(rule.target, F.when(F.col("run_date") == "bad", F.raise_error(F.lit("made to fail"))).otherwise(F.col("a")))


def own_table(spark, dates):
    sheet = sheet_frame(spark, [
        {"table_nm": "own", "rule_seq": 1, "source_column": "a", "transform_function": "custom", "target_column": "A_New"},
    ])
    extract = spark.createDataFrame([(str(k), d) for k, d in enumerate(dates)], "a string, run_date string")
    return extract, sheet, TableSpec("own", ("a",), "own_extract", custom={"a_new": broken})


def test_one_bad_date_leaves_the_others(spark, work):
    extract, sheet, table = own_table(spark, ["d1", "bad", "d2", "d2"])
    path = f"{work}/own-a"
    failed = convert_and_write(extract, sheet, table, path)
    assert list(failed) == ["bad"]
    rows = rows_per_run_date(extract, sheet, table, path, failed)
    assert sorted(map(tuple, rows.collect())) == [("bad", None), ("d1", 1), ("d2", 2)]


def test_a_table_that_fails_whole_leaves_the_others(spark, sf0001, work):
    folder = f"{work}/tables"
    extract, sheet, own = own_table(spark, ["bad", "bad"])
    extract.write.parquet(f"{folder}/own_extract.parquet")
    given = spark.read.parquet(f"{sf0001}/mapping_rules.parquet")
    given.unionByName(sheet.select(given.columns)).write.parquet(f"{folder}/mapping_rules.parquet")
    spark.createDataFrame([("own", "g"), ("risk_master", "g")], "table_nm string, grp_nm string").write.parquet(f"{folder}/driver_list.parquet")
    dates = spark.read.parquet(f"{sf0001}/risk_extract.parquet").where("run_date < '20230105'")
    dates.write.parquet(f"{folder}/risk_extract.parquet")
    spark.read.parquet(f"{sf0001}/exposure_extract.parquet").limit(0).write.parquet(f"{folder}/exposure_extract.parquet")
    rows = batch.convert_tables(spark, folder, tables=[*TABLES, own]).collect()
    state = {(r.table_nm, r.run_date): (r.status, r.reason) for r in rows}
    assert state["own", "bad"] == ("failed", "error") and state["own", "20230103"] == ("failed", "no_extract")
    assert state["risk_master", "20230103"] == ("converted", None) and state["risk_master", "bad"] == ("failed", "no_extract")
