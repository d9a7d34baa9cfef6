"""Jobs run again into the same folder, and lines that are hard to split."""

import glob

import pytest

from cutover.operators.reconcile import ReconSpec, align
from cutover.plans import risk
from cutover.plans.convert import convert, write_converted

RISK = "run_date string, risk_id string, active string, create_time string, status string, risk_dmn string"
LEGACY = "run_date string, risk_id string, risk_dmn_cd string, system_id string, load_dt string, active_ind string, created_dt string, status_cd string, publn_id string"


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """Writes a folder of tables with the given domain lists by run date."""

    def make(name, domains, legacy):
        folder = str(tmp_path / name)
        rows = [(d, "7", "YES", "2023-01-01", "5", codes) for d, codes in domains.items()]
        spark.createDataFrame(rows, RISK).write.parquet(f"{folder}/risk_extract.parquet")
        rows = [(d, "7", "45", "46", d, "Y", "2023-01-01", "100", "x") for d in legacy]
        spark.createDataFrame(rows, LEGACY).write.parquet(f"{folder}/legacy_output.parquet")
        for table in ("mapping_rules", "driver_list"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        return folder

    return make


def test_rerun_replaces_a_date_that_became_empty(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    first = tables("first", {"20230102": "45", "20230103": "45"}, ["20230102", "20230103"])
    rows = risk.convert_and_reconcile_risk(spark, first, out).collect()
    assert {(r.converted_rows, r.equal, r.verdict) for r in rows} == {(1, 1, True)}
    second = tables("second", {"20230102": "45", "20230103": None}, ["20230102"])
    rows = {r.run_date: r for r in risk.convert_and_reconcile_risk(spark, second, out).collect()}
    assert tuple(rows["20230103"])[1:] == (0, 0, 0, 0, 0, True)  # nothing on either side
    assert rows["20230102"].equal == 1
    assert risk.convert_risk_master(spark, second, f"{out}/converted").count() == 1


def test_few_files_from_many_splits(spark, sf0001, tmp_path):
    extract = spark.read.parquet(f"{sf0001}/risk_extract.parquet").repartition(16)
    write_converted(convert(extract, spark.read.parquet(f"{sf0001}/mapping_rules.parquet"), "risk_master"), str(tmp_path / "c"))
    dates = extract.select("run_date").distinct().count()
    assert len(glob.glob(f"{tmp_path}/c/*/part-*")) <= 2 * dates


def test_blank_values_pair_together(spark):
    schema = "k string, a string, b string"
    legacy = spark.createDataFrame([("1", None, "200"), ("1", "", "100")], schema)
    converted = spark.createDataFrame([("1", "", "100"), ("1", "", "200")], schema)
    aligned = align(legacy, converted, ReconSpec(keys=("k",), compare=("a", "b"), by=()))
    assert [r.status for r in aligned.collect()] == ["equal", "equal"]
