"""Jobs without one exact SQL statement: laws, bounds, round trips and brute force."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from compare import duck
from cutover.operators import upsert as up
from cutover.plans import batch, risk, risk_sql
from cutover.plans.convert import RUN_DATE

STAMP = "20230101000000"


def brute_type(values) -> str:
    present = [v for v in values if v is not None and v != ""]
    if not present:
        return "string"
    if all(re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    return "string"


def test_write_delimited_job_round_trip(spark, sf0001, work):
    out = batch.write_delimited(spark, sf0001, out=f"{work}/wd")
    conv = risk.risk_conversion(spark, sf0001).drop(RUN_DATE)
    assert out.columns == conv.columns
    a = out.drop("publn_id")
    b = conv.drop("publn_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_key_overlap_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = con.execute(
        "WITH conv AS (" + risk_sql.CONVERTED_RISK_ROWS + "), "
        "l AS (SELECT DISTINCT run_date, coalesce(risk_id, '') a, coalesce(risk_dmn_cd, '') b FROM legacy_output), "
        "c AS (SELECT DISTINCT load_dt AS run_date, coalesce(risk_id, '') a, coalesce(risk_dmn_cd, '') b FROM conv) "
        "SELECT coalesce(l.run_date, c.run_date), count(DISTINCT (l.a, l.b)) FILTER (WHERE l.a IS NOT NULL), "
        "count(DISTINCT (c.a, c.b)) FILTER (WHERE c.a IS NOT NULL), count(*) FILTER (WHERE l.a IS NOT NULL AND c.a IS NOT NULL) "
        "FROM l FULL JOIN c ON l.run_date = c.run_date AND l.a = c.a AND l.b = c.b GROUP BY 1"
    ).fetchall()
    got = {r.run_date: r for r in batch.approx_key_overlap(spark, sf001).collect()}
    assert len(got) == len(exact)
    for date, lk, ck, sk in exact:
        bound = 0.05 * max(lk, ck)
        r = got[date]
        assert abs(r.legacy_keys - lk) <= bound and abs(r.converted_keys - ck) <= bound
        assert abs(r.shared_keys - sk) <= bound


def test_upsert_laws(spark, sf0001, work):
    rows = risk.risk_conversion(spark, sf0001, publn_id=STAMP).select(
        "risk_id", "risk_dmn_cd", "load_dt", "active_ind", "created_dt", "status_cd"
    )
    keys, attrs = ["risk_id", "risk_dmn_cd"], ["active_ind", "created_dt", "status_cd"]
    at_once = up.merge_into(spark, f"{work}/current_all", rows, keys, "load_dt", attrs)
    dates = sorted(r[0] for r in rows.select("load_dt").distinct().collect())
    target = f"{work}/current_steps"
    for d in dates[:3]:
        up.merge_into(spark, target, rows.where(F.col("load_dt") == d), keys, "load_dt", attrs)
    up.merge_into(spark, target, rows.where(F.col("load_dt") > dates[2]), keys, "load_dt", attrs)
    # Re-applying a date changes nothing.
    steps = up.merge_into(spark, target, rows.where(F.col("load_dt") == dates[-1]), keys, "load_dt", attrs)
    assert sorted(map(tuple, at_once.collect()), key=repr) == sorted(map(tuple, steps.collect()), key=repr)
    pdf = rows.toPandas()
    last = pdf.groupby(keys)["load_dt"].max().rename("last").reset_index()
    on_last = pdf.merge(last, on=keys)
    on_last = on_last[on_last.load_dt == on_last["last"]].groupby(keys).size()
    got = at_once.toPandas().set_index(keys)
    assert len(got) == len(last)
    assert (got["rows_on_last"].sort_index() == on_last.sort_index()).all()


def test_merge_rewrites_only_touched_buckets(spark, work):
    target, schema = f"{work}/buckets", "k long, load_dt string, v string"
    rows = spark.createDataFrame([(k, "20230101", "old") for k in range(200)], schema)
    up.merge_into(spark, target, rows, ["k"], "load_dt", ["v"], buckets=8)
    before = up.latest_folders(spark, target)
    new = up.merge_into(spark, target, spark.createDataFrame([(5, "20230102", "new"), (999, "20230102", "new")], schema), ["k"], "load_dt", ["v"])
    after = up.latest_folders(spark, target)
    assert len(before) == 8 and 1 <= sum(after[b] != before[b] for b in after) <= 2
    assert {r.k: r.v for r in new.collect()} == {k: "new" if k in (5, 999) else "old" for k in [*range(200), 999]}
    nothing = up.merge_into(spark, target, rows.limit(0), ["k"], "load_dt", ["v"])
    assert nothing.count() == 201 and up.latest_folders(spark, target) == after
    assert up.merge_into(spark, f"{work}/no-rows", rows.limit(0), ["k"], "load_dt", ["v"]).count() == 0


def test_samples_are_lowest_and_bounded(spark, sf0001):
    s = risk.recon_samples(spark, sf0001, n=3).toPandas()
    assert (s.groupby("group").size() <= 3).all()
    cells = risk.recon_cell_diffs(spark, sf0001).toPandas()
    for column, g in s[~s["group"].isin(["legacy_only", "converted_only"])].groupby("group"):
        keys = sorted(map(tuple, cells[cells.column_name == column][["run_date", "risk_id", "risk_dmn_cd"]].fillna("").values))
        assert sorted(map(tuple, g[["run_date", "risk_id", "risk_dmn_cd"]].fillna("").values)) == keys[: len(g)]


def test_report_has_every_section(spark, sf0001, work):
    report = risk.recon_report(spark, sf0001, out=f"{work}/report")
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"schema", "summary", "columns", "samples", "verdict"}
    assert spark.read.parquet(f"{work}/report").count() == report.count()


def test_schema_diff_types(spark, sf001):
    rows = {r.column_name: r for r in risk.recon_schema_diff(spark, sf001).collect()}
    assert set(rows) == {"risk_id", "risk_dmn_cd", "system_id", "load_dt", "active_ind", "created_dt", "status_cd"}
    assert rows["load_dt"].legacy_type == "bigint" and rows["active_ind"].converted_type == "string"
    assert all(r.in_legacy and r.in_converted for r in rows.values())


def test_lookup_conflicts_are_reported(spark, odd):
    conflicts = batch.code_lookup_conflicts(spark, odd).toPandas()
    cm = spark.read.parquet(f"{odd}/code_map.parquet").toPandas()
    cm = cm[(cm.code_set == "RISK_DMN") & cm.src_value.notna()]
    cm = cm.assign(k=cm.src_value.str.strip(" ").str.upper())
    want = cm.groupby(["k", "eff_from_dt"]).tgt_code.nunique()
    assert len(conflicts) == int((want > 1).sum())
    assert isinstance(conflicts, pd.DataFrame)


def test_resume_redoes_unfinished_dates(spark, sf0001, work):
    from cutover import cli

    resumed = {tuple(r) for r in risk.resume_risk_master(spark, sf0001, f"{work}/resume").collect()}
    full = {tuple(r) for r in risk.reconcile_risk(spark, sf0001, out=f"{work}/full").collect()}
    assert resumed and resumed <= full
    assert cli.main(["reconcile", "--tables", sf0001, "--out", f"{work}/cli"]) == 1
