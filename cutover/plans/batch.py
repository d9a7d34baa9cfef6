"""Batch-level jobs: sheets, the driver list, lookups, types, run history and
the current-state target.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; jobs that write take an optional output path and
otherwise write under the session's checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import lookup as lk
from cutover.operators import profile as pf
from cutover.operators import runlog as rl
from cutover.operators import upsert as up
from cutover.plans.convert import (
    RISK_EXPOSURE,
    RISK_MASTER,
    RUN_DATE,
    convert,
    TABLES,
    TableSpec,
    convert_and_write,
    own_run_dates,
    read_converted,
    rows_per_run_date,
    write_converted,
)
from cutover.plans.mapping import DEFAULT_CUSTOM
from cutover.plans.risk import risk_conversion
from cutover.plans.sheet import target_layout, validate_sheets
from cutover.sources.delimited import CONVERTED_DIALECT, read_table_folder
from cutover.sources.delimited import write_delimited as write_text_table
from cutover.sources.inference import read_inferred
from cutover.sources.tables import read_table, work_folder

log = logging.getLogger(__name__)

SOURCE_COLUMNS = {t.table_nm: list(t.extract_columns) for t in TABLES}


def validate_mapping_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every sheet rule: errors and fallback-copy warnings."""
    return validate_sheets(
        read_table(spark, folder, "mapping_rules"), SOURCE_COLUMNS, DEFAULT_CUSTOM.keys()
    )


def sheet_target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's distinct targets in first-seen order with declared types."""
    return target_layout(read_table(spark, folder, "mapping_rules"))


def _status_rows(dates: DataFrame, table_nm: str, status: str, reason: str | None) -> DataFrame:
    return dates.select(
        F.lit(table_nm).alias("table_nm"),
        RUN_DATE,
        F.lit(status).alias("status"),
        F.lit(reason).cast("string").alias("reason"),
        F.lit(None).cast("long").alias("rows_written"),
    )


def convert_tables(
    spark: SparkSession, folder: str, out: str | None = None, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Converts every driver-list table for every run date with one session.

    ``tables`` say where each table's extract is and which custom rules it has. A
    table without a sheet fails with 'no_sheet', one whose sheet has errors with
    'invalid_sheet', a run date without extract rows with 'no_extract', one whose
    conversion fails with 'error'. Other run dates are converted, written under
    ``{out}/{table}`` per run date, and counted from the written files. A failure
    never stops the other tables or dates.
    """
    root = out or work_folder(spark, "convert_tables")
    sheet = read_table(spark, folder, "mapping_rules")
    specs = {t.table_nm: t for t in tables if t.extract}
    customs = {key for t in tables for key in t.rules} | set(DEFAULT_CUSTOM)
    problems = validate_sheets(sheet, {t.table_nm: list(t.extract_columns) for t in tables}, customs)
    invalid = {r["table_nm"] for r in problems.where(F.col("severity") == "error").select("table_nm").distinct().collect()}
    with_sheet = {r["table_nm"] for r in sheet.select("table_nm").distinct().collect()}
    listed = [r["table_nm"] for r in read_table(spark, folder, "driver_list").select("table_nm").distinct().collect()]
    extracts = {t: read_table(spark, folder, spec.extract) for t, spec in specs.items()}
    dates = reduce(DataFrame.unionByName, (e.select(RUN_DATE) for e in extracts.values())).distinct()

    results = []
    for table in sorted(listed):
        known = "no_sheet" if table not in with_sheet else "invalid_sheet" if table in invalid else None
        if known or table not in specs:
            results.append(_status_rows(dates, table, "failed", known or "no_extract"))
            continue
        spec, extract, path = specs[table], extracts[table], f"{root}/{table}"
        failed = convert_and_write(extract, sheet, spec, path)
        state = dates.join(rows_per_run_date(extract, sheet, spec, path, failed).withColumn("_present", F.lit(True)), RUN_DATE, "left")
        reason = F.when(F.col("_present").isNull(), "no_extract").when(F.col("rows_written").isNull(), "error")
        results.append(
            state.select(
                F.lit(table).alias("table_nm"),
                RUN_DATE,
                F.when(reason.isNull(), "converted").otherwise("failed").alias("status"),
                reason.alias("reason"),
                "rows_written",
            )
        )
    return reduce(DataFrame.unionByName, results)


def convert_risk_exposure(
    spark: SparkSession, folder: str, out: str | None = None, publn_id: str | None = None
) -> DataFrame:
    """Converts every run date of the exposure extract with the risk_exposure
    sheet (trimmed copies, the exposure amount rule, run stamps), writes one
    headed converted-dialect folder per run date and returns the rows read back."""
    path = out or work_folder(spark, "risk_exposure")
    extract = read_table(spark, folder, "exposure_extract")
    converted = convert(extract, read_table(spark, folder, "mapping_rules"), RISK_EXPOSURE.table_nm, publn_id=publn_id)
    columns = [c for c in converted.columns if c != RUN_DATE]
    write_converted(converted, path)
    written = read_converted(spark, path, columns)
    if out:
        written = written.where(F.col(RUN_DATE).isin(*own_run_dates(extract, converted, path)))
    return written.drop(RUN_DATE)


def enforce_target_types(spark: SparkSession, folder: str) -> DataFrame:
    """Converted risk rows checked against the sheet's declared types and lengths."""
    sheet = read_table(spark, folder, "mapping_rules")
    layout = [
        (r["target_column"], r["target_data_type"], r["target_data_type_len"])
        for r in target_layout(sheet.where(F.col("table_nm") == RISK_MASTER.table_nm))
        .orderBy("position")
        .collect()
    ]
    return pf.declared_type_check(risk_conversion(spark, folder), layout)


def code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Converted risk domain codes translated through the code map as of each
    row's load date, 'UNKNOWN' when no version applies."""
    rows = risk_conversion(spark, folder).select("risk_id", "risk_dmn_cd", "load_dt")
    code_map = read_table(spark, folder, "code_map")
    conflicts = lk.conflicting_codes(code_map, "RISK_DMN").count()
    if conflicts:
        log.warning("%d domain lookup keys hold several codes on one date; the smallest code is used", conflicts)
    return lk.as_of_lookup(rows, "risk_dmn_cd", "load_dt", code_map, "RISK_DMN", "dmn_code")


def code_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Domain lookup keys that hold several codes on one effective date."""
    return lk.conflicting_codes(read_table(spark, folder, "code_map"), "RISK_DMN")


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, table and stage: attempts, final status, failures, time and rows."""
    return rl.run_status(read_table(spark, folder, "run_log"))


def resume_convert_run(spark: SparkSession, folder: str) -> DataFrame:
    """Table runs to redo after a stop: latest attempt of a stage not successful,
    and reconciliations owed after a successful conversion."""
    return rl.runs_to_redo(read_table(spark, folder, "run_log"), read_table(spark, folder, "driver_list"))


def upsert_risk_current(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merges every run date's converted risk rows into a current-state target by key."""
    path = target or work_folder(spark, "risk_current")
    rows = risk_conversion(spark, folder).select("risk_id", "risk_dmn_cd", "load_dt", "active_ind", "created_dt", "status_cd")
    return up.merge_into(
        spark, path, rows, ["risk_id", "risk_dmn_cd"], "load_dt", ["active_ind", "created_dt", "status_cd"]
    )


def read_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy output with '' as NULL and each column's type inferred from all rows."""
    return read_inferred(read_table(spark, folder, "legacy_output"))


def write_delimited(spark: SparkSession, folder: str, out: str | None = None, single_file: bool = False) -> DataFrame:
    """Writes converted risk rows per load date in the converted-table dialect,
    replacing earlier output, and returns them read back with the same dialect."""
    path = out or work_folder(spark, "write_delimited")
    rows = risk_conversion(spark, folder).drop(RUN_DATE)
    data_columns = [c for c in rows.columns if c != "load_dt"]
    write_delimited_files(rows, path, single_file)
    back = read_table_folder(spark, path, data_columns, ["load_dt"], CONVERTED_DIALECT)
    return back.select(*rows.columns)


def write_delimited_files(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes rows as headed converted-dialect files, one folder per load date."""
    write_text_table(rows, path, CONVERTED_DIALECT, partition_by=["load_dt"], single_file=single_file, replace_all=True)


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: estimated distinct keys on each side and shared by both,
    from mergeable HLL sketches (shared = legacy + converted - union)."""
    def keys(df: DataFrame, date: str, side: str) -> DataFrame:
        k1 = F.coalesce("risk_id", F.lit(""))
        k2 = F.coalesce("risk_dmn_cd", F.lit(""))
        # The first part's length makes the joined text a one-to-one key.
        key = F.concat(F.length(k1).cast("string"), F.lit(":"), k1, k2)
        return df.select(F.col(date).alias(RUN_DATE), F.lit(side).alias("_side"), key.alias("_key"))

    both = keys(read_table(spark, folder, "legacy_output"), RUN_DATE, "L").unionByName(
        keys(risk_conversion(spark, folder), "load_dt", "C")
    )
    sketches = both.groupBy(RUN_DATE).agg(
        pf.distinct_sketch(F.when(F.col("_side") == "L", F.col("_key"))).alias("_l"),
        pf.distinct_sketch(F.when(F.col("_side") == "C", F.col("_key"))).alias("_c"),
    )
    est = sketches.select(
        RUN_DATE,
        F.hll_sketch_estimate("_l").alias("legacy_keys"),
        F.hll_sketch_estimate("_c").alias("converted_keys"),
        F.hll_sketch_estimate(F.hll_union("_l", "_c")).alias("_union"),
    )
    shared = F.greatest(
        F.lit(0),
        F.least(
            F.col("legacy_keys") + F.col("converted_keys") - F.col("_union"),
            F.least("legacy_keys", "converted_keys"),
        ),
    )
    return est.select(
        RUN_DATE,
        F.col("legacy_keys").cast("long"),
        F.col("converted_keys").cast("long"),
        shared.cast("long").alias("shared_keys"),
    )
