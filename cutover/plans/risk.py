"""The risk_master batch: convert the daily risk extract and reconcile it with
the legacy platform's output.

Each public function takes a session and the folder holding the input tables
(``risk_extract``, ``legacy_output``, ``mapping_rules`` ...) and returns a
DataFrame; functions that write output take an optional path and otherwise
write under the session's checkpoint folder.

Reconciliation, per run date D: the legacy side is ``legacy_output`` of D, the
converted side is the conversion's rows with ``load_dt`` D. ``publn_id`` and
``run_date`` are not compared. Key ``risk_id, risk_dmn_cd``; compared columns
``system_id, load_dt, active_ind, created_dt, status_cd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.text import col_of
from cutover.operators import reconcile as rc
from cutover.operators import report as rp
from cutover.plans.convert import (
    RISK_MASTER,
    RUN_DATE,
    convert,
    own_run_dates,
    read_converted,
    write_converted,
)
from cutover.sources.inference import infer_types, type_name
from cutover.sources.tables import materialize, read_table, work_folder

# Target layout of the risk_master sheet.
RISK_TARGETS = (
    "risk_id",
    "risk_dmn_cd",
    "system_id",
    "load_dt",
    "active_ind",
    "created_dt",
    "status_cd",
    "publn_id",
)
IGNORED = ("publn_id", RUN_DATE)
RISK_SPEC = rc.ReconSpec(
    keys=("risk_id", "risk_dmn_cd"),
    compare=("system_id", "load_dt", "active_ind", "created_dt", "status_cd"),
    by=(RUN_DATE,),
)


def risk_conversion(spark: SparkSession, folder: str, publn_id: str | None = None) -> DataFrame:
    """The risk_master conversion of every run date, with ``run_date`` kept last."""
    extract = read_table(spark, folder, "risk_extract")
    sheet = read_table(spark, folder, "mapping_rules")
    return convert(extract, sheet, RISK_MASTER.table_nm, publn_id=publn_id)


def legacy_side(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_output").drop("publn_id")


def converted_side(converted: DataFrame) -> DataFrame:
    """Converted rows as one reconciliation side: run date D is the row's load_dt."""
    return converted.withColumn(RUN_DATE, F.col("load_dt")).drop("publn_id")


def _compared_columns(df: DataFrame) -> list[str]:
    ignored = {c.lower() for c in IGNORED}
    return [c for c in df.columns if c.lower() not in ignored]


def risk_alignment(spark: SparkSession, folder: str, converted: DataFrame | None = None) -> DataFrame:
    conv = converted if converted is not None else risk_conversion(spark, folder)
    return rc.align(legacy_side(spark, folder), converted_side(conv), RISK_SPEC)


# Conversion -----------------------------------------------------------------


def write_risk_conversion(
    spark: SparkSession, folder: str, path: str, earlier: bool, publn_id: str | None = None
) -> list[str] | None:
    """Writes the conversion of every run date under ``path``. Where ``earlier``
    output may lie there, also clears run dates that gave no rows and returns
    the run dates that are this run's."""
    converted = risk_conversion(spark, folder, publn_id)
    write_converted(converted, path)
    return own_run_dates(read_table(spark, folder, "risk_extract"), converted, path) if earlier else None


def written_rows(spark: SparkSession, path: str, dates: list[str] | None) -> DataFrame:
    """Converted rows read back, of some run dates or (None) all."""
    written = read_converted(spark, path, RISK_TARGETS)
    return written if dates is None else written.where(F.col(RUN_DATE).isin(*dates))


def convert_risk_master(
    spark: SparkSession, folder: str, out: str | None = None, publn_id: str | None = None
) -> DataFrame:
    """Converts every run date with the risk_master sheet and writes one headed
    converted-dialect folder per run date; returns the rows read back."""
    path = out or work_folder(spark, "risk_master")
    dates = write_risk_conversion(spark, folder, path, earlier=out is not None, publn_id=publn_id)
    return written_rows(spark, path, dates).drop(RUN_DATE)


# Reconciliation outputs -------------------------------------------------------


def recon_align(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair or one-sided row with its rank within the key and its status."""
    return risk_alignment(spark, folder).select(
        RUN_DATE, "risk_id", "risk_dmn_cd", F.col("pair_rank").cast("int"), "status"
    )


def recon_legacy_only(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy rows with no converted counterpart, with their values."""
    return rc.one_sided_rows(risk_alignment(spark, folder), RISK_SPEC, "legacy")


def recon_converted_only(spark: SparkSession, folder: str) -> DataFrame:
    """Converted rows with no legacy counterpart, with their values."""
    return rc.one_sided_rows(risk_alignment(spark, folder), RISK_SPEC, "converted")


def mismatch_counts(aligned: DataFrame) -> DataFrame:
    s = F.col("status")
    return (
        aligned.rollup(RUN_DATE)
        .agg(
            F.count_if(s == rc.LEGACY_ONLY).cast("long").alias("legacy_only"),
            F.count_if(s == rc.CONVERTED_ONLY).cast("long").alias("converted_only"),
            F.count_if(s == rc.CHANGED).cast("long").alias("changed"),
        )
        .select(
            RUN_DATE,
            "legacy_only",
            "converted_only",
            (F.col("legacy_only") + F.col("converted_only")).alias("mismatches"),
            "changed",
        )
    )


def recon_mismatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided rows per run date and in total (run_date NULL); changed pairs
    are shown beside the sum, not in it, as the original report counted."""
    return mismatch_counts(risk_alignment(spark, folder))


def verdicts(counts: DataFrame, columns_agree: bool) -> DataFrame:
    return counts.select(
        RUN_DATE,
        (
            F.lit(columns_agree)
            & (F.col("legacy_only") == 0)
            & (F.col("converted_only") == 0)
            & (F.col("changed") == 0)
        ).alias("verdict"),
    )


def recon_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per run date: same columns, no one-sided and no changed rows."""
    conv = risk_conversion(spark, folder)
    counts = rc.outcome_counts(risk_alignment(spark, folder, conv), RISK_SPEC)
    agree = rc.same_columns(read_table(spark, folder, "legacy_output"), conv, IGNORED)
    return verdicts(counts, agree)


def recon_cell_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Every differing cell of a changed pair, with both values."""
    return rc.cell_diffs(risk_alignment(spark, folder), RISK_SPEC).select(
        RUN_DATE,
        "risk_id",
        "risk_dmn_cd",
        F.col("pair_rank").cast("int"),
        "column_name",
        "legacy_value",
        "converted_value",
    )


def recon_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that repeat on either side and how their rows paired."""
    return rc.duplicate_keys(risk_alignment(spark, folder), RISK_SPEC)


def schema_diff_of(spark: SparkSession, legacy: DataFrame, converted: DataFrame) -> DataFrame:
    legacy_cols = _compared_columns(legacy)
    converted_cols = _compared_columns(converted)
    return rp.schema_diff(
        spark, infer_types(legacy, legacy_cols), infer_types(converted, converted_cols)
    )


def aligned_schema_diff(
    spark: SparkSession, aligned: DataFrame, legacy: DataFrame, converted: DataFrame, spec: rc.ReconSpec
) -> DataFrame:
    """``schema_diff_of`` two sides that are aligned already. Their types come from the type
    codes of the aligned rows; only columns outside ``spec`` are read anew."""
    coded = aligned if rc.TYPE_CODES in aligned.columns else rc.without_equal_values(aligned, spec)
    held = [c.lower() for c in (*spec.keys, *spec.compare)]
    found = coded.agg(*[F.min(F.substring(rc.TYPE_CODES, i + 1, 1).cast("int")).alias(f"t{i}") for i in range(2 * len(held))]).first()
    sides = {"legacy": (legacy, found[: len(held)]), "converted": (converted, found[len(held) :])}
    types = {}
    for side, (df, smallest) in sides.items():
        known = dict(zip(held, map(type_name, smallest)))
        columns = _compared_columns(df)
        others = [c for c in columns if c.lower() not in known]
        inferred = infer_types(df, others) if others else {}
        types[side] = {c: inferred.get(c) or known[c.lower()] for c in columns}
    return rp.schema_diff(spark, types["legacy"], types["converted"])


def recon_schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides' columns (case ignored) with types inferred over all rows."""
    return schema_diff_of(
        spark, read_table(spark, folder, "legacy_output"), risk_conversion(spark, folder)
    )


def row_summary(aligned: DataFrame, legacy_columns: int, converted_columns: int) -> DataFrame:
    return summary_of(rc.outcome_counts(aligned, RISK_SPEC), legacy_columns, converted_columns)


def summary_of(counts: DataFrame, legacy_columns: int, converted_columns: int) -> DataFrame:
    """Per run date rows and columns per side and the pairing outcome, from ``outcome_counts``."""
    return counts.select(
        RUN_DATE,
        "legacy_rows",
        "converted_rows",
        F.lit(legacy_columns).alias("legacy_columns"),
        F.lit(converted_columns).alias("converted_columns"),
        (F.col("equal") + F.col("changed")).alias("pairs"),
        "equal",
        "changed",
        "keys_repeat",
    )


def recon_row_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns per side and the pairing outcome, per run date."""
    legacy_cols = len(_compared_columns(read_table(spark, folder, "legacy_output")))
    converted_cols = len([c for c in RISK_TARGETS if c.lower() not in IGNORED])
    return row_summary(risk_alignment(spark, folder), legacy_cols, converted_cols)


def recon_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared column: unequal pairs, one-sided blanks, largest numeric difference."""
    return rc.column_stats(risk_alignment(spark, folder), RISK_SPEC)


def recon_samples(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to ``n`` repeatable examples per differing column and per one-sided set."""
    unequal = risk_alignment(spark, folder).where(F.col("status") != rc.EQUAL)
    return rc.samples(materialize(unequal, "unequal"), RISK_SPEC, n)


def build_report(
    spark: SparkSession,
    aligned: DataFrame,
    legacy: DataFrame,
    converted: DataFrame,
    n: int = 10,
    counts: DataFrame | None = None,
    per_date: bool = False,
    spec: rc.ReconSpec = RISK_SPEC,
) -> DataFrame:
    """The whole comparison as (scope, section, item, metric, value) rows.
    ``counts`` (``outcome_counts`` of ``aligned``) may be passed in when the
    caller already has them. ``per_date`` gives column statistics and samples for
    each run date instead of over all."""
    counts = counts if counts is not None else rc.outcome_counts(aligned, spec)
    agree = rc.same_columns(legacy, converted, IGNORED)
    summary = summary_of(counts, len(_compared_columns(legacy)), len(_compared_columns(converted)))
    return rp.assemble(
        aligned_schema_diff(spark, aligned, legacy, converted, spec),
        summary,
        rc.column_stats(aligned, spec, per_date),
        rc.samples(aligned, spec, n, per_date),
        verdicts(counts, agree),
    )


def recon_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assembles the whole comparison into one report table, saves it to ``out``
    and returns the saved table."""
    path = out or work_folder(spark, "recon_report")
    conv = risk_conversion(spark, folder)
    aligned = materialize(rc.without_equal_values(risk_alignment(spark, folder, conv), RISK_SPEC), "aligned")
    counts = materialize(rc.outcome_counts(aligned, RISK_SPEC), "counts")
    report = build_report(
        spark, aligned, read_table(spark, folder, "legacy_output"), conv, counts=counts
    )
    rp.save_report(report, path)
    return rp.read_report(spark, path).select("section", "item", "metric", "value")


# End-to-end jobs ------------------------------------------------------------------


def reconcile_written(
    spark: SparkSession,
    folder: str,
    converted_path: str,
    report_path: str,
    run_dates: list[str] | None = None,
    partial: bool = False,
) -> DataFrame:
    """Reconciles converted files already written at ``converted_path`` with the
    legacy output and returns per run date counts and verdict.

    The converted side holds all run dates, or only ``run_dates``. The full report
    is saved per run date. A ``partial`` run also takes only those run dates of
    the legacy output, and replaces only their reports."""
    written = written_rows(spark, converted_path, run_dates)
    legacy = read_table(spark, folder, "legacy_output")
    if partial:
        legacy = legacy.where(F.col(RUN_DATE).isin(*run_dates))
    return reconcile_sides(legacy, written.withColumn(RUN_DATE, F.col("load_dt")), RISK_SPEC, report_path, partial)


def reconcile_sides(
    legacy: DataFrame, written: DataFrame, spec: rc.ReconSpec, report_path: str, partial: bool = False
) -> DataFrame:
    """Reconciles any two tables with a run date by ``spec``, saves the full report
    per run date and returns each run date's counts and verdict."""
    spark = legacy.sparkSession
    aligned = materialize(rc.without_equal_values(rc.align(legacy, written, spec), spec), "aligned")
    agree = rc.same_columns(legacy, written, IGNORED)
    counts = materialize(rc.outcome_counts(aligned, spec), "counts")
    report = build_report(spark, aligned, legacy, written, counts=counts, per_date=True, spec=spec)
    rp.save_report(report, report_path, partial)
    return counts.select(
        RUN_DATE,
        "converted_rows",
        "equal",
        "changed",
        "legacy_only",
        "converted_only",
        (F.col("legacy_only") + F.col("converted_only")).alias("mismatches"),
        (
            F.lit(agree)
            & (F.col("legacy_only") == 0)
            & (F.col("converted_only") == 0)
            & (F.col("changed") == 0)
        ).alias("verdict"),
    )


def reconcile_risk(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Converts and writes risk_master, then reconciles the written files with
    the legacy output: per run date counts, mismatches and verdict. The full
    report is saved beside the converted files."""
    root = out or work_folder(spark, "reconcile_risk")
    converted_path = f"{root}/converted"
    dates = write_risk_conversion(spark, folder, converted_path, earlier=out is not None)
    return reconcile_written(spark, folder, converted_path, f"{root}/report", dates).drop("converted_rows")


def convert_and_reconcile_risk(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Converts risk_master for every run date and, only after the conversion
    succeeded, reconciles the written output. One row per run date of the
    extract: rows written, pairing counts and verdict."""
    root = out or work_folder(spark, "convert_and_reconcile")
    converted_path = f"{root}/converted"
    own = write_risk_conversion(spark, folder, converted_path, earlier=out is not None)
    counts = reconcile_written(spark, folder, converted_path, f"{root}/report", own)
    dates = read_table(spark, folder, "risk_extract").select(RUN_DATE).distinct()
    # A run date with no rows on either side has nothing that differs.
    agree = rc.same_columns(read_table(spark, folder, "legacy_output"), written_rows(spark, converted_path, own), IGNORED)
    return (
        dates.join(counts, RUN_DATE, "left")
        .select(
            RUN_DATE,
            F.coalesce("converted_rows", F.lit(0)).cast("long").alias("converted_rows"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("equal", "changed", "legacy_only", "converted_only")],
            F.coalesce("verdict", F.lit(agree)).alias("verdict"),
        )
    )


def resume_risk_master(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Redoes the risk_master run dates a stop left unfinished.

    Run dates whose latest convert or reconcile attempt did not succeed, or
    that were converted but never reconciled, are converted again first
    (replacing those dates' folders under ``{out}/converted``, leaving the
    others) and then reconciled from the written files. Returns their counts.
    """
    from cutover.operators.runlog import runs_to_redo

    redo = runs_to_redo(read_table(spark, folder, "run_log"), read_table(spark, folder, "driver_list"))
    # One row per unfinished run date: bounded by the number of run dates.
    dates = [
        r[0]
        for r in redo.where(F.col("table_nm") == RISK_MASTER.table_nm).select(RUN_DATE).distinct().collect()
    ]
    if not dates:
        return spark.createDataFrame([], reconcile_counts_schema())
    extract = read_table(spark, folder, "risk_extract").where(F.col(RUN_DATE).isin(*dates))
    sheet = read_table(spark, folder, "mapping_rules")
    converted = convert(extract, sheet, RISK_MASTER.table_nm)
    write_converted(converted, f"{out}/converted")
    own_run_dates(extract, converted, f"{out}/converted")
    counts = reconcile_written(spark, folder, f"{out}/converted", f"{out}/report", dates, partial=True)
    return counts.drop("converted_rows")


def reconcile_counts_schema() -> str:
    return (
        "run_date string, equal bigint, changed bigint, legacy_only bigint, "
        "converted_only bigint, mismatches bigint, verdict boolean"
    )
