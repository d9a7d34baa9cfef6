"""Single steps of a conversion, each run over a whole extract.

These jobs apply one field rule or one mapping step to every row of an
extract, keeping the row's run date and id beside the result, so a rule can be
checked on its own against the landed data (how many values it blanks, what a
threshold does to a day's amounts) before a sheet that uses it goes live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions import rules as R
from cutover.operators.reconcile import drop_ignored
from cutover.plans.convert import RISK_EXPOSURE, RISK_MASTER, RUN_DATE
from cutover.plans.mapping import RunContext, apply_mapping, blank_nulls, exposure_amount
from cutover.plans.sheet import Rule, load_rules
from cutover.sources.tables import read_table

# Length of the risk id prefix rule of the risk_master sheet.
RISK_ID_LENGTH = 18


def _risk(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "risk_extract")


def _exposure(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exposure_extract")


def string_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The first 18 characters of every risk id, then trimmed."""
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", R.string_prefix(F.col("risk_id"), RISK_ID_LENGTH).alias("value"))


def string_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Every counterparty name with surrounding spaces removed."""
    e = _exposure(spark, folder)
    return e.select(RUN_DATE, "exposure_id", "cpty_nm", R.string_trim(F.col("cpty_nm")).alias("value"))


def yes_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk's free-text active flag as Y or N."""
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", "active", R.yes_flag(F.col("active")).alias("value"))


def threshold_code(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk's status amount as the low (below 10000) or high code."""
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", "status", R.threshold_code(F.col("status")).alias("value"))


def split_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every risk's domain list (a missing list gives no row)."""
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", F.explode(R.list_tokens(F.col("risk_dmn"))).alias("value"))


def timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk's creation stamp as yyyy-MM-dd text, NULL when not a real date."""
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", "create_time", R.timestamp_to_date(F.col("create_time")).alias("value"))


def constant_column(spark: SparkSession, folder: str) -> DataFrame:
    """The risk_master sheet's hard-coded values stamped on every risk row."""
    rules = [r for r in load_rules(read_table(spark, folder, "mapping_rules"), RISK_MASTER.table_nm) if r.function == "hard_coded"]
    e = _risk(spark, folder)
    return e.select(RUN_DATE, "risk_id", *[R.constant_column(r.source_column).alias(r.target) for r in rules])


def audit_columns(spark: SparkSession, folder: str, publn_id: str | None = None) -> DataFrame:
    """Run values stamped on every exposure row: load date, system id, target
    table and publication stamp (one stamp per run)."""
    context = RunContext(RISK_EXPOSURE.table_nm, run_date_column=RUN_DATE, **({"publn_id": publn_id} if publn_id else {}))
    e = _exposure(spark, folder)
    return e.select(
        RUN_DATE,
        "exposure_id",
        *[context.audit_value(n).alias(n) for n in ("load_dt", "system_id", "target_tbl_nm", "publn_id")],
    )


def direct_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every currency copied through trimmed, as the sheet's blank-function rule does."""
    e = _exposure(spark, folder)
    return e.select(RUN_DATE, "exposure_id", "ccy", R.direct_map(F.col("ccy")).alias("value"))


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Every exposure amount through the registered exposure amount rule."""
    rule = Rule(RISK_EXPOSURE.table_nm, 0, "amount", "custom", "exposure_amt")
    e = _exposure(spark, folder).select(RUN_DATE, "exposure_id", "amount")
    return exposure_amount(e, rule, RunContext(RISK_EXPOSURE.table_nm, run_date_column=RUN_DATE))


def apply_sheet(spark: SparkSession, folder: str, publn_id: str | None = None) -> DataFrame:
    """The risk_master sheet applied in order to every extract row, targets
    projected once each in first-seen order, NULLs kept (before blanking)."""
    rules = load_rules(read_table(spark, folder, "mapping_rules"), RISK_MASTER.table_nm)
    context = RunContext(RISK_MASTER.table_nm, run_date_column=RUN_DATE, **({"publn_id": publn_id} if publn_id else {}))
    return apply_mapping(_risk(spark, folder), rules, context)


def blank_sheet_nulls(spark: SparkSession, folder: str, publn_id: str | None = None) -> DataFrame:
    """The applied risk_master sheet with every NULL text written as ''."""
    return blank_nulls(apply_sheet(spark, folder, publn_id))


def ignore_volatile(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy output without its volatile publication stamp, as compared."""
    return drop_ignored(read_table(spark, folder, "legacy_output"), ["publn_id"])
