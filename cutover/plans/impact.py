"""Trying changed mapping rules on all run dates before they go live."""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.text import col_of, values_match
from cutover.operators import reconcile as rc
from cutover.plans.convert import RISK_MASTER, RUN_DATE, TableSpec, convert
from cutover.plans.mapping import RunContext, apply_mapping
from cutover.plans.risk import RISK_SPEC, converted_side, legacy_side
from cutover.plans.sheet import Rule, SheetError, checked_rules, load_rules, sheet_frame
from cutover.sources.tables import read_table

SPLIT = "gen_normalize"
#: The first characters of the source as they are, in place of the flag and date rules.
PLAIN_PREFIXES = (
    Rule(RISK_MASTER.table_nm, 0, "active", "gen_str_prefix", "active_ind", target_data_type_len="1"),
    Rule(RISK_MASTER.table_nm, 0, "create_time", "gen_str_prefix", "created_dt", target_data_type_len="10"),
)


def changed_rules(rules: Sequence[Rule], changes: Sequence[Rule]) -> list[Rule]:
    """The sheet with each change in the place of the rules for the same target.

    A change must name a target of the sheet. Rules that split rows can't be changed or
    added, as rows could not be compared one to one then.
    """
    by_target = {c.target: c for c in changes}
    if missing := by_target.keys() - {r.target for r in rules}:
        raise SheetError(f"the sheet has no rule for {', '.join(sorted(missing))}")
    if any(SPLIT in (r.function, by_target[r.target].function) for r in rules if r.target in by_target):
        raise SheetError("a rule that splits rows can't be changed")
    return [replace(by_target[r.target], table_nm=r.table_nm, rule_seq=r.rule_seq) if r.target in by_target else r for r in rules]


def convert_twice(extract: DataFrame, sheet: DataFrame, changes: Sequence[Rule], table: TableSpec) -> DataFrame:
    """Each converted row with its values under the current sheet (``before_{target}``)
    and under the changed one (``after_{target}``), and its run date.

    Both come from one pass: the changed rules run on the same split rows. Nothing is
    written. The changed sheet is checked first and raises ``SheetError`` if it is invalid.
    """
    spark = extract.sparkSession
    sources = [c for c in extract.columns if c != RUN_DATE]
    rules = changed_rules(load_rules(sheet, table.table_nm), changes)
    rules = checked_rules(sheet_frame(spark, rules), table.table_nm, sources, table.rules.keys())

    copies = {f"source_{c}": col_of(c) for c in sources}
    context = RunContext(table.table_nm, run_date_column=RUN_DATE)
    before = convert(extract.withColumns(copies), _only(sheet, table), table.table_nm, context.publn_id, custom=table.rules, keep=list(copies))
    targets = [c for c in before.columns if c != RUN_DATE and c not in copies]
    split = [r.target_column for r in rules if r.function == SPLIT]
    rows = before.select(
        RUN_DATE,
        *[col_of(f"source_{c}").alias(c) for c in sources if c not in split],
        *[col_of(c) for c in split],
        *[col_of(c).alias(f"before_{c}") for c in targets],
    )
    kept = [RUN_DATE, *split, *[f"before_{c}" for c in targets]]
    after = apply_mapping(rows, [r for r in rules if r.function != SPLIT], context, table.rules, keep=kept)
    return after.select(
        RUN_DATE, *[col_of(f"before_{c}") for c in targets], *[F.coalesce(col_of(c), F.lit("")).alias(f"after_{c}") for c in targets]
    )


def _only(sheet: DataFrame, table: TableSpec) -> DataFrame:
    return sheet.where(F.col("table_nm") == table.table_nm)


def _under(rows: DataFrame, sheet: str) -> DataFrame:
    """The converted rows under one of the two sheets."""
    return rows.select(*[col_of(c).alias(c.removeprefix(sheet)) for c in rows.columns if c.startswith(sheet)])


def _unequal(legacy: DataFrame, converted: DataFrame, name: str) -> DataFrame:
    """Pairs per run date whose values don't match, a column ``{name}{c}`` for each compared one."""
    aligned = rc.align(legacy, converted_side(converted), RISK_SPEC)
    pair = F.col("in_legacy") & F.col("in_converted")
    differs = {c: ~values_match(F.col(RISK_SPEC.legacy(c)), F.col(RISK_SPEC.converted(c))) for c in RISK_SPEC.compare}
    return aligned.groupBy(RUN_DATE).agg(*[F.count_if(pair & d).alias(f"{name}{c}") for c, d in differs.items()])


def sheet_change_impact(spark: SparkSession, folder: str, changes: Sequence[Rule] = PLAIN_PREFIXES) -> DataFrame:
    """What changed rules would do to the risk conversion, per run date and compared column.

    ``altered`` counts converted rows whose value would be another; ``unequal_before`` and
    ``unequal_after`` count the pairs that differ from the legacy platform under the current
    and the changed sheet. Written output stays as it is.
    """
    extract, sheet = read_table(spark, folder, "risk_extract"), read_table(spark, folder, "mapping_rules")
    rows, legacy = convert_twice(extract, sheet, changes, RISK_MASTER), legacy_side(spark, folder)
    altered = rows.groupBy(RUN_DATE).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"before_{c}") != F.col(f"after_{c}")).alias(f"altered_{c}") for c in RISK_SPEC.compare],
    )
    # One row per run date each: small at any size.
    days = _unequal(legacy, _under(rows, "before_"), "unequal_before_").join(_unequal(legacy, _under(rows, "after_"), "unequal_after_"), RUN_DATE, "full")
    days = days.join(altered, RUN_DATE, "full")
    counts = ("altered", "unequal_before", "unequal_after")
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("converted_rows"), *[F.col(f"{n}_{c}").alias(n) for n in counts])
        for c in RISK_SPEC.compare
    ]
    return days.na.fill(0).select(RUN_DATE, F.inline(F.array(*cells)))
