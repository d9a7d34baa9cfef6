"""Applying a mapping sheet to a table.

``apply_mapping`` turns an ordered list of rules into one logical plan. Rules
that do not depend on each other are batched into a single ``withColumns``
projection; a new projection starts only when a rule reads a column that an
earlier rule of the pending batch writes, and around row-multiplying or
custom rules. Catalyst then collapses the projections, so the whole sheet
runs as one whole-stage-codegen pipeline with no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions import rules as R
from cutover.functions.text import col_of, is_decimal_text
from cutover.plans.sheet import CUSTOM, GENERATED, HARD_CODED, Rule, SheetError

CustomTransform = Callable[[DataFrame, Rule, "RunContext"], DataFrame]


def publication_id(now: _dt.datetime | None = None) -> str:
    """A 14-digit publication stamp, yyyyMMddHHmmss, taken once per run."""
    return (now or _dt.datetime.now()).strftime("%Y%m%d%H%M%S")


@dataclass(frozen=True)
class RunContext:
    """Run values a sheet may stamp into a table.

    ``run_date`` is either literal text (one dated run) or the name of a
    column that holds each row's run date, so one plan can convert many run
    dates at once. ``publn_id`` is fixed for the whole run.
    """

    table_nm: str
    run_date: str | None = None
    run_date_column: str | None = None
    system_id: str = "46"
    publn_id: str = field(default_factory=publication_id)

    def audit_value(self, name: str) -> Column:
        key = name.strip().lower()
        if key == "load_dt":
            if self.run_date_column is not None:
                return col_of(self.run_date_column)
            if self.run_date is None:
                raise SheetError("load_dt needs a run date")
            return F.lit(self.run_date)
        if key == "system_id":
            return F.lit(str(self.system_id))
        if key == "target_tbl_nm":
            return F.lit(self.table_nm)
        if key == "publn_id":
            return F.lit(self.publn_id)
        raise SheetError(f"unknown audit column {name!r}")


def exposure_amount(df: DataFrame, rule: Rule, context: RunContext) -> DataFrame:
    """Custom rule: amount text to a two-place decimal amount text.

    Halves are rounded away from zero. Anything that is not a decimal number once
    trimmed of spaces (``1,250.00``, ``NaN``, ``--``, blank) becomes NULL.
    """
    text = F.trim(col_of(rule.source))
    amount = F.when(is_decimal_text(text), text.try_cast("decimal(38,2)")).cast("string")
    return df.withColumn(rule.target, amount)


# Custom transforms known to the converter, by (table, lower-cased target).
DEFAULT_CUSTOM: dict[tuple[str, str], CustomTransform] = {
    ("risk_exposure", "exposure_amt"): exposure_amount,
}


def _column_rule(rule: Rule, context: RunContext) -> Column:
    f = rule.function
    src = col_of(rule.source) if rule.source else None
    if f == "gen_str_prefix":
        if rule.length is None:
            raise SheetError(f"rule {rule.rule_seq}: gen_str_prefix needs a length")
        return R.string_prefix(src, rule.length)
    if f == "gen_trim":
        return R.string_trim(src)
    if f == "gen_convert_flag_func":
        return R.yes_flag(src)
    if f == "gen_code_lookup":
        return R.threshold_code(src)
    if f == "gen_timestamp_date":
        return R.timestamp_to_date(src)
    if f == HARD_CODED:
        return R.constant_column(rule.source_column)
    if f == GENERATED:
        return context.audit_value(rule.target)
    if f.startswith("gen_"):
        raise SheetError(f"rule {rule.rule_seq}: unknown function {f!r}")
    return R.direct_map(src)


def apply_mapping(
    df: DataFrame,
    rules: Sequence[Rule],
    context: RunContext,
    custom: Mapping[tuple[str, str], CustomTransform] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Applies the rules in order and keeps the target columns.

    Each rule sees the results of earlier rules. The result has the distinct
    targets in first-seen order (a repeated target keeps its first position
    and its last value), plus any ``keep`` columns of the input at the end.
    """
    registry = dict(DEFAULT_CUSTOM if custom is None else custom)
    pending: dict[str, Column] = {}
    targets: list[str] = []

    def flush(frame: DataFrame) -> DataFrame:
        if pending:
            frame = frame.withColumns(dict(pending))
            pending.clear()
        return frame

    for rule in rules:
        if not rule.target_column or not rule.target:
            raise SheetError(f"rule {rule.rule_seq}: no target column")
        target = rule.target_column
        if target not in targets:
            targets.append(target)
        if rule.reads_source:
            if not rule.source or (rule.source not in df.columns and rule.source not in pending):
                raise SheetError(
                    f"rule {rule.rule_seq}: source column {rule.source!r} not in the table"
                )
            if rule.source in pending:
                df = flush(df)
        f = rule.function
        if f == "gen_normalize":
            df = flush(df)
            df = df.withColumn(target, F.explode(R.list_tokens(col_of(rule.source))))
        elif f == CUSTOM:
            df = flush(df)
            key = (rule.table_nm, rule.target.lower())
            if key not in registry:
                raise SheetError(f"rule {rule.rule_seq}: no custom transform for {key}")
            df = registry[key](df, rule, context)
        else:
            pending[target] = _column_rule(rule, context)
    df = flush(df)
    extra = [k for k in keep if k not in targets]
    return df.select(*[col_of(t) for t in targets], *[col_of(k) for k in extra])


def blank_nulls(df: DataFrame) -> DataFrame:
    """NULL becomes the empty string in every string column; other types keep NULL."""
    return df.na.fill("")
