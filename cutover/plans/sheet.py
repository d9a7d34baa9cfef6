"""Mapping sheets: loading, validation and target layout.

A mapping sheet is a table of rules, one per row, in ``rule_seq`` order:
source column, transform function, target column, declared target type and
length. Sheets for many tables live in one DataFrame with a ``table_nm``
column (the layout of the source-to-target mapping files, with their own
``source_colum`` header spelling).

Validation and layout are DataFrame queries, so they run the same way over one
sheet or thousands. Only the rules of the one table being converted are
collected to the driver, because they become the projection list of the plan;
a sheet is configuration and its size is bounded by the target's width.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.functions.text import INTEGER_PATTERN

# The field rules a sheet may name (case-sensitive).
KNOWN_RULES = (
    "gen_str_prefix",
    "gen_trim",
    "gen_convert_flag_func",
    "gen_code_lookup",
    "gen_normalize",
    "gen_timestamp_date",
)
HARD_CODED = "hard_coded"
GENERATED = "etl_system_generated"
CUSTOM = "custom"
# Run values an etl_system_generated rule may stamp (target lower-cased).
AUDIT_COLUMNS = ("load_dt", "system_id", "target_tbl_nm", "publn_id")

SHEET_SCHEMA = (
    "table_nm string, rule_seq int, source_colum string, transform_function string, "
    "target_column string, target_data_type string, target_data_type_len string, "
    "transform_logic_description string"
)


@dataclass(frozen=True)
class Rule:
    """One line of a mapping sheet, with cells as written."""

    table_nm: str
    rule_seq: int
    source_column: str | None
    transform_function: str | None
    target_column: str
    target_data_type: str | None = None
    target_data_type_len: str | None = None

    @property
    def function(self) -> str:
        return (self.transform_function or "").strip()

    @property
    def source(self) -> str | None:
        return None if self.source_column is None else self.source_column.strip()

    @property
    def target(self) -> str:
        return self.target_column.strip()

    @property
    def length(self) -> int | None:
        text = (self.target_data_type_len or "").strip()
        return int(text) if text.lstrip("-").isdigit() else None

    @property
    def is_fallback(self) -> bool:
        f = self.function
        return not f.startswith("gen_") and f not in (HARD_CODED, GENERATED, CUSTOM)

    @property
    def reads_source(self) -> bool:
        return self.function in KNOWN_RULES or self.function == CUSTOM or self.is_fallback


class SheetError(ValueError):
    """A mapping sheet has rules that cannot be applied."""


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Accepts either header spelling of the source column and drops repeated lines."""
    if "source_column" in sheet.columns and "source_colum" not in sheet.columns:
        sheet = sheet.withColumnRenamed("source_column", "source_colum")
    for name in ("target_data_type", "target_data_type_len", "transform_logic_description"):
        if name not in sheet.columns:
            sheet = sheet.withColumn(name, F.lit(None).cast("string"))
    return sheet.dropDuplicates(["table_nm", "rule_seq"])


def sheet_frame(spark: SparkSession, rules: Iterable[Rule | Mapping]) -> DataFrame:
    """A sheet DataFrame from rules written in code (tests, small examples)."""
    rows = []
    for r in rules:
        if isinstance(r, Rule):
            r = {
                "table_nm": r.table_nm,
                "rule_seq": r.rule_seq,
                "source_colum": r.source_column,
                "transform_function": r.transform_function,
                "target_column": r.target_column,
                "target_data_type": r.target_data_type,
                "target_data_type_len": r.target_data_type_len,
            }
        rows.append(
            (
                r["table_nm"],
                int(r["rule_seq"]),
                r.get("source_colum", r.get("source_column")),
                r.get("transform_function"),
                r["target_column"],
                r.get("target_data_type"),
                r.get("target_data_type_len"),
                r.get("transform_logic_description"),
            )
        )
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def _sheet_rows(sheet: DataFrame, table_nm: str) -> list:
    return (
        normalize_sheet(sheet)
        .where(F.col("table_nm") == F.lit(table_nm))
        .select(*[f.split()[0] for f in SHEET_SCHEMA.split(", ")])
        .orderBy("rule_seq")
        .collect()
    )


def _rules_of(rows) -> list[Rule]:
    return [
        Rule(
            table_nm=r["table_nm"],
            rule_seq=r["rule_seq"],
            source_column=r["source_colum"],
            transform_function=r["transform_function"],
            target_column=r["target_column"],
            target_data_type=r["target_data_type"],
            target_data_type_len=r["target_data_type_len"],
        )
        for r in rows
    ]


def load_rules(sheet: DataFrame, table_nm: str) -> list[Rule]:
    """The rules of one table in sheet order (collected: a sheet is configuration)."""
    return _rules_of(_sheet_rows(sheet, table_nm))


def validate_sheets(
    sheet: DataFrame,
    source_columns: Mapping[str, Sequence[str]],
    custom_transforms: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """One row per problem of a rule: (table_nm, rule_seq, problem, severity).

    ``source_columns`` maps a table to the columns of its extract; rules of
    tables without an entry are not checked for missing source columns.
    ``custom_transforms`` lists the registered (table, lower-cased target)
    pairs. Function names are case-sensitive; cells are compared after
    removing surrounding spaces. ``fallback_copy`` (a blank or unknown
    non-``gen_`` function, copied through trimmed) is a warning; every other
    problem is an error.
    """
    spark = sheet.sparkSession
    rules = normalize_sheet(sheet)
    fn = F.coalesce(F.trim("transform_function"), F.lit(""))
    src = F.trim("source_colum")
    tgt = F.trim("target_column")
    length = F.trim("target_data_type_len")

    extract_cols = spark.createDataFrame(
        [(t, c) for t, cols in source_columns.items() for c in cols] or [("", "")],
        "x_table string, x_column string",
    )
    customs = spark.createDataFrame(
        [(t, c.lower()) for t, c in custom_transforms] or [("", "")],
        "c_table string, c_target string",
    )
    checked_tables = list(source_columns)

    is_gen = fn.startswith("gen_")
    is_known = fn.isin(*KNOWN_RULES)
    is_fallback = ~is_gen & ~fn.isin(HARD_CODED, GENERATED, CUSTOM)
    reads_source = is_known | (fn == CUSTOM) | is_fallback
    first_write = Window.partitionBy("table_nm", "_tgt").orderBy("rule_seq")

    annotated = (
        rules.withColumn("_tgt", tgt)
        .withColumn("_write_no", F.row_number().over(first_write))
        .join(
            F.broadcast(extract_cols),
            (F.col("table_nm") == F.col("x_table")) & (src == F.col("x_column")),
            "left",
        )
        .join(
            F.broadcast(customs),
            (F.col("table_nm") == F.col("c_table")) & (F.lower(tgt) == F.col("c_target")),
            "left",
        )
    )
    checks = [
        ("unknown_gen_function", is_gen & ~is_known),
        (
            "missing_length",
            (fn == "gen_str_prefix")
            & ~F.coalesce(length.rlike(INTEGER_PATTERN) & (length.try_cast("bigint") > 0), F.lit(False)),
        ),
        ("unknown_audit_column", (fn == GENERATED) & ~F.coalesce(F.lower(tgt).isin(*AUDIT_COLUMNS), F.lit(False))),
        ("unregistered_custom", (fn == CUSTOM) & F.col("c_table").isNull()),
        (
            "missing_source_column",
            reads_source & F.col("table_nm").isin(*checked_tables) & F.col("x_table").isNull()
            if checked_tables
            else F.lit(False),
        ),
        ("repeated_target", F.col("_write_no") > 1),
        ("fallback_copy", is_fallback),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return (
        annotated.select("table_nm", "rule_seq", F.explode(problems).alias("problem"))
        .withColumn(
            "severity",
            F.when(F.col("problem") == "fallback_copy", F.lit("warning")).otherwise(F.lit("error")),
        )
    )


def checked_rules(
    sheet: DataFrame,
    table_nm: str,
    source_columns: Sequence[str],
    custom_transforms: Iterable[tuple[str, str]] = (),
) -> list[Rule]:
    """The rules of one table, after checking them; raises ``SheetError``
    listing every error. The table's rules are read once and checked as a
    small local table."""
    rows = _sheet_rows(sheet, table_nm)
    if not rows:
        raise SheetError(f"no mapping sheet for table {table_nm!r}")
    local = sheet.sparkSession.createDataFrame(rows, SHEET_SCHEMA)
    errors = (
        validate_sheets(local, {table_nm: list(source_columns)}, custom_transforms)
        .where(F.col("severity") == "error")
        .orderBy("rule_seq", "problem")
        .collect()
    )
    if errors:
        detail = ", ".join(f"rule {e['rule_seq']}: {e['problem']}" for e in errors)
        raise SheetError(f"mapping sheet of {table_nm!r} is invalid: {detail}")
    return _rules_of(rows)


def check_rules(
    sheet: DataFrame,
    table_nm: str,
    source_columns: Sequence[str],
    custom_transforms: Iterable[tuple[str, str]] = (),
) -> None:
    """Raises ``SheetError`` listing every error of one table's sheet."""
    checked_rules(sheet, table_nm, source_columns, custom_transforms)


def target_layout(sheet: DataFrame) -> DataFrame:
    """Each table's distinct target columns in first-seen order with declared types.

    Targets are taken as written. A repeated target keeps the position of its
    first rule and the declared type and length of its last rule.
    Columns: table_nm, position, target_column, target_data_type,
    target_data_type_len (NULL when blank), rule_count.
    """
    rules = normalize_sheet(sheet)
    per_target = rules.groupBy("table_nm", "target_column").agg(
        F.min("rule_seq").alias("_first"),
        F.max_by(
            F.struct("target_data_type", "target_data_type_len"), F.col("rule_seq")
        ).alias("_last"),
        F.count(F.lit(1)).alias("rule_count"),
    )
    order = Window.partitionBy("table_nm").orderBy("_first")
    return per_target.select(
        "table_nm",
        F.row_number().over(order).cast("int").alias("position"),
        "target_column",
        F.col("_last.target_data_type").alias("target_data_type"),
        F.when(F.trim(F.col("_last.target_data_type_len")) != "", F.col("_last.target_data_type_len"))
        .alias("target_data_type_len"),
        "rule_count",
    )
