"""Profiles of extracts and converted tables before and after conversion.

All profiles are aggregations. Exact distinct counts unpivot the table to
(column, value) pairs and de-duplicate them with a partially aggregated
group-by, so a value that fills a third of a column is combined map-side
instead of landing whole in one task. Approximate profiles use HyperLogLog
sketches (mergeable, one pass, no shuffle of values at all).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.rules import timestamp_to_date
from cutover.functions.text import col_of, compact_date, iso_date, is_decimal_text
from cutover.plans.sheet import Rule

# Log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def distinct_sketch(c: Column) -> Column:
    """An HLL sketch of the distinct non-NULL text values of ``c``.

    The sketch library skips empty strings, so every value gets a fixed one-
    character prefix first: '' is counted like any other value and distinct
    values stay distinct.
    """
    return F.hll_sketch_agg(F.concat(F.lit("\u0001"), c.cast("string")), HLL_LG_K)
# Words a yes/no flag may hold (compared trimmed and upper-cased).
FLAG_WORDS = ("YES", "Y", "TRUE", "NO", "N", "FALSE")


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    )


def column_profile(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, blanks (empty or only spaces), exact distinct
    non-NULL values and the longest value in characters."""
    columns = list(columns or df.columns)
    values = _unpivot(df, columns)
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("blanks"),
        F.count(v).cast("long").alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_chars"),
    ).select("table_name", "column_name", "rows", "nulls", "blanks", "distinct_values", "max_chars")


def approx_column_distinct(
    df: DataFrame, table_name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Per column: exact row count and an estimate of distinct non-NULL values,
    all columns in one aggregation pass of HLL sketches."""
    columns = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.hll_sketch_estimate(distinct_sketch(col_of(c))).alias(f"d{i}") for i, c in enumerate(columns)],
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.col("_rows").cast("long").alias("rows"),
                        F.col(f"d{i}").cast("long").alias("approx_distinct"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows that occur more than once (NULL equal to NULL, text exact), with ``copies``."""
    columns = list(columns or df.columns)
    return (
        df.groupBy(*[col_of(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _present(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def rule_yield(extract: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per source-reading rule target: present source values and how many of
    them the rule could not convert (NULL result, or the rule's default for
    text that is not a flag word or not a number). List-splitting and custom
    rules are not per-value conversions and are left out."""
    measured = []
    for rule in rules:
        f = rule.function
        if not rule.reads_source or f in ("gen_normalize", "custom") or not rule.source:
            continue
        src = col_of(rule.source)
        t = F.trim(src)
        if f == "gen_timestamp_date":
            failed = timestamp_to_date(src).isNull()
        elif f == "gen_convert_flag_func":
            failed = ~F.upper(t).isin(*FLAG_WORDS)
        elif f == "gen_code_lookup":
            failed = ~is_decimal_text(t)
        else:
            failed = F.lit(False)
        measured.append((rule.target_column, _present(src), _present(src) & failed))
    if not measured:
        raise ValueError("the sheet has no per-value source rules")
    wide = extract.agg(
        *[
            x
            for i, (_, present, failed) in enumerate(measured)
            for x in (
                F.count_if(present).cast("long").alias(f"p{i}"),
                F.count_if(failed).cast("long").alias(f"u{i}"),
            )
        ]
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("target_column"),
                        F.col(f"p{i}").alias("present"),
                        F.col(f"u{i}").alias("unconverted"),
                    )
                    for i, (t, _, _) in enumerate(measured)
                ]
            )
        )
    )


def fits_declared(c: Column, data_type: str | None, length: str | None) -> Column:
    """Whether non-blank text fits a declared target type and length.

    numeric(n): optional '-' and at most n digits; decimal(n): digits with an
    optional fraction, at most n digits in all; smallint: an integer from
    -32768 to 32767; char(n)/varchar(n): at most n characters; date with
    length 8: a real yyyyMMdd date; other dates: a real yyyy-MM-dd date.
    Unknown types always fit.
    """
    t = (data_type or "").strip().lower()
    n = (length or "").strip()
    n = int(n) if n.isdigit() else None
    if t == "numeric":
        digits = "+" if n is None else "{1,%d}" % n
        return c.rlike(r"^-?[0-9]" + digits + r"\z")
    if t == "decimal":
        ok = c.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
        if n is not None:
            ok = ok & (F.length(F.regexp_replace(c, r"[^0-9]", "")) <= n)
        return ok
    if t == "smallint":
        v = c.try_cast("int")
        return c.rlike(r"^-?[0-9]+\z") & v.between(-32768, 32767)
    if t in ("char", "varchar"):
        return F.lit(True) if n is None else F.char_length(c) <= n
    if t == "date":
        return compact_date(c).isNotNull() if n == 8 else iso_date(c).isNotNull()
    return F.lit(True)


def declared_type_check(converted: DataFrame, layout: Sequence[tuple[str, str | None, str | None]]) -> DataFrame:
    """Per target column: declared type and length, rows checked, blank values,
    values that do not fit, and the smallest bad value as an example.

    ``layout`` lists (target, declared type, declared length). One pass over
    the table for all columns.
    """
    aggs = []
    for i, (target, data_type, length) in enumerate(layout):
        v = col_of(target).cast("string")
        blank = v.isNull() | (v == "")
        bad = ~blank & ~F.coalesce(fits_declared(v, data_type, length), F.lit(False))
        aggs += [
            F.count_if(blank).cast("long").alias(f"b{i}"),
            F.count_if(bad).cast("long").alias(f"x{i}"),
            F.min(F.when(bad, v)).alias(f"e{i}"),
        ]
    wide = converted.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(target).alias("target_column"),
                        F.lit(data_type).cast("string").alias("target_data_type"),
                        F.lit(length).cast("string").alias("target_data_type_len"),
                        F.col("_rows").cast("long").alias("rows_checked"),
                        F.col(f"b{i}").alias("blank"),
                        F.col(f"x{i}").alias("bad"),
                        F.col(f"e{i}").alias("example_bad"),
                    )
                    for i, (target, data_type, length) in enumerate(layout)
                ]
            )
        )
    )
