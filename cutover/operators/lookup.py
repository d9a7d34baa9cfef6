"""As-of code lookup against a dated code map.

A code map holds (code set, source value, target code, effective-from date)
rows; a value's code on date D is the row with the latest effective date not
after D. The map is turned into validity intervals per source value first
(each version is valid until the next one starts), so the lookup becomes an
equi-join on the value plus a range check that matches at most one interval:
no per-row ranking of candidates and no growth of the input.

The interval table is broadcast only when its counted size is below a
limit; beyond it the join is a normal shuffle join, where adaptive execution
splits a hot value's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest interval table (rows) that is broadcast to every task.
BROADCAST_ROWS = 1_000_000
UNKNOWN = "UNKNOWN"


def lookup_key(c: Column) -> Column:
    """Values match after trimming spaces, case ignored."""
    return F.upper(F.trim(c))


def code_versions(code_map: DataFrame, code_set: str) -> DataFrame:
    """Distinct versions of one code set per (key, effective date), with how
    many different codes each holds; the smallest code wins a tie."""
    rows = (
        code_map.where(F.col("code_set") == F.lit(code_set))
        .select(
            lookup_key(F.col("src_value")).alias("lookup_key"),
            F.col("eff_from_dt"),
            F.col("tgt_code"),
        )
        .where(F.col("lookup_key").isNotNull())
        .distinct()
    )
    return rows.groupBy("lookup_key", "eff_from_dt").agg(
        F.min("tgt_code").alias("tgt_code"),
        F.count_distinct("tgt_code").alias("codes"),
        F.sort_array(F.collect_set("tgt_code")).alias("all_codes"),
    )


def conflicting_codes(code_map: DataFrame, code_set: str) -> DataFrame:
    """Lookup keys that hold several codes on one effective date (resolved to the smallest)."""
    return code_versions(code_map, code_set).where(F.col("codes") > 1)


def validity_intervals(code_map: DataFrame, code_set: str) -> DataFrame:
    """(lookup_key, valid_from, valid_to, tgt_code); valid_to is NULL for the current version."""
    versions = code_versions(code_map, code_set)
    by_key = Window.partitionBy("lookup_key").orderBy("eff_from_dt")
    return versions.select(
        "lookup_key",
        F.col("eff_from_dt").alias("valid_from"),
        F.lead("eff_from_dt").over(by_key).alias("valid_to"),
        "tgt_code",
    )


def as_of_lookup(
    rows: DataFrame,
    value: str,
    as_of: str,
    code_map: DataFrame,
    code_set: str,
    out: str,
    default: str = UNKNOWN,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Adds ``out``: the code of ``value`` as of the ``as_of`` date text
    (yyyyMMdd), or ``default`` when no version applies. Row count is kept."""
    intervals = validity_intervals(code_map, code_set)
    if intervals.count() <= broadcast_rows:
        intervals = F.broadcast(intervals)
    key = lookup_key(F.col(value))
    d = F.col(as_of)
    cond = (
        (key == intervals["lookup_key"])
        & (intervals["valid_from"] <= d)
        & (intervals["valid_to"].isNull() | (d < intervals["valid_to"]))
    )
    joined = rows.join(intervals, cond, "left")
    return joined.select(
        *[rows[c] for c in rows.columns],
        F.coalesce(intervals["tgt_code"], F.lit(default)).alias(out),
    )
