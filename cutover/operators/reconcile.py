"""Key-based reconciliation of a legacy table with its converted replacement.

``align`` pairs the rows of the two sides and labels every pair or one-sided
row. Rows sharing a key are paired one to one by rank, each side ordered by
its compared columns, so repeated keys pair deterministically instead of
multiplying. Every other output (counts, one-sided rows, differing cells,
column statistics, samples, duplicate-key report) is a small aggregation or
filter over the aligned table.

Scale notes. Both sides are shuffled once, by key: ranking and pairing are
windows over that one partitioning, so there is no join. Rows are sorted by a hash
of their key first, so that most comparisons are of two numbers, and legacy rows come
first in both windows, so that the second finds its rows nearly in order. Keys with
more rows than one task should hold are found first, by counting rows per range of
key hashes. Those are ranked by a range-partitioned running count
and paired by key and rank, which spreads a single key over all tasks (see
``cutover.operators.ranking``). Ranks depend on the rows' values alone, so a task
that runs again gives the same ones.
Keys are matched as exact text with NULL and '' alike; compared values match
when both are blank, equal as text, or integer text of equal value.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.text import as_number, col_of, is_blank, normal_form, values_match
from cutover.operators.ranking import ranks
from cutover.sources.inference import type_code

EQUAL = "equal"
CHANGED = "changed"
LEGACY_ONLY = "legacy_only"
CONVERTED_ONLY = "converted_only"

# Rows of one key that a single task may rank; keys with more are spread.
HEAVY_ROWS = 1_000_000
# Buckets of key hashes whose rows are counted to find such keys.
KEY_BUCKETS = 65_536
# The columns of ``without_equal_values`` that hold type codes and how many pairs a row stands for.
TYPE_CODES = "type_codes"
PAIRS = "pairs"


@dataclass(frozen=True)
class ReconSpec:
    """What to compare.

    ``by`` columns split the comparison into independent parts (a run date):
    rows pair only within the same ``by`` values. ``keys`` identify a row
    within a part; ``compare`` are the value columns.
    """

    keys: tuple[str, ...]
    compare: tuple[str, ...]
    by: tuple[str, ...] = ()

    def legacy(self, c: str) -> str:
        return f"legacy_{c}"

    def converted(self, c: str) -> str:
        return f"converted_{c}"


def drop_ignored(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Drops volatile columns (publication stamps), matching names case-insensitively."""
    lowered = {i.lower() for i in ignore}
    return df.select(*[col_of(c) for c in df.columns if c.lower() not in lowered])


def same_columns(legacy: DataFrame, converted: DataFrame, ignore: Sequence[str] = ()) -> bool:
    """Whether both sides have the same column names, case ignored."""
    lowered = {i.lower() for i in ignore}
    left = {c.lower() for c in legacy.columns} - lowered
    right = {c.lower() for c in converted.columns} - lowered
    return left == right


def _side(df: DataFrame, spec: ReconSpec, tag: str, trace: Sequence[str]) -> DataFrame:
    traced = [col_of(t).cast("string") if tag == "C" else F.lit(None).cast("string") for t in trace]
    return df.select(
        F.lit(tag == "C").alias("_new"),
        *[col_of(b).alias(b) for b in spec.by],
        *[col_of(c).cast("string").alias(f"_v{i}") for i, c in enumerate(spec.compare)],
        *[col_of(k).alias(f"_rk{i}") for i, k in enumerate(spec.keys)],
        *[t.alias(f"_t{i}") for i, t in enumerate(traced)],
    )


def heavy_buckets(rows: DataFrame, bucket: Column, least: int) -> list[int]:
    """The values of ``bucket`` that more than ``least`` rows share: at most ``KEY_BUCKETS``.

    A key with more than ``least`` rows is always in one of them. Other keys of the
    same bucket are treated like it, which changes no rank.
    """
    return [r[0] for r in rows.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select("b").collect()]


def align(legacy: DataFrame, converted: DataFrame, spec: ReconSpec, trace: Sequence[str] = ()) -> DataFrame:
    """Pairs both sides by key and rank and labels each pair or one-sided row.

    Within a key each side is ordered by its compared columns, then by the text
    of its key (NULL first). ``trace`` names further columns of the converted side
    that order rows which still tie and are carried along.

    Columns: the ``by`` columns; each key (the legacy side's text when it has
    the row, else the converted side's); ``pair_rank`` (1-based rank within the
    key, long); ``status``; ``in_legacy`` and ``in_converted``;
    ``legacy_<c>`` / ``converted_<c>`` for every compared column; and the
    ``trace`` columns (NULL for legacy-only rows).
    """
    raw = [f"_rk{i}" for i in range(len(spec.keys))]
    key_text = {f"_nk{i}": F.coalesce(F.col(r).cast("string"), F.lit("")) for i, r in enumerate(raw)}
    key = [*spec.by, *key_text]
    values = [f"_v{i}" for i in range(len(spec.compare))]
    traced = [f"_t{i}" for i in range(len(trace))]
    # Compared field by field: the normal forms pair the rows, and the other fields only fix
    # the order of rows whose values match but are spelled differently.
    normal = F.struct(*[normal_form(F.col(v)).alias(v) for v in values])
    row = F.struct(normal.alias("normal"), *raw, *traced, *values).alias("_row")
    rows = _side(legacy, spec, "L", trace).unionByName(_side(converted, spec, "C", trace))

    hashed = F.xxhash64(*spec.by, *key_text.values())
    bucket = F.pmod(hashed, F.lit(KEY_BUCKETS)).cast("int")
    heavy = heavy_buckets(rows, bucket, HEAVY_ROWS)
    light = rows.where(~bucket.isin(heavy)) if heavy else rows
    # Rows are shuffled as they were read; what they are sorted by is worked out after that.
    spread = light.withColumn("_hash", hashed).repartition("_hash").withColumns(key_text).select("_hash", *key, "_new", row)
    in_key = Window.partitionBy("_hash", *key, "_new").orderBy("_row")
    ranked = spread.withColumn("pair_rank", F.row_number().over(in_key).cast("long"))
    paired = _pair_neighbours(ranked, ["_hash", *key]).drop("_hash")
    if heavy:
        copies = rows.where(bucket.isin(heavy)).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumns(key_text)
        heavy_ranked = ranks(copies.select("_new", *key, row, "_copies"), ["_new", *key], ["_row"], "_copies", "pair_rank")
        paired = paired.unionByName(_pair_neighbours(heavy_ranked, [*key, "pair_rank"]))

    in_l, in_c = F.col("_l").isNotNull(), F.col("_c").isNotNull()
    names = {spec.legacy(c): F.col(f"_l._v{i}") for i, c in enumerate(spec.compare)}
    names |= {spec.converted(c): F.col(f"_c._v{i}") for i, c in enumerate(spec.compare)}
    all_match = F.col("_l.normal") == F.col("_c.normal")
    status = (
        F.when(in_l & in_c, F.when(all_match, F.lit(EQUAL)).otherwise(F.lit(CHANGED)))
        .when(in_l, F.lit(LEGACY_ONLY))
        .otherwise(F.lit(CONVERTED_ONLY))
    )
    return paired.select(
        *spec.by,
        *[F.when(in_l, F.col(f"_l.{r}")).otherwise(F.col(f"_c.{r}")).alias(k) for k, r in zip(spec.keys, raw)],
        "pair_rank",
        status.alias("status"),
        in_l.alias("in_legacy"),
        in_c.alias("in_converted"),
        *[value.alias(name) for name, value in names.items()],
        *[F.col(f"_c._t{i}").alias(t) for i, t in enumerate(trace)],
    )


def _pair_neighbours(ranked: DataFrame, part: Sequence[str]) -> DataFrame:
    """Joins each legacy row with the converted row of the same key and rank.

    Sorted by rank, legacy first, the two are neighbours. ``part`` is what the
    rows are partitioned by: the key, or the key and rank of keys that are spread.
    """
    beside = Window.partitionBy(*part).orderBy("pair_rank", "_new")
    near = {
        "_after": F.lead("pair_rank").over(beside), "_next": F.lead("_row").over(beside), "_before": F.lag("pair_rank").over(beside),
    }
    kept = ranked.withColumns(near).where(~F.col("_new") | F.col("_before").isNull() | (F.col("_before") != F.col("pair_rank")))
    keys = [c for c in part if c != "pair_rank"]
    return kept.select(
        *keys,
        "pair_rank",
        F.when(~F.col("_new"), F.col("_row")).alias("_l"),
        F.when(F.col("_new"), F.col("_row")).when(F.col("_after") == F.col("pair_rank"), F.col("_next")).alias("_c"),
    )


def without_equal_values(aligned: DataFrame, spec: ReconSpec) -> DataFrame:
    """The alignment as a report needs it, much smaller to save and to read: equal pairs keep
    neither keys nor values, as no count, statistic or sample shows them, and those that are
    then alike become one row with their number in ``pairs``. Ranks above 1 count as 2 there,
    which still tells that a key repeats.

    ``type_codes`` has a digit (see ``type_code``) for every key and compared value of
    the legacy side, then of the converted side, so that column types can still be told.
    """
    keys = {f"_key_type{i}": type_code(col_of(k).cast("string")) for i, k in enumerate(spec.keys)}
    legacy = {f"_type{i}": type_code(col_of(spec.legacy(c))) for i, c in enumerate(spec.compare)}
    same = [col_of(spec.legacy(c)) == col_of(spec.converted(c)) for c in spec.compare]
    # Most pairs have the same text on both sides, which is looked at once.
    converted = [F.when(s, F.col(t)).otherwise(type_code(col_of(spec.converted(c)))) for s, t, c in zip(same, legacy, spec.compare)]
    sides = [F.when(F.col(f"in_{side}"), F.concat(*keys)).otherwise("3" * len(keys)) for side in ("legacy", "converted")]
    unequal = F.col("status") != EQUAL
    shown = [*spec.keys, *map(spec.legacy, spec.compare), *map(spec.converted, spec.compare)]
    kept = {c: F.when(unequal, col_of(c)) if c in shown else col_of(c) for c in aligned.columns}
    kept["pair_rank"] = F.when(unequal, F.col("pair_rank")).otherwise(F.least("pair_rank", F.lit(2)))
    rows = aligned.withColumns(keys | legacy).select(
        *[value.alias(c) for c, value in kept.items()],
        F.concat(sides[0], *legacy, sides[1], *converted).alias(TYPE_CODES),
    )
    return rows.groupBy(*map(col_of, rows.columns)).agg(F.count(F.lit(1)).alias(PAIRS))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def outcome_counts(aligned: DataFrame, spec: ReconSpec) -> DataFrame:
    """Per ``by`` value: rows per side, equal and changed pairs, one-sided rows,
    and whether any key repeats on either side (a rank above 1 exists)."""
    s = F.col("status")
    pairs = F.col(PAIRS) if PAIRS in aligned.columns else F.lit(1)

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, pairs)), F.lit(0)).cast("long")

    return aligned.groupBy(*spec.by).agg(
        total(F.col("in_legacy")).alias("legacy_rows"),
        total(F.col("in_converted")).alias("converted_rows"),
        total(s == EQUAL).alias("equal"),
        total(s == CHANGED).alias("changed"),
        total(s == LEGACY_ONLY).alias("legacy_only"),
        total(s == CONVERTED_ONLY).alias("converted_only"),
        (F.max("pair_rank") > 1).alias("keys_repeat"),
    )


def one_sided_rows(aligned: DataFrame, spec: ReconSpec, side: str) -> DataFrame:
    """The rows found on one side only (``side`` is 'legacy' or 'converted'), with their values."""
    if side not in ("legacy", "converted"):
        raise ValueError("side must be 'legacy' or 'converted'")
    status = LEGACY_ONLY if side == "legacy" else CONVERTED_ONLY
    return aligned.where(F.col("status") == status).select(
        *spec.by, *spec.keys, *[F.col(f"{side}_{c}").alias(c) for c in spec.compare]
    )


def _differing_cells(aligned: DataFrame, spec: ReconSpec, *columns: str) -> DataFrame:
    """The ``columns`` of each changed pair with the name and both values of every cell that differs."""
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(spec.legacy(c)).alias("legacy_value"),
            F.col(spec.converted(c)).alias("converted_value"),
            values_match(F.col(spec.legacy(c)), F.col(spec.converted(c))).alias("_match"),
        )
        for c in spec.compare
    ]
    rows = aligned.where(F.col("status") == CHANGED).select(*columns, F.inline(F.array(*cells)))
    return rows.where(~F.col("_match")).drop("_match")


def cell_diffs(aligned: DataFrame, spec: ReconSpec) -> DataFrame:
    """One row per differing cell of a changed pair: column name and both values."""
    return _differing_cells(aligned, spec, *spec.by, *spec.keys, "pair_rank")


def column_stats(aligned: DataFrame, spec: ReconSpec, each: bool = False) -> DataFrame:
    """Per compared column over all pairs, or for ``each`` value of the ``by`` columns: unequal pairs, pairs with exactly one
    blank value, and the largest absolute difference among unequal numeric pairs.

    One aggregation pass for all columns, turned into rows afterwards.
    """
    changed = F.col("status") == CHANGED  # in equal pairs all values match
    aggs = []
    for i, c in enumerate(spec.compare):
        left, right = F.col(spec.legacy(c)), F.col(spec.converted(c))
        unequal = changed & ~values_match(left, right)
        diff = F.abs(as_number(left) - as_number(right))
        aggs += [
            _count_if(unequal).alias(f"u{i}"),
            _count_if(changed & (is_blank(left) != is_blank(right))).alias(f"n{i}"),
            F.max(F.when(unequal, diff)).alias(f"d{i}"),
        ]
    by = spec.by if each else ()
    wide = aligned.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"u{i}").alias("unequal"),
                F.col(f"n{i}").alias("null_one_side"),
                F.col(f"d{i}").cast("double").alias("max_abs_diff"),
            )
            for i, c in enumerate(spec.compare)
        ]
    )
    return wide.select(*by, F.inline(rows))


def duplicate_keys(aligned: DataFrame, spec: ReconSpec) -> DataFrame:
    """Keys with more than one row on some side, and how their rows paired."""
    s = F.col("status")
    nk = [F.coalesce(F.col(k), F.lit("")).alias(f"_nk_{k}") for k in spec.keys]
    grouped = aligned.groupBy(*spec.by, *nk).agg(
        *[
            F.coalesce(
                F.max(F.when(F.col("in_legacy"), F.col(k))), F.max(F.col(k))
            ).alias(k)
            for k in spec.keys
        ],
        _count_if(F.col("in_legacy")).alias("legacy_rows"),
        _count_if(F.col("in_converted")).alias("converted_rows"),
        _count_if(s == EQUAL).alias("equal_pairs"),
        _count_if(s == CHANGED).alias("changed_pairs"),
    )
    return grouped.where((F.col("legacy_rows") > 1) | (F.col("converted_rows") > 1)).select(
        *spec.by,
        *spec.keys,
        "legacy_rows",
        "converted_rows",
        F.least("legacy_rows", "converted_rows").alias("pairs"),
        "equal_pairs",
        "changed_pairs",
    )


def samples(aligned: DataFrame, spec: ReconSpec, n: int = 10, each: bool = False) -> DataFrame:
    """Up to ``n`` examples per differing column and per one-sided set, over all
    rows or for ``each`` value of the ``by`` columns.

    Examples are the lowest (by columns, keys) in text order, so they are
    repeatable. Columns: group, rank, the by columns, keys, legacy_value,
    converted_value (NULL for whole-row groups). The per-group limit runs
    before the shuffle, so at most ``n`` rows per group and task move.
    """
    cells = _differing_cells(aligned, spec, *spec.by, *spec.keys).select(
        F.col("column_name").alias("group"),
        *spec.by,
        *spec.keys,
        "legacy_value",
        "converted_value",
    )
    whole = aligned.where(F.col("status").isin(LEGACY_ONLY, CONVERTED_ONLY)).select(
        F.col("status").alias("group"),
        *spec.by,
        *spec.keys,
        F.lit(None).cast("string").alias("legacy_value"),
        F.lit(None).cast("string").alias("converted_value"),
    )
    order = Window.partitionBy("group", *(spec.by if each else ())).orderBy(
        *[F.col(c).cast("string").asc_nulls_first() for c in [*spec.by, *spec.keys]]
    )
    return (
        cells.unionByName(whole)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("group", F.col("rank").cast("int").alias("rank"), *spec.by, *spec.keys, "legacy_value", "converted_value")
    )
