"""A history of rows as validity periods, kept in a folder of Parquet files.

A *version* is a distinct combination of a row's values. Each of its unbroken
stretches of dates is stored once, with its first and last date, so that a value
that stays for a year takes one row instead of hundreds. Which rows a date had can
still be read exactly.

Periods lie by the first characters of their last date (its month). Loading dates
changes only periods that reach the date before the earliest loaded one, so a daily
load rewrites the latest months and leaves the others alone. Each load appends the
files of one new state and then one line of the log that makes it count; a load that
fails before has no effect, and can be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading characters of a date that name its part of the history: yyyyMM.
PART_LENGTH = 6
_LOG = "version int, folder string, replaced_from string, parts array<string>, dates array<string>"


@dataclass(frozen=True)
class _State:
    """What the log says: all dates loaded so far, in order, and the folder that holds each part."""

    version: int
    dates: tuple[str, ...]
    holders: dict[str, str]


def _state(spark: SparkSession, target: str) -> _State:
    try:
        loads = spark.read.schema(_LOG).parquet(f"{target}/log").orderBy("version").collect()
    except AnalysisException:  # nothing was loaded yet
        loads = []
    holders: dict[str, str] = {}
    for load in loads:
        holders = {part: f for part, f in holders.items() if part < load.replaced_from} | dict.fromkeys(load.parts, load.folder)
    return _State(max((x.version for x in loads), default=0), tuple(sorted({d for x in loads for d in x.dates})), holders)


def _part(date: str) -> str:
    return f"m{date[:PART_LENGTH]}"


def _periods(spark: SparkSession, target: str, state: _State, columns: Sequence[str], least: str = "") -> DataFrame:
    """The stored periods of all parts from ``least`` on."""
    schema = ", ".join(f"`{c}` string" for c in [*columns, "valid_from", "valid_to", "part"])
    parts: dict[str, list[str]] = {}
    for part, folder in state.holders.items():
        if part >= least:
            parts.setdefault(folder, []).append(part)
    read = [spark.read.schema(schema).parquet(f"{target}/periods/{f}").where(F.col("part").isin(p)) for f, p in parts.items()]
    return reduce(DataFrame.unionByName, read, spark.createDataFrame([], schema)).drop("part")


def load_dates(rows: DataFrame, dates: DataFrame, date: str, columns: Sequence[str], target: str) -> None:
    """Loads the rows of some dates into the history under ``target``.

    ``dates`` lists the dates loaded (column ``date``), also those without rows: such a
    date ends every stretch. A date that was loaded before is replaced, and one that
    arrives late is fitted in. The order of loads makes no difference. Rows are
    compared as exact text, with NULL a value of its own; repeats count once.
    """
    spark = rows.sparkSession
    loaded = sorted(r[0] for r in dates.select(date).distinct().collect())  # a row for each date
    if not loaded:
        return
    state = _state(spark, target)
    known = sorted({*state.dates, *loaded})
    place = {d: i for i, d in enumerate(known)}
    # A period that ended earlier than this touches none of the loaded dates.
    least = _part(known[max(place[loaded[0]] - 1, 0)])
    numbers = F.broadcast(spark.createDataFrame(list(place.items()), "_date string, _place int"))

    old = _periods(spark, target, state, columns, least)
    for bound in ("valid_from", "valid_to"):
        old = old.join(numbers.withColumnsRenamed({"_date": bound, "_place": f"_{bound}"}), bound)
    replaced = F.array(*[F.lit(place[d]) for d in loaded])
    kept = F.array_except(F.sequence("_valid_from", "_valid_to"), replaced)
    new = rows.select(*columns, F.col(date).alias("_date")).distinct().join(numbers, "_date")
    # A version has at most one number for each date, however many rows it has.
    present = old.select(*columns, kept.alias("_on")).unionByName(
        new.groupBy(*columns).agg(F.collect_list("_place").alias("_on"))
    ).groupBy(*columns).agg(F.array_sort(F.flatten(F.collect_list("_on"))).alias("_on"))
    # A date begins a stretch if the date before lacks the version; likewise for ends.
    begins = F.filter("_on", lambda x, i: F.coalesce(F.get("_on", i - 1) != x - 1, F.lit(True)))
    ends = F.filter("_on", lambda x, i: F.coalesce(F.get("_on", i + 1) != x + 1, F.lit(True)))
    stretches = present.select(*columns, F.inline(F.arrays_zip(begins.alias("_first"), ends.alias("_last"))))
    named = stretches.join(numbers.withColumnsRenamed({"_date": "valid_from", "_place": "_first"}), "_first")
    named = named.join(numbers.withColumnsRenamed({"_date": "valid_to", "_place": "_last"}), "_last")
    part = F.concat(F.lit("m"), F.substring("valid_to", 1, PART_LENGTH)).alias("part")

    folder = uuid.uuid4().hex  # what a failed load left behind is never read
    path = f"{target}/periods/{folder}"
    periods = named.select(*columns, "valid_from", "valid_to", part)
    periods.write.partitionBy("part").parquet(path)
    parts = [r.part for r in _written_parts(spark, path)]
    spark.createDataFrame([(state.version + 1, folder, least, parts, loaded)], _LOG).coalesce(1).write.mode("append").parquet(f"{target}/log")


def _written_parts(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.parquet(path).select("part").distinct().collect()
    except AnalysisException:  # no version is left, so there are no files
        return []


def history(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """All periods: the version's ``columns``, valid_from, valid_to, and is_current (whether
    the latest loaded date has the version)."""
    state = _state(spark, target)
    latest = F.lit(state.dates[-1] if state.dates else None)
    return _periods(spark, target, state, columns).withColumn("is_current", F.col("valid_to") == latest)


def rows_on(spark: SparkSession, target: str, columns: Sequence[str], date: str) -> DataFrame:
    """The distinct rows of one loaded date. Parts that end before it are not read."""
    rows = _periods(spark, target, _state(spark, target), columns, _part(date))
    return rows.where(F.lit(date).between(F.col("valid_from"), F.col("valid_to"))).select(*columns)
