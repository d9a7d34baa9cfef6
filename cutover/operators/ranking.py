"""Ranking inside groups that may be far too large for one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
When one key holds a third of the data, that task is the whole job. The
functions here compute the same ranks while spreading any single group over
many tasks:

1. Every row needs its own sort position, or the range partitioner cannot
   split a group of identical rows. ``ranks`` takes rows already counted together
   (a weight per distinct row) and cuts a weight above ``EXPAND_CHUNK`` into
   chunk rows, each with its own position. Positions depend on values alone, so
   a task that runs again gives the same ranks.
2. Rows are range-partitioned on (group, order). The sampled bounds split a
   large group across partitions in order, so each task holds a sorted slice.
3. Each slice computes its local running sum and is written as a Parquet
   table in the checkpoint folder (lineage cut, survives executor loss). Only
   the first group of a slice can have rows in earlier slices, so the carried-in
   offsets come from two boundary rows per slice and are at most one row per
   slice: a table bounded by the partition count, safe to broadcast whatever
   the data size.
4. Each chunk row becomes one row per rank in the task that holds it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cutover.sources.tables import work_folder

# Largest weight one row carries into the ranking; heavier rows are split.
EXPAND_CHUNK = 100_000


def _partitions(df: DataFrame) -> int:
    """Slices grow with the input: as many as it has splits, at least the usual number."""
    return max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def split_weights(df: DataFrame, weight: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Replaces each row of weight w by ceil(w / chunk) rows of weight at most
    ``chunk``, numbered by ``_chunk`` in order."""
    return df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(weight) - 1) / chunk).cast("long"))),
    ).withColumn(
        weight, F.least(F.lit(chunk).cast("long"), F.col(weight) - F.col("_chunk") * chunk)
    )


def _null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def carried_offsets(bounds: Sequence) -> list[tuple]:
    """Offsets of groups that continue from earlier slices.

    ``bounds`` holds, per non-empty slice, its first and last group and their
    weight in the slice. Walking the slices in order, a slice whose first group
    equals the group still open from earlier slices gets that group's running
    total. At most one row per slice.
    """
    carried = []
    open_group, running = None, 0
    for b in sorted(bounds, key=lambda r: r["_slice"]):
        first, last = tuple(b["_first"]), tuple(b["_last"])
        if first == open_group:
            carried.append((b["_slice"], *first, running))
            if last == open_group:
                running += b["_first_total"]
                continue
        open_group, running = last, b["_last_total"]
    return carried


def running_offset(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
    out: str,
    num_partitions: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over rows of the same group that sort first.

    Equivalent to ``sum(weight) over (partition by group order by order rows
    between unbounded preceding and 1 preceding)``, 0 for the first row, but no
    group is ever held by a single task. The sliced table is written as Parquet
    under ``work`` (by default a fresh folder under the session's checkpoint
    folder), so this call runs one job and the result has a short lineage.
    """
    spark = df.sparkSession
    n = num_partitions or _partitions(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    pid = "_slice"
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols).withColumn(
        pid, F.spark_partition_id()
    )
    in_slice = Window.partitionBy(pid, *group)
    local = ranged.withColumn(
        "_local",
        F.coalesce(
            F.sum(weight).over(
                in_slice.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ),
    ).withColumn("_slice_total", F.sum(weight).over(in_slice))
    path = work or work_folder(spark, "ranks")
    local.write.mode("overwrite").parquet(path)
    local = spark.read.parquet(path)

    key = F.struct(*group)
    bounds = (
        local.groupBy(pid)
        .agg(
            F.min(key).alias("_first"),
            F.min_by("_slice_total", key).alias("_first_total"),
            F.max(key).alias("_last"),
            F.max_by("_slice_total", key).alias("_last_total"),
        )
        .collect()
    )
    group_fields = [f for f in local.schema if f.name in group]
    schema = StructType(
        [StructField(pid, IntegerType()), *group_fields, StructField("_offset", LongType())]
    )
    carried = spark.createDataFrame(carried_offsets(bounds), schema)
    joined = local.join(F.broadcast(carried), _null_safe_on(local, carried, [pid, *group]), "left")
    return joined.select(
        *[local[c] for c in local.columns if c not in (pid, "_local", "_slice_total")],
        (local["_local"] + F.coalesce(carried["_offset"], F.lit(0))).cast("long").alias(out),
    )


def ranks(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weight: str,
    out: str,
    chunk: int = EXPAND_CHUNK,
) -> DataFrame:
    """One row per rank within each group: a row of weight w sorting after rows
    of total weight s gets ranks s+1 .. s+w (as ``out``), in ``order``.

    ``weight`` and the helper columns are dropped from the result.
    """
    split = split_weights(df, weight, chunk)
    started = running_offset(split, group, [*order, F.col("_chunk")], weight, "_start")
    return started.select(
        *[c for c in started.columns if c not in (weight, "_chunk", "_start")],
        F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col(weight))).alias(out),
    )
