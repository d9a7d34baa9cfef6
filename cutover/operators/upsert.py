"""A current-state target kept by key: later run dates replace a key's row.

Keys are dealt by hash to a fixed number of buckets, each a folder of Parquet
versions (``buckets=N/bucket=K/version=V``). A merge rewrites only the buckets that
its batch has keys of: it reads their latest versions, combines them with the batch
by key and appends the result as their next version in one job commit. A failed
merge leaves the earlier versions intact, and merging the batch again mends it.

Per key the row with the greatest load date wins; on equal dates the batch
wins, so re-applying a run date changes nothing. Merging dates one at a time,
all at once, or again after a restart gives the same table. The batch is first
reduced to one row per key by partially aggregated group-bys, so a hot key is
pre-combined map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.sources.tables import materialize

# Buckets of a new target; a target keeps the number it was made with.
BUCKETS = 64


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], date: str, attrs: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest date, the rows it holds on that date and
    the attributes of one of them (the smallest, so the choice is repeatable)."""
    per_date = rows.groupBy(*keys, date).agg(
        F.count(F.lit(1)).cast("long").alias("rows_on_last"),
        F.min(F.struct(*attrs)).alias("_attrs"),
    )
    best = per_date.groupBy(*keys).agg(
        F.max_by(F.struct(date, "rows_on_last", "_attrs"), F.col(date)).alias("_best")
    )
    return best.select(
        *keys,
        F.col(f"_best.{date}").alias(f"last_{date}"),
        F.col("_best.rows_on_last").alias("rows_on_last"),
        *[F.col(f"_best._attrs.{a}").alias(a) for a in attrs],
    )


def latest_folders(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder of each bucket's latest version; none for a new target."""
    try:
        found = spark.read.parquet(target).groupBy("buckets", "bucket").agg(F.max("version").alias("version")).collect()
    except AnalysisException:
        return {}
    return {r.bucket: f"{target.rstrip('/')}/buckets={r.buckets}/bucket={r.bucket}/version={r.version}" for r in found}


def current_rows(spark: SparkSession, target: str) -> DataFrame:
    """The target's rows as of the last merge."""
    return spark.read.parquet(*latest_folders(spark, target).values())


def merge_into(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    keys: Sequence[str],
    date: str,
    attrs: Sequence[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merges converted rows of one or more run dates into the target and returns the new state.

    ``buckets`` counts only for a new target: enough that one task can write a bucket."""
    folders = latest_folders(spark, target)
    parts = [[int(p.split("=")[1]) for p in folder.split("/")[-3:]] for folder in folders.values()]
    n = parts[0][0] if parts else buckets
    version = max((p[2] for p in parts), default=0) + 1
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int").alias("bucket")
    incoming = materialize(latest_by_key(batch, keys, date, attrs).select("*", bucket), "merge-batch")
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    rows = incoming.withColumn("_batch", F.lit(1))
    if old := [folders[b] for b in touched if b in folders]:
        rows = rows.unionByName(spark.read.parquet(*old).select("*", bucket, F.lit(0).alias("_batch")))
    last = f"last_{date}"
    columns = [last, "rows_on_last", *attrs]
    merged = rows.repartition("bucket").groupBy("bucket", *keys).agg(F.max_by(F.struct(*columns), F.struct(last, "_batch")).alias("_row"))
    result = merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns], F.lit(n).alias("buckets"), "bucket", F.lit(version).alias("version"))
    result.write.mode("append").partitionBy("buckets", "bucket", "version").parquet(target)
    return current_rows(spark, target) if touched or folders else merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])
