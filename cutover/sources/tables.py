"""Reading the batch's input tables from a folder of Parquet files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output or intermediate tables.

    It lies under the shared folder the cluster names in
    ``spark.checkpoint.dir``; a machine-local temporary folder would not be
    visible to other executors or survive the loss of one.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or pass an output path")
    return f"{base.rstrip('/')}/cutover-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Writes ``df`` as a Parquet table (by default in a fresh work folder) and
    returns it read back: lineage is cut, later readers scan only the columns
    they need, and a lost executor costs a re-read, not a recomputation."""
    spark = df.sparkSession
    target = path or work_folder(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
