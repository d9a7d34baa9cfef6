"""Run history: what each table run did, and what must be redone after a stop.

The run log has one line per attempt of a stage (convert or reconcile) of a
table on a run date; a line may be logged twice, and lines with the same
``log_id`` are one line. The latest attempt of a stage is the one with the
highest attempt number, ties going to the latest start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = ("run_date", "table_nm", "stage")
SUCCESS = "SUCCESS"


def distinct_lines(run_log: DataFrame) -> DataFrame:
    return run_log.dropDuplicates(["log_id"])


def _latest(col: str):
    return F.max_by(F.col(col), F.struct("attempt", "started_at"))


def run_status(run_log: DataFrame) -> DataFrame:
    """Per run date, table and stage: attempts, final status, failures, seconds
    spent (whole seconds of finished lines) and rows converted by the final line."""
    lines = distinct_lines(run_log)
    seconds = F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at"))
    state = lines.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        _latest("status").alias("final_status"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failures"),
        F.coalesce(F.sum(F.when(F.col("ended_at").isNotNull(), seconds)), F.lit(0)).cast("long").alias("seconds"),
        _latest("rows_out").cast("long").alias("rows_out"),
    )
    return state.withColumn("rows_out", F.when(F.col("final_status") == "SUCCESS", F.col("rows_out")))


def runs_to_redo(run_log: DataFrame, tables: DataFrame, convert_stage: str = "convert",
                 reconcile_stage: str = "reconcile", reconciled_table: str = "risk_master") -> DataFrame:
    """Stages whose latest attempt did not succeed (failed or stopped while
    running), plus a reconcile still owed for each run date of
    ``reconciled_table`` whose latest conversion succeeded but was never
    reconciled. Only tables listed in ``tables`` count. Conversion comes first:
    a table's convert row sorts before its reconcile row."""
    listed = tables.select("table_nm").distinct()
    latest = (
        distinct_lines(run_log)
        .join(listed, "table_nm", "left_semi")
        .groupBy(*RUN)
        .agg(
            _latest("attempt").cast("int").alias("last_attempt"),
            _latest("status").alias("last_status"),
            _latest("started_at").alias("last_started_at"),
        )
    )
    failed = latest.where(F.col("last_status") != SUCCESS)
    converted = latest.where(
        (F.col("table_nm") == reconciled_table)
        & (F.col("stage") == convert_stage)
        & (F.col("last_status") == SUCCESS)
    ).select("run_date", "table_nm")
    reconciled = latest.where(F.col("stage") == reconcile_stage).select("run_date", "table_nm")
    owed = converted.join(reconciled, ["run_date", "table_nm"], "left_anti").select(
        "run_date",
        "table_nm",
        F.lit(reconcile_stage).alias("stage"),
        F.lit(None).cast("int").alias("last_attempt"),
        F.lit(None).cast("string").alias("last_status"),
        F.lit(None).cast(latest.schema["last_started_at"].dataType).alias("last_started_at"),
    )
    return failed.unionByName(owed)
