"""The history of converted risks: which versions of a risk were valid when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cutover.operators.history import history, load_dates
from cutover.plans.convert import RUN_DATE
from cutover.plans.risk import risk_conversion
from cutover.sources.tables import read_table, work_folder

VERSION = ("risk_id", "risk_dmn_cd", "active_ind", "created_dt", "status_cd")


def risk_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads the run dates of the risk extract into the history under ``out`` (a new one
    by default) and returns all of its periods.

    Run dates that the history has already are replaced, so an extract that was
    delivered late or again can be loaded at any time.
    """
    target = out or work_folder(spark, "risk_history")
    load_dates(risk_conversion(spark, folder), read_table(spark, folder, "risk_extract"), RUN_DATE, VERSION, target)
    return history(spark, target, VERSION)
