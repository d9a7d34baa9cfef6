"""Converting extract files as they land.

One pass reads and parses every landed file; malformed lines, and all lines of a
file whose header is not its table's, are set aside with their reason. The others
are converted table by table with the table's sheet and written per run date.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.plans.convert import RUN_DATE, TABLES, TableSpec, convert_and_write, rows_per_run_date
from cutover.sources.landing import land_pieces, landed_files, read_landed
from cutover.sources.lines import named_fields
from cutover.sources.tables import materialize, read_table, work_folder


def _header_fits(tables: Sequence[TableSpec]) -> Column:
    """Whether a file's header names its table's columns, in any order and case."""
    names = F.array_sort(F.transform("header", lambda x: F.lower(x)))
    fits = F.lit(False)
    for table in tables:
        want = F.array(*[F.lit(c.lower()) for c in sorted(table.extract_columns, key=str.lower)])
        fits = F.when(F.col("table_nm") == table.table_nm, F.coalesce(names == want, F.lit(False))).otherwise(fits)
    return fits


def convert_files(spark: SparkSession, landing: str, sheet: DataFrame, out: str, tables: Sequence[TableSpec] = TABLES) -> DataFrame:
    """Converts the extract files under ``landing`` and says what became of their lines.

    Converted rows go to ``{out}/converted/{table}`` per run date and lines set
    aside to ``{out}/quarantine`` per table and run date, both replacing what an
    earlier run wrote for the same table and date. A file of a table that is not
    among ``tables`` is set aside whole. A table or run date that fails leaves the
    others alone; its ``rows_written`` is NULL.

    Returns one row per table and run date: files, data_lines (without headers and
    empty lines), quarantined and rows_written.
    """
    parsed = read_landed(spark, landing).withColumn("reason", F.when(~_header_fits(tables), "header").otherwise(F.col("reason")))
    parsed = materialize(parsed, "landed-lines")
    bad = parsed.where("reason IS NOT NULL").select("file_path", "line_no", "reason", "expected", "found", "line_text", "table_nm", RUN_DATE)
    days = parsed.groupBy("table_nm", RUN_DATE).agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
    )
    files = landed_files(spark, landing).groupBy("table_nm", RUN_DATE).agg(F.count(F.lit(1)).alias("files"))
    _replace_days(bad, files, f"{out}/quarantine")

    written = []
    for table in tables:
        lines = parsed.where((F.col("table_nm") == table.table_nm) & F.col("reason").isNull())
        extract = lines.select(RUN_DATE, *named_fields(table.extract_columns))
        path = f"{out}/converted/{table.table_nm}"
        failed = convert_and_write(extract, sheet, table, path)
        written.append(rows_per_run_date(extract, sheet, table, path, failed).select(F.lit(table.table_nm).alias("table_nm"), "*", F.lit(True).alias("tried")))
    rows = reduce(DataFrame.unionByName, written)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return files.join(days, ["table_nm", RUN_DATE], "left").join(rows, ["table_nm", RUN_DATE], "left").select(
        "table_nm", RUN_DATE, "files", count("data_lines"), count("quarantined"),
        F.when(F.col("tried").isNull(), 0).otherwise(F.col("rows_written")).cast("long").alias("rows_written"),
    )


def _replace_days(bad: DataFrame, days: DataFrame, path: str) -> None:
    """Writes quarantined lines per table and run date. A day without any gets an
    empty folder, so that lines of an earlier run don't stay."""
    none = days.select("table_nm", RUN_DATE).join(bad.select("table_nm", RUN_DATE).distinct(), ["table_nm", RUN_DATE], "left_anti")
    rows = bad.unionByName(none, allowMissingColumns=True)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("table_nm", RUN_DATE).parquet(path)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The lines that ``convert_files`` has set aside under ``out``, each with its reason."""
    schema = f"file_path string, line_no long, reason string, expected int, found int, line_text string, table_nm string, {RUN_DATE} string"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").where("reason IS NOT NULL")


def convert_landed_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lands every piece of the extract files as a delimited file of its own, then
    converts all of them; see ``convert_files``."""
    root = out or work_folder(spark, "landed")
    land_pieces(read_table(spark, folder, "extract_lines"), f"{root}/landing")
    return convert_files(spark, f"{root}/landing", read_table(spark, folder, "mapping_rules"), root)
