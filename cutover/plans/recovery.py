"""Loading records that a bad line break had sent to quarantine."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.plans.convert import RUN_DATE, TABLES, TableSpec, convert_and_write
from cutover.sources.lines import PIECE, by_name, parse_fields, parse_lines, piece_headers, quarantined, table_of_file
from cutover.sources.mending import mended_records, still_bad
from cutover.sources.tables import materialize, read_table, work_folder


def mend_and_convert(lines: DataFrame, sheet: DataFrame, out: str, tables: Sequence[TableSpec] = TABLES) -> dict[str, dict[str, str]]:
    """Mends the split records of ``lines`` and adds them to the written output.

    Run dates with a mended record are converted again with all of their records, and
    replace that date's folder under ``{out}/converted/{table}``. So a record is there
    once, however often this runs; other run dates are left alone. Mended records are saved
    in ``{out}/mended`` and the lines that stay malformed in ``{out}/quarantine``.
    Returns the run dates of each table that failed, with their errors.
    """
    parsed = materialize(parse_lines(lines), "parsed-lines")
    bad = quarantined(parsed)
    mended = materialize(mended_records(bad), "mended", f"{out}/mended")
    materialize(still_bad(bad, mended), "quarantine", f"{out}/quarantine")

    records = mended.select(*PIECE, F.col("first_line").alias("line_no"), F.col("record_text").alias("line_text"), F.col("record_text").alias("_text"))
    # As in parsing, each record is read by its own piece's header.
    whole = parse_fields(records.join(piece_headers(lines), list(PIECE)), [*PIECE, "line_no"])
    touched = mended.select("file_name").distinct()
    failed = {}
    for table in tables:
        of_table = table_of_file(F.col("file_name")) == table.table_nm
        dates = [r[0] for r in touched.where(of_table).select(F.substring("file_name", 1, 8)).distinct().collect()]
        if dates:
            rows = by_name(parsed.unionByName(whole).where(of_table), table.extract_columns).where(F.col(RUN_DATE).isin(dates))
            failed[table.table_nm] = convert_and_write(rows.drop(*PIECE, "line_no"), sheet, table, f"{out}/converted/{table.table_nm}")
    return failed


def recover_split_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mends the quarantined records of the extract files that were broken over several
    lines, loads them, and returns them with the lines they came from."""
    root = out or work_folder(spark, "recovered")
    failed = mend_and_convert(read_table(spark, folder, "extract_lines"), read_table(spark, folder, "mapping_rules"), root)
    if any(failed.values()):
        raise RuntimeError(f"mended records could not be loaded: {failed}")
    return spark.read.parquet(f"{root}/mended")
