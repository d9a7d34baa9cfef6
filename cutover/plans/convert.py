"""Converting dated extracts into target tables.

One plan converts every run date of a table at once: the run date is a column,
the sheet becomes one projection (plus a generator for list splitting), and
the output is written partitioned by run date. Rows are brought together by run
date for the write; only where that fails are run dates taken one by one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Iterable, Mapping, Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.plans.mapping import (
    DEFAULT_CUSTOM,
    CustomTransform,
    RunContext,
    apply_mapping,
    publication_id,
)
from cutover.plans.sheet import checked_rules, load_rules
from cutover.sources.delimited import CONVERTED_DIALECT, read_table_folder, write_delimited

log = logging.getLogger(__name__)

RUN_DATE = "run_date"
# Columns of the two daily extracts, in file order.
RISK_MASTER_COLUMNS = ("risk_id", "active", "create_time", "status", "risk_dmn")
RISK_EXPOSURE_COLUMNS = ("exposure_id", "risk_id", "cpty_nm", "ccy", "amount", "snap_dt", "data_dt")


@dataclass(frozen=True)
class TableSpec:
    """A table to convert.

    ``table_nm`` names its sheet, ``extract_columns`` are those of its extract and
    ``extract`` and ``legacy`` the tables that hold the extract's rows and the
    legacy platform's output. ``custom`` has its own custom rules by target column
    (lower case).
    """

    table_nm: str
    extract_columns: tuple[str, ...]
    extract: str | None = None
    legacy: str | None = None
    custom: Mapping[str, CustomTransform] = field(default_factory=dict)

    @property
    def rules(self) -> dict[tuple[str, str], CustomTransform]:
        """The custom rules that apply to this table, by table and target."""
        return DEFAULT_CUSTOM | {(self.table_nm, target): rule for target, rule in self.custom.items()}


RISK_MASTER = TableSpec("risk_master", RISK_MASTER_COLUMNS, "risk_extract", "legacy_output")
RISK_EXPOSURE = TableSpec("risk_exposure", RISK_EXPOSURE_COLUMNS, "exposure_extract", "legacy_exposure")
TABLES = (RISK_MASTER, RISK_EXPOSURE)


def convert(
    extract: DataFrame,
    sheet: DataFrame,
    table_nm: str,
    publn_id: str | None = None,
    run_date_column: str = RUN_DATE,
    custom: Mapping[tuple[str, str], CustomTransform] | None = None,
    validate: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Maps an extract with its table's sheet, then writes NULL as ''.

    The extract holds every column as nullable text plus ``run_date_column``,
    which feeds ``load_dt`` and is kept as the last column so the result can be
    written per run date. ``keep`` names further columns of the extract that follow
    as they are. The sheet is validated first; a sheet with errors raises
    ``SheetError`` before any data is read.
    """
    registry = dict(DEFAULT_CUSTOM if custom is None else custom)
    source_columns = [c for c in extract.columns if c != run_date_column]
    if validate:
        rules = checked_rules(sheet, table_nm, source_columns, registry.keys())
    else:
        rules = load_rules(sheet, table_nm)
    context = RunContext(
        table_nm=table_nm,
        run_date_column=run_date_column,
        publn_id=publn_id or publication_id(),
    )
    mapped = apply_mapping(extract, rules, context, registry, keep=[run_date_column, *keep])
    return mapped.na.fill("", subset=[c for c in mapped.columns if c not in keep])


def target_columns(converted: DataFrame, run_date_column: str = RUN_DATE) -> list[str]:
    return [c for c in converted.columns if c != run_date_column]


def write_converted(
    converted: DataFrame,
    path: str,
    run_date_column: str = RUN_DATE,
    single_file: bool = False,
) -> None:
    """Writes one headed converted-dialect folder per run date under ``path``.

    Re-running a run date replaces that date's folder only.
    """
    write_delimited(
        converted,
        path,
        CONVERTED_DIALECT,
        partition_by=[run_date_column],
        single_file=single_file,
    )


def own_run_dates(extract: DataFrame, converted: DataFrame, path: str, run_date_column: str = RUN_DATE) -> list[str]:
    """The run dates of an extract, after its conversion was written over earlier output.

    A run date whose rows all disappeared wrote nothing, so its earlier files are
    replaced by an empty headed one here. Both lists hold run dates only.
    """
    dates = [r[0] for r in extract.select(run_date_column).distinct().collect()]
    filled = {r[0] for r in converted.select(run_date_column).distinct().collect()}
    nothing = converted.drop(run_date_column).limit(0)
    for date in set(dates) - filled:
        write_delimited(nothing, f"{path}/{run_date_column}={quote(str(date))}", CONVERTED_DIALECT)
    return dates


def convert_and_write(extract: DataFrame, sheet: DataFrame, table: TableSpec, path: str) -> dict[str, str]:
    """Converts ``extract`` and writes it per run date under ``path``, whatever fails.

    All run dates go at once; if that fails, they go one by one, so that one bad
    date doesn't cost the others. Returns the failed run dates with their errors.
    """

    def attempt(rows: DataFrame) -> None:
        converted = convert(rows, sheet, table.table_nm, custom=table.rules)
        write_converted(converted, path)
        own_run_dates(rows, converted, path)

    try:
        attempt(extract)
        return {}
    except Exception as exc:
        log.error("conversion of %s failed, taking its run dates one by one: %s", table.table_nm, exc)
    failed = {}
    for (date,) in extract.select(RUN_DATE).distinct().collect():
        try:
            attempt(extract.where(F.col(RUN_DATE).eqNullSafe(F.lit(date))))
        except Exception as exc:
            log.error("conversion of %s for %s failed: %s", table.table_nm, date, exc)
            failed[date] = str(exc).splitlines()[0]
    return failed


def read_converted(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    run_date_column: str = RUN_DATE,
) -> DataFrame:
    """Reads a converted table back from its files: text columns, '' for empty."""
    return read_table_folder(spark, path, columns, [run_date_column], CONVERTED_DIALECT)


def rows_per_run_date(extract: DataFrame, sheet: DataFrame, table: TableSpec, path: str, failed: Iterable[str] = ()) -> DataFrame:
    """Each run date of ``extract`` with its ``rows_written``, counted from the files
    that its conversion wrote under ``path``; NULL where that ``failed``."""
    dates = extract.select(RUN_DATE).distinct()
    columns = list(dict.fromkeys(rule.target_column for rule in load_rules(sheet, table.table_nm)))
    try:
        written = read_converted(extract.sparkSession, path, columns).groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("rows_written"))
    except AnalysisException:  # there is no folder, as every run date failed
        written = dates.select(RUN_DATE, F.lit(0).alias("rows_written"))
    rows = F.when(~F.col(RUN_DATE).isin(*failed), F.coalesce("rows_written", F.lit(0)))
    return dates.join(written, RUN_DATE, "left").select(RUN_DATE, rows.cast("long").alias("rows_written"))


def convert_extract_files(
    spark: SparkSession,
    paths: Sequence[str],
    run_date: str,
    sheet: DataFrame,
    table_nm: str,
    out: str,
    publn_id: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Converts one run date's landed extract files and writes that date's folder.

    The files are read strictly in the extract dialect (every column nullable
    text, padding trimmed, empty fields NULL): a row with the wrong number of
    fields fails the job. Writing replaces only ``run_date``'s folder under
    ``out``. Returns the converted rows read back from the written files.
    """
    from cutover.sources.delimited import EXTRACT_DIALECT, read_delimited

    extract = read_delimited(spark, list(paths), EXTRACT_DIALECT, strict=True)
    extract = extract.withColumn(RUN_DATE, F.lit(run_date))
    converted = convert(extract, sheet, table_nm, publn_id=publn_id)
    columns = target_columns(converted)
    write_converted(converted, out, single_file=single_file)
    return read_converted(spark, out, columns).where(F.col(RUN_DATE) == run_date)
