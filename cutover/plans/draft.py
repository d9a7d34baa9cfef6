"""Drafting a mapping sheet from an extract and the legacy platform's output.

For a table that has no sheet yet, every field rule is tried on every source column,
and each target column gets the rule that gives most of its values. Nothing is joined
row by row: rows are first counted per run date and value, and a rule is as good as
the counts that both have in common.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions import rules as R
from cutover.functions.text import col_of
from cutover.plans.convert import RUN_DATE, TABLES, TableSpec
from cutover.plans.mapping import RunContext
from cutover.plans.sheet import GENERATED, HARD_CODED, SHEET_SCHEMA
from cutover.sources.tables import materialize, read_table, work_folder

# Rules in the order of preference among equally good ones.
FUNCTIONS = (
    GENERATED, HARD_CODED, "gen_trim", "gen_convert_flag_func", "gen_code_lookup", "gen_timestamp_date", "gen_normalize", "gen_str_prefix",
)
_FIELD_RULES = {
    "gen_trim": R.string_trim, "gen_convert_flag_func": R.yes_flag, "gen_code_lookup": R.threshold_code, "gen_timestamp_date": R.timestamp_to_date,
}
# Run values that a draft may stamp; a publication stamp is never compared.
_STAMPS = ("load_dt", "system_id", "target_tbl_nm")


def _values(df: DataFrame, cells: list[Column]) -> DataFrame:
    """A row for each cell (a struct) with its run date, NULL as ''."""
    return df.select(RUN_DATE, F.inline(F.array(*cells))).withColumn("value", F.coalesce("value", F.lit("")))


def _counted(values: DataFrame) -> DataFrame:
    return values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("rows"))


def _candidates(extract: DataFrame, table_nm: str, lengths: Sequence[int]) -> DataFrame:
    """Value counts of the field rules on every source column, and of every run value.

    Columns: run_date, function, source (its position, -1 for none), target (only
    for run values), length (only for prefixes), value and rows. ``lengths`` are those of
    the longest value of each legacy column. Left out is what can't be the best rule: values
    longer than any legacy value, prefixes that cut nothing off and lists of one trimmed
    value, which give no more than ``gen_trim`` does.
    """

    def cell(function: str, source: int, value: Column, target: str | None = None, length: int | None = None) -> Column:
        return F.struct(
            F.lit(FUNCTIONS.index(function)).alias("function"), F.lit(source).alias("source"), F.lit(target).cast("string").alias("target"),
            F.lit(length).cast("int").alias("length"), value.alias("value"),
        )

    context = RunContext(table_nm, run_date_column=RUN_DATE)
    sources = [c for c in extract.columns if c != RUN_DATE]
    longest = extract.agg(*[F.max(F.length(col_of(c))).alias(f"s{i}") for i, c in enumerate(sources)]).first()
    is_list = [F.max(col_of(c).contains(R.LIST_SEPARATOR) | (col_of(c) != R.string_trim(col_of(c)))).alias(f"s{i}") for i, c in enumerate(sources)]
    lists = extract.agg(*is_list).first()
    values = [_values(extract, [cell(GENERATED, -1, context.audit_value(name), target=name) for name in _STAMPS])]
    # Source by source: the code that Spark generates for all rules on all columns is too long for the JVM to compile.
    for i, name in enumerate(sources):
        source = col_of(name)
        cells = [cell(function, i, rule(source)) for function, rule in _FIELD_RULES.items()]
        cells += [cell("gen_str_prefix", i, R.string_prefix(source, n), length=n) for n in lengths if n < (longest[i] or 0)]
        values.append(_values(extract, cells))
        if lists[i]:
            # A list gives one value for each of its tokens, and none if it is NULL.
            tokens = extract.select(RUN_DATE, F.explode(R.list_tokens(source)).alias("token"))
            values.append(_values(tokens, [cell("gen_normalize", i, F.col("token"))]))
    return _counted(reduce(DataFrame.unionByName, values).where(F.length("value") <= max(lengths, default=0)))


def draft_sheet(extract: DataFrame, legacy: DataFrame, table_nm: str, ignore: Sequence[str] = ("publn_id",)) -> DataFrame:
    """The rule that reproduces each legacy column best.

    Columns: table_nm, target_column, transform_function, source_column (the constant
    for ``hard_coded``, NULL for run values), target_data_type_len (characters of the
    longest legacy value), reproduced (rows per run date and value that rule and column
    have in common) and legacy_rows. A column that no rule reproduces has neither
    function nor source. Equally good rules go by ``FUNCTIONS``, then column order.
    """
    targets = [c for c in legacy.columns if c != RUN_DATE and c not in ignore]
    sources = [c for c in extract.columns if c != RUN_DATE]
    cells = [F.struct(F.lit(c).alias("target_column"), col_of(c).cast("string").alias("value")) for c in targets]
    wanted = materialize(_counted(_values(legacy, cells)), "legacy-values")
    filled = F.when(F.col("value") != "", F.col("value"))
    columns = wanted.groupBy("target_column").agg(
        F.max(F.length("value")).alias("target_data_type_len"), F.sum("rows").alias("legacy_rows"),
        F.min(filled).alias("constant"), (F.min(filled) == F.max(filled)).alias("is_constant"),
        F.sum(F.when(filled.isNotNull(), F.col("rows"))).alias("constant_rows"),
    )
    columns = materialize(columns, "legacy-columns")  # a row for each target column
    lengths = sorted({r[0] for r in columns.select("target_data_type_len").collect() if r[0]})

    tried = _candidates(extract, table_nm, lengths).withColumnRenamed("rows", "given")
    both = wanted.join(F.broadcast(columns.select("target_column", "target_data_type_len")), "target_column").join(tried, [RUN_DATE, "value"])
    fits = F.coalesce(F.col("length") == F.col("target_data_type_len"), F.lit(True)) & F.coalesce(F.col("target") == F.lower("target_column"), F.lit(True))
    scores = both.where(fits).groupBy("target_column", "function", "source").agg(F.sum(F.least("rows", "given")).alias("reproduced"))
    constants = _constants(extract, wanted, columns)
    best = scores.unionByName(constants).where("reproduced > 0").groupBy("target_column").agg(
        F.max_by(F.struct("function", "source", "reproduced"), F.struct("reproduced", -F.col("function"), -F.col("source"))).alias("best")
    )
    function = F.get(F.array(*map(F.lit, FUNCTIONS)), F.col("best.function"))
    source = F.when(F.col("best.source") >= 0, F.get(F.array(*map(F.lit, sources)), F.col("best.source")))
    every = legacy.sparkSession.createDataFrame([(c,) for c in targets], "target_column string")
    return every.join(columns, "target_column", "left").join(best, "target_column", "left").select(
        F.lit(table_nm).alias("table_nm"),
        "target_column",
        function.alias("transform_function"),
        F.when(function == HARD_CODED, F.col("constant")).otherwise(source).alias("source_column"),
        F.coalesce("target_data_type_len", F.lit(0)).cast("int").alias("target_data_type_len"),
        F.coalesce("best.reproduced", F.lit(0)).cast("long").alias("reproduced"),
        F.coalesce("legacy_rows", F.lit(0)).cast("long").alias("legacy_rows"),
    )


def _constants(extract: DataFrame, wanted: DataFrame, columns: DataFrame) -> DataFrame:
    """How well a column's only value, on every row of the extract, reproduces it."""
    per_day = extract.groupBy(RUN_DATE).agg(F.count(F.lit(1)).alias("given"))
    single = columns.where("is_constant").select("target_column", F.col("constant").alias("value"))
    rows = wanted.join(F.broadcast(single), ["target_column", "value"]).join(F.broadcast(per_day), RUN_DATE)
    return rows.groupBy("target_column").agg(F.sum(F.least("rows", "given")).alias("reproduced")).select(
        "target_column", F.lit(FUNCTIONS.index(HARD_CODED)).alias("function"), F.lit(-1).alias("source"), "reproduced"
    )


def as_sheet(draft: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The draft in the layout of a mapping sheet, one rule for each of the ``columns`` in
    order. Columns that no rule reproduces are written empty until someone maps them."""
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("target_column")).cast("int")
    values = {
        "rule_seq": place,
        "source_colum": F.col("source_column"),
        "transform_function": F.coalesce("transform_function", F.lit(HARD_CODED)),
        "target_data_type": F.lit("string"),
        "target_data_type_len": F.col("target_data_type_len").cast("string"),
        "transform_logic_description": F.format_string("reproduces %d of %d rows", "reproduced", "legacy_rows"),
    }
    return draft.withColumns(values).select(*[f.split()[0] for f in SHEET_SCHEMA.split(", ")])


def draft_mapping_sheet(spark: SparkSession, folder: str, out: str | None = None, tables: Sequence[TableSpec] = TABLES) -> DataFrame:
    """Drafts the sheet of every table that has legacy output, and saves them as one table
    of rules that the conversion reads (``{out}/mapping_rules.parquet``)."""
    root = out or work_folder(spark, "draft")
    drafts, sheets = [], []
    for table in tables:
        if table.legacy:
            legacy = read_table(spark, folder, table.legacy)
            draft = materialize(draft_sheet(read_table(spark, folder, table.extract), legacy, table.table_nm), "draft", f"{root}/{table.table_nm}")
            drafts.append(draft)
            sheets.append(as_sheet(draft, legacy.columns))
    reduce(DataFrame.unionByName, sheets).write.mode("overwrite").parquet(f"{root}/mapping_rules.parquet")
    return reduce(DataFrame.unionByName, drafts)
