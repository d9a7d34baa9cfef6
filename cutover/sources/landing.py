"""Extract files as they land in a folder: writing pieces, reading their lines.

A landed file is named ``{yyyyMMdd}_{table}_source_file_nm.csv``, or is a piece in
a folder of that name. Files are read in parallel as lines. Each split of a file is
first summed up in one row (its first line and its number of lines); that small
table gives every line its file's header and its line number, so the text itself is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.sources.lines import clean_text, parse_fields, split_fields

# Splits whose summaries are broadcast at most: some tens of MB.
BROADCAST_SPLITS = 200_000
_NAME = r"(\d{8})_([^/]*)_source_file_nm\.csv"


def land_pieces(lines: DataFrame, path: str) -> None:
    """Writes each piece of ``lines`` (file_name, chunk_no, line_no, line_text) as one file
    of its own under ``path``, replacing earlier ones of the same name."""
    ordered = lines.repartition("file_name", "chunk_no").sortWithinPartitions("file_name", "chunk_no", "line_no")
    writer = ordered.select("file_name", "chunk_no", "line_text").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").option("lineSep", "\n").partitionBy("file_name", "chunk_no").text(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` but headers and empty lines, parsed.

    Columns: table_nm, run_date, file_path, line_no, and those of ``parse_fields``
    (line_text, header, fields, reason, expected, found).
    """
    place = F.struct(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"))
    lines = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        .select(F.col("value").alias("line_text"), place.alias("place"), F.monotonically_increasing_id().alias("id"))
        .select("line_text", "place.*", "id")
    )
    splits = F.broadcast(_splits(lines)) if _most_splits(spark, path) <= BROADCAST_SPLITS else _splits(lines)
    data = lines.join(splits, ["file_path", "split"]).withColumn("line_no", F.col("id") - F.col("first") + F.col("earlier") + 1)
    data = data.withColumn("_text", clean_text(F.col("line_text"), F.col("line_no")))
    data = data.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    return parse_fields(data.select("*", *file_identity("file_path")), ["table_nm", "run_date", "file_path", "line_no"])


def file_identity(path: str) -> list:
    """The table and run date that a landed file's path names."""
    return [F.regexp_extract(path, _NAME, 2).alias("table_nm"), F.regexp_extract(path, _NAME, 1).alias("run_date")]


def _splits(lines: DataFrame) -> DataFrame:
    """For each split of a file: the id of its first line, the lines before it, and the file's header.

    Ids rise by one within a split, and a scan of the same files gives them again.
    """
    splits = lines.groupBy("file_path", "split").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("many"), F.min_by("line_text", "id").alias("line")
    )
    before = Window.partitionBy("file_path").orderBy("split")
    header = F.first(F.when(F.col("split") == 0, clean_text(F.col("line"), F.lit(1)))).over(before)
    return splits.select(
        "file_path",
        "split",
        "first",
        F.coalesce(F.sum("many").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.transform(split_fields(header), lambda x: F.trim(x)).alias("header"),
    )


def _most_splits(spark: SparkSession, path: str) -> int:
    """No more splits than this, from the files' sizes alone: by default Spark cuts files at 4 MB or more."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return int(sizes.agg(F.sum(F.ceil(F.col("length") / (4 << 20)))).first()[0] or 0)


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` that hold anything: table_nm, run_date and file_path."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    return files.select(*file_identity("path"), F.col("path").alias("file_path"))
