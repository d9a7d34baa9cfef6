"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Keeps the Arrow batches that Python workers receive at 16 MB, whatever
    the length of the texts: a batch is otherwise 10,000 rows of any size."""
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_groups(texts: list, limit: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts (null as empty) in groups of about ``limit`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def batch_of(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of plain Python or numpy columns."""
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def write_files(df: DataFrame, content: str, path: str) -> None:
    """Writes each row's binary ``content`` as one file of its own under ``path``.

    Spark's text writer puts a value's bytes out as they are, followed by the
    line separator. Contents must end with a zero byte, which serves as that
    separator, so the files hold exactly the given bytes on any file system
    that Spark writes to.
    """
    body = F.expr(f"CAST(substring({content}, 1, length({content}) - 1) AS STRING)")
    df.select(body.alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as rows of path and content (none: no rows)."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.where(F.length("content") > 1)
