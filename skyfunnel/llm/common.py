"""Reading the corpus tables and walking over texts inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder`` (default: the environment's ``TOKENIZER_DIR``).

    It is read once where the job is defined and travels with the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def column(name: str) -> Column:
    """The top-level column ``name``, whatever characters its name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"), F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text")
    )


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that what a task makes from long texts stays small at any time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(data: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of ``data`` between white space, in lists made from about ``size`` bytes each.

    A text of any length thus takes little more room than itself.
    """
    start = 0
    while start < len(data):
        cut = SPACE.search(data, start + size) if start + size < len(data) else None
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet below the shared checkpoint folder and read again.

    Like a checkpoint it cuts the lineage and outlives executors, but takes less room for wide rows. The shuffle files
    that it took to make the rows are removed at once, not at some later garbage collection.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a block of code that stores all that it makes from the rows; they are removed after it."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
