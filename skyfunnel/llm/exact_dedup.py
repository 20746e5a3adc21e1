"""Exact duplicates: frequent texts are resolved by a broadcast, all others by an ordinary shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.llm.common import column, few_rows, id_and_text, read_table
from skyfunnel.session import checkpointed

COUNTERS = 1000


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each whole text with A-Z in lower case."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            # bytes.lower() changes the ASCII letters alone
            found = [hashlib.sha256(x.encode("utf-8").lower()).digest() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    return id_and_text(docs, id_col, text_col).mapInArrow(digests, "doc_id long, digest binary")


def misra_gries(values: Iterable[bytes], counters: int) -> dict[bytes, int]:
    """At most ``counters`` values with counts that fall short by at most 1 in ``counters + 1`` of all values."""
    counts: dict[bytes, int] = {}
    for value in values:
        if value in counts:
            counts[value] += 1
        elif len(counts) < counters:
            counts[value] = 1
        else:
            counts = {k: n - 1 for k, n in counts.items() if n > 1}
    return counts


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them every one that more than 2 in ``counters + 1`` rows carry.

    Each task summarises its own rows; the summaries' counts are added up and the largest stay.
    """

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = misra_gries((x for batch in batches for x in batch.column(0).to_pylist()), counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["digest", "n"])

    summaries = rows.select("digest").mapInArrow(summarise, "digest binary, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Of texts equal but for the case of A-Z, the one with the largest id stays. A null text counts as
    empty; a null id stays only where its whole group has no id. Rows that repeat an id and its text
    each get a row and share its ``kept``.

    The frequent texts' winners are computed exactly and sent to all tasks (at most ``counters`` rows),
    so a text that a third of the corpus repeats never meets in one task; what is left has no group
    larger than about 2 in ``counters`` of all rows.
    """
    rows = checkpointed(text_digests(docs, id_col, text_col))
    frequent = F.broadcast(checkpointed(frequent_digests(rows, counters)))
    of_group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = checkpointed(rows.join(frequent, "digest").groupBy("digest").agg(*of_group))
    known = rows.join(F.broadcast(winners), "digest", "left")
    same_text = Window.partitionBy("digest")
    rest = known.where("group_size is null").select(
        "digest", "doc_id", F.max("doc_id").over(same_text).alias("keep_id"), F.count("*").over(same_text).alias("group_size")
    )
    found = known.where("group_size is not null").unionByName(rest)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The documents that stay, with their own columns. Rows that repeat an id and its text become one."""
    kept = exact_duplicates(docs, id_col, text_col, counters).where("kept").select(F.col("doc_id").alias("kept id"))
    stay = docs.join(kept, column(id_col).cast("long").eqNullSafe(column("kept id")), "left_semi")
    return stay.dropDuplicates([id_col, text_col])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group of equal texts."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
