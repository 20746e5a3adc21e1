"""Near-duplicates by SimHash: 64-bit fingerprints of word shingles, linked where few bits differ."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, combinations
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.llm.common import column, few_rows, id_and_text, read_table
from skyfunnel.operators.graph import connected_components
from skyfunnel.session import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
DENSE_LIST = 2000
SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set; 0 for a text without words.

    A-Z are lower-cased; a shingle is ``words`` words joined by single spaces, repeats count, and a text
    with fewer words is one shingle.
    """
    found = WORD.findall(text.encode("utf-8").lower())
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashed, total = xxhash.xxh64_intdigest, max(1, len(found) - words + 1)
    spans = list(zip(starts, ends[min(words, len(found)) - 1 :], strict=False))
    votes = np.zeros(64, np.int64)
    for first in range(0, total, 65536):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans[first : first + 65536]], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text, as a signed long."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(compute, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, dense_list: int = DENSE_LIST) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that join all those within ``max_bits`` of each other.

    ``max_bits`` differing bits touch at most as many of the 8 bytes, so a close pair shares at least
    ``8 - max_bits`` bytes at the same positions. The inverted index is kept by that many positional bytes
    at once: a pair that shares m bytes meets in C(m, 8 - max_bits) lists, and meeting in one is
    reaching the minimum. (A list for one single byte would hold 1 in 256 of all fingerprints.) The
    tally of the pair's shared bytes and its differing bits are then checked.

    In a list of more than ``dense_list`` fingerprints no pairs are formed. Its members are linked
    through the points between them instead: two fingerprints are within ``max_bits`` of each other just
    if some point is within half of that of both. The links are then as many as the members times a constant,
    and every link still joins fingerprints within ``max_bits``.
    """
    least = 8 - max_bits
    kept = [_signed(sum(0xFF << 8 * i for i in positions)) for positions in combinations(range(8), least)]
    lists = F.explode(F.array(*[F.struct(F.lit(n).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")) for n, mask in enumerate(kept)]))
    postings = distinct.select("fingerprint", lists.alias("key")).select("fingerprint", "key.positions", "key.bytes")
    postings = postings.withColumn("size", F.count("*").over(Window.partitionBy("positions", "bytes")))

    short = postings.where(F.col("size").between(2, dense_list)).drop("size")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(add, [F.when(differing.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0, 1).otherwise(0) for i in range(8)])
    left, right = short.withColumnRenamed("fingerprint", "a"), short.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["positions", "bytes"]).where((F.col("a") < F.col("b")) & (shared >= least) & (F.bit_count(differing) <= max_bits))

    dense = postings.where(F.col("size") > dense_list).select("fingerprint").distinct()
    return pairs.select("a", "b").distinct().unionByName(_links_through_midpoints(dense, max_bits))


def _links_through_midpoints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint linked to the smallest one that shares a point within half of ``max_bits`` of both."""

    def near(bits: int) -> list[int]:
        return [_signed(sum(1 << i for i in flips)) for n in range(bits + 1) for flips in combinations(range(64), n)]

    def around(bits: int, name: str) -> DataFrame:
        flips = F.explode(F.array(*map(F.lit, near(bits)))).alias("flip")
        points = distinct.select("fingerprint", flips)
        return points.select(F.col("fingerprint").alias(name), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))

    # With an odd limit one side reaches a bit further than the other.
    nearest = around(max_bits // 2, "a").groupBy("point").agg(F.min("a").alias("a"))
    links = around(max_bits - max_bits // 2, "b").join(nearest, "point").where("a != b")
    return links.select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    dense_list: int = DENSE_LIST,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints with at most
    ``max_bits`` (0 to 7) differing bits. Null and empty texts have fingerprint 0 and are linked like all others.
    Documents with equal fingerprints are one node, so a text repeated in a third of the corpus
    adds one row to the index.
    """
    rows = checkpointed(fingerprints(docs, words, id_col, text_col))
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_links(nodes.select("fingerprint"), max_bits, dense_list), "a", "b")
    root = F.coalesce("component", "fingerprint").alias("root")
    nodes = nodes.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root)
    components = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(components, "root").select("fingerprint", "component_id")
    return rows.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their component, with their own columns; of a null id nothing is dropped."""
    found = near_duplicates(docs, words, max_bits, id_col, text_col)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped id"))
    return docs.join(dropped, column(id_col).cast("long") == column("dropped id"), "left_anti")


def hex_fingerprint(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")
