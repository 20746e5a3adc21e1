"""Ranked lexical search of a short list of items over a whole corpus, with the roles reversed.

The items' terms form an inverted index that every task holds; documents stream past it. A document's
term counts are looked up once and add to the scores of all items that share a term, and each item keeps
a bounded heap of its best documents. Only these heaps leave the tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.llm.common import few_rows, id_and_text, read_table, word_lists

BEST = 20
#: Bytes of item texts that are indexed and sent to all tasks at once.
BLOCK_BYTES = 4 << 20
#: A term is a run of ASCII letters, digits and other than ASCII characters; only A-Z are lower-cased.
TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
RANKING = "item_id long, doc_id long, score long"


def term_counts(text: str, wanted: Iterable[bytes]) -> tuple[int, Counter[bytes]]:
    """The number of all terms in ``text``, and how often each of the ``wanted`` ones occurs."""
    total, found = 0, Counter()
    for terms in word_lists(text.encode().translate(TERMS)):
        total += len(terms)
        found.update(filter(wanted.__contains__, terms))
    return total, found


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemIndex:
    """Inverted index of item texts: for each term, the items that hold it and how often each does."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [item_id for item_id, _ in items]
        holders: dict[bytes, list[tuple[int, int]]] = {}
        for place, (_, text) in enumerate(items):
            counts = Counter(term for terms in word_lists(text.encode().translate(TERMS)) for term in terms)
            for term, n in counts.items():
                holders.setdefault(term, []).append((place, n))
        self.postings = {term: tuple(np.array(held, np.int64).T) for term, held in holders.items()}


class BestDocuments:
    """A heap of the ``best`` highest-scoring documents for each item; of equal scores the smaller id stays."""

    def __init__(self, index: ItemIndex, weights: dict[bytes, int], documents: int, terms: int, best: int):
        self.index, self.weights, self.documents, self.terms, self.best = index, weights, documents, terms, best
        self.heaps: list[list[tuple]] = [[] for _ in index.ids]
        self.least = np.ones(len(index.ids), np.int64)

    def add(self, doc_id: int | None, text: str) -> None:
        total, counts = term_counts(text, self.index.postings)
        if not counts:
            return
        length = 75 + 25 * total * self.documents // self.terms
        scores = np.zeros(len(self.heaps), np.int64)
        for term, n in counts.items():
            places, repeats = self.index.postings[term]
            scores[places] += self.weights[term] * (1_000_000_000 * n // (1000 * n + 12 * length)) * repeats
        # A document without an id comes after all others of its score.
        order = -math.inf if doc_id is None else -doc_id
        for place in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[place], (int(scores[place]), order)
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.best:
                self.least[place] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(i, None if order == -math.inf else -order, score) for i, heap in zip(self.index.ids, self.heaps, strict=True) for score, order in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.doc_id, row.text))
        size += len(row.text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _corpus_counts(texts: DataFrame, index: ItemIndex) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all documents, and for each indexed term the documents that hold it."""
    shared = texts.sparkSession.sparkContext.broadcast(frozenset(index.postings))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, documents, terms, holding = shared.value, 0, 0, Counter()
        for batch in few_rows(batches):
            for text in batch.column(1).to_pylist():
                total, found = term_counts(text, wanted)
                documents += total > 0
                terms += total
                holding.update(found.keys())
        names, counts = [None, b"", *holding], [documents, terms, *holding.values()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(counts, pa.int64())], names=["term", "n"])

    # At most one row per indexed term comes back.
    found = {r.term if r.term is None else bytes(r.term): r.n for r in texts.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return found.pop(None, 0), found.pop(b"", 0), found


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Scores are BM25-like and computed in whole numbers, so they are the same on every cluster: a term counts
    the more the fewer documents hold it, its repeats in a document count less and less, and long documents are
    marked down. Documents with a score of 0 are left out; of equal scores the smaller id comes first.

    Items are taken in blocks of at most ``block_bytes`` of text, each indexed, sent to all tasks and held against
    every document, so the documents are never shuffled. A null text has no terms. An item repeated with the same text is one item;
    if an id comes with different texts, a document can rank once for each of them.
    """
    texts = id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    found = spark.createDataFrame([], RANKING)
    for block in _blocks(id_and_text(items, item_id_col, item_text_col).distinct(), block_bytes):
        index = ItemIndex(block)
        documents, terms, holding = _corpus_counts(texts, index)
        weights = {term: term_weight(documents, holding.get(term, 0)) for term in index.postings}
        shared = spark.sparkContext.broadcast((index, weights))

        def search(batches: Iterable[pa.RecordBatch], shared=shared, documents=documents, terms=terms) -> Iterator[pa.RecordBatch]:
            heaps = BestDocuments(*shared.value, documents, terms, best)
            for batch in few_rows(batches):
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    heaps.add(doc_id, text)
            yield heaps.rows()

        found = found.unionByName(texts.mapInArrow(search, RANKING))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the documents of the whole corpus that rank highest for its words."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
