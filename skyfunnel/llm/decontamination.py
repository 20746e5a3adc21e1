"""Benchmark decontamination: documents that hold a passage within a small edit distance of a benchmark item.

Windows of an item's size are embedded by CGK random walks, which turn edit distance into Hamming
distance. Bit sampling over the embeddings picks the candidates, and the exact edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.llm.common import column, few_rows, id_and_text, read_table

SIMILARITY = 0.8
RECALL = 0.99
ANCHOR = 12
#: Of items under so many bytes, edits often leave no ``ANCHOR`` bytes in a row; they are looked for by shorter pieces.
SHORT = 60
GRAM = 3
WALKS = 24
SAMPLED = 2
AGREEMENT = 0.35
#: Bit samples drawn from each walk at least, and the share of all sampled symbols in which a window must agree with its item.
SAMPLES_A_WALK = 6
LEAST_AGREEING = 0.16
STRETCH = 1.8
PAD = 0
#: Every ASCII character but letters and digits becomes a space.
WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
BLOCK_BYTES = 16 * 1024 * 1024
TEXT_AT_ONCE = 4 * 1024 * 1024
WINDOWS_AT_ONCE = 2048
STEPS_AT_ONCE = 16


def normalised(text: str) -> bytes:
    """Lower case, with each run of white space and ASCII punctuation as one space."""
    spaced = text if text.isascii() else " ".join(text.split())
    return b" ".join(spaced.lower().encode("utf-8", "replace").translate(WORDS_ONLY).split())


def anchors(text: np.ndarray) -> np.ndarray:
    """A 64-bit key of the ``ANCHOR`` (12) bytes from each position on; texts that are shorter have none."""
    n = len(text) - ANCHOR + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    eight = np.lib.stride_tricks.as_strided(text.view(np.uint8), (len(text) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    mixed = (eight[:n] ^ (eight[ANCHOR - 8 : ANCHOR - 8 + n] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


def grams(text: np.ndarray) -> np.ndarray:
    """A 16-bit key of the ``GRAM`` bytes from each position on."""
    keys = np.zeros(max(0, len(text) - GRAM + 1), np.uint16)
    for i in range(GRAM):
        keys = keys * np.uint16(0x9E35) + text[i : i + len(keys)]
    return keys


@lru_cache(maxsize=4096)
def _places(item: bytes) -> dict[int, int]:
    """For each byte value of ``item``, the positions that hold it as set bits."""
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    return where


def edits_within(item: bytes, window: bytes, limit: int | None = None) -> int:
    """The fewest edits that turn ``item`` into some substring of ``window`` (bit-parallel, one step per byte).

    With a ``limit``, the walk ends once the bytes left can't bring the edits down to it, as each saves one at
    most; the answer is then some number above the limit.
    """
    where = _places(item)
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = every, 0
    best = now = len(item)
    for first in range(0, len(window), STEPS_AT_ONCE):
        if limit is not None and min(best, now - (len(window) - first)) > limit:
            break
        for c in window[first : first + STEPS_AT_ONCE]:
            same = where.get(c, 0)
            across = (((same & up) + up) ^ up) | same | down
            more, less = (down | ~(across | up)) & every, up & across
            if more & top:
                now += 1
            elif less & top:
                now -= 1
                if now < best:
                    best = now
            more, less = more << 1 & every, less << 1 & every
            up, down = (less | ~((same | down) | more)) & every, more & (same | down)
    return best


class ItemIndex:
    """A block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, recall: float):
        # In order of length, so that windows embedded together need about as many steps.
        self.items = items = sorted(items, key=lambda item: len(item[1]))
        self.limits = [int((1 - similarity) * len(text) + 1e-9) for _, text in items]
        self.lengths = np.array([len(text) for _, text in items])
        self.grams = [grams(np.frombuffer(text, np.uint8)) for _, text in items]
        found = [anchors(np.frombuffer(text if len(text) >= SHORT else b"", np.uint8)) for _, text in items]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(x) for x in found])[order]
        self.offset = np.concatenate([np.arange(len(x)) for x in found])[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True

        random = np.random.default_rng(0)
        # A walk takes two steps per byte on average; from there on, embeddings agree in padding alone.
        self.steps = math.ceil(STRETCH * int(self.lengths.max()))
        self.walks = random.integers(0, 2, (WALKS, self.steps, 256), np.int64)
        self.walks[:, :, PAD] = 0  # a walk that has passed the last byte stays there
        tables = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**SAMPLED))
        # Sampled as shares of an embedding's length, since items differ in length.
        self.samples = random.random((WALKS, max(SAMPLES_A_WALK, math.ceil(tables / WALKS)) * SAMPLED))
        padded = np.full((len(items), int(self.lengths.max())), PAD, np.uint8)
        for row, (_, text) in zip(padded, items, strict=True):
            row[: len(text)] = np.frombuffer(text, np.uint8)
        self.embedded = [self._sampled(padded, np.arange(len(items)), walk) for walk in range(WALKS)]

    def _sampled(self, windows: np.ndarray, of_item: np.ndarray, walk: int) -> np.ndarray:
        """The sampled symbols of each window's CGK embedding: a walk that repeats or passes each byte by a shared coin."""
        width = windows.shape[1] + 1
        padded = np.full((len(windows), width), PAD, np.uint8)
        padded[:, :-1] = windows
        symbols, at = padded.ravel(), np.arange(len(windows)) * width
        steps = math.ceil(STRETCH * int(self.lengths[of_item].max()))
        out = np.empty((steps, len(windows)), np.uint8)
        for step in range(steps):
            out[step] = symbol = symbols.take(at)
            at += self.walks[walk, step].take(symbol)
        picked = (self.samples[walk][None, :] * STRETCH * self.lengths[of_item][:, None]).astype(np.int64)
        return out[picked, np.arange(len(windows))[:, None]]

    def windows(self, text: np.ndarray) -> list[tuple[int, int]]:
        """Item and start of each item-sized window, placed where text and item share ``ANCHOR`` bytes."""
        keys = anchors(text)
        at = np.flatnonzero(self.present[keys >> np.uint64(42)])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        many = last - first
        place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        starts = np.repeat(at, many) - self.offset[place]
        return sorted({(int(i), int(s)) for i, s in zip(self.item[place], starts, strict=True)})

    def short_windows(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Item and start of each window that may hold a short item.

        An item cut into one piece more than it may have edits keeps one of them whole.
        """
        for i, (_, item) in enumerate(self.items):
            if len(item) < SHORT:
                starts, pieces = set(), self.limits[i] + 1
                for piece in range(pieces):
                    first, end = (len(item) * x // pieces for x in (piece, piece + 1))
                    at = text.find(item[first:end])
                    while at >= 0:
                        starts.add(at - first)
                        at = text.find(item[first:end], at + 1)
                yield from ((i, start) for start in sorted(starts))

    def may_hold(self, i: int, window: np.ndarray) -> bool:
        """Whether enough of the item's runs of ``GRAM`` bytes are among those of a window; an edit changes so many of them at most."""
        seen = np.zeros(1 << 16, bool)
        seen[window] = True
        return np.count_nonzero(seen[self.grams[i]]) >= len(self.grams[i]) - GRAM * self.limits[i]

    def stretches(self, windows: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """Item, first and last start of windows of one item that begin within its edit limit of each other, given in order."""
        now = None
        for i, start in windows:
            if now and now[0] == i and start - now[2] <= self.limits[i]:
                now = (i, now[1], start)
            else:
                if now:
                    yield now
                now = (i, start, start)
        if now:
            yield now

    def similar(self, text: bytes, found: list[tuple[int, int]]) -> np.ndarray:
        """Which of the windows agree with their item in all symbols of a bit sample, and in enough symbols over all samples."""
        hit = np.zeros(len(found), bool)
        for first in range(0, len(found), WINDOWS_AT_ONCE):
            part = found[first : first + WINDOWS_AT_ONCE]
            of_item = np.array([i for i, _ in part])
            cut = np.full((len(part), int(self.lengths.max())), PAD, np.uint8)
            for row, (i, start) in zip(cut, part, strict=True):
                # Of a window that begins before its document, only the document's part counts.
                piece = text[max(0, start) : max(0, start + int(self.lengths[i]))].lstrip(b"\0")
                row[: len(piece)] = np.frombuffer(piece, np.uint8)
            agreeing = np.zeros(len(part), np.int64)
            for walk in range(WALKS):
                same = self._sampled(cut, of_item, walk) == self.embedded[walk][of_item]
                hit[first : first + len(part)] |= same.reshape(len(part), -1, SAMPLED).all(2).any(1)
                agreeing += same.sum(1)
            hit[first : first + len(part)] &= agreeing >= LEAST_AGREEING * self.samples.size
        return hit

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Place of the text in ``texts``, item id and edits, for each item that a text holds."""
        plain = [normalised(x) for x in texts]
        # One long text with gaps: windows of many documents are then embedded together.
        gap = b"\0" * (int(self.lengths.max()) * 2)
        joined = gap + gap.join(plain) + gap
        ends = np.cumsum([len(x) + len(gap) for x in plain])
        symbols = np.frombuffer(joined, np.uint8)
        found, runs = self.windows(symbols), grams(symbols)
        best: dict[tuple[int, int], int] = {}
        near = chain(compress(found, self.similar(joined, found)), self.short_windows(joined))
        for i, start, last in self.stretches(near):
            text, limit = self.items[i][1], self.limits[i]
            first, end = max(0, start - limit), last + len(text) + limit
            if self.may_hold(i, runs[first : max(first, end - GRAM + 1)]):
                edits = edits_within(text, joined[first:end], limit)
                if edits <= limit:
                    middle = (start + last + len(text)) // 2
                    key = (min(int(np.searchsorted(ends, middle, "right")), len(plain) - 1), i)
                    best[key] = min(edits, best.get(key, edits))
        for (place, i), edits in best.items():
            yield place, self.items[i][0], edits


def _by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts in groups of about ``TEXT_AT_ONCE`` characters, so that windows of many texts are embedded together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        text = normalised(row.text)
        if text:
            block.append((row.doc_id, text))
            size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for each benchmark item that a document holds.

    A document holds an item if some passage of it can be turned into the item with at most
    ``1 - similarity`` edits per byte, after lower-casing and with white space and punctuation as one space. ``recall`` sets how many bit
    samples are drawn, for passages right at that limit. Items are taken in blocks of at most
    ``block_bytes``, each of which goes to all tasks and is held against every document, so neither
    table is shuffled. Items under ``SHORT`` (60) bytes are found without fail. Null and empty texts hold
    nothing, and items without a letter or digit are held by no document. Without documents or items the result is empty.
    """
    schema = "doc_id long, item_id long, edits int"
    texts = id_and_text(docs, id_col, text_col)
    spark, found = docs.sparkSession, None
    for block in _blocks(id_and_text(benchmark, "item_id", "text"), block_bytes):
        shared = spark.sparkContext.broadcast(ItemIndex(block, similarity, recall))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for ids, found_texts in _by_size(few_rows(batches)):
                rows = [(ids[place], item, edits) for place, item, edits in shared.value.matches(found_texts)]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                types = (pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "edits"])

        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], schema)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col).select(F.col("doc_id").alias("leaking id")).distinct()
    return docs.join(leaks, column(id_col).cast("long").eqNullSafe(column("leaking id")), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the edits between them."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
