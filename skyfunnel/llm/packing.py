"""Packing documents into training sequences of a fixed length with a bounded number of open windows."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfunnel.llm.common import few_rows, id_and_text, read_table, stored, tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: The same vocabulary for the ``tokenizers`` library. It is slower, but takes white space of any length.
LIBRARY = "byte_bpe_50k.json"
LONG_SPACE = 100_000
SPACE = re.compile(r"\s+")
END = 1
SEQUENCE = 2048
OPEN_WINDOWS = 64
PIECES_PER_TASK = 100_000
FIELDS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """Part of a document: its ids from ``start`` on, of ``doc_tokens`` in all."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Takes pieces one by one and hands full sequences to ``emit``; at most ``windows`` are open at a time."""

    def __init__(self, size: int, windows: int, emit: Callable[[list[Piece]], None]):
        self.size, self.windows, self.emit = size, windows, emit
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            whole, piece = piece.cut(self.size)
            self.emit([whole])
        while len(piece.ids):
            need = len(piece.ids)
            fitting = [i for i, (used, _) in enumerate(self.open) if used + need <= self.size]
            if fitting:
                self._put(max(fitting, key=lambda i: self.open[i][0]), piece)
                return
            if len(self.open) < self.windows:
                self.open.append((need, [piece]))
                return
            piece = self._fill_fullest(piece)

    def _put(self, at: int, piece: Piece) -> None:
        used, held = self.open[at]
        held.append(piece)
        if used + len(piece.ids) == self.size:
            self.emit(held)
            del self.open[at]
        else:
            self.open[at] = (used + len(piece.ids), held)

    def _fill_fullest(self, piece: Piece) -> Piece:
        """Emits the fullest window, topped up from the piece's head; returns what is left of the piece."""
        at = max(range(len(self.open)), key=lambda i: self.open[i][0])
        head, rest = piece.cut(self.size - self.open[at][0])
        self._put(at, head)
        return rest

    def finish(self) -> list[Piece]:
        """Merges the open windows, the emptiest into the fullest; returns the pieces of the last, unfilled one."""
        while len(self.open) > 1:
            emptiest = min(range(len(self.open)), key=lambda i: self.open[i][0])
            held = self.open.pop(emptiest)[1]
            self.windows = len(self.open)
            for piece in held:
                self.add(piece)
        return self.open.pop()[1] if self.open else []


def _packed(pieces: Iterable[Piece], size: int, windows: int, first_id: int, keep_last: bool) -> Iterator[pa.RecordBatch]:
    """Rows of full sequences as they come; those of the last, unfilled one have no sequence unless ``keep_last``."""
    full: list[list[Piece]] = []
    packer, number = Packer(size, windows, full.append), first_id

    def rows(sequence: list[Piece], number: int | None) -> Iterator[tuple]:
        offset = 0
        for p in sequence:
            yield p.doc_id, p.start, len(p.ids), p.doc_tokens, number, offset, p.ids.astype("<u4").tobytes()
            offset += len(p.ids)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=FIELDS)

    for piece in pieces:
        packer.add(piece)
        if len(full) >= 256:
            yield batch([row for i, sequence in enumerate(full) for row in rows(sequence, number + i)])
            number += len(full)
            full.clear()
    last = packer.finish()
    found = [row for i, sequence in enumerate(full) for row in rows(sequence, number + i)]
    found += rows(last, number + len(full) if keep_last else None)
    if found:
        yield batch(found)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte BPE", pat_str=WORDS, mergeable_ranks=known, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _library(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.decode())


def token_ids(text: str, ranks: bytes, vocabulary: bytes) -> np.ndarray:
    """The text's ids. Splitting off white space takes stack space for each character, so long runs go to the other library."""
    if len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in SPACE.finditer(text)):
        return np.array(_library(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
    return _encoding(ranks).encode_to_numpy(text, allowed_special="all")


def packed_sequences(
    docs: DataFrame,
    ranks: bytes,
    size: int = SEQUENCE,
    windows: int = OPEN_WINDOWS,
    end_id: int = END,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: bytes | None = None,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers; each document ends in
    ``end_id``, so a null or empty text still has one. Special strings in a text become their ids.

    Each task keeps ``windows`` sequences open and puts a document where it fits best. If it fits nowhere,
    the fullest is topped up with its head and leaves. A task ends with at most one unfilled
    sequence; these few are packed once more, so only about one sequence per ``PIECES_PER_TASK`` of their pieces
    needs padding.

    ``vocabulary`` is that of ``ranks`` as the ``tokenizers`` library reads it, by default ``LIBRARY`` from the tokenizer folder.
    """
    vocabulary = vocabulary or tokenizer_file(LIBRARY)

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in few_rows(batches):
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = np.append(token_ids(text, ranks, vocabulary), np.uint32(end_id))
                    yield Piece(doc_id, 0, ids, len(ids))

        return _packed(pieces(), size, windows, TaskContext.get().partitionId() << 32, keep_last=False)

    def again(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])

        return _packed(pieces(), size, windows, 1 << 62 | TaskContext.get().partitionId() << 32, keep_last=True)

    found = stored(id_and_text(docs, id_col, text_col).mapInArrow(first, SCHEMA), "packed")
    unfilled = found.where("sequence_id is null")
    tasks = 1 + unfilled.count() // PIECES_PER_TASK
    return found.where("sequence_id is not null").unionByName(unfilled.repartition(tasks).mapInArrow(again, SCHEMA))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids."""
    found = packed_sequences(read_table(spark, folder, "documents"), tokenizer_file(RANKS))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
