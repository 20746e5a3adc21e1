"""Token counts of every prefix of a text, by dynamic programming over a SentencePiece BPE vocabulary.

The last token of a prefix's encoding settles the rest of it: what stands before that token is the
encoding of the shorter prefix. So one pass over a text gives the exact count at each of its prefixes,
and later questions (how many tokens, where to cut for a budget) need no further encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from skyfunnel.llm.common import few_rows, id_and_text, read_table, tokenizer_file

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: What one task's worker may remember of words and of tokens side by side, in bytes.
REMEMBERED_BYTES = 128 * 1024 * 1024
#: About what a dictionary takes for an entry besides its key and value.
ENTRY_BYTES = 120
WORD_START = re.compile("(?<! ) ")


class PrefixCounter(dict):
    """Counts for one vocabulary; as a mapping, it holds the steps of words met before.

    The model must be BPE with byte fallback and leave its input as it is (no Unicode normalisation),
    and its tokens must not run on into the next word.
    """

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (pieces.is_control, pieces.is_unknown, pieces.is_byte)
        self.order = {
            pieces.id_to_piece(i).replace("▁", " "): -pieces.get_score(i) for i in range(len(pieces)) if not any(of(i) for of in special)
        }
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.room = REMEMBERED_BYTES
        self.endings = ahocorasick.Automaton()
        for piece in self.order:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by the merge rule itself: always the best pair, the leftmost of equals."""
        parts, never = list(text), float("inf")
        while len(parts) > 1:
            best, at = min((self.order.get(a + b, never), i) for i, (a, b) in enumerate(pairwise(parts)))
            if best == never:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, pair: tuple[str, str]) -> bool:
        """Whether the two tokens stay as they are when they stand side by side; '' stands for a word's start."""
        known = self.adjacent.get(pair)
        if known is None:
            known = self.merged("".join(pair)) == [x for x in pair if x]
            size = getsizeof(pair) + ENTRY_BYTES
            if size <= self.room:
                self.adjacent[pair] = known
                self.room -= size
        return known

    def __missing__(self, word: str) -> bytes:
        """How the count changes with each character of a space and ``word``, as signed bytes."""
        text = " " + word
        last, begins = ["", *text], [*range(-1, len(text))]
        found = -1
        for end, piece in self.endings.iter(text):  # of each end, the longest piece comes first
            begin = end + 1 - len(piece)
            if end != found and self.can_follow((last[begin], piece)):
                last[end + 1], begins[end + 1], found = piece, begin, end
        counts = [0]
        for piece, begin in zip(last[1:], begins[1:], strict=True):
            # A character outside the vocabulary becomes its bytes.
            counts.append(counts[begin] + (1 if piece in self.order else len(piece.encode())))
        steps = bytes((b - a) & 255 for a, b in pairwise(counts))
        size = getsizeof(word) + getsizeof(steps) + ENTRY_BYTES
        if size <= self.room:
            self[word] = steps
            self.room -= size
        return steps

    def counts(self, text: str) -> np.ndarray:
        """Entry i is the number of tokens of the first i characters."""
        if not text:
            return np.zeros(1, np.int64)
        spaced = " " + text.replace("▁", " ")
        words = WORD_START.split(spaced) if "  " in spaced else spaced.split(" ")
        steps = np.frombuffer(b"".join(map(self.__getitem__, words[1:])), np.int8)
        found = np.cumsum(steps, dtype=np.int64)
        found[0] = 0  # the space that the model puts before a text is no prefix of it
        return found


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``counts``: at place i (from 0) the tokens of the text's first i characters.

    A null text counts as empty and has the one entry 0.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in few_rows(batches, 16):
            found = [counter.counts(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "counts"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, counts array<long>")


def token_budget(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars``, the longest prefix of at most ``limit`` tokens.

    One row per row of ``docs``, in whole texts. A null or empty text has zeros.
    """

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in few_rows(batches):
            totals, fitting = [], []
            for text in batch.column(1).to_pylist():
                counts = counter.counts(text)
                totals.append(int(counts[-1]))
                fitting.append(len(text) if counts[-1] <= limit else int(np.flatnonzero(counts <= limit)[-1]))
            columns = [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    return id_and_text(docs, id_col, text_col).mapInArrow(answer, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into ``TOKEN_LIMIT`` tokens."""
    found = token_budget(read_table(spark, folder, "documents"), tokenizer_file(MODEL))
    return found.withColumn("over_limit", found.n_tokens > TOKEN_LIMIT)
