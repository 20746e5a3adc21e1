"""Groups of spelling variants: words one edit apart, each led to its most frequent neighbour.

Letters are hashed to a few symbols, which makes the words' whole one-edit neighbourhoods small enough to
write out. A word is joined with all words whose reduced spelling lies in its neighbourhood; the edit is
then verified on the original spellings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.llm.common import few_rows, id_and_text, read_table, word_lists
from skyfunnel.session import checkpointed

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form must occur this many times as often as its variant.
TIMES = 2
#: One in so many spellings in a document loses a letter.
TYPO_RATE = 97
#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000
#: Runs of Latin letters (A-Z lower-cased, U+00C0 to U+00FF) in texts with one byte per character; all else parts them.
LETTERS = bytes(b if b >= 0xC0 or (b < 128 and chr(b).isalpha()) else 32 for b in range(256)).lower()
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """Lower-cased runs of Latin letters, one byte per letter."""
    return word_lists(text.encode("latin-1", "replace").translate(LETTERS))


def with_typos(doc_id: int | None, runs: Counter[bytes], rate: int) -> Iterator[tuple[bytes, int]]:
    """The spellings in a document with their counts; one in ``rate`` of them has a letter dropped.

    Which ones, and which letter, follows from the document's id and the spelling alone.
    """
    start = crc32(b"%d:" % doc_id) if doc_id is not None else crc32(b":")
    for run, n in runs.items():
        hashed = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if hashed % rate == 0:
            at = hashed % len(run)
            run = run[:at] + run[at + 1 :]
        yield run, n


def word_counts(docs: DataFrame, typo_rate: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over whole texts, for words of at least ``LEAST_LETTERS`` letters.

    With ``typo_rate``, one in so many spellings of each document loses a letter, which gives misspellings
    whose right form is known.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in few_rows(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                runs: Counter[bytes] = Counter()
                for found in letter_runs(text):
                    runs.update(found)
                for word, n in with_typos(doc_id, runs, typo_rate) if typo_rate else runs.items():
                    if len(word) >= LEAST_LETTERS:
                        counts[word] += n
                if len(counts) >= COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    found = id_and_text(docs, id_col, text_col).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _hashed(words: list[str], length: int, spellings: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For words of one length: their letters as symbols, the running hashes of these, and the number of symbols.

    The symbols are as many as give words of ``length`` letters about ``spellings`` reduced spellings.
    """
    symbols = max(2, math.ceil(spellings ** (1 / length)))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(words), -1)
    reduced = (letters * np.uint64(2654435761) >> np.uint64(16)) % np.uint64(symbols) + np.uint64(1)
    sums = np.cumsum(reduced * _powers(letters.shape[1]), axis=1, dtype=np.uint64)
    return reduced, np.concatenate([np.zeros((len(words), 1), np.uint64), sums], axis=1), symbols


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, STEP, np.uint64)), dtype=np.uint64)


def reduced_spellings(words: list[str], spellings: int) -> np.ndarray:
    """Hashes of the reduced spellings of words of one length."""
    return _hashed(words, len(words[0]), spellings)[1][:, -1]


def neighbourhoods(words: list[str], spellings: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all reduced spellings at most one edit from words of one length, with each one's place in ``words``.

    An edit between two words has two sides and is written out from one of them: a letter more or less by the longer
    word, a replaced letter by the word with the lower symbol.
    """
    size = len(words[0])
    reduced, sums, symbols = _hashed(words, size, spellings)
    own = sums[:, -1:]
    every = np.arange(2, symbols + 1, dtype=np.uint64)[:, None, None]
    replaced = np.where(every > reduced, own + (every - reduced) * _powers(size), own)
    found = [own, *replaced]
    if size > 1:
        sums = _hashed(words, size - 1, spellings)[1]
        found.append(sums[:, :-1] + (sums[:, -1:] - sums[:, 1:]) * np.uint64(STEP_BACK))
    keys = np.sort(np.concatenate(found, axis=1), axis=1)
    places, columns = np.nonzero(np.concatenate([np.ones((len(words), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1))
    return places, keys[places, columns]


def _keyed(words: DataFrame, keys: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The words with each of their ``keys``, which are made for words of one length at a time."""

    def key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = batch.column(0).to_pylist()
            by_length: dict[int, list[int]] = {}
            for place, word in enumerate(texts):
                by_length.setdefault(len(word), []).append(place)
            for held in by_length.values():
                places, found = keys([texts[i] for i in held])
                rows = batch.take(pa.array(np.array(held)[places]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found.view(np.int64))], names=["word", "n", "spelling"])

    return words.select("word", "n").mapInArrow(key, "word string, n long, spelling long")


def near_words(words: DataFrame, spellings: int) -> DataFrame:
    """Each word with every other word exactly one inserted, deleted or replaced letter away: ``word``, ``near``, ``near_n``."""
    around = _keyed(words.where("word != ''"), lambda held: neighbourhoods(held, spellings))
    vocabulary = _keyed(words.where("word != ''"), lambda held: (np.arange(len(held)), reduced_spellings(held, spellings)))
    met = around.join(vocabulary.toDF("near", "near_n", "spelling"), "spelling").where(F.levenshtein("word", "near", 1) == 1)
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.inline(F.array(there, back))).distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` over ``form``.

    Every round doubles the steps taken. A form occurs more often than its variant, so the way has an end.
    """
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(counts: DataFrame, least_count: int = LEAST_COUNT, times: int = TIMES, spellings: int | None = None) -> DataFrame:
    """One row per word that occurs ``least_count`` times or more: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``counts`` has a row per ``word`` with its occurrences ``n``. A word's form is its most frequent near word
    (of equal ones the first in code-point order), if that occurs at least ``times`` as often (more than
    once); ``root`` is where the forms lead from the word. Null words are left out.

    ``spellings`` is how many reduced spellings words of each length have at least, by default as many as there
    are words, so that a spelling stands for few words at any size of the vocabulary.
    """
    if times <= 1:
        raise ValueError("a form must occur more often than its variant")
    words = checkpointed(counts.where(F.col("word").isNotNull() & (F.col("n") >= least_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words, spellings or words.count()).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    form, form_n = F.when(frequent, F.col("best.near")), F.when(frequent, -F.col("best.minus_n"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), form.alias("form"), form_n.alias("form_n"))
    found = checkpointed(found)
    roots = with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the corpus, with planted misspellings among them."""
    return spelling_variants(word_counts(read_table(spark, folder, "documents"), TYPO_RATE))
