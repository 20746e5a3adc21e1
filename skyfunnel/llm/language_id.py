"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a raw-content
zstandard dictionary made of labelled documents; a text is compressed with every dictionary, and the
smallest result names the language. A narrow lead over the runner-up rejects the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfunnel.llm.common import column, few_rows, read_table

UNDETERMINED = "und"
MIN_LEAD = 0.005
BLOCK_BYTES = 512
NOT_LETTERS = regex.compile(r"\P{L}+")


def letters_only(text: str) -> str:
    """Lower-case words parted by single spaces, so that capitals, digits and punctuation don't hide a language."""
    return NOT_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 150,
    longest_text: int = 8000,
    dictionary_bytes: int = 64 * 1024,
) -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of the labelled documents.

    Per language, the ``texts_per_language`` documents with the smallest hash of their id are taken, so
    the sample doesn't depend on the order of rows. Texts over ``longest_text`` characters come after all
    others, with so many of their first characters. Rows without a label or text are not used. The sample's ids are picked from narrow rows, and
    each task passes on at most that many per language.
    """
    usable = docs.where(column(lang_col).isNotNull() & column(text_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select(column(id_col).alias("doc_id"), column(lang_col).alias("lang"), (F.length(column(text_col)) > longest_text).alias("long"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
        .select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("chosen_lang"), "place")
    )
    sample = usable.join(F.broadcast(chosen), (column(id_col) == F.col("chosen_id")) & (column(lang_col) == F.col("chosen_lang")))
    texts: dict[str, list[str]] = {}
    for row in sample.select("chosen_lang", "place", F.substring(column(text_col), 1, longest_text).alias("text")).orderBy("chosen_lang", "place", "text").collect():
        texts.setdefault(row.chosen_lang, []).append(letters_only(row.text))
    return {lang: "\n".join(found).encode()[:dictionary_bytes] for lang, found in texts.items()}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        # Greedy matching finds the short syllables that tell languages apart, which the fast strategies skip.
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_GREEDY, search_log=2, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(compression_params=settings)
        made.append((lang, zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)))
    return made


def closest_language(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language whose dictionary compresses the whole text best, and its lead over the next (0 to 1).

    The text is compressed in blocks, each beside a fresh dictionary, so the end of a long text counts
    as much as its start. A text that is null or has no letter gives ``und`` and 0. Ties go to the
    language first in the alphabet, with a lead of 0.
    """
    data = letters_only(text or "").encode("utf-8", "replace")
    if not data or not dictionaries:
        return UNDETERMINED, 0.0
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(dictionaries))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language and its lead in two new columns, named by ``names``.

    Every other column passes through, whatever its name; a column that has one of the new names is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in names or f.name == text_col]
    known = tuple(sorted(dictionaries.items()))
    where = [f.name for f in kept].index(text_col)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [closest_language(text, known) for text in batch.column(where).to_pylist()]
            columns = [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    schema = T.StructType([*kept, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return docs.select(*[column(f.name) for f in kept]).mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_lead: float = MIN_LEAD) -> DataFrame:
    """The documents whose language is clear, with their own columns.

    Rejected are documents without letters and those whose best two languages lie closer than ``min_lead``.
    """
    names = ("predicted language", "language lead")
    found = with_language(docs, dictionaries, text_col, names)
    clear = (column(names[0]) != UNDETERMINED) & (column(names[1]) >= min_lead)
    return found.where(clear).select(*[column(c) for c in docs.columns])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that no dictionary learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learnt_from_documents(docs: DataFrame) -> dict[str, bytes]:
    return learn_dictionaries(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with dictionaries learnt outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    found = with_language(docs.select("doc_id", "text"), learnt_from_documents(docs))
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LEAD)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", clear.alias("accepted"))
