"""Prefix counts against the tokenizer's own encoding."""

import random

import pytest
import sentencepiece
from corpus import ODD_TEXTS, documents, sentence

from skyfunnel.llm.common import tokenizer_file
from skyfunnel.llm.token_counts import MODEL, PrefixCounter, prefix_counts, token_budget


@pytest.fixture(scope="module")
def model() -> bytes:
    return tokenizer_file(MODEL)


def test_every_prefix_counts_as_its_own_encoding(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = PrefixCounter(model)
    r = random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "①", "😀", "▁", "Th", "ion", "0", ".", "ß", "<s>", "\0", "     "]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(400)]
    for text in texts + [x for x in ODD_TEXTS if x and len(x) < 100] + [sentence(1, 20)]:
        assert counter.counts(text).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_budget_answers(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD_TEXTS, sentence(2, 300), sentence(2, 300)]
    found = {r.doc_id: r for r in token_budget(documents(spark, texts, clash="counts"), model, limit=50).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        assert (found[i].n_bytes, found[i].n_tokens) == (len(text.encode()), len(library.encode(text)))
        cut = found[i].fitting_chars
        assert len(library.encode(text[:cut])) <= 50
        assert cut == len(text) or all(len(library.encode(text[:n])) > 50 for n in range(cut + 1, min(len(text), cut + 40)))


def test_counts_table_and_empty_table(spark, model):
    docs = documents(spark, [None, "one two"])
    assert [r.counts[0] for r in prefix_counts(docs, model).collect()] == [0, 0]
    assert token_budget(docs.where("false"), model).collect() == []


def test_what_is_remembered_is_bounded(model, monkeypatch):
    monkeypatch.setattr("skyfunnel.llm.token_counts.REMEMBERED_BYTES", 20_000)
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), PrefixCounter(model)
    for i in range(20):  # the last words find no room
        text = sentence(i, 30) + " " + "漢字" * 500
        assert counter.counts(text)[-1] == len(library.encode(text))
    assert counter.room >= 0 and sum(map(len, counter)) < 20_000
