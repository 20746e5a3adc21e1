"""Packed sequences hold every token id once, in order and with little padding."""

import random

import numpy as np
from corpus import ODD_TEXTS, documents, sentence
from tokenizers import Tokenizer

from skyfunnel.llm.common import tokenizer_file
from skyfunnel.llm.packing import END, RANKS, packed_sequences


def check_round_trip(rows, texts, size):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, END]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    lengths = []
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held)])[:-1].tolist()
        lengths.append(sum(r.length for r in held))
    assert max(lengths) <= size
    return lengths


def test_round_trip_and_padding(spark):
    r = random.Random(3)
    texts = [*ODD_TEXTS, *(sentence(i, r.randint(1, 400)) for i in range(150)), sentence(7, 6000)]
    docs = documents(spark, texts, clash="ids").repartition(5)
    lengths = check_round_trip(packed_sequences(docs, tokenizer_file(RANKS), size=512, windows=8).collect(), texts, 512)
    assert sum(x < 512 for x in lengths) <= 1


def test_one_window_and_empty_table(spark):
    texts = [sentence(i, 60) for i in range(9)]
    docs = documents(spark, texts)
    check_round_trip(packed_sequences(docs, tokenizer_file(RANKS), size=64, windows=1).collect(), texts, 64)
    assert packed_sequences(docs.where("false"), tokenizer_file(RANKS)).collect() == []


def test_very_long_white_space(spark):
    texts = ["one" + " " * 2_000_000 + "two", "\n" * 1_500_000, " \t\r\n" * 300_000 + "<|endoftext|> end", "short " + " " * 99_999 + "x"]
    check_round_trip(packed_sequences(documents(spark, texts), tokenizer_file(RANKS)).collect(), texts, 2048)
