"""Small tables for the training-data operators (all texts are made up for the tests)."""

from __future__ import annotations

import random

WORDS = "the of and river stone window carry under morning little answer garden copper travel seven question yellow market".split()
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "É è ß 😀 ①", "x" * 5000, "a  b   c", "tab\tand\r\nlines\n\n", "<s> <|endoftext|> </s>", "nul\0byte"]


def sentence(seed: int, words: int = 80) -> str:
    """Made-up words, so that two sentences have hardly any run of words in common."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice("abcdefghijk") * r.randint(0, 2) + str(r.randint(0, 99)) for _ in range(words))


def documents(spark, texts, **extra):
    """Documents numbered from 0, with a column whose name clashes with those that operators make."""
    rows = [(i, text, "en", "made up", None if text is None else len(text), "kept") for i, text in enumerate(texts)]
    clash = extra.get("clash", "size")
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clash} string")
