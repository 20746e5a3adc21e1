"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from corpus import ODD_TEXTS, documents

from skyfunnel.llm.spelling_variants import spelling_variants, word_counts

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def plain_counts(texts, rate):
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in RUN.findall(text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            if rate and h % rate == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def plain_variants(counts, least=3, times=2):
    words = {w: n for w, n in counts.items() if n >= least}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: x for w, x in best.items() if words[x] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def rows(df):
    found = df.collect()
    assert len({x.word for x in found}) == len(found)
    return {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in found}


def test_equals_comparing_all_words(spark):
    r = random.Random(13)
    stems = ["".join(r.choice("abcdeéß") for _ in range(r.randint(4, 8))) for _ in range(150)]
    texts = [*ODD_TEXTS, "Ünïque×÷ ÀÿàÝ don't under_score"]
    for _ in range(120):
        words = [r.choice(stems[: r.choice([5, 40, 150])]) for _ in range(60)]
        texts.append(r.choice([" ", ", ", "\n"]).join(w.upper() if r.random() < 0.2 else w for w in words))
    docs = documents(spark, texts, clash="word").repartition(4)
    counts = word_counts(docs, 7)
    want = plain_counts(texts, 7)
    assert {x.word: x.n for x in counts.collect()} == want
    expected = plain_variants(want)
    assert rows(spelling_variants(counts)) == rows(spelling_variants(counts, spellings=1)) == expected
    assert any(form for form, *_ in expected.values())
    assert {x.word: x.n for x in word_counts(docs).collect()} == plain_counts(texts, 0)


def test_root_lies_several_forms_away(spark):
    chain = [("stonework", 400), ("stonewerk", 100), ("stoneuerk", 30), ("stoneuerc", 10), ("stoneueerc", 3)]
    found = rows(spelling_variants(spark.createDataFrame(chain, "word string, n long")))
    assert {w: x[:2] for w, x in found.items()} == {w: (chain[i - 1][0] if i else None, "stonework") for i, (w, _) in enumerate(chain)}


def test_long_and_missing_words(spark):
    table = spark.createDataFrame([("x" * 5000, 9), ("x" * 4999, 3), (None, 50), ("apart", 3), ("rare", 1)], "word string, n long")
    found = rows(spelling_variants(table))
    assert found["x" * 4999] == ("x" * 5000, "x" * 5000, 3, 1, 9)
    assert found["apart"] == (None, "apart", 3, 0, None) and len(found) == 3
    assert spelling_variants(table.where("false")).collect() == []
