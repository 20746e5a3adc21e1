"""Language identification and benchmark decontamination on made-up texts."""

import random

from corpus import ODD_TEXTS, documents, sentence

from skyfunnel.llm.decontamination import ItemIndex, benchmark_matches, edits_within, normalised, without_benchmark_items
from skyfunnel.llm.language_id import closest_language, in_known_language, learn_dictionaries, with_language

SYLLABLES = {"en": "the ing tion and er th wh ly".split(), "de": "sch ung keit ein ö ge ver ß".split(), "fr": "eau ment é que è oi aux tre".split()}


def made_up(lang, seed, words=60):
    r = random.Random(f"{lang} {seed}")
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(words))


def test_held_out_languages(spark):
    rows = [(i, made_up(lang, i), lang) for i in range(60) for lang in SYLLABLES]
    known = learn_dictionaries(spark.createDataFrame([*rows, (1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string"))
    assert set(known) == set(SYLLABLES)
    tested = [(lang, made_up(lang, 1000 + i)) for i in range(40) for lang in SYLLABLES]
    docs = documents(spark, [text for _, text in tested], clash="score")
    found = {r.doc_id: r for r in with_language(docs, known).collect()}
    right = sum(found[i].lang_pred == lang for i, (lang, _) in enumerate(tested))
    assert right >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert in_known_language(docs, known).columns == docs.columns
    assert in_known_language(docs, known).count() >= 0.95 * len(tested)


def test_language_with_long_texts_alone(spark):
    rows = [(i, made_up(lang, i, 3000 if lang == "fr" else 60), lang) for i in range(12) for lang in SYLLABLES]
    known = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(known) == set(SYLLABLES)
    assert closest_language(made_up("fr", 1000), tuple(known.items()))[0] == "fr"


def test_texts_without_language(spark):
    known = {"en": b"the thing and the other", "fr": b"eau que les autres"}
    odd = {r.doc_id: r for r in with_language(documents(spark, ODD_TEXTS), known).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4
    for text in ("123 ?!", "½", "②", "x²"[1:], "Ⅷ", "٣", "_"):
        assert closest_language(text, tuple(known.items())) == ("und", 0.0)
    assert in_known_language(documents(spark, ["42", None, "", "the thing and"]), known).count() == 1
    assert with_language(documents(spark, ["a"]).where("false"), known).collect() == []


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edits_within_a_window():
    r = random.Random(3)
    for _ in range(60):
        item, window = (bytes(r.choice(b"abc") for _ in range(n)) for n in (r.randint(1, 9), r.randint(0, 14)))
        pieces = [window[i:j] for i in range(len(window) + 1) for j in range(i, len(window) + 1)]
        assert edits_within(item, window) == min(edit_distance(item, x) for x in pieces)


def test_edits_up_to_a_limit():
    r = random.Random(4)
    for _ in range(300):
        item, window = (bytes(r.choice(b"abcdefgh") for _ in range(n)) for n in (r.randint(1, 60), r.randint(0, 120)))
        if r.random() < 0.5:
            window = window[:40] + item[: r.randint(1, 60)] + window[40:]
        every, limit = edits_within(item, window), r.randint(0, 20)
        within = edits_within(item, window, limit)
        assert within == every if every <= limit else within > limit


def test_benchmark_items_in_other_punctuation(spark):
    items = [sentence(600 + i, 25) for i in range(6)]
    marked = [items[0].replace(" ", "_"), items[1].replace(" ", ", "), " ".join(f"*{w}*" for w in items[2].split()), items[3].replace(" ", "\u00a0"), items[4].replace(" ", "...\n"), f"({items[5]})"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_matches(documents(spark, [f"{sentence(i, 20)}: {x}" for i, x in enumerate(marked)]), benchmark).collect()
    assert {(x.doc_id, x.item_id, x.edits) for x in found} == {(i, i, 0) for i in range(6)}


def test_recall_right_at_the_edit_limit():
    """Items that are whole documents, with as many random edits as are allowed, also where they begin."""
    r = random.Random(8)
    items = [(i, normalised(sentence(700 + i, r.randint(12, 40)))) for i in range(100)]
    index, texts = ItemIndex(items, 0.8, 0.99), []
    for _, item in items:
        copy = list(item.decode())
        for _ in range(len(item) // 5):
            at = r.randrange(len(copy))
            copy[at : at + r.randint(0, 1)] = r.choice(["", *"abcdefgh"])
        texts.append("".join(copy))
    found = {(place, i) for place, i, _ in index.matches(texts)}
    assert sum((i, i) in found for i in range(100)) >= 95


def test_short_benchmark_items(spark):
    """Short items are found wherever an edit distance over all passages finds them."""
    r = random.Random(9)
    items = ["tin", "abcd", "river", "42 stones", "a big garden", "seven copper windows", "which river is the longest one on earth", "?!"]
    texts = [sentence(i, 8) for i in range(10)]
    for item in items[:-1]:
        for edits in range(len(item) // 5 + 2):
            copy = list(item)
            for at in r.sample(range(len(copy)), edits):
                copy[at] = r.choice(["", "q", copy[at] + "z"])
            texts.append(f"{sentence(len(texts), 3)} {''.join(copy)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.edits for x in benchmark_matches(documents(spark, texts), benchmark).collect()}
    fewest = {(d, i): edits_within(normalised(item), normalised(text)) for d, text in enumerate(texts) for i, item in enumerate(items[:-1])}
    assert found == {(d, i): edits for (d, i), edits in fewest.items() if edits <= len(items[i]) // 5}


def test_planted_benchmark_items(spark):
    r = random.Random(5)
    items = [sentence(500 + i, r.randint(15, 40)) for i in range(20)]
    texts, held = [], []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(int(len(copy) * 0.01 * (i % 13))):  # up to 12 edits per 100 characters
            copy[r.randrange(len(copy))] = r.choice("xyz ")
        texts.append(f"{sentence(i, 70)}\n{''.join(copy).upper() if i % 2 else ''.join(copy)} {sentence(i + 100, 30)}")
        held.append((i, i))
    texts += [sentence(900 + i, 200) for i in range(30)] + [items[0][: len(items[0]) // 2], *ODD_TEXTS]
    docs = documents(spark, texts, clash="item_id")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "tiny")], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in benchmark_matches(docs, benchmark).collect()}
    assert found == set(held)
    small = {(x.doc_id, x.item_id) for x in benchmark_matches(docs, benchmark, block_bytes=500).collect()}
    assert small == set(held)
    stay = without_benchmark_items(docs, benchmark)
    assert stay.columns == docs.columns
    assert {x.doc_id for x in stay.collect()} == set(range(20, len(texts)))
    assert benchmark_matches(docs, benchmark.where("false")).collect() == []
    assert benchmark_matches(docs.where("false"), benchmark).collect() == []
