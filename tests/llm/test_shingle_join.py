"""Links by common shingles against a comparison of all pairs of documents."""

import random

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, sentence
from test_duplicates import components, lowered

from skyfunnel.llm.shingle_join import bitmap, most_differing, similar_documents, tiles


def plain_set(text, words=4):
    found = lowered(text).encode().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).split(b" ")
    found = [w for w in found if w]
    return {b" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def similar(a, b, percent=85):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def check(found, texts):
    sets = [plain_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    want = components(range(len(sets)), links)
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert len(found) == len(texts)
    return links


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        at = r.randrange(len(words))
        r.choice([lambda: words.insert(at, "new"), lambda: words.pop(at), lambda: words.__setitem__(at, f"other{r.randrange(9)}")])()
    return " ".join(words)


def test_equals_comparing_all_pairs(spark):
    r = random.Random(12)
    texts = [*ODD_TEXTS, "one two three", "One two THREE", "one two three four"]
    for i in range(30):
        words = sentence(i, r.choice([5, 8, 12, 30, 90, 300])).split()
        texts += [edited(r, words, r.randint(0, len(words) // 40 + 1)) for _ in range(6)]
    links = check(similar_documents(documents(spark, texts, clash="component_id").repartition(4)).collect(), texts)
    assert len(links) > 100


def test_chains_and_copies(spark):
    """Neighbours in a chain are similar but its ends are not, so no single head reaches all; one text is copied often."""
    words = sentence(3, 400).split()
    chain = [" ".join(words[i * 4 : i * 4 + 200]) for i in range(45)]
    common = sentence(50, 60)
    texts = [*chain, *[chain[7]] * 40, *(f"{common} {sentence(i, 25)}" for i in range(60, 90))]
    check(similar_documents(documents(spark, texts).repartition(6)).collect(), texts)


@pytest.mark.parametrize("size", [6, 7, 11, 40, 333, 1500])
def test_similar_sets_share_a_tile(size):
    r = np.random.default_rng(size)
    for _ in range(60):
        limit = most_differing(2 * size, 85)
        shared = r.integers(0, 2**63, size, np.uint64)
        gone = int(r.integers(0, limit + 1))
        a, b = np.unique(shared[gone // 2 :]), np.unique(np.append(shared[: size - gone // 2], r.integers(0, 2**63, gone % 2, np.uint64)))
        common = len(np.intersect1d(a, b))
        different = len(a) + len(b) - 2 * common
        assert int(np.bitwise_count((bitmap(a) ^ bitmap(b)).view(np.uint64)).sum()) <= different
        if different and 100 * common >= 85 * (common + different):
            assert len(np.intersect1d(tiles(a), tiles(b)))


def test_empty_table_and_missing_ids(spark):
    docs = documents(spark, [sentence(1, 50)] * 3)
    assert similar_documents(docs.where("false")).collect() == []
    unnamed = docs.selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    assert sorted((x.doc_id or -1, x.component_id) for x in similar_documents(unnamed).collect()) == [(-1, None), (1, 1), (2, 1)]
