"""Ranked search against scores computed plainly for every pair of item and document."""

import math
import random
import re
from collections import Counter

from corpus import ODD_TEXTS, documents, sentence

from skyfunnel.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(texts, items, best):
    held = [Counter(terms(t)) for t in texts]
    n_docs, length = sum(map(bool, held)), sum(c.total() for c in held)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1))) for text in items for t in terms(text)}
    ranked = {}
    for item, text in enumerate(items):
        scores = []
        for doc_id, c in enumerate(held):
            m = 100 - 25 + 25 * c.total() * n_docs // length
            scores.append((-sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1):
            ranked[item, rank] = doc_id, -score
    return ranked


def test_equals_plain_scores(spark):
    r = random.Random(11)
    texts = [*ODD_TEXTS, *(sentence(i, r.randint(1, 120)) for i in range(120)), *[sentence(5, 60)] * 30, sentence(1, 30000)]
    items = [sentence(5, 12), sentence(200, 40), "the THE the river", "nothing-of_this", "", None, "É ① 😀", texts[40]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = plain_ranking(texts, items, 7)
    for docs, block in ((documents(spark, texts, clash="score").repartition(5), 1 << 20), (documents(spark, texts, clash="rank"), 100)):
        found = best_documents(docs, table.union(table), best=7, block_bytes=block).collect()
        assert {(x.item_id, x.rank): (x.doc_id, x.score) for x in found} == want
        assert len(found) == len(want)


def test_empty_tables_and_missing_ids(spark):
    docs, items = documents(spark, ["red river"] * 3), spark.createDataFrame([(None, "river")], "item_id long, text string")
    assert best_documents(docs.where("false"), items).collect() == []
    assert best_documents(docs, items.where("false")).collect() == []
    unnamed = docs.selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    more = unnamed.union(spark.createDataFrame([(9, "stone"), (10, "stone")], "doc_id long, text string"))
    assert [(x.item_id, x.rank, x.doc_id) for x in best_documents(more, items).collect()] == [(None, 1, 1), (None, 2, 2), (None, 3, None)]
