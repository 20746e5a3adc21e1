"""Exact and near-duplicate groups against plain computations over all documents."""

import hashlib
import random

import xxhash
from corpus import ODD_TEXTS, documents, sentence

from skyfunnel.llm.exact_dedup import exact_duplicates, misra_gries, without_exact_duplicates
from skyfunnel.llm.simhash_dedup import _links_through_midpoints, close_links, near_duplicates, without_near_duplicates


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_misra_gries_keeps_frequent_values():
    r = random.Random(1)
    values = [b"often"] * 300 + [b"%d" % r.randint(0, 500) for _ in range(700)]
    r.shuffle(values)
    counts = misra_gries(values, 10)
    assert len(counts) <= 10 and 300 - 1000 // 11 <= counts[b"often"] <= 300


def test_exact_groups(spark):
    texts = [*ODD_TEXTS, "Same TEXT", "same text", "SAME text", "É", "é", *["frequent"] * 60, *(f"single {i}" for i in range(40)), None]
    docs = documents(spark, texts, clash="digest").repartition(4)
    found = {r.doc_id: r for r in exact_duplicates(docs, counters=5).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept, r.digest.hex()) == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    stay = without_exact_duplicates(docs, counters=5)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_duplicates(docs.where("false")).collect() == []


def plain_fingerprint(text):
    words = [w for w in lowered(text).encode().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_groups(spark):
    r = random.Random(6)
    texts = [*ODD_TEXTS]
    for i in range(25):
        words = sentence(i, 300).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[r.randrange(300)] = "other"
    docs = documents(spark, texts, clash="component_id").repartition(3)
    found = {x.doc_id: x for x in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = components(prints, close)
    assert {i: x.fingerprint % 2**64 for i, x in found.items()} == prints
    assert {i: x.component_id for i, x in found.items()} == groups
    assert len(set(groups.values())) < len(texts) - 40
    stay = without_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert {x.doc_id for x in stay.collect()} == set(groups.values())
    assert near_duplicates(docs.where("false")).collect() == []


def test_long_lists_link_the_same_groups(spark):
    r = random.Random(8)
    start = r.getrandbits(63)
    values = {start}
    while len(values) < 150:
        values.add(r.choice(sorted(values)) ^ sum(1 << r.randrange(63) for _ in range(r.randint(1, 7))) & (2**63 - 1))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = components(values, [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4])
    for links in (close_links(table), close_links(table, dense_list=5), _links_through_midpoints(table, 4)):
        pairs = [(x.a, x.b) for x in links.collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in pairs)
        assert components(values, pairs) == want
