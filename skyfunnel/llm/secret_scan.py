"""Secrets in texts: known credential formats, and random-looking strings by two character Markov models.

Everything runs as DataFrame expressions. One model gives the likelihood of a string's neighbouring characters in random
strings, the other in ordinary identifiers; their log-likelihood ratio decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfunnel.llm.common import id_and_text, read_table

#: Kind, pattern and, where it isn't the whole match, the group and length that a match must have.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
BASE = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
KINDS = [*BASE, RANDOM]
SAMPLE_TEXTS = 2000
SAMPLE_STRINGS = 20_000
MIN_RATIO = 10.0
CODES = 128


def _pairs(text: Column) -> Column:
    """A number for each two neighbouring ASCII characters."""
    code = F.transform(F.split(text, ""), F.ascii)
    return F.zip_with(F.slice(code, F.lit(1), F.size(code) - 1), F.slice(code, F.lit(2), F.size(code) - 1), lambda a, b: a * CODES + b)


def random_strings(spark: SparkSession, strings: int = SAMPLE_STRINGS) -> DataFrame:
    """Strings as key generators make them: digests in base 64 and their letters and digits alone."""
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    return spark.range(strings).select(F.when(F.col("id") % 2 == 0, digest).otherwise(F.regexp_replace(digest, "[^A-Za-z0-9]", "")).alias("value"))


def ordinary_identifiers(docs: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Words of the ``texts`` documents with the smallest hash of their id, alone and joined as programs join them."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).select(F.col("doc_id").alias("chosen"))
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"), "left_semi")
    for pattern in BASE.values():
        sample = sample.withColumn("text", F.regexp_replace("text", pattern, " "))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    pair = sample.select(F.explode(F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("b"))).alias("w"))
    a, b = F.col("w.a"), F.coalesce("w.b", F.lit(""))
    forms = F.array(a, F.upper(a), F.concat(F.lower(a), F.lit("_"), F.lower(b)), F.concat(F.initcap(a), F.initcap(b)), F.concat(F.lower(a), F.lit("-"), F.lower(b)))
    return pair.select(F.explode(forms).alias("value"))


def learn_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """For each pair of ASCII characters, the log of how much likelier the second follows the first in random strings.

    ``random`` and ``ordinary`` hold labelled samples in ``value``. At most 128 x 128 counts per label reach the driver.
    """
    both = random.select(F.lit(True).alias("random"), "value").unionByName(ordinary.select(F.lit(False).alias("random"), "value"))
    counted = both.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).where(F.col("pair").between(0, CODES * CODES - 1))
    counts = {(r["random"], r["pair"]): r["n"] for r in counted.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    firsts: dict[tuple[bool, int], int] = {}
    for (label, pair), n in counts.items():
        firsts[label, pair // CODES] = firsts.get((label, pair // CODES), 0) + n

    def likelihood(label: bool, pair: int) -> float:
        return (counts.get((label, pair), 0) + 0.5) / (firsts.get((label, pair // CODES), 0) + 0.5 * 64)

    return [math.log(likelihood(True, pair) / likelihood(False, pair)) for pair in range(CODES * CODES)]


def most_random(text: Column, ratios: list[float]) -> Column:
    """``ratio``, ``first`` and ``last`` character (from 0) of the stretch of an ASCII string with the highest log-likelihood ratio.

    Above 0, the stretch is likelier random than part of an identifier. A running sum that starts anew once it is
    no longer positive finds it, so an ordinary name beside a random string doesn't count against it.
    """
    # One text literal, which Spark folds into one array, keeps the plan small.
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    zero, none = F.lit(0.0), F.lit(0)
    start = F.struct(none.alias("at"), zero.alias("sum"), none.alias("since"), zero.alias("ratio"), none.alias("first"), none.alias("last"))

    def add(s: Column, value: Column) -> Column:
        total, since = F.greatest(s["sum"], zero) + value, F.when(s["sum"] > 0, s["since"]).otherwise(s["at"])
        better = total > s["ratio"]
        best = [F.when(better, new).otherwise(s[name]).alias(name) for name, new in (("ratio", total), ("first", since), ("last", s["at"] + 1))]
        return F.struct((s["at"] + 1).alias("at"), total.alias("sum"), since.alias("since"), *best)

    values = F.transform(_pairs(text), lambda pair: F.coalesce(F.get(table, pair), zero))
    return F.aggregate(values, start, add, lambda s: F.struct(s["ratio"], s["first"], s["last"]))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches in order, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.transform(F.arrays_zip(found.alias("value"), between.alias("gap")), lambda m: F.struct(F.lit(kind).alias("kind"), m["value"].alias("value"), m["gap"].alias("gap")))
    return F.when(text.rlike(pattern), zipped)


def secret_spans(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``kind``, ``start``, ``end`` and ``value`` of each secret, in characters, the end excluded.

    Kinds: ``assign`` (a credential's name with a value of 12 or more characters), ``access`` (cloud access key ids), ``hex`` (16 or more
    hexadecimal digits) and ``random`` (of each run of 20 or more characters, the most random stretch, if its log-likelihood ratio exceeds ``min_ratio``
    and the run holds none of the two kinds before). ``row`` tells rows with the same id apart; a row without secrets has one with a null kind.
    """
    patterns = BASE | {RANDOM: CANDIDATE}
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    none = F.array().cast("array<struct<kind:string,value:string,gap:int>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), kind, pattern), none) for kind, pattern in patterns.items()])
    each = rows.select("row", "doc_id", F.posexplode_outer(found).alias("place", "match")).select("row", "doc_id", "place", "match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = each.where("value is not null or place is null").withColumn("end", end)
    secret = (
        F.when(F.col("kind") == "assign", F.length(F.regexp_extract("value", ASSIGNMENT, 2)) >= ASSIGNED_LENGTH)
        .when(F.col("kind") == RANDOM, F.col("stretch.ratio") > min_ratio)
        .otherwise(F.col("kind").isNotNull())
    )
    scored = (F.col("kind") == RANDOM) & ~F.col("value").rlike(f"{BASE['access']}|{BASE['hex']}")
    placed = placed.withColumn("start", F.col("end") - F.length("value")).withColumn("stretch", F.when(scored, most_random(F.col("value"), ratios)))
    first, last = F.coalesce("stretch.first", F.lit(0)), F.coalesce("stretch.last", F.length("value") - 1)
    cut = [(F.col("start") + first).alias("start"), (F.col("start") + last + 1).alias("end"), F.substring("value", first + 1, last - first + 1).alias("value")]
    return placed.select("row", "doc_id", F.when(secret, F.col("kind")).alias("kind"), *cut)


def learnt_from(docs: DataFrame) -> list[float]:
    """Ratios learnt from made random strings and a sample of the documents' words."""
    return learn_ratios(random_strings(docs.sparkSession), ordinary_identifiers(id_and_text(docs)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: s["text"]), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of secrets of each known format, a checksum of their places, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secret_spans(docs, learnt_from(docs))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("text")))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE]
    per_row = found.groupBy("row", "doc_id").agg(*counts, F.array_sort(F.collect_list(span)).alias("spans"))
    base = F.filter("spans", lambda s: s["order"] <= len(BASE))
    return per_row.select("doc_id", *[f"n_{kind}" for kind in BASE], F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
