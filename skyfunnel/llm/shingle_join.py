"""Documents linked by the Jaccard similarity of their word shingles, without losing a link.

Two sets that are similar enough differ in few shingles for their size. Each size band therefore deals
the shingles into more parts than that, so that similar sets agree in at least one whole part. A part's
contents name a tile; only sets that meet in a tile are compared, first by hashed bitmaps, whose differing bits
bound the overlap from above, then by intersecting the sorted shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfunnel.llm.common import few_rows, id_and_text, read_table, stored, stored_for_now, word_lists
from skyfunnel.operators.graph import connected_components
from skyfunnel.session import checkpointed

SHINGLE_WORDS = 4
#: Least share of common shingles among all of two documents, in percent.
PERCENT = 85
BITMAP_WORDS = 16
#: Rounds in which a tile's members are held against one of them, before all that are still apart are compared.
HEAD_ROUNDS = 3
#: Documents whose ids may be sent to all tasks (8 bytes each).
FEW_IDS = 1_000_000
#: Links that one task handles at least while they are made into groups.
LINKS_A_TASK = 20_000
#: Equal sets that one task remembers, so that copies are dealt into tiles once.
REMEMBERED = 200_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C17)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words has none."""
    lists = word_lists(text.encode().lower())
    hashed = np.concatenate([np.zeros(0, np.uint64), *(np.fromiter(map(xxhash.xxh3_64_intdigest, w), np.uint64, len(w)) for w in lists)])
    size = min(words, len(hashed))
    runs = np.full(len(hashed) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        runs = runs * MULTIPLIER + hashed[i : i + len(runs)]
    return np.unique(_mixed(runs))


def most_differing(sizes: int, percent: int) -> int:
    """Most elements that two similar sets with ``sizes`` elements together can hold alone."""
    return (100 - percent) * sizes // (100 + percent)


def bands(size: int, percent: int) -> Iterator[int]:
    """Upper ends of the size bands that the smaller set of a similar pair can lie in, if one of the two has ``size`` elements."""
    top, smallest = 1, -(-size * percent // 100)
    while True:
        if top >= smallest:
            yield top
        if top >= size:
            return
        top = max(top + 1, top * 8 // 5)


def tiles(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two different sets have one in common if they are similar.

    Parts without elements would be shared by sets that have nothing to do with each other, so they have no
    key. That is safe if a set has more filled parts than elements can differ; else the next way of dealing
    is added. Of two similar sets, the one that stops first has such a way, and both were dealt that way.
    """
    found = []
    for top in bands(len(elements), percent):
        differing = most_differing(top + top * 100 // percent, percent)
        if not differing:
            continue  # only equal sets are similar
        parts, way, dealt = differing + 2 + differing // 16, 0, elements
        while True:
            part = ((dealt >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            place = part[starts] + np.uint64((top << 40) + (way << 32))
            found.append(_mixed(np.add.reduceat(dealt, starts) + _mixed(place * MULTIPLIER)))
            if len(starts) > differing:
                break
            way += 1
            dealt = np.sort(_mixed(elements + np.uint64(way)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Each element turns over one of ``64 * BITMAP_WORDS`` bits, so two sets differ in at least as many elements as bits."""
    turned = np.bincount((elements >> np.uint64(20)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(turned.astype(np.uint8)).view(np.int64)


def packed(elements: np.ndarray) -> bytes:
    """The upper 48 bits of each element, which tell the shingles of two texts apart as well and take less room."""
    return elements.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: memoryview | bytes) -> np.ndarray:
    """The elements as ``packed`` left them, the lower bits zero."""
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.view(">u8").ravel().astype(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)])))


def _dealt(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and its ``tiles``; copies met again in a task have no tiles."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in few_rows(batches):
            sets = [shingles(text, words) for text in batch.column(1).to_pylist()]
            digests = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            keys = []
            for digest, elements in zip(digests, sets, strict=True):
                keys.append(elements[:0] if digest in met else tiles(elements, percent))
                if len(met) >= REMEMBERED:
                    met.clear()
                met.add(digest)
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)), _lists(keys)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "tiles"])

    return texts.mapInArrow(deal, "doc_id long, n_shingles long, digest long, tiles array<long>")


def _shared_tiles(rows: DataFrame) -> DataFrame:
    """``tile`` and ``digest`` wherever different sets meet in a tile.

    Rows are dealt by ranges of tile and digest, so a tile that very many sets share is split over tasks.
    Where a range starts or ends, a single set may be reported too.
    """

    def meeting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, True

        def chosen(tile: np.ndarray, digest: np.ndarray, end: bool) -> pa.RecordBatch:
            nonlocal first
            fresh = np.append(True, (tile[1:] != tile[:-1]) | (digest[1:] != digest[:-1]))
            tile, digest = tile[fresh], digest[fresh]
            as_before = np.append(first, tile[1:] == tile[:-1])
            as_next = np.append(tile[1:] == tile[:-1], end)
            first = False
            keep = as_before | as_next
            return pa.RecordBatch.from_arrays([pa.array(tile[keep]), pa.array(digest[keep])], names=["tile", "digest"])

        for batch in batches:
            tile, digest = (batch.column(i).to_numpy() for i in range(2))
            if not len(tile):
                continue
            if last is not None:
                tile, digest = np.append(last[0], tile), np.append(last[1], digest)
            # The run of the last tile goes on in the next batch; it is held back unless it fills the batch.
            at = int(np.searchsorted(tile, tile[-1]))
            if at:
                yield chosen(tile[:at], digest[:at], end=False)
            last = tile[at:], digest[at:]
            if len(last[0]) > 100_000:
                first = True
                yield chosen(*last, end=True)
                first, last = True, None
        if last is not None:
            yield chosen(*last, end=True)

    keys = rows.select(F.explode("tiles").alias("tile"), "digest")
    return keys.repartitionByRange("tile", "digest").sortWithinPartitions("tile", "digest").mapInArrow(meeting, "tile long, digest long")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """``node``, ``size``, ``bitmap`` and the sorted ``elements`` of each text."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [shingles(text, words) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists([bitmap(s) for s in sets]), pa.array([packed(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "bitmap", "elements"])

    return texts.mapInArrow(build, "node long, size long, bitmap array<long>, elements binary")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """False if the differing bits of two sets' bitmaps, or their sizes, rule out that they are similar."""
    bits = sum((F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (F.greatest(bits, F.abs(F.col(f"{a}.size") - F.col(f"{b}.size"))) * (100 + percent)) <= sizes * (100 - percent)


def _few(ids: DataFrame) -> DataFrame:
    """The rows, to be sent to all tasks if there are few enough of them."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar."""

    def intersect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (unpacked(e.as_buffer()) for e in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sketch = sets.select("node", "size", "bitmap")
    near = pairs.join(sketch.alias("x"), F.col("a") == F.col("x.node")).join(sketch.alias("y"), F.col("b") == F.col("y.node"))
    near = checkpointed(near.where(_may_be_similar("x", "y", percent)).select("a", "b"))
    # Sets are wide, so only those that a pair needs are moved.
    x = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a")).join(_few(near), "a")
    y = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b")).join(_few(near.select("b").distinct()), "b", "left_semi")
    return x.join(y, "b").select("a", "b", "of_a", "of_b").mapInArrow(intersect, "a long, b long")


def _different_tiles(members: DataFrame) -> DataFrame:
    """The members of one tile for each group of tiles that hold the same sets; near copies share most of theirs."""
    held = members.groupBy("tile").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("which"))
    return members.join(held.groupBy("sets", "which").agg(F.min("tile").alias("tile")).where("sets > 1").select("tile"), "tile")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links ``a``, ``b`` between similar sets to connect all that are connected.

    Comparing all members of a tile would take the square of their number. They are held against one member first,
    another one each round. Linked sets take over the smaller of their labels, so sets with the same label are
    connected and need no comparing. What is left apart is compared in full, so no link is lost.
    """
    links, labels = [], checkpointed(members.select("node").distinct().withColumn("label", F.col("node")))
    for number in range(HEAD_ROUNDS):
        placed = members.join(labels, "node")
        head = F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(number))).alias("head")
        apart = placed.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high"), head).where("low != high")
        pairs = placed.join(apart.select("tile", "head"), "tile").where("label != head.label")
        pairs = pairs.select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()
        found = checkpointed(_similar(pairs, sets, percent))
        links.append(found)
        ends = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        taken = ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("taken"))
        labels = checkpointed(labels.join(taken, "node", "left").select("node", F.least("label", "taken").alias("label")))
    known = reduce(DataFrame.unionByName, links)
    labels = labels.drop("label").join(connected_components(known, "a", "b", LINKS_A_TASK), "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    placed = members.join(labels, "node")
    apart = placed.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    held = placed.join(apart.select("tile"), "tile").groupBy("node", "label").agg(F.collect_set("tile").alias("tiles"))
    placed = held.join(sets.select("node", "size", "bitmap"), "node").withColumn("tile", F.explode("tiles"))
    x, y = placed.alias("x"), placed.alias("y")
    # Two sets that meet in several tiles are compared in the first of them.
    first = F.col("x.tile") == F.array_min(F.array_intersect("x.tiles", "y.tiles"))
    meet = (F.col("x.tile") == F.col("y.tile")) & (F.col("x.label") < F.col("y.label")) & _may_be_similar("x", "y", percent) & first
    pairs = x.join(y, meet).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return known.unionByName(_similar(pairs, sets, percent))


def similar_documents(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if at least ``percent`` of the distinct ``words``-word shingles that either has are in both.
    ``component_id`` is the smallest id that a document reaches over links, its own included. A-Z are
    lower-cased; a text with fewer words is one shingle. Null texts and texts without words have no shingles and are
    linked with nothing, nor are rows with a null id. Rows with the same id count as one document.

    Equal sets are one node, however many documents have them. Shingles are compared by 48-bit hashes.
    """
    texts = id_and_text(docs, id_col, text_col)
    with stored_for_now(_dealt(texts, words, percent), "shingle-tiles") as dealt:
        rows = stored(dealt.drop("tiles"), "shingle-digests")
        nodes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
        members = stored(_shared_tiles(dealt).join(nodes, "digest").select("tile", "node").distinct(), "shared-tiles")
    members = checkpointed(_different_tiles(members))
    candidates = _few(members.select(F.col("node").alias("doc_id")).distinct())
    sets = stored(_sets(texts.join(candidates, "doc_id", "left_semi"), words), "shingle-sets")
    linked = connected_components(_links(members, sets, percent), "a", "b", LINKS_A_TASK)
    nodes = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    own = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return rows.join(nodes, "digest", "left").select("doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of similar documents for every document."""
    return similar_documents(read_table(spark, folder, "documents"))
