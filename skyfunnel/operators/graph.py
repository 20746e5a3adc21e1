"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfunnel.session import checkpointed


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the set of links: equal before and after a round that changes nothing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def _linked(high: Column, low: Column) -> list[Column]:
    return [high.alias("high"), low.alias("low")]


def connected_components(links: DataFrame, a: str, b: str, links_a_task: int | None = None) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` has one row per link between ``a`` and ``b``, of one orderable type, in either
    direction, repeats allowed. Links with a null end are ignored; a node linked only to itself
    forms its own component. The rounds go on until the links no longer change. Each round hangs a
    node's larger neighbours on its smallest one, then its smaller ones likewise, so the distance to
    the smallest node shrinks by a factor per round and a long chain needs few rounds. No node's
    neighbours are ever gathered in one row or task: minima are partial aggregates and the joins can
    be split where a node has very many links. With ``links_a_task``, few links are held in few partitions, so that
    rounds over them write few shuffle files.
    """
    x, y = F.col(a), F.col(b)
    given = links.where(x.isNotNull() & y.isNotNull()).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    current = checkpointed(given.distinct())
    alone = current.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    current = current.where("high > low")
    before = None
    while (state := _state(current)) != before:
        before = state
        if links_a_task:
            current = current.coalesce(2 + state[0] // links_a_task)
        both = current.unionByName(current.select(*_linked(F.col("low"), F.col("high"))))
        nearest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        stars = (
            both.join(nearest, "high")
            .where(F.col("low") > F.col("high"))
            .select(*_linked(F.col("low"), F.col("root")))
            .distinct()
        )
        smallest = stars.groupBy("high").agg(F.min("low").alias("root"))
        moved = stars.join(smallest, "high").where(F.col("low") > F.col("root")).select(*_linked(F.col("low"), F.col("root")))
        current = checkpointed(moved.unionByName(smallest.select(*_linked(F.col("high"), F.col("root")))).distinct())
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
    return found.unionByName(alone.join(found.select("node"), "node", "left_anti"))
