"""Erasure requests: both source tables stored without the rows of the visitors who asked for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfunnel.functions.payload import with_payload
from skyfunnel.session import checkpointed, kept_rows
from skyfunnel.sources.store import prints, replace_parts, step
from skyfunnel.sources.tables import BOOKINGS, TRACKING, table_path


def _with_named(events: DataFrame) -> DataFrame:
    """The rows with ``named``: the visitor of a strict payload, or all that other text names, such as a truncated payload."""
    read = with_payload(events, keys=("emcid",), names={"emcid": "__visitor"}, ok_name="__ok")
    texts = F.regexp_extract_all("variables", F.lit('"emcid":"([^"]*)"'), 1)
    return read.select(*events.columns, F.coalesce(F.when(F.col("__ok"), F.array("__visitor")).otherwise(texts), F.array()).alias("named"))


def _with_erased(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``named`` replaced by ``erased``: whether a requesting visitor is among those named.

    The few different lists of names are looked up, not every row.
    """
    lists = rows.select("named").distinct()
    hit = lists.select("named", F.explode("named").alias("visitor")).join(requests, "visitor", "left_semi").select("named").distinct()
    return rows.join(hit.withColumn("erased", F.lit(True)), "named", "left").withColumn("erased", F.coalesce("erased", F.lit(False))).drop("named")


def erase_visitors(events: DataFrame, bookings: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """Write both tables to ``store``, by day and without the rows of the ``visitor`` ids in ``requests``; returns rows erased and kept per day.

    ``events`` and ``bookings`` are read from elsewhere and stay as they are, so a stop at any point loses nothing, and
    running again finishes the stored tables. Only days whose remaining rows differ from the stored ones are written, so a
    later request touches the days on which its visitors were seen. Null and empty ids erase nothing.
    """
    spark, counted = events.sparkSession, []
    asked = checkpointed(requests.select("visitor").where("visitor != ''").distinct())
    tables = ((TRACKING, _with_named(events)), (BOOKINGS, bookings.withColumn("named", F.array_compact(F.array("emcid")))))
    for name, rows in tables:
        marked = kept_rows(_with_erased(rows, asked).withColumn("row_date", F.col("__createdat").cast("date")))
        kept = marked.where(~F.col("erased")).drop("erased")
        day: Column = F.col("row_date").cast("string")

        def work(days: list[str], kept: DataFrame = kept, path: str = table_path(store, name), day: Column = day) -> None:
            replace_parts(kept.where(day.isin(days)), path, ("row_date",), day.isin(days))

        step(spark, f"{store}/records/{name}", prints(kept, day), work)
        counts = marked.groupBy("row_date").agg(F.count_if("erased").alias("erased"), F.count_if(~F.col("erased")).alias("kept"))
        counted.append(counts.select(F.lit(name).alias("table_name"), "row_date", "erased", "kept"))
    return counted[0].unionByName(counted[1])
