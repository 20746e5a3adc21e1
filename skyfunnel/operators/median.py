"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def middle_values(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """``keys`` with ``low`` and ``high``, the two middle values of the whole number ``value`` (the same for an odd number of rows).

    Rows are first counted in bins of ``width``, which tells the bins that hold the middle; only the rows of
    those are put in order. ``rows`` is read twice. Neither keys nor values may be NULL.
    """
    in_bin = F.floor(F.col(value) / width).alias("bin")
    counts = rows.groupBy(*keys, in_bin).agg(F.count("*").alias("held"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("upto", F.sum("held").over(group.orderBy("bin"))).withColumn("total", F.sum("held").over(group))
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    before = F.col("upto") - F.col("held")
    middle = ranked.select(*keys, "bin", before.alias("before"), lower.alias("lower"), upper.alias("upper"), "upto").where("before < upper and upto >= lower").drop("upto")

    found = rows.select(*keys, value, in_bin).join(middle, [*keys, "bin"])
    values = found.groupBy(*keys, "bin", value, "before", "lower", "upper").agg(F.count("*").alias("held"))
    rank = F.col("before") + F.sum("held").over(Window.partitionBy(*keys, "bin").orderBy(value))
    return values.withColumn("rank", rank).groupBy(*keys).agg(
        F.min(F.when(F.col("rank") >= F.col("lower"), F.col(value))).alias("low"), F.min(F.when(F.col("rank") >= F.col("upper"), F.col(value))).alias("high")
    )
