"""Look-back over one global row order, without a single-partition window.

The popup relabelling looks up to ten rows back in an order that spans all
visitors (or, optionally, each visitor's own rows). A plain
``Window.orderBy`` would sort every row in one task. Instead:

1. the input is range-partitioned on all order columns, sorted and checkpointed
   with each row's place, so even one visitor's rows are spread over chunks;
2. each chunk's last ``depth`` rows form a tiny tail table; every chunk
   receives, marked as carried, the tail rows that precede it within
   ``depth`` positions (looking through empty or short chunks);
3. a window per chunk computes the lags, and carried rows are dropped.

Where only some rows need their lags, just those move to the window in full
width; of the others it gets the place and the value looked up.

The tail table holds at most ``depth`` rows per chunk, so its size depends
on the chunk count, never on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfunnel.session import checkpointed

# ``monotonically_increasing_id`` counts a partition's rows in the lower bits and the partitions above them.
PLACE_BITS = 33


def ordered_lags(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    depth: int,
    *,
    scope_col: str | None = None,
    wanted: Column | None = None,
    rows_per_chunk: int | None = None,
    prefix_name: str | None = None,
) -> DataFrame:
    """Add ``{value_col}_lag_{k}`` for k in 1..depth over the order of ``order_cols``.

    Every order column sorts ascending with NULLs last. Lag k is the value k
    rows earlier in the one global sequence, NULL when there is no such row.
    With ``scope_col`` the lag is NULL when that row has a different
    ``scope_col`` value, which makes the sequence per visitor (say) while
    still splitting a hot visitor over many chunks. Rows for which ``wanted`` doesn't
    hold keep NULL lags and are not moved again. There are as many chunks as
    shuffle partitions, or as ``rows_per_chunk`` asks for.
    """
    name = prefix_name or value_col
    lag_names = [f"{name}_lag_{k}" for k in range(1, depth + 1)]
    sort = [F.col(c).asc_nulls_last() for c in order_cols]
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows_per_chunk:
        df = checkpointed(df)
        chunks = max(1, math.ceil(df.count() / rows_per_chunk))
    placed = df.repartitionByRange(chunks, *sort).sortWithinPartitions(*sort)
    base = checkpointed(placed.withColumn("__place", F.monotonically_increasing_id()))

    needed = F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False))
    chunk = F.shiftright("__place", PLACE_BITS).cast("int").alias("__chunk")
    scope = F.col(scope_col) if scope_col else F.lit(None).cast("string")
    seen = base.select(chunk, "__place", F.col(value_col).alias("__value"), scope.alias("__scope"), F.when(needed, F.struct(*df.columns)).alias("__row"))

    if chunks > 1:
        last = seen.groupBy("__chunk").agg(F.max("__place").alias("__end"))  # one row per chunk
        tails = seen.drop("__row").join(F.broadcast(last), "__chunk").where(F.col("__place") > F.col("__end") - depth)
        # The tail table is bounded by depth * chunks rows, so one ordered
        # window over it is cheap; it decides which chunks each tail row
        # must be carried into.
        reach = F.coalesce(F.lead("__chunk", depth).over(Window.orderBy("__place")), F.lit(chunks - 1))
        carried = (
            tails.withColumn("__reach", reach)
            .where(F.col("__chunk") < F.col("__reach"))
            .withColumn("__chunk", F.explode(F.sequence(F.col("__chunk") + 1, F.col("__reach"))))
            .withColumn("__row", F.lit(None).cast(seen.schema["__row"].dataType))
        )
        seen = seen.unionByName(carried.select(*seen.columns))

    within = Window.partitionBy("__chunk").orderBy("__place")
    lags = {nm: F.lag("__value", k).over(within) for k, nm in enumerate(lag_names, start=1)}
    if scope_col:
        for k, nm in enumerate(lag_names, start=1):
            lags[nm] = F.when(F.lag("__scope", k).over(within).eqNullSafe(F.col("__scope")), lags[nm])
    found = seen.withColumns(lags).where("__row is not null").select("__row.*", *lag_names)
    if wanted is None:
        return found
    none = [F.lit(None).cast(df.schema[value_col].dataType).alias(nm) for nm in lag_names]
    return found.unionByName(base.where(~needed).select(*df.columns, *none))


def _is_popup(module: Column, popup_modules) -> Column:
    """``module`` is one of the popup modules (a list, or an array column per row)."""
    if isinstance(popup_modules, Column):
        return F.array_contains(popup_modules, module)
    return module.isin(*popup_modules)


def popup_search(module: Column, action: Column, popup_modules) -> Column:
    """A search made in one of the popup modules: the rows that look-backs relabel."""
    return (action == "fsi") & _is_popup(module, popup_modules)


def popup_origin(module: Column, action: Column, lags: list[Column], popup_modules) -> Column:
    """Ordered look-back relabelling of popup searches.

    For a search (``fsi``) whose module M is a popup module, return the
    module k rows back for the smallest k where the row k-1 back is M and
    the row k back is neither NULL nor M; otherwise keep M.
    """
    chain = None
    prev = module
    for lag in lags:
        cond = (prev == module) & (lag != module)
        chain = F.when(cond, lag) if chain is None else chain.when(cond, lag)
        prev = lag
    relabel = popup_search(module, action, popup_modules)
    if chain is None:
        return module
    return F.when(relabel, chain.otherwise(module)).otherwise(module)


def popup_origin_two_orders(module: Column, action: Column, time_lag_1: Column, lag_1: Column, lag_2: Column, popup_modules) -> Column:
    """The earlier two-row relabelling rule.

    For a search in a popup module M: if the previous row in time order is
    not M, take the module one row back in visitor order; if it is M, take
    the module two rows back in visitor order; if it is NULL keep M.
    """
    if isinstance(popup_modules, Column):
        hit = popup_search(module, action, popup_modules)
        return F.when(hit & (time_lag_1 != module), lag_1).when(hit & (time_lag_1 == module), lag_2).otherwise(module)
    out = None
    for m in popup_modules:
        hit = (module == m) & (action == "fsi")
        a, b = hit & (time_lag_1 != m), hit & (time_lag_1 == m)
        out = F.when(a, lag_1).when(b, lag_2) if out is None else out.when(a, lag_1).when(b, lag_2)
    return module if out is None else out.otherwise(module)


def origin_depth(module: Column, lags: list[Column], popup: str) -> Column:
    """The k at which ``popup_origin`` finds the opener; NULL when none."""
    chain = None
    prev = module
    for k, lag in enumerate(lags, start=1):
        cond = (prev == popup) & (lag != popup)
        chain = F.when(cond, F.lit(k)) if chain is None else chain.when(cond, F.lit(k))
        prev = lag
    return chain
