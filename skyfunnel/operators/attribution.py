"""Booking attribution: pairing bookings with the visitor's earlier interactions.

A booking is credited to the visitor's nearest earlier interaction: same
airline and visitor, booking strictly later, and at most ``window_days``
calendar days after the interaction's day (so almost 32 elapsed days can
match for a 31-day window). The gap is counted in whole-second boundaries.

Three ways to get there are provided:

* ``window_pairs`` builds every (interaction, booking) pair. Its output is
  pair-sized by definition, so it is used only where the pairs themselves
  are the result. Bookings are fanned out over the ``window_days + 1``
  event days they can match, so the join key includes the day and a
  visitor with a huge history is spread over many tasks.

* ``touches_before`` tells of each booking how many touches precede it and
  which is the last, from running totals instead of pairs.

* ``VisitorTimeline`` never builds pairs. Each visitor's history is cut into
  fixed time buckets (an hour by default). Inside a bucket, a window over
  the bucket's events and bookings finds each booking's latest earlier
  event. Across buckets, a per-bucket summary (best event, booking count)
  is carried forward by a window over the visitor's buckets. A bucket
  summary is a partial aggregate, so even a robot firing a third of all
  events adds only one row per active bucket to the carry step, and the
  biggest sort is one visitor-hour.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfunnel.functions import cleaning as C
from skyfunnel.session import checkpointed

KEYS = ("airline", "visitor")

# Booking columns carried through attribution.
BOOKING_COLUMNS = ("book_ts", "booking_id", "booked_route", "passengers", "price", "conversions")


def _nl(name: str) -> list[Column]:
    return C.nulls_last(F.col(name))


def content_order(get, event_cols) -> list[Column]:
    """Deterministic order of event contents: module, route, later instant first, then the rest.

    ``get(name)`` returns the column for an event field. NULLs sort last.
    """
    rest = [c for c in event_cols if c not in ("module", "route", "event_ts")]
    keys = [*C.nulls_last(get("module")), *C.nulls_last(get("route")), -C.epoch_micros(get("event_ts"))]
    keys += [x for c in rest for x in C.nulls_last(get(c))]
    return keys


def event_rank_struct(event_cols) -> Column:
    """Struct whose minimum is the best event for a later booking.

    Latest whole second first (smallest gap), then ``content_order``.
    The full event rides along in the last field.
    """
    order = content_order(F.col, event_cols)
    names = ["k0", "k1", "k2", "k3", "neg_us"] + [f"t{i}" for i in range(len(order) - 5)]
    return F.struct(
        (-C.epoch_seconds("event_ts")).alias("neg_sec"),
        *[x.alias(n) for x, n in zip(order, names)],
        F.struct(*[F.col(c) for c in event_cols]).alias("ev"),
    )


def window_pairs(events: DataFrame, bookings: DataFrame, window_days: int, how: str = "left") -> DataFrame:
    """Every interaction paired with every booking it may earn credit for.

    ``events`` needs airline, visitor, event_ts; ``bookings`` needs airline,
    visitor, book_ts. With ``how="left"`` unmatched interactions are kept
    with NULL booking columns. ``gap_seconds`` counts second boundaries.
    """
    ev = events.withColumn("__day", F.col("event_ts").cast("date"))
    bk = (
        bookings.where(F.col("visitor").isNotNull())
        .withColumn("__book_day", F.col("book_ts").cast("date"))
        .withColumn("__day", F.explode(F.sequence(F.date_sub("__book_day", window_days), F.col("__book_day"))))
        .withColumnRenamed("airline", "__b_airline")
        .withColumnRenamed("visitor", "__b_visitor")
    )
    cond = (
        (ev["airline"] == bk["__b_airline"])
        & (ev["visitor"] == bk["__b_visitor"])
        & (ev["__day"] == bk["__day"])
        & (ev["event_ts"] < bk["book_ts"])
    )
    out = ev.join(bk, cond, how)
    return out.withColumn(
        "gap_seconds", F.when(F.col("book_ts").isNotNull(), C.seconds_between("event_ts", "book_ts"))
    ).drop("__day", "__book_day", "__b_airline", "__b_visitor")


def touches_before(touches: DataFrame, bookings: DataFrame, window_days: int, keep=()) -> DataFrame:
    """Each booking that the visitor's touches precede in the window, with their number ``touches`` and the ``last`` of them.

    ``touches`` has one row per airline, visitor and ``event_ts``, with the number ``n`` of touches at that instant;
    ``last`` has its ``event_ts`` and the columns to ``keep``. Bookings meet the touches of their own day in one
    running total, and those of earlier days as one row per day, so the rows never multiply.
    """
    seen = touches.select(*KEYS, F.col("event_ts").alias("ts"), "n", F.struct("event_ts", *keep).alias("last"))
    made = bookings.where(F.col("visitor").isNotNull()).withColumns({"ts": F.col("book_ts"), "booked": F.lit(True)})
    rows = checkpointed(seen.unionByName(made, allowMissingColumns=True).withColumn("day", F.col("ts").cast("date")))

    earlier = Window.partitionBy(*KEYS).orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    days = rows.groupBy(*KEYS, "day").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    before = days.select(*KEYS, "day", F.sum("n").over(earlier).alias("n_before"), F.max("last").over(earlier).alias("last_before"))

    # A touch at the booking's own instant doesn't precede it, so the booking comes first.
    same_day = Window.partitionBy(*KEYS, "day").orderBy("ts", F.col("booked").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns({"n": F.sum("n").over(same_day), "last": F.max("last").over(same_day)}).where("booked")
    found = placed.join(before, [*KEYS, "day"]).withColumn("last", F.coalesce("last", "last_before")).where("last is not null")
    number = (F.coalesce("n", F.lit(0)) + F.coalesce("n_before", F.lit(0))).alias("touches")
    return found.select(*bookings.columns, number, "last")


@dataclass
class VisitorTimeline:
    """Bucketed per-visitor timeline of interactions and bookings.

    events:   one row per interaction (or per distinct interaction content)
              with airline, visitor, event_ts and ``event_cols``.
    bookings: booking firings with airline, visitor, book_ts and the
              columns in ``BOOKING_COLUMNS``.
    """

    events: DataFrame
    bookings: DataFrame
    event_cols: tuple
    window_days: int
    bucket_seconds: int = 3600
    materialize: bool = True

    def __post_init__(self):
        if 86400 % self.bucket_seconds:
            raise ValueError("bucket_seconds must divide a day")

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a frame that several outputs read, so it is computed once."""
        return checkpointed(df) if self.materialize else df

    def _bucket(self, ts: str) -> Column:
        return F.floor(C.epoch_seconds(ts) / F.lit(self.bucket_seconds)).cast("long")

    def _day_end_bucket(self, day: Column) -> Column:
        """Last bucket of calendar day ``day``."""
        return F.floor((C.day_start_seconds(day) + 86399) / F.lit(self.bucket_seconds)).cast("long")

    def _bucket_day(self, bucket: Column) -> Column:
        """Calendar day of a bucket (buckets never straddle midnight)."""
        return F.date_from_unix_date(F.floor(bucket * F.lit(self.bucket_seconds) / 86400).cast("int"))

    @cached_property
    def _bookers(self) -> DataFrame:
        return self.bookings.where(F.col("visitor").isNotNull()).select(*KEYS).distinct()

    @cached_property
    def _stream(self) -> DataFrame:
        """Events (kind 1) and bookings (kind 0) as one frame with their bucket.

        Most visitors never book; their events stay out.
        """
        ev = self.events.join(self._bookers, list(KEYS), "left_semi").select(
            *KEYS,
            F.col("event_ts").alias("ts"),
            F.lit(1).alias("kind"),
            event_rank_struct(self.event_cols).alias("cand"),
            F.lit(None).cast(self._booking_struct_type()).alias("booking"),
        )
        bk = self.bookings.where(F.col("visitor").isNotNull()).select(
            *KEYS,
            F.col("book_ts").alias("ts"),
            F.lit(0).alias("kind"),
            F.lit(None).cast(ev.schema["cand"].dataType).alias("cand"),
            F.struct(*[F.col(c) for c in BOOKING_COLUMNS]).alias("booking"),
        )
        return ev.unionByName(bk).withColumn("bucket", self._bucket("ts"))

    @cached_property
    def _in_bucket(self) -> DataFrame:
        """Events and bookings of each visitor-bucket in time order.

        Bookings sort before events at an equal instant, because an event at
        the booking's exact instant does not precede it.
        """
        w = (
            Window.partitionBy(*KEYS, "bucket")
            .orderBy("ts", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._keep(
            self._stream.withColumns(
                {
                    "best_here": F.min("cand").over(w),
                    "bookings_here": F.sum(1 - F.col("kind")).over(w),
                }
            )
        )

    def _booking_struct_type(self):
        return self.bookings.select(F.struct(*[F.col(c) for c in BOOKING_COLUMNS]).alias("b")).schema["b"].dataType

    @cached_property
    def _buckets(self) -> DataFrame:
        """One row per visitor-bucket: best event, bookings, and carried totals.

        ``best_before`` is the best event of all earlier buckets and
        ``cum_before``/``cum_through`` count bookings before/through the bucket.
        Rows are added for the last bucket of each event day + window so the
        window-end booking count can be looked up.
        """
        ib = self._in_bucket
        ev_rows = ib.where(F.col("kind") == 1).select(*KEYS, "bucket", "cand", F.lit(0).alias("nb"))
        bk_rows = ib.where(F.col("kind") == 0).select(
            *KEYS, "bucket", F.lit(None).cast(ib.schema["cand"].dataType).alias("cand"), F.lit(1).alias("nb")
        )
        days = (
            ib.where(F.col("kind") == 1)
            .select(*KEYS, F.col("ts").cast("date").alias("d"))
            .distinct()
            .select(
                *KEYS,
                self._day_end_bucket(F.date_add("d", self.window_days)).alias("bucket"),
                F.lit(None).cast(ib.schema["cand"].dataType).alias("cand"),
                F.lit(0).alias("nb"),
            )
        )
        per_bucket = (
            ev_rows.unionByName(bk_rows)
            .unionByName(days)
            .groupBy(*KEYS, "bucket")
            .agg(F.min("cand").alias("best"), F.sum("nb").cast("long").alias("nb"))
        )
        w = Window.partitionBy(*KEYS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        carried = per_bucket.withColumns(
            {
                "best_before": F.last("best", ignorenulls=True).over(w),
                "cum_before": F.coalesce(F.sum("nb").over(w), F.lit(0)).cast("long"),
            }
        ).withColumn("cum_through", F.col("cum_before") + F.col("nb"))
        return self._keep(carried)

    @cached_property
    def booking_best(self) -> DataFrame:
        """Each booking firing with its best earlier interaction inside the window.

        Columns: airline, visitor, the booking columns, ``best`` (the event
        rank struct, NULL when nothing qualifies) and ``gap_seconds``.
        """
        bk = self._in_bucket.where(F.col("kind") == 0).select(*KEYS, "bucket", "booking", "best_here")
        carried = self._buckets.select(*KEYS, "bucket", "best_before")
        j = bk.join(carried, [*KEYS, "bucket"], "left")
        best = F.coalesce(F.col("best_here"), F.col("best_before"))
        book_day = F.col("booking.book_ts").cast("date")
        in_window = best["ev"]["event_ts"].cast("date") >= F.date_sub(book_day, self.window_days)
        j = j.withColumn("best", F.when(in_window, best))
        return j.select(
            *KEYS,
            *[F.col(f"booking.{c}").alias(c) for c in BOOKING_COLUMNS],
            "best",
            F.when(
                F.col("best").isNotNull(),
                C.epoch_seconds(F.col("booking.book_ts")) + F.col("best.neg_sec"),
            ).alias("gap_seconds"),
        )

    def credited(self) -> DataFrame:
        """Last-touch credit: one row per airline, visitor and booking id.

        A visitor's bookings without an id form one group. Within a group the
        pair with the smallest gap wins; ties go to the smallest module, then
        the smallest route (NULLs last), then the largest price, then the
        later interaction and earlier booking. Groups without any pair are
        absent. Columns: airline, visitor, booking_id, gap_seconds, ``event``
        (struct of the event columns) and the booking columns.
        """
        bb = self.booking_best.where(F.col("best").isNotNull())
        other = [c for c in BOOKING_COLUMNS if c not in ("booking_id",)]
        rank = F.struct(
            F.col("gap_seconds").alias("gap"),
            F.col("best.k0"),
            F.col("best.k1"),
            F.col("best.k2"),
            F.col("best.k3"),
            (-F.col("price")).alias("neg_price"),
            F.col("best.neg_us"),
            F.col("best"),
            F.col("book_ts"),
            *[x for c in ("booked_route", "passengers", "conversions") for x in _nl(c)],
            F.struct(*[F.col(c) for c in other]).alias("bk"),
        )
        g = bb.groupBy(*KEYS, "booking_id").agg(F.min(rank).alias("win"))
        return g.select(
            *KEYS,
            "booking_id",
            F.col("win.gap").alias("gap_seconds"),
            F.col("win.best.ev").alias("event"),
            *[F.col(f"win.bk.{c}").alias(c) for c in other],
        )

    @cached_property
    def event_matches(self) -> DataFrame:
        """Each event with ``matches``: the bookings it pairs with.

        matches = bookings through the end of (event day + window) minus
        bookings up to the event's instant, both looked up on the carried
        per-bucket counts. Events of visitors without bookings have none. This reads ``events`` a second time.
        """
        ib = self._in_bucket.where(F.col("kind") == 1).select(*KEYS, "bucket", F.col("cand.ev").alias("event"), "bookings_here")
        b = self._buckets
        ends = b.select(
            *KEYS,
            F.col("bucket").alias("end_bucket"),
            F.col("cum_through").alias("cum_end"),
        )
        ev_buckets = b.where(F.col("best").isNotNull()).select(*KEYS, "bucket", "cum_before")
        day_of = self._bucket_day(F.col("bucket"))
        ev_buckets = ev_buckets.withColumn("end_bucket", self._day_end_bucket(F.date_add(day_of, self.window_days)))
        per_bucket = ev_buckets.join(ends, [*KEYS, "end_bucket"], "left").select(
            *KEYS, "bucket", "cum_before", F.coalesce("cum_end", F.lit(0)).alias("cum_end")
        )
        j = ib.join(per_bucket, [*KEYS, "bucket"], "left")
        matched = j.select(
            *KEYS,
            "event",
            (F.col("cum_end") - F.col("cum_before") - F.col("bookings_here")).alias("matches"),
        )
        others = self.events.join(self._bookers, list(KEYS), "left_anti")
        return matched.unionByName(
            others.select(*KEYS, F.struct(*[F.col(c) for c in self.event_cols]).alias("event"), F.lit(0).cast("long").alias("matches"))
        )
