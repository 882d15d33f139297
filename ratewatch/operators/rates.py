"""Sliding rates, block medians, baselines, delayed centre rates and hits.

All of it is one window pass over the events of a run, ordered by ``n``. A run
can be long, so it is cut into chunks of whole blocks; each chunk also receives
the last ``2B + W - 1`` events of the chunk before it as read-only context,
which is everything any rule here looks back at:

* rate: the ``W`` events ending at ``n``, ordered by device time then
  ``n``; ``win_f = W / (span_ms / 1000)``, NULL for ``n < W`` or a zero span;
* block median: exact median of a complete block's rates, with the rates
  of events ``n < W`` counted as 0.0 and NULL rates left out;
* baseline: the median of the previous complete block of the run;
* centre: the rate of event ``n - L``, ``L = (B - 1) div 2``;
* hit: from ``n >= B + W - 1`` when ``T != 0``, HIGH if
  ``centre > baseline * T``, else LOW if ``centre < baseline / T``;
* island start: a hit with no hit among the ``W - 1`` events before it; the
  cooldown never looks across islands.

Window frames and lags need literal sizes, while ``B`` and ``W`` are per
session. Each distinct value gets its own frame inside the same window pass and
a CASE picks the row's own; the distinct values come from the (small) session
settings, never from the events.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.operators import scan
from ratewatch.params import DEFAULTS

K = ["site_id", "session_id", "run_id"]

# Target events per chunk of a run; rounded to whole blocks, at least three. A task holds
# whole chunks in memory for its windows, while the context copied into each is a few hundred events.
DEFAULT_CHUNK_EVENTS = 1 << 16


def param_values(params: DataFrame | None) -> list[tuple[int, int]]:
    """Distinct (B, W) pairs of the session settings plus the defaults.

    Collects only distinct parameter values, which number a handful.
    """
    pairs = {(DEFAULTS.buff_size, DEFAULTS.window_size)}
    if params is not None:
        for r in params.select("B", "W").where("B IS NOT NULL AND W IS NOT NULL").distinct().collect():
            pairs.add((int(r["B"]), int(r["W"])))
    return sorted(pairs)


def _case(key: Column, options: dict[int, Column]) -> Column:
    out = None
    for value, expr in sorted(options.items()):
        out = (F.when(key == value, expr)) if out is None else out.when(key == value, expr)
    return out


def with_context(events: DataFrame, chunk_events: int = DEFAULT_CHUNK_EVENTS) -> DataFrame:
    """Assign each event to its chunk of the run and copy the chunk's tail forward.

    Adds ``part`` (the window partition) and ``ctx`` (true on copied rows).
    """
    blocks = F.greatest(F.lit(3), F.lit(int(chunk_events)) / F.col("B")).cast("bigint")
    chn = F.col("B") * blocks
    own = F.floor((F.col("n") - 1) / chn).cast("bigint")
    offset = F.pmod(F.col("n") - 1, chn)
    halo = offset >= chn - (2 * F.col("B") + F.col("W") - 1)
    df = events.withColumn("nchunk", own).withColumn(
        "part", F.explode(F.when(halo, F.array(own, own + 1)).otherwise(F.array(own)))
    )
    return df.withColumn("ctx", F.col("part") != F.col("nchunk")).drop("nchunk")


def rate_table(
    events: DataFrame,
    pairs: Iterable[tuple[int, int]],
    chunk_events: int = DEFAULT_CHUNK_EVENTS,
    host_clock: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """One row per event with its rate, block, median, baseline, centre and hit.

    ``events`` needs the run keys, ``n``, the event fields, ``live_ms``,
    ``arrival_ts`` and the session parameters ``B``, ``W``, ``T``, ``M``.
    """
    return rate_pass(in_chunks(events, chunk_events, buckets), pairs, host_clock)


def in_chunks(events: DataFrame, chunk_events: int = DEFAULT_CHUNK_EVENTS, buckets: int | None = None) -> DataFrame:
    """Events with their context, those of a chunk in one task."""
    return scan.dealt(with_context(events, chunk_events), [*K, "part"], buckets)


def rate_pass(df: DataFrame, pairs: Iterable[tuple[int, int]], host_clock: bool = False) -> DataFrame:
    """The rate table from the events that ``in_chunks`` returns."""
    pairs = list(pairs)
    windows = sorted({w for _, w in pairs})
    lags = sorted({(b - 1) // 2 for b, _ in pairs})

    df = df.withColumns(
        {
            "block": F.floor((F.col("n") - 1) / F.col("B")).cast("bigint"),
            "slot": F.pmod(F.col("n") - 1, F.col("B")).cast("int"),
        }
    )
    # Every window below orders by (block, n), which is n order since blocks
    # are consecutive runs of n; the block window partitions by block and
    # orders by n. Both need the rows sorted by (run, part, block, n), so the
    # whole pass shares one sort.
    w = Window.partitionBy(*K, "part").orderBy("block", "n")

    # The W events ending at n are the row and its W-1 lags; their smallest and
    # largest (device time, n) are the window's ends. Lags are O(1) per row and
    # shared by every window size.
    point = F.struct(F.col("arduino_time"), F.col("n"), F.col("live_ms"))
    df = df.withColumn("_p0", point)
    df = df.withColumns({f"_p{k}": F.lag("_p0", k).over(w) for k in range(1, max(windows))})
    lo, hi, nn, lo_h, hi_h = {}, {}, {}, {}, {}
    for size in windows:
        frame = w.rowsBetween(-(size - 1), 0)
        ends = [F.col(f"_p{k}") for k in range(size)]
        lo[size] = F.least(*ends) if size > 1 else ends[0]
        hi[size] = F.greatest(*ends) if size > 1 else ends[0]
        if host_clock:
            nn[size] = F.count("arrival_ts").over(frame)
            lo_h[size] = F.min(F.unix_micros("arrival_ts")).over(frame)
            hi_h[size] = F.max(F.unix_micros("arrival_ts")).over(frame)
    df = df.withColumns({"_lo": _case(F.col("W"), lo), "_hi": _case(F.col("W"), hi)})
    full = F.col("n") >= F.col("W")
    df = df.withColumn("span_ms", F.when(full, F.col("_hi.live_ms") - F.col("_lo.live_ms")))
    df = df.withColumn(
        "win_f",
        F.when(full & (F.col("span_ms") != 0), F.col("W") / (F.col("span_ms") / F.lit(1000.0))),
    )
    if host_clock:
        ok = full & (_case(F.col("W"), nn) == F.col("W"))
        df = df.withColumn(
            "host_span_ms",
            F.when(ok, F.floor((_case(F.col("W"), hi_h) - _case(F.col("W"), lo_h)) / 1000).cast("bigint")),
        )
        df = df.withColumn(
            "host_win_f",
            F.when(ok & (F.col("host_span_ms") != 0), F.col("W") / (F.col("host_span_ms") / F.lit(1000.0))),
        )
    df = df.drop("_lo", "_hi", *[f"_p{k}" for k in range(max(windows))])

    wb = Window.partitionBy(*K, "part", "block").orderBy("n").rowsBetween(scan.UNBOUNDED, Window.unboundedFollowing)
    padded = F.when(F.col("n") < F.col("W"), F.lit(0.0)).otherwise(F.col("win_f"))
    df = df.withColumns(
        {
            "block_complete": F.count(F.lit(1)).over(wb) == F.col("B"),
            "_median": F.percentile(padded, F.lit(0.5)).over(wb),
        }
    )
    closing = (F.col("slot") == F.col("B") - 1) & F.col("block_complete")
    df = df.withColumn("block_median", F.when(closing, F.col("_median"))).drop("_median")
    # In a struct, so that a previous block without any rate gives no baseline instead of an older one.
    closed = F.when(closing, F.struct(F.col("block_median").alias("median")))
    df = df.withColumn("baseline_f", F.last(closed, ignorenulls=True).over(w.rowsBetween(scan.UNBOUNDED, -1))["median"])

    lag_len = ((F.col("B") - 1) / 2).cast("int")
    centre_point = F.struct(F.col("event"), F.col("win_f"), F.col("arrival_ts"))
    df = df.withColumn(
        "_centre", F.when(F.col("n") > lag_len, _case(lag_len, {lg: F.lag(centre_point, lg).over(w) for lg in lags}))
    )
    df = df.withColumns(
        {
            "centre_n": F.when(F.col("n") > lag_len, F.col("n") - lag_len),
            "centre_event": F.col("_centre.event"),
            "centre_f": F.col("_centre.win_f"),
            "centre_ts": F.col("_centre.arrival_ts"),
            "prev_event": F.lag("event", 1).over(w),
            "prev_arduino_time": F.lag("arduino_time", 1).over(w),
            "prev_live_ms": F.lag("live_ms", 1).over(w),
            "mid_event": F.last(F.when(F.col("slot") == (F.col("B") / 2).cast("int"), F.col("event")), ignorenulls=True)
            .over(w.rowsBetween(scan.UNBOUNDED, 0)),
        }
    )
    tested = (F.col("n") >= F.col("B") + F.col("W") - 1) & (F.col("T") != 0)
    c, b, t = F.col("centre_f"), F.col("baseline_f"), F.col("T")
    df = df.withColumn(
        "direction",
        F.when(tested & (c > b * t), F.lit("HIGH")).when(tested & (c < F.try_divide(b, t)), F.lit("LOW")),
    )
    hit = F.when(F.col("direction").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    recent = {size: F.max(hit).over(w.rowsBetween(-(size - 1), -1)) for size in windows}
    df = df.withColumn(
        "island_start",
        F.col("direction").isNotNull() & (F.coalesce(_case(F.col("W"), recent), F.lit(0)) == 0),
    )
    return df.where(~F.col("ctx")).drop("ctx", "_centre")


def rates(events: DataFrame, pairs: Iterable[tuple[int, int]], chunk_events: int = DEFAULT_CHUNK_EVENTS,
          host_clock: bool = False, buckets: int | None = None) -> DataFrame:
    """The rate table, written once: several results read it. Bucketed by run
    chunk, so the island carries of the cooldown read it without a shuffle."""
    return scan.bucketed(rate_table(events, pairs, chunk_events, host_clock, buckets), [*K, "part"], buckets)


def hits(chunks: DataFrame, pairs: Iterable[tuple[int, int]], buckets: int | None = None) -> DataFrame:
    """The rows of the rate table that are hits, written once, for jobs that need no others."""
    return scan.bucketed(rate_pass(chunks, pairs).where("direction IS NOT NULL"), [*K, "part"], buckets)
