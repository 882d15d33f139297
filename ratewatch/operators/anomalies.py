"""Blocks, annotated event series, cooldown of hits, and anomaly snapshots.

All functions take the rate table of :mod:`ratewatch.operators.rates`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import format_comp_time
from ratewatch.operators import scan
from ratewatch.params import STATUS_EXCEEDED, STATUS_NORMAL

S = ["site_id", "session_id"]
K = ["site_id", "session_id", "run_id"]


def block_medians(rt: DataFrame) -> DataFrame:
    """One row per complete block with its exact median, ceiling flag and status.

    The status of a block is exceeded when it or any earlier block of its
    session (by run, block) exceeded the ceiling. The earliest exceeded block is
    found per session with a partial aggregate, so no window spans a session.
    """
    blocks = rt.where(F.col("block_complete") & (F.col("slot") == F.col("B") - 1)).select(
        *K,
        "block",
        (F.col("block") * F.col("B") + 1).alias("first_n"),
        ((F.col("block") + 1) * F.col("B")).alias("last_n"),
        F.col("block_median").alias("median_f"),
        F.coalesce(F.col("block_median") > F.col("M"), F.lit(False)).alias("exceeded"),
        "M",
    )
    first = blocks.where("exceeded").groupBy(*S).agg(F.min(F.struct("run_id", "block")).alias("first_exceeded"))
    out = blocks.join(first, S, "left")
    status = F.when(
        F.col("first_exceeded").isNotNull() & (F.struct("run_id", "block") >= F.col("first_exceeded")),
        F.lit(STATUS_EXCEEDED),
    ).otherwise(F.lit(STATUS_NORMAL))
    return out.withColumn("status", status).drop("first_exceeded")


def annotated_events(rt: DataFrame) -> DataFrame:
    """The nine buffer-file columns per event, plus run keys, block and slot.

    ``median_f`` is set on a complete block's last event, only when the median
    does not exceed the ceiling.
    """
    median_f = F.when(F.col("block_median") <= F.col("M"), F.col("block_median"))
    return rt.select(
        *K,
        "part",
        "n",
        "block",
        "slot",
        format_comp_time(F.col("arrival_ts")).alias("comp_time"),
        "event",
        "arduino_time",
        "adc",
        "sipm",
        "dead_time",
        "temp",
        "win_f",
        median_f.alias("median_f"),
        "arrival_ts",
        "seq",
        "B",
        "W",
        "T",
        "M",
        "save_all",
        "version",
        "block_complete",
    )


_FOLD = """
aggregate(
  hs,
  named_struct('last', CAST(NULL AS BIGINT), 'kept', CAST(array() AS ARRAY<BIGINT>)),
  (acc, h) -> IF(acc.last IS NULL OR h.trigger_n >= acc.last + W,
                 named_struct('last', h.trigger_n, 'kept', array_append(acc.kept, h.trigger_n)),
                 acc),
  acc -> acc.kept)
"""


def anomaly_hits(rt: DataFrame) -> DataFrame:
    return rt.where(F.col("direction").isNotNull()).select(
        *K,
        F.col("n").alias("trigger_n"),
        "centre_n",
        "centre_event",
        "direction",
        "centre_f",
        "baseline_f",
        "island_start",
        "part",
        "B",
        "W",
        "arrival_ts",
        "centre_ts",
        "mid_event",
        "save_all",
        "seq",
    )


# Events of an island folded in one row. Islands are short in practice (the
# baseline adapts within two blocks); what lies beyond the first segment of a
# longer island, such as a detector whose rate flips for a whole run, is
# resolved by pointer doubling over its hits.
FOLD_EVENTS = 4096

HIT_FIELDS = ["trigger_n", "centre_event", "direction", "centre_f", "baseline_f", "centre_n", "arrival_ts",
              "centre_ts", "mid_event", "seq"]


def hit_islands(rt: DataFrame) -> DataFrame:
    """Hits with ``island``: the trigger of the first hit of their island.

    An island that continues from an earlier chunk of the run takes its start
    from a small per-chunk carry.
    """
    hits = anomaly_hits(rt)
    w = Window.partitionBy(*K, "part").orderBy("trigger_n")
    hits = hits.withColumn(
        "l_island", F.max(F.when(F.col("island_start"), F.col("trigger_n"))).over(scan.through(w))
    )
    co = Window.partitionBy(*K).orderBy("part")
    carry = (
        hits.groupBy(*K, "part")
        .agg(F.max(F.when(F.col("island_start"), F.col("trigger_n"))).alias("c_island"))
        .withColumn("island_off", F.max("c_island").over(scan.before(co)))
        .drop("c_island")
    )
    hits = hits.join(carry, [*K, "part"]).withColumn("island", F.coalesce("l_island", "island_off"))
    return hits.drop("l_island", "island_off")


def kept_triggers(rt: DataFrame, fold_events: int = FOLD_EVENTS) -> DataFrame:
    """Hits thinned by the cooldown: keep the first, then the first at least W later.

    Hits are cut into islands where the gap to the previous hit is at least W;
    the first hit of an island is always kept, so islands are independent. The
    first ``fold_events`` events of each island are folded in one row. Hits
    beyond that (only in long islands) continue from the last hit kept by the
    fold: each such hit points to the first hit at least W later, and the kept
    ones are the path from the first hit after the fold, found by pointer
    doubling in O(log length) joins keyed by unique hits.
    """
    hits = hit_islands(rt).withColumn(
        "seg", F.floor((F.col("trigger_n") - F.col("island")) / F.lit(int(fold_events))).cast("bigint")
    )
    islands = (
        hits.where(F.col("seg") == 0)
        .groupBy(*K, "island")
        .agg(F.array_sort(F.collect_list(F.struct(*HIT_FIELDS))).alias("hs"), F.first("W").alias("W"),
             F.first("B").alias("B"))
        .withColumn("kept", F.expr(_FOLD))
    )
    kept = islands.select(*K, "B", "W", F.explode(F.expr("filter(hs, h -> array_contains(kept, h.trigger_n))")).alias("h"))
    kept = kept.select(*K, "h.*", "B", "W")

    rest = hits.where(F.col("seg") > 0)
    bound = (
        rest.groupBy(*K, "island")
        .agg(((F.max("trigger_n") - F.min("trigger_n")) / F.first("W")).cast("bigint").alias("span"))
        .agg(F.max("span"))
        .first()[0]
    )
    if bound is None:
        return kept
    last = islands.select(*K, "island", "W", F.element_at("kept", -1).alias("from_n"))
    roots = _first_at_least_w_later(last, rest)
    pointers = _first_at_least_w_later(rest.select(*K, "island", "W", F.col("trigger_n").alias("from_n")), rest)
    path = _follow(roots.select(*K, F.col("to_n").alias("trigger_n")), pointers, max(1, int(bound).bit_length()))
    later = rest.join(path, [*K, "trigger_n"], "left_semi")
    return kept.unionByName(later.select(*kept.columns))


def _first_at_least_w_later(src: DataFrame, cands: DataFrame) -> DataFrame:
    """For each ``from_n`` of ``src``, the first hit of ``cands`` in its island at ``from_n + W`` or later.

    Hits of an island are less than W apart, so that hit lies in ``[p, p + W)``
    with ``p = from_n + W``: the candidates are the hits of two buckets of W
    events, at most 2W per probe.
    """
    p = F.col("from_n") + F.col("W")
    probes = src.withColumn("p", p).withColumn(
        "bucket", F.explode(F.array(F.floor(F.col("p") / F.col("W")), F.floor(F.col("p") / F.col("W")) + 1))
    )
    targets = cands.select(*K, "island", F.col("trigger_n").alias("to_n"),
                           F.floor(F.col("trigger_n") / F.col("W")).alias("bucket"))
    return (
        probes.join(targets, [*K, "island", "bucket"])
        .where(F.col("to_n") >= F.col("p"))
        .groupBy(*K, "from_n")
        .agg(F.min("to_n").alias("to_n"))
    )


def _follow(starts: DataFrame, pointers: DataFrame, levels: int) -> DataFrame:
    """Every hit reached from ``starts`` in fewer than ``2**levels`` pointer steps.

    ``jumps[k]`` maps a hit to the hit ``2**k`` steps later. Going down from
    the longest jump, each level adds the hits reached from every hit found so
    far, so the result holds the steps 0 .. 2**levels - 1 of each path. Paths
    of different islands never meet, so no row is found twice.
    """
    jumps = [scan.materialize(pointers)]
    for _ in range(1, levels):
        j = jumps[-1]
        twice = j.join(j.select(*K, F.col("from_n").alias("to_n"), F.col("to_n").alias("to2")), [*K, "to_n"])
        jumps.append(scan.materialize(twice.select(*K, "from_n", F.col("to2").alias("to_n"))))
    found = scan.materialize(starts)
    for j in reversed(jumps):
        step = found.join(j.withColumnRenamed("from_n", "trigger_n"), [*K, "trigger_n"])
        found = scan.materialize(found.unionByName(step.select(*K, F.col("to_n").alias("trigger_n"))))
    return found


def detect_anomalies(rt: DataFrame) -> DataFrame:
    return kept_triggers(rt).select(*K, "trigger_n", "centre_event", "direction", "centre_f", "baseline_f")


def events_up_to(ends: DataFrame, last: str, events: DataFrame) -> DataFrame:
    """Each row of ``ends`` with the B events of its run that end at event number ``last``.

    These events lie in at most two blocks, so rows meet by block: one or two rows per
    end move, not B, also when Spark finds ``ends`` small enough to broadcast.
    """
    b = F.col("B").cast("bigint")
    blocks = F.array_distinct(F.array(F.floor((F.col(last) - b) / b), F.floor((F.col(last) - 1) / b)))
    spans = ends.withColumn("block", F.explode(blocks)).withColumnRenamed("B", "span")
    return spans.join(events, [*K, "block"]).where((F.col("n") <= F.col(last)) & (F.col("n") > F.col(last) - F.col("span"))).drop("span")


def anomaly_snapshots(rt: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """The B events ending at each kept trigger, with the annotated columns.

    ``median_f`` is NULL on the trigger row: a snapshot is taken before its
    block's median is written.
    """
    kept = kept_triggers(rt) if kept is None else kept
    snap = events_up_to(kept.select(*K, "trigger_n", "B"), "trigger_n", annotated_events(rt))
    return snap.withColumn("median_f", F.when(F.col("n") != F.col("trigger_n"), F.col("median_f")))


def order_snapshot(snapshots: DataFrame, order: str = "slot") -> DataFrame:
    """Number each snapshot's rows: 'slot' is the stored ring order, 'n' and
    'event' restore arrival order and detector order."""
    if order not in ("slot", "n", "event"):
        raise ValueError("order must be 'slot', 'n' or 'event'")
    keys = [order, "n"] if order != "n" else ["n"]
    w = Window.partitionBy(*K, "trigger_n").orderBy(*keys)
    return snapshots.withColumn("row_no", F.row_number().over(w))
