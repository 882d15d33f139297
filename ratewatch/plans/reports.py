"""Reports built on the detection stages: runs, sessions, health and the network.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; all of the
work is aggregation over the ingest and rate tables, so no window spans a whole
session or run (per-run orderings come from the chunked rate pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch import config
from ratewatch.functions.columns import buffer_file_name, plain_number, seconds_between, session_name, truncate_ms
from ratewatch.operators import landing, scan
from ratewatch.params import STATUS_EXCEEDED, STATUS_NORMAL
from ratewatch.plans.detection import Detection
from ratewatch.sources import tables

S = ["site_id", "session_id"]
K = ["site_id", "session_id", "run_id"]


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten events of every run, as reported at start-up."""
    ev = Detection(spark, data_dir).events
    return ev.where(F.col("n") <= 10).select(*K, "n", "event", "arduino_time", "adc", "sipm", "dead_time", "temp")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Detection(spark, data_dir).ingested.rejected


def events_until_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewatch.operators.ingest import EVENT_COLUMNS

    return Detection(spark, data_dir, stop_at_exit=True).events.select(*EVENT_COLUMNS)


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed more than once, with first/last landing and whether copies agree."""
    lines = tables.detector_lines(spark, data_dir)
    return (
        lines.groupBy("site_id", "session_id", "seq")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_ts").alias("first_landed"),
            F.max("landed_ts").alias("last_landed"),
            F.count_distinct(F.struct("line", "arrival_ts")).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select(*S, "seq", "copies", "first_landed", "last_landed", (F.col("variants") == 1).alias("same_line"))
    )


def late_lines(spark: SparkSession, data_dir: str, bucket_us: int = landing.LANDING_BUCKET_US) -> DataFrame:
    """Lines that landed after a later line of their session had already landed."""
    df = landing.in_landing_order(landing.first_landings(tables.detector_lines(spark, data_dir)), bucket_us)
    return df.where(F.col("max_seq_before") > F.col("seq")).select(
        *S, "seq", "landed_ts", "max_seq_before", seconds_between(F.col("landed_ts"), F.col("arrival_ts")).alias("delay_s")
    )


def session_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    config.prepare(spark)
    s = tables.sessions(spark, data_dir)
    expected = session_name(F.col("started_ts"), F.col("tz"))
    return (
        s.select(*S, F.when(F.col("tz").isNotNull(), expected).alias("expected"), "tz")
        .withColumn(
            "problem",
            F.when(F.col("tz").isNull(), F.lit("no_tz")).when(F.col("session_id") != F.col("expected"), F.lit("mismatch")),
        )
        .where(F.col("problem").isNotNull())
        .select(*S, "expected", "problem")
    )


def _line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*S).agg(F.count_distinct("seq").alias("n_lines"))


def unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sessions without a session record, and sessions whose site is unregistered."""
    from ratewatch.plans.sites import registry

    counts = _line_counts(tables.detector_lines(spark, data_dir))
    sess = tables.sessions(spark, data_dir).select(*S)
    no_row = counts.join(sess, S, "left_anti").select(*S, F.lit("no_session_row").alias("problem"), "n_lines")
    sites = registry(spark, data_dir).select("site_id")
    no_site = (
        sess.join(sites, "site_id", "left_anti")
        .join(counts, S, "left")
        .select(*S, F.lit("no_site_config").alias("problem"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    )
    return no_row.unionByName(no_site)


def closes_block() -> Column:
    """Whether a row of the rate table is the last event of a complete block, whatever its median."""
    return F.col("block_complete") & (F.col("slot") == F.col("B") - 1)


def _run_stats(d: Detection) -> DataFrame:
    rt = d.rate_table.withColumn("closing", closes_block())
    return rt.groupBy(*K).agg(
        F.max("n").alias("n_events"),
        F.count_if("closing").alias("n_blocks"),
        F.max(F.when(F.col("closing"), F.struct("n", "block_median"))).getField("block_median").alias("last_median_f"),
        F.max(F.when(F.col("closing"), F.col("block"))).alias("last_block"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.first("B").alias("B"),
        F.first("W").alias("W"),
    )


def _first_exceeded(d: Detection) -> DataFrame:
    blocks = d.blocks()
    return blocks.where("exceeded").groupBy(*S).agg(F.min(F.struct("run_id", "block")).alias("first_exceeded"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: events, complete blocks, latest median, status, time span, rejects."""
    d = Detection(spark, data_dir)
    runs = _run_stats(d)
    rej = d.ingested.rejected.groupBy(*K).agg(F.count(F.lit(1)).alias("n_rejected"))
    out = runs.join(_first_exceeded(d), S, "left").join(rej, K, "left")
    status = F.when(
        F.col("first_exceeded").isNotNull()
        & (F.struct("run_id", F.coalesce("last_block", F.lit(-1)).alias("block")) >= F.col("first_exceeded")),
        F.lit(STATUS_EXCEEDED),
    ).otherwise(F.lit(STATUS_NORMAL))
    return out.select(
        *K,
        "n_events",
        "n_blocks",
        "last_median_f",
        status.alias("status"),
        "first_arrival",
        "last_arrival",
        F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"),
    )


def excess_baseline_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with block medians above the ceiling (detectors not in coincidence)."""
    blocks = Detection(spark, data_dir).blocks()
    agg = blocks.groupBy(*S).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if("exceeded").alias("n_exceeded"),
        F.min(F.when(F.col("exceeded"), F.struct("run_id", "block"))).alias("first"),
        F.max("median_f").alias("max_median_f"),
    )
    return agg.where(F.col("n_exceeded") > 0).select(
        *S, "n_blocks", "n_exceeded", F.col("first.run_id").alias("first_run_id"),
        F.col("first.block").alias("first_block"), "max_median_f",
    )


def block_anchor_table(d: Detection) -> DataFrame:
    rt = d.rate_table
    return rt.groupBy(*K, "block").agg(F.min_by(F.struct("event", "arrival_ts"), F.col("n")).alias("a")).select(
        *K, "block", F.col("a.event").alias("anchor_event"), truncate_ms(F.col("a.arrival_ts")).alias("anchor_ts")
    )


def block_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_anchor_table(Detection(spark, data_dir))


def dead_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Detection(spark, data_dir).events
    agg = ev.groupBy(*K).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min_by(F.struct("arduino_time", "dead_time"), F.col("n")).alias("first"),
        F.max_by(F.struct("arduino_time", "dead_time"), F.col("n")).alias("last"),
    )
    device = F.col("last.arduino_time") - F.col("first.arduino_time")
    dead = F.col("last.dead_time") - F.col("first.dead_time")
    return agg.where(F.col("cnt") >= 2).select(
        *K, device.alias("device_ms"), dead.alias("dead_ms"),
        F.when(device != 0, dead / device.cast("double")).alias("share"),
    )


def untested_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = Detection(spark, data_dir).events
    runs = ev.groupBy(*K).agg(F.max("n").alias("n_events"), F.first("B").alias("B"), F.first("W").alias("W"))
    lag_len = ((F.col("B") - 1) / 2).cast("bigint")
    return runs.select(
        *K,
        "n_events",
        F.least("n_events", lag_len).alias("untested_rates"),
        F.pmod("n_events", F.col("B").cast("bigint")).alias("partial_events"),
        F.least(F.col("n_events"), (F.col("B") + F.col("W") - 2).cast("bigint")).alias("warmup_events"),
    )


def detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: clock stalls and reversals, counter jumps, pulse heights out of range,
    zero-span windows and rejected lines."""
    d = Detection(spark, data_dir)
    rt = d.rate_table
    has_prev = F.col("n") > 1
    runs = rt.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(has_prev & (F.col("arduino_time") == F.col("prev_arduino_time"))).alias("clock_stalls"),
        F.count_if(has_prev & (F.col("arduino_time") < F.col("prev_arduino_time"))).alias("clock_reversals"),
        F.count_if(has_prev & (F.col("event") != F.col("prev_event") + 1)).alias("counter_jumps"),
        F.count_if((F.col("adc") < 0) | (F.col("adc") > 1023)).alias("adc_out_of_range"),
        F.count_if((F.col("n") >= F.col("W")) & (F.col("span_ms") == 0)).alias("zero_spans"),
    )
    rej = d.ingested.rejected.groupBy(*K).agg(F.count(F.lit(1)).alias("n_rejected"))
    return runs.join(rej, K, "left").withColumn("n_rejected", F.coalesce("n_rejected", F.lit(0)))


def daily_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = Detection(spark, data_dir).kept
    return (
        kept.withColumn("day", F.to_date("arrival_ts"))
        .groupBy("site_id", "day")
        .agg(
            F.count_if(F.col("direction") == "HIGH").alias("n_high"),
            F.count_if(F.col("direction") == "LOW").alias("n_low"),
            F.count_distinct("session_id").alias("n_sessions"),
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed session: lines, runs, events, rejects, blocks, anomalies, time span, status."""
    d = Detection(spark, data_dir)
    lines = d.ingested.lines
    base = lines.groupBy(*S).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(F.col("kind") == "event", F.col("run_id"))).alias("n_runs"),
        F.count_if(F.col("kind") == "event").alias("n_events"),
        F.count_if(F.col("kind") == "rejected").alias("n_rejected"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    blocks = d.blocks().groupBy(*S).agg(
        F.count(F.lit(1)).alias("n_blocks"), F.bool_or("exceeded").alias("any_exceeded")
    )
    kept = d.kept.groupBy(*S).agg(F.count(F.lit(1)).alias("n_anomalies"))
    out = base.join(blocks, S, "left").join(kept, S, "left")
    return out.select(
        *S,
        "n_lines",
        "n_runs",
        "n_events",
        "n_rejected",
        F.coalesce("n_blocks", F.lit(0)).alias("n_blocks"),
        F.coalesce("n_anomalies", F.lit(0)).alias("n_anomalies"),
        "first_arrival",
        "last_arrival",
        F.when(F.col("any_exceeded"), F.lit(STATUS_EXCEEDED)).otherwise(F.lit(STATUS_NORMAL)).alias("status"),
    )


def hourly_rates(d: Detection) -> DataFrame:
    rt = d.rate_table.where(F.col("arrival_ts").isNotNull())
    gap = F.when(F.col("n") > 1, F.col("live_ms") - F.col("prev_live_ms"))
    agg = rt.groupBy("site_id", F.date_trunc("hour", "arrival_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.sum(gap) / F.lit(1000.0)).alias("live_s"),
        F.count(gap).alias("n_gaps"),
    )
    rate = F.when((F.col("n_gaps") > 0) & (F.col("live_s") > 0), F.col("n_gaps") / F.col("live_s"))
    return agg.select("site_id", "hour", "n_events", "live_s", rate.alias("rate_hz"))


def hourly_site_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_rates(Detection(spark, data_dir))


def site_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly rates for every pair of sites sharing >= 3 hours.

    The output is one row per site pair; the join pairs sites only within an hour.
    """
    h = hourly_rates(Detection(spark, data_dir)).where(F.col("rate_hz").isNotNull()).select("site_id", "hour", "rate_hz")
    a = h.select(F.col("site_id").alias("a_site_id"), "hour", F.col("rate_hz").alias("a"))
    b = h.select(F.col("site_id").alias("b_site_id"), "hour", F.col("rate_hz").alias("b"))
    pairs = a.join(b, "hour").where(F.col("a_site_id") < F.col("b_site_id"))
    agg = pairs.groupBy("a_site_id", "b_site_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("a", "b").alias("corr"),
        F.stddev_pop("a").alias("sa"),
        F.stddev_pop("b").alias("sb"),
    )
    corr = F.when((F.col("sa") > 0) & (F.col("sb") > 0) & ~F.isnan("corr"), F.col("corr"))
    return agg.where(F.col("n_hours") >= 3).select("a_site_id", "b_site_id", "n_hours", corr.alias("corr"))


# Relative rank accuracy of the approximate quantiles: 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = Detection(spark, data_dir).rate_table.where(F.col("win_f").isNotNull())
    q = F.percentile_approx("win_f", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rt.groupBy("site_id").agg(F.count(F.lit(1)).alias("n_rates"), q.alias("q")).select(
        "site_id", "n_rates", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def landing_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    first = landing.first_landings(tables.detector_lines(spark, data_dir))
    first = first.where(F.col("arrival_ts").isNotNull()).withColumn(
        "delay_s", seconds_between(F.col("landed_ts"), F.col("arrival_ts"))
    )
    q = F.percentile_approx("delay_s", [0.5, 0.99], QUANTILE_ACCURACY)
    return first.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("delay_s").alias("max_delay_s"), q.alias("q")
    ).select("site_id", "n_lines", "max_delay_s", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s"))


def cross_site_coincidences(spark: SparkSession, data_dir: str, dt_s: float = 60.0) -> DataFrame:
    """Pairs of kept anomalies at different sites whose centre events arrived within dt_s.

    A range join: each trigger falls in a time bucket of width dt_s and meets
    the triggers of its own and the two neighbouring buckets only.
    """
    kept = Detection(spark, data_dir).kept.where(F.col("centre_ts").isNotNull())
    width = int(dt_s * 1_000_000)
    base = kept.select(*K, "trigger_n", "direction", F.unix_micros("centre_ts").alias("us")).withColumn(
        "bucket", F.floor(F.col("us") / F.lit(max(width, 1))).cast("bigint")
    )
    a = base.select(*[F.col(c).alias("a_" + c) for c in base.columns])
    b = base.select(
        *[F.col(c).alias("b_" + c) for c in base.columns if c != "bucket"],
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("a_bucket"),
    )
    pairs = a.join(b, "a_bucket").where(
        (F.col("a_site_id") < F.col("b_site_id")) & (F.abs(F.col("b_us") - F.col("a_us")) <= F.lit(width))
    )
    return pairs.select(
        "a_site_id", "a_session_id", "a_run_id", "a_trigger_n", "b_site_id", "b_session_id", "b_run_id",
        "b_trigger_n", ((F.col("b_us") - F.col("a_us")) / F.lit(1_000_000.0)).alias("gap_s"),
        (F.col("a_direction") == F.col("b_direction")).alias("same_direction"),
    )


DEFAULT_WINDOW_PAIRS = ((5, 3.0), (10, 2.0), (10, 4.0))


def multi_window_anomalies(spark: SparkSession, data_dir: str, pairs=DEFAULT_WINDOW_PAIRS) -> DataFrame:
    """Kept anomalies for several (W, T) pairs over the same events, written once in chunks for the widest window."""
    from ratewatch.operators import anomalies, rates

    d = Detection(spark, data_dir)
    blocks = sorted({b for b, _ in d.pairs})
    events = d.events.withColumn("W", F.lit(max(int(w) for w, _ in pairs)))
    chunks = scan.bucketed(rates.in_chunks(events, d.chunk_events, d.buckets), [*K, "part"], d.buckets)
    out = None
    for w, t in pairs:
        variant = chunks.withColumns({"W": F.lit(int(w)), "T": F.lit(float(t))})
        kept = anomalies.kept_triggers(rates.hits(variant, [(b, int(w)) for b in blocks], d.buckets)).select(
            *K, F.lit(int(w)).alias("W"), F.lit(float(t)).alias("T"), "trigger_n", "centre_event", "direction",
            "centre_f", "baseline_f",
        )
        out = kept if out is None else out.unionByName(kept)
    return out


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit table: run starts, reboots, rejected lines, block medians and every hit."""
    d = Detection(spark, data_dir)
    lines = d.ingested.lines
    rt = d.rate_table
    first_event = lines.where(F.col("kind") == "event").groupBy(*S).agg(F.min("seq").alias("first_seq"))
    start = rt.where(F.col("n") == 1).select(*S, "seq", F.lit("start").alias("activity"), F.lit(None).cast("string").alias("value"))
    reboot = (
        lines.where(F.col("banner"))
        .join(first_event, S)
        .where(F.col("seq") > F.col("first_seq"))
        .select(*S, "seq", F.lit("reboot").alias("activity"), F.lit(None).cast("string").alias("value"))
    )
    rejected = d.ingested.rejected.select(*S, "seq", F.lit("rejected").alias("activity"), F.col("reason").alias("value"))
    closing = rt.where(closes_block())
    median = closing.select(*S, "seq", F.lit("median").alias("activity"), plain_number(F.col("block_median"), True).alias("value"))
    exceeded = closing.where(F.col("block_median") > F.col("M")).select(
        *S, "seq", F.lit("exceeded").alias("activity"), plain_number(F.col("block_median"), True).alias("value")
    )
    hits = rt.where(F.col("direction").isNotNull()).select(
        *S, "seq", F.col("direction").alias("activity"), plain_number(F.col("centre_f"), True).alias("value")
    )
    out = start
    for part in (reboot, rejected, median, exceeded, hits):
        out = out.unionByName(part)
    return out


# Outputs per chunk of a run when numbering a session's saved files.
MANIFEST_CHUNK_EVENTS = 1 << 20


def manifest_table(d: Detection) -> DataFrame:
    """Saved outputs in save order: complete blocks of saving sessions and kept triggers.

    save_no is a prefix count over (run_id, last_n, anomaly before block),
    chunked by last_n so a long session is numbered by many tasks.
    """
    rt = d.rate_table
    blocks = rt.where(closes_block() & F.col("save_all")).select(
        *K, F.lit("all").alias("kind"), F.col("n").alias("last_n"), "arrival_ts", "mid_event", F.lit(1).alias("rank"),
        "B",
    )
    kept = d.kept.select(
        *K, F.lit("anomaly").alias("kind"), F.col("trigger_n").alias("last_n"), "arrival_ts", "mid_event",
        F.lit(0).alias("rank"),
        "B",
    )
    out = blocks.unionByName(kept).withColumn("chunk", F.expr(f"last_n div {MANIFEST_CHUNK_EVENTS}"))
    keys = [*S, "run_id", "chunk"]
    out = out.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy("last_n", "rank")
    out = out.withColumn("local_no", F.row_number().over(w))
    chunks = out.groupBy(*keys).agg(F.count(F.lit(1)).alias("c_n"))
    co = Window.partitionBy(*S).orderBy("run_id", "chunk")
    chunks = chunks.withColumn("off", F.coalesce(F.sum("c_n").over(scan.before(co)), F.lit(0))).drop("c_n")
    out = out.join(chunks, keys)
    name = F.when(F.col("arrival_ts").isNotNull(), buffer_file_name(F.col("arrival_ts"), F.col("mid_event")))
    return out.select(
        *K, "kind", "last_n", (F.col("off") + F.col("local_no")).cast("bigint").alias("save_no"),
        name.alias("file_name"), "B",
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_table(Detection(spark, data_dir)).select(*K, "kind", "last_n", "save_no", "file_name")


def pulse_height_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each session's pulse heights have moved from those of the site's session before it.

    ``distance`` is the largest difference between the two cumulative distributions,
    0 for equal ones and 1 for such without overlap. All of it comes from the counts of
    each pulse height, so no session's events are gathered.
    """
    counts = Detection(spark, data_dir).events.groupBy(*S, "adc").agg(F.count("*").alias("c"))
    counts = scan.materialize(counts)
    order = Window.partitionBy("site_id").orderBy("session_id")
    sessions = counts.groupBy(*S).agg(F.sum("c").alias("n_events"))
    sessions = sessions.withColumns({"previous_session_id": F.lag("session_id").over(order), "previous_n_events": F.lag("n_events").over(order)})
    sessions = sessions.where("previous_session_id IS NOT NULL")
    now = sessions.join(counts, S).select(*sessions.columns, "adc", F.col("c").alias("new"), F.lit(0).alias("old"))
    previous = counts.withColumnRenamed("session_id", "previous_session_id")
    then = sessions.join(previous, ["site_id", "previous_session_id"]).select(*sessions.columns, "adc", F.lit(0).alias("new"), F.col("c").alias("old"))
    both = now.unionByName(then).groupBy(*sessions.columns, "adc").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    w = scan.incl(Window.partitionBy(*S).orderBy("adc"))
    both = both.withColumns({"new": F.sum("new").over(w), "old": F.sum("old").over(w)})

    def median(up_to: str, n: str) -> Column:
        """The mean of the two middle values, which are one for an odd count."""
        middle = [F.min(F.when(2 * F.col(up_to) >= F.col(n) + k, F.col("adc"))) for k in (0, 1)]
        return (middle[0] + middle[1]) / 2.0

    shares = F.col("new") / F.col("n_events") - F.col("old") / F.col("previous_n_events")
    return both.groupBy(*sessions.columns).agg(
        F.max(F.abs(shares)).alias("distance"), (median("new", "n_events") - median("old", "previous_n_events")).alias("median_shift")
    ).select(*S, "previous_session_id", "n_events", "previous_n_events", "distance", "median_shift")


# The expected result as DuckDB SQL over the landed tables, used by the tests.
REDELIVERED_LINES_SQL = """
SELECT site_id, session_id, seq, count(*) AS copies, min(landed_ts) AS first_landed,
       max(landed_ts) AS last_landed, count(DISTINCT (line, arrival_ts)) = 1 AS same_line
FROM detector_lines
GROUP BY site_id, session_id, seq
HAVING count(*) > 1
"""

LATE_LINES_SQL = """
WITH first AS (
  SELECT site_id, session_id, seq, min(landed_ts) AS landed_ts, arg_min_null(arrival_ts, landed_ts) AS arrival_ts
  FROM detector_lines GROUP BY site_id, session_id, seq
), ranked AS (
  SELECT *, max(seq) OVER (PARTITION BY site_id, session_id ORDER BY landed_ts
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS max_seq_before
  FROM first
)
SELECT site_id, session_id, seq, landed_ts, max_seq_before,
       (epoch_us(landed_ts) - epoch_us(arrival_ts)) / 1e6 AS delay_s
FROM ranked
WHERE max_seq_before > seq
"""


def temperature_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the Pearson correlation of hourly event rate with hourly mean
    detector temperature, over hours with a rate (at least three).

    Cosmic-ray rates follow atmospheric conditions; a strong correlation with the
    detector's own temperature points at a temperature-sensitive threshold or
    photomultiplier gain rather than at the sky.
    """
    d = Detection(spark, data_dir)
    temps = (
        d.rate_table.where(F.col("arrival_ts").isNotNull())
        .groupBy("site_id", F.date_trunc("hour", "arrival_ts").alias("hour"))
        .agg(F.avg("temp").alias("mean_temp"))
    )
    hourly = hourly_rates(d).where(F.col("rate_hz").isNotNull()).join(temps, ["site_id", "hour"])
    agg = hourly.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("rate_hz", "mean_temp").alias("corr"),
        F.stddev_pop("rate_hz").alias("s_rate"),
        F.stddev_pop("mean_temp").alias("s_temp"),
        F.min("mean_temp").alias("min_temp"),
        F.max("mean_temp").alias("max_temp"),
    )
    corr = F.when((F.col("s_rate") > 0) & (F.col("s_temp") > 0) & ~F.isnan("corr"), F.col("corr"))
    return agg.where(F.col("n_hours") >= 3).select("site_id", "n_hours", corr.alias("corr"), "min_temp", "max_temp")
