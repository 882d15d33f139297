"""From raw landed lines to typed, numbered events per run.

Rules, for the lines of one (site_id, session_id) in seq order:

* Copies of a (site_id, session_id, seq) count once. Bytes decode as UTF-8 with
  invalid bytes replaced by U+FFFD; tokens are runs of non-white-space.
* ``run_id`` counts the session's lines containing ``###`` (a detector reboot)
  up to and including the line.
* In a run, events start at the first line with at least six tokens. A session
  with a start string has a gate, closed at first: a line containing the string
  opens it, ``###`` closes it, and a line with both flips it. Events then start
  after the gate has opened. The session's first ``header_lines`` lines are dropped
  beforehand and open nothing. Lines before the start are dropped silently.
* After the start, lines without ``###`` and with a token are events when their
  first six tokens read as integer, integer, integer, finite number, integer,
  finite number; the rest are rejected ('short' below six tokens, else
  'bad_value') and do not advance ``n``, which numbers a run's events from 1.
* ``stop_at_exit`` ignores a session's first line reading 'exit' and all later
  lines.

A session can go on where earlier lines of it ended: ``params`` may carry the
columns of :data:`RESUME`, its state after those lines.

Every per-line state is a prefix over the session, computed chunk by chunk (see
:mod:`ratewatch.operators.scan`), so one long session spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import BANNER, decode_utf8, event_fields, live_time, tokens
from ratewatch.operators import scan
from ratewatch.sources.tables import with_defaults

S = ["site_id", "session_id"]
K = ["site_id", "session_id", "run_id"]

# Lines per chunk of a session's ordered scan. A task holds whole chunks in memory
# for its windows, several times over; the chunk table holds about lines / CHUNK_LINES rows.
DEFAULT_CHUNK_LINES = 1 << 16

EVENT_COLUMNS = [
    "site_id",
    "session_id",
    "run_id",
    "n",
    "seq",
    "arrival_ts",
    "event",
    "arduino_time",
    "adc",
    "sipm",
    "dead_time",
    "temp",
    "live_ms",
]

PARAM_COLUMNS = ["B", "W", "T", "M", "save_all", "version"]

# What a session's earlier lines leave behind: how many there were, the run, whether its gate is open and its
# events have started, and how many it has.
RESUME = {"s_pos": 0, "s_run": 0, "s_gate": False, "s_started": False, "s_n": 0}

_TRAILING_SPACE = r"(?U)[\s\x1c\x1d\x1e\x1f]+$"


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def with_header_ends(lines: DataFrame, params: DataFrame) -> DataFrame:
    """Add ``header_end``, the last line number of the header of sessions that also have a start string.

    Few sessions have both; all others find their header by position alone.
    """
    params = params.withColumn("s_pos", F.coalesce("s_pos", F.lit(0)))
    both = params.where(F.col("marker").isNotNull() & (F.col("header_lines") > F.col("s_pos"))).select(*S, "header_lines", "s_pos")
    longest = both.agg(F.max("header_lines")).first()[0]
    if longest is None:
        return params.withColumn("header_end", F.lit(None).cast("long"))
    numbered = lines.select(*S, "seq").join(both, S).distinct().withColumn("no", F.row_number().over(Window.partitionBy(*S).orderBy("seq")))
    header = numbered.where((F.col("no") <= int(longest)) & (F.col("no") + F.col("s_pos") <= F.col("header_lines")))
    return params.join(header.groupBy(*S).agg(F.max("seq").alias("header_end")), S, "left")


def distinct_lines(lines: DataFrame, params: DataFrame | None, chunk_lines: int, buckets: int | None = None) -> DataFrame:
    """Landed lines, one per (site_id, session_id, seq), with session settings.

    Partitioned by (site_id, session_id, chunk); every later pass keeps that.
    """
    base = lines.select("site_id", "session_id", "seq", "arrival_ts", "line")
    if params is not None:
        resumed = params.withColumns({c: F.lit(v) for c, v in RESUME.items() if c not in params.columns})
        base = base.join(with_header_ends(base, resumed), S, "left")
    else:
        base = base.withColumns({"marker": F.lit(None).cast("string"), "header_lines": F.lit(0), "header_end": F.lit(None).cast("long")})
        base = base.withColumns({c: F.lit(v) for c, v in RESUME.items()})
        for c in ("B", "W", "T", "M", "save_all", "version"):
            base = base.withColumn(c, F.lit(None))
    base = with_defaults(base).withColumns({c: F.coalesce(c, F.lit(v)) for c, v in RESUME.items()})
    base = base.withColumn("chunk", F.expr(f"seq div {int(chunk_lines)}"))
    return scan.dealt(base, [*S, "chunk"], buckets).dropDuplicates([*S, "chunk", "seq"])


def line_states(
    lines: DataFrame,
    params: DataFrame | None,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    stop_at_exit: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Every distinct line with its run, start state and classification.

    Columns: site_id, session_id, seq, chunk, arrival_ts, text (NULL where it reads as an event), ntok, banner,
    run_id, pos, gate and started (after the line), kind ('event', 'rejected', 'banner', 'before_start', 'empty',
    'after_exit'), reason, n (events only), the six event fields, live_ms and the
    session's parameters.
    """
    df = distinct_lines(lines, params, chunk_lines, buckets)
    text = decode_utf8(F.col("line"))
    df = df.withColumn("text", text).drop("line")
    df = df.withColumns(
        {
            "toks": tokens(F.col("text")),
            "banner": F.col("text").contains(BANNER),
            "marker_hit": F.coalesce(F.expr("contains(text, marker) AND (header_end IS NULL OR seq > header_end)"), F.lit(False)),
            "is_exit": F.lit(stop_at_exit) & (F.regexp_replace("text", _TRAILING_SPACE, "") == F.lit("exit")),
        }
    ).withColumn("ntok", F.size("toks"))
    # The written tables below carry the six typed fields, and the text only of lines that lack one.
    fields = event_fields(F.col("toks"))
    parse_ok = F.lit(True)
    for name in fields:
        parse_ok = parse_ok & F.col(name).isNotNull()
    df = df.withColumns(fields).withColumn("parse_ok", parse_ok)
    df = df.withColumn("text", F.when(~F.col("parse_ok"), F.col("text"))).drop("toks")

    w = scan.chunk_window(S, "chunk", "seq")
    inc, exc = scan.incl(w), scan.excl(w)

    # Pass 1: positions, runs, exit, last banner, and what the gate depends on: the last line that
    # just opens or closes it, with the number of flips so far.
    flip, set_gate = F.col("banner") & F.col("marker_hit"), F.col("banner") != F.col("marker_hit")
    df = df.withColumn("l_flips", F.sum(_flag(flip)).over(inc))
    gate_set = F.max(F.when(set_gate, F.struct("seq", F.col("marker_hit").alias("open"), F.col("l_flips").alias("flips"))))
    df = df.withColumns(
        {
            "l_pos": F.count(F.lit(1)).over(inc),
            "l_runs": F.sum(_flag(F.col("banner"))).over(inc),
            "l_exit": F.max(_flag(F.col("is_exit"))).over(inc),
            "l_banner": F.max(F.when(F.col("banner"), F.col("seq"))).over(inc),
            "l_gate": gate_set.over(exc),
        }
    )
    # Each pass is read twice (chunk summary and the join back), so it is
    # written once as a table bucketed like the chunks: the landed lines are
    # scanned and shuffled once, and no later pass shuffles them again.
    df = scan.bucketed(df, [*S, "chunk"], buckets)
    co = scan.chunk_order(S, "chunk")
    df = scan.add_carry(
        df,
        S,
        "chunk",
        [
            F.count(F.lit(1)).alias("c_lines"),
            F.sum(_flag(F.col("banner"))).alias("c_runs"),
            F.max(_flag(F.col("is_exit"))).alias("c_exit"),
            F.max(F.when(F.col("banner"), F.col("seq"))).alias("c_banner"),
            gate_set.alias("c_gate"),
            F.max("l_flips").alias("c_flips"),
        ],
        {
            "pos_off": F.coalesce(F.sum("c_lines").over(scan.before(co)), F.lit(0)),
            "run_off": F.coalesce(F.sum("c_runs").over(scan.before(co)), F.lit(0)),
            "exit_off": F.coalesce(F.max("c_exit").over(scan.before(co)), F.lit(0)),
            "banner_off": F.max("c_banner").over(scan.before(co)),
            "gate_off": F.max(
                F.when(F.col("c_gate").isNotNull(), F.struct("c_gate.seq", "c_gate.open", (F.col("flips_off") + F.col("c_gate.flips")).alias("flips")))
            ).over(scan.before(co)),
        },
        carry_steps=[{"flips_off": F.coalesce(F.sum("c_flips").over(scan.before(co)), F.lit(0))}],
    )
    flips = F.col("flips_off") + F.col("l_flips") - _flag(flip)
    since = flips - F.coalesce(F.col("flips_off") + F.col("l_gate.flips"), F.col("gate_off.flips"), F.lit(0))
    gate = F.coalesce("l_gate.open", "gate_off.open", "s_gate") != (F.pmod(since, F.lit(2)) == 1)
    df = df.withColumns(
        {
            "pos": F.col("s_pos") + F.col("pos_off") + F.col("l_pos"),
            "run_id": (F.col("s_run") + F.col("run_off") + F.col("l_runs")).cast("bigint"),
            "exit_seen": F.greatest("exit_off", "l_exit") > 0,
            "last_banner": F.greatest("banner_off", "l_banner"),
            "gate": gate,
        }
    )
    ready = F.col("marker").isNull() | F.col("gate")
    df = df.withColumn(
        "cand", ready & (F.col("pos") > F.col("header_lines")) & ~F.col("exit_seen") & (F.col("ntok") >= 6) & ~F.col("banner")
    )
    df = df.withColumn("gate", F.when(F.col("banner") | F.col("marker_hit"), ~F.col("banner") | (F.col("marker_hit") & ~F.col("gate"))).otherwise(F.col("gate")))
    df = df.drop(
        "l_pos", "l_runs", "l_exit", "l_banner", "l_gate", "l_flips", "c_lines", "c_runs", "c_exit", "c_banner", "c_gate",
        "c_flips", "pos_off", "run_off", "exit_off", "banner_off", "gate_off", "flips_off", "marker_hit", "is_exit",
    )

    # Pass 2: the latest start candidate up to the line; a run has started at a
    # line when its latest candidate lies after the run's banner.
    df = df.withColumn("l_cand", F.max(F.when(F.col("cand"), F.col("seq"))).over(inc))
    df = scan.bucketed(df, [*S, "chunk"], buckets)
    df = scan.add_carry(
        df,
        S,
        "chunk",
        [F.max(F.when(F.col("cand"), F.col("seq"))).alias("c_cand")],
        {"cand_off": F.max("c_cand").over(scan.before(co))},
    )
    last_cand = F.greatest("cand_off", "l_cand")
    started = F.when(F.col("last_banner").isNull(), F.col("s_started") | last_cand.isNotNull()).otherwise(F.coalesce(last_cand > F.col("last_banner"), F.lit(False)))
    df = df.withColumn("started", started)
    processed = F.col("started") & ~F.col("banner") & ~F.col("exit_seen")
    kind = (
        F.when(F.col("exit_seen"), F.lit("after_exit"))
        .when(F.col("banner"), F.lit("banner"))
        .when(~F.col("started"), F.lit("before_start"))
        .when(F.col("ntok") == 0, F.lit("empty"))
        .when(F.col("parse_ok"), F.lit("event"))
        .otherwise(F.lit("rejected"))
    )
    df = df.withColumn("kind", kind).withColumn(
        "reason",
        F.when(F.col("kind") == "rejected", F.when(F.col("ntok") < 6, F.lit("short")).otherwise(F.lit("bad_value"))),
    )
    df = df.drop("l_cand", "c_cand", "cand_off", "cand", "parse_ok")

    # Pass 3: n counts a run's events; it restarts after every banner.
    is_event = F.col("kind") == "event"
    df = df.withColumn("l_ev", F.sum(_flag(is_event)).over(inc))
    df = df.withColumn("l_lb", F.max(F.when(F.col("banner"), F.struct(F.col("seq"), F.col("l_ev").alias("e")))).over(inc))
    df = scan.add_carry(
        df,
        S,
        "chunk",
        [
            F.sum(_flag(is_event)).alias("c_ev"),
            F.max(F.when(F.col("banner"), F.struct(F.col("seq"), F.col("l_ev").alias("e")))).alias("c_lb"),
        ],
        carry_steps=[
            {"ec_incl": F.sum("c_ev").over(scan.through(co))},
            {
                "lbc": F.max(
                    F.when(
                        F.col("c_lb").isNotNull(),
                        F.struct(F.col("chunk"), (F.col("c_ev") - F.col("c_lb.e") - F.col("ec_incl")).alias("v")),
                    )
                ).over(scan.before(co))
            },
            {"nin": F.coalesce(F.col("lbc.v"), F.lit(0)) + F.col("ec_incl") - F.col("c_ev")},
        ],
    )
    n = F.when(F.col("l_lb").isNotNull(), F.col("l_ev") - F.col("l_lb.e")).otherwise(F.col("nin") + F.col("l_ev"))
    n += F.when(F.col("last_banner").isNull(), F.col("s_n")).otherwise(0)
    df = df.withColumn("n", F.when(is_event, n.cast("bigint")))
    df = df.withColumn("live_ms", live_time(F.col("arduino_time"), F.col("dead_time")))
    # Not materialized: its readers (the rate pass, reject and line reports) are
    # few, and the rate table itself is written once.
    return df.drop("l_ev", "l_lb", "c_ev", "c_lb", "ec_incl", "lbc", "nin", "exit_seen", "last_banner")


@dataclass(frozen=True)
class Ingested:
    """Line states and their two projections: events and rejected lines."""

    lines: DataFrame

    @property
    def events(self) -> DataFrame:
        """Typed events with their session's parameters (B, W, T, M, ...)."""
        return self.lines.where(F.col("kind") == "event").select(*EVENT_COLUMNS, *PARAM_COLUMNS, "chunk")

    @property
    def rejected(self) -> DataFrame:
        return self.lines.where(F.col("kind") == "rejected").select(
            "site_id",
            "session_id",
            "seq",
            "run_id",
            F.regexp_replace("text", _TRAILING_SPACE, "").alias("line"),
            "reason",
        )


def ingest(
    lines: DataFrame,
    params: DataFrame | None,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    stop_at_exit: bool = False,
    buckets: int | None = None,
) -> Ingested:
    """Take in landed lines; ``buckets`` is their :func:`~ratewatch.operators.scan.bucket_count`."""
    return Ingested(line_states(lines, params, chunk_lines, stop_at_exit, buckets))
