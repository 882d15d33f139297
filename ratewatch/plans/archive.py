"""Archived buffer CSV files: loading, metadata, checks and plotting series.

An archived file is one row of ``archive_files`` (path, modified_ts, length,
content). Files are small (one block or snapshot each), so a file's lines are
exploded and numbered inside its own row; nothing orders a whole folder in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch import config
from ratewatch.functions.columns import parse_comp_time
from ratewatch.operators import anomalies, rates, scan
from ratewatch.params import DEFAULTS
from ratewatch.sources import tables

# The last four path components: <site_id>/<session_id>/<kind>/<name>.
PATH_PATTERN = r"([^/]+)/([^/]+)/([^/]+)/([^/]+)$"
FOLDER = ["site_id", "session_id", "kind"]

EVENT_COLUMNS = [
    "path", "site_id", "session_id", "kind", "row_no", "comp_time", "time", "event", "arduino_time", "adc", "sipm",
    "dead_time", "temp", "win_f", "median_f",
]


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files with site, session and kind from their path; non-CSV names skipped."""
    config.prepare(spark)
    return with_path_parts(tables.read_table(spark, data_dir, "archive_files"))


def with_path_parts(files: DataFrame) -> DataFrame:
    """Split ``path`` into site_id, session_id, kind and name; keep names ending in 'csv'."""
    parts = {
        "site_id": F.regexp_extract("path", PATH_PATTERN, 1),
        "session_id": F.regexp_extract("path", PATH_PATTERN, 2),
        "kind": F.regexp_extract("path", PATH_PATTERN, 3),
        "name": F.regexp_extract("path", PATH_PATTERN, 4),
    }
    return files.withColumns(parts).where(F.col("name").endswith("csv") & (F.col("site_id") != ""))


def _lines(files: DataFrame) -> DataFrame:
    """Non-empty lines of each file, trailing CR removed, numbered from 0."""
    lines = F.expr("filter(transform(split(content, '\\n', -1), x -> regexp_replace(x, '\\r$', '')), x -> x != '')")
    return files.select(*FOLDER, "path", F.posexplode(lines).alias("pos", "text"))


def archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every archived file, typed; repeats across files stay."""
    return events_of(archive_files(spark, data_dir))


def events_of(files: DataFrame) -> DataFrame:
    """The typed data rows of buffer files with their path parts."""
    rows = _lines(files).where(F.col("pos") >= 2)
    f = F.split("text", ",", -1)

    def field(i: int, to: str):
        return F.try_element_at(f, F.lit(i)).try_cast(to)

    comp = F.try_element_at(f, F.lit(1))
    return rows.select(
        "path",
        *FOLDER,
        (F.col("pos") - 1).cast("int").alias("row_no"),
        F.when(comp != "", comp).alias("comp_time"),
        parse_comp_time(comp).alias("time"),
        field(2, "bigint").alias("event"),
        field(3, "bigint").alias("arduino_time"),
        field(4, "int").alias("adc"),
        field(5, "double").alias("sipm"),
        field(6, "bigint").alias("dead_time"),
        field(7, "double").alias("temp"),
        field(8, "double").alias("win_f"),
        field(9, "double").alias("median_f"),
    )


def load_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_events(spark, data_dir).select(*EVENT_COLUMNS)


def file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata line of each file, in the current (7 fields) or old (5 fields) form."""
    return metadata_of(archive_files(spark, data_dir))


def metadata_of(files: DataFrame) -> DataFrame:
    lines = F.expr("filter(transform(split(content, '\\n', -1), x -> regexp_replace(x, '\\r$', '')), x -> x != '')")
    df = files.select(*FOLDER, "path", lines.alias("lines"))
    meta = F.transform(F.split(F.try_element_at("lines", F.lit(1)), ",", -1), lambda x: F.trim(x))

    def field(i: int):
        return F.try_element_at(meta, F.lit(i))

    site = field(2)
    return df.select(
        "path",
        *FOLDER,
        field(1).alias("version"),
        F.when(site != "", site).alias("site"),
        field(3).try_cast("int").alias("B"),
        field(4).try_cast("int").alias("W"),
        field(5).try_cast("double").alias("T"),
        field(6).try_cast("bigint").alias("anchor_event"),
        field(7).try_cast("timestamp").alias("anchor_time"),
        (F.size(meta) <= 5).alias("old_format"),
        F.greatest(F.size("lines") - 2, F.lit(0)).cast("int").alias("n_rows"),
    )


def archive_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_metadata(spark, data_dir)


def metadata_conflicts(meta: DataFrame) -> DataFrame:
    return (
        meta.groupBy(*FOLDER)
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_distinct(F.struct("site", "B", "W", "T")).alias("n_variants"))
        .where(F.col("n_variants") > 1)
    )


def archive_metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders whose files disagree in site, B, W or T (typed; the version is ignored)."""
    return metadata_conflicts(file_metadata(spark, data_dir))


LABEL = ["version", "site", "B", "W", "T"]


def archive_folder_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder label = metadata of its first file; kind label = that of the last session."""
    meta = file_metadata(spark, data_dir)
    folders = meta.groupBy(*FOLDER).agg(F.min_by(F.struct(*LABEL), F.col("path")).alias("m"))
    folder_rows = folders.select(F.lit("folder").alias("level"), *FOLDER, "m.*")
    sites = folders.groupBy("site_id", "kind").agg(F.max_by("m", F.col("session_id")).alias("m"))
    site_rows = sites.select(
        F.lit("site").alias("level"), "site_id", F.lit(None).cast("string").alias("session_id"), "kind", "m.*"
    )
    return folder_rows.unionByName(site_rows)


def list_archive_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    files = archive_files(spark, data_dir)
    return files.groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").alias("total_bytes"),
        F.min("path").alias("first_file"),
        F.max("path").alias("last_file"),
    )


def reconstruct_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute time per archived event: anchor time plus the live-time offset from the anchor row."""
    ev = archive_events(spark, data_dir).withColumn("live_ms", F.col("arduino_time") - F.col("dead_time"))
    meta = file_metadata(spark, data_dir).select("path", "anchor_event", "anchor_time")
    ev = ev.join(meta, "path", "left")
    anchor = (
        ev.where(F.col("event") == F.col("anchor_event"))
        .groupBy("path")
        .agg(F.min_by("live_ms", F.col("row_no")).alias("anchor_live_ms"))
    )
    ev = ev.join(anchor, "path", "left")
    offset = F.col("live_ms") - F.col("anchor_live_ms")
    utc = F.when(offset.isNotNull() & F.col("anchor_time").isNotNull(), F.timestamp_add("MILLISECOND", offset, F.col("anchor_time")))
    return ev.select("path", "row_no", "event", "live_ms", utc.alias("utc_time"))


# Time bucket for numbering a folder's rows in time order (one day, in µs).
SORT_BUCKET_US = 86_400_000_000


def load_archive_folder_sorted(spark: SparkSession, data_dir: str, kind: str = "all") -> DataFrame:
    """A folder's rows as one series in time order (NULL times last), numbered by ``ord``.

    The order number is a chunked prefix count over day buckets, so a large
    folder is numbered by many tasks.
    """
    ev = archive_events(spark, data_dir).where(F.col("kind") == kind)
    last = F.lit(2**62)
    ev = ev.withColumn(
        "bucket", F.coalesce(F.expr(f"unix_micros(time) div {SORT_BUCKET_US}"), last)
    ).repartition("site_id", "session_id", "bucket")
    keys = ["site_id", "session_id"]
    w = Window.partitionBy(*keys, "bucket").orderBy(F.col("time").asc_nulls_last(), "event", "path", "row_no")
    ev = ev.withColumn("l_ord", F.row_number().over(w))
    co = scan.chunk_order(keys, "bucket")
    ev = scan.add_carry(ev, keys, "bucket", [F.count(F.lit(1)).alias("c_n")],
                        {"off": F.coalesce(F.sum("c_n").over(scan.before(co)), F.lit(0))})
    return ev.select(
        *keys, "kind", (F.col("off") + F.col("l_ord")).cast("bigint").alias("ord"), "path", "row_no", "time", "event",
        "win_f", "median_f", "sipm",
    )


def overview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table behind the overview chart: (panel, series, time, value) per source row."""
    ev = archive_events(spark, data_dir)
    spec = F.array(
        F.when(F.col("win_f").isNotNull(), F.struct(F.lit("rate").alias("panel"), F.lit("rate").alias("series"),
                                                    F.col("win_f").alias("value"))),
        F.when((F.col("kind") == "all") & F.col("median_f").isNotNull(),
               F.struct(F.lit("rate").alias("panel"), F.lit("median").alias("series"), F.col("median_f").alias("value"))),
        F.struct(F.lit("amplitude").alias("panel"), F.lit("amplitude").alias("series"), F.col("sipm").alias("value")),
    )
    out = ev.where(F.col("kind").isin("all", "anomaly")).select(
        "site_id", "kind", "path", "row_no", "time", F.explode(F.array_compact(spec)).alias("s")
    )
    return out.select("site_id", "kind", "s.panel", "s.series", "path", "row_no", "time", "s.value")


# Most archived files per chunk of the ordered file scan (a power of two).
RECOVERY_CHUNK_FILES = 1 << 20


def run_recovery(spark: SparkSession, data_dir: str, chunk_files: int = RECOVERY_CHUNK_FILES) -> DataFrame:
    """'all' rows with recovered runs: a run restarts where a file's first device time
    is below the previous file's last.

    Files are numbered in one global sort by (session, path), which range-splits
    even a very large session over many tasks; the numbers are frozen by a
    checkpoint and cut into chunks of consecutive files. Previous-file lookups,
    run numbers and row offsets are then prefix values per chunk with carries
    from the session's earlier chunks (see :mod:`ratewatch.operators.scan`).
    """
    shift = max(int(chunk_files), 1).bit_length() - 1
    ev = archive_events(spark, data_dir).where(F.col("kind") == "all")
    files = ev.groupBy("site_id", "session_id", "path").agg(
        F.min_by("arduino_time", F.col("row_no")).alias("first_t"),
        F.max_by("arduino_time", F.col("row_no")).alias("last_t"),
        F.count(F.lit(1)).alias("rows"),
    )
    files = scan.materialize(
        files.orderBy("site_id", "session_id", "path").withColumn("pos", F.monotonically_increasing_id())
    )
    files = files.withColumn("chunk", F.shiftright("pos", shift)).repartition("site_id", "session_id", "chunk")
    keys = ["site_id", "session_id"]
    w = scan.chunk_window(keys, "chunk", "path")
    co = scan.chunk_order(keys, "chunk")

    # Pass 1: the previous file's last device time and the rows before each file.
    files = files.withColumns(
        {"l_prev": F.lag("last_t").over(w), "l_before": F.coalesce(F.sum("rows").over(scan.excl(w)), F.lit(0))}
    )
    files = scan.add_carry(
        files, keys, "chunk",
        [F.max_by("last_t", F.col("path")).alias("c_last"), F.sum("rows").alias("c_rows")],
        {"prev_off": F.lag("c_last").over(co), "rows_off": F.coalesce(F.sum("c_rows").over(scan.before(co)), F.lit(0))},
    )
    prev = F.coalesce(F.col("l_prev"), F.when(F.col("l_before") == 0, F.col("prev_off")))
    files = files.withColumns(
        {"new_run": F.coalesce(F.col("first_t") < prev, F.lit(False)), "before": F.col("rows_off") + F.col("l_before")}
    )

    # Pass 2: run numbers and the rows before each run's first file.
    start = F.when(F.col("new_run"), F.col("before"))
    files = files.withColumns(
        {"l_runs": F.sum(F.col("new_run").cast("int")).over(scan.incl(w)), "l_start": F.max(start).over(scan.incl(w))}
    )
    files = scan.add_carry(
        files, keys, "chunk",
        [F.sum(F.col("new_run").cast("int")).alias("c_runs"), F.max(start).alias("c_start")],
        {"runs_off": F.coalesce(F.sum("c_runs").over(scan.before(co)), F.lit(0)),
         "start_off": F.max("c_start").over(scan.before(co))},
    )
    run_start = F.coalesce(F.greatest("start_off", "l_start"), F.lit(0))
    files = files.select(
        "path",
        (F.col("runs_off") + F.col("l_runs")).cast("bigint").alias("run_no"),
        (F.col("before") - run_start).alias("offset"),
    )
    out = ev.join(files, "path")
    return out.withColumn("n", (F.col("offset") + F.col("row_no")).cast("bigint")).drop("offset")


def archive_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_recovery(spark, data_dir).select("site_id", "session_id", "path", "row_no", "run_no", "n")


def _close(a, b):
    return (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))


def verify_archived_rates(spark: SparkSession, data_dir: str, ceiling: float = DEFAULTS.max_median_frequency) -> DataFrame:
    """Recompute 'all' archive rates and medians on both clocks and count agreements.

    Files carry no ceiling for medians; a stored median is absent above ``ceiling``.
    """
    rec = run_recovery(spark, data_dir)
    meta = file_metadata(spark, data_dir).select("path", "B", "W")
    ev = rec.join(meta, "path", "left").select(
        "site_id",
        "session_id",
        F.col("run_no").alias("run_id"),
        "n",
        "event",
        "arduino_time",
        (F.col("arduino_time") - F.col("dead_time")).alias("live_ms"),
        F.col("time").alias("arrival_ts"),
        F.coalesce("B", F.lit(DEFAULTS.buff_size)).alias("B"),
        F.coalesce("W", F.lit(DEFAULTS.window_size)).alias("W"),
        F.lit(0.0).alias("T"),
        F.lit(ceiling).alias("M"),
        F.col("win_f").alias("stored_win_f"),
        F.col("median_f").alias("stored_median_f"),
    )
    pairs = sorted({(int(r.B), int(r.W)) for r in ev.select("B", "W").distinct().collect()} | {(DEFAULTS.buff_size, DEFAULTS.window_size)})
    rt = rates.rates(ev, pairs, host_clock=True)
    results = None
    for clock, rate_col in (("live", "win_f"), ("host", "host_win_f")):
        r = rt.withColumn("rate", F.col(rate_col))
        if clock == "host":
            r = r.drop("block_median").withColumn("block_median", F.lit(None).cast("double"))
            # Chunks hold whole blocks, so (run, part, block) is a block and the
            # window reads the rate table in its bucketed layout.
            wb = Window.partitionBy("site_id", "session_id", "run_id", "part", "block")
            padded = F.when(F.col("n") < F.col("W"), F.lit(0.0)).otherwise(F.col("rate"))
            r = r.withColumn(
                "block_median",
                F.when((F.col("slot") == F.col("B") - 1) & F.col("block_complete"), F.percentile(padded, F.lit(0.5)).over(wb)),
            )
        median_f = F.when(F.col("block_median") <= F.col("M"), F.col("block_median"))
        stats = r.groupBy("site_id", "session_id").agg(
            F.count(F.lit(1)).alias("n_rates"),
            F.count_if(_close(F.col("rate"), F.col("stored_win_f"))).alias("n_rate_match"),
            F.count_if(F.col("block_median").isNotNull()).alias("n_medians"),
            F.count_if(F.col("block_median").isNotNull() & _close(median_f, F.col("stored_median_f"))).alias(
                "n_median_match"
            ),
        ).withColumn("clock", F.lit(clock))
        results = stats if results is None else results.unionByName(stats)
    return results.select("site_id", "session_id", "clock", "n_rates", "n_rate_match", "n_medians", "n_median_match")


# Rows of a run per chunk when its complete rows are numbered.
COMPLETE_CHUNK_ROWS = 1 << 20


def complete_rows(rec: DataFrame, chunk_rows: int = COMPLETE_CHUNK_ROWS) -> DataFrame:
    """Recovered rows with an event number and both clocks, with ``n`` counting them alone from 1 in each run."""
    keys = ["site_id", "session_id", "run_no"]
    df = rec.where("event IS NOT NULL AND arduino_time IS NOT NULL AND dead_time IS NOT NULL")
    df = df.withColumn("chunk", F.expr(f"n div {int(chunk_rows)}")).repartition(*keys, "chunk")
    df = df.withColumn("own_n", F.row_number().over(scan.chunk_window(keys, "chunk", "n")))
    before = scan.before(scan.chunk_order(keys, "chunk"))
    df = scan.add_carry(df, keys, "chunk", [F.count("*").alias("c_n")], {"off": F.coalesce(F.sum("c_n").over(before), F.lit(0))})
    return df.withColumn("n", F.col("off") + F.col("own_n")).drop("own_n", "c_n", "off", "chunk")


def redetect_archive(spark: SparkSession, data_dir: str, chunk_rows: int = COMPLETE_CHUNK_ROWS) -> DataFrame:
    """Anomalies found anew in archived blocks, for sessions whose raw lines are gone.

    A session's settings are those of its first file. Stored rates play no part.
    """
    first = file_metadata(spark, data_dir).where("kind = 'all'").groupBy("site_id", "session_id")
    settings = first.agg(F.min_by(F.struct("B", "W", "T"), F.col("path")).alias("s"))
    settings = settings.select(
        "site_id", "session_id", F.coalesce("s.B", F.lit(DEFAULTS.buff_size)).alias("B"),
        F.coalesce("s.W", F.lit(DEFAULTS.window_size)).alias("W"), F.coalesce("s.T", F.lit(DEFAULTS.anomaly_threshold)).alias("T"),
    )
    rows = complete_rows(run_recovery(spark, data_dir), chunk_rows).join(settings, ["site_id", "session_id"])
    events = rows.select(
        "site_id", "session_id", F.col("run_no").alias("run_id"), "n", F.col("n").alias("seq"), "event", "arduino_time",
        (F.col("arduino_time") - F.col("dead_time")).alias("live_ms"), F.col("time").alias("arrival_ts"), "path", "B", "W", "T",
        F.lit(DEFAULTS.max_median_frequency).alias("M"), F.lit(True).alias("save_all"),
    )
    rt = rates.rates(events, rates.param_values(settings))
    trigger = rt.select("site_id", "session_id", "run_id", F.col("n").alias("trigger_n"), "path")
    kept = anomalies.kept_triggers(rt).join(trigger, ["site_id", "session_id", "run_id", "trigger_n"])
    return kept.select(
        "site_id", "session_id", F.col("run_id").alias("run_no"), "trigger_n", "path", "centre_event",
        F.col("centre_ts").alias("centre_time"), "direction", "centre_f", "baseline_f",
    )


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = file_metadata(spark, data_dir)
    return meta.where(F.col("B").isNull() | (F.col("n_rows") != F.col("B"))).select(
        "path", F.col("B").alias("expected"), "n_rows"
    )


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = archive_events(spark, data_dir)
    return ev.where(F.col("win_f").isNotNull()).select("path", "row_no", "time", "event", "win_f", "median_f")


def baseline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = archive_events(spark, data_dir)
    return ev.where(F.col("median_f").isNotNull()).select("path", "row_no", "time", "event", "median_f")


def amplitude_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_events(spark, data_dir).select("path", "row_no", "time", "sipm")



# The expected result as DuckDB SQL over the landed tables, used by the tests.
LIST_ARCHIVE_SESSIONS_SQL = """
WITH f AS (
  SELECT path, length,
         regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 1) AS site_id,
         regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 2) AS session_id,
         regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 3) AS kind,
         regexp_extract(path, '([^/]+)/([^/]+)/([^/]+)/([^/]+)$', 4) AS name
  FROM archive_files
)
SELECT site_id, session_id, kind, count(*) AS n_files, sum(length) AS total_bytes,
       min(path) AS first_file, max(path) AS last_file
FROM f WHERE suffix(name, 'csv') AND site_id <> ''
GROUP BY site_id, session_id, kind
"""
