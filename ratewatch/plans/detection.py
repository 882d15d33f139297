"""Detection jobs over a data folder: lines -> events -> rates -> anomalies.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables, and returns a DataFrame. ``Detection`` builds the shared stages
once per call chain; ingest and the rate table are materialized because many
results read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import config
from ratewatch.operators import anomalies, rates, scan
from ratewatch.operators.ingest import DEFAULT_CHUNK_LINES, EVENT_COLUMNS, Ingested, ingest
from ratewatch.sources import tables

K = ["site_id", "session_id", "run_id"]


@dataclass
class Detection:
    spark: SparkSession
    data_dir: str
    chunk_lines: int = DEFAULT_CHUNK_LINES
    chunk_events: int = rates.DEFAULT_CHUNK_EVENTS
    stop_at_exit: bool = False
    host_clock: bool = False
    fold_events: int = anomalies.FOLD_EVENTS
    landed: DataFrame | None = None  # only these of the landed lines
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        config.prepare(self.spark)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.detector_lines(self.spark, self.data_dir) if self.landed is None else self.landed

    @cached_property
    def params(self) -> DataFrame:
        return tables.session_params(self.spark, self.data_dir)

    @cached_property
    def pairs(self) -> list[tuple[int, int]]:
        return rates.param_values(self.params)

    @cached_property
    def buckets(self) -> int | None:
        return scan.bucket_count(self.lines)

    @cached_property
    def ingested(self) -> Ingested:
        return ingest(self.lines, self.params, self.chunk_lines, self.stop_at_exit, self.buckets)

    @property
    def events(self) -> DataFrame:
        return self.ingested.events

    @cached_property
    def rate_table(self) -> DataFrame:
        return rates.rates(self.events, self.pairs, self.chunk_events, self.host_clock, self.buckets)

    @cached_property
    def kept(self) -> DataFrame:
        # The cooldown reads hits only. They are written alone if no other result has needed the rate table.
        if "rate_table" in self.__dict__:
            return anomalies.kept_triggers(self.rate_table, self.fold_events)
        chunks = rates.in_chunks(self.events, self.chunk_events, self.buckets)
        return anomalies.kept_triggers(rates.hits(chunks, self.pairs, self.buckets), self.fold_events)

    def blocks(self) -> DataFrame:
        return anomalies.block_medians(self.rate_table)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, numbered events of every site, session and run."""
    return Detection(spark, data_dir).events.select(*EVENT_COLUMNS)


def window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = Detection(spark, data_dir).rate_table
    return rt.select(*K, "n", "seq", "event", "live_ms", "span_ms", "win_f")


def window_rates_host_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = Detection(spark, data_dir, host_clock=True).rate_table
    return rt.select(*K, "n", F.col("host_span_ms").alias("span_ms"), F.col("host_win_f").alias("win_f"))


def block_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return Detection(spark, data_dir).blocks().select(
        *K, "block", "first_n", "last_n", "median_f", "exceeded", "status"
    )


def annotated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = anomalies.annotated_events(Detection(spark, data_dir).rate_table)
    return ann.select(
        *K, "n", "block", "slot", "comp_time", "event", "arduino_time", "adc", "sipm", "dead_time", "temp",
        "win_f", "median_f",
    )


def baseline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = Detection(spark, data_dir).rate_table
    return rt.select(*K, "n", "block", "win_f", "baseline_f")


def centre_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rt = Detection(spark, data_dir).rate_table
    return rt.where(F.col("centre_n").isNotNull()).select(*K, "n", "centre_n", "centre_event", "centre_f")


def anomaly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = anomalies.anomaly_hits(Detection(spark, data_dir).rate_table)
    return hits.select(*K, "trigger_n", "centre_n", "centre_event", "direction", "centre_f", "baseline_f")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site's event rate left its baseline: kept triggers per run."""
    kept = Detection(spark, data_dir).kept
    return kept.select(*K, "trigger_n", "centre_event", "direction", "centre_f", "baseline_f")


SNAPSHOT_COLUMNS = [
    *K, "trigger_n", "n", "slot", "comp_time", "event", "arduino_time", "adc", "sipm", "dead_time", "temp",
    "win_f", "median_f",
]


def anomaly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Detection(spark, data_dir)
    return anomalies.anomaly_snapshots(d.rate_table, d.kept).select(*SNAPSHOT_COLUMNS)
