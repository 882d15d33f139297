"""Readers for the landed tables, always with a declared schema.

A data folder holds one Parquet table per name: ``detector_lines``,
``sessions``, ``site_configs`` and ``archive_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratewatch.params import DEFAULTS

DETECTOR_LINES = StructType(
    [
        StructField("site_id", StringType()),
        StructField("session_id", StringType()),
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("line", BinaryType()),
        StructField("landed_ts", TimestampType()),
    ]
)

SESSIONS = StructType(
    [
        StructField("site_id", StringType()),
        StructField("session_id", StringType()),
        StructField("started_ts", TimestampType()),
        StructField("tz", StringType()),
        StructField("version", StringType()),
        StructField("buff_size", IntegerType()),
        StructField("window_size", IntegerType()),
        StructField("anomaly_threshold", DoubleType()),
        StructField("max_median_frequency", DoubleType()),
        StructField("save_all", BooleanType()),
        StructField("start_string", StringType()),
        StructField("header_lines", IntegerType()),
    ]
)

SITE_CONFIGS = StructType(
    [
        StructField("config_id", LongType()),
        StructField("submitted_ts", TimestampType()),
        StructField("doc", StringType()),
    ]
)

ARCHIVE_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_ts", TimestampType()),
        StructField("length", LongType()),
        StructField("content", StringType()),
    ]
)

SCHEMAS = {
    "detector_lines": DETECTOR_LINES,
    "sessions": SESSIONS,
    "site_configs": SITE_CONFIGS,
    "archive_files": ARCHIVE_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def detector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_lines")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct session rows; the table may hold exact copies."""
    return read_table(spark, data_dir, "sessions").dropDuplicates(["site_id", "session_id"])


def session_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session acquisition settings keyed by (site_id, session_id).

    ``marker`` is the start string when it is non-empty, else NULL; ``B``, ``W``,
    ``T``, ``M`` are the block size, rate window, threshold and median ceiling.
    """
    s = sessions(spark, data_dir)
    return s.select(
        "site_id",
        "session_id",
        F.when(F.length("start_string") > 0, F.col("start_string")).alias("marker"),
        F.coalesce("header_lines", F.lit(0)).alias("header_lines"),
        F.col("buff_size").alias("B"),
        F.col("window_size").alias("W"),
        F.col("anomaly_threshold").alias("T"),
        F.col("max_median_frequency").alias("M"),
        F.coalesce("save_all", F.lit(True)).alias("save_all"),
        "version",
    )


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill the parameters of sessions that have no settings row."""
    return df.withColumns(
        {
            "header_lines": F.coalesce("header_lines", F.lit(0)),
            "B": F.coalesce("B", F.lit(DEFAULTS.buff_size)),
            "W": F.coalesce("W", F.lit(DEFAULTS.window_size)),
            "T": F.coalesce("T", F.lit(DEFAULTS.anomaly_threshold)),
            "M": F.coalesce("M", F.lit(DEFAULTS.max_median_frequency)),
            "save_all": F.coalesce("save_all", F.lit(DEFAULTS.save_all)),
        }
    )
