"""Readers for landed text files: raw detector line files and buffer CSV folders.

Plain text has no line numbers, so ``read_text_lines`` numbers each file's
lines from its splits: rows of a split come in file order, the split's start
offset orders the splits, and a per-split count gives each split its carry.
No task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewatch.operators import scan


def read_text_lines(spark: SparkSession, path: str, site_id: str | None = None, session_id: str | None = None) -> DataFrame:
    """Landed detector text files as the line envelope.

    Columns: site_id, session_id, seq (1-based line number within its file),
    arrival_ts (NULL: plain text has none), line (bytes), landed_ts (file
    modification time), file_path. Site and session default to the file's
    two parent folders (``.../<site_id>/<session_id>/<file>``).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_ts"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    keys = ["file_path"]
    raw = raw.repartition(*keys, "block_start")
    w = Window.partitionBy(*keys, "block_start").orderBy("row_id")
    lines = raw.withColumn("l_no", F.row_number().over(w))
    co = scan.chunk_order(keys, "block_start")
    lines = scan.add_carry(
        lines, keys, "block_start", [F.count(F.lit(1)).alias("c_n")],
        {"off": F.coalesce(F.sum("c_n").over(scan.before(co)), F.lit(0))},
    )
    parts = F.split("file_path", "/")
    site = F.lit(site_id) if site_id is not None else F.element_at(parts, -3)
    session = F.lit(session_id) if session_id is not None else F.element_at(parts, -2)
    return lines.select(
        site.alias("site_id"),
        session.alias("session_id"),
        (F.col("off") + F.col("l_no")).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.encode(F.regexp_replace("text", "\r$", ""), "UTF-8").alias("line"),
        "landed_ts",
        "file_path",
    )


def read_buffer_files(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Buffer CSV files under ``root/<site>/<session>/<all|anomaly>/`` as (path, modified_ts, length, content).

    Sessions without the requested kind are simply absent from the glob; only
    names ending in 'csv' are read. Each file is one block or snapshot, so a
    file's whole text is one row.
    """
    pattern = f"{root.rstrip('/')}/*/*/{kind or '*'}"
    files = (
        spark.read.option("pathGlobFilter", "*csv")
        .text(pattern, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_ts"),
            F.col("_metadata.file_size").alias("length"),
            F.col("value").alias("content"),
        )
    )
    return files
