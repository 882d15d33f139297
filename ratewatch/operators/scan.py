"""Ordered scans over very long sequences, split into bounded chunks.

A session can hold a large share of all lines, so nothing here partitions a
window by whole session. Rows are hash-partitioned by ``(*keys, chunk)``; each
pass computes prefix values inside its chunk with a window, sums each chunk up
in a small table, turns those sums into per-chunk carries with a window over
the (small) chunk table, and joins the carries back. The join keys equal the
partitioning keys, so the large side is never shuffled again; only the chunk
table moves.

A pass whose output is read twice (its chunk summary and the join back) is
written once with :func:`bucketed`: a table bucketed by the partitioning keys
cuts the lineage like a checkpoint and, unlike a checkpoint under adaptive
execution, keeps its hash partitioning known to the planner. Windows,
aggregates and joins on those keys then read it without a shuffle; only the
small chunk table moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window

from ratewatch.config import checkpoint_dir, fresh_work_path, work_path

# Database of the bucketed work tables; its location is the shared work folder.
WORK_DATABASE = "ratewatch_work"

# Rows of one bucket. A task sorts a whole bucket, with about a kilobyte for each row in all its
# steps together, so the number of buckets grows with the table.
BUCKET_ROWS = 1 << 18

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


def chunk_window(keys: Sequence[str], chunk: str, order: str):
    return Window.partitionBy(*keys, chunk).orderBy(order)


def incl(w):
    """Frame from the first row of the chunk up to and including this row."""
    return w.rowsBetween(UNBOUNDED, CURRENT)


def excl(w):
    """Frame from the first row of the chunk up to the row before this one."""
    return w.rowsBetween(UNBOUNDED, -1)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder.

    The frame is persisted for the duration of the checkpoint, so that writing
    the checkpoint files reads the rows computed by the first job instead of
    computing them a second time.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist(blocking=False)


def bucket_count(df: DataFrame) -> int | None:
    """How many buckets the rows of ``df`` need for at most about BUCKET_ROWS in each; None if they fit one.

    Never fewer than ``spark.sql.shuffle.partitions``. Counting a Parquet table reads no column.
    """
    n = -(-df.count() // BUCKET_ROWS)
    return max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if n > 1 else None


def dealt(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Hash-partition ``df`` like a table with so many buckets; without a number Spark chooses one."""
    return df.repartition(buckets, *keys) if buckets else df.repartition(*keys)


def bucketed(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table bucketed by ``keys`` and read it back.

    The table lives in a fresh folder under the shared work folder
    (``spark.checkpoint.dir``) and is registered in :data:`WORK_DATABASE`, since
    bucketing is table metadata. ``buckets`` defaults to
    ``spark.sql.shuffle.partitions``, so a frame already hash-partitioned by
    ``keys`` writes one file per bucket.
    """
    spark = df.sparkSession
    n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_work_path(spark, "stage")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{work_path(spark, 'catalog')}'")
    name = f"{WORK_DATABASE}.stage_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(n, *keys).option("path", f"{folder}/table").saveAsTable(name)
    return spark.table(name)


def add_carry(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    chunk_aggs: Sequence[Column],
    carry_cols: dict[str, Column] | None = None,
    carry_steps: Sequence[dict[str, Column]] = (),
) -> DataFrame:
    """Join per-chunk carries computed from a summary of each chunk.

    ``chunk_aggs`` summarise each chunk; each dict in ``carry_steps`` adds
    columns to the chunk table (window expressions over ``chunk_order(keys,
    chunk)`` are welcome); the resulting chunk table's non-key columns are
    joined onto every row of its chunk.
    """
    chunks = df.groupBy(*keys, chunk).agg(*chunk_aggs)
    steps = list(carry_steps) + ([carry_cols] if carry_cols else [])
    for step in steps:
        chunks = chunks.withColumns(step)
    return df.join(chunks, [*keys, chunk], "inner")


def chunk_order(keys: Sequence[str], chunk: str):
    """Window over the chunk table of one sequence, in chunk order."""
    return Window.partitionBy(*keys).orderBy(chunk)


def before(w):
    return w.rowsBetween(UNBOUNDED, -1)


def through(w):
    return w.rowsBetween(UNBOUNDED, CURRENT)
