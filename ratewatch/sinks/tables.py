"""Table sinks: idempotent partitioned writes, staged rewrites and anti-join appends.

Tables live under a caller-given path, or under the shared work folder
(``spark.checkpoint.dir``) when none is given.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewatch import config


def default_target(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable table path per job and input folder, so reruns find their table."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return config.work_path(spark, "tables", name, tag)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without rows
            return None
        raise


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with the given columns; zero rows when nothing has been written."""
    table = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table.select(*schema.names)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows of each table partition together, so that a write makes few files.

    Adaptive execution splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], covered: DataFrame) -> None:
    """Write ``df``, replacing the partitions that it holds (reruns never duplicate).

    ``covered`` names the partitions that ``df`` was computed for. One that exists
    but has no rows any more is replaced too: it keeps a row without values, which
    ``read_partitions`` leaves out.
    """
    existing = read_table(df.sparkSession, path, df.schema)
    if existing is not None:
        held = existing.select(*partition_by).distinct().join(covered, partition_by, "left_semi")
        df = df.unionByName(held, allowMissingColumns=True)
    (
        gathered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType, filled: str) -> DataFrame:
    """The table that ``replace_partitions`` wrote; every real row has a value in column ``filled``."""
    return read_rows(spark, path, schema).where(F.col(filled).isNotNull())


COMMITS = "_log/commits"


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the batches that ``append_new`` completed at ``path``."""
    commits = read_rows(spark, f"{path}/{COMMITS}", StructType().add("batch", "string"))
    rows = read_rows(spark, path, StructType([*schema.fields]).add("batch", "string"))
    return rows.join(commits, "batch", "left_semi").select(*schema.names)


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str], schema: StructType) -> None:
    """Append the rows whose ``keys`` are not yet in the table at ``path``, as one batch.

    The batch counts once its name is in the commit log. One that was cut off
    before stays unread, and the next call appends its rows again.
    """
    spark = df.sparkSession
    batch = str(uuid.uuid4())
    new = df.join(read_committed(spark, path, schema).select(*keys).distinct(), keys, "left_anti")
    gathered(new, partition_by).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch", *partition_by).parquet(path)
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")


VERSIONS = StructType().add("batch", "string").add("version", "long")


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The latest complete rows that ``write_version`` stored at ``path``, None if there are none yet."""
    latest = read_rows(spark, f"{path}/_log/versions", VERSIONS).agg(F.max(F.struct("version", "batch")).alias("v")).first().v
    return None if latest is None else spark.read.schema(schema).parquet(f"{path}/{latest.batch}")


def write_version(df: DataFrame, path: str) -> None:
    """Replace all rows of the table at ``path``. Readers keep the old ones until the new ones are complete."""
    batch = str(uuid.uuid4())
    df.write.parquet(f"{path}/{batch}")
    _log_version(df.sparkSession, path, batch)


def _log_version(spark: SparkSession, path: str, batch: str) -> None:
    last = read_rows(spark, f"{path}/_log/versions", VERSIONS).agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(batch, last + 1)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/_log/versions")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back, so that its source may be overwritten."""
    path = config.fresh_work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
