"""Intermediate tables of one job, in the shared work folder.

A written table cuts the lineage: when an executor is lost, only the work after
the last table runs again. The job that made the tables removes them once its
result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.config import fresh_work_path


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a table that the calling job wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class WorkTables:
    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = fresh_work_path(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this job and return its reader."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this job wrote and no longer reads."""
        for name in names:
            if name in self._written:
                remove_table(self.spark, f"{self.folder}/{name}")
                self._written.discard(name)

    def close(self) -> None:
        """Remove all tables of this job, once its results are written elsewhere."""
        self.drop(*tuple(self._written))

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the job's result, remove all its other tables, and return the result's reader."""
        others = tuple(self._written)
        result = self.write(df, "result")
        self.drop(*others)
        return result
