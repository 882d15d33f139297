"""Buffer files of a real folder tree, whatever their names.

Spark's own readers skip names that begin with '_' or '.', which saved files may have,
so the executors list the folders themselves, one level of the tree at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.work import WorkTables


def _open(path: str):
    """The file system of a path, and the path on it."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        for folder in batch["path"]:
            system, local = _open(folder)
            found = system.get_file_info(fs.FileSelector(local))
            is_folder = pd.Series([f.type == fs.FileType.Directory for f in found], dtype=bool)
            yield pd.DataFrame({"path": pd.Series([f"{folder}/{f.base_name}" for f in found], dtype=str), "folder": is_folder})


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            system, local = _open(path)
            with system.open_input_stream(local) as file:
                yield pd.DataFrame({"path": [path], "content": [file.read().decode("utf-8", errors="replace")]})


# Executors receive these functions by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_tree(spark: SparkSession, root: str, work: WorkTables) -> DataFrame:
    """(path, content) of every file below ``root`` whose name ends in 'csv'; paths begin below the root.

    Each file is one block or snapshot, so its text is one row.
    """
    root = root.rstrip("/")
    folders = spark.createDataFrame([(root,)], "path string")
    files, level = folders.where("false"), 0
    while folders.limit(1).count():
        found = work.write(folders.repartition("path").mapInPandas(_entries, "path string, folder boolean"), f"level{level}")
        files = files.unionByName(found.where("NOT folder AND endswith(path, 'csv')").select("path"))
        folders, level = found.where("folder").select("path"), level + 1
    read = files.repartition("path").mapInPandas(_contents, "path string, content string")
    return read.withColumn("path", F.substring("path", len(root) + 1, 1 << 30))
