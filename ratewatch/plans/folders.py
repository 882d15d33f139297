"""Loading of saved buffer files from a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch import config
from ratewatch.plans import archive
from ratewatch.sources.folders import read_tree
from ratewatch.work import WorkTables


class FolderConflict(ValueError):
    """Files of one folder disagree in site, block size, window or threshold."""


def load_buffer_folders(spark: SparkSession, root: str, refused: str | None = None, strict: bool = False) -> DataFrame:
    """The events of all buffer files below ``root``, without folders whose files disagree in their metadata.

    A folder is .../site/session/kind. The refused ones are written to the table at
    ``refused``, if given; ``strict`` raises :class:`FolderConflict` instead.
    """
    config.prepare(spark)
    work = WorkTables(spark, "buffer_folders")
    files = archive.with_path_parts(work.write(read_tree(spark, root, work), "files"))
    conflicts = work.write(archive.metadata_conflicts(archive.metadata_of(files)), "conflicts")
    if strict and (first := conflicts.orderBy(*archive.FOLDER).first()):
        raise FolderConflict(f"{conflicts.count()} folders, first {first.site_id}/{first.session_id}/{first.kind}")
    if refused is not None:
        conflicts.write.mode("overwrite").parquet(refused)
    events = archive.events_of(files).join(conflicts, archive.FOLDER, "left_anti")
    return work.finish(events.select("path", "row_no", *[c for c in archive.EVENT_COLUMNS if c not in ("path", "row_no")]))
