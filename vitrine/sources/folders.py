"""Replacing files of a partitioned folder by others, so that a stop midway loses and doubles nothing.

Files are never deleted, only renamed. A run writes its new files to a hidden
folder of its own and lists the files they replace. Then the replaced files move
into the run's folder, and the new ones take their place. A run that was stopped
after its list was written is finished by the next; one stopped before has changed
nothing. Only one run may be at work on a folder at a time. Replaced files stay in
``_merge-*/replaced`` until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Where new files of a run go: into the folder itself, or into a hidden part of it.
MERGED = "merged"
WITHDRAWN = "_withdrawn"
RETIRED = "_retired"


class Folder:
    """The files of a partitioned folder, in any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def files(self, pattern: str) -> list[tuple[str, str, int]]:
        """(name of the folder, name, size) of the files that match ``pattern``."""
        found = self._fs.globStatus(self._new_path(f"{self.path}/{pattern}")) or []
        return sorted((f.getPath().getParent().getName(), f.getPath().getName(), f.getLen()) for f in found)

    def mark(self, name: str) -> None:
        """Create an empty file."""
        self._fs.create(self._new_path(f"{self.path}/{name}")).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file; one that has been moved already is left alone."""
        old, new = (self._new_path(f"{self.path}/{name}") for name in (source, target))
        if self._fs.exists(old):
            self._fs.mkdirs(new.getParent())
            if not self._fs.rename(old, new):
                raise OSError(f"can't rename {old} to {new}")


def new_run() -> str:
    """Name of the folder of a new run, which writes its files to ``MERGED`` or a hidden part in it."""
    return f"_merge-{uuid.uuid4().hex}"


def replace_files(folder: Folder, run: str, replaced: list[tuple[str, str]]) -> None:
    """Let the files that ``run`` has written take the place of ``replaced``, (partition, name) each."""
    listed = folder.spark.createDataFrame(replaced, "date string, name string")
    listed.coalesce(1).write.parquet(f"{folder.path}/{run}/listed")
    # Comes last: a run without this file has moved nothing and is ignored.
    folder.mark(f"{run}/_LISTED")
    _finish(folder, run)


def finish_stopped_runs(folder: Folder) -> None:
    """Finish what a stopped run began."""
    done = {run for run, _, _ in folder.files("_merge-*/_DONE")}
    for run, _, _ in folder.files("_merge-*/_LISTED"):
        if run not in done:
            _finish(folder, run)


def _finish(folder: Folder, run: str) -> None:
    """Move the files of a run; may be repeated at any point."""
    for part, name in folder.spark.read.parquet(f"{folder.path}/{run}/listed").collect():
        folder.move(f"{part}/{name}", f"{run}/replaced/{part}/{name}")
    for place, target in ((MERGED, ""), (WITHDRAWN, f"{WITHDRAWN}/"), (RETIRED, f"{RETIRED}/")):
        for part, name, _ in folder.files(f"{run}/{place}/*/*.parquet"):
            folder.move(f"{run}/{place}/{part}/{name}", f"{target}{part}/{name}")
    folder.mark(f"{run}/_DONE")
