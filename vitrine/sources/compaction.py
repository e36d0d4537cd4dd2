"""Merging the small files of a bronze folder, date by date."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitrine.sources.folders import MERGED, Folder, finish_stopped_runs, new_run, replace_files
from vitrine.sources.layers import bronze_schema

TARGET_BYTES = 128 * 2**20


def compact_bronze(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge files until no observation date holds two that are each smaller than half of ``target_bytes``.

    Rows stay as they are, copies included. Dates that need no merging keep
    their files, and files that others append meanwhile are left for the next
    run. Only one run may be at work on a folder at a time.
    """
    folder = Folder(spark, path)
    finish_stopped_runs(folder)
    while small := _small_files(folder, target_bytes / 2):
        run = new_run()
        _write_merged(folder, run, small, target_bytes)
        replace_files(folder, run, [(date, name) for date, files in small.items() for name, _ in files])


def _small_files(folder: Folder, limit: float) -> dict[str, list[tuple[str, int]]]:
    """(name, size) of the files below ``limit`` for each date that has two or more of them."""
    dates = defaultdict(list)
    for date, name, size in folder.files("observed_date=*/*.parquet"):
        if size < limit:
            dates[date].append((name, size))
    return {date: files for date, files in dates.items() if len(files) > 1}


def _write_merged(folder: Folder, run: str, small: dict[str, list[tuple[str, int]]], target_bytes: int) -> None:
    """Write the rows of the ``small`` files to the run's folder."""
    spark = folder.spark
    parts = [(date, max(1, sum(size for _, size in files) // target_bytes)) for date, files in small.items()]
    parts_of = spark.createDataFrame(parts, "date string, parts long")
    names = [f"{folder.path}/{date}/{name}" for date, files in small.items() for name, _ in files]
    rows = spark.read.schema(bronze_schema()).option("basePath", folder.path).parquet(*names)
    date = F.concat(F.lit("observed_date="), F.coalesce(F.col("observed_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    dealt = rows.join(F.broadcast(parts_of), date == F.col("date")).withColumn("part", F.pmod(F.xxhash64(*rows.columns), "parts"))
    (
        dealt.repartition("observed_date", "part")
        .sortWithinPartitions("observed_date", "observed_at", "offer_id")
        .select(*rows.columns)
        .write.partitionBy("observed_date")
        .parquet(f"{folder.path}/{run}/{MERGED}")
    )
