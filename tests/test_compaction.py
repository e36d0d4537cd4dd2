"""Merging bronze files, also when it is stopped on the way."""

import datetime as dt
import glob

import pytest

from vitrine import schemas
from vitrine.session import new_work_dir
from vitrine.sources import compaction, layers

DAY = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    pass


def small_files(spark):
    """A folder with four small files in each of three dates and a fifth in one of them, NULLs, empty text and copies included."""
    path = new_work_dir(spark, "compaction-test")
    for load in range(4):
        rows = [
            (i, [None, "", "name"][i % 3], f"R$ {load},00", "S", [None, ""][i % 2], None, DAY + dt.timedelta(days=i % 3), DAY)
            for i in range(load * 5, load * 5 + 12)
        ]
        layers.write_bronze(spark.createDataFrame(rows, schemas.BRONZE).coalesce(1), path)
    layers.write_bronze(spark.createDataFrame([(99, "late", "x", "S", "u", "t", DAY, DAY)], schemas.BRONZE), path)
    return path


def files(path):
    return sorted(glob.glob(f"{path}/observed_date=*/*.parquet"))


def rows(spark, path):
    return sorted(map(str, layers.read_bronze(spark, path).collect()))


def test_merges_each_date_once_and_keeps_every_row(spark):
    path = small_files(spark)
    before = rows(spark, path)
    assert len(files(path)) > 3
    compaction.compact_bronze(spark, path)
    merged = files(path)
    assert len(merged) == 3 and rows(spark, path) == before
    compaction.compact_bronze(spark, path)
    assert files(path) == merged


def test_large_files_and_single_small_ones_stay(spark):
    path = small_files(spark)
    kept = files(path)
    compaction.compact_bronze(spark, path, target_bytes=10)
    assert files(path) == kept


@pytest.mark.parametrize("step", [0, 1, 5, 12, 13, 15])
def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch, step):
    path = small_files(spark)
    before, left = rows(spark, path), [step]
    move = compaction.Folder.move

    def stops(folder, source, target):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(folder, source, target)

    monkeypatch.setattr(compaction.Folder, "move", stops)
    with pytest.raises(Stopped):
        compaction.compact_bronze(spark, path)
    monkeypatch.undo()
    layers.write_bronze(spark.createDataFrame([(100, "meanwhile", "x", "S", "u", "t", DAY, DAY)], schemas.BRONZE), path)
    compaction.compact_bronze(spark, path)
    after = rows(spark, path)
    assert len(files(path)) == 3
    assert [r for r in after if "meanwhile" not in r] == before and len(after) == len(before) + 1


def test_stopped_while_writing(spark, monkeypatch):
    path = small_files(spark)
    before = rows(spark, path)

    def stops(folder, name):
        raise Stopped

    monkeypatch.setattr(compaction.Folder, "mark", stops)
    with pytest.raises(Stopped):
        compaction.compact_bronze(spark, path)
    monkeypatch.undo()
    assert rows(spark, path) == before
    compaction.compact_bronze(spark, path)
    assert rows(spark, path) == before and len(files(path)) == 3
