"""Withdrawing a collector's offers and retiring old ones, also when stopped on the way."""

import datetime as dt
import random

import pytest

from vitrine import schemas
from vitrine.operators import gold
from vitrine.operators.cleaning import clean_offers
from vitrine.session import new_work_dir
from vitrine.sources import folders, layers, withdrawal

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    pass


def offers(n=300, days=60):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=rng.randrange(24 * days))
        text = rng.choice([f"R$ {rng.randint(10, 40)},00", "Indisponível", None])
        rows.append((i, rng.choice(["name", ""]), text, rng.choice("ST"), rng.choice(["u", None]), rng.choice(["t", "u", "v", None]), at, at))
    return rows + rows[::9]


def filled(spark, rows):
    path = new_work_dir(spark, "withdrawal-test")
    layers.write_bronze(spark.createDataFrame(rows, schemas.BRONZE), path)
    return path


def stored(df):
    return sorted(map(str, df.collect()))


def stop_after(monkeypatch, moves):
    left, move = [moves], folders.Folder.move

    def stops(folder, source, target):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        move(folder, source, target)

    monkeypatch.setattr(folders.Folder, "move", stops)


SINCE, UNTIL = START + dt.timedelta(days=3, hours=5), START + dt.timedelta(days=9, hours=2)


def withdraw(spark, path, since=SINCE, until=UNTIL):
    withdrawal.withdraw_offers(spark, path, layers.bronze_schema(), "S", since, until)


@pytest.mark.parametrize("moves", [None, 0, 3, 8])
def test_withdrawn_offers_move_whole_and_once(spark, monkeypatch, moves):
    path = filled(spark, offers())
    before = layers.read_bronze(spark, path).collect()
    gone = [r for r in before if r.store == "S" and SINCE <= r.observed_at.astimezone(dt.timezone.utc) < UNTIL]
    if moves is not None:
        stop_after(monkeypatch, moves)
        with pytest.raises(Stopped):
            withdraw(spark, path)
        monkeypatch.undo()
    for _ in range(2):
        withdraw(spark, path)
        assert gone and stored(withdrawal.read_withdrawn(spark, path, layers.bronze_schema())) == sorted(map(str, gone))
        assert stored(layers.read_bronze(spark, path)) == sorted(str(r) for r in before if r not in gone)


def test_both_ends_of_the_span(spark):
    hour = dt.timedelta(hours=1)
    rows = [(i, "n", "R$ 5,00", "S", "u", "t", START + i * hour, START) for i in range(4)]
    path = filled(spark, rows)
    withdraw(spark, path, START + hour, START + 3 * hour)
    assert sorted(r.offer_id for r in layers.read_bronze(spark, path).collect()) == [0, 3]


def test_nothing_to_withdraw(spark):
    path = new_work_dir(spark, "no-bronze")
    withdraw(spark, path)
    assert layers.read_bronze(spark, path).count() == 0


def test_gold_days_without_offers_disappear(spark):
    silver = clean_offers(spark.createDataFrame(offers(), schemas.BRONZE), START)
    path = new_work_dir(spark, "gold")
    layers.replace_gold_days(gold.backfill_gold(silver), path)
    left = gold.backfill_gold(silver.where("store = 'T'"), end=dt.date(2026, 2, 20))
    withdrawal.replace_gold_from(left, path, dt.date(2026, 1, 5))
    assert stored(layers.read_gold(spark, path)) == stored(left)


@pytest.mark.parametrize("moves", [None, 0, 5, 15])
def test_retired_offers_still_count_in_gold(spark, monkeypatch, moves):
    rows = offers()
    early, late = ([r for r in rows if (r[6] < START + dt.timedelta(days=50)) == first] for first in (True, False))
    path = filled(spark, early)
    if moves is not None:
        stop_after(monkeypatch, moves)
        with pytest.raises(Stopped):
            withdrawal.retire_old_bronze(spark, path)
        monkeypatch.undo()
    withdrawal.retire_old_bronze(spark, path)
    layers.write_bronze(spark.createDataFrame(late, schemas.BRONZE), path)
    want = stored(gold.gold_snapshot(clean_offers(spark.createDataFrame(rows, schemas.BRONZE), START)))
    for _ in range(2):
        withdrawal.retire_old_bronze(spark, path)
        bronze, retired = layers.read_bronze(spark, path), withdrawal.read_retired_prices(spark, path)
        last = max(r[6] for r in rows).date()
        assert {r.offer_id for r in bronze.collect()} == {r[0] for r in rows if (last - r[6].date()).days <= 30}
        assert stored(withdrawal.snapshot_with_retired(clean_offers(bronze, START), retired)) == want


def test_bronze_for_a_withdrawal_is_filled_without_a_shuffle(spark, tiny_dir, monkeypatch):
    from vitrine.plans import storage

    dealt, by_time_ranges = [], layers.by_time_ranges
    monkeypatch.setattr(layers, "by_time_ranges", lambda rows: dealt.append(rows) or by_time_ranges(rows))
    assert not storage.withdraw_bad_round(spark, tiny_dir).isEmpty()
    assert len(dealt) == 1, "only silver is dealt out"
