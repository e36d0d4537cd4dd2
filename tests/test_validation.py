"""Strict reading of stored values and of text feeds, and of exported snapshots."""

import datetime as dt
from decimal import Decimal

import pytest

from vitrine import schemas
from vitrine.plans.storage import read_bronze_validated
from vitrine.session import new_work_dir
from vitrine.sources import layers, validation

AT = dt.datetime(2026, 1, 5, 12, 30, 1, 250000)


def test_values_that_change_on_reading_are_set_aside(spark):
    folder = new_work_dir(spark, "validation-test")
    ids = [1.0, 1.5, None, float("nan"), 1e30]
    rows = [(i, "name", "x", "S", "u", "t", "2026-01-05 12:30:01.25", AT) for i in ids]
    stored = "offer_id double, product_name string, price_text string, store string, url string, term string, observed_at string, loaded_at timestamp"
    spark.createDataFrame(rows, stored).write.parquet(f"{folder}/bronze_offers.parquet")
    got = read_bronze_validated(spark, folder).collect()
    assert [(r.offer_id, r.observed_at.replace(tzinfo=None), r.observed_date) for r in got] == [(1, AT, AT.date())]


def text_row(**changed):
    row = {f.name: "text" for f in schemas.BRONZE.fields} | {
        "offer_id": "7", "store": "S", "observed_at": "2026-01-05 10:00:00.000001", "loaded_at": "2026-01-05 11:00:00.000000"
    }
    return tuple((row | changed).values())


def test_a_text_feed_is_split_between_bronze_and_quarantine(spark):
    feed = [
        text_row(),
        text_row(),
        text_row(price_text=None, url="", term=None),
        text_row(offer_id="7x"),
        text_row(offer_id="7.0"),
        text_row(offer_id="99999999999999999999"),
        text_row(offer_id=None, store=None),
        text_row(observed_at="2026-02-30 10:00:00.000000"),
        text_row(loaded_at="ontem", observed_at=None),
    ]
    rows = spark.createDataFrame(feed, ", ".join(f"{f.name} string" for f in schemas.BRONZE.fields))
    bronze, quarantine = new_work_dir(spark, "bronze"), new_work_dir(spark, "quarantine")
    landed = validation.land_text_feed(rows, bronze, quarantine).collect()
    bad = [["offer_id"]] * 3 + [["offer_id", "store"], ["observed_at"], ["observed_at", "loaded_at"]]
    assert sorted(r.bad_columns for r in landed) == sorted([[], [], []] + bad)
    assert sorted(r.bad_columns for r in spark.read.parquet(quarantine).collect()) == sorted(bad)
    stored = layers.read_bronze(spark, bronze).collect()
    assert [r.offer_id for r in stored] == [7, 7, 7]
    assert {(r.price_text, r.url, r.term) for r in stored} == {("text",) * 3, (None, "", None)}


OFFER = '{"produto": "p", "preco_atual": 10, "loja": "S", "link": null, "timestamp": "2026-01-05 10:00:00"}'


def test_archive_offers_join_silver_once_and_come_after_bronze(spark):
    from vitrine.operators.gold import backfill_gold

    path = new_work_dir(spark, "silver")
    at = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)
    bronze = [(5, "n", "R$ 10,00", "bronze", "u", "t", at, at)]
    layers.refresh_silver(spark.createDataFrame(bronze, schemas.BRONZE), path, at)

    def body(*offers):
        return str([{"produto": "p", "preco_atual": p, "loja": s, "link": "l", "timestamp": t} for p, s, t in offers]).replace("'", '"')

    first, later = "2026-01-05 09:00:00", "2026-01-06 09:00:00"
    files = [
        ("b.json", "t", body((10, "tie", first), (0, "zero", first), (9, "b0", later))),
        ("a.json", "t", body((11, "a0", later), (9, "a1", later), (9, "a2", later))),
        ("c.json", "only here", body((7, "c", first), (7, "bad time", "05/01/2026"))),
        ("d.json", None, body((1, "no term", first))),
    ]
    archive = spark.createDataFrame(files, schemas.JSON_SNAPSHOTS)
    layers.import_archive(archive.limit(1), path, at)
    for _ in range(2):
        layers.import_archive(archive, path, at)
    offers = layers.read_silver_with_archive(spark, path)
    assert offers.count() == 7
    gold = backfill_gold(offers, tie=layers.ARCHIVE_LAST).orderBy("term", "snapshot_date").collect()
    day = dt.date(2026, 1, 5)
    assert [(r.term, (r.snapshot_date - day).days, r.cheapest_store, r.min_price, r.offer_count) for r in gold] == [
        ("only here", 0, "c", Decimal("7.00"), 1),
        ("only here", 1, "c", Decimal("7.00"), 1),
        ("t", 0, "bronze", Decimal("10.00"), 2),
        ("t", 1, "a1", Decimal("9.00"), 6),
    ]
