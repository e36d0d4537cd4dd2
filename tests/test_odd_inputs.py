"""Inputs that break their declared shape, and empty ones, seen by whole jobs."""

import datetime as dt
import glob

from vitrine import schemas
from vitrine.plans import approx, pricing, storage
from vitrine.session import new_work_dir, shared_root

AT = dt.datetime(2026, 1, 5, 3, 0, tzinfo=dt.timezone.utc)


def test_unreadable_bronze_values_are_quarantined(spark):
    folder = new_work_dir(spark, "test-unreadable")
    rows = [("1", "S", AT), ("one", "S", AT), (None, None, AT), ("4", "S", None), ("5", "S", AT), ("5", "S", AT)]
    stored = spark.createDataFrame(
        [(i, " n ", "R$ 1,00", s, "", "t", at, AT) for i, s, at in rows],
        "offer_id string, product_name string, price_text string, store string, url string, term string, "
        "observed_at timestamp, loaded_at timestamp",
    )
    stored.write.parquet(f"{folder}/bronze_offers.parquet")
    before = set(glob.glob(f"{shared_root(spark)}/vitrine/bronze-quarantine-*"))
    valid = storage.read_bronze_validated(spark, folder)
    assert valid.schema["offer_id"].dataType == schemas.BRONZE["offer_id"].dataType
    assert sorted(r.offer_id for r in valid.collect()) == [1, 5, 5]
    (quarantine,) = set(glob.glob(f"{shared_root(spark)}/vitrine/bronze-quarantine-*")) - before
    reasons = sorted(r.reason for r in spark.read.parquet(quarantine).collect())
    assert reasons == ["null_observed_at", "null_offer_id,null_store", "unreadable_offer_id"]


def test_no_offers_give_no_rows(spark):
    folder = new_work_dir(spark, "test-no-offers")
    spark.createDataFrame([], schemas.BRONZE).write.parquet(f"{folder}/bronze_offers.parquet")
    spark.createDataFrame([], schemas.OWN_PRICES).write.parquet(f"{folder}/own_prices.parquet")
    assert pricing.term_scorecard(spark, folder).collect() == []
    assert pricing.gold_history(spark, folder).collect() == []
    assert approx.approx_gold_snapshot(spark, folder).collect() == []
