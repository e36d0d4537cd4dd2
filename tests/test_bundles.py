"""Jobs without a reference statement, checked against the jobs they are built from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators import cleaning, extraction, pages
from vitrine.plans import market, refresh
from vitrine.plans import pages as page_jobs
from vitrine.sources.tables import Inputs


def test_conform_columns_maps_legacy_names(spark):
    df = spark.createDataFrame(
        [("Nome", 10.0, "Loja", None, "2026-01-05 03:00:00", "x")],
        "produto string, preco_atual double, loja string, link string, timestamp string, extra string",
    )
    got = cleaning.conform_columns(df)
    assert got.columns == ["product_name", "price", "store", "url", "observed_at", "extra"]
    with pytest.raises(ValueError):
        cleaning.conform_columns(df.drop("timestamp"))


def test_market_bundle_agrees_with_the_views(spark, tiny_dir):
    bundle = {r.term: r for r in refresh.market_analysis_bundle(spark, tiny_dir).collect()}
    kpis = {r.term: r for r in market.market_kpis(spark, tiny_dir).collect()}
    spread = {r.term: r for r in market.price_dispersion_by_term(spark, tiny_dir).collect()}
    assert set(bundle) == set(kpis)
    for term, row in bundle.items():
        k = kpis[term]
        assert (row.best_price, row.best_store, row.market_mean, row.gap, row.sample) == (
            k.best_price, k.best_store, k.market_mean, k.gap, k.sample
        )
        assert (row.q1, row.q2, row.q3, row.outliers) == (spread[term].q1, spread[term].q2, spread[term].q3,
                                                          spread[term].outliers)


def test_pages_to_bronze_appends_the_page_offers(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    run_ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    appended = page_jobs.pages_to_bronze(spark, tiny_dir, run_ts)
    offers = extraction.collect_offers(pages.split_page_cards(inputs.pages(), inputs.stores()), inputs.stores())
    assert appended.count() == offers.count()
    ids = [r.offer_id for r in appended.select("offer_id").collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > inputs.bronze().agg(F.max("offer_id")).first()[0]
    assert appended.where(F.col("loaded_at") != F.lit(run_ts)).count() == 0
