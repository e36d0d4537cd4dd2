"""The accessory classifier's held-out accuracy and the forecast's line fit."""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import classifier, forecast
from vitrine.operators.gold import filter_median_band
from vitrine.operators.market import latest_verdicts
from vitrine.plans.common import silver_of
from vitrine.sources.tables import Inputs


def test_classifier_beats_the_band_on_held_out_reviews(spark, small_dir):
    silver = silver_of(spark, small_dir)
    reviews = Inputs(spark, small_dir).reviews()
    held_out = F.col("offer_id") % 5 == 0
    model = classifier.train_accessory_classifier(silver, reviews, ~held_out)
    predicted = classifier.classify_offers(model, silver)
    assert predicted.count() == silver.where("term IS NOT NULL").count()
    assert predicted.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    band = filter_median_band(silver).select("offer_id", F.lit(True).alias("in_band"))
    truth = latest_verdicts(reviews).withColumnRenamed("verdict", "truth")
    scored_reviews = predicted.join(truth, "offer_id").where(held_out).join(band, "offer_id", "left")
    baseline = F.when(F.col("in_band").isNotNull(), "product").otherwise("accessory")
    scores = scored_reviews.agg(
        F.avg((F.col("verdict") == F.col("truth")).cast("double")).alias("model"),
        F.avg((baseline == F.col("truth")).cast("double")).alias("band"),
    ).first()
    assert scores.model >= 0.90
    assert scores.model > scores.band


def test_forecast_follows_the_least_squares_line(spark):
    prices = [100.0, 98.0, 97.5, 95.0, 94.0]
    gold = spark.createDataFrame(
        [("t", dt.date(2026, 1, 1 + i), Decimal(str(p))) for i, p in enumerate(prices)]
        + [("flat", dt.date(2026, 1, 1), Decimal("10.00"))],
        "term string, snapshot_date date, min_price decimal(18,2)",
    )
    got = {(r.term, r.horizon_days): r for r in forecast.min_price_forecast(gold, horizon_days=3).collect()}
    slope, intercept = np.polyfit(np.arange(-4, 1), prices, 1)
    for h in (1, 2, 3):
        assert float(got[("t", h)].predicted_min_price) == round(intercept + slope * h, 2)
        assert got[("t", h)].forecast_date == dt.date(2026, 1, 5 + h)
    assert got[("flat", 1)].predicted_min_price == Decimal("10.00")


def test_features_are_found_without_shuffling_names(spark):
    offers = [(i, f"mouse {i}", Decimal(10 + i), "S", "t") for i in range(5)]
    silver = spark.createDataFrame(offers, "offer_id long, product_name string, price decimal(18,2), store string, term string")
    features = classifier.offer_features(silver)
    assert features.count() == 5
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
