"""Jobs that group listings, classify offers and forecast prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import classifier, forecast, gold, listings
from vitrine.operators.cleaning import priced_sightings
from vitrine.plans.common import saved_silver_of, silver_of
from vitrine.sources.tables import Inputs

# Reviews of offers whose id is divisible by this are held out of training.
HOLDOUT_MODULUS = 5


def listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of the same listing within a term, grouped across rounds."""
    return listings.listing_groups(priced_sightings(Inputs(spark, data_dir).bronze()))


def accessory_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted verdict and probability for every cleaned offer with a term.

    Trained on the latest review of each reviewed offer, except offers whose
    id is divisible by five, which are kept to measure accuracy.
    """
    silver = saved_silver_of(spark, data_dir, "offer_id", "product_name", "price", "store", "term")
    model = classifier.train_accessory_classifier(
        silver, Inputs(spark, data_dir).reviews(), F.col("offer_id") % HOLDOUT_MODULUS != 0
    )
    return classifier.classify_offers(model, silver)


def min_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's best price projected a week ahead from its recent gold history."""
    return forecast.min_price_forecast(gold.backfill_gold(silver_of(spark, data_dir)))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest price, sightings and stores of every listing group."""
    sightings = priced_sightings(Inputs(spark, data_dir).bronze())
    return listings.listing_price_history(sightings, listings.listing_groups(sightings))
