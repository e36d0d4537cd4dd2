"""Jobs that summarise cleaned offers per term and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import gold
from vitrine.plans.common import latest_day, latest_snapshot_of, saved_silver_of, silver_of


def term_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per search term over all cleaned offers."""
    return gold.term_median(silver_of(spark, data_dir))


def filter_median_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned offers inside their term's median band, with the median."""
    columns = ["offer_id", "price", "store", "term", "observed_at"]
    return gold.filter_median_band(saved_silver_of(spark, data_dir, *columns)).select(*columns, "median")


def term_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, half-up mean, max and count of in-band prices per term."""
    hist = gold.with_exact_median(gold.price_histogram(gold.termed(silver_of(spark, data_dir)), ["term"]), ["term"])
    return gold.summarize_band(hist, ["term"]).select("term", "min_price", "avg_price", "max_price", "offer_count")


def cheapest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store of the lowest in-band price per term, ties to the earliest offer."""
    rows = gold.termed(silver_of(spark, data_dir))
    hist = gold.with_exact_median(gold.price_histogram(rows, ["term"]), ["term"])
    return gold.summarize_band(hist, ["term"]).select(
        "term", "cheapest_store", "min_price", F.col("cheapest_offer_id").alias("offer_id")
    )


def gold_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The flagship daily summary per term over all history up to ``as_of`` (default: latest date)."""
    return gold.gold_snapshot(silver_of(spark, data_dir), as_of or latest_day(spark, data_dir))


def backfill_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold history one refresh per day would have left, for every day of the data."""
    return gold.backfill_gold(silver_of(spark, data_dir))


def latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest gold row per term.

    Gold is cumulative and a daily history covers every day up to the latest,
    so each term's newest row is its row in the snapshot at the latest date;
    only that day is summarised.
    """
    return latest_snapshot_of(spark, data_dir)


def tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms gold tracks, which the scheduled refresh collects again."""
    return gold.tracked_terms(latest_snapshot_of(spark, data_dir))


def min_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each term's best price from the previous snapshot."""
    return gold.min_price_change(gold.backfill_gold(silver_of(spark, data_dir)))


def buy_box_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, days and share of days each store was cheapest."""
    return gold.buy_box_share(gold.backfill_gold(silver_of(spark, data_dir)))
