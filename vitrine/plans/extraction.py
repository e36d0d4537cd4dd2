"""Jobs that extract offers from captured cards and plan the next collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import extraction, gold
from vitrine.plans.common import silver_of
from vitrine.sources.tables import Inputs


def _cards_and_stores(spark: SparkSession, data_dir: str):
    inputs = Inputs(spark, data_dir)
    return inputs.cards(), inputs.stores()


def price_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every currency token of every card with its loose value."""
    return extraction.price_candidates(Inputs(spark, data_dir).cards())


def offers_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of 'lines' stores."""
    return extraction.offers_from(*_cards_and_stores(spark, data_dir), "lines")


def offers_from_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate offers of 'anchors' stores before link deduplication and the cap."""
    return extraction.offers_from(*_cards_and_stores(spark, data_dir), "anchors")


def offers_from_price_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of 'price_element' stores."""
    return extraction.offers_from(*_cards_and_stores(spark, data_dir), "price_element")


def offers_from_min_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of 'min_token' stores."""
    return extraction.offers_from(*_cards_and_stores(spark, data_dir), "min_token")


def dedupe_offer_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """'anchors' offers, first per link within a fetch."""
    return extraction.dedupe_offer_urls(*_cards_and_stores(spark, data_dir))


def cap_offers_per_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 'anchors' offers: deduplicated links, capped per fetch."""
    return extraction.cap_offers_per_fetch(*_cards_and_stores(spark, data_dir))


def collect_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of all enabled stores, each card routed to its store's extractor."""
    return extraction.collect_offers(*_cards_and_stores(spark, data_dir))


def plan_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked term with every enabled store and its search URL."""
    terms = gold.tracked_terms(gold.gold_snapshot(silver_of(spark, data_dir)))
    return extraction.plan_fetches(terms, Inputs(spark, data_dir).stores())


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each planned term and store produced offers."""
    cards, stores = _cards_and_stores(spark, data_dir)
    terms = gold.tracked_terms(gold.gold_snapshot(silver_of(spark, data_dir)))
    plan = extraction.plan_fetches(terms, stores)
    return extraction.fetch_coverage(plan, cards, extraction.collect_offers(cards, stores))
