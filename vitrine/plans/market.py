"""Jobs behind the market analysis views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import discounts, gold, market, matching, movements
from vitrine.plans.common import saved_silver_of, silver_of
from vitrine.session import saved
from vitrine.sources.tables import Inputs


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned offers inside the display range (100 to 20000 inclusive)."""
    return market.filter_price_range(silver_of(spark, data_dir)).drop("processed_at")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned offers of each term's newest round."""
    return market.latest_snapshot(silver_of(spark, data_dir)).drop("processed_at")


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: best price and store, latest-round mean with outliers, their gap, sample size."""
    silver = silver_of(spark, data_dir)
    return market.market_kpis(gold.gold_snapshot(silver), silver)


def store_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest in-range price per term and store in the term's newest round."""
    return market.store_min_price(silver_of(spark, data_dir))


def store_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per term and store over all history, cheapest first."""
    return market.store_avg_price(silver_of(spark, data_dir))


def price_dispersion_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of in-range prices per term and store."""
    rows = gold.termed(market.filter_price_range(silver_of(spark, data_dir)))
    return market.price_dispersion(rows, ["term", "store"])


def price_dispersion_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of all cleaned prices per term."""
    return market.price_dispersion(gold.termed(silver_of(spark, data_dir)), ["term"])


def offers_by_price(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Cleaned offers of the chosen terms (default all), cheapest first."""
    return market.offers_by_price(silver_of(spark, data_dir), terms)


def recent_offers(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The newest 100 cleaned offers over all terms."""
    return market.recent_offers(silver_of(spark, data_dir), n)


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-range offer as a time-ordered point per term and store."""
    return market.price_series(silver_of(spark, data_dir))


def cheapest_offers_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per term, the five cheapest credible offers of the newest round."""
    columns = ["offer_id", "product_name", "price", "store", "url", "term", "observed_at"]
    return market.cheapest_offers_topk(saved_silver_of(spark, data_dir, *columns), k)


def store_daily_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest in-range price and offer count per term and store."""
    return market.store_daily_min(silver_of(spark, data_dir))


def store_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, in-band prices relative to each term's median."""
    return market.store_price_index(silver_of(spark, data_dir))


def review_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review verdict, how many reviewed offers the median band keeps and drops."""
    return market.review_band_audit(Inputs(spark, data_dir).reviews(), silver_of(spark, data_dir))


def stale_terms(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Active watched terms without a cleaned offer in the last seven days, or never."""
    return market.stale_terms(Inputs(spark, data_dir).search_terms(), silver_of(spark, data_dir), as_of, days)


def term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term texts that differ only in case or white space."""
    inputs = Inputs(spark, data_dir)
    return market.term_variants(inputs.search_terms(), inputs.bronze())


def cheaper_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that other stores sell under nearly the same name, with the cheapest of these."""
    return matching.cheaper_elsewhere(gold.filter_median_band(silver_of(spark, data_dir)))


def audit_discount_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers advertised as reduced, and whether they are below their link's lowest price of the last 30 days."""
    return discounts.audit_discount_claims(Inputs(spark, data_dir).bronze())


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's weekly price index over listings seen in both weeks."""
    columns = ["offer_id", "term", "store", "url", "price", "observed_at"]
    return movements.matched_price_index(gold.filter_median_band(saved_silver_of(spark, data_dir, *columns)))


def price_cut_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each store answers the price cuts of each other store within three days."""
    return movements.price_cut_followers(saved(store_daily_min(spark, data_dir), "daily-minimums"))
