"""Jobs that compare the user's own price with the market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import gold, pricing
from vitrine.plans.common import latest_day, latest_snapshot_of, silver_of
from vitrine.session import saved
from vitrine.sources.tables import Inputs


def _gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.backfill_gold(silver_of(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.current_own_prices(Inputs(spark, data_dir).own_prices())


def _priced_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's latest gold row with its own price carried forward.

    The latest gold rows equal the snapshot at the latest date, so only that
    day is summarised; the as-of lookup then runs over those rows.
    """
    latest = latest_snapshot_of(spark, data_dir)
    return pricing.attach_own_price(latest, _ledger(spark, data_dir))


def current_own_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own-price ledger resolved per term and day: the last write wins."""
    return _ledger(spark, data_dir)


def attach_own_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold row with the own price in force that day (carried forward)."""
    return pricing.attach_own_price(_gold_history(spark, data_dir), _ledger(spark, data_dir))


def attach_own_price_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold row with only the own price entered for that same day."""
    return pricing.attach_own_price_same_day(_gold_history(spark, data_dir), _ledger(spark, data_dir))


def simulate_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own price of every term and day, had every repricing alert been followed."""
    return pricing.simulate_repricing(_gold_history(spark, data_dir), _ledger(spark, data_dir))


def gold_history(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Gold rows with the own price, oldest first, for the chosen terms (default all).

    Only the offers of these terms are summarised, up to the latest day of all offers.
    """
    silver, ledger = silver_of(spark, data_dir), _ledger(spark, data_dir)
    if terms is not None:
        silver, ledger = (rows.where(rows.term.isin(list(terms))) for rows in (silver, ledger))
    history = gold.backfill_gold(silver, latest_day(spark, data_dir))
    return pricing.attach_own_price(history, ledger).orderBy("snapshot_date", "term")


def competitiveness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's own price rated against the market's best price."""
    return pricing.competitiveness_matrix(_priced_latest(spark, data_dir))


def margin_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own price as a cost, and the margin left at the market's best price."""
    return pricing.margin_health(_priced_latest(spark, data_dir))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repricing alerts from each term's latest gold row."""
    return pricing.price_alerts(_priced_latest(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable message per repricing alert."""
    return pricing.alert_messages(pricing.price_alerts(_priced_latest(spark, data_dir)))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts a daily run would have raised on every day of the history."""
    priced = pricing.attach_own_price(_gold_history(spark, data_dir), _ledger(spark, data_dir))
    return pricing.alerts_on_rows(priced)


def term_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per term: best price, change, gold mean, store, own cost and margin status.

    Of the gold history, only the latest day and the day before are kept: it
    has a row for every day since a term's first sighting, so the previous
    snapshot of a term seen before the latest day is the day before.
    """
    day = latest_day(spark, data_dir)
    history = gold.backfill_gold(silver_of(spark, data_dir), day)
    two_days = saved(history.where(F.col("snapshot_date") >= F.lit(day - dt.timedelta(days=1))), "latest-gold")
    latest = two_days.where(F.col("snapshot_date") == F.lit(day))
    priced = pricing.attach_own_price(latest, _ledger(spark, data_dir))
    return pricing.term_scorecard(priced, gold.min_price_change(two_days), pricing.margin_health(priced))
