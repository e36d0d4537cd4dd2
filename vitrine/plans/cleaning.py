"""Jobs that parse and clean bronze offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import cleaning
from vitrine.plans.common import now_utc
from vitrine.sources.tables import Inputs


def normalize_prices_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's price text parsed with the legacy grammar (last match wins, zero kept)."""
    return cleaning.normalize_prices(Inputs(spark, data_dir).bronze(), "compat")


def normalize_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's price text parsed with the strict Brazilian grammar."""
    return cleaning.normalize_prices(Inputs(spark, data_dir).bronze(), "strict")


def clean_offers(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None, grammar: str = "compat") -> DataFrame:
    """Cleaned offers (silver shape) of the bronze table, without writing them."""
    return cleaning.clean_offers(Inputs(spark, data_dir).bronze(), run_ts or now_utc(), grammar)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze offers the silver refresh drops, with the reason."""
    return cleaning.silver_rejects(Inputs(spark, data_dir).bronze())


def price_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, how many offers the two price grammars read differently."""
    return cleaning.price_parse_audit(Inputs(spark, data_dir).bronze())


def bronze_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers delivered more than once, with their number of copies."""
    return cleaning.redelivered_offers(Inputs(spark, data_dir).bronze())
