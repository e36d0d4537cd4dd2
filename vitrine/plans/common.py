"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.money import parse_price
from vitrine.operators import gold
from vitrine.operators.cleaning import clean_offers
from vitrine.session import saved
from vitrine.sources.tables import Inputs


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def silver_of(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None, grammar: str = "compat") -> DataFrame:
    """The cleaned offers behind a job, derived from the data folder's bronze table without being written."""
    return clean_offers(Inputs(spark, data_dir).bronze(), run_ts or now_utc(), grammar)


def saved_silver_of(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """These columns of the cleaned offers, saved for jobs that go over them more than once."""
    return saved(silver_of(spark, data_dir).select(*columns), "silver")


def latest_day(spark: SparkSession, data_dir: str) -> dt.date:
    """Latest UTC date of a cleaned offer with a term; without any, a date before all offers.

    Copies of an offer share its date, so they are not collapsed first and
    nothing is shuffled.
    """
    bronze = Inputs(spark, data_dir).bronze()
    return gold.latest_date(bronze.where(parse_price("price_text", "compat") > 0)) or dt.date(1970, 1, 1)


def latest_snapshot_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold snapshot at the latest date of the data folder's offers."""
    return gold.gold_snapshot(silver_of(spark, data_dir), latest_day(spark, data_dir))
