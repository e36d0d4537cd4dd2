"""Jobs over captured search pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import extraction, pages
from vitrine.plans.common import now_utc
from vitrine.session import new_work_dir
from vitrine.sources import layers
from vitrine.sources.tables import Inputs


def split_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product cards of every captured page, in document order."""
    inputs = Inputs(spark, data_dir)
    return pages.split_page_cards(inputs.pages(), inputs.stores())


def pages_to_bronze(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole collection job from pages: split cards, extract offers per store profile, append to bronze.

    Bronze starts as a copy of the given bronze table in a new folder; returns
    the rows this run appended, read back.
    """
    inputs = Inputs(spark, data_dir)
    path = new_work_dir(spark, "pages-bronze")
    layers.write_bronze(inputs.bronze(), path, "overwrite")
    cards = pages.split_page_cards(inputs.pages(), inputs.stores())
    offers = extraction.collect_offers(cards, inputs.stores())
    first_id = layers.append_bronze(offers, path, run_ts or now_utc())
    return layers.read_bronze(spark, path).where(F.col("offer_id") >= F.lit(first_id)).select(*layers.BRONZE_COLUMNS)
