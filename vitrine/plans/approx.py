"""Jobs that use approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import approx
from vitrine.plans.common import latest_day, silver_of


def approx_term_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per term."""
    return approx.approx_term_quantiles(silver_of(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per term and store."""
    return approx.approx_distinct_listings(silver_of(spark, data_dir))


def approx_gold_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gold snapshot with an approximate median for the band."""
    return approx.approx_gold_snapshot(silver_of(spark, data_dir), as_of or latest_day(spark, data_dir))
