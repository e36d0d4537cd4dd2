"""Approximate aggregates for the busiest terms: quantile sketches and distinct-count sketches.

These are mergeable sketches with a map-side partial step, so no term's
prices are ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.gold import (
    BAND_HIGH,
    BAND_LOW,
    GOLD_COLUMNS,
    latest_date,
    price_histogram,
    summarize_band,
    termed,
)
from vitrine.functions.dates import before_day_end, to_date

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL buckets; 2^14 buckets give about 0.8% standard error,
# and small sets are counted from the sketch's exact coupon list.
HLL_LG_K = 14


def approx_term_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles per term; each is one of the term's prices."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return termed(silver).groupBy("term").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "term", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3")
    )


def approx_distinct_listings(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct product links per term and store, with the exact sighting count."""
    rows = termed(silver).where(F.col("url").isNotNull() & (F.col("url") != ""))
    return rows.groupBy("term", "store").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("listings"),
        F.count(F.lit(1)).alias("sightings"),
    )


def approx_gold_snapshot(
    silver: DataFrame, as_of=None, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Gold snapshot whose band uses an approximate median (a sketch) instead of the exact one.

    Everything after the median is exact: band, fallback, cheapest store,
    min, half-up mean, max and count.
    """
    rows = termed(silver)
    day = to_date(as_of) if as_of is not None else latest_date(rows) or dt.date(1970, 1, 1)
    rows = rows.where(before_day_end("observed_at", day))
    medians = rows.groupBy("term").agg(F.percentile_approx("price", 0.5, accuracy).alias("used_median"))
    hist = price_histogram(rows, ["term"]).join(medians, "term").withColumn("median", F.col("used_median"))
    summary = summarize_band(hist, ["term"], lo, hi)
    return summary.select(
        "term",
        F.lit(day).alias("snapshot_date"),
        F.col("median").cast("decimal(18,2)").alias("used_median"),
        *[c for c in GOLD_COLUMNS if c not in ("term", "snapshot_date")],
    )
