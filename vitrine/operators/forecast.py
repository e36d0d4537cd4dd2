"""Forecast of each term's best price for the coming days from its gold history.

A least-squares line through each term's recent daily best prices, fitted
with one grouped aggregation of running sums (no term's history is gathered
in one place), projected forward and kept at or above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import PRICE

LOOKBACK_DAYS = 28
HORIZON_DAYS = 7


def min_price_forecast(gold: DataFrame, lookback_days: int = LOOKBACK_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per term and future day: the projected best price, with the fitted slope and the days used."""
    last = gold.groupBy("term").agg(F.max("snapshot_date").alias("last_date"))
    recent = gold.join(last, "term").where(
        F.col("snapshot_date") > F.date_sub("last_date", lookback_days)
    ).withColumn("x", F.datediff("snapshot_date", "last_date").cast("double"))
    y = F.col("min_price").cast("double")
    fit = recent.groupBy("term", "last_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * y).alias("sxy"),
        F.max_by(y, F.col("x")).alias("last_price"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = F.when(denom != 0, (F.col("sy") - slope * F.col("sx")) / F.col("n")).otherwise(F.col("last_price"))
    lines = fit.select("term", "last_date", "n", slope.alias("slope"), intercept.alias("intercept"))
    ahead = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"))
    predicted = F.greatest(F.col("intercept") + F.col("slope") * F.col("horizon"), F.lit(0.0))
    return ahead.select(
        "term",
        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon_days"),
        F.round(predicted, 2).cast(PRICE).alias("predicted_min_price"),
        F.col("slope").alias("daily_slope"),
        F.col("n").alias("days_used"),
    )
