"""How prices move: each store's weekly price index, and which stores cut first and which follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date

CUT_PERCENT = 5
ANSWER_DAYS = 3


def matched_price_index(band: DataFrame) -> DataFrame:
    """Per store and week, the change of its prices since the week before, chained to an index that starts at 100.

    ``band`` holds credible offers. Only listings (store and link) with a price
    in both weeks count, so a change of assortment does not move the index.
    ``change`` is the geometric mean of their price ratios; it is NULL, and the
    index stays, in a week without such listings. Offers without a link are left out.
    """
    linked = band.where("url <> ''").withColumn("week", F.trunc(utc_date("observed_at"), "week"))
    # A decimal average would be rounded to six places.
    mean = F.sum("price").cast("double") / F.count(F.lit(1))
    weekly = linked.groupBy("store", "url", "week").agg(mean.alias("price"))
    listing = Window.partitionBy("store", "url").orderBy("week")
    in_week_before = F.lag("week").over(listing) == F.date_sub("week", 7)
    ratio = F.when(in_week_before, F.col("price") / F.lag("price").over(listing))
    changes = (
        weekly.select("store", "week", F.ln(ratio).alias("log_ratio"))
        .groupBy("store", "week")
        .agg(F.count("log_ratio").alias("matched"), F.avg("log_ratio").alias("log_change"))
    )
    so_far = F.sum(F.coalesce("log_change", F.lit(0.0))).over(Window.partitionBy("store").orderBy("week"))
    return changes.select(
        "store", "week", "matched", F.exp("log_change").alias("change"), (100 * F.exp(so_far)).alias("price_index")
    )


def price_cuts(daily: DataFrame, percent: int = CUT_PERCENT) -> DataFrame:
    """(term, store, observed_date) where the day's lowest price is at least ``percent`` below the one before."""
    earlier = F.lag("min_price").over(Window.partitionBy("term", "store").orderBy("observed_date"))
    marked = daily.withColumn("cut", F.col("min_price") * 100 <= earlier * (100 - percent))
    return marked.where("cut").select("term", "store", "observed_date")


def price_cut_followers(daily: DataFrame, percent: int = CUT_PERCENT, days: int = ANSWER_DAYS) -> DataFrame:
    """Per ordered pair of stores, how many of the leader's price cuts the follower answered or preceded.

    ``daily`` has the lowest price per term, store and day, and is read several
    times. A cut is answered if the follower cuts the same term 1 to ``days`` days
    later, and preceded if it does as many days earlier; it counts once in each.
    Only cuts of terms that the follower sells count.
    """
    cuts = price_cuts(daily, percent)
    led = cuts.withColumnRenamed("store", "leader")
    sold = daily.select("term", F.col("store").alias("follower")).distinct()
    pairs = (
        led.groupBy("term", "leader").agg(F.count(F.lit(1)).alias("n")).join(sold, "term").where("leader <> follower")
        .groupBy("leader", "follower").agg(F.sum("n").alias("cuts"))
    )

    def any_of(kind: Column) -> Column:
        return F.max(kind.cast("int"))

    # Each cut stands at all days whose cuts it answers (later > 0) or precedes (later < 0).
    shifts = F.explode(F.array(*[F.lit(k) for k in range(-days, days + 1) if k]))
    near = (
        cuts.select("term", F.col("store").alias("follower"), "observed_date", shifts.alias("later"))
        .withColumn("observed_date", F.date_sub("observed_date", F.col("later")))
        .groupBy("term", "observed_date", "follower")
        .agg(any_of(F.col("later") > 0).alias("answered"), any_of(F.col("later") < 0).alias("preceded"))
    )
    replies = (
        led.join(near, ["term", "observed_date"]).where("leader <> follower")
        .groupBy("leader", "follower").agg(F.sum("answered").alias("answered"), F.sum("preceded").alias("preceded"))
    )
    counted = pairs.join(replies, ["leader", "follower"], "left").fillna(0, ["answered", "preceded"])
    return counted.select(
        "leader", "follower", "cuts", "answered", "preceded", (F.col("answered") / F.col("cuts")).alias("answered_share")
    )
