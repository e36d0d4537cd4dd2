"""Exact band summaries over cumulative price histograms, per term and day, without per-price fan-out.

Gold for a day is computed from every sighting up to that day, so each day
needs the term's whole price distribution so far. Carrying every distinct
price forward to every later day costs distinct prices x days per term,
which a busy term with many distinct prices makes large. Instead:

* prices are grouped into narrow log-scale buckets (about 4% wide, so a
  term has at most a few hundred of them), and bucket totals are kept with
  the span of days on which they hold, not once per day;
* per term and day, running bucket counts locate the buckets holding the two
  middle ranks, and only those buckets' prices are examined to find the
  exact median;
* buckets strictly between the buckets of the band limits lie wholly inside
  the band and contribute their totals; only the two limit buckets are
  examined price by price.

Offers and prices are spread by (term, bucket), so a busy term is shared by
many tasks; only its bucket totals, few however many offers it has, come
together in one, where they are laid out by day. The bucket function is monotone in the price, which is
what makes "strictly between the limit buckets" mean "inside the band".
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import half_up_mean
from vitrine.session import saved
from vitrine.schemas import MEDIAN, PRICE

# Buckets per unit of natural log: each bucket spans a price factor of e^(1/25), about 4%.
BUCKETS_PER_LOG_UNIT = 25

KEYS = ["term", "snapshot_date"]


def price_bucket(price: Column) -> Column:
    """Monotone log-scale bucket of a price; all that aren't positive share the lowest one."""
    return F.coalesce(F.floor(F.log(price.cast("double")) * BUCKETS_PER_LOG_UNIT).cast("int"), F.lit(-(2**20)))


def _div(a: Column, b) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def running_totals(daily: DataFrame, keys: list[str], last_day: dt.date, sums=(), mins=(), maxs=()) -> DataFrame:
    """Running totals per ``keys`` over ``day``, each with the days ``since`` .. ``until`` on which it holds.

    ``sums`` are added up, ``mins``/``maxs`` keep the running extreme.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        *keys,
        *[F.sum(c).over(running).alias(c) for c in sums],
        *[F.min(c).over(running).alias(c) for c in mins],
        *[F.max(c).over(running).alias(c) for c in maxs],
        F.col("day").alias("since"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last_day)).alias("until"),
    )


def _holds() -> Column:
    return F.col("snapshot_date").between(F.col("since"), F.col("until"))


def _priced(cnt: Column) -> Column:
    return F.col("price") * cnt.cast("decimal(20,0)")


def band_history(daily: DataFrame, last_day: dt.date, lo: Decimal, hi: Decimal) -> DataFrame:
    """Per (term, snapshot_date): median and band statistics of all rows observed up to that day.

    ``daily`` is the daily price histogram of cleaned offers with a term: one
    row per (term, day, price) with ``cnt`` and the earliest offer ``first``
    (offer_id, store), none after ``last_day``; it feeds several branches, so
    it should be saved. Returns term, snapshot_date,
    median, cheapest_store, cheapest_offer_id, min_price, avg_price,
    max_price and offer_count, with the whole term used when the band is empty.
    """
    per_price_daily = daily.withColumn("bkt", price_bucket(F.col("price")))
    best = F.struct("price", "first")
    bucket_daily = per_price_daily.groupBy("term", "bkt", "day").agg(
        F.sum("cnt").alias("cnt"),
        F.sum(_priced(F.col("cnt"))).alias("total"),
        F.min(best).alias("best"),
        F.max("price").alias("top"),
    )
    # Saved without repeating them on every day: they are only spread over the
    # days within a task that has all buckets of a term.
    buckets = saved(
        running_totals(bucket_daily, ["term", "bkt"], last_day, sums=("cnt", "total"), mins=("best",), maxs=("top",)),
        "price-buckets",
    )

    # Sum up whole terms, and locate the buckets of the two middle ranks per term and day.
    by_day = buckets.repartition("term").withColumn("snapshot_date", F.explode(F.sequence("since", "until")))
    whole = Window.partitionBy(*KEYS)
    upto = whole.orderBy("bkt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = by_day.withColumn("n", F.sum("cnt").over(whole)).withColumn("cum", F.sum("cnt").over(upto))
    before = F.col("cum") - F.col("cnt")

    def holding(rank: Column) -> Column:
        return F.max(F.when((before < rank) & (F.col("cum") >= rank), F.struct("bkt", (rank - before).alias("r"))))

    everything = saved(
        ranked.groupBy(*KEYS).agg(
            F.sum("cnt").alias("all_n"),
            F.sum("total").alias("all_total"),
            F.min("best").alias("all_best"),
            F.max("top").alias("all_top"),
            F.array(holding(_div(F.col("n") + 1, 2)), holding(_div(F.col("n"), 2) + 1)).alias("middle"),
        ),
        "daily-totals",
    )
    targets = everything.select(*KEYS, F.posexplode("middle").alias("which", "held")).select(*KEYS, "which", "held.*")
    picked = _pick_ranked_prices(per_price_daily, targets, last_day)
    medians = saved(picked.groupBy(*KEYS).agg(((F.sum("price") / 2).cast(MEDIAN)).alias("median")), "daily-medians")

    limits = medians.select(
        *KEYS,
        "median",
        (F.col("median") * F.lit(lo)).alias("lo_limit"),
        (F.col("median") * F.lit(hi)).alias("hi_limit"),
    ).withColumn("lo_bkt", price_bucket(F.col("lo_limit"))).withColumn("hi_bkt", price_bucket(F.col("hi_limit")))

    inner = (
        buckets.repartition("term")
        .join(limits, "term")
        .where(_holds() & (F.col("bkt") > F.col("lo_bkt")) & (F.col("bkt") < F.col("hi_bkt")))
        .select(*KEYS, "cnt", "total", "best", "top")
    )
    edges = _edge_bucket_stats(per_price_daily, limits, last_day)
    band = inner.unionByName(edges).groupBy(*KEYS).agg(
        F.sum("cnt").alias("band_n"),
        F.sum("total").alias("band_total"),
        F.min("best").alias("band_best"),
        F.max("top").alias("band_top"),
    )
    joined = everything.join(medians, KEYS).join(band, KEYS, "left")
    use_band = F.col("band_n").isNotNull() & (F.col("band_n") > 0)

    def pick(band_col: str, all_col: str) -> Column:
        return F.when(use_band, F.col(band_col)).otherwise(F.col(all_col))

    n = pick("band_n", "all_n")
    chosen = pick("band_best", "all_best")
    return joined.select(
        *KEYS,
        "median",
        chosen["first"]["store"].alias("cheapest_store"),
        chosen["first"]["offer_id"].alias("cheapest_offer_id"),
        chosen["price"].cast(PRICE).alias("min_price"),
        half_up_mean(pick("band_total", "all_total"), n).alias("avg_price"),
        pick("band_top", "all_top").cast(PRICE).alias("max_price"),
        n.alias("offer_count"),
    )


def _pick_ranked_prices(per_price_daily: DataFrame, targets: DataFrame, last_day: dt.date) -> DataFrame:
    """For each target (term, day, which, bucket, rank r): the r-th smallest price in that bucket so far."""
    prices = running_totals(per_price_daily.repartition("term", "bkt"), ["term", "bkt", "price"], last_day, sums=("cnt",))
    joined = targets.join(prices, ["term", "bkt"]).where(_holds())
    # A target has one bucket; naming it keeps the rows where the join has put them.
    upto = (
        Window.partitionBy(*KEYS, "which", "bkt")
        .orderBy("price")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = joined.withColumn("cumr", F.sum("cnt").over(upto))
    return counted.where((F.col("cumr") - F.col("cnt") < F.col("r")) & (F.col("cumr") >= F.col("r"))).select(
        *KEYS, "which", "price"
    )


def _edge_bucket_stats(per_price_daily: DataFrame, limits: DataFrame, last_day: dt.date) -> DataFrame:
    """Band statistics contributed by the buckets that hold the band limits, price by price."""
    edges = limits.select(*KEYS, "lo_limit", "hi_limit", F.explode(F.array_distinct(F.array("lo_bkt", "hi_bkt"))).alias("bkt"))
    prices = running_totals(
        per_price_daily.repartition("term", "bkt"), ["term", "bkt", "price"], last_day, sums=("cnt",), mins=("first",)
    )
    joined = edges.join(prices, ["term", "bkt"]).where(_holds() & F.col("price").between(F.col("lo_limit"), F.col("hi_limit")))
    best = F.struct("price", "first")
    return joined.groupBy(*KEYS).agg(
        F.sum("cnt").alias("cnt"),
        F.sum(_priced(F.col("cnt"))).alias("total"),
        F.min(best).alias("best"),
        F.max("price").alias("top"),
    )
