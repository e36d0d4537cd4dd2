"""Market views over cleaned offers: the latest round, store comparisons, dispersion and series.

Per-term "latest round" questions are answered from per-round aggregates
(one row per term, round and store), never by sorting a term's offers in one
task, so a busy term costs no more than its number of rounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import to_date, utc_date
from vitrine.functions.money import half_up_mean
from vitrine.functions.text import normalize_words
from vitrine.operators.gold import BAND_HIGH, BAND_LOW, band_limits, filter_median_band, in_band, termed
from vitrine.schemas import PRICE

RANGE_LOW = Decimal("100.00")
RANGE_HIGH = Decimal("20000.00")


def in_price_range(lo: Decimal = RANGE_LOW, hi: Decimal = RANGE_HIGH) -> Column:
    return F.col("price").between(F.lit(lo), F.lit(hi))


def filter_price_range(silver: DataFrame, lo: Decimal = RANGE_LOW, hi: Decimal = RANGE_HIGH) -> DataFrame:
    """Offers whose price lies in the display range, both ends included; NULL terms kept."""
    return silver.where(in_price_range(lo, hi))


def latest_round_times(silver: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Per term, the time of its newest collection round."""
    return termed(silver).groupBy("term").agg(F.max(time_col).alias("_latest"))


def latest_snapshot(silver: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """All offers of each term's newest round; every store in that round, ties all kept."""
    rows = termed(silver)
    latest = latest_round_times(rows, time_col)
    return rows.join(latest, (rows.term == latest.term) & (rows[time_col] == latest._latest), "left_semi")


def market_kpis(latest_gold: DataFrame, silver: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Per gold term: best price and store, mean of the latest round (outliers included), gap and sample size."""
    rounds = termed(silver).groupBy("term", time_col).agg(
        F.sum("price").alias("_total"), F.count(F.lit(1)).alias("_n")
    )
    per_term = rounds.groupBy("term").agg(
        F.max_by(F.struct("_total", "_n"), F.col(time_col)).alias("_last"),
        F.sum("_n").alias("sample"),
    )
    mean = half_up_mean(F.col("_last._total"), F.col("_last._n"))
    joined = latest_gold.join(per_term, "term", "left")
    market_mean = F.coalesce(mean, F.col("min_price"))
    return joined.select(
        "term",
        F.col("min_price").alias("best_price"),
        F.col("cheapest_store").alias("best_store"),
        market_mean.alias("market_mean"),
        (F.col("min_price") - market_mean).cast(PRICE).alias("gap"),
        F.coalesce(F.col("sample"), F.lit(0)).cast("bigint").alias("sample"),
    )


def store_min_price(
    silver: DataFrame, lo: Decimal = RANGE_LOW, hi: Decimal = RANGE_HIGH, time_col: str = "observed_at"
) -> DataFrame:
    """Lowest in-range price per term and store in the term's newest round.

    The newest round is chosen before the range is applied: a term whose newest
    round is all out of range gives no row, and older rounds are never used.
    """
    per_round = termed(silver).groupBy("term", time_col, "store").agg(
        F.min(F.when(in_price_range(lo, hi), F.col("price"))).alias("min_price")
    )
    newest = F.max(time_col).over(Window.partitionBy("term"))
    return (
        per_round.withColumn("_newest", newest)
        .where((F.col(time_col) == F.col("_newest")) & F.col("min_price").isNotNull())
        .select("term", "store", "min_price")
    )


def store_avg_price(silver: DataFrame) -> DataFrame:
    """Half-up mean price per term and store over all history, cheapest store first."""
    stats = termed(silver).groupBy("term", "store").agg(F.sum("price").alias("_t"), F.count(F.lit(1)).alias("offers"))
    return stats.select("term", "store", half_up_mean("_t", "offers").alias("avg_price"), "offers").orderBy(
        "term", "avg_price", "store"
    )


def price_dispersion(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot numbers per key: linear-interpolated quartiles, whiskers at the furthest prices
    within 1.5 IQR of the box, and the number of prices outside the whiskers.

    Works on a (keys, price) histogram, so a busy key is reduced to its distinct
    prices before it reaches one task. Quartiles are found by running counts and
    compared in decimals, so a price exactly on a limit counts as inside.
    """
    hist = rows.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("cnt"))
    whole = Window.partitionBy(*keys)
    ranked = hist.select(
        "*", F.sum("cnt").over(whole.orderBy("price")).alias("upto"), F.sum("cnt").over(whole).alias("n")
    )

    def fourfold_quartile(k: int) -> Column:
        """Four times the k-th quartile: the prices on both sides of its place, weighted in quarters."""
        place = F.lit(k) * (F.col("n") - 1)
        below, quarters = F.floor(place / 4), F.pmod(place, F.lit(4)).cast("decimal(1,0)")
        left = F.min(F.when(F.col("upto") > below, F.col("price"))).over(whole)
        right = F.min(F.when(F.col("upto") > below + 1, F.col("price"))).over(whole)
        return left * (4 - quarters) + F.coalesce(right, left) * quarters

    boxed = ranked.select(*keys, "price", "cnt", *[fourfold_quartile(k).alias(f"f{k}") for k in (1, 2, 3)])
    # Both sides times eight: price against q1 - 1.5 iqr and q3 + 1.5 iqr.
    spread = 3 * (F.col("f3") - F.col("f1"))
    above_low, below_high = F.col("price") * 8 >= 2 * F.col("f1") - spread, F.col("price") * 8 <= 2 * F.col("f3") + spread
    return boxed.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        *[(F.max(f"f{k}").cast("double") / 4).alias(f"q{k}") for k in (1, 2, 3)],
        F.min(F.when(above_low, F.col("price"))).alias("lower_whisker"),
        F.max(F.when(below_high, F.col("price"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~(above_low & below_high), F.col("cnt"))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def offers_by_price(silver: DataFrame, terms: list[str] | None = None) -> DataFrame:
    """Offers of the chosen terms (default all), cheapest first within each term."""
    rows = termed(silver)
    if terms is not None:
        rows = rows.where(F.col("term").isin(list(terms)))
    return rows.select("term", "offer_id", "product_name", "price", "store", "url", "observed_at").orderBy(
        "term", "price", "offer_id"
    )


def recent_offers(silver: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` offers over all terms, without links (a top-n, planned as a bounded sort)."""
    return (
        silver.select("offer_id", "product_name", "price", "store", "term", "observed_at")
        .orderBy(F.col("observed_at").desc(), F.col("offer_id").desc())
        .limit(n)
    )


def price_series(silver: DataFrame, lo: Decimal = RANGE_LOW, hi: Decimal = RANGE_HIGH) -> DataFrame:
    """Every in-range offer as a time-ordered point per term and store."""
    return (
        termed(filter_price_range(silver, lo, hi))
        .select("term", "store", "observed_at", "offer_id", "price")
        .orderBy("term", "store", "observed_at", "offer_id")
    )


def cheapest_offers_topk(
    silver: DataFrame, k: int = 5, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH, time_col: str = "observed_at"
) -> DataFrame:
    """Per term, the ``k`` cheapest offers of the newest round that lie in the all-history median band."""
    latest = latest_snapshot(silver, time_col)
    limits = band_limits(silver, lo, hi).select("term", "median")
    candidates = latest.join(limits, "term").where(in_band(F.col("median"), lo, hi))
    rank = F.row_number().over(Window.partitionBy("term").orderBy("price", "offer_id"))
    return (
        candidates.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("term", "rank", "offer_id", "product_name", "store", "price", "url")
    )


def store_daily_min(silver: DataFrame, lo: Decimal = RANGE_LOW, hi: Decimal = RANGE_HIGH) -> DataFrame:
    """Lowest in-range price and number of offers per term, store and UTC day."""
    rows = termed(filter_price_range(silver, lo, hi)).withColumn("observed_date", utc_date("observed_at"))
    return rows.groupBy("term", "store", "observed_date").agg(
        F.min("price").alias("min_price"), F.count(F.lit(1)).alias("offers")
    )


def store_price_index(silver: DataFrame, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """Per store and day, the mean of in-band price divided by the term's median (below 1 is cheaper)."""
    band = filter_median_band(silver, lo, hi).withColumn("observed_date", utc_date("observed_at"))
    ratio = (F.col("price") / F.col("median")).cast("double")
    return band.groupBy("store", "observed_date").agg(
        F.count(F.lit(1)).alias("offers"), F.avg(ratio).alias("price_index")
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One verdict per offer: its latest review, ties to the lowest verdict text."""
    order = F.struct((-F.unix_micros("reviewed_at")).alias("t"), F.col("verdict").alias("v"))
    return reviews.groupBy("offer_id").agg(F.min_by("verdict", order).alias("verdict"))


def review_band_audit(reviews: DataFrame, silver: DataFrame, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """Per verdict: reviewed offers in silver, and how many the median band keeps and drops."""
    rows = termed(silver)
    limits = band_limits(rows, lo, hi)
    flagged = rows.join(limits, "term").select(
        "offer_id", (in_band(F.col("median"), lo, hi) | ~F.col("band_has_rows")).alias("_kept")
    )
    joined = latest_verdicts(reviews).join(flagged, "offer_id")
    return joined.groupBy("verdict").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.count_if("_kept").alias("in_band"),
    ).select(
        "verdict",
        "reviewed",
        "in_band",
        (F.col("reviewed") - F.col("in_band")).alias("out_of_band"),
        (F.col("in_band") / F.col("reviewed")).cast("double").alias("in_band_share"),
    )


def stale_terms(search_terms: DataFrame, silver: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Active watched terms with no cleaned offer in the last ``days`` days before ``as_of``, or never.

    ``as_of`` defaults to the latest UTC date of all cleaned offers, also those
    without a term. Without any offer every active term was never seen.
    """
    seen = termed(silver).groupBy("term").agg(F.max("observed_at").alias("last_seen"))
    latest = as_of if as_of is not None else silver.agg(F.max("observed_at")).first()[0]
    day = None if latest is None else to_date(latest)
    active = search_terms.where(F.col("active")).select("term_id", "term")
    joined = active.join(seen, "term", "left")
    last_day = utc_date("last_seen")
    cutoff = F.date_sub(F.lit(day).cast("date"), days)
    return joined.where(F.col("last_seen").isNull() | (last_day < cutoff)).select(
        "term_id", "term", "last_seen", F.datediff(F.lit(day).cast("date"), last_day).cast("int").alias("days_since")
    )


def term_variants(search_terms: DataFrame, bronze: DataFrame) -> DataFrame:
    """Term texts that differ only in case or white space, with the offers they split between them."""
    texts = (
        search_terms.select("term")
        .unionByName(bronze.select("term"))
        .where(F.col("term").isNotNull())
        .distinct()
        .withColumn("norm", normalize_words("term"))
    )
    groups = texts.groupBy("norm").agg(F.array_sort(F.collect_list("term")).alias("variants")).where(
        F.size("variants") >= 2
    )
    members = groups.select("norm", F.explode("variants").alias("term"))
    offers = (
        bronze.select("offer_id", "term")
        .join(members, "term")
        .groupBy("norm")
        .agg(F.count_distinct("offer_id").alias("offers"))
    )
    return groups.join(offers, "norm", "left").select(
        "norm",
        "variants",
        F.size("variants").cast("bigint").alias("n_variants"),
        F.coalesce(F.col("offers"), F.lit(0)).cast("bigint").alias("offers"),
    )
