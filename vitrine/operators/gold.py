"""Gold summaries: exact medians, the median band and the daily snapshot per term.

Everything here works on a price histogram, one row per (term, price) with the
number of offers at that price and the earliest offer among them. The
histogram is built with a partial (map-side) aggregation, so a term holding a
large share of all offers is spread over many tasks by price before anything
is shuffled, and the later per-term steps only see distinct prices, not raw
offers. Medians are exact: ranks are counted with running sums over the
sorted distinct prices of each term, in decimal arithmetic, never through
floating point.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import before_day_end, to_date, utc_date
from vitrine.functions.money import half_up_mean
from vitrine.schemas import MEDIAN, PRICE
from vitrine.session import saved

BAND_LOW = Decimal("0.4")
BAND_HIGH = Decimal("3.0")

# Terms with at most so many daily prices are summed up in one task each.
TERM_PRICES_IN_ONE_TASK = 100_000
# Beyond this sum of a term's prices, in cents, 64 bits might not do.
LARGEST_TERM_SUM = 10**15

GOLD_COLUMNS = ["term", "snapshot_date", "cheapest_store", "min_price", "avg_price", "max_price", "offer_count"]


def termed(silver: DataFrame) -> DataFrame:
    """Silver rows that belong to a search term; NULL terms match nothing."""
    return silver.where(F.col("term").isNotNull())


def price_histogram(rows: DataFrame, keys: list[str], tie: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """One row per (keys, price): offers at that price and the first of them in the order of ``tie``, with its store.

    Aggregated map-side first, so the shuffle carries at most one row per
    task and (keys, price).
    """
    return rows.groupBy(*keys, "price").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(F.struct(*tie, "store")).alias("first"),
    )


def _div(a: Column, b) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def with_exact_median(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``n`` (offers per key) and the exact ``median`` of the key's prices to each histogram row.

    The median is the middle price, or the mean of the two middle prices for an
    even count, kept unrounded as decimal(20,3).
    """
    whole = Window.partitionBy(*keys)
    upto = Window.partitionBy(*keys).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = hist.withColumn("n", F.sum("cnt").over(whole)).withColumn("cum", F.sum("cnt").over(upto))
    first_rank = F.col("cum") - F.col("cnt") + 1

    def price_at(rank: Column) -> Column:
        return F.max(F.when((first_rank <= rank) & (F.col("cum") >= rank), F.col("price"))).over(whole)

    lower = price_at(_div(F.col("n") + 1, 2))
    upper = price_at(_div(F.col("n"), 2) + 1)
    return counted.withColumn("median", ((lower + upper) / 2).cast(MEDIAN)).drop("cum")


def in_band(median: Column, lo: Decimal, hi: Decimal) -> Column:
    """lo * median <= price <= hi * median, in exact decimals."""
    return (median * F.lit(lo) <= F.col("price")) & (F.col("price") <= median * F.lit(hi))


def summarize_band(hist: DataFrame, keys: list[str], lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """Per key: band statistics over a histogram that carries a ``median`` column.

    Rows between lo and hi times the median are kept; when none is, all rows
    are kept. Returns median, the cheapest offer (lowest price, then lowest
    offer_id) and its store, min, half-up mean, max and count.
    """
    kept = in_band(F.col("median"), lo, hi)
    best = F.struct(
        F.col("price").alias("price"),
        F.col("first.offer_id").alias("offer_id"),
        F.col("first.store").alias("store"),
    )
    weighted = F.col("price") * F.col("cnt").cast("decimal(20,0)")
    agg = hist.groupBy(*keys).agg(
        F.max("median").alias("median"),
        F.sum(F.when(kept, F.col("cnt"))).alias("band_n"),
        F.sum(F.when(kept, weighted)).alias("band_total"),
        F.min(F.when(kept, best)).alias("band_best"),
        F.max(F.when(kept, F.col("price"))).alias("band_max"),
        F.sum("cnt").alias("all_n"),
        F.sum(weighted).alias("all_total"),
        F.min(best).alias("all_best"),
        F.max("price").alias("all_max"),
    )
    use_band = F.col("band_n").isNotNull()

    def pick(band: str, every: str) -> Column:
        return F.when(use_band, F.col(band)).otherwise(F.col(every))

    n = pick("band_n", "all_n")
    return agg.select(
        *keys,
        "median",
        pick("band_best", "all_best").alias("best"),
        pick("band_max", "all_max").alias("max_price"),
        half_up_mean(pick("band_total", "all_total"), n).alias("avg_price"),
        n.alias("offer_count"),
    ).select(
        *keys,
        "median",
        F.col("best.store").alias("cheapest_store"),
        F.col("best.offer_id").alias("cheapest_offer_id"),
        F.col("best.price").cast(PRICE).alias("min_price"),
        "avg_price",
        F.col("max_price").cast(PRICE).alias("max_price"),
        "offer_count",
    )


def term_median(silver: DataFrame) -> DataFrame:
    """Exact median price and row count per non-NULL term."""
    hist = with_exact_median(price_histogram(termed(silver), ["term"]), ["term"])
    return hist.groupBy("term").agg(F.max("median").alias("median"), F.max("n").alias("n"))


def band_limits(silver: DataFrame, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """Per term: exact median and whether any row lies inside the band (else the whole term is kept)."""
    hist = with_exact_median(price_histogram(termed(silver), ["term"]), ["term"])
    kept = in_band(F.col("median"), lo, hi)
    return hist.groupBy("term").agg(
        F.max("median").alias("median"),
        F.max(kept).alias("band_has_rows"),
    )


def filter_median_band(silver: DataFrame, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """Offers between lo and hi times their term's exact median, with that median.

    A term with no row in the band keeps all its rows. The per-term limits are
    one row per term; the join to the offers is broadcast at run time when the
    limits are small and otherwise shuffled, with skewed terms split.
    """
    rows = termed(silver)
    limits = band_limits(rows, lo, hi)
    joined = rows.join(limits, "term")
    keep = in_band(F.col("median"), lo, hi) | ~F.col("band_has_rows")
    return joined.where(keep).drop("band_has_rows")


def latest_date(silver: DataFrame) -> dt.date | None:
    """Latest UTC date of observed_at among rows with a term (one scalar)."""
    value = termed(silver).agg(F.max("observed_at")).first()[0]
    return to_date(value) if value is not None else None


def gold_snapshot(
    silver: DataFrame,
    as_of=None,
    lo: Decimal = BAND_LOW,
    hi: Decimal = BAND_HIGH,
) -> DataFrame:
    """Daily summary per term from all sightings up to ``as_of`` (default: the latest date).

    Per term: the median band, the cheapest band offer's store (ties to the
    lowest offer_id), min, half-up mean and max of band prices and the band
    count, stamped with ``as_of``.
    """
    rows = termed(silver)
    day = to_date(as_of) if as_of is not None else latest_date(rows)
    if day is None:
        day = dt.date(1970, 1, 1)
    rows = rows.where(before_day_end("observed_at", day))
    return snapshot_of_prices(price_histogram(rows, ["term"]), day, lo, hi)


def snapshot_of_prices(prices: DataFrame, day: dt.date, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """The gold rows of ``day`` from a price histogram by term of all sightings up to it."""
    summary = summarize_band(with_exact_median(prices, ["term"]), ["term"], lo, hi)
    return summary.withColumn("snapshot_date", F.lit(day)).select(*GOLD_COLUMNS)


def daily_prices(silver: DataFrame, tie: tuple[str, ...] = ("offer_id",)) -> DataFrame:
    """The price histogram by term and day, saved, so that summaries of several days clean the offers once."""
    rows = termed(silver).withColumn("day", utc_date("observed_at"))
    return saved(price_histogram(rows, ["term", "day"], tie), "daily-prices")


def snapshot_from_daily(daily: DataFrame, day: dt.date, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH) -> DataFrame:
    """The gold rows of ``day`` from ``daily_prices``."""
    until = daily.where(F.col("day") <= F.lit(day))
    prices = until.groupBy("term", "price").agg(F.sum("cnt").alias("cnt"), F.min("first").alias("first"))
    return snapshot_of_prices(prices, day, lo, hi)


def last_priced_day(daily: DataFrame) -> dt.date:
    """The latest day of ``daily_prices``; without any, a date before all offers."""
    return daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)


def data_date_range(silver: DataFrame):
    """Earliest and latest UTC date of observed_at among rows with a term."""
    lo, hi = termed(silver).agg(F.min("observed_at"), F.max("observed_at")).first()
    return (to_date(lo), to_date(hi)) if lo is not None else (None, None)


def backfill_gold(
    silver: DataFrame, end=None, lo: Decimal = BAND_LOW, hi: Decimal = BAND_HIGH, tie: tuple[str, ...] = ("offer_id",)
) -> DataFrame:
    """The gold history one refresh per day would leave, computed in one job.

    Every day from a term's first sighting to the last day of the data gets
    the summary of all sightings up to that day. A daily price histogram (term,
    day, price) is built once and saved to the shared folder. Most terms have
    few prices and are then summed up in one task each (see
    ``vitrine.operators.termwise``). For busy ones,
    totals of log-price buckets are carried from day to day, and only the
    buckets that hold the median or a band limit are read price by price (see
    ``vitrine.operators.cumulative``), so the work does not grow with a term's
    number of distinct prices. Of the offers at the lowest price, the first in
    the order of the columns ``tie`` names the store.
    """
    from vitrine.operators.cumulative import band_history
    from vitrine.operators.termwise import band_history_by_term

    rows = silver if end is None else silver.where(before_day_end("observed_at", to_date(end)))
    daily = daily_prices(rows, tie)
    # Saved, so that the last day and the busy terms come from one pass over the histogram.
    sizes = saved(
        daily.groupBy("term").agg(
            F.count(F.lit(1)).alias("prices"), F.sum(F.abs("price") * F.col("cnt") * 100).alias("total"), F.max("day").alias("last_day")
        ),
        "term-sizes",
    )
    last_day = to_date(end) if end is not None else sizes.agg(F.max("last_day")).first()[0]
    if last_day is None:
        return gold_snapshot(termed(silver).limit(0), dt.date(1970, 1, 1))
    is_busy = (F.col("prices") > TERM_PRICES_IN_ONE_TASK) | F.coalesce(F.col("total") > LARGEST_TERM_SUM, F.lit(True))
    busy = saved(sizes.where(is_busy).select("term"), "busy-terms")
    if busy.isEmpty():
        return band_history_by_term(daily, last_day, lo, hi).select(*GOLD_COLUMNS)
    history = band_history_by_term(daily.join(busy, "term", "left_anti"), last_day, lo, hi)
    of_busy = band_history(daily.join(busy, "term", "left_semi"), last_day, lo, hi)
    return history.select(*GOLD_COLUMNS).unionByName(of_busy.select(*GOLD_COLUMNS))


def latest_rows(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key, via a partially aggregated max_by."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def latest_gold(gold: DataFrame) -> DataFrame:
    """Newest gold row per term."""
    return latest_rows(gold, "term", "snapshot_date")


def tracked_terms(gold: DataFrame) -> DataFrame:
    """Distinct non-NULL terms in gold, compared exactly."""
    return gold.where(F.col("term").isNotNull()).select("term").distinct()


def min_price_change(gold: DataFrame) -> DataFrame:
    """Best price minus the previous snapshot's, NULL for the first snapshot and when unchanged.

    Each term has one gold row per day, so the per-term window holds days, not offers.
    """
    w = Window.partitionBy("term").orderBy("snapshot_date")
    change = F.col("min_price") - F.lag("min_price").over(w)
    return gold.select(
        "term", "snapshot_date", "min_price", F.nullif(change, F.lit(0)).cast(PRICE).alias("change")
    )


def buy_box_share(gold: DataFrame) -> DataFrame:
    """Per term, the days each store was cheapest and its share of the term's days."""
    counts = gold.groupBy("term", "cheapest_store").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("term"))
    return counts.withColumn("share", (F.col("days") / total).cast("double"))
