"""Exact band summaries of all days of a term within one task.

Most terms have few distinct prices. All of such a term's prices fit one task
easily, so they are shuffled once, by term, and each day is summed up from the
sorted prices seen up to it. Terms with more prices are left to
``vitrine.operators.cumulative``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import half_up_mean
from vitrine.schemas import PRICE

# Of so many prices times days, the running counts are held in memory together.
CELLS_AT_ONCE = 1_000_000
SUMMARY = (
    "term string, since int, until int, cheapest_store string, min_cents bigint, max_cents bigint, total bigint, offer_count bigint"
)


def _place_of(upto: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """In each row of running counts, the place of the offer with this rank."""
    return (upto < rank[:, None]).sum(axis=1)


def _summed_up(last_day: int, lo: Decimal, hi: Decimal) -> Callable[[pa.Table], pa.Table]:
    """For the prices of one term: its summary on each day with a sighting, and the days on which that holds."""
    (lo_num, lo_den), (hi_num, hi_den) = lo.as_integer_ratio(), hi.as_integer_ratio()

    def of_days(days: np.ndarray, day: np.ndarray, cents: np.ndarray, cnt: np.ndarray) -> np.ndarray:
        """(place of the cheapest offer, lowest price, highest price, sum, number) of each day; prices are in order."""
        seen = np.where(day <= days[:, None], cnt, 0)
        # Both running sums start with a zero, so that differences give the sum of any stretch.
        upto, total = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (seen, seen * cents))
        row, n = np.arange(len(days)), upto[:, -1]
        # Twice the median, so that it is whole; the limits are the first and last whole cents of the band.
        middle = sum(cents[_place_of(upto, rank) - 1] for rank in ((n + 1) // 2, n // 2 + 1)).tolist()
        first = np.searchsorted(cents, [-(-lo_num * m // (2 * lo_den)) for m in middle])
        end = np.searchsorted(cents, [hi_num * m // (2 * hi_den) for m in middle], "right")
        empty = upto[row, end] <= upto[row, first]
        first, end = np.where(empty, 0, first), np.where(empty, len(cents), end)
        below, kept = upto[row, first], upto[row, end]
        cheapest, dearest = _place_of(upto, below + 1) - 1, _place_of(upto, kept) - 1
        return np.array([cheapest, cents[cheapest], cents[dearest], total[row, end] - total[row, first], kept - below])

    def summary(prices: pa.Table) -> pa.Table:
        prices = prices.sort_by("place")
        day, cents, cnt = (prices[c].to_numpy() for c in ("day", "cents", "cnt"))
        days = np.unique(day)
        parts = np.array_split(days, min(len(days), 1 + len(days) * len(day) // CELLS_AT_ONCE))
        cheapest, *sums = np.concatenate([of_days(part, day, cents, cnt) for part in parts], axis=1)
        until = np.append(days[1:] - 1, last_day).astype("int32")
        store, term = prices["store"].take(pa.array(cheapest)), prices["term"].take(pa.array(np.zeros_like(cheapest)))
        return pa.table([term, days, until, store, *sums], [column.split()[0] for column in SUMMARY.split(", ")])

    return summary


def band_history_by_term(daily: DataFrame, last_day: dt.date, lo: Decimal, hi: Decimal) -> DataFrame:
    """The gold columns of ``cumulative.band_history`` for terms whose prices fit one task.

    ``daily`` is the same daily price histogram. Sums of a term's prices, in
    cents, must fit 64 bits.
    """
    prices = daily.select(
        "term",
        F.row_number().over(Window.partitionBy("term").orderBy("price", "first")).alias("place"),
        F.unix_date("day").alias("day"),
        (F.col("price") * 100).cast("bigint").alias("cents"),
        "cnt",
        F.col("first.store").alias("store"),
    )
    summed = prices.groupBy("term").applyInArrow(_summed_up((last_day - dt.date(1970, 1, 1)).days, lo, hi), SUMMARY)
    total = F.col("total").cast("decimal(20,0)") / 100
    return summed.select(
        "term",
        F.explode(F.sequence(F.date_from_unix_date("since"), F.date_from_unix_date("until"))).alias("snapshot_date"),
        "cheapest_store",
        (F.col("min_cents") / F.lit(Decimal(100))).cast(PRICE).alias("min_price"),
        half_up_mean(total, "offer_count").alias("avg_price"),
        (F.col("max_cents") / F.lit(Decimal(100))).cast(PRICE).alias("max_price"),
        "offer_count",
    )
