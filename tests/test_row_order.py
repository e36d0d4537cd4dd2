"""Jobs that promise an order return their rows in it."""

import pytest

from vitrine.plans import market, pricing, storage


def newest_first(row):
    return (row.term, -row.observed_at.timestamp(), row.offer_id)


@pytest.mark.parametrize(
    "job, key",
    [
        (pricing.gold_history, lambda r: (r.snapshot_date, r.term)),
        (market.offers_by_price, lambda r: (r.term, r.price, r.offer_id)),
        (market.price_series, lambda r: (r.term, r.store, r.observed_at, r.offer_id)),
        (market.store_avg_price, lambda r: (r.term, r.avg_price, r.store)),
        (market.recent_offers, lambda r: (-r.observed_at.timestamp(), -r.offer_id)),
    ],
)
def test_rows_are_in_order(spark, tiny_dir, job, key):
    keys = [key(row) for row in job(spark, tiny_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    "job, key",
    [(storage.export_analysis_report, newest_first), (storage.export_market_report, lambda r: (r.term, r.price, r.offer_id))],
)
def test_reports_are_in_order_within_each_term(spark, tiny_dir, job, key):
    by_term = {}
    for row in job(spark, tiny_dir).collect():
        by_term.setdefault(row.term, []).append(key(row))
    assert by_term and all(keys == sorted(keys) for keys in by_term.values())
