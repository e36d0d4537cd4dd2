"""Median band and gold summaries on hand-derived cases, and the backfill against repeated snapshots."""

import datetime as dt
from decimal import Decimal

from tests.helpers import rows_of
from vitrine.operators import gold
from vitrine.plans import pricing as pricing_jobs

T0 = dt.datetime(2026, 1, 5, 3, 0, tzinfo=dt.timezone.utc)

# Offers as store:price in offer_id order, with the expected median and band summary.
CASES = {
    "tie": ("A:50.00 B:1800.00 A:1800.00 C:2000.00 D:2200.00 B:2400.00 C:9000.00", "2000", "B", "1800.00", "2040.00", "2400.00", 5),
    "edge": ("A:39.99 B:40.00 C:100.00 D:300.00 A:300.01", "100", "B", "40.00", "146.67", "300.00", 3),
    "pair": ("A:10.00 B:1000.00", "505", "B", "1000.00", "1000.00", "1000.00", 1),
    "half": ("A:40.00 B:100.00 C:100.01 D:300.01", "100.005", "B", "100.00", "166.67", "300.01", 3),
    "solo": ("C:75.00", "75", "C", "75.00", "75.00", "75.00", 1),
}


def silver_rows(spark, cases=CASES, extra=()):
    rows, next_id = [], 1
    for term, (offers, *_rest) in cases.items():
        for item in offers.split():
            store, price = item.split(":")
            rows.append((next_id, f"name {next_id}", Decimal(price), store, term, "", T0, T0))
            next_id += 1
    rows.extend(extra)
    return spark.createDataFrame(
        rows,
        "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, "
        "observed_at timestamp, processed_at timestamp",
    )


def test_term_median_exact(spark):
    got = {r.term: (r.median, r.n) for r in gold.term_median(silver_rows(spark)).collect()}
    for term, (offers, median, *_rest) in CASES.items():
        assert got[term] == (Decimal(median), len(offers.split())), term


def test_gold_snapshot_cases_and_null_term(spark):
    null_term = [(99, "x", Decimal("10.00"), "Z", None, "", T0, T0)]
    got = {r.term: r for r in gold.gold_snapshot(silver_rows(spark, extra=null_term), "2026-01-05").collect()}
    assert set(got) == set(CASES)
    for term, (_offers, _median, store, lo, avg, hi, n) in CASES.items():
        row = got[term]
        assert (row.cheapest_store, row.min_price, row.avg_price, row.max_price, row.offer_count) == (
            store, Decimal(lo), Decimal(avg), Decimal(hi), n
        ), term
        assert row.snapshot_date == dt.date(2026, 1, 5)


def test_empty_band_keeps_the_whole_term(spark):
    rows = silver_rows(spark, {"pair": CASES["pair"]})
    got = gold.gold_snapshot(rows, "2026-01-05", lo=Decimal("0.9"), hi=Decimal("1.1")).first()
    assert (got.min_price, got.max_price, got.offer_count, got.cheapest_store) == (
        Decimal("10.00"), Decimal("1000.00"), 2, "A"
    )
    kept = gold.filter_median_band(rows, Decimal("0.9"), Decimal("1.1")).count()
    assert kept == 2


def test_filter_median_band_keeps_inclusive_bounds(spark):
    kept = gold.filter_median_band(silver_rows(spark, {"edge": CASES["edge"]}))
    assert sorted(r.price for r in kept.collect()) == [Decimal("40.00"), Decimal("100.00"), Decimal("300.00")]


def test_backfill_equals_a_snapshot_per_day(spark):
    rows = []
    for i, (day, price, store) in enumerate(
        [(5, "100.00", "A"), (5, "900.00", "B"), (6, "110.00", "B"), (8, "95.00", "C"), (8, "20.00", "A"), (9, "400.00", "C")]
    ):
        at = dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)
        rows.append((i + 1, "n", Decimal(price), store, "t", "", at, at))
        rows.append((100 + i, "n", Decimal(price) + 1, store, "u" if day >= 8 else None, "", at, at))
    silver = spark.createDataFrame(
        rows,
        "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, "
        "observed_at timestamp, processed_at timestamp",
    )
    back = {(r.term, r.snapshot_date): r for r in gold.backfill_gold(silver).collect()}
    days = [dt.date(2026, 1, d) for d in range(5, 10)]
    expected = {}
    for day in days:
        for r in gold.gold_snapshot(silver, day).collect():
            expected[(r.term, r.snapshot_date)] = r
    assert back == expected
    assert ("u", dt.date(2026, 1, 7)) not in back and ("u", dt.date(2026, 1, 8)) in back
    assert ("t", dt.date(2026, 1, 7)) in back


def test_latest_and_change(spark):
    g = spark.createDataFrame(
        [("t", dt.date(2026, 1, d), "S", Decimal(p), Decimal(p), Decimal(p), 1) for d, p in [(1, "10.00"), (2, "10.00"), (3, "8.50")]],
        "term string, snapshot_date date, cheapest_store string, min_price decimal(18,2), avg_price decimal(18,2), "
        "max_price decimal(18,2), offer_count long",
    )
    assert gold.latest_gold(g).first().snapshot_date == dt.date(2026, 1, 3)
    changes = {r.snapshot_date.day: r.change for r in gold.min_price_change(g).collect()}
    assert changes == {1: None, 2: None, 3: Decimal("-1.50")}


def test_buy_box_share_example(spark):
    g = spark.createDataFrame(
        [("t", dt.date(2026, 1, i + 1), s) for i, s in enumerate("AABA")], "term string, snapshot_date date, cheapest_store string"
    )
    got = {r.cheapest_store: (r.days, r.share) for r in gold.buy_box_share(g).collect()}
    assert got == {"A": (3, 0.75), "B": (1, 0.25)}


def test_backfill_on_boundary_cases(spark):
    back = {r.term: r for r in gold.backfill_gold(silver_rows(spark)).collect()}
    snap = {r.term: r for r in gold.gold_snapshot(silver_rows(spark), "2026-01-05").collect()}
    assert back == snap


def test_backfill_equals_daily_snapshots_of_the_data(spark, tiny_dir):
    from vitrine.plans.common import silver_of

    silver = silver_of(spark, tiny_dir).cache()
    back = gold.backfill_gold(silver).cache()
    for day in (dt.date(2026, 1, 5), dt.date(2026, 2, 11), dt.date(2026, 3, 30)):
        assert sorted(back.where(back.snapshot_date == day).collect()) == sorted(gold.gold_snapshot(silver, day).collect())


def test_history_of_chosen_terms_is_part_of_the_whole(spark, tiny_dir):
    """Also for a term that was last seen before the latest day of all offers."""
    whole = rows_of(pricing_jobs.gold_history(spark, tiny_dir))
    terms = sorted({row[0] for row in whole})[::7]
    assert rows_of(pricing_jobs.gold_history(spark, tiny_dir, terms)) == [row for row in whole if row[0] in terms]


def test_history_keeps_bucket_totals_once_per_change_not_per_day(spark):
    from vitrine.operators.cumulative import running_totals

    first, last = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    daily = spark.createDataFrame([("t", first, 2), ("t", dt.date(2026, 3, 1), 3)], "term string, day date, cnt long")
    got = sorted(tuple(r) for r in running_totals(daily, ["term"], last, sums=("cnt",)).collect())
    assert got == [("t", 2, first, dt.date(2026, 2, 28)), ("t", 5, dt.date(2026, 3, 1), last)]


def test_history_is_the_same_summed_up_by_term_or_by_price_bucket(spark, monkeypatch):
    rows = [
        (term, dt.date(2026, 1, 1) + dt.timedelta(days=i * 7 % 40), Decimal(cents) / 100, 1 + i % 3, (i * 13 % 50, f"S{i % 4}"))
        for term, factor in (("a", 1), ("b", 997), ("c", 100_003))
        for i, cents in enumerate((k * k * factor % 900_001 + 1 for k in range(1, 60)), start=len(term))
    ]
    rows += [("one", dt.date(2026, 1, 9), Decimal("5.00"), 1, (1, "S")), ("huge", dt.date(2026, 1, 9), Decimal(10) ** 15, 9, (2, "S"))]
    rows += [("apart", dt.date(2026, 1, day), Decimal(price), n, (day, "S")) for day, price, n in ((1, 1, 1), (3, 1000, 1), (4, 1000, 5))]
    daily = spark.createDataFrame(rows, "term string, day date, price decimal(18,2), cnt long, first struct<offer_id:long,store:string>")
    monkeypatch.setattr(gold, "daily_prices", lambda rows, tie: rows)
    by_term = sorted(gold.backfill_gold(daily).collect())
    monkeypatch.setattr(gold, "TERM_PRICES_IN_ONE_TASK", 0)
    by_bucket = sorted(gold.backfill_gold(daily).collect())
    assert by_term == by_bucket and {r.term for r in by_term} == {"a", "b", "c", "one", "huge", "apart"}


def test_history_shuffles_prices_of_small_terms_once(spark):
    """Their daily prices are dealt by term, and all days are summed up where they are."""
    from vitrine.operators.termwise import band_history_by_term

    first = "first struct<offer_id:long,store:string>"
    daily = spark.createDataFrame([("t", dt.date(2026, 1, 1), Decimal(1), 1, (1, "S"))], f"term string, day date, price decimal(18,2), cnt long, {first}")
    history = band_history_by_term(daily, dt.date(2026, 1, 2), gold.BAND_LOW, gold.BAND_HIGH)
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
