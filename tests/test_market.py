"""Market views on small built rows: newest round, store comparison, KPIs, dispersion and variants."""

import datetime as dt
from decimal import Decimal

from vitrine.operators import gold, market

D = Decimal
SILVER = (
    "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, "
    "observed_at timestamp, processed_at timestamp"
)


def at(day, hour=3):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_newest_round_is_chosen_before_the_range(spark):
    rows = [
        (1, "n", D("150.00"), "A", "t", "u1", at(5), at(5)),
        (2, "n", D("120.00"), "B", "t", "u2", at(5), at(5)),
        (3, "n", D("50.00"), "A", "t", "u3", at(6), at(6)),
        (4, "n", D("30000.00"), "B", "t", "u4", at(6), at(6)),
        (5, "n", D("200.00"), "A", "s", "", at(6), at(6)),
        (6, "n", D("210.00"), "B", "s", "", at(6), at(6)),
        (7, "n", D("999.00"), "A", None, "", at(7), at(7)),
    ]
    silver = spark.createDataFrame(rows, SILVER)
    latest = sorted(r.offer_id for r in market.latest_snapshot(silver).collect())
    assert latest == [3, 4, 5, 6]
    mins = {(r.term, r.store): r.min_price for r in market.store_min_price(silver).collect()}
    assert mins == {("s", "A"): D("200.00"), ("s", "B"): D("210.00")}


def test_market_kpis_for_a_term_without_silver_rows(spark):
    silver = spark.createDataFrame(
        [(1, "n", D("100.00"), "A", "t", "", at(5), at(5)), (2, "n", D("301.00"), "B", "t", "", at(5), at(5)),
         (3, "n", D("999.00"), "B", "t", "", at(4), at(4))],
        SILVER,
    )
    latest = spark.createDataFrame(
        [("t", dt.date(2026, 1, 5), "A", D("100.00")), ("ghost", dt.date(2026, 1, 5), "Z", D("55.00"))],
        "term string, snapshot_date date, cheapest_store string, min_price decimal(18,2)",
    )
    got = {r.term: r for r in market.market_kpis(latest, silver).collect()}
    assert (got["t"].market_mean, got["t"].gap, got["t"].sample) == (D("200.50"), D("-100.50"), 3)
    assert (got["ghost"].market_mean, got["ghost"].gap, got["ghost"].sample) == (D("55.00"), D("0.00"), 0)


def test_dispersion_whiskers_and_single_price(spark):
    prices = ["100", "102", "104", "106", "108", "500"]
    rows = [(i, "n", D(p), "A", "t", "", at(5), at(5)) for i, p in enumerate(prices)] + [
        (99, "n", D("7.00"), "B", "solo", "", at(5), at(5))
    ]
    got = {r.term: r for r in market.price_dispersion(spark.createDataFrame(rows, SILVER), ["term"]).collect()}
    t = got["t"]
    assert (t.n, t.q1, t.q2, t.q3) == (6, 102.5, 105.0, 107.5)
    assert (t.lower_whisker, t.upper_whisker, t.outliers) == (D("100.00"), D("108.00"), 1)
    s = got["solo"]
    assert (s.q1, s.q2, s.q3, s.lower_whisker, s.upper_whisker, s.outliers) == (7.0, 7.0, 7.0, D("7.00"), D("7.00"), 0)


def test_topk_ranks_band_offers_of_the_newest_round(spark):
    rows = [(i, "n", D(p), "A", "t", "", at(5 if i < 3 else 6), at(5)) for i, p in
            enumerate(["100", "100", "100", "1", "100", "100", "90", "90", "95", "400"])]
    got = [(r.rank, r.offer_id) for r in market.cheapest_offers_topk(spark.createDataFrame(rows, SILVER), k=5).collect()]
    assert sorted(got) == [(1, 6), (2, 7), (3, 8), (4, 4), (5, 5)]


def test_recent_offers_and_order(spark):
    rows = [(i, "n", D("10.00"), "A", None if i == 2 else "t", "u", at(5 + i % 3), at(9)) for i in range(1, 8)]
    got = [r.offer_id for r in market.recent_offers(spark.createDataFrame(rows, SILVER), n=4).collect()]
    assert got == [5, 2, 7, 4]


def test_term_variants_and_stale_terms(spark):
    terms = spark.createDataFrame(
        [(1, "SSD 1TB", True), (2, " ssd  1tb", True), (3, "monitor", True), (4, "monitor", True), (5, "mouse", False)],
        "term_id long, term string, active boolean",
    )
    bronze = spark.createDataFrame(
        [(1, "ssd 1tb"), (2, "ssd 1tb"), (2, "ssd 1tb"), (3, "SSD 1TB"), (4, "monitor"), (5, None)],
        "offer_id long, term string",
    )
    got = {r.norm: r for r in market.term_variants(terms, bronze).collect()}
    assert list(got) == ["ssd 1tb"]
    assert got["ssd 1tb"].variants == [" ssd  1tb", "SSD 1TB", "ssd 1tb"] and got["ssd 1tb"].offers == 3
    silver = spark.createDataFrame(
        [(1, "n", D("1.00"), "A", "SSD 1TB", "", at(20), at(20)), (2, "n", D("1.00"), "A", "monitor", "", at(5), at(5))],
        SILVER,
    )
    stale = {r.term_id: r.days_since for r in market.stale_terms(terms, silver).collect()}
    assert stale == {2: None, 3: 15, 4: 15}


def test_band_audit_counts(spark):
    rows = [(i, "n", D(p), "A", "t", "", at(5), at(5)) for i, p in enumerate(["10", "100", "100", "100", "1000"])]
    reviews = spark.createDataFrame(
        [(0, "accessory", at(6)), (1, "product", at(6)), (1, "bundle", at(7)), (2, "other", at(7)), (2, "bundle", at(7)),
         (4, "bundle", at(6)), (77, "product", at(6))],
        "offer_id long, verdict string, reviewed_at timestamp",
    )
    got = {r.verdict: (r.reviewed, r.in_band, r.out_of_band) for r in
           market.review_band_audit(reviews, spark.createDataFrame(rows, SILVER)).collect()}
    assert got == {"accessory": (1, 0, 1), "bundle": (3, 2, 1)}


def test_store_price_index(spark):
    rows = [(1, "n", D("100.00"), "A", "t", "", at(5), at(5)), (2, "n", D("200.00"), "B", "t", "", at(5), at(5)),
            (3, "n", D("150.00"), "A", "t", "", at(6), at(6))]
    got = {(r.store, r.observed_date.day): r.price_index for r in
           market.store_price_index(spark.createDataFrame(rows, SILVER)).collect()}
    assert got == {("A", 5): 100 / 150, ("B", 5): 200 / 150, ("A", 6): 1.0}
    assert gold.term_median(spark.createDataFrame(rows, SILVER)).first().median == D("150.000")


def test_prices_on_a_fence_are_inside(spark):
    """Per term five prices, the outer ones exactly 1.5 box lengths away from the box."""
    rows = []
    for i in range(300):
        base, step = D("3.10") + D(i) * D("0.37"), D("0.01") * (i + 1)
        for k in (0, 3, 4, 5, 8):
            rows.append((len(rows), "n", base + k * step, "A", f"t{i}", "", at(5), at(5)))
    got = market.price_dispersion(spark.createDataFrame(rows, SILVER), ["term"]).collect()
    assert len(got) == 300 and not any(r.outliers for r in got)


def test_stale_terms_count_from_the_latest_offer_of_any_term(spark):
    terms = spark.createDataFrame([(1, "old", True), (2, "fresh", True)], "term_id long, term string, active boolean")
    silver = spark.createDataFrame(
        [(1, "n", D("1.00"), "A", "old", "", at(5), at(5)), (2, "n", D("1.00"), "A", None, "", at(20), at(20)),
         (3, "n", D("1.00"), "A", "fresh", "", at(14), at(14))],
        SILVER,
    )
    got = {r.term: r.days_since for r in market.stale_terms(terms, silver).collect()}
    assert got == {"old": 15}
    assert {r.term: r.days_since for r in market.stale_terms(terms, silver.limit(0)).collect()} == {"old": None, "fresh": None}
