"""The weekly price index of listings seen in both weeks, and answers to price cuts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from math import exp, log

import pytest

from vitrine.operators.movements import matched_price_index, price_cut_followers

MONDAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
OFFERS = "store string, url string, price decimal(18,2), observed_at timestamp"
DAILY = "term string, store string, observed_date date, min_price decimal(18,2)"


def index_of(spark, offers):
    rows = matched_price_index(spark.createDataFrame(offers, OFFERS)).collect()
    return {(r.store, (r.week - MONDAY.date()).days // 7): (r.matched, r.change, r.price_index) for r in rows}


def offer(url, price, days, store="S"):
    return (store, url, Decimal(price), MONDAY + dt.timedelta(days=days))


def test_only_listings_of_both_weeks_move_the_index(spark):
    offers = [
        offer("/a", "100.00", 0), offer("/a", "200.00", 6.99), offer("/gone", "1.00", 0), offer(None, "5.00", 0), offer("", "5.00", 7),
        offer("/a", "300.00", 7), offer("/new", "900.00", 8),
        offer("/late", "10.00", 21), offer("/a", "1.00", 28), offer("/late", "5.00", 28),
    ]
    got = index_of(spark, offers)
    assert got == {
        ("S", 0): (0, None, 100.0),
        ("S", 1): (1, pytest.approx(2.0), pytest.approx(200.0)),
        ("S", 3): (0, None, pytest.approx(200.0)),
        ("S", 4): (1, pytest.approx(0.5), pytest.approx(100.0)),
    }


def test_index_equals_a_plain_loop(spark):
    rng = random.Random(5)
    offers = [
        offer(rng.choice(["/a", "/b", "/c"]), f"{rng.randint(1, 99)}.{rng.randint(10, 99)}", rng.randrange(70), rng.choice("ST"))
        for _ in range(150)
    ]
    prices = defaultdict(list)
    for store, url, price, at in offers:
        prices[store, url, (at - MONDAY).days // 7].append(price)
    mean = {key: float(sum(p)) / len(p) for key, p in prices.items()}
    want = {}
    for store in "ST":
        index = 100.0
        for week in sorted({w for s, _, w in mean if s == store}):
            logs = [log(p / mean[s, u, w - 1]) for (s, u, w), p in mean.items() if (s, w) == (store, week) and (s, u, w - 1) in mean]
            change = exp(sum(logs) / len(logs)) if logs else None
            index *= change or 1
            want[store, week] = (len(logs), change and pytest.approx(change), pytest.approx(index))
    assert index_of(spark, offers) == want


def followers(spark, daily):
    rows = price_cut_followers(spark.createDataFrame(daily, DAILY)).collect()
    return {(r.leader, r.follower): (r.cuts, r.answered, r.preceded, r.answered_share) for r in rows}


def day(n):
    return (MONDAY + dt.timedelta(days=n)).date()


def test_a_cut_of_exactly_five_percent_is_answered_two_days_later(spark):
    daily = [
        ("t", "A", day(1), Decimal("200.00")), ("t", "A", day(5), Decimal("190.00")),
        ("t", "B", day(2), Decimal("195.00")), ("t", "B", day(7), Decimal("180.00")),
        ("t", "C", day(5), Decimal("50.00")), ("u", "D", day(5), Decimal("50.00")),
    ]
    assert followers(spark, daily) == {
        ("A", "B"): (1, 1, 0, 1.0), ("B", "A"): (1, 0, 1, 0.0), ("A", "C"): (1, 0, 0, 0.0), ("B", "C"): (1, 0, 0, 0.0),
    }


def test_followers_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    prices = {(t, s, n): rng.randint(80, 120) for t in "tuv" for s in "ABCD" for n in range(30) if rng.random() < 0.6 and (t, s) != ("u", "D")}
    cuts = []
    for t, s, n in prices:
        before = [m for m in range(n) if (t, s, m) in prices]
        if before and prices[t, s, n] * 100 <= prices[t, s, before[-1]] * 95:
            cuts.append((t, s, n))
    want = {}
    for a in "ABCD":
        for b in "ABCD":
            led = [(t, n) for t, s, n in cuts if s == a and any((t, b) == key[:2] for key in prices)]
            if a != b and led:
                answered = sum(any((t, b, n + k) in cuts for k in (1, 2, 3)) for t, n in led)
                preceded = sum(any((t, b, n - k) in cuts for k in (1, 2, 3)) for t, n in led)
                want[a, b] = (len(led), answered, preceded, answered / len(led))
    assert followers(spark, [(t, s, day(n), Decimal(p)) for (t, s, n), p in prices.items()]) == want


def test_nothing_from_nothing(spark):
    assert index_of(spark, []) == {} and followers(spark, []) == {}
