"""Listing groups against a brute-force union-find over the same links."""

import datetime as dt
from decimal import Decimal

from vitrine.operators import listings
from vitrine.plans.common import silver_of

AT = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for offer_id, name, store, term, url in rows:
        if term is None:
            continue
        keys = [("n", term, store, " ".join(name.lower().split()))]
        if url:
            keys.append(("u", term, url))
        for key in keys:
            if key in seen:
                union(seen[key], offer_id)
            else:
                seen[key] = offer_id
    groups = {}
    for offer_id, _n, _s, term, _u in rows:
        if term is not None:
            groups.setdefault(find(offer_id), []).append(offer_id)
    return {o: (min(g), len(g)) for g in groups.values() for o in g}


def test_chains_join_across_links_and_names(spark):
    # Made-up listings: 1-2 share a link, 2-3 share a normalized name, 3-4 share a link, 5 stands alone,
    # 6 shares 5's link but belongs to another term, 7 has no term.
    rows = [
        (4, "Outro", "A", "t", "u/2"), (1, "SSD  Um", "A", "t", "u/1"), (2, "ssd dois ", "B", "t", "u/1"),
        (3, " SSD Dois", "B", "t", "u/2"), (5, "x", "A", "t", "u/5"), (6, "x", "B", "s", "u/5"),
        (7, "x", "A", None, "u/5"), (8, "Cinco", "C", "t", ""), (9, "cinco", "C", "t", ""),
    ]
    df = spark.createDataFrame(
        [(o, n, Decimal("1.00"), s, t, u, AT, AT) for o, n, s, t, u in rows],
        "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, "
        "observed_at timestamp, processed_at timestamp",
    )
    got = {r.offer_id: (r.group_id, r.group_size) for r in listings.listing_groups(df).collect()}
    assert got == brute_force(rows)
    assert got[4] == (1, 4) and got[8] == (8, 2)


def test_matches_brute_force_on_data(spark, tiny_dir):
    silver = silver_of(spark, tiny_dir)
    rows = [(r.offer_id, r.product_name, r.store, r.term, r.url) for r in
            silver.select("offer_id", "product_name", "store", "term", "url").collect()]
    got = {r.offer_id: (r.group_id, r.group_size) for r in listings.listing_groups(silver).collect()}
    assert got == brute_force(rows)


def test_listing_price_history_against_brute_force(spark, tiny_dir):
    silver = silver_of(spark, tiny_dir)
    groups = listings.listing_groups(silver)
    got = {(r.group_id, r.observed_date): (r.min_price, r.sightings, r.stores)
           for r in listings.listing_price_history(silver, groups).collect()}
    group_of = {r.offer_id: r.group_id for r in groups.collect()}
    want = {}
    for r in silver.where("term IS NOT NULL").collect():
        key = (group_of[r.offer_id], r.observed_at.date())
        lo, n, stores = want.get(key, (r.price, 0, set()))
        want[key] = (min(lo, r.price), n + 1, stores | {r.store})
    assert got == {k: (lo, n, len(s)) for k, (lo, n, s) in want.items()}


def sightings(spark, rows):
    """Made-up offers (offer_id, name, link, price) of one term and store."""
    return spark.createDataFrame(
        [(o, n, Decimal(p), "A", "t", u, AT) for o, n, u, p in rows],
        "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, observed_at timestamp",
    )


def test_redelivered_offers_count_once_in_groups(spark):
    rows = [(1, "SSD", "u/1", "9.00"), (1, "SSD", "u/1", "9.00"), (2, "ssd ", None, "8.00"), (3, "Outro", "u/3", "7.00")]
    got = sorted(tuple(r) for r in listings.listing_groups(sightings(spark, rows)).collect())
    assert got == [(1, "t", 1, 2), (2, "t", 1, 2), (3, "t", 3, 1)]


def test_redelivered_offers_count_once_in_the_price_history(spark):
    rows = [(1, "SSD", "u/1", "9.00"), (1, "SSD", "u/1", "9.00"), (2, "ssd ", None, "8.00")]
    offers = sightings(spark, rows)
    groups = listings.listing_groups(offers)
    (day,) = listings.listing_price_history(offers, groups).collect()
    assert (day.group_id, day.min_price, day.sightings, day.stores) == (1, Decimal("8.00"), 2, 1)
