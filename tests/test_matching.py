"""Listings matched across stores, against a comparison of all pairs."""

import datetime as dt
import random
import re
from decimal import Decimal

from vitrine.operators.matching import NAME_NOT_FOUND, cheaper_elsewhere

START = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
SCHEMA = "offer_id long, product_name string, price decimal(18,2), store string, term string, observed_at timestamp"


def brute(offers):
    latest = {}
    for offer_id, name, price, store, term, at in offers:
        if term is None or name is None or name == NAME_NOT_FOUND:
            continue
        words = frozenset(w.lower() for w in re.findall(r"[^\W_]+", name))
        key = (term, store, words)
        if words and (key not in latest or latest[key][:2] < (at, offer_id)):
            latest[key] = (at, offer_id, price)
    rows = []
    for (term, store, words), (_, offer_id, price) in latest.items():
        found = [
            (p, i, s) for (t, s, w), (_, i, p) in latest.items()
            if t == term and s != store and 10 * len(w & words) >= 9 * len(w | words)
        ]
        if found:
            best = min(found)
            rows.append((offer_id, term, store, price, len(found), best[2], best[1], best[0], price - best[0]))
    return sorted(rows)


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["Placa", "vídeo", "GPU", "8GB", "preta", "água", "Ø12", "kit"] + [f"w{i}" for i in range(30)]
    bases = [rng.sample(vocabulary, n) for n in (1, 2, 8, 9, 10, 11, 19, 20, 21, 30)]
    offers = []
    for i in range(500):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            change = rng.random()
            if change < 0.4:
                words.append(rng.choice(vocabulary))
            elif change < 0.8 and len(words) > 1:
                words.pop(rng.randrange(len(words)))
        rng.shuffle(words)
        name = rng.choice([" ", ", ", " - "]).join(w.upper() if rng.random() < 0.3 else w for w in words)
        at = START + dt.timedelta(hours=8 * rng.randrange(4))
        offers.append((i, name, Decimal(rng.randint(100, 140)), f"S{rng.randrange(4)}", f"t{rng.randrange(2)}", at))
    odd = [None, "", "- !", NAME_NOT_FOUND]
    offers += [(1000 + i, odd[i % 4], Decimal(1), f"S{i % 3}", "t0", START) for i in range(12)]
    offers += [(2000 + i, "w1 w2", Decimal(1), f"S{i}", None, START) for i in range(2)]
    got = sorted(map(tuple, cheaper_elsewhere(spark.createDataFrame(offers, SCHEMA)).collect()))
    want = brute(offers)
    assert len(want) > 100 and got == want


def test_no_offers(spark):
    assert cheaper_elsewhere(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_of_names_are_found_once(spark):
    offers = [(i, "kit w1 w2", Decimal(i + 1), f"S{i}", "t", START) for i in range(2)]
    matched = cheaper_elsewhere(spark.createDataFrame(offers, SCHEMA))
    assert "regexp_extract_all" not in matched._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.saving for r in matched.collect()) == [-1, 1]
