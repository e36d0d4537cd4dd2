"""Discount claims against the earlier offers of their link."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from vitrine import schemas
from vitrine.operators.discounts import audit_discount_claims

CLAIM_AT = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def offer(offer_id, text, at, url="/p", store="S", term="t"):
    return (offer_id, "name", text, store, url, term, at, at)


def audited(spark, offers):
    rows = audit_discount_claims(spark.createDataFrame(offers, schemas.BRONZE)).collect()
    return {r.offer_id: (r.was_price, r.now_price, r.sightings, r.prior_low, r.genuine) for r in rows}


CLAIM = "De R$ 1.200,00 por R$ 900,00"


@pytest.mark.parametrize(
    "before, counts",
    [
        (dt.timedelta(hours=720), True),
        (dt.timedelta(hours=720, microseconds=1), False),
        (dt.timedelta(microseconds=1), True),
        (dt.timedelta(0), False),
        (dt.timedelta(hours=-1), False),
    ],
)
def test_history_reaches_back_exactly_720_hours_and_leaves_out_the_round(spark, before, counts):
    got = audited(spark, [offer(1, CLAIM, CLAIM_AT), offer(2, "R$ 950,00", CLAIM_AT - before)])
    prior = (1, Decimal("950.00"), True) if counts else (0, None, None)
    assert got == {1: (Decimal("1200.00"), Decimal("900.00"), *prior)}


def test_what_counts_as_a_claim(spark):
    texts = {
        1: "De R$ 10,00 por R$ 9,00 De R$ 8,00 por R$ 7,50 no boleto",
        2: "de R$ 10,00 por R$ 9,00",
        3: "De R$ 10,00  por R$ 9,00",
        4: "De R$ 1000,00 por R$ 9,00",
        5: "R$ 9,00",
        6: None,
        7: "De R$ 0,00 por R$ 0,00",
    }
    got = audited(spark, [offer(i, text, CLAIM_AT, url=f"/{i}") for i, text in texts.items()])
    assert got == {1: (Decimal("8.00"), Decimal("7.50"), 0, None, None)}


def test_equals_a_scan_of_all_offers(spark):
    rng = random.Random(3)
    offers = []
    for i in range(600):
        price = f"{rng.randint(50, 99)},{rng.randint(10, 99)}"
        text = rng.choice([f"R$ {price}", f"De R$ 100,00 por R$ {price}", "Indisponível"])
        at = CLAIM_AT + dt.timedelta(hours=8 * rng.randrange(200))
        offers.append(offer(i, text, at, rng.choice(["/a", "/a", "/a", "/b", "", None]), rng.choice("SR"), rng.choice(["t", None])))
    offers += offers[::7]
    priced = {o[0]: (Decimal(o[2][-5:].replace(",", ".")), o) for o in offers if "R$" in o[2]}
    want = {}
    for i, (now, o) in priced.items():
        if not o[2].startswith("De"):
            continue
        seen = [
            price for price, p in priced.values()
            if o[4] and (p[3], p[4]) == (o[3], o[4]) and dt.timedelta(0) < o[6] - p[6] <= dt.timedelta(hours=720)
        ]
        low = min(seen, default=None)
        want[i] = (Decimal("100.00"), now, len(seen), low, None if low is None else now < low)
    assert audited(spark, offers) == want
