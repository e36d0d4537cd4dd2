"""Card extraction rules of the four store families, link deduplication and the per-fetch cap."""

import datetime as dt
from decimal import Decimal

from vitrine.operators import extraction

AT = dt.datetime(2026, 1, 5, 3, 0, tzinfo=dt.timezone.utc)
STORES = [
    (1, "L", "https://l.example", "https://l.example/busca/", "-", "lines", "article", None, None, True),
    (2, "A", "https://a.example", "https://a.example/s?q=", "+", "anchors", 'a[href*="/"]', None, 15, True),
    (3, "P", "https://p.example", "https://p.example/b?s=", " ", "price_element", "div.card", Decimal("50"), None, True),
    (4, "M", "https://m.example", "https://m.example/", "-", "min_token", "li.item", Decimal("100"), None, True),
    (5, "Off", "https://o.example", "https://o.example/", "-", "lines", "article", None, None, False),
]
CARD_SCHEMA = (
    "fetch_id string, card_pos long, term string, store string, observed_at timestamp, text string, "
    "has_anchor boolean, href string, anchor_title string, anchor_text string, heading string, price_element string"
)


def stores(spark):
    return spark.createDataFrame(
        STORES,
        "store_id long, store string, base_url string, search_prefix string, space_rule string, extractor string, "
        "card_selector string, price_floor decimal(18,2), offer_cap int, enabled boolean",
    )


def card(fetch, pos, store, text, has_anchor=True, href="/p/1", title=None, anchor_text=None, heading=None, price=None):
    return (fetch, pos, "term", store, AT, text, has_anchor, href, title, anchor_text, heading, price)


def offers(spark, cards, family):
    df = spark.createDataFrame(cards, CARD_SCHEMA)
    return {r.card_pos: r for r in extraction.offers_from(df, stores(spark), family).collect()}


def test_lines_rule(spark):
    long_a, long_b = "A" * 200, "B" * 200
    got = offers(spark, [
        card("f", 0, "L", "Placa de Video Alfa 8GB\nR$ 2.499,00\nR$ 1.999,90"),
        card("f", 1, "L", "Mouse\nR$ 59,90", has_anchor=False, href=None),
        card("f", 2, "L", "Mouse sem preco nenhum aqui", href="/p/2"),
        card("f", 3, "L", "Teclado mecanico\nR$ 10,00", href=None),
        card("f", 4, "L", f"{long_a}\n{long_b}\nR$ 1,00"),
        card("f", 4, "L", f"{long_a}\n{long_b}\nR$ 1,00"),
    ], "lines")
    assert (got[0].product_name, got[0].price_text, got[0].url) == (
        "Placa de Video Alfa 8GB", "R$ 2.499,00", "https://l.example/p/1"
    )
    assert (got[1].product_name, got[1].url) == ("Nome não detectado", "")
    assert 2 not in got and 3 not in got
    assert got[4].product_name == "A" * 150


def test_anchor_rule_with_dedupe_and_cap(spark):
    got = offers(spark, [
        card("f", 0, "A", "SSD 1TB\nR$ 399,90 no boleto"),
        card("f", 1, "A", "Monitor Beta 27 polegadas\nR$ 899,00 com 15% off\nR$ 999,00"),
        card("f", 2, "A", "Abcd\nR$ 1,00 xxxxxxx"),
        card("f", 3, "A", "Abcd\nR$ 1,00 xxxxxxxx"),
    ], "anchors")
    assert (got[0].product_name, got[0].price_text) == ("R$ 399,90 no boleto", "R$ 399,90 no boleto")
    assert (got[1].product_name, got[1].price_text) == ("Monitor Beta 27 polegadas", "R$ 899,00 com 15% off")
    assert 2 not in got and 3 in got
    assert got[0].url == "https://a.example/p/1"
    cards = [card("g", i, "A", f"Produto numero {i}\nR$ 100,00", href=f"/p/{1 if i == 1 else i}") for i in range(20)]
    cards[2] = card("g", 2, "A", "Produto numero 2\nR$ 100,00", href="/p/1")
    df = spark.createDataFrame(cards, CARD_SCHEMA)
    kept = sorted(r.card_pos for r in extraction.cap_offers_per_fetch(df, stores(spark)).collect())
    assert kept == [0, 1] + list(range(3, 16))


def test_price_element_rule(spark):
    got = offers(spark, [
        card("f", 0, "P", "x\nR$ 50,00", price=" R$ 50,00 ", anchor_text=" Nome "),
        card("f", 1, "P", "x\nR$ 50,01", price="R$ 50,01", title="Titulo", anchor_text="Nome"),
        card("f", 2, "P", "De R$ 900,00 por R$ 800,00", price="", anchor_text="\n Item \n"),
        card("f", 3, "P", "x", price="R$ 1.999", href="https://p.example/abs"),
        card("f", 4, "P", "x\nR$ 500,00", has_anchor=False),
    ], "price_element")
    assert 0 not in got and 4 not in got
    assert (got[1].product_name, got[1].price_text) == ("Titulo", "R$ 50,01")
    assert (got[2].product_name, got[2].price_text) == ("Item", "R$ 900,00")
    assert (got[3].price_text, got[3].url) == ("R$ 1.999", "https://p.example/abs")


def test_min_token_rule(spark):
    got = offers(spark, [
        card("f", 0, "M", "R$ 899\n10x R$ 89,90", heading="Produto"),
        card("f", 1, "M", "R$ 2.199\n10x R$ 219,90", heading=""),
        card("f", 2, "M", "R$ 100", heading="h"),
        card("f", 3, "M", "R$ 500\nR$ ,", heading="h"),
        card("f", 4, "M", "R$ 500\nR$ .", heading=None, title="", anchor_text="Texto"),
        card("f", 5, "M", "R$ 500", heading="O que você procurava?"),
    ], "min_token")
    assert got[0].price_text == "R$ 899,00"
    assert (got[1].price_text, got[1].product_name) == ("R$ 219,90", "")
    assert 2 not in got and 3 not in got and 5 not in got
    assert (got[4].price_text, got[4].product_name) == ("R$ 500,00", "Texto")


def test_collect_offers_routes_enabled_stores_only(spark):
    df = spark.createDataFrame(
        [card("a", 0, "L", "Nome bem comprido\nR$ 10,00"), card("b", 0, "Off", "Nome bem comprido\nR$ 10,00"),
         card("c", 0, "Unknown", "Nome bem comprido\nR$ 10,00")],
        CARD_SCHEMA,
    )
    got = extraction.collect_offers(df, stores(spark)).collect()
    assert [r.store for r in got] == ["L"]


def test_plan_fetches_space_rules(spark):
    terms = spark.createDataFrame([("placa de vídeo",)], "term string")
    got = {r.store: r.search_url for r in extraction.plan_fetches(terms, stores(spark)).collect()}
    assert got == {
        "L": "https://l.example/busca/placa-de-vídeo",
        "A": "https://a.example/s?q=placa+de+vídeo",
        "P": "https://p.example/b?s=placa de vídeo",
        "M": "https://m.example/placa-de-vídeo",
    }
