"""Splitting captured HTML into cards: selectors, rendered text, links, and broken markup."""

from vitrine.operators.pages import parse_selector, split_html

# A made-up search page: scripts, entities, an ad between cards and a card cut off mid-tag.
PAGE = (
    "<html><head><script>var price = 'R$ 1,00';</script><style>.x{}</style></head><body>"
    "<main><li class=\"results-grid__item\"><div><a href=\"/p/1\" title=\"T1\"><h2 class=\"ttl\">Nome &amp; Um</h2></a>"
    "<span class=\"money\">Nome &amp; Um<br>R$ 100 00<br>2x R$ 50,00</span></div></li>"
    "<div class=\"ad\">Patrocinado&nbsp;&#8212; ofertas</div>"
    "<li class=\"results-grid__item other\"><div><a href=\"https://x.example/p/2\"></a><span>Dois<br>R$ 200</span></div></li>"
    "<li class=\"results-grid__item\"><div><a href=\"/p/3\"><h2>Tr"
)


def test_selector_forms():
    assert parse_selector("article") == ("article", None, None, None)
    assert parse_selector("li.results-grid__item") == ("li", "results-grid__item", None, None)
    assert parse_selector('a[href*="/"]') == ("a", None, "href", "/")


def test_cards_in_document_order():
    cards = split_html(PAGE, "li.results-grid__item")
    assert len(cards) == 3
    first, second, third = cards
    assert first["text"] == "Nome & Um\nNome & Um\nR$ 100 00\n2x R$ 50,00"
    assert (first["href"], first["anchor_title"], first["heading"]) == ("/p/1", "T1", "Nome & Um")
    assert (second["href"], second["heading"], second["text"]) == ("https://x.example/p/2", None, "Dois\nR$ 200")
    assert third["href"] == "/p/3" and third["has_anchor"]


def test_anchor_cards_and_price_element():
    page = (
        '<a href="/p/1" class="tile"><div>Mouse Gamer<br>R$ 99,90</div></a>'
        '<a href="#top">Topo</a>'
        '<div class="prod-card__body"><a href="/p/9">\n Item \n</a><p>Item<br>R$ 10,00</p>'
        '<div class="prod-card__price-new"> R$ 10,00 </div></div>'
    )
    anchors = split_html(page, 'a[href*="/"]')
    assert [c["href"] for c in anchors] == ["/p/1", "/p/9"]
    assert anchors[0]["text"] == "Mouse Gamer\nR$ 99,90"
    body = split_html(page, "div.prod-card__body")[0]
    assert (body["anchor_text"], body["price_element"]) == ("\n Item \n", " R$ 10,00 ")


def test_pages_without_cards():
    assert split_html(None, "article") == []
    assert split_html("<html><body>Are you a robot?</body></html>", "article") == []
