"""Offer extraction from captured product cards, one rule family per store profile.

A store is described by a profile row (label, base URL, extractor family,
price floor, offer cap), so adding a retailer is a data change. Cards are
joined to their profile and every rule runs as a column expression in a single
pass; only the 'anchors' family needs per-fetch ordering (first offer per link,
then a cap per fetch), which runs after one shuffle on fetch_id. A fetch is one
result page, so its cards are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import currency_tokens, digits_commas, loose_value, loose_value_cents, money_br
from vitrine.functions.text import cut_name, first_containing, lines, longest, non_empty, resolve_link, strip

PLACEHOLDER_NAME = "Nome não detectado"
SEARCH_PAGE_MARKER = "O que você procurava"
EXTRACTORS = ("lines", "anchors", "price_element", "min_token")

OFFER_COLUMNS = ["fetch_id", "card_pos", "product_name", "price_text", "store", "url", "term", "observed_at"]
_RULE_TYPE = "struct<product_name:string,price_text:string,url:string,keep:boolean>"


def _rule(product_name: Column, price_text: Column, url: Column, keep: Column) -> Column:
    return F.struct(
        product_name.cast("string").alias("product_name"),
        price_text.cast("string").alias("price_text"),
        url.cast("string").alias("url"),
        F.coalesce(keep, F.lit(False)).alias("keep"),
    )


def lines_rule() -> Column:
    """Longest name line (over 10 characters, no 'R$' or 'Review'), first 'R$' line, base URL plus link."""
    ls = lines("text")
    names = F.filter(ls, lambda x: (F.length(x) > 10) & ~x.contains("R$") & ~x.contains("Review"))
    name = cut_name(F.coalesce(longest(names), F.lit(PLACEHOLDER_NAME)))
    price = first_containing(ls, "R$")
    has_anchor, href = F.col("has_anchor"), F.col("href")
    url = F.when(~has_anchor, F.lit("")).otherwise(F.concat(F.col("base_url"), href))
    keep = price.isNotNull() & ~(has_anchor & href.isNull())
    return _rule(name, price, url, keep)


def anchors_rule() -> Column:
    """Link cards with 'R$' and over 20 characters: longest clean line, first 'R$' line of all lines."""
    text = F.col("text")
    ls = lines(text)
    clean = F.filter(ls, lambda x: ~x.contains("Frete") & ~x.contains("Review") & ~x.contains("%"))
    keep = text.contains("R$") & (F.length(text) > 20) & F.col("href").isNotNull() & (F.size(clean) > 0)
    return _rule(cut_name(longest(clean)), first_containing(ls, "R$"), resolve_link("base_url", "href"), keep)


def price_element_rule() -> Column:
    """Title or stripped link text; the stripped price element, else the first currency token; above the floor."""
    name = cut_name(F.coalesce(non_empty(F.col("anchor_title")), strip(F.col("anchor_text"))))
    price = F.coalesce(non_empty(strip(F.col("price_element"))), F.try_element_at(currency_tokens("text"), F.lit(1)))
    value = loose_value(price)
    keep = F.col("has_anchor") & value.isNotNull() & (value > F.col("price_floor").cast("double"))
    return _rule(name, price, resolve_link("base_url", "href"), keep)


def min_token_rule() -> Column:
    """Heading name; the smallest currency token above the floor, rewritten as 'R$ 1.234,56'."""
    heading = F.col("heading")
    name = F.when(heading.isNotNull(), heading).otherwise(
        F.coalesce(non_empty(F.col("anchor_title")), F.col("anchor_text"))
    )
    tokens = currency_tokens("text")
    unreadable = F.exists(tokens, lambda t: (digits_commas(t) != "") & ~digits_commas(t).rlike("[0-9]"))
    values = F.transform(tokens, lambda t: F.struct(loose_value(t).alias("v"), loose_value_cents(t).alias("c")))
    floor = F.col("price_floor").cast("double")
    candidates = F.filter(values, lambda x: x["v"] > floor)
    smallest = F.array_min(candidates)
    keep = (
        F.col("has_anchor")
        & ~F.coalesce(name.contains(SEARCH_PAGE_MARKER), F.lit(False))
        & ~F.coalesce(unreadable, F.lit(False))
        & (F.size(candidates) > 0)
    )
    return _rule(cut_name(name), money_br(smallest["c"]), resolve_link("base_url", "href"), keep)


def extraction_rule() -> Column:
    """The rule of each card's extractor family; a card of an unknown family is not kept."""
    ex = F.col("extractor")
    return (
        F.when(ex == "lines", lines_rule())
        .when(ex == "anchors", anchors_rule())
        .when(ex == "price_element", price_element_rule())
        .when(ex == "min_token", min_token_rule())
        .otherwise(F.lit(None).cast(_RULE_TYPE))
    )


def routed_cards(cards: DataFrame, stores: DataFrame, extractors=None, enabled_only: bool = False) -> DataFrame:
    """Cards with their store's profile, matched on the exact store label.

    The profile table holds one row per store; the join is broadcast by the
    planner from its size and otherwise shuffled.
    """
    profiles = stores.select("store", "base_url", "extractor", "price_floor", "offer_cap", "enabled")
    if enabled_only:
        profiles = profiles.where(F.col("enabled"))
    if extractors is not None:
        profiles = profiles.where(F.col("extractor").isin(list(extractors)))
    return cards.join(profiles, "store")


def extract_candidates(routed: DataFrame) -> DataFrame:
    """One candidate offer per kept card (identical repeated cards counted once), before per-fetch steps."""
    offers = routed.select(
        "fetch_id", "card_pos", "store", "term", "observed_at", "extractor", "offer_cap", extraction_rule().alias("_r")
    ).where(F.col("_r.keep"))
    return offers.select(
        "fetch_id",
        "card_pos",
        F.col("_r.product_name").alias("product_name"),
        F.col("_r.price_text").alias("price_text"),
        "store",
        F.col("_r.url").alias("url"),
        "term",
        "observed_at",
        "extractor",
        "offer_cap",
    )


def per_fetch_rules(candidates: DataFrame, cap: bool = True, max_cap: int | None = None) -> DataFrame:
    """Copies of a card collapse; for 'anchors' stores the first offer per link within a fetch is kept,
    then at most ``offer_cap`` offers per fetch in card order.

    The first-per-link step is a grouped minimum on (fetch, link) with a
    map-side partial step, and the cap is a top-n per fetch that Spark limits
    within each task before shuffling, so even a very large fetch never has
    to sit whole in one task. ``max_cap`` (the largest cap of any store)
    bounds that top-n; by default it is read from the candidates.
    """
    anchors = F.col("extractor") == "anchors"
    same_offer = F.when(anchors, F.concat(F.lit("link:"), F.col("url"))).otherwise(
        F.concat(F.lit("card:"), F.col("card_pos").cast("string"))
    )
    columns = [c for c in candidates.columns if c != "fetch_id"]
    firsts = (
        candidates.groupBy("fetch_id", same_offer.alias("_same"))
        .agg(F.min(F.struct(*columns)).alias("_r"))
        .select("fetch_id", *[F.col(f"_r.{c}").alias(c) for c in columns])
    )
    capped = anchors & F.col("offer_cap").isNotNull()
    if not cap:
        return firsts.where(anchors)
    if max_cap is None:
        max_cap = candidates.where(capped).agg(F.max("offer_cap")).first()[0] or 0
    position = F.row_number().over(Window.partitionBy("fetch_id").orderBy("card_pos"))
    limited = (
        firsts.where(capped)
        .withColumn("_pos", position)
        .where((F.col("_pos") <= F.lit(int(max_cap))) & (F.col("_pos") <= F.col("offer_cap")))
        .drop("_pos")
    )
    return limited.unionByName(firsts.where(~capped))


def offers_from(cards: DataFrame, stores: DataFrame, extractor: str) -> DataFrame:
    """Offers of one extractor family without per-fetch steps (copies of a card counted once)."""
    routed = routed_cards(cards, stores, [extractor])
    return extract_candidates(routed).select(*OFFER_COLUMNS).distinct()


def largest_cap(stores: DataFrame) -> int:
    """The largest per-fetch offer cap of any store (a single value from the small profile table)."""
    return int(stores.agg(F.max("offer_cap")).first()[0] or 0)


def dedupe_offer_urls(cards: DataFrame, stores: DataFrame) -> DataFrame:
    """'anchors' offers: the first valid offer per link within each fetch."""
    candidates = extract_candidates(routed_cards(cards, stores, ["anchors"]))
    return per_fetch_rules(candidates, cap=False).select(*OFFER_COLUMNS)


def cap_offers_per_fetch(cards: DataFrame, stores: DataFrame) -> DataFrame:
    """'anchors' offers after link deduplication, at most the store's cap per fetch in card order."""
    candidates = extract_candidates(routed_cards(cards, stores, ["anchors"]))
    return per_fetch_rules(candidates, max_cap=largest_cap(stores)).select(*OFFER_COLUMNS)


def collect_offers(cards: DataFrame, stores: DataFrame) -> DataFrame:
    """Every card routed to its store's extractor; the bag union of all enabled stores' offers."""
    candidates = extract_candidates(routed_cards(cards, stores, enabled_only=True))
    return per_fetch_rules(candidates, max_cap=largest_cap(stores)).select(*OFFER_COLUMNS)


def price_candidates(cards: DataFrame) -> DataFrame:
    """Every currency token of each card's text, in order, with its loose value."""
    distinct_cards = cards.select("fetch_id", "card_pos", "text").distinct()
    return distinct_cards.select(
        "fetch_id", "card_pos", F.posexplode(currency_tokens("text")).alias("token_pos", "token")
    ).select(
        "fetch_id",
        "card_pos",
        F.col("token_pos").cast("bigint").alias("token_pos"),
        "token",
        loose_value("token").alias("loose_value"),
    )


def plan_fetches(terms: DataFrame, stores: DataFrame) -> DataFrame:
    """The collector's work list: every tracked term with every enabled store and its search URL.

    The result is by definition terms times stores; Spark broadcasts the store
    list while it is small.
    """
    enabled = stores.where(F.col("enabled")).select("store", "search_prefix", "space_rule")
    pairs = terms.select("term").crossJoin(enabled)
    url = F.concat(F.col("search_prefix"), F.replace(F.col("term"), F.lit(" "), F.col("space_rule")))
    return pairs.select("term", "store", url.alias("search_url"))


def fetch_coverage(plan: DataFrame, cards: DataFrame, offers: DataFrame) -> DataFrame:
    """Per planned (term, store): fetches captured, offers extracted, fetches without offers, last offer time."""
    fetches = cards.select("term", "store", "fetch_id").distinct()
    per_fetch = offers.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_n"))
    fetch_stats = (
        fetches.join(per_fetch, "fetch_id", "left")
        .groupBy("term", "store")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(F.col("_n").isNull()).alias("empty_fetches"),
        )
    )
    offer_stats = offers.groupBy("term", "store").agg(
        F.count(F.lit(1)).alias("offers"), F.max("observed_at").alias("last_offer_at")
    )
    return (
        plan.select("term", "store")
        .join(fetch_stats, ["term", "store"], "left")
        .join(offer_stats, ["term", "store"], "left")
        .select(
            "term",
            "store",
            F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
            F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
            F.coalesce("empty_fetches", F.lit(0)).cast("bigint").alias("empty_fetches"),
            "last_offer_at",
        )
    )
