"""Declared schemas of the input tables and of the layers this library writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 2)
MEDIAN = DecimalType(20, 3)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRONZE = _schema(
    ("offer_id", LongType()),
    ("product_name", StringType()),
    ("price_text", StringType()),
    ("store", StringType()),
    ("url", StringType()),
    ("term", StringType()),
    ("observed_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

SILVER = _schema(
    ("offer_id", LongType()),
    ("product_name", StringType()),
    ("price", PRICE),
    ("store", StringType()),
    ("term", StringType()),
    ("url", StringType()),
    ("observed_at", TimestampType()),
    ("processed_at", TimestampType()),
)

GOLD = _schema(
    ("term", StringType()),
    ("snapshot_date", DateType()),
    ("cheapest_store", StringType()),
    ("min_price", PRICE),
    ("avg_price", PRICE),
    ("max_price", PRICE),
    ("offer_count", LongType()),
)

CARDS = _schema(
    ("fetch_id", StringType()),
    ("card_pos", LongType()),
    ("term", StringType()),
    ("store", StringType()),
    ("observed_at", TimestampType()),
    ("text", StringType()),
    ("has_anchor", BooleanType()),
    ("href", StringType()),
    ("anchor_title", StringType()),
    ("anchor_text", StringType()),
    ("heading", StringType()),
    ("price_element", StringType()),
)

PAGES = _schema(
    ("fetch_id", StringType()),
    ("term", StringType()),
    ("store", StringType()),
    ("observed_at", TimestampType()),
    ("url", StringType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

JSON_SNAPSHOTS = _schema(
    ("file_name", StringType()),
    ("term", StringType()),
    ("body", StringType()),
)

OWN_PRICES = _schema(
    ("term", StringType()),
    ("effective_date", DateType()),
    ("own_price", PRICE),
    ("update_seq", LongType()),
    ("entered_at", TimestampType()),
)

OFFER_REVIEWS = _schema(
    ("offer_id", LongType()),
    ("verdict", StringType()),
    ("reviewer", StringType()),
    ("reviewed_at", TimestampType()),
)

SEARCH_TERMS = _schema(
    ("term_id", LongType()),
    ("term", StringType()),
    ("added_at", TimestampType()),
    ("added_by", StringType()),
    ("active", BooleanType()),
)

STORE_PROFILES = _schema(
    ("store_id", LongType()),
    ("store", StringType()),
    ("base_url", StringType()),
    ("search_prefix", StringType()),
    ("space_rule", StringType()),
    ("extractor", StringType()),
    ("card_selector", StringType()),
    ("price_floor", PRICE),
    ("offer_cap", IntegerType()),
    ("enabled", BooleanType()),
)

OFFERS = _schema(
    ("fetch_id", StringType()),
    ("card_pos", LongType()),
    ("product_name", StringType()),
    ("price_text", StringType()),
    ("store", StringType()),
    ("url", StringType()),
    ("term", StringType()),
    ("observed_at", TimestampType()),
)

ALERTS = _schema(
    ("run_id", StringType()),
    ("term", StringType()),
    ("snapshot_date", DateType()),
    ("kind", StringType()),
    ("own_price", PRICE),
    ("min_price", PRICE),
    ("cheapest_store", StringType()),
    ("suggested_change", PRICE),
    ("message", StringType()),
)

JSON_OFFER = _schema(
    ("produto", StringType()),
    ("preco_atual", DoubleType()),
    ("loja", StringType()),
    ("link", StringType()),
    ("timestamp", StringType()),
)

# Tables that the jobs read, by file name.
INPUT_TABLES = {
    "bronze_offers": BRONZE,
    "card_captures": CARDS,
    "page_captures": PAGES,
    "json_snapshots": JSON_SNAPSHOTS,
    "own_prices": OWN_PRICES,
    "offer_reviews": OFFER_REVIEWS,
    "search_terms": SEARCH_TERMS,
    "store_profiles": STORE_PROFILES,
}
