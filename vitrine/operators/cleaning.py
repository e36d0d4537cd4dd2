"""From raw bronze offers to the cleaned silver shape.

Price text is parsed with built-in regular-expression and array functions, so
the whole cleaning step is one narrow, codegen-friendly projection followed by
one shuffle on ``offer_id`` that collapses redelivered copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.money import compat_price, parse_price, strict_price

SILVER_COLUMNS = ["offer_id", "product_name", "price", "store", "term", "url", "observed_at", "processed_at"]

# Legacy column names of offer frames (database columns and JSON export keys)
# and the standard name each maps to.
LEGACY_ALIASES = {
    "id_bronze": "offer_id",
    "produto_nome": "product_name",
    "nome_produto": "product_name",
    "produto": "product_name",
    "preco_final": "price",
    "preco_atual": "price",
    "concorrente": "store",
    "loja": "store",
    "url_fonte": "url",
    "link": "url",
    "termo_busca": "term",
}
# Time columns in order of preference; the first one present becomes observed_at.
TIME_COLUMNS = ["observed_at", "data_processamento", "data_hora", "data_coleta", "processed_at", "timestamp"]


# Columns that identify a delivered offer. Copies of an offer_id agree on all
# of them, so grouping on them as well keeps one row per offer_id while
# letting filters on term, store and observation time reach the Parquet scan.
OFFER_IDENTITY = ("offer_id", "term", "store", "observed_at")


def distinct_offers(rows: DataFrame) -> DataFrame:
    """Collapse rows delivered more than once: one row per offer_id.

    Copies of an offer_id are identical, so any copy will do. The other
    columns (name, link, price) stay prunable: a job that does not need them
    neither reads nor shuffles them. Copies are collapsed map-side first, so an
    offer delivered very many times does not load one task.
    """
    return rows.dropDuplicates([c for c in OFFER_IDENTITY if c in rows.columns])


def normalize_prices(bronze: DataFrame, grammar: str = "compat") -> DataFrame:
    """One row per offer_id with its raw price text and the parsed price (zero kept)."""
    return distinct_offers(bronze.select("offer_id", "price_text")).withColumn(
        "price", parse_price("price_text", grammar)
    )


def priced_sightings(bronze: DataFrame, grammar: str = "compat") -> DataFrame:
    """Rows with a price above zero, redelivered copies included, for jobs that collapse copies themselves.

    Such a job can first cut a row down to what it needs, so long names and links
    are never shuffled.
    """
    return bronze.withColumn("price", parse_price("price_text", grammar)).where("price > 0").drop("price_text")


def clean_offers(bronze: DataFrame, run_ts: dt.datetime, grammar: str = "compat") -> DataFrame:
    """Silver rows: parsed price, NULL and zero prices dropped, bronze id kept, run time stamped.

    The price is parsed once per row, before copies are collapsed; the
    NULL-and-zero filter then reads the collapsed rows, so the optimizer cannot
    copy the parse into a second place.
    """
    parsed = bronze.select(
        "offer_id",
        "product_name",
        parse_price("price_text", grammar).alias("price"),
        "store",
        "term",
        "url",
        "observed_at",
    )
    # Parsed prices are never negative, so "> 0" drops NULL and zero in one test.
    kept = distinct_offers(parsed).where(F.col("price") > 0)
    return kept.withColumn("processed_at", F.lit(run_ts).cast("timestamp")).select(*SILVER_COLUMNS)


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze offers that cleaning drops, with the reason: null_text, no_price or zero_price."""
    price = compat_price("price_text")
    reason = (
        F.when(F.col("price_text").isNull(), "null_text")
        .when(price.isNull(), "no_price")
        .when(price == 0, "zero_price")
    )
    return distinct_offers(
        bronze.select("offer_id", "price_text", "store", "term", "observed_at", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )
    )


def price_parse_audit(bronze: DataFrame) -> DataFrame:
    """Per store, offers where the legacy and strict grammars disagree (NULL vs value differs)."""
    both = distinct_offers(bronze.select("offer_id", "store", "price_text")).select(
        "store", compat_price("price_text").alias("compat"), strict_price("price_text").alias("strict")
    )
    return both.groupBy("store").agg(
        F.count("*").alias("offers"),
        F.count_if(F.col("compat").isNull()).alias("compat_null"),
        F.count_if(F.col("strict").isNull()).alias("strict_null"),
        F.count_if(~F.col("compat").eqNullSafe(F.col("strict"))).alias("disagree"),
    )


def redelivered_offers(bronze: DataFrame) -> DataFrame:
    """One row per offer_id stored more than once, with its number of copies."""
    return (
        bronze.groupBy("offer_id", "store", "term", "observed_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conform_columns(df: DataFrame, aliases: dict | None = None, time_columns: list | None = None) -> DataFrame:
    """Rename known legacy aliases to the standard names.

    The first time column present becomes ``observed_at``; a frame with no time
    column is rejected. A standard name already present is kept as it is.
    """
    aliases = LEGACY_ALIASES if aliases is None else aliases
    time_columns = TIME_COLUMNS if time_columns is None else time_columns
    present = df.columns
    time_col = next((c for c in time_columns if c in present), None)
    if time_col is None:
        raise ValueError(f"no time column among {time_columns}; columns are {present}")
    renames = {}
    taken = set(present)
    if time_col != "observed_at":
        renames[time_col] = "observed_at"
        taken.add("observed_at")
    for old, new in aliases.items():
        if old in present and old not in renames and new not in taken:
            renames[old] = new
            taken.add(new)
    return df.withColumnsRenamed(renames)
