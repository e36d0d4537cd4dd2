"""Captures judged by the URL lists that were in force when they were fetched.

A list is kept as dated entries: on a date, a host, domain or path prefix was
put on the list or taken off it. Each entry becomes validity intervals, and
every capture is joined as of its fetch time with the entries that cover its URL.

A capture is covered by few keys: its host, the domains above it, and the
beginnings of its path. Intervals are also filed under the periods they touch,
so the join is on equal key and period even for a host that has a large share
of all captures or an entry that changed often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30


def _address(url: Column) -> Column:
    """Host and path of a URL in lower case without scheme, user, port, query, fragment and final slash."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    bare = F.regexp_replace(bare, r"^[^/@]*@", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/:]*)\.?:[0-9]*", "$1"), r"/+$", "")


def _period(time: Column) -> Column:
    return F.floor(F.unix_timestamp(time) / (PERIOD_DAYS * 86400))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(key, category, valid_from, valid_to) of dated list entries (pattern, category, listed, dated_at).

    ``listed`` tells whether the pattern was put on the list or taken off. An
    interval lasts until the next entry for the same pattern and category;
    valid_to is NULL while it is still in force. Of entries with one date,
    being listed wins. Entries with a NULL in pattern, listed or dated_at are
    ignored.
    """
    known = entries.where("pattern IS NOT NULL AND listed IS NOT NULL AND dated_at IS NOT NULL")
    dated = known.groupBy(_address(F.col("pattern")).alias("key"), "category", "dated_at").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("key", "category").orderBy("dated_at")
    return (
        dated.withColumn("valid_to", F.lead("dated_at").over(following))
        .where(F.col("listed") & (F.col("key") != ""))
        .select("key", "category", F.col("dated_at").alias("valid_from"), "valid_to")
    )


def _keys(address: Column) -> Column:
    """Every list key that covers an address: host, the domains above it, and every beginning of its path."""
    host = F.split(address, "/")[0]
    labels, segments = F.split(host, r"\."), F.split(address, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda i: F.array_join(F.slice(segments, 1, i), "/"))
    return F.array_union(domains, prefixes)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at) with the list entry that covered it when it was fetched.

    blocked tells whether any entry did; matched_key, category and valid_from
    are those of the longest covering key (then the first category), else NULL.
    A capture without a URL or fetch time is not blocked. Captures that agree in
    all three columns are judged once each, and stay repeated.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    sought = (
        rows.where("url IS NOT NULL AND fetched_at IS NOT NULL")
        .distinct()
        .select("*", _period(F.col("fetched_at")).alias("period"), F.explode(_keys(_address(F.col("url")))).alias("key"))
    )
    last = rows.agg(F.max("fetched_at").alias("last_fetch"))
    until = F.least(F.coalesce("valid_to", "last_fetch"), F.col("last_fetch"))
    filed = (
        validity_intervals(entries)
        .crossJoin(F.broadcast(last))
        .where(F.col("valid_from") <= F.col("last_fetch"))
        .withColumn("period", F.explode(F.sequence(_period(F.col("valid_from")), _period(until))))
        .drop("last_fetch")
    )
    in_force = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    choice = F.struct(-F.length("key"), "key", "category", "valid_from")
    covered = (
        sought.join(filed, ["key", "period"])
        .where(in_force)
        .groupBy(*[F.col(c).alias(f"covered_{c}") for c in rows.columns])
        .agg(F.min_by(F.struct("key", "category", "valid_from"), choice).alias("entry"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"covered_{c}")) for c in rows.columns]
    return rows.join(covered, same, "left").select(
        *rows.columns,
        F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.key").alias("matched_key"),
        F.col("entry.category").alias("category"),
        F.col("entry.valid_from").alias("valid_from"),
    )
