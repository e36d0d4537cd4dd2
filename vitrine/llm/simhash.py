"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar texts differ in few bits. The fingerprint is split
into blocks; a pair within ``max_distance`` bits leaves at least
``BLOCKS - max_distance`` blocks untouched, so it is found by joining on every
choice of that many blocks, and then verified by its Hamming distance.

Only distinct fingerprints are joined. Where many of them share a block value,
as in a large group of lightly edited copies, pairs would grow with the square
of the group. Those fingerprints are linked instead through the values that lie
within half the distance of both, which finds the same links in linear size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import document_key
from vitrine.operators.components import connected_components
from vitrine.session import saved

BITS = 64
HASH_SEED = 42
# Distinct fingerprints under one block value up to which pairs are compared directly.
CROWDED = 64
# Shingle hashes turned into bits at a time, which bounds the memory of very long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned SimHash of a text: ASCII case folded, words split at ASCII white space; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=count)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        chunk = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row (doc_id, key, fingerprint) per document, key being its ``document_key``; the fingerprint is the 64 bits as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), document_key().alias("key"), "text")
    return rows.mapInPandas(hashed, "doc_id long, key long, fingerprint long")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_values(prints: DataFrame, max_distance: int) -> DataFrame:
    """(print, choice, value): the bits of every choice of blocks that a close pair may leave untouched."""
    blocks = max_distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    choices = [_signed(sum(masks[i] for i in chosen)) for chosen in combinations(range(blocks), blocks - max_distance)]
    rows = F.array(
        *[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(choices)]
    )
    return prints.select("print", F.inline(rows))


def _links_by_midpoint(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links among ``prints`` without pairing them.

    Two values are within d bits of each other exactly when some midpoint lies
    within ceil(d/2) bits of one and floor(d/2) of the other. Everything near a
    midpoint is linked to one value that is at most floor(d/2) away from it.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = [(n, _signed(sum(1 << b for b in bits))) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    around = prints.select(
        "print",
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("bits"), F.lit(m).alias("flip")) for n, m in flips])
        ),
    ).select("print", "bits", F.col("print").bitwiseXOR(F.col("flip")).alias("midpoint"))
    hubs = (
        around.groupBy("midpoint")
        .agg(F.min(F.when(F.col("bits") <= near, F.col("print"))).alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND hub IS NOT NULL")
    )
    return around.join(hubs, "midpoint").where("print != hub").select(F.col("print").alias("a"), F.col("hub").alias("b"))


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect every two values of ``prints`` (print, distinct) at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    values = _block_values(prints, max_distance)
    crowded = values.groupBy("choice", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
    crowded = saved(crowded.drop("n"), "simhash-crowded")
    sparse = values.join(crowded, ["choice", "value"], "left_anti")
    pairs = (
        sparse.withColumnRenamed("print", "a")
        .join(sparse.withColumnRenamed("print", "b"), ["choice", "value"])
        .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_distance))
        .select("a", "b")
    )
    dense = values.join(crowded, ["choice", "value"], "left_semi").select("print").distinct()
    return pairs.union(_links_by_midpoint(dense, max_distance))


def _first_of_groups(hashed: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first): for every distinct fingerprint the document of the smallest doc_id in its group.

    first has the doc_id and key of that document; one without a doc_id comes after all others.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = saved(hashed.groupBy(F.col("fingerprint").alias("print")).agg(F.min(document).alias("first")), "simhash-distinct")
    parts = connected_components(fingerprint_links(distinct.select("print"), max_distance))
    labelled = distinct.join(parts, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("part")
    )
    smallest = labelled.groupBy("part").agg(F.min("first").alias("first"))
    return labelled.drop("first").join(smallest, "part").select(F.col("print").alias("fingerprint"), "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents belong together when a chain of fingerprints, each at most
    ``max_distance`` bits from the next, joins them; component_id is the
    smallest doc_id among them. NULL and blank texts have fingerprint zero and
    are linked like any other. Repeated rows stay repeated. A NULL doc_id is
    kept, and never names a component that has another id.
    """
    hashed = saved(fingerprints(docs, shingle_words), "simhash-fingerprints")
    return hashed.join(_first_of_groups(hashed, max_distance), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of every near-duplicate group, and no other.

    All columns are returned as they are. Of repeated rows with one doc_id and
    text, one stays. Documents without a doc_id are told apart by their texts.
    """
    hashed = saved(fingerprints(docs, shingle_words), "simhash-fingerprints")
    kept = _first_of_groups(hashed, max_distance).select(F.col("first.key").alias("__kept"))
    chosen = docs.withColumn("__key", document_key()).join(kept, F.col("__key") == F.col("__kept"), "left_semi")
    return chosen.dropDuplicates(["__key"]).drop("__key")
