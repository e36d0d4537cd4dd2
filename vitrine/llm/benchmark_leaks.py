"""Benchmark items inside documents, also where a few characters were changed.

An item may differ from the text by an error budget of k edits. Cut into k+1
pieces, it then has at least one piece that stands in the text unchanged. All
pieces of all items are looked up in one pass over each document, and around
every hit the item is verified with Myers' bit-parallel edit distance. A short
item must stand in the text unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import document_key, without_documents
from vitrine.session import saved

# Items are looked up in blocks of about this many characters, one after the
# other, which bounds what the driver and every task hold; a larger benchmark
# takes more passes over the documents.
BLOCK_CHARACTERS = 8_000_000


def normalized(text: str | None) -> str:
    """Lower case with single spaces, the form in which items and documents are compared."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces (offset, text) of about equal length."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """(distance, end): the fewest edits between ``item`` and any part of ``text``, and where that part first ends."""
    masks: dict[str, int] = {}
    for i, character in enumerate(item):
        masks[character] = masks.get(character, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = every, 0, len(item)
    best = (score, 0)
    for end, character in enumerate(text, 1):
        equal = masks.get(character, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & every
        down = plus & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            if score < best[0]:
                best = (score, end)
        up, down = up << 1, down << 1
        plus = (down | ~(vertical | up)) & every
        minus = up & vertical & every
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class LeakFinder:
    """Finds items (id, normalized text) in documents; those of fewer than ``min_chars`` characters as whole words only."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        import ahocorasick

        self.min_chars = min_chars
        self.items = [(i, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for i, text in items if text]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces(text, errors):
                found.setdefault(piece, []).append((number, offset + len(piece)))
        self.lookup = ahocorasick.Automaton()
        for piece, places in found.items():
            self.lookup.add_word(piece, places)
        self.lookup.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, distance, end) of every item in a text, at its best place."""
        text = normalized(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for at, places in self.lookup.iter(text) if text and self.items else ():
            for number, offset in places:
                _, item, errors = self.items[number]
                if len(item) < self.min_chars:
                    if number not in best and whole_words(text, at + 1 - len(item), at + 1):
                        best[number] = (0, at + 1)
                    continue
                # Hits of one occurrence imply starts within the budget of each other, so
                # starts are verified in groups of that size, each once.
                group = (at + 1 - offset) // (errors + 1)
                if (number, group) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, group))
                first = group * (errors + 1)
                low = max(0, first - errors)
                distance, end = best_match(item, text[low : first + len(item) + 2 * errors])
                if distance <= errors and (number not in best or distance < best[number][0]):
                    best[number] = (distance, low + end)
        return [(self.items[number][0], *match) for number, match in sorted(best.items())]


def block_items(items: DataFrame, block: int, blocks: int) -> list[tuple[int, str]]:
    """The items (id, normalized text) of one of ``blocks`` blocks of about equal size."""
    own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
    return [(row.item_id, normalized(row.text)) for row in own.toLocalIterator()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, distance and match_end.

    An item counts as found within ``error_rate`` edits per character, after
    lower-casing and joining white space; match_end is a position in the text so
    normalized. An item of fewer than ``min_chars`` characters, which a few edits
    could turn into another, counts only where it stands unchanged as whole words.
    NULL and blank items are left out. Repeated documents and items give repeated rows.
    """
    clean = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    items = benchmark.select(F.col("item_id").cast("long"), clean.alias("text")).where("text != ''")
    characters = items.agg(F.sum(F.length("text"))).head()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS) or 1
    documents = docs.select(F.col("doc_id").cast("long"), "text")

    def search(block: int) -> DataFrame:
        held = block_items(items, block, blocks)

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = LeakFinder(held, error_rate, min_chars)
            for batch in batches:
                rows = [(i, *leak) for i, text in zip(batch["doc_id"], batch["text"]) for leak in finder.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "match_end"])

        # Written before the next block is collected, so that this one can be let go.
        return saved(documents.mapInPandas(found, "doc_id long, item_id long, distance int, match_end long"), "benchmark-leaks")

    return reduce(DataFrame.unionAll, map(search, range(blocks)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """``docs``, unchanged, without the documents that hold a benchmark item."""
    leaks = find_leaks(docs.select(document_key().alias("doc_id"), "text"), benchmark, error_rate, min_chars)
    return without_documents(docs, leaks.select(F.col("doc_id").alias("key")))
