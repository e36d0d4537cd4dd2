"""Vectors compressed to one byte a part, by codebooks fitted to them.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook. To find it, the entries' coordinates are sorted
in every dimension, and each place of that order carries a bitmask of the
entries before it. A radius around the part selects a range of places in every
dimension; two masks give the entries in a range, and those left after all
dimensions are combined are the only ones whose distance is computed. A radius
that held no entry, or only farther ones, grows until the nearest is certain.

Arithmetic is in whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vectors import matrix

# Vectors searched at a time.
SEARCHED_ROWS = 2_048


class Codebook:
    """Entries for one part of a vector, arranged for the search of the nearest one."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        number = np.arange(size)
        bits = np.zeros((size, -(-size // 64)), "<u8")
        bits[number, number // 64] = np.uint64(1) << (number % 64).astype("u8")
        # masks[d, i]: the entries with the i smallest coordinates in dimension d.
        self.masks = np.zeros((dims, size + 1, bits.shape[1]), "<u8")
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        self.spacing = self._spacing()

    def _spacing(self) -> int:
        """How far an entry usually is from the next one."""
        nearest = [np.sort(((self.entries - entry) ** 2).sum(axis=1))[:2].max() for entry in self.entries]
        return max(1, int(np.sqrt(np.median(nearest))))

    def within(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(part, entry) wherever no coordinate differs by more than the part's radius, in this order."""
        left = np.full((len(parts), self.masks.shape[2]), ~np.uint64(0), "<u8")
        for dim, masks in enumerate(self.masks):
            low = np.searchsorted(self.sorted[:, dim], parts[:, dim] - radius, "left")
            high = np.searchsorted(self.sorted[:, dim], parts[:, dim] + radius, "right")
            left &= masks[high] ^ masks[low]
        return np.nonzero(np.unpackbits(left.view("u1"), axis=1, bitorder="little"))

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part, ties to the lower number, and its squared distance."""
        found, distance = np.zeros(len(parts), "int64"), np.zeros(len(parts), "int64")
        open_rows, radius = np.arange(len(parts)), np.full(len(parts), self.spacing)
        while len(open_rows):
            rows, entries = self.within(parts[open_rows], radius)
            squares = ((parts[open_rows[rows]] - self.entries[entries]) ** 2).sum(axis=1)
            at, starts = np.unique(rows, return_index=True)
            radius = radius * 2
            if len(at):
                least = np.minimum.reduceat(squares, starts)
                ties = np.flatnonzero(squares == np.repeat(least, np.diff(np.append(starts, len(rows)))))
                _, first = np.unique(rows[ties], return_index=True)
                found[open_rows[at]], distance[open_rows[at]] = entries[ties[first]], least
                # An entry at this distance settles the radius: none outside it can be nearer.
                settled = least <= (radius[at] // 2) ** 2
                radius[at] = np.where(settled, -1, np.ceil(np.sqrt(least.astype("float64"))).astype("int64") + 1)
            open_rows, radius = open_rows[radius >= 0], radius[radius >= 0]
        return found, distance


def assign(vectors: np.ndarray, codebooks: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """The entry of every part of every vector, and its squared distance."""
    codes, distances = np.zeros((2, len(vectors), len(codebooks)), "int64")
    for start in range(0, len(vectors), SEARCHED_ROWS):
        rows = slice(start, start + SEARCHED_ROWS)
        for n, (book, part) in enumerate(zip(codebooks, np.split(vectors[rows], len(codebooks), axis=1))):
            codes[rows, n], distances[rows, n] = book.nearest(part)
    return codes, distances


def _entry_sums(codebooks: list[Codebook], vector: str):
    """For every part and entry, the sum of the parts assigned to it and their number, over the rows of a task."""

    def sums(batches):
        shape = [len(codebooks), len(codebooks[0].entries)]
        totals, counts = np.zeros([*shape, codebooks[0].entries.shape[1]], "int64"), np.zeros(shape, "int64")
        for batch in batches:
            vectors = matrix(batch[vector])
            codes, _ = assign(vectors, codebooks)
            for n, part in enumerate(np.split(vectors, len(codebooks), axis=1)):
                np.add.at(totals[n], codes[:, n], part)
                np.add.at(counts[n], codes[:, n], 1)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], pa.array(list(totals[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", "total"])

    return sums


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[Codebook]:
    """A codebook for each of ``parts`` equal consecutive parts of the vectors; none without vectors.

    ``vectors`` holds array<bigint> of one length, as ``whole_vectors`` makes
    them; it is read once a round. Codebooks start as the parts of the vectors
    with the smallest keys (repeated keys: the smaller vector first). A round
    moves each entry to the rounded-down mean of the parts nearest to it; an
    entry that no part is nearest to stays. What comes to the driver are sums
    for each entry, so it depends on ``parts`` and ``entries`` alone.
    """
    first = vectors.orderBy(key, vector).limit(entries).select(vector).collect()
    if not first:
        return []
    start = np.array([row[0] for row in first], "int64")
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = [Codebook(part) for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        sums = vectors.select(vector).mapInArrow(_entry_sums(codebooks, vector), "part bigint, entry bigint, n bigint, total array<bigint>")
        places = sums.select("part", "entry", "n", F.posexplode("total").alias("place", "value"))
        means = places.groupBy("part", "entry", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        moved = [book.entries.copy() for book in codebooks]
        for row in means.collect():
            moved[row.part][row.entry, row.place] = int(row.total) // row.n
        codebooks = [Codebook(book) for book in moved]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[Codebook], vector: str) -> DataFrame:
    """``vectors`` with ``codes``, an entry's number for each part, and ``error``, the squared distance, in place of the vector.

    Other columns stay as they are, but for those named codes or error.
    """
    kept = [c for c in vectors.columns if c not in (vector, "codes", "error")]

    def encode(batches):
        for batch in batches:
            codes, distances = assign(matrix(batch[vector]), codebooks)
            columns = [*[batch[c] for c in kept], pa.array(list(codes), pa.list_(pa.int64())), pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "codes", "error"])

    schema = vectors.select(*kept, F.lit(None).cast("array<bigint>").alias("codes"), F.lit(None).cast("bigint").alias("error")).schema
    return vectors.mapInArrow(encode, schema) if codebooks else vectors.sparkSession.createDataFrame([], schema)


def decode_vector(codes, codebooks: list[Codebook]) -> np.ndarray:
    """The vector that ``codes`` stand for."""
    return np.concatenate([book.entries[code] for code, book in zip(codes, codebooks)])
