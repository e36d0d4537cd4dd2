"""Token ids of a corpus in compressed files, in the order of the documents.

A file row is a segment: whole consecutive documents whose ids are packed in
blocks of ``BLOCK`` by patched frame of reference. Each block stores the
distance of its ids from the block's smallest, in as many bits as all but the
largest tenth need; the larger ones keep their upper bits in an exception list.
An index of block starts lets a reader unpack any range of ids alone.

Segments are Parquet rows, so they are written, found and read on any file
system that Spark reaches, and a failed task leaves nothing behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK = 256
# Share of a block's ids that the packed width must hold; the rest are exceptions.
PACKED_SHARE = 0.9
SEGMENT_IDS = 1 << 20
REMEMBERED_WORDS = 700_000
SEGMENT_SCHEMA = (
    "part int, segment int, first_in_part long, doc_ids array<long>, n_tokens array<long>, n_ids long, "
    "mins binary, widths binary, block_starts binary, packed binary, exception_at binary, exception_high binary"
)


class WordEncoder:
    """Encodes texts with a tokenizer, word by word where that gives the same ids.

    A tokenizer that drops white space and never looks across it encodes a text
    as its words one after the other, so each distinct word is encoded once and
    remembered. A probe text shows whether a tokenizer is of this kind; with any
    other, and for texts that may hold a special token, texts are encoded whole.
    """

    PROBE = "To be, or not\nto be: that's  the Q1"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.by_word = self._whole(self.PROBE) == b"".join(self._whole(w) for w in self.PROBE.lower().split())
        self.plain = self.by_word and self._whole("probing") == self._letters("probing")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype="<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        known = self.words.get(word)
        if known is None:
            if self.plain and word.isalpha():
                known = self._letters(word.decode())
            elif self.plain and word[-1:] in (b",", b".") and word[:-1].isalpha():
                known = self._word(word[:-1]) + self._word(word[-1:])
            else:
                known = self._whole(word.decode())
            if len(self.words) < REMEMBERED_WORDS:
                self.words[word] = known
        return known

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word or "<|" in text:
            return self._whole(text)
        words = text.encode("utf-8", "replace").lower().split()
        coded = list(map(self.words.get, words))
        if None in coded:
            coded = [code if code is not None else self._word(word) for word, code in zip(words, coded)]
        return b"".join(coded)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_dir: str | None) -> WordEncoder:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return WordEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value below 2**32."""
    return np.frexp(values.astype(np.float64))[1]


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Packed blocks of ``ids`` (unsigned 32-bit); the last block is filled up with its last id."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint64)
    grid[: len(ids)] = ids
    grid = grid.reshape(blocks, BLOCK)
    mins = grid.min(axis=1, initial=1 << 32)
    grid -= mins[:, None]
    rank = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    widths = _bits(np.partition(grid, rank, axis=1)[:, rank]).astype(np.uint8)
    high = grid >> widths.astype(np.uint64)[:, None]
    at = np.flatnonzero(high)
    sizes = widths.astype(np.int64) * (BLOCK // 64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    packed = np.zeros(starts[-1], dtype="<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        low = np.ascontiguousarray((grid[chosen] & np.uint64((1 << width) - 1)).reshape(-1, 64).T)
        words = np.zeros((width, low.shape[1]), dtype=np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[word] |= low[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= low[i] >> np.uint64(64 - shift)
        places = starts[chosen][:, None] + np.arange(width * (BLOCK // 64))
        packed[places] = words.T.reshape(len(chosen), -1)
    return {
        "mins": mins.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "block_starts": starts.astype("<u8").tobytes(),
        "packed": packed.tobytes(),
        "exception_at": at.astype("<u4").tobytes(),
        "exception_high": high.reshape(-1)[at].astype("<u4").tobytes(),
    }


def unpack(segment, n_ids: int, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of a packed segment as unsigned 32-bit integers; of the blocks from first to last (exclusive) if given."""
    blocks = slice(first_block, last_block)
    mins = np.frombuffer(segment["mins"], "<u4")[blocks].astype(np.uint64)
    widths = np.frombuffer(segment["widths"], np.uint8)[blocks]
    starts = np.frombuffer(segment["block_starts"], "<u8")[:-1][blocks].astype(np.int64)
    packed = np.frombuffer(segment["packed"], "<u8")
    grid = np.zeros((len(mins), BLOCK), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        places = starts[chosen][:, None] + np.arange(width * (BLOCK // 64))
        words = np.ascontiguousarray(packed[places].reshape(-1, width).T)
        low = np.empty((64, words.shape[1]), dtype=np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            low[i] = words[word] >> np.uint64(shift)
            if shift + width > 64:
                low[i] |= words[word + 1] << np.uint64(64 - shift)
        grid[chosen] = (low & np.uint64((1 << width) - 1)).T.reshape(len(chosen), BLOCK)
    flat = grid.reshape(-1)
    at = np.frombuffer(segment["exception_at"], "<u4").astype(np.int64) - first_block * BLOCK
    inside = (at >= 0) & (at < flat.size)
    at = at[inside]
    high = np.frombuffer(segment["exception_high"], "<u4")[inside].astype(np.uint64)
    flat[at] |= high << widths[at // BLOCK].astype(np.uint64)
    return (grid + mins[:, None]).reshape(-1)[: max(0, n_ids - first_block * BLOCK)].astype("<u4")


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer_dir: str | None = None) -> None:
    """Encode every document, append ``end_id`` to it, and write the ids to a new folder in ascending doc_id order.

    NULL and empty texts have the end id alone. A NULL doc_id comes first, and
    rows that share a doc_id are ordered by their text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(tokenizer_dir), TaskContext.get().partitionId()
        segment, before, size, ids, doc_ids, lengths = 0, 0, 0, [], [], []

        def row() -> pd.DataFrame:
            fields = {"part": part, "segment": segment, "first_in_part": before, "doc_ids": doc_ids, "n_tokens": lengths, "n_ids": size}
            return pd.DataFrame([fields | pack(np.frombuffer(b"".join(ids), "<u4"))])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                coded = encoder.encode(text) + end
                ids.append(coded)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(coded) // 4)
                size += lengths[-1]
                if size >= SEGMENT_IDS:
                    yield row()
                    segment, before, size, ids, doc_ids, lengths = segment + 1, before + size, 0, [], [], []
        if doc_ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(packed, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: doc_id, start, n_tokens and ids_crc32, all read from the files.

    start counts the ids of all documents before it; ids_crc32 is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, lengths = unpack(row, row["n_ids"]), np.asarray(row["n_tokens"], dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame(
                    {
                        "part": row["part"],
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in row["doc_ids"]], dtype="Int64"),
                        "start_in_part": row["first_in_part"] + ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends)],
                    }
                )

    # One row per task that wrote, however many documents there are.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    return (
        segments.mapInPandas(unpacked, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_range(spark: SparkSession, path: str, part: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of one written part, unpacking only the blocks that hold them."""
    ends = F.col("first_in_part") + F.col("n_ids")
    rows = spark.read.schema(SEGMENT_SCHEMA).parquet(path).where((F.col("part") == part) & (F.col("first_in_part") < last) & (ends > first))
    found = []
    for row in rows.orderBy("segment").toLocalIterator():
        a, b = max(0, first - row.first_in_part), min(row.n_ids, last - row.first_in_part)
        ids = unpack(row.asDict(), row.n_ids, a // BLOCK, -(-b // BLOCK))
        found.append(ids[a - a // BLOCK * BLOCK : b - a // BLOCK * BLOCK])
    return np.concatenate(found) if found else np.empty(0, dtype="<u4")
