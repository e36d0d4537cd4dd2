"""N-best segmentation of texts into the pieces of a SentencePiece model, and back.

A text's lattice has an edge for every vocabulary piece that matches at a
position. A forward Viterbi pass gives each position the score of its best
prefix. A backward A* search from the end of the text then uses these scores as
its heuristic; as they are exact, segmentations leave the queue best first.

No piece of the usual vocabularies continues past the end of a word, so the
lattice falls apart into short chunks. Each distinct chunk is searched once and
the best segmentations of the whole text are combined from its chunks.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
# Distinct chunks whose segmentation a worker remembers.
REMEMBERED = 500_000
# Documents whose ids a worker holds before it hands them on.
RETURNED_AT_ONCE = 250
# Digits after the point in which equal scores agree, however they were summed up.
SAME_SCORE = 6
# How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
# Ways to cut a text, finest first; the finest that no vocabulary piece crosses is used.
# Spaces, then signs and digits, then letters; a run of spaces and what follows it; all of it.
SIGNS = r"\x00-\x1f!-@\[-`{-\xbf\u2000-\u206f"
CHUNKS = (rf" *[{SIGNS}]*[^ {SIGNS}]*", r" *[^ ]*", r"(?s:.*)")
SCHEMA = (
    "doc_id long, ids array<int>, score double, "
    "alternatives array<struct<loss: double, edits: array<struct<at: int, dropped: int, ids: array<int>>>>>"
)


def model_bytes(tokenizer_dir: str | None = None) -> bytes:
    """The model file of ``tokenizer_dir`` (default: the folder named by TOKENIZER_DIR); well under a megabyte."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Segmenter:
    """Best segmentations of texts under one SentencePiece model.

    White space is kept as it is and one space is put before the text, as the
    model was trained. Characters outside the vocabulary become their byte
    pieces, or the unknown id in a model that has none.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = self.pieces = SentencePieceProcessor(model_proto=model)
        self.edges: dict[str, tuple[int, float]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        for i in range(len(pieces)):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace("▁", " ")
                self.edges[text] = (i, pieces.get_score(i))
                self.bytes_of.append(text.encode())
        self.unknown_id = pieces.unk_id()
        self.unknown_score = min((s for text, (_, s) in self.edges.items() if text.strip()), default=0.0) - UNKNOWN_PENALTY
        self.chunks = next(re.compile(p) for p in CHUNKS if all(re.fullmatch(p, piece) for piece in self.edges))
        self.longest = max(map(len, self.edges), default=1)
        # The pieces as a tree of characters: each leads to [score or None, what may follow].
        self.tree: dict[str, list] = {}
        for piece, (_, score) in self.edges.items():
            node = self.tree
            for character in piece[:-1]:
                node = node.setdefault(character, [None, {}])[1]
            node.setdefault(piece[-1], [None, {}])[0] = score
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.ranked = lru_cache(maxsize=REMEMBERED // 20)(self.nbest_chunk)

    def _ids(self, piece: str) -> list[int]:
        """Ids of one lattice edge."""
        if piece in self.edges:
            return [self.edges[piece][0]]
        raw = piece.encode("utf-8", "replace")
        return [self.byte_ids[b] for b in raw] if self.byte_ids else [self.unknown_id]

    def _edges_into(self, text: str, end: int) -> Iterator[tuple[int, float]]:
        """(start, score) of the lattice edges that reach a position, the longest first."""
        for start in range(max(0, end - self.longest), end):
            edge = self.edges.get(text[start:end])
            if edge:
                yield start, edge[1]
            elif start == end - 1:
                yield start, self.unknown_score

    def nbest_chunk(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best (score, ids) of a chunk, best first; fewer if it has fewer.

        Scores that agree in ``SAME_SCORE`` digits count as equal. Of equally good
        paths, the search goes on with the one that has come furthest, as a run of
        one character has more of them than could ever be followed.
        """
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score for start, score in self._edges_into(text, end))
        queue, found, order = [(0.0, len(text), 0, 0.0, None)], [], 0
        while queue and len(found) < n:
            _, at, _, behind, path = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path is not None:
                    piece, path = path
                    ids += self._ids(piece)
                found.append((behind, ids))
                continue
            for start, score in self._edges_into(text, at):
                order += 1
                total = behind + score
                loss = round(best[-1] - total - best[start], SAME_SCORE)
                heapq.heappush(queue, (loss, start, order, total, (text[start:at], path)))
        return sorted(found, key=lambda way: -way[0])

    def _best(self, text: str) -> tuple[bytes, float, float]:
        """Ids (as 32-bit integers) and score of a chunk's best segmentation, and how much its runner-up loses.

        The runner-up leaves the best path at one position by another edge and
        follows the best prefix from there.
        """
        size, tree, never = len(text), self.tree, float("-inf")
        best, second, back = [0.0] + [never] * size, [never] * (size + 1), [0] * (size + 1)
        for start in range(size):
            before, node, end = best[start], tree, start
            if text[start] not in self.edges:
                total = before + self.unknown_score
                if total > best[end + 1]:
                    second[end + 1], best[end + 1], back[end + 1] = best[end + 1], total, start
                elif total > second[end + 1]:
                    second[end + 1] = total
            for character in text[start : start + self.longest]:
                step = node.get(character)
                if step is None:
                    break
                end += 1
                score, node = step
                if score is not None:
                    total = before + score
                    if total > best[end]:
                        second[end] = best[end]
                        best[end] = total
                        back[end] = start
                    elif total > second[end]:
                        second[end] = total
        at, spans, loss = size, [], float("inf")
        while at:
            loss = min(loss, best[at] - second[at])
            spans.append(text[back[at] : at])
            at = back[at]
        ids = array("i")
        for piece in reversed(spans):
            ids.extend(self._ids(piece))
        return ids.tobytes(), best[-1], loss

    def nbest(self, text: str | None, n: int = 4):
        """(ids, score, alternatives) of a whole text.

        Each alternative is (loss, edits): its score is ``loss`` below the
        best, and each edit (at, dropped, ids) replaces that many ids of the
        best segmentation. Only the chunks with the ``n - 1`` cheapest
        runners-up can take part in the ``n`` best of the text.
        """
        if not text:
            return np.empty(0, np.int32), 0.0, []
        chunks = self.chunks.findall(" " + text)
        parts = list(map(self.known.get, chunks))
        if None in parts:
            parts = [part or self._remember(chunk) for chunk, part in zip(chunks, parts)]
        coded, scores, losses = zip(*parts)
        return np.frombuffer(b"".join(coded), np.int32), sum(scores), self._alternatives(chunks, coded, losses, n)

    def _remember(self, chunk: str) -> tuple[bytes, float, float]:
        part = self.known.get(chunk)
        if part is None:
            part = self._best(chunk)
            if len(self.known) < REMEMBERED:
                self.known[chunk] = part
        return part

    def _alternatives(self, chunks: list[str], coded: tuple[bytes, ...], losses: tuple[float, ...], n: int):
        cheapest, at = [], {}
        for loss in heapq.nsmallest(n - 1, losses):
            if loss != float("inf"):
                at[loss] = losses.index(loss, at.get(loss, -1) + 1)
                cheapest.append(at[loss])
        cheapest.sort()
        if not cheapest:
            return []
        options = []
        for i in cheapest:
            ranked = self.ranked(chunks[i], n)
            options.append([(ranked[0][0] - score, ids) for score, ids in ranked])
        starts = [sum(map(len, coded[:i])) // 4 for i in cheapest]
        # Best-first over how far down its own ranking each of these chunks goes.
        first = (0,) * len(cheapest)
        queue, seen, found = [(0.0, first)], {first}, []
        while queue and len(found) < n:
            loss, ranks = heapq.heappop(queue)
            found.append((loss, ranks))
            for k, rank in enumerate(ranks):
                after = ranks[:k] + (rank + 1,) + ranks[k + 1 :]
                if rank + 1 < len(options[k]) and after not in seen:
                    seen.add(after)
                    heapq.heappush(queue, (sum(options[j][r][0] for j, r in enumerate(after)), after))
        return [
            (loss, [(starts[k], len(coded[i]) // 4, options[k][r][1]) for k, (i, r) in enumerate(zip(cheapest, ranks)) if r])
            for loss, ranks in found
            if any(ranks)
        ]

    def decode(self, ids) -> str:
        """The text that ``ids`` were made from."""
        return b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")[1:]


def edited(ids, edits) -> list[int]:
    """The ids of an alternative: the best segmentation with its edits applied."""
    out = list(ids)
    for at, dropped, new in sorted(edits, reverse=True):
        out[at : at + dropped] = new
    return out


@lru_cache(maxsize=1)
def segmenter(model: bytes) -> Segmenter:
    """One segmenter per worker process, so that tasks share what it remembers."""
    return Segmenter(model)


def encode_documents(docs: DataFrame, model: bytes, n: int = 4, merged: bool = False) -> DataFrame:
    """One row per document: doc_id, the ids of its best segmentation, its score, and the next ``n - 1`` alternatives.

    With ``merged``, the column merged_ids holds the ids by the model's own merge
    order too. A model trained on BPE pieces meets these when it is used; the
    segmentations by score are for training that varies the pieces of a text.

    NULL and empty texts have no ids, score 0 and no alternatives. Repeated
    rows are encoded each. Ties keep the order in which the search meets them.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = segmenter(model)
        for batch in batches:
            for at in range(0, len(batch), RETURNED_AT_ONCE):
                part = batch.iloc[at : at + RETURNED_AT_ONCE]
                ids, scores, alternatives = zip(*[lattice.nbest(text, n) for text in part["text"]])
                told = [
                    [{"loss": loss, "edits": [dict(zip(("at", "dropped", "ids"), e)) for e in edits]} for loss, edits in ranked]
                    for ranked in alternatives
                ]
                out = {"doc_id": part["doc_id"].array, "ids": ids, "score": scores, "alternatives": told}
                if merged:
                    out["merged_ids"] = [np.array(lattice.pieces.encode(text or ""), np.int32) for text in part["text"]]
                yield pd.DataFrame(out)

    schema = SCHEMA + ", merged_ids array<int>" if merged else SCHEMA
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encoded, schema)


def decoded_text(ids: Column, model: bytes) -> Column:
    """The text that a column of ids was made from."""

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = segmenter(model)
        for batch in batches:
            yield pd.Series([lattice.decode(row.tolist()) for row in batch], dtype=object)

    return F.pandas_udf(decoded, "string")(ids)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """One row (doc_id, text) per encoded document."""
    return encoded.select("doc_id", decoded_text(F.col("ids"), model).alias("text"))
