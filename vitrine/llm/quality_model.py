"""Ordinal regression on graded documents, to select a corpus by expected quality.

A cumulative-link model: every hashed text feature has one weight, shared by
all grades, and ordered thresholds cut the score into grades,
P(grade <= k) = sigmoid(threshold_k - score). It gives each document an expected
grade and the probability of reaching the top grade.

Features are the distinct words of a text, their beginnings (for languages that
build words), their shapes (letters' case and the signs around them), and how
many words repeat the one before. Most features say nothing about quality, so
weights are fitted with an L1 penalty that leaves those at zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import document_key, without_documents

BUCKETS = 1 << 18
# Labelled documents that a model is fitted on, at most; taken by a hash of their id.
TRAINING_DOCUMENTS = 12_000
# Features in fewer of the training documents are left out.
MIN_DOCUMENTS = 8
BEGINNINGS = range(3, 8)
PENALTY = 0.0003
STEPS = 300
REMEMBERED_WORDS = 500_000
# Features that are summed up at once while fitting.
SUMMED_AT_ONCE = 1 << 18

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def _bucket(name: str) -> int:
    return xxhash.xxh64_intdigest(name) % BUCKETS


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a word's shape, of the word without its signs and case, and of its beginnings."""
    shape = _DIGITS.sub("0", _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word))
    core = word.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~").lower()
    starts = [_bucket("start " + core[:n]) for n in BEGINNINGS if n < len(core)]
    return (_bucket("shape " + shape), _bucket("word " + core), *starts)


# Grades given by ``graded``: two reviews, of which none, one or both were passed.
GRADES = 3


def repeat_feature(words: list[str]) -> int:
    """Bucket of the share of words that equal the word before, in eighths rounded up."""
    repeats = sum(map(eq, words, islice(words, 1, None)))
    return _bucket(f"repeats {-(-8 * repeats // max(1, len(words)))}")


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct feature buckets of a text."""
    words = (text or "").split()
    found = {feature for word in set(words) for feature in word_features(word)}
    return np.array(sorted(found | {repeat_feature(words)}), dtype=np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class GradeModel:
    """Shared weights of the features that matter, and one threshold between each two grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= k) for every score and every k below the top grade."""
        return _sigmoid(self.thresholds[None, :] - scores[:, None])


def _parts(places: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``places``, whose groups begin at ``starts``, cut between groups into parts of about ``SUMMED_AT_ONCE``."""
    ends = np.append(starts, len(places))
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(places), SUMMED_AT_ONCE)), len(starts)))
    return [(places[ends[a] : ends[b]], starts[a:b] - starts[a]) for a, b in zip(cuts, cuts[1:])]


def _sums(values: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The sum of ``values`` at the places of each group."""
    return np.concatenate([np.empty(0), *[np.add.reduceat(np.take(values, places, mode="clip"), starts) for places, starts in parts]])


def fit(features: list[np.ndarray], grades: np.ndarray, levels: int = GRADES) -> GradeModel:
    """Maximum likelihood with an L1 penalty on the weights, by accelerated proximal gradient steps.

    ``grades`` are below ``levels``; not all of them need to occur.
    """
    index = np.concatenate([*features, np.empty(0, np.int32)])
    common = np.bincount(index, minlength=BUCKETS) >= MIN_DOCUMENTS
    used, renumber = np.flatnonzero(common), (np.cumsum(common) - 1).astype(np.int32)
    held = common[index]
    owner = np.repeat(np.arange(len(features), dtype=np.int32), [len(f) for f in features])[held]
    column = renumber[index[held]]
    n, size = len(grades), len(used)
    del index, held
    # Sums run over neighbours in memory: features by document, and documents by feature.
    sizes = np.bincount(owner, minlength=n)
    filled = np.flatnonzero(sizes)
    by_document = _parts(column, (np.cumsum(sizes) - sizes)[filled])
    uses = np.bincount(column, minlength=size)
    pairs = column.astype(np.int64)
    pairs *= n
    pairs += owner
    del owner
    pairs.sort()
    pairs %= n
    by_feature = _parts(pairs.astype(np.int32), np.cumsum(uses) - uses)
    del pairs

    shares = np.array([(grades <= k).mean() for k in range(levels - 1)]).clip(0.5 / n, 1 - 0.5 / n)
    thresholds = np.log(shares / (1 - shares))
    weights, ahead, momentum = np.zeros(size), np.zeros(size), 1.0
    # Longest steps that cannot overshoot: a feature's slope is at most half the
    # number of features in the documents that have it.
    pace = 2.0 * n / _sums(sizes.astype(np.float64), by_feature)
    low_edge, high_edge = np.maximum(grades - 1, 0), np.minimum(grades, levels - 2)
    score = np.zeros(n)
    for _ in range(STEPS):
        score[filled] = _sums(ahead, by_document)
        upper = np.where(grades == levels - 1, 1.0, _sigmoid(thresholds[high_edge] - score))
        lower = np.where(grades == 0, 0.0, _sigmoid(thresholds[low_edge] - score))
        chance = (upper - lower).clip(1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (d_upper - d_lower) / n
        gradient = _sums(slope, by_feature)
        moved = ahead - pace * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace * PENALTY, 0.0)
        if (gradient * (new - weights)).sum() > 0:
            momentum = 1.0
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / after * (new - weights), new, after
        for k in range(levels - 1):
            thresholds[k] += 2.0 * (d_upper[grades == k].sum() - d_lower[grades == k + 1].sum()) / n
        thresholds.sort()
    kept = np.flatnonzero(weights)
    return GradeModel(dict(zip(used[kept].tolist(), weights[kept].tolist())), thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): how many of two reviews a document passed, good quality and not toxic.

    Rows with a NULL in any of the three columns are left out; of several
    labels for one document the lowest grade counts.
    """
    rows = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    grade = (F.col("quality") > 0).cast("int") + (F.col("toxic") == 0).cast("int")
    return rows.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(grade).alias("grade"))


def train(docs: DataFrame, grades: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> GradeModel | None:
    """A model fitted on at most ``max_documents`` of the graded documents; None if there are none.

    Features are extracted on the executors; the sample of feature lists, whose
    size this bound limits, is fitted in one process.
    """
    sample = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents).withColumnRenamed("doc_id", "__graded")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sample, F.col("doc_id") == F.col("__graded"))

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [text_features(text).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"], "features": features})

    rows = texts.select("doc_id", "text", "grade").mapInPandas(extracted, "doc_id long, grade int, features binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "features"])
    return fit([np.frombuffer(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy(np.int64))


class Scorer:
    """Scores texts, remembering what each word's two features weigh."""

    def __init__(self, model: GradeModel):
        self.model = model
        self.words: dict[str, tuple[int, ...]] = {}

    def _features(self, word: str) -> tuple[int, ...]:
        """The features of a word that have a weight."""
        found = tuple(bucket for bucket in word_features(word) if bucket in self.model.weights)
        if len(self.words) < REMEMBERED_WORDS:
            self.words[word] = found
        return found

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        distinct = list(set(words))
        weighted = set(map(self.words.get, distinct))
        if None in weighted:
            weighted = {self.words[w] if w in self.words else self._features(w) for w in distinct}
        found = {repeat_feature(words)}.union(*weighted)
        return sum(self.model.weights.get(bucket, 0.0) for bucket in sorted(found))


def _graded_rows(rows: DataFrame, model: GradeModel, min_top_probability: float) -> DataFrame:
    """``rows`` (id, text) as id, expected_grade, top_probability and kept."""

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            at_most = model.at_most(np.array([scorer.score(text) for text in batch["text"]], dtype=np.float64))
            top = 1.0 - at_most[:, -1]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "expected_grade": (1.0 - at_most).sum(axis=1),
                    "top_probability": top,
                    "kept": top >= min_top_probability,
                }
            )

    return rows.mapInPandas(judged, "id long, expected_grade double, top_probability double, kept boolean")


def grade_documents(docs: DataFrame, model: GradeModel | None, min_top_probability: float = 0.5) -> DataFrame:
    """One row per document: doc_id, expected_grade, top_probability and kept.

    A document is kept if it reaches the top grade with at least
    ``min_top_probability``. NULL and blank texts have no features and are
    judged by the thresholds alone. Without a model nothing is known against any
    document: the two figures are NULL and all are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    if model is None:
        unknown = F.lit(None).cast("double")
        return rows.select(F.col("id").alias("doc_id"), unknown.alias("expected_grade"), unknown.alias("top_probability"), F.lit(True).alias("kept"))
    return _graded_rows(rows, model, min_top_probability).withColumnRenamed("id", "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame, min_top_probability: float = 0.5) -> DataFrame:
    """``docs``, unchanged, without the documents that a model fitted on ``labels`` rejects."""
    model = train(docs, graded(labels))
    if model is None:
        return docs
    judged = _graded_rows(docs.select(document_key().alias("id"), "text"), model, min_top_probability)
    return without_documents(docs, judged.where("NOT kept").select(F.col("id").alias("key")))
