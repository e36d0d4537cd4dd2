"""Vector codes and top inner products against plain computations in memory."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import top_k, vector_codes
from vitrine.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, codes int, error string, rank int"


def table(spark, vectors):
    """Rows (vec_id, vector, label), with columns whose names operators might use themselves."""
    return spark.createDataFrame([(*v, 1, "x", 2) for v in vectors], SCHEMA)


def made(n, dims, seed=0, spread=1.0):
    rng = np.random.default_rng(seed)
    return [(int(i), [float(x) for x in np.float32(rng.normal(size=dims) * spread)], "ab"[i % 2]) for i in range(n)]


ODD = [
    (100, None, "a"),
    (101, [1.0, None, 0.0, 0.0], "a"),
    (102, [1.0, float("nan"), 0.0, 0.0], None),
    (103, [1.0, float("-inf"), 0.0, 0.0], None),
    (104, [], None),
    (105, [1.0, 2.0], None),
    (106, [3e38, 0.0, 0.0, 0.0], None),
    (None, [0.0, 0.0, 0.0, 0.0], None),
]


def test_components_are_rounded_down_and_unusable_vectors_left_out(spark):
    vectors = [(1, [0.0, -0.001, 0.999, -1.5], None), (2, [1.0, 2.0, 3.0, 4.0], "a"), *ODD]
    got = whole_vectors(table(spark, vectors), "vec_id", "embedding", 10, ("label",)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, None, [0, -1, 9, -15]), (2, "a", [10, 20, 30, 40])]


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 4), st.integers(1, 140), st.sampled_from([1, 3, 50, 100_000]), st.integers(0, 2**32 - 1))
def test_the_nearest_entry_is_exact(dims, size, spread, seed):
    rng = np.random.default_rng(seed)
    entries = rng.integers(-spread, spread + 1, (size, dims))
    parts = rng.integers(-2 * spread, 2 * spread + 1, (60, dims))
    found, distance = vector_codes.Codebook(entries).nearest(parts)
    squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert found.tolist() == squares.argmin(axis=1).tolist()
    assert distance.tolist() == squares.min(axis=1).tolist()


def test_codebooks_and_codes(spark):
    vectors = made(150, 4) + [(200 + i, [0.5, 0.5, 0.5, 0.5], None) for i in range(40)]
    whole = whole_vectors(table(spark, vectors + ODD).repartition(5), "vec_id", "embedding", 100, ("label", "codes"))
    books = vector_codes.fit_codebooks(whole, "vec_id", "embedding", parts=2, entries=20, rounds=3)
    data = np.floor(100 * np.array([v for _, v, _ in vectors])).astype("int64")

    def nearest(part, entries):
        return ((part[:, None] - entries) ** 2).sum(axis=2)

    for book, part in zip(books, np.split(data, 2, axis=1)):
        entries = part[:20].copy()
        for _ in range(3):
            near = nearest(part, entries).argmin(axis=1)
            for n in set(near):
                entries[n] = part[near == n].sum(axis=0) // (near == n).sum()
        assert book.entries.tolist() == entries.tolist()
    got = vector_codes.encode_vectors(whole, books, "embedding").orderBy("vec_id")
    assert got.columns == ["vec_id", "label", "codes", "error"]
    for row, vector in zip(got.collect(), data, strict=True):
        assert row.error == ((vector_codes.decode_vector(row.codes, books) - vector) ** 2).sum()
        assert row.error == sum(nearest(v[None], b.entries).min() for v, b in zip(np.split(vector, 2), books))


def brute_top(vectors, asked, k):
    rows = []
    for query, q, _ in asked:
        others = sorted((-int(np.dot(np.floor(np.multiply(10, q)), np.floor(np.multiply(10, v)))), i) for i, v, _ in vectors if i != query)
        rows += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(others[:k])]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_top_products_over_many_tiles_and_shards(spark, monkeypatch, k):
    for name, size in [("BLOCK_ROWS", 10), ("SHARD_ROWS", 9), ("TILE_QUERIES", 4), ("TILE_ROWS", 5), ("MERGED_LISTS", 3)]:
        monkeypatch.setattr(top_k, name, size)
    # Many equal vectors, so that ranks depend on the ids.
    vectors = made(60, 3, spread=0.1) + [(60 + i, [0.5, 0.5, 0.5], "a") for i in range(40)]
    whole = whole_vectors(table(spark, vectors).repartition(4), "vec_id", "embedding", 10)
    got = top_k.top_products(whole, whole.where("vec_id % 5 = 0"), k, "vec_id", "embedding")
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_top(vectors, [v for v in vectors if v[0] % 5 == 0], k)


def test_products_beyond_exact_floating_point(spark):
    vectors = [(i, [1e7 + i, 3.0 - i], None) for i in range(5)]
    whole = whole_vectors(table(spark, vectors), "vec_id", "embedding", 10)
    got = top_k.top_products(whole, whole, 2, "vec_id", "embedding")
    assert sorted(map(tuple, got.collect())) == brute_top(vectors, vectors, 2)


def test_without_vectors(spark):
    whole = whole_vectors(table(spark, ODD[:5]), "vec_id", "embedding", 10)
    books = vector_codes.fit_codebooks(whole, "vec_id", "embedding")
    assert books == []
    assert vector_codes.encode_vectors(whole, books, "embedding").collect() == []
    assert top_k.top_products(whole, whole, 3, "vec_id", "embedding").collect() == []


def test_a_single_vector_has_no_others(spark):
    whole = whole_vectors(table(spark, made(1, 4)), "vec_id", "embedding", 10)
    assert top_k.top_products(whole, whole, 3, "vec_id", "embedding").collect() == []
