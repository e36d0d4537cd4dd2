import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root int, `a.b` int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes, fanout):
    """The root, and for every leaf the joined siblings before and after it on each level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place - place % fanout
            proofs[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + fanout])))
            places[i] = place // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([x[2] for x in sorted(groups[name])], fanout) for name in names}
    root, tops = tree([trees[name][0] for name in names], fanout)
    return sorted(
        (x[2], trees[name][0], root, proof + top)
        for name, top in zip(names, tops)
        for x, proof in zip(sorted(groups[name]), trees[name][1])
    )


def proven(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = docs.withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "text"))
    return manifest.with_proofs(leaves, "lang", "doc_id", **options)


@pytest.mark.parametrize("fanout, block_leaves", [(2, 4), (3, 3), (4, 1), (2, 4096)])
def test_proofs_equal_those_of_one_tree_in_memory(spark, fanout, block_leaves):
    rng = random.Random(fanout)
    sizes = {None: 1, "": 2, "de": 5, "en": 37, "é": 12, "z": 1}
    ids = rng.sample(range(-500, 5000), sum(sizes.values()))
    rows = [(ids.pop(), name, rng.choice([None, "", "Größe ½", "x" * 5000]), 7, 8) for name, n in sizes.items() for _ in range(n)]
    rows += [(None, "en", "no id", 7, 8), rows[10], rows[10]]
    got = proven(spark, rows, fanout=fanout, block_leaves=block_leaves)
    assert got.columns == ["doc_id", "lang", "text", "a.b", "leaf", "subroot", "root", "proof"]
    pairs = sorted((r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in got.collect())
    assert pairs == expected(rows, fanout)
    assert got.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    got = proven(spark, [(i, "en", f"text {i}", None, None) for i in range(9)], block_leaves=2)
    changed = manifest.leaf_digest("doc_id", "lang", F.when(F.col("doc_id") == 4, "forged").otherwise(F.col("text")))
    wrong = got.where(manifest.folded(changed, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [4]


def test_one_leaf_is_its_own_root_and_no_rows_give_none(spark):
    (row,) = proven(spark, [(1, None, "alone", None, None)]).collect()
    assert row.root == row.subroot == row.leaf == leaf(1, None, "alone") and row.proof == []
    assert proven(spark, []).collect() == []
