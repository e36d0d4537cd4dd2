import random

import xxhash

from tests.llm.rows import DOCS, ODD_DOCS, odd_docs, prose
from vitrine.llm import simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """{id: smallest id reachable} by comparing all pairs."""
    part = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and part[a] > part[b]:
                    part[a], changed = part[b], True
    return part


def test_fingerprints_and_groups_of_odd_documents(spark):
    got = simhash.near_duplicates(odd_docs(spark)).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, f"{plain_fingerprint(t):016x}") for i, t in ODD_DOCS)
    assert {r.component_id for r in got if r.doc_id in (1, 2, 3)} == {1}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def linked(spark, values, distance):
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "print long")
    links = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.fingerprint_links(prints, distance).collect()}
    return components_of(values, links)


def components_of(values, links):
    part = {v: v for v in values}
    for _ in values:
        for link in links:
            low = min(part[v] for v in link)
            part.update(dict.fromkeys(link, low))
    return part


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        near = rng.getrandbits(64)
        values |= {near} | {near ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(rng.randrange(3))}
    for distance in (0, 1, 2, 3):
        assert linked(spark, values, distance) == components({v: v for v in values}, distance)


def test_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)
    rng = random.Random(4)
    center = rng.getrandbits(64)
    values = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(90)}
    for distance in (1, 2, 3):
        assert linked(spark, values, distance) == components({v: v for v in values}, distance)


def test_one_document_of_a_group_stays(spark):
    text = prose(1, 400)
    rows = [(4, text), (2, text.upper()), (9, text), (9, text), (5, prose(2, 400)), (None, prose(3, 50))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, rows[5][1]), (2, text.upper()), (5, rows[4][1])]


def test_documents_without_an_id_are_told_apart(spark):
    rows = [(None, prose(i, 200)) for i in (1, 2, 3, 3)] + [(1, prose(4, 200)), (None, prose(4, 200).upper())]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.text for r in kept) == sorted({rows[i][1] for i in (0, 1, 2, 4)})


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
