import random

from tests.llm.rows import DOCS, odd_docs, prose
from vitrine.llm import benchmark_leaks
from vitrine.llm.benchmark_leaks import best_match, find_leaks, without_leaks

ITEMS = "item_id long, text string"


def plain_distance(item, text):
    """Fewest edits between ``item`` and any part of ``text``, by the usual table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(6)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 120)))
        assert best_match(item, text)[0] == plain_distance(item, text)


def with_edits(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "q"]) + text[at + 1 :]
    return text


def test_every_item_within_its_budget_is_found(spark):
    rng = random.Random(7)
    items = [(i, prose(100 + i, 25)) for i in range(6)]
    docs = []
    for i in range(60):
        item = items[i % 6][1]
        passage = with_edits(rng, item, rng.randrange(0, 12)).upper().replace(" ", "\n ", 3)
        docs.append((i, f"{prose(i, 40)} {passage} {prose(i + 500, 40)}"))
    want = set()
    for doc_id, text in docs:
        for item_id, item in items:
            item = benchmark_leaks.normalized(item)
            distance = plain_distance(item, benchmark_leaks.normalized(text))
            if distance <= int(len(item) * 0.05):
                want.add((doc_id, item_id, distance))
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {w[:2] for w in want}
    assert 10 < len(want) < 60


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARACTERS", 300)
    items = [(i, prose(i, 25)) for i in range(8)]
    docs = spark.createDataFrame([(i, f"see {text} there") for i, text in items], DOCS)
    got = find_leaks(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in got) == [(i, i, 0) for i in range(8)]


def test_a_block_of_items_is_done_before_the_next_is_collected(spark, monkeypatch):
    steps = []

    def noted(name):
        def call(*args, call=getattr(benchmark_leaks, name)):
            steps.append(name)
            return call(*args)

        monkeypatch.setattr(benchmark_leaks, name, call)

    noted("block_items")
    noted("saved")
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARACTERS", 300)
    items = spark.createDataFrame([(i, prose(i, 25)) for i in range(6)], ITEMS)
    find_leaks(spark.createDataFrame([(1, prose(1, 25))], DOCS), items)
    assert len(steps) > 4 and steps == ["block_items", "saved"] * (len(steps) // 2)


def test_short_items_are_found_unchanged_as_whole_words(spark):
    texts = ["So: What is\n2+2? Four.", "what is 2+3?", "Somewhat is 2+2?", "art", "a part, some art.", "party"]
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "art")], ITEMS)
    got = find_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.match_end) for r in got) == [(0, 1, 0, 16), (3, 2, 0, 3), (4, 2, 0, 16)]


def test_a_leaking_document_without_an_id_takes_no_other_along(spark):
    item = prose(1, 25)
    docs = spark.createDataFrame([(None, f"see {item} there"), (None, prose(2, 40)), (None, prose(3, 40))], DOCS)
    kept = without_leaks(docs, spark.createDataFrame([(1, item)], ITEMS)).collect()
    assert sorted(r.text for r in kept) == sorted([prose(2, 40), prose(3, 40)])


def test_odd_rows_and_empty_tables(spark):
    docs = odd_docs(spark)
    items = [(1, None), (2, ""), (3, "one"), (4, prose(6, 40)), (4, prose(6, 40)), (None, prose(11, 20))]
    benchmark = spark.createDataFrame(items, ITEMS)
    assert sorted(r.doc_id or 0 for r in find_leaks(docs, benchmark).collect()) == [0, 4, 6, 6, 6, 6]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
