import random
import re

from tests.llm.rows import ODD_DOCS, odd_docs, prose
from vitrine.llm.line_templates import drop_recurring_lines

LONG = "this page was printed for the reader {} from our archive of old maps and may be shared"


def cleaned(spark, texts, least=3):
    rows = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), least).collect()
    return {r.doc_id: r.text for r in rows}


def test_recurring_lines_stay_once(spark):
    own = [prose(i, 30) for i in range(5)]
    got = cleaned(spark, [f"Home About\n{text}\n\nall rights reserved" for text in own])
    assert got == {0: f"Home About\n{own[0]}\n\nall rights reserved"} | {i: f"{own[i]}\n" for i in range(1, 5)}


def test_variable_fields_do_not_hide_a_template(spark):
    texts = [prose(i, 20) + "\n" + LONG.format(name) + f"\nvisit 2024-01-0{i}" for i, name in enumerate(["Ann", "Ben", "Eve", "Joe"])]
    got = cleaned(spark, texts)
    assert got[0] == texts[0]
    assert [got[i] for i in (1, 2, 3)] == [prose(i, 20) for i in (1, 2, 3)]


def test_lines_below_the_threshold_and_repeats_inside_one_document_stay(spark):
    texts = ["twice seen\n" + prose(1, 20), "twice seen\n" + prose(2, 20), "\n".join(["la la la"] * 9)]
    assert cleaned(spark, texts) == dict(enumerate(texts))


def test_a_long_passage_recurs_from_the_second_document_on(spark):
    passage, short = prose(50, 51), prose(51, 50)
    texts = [f"{prose(i, 20)}\n{passage}\n{short}" for i in range(2)]
    assert cleaned(spark, texts, 5) == {0: texts[0], 1: f"{prose(1, 20)}\n{short}"}


def test_bylines_and_scattered_changes_do_not_hide_a_template(spark):
    # The names are made up for the test.
    names = ["Ann Lee", "Ben A. Moss", "Eve de Witt", "Joe Park"]
    words = LONG.format("x").split()
    notices = [" ".join("new" + w if at in (4 + i, 9 + i, 13 + i) else w for at, w in enumerate(words)) for i in range(4)]
    texts = [f"By {name}\n{prose(i, 20)}\nposted by: {name}, 1{i}:00\n{notices[i]}" for i, name in enumerate(names)]
    got = cleaned(spark, texts)
    assert got == {0: texts[0]} | {i: prose(i, 20) for i in (1, 2, 3)}


def test_short_lines_that_differ_in_a_word_stay(spark):
    endings = ["raining.", "over.", "Monday.", "late.", "cold.", "quiet."]
    texts = [f"It was {word}\nThe new bridge opened {word}\n{prose(i, 15)}" for i, word in enumerate(endings)]
    assert cleaned(spark, texts) == dict(enumerate(texts))


def test_long_lines_with_only_their_beginning_in_common_stay(spark):
    texts = ["It was on the same day that " + prose(i, 12) for i in range(40)]
    assert cleaned(spark, texts) == dict(enumerate(texts))


def test_a_changed_copy_of_a_recurring_line_is_found_in_a_full_leaf(spark):
    line = "the gate closes at dusk and visitors are asked to leave by the northern path"
    changed = line.replace("dusk", "noon").replace("asked", "told").replace("northern", "old")
    own = ["the gate " + prose(i, 13) for i in range(400)]
    texts = own + [f"note {name}\n{line}" for name in "xyz"] + [f"b\n{changed}"]
    got = cleaned(spark, texts)
    assert [got[i] for i in range(400, 404)] == [f"note x\n{line}", "note y", "note z", "b"]
    assert [got[i] for i in range(400)] == own


def test_a_small_group_of_varied_lines_is_found_in_a_full_leaf(spark):
    # The changed words are made up for the test.
    line = "the gate closes at dusk and visitors are asked to leave by the northern path".split()
    varied = [" ".join(f"{w}{'xyz'[i]}" if at in (5 + i, 8 + i) else w for at, w in enumerate(line)) for i in range(3)]
    looser = " ".join(w if at < 8 else f"{w}q" for at, w in enumerate(line))
    own = ["the gate closes at " + prose(i, 11) for i in range(400)] + [looser]
    texts = own + [f"note {name}\n{text}" for name, text in zip("xyz", varied)]
    got = cleaned(spark, texts, 2)
    assert [got[i] for i in range(401, 404)] == [texts[401], "note y", "note z"]
    assert [got[i] for i in range(401)] == own


def brute_force(texts, least):
    """Lines dropped if only lines equal but for fields with digits share a template."""
    found = {}
    for doc, text in enumerate(texts):
        for at, line in enumerate(text.split("\n")):
            form = tuple("0" if re.search("[0-9]", word) else word for word in line.split())
            if form:
                found.setdefault(form, []).append((doc, at))
    repeated = [sorted(places) for places in found.values() if len({doc for doc, _ in places}) >= least]
    dropped = {place for places in repeated for place in places[1:]}
    return {d: "\n".join(line for at, line in enumerate(text.split("\n")) if (d, at) not in dropped) for d, text in enumerate(texts)}


def test_short_lines_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["a", "b", "It", "was", "7", "x1", "2024-01-02", "é"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]).join(["", " ".join(rng.choices(words, k=rng.randint(0, 4)))]) for _ in range(8)) for _ in range(60)]
    assert cleaned(spark, texts, 4) == brute_force(texts, 4)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(i, "same line\nown" + "x" * i, 7, 8, 9) for i in range(3)], "doc_id long, text string, n_dropped_lines int, `a.b` int, leaf int")
    got = drop_recurring_lines(docs, 3, "n")
    assert got.columns == [*docs.columns, "n"]
    assert sorted(map(tuple, got.collect()))[1] == (1, "ownx", 7, 8, 9, 1)
    assert drop_recurring_lines(docs, 3).columns == ["doc_id", "text", "a.b", "leaf", "n_dropped_lines"]


def test_odd_and_no_documents(spark):
    got = drop_recurring_lines(odd_docs(spark), 1)
    assert got.columns == [*odd_docs(spark).columns, "n_dropped_lines"]
    assert sorted(((r.doc_id or 0), r.text or "") for r in got.collect()) == sorted((i or 0, t or "") for i, t in ODD_DOCS)
    assert drop_recurring_lines(odd_docs(spark).limit(0)).count() == 0
