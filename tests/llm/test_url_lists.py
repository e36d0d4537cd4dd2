import datetime as dt

from vitrine.llm.url_lists import judge_captures

ENTRIES = "pattern string, category string, listed boolean, dated_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp, key string"


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def judged(spark, captures, entries):
    rows = spark.createDataFrame([(i, u, t, "x") for i, (u, t) in enumerate(captures)], CAPTURES)
    got = judge_captures(rows, spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == len(captures)
    return [r.matched_key for r in sorted(got, key=lambda r: r.page_id)]


def test_entries_hold_between_their_dates(spark):
    entries = [
        ("bad.example", "spam", True, day(10)),
        ("bad.example", "spam", False, day(100)),
        ("bad.example", "spam", True, day(200)),
        ("http://ok.example/forum/", "adult", True, day(0)),
        (None, "spam", True, day(0)),
        ("never.example", "spam", False, day(0)),
    ]
    captures = [
        ("http://bad.example/x", day(9)),
        ("https://user@WWW.bad.example:443/x?y#z", day(10)),
        ("http://bad.example", day(99)),
        ("http://bad.example/", day(100)),
        ("http://a.b.bad.example/", day(400)),
        ("http://ok.example/forum/topic/1/2/3", day(50)),
        ("http://ok.example/forums", day(50)),
        ("http://notbad.example/", day(50)),
        ("never.example", day(50)),
        (None, day(50)),
        ("http://bad.example/", None),
        ("", day(50)),
    ]
    bad, forum = "bad.example", "ok.example/forum"
    assert judged(spark, captures, entries) == [None, bad, bad, None, bad, forum, *[None] * 6]


def test_a_deep_path_entry_covers_the_pages_below_it(spark):
    deep = "ok.example/a/b/c/d/e"
    captures = [(f"http://{deep}{end}", day(5)) for end in ("", "/f/g?x", "e/f")] + [("http://ok.example/a/b/c/d", day(5))]
    assert judged(spark, captures, [(deep + "/", "spam", True, day(0))]) == [deep, deep, None, None]


def test_longest_entry_and_repeated_captures(spark):
    entries = [("example", "a", True, day(0)), ("site.example", "c", True, day(1)), ("site.example", "b", True, day(1))]
    rows = [(1, "http://site.example/", day(5), "k")] * 2
    got = judge_captures(spark.createDataFrame(rows, CAPTURES), spark.createDataFrame(entries, ENTRIES)).collect()
    assert [(r.matched_key, r.category, r.blocked) for r in got] == [("site.example", "b", True)] * 2


def test_empty_tables(spark):
    assert judged(spark, [("http://a.example", day(1))], []) == [None]
    assert judge_captures(spark.createDataFrame([], CAPTURES), spark.createDataFrame([("a", "b", True, day(1))], ENTRIES)).count() == 0
