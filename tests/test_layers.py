"""Writing layers: appends keep copies, day and run replacement is idempotent, the ledger skips stored updates,
and report CSVs read back unchanged."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.session import new_work_dir
from vitrine.sources import layers, reports

D = Decimal
AT = dt.datetime(2026, 1, 5, 3, 0, tzinfo=dt.timezone.utc)


def test_append_bronze_keeps_every_row_and_gives_new_ids(spark):
    path = new_work_dir(spark, "test-bronze")
    seed = spark.createDataFrame(
        [(7, "old", "R$ 1,00", "S", "", "t", AT, AT)], schemas.BRONZE
    )
    layers.write_bronze(seed, path, "overwrite")
    offers = spark.createDataFrame(
        [("f", 0, "new", "R$ 2,00", "S", "/p", AT), ("f", 1, "other", "R$ 3,00", "S", "/q", AT)],
        "fetch_id string, card_pos long, product_name string, price_text string, store string, url string, observed_at timestamp",
    )
    run = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)
    layers.append_bronze(offers, path, run)
    layers.append_bronze(offers.withColumn("term", F.lit(None).cast("string")), path, run)
    got = layers.read_bronze(spark, path).collect()
    assert len(got) == 5
    ids = [r.offer_id for r in got]
    assert len(set(ids)) == 5 and min(i for i in ids if i != 7) > 7
    terms = sorted((r.term or "<null>") for r in got if r.offer_id != 7)
    assert terms == ["<null>", "<null>", "Desconhecido", "Desconhecido"]


def _gold(spark, day, terms):
    return spark.createDataFrame(
        [(t, dt.date(2026, 1, day), "S", D(p), D(p), D(p), 1) for t, p in terms], schemas.GOLD
    )


def test_replace_gold_day_is_idempotent(spark):
    path = new_work_dir(spark, "test-gold")
    layers.replace_gold_days(_gold(spark, 1, [("a", "1.00"), ("b", "2.00")]), path)
    layers.replace_gold_days(_gold(spark, 2, [("a", "3.00")]), path)
    layers.replace_gold_days(_gold(spark, 2, [("a", "4.00"), ("c", "5.00")]), path)
    layers.replace_gold_days(_gold(spark, 2, []).limit(0), path)
    got = sorted((r.snapshot_date.day, r.term, r.min_price) for r in layers.read_gold(spark, path).collect())
    assert got == [(1, "a", D("1.00")), (1, "b", D("2.00")), (2, "a", D("4.00")), (2, "c", D("5.00"))]


def test_ledger_skips_stored_updates(spark):
    path = new_work_dir(spark, "test-ledger")
    batch = spark.createDataFrame(
        [("t ", dt.date(2026, 1, 1), None, 1, AT), ("t", dt.date(2026, 1, 1), D("-1.00"), 2, AT),
         ("t", dt.date(2026, 1, 1), D("-1.00"), 2, AT)],
        schemas.OWN_PRICES,
    )
    layers.record_own_prices(batch, path)
    layers.record_own_prices(batch, path)
    got = [(r.term, r.own_price, r.update_seq) for r in layers.read_ledger(spark, path).orderBy("update_seq").collect()]
    assert got == [("t ", None, 1), ("t", D("-1.00"), 2)]


def test_outbox_retry_replaces_its_run(spark):
    path = new_work_dir(spark, "test-outbox")

    def alerts(run, terms):
        return spark.createDataFrame(
            [(run, t, dt.date(2026, 1, 1), "OVERPRICED", D("3.00"), D("2.00"), "S", D("1.00"), "m") for t in terms],
            schemas.ALERTS,
        )

    layers.write_alert_outbox(alerts("r1", ["a", "b"]), path, "r1")
    layers.write_alert_outbox(alerts("r1", ["a"]), path, "r1")
    layers.write_alert_outbox(alerts("r2", ["a", "b"]), path, "r2")
    got = sorted((r.run_id, r.term) for r in layers.read_outbox(spark, path).collect())
    assert got == [("r1", "a"), ("r2", "a"), ("r2", "b")]


def test_report_csv_round_trip(spark):
    path = new_work_dir(spark, "test-report")
    # Made-up offer rows with awkward text: surrounding spaces, newlines, quotes, commas, accents, backslashes,
    # empty and NULL, and terms that no folder could be named after.
    rows = [
        ("placa de vídeo", 1, "  Nome com espaços \n", D("1.50"), "", AT),
        ("placa de vídeo", 2, 'aspas " e , vírgula', D("2.00"), None, AT),
        ("a/b=c?", 3, "linha\r\nquebrada", D("3.10"), "https://x.example/?a=1", AT),
        ("123", 4, "", D("4.00"), " ", AT),
        ("", 5, "\\N", D("5.00"), "\\\\N", AT),
        ("\\N", 6, "\\", D("6.00"), "a\\N", AT),
        ("ã" * 300, 7, '\\"', D("7.00"), "", AT),
    ]
    schema = "term string, offer_id long, product_name string, price decimal(18,2), url string, observed_at timestamp"
    report = spark.createDataFrame(rows, schema)
    reports.write_term_report(report, path, ["price", "offer_id"])
    back = reports.read_term_report(spark, path, report.schema)
    got = sorted((r.term, r.offer_id, r.product_name, r.price, r.url, r.observed_at.replace(tzinfo=dt.timezone.utc))
                 for r in back.collect())
    assert got == sorted(rows)


def test_rewrites_replace_everything_they_should(spark):
    """An empty retry clears its run's alerts, and a new silver has no old day, whatever the session's overwrite mode."""
    path = new_work_dir(spark, "test-rewrites")
    alert = ("r1", "t", dt.date(2026, 1, 1), "OVERPRICED", D("1"), D("1"), "S", D("1"), "m")
    some = spark.createDataFrame([alert], schemas.ALERTS)
    layers.write_alert_outbox(some, f"{path}/outbox", "r1")
    layers.write_alert_outbox(some, f"{path}/outbox", "r2")
    layers.write_alert_outbox(some.limit(0), f"{path}/outbox", "r1")
    assert [r.run_id for r in layers.read_outbox(spark, f"{path}/outbox").collect()] == ["r2"]

    def bronze(day):
        at = dt.datetime(2026, 1, day, 3, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(day, "n", "R$ 1,00", "S", "", "t", at, at)], schemas.BRONZE)

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in (1, 2):
            layers.refresh_silver(bronze(day), f"{path}/silver", dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.offer_id for r in layers.read_silver(spark, f"{path}/silver").collect()] == [2]


def test_silver_rows_are_shuffled_once(spark):
    row = (7, "n", "R$ 1,00", "S", "", "t", AT, AT)
    silver = layers.cleaned_by_time(spark.createDataFrame([row, row], schemas.BRONZE), AT)
    assert silver._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.offer_id, r.price, r.observed_date) for r in silver.collect()] == [(7, D("1.00"), AT.date())]


def test_report_rows_are_shuffled_once(spark):
    rows = [("t", i % 3, "n", D(i % 3), AT) for i in range(9)]
    offers = spark.createDataFrame(rows, "term string, offer_id long, product_name string, price decimal(18,2), observed_at timestamp")
    for order in (["price", "offer_id"], [F.col("observed_at").desc(), "offer_id"]):
        dealt = reports.dealt_by_term(offers, order, ("offer_id", "term", "observed_at", "price"))
        assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert sorted(r.offer_id for r in dealt.collect()) == [0, 1, 2]


def test_sorted_reports_are_read_once(spark):
    """Rows come back in order from many writing tasks, without a pass over the files to find ranges."""
    # Made-up offers: a busy term, an empty one and two that begin with a backslash; prices recur, names may be missing.
    terms = ["t"] * 40 + ["", "\\a", "\\\\a", "é"] * 5
    rows = [(term, i, [None, "", "\\N"][i % 3], D(i * 7 % 11), AT + dt.timedelta(hours=i % 5)) for i, term in enumerate(terms)]
    schema = "term string, offer_id long, product_name string, price decimal(18,2), observed_at timestamp"
    offers = spark.createDataFrame(rows, schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for name, order in (("cheapest", ["price", "offer_id"]), ("newest", [F.col("observed_at").desc(), "offer_id"])):
            path = new_work_dir(spark, f"test-report-{name}")
            reports.write_term_report(offers, path, order)
            back = reports.read_sorted_term_report(spark, path, offers.schema, order)
            assert back.rdd.getNumPartitions() > 2
            assert "rangepartitioning" not in back._jdf.queryExecution().executedPlan().toString()
            assert back.collect() == offers.orderBy("term", *order).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sorted_report_without_rows(spark):
    path = new_work_dir(spark, "test-empty-report")
    none = spark.createDataFrame([], "term string, offer_id long, price decimal(18,2)")
    reports.write_term_report(none, path, ["price", "offer_id"])
    assert reports.read_sorted_term_report(spark, path, none.schema, ["price", "offer_id"]).collect() == []
