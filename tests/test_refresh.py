"""End-to-end jobs over seeded workspaces: on-demand collection, the scheduled round, the alert job
and the pricing review."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.operators import gold
from vitrine.plans import refresh
from vitrine.plans.common import silver_of
from vitrine.sources import layers


def test_collect_term_returns_the_run_days_gold(spark, tiny_dir):
    run_ts = dt.datetime(2026, 3, 31, 12, tzinfo=dt.timezone.utc)
    got = refresh.collect_term_to_gold(spark, tiny_dir, run_ts=run_ts)
    rows = got.collect()
    assert rows and {r.snapshot_date for r in rows} == {dt.date(2026, 3, 31)}
    assert len(rows) == gold.gold_snapshot(silver_of(spark, tiny_dir)).count()


def test_scheduled_round_is_retry_safe(spark, tiny_dir):
    run_ts = dt.datetime(2026, 3, 30, 20, tzinfo=dt.timezone.utc)
    ws = refresh.Workspace(spark, tiny_dir, "test-round")
    ws.seed_bronze()
    ws.seed_ledger()
    cards, profiles = ws.inputs.cards(), ws.inputs.stores()
    first = sorted(r.term for r in refresh.refresh_round(ws, cards, profiles, "r1", run_ts).collect())
    again = sorted(r.term for r in refresh.refresh_round(ws, cards, profiles, "r1", run_ts).collect())
    assert first == again
    assert ws.outbox().where(F.col("run_id") == "r1").count() == len(first)
    counts = ws.spark.read.parquet(ws.counts_path).collect()
    assert {r.stage for r in counts} == {"cards", "offers", "bronze", "silver", "gold", "alerts"}
    from vitrine.operators.extraction import collect_offers

    tracked = silver_of(spark, tiny_dir).where("term IS NOT NULL").select("term").distinct()
    expected_offers = collect_offers(cards.join(tracked, "term", "left_semi"), profiles).count()
    assert sum(r.rows for r in counts if r.stage == "offers") == expected_offers
    assert sum(r.rows for r in counts if r.stage == "alerts") == len(first)


def test_alert_job_matches_price_alerts(spark, tiny_dir):
    from vitrine.plans import pricing

    outbox = {r.term: (r.kind, r.suggested_change) for r in refresh.alert_check_run(spark, tiny_dir, "a1").collect()}
    alerts = {r.term: (r.kind, r.suggested_change) for r in pricing.price_alerts(spark, tiny_dir).collect()}
    assert outbox == alerts


def test_pricing_review_applies_updates(spark, tiny_dir):
    latest = {r.term: r.min_price for r in gold.gold_snapshot(silver_of(spark, tiny_dir)).collect()}
    terms = sorted(latest)[:3]
    updates = [(terms[0], latest[terms[0]]), (terms[1], None), (terms[2], Decimal("0")), (terms[0], latest[terms[0]])]
    got = {r.term: r.status for r in refresh.pricing_review_matrix(spark, tiny_dir, updates).collect()}
    assert got[terms[0]] == "ALIGNED"
    assert got[terms[1]] == "UNDEFINED" and got[terms[2]] == "UNDEFINED"
    assert len(got) == len(latest)


def test_a_round_deals_out_only_new_offers_and_silver(spark, tiny_dir, monkeypatch):
    dealt, by_time_ranges = [], layers.by_time_ranges
    monkeypatch.setattr(layers, "by_time_ranges", lambda rows: dealt.append(rows) or by_time_ranges(rows))
    assert not refresh.scheduled_refresh_round(spark, tiny_dir).isEmpty()
    assert len(dealt) == 2
