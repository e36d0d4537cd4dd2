"""Physical plans: no Python outside page splitting, filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from pyspark.sql import DataFrameWriter

from vitrine.plans import approx, cleaning, extraction, gold, market, pages, pricing, storage


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")
JVM_ONLY = [
    cleaning.normalize_prices_compat, cleaning.normalize_prices_strict, cleaning.silver_rejects,
    gold.gold_snapshot, gold.filter_median_band, gold.term_median, pricing.attach_own_price,
    pricing.price_alerts, pricing.alert_messages, market.market_kpis, market.store_min_price,
    market.price_dispersion_by_store, market.cheapest_offers_topk, market.term_variants,
    extraction.collect_offers, extraction.price_candidates, extraction.offers_from_min_token,
    approx.approx_gold_snapshot, approx.approx_distinct_listings,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_jobs_stay_in_the_jvm(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_page_splitting_is_the_python_step(spark, tiny_dir):
    assert "MapInPandas" in plan_text(pages.split_page_cards(spark, tiny_dir))


def test_term_filter_and_pruning_reach_the_scan(spark, tiny_dir):
    text = plan_text(market.offers_by_price(spark, tiny_dir, ["ssd kestro k2 1tb"]))
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,ssd kestro k2 1tb)" in text or "In(term" in text
    snapshot = plan_text(gold.gold_snapshot(spark, tiny_dir, "2026-02-01"))
    assert "LessThan(observed_at" in snapshot
    read_schema = [line for line in snapshot.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("product_name" not in line and "url" not in line for line in read_schema)


def test_gold_snapshot_shuffles(spark, tiny_dir):
    text = plan_text(gold.gold_snapshot(spark, tiny_dir, "2026-02-01"))
    shuffles = [line.split("hashpartitioning(")[1].split(",")[0:2] for line in text.splitlines()
                if "hashpartitioning(" in line]
    # Three shuffles: collapse copies, build the (term, price) histogram, order each term's distinct prices.
    assert len(shuffles) == 3
    assert shuffles[0][0].startswith("offer_id")
    assert [s.split("#")[0].strip() for s in shuffles[1]] == ["term", "price"]
    assert shuffles[2][0].startswith("term")


@pytest.mark.parametrize(
    "job", [gold.filter_median_band, market.cheapest_offers_topk, pricing.term_scorecard, storage.write_alert_outbox], ids=lambda j: j.__name__
)
def test_jobs_that_summarise_offers_twice_clean_them_once(spark, tiny_dir, job, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans.append(plan_text(self._df))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    plans.append(plan_text(job(spark, tiny_dir)))
    scans = [line for text in plans for line in text.splitlines() if line.startswith("Location") and "bronze_offers" in line]
    assert len(scans) == 1


def test_scorecard_holds_no_term_whole_in_a_window(spark, tiny_dir):
    """Windows go over the days of a term, not over all its prices."""
    text = plan_text(pricing.term_scorecard(spark, tiny_dir))
    assert "snapshot_date" in text and "[price#" not in text


@pytest.mark.parametrize("job", [storage.export_market_report, storage.export_analysis_report], ids=lambda j: j.__name__)
def test_reports_are_sorted_without_a_pass_to_find_ranges(spark, tiny_dir, job):
    assert "rangepartitioning" not in plan_text(job(spark, tiny_dir))


def test_history_reads_its_daily_prices_twice(spark, tiny_dir, monkeypatch):
    """Once for the last day and the size of each term, once to sum them up."""
    frame = type(spark.range(1))
    plans, write, first = [], DataFrameWriter.parquet, frame.first
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: plans.append(plan_text(self._df)) or write(self, path))
    monkeypatch.setattr(frame, "first", lambda self: plans.append(plan_text(self)) or first(self))
    plans.append(plan_text(gold.backfill_gold(spark, tiny_dir)))
    scans = [line for text in plans for line in text.splitlines() if line.startswith("Location") and "/daily-prices-" in line]
    assert len(scans) == 2
