"""Properties over generated inputs: formatting then parsing money is the identity, band summaries are
ordered, and results do not depend on how the input is partitioned."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.functions.money import compat_price, money_br, strict_price
from vitrine.operators import gold

CENTS = st.integers(min_value=1, max_value=99_999_999_99)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(CENTS, min_size=1, max_size=40))
def test_brazilian_money_text_parses_back(spark, cents):
    values = [Decimal(c) / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)").withColumn("text", money_br("v"))
    for row in df.select("v", compat_price("text").alias("c"), strict_price("text").alias("s")).collect():
        assert row.c == row.v and row.s == row.v


OFFERS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["S1", "S2", "S3"]), st.integers(100, 500_000),
              st.integers(0, 4)),
    min_size=1,
    max_size=60,
)


def _silver(spark, offers):
    base = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "n", Decimal(c) / 100, s, t, "", base + dt.timedelta(days=d), base)
            for i, (t, s, c, d) in enumerate(offers)]
    return spark.createDataFrame(
        rows,
        "offer_id long, product_name string, price decimal(18,2), store string, term string, url string, "
        "observed_at timestamp, processed_at timestamp",
    )


@SETTINGS
@given(OFFERS, st.integers(1, 7))
def test_band_summaries_are_ordered_and_partitioning_free(spark, offers, parts):
    silver = _silver(spark, offers)
    day = dt.date(2026, 1, 9)
    once = sorted(gold.gold_snapshot(silver, day).collect())
    again = sorted(gold.gold_snapshot(silver.repartition(parts), day).collect())
    assert once == again
    for row in once:
        assert row.min_price <= row.avg_price <= row.max_price
        assert row.offer_count >= 1


@SETTINGS
@given(OFFERS)
def test_backfill_last_day_equals_the_snapshot(spark, offers):
    silver = _silver(spark, offers)
    back = gold.backfill_gold(silver)
    last = max(r.snapshot_date for r in back.select("snapshot_date").collect())
    tail = sorted(r for r in back.collect() if r.snapshot_date == last)
    assert tail == sorted(gold.gold_snapshot(silver, last).collect())
