"""Facts that several loads bring, and summaries kept by daily runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adstar.operators import overlaps
from adstar.plans import combined, summaries
from adstar.sources.store import WarehouseStore
from tests.compare import rows

DAY = dt.date(2026, 3, 1)


def _facts(spark, *found, load="file"):
    """Made-up facts: (load, day of March, campaign, ad, spend)."""
    facts = spark.createDataFrame(
        [(name, dt.date(2026, 3, day), campaign, ad, spend) for name, day, campaign, ad, spend in found],
        f"{load} string, full_date date, campaign_name string, ad_name string, amount_spent int",
    )
    texts = {c: F.lit(None).cast("string") for c in overlaps.LABELS if c != "ad_name"}
    return facts.withColumns(texts | {c: F.lit(1) for c in ("results", "cost_per_result", "impressions")})


def test_reloads_keep_rows_that_repeat_within_a_load(spark):
    facts = _facts(spark, ("a", 1, "A", None, 5), ("a", 1, "A", None, 5), ("b", 1, "A", None, 5), ("b", 1, "A", "x", 5), ("b", 2, "A", None, 5))
    kept = overlaps.without_reloads(facts, "file").collect()
    assert sorted((r["full_date"].day, r["ad_name"] or "", r["amount_spent"]) for r in kept) == [(1, "", 5), (1, "", 5), (1, "x", 5), (2, "", 5)]


def test_first_source_wins_per_day_and_campaign(spark):
    facts = _facts(
        spark, ("api", 1, "A", "x", 0), ("csv", 1, "A", "y", 9), ("insights", 2, "A", "x", 1), ("api", 2, "A", "x", 1), ("csv", 2, "A", "x", 1),
        ("csv", 3, "A", "z", 1), ("csv", 1, "a", "w", 1), load="source",
    )
    kept = overlaps.first_source_only(facts, ["insights", "api", "csv"]).collect()
    assert sorted((r["full_date"].day, r["campaign_name"], r["source"]) for r in kept) == [(1, "A", "api"), (1, "a", "csv"), (2, "A", "insights"), (3, "A", "csv")]


def test_overlaps_count_sources_without_spend(spark):
    one = _facts(spark, ("a", 1, "A", None, 0), ("a", 2, "A", None, 3))
    two = _facts(spark, ("b", 1, "A", None, 4), ("b", 1, "A", None, 4))
    found = overlaps.load_overlaps({"csv": one, "api": two, "insights": one.limit(0)}).collect()
    assert [tuple(r) for r in found] == [(DAY, "A", 1, 2, 0, 0.0, 8.0, 0.0)]


def test_unified_table_is_written_again_as_a_whole(spark, sf0001, scratch):
    first = combined.unified_performance_facts(spark, sf0001, scratch).count()
    assert first > 0 and combined.unified_performance_facts(spark, sf0001, scratch).count() == first


@pytest.mark.parametrize("local, run", [("2026-03-01 06:01:00", 1), ("2026-03-01 06:01:00.000001", 2), ("2026-03-01 00:00:00", 1), ("2026-02-28 06:02:00", 1)])
def test_facts_belong_to_the_next_run(spark, local, run):
    landed = dt.datetime.fromisoformat(local + "+07:00")
    assert spark.range(1).select(summaries.run_date(F.lit(landed))).first()[0] == dt.date(2026, 3, run)


def test_daily_runs_equal_one_catch_up(spark, sf0001, scratch):
    whole = summaries.summary_refresh_history(spark, sf0001, f"{scratch}/whole")
    dates = sorted({r["run_date"] for r in whole.select("run_date").collect()})
    for through in (dates[len(dates) // 2], None):
        summaries.summary_refresh_history(spark, sf0001, f"{scratch}/parts", through)
    stores = [WarehouseStore(spark, f"{scratch}/{name}") for name in ("whole", "parts")]
    for table in ("summary_history", "summary_daily", "summary_campaign"):
        columns = [c for c in stores[0].read(table).columns if c != "updated_at"]
        one, two = (rows(s.read(table).toPandas(), columns) for s in stores)
        assert one and one == two


def test_runs_touch_only_days_with_new_facts(spark, scratch):
    store = WarehouseStore(spark, scratch)
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    facts = lambda *found: spark.createDataFrame(
        [(dt.date(2026, 3, d), c, s, 1, 0, landed) for d, c, s, landed in found],
        "full_date date, campaign_name string, amount_spent int, results long, impressions long, landed_at timestamp",
    )
    early = [(1, "A", 5, at(2, 1)), (2, "A", 5, at(2, 1))]
    assert summaries.refresh_by_run(store, facts()) == []
    assert summaries.refresh_by_run(store, facts(*early)) == [DAY, dt.date(2026, 3, 2)]
    before = {r["date_key"]: r["updated_at"] for r in store.read("summary_daily").collect()}
    late = [*early, (1, "B", 7, at(5, 1)), (1, "A", 1, at(6, 1))]
    assert summaries.refresh_by_run(store, facts(*late)) == [DAY] and summaries.refresh_by_run(store, facts(*late)) == []
    after = {r["date_key"]: r for r in store.read("summary_daily").collect()}
    assert after[20260302]["updated_at"] == before[20260302] and (after[20260301]["total_spend"], after[20260301]["campaign_count"]) == (13, 2)
    history = sorted((r["run_date"].day, r["date_key"], r["new_facts"], int(r["total_spend"]), r["campaign_count"]) for r in store.read("summary_history").collect())
    assert history == [(3, 20260301, 1, 5, 1), (3, 20260302, 1, 5, 1), (6, 20260301, 1, 12, 2), (7, 20260301, 1, 13, 2)]
