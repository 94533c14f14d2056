"""The full build and reports over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import functions as F

from adstar.operators import rankings, reports
from adstar.plans import dashboard
from adstar.plans.warehouse import InsightWarehouse, RawSources, StoredWarehouse, report_campaigns
from adstar.sources.store import WarehouseStore
from tests.compare import assert_same

PERIOD = ("2026-02-10", "2026-02-20")


def test_reports_over_store_equal_reports_over_raw(spark, sf0001, scratch):
    log = dashboard.warehouse_full_build(spark, sf0001, warehouse_dir=scratch)
    assert log.count() == 9
    store = WarehouseStore(spark, scratch)
    stored = StoredWarehouse(store)
    raw = InsightWarehouse.from_sources(RawSources(spark, sf0001))
    perf_raw = raw.performance
    # The stored table also holds the export and batch loads; compare the insight load only.
    insight_ids = [r.load_id for r in store.read("etl_logs").where("source = 'insights'").collect()]
    perf_stored = stored.performance.where(F.col("load_id").isin(insight_ids))
    assert {"page_id", "source_file", "batch_id"} <= set(stored.performance.columns)
    assert_same(reports.daily_trend(perf_stored, *PERIOD), reports.daily_trend(perf_raw, *PERIOD).toPandas(), ordered=True)
    assert_same(
        rankings.top_campaigns(perf_stored, stored.campaign_dim),
        rankings.top_campaigns(perf_raw, report_campaigns(raw)).toPandas(),
        ordered=True,
    )
    plan = reports.daily_trend(perf_stored, *PERIOD)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan
    assert stored.date_dim.count() >= raw.date_dim.count()
    summary = store.read("summary_daily")
    assert summary.count() == stored.performance.select("full_date").distinct().count()


def test_summary_views_for_sql(spark, sf0001):
    from adstar.plans.views import register_views

    wh = InsightWarehouse.from_sources(RawSources(spark, sf0001))
    names = register_views(wh)
    assert names == ["v_daily_overview", "v_campaign_performance", "v_demographics_summary", "v_region_summary"]
    got = spark.sql("SELECT region_name, total_spend FROM v_region_summary ORDER BY total_spend DESC LIMIT 3").collect()
    want = reports.region_summary_view(wh.regions).limit(3).collect()
    assert [(r.region_name, r.total_spend) for r in got] == [(r.region_name, r.total_spend) for r in want]


def test_star_join_attaches_every_dimension(spark):
    from adstar.operators.dimensions import lookup_join, star_join

    facts = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "z", 3)], "c string, r string, v int")
    camps = spark.createDataFrame([("a", 10), ("b", 20)], "c string, cid int")
    regions = spark.createDataFrame([("x", 1), ("y", 2)], "r string, rid int")
    got = sorted(tuple(r) for r in star_join(facts, {"c": camps, "r": regions}).select("v", "cid", "rid").collect())
    assert got == [(1, 10, 1), (2, 10, 2), (3, 20, None)]
    salted = lookup_join(facts, camps, "c", max_broadcast_rows=0)
    assert sorted(tuple(r) for r in salted.select("v", "cid").collect()) == [(1, 10), (2, 10), (3, 20)]
