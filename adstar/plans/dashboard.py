"""Whole-dashboard refresh and the full warehouse build."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.operators import rankings, reports
from adstar.plans import loading, summaries
from adstar.plans.warehouse import InsightWarehouse, RawSources, report_campaigns
from adstar.session import run_dir
from adstar.sources import batches
from adstar.sources.store import WarehouseStore
from adstar.operators import insights, loads

DateLike = _dt.date | str | None


def performance_cube(facts: DataFrame) -> DataFrame:
    """Performance facts summed per day, campaign and ad: every performance report is
    a roll-up of these sums, so they are computed once and shared."""
    return facts.groupBy("full_date", "campaign_name", "ad_name").agg(
        F.sum("amount_spent").alias("amount_spent"),
        F.sum("impressions").alias("impressions"),
        F.sum("results").alias("results"),
    )


def dashboard_reports(
    wh: InsightWarehouse, rules: list, start: DateLike = None, end: DateLike = None
) -> dict[str, DataFrame]:
    """Every dashboard report for one period, all derived from three shared compact
    aggregates (performance per day, campaign and ad; demographics per day, campaign,
    age and gender; regions per day, campaign and region), each checkpointed once."""
    perf = performance_cube(wh.performance).checkpoint()
    demo = (
        wh.demographics.groupBy("full_date", "campaign_name", "age_range", "gender")
        .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"))
        .checkpoint()
    )
    region = (
        wh.regions.groupBy("full_date", "campaign_name", "region_name")
        .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"))
        .checkpoint()
    )
    camps = report_campaigns(wh)
    out = {
        "kpi_overview": reports.kpi_overview(perf, start, end),
        "daily_trend": reports.daily_trend(perf, start, end),
        "daily_trend_compare": reports.daily_trend_compare(perf, start, end),
        "breakdown_by_campaign": reports.breakdown_by_campaign(perf, camps, start, end),
        "breakdown_by_channel": reports.breakdown_by_channel(perf, start, end),
        "breakdown_by_objective": reports.breakdown_by_objective(perf, camps, start, end),
        "demographics_by_age": reports.demographics_by_age(demo, start, end),
        "demographics_by_gender": reports.demographics_by_gender(demo, start, end),
        "demographics_by_age_gender": reports.demographics_by_age_gender(demo, start, end),
        "top_campaigns": rankings.top_campaigns(perf, camps, start, end),
        "top_regions": rankings.top_regions(region, start, end),
    }
    for name, goal, channel in [
        ("top_ads_messages_fb", "Message", "Facebook"),
        ("top_ads_messages_ig", "Message", "Instagram"),
        ("top_ads_impressions", "Impression", None),
        ("top_ads_visits", "Visit", None),
    ]:
        out[name] = rankings.top_ads(perf, camps, goal, channel, rankings.segment_measure(goal), start, end)
    for name, goal in [("top_products_messages", "Message"), ("top_products_impressions", "Impression"),
                       ("top_products_visits", "Visit")]:
        out[name] = rankings.top_products(perf, camps, rules, goal, rankings.segment_measure(goal), start, end)
    out["product_daily_fb"] = rankings.product_daily_grid(perf, camps, rules, "Facebook", start, end)
    out["product_daily_ig"] = rankings.product_daily_grid(perf, camps, rules, "Instagram", start, end)
    return out


def dashboard_refresh(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None, target: str | None = None
) -> DataFrame:
    """Refresh every dashboard report for one period and write each to
    ``<target>/<report>/``; returns one row per report with its row count."""
    src = RawSources(spark, source_dir)
    wh = InsightWarehouse.from_sources(src)
    root = target or run_dir(spark, "dashboard")
    counts = []
    for name, df in dashboard_reports(wh, src.product_rules(), start, end).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def warehouse_full_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the whole warehouse in one run: the three insight loads, the three export
    imports and the three batch ingests share one set of dimensions; then the daily
    and campaign summaries are written. Returns the load log."""
    src = RawSources(spark, source_dir)
    store = WarehouseStore(spark, warehouse_dir or run_dir(spark, "warehouse"))
    updater = loading.DimensionUpdater(store, src.table("known_campaigns"), src.table("known_regions"))
    records = src.table("insight_records")
    insight_splits = {
        "performance": loads.insight_performance_rows(insights.performance_feed(records)),
        "demographics": loads.insight_demographic_rows(insights.demographics_feed(records)),
        "regions": loads.insight_region_rows(insights.region_page_rollup(records)),
    }
    for feed, (valid, rejected) in insight_splits.items():
        loading.run_load(store, updater, feed, "insights", "insight_records", valid, rejected)
    for feed, (table, split) in loading._EXPORT_SPLITS.items():
        valid, rejected = split(src.table(table))
        loading.run_load(store, updater, feed, "csv", table, valid, rejected, objective=C.objective_folded)
    posted = src.table("feed_batches")
    for feed, split in loading._POSTED_SPLITS.items():
        valid, rejected = split(batches.batch_elements(posted, feed))
        loading.run_load(store, updater, feed, "api", "feed_batches", valid, rejected)
    summaries.refresh_summaries(store)
    return store.read("etl_logs")
