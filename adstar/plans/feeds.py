"""Jobs that flatten, classify and key the landed insight records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.operators import insights, rankings
from adstar.operators.diagnostics import superseded_pages
from adstar.operators.dimensions import name_variants
from adstar.plans.warehouse import InsightWarehouse, RawSources


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawSources(spark, source_dir).table("insight_records")


def performance_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-level records as the flat performance feed, one row per cost entry."""
    return insights.performance_feed(_records(spark, source_dir))


def demographics_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-and-gender records as the demographics feed, one row per record."""
    return insights.demographics_feed(_records(spark, source_dir))


def region_ad_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region records as an ad-level region feed, one row per record."""
    return insights.region_ad_feed(_records(spark, source_dir))


def region_rollup_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region records summed to date, campaign and region."""
    return insights.region_rollup_feed(_records(spark, source_dir))


def action_max_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest count per record and action type, floored at zero."""
    return insights.max_actions_by_type(_records(spark, source_dir))


def previous_day_insights(spark: SparkSession, source_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Records of yesterday in UTC+7, relative to ``now`` (default: the current time)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return insights.select_previous_day(_records(spark, source_dir), now)


def ad_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product line of every distinct named ad."""
    src = RawSources(spark, source_dir)
    return rankings.ad_product_lines(src.table("insight_records"), src.product_rules())


def campaign_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every campaign name classified by objective (both load paths), channel and platform."""
    names = _records(spark, source_dir).select("campaign_name").where(F.col("campaign_name").isNotNull()).distinct()
    name = F.col("campaign_name")
    return names.select(
        "campaign_name",
        C.objective_exact(name).alias("objective_api"),
        C.objective_folded(name).alias("objective_csv"),
        C.channel(name).alias("channel"),
        C.platform(name).alias("platform"),
    )


def _wh(spark: SparkSession, source_dir: str) -> InsightWarehouse:
    return InsightWarehouse.from_sources(RawSources(spark, source_dir))


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse date dimension over the dates the three insight loads use."""
    return _wh(spark, source_dir).date_dim


def dim_campaign_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing campaigns plus new names from the three insight loads."""
    return _wh(spark, source_dir).campaign_dim


def dim_age_group_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded age bands plus new labels of the demographics load."""
    return _wh(spark, source_dir).age_dim


def dim_gender_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded genders plus new labels of the demographics load."""
    return _wh(spark, source_dir).gender_dim


def dim_region_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing regions plus new names of the region load."""
    return _wh(spark, source_dir).region_dim


def performance_facts_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance facts without those of pages that were delivered again later, so that
    revised spend counts once."""
    wh = InsightWarehouse.from_sources(RawSources(spark, source_dir))
    return wh.performance_facts.join(superseded_pages(wh.records), "page_id", "left_anti")


def campaign_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns that reports split because their names are spelled in several ways."""
    return name_variants(InsightWarehouse.from_sources(RawSources(spark, source_dir)).performance)
