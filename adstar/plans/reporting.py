"""Report and ranking jobs over a folder of raw tables.

Each job builds the insight facts with :class:`InsightWarehouse` (the batch equivalent
of the stream loads) and hands them to the report operator. Periods default as each
report defines: trailing 31 days (UTC today minus 30 through today) or all time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import effectiveness, insights, loads, rankings, reports
from adstar.plans.warehouse import InsightWarehouse, RawSources, report_campaigns

DateLike = _dt.date | str | None

# Columns of the performance facts that most reports sum up; each job asks for what it reads.
MEASURES = ("full_date", "amount_spent", "impressions", "results")


def _wh(spark: SparkSession, source_dir: str) -> tuple[RawSources, InsightWarehouse]:
    src = RawSources(spark, source_dir)
    return src, InsightWarehouse.from_sources(src)


def kpi_overview(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline KPIs of a period with growth against the period before it."""
    _, wh = _wh(spark, source_dir)
    return reports.kpi_overview(wh.performance_with(*MEASURES), start, end)


def daily_trend(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Daily spend and impressions for the trend chart."""
    _, wh = _wh(spark, source_dir)
    return reports.daily_trend(wh.performance_with("full_date", "amount_spent", "impressions"), start, end)


def daily_trend_compare(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Daily series of the period and of the period before it."""
    _, wh = _wh(spark, source_dir)
    return reports.daily_trend_compare(wh.performance_with("full_date", "amount_spent", "impressions"), start, end)


def weekly_trend(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Totals and ratios per ISO week."""
    _, wh = _wh(spark, source_dir)
    return reports.weekly_trend(wh.performance_with(*MEASURES), start, end)


def weekly_trend_by_channel(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Totals and ratios per ISO week and channel."""
    _, wh = _wh(spark, source_dir)
    return reports.weekly_trend_by_channel(wh.performance_with("campaign_name", *MEASURES), start, end)


def demographics_by_age(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Spend and impressions by age band."""
    _, wh = _wh(spark, source_dir)
    return reports.demographics_by_age(wh.demographics, start, end)


def demographics_by_gender(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Spend and impressions by gender."""
    _, wh = _wh(spark, source_dir)
    return reports.demographics_by_gender(wh.demographics, start, end)


def demographics_by_age_gender(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None
):
    """Spend and impressions by age band and gender."""
    _, wh = _wh(spark, source_dir)
    return reports.demographics_by_age_gender(wh.demographics, start, end)


def demographic_share_by_campaign(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None
):
    """Each campaign's demographic spend split with shares of its own total."""
    _, wh = _wh(spark, source_dir)
    return reports.demographic_share_by_campaign(wh.demographics, start, end)


def breakdown_by_campaign(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Per-campaign totals, cpr and cpm with objective and channel."""
    _, wh = _wh(spark, source_dir)
    return reports.breakdown_by_campaign(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end)


def breakdown_by_channel(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Totals, cpr and cpm by channel."""
    _, wh = _wh(spark, source_dir)
    return reports.breakdown_by_channel(wh.performance_with("campaign_name", *MEASURES), start, end)


def breakdown_by_objective(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Totals, cpr and cpm by campaign objective."""
    _, wh = _wh(spark, source_dir)
    return reports.breakdown_by_objective(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end)


def channel_objective_grid(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Totals, cpr and cpm for every channel and objective pair."""
    _, wh = _wh(spark, source_dir)
    return reports.channel_objective_grid(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end)


def objective_summary(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Spend, impressions, results, cpr and cpm by objective."""
    _, wh = _wh(spark, source_dir)
    return reports.objective_summary(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end)


def platform_summary(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Spend, impressions, results and cpr by stored platform."""
    _, wh = _wh(spark, source_dir)
    return reports.platform_summary(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end)


def campaign_period_growth(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Per-campaign spend and results of two consecutive periods with growth."""
    _, wh = _wh(spark, source_dir)
    return reports.campaign_period_growth(wh.performance_with("campaign_name", *MEASURES), start, end)


def daily_overview_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known date with zero-filled daily figures, newest first."""
    _, wh = _wh(spark, source_dir)
    return reports.daily_overview_view(wh.date_dim, reports.summary_daily(wh.performance_with("campaign_name", *MEASURES)))


def campaign_performance_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every campaign of the dimension with all-time totals and rounded ratios."""
    _, wh = _wh(spark, source_dir)
    return reports.campaign_performance_view(wh.performance_with("campaign_name", *MEASURES), wh.campaign_dim)


def demographics_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by age and gender with shares of all demographic spend."""
    _, wh = _wh(spark, source_dir)
    return reports.demographics_summary_view(wh.demographics)


def region_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend by region with shares of all region spend."""
    _, wh = _wh(spark, source_dir)
    return reports.region_summary_view(wh.regions)


def region_type_breakdown(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Spend split between cities and provinces."""
    _, wh = _wh(spark, source_dir)
    return reports.region_type_breakdown(wh.regions, wh.known_regions, start, end)


def fact_spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily campaign spend of the three fact tables side by side."""
    _, wh = _wh(spark, source_dir)
    return reports.fact_spend_reconciliation(wh.performance_with("full_date", "campaign_name", "amount_spent"), wh.demographics, wh.regions)


# ------------------------------------------------------------------ rankings


def top_campaigns(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None, limit: int = 5
) -> DataFrame:
    """Top campaigns by spend."""
    _, wh = _wh(spark, source_dir)
    return rankings.top_campaigns(wh.performance_with("campaign_name", *MEASURES), report_campaigns(wh), start, end, limit)


def top_regions(
    spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None, limit: int = 10
) -> DataFrame:
    """Top regions by spend."""
    _, wh = _wh(spark, source_dir)
    return rankings.top_regions(wh.regions, start, end, limit)


def _top_ads(spark, source_dir, goal, channel, start, end, limit):
    _, wh = _wh(spark, source_dir)
    measure = rankings.segment_measure(goal)
    return rankings.top_ads(wh.performance_with("campaign_name", "ad_name", *MEASURES), report_campaigns(wh), goal, channel, measure, start, end, limit)


def top_ads_messages_fb(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 3):
    """Facebook message ads with the most results."""
    return _top_ads(spark, source_dir, "Message", "Facebook", start, end, limit)


def top_ads_messages_ig(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 3):
    """Instagram message ads with the most results."""
    return _top_ads(spark, source_dir, "Message", "Instagram", start, end, limit)


def top_ads_impressions(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 3):
    """Impression ads with the most impressions, any channel."""
    return _top_ads(spark, source_dir, "Impression", None, start, end, limit)


def top_ads_visits(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 3):
    """Visit ads with the most results, any channel."""
    return _top_ads(spark, source_dir, "Visit", None, start, end, limit)


def _top_products(spark, source_dir, goal, start, end, limit):
    src, wh = _wh(spark, source_dir)
    measure = rankings.segment_measure(goal)
    return rankings.top_products(
        wh.performance_with("campaign_name", "ad_name", *MEASURES), report_campaigns(wh), src.product_rules(), goal, measure, start, end, limit
    )


def top_products_messages(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 5):
    """Product lines ranked by message results."""
    return _top_products(spark, source_dir, "Message", start, end, limit)


def top_products_impressions(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 5):
    """Product lines ranked by impressions of impression ads."""
    return _top_products(spark, source_dir, "Impression", start, end, limit)


def top_products_visits(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 5):
    """Product lines ranked by results of visit ads."""
    return _top_products(spark, source_dir, "Visit", start, end, limit)


def product_daily_fb(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 5):
    """Zero-filled daily grid of the top Facebook message product lines."""
    src, wh = _wh(spark, source_dir)
    return rankings.product_daily_grid(
        wh.performance_with("campaign_name", "ad_name", *MEASURES), report_campaigns(wh), src.product_rules(), "Facebook", start, end, limit
    )


def product_daily_ig(spark: SparkSession, source_dir: str, start=None, end=None, limit: int = 5):
    """Zero-filled daily grid of the top Instagram message product lines."""
    src, wh = _wh(spark, source_dir)
    return rankings.product_daily_grid(
        wh.performance_with("campaign_name", "ad_name", *MEASURES), report_campaigns(wh), src.product_rules(), "Instagram", start, end, limit
    )


def campaign_action_costs(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """What each campaign paid for every type of action that its records report."""
    _, wh = _wh(spark, source_dir)
    return effectiveness.campaign_action_costs(wh.records, wh.performance_with("full_date", "campaign_name", "amount_spent"), start, end)


def ad_fatigue_report(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each ad's cost per result in its first week of delivery against its latest week."""
    _, wh = _wh(spark, source_dir)
    return effectiveness.ad_fatigue(wh.performance_with("full_date", *effectiveness.AD, "amount_spent", "results"), start, end)


def product_line_audience(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Who each product line reaches, by age and gender, with shares of the line's spend."""
    src, wh = _wh(spark, source_dir)
    facts, _ = loads.insight_demographic_rows(insights.demographics_feed(wh.records, keep=("ad_name",)), ("ad_name",))
    return effectiveness.product_line_audience(facts, src.product_rules(), start, end)
