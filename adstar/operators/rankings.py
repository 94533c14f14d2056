"""Top-k rankings: campaigns, regions, ads and product lines.

Ties break by name ascending, so every ranking is deterministic. Facts are first
summed per (campaign, ad) in the period, which shrinks the input to the segment
tests, the dimension join and the product-line rules to one row per ad and campaign.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.functions.dates import filter_period, optional_period, trailing_period
from adstar.functions.numbers import ratio
from adstar.operators.dimensions import attach_campaign_attributes

DateLike = _dt.date | str | None


def check_limit(limit: object) -> int:
    """A ranking size must be a non-negative integer."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return limit


def top_k(df: DataFrame, measure: str, name: str, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``measure`` descending then ``name`` ascending, with
    ``rank`` 1, 2, ... The ranking window runs on the ``limit`` rows only."""
    order = [F.desc(measure), F.asc(name)]
    head = df.orderBy(*order).limit(check_limit(limit))
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_campaigns(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None, limit: int = 5
) -> DataFrame:
    """Top campaigns by spend (default: all time) with objective, totals, cpr and cpm."""
    check_limit(limit)
    agg = (
        filter_period(facts, optional_period(start, end))
        .groupBy("campaign_name")
        .agg(
            F.sum("amount_spent").cast("double").alias("total_spend"),
            F.sum("impressions").cast("bigint").alias("total_impressions"),
            F.sum("results").cast("bigint").alias("total_results"),
        )
    )
    ranked = top_k(agg, "total_spend", "campaign_name", limit)
    ranked = attach_campaign_attributes(ranked, campaigns)
    return ranked.select(
        "rank",
        "campaign_name",
        "objective",
        "total_spend",
        "total_impressions",
        "total_results",
        ratio(F.col("total_spend"), F.col("total_results")).alias("cpr"),
        ratio(F.col("total_spend"), F.col("total_impressions"), 1000.0).alias("cpm"),
    ).orderBy("rank")


def top_regions(facts: DataFrame, start: DateLike = None, end: DateLike = None, limit: int = 10) -> DataFrame:
    """Top regions by spend (default: all time)."""
    check_limit(limit)
    agg = (
        filter_period(facts, optional_period(start, end))
        .groupBy("region_name")
        .agg(F.sum("spend").cast("double").alias("spend"))
    )
    return top_k(agg, "spend", "region_name", limit).select("rank", "region_name", "spend").orderBy("rank")


def ad_segment(
    facts: DataFrame,
    campaigns: DataFrame,
    goal: str,
    channel: str | None,
    period: tuple[_dt.date, _dt.date] | None,
    by_day: bool = False,
) -> DataFrame:
    """Named ads of one goal (Message, Impression or Visit) and optionally one channel
    (Facebook or Instagram), summed per campaign and ad (and day when ``by_day``).

    A campaign is in a goal when its stored objective equals it or its name holds the
    goal word; channel tests overlap, so one campaign can be in both channels.
    """
    keys = ["campaign_name", "ad_name"] + (["full_date"] if by_day else [])
    named = filter_period(facts, period).where(
        F.col("ad_name").isNotNull() & (F.col("ad_name") != "")
    )
    agg = named.groupBy(*keys).agg(
        F.sum("results").alias("results"),
        F.sum("impressions").alias("impressions"),
        F.sum("amount_spent").alias("spend"),
    )
    agg = attach_campaign_attributes(agg, campaigns)
    name = F.col("campaign_name")
    cond = C.goal_filter(name, F.col("objective"), goal)
    if channel == "Facebook":
        cond = cond & C.is_facebook(name)
    elif channel == "Instagram":
        cond = cond & C.is_instagram(name)
    elif channel is not None:
        raise ValueError(f"unknown channel {channel!r}")
    return agg.where(cond)


def top_ads(
    facts: DataFrame,
    campaigns: DataFrame,
    goal: str,
    channel: str | None = None,
    measure: str = "results",
    start: DateLike = None,
    end: DateLike = None,
    limit: int = 3,
) -> DataFrame:
    """Top named ads of a segment by ``measure`` (results or impressions; default
    period: trailing). Same-named ads merge; the campaign shown is the smallest name."""
    check_limit(limit)
    seg = ad_segment(facts, campaigns, goal, channel, trailing_period(start, end))
    total = f"total_{measure}"
    per_ad = seg.groupBy("ad_name").agg(
        F.sum(measure).cast("bigint").alias(total),
        F.sum("spend").cast("double").alias("total_spend"),
        F.min("campaign_name").alias("campaign_name"),
    )
    return (
        top_k(per_ad, total, "ad_name", limit)
        .select("rank", "ad_name", "campaign_name", total, "total_spend")
        .orderBy("rank")
    )


def _product_totals(seg: DataFrame, rules: list, measure: str, keys: list[str]) -> DataFrame:
    tagged = seg.withColumn("product_line", C.product_line(F.col("ad_name"), rules))
    return tagged.groupBy("product_line", *keys).agg(
        F.sum(measure).cast("bigint").alias("total"), F.sum("spend").alias("spend")
    )


def top_products(
    facts: DataFrame,
    campaigns: DataFrame,
    rules: list,
    goal: str,
    measure: str = "results",
    start: DateLike = None,
    end: DateLike = None,
    limit: int = 5,
) -> DataFrame:
    """Product lines ranked by a segment measure (default period: trailing). Ads are
    tagged once per distinct name by the ordered keyword rules; 'Mix Product' competes
    like any other line."""
    check_limit(limit)
    seg = ad_segment(facts, campaigns, goal, None, trailing_period(start, end))
    per_ad = seg.groupBy("ad_name").agg(F.sum(measure).alias(measure), F.sum("spend").alias("spend"))
    lines = _product_totals(per_ad, rules, measure, [])
    return (
        top_k(lines.withColumn("spend", F.col("spend").cast("double")), "total", "product_line", limit)
        .select("rank", "product_line", "total", "spend")
        .orderBy("rank")
    )


def product_daily_grid(
    facts: DataFrame,
    campaigns: DataFrame,
    rules: list,
    channel: str,
    start: DateLike = None,
    end: DateLike = None,
    limit: int = 5,
) -> DataFrame:
    """Daily message results of the top product lines of one channel as a zero-filled
    grid: one row per top line and per date on which any top line has a row.

    The top lines are a ``limit``-row result; the grid is built by exploding that
    bounded list against one row per axis date, so no join multiplies fact rows.
    """
    check_limit(limit)
    seg = ad_segment(facts, campaigns, "Message", channel, trailing_period(start, end), by_day=True)
    # One row per line and day: kept, so that finding the top lines and building the grid
    # read the facts once.
    daily = _product_totals(seg, rules, "results", ["full_date"]).select("product_line", "full_date", "total").checkpoint()
    lines = daily.groupBy("product_line").agg(F.sum("total").alias("total"))
    top = top_k(lines, "total", "product_line", limit).select("product_line", "rank").collect()
    if not top:
        return daily.sparkSession.createDataFrame([], "product_line string, rank int, full_date date, results bigint")
    names = [r["product_line"] for r in top]
    per_day = (
        daily.where(F.col("product_line").isin(names))
        .groupBy("full_date")
        .agg(F.map_from_entries(F.collect_list(F.struct("product_line", "total"))).alias("by_line"))
    )
    slots = F.array(*[F.struct(F.lit(r["product_line"]).alias("product_line"), F.lit(r["rank"]).alias("rank")) for r in top])
    grid = per_day.select("full_date", "by_line", F.inline(slots))
    return grid.select(
        "product_line",
        F.col("rank").cast("int").alias("rank"),
        "full_date",
        F.coalesce(F.try_element_at(F.col("by_line"), F.col("product_line")), F.lit(0)).cast("bigint").alias("results"),
    ).orderBy("rank", "full_date")


def ad_product_lines(records: DataFrame, rules: list) -> DataFrame:
    """Product line of every distinct named ad."""
    names = records.select("ad_name").where(F.col("ad_name").isNotNull() & (F.col("ad_name") != "")).distinct()
    return names.select("ad_name", C.product_line(F.col("ad_name"), rules).alias("product_line"))


def segment_measure(goal: str) -> str:
    return "impressions" if goal == "Impression" else "results"


__all__ = [
    "ad_product_lines",
    "ad_segment",
    "check_limit",
    "product_daily_grid",
    "segment_measure",
    "top_ads",
    "top_campaigns",
    "top_k",
    "top_products",
    "top_regions",
]


