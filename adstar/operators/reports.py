"""Dashboard reports over the warehouse facts.

Every report takes fact DataFrames (and a dimension where it needs attributes) and
returns one lazy DataFrame. Joins to dimensions happen after aggregating per
campaign, so the join input is one row per campaign rather than one per fact.

Shared definitions: totals are sums; ``cpr`` = spend / results and ``cpm`` = spend *
1000 / impressions, both ratios of sums and null on a zero divisor. Money is summed as
decimal and only the sum is turned into double, so results do not depend on the
partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.functions.dates import date_key, filter_period, optional_period, previous_period, trailing_period
from adstar.functions.numbers import ratio
from adstar.operators.dimensions import attach_campaign_attributes

DateLike = _dt.date | str | None


def _totals(spend: str = "amount_spent") -> list[Column]:
    return [
        F.sum(spend).cast("double").alias("total_spend"),
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("results").cast("bigint").alias("total_results"),
    ]


def _ratios(spend: str = "total_spend", results: str = "total_results", impressions: str = "total_impressions"):
    return [
        ratio(F.col(spend), F.col(results)).alias("cpr"),
        ratio(F.col(spend), F.col(impressions), 1000.0).alias("cpm"),
    ]


def with_share(agg: DataFrame, value: str, out: str, partition: list[str] | None = None) -> DataFrame:
    """Add ``out``: ``value`` as a percent of its total over ``partition`` (the grand
    total when None), half up to 2 places; null when that total is 0.

    Totals are a second aggregate joined back on the partition keys (a one-row grand
    total is broadcast), so no window gathers all groups into one task.
    """
    keys = partition or []
    totals = agg.groupBy(*keys).agg(F.sum(value).alias("_total"))
    if keys:
        joined = agg.join(totals, keys, "left")
    else:
        joined = agg.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
    total = F.col("_total")
    share = F.round(F.try_divide(F.col(value) * F.lit(100.0), F.when(total != 0, total)), 2).cast("double")
    return joined.withColumn(out, share).drop("_total", "_one")


def kpi_overview(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline KPIs for a period (default: trailing 31 days) with growth against the
    equal-length period before it. One scan covers both periods."""
    cur = trailing_period(start, end)
    prev = previous_period(*cur)
    d = F.col("full_date")
    is_cur = d.between(F.lit(cur[0]), F.lit(cur[1]))
    is_prev = d.between(F.lit(prev[0]), F.lit(prev[1]))

    def sums(flag: Column, prefix: str) -> list[Column]:
        return [
            F.sum(F.when(flag, F.col("amount_spent"))).alias(f"{prefix}spend"),
            F.sum(F.when(flag, F.col("impressions"))).alias(f"{prefix}impressions"),
            F.sum(F.when(flag, F.col("results"))).alias(f"{prefix}results"),
        ]

    agg = filter_period(facts, (prev[0], cur[1])).agg(*sums(is_cur, "c_"), *sums(is_prev, "p_"))

    def zero(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t)

    agg = agg.select(
        *[zero(f"{p}spend", "double").alias(f"{p}spend") for p in ("c_", "p_")],
        *[zero(f"{p}{m}", "bigint").alias(f"{p}{m}") for p in ("c_", "p_") for m in ("impressions", "results")],
    )

    def safe(num: Column, den: Column, scale: float = 1.0) -> Column:
        return F.coalesce(ratio(num, den, scale), F.lit(0.0))

    from adstar.functions.numbers import growth

    c_cpm = safe(F.col("c_spend"), F.col("c_impressions"), 1000.0)
    p_cpm = safe(F.col("p_spend"), F.col("p_impressions"), 1000.0)
    return agg.select(
        F.col("c_spend").alias("total_spend"),
        F.col("c_impressions").alias("total_impressions"),
        F.col("c_results").alias("total_results"),
        c_cpm.alias("avg_cpm"),
        safe(F.col("c_spend"), F.col("c_results")).alias("avg_cpr"),
        growth(F.col("c_spend"), F.col("p_spend")).alias("growth_spend"),
        growth(F.col("c_impressions"), F.col("p_impressions")).alias("growth_impressions"),
        growth(F.col("c_results"), F.col("p_results")).alias("growth_results"),
        growth(c_cpm, p_cpm).alias("growth_cpm"),
        F.lit(prev[0]).alias("previous_start"),
        F.lit(prev[1]).alias("previous_end"),
    )


def daily_trend(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spend and impressions per day with facts, date ascending (default: trailing)."""
    period = trailing_period(start, end)
    return (
        filter_period(facts, period)
        .groupBy("full_date")
        .agg(F.sum("amount_spent").cast("double").alias("spend"), F.sum("impressions").cast("bigint").alias("impressions"))
        .orderBy("full_date")
    )


def daily_trend_compare(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Daily spend and impressions of the period and of the equal-length period before
    it, as two series that are not aligned by day."""
    cur = trailing_period(start, end)
    prev = previous_period(*cur)
    d = F.col("full_date")
    label = F.when(d.between(F.lit(cur[0]), F.lit(cur[1])), F.lit("current")).when(
        d.between(F.lit(prev[0]), F.lit(prev[1])), F.lit("previous")
    )
    return (
        filter_period(facts, (prev[0], cur[1]))
        .withColumn("period", label)
        .groupBy("period", "full_date")
        .agg(F.sum("amount_spent").cast("double").alias("spend"), F.sum("impressions").cast("bigint").alias("impressions"))
        .orderBy("period", "full_date")
    )


def weekly_trend(facts: DataFrame, start: DateLike = None, end: DateLike = None, by: tuple[Column, ...] = ()) -> DataFrame:
    """Totals and ratios per ISO-8601 week, and per named column in ``by`` (default: all
    time)."""
    period = optional_period(start, end)
    d = F.col("full_date")
    return (
        filter_period(facts, period)
        .groupBy(
            F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
            F.weekofyear(d).cast("int").alias("iso_week"),
            *by,
            F.date_sub(d, F.weekday(d)).alias("week_start"),
        )
        .agg(
            F.sum("amount_spent").cast("double").alias("spend"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("results").cast("bigint").alias("results"),
        )
        .select("*", *_ratios("spend", "results", "impressions"))
        .orderBy("iso_year", "iso_week")
    )


def weekly_trend_by_channel(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """As :func:`weekly_trend`, with a row per week and channel."""
    return weekly_trend(facts, start, end, (C.channel(F.col("campaign_name")).alias("channel"),)).orderBy("iso_year", "iso_week", "channel")


def _demographics(facts: DataFrame, keys: list[str], start: DateLike, end: DateLike) -> DataFrame:
    period = optional_period(start, end)
    return (
        filter_period(facts, period)
        .groupBy(*keys)
        .agg(F.sum("spend").cast("double").alias("spend"), F.sum("impressions").cast("bigint").alias("impressions"))
    )


def demographics_by_age(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spend and impressions per age label (default: all time), label order."""
    return _demographics(facts, ["age_range"], start, end).orderBy("age_range")


def demographics_by_gender(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spend and impressions per gender label (default: all time)."""
    return _demographics(facts, ["gender"], start, end)


def demographics_by_age_gender(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spend and impressions per age and gender (default: all time), label order."""
    return _demographics(facts, ["age_range", "gender"], start, end).orderBy("age_range", "gender")


def demographic_share_by_campaign(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Each campaign's demographic spend by age and gender with its share of the
    campaign's own demographic spend (default: all time)."""
    agg = _demographics(facts, ["campaign_name", "age_range", "gender"], start, end)
    return with_share(agg, "spend", "spend_pct", ["campaign_name"]).select(
        "campaign_name", "age_range", "gender", "spend", "impressions", "spend_pct"
    )


def _per_campaign(facts: DataFrame, period) -> DataFrame:
    return filter_period(facts, period).groupBy("campaign_name").agg(*_totals())


def breakdown_by_campaign(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Per campaign: objective, channel, totals, cpr and cpm (default: trailing),
    spend descending."""
    agg = attach_campaign_attributes(_per_campaign(facts, trailing_period(start, end)), campaigns)
    return agg.select(
        "campaign_name",
        "objective",
        C.channel(F.col("campaign_name")).alias("channel"),
        "total_spend",
        "total_impressions",
        "total_results",
        *_ratios(),
    ).orderBy(F.desc("total_spend"), "campaign_name")


def _per_campaign_exact(facts: DataFrame, period) -> DataFrame:
    """Per-campaign decimal sums, so a second roll-up stays exact."""
    return (
        filter_period(facts, period)
        .groupBy("campaign_name")
        .agg(
            F.sum("amount_spent").alias("total_spend"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("results").alias("total_results"),
        )
    )


def _rollup(agg: DataFrame, keys: list[str]) -> DataFrame:
    return (
        agg.groupBy(*keys)
        .agg(
            F.sum("total_spend").cast("double").alias("total_spend"),
            F.sum("total_impressions").cast("bigint").alias("total_impressions"),
            F.sum("total_results").cast("bigint").alias("total_results"),
        )
        .select(*keys, "total_spend", "total_impressions", "total_results", *_ratios())
    )


def breakdown_by_channel(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Totals and ratios per channel (Facebook, Instagram, Other; default: trailing),
    spend descending."""
    agg = _per_campaign_exact(facts, trailing_period(start, end)).withColumn(
        "channel", C.channel(F.col("campaign_name"))
    )
    return _rollup(agg, ["channel"]).orderBy(F.desc("total_spend"), "channel")


def breakdown_by_objective(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Totals and ratios per campaign objective (default: trailing), spend descending;
    a null objective is its own group."""
    agg = attach_campaign_attributes(_per_campaign_exact(facts, trailing_period(start, end)), campaigns)
    return _rollup(agg, ["objective"]).orderBy(F.desc("total_spend"), "objective")


def channel_objective_grid(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Totals and ratios per (channel, objective) pair present (default: trailing)."""
    agg = attach_campaign_attributes(_per_campaign_exact(facts, trailing_period(start, end)), campaigns)
    agg = agg.withColumn("channel", C.channel(F.col("campaign_name")))
    return _rollup(agg, ["channel", "objective"]).orderBy("channel", "objective")


def objective_summary(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Spend, impressions, results, cpr and cpm per objective (default: all time)."""
    agg = attach_campaign_attributes(_per_campaign_exact(facts, optional_period(start, end)), campaigns)
    return _rollup(agg, ["objective"]).select(
        "objective",
        F.col("total_spend").alias("spend"),
        F.col("total_impressions").alias("impressions"),
        F.col("total_results").alias("results"),
        "cpr",
        "cpm",
    )


def platform_summary(
    facts: DataFrame, campaigns: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Spend, impressions, results and cpr per stored platform (default: all time)."""
    agg = attach_campaign_attributes(_per_campaign_exact(facts, optional_period(start, end)), campaigns)
    return _rollup(agg, ["platform"]).select(
        "platform",
        F.col("total_spend").alias("spend"),
        F.col("total_impressions").alias("impressions"),
        F.col("total_results").alias("results"),
        "cpr",
    )


def campaign_period_growth(facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per campaign: spend and results of the period and of the equal-length period
    before it, with growth (exactly 100 when the previous value is 0)."""
    from adstar.functions.numbers import growth

    cur = trailing_period(start, end)
    prev = previous_period(*cur)
    d = F.col("full_date")
    is_cur = d.between(F.lit(cur[0]), F.lit(cur[1]))
    is_prev = d.between(F.lit(prev[0]), F.lit(prev[1]))
    agg = (
        filter_period(facts, (prev[0], cur[1]))
        .groupBy("campaign_name")
        .agg(
            F.coalesce(F.sum(F.when(is_cur, F.col("amount_spent"))), F.lit(0)).cast("double").alias("spend"),
            F.coalesce(F.sum(F.when(is_prev, F.col("amount_spent"))), F.lit(0)).cast("double").alias("prev_spend"),
            F.coalesce(F.sum(F.when(is_cur, F.col("results"))), F.lit(0)).cast("bigint").alias("results"),
            F.coalesce(F.sum(F.when(is_prev, F.col("results"))), F.lit(0)).cast("bigint").alias("prev_results"),
        )
    )
    return agg.select(
        "campaign_name",
        "spend",
        "prev_spend",
        growth(F.col("spend"), F.col("prev_spend")).alias("growth_spend"),
        "results",
        "prev_results",
        growth(F.col("results"), F.col("prev_results")).alias("growth_results"),
    )


def summary_daily(facts: DataFrame) -> DataFrame:
    """Daily summary table: totals, distinct campaigns and ratio KPIs per day."""
    return (
        facts.groupBy("full_date")
        .agg(
            F.sum("amount_spent").cast("decimal(28,4)").alias("total_spend"),
            F.sum("impressions").cast("bigint").alias("total_impressions"),
            F.sum("results").cast("bigint").alias("total_results"),
            F.countDistinct("campaign_name").cast("bigint").alias("campaign_count"),
        )
        .select(
            date_key(F.col("full_date")).alias("date_key"),
            "total_spend",
            "total_impressions",
            "total_results",
            "campaign_count",
            ratio(F.col("total_spend"), F.col("total_results")).alias("avg_cpr"),
            ratio(F.col("total_spend"), F.col("total_impressions"), 1000.0).alias("avg_cpm"),
            F.current_timestamp().alias("updated_at"),
        )
    )


def summary_campaign(facts: DataFrame) -> DataFrame:
    """Per-campaign daily summary table: totals and cpr per campaign and day."""
    return (
        facts.groupBy("campaign_name", "full_date")
        .agg(
            F.sum("amount_spent").cast("decimal(28,4)").alias("total_spend"),
            F.sum("impressions").cast("bigint").alias("total_impressions"),
            F.sum("results").cast("bigint").alias("total_results"),
        )
        .select(
            "campaign_name",
            date_key(F.col("full_date")).alias("date_key"),
            "total_spend",
            "total_impressions",
            "total_results",
            ratio(F.col("total_spend"), F.col("total_results")).alias("avg_cpr"),
            F.current_timestamp().alias("updated_at"),
        )
    )


def daily_overview_view(dim_date: DataFrame, daily: DataFrame) -> DataFrame:
    """Every date of the date dimension with its day name and the daily summary's
    figures, zero-filled, newest first. ``daily`` is :func:`summary_daily` output."""
    joined = dim_date.select("date_key", "full_date", "day_name").join(daily, "date_key", "left")
    return joined.select(
        "full_date",
        "day_name",
        F.coalesce(F.col("total_spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("total_impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("total_results"), F.lit(0)).cast("bigint").alias("results"),
        F.coalesce(F.col("avg_cpm"), F.lit(0.0)).alias("cpm"),
        F.coalesce(F.col("avg_cpr"), F.lit(0.0)).alias("cpr"),
    ).orderBy(F.desc("full_date"))


def campaign_performance_view(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign of the dimension with all-time totals (null without facts) and
    cpr and cpm rounded to cents (0 unless the divisor is positive)."""
    agg = _per_campaign_exact(facts, None)
    joined = campaigns.select("campaign_name", "objective").join(agg, "campaign_name", "left")
    spend = F.col("total_spend").cast("double")

    def rounded(den: str, scale: float) -> Column:
        return F.when(F.col(den) > 0, F.round(spend * F.lit(scale) / F.col(den).cast("double"), 2)).otherwise(
            F.lit(0.0)
        )

    return joined.select(
        "campaign_name",
        "objective",
        spend.alias("total_spend"),
        F.col("total_impressions").cast("bigint").alias("total_impressions"),
        F.col("total_results").cast("bigint").alias("total_results"),
        rounded("total_results", 1.0).alias("avg_cpr"),
        rounded("total_impressions", 1000.0).alias("cpm"),
    )


def demographics_summary_view(facts: DataFrame) -> DataFrame:
    """Spend and impressions per age and gender with each group's share of all
    demographic spend, in label order."""
    agg = facts.groupBy("age_range", "gender").agg(
        F.sum("spend").alias("_spend"), F.sum("impressions").cast("bigint").alias("total_impressions")
    )
    return with_share(agg, "_spend", "spend_pct").select(
        "age_range",
        "gender",
        F.col("_spend").cast("double").alias("total_spend"),
        "total_impressions",
        "spend_pct",
    ).orderBy("age_range", "gender")


def region_summary_view(facts: DataFrame) -> DataFrame:
    """Spend and impressions per region with each region's share of all region spend,
    spend descending."""
    agg = facts.groupBy("region_name").agg(
        F.sum("spend").alias("_spend"), F.sum("impressions").cast("bigint").alias("total_impressions")
    )
    return with_share(agg, "_spend", "spend_pct").select(
        "region_name",
        F.col("_spend").cast("double").alias("total_spend"),
        "total_impressions",
        "spend_pct",
    ).orderBy(F.desc("total_spend"), "region_name")


def region_type_breakdown(
    facts: DataFrame, regions: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Spend, impressions, region count and spend share per region type (default: all
    time). Facts are summed per region before the dimension join."""
    period = optional_period(start, end)
    per_region = (
        filter_period(facts, period)
        .groupBy("region_name")
        .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"))
    )
    typed = per_region.join(regions.select("region_name", "region_type"), "region_name", "left").withColumn(
        "region_type", F.coalesce(F.col("region_type"), C.region_type(F.col("region_name")))
    )
    agg = typed.groupBy("region_type").agg(
        F.sum("spend").alias("_spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.count(F.lit(1)).cast("bigint").alias("regions"),
    )
    return with_share(agg, "_spend", "spend_pct").select(
        "region_type",
        F.col("_spend").cast("double").alias("spend"),
        "impressions",
        "regions",
        "spend_pct",
    )


def fact_spend_reconciliation(performance: DataFrame, demographics: DataFrame, regions: DataFrame) -> DataFrame:
    """Daily campaign spend in the three fact tables side by side, with the largest
    gap. Performance spend counts each record once (its first cost entry)."""
    keys = ["full_date", "campaign_name"]
    perf = performance.where(F.coalesce(F.col("entry_pos"), F.lit(0)) == 0).select(
        *keys, F.col("amount_spent").alias("p"), F.lit(None).cast("decimal(18,4)").alias("d"),
        F.lit(None).cast("decimal(18,4)").alias("r"),
    )
    demo = demographics.select(
        *keys, F.lit(None).cast("decimal(18,4)").alias("p"), F.col("spend").alias("d"),
        F.lit(None).cast("decimal(18,4)").alias("r"),
    )
    reg = regions.select(
        *keys, F.lit(None).cast("decimal(18,4)").alias("p"), F.lit(None).cast("decimal(18,4)").alias("d"),
        F.col("spend").alias("r"),
    )
    agg = (
        perf.unionByName(demo)
        .unionByName(reg)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("p"), F.lit(0)).cast("double").alias("perf_spend"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("double").alias("demo_spend"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("double").alias("region_spend"),
        )
    )
    cols = [F.col("perf_spend"), F.col("demo_spend"), F.col("region_spend")]
    return agg.withColumn("max_gap", F.greatest(*cols) - F.least(*cols))
