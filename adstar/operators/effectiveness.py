"""What advertising money achieved: costs of every action type, ads that wear out, and the
audience of each product line."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.functions.dates import filter_period, optional_period
from adstar.functions.numbers import ratio
from adstar.operators.insights import RECORD_KEY, max_actions_by_type

DateLike = _dt.date | str | None
SPEND_SUM = "decimal(28,4)"
AD = ["campaign_name", "adset_name", "ad_name"]


def campaign_action_costs(records: DataFrame, facts: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Count and cost of every action type that a campaign's records report.

    ``facts`` are the performance facts of ``records``. A record's spend counts once,
    however many facts it has. The cost sets the campaign's whole spend in the period
    against the actions of one type; types overlap, so costs of several types don't add up.
    """
    spent = filter_period(facts, optional_period(start, end)).select(*RECORD_KEY, "campaign_name", "amount_spent").distinct()
    campaigns = spent.groupBy("campaign_name").agg(F.sum("amount_spent").cast(SPEND_SUM).alias("campaign_spend"))
    actions = max_actions_by_type(records.where(F.col("breakdown") == "none"))
    counted = actions.join(spent, RECORD_KEY).groupBy("campaign_name", "action_type").agg(
        F.count("*").alias("records"), F.sum("value").alias("actions")
    )
    return counted.join(campaigns, "campaign_name").select(
        "campaign_name", "action_type", "records", "actions", "campaign_spend",
        ratio(F.col("campaign_spend"), F.col("actions")).alias("cost_per_action"),
    )


def ad_fatigue(facts: DataFrame, start: DateLike = None, end: DateLike = None, days: int = 7) -> DataFrame:
    """Cost per result of each named ad in its first ``days`` calendar days against its last.

    A ratio above 1 means that results got dearer. The two spans of an ad that ran for a
    shorter time overlap. Facts are summed per ad and day first, so that the windows hold
    one row per day of an ad.
    """
    named = filter_period(facts, optional_period(start, end)).where(F.col("ad_name").isNotNull())
    daily = named.groupBy(*AD, "full_date").agg(F.sum("amount_spent").alias("spend"), F.sum("results").alias("results"))
    whole = Window.partitionBy(*AD)
    day = F.col("full_date")
    dated = daily.withColumns({"first_day": F.min(day).over(whole), "last_day": F.max(day).over(whole)})
    spans = {"early": day < F.date_add("first_day", days), "late": day > F.date_sub("last_day", days)}
    sums = [F.sum(F.when(inside, F.col(c))).alias(f"{span}_{c}") for span, inside in spans.items() for c in ("spend", "results")]
    ads = dated.groupBy(*AD, "first_day", "last_day").agg(
        F.count("*").alias("active_days"),
        F.sum("spend").cast(SPEND_SUM).alias("spend"),
        F.sum("results").cast("bigint").alias("results"),
        *sums,
    )
    costs = ads.withColumns({f"{span}_cpr": ratio(F.col(f"{span}_spend"), F.col(f"{span}_results")) for span in spans})
    return costs.select(
        *AD, "first_day", "last_day", "active_days", "spend", "results", "early_cpr", "late_cpr",
        ratio(F.col("late_cpr"), F.col("early_cpr")).alias("cpr_ratio"),
    )


def product_line_audience(facts: DataFrame, rules: list, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Spend and impressions of each product line by age and gender, with the share of the
    line's spend in percent. ``facts`` are demographic facts with their ``ad_name``; those
    without one are left out. Facts are summed per ad first, so that the keyword rules run
    once per ad and audience."""
    named = filter_period(facts, optional_period(start, end)).where(F.col("ad_name") != "")
    sums = [F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions")]
    ads = named.groupBy("ad_name", "age_range", "gender").agg(*sums)
    lines = ads.withColumn("product_line", C.product_line(F.col("ad_name"), rules)).groupBy("product_line", "age_range", "gender").agg(*sums)
    total = F.sum("spend").over(Window.partitionBy("product_line"))
    return lines.select(
        "product_line", "age_range", "gender", F.col("spend").cast("double").alias("spend"), F.col("impressions").cast("bigint").alias("impressions"),
        ratio(F.col("spend"), total, 100.0).alias("spend_pct"),
    )
