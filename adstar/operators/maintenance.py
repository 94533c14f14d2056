"""Upkeep of the stored fact tables: region dedupe, its report, day windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.dates import date_key
from adstar.sources.store import uniform_facts

REGION_KEY = ["full_date", "campaign_name", "region_name"]


def day_windows(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day of the inclusive range (``full_date``); empty when start > end.
    ``sequence`` would count down for a reversed range, so that case is cut first."""
    if start > end:
        return spark.createDataFrame([], "full_date date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def deduped_regions(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per day, campaign and region: the mean spend (half up to 4 places), the
    integer mean of impressions and the earliest creation time. Columns in ``keep`` belong
    to the campaign or region and come along."""
    return facts.groupBy(*REGION_KEY).agg(
        F.round(F.sum("spend") / F.count(F.lit(1)), 4).cast("decimal(18,4)").alias("spend"),
        (F.sum("impressions") / F.count(F.lit(1))).cast("bigint").alias("impressions"),
        F.min("created_at").alias("created_at"),
        *[F.min(c).alias(c) for c in keep],
    )


def dedupe_regions(store) -> None:
    """Replace the stored region facts with :func:`deduped_regions`, the whole table at
    once: a job that stops halfway leaves the old table. Rerunning changes nothing."""
    table = "fact_ads_regions"
    facts = store.read(table)
    if facts is None:
        return
    out = uniform_facts(deduped_regions(facts, ("region_id", "campaign_id")), table).withColumns(
        {"load_id": F.lit("region-dedupe"), "date_key": date_key(F.col("full_date"))}
    )
    store.replace(out.select(*facts.columns).hint("rebalance", "date_key"), table, ["date_key"])


def dedupe_report(facts: DataFrame) -> DataFrame:
    """Row counts of the region facts before and after the dedupe, and the difference."""
    per_key = facts.groupBy(*REGION_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").cast("bigint").alias("before"), F.count(F.lit(1)).cast("bigint").alias("after")).select(
        F.coalesce(F.col("before"), F.lit(0)).cast("bigint").alias("before"),
        "after",
        (F.coalesce(F.col("before"), F.lit(0)) - F.col("after")).cast("bigint").alias("removed"),
    )
