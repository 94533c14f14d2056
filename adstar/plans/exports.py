"""Spreadsheet-style CSV exports of the breakdown feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import insights
from adstar.plans.warehouse import RawSources
from adstar.session import run_dir
from adstar.sources import csv_files


def _export(spark: SparkSession, feed_df: DataFrame, feed: str, target: str | None) -> DataFrame:
    path = target or run_dir(spark, f"{feed}_export")
    csv_files.export_feed(feed_df, path, feed)
    return csv_files.read_export_text(spark, path, feed)


def demographics_sheet_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append the age-and-gender feed to a folder of headed CSV files (default: a new
    folder under the checkpoint root) and return the folder read back as text."""
    feed = insights.demographics_feed(RawSources(spark, source_dir).table("insight_records"))
    return _export(spark, feed, "demographics", target)


def region_sheet_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Append the ad-level region feed to a folder of headed CSV files and return the
    folder read back as text."""
    feed = insights.region_ad_feed(RawSources(spark, source_dir).table("insight_records"))
    return _export(spark, feed, "regions", target)
