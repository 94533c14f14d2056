"""Data-quality jobs over the landed insight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adstar.operators import diagnostics
from adstar.plans.warehouse import RawSources
from adstar.session import run_dir


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawSources(spark, source_dir).table("insight_records")


def insight_quarantine(spark: SparkSession, source_dir: str, side_table: str | None = None) -> DataFrame:
    """Write every record the insight loads refuse, with its reason, to a side table
    (default: a new folder under the checkpoint root) and return it."""
    path = side_table or run_dir(spark, "insight_quarantine")
    diagnostics.quarantine_reasons(_records(spark, source_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def landing_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after its last activity day each page landed."""
    return diagnostics.landing_lag(_records(spark, source_dir))


def relanded_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that re-deliver an earlier page, with the spend revision."""
    return diagnostics.relanded_pages(_records(spark, source_dir))


def approx_distinct_ads_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct delivering ads per day."""
    return diagnostics.approx_distinct_ads(_records(spark, source_dir))


def approx_spend_quantiles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of ad-level daily spend per day."""
    return diagnostics.approx_spend_quantiles(_records(spark, source_dir))
