"""Jobs that run the incremental loads over a folder's landed insight records, plus
the upkeep jobs on the loaded fact tables (day restatement, region dedupe)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.dates import as_date, date_key, trailing_period
from adstar.operators import dimensions as dims
from adstar.operators import maintenance
from adstar.plans.loading import DimensionUpdater, fact_table
from adstar.plans.warehouse import InsightWarehouse, RawSources
from adstar.session import run_dir
from adstar.sources.store import FACT_TABLES, WarehouseStore
from adstar.streaming import ingest


def landing_glob(source_dir: str) -> str:
    """Stream source path of the landed records of a folder (a glob, so a single file
    can act as the landing area)."""
    return f"{source_dir.rstrip('/')}/insight_records.parque[t]"


def _stream_load(spark: SparkSession, source_dir: str, feed: str, warehouse_dir: str | None) -> WarehouseStore:
    src = RawSources(spark, source_dir)
    root = warehouse_dir or run_dir(spark, "warehouse")
    store = WarehouseStore(spark, root)
    query = ingest.start_insight_load(
        spark, landing_glob(source_dir), store, feed, f"{root}/_checkpoints/{feed}",
        src.table("known_campaigns"), src.table("known_regions"),
    )
    query.awaitTermination()
    return store


def performance_stream_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Incrementally load landed performance records; returns the fact table."""
    return ingest.stored_facts(_stream_load(spark, source_dir, "performance", warehouse_dir), "performance")


def demographics_stream_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Incrementally load landed age-and-gender records; returns the fact table."""
    return ingest.stored_facts(_stream_load(spark, source_dir, "demographics", warehouse_dir), "demographics")


def demographics_star_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The demographic facts with their date, campaign, age and gender keys instead of
    labels. Members of all insight loads join the dimensions first, so that the keys are
    those of a full build."""
    src, root = RawSources(spark, source_dir), warehouse_dir or run_dir(spark, "warehouse")
    wh = InsightWarehouse.from_sources(src)
    updater = DimensionUpdater(WarehouseStore(spark, root), wh.known_campaigns)
    updater.campaigns(wh.campaign_names())
    updater.ages(wh.demographics.select("age_range"))
    updater.genders(wh.demographics.select("gender"))
    store = _stream_load(spark, source_dir, "demographics", root)
    facts = fact_table(store, "demographics")
    return facts.select(
        "page_id", "record_pos", date_key(F.col("full_date")).alias("date_key"), "campaign_id", "action_key", "age_id", "gender_id", "spend", "impressions"
    )


def region_stream_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Incrementally load landed region records rolled up per page; returns the fact table."""
    return ingest.stored_facts(_stream_load(spark, source_dir, "regions", warehouse_dir), "regions")


def streaming_daily_spend(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Running daily spend, impressions and page counts over the landed records."""
    root = warehouse_dir or run_dir(spark, "warehouse")
    store = WarehouseStore(spark, root)
    query = ingest.start_daily_spend(spark, landing_glob(source_dir), store, f"{root}/_checkpoints/daily_spend")
    query.awaitTermination()
    return ingest.daily_spend(store)


def restate_performance_days(
    wh: InsightWarehouse, store: WarehouseStore, start: _dt.date, end: _dt.date, load_id: str
) -> None:
    """Rebuild the performance facts of the days in [start, end] from all landed
    records and overwrite exactly those day partitions; start after end does nothing."""
    days = maintenance.day_windows(wh.spark, start, end)
    updater = DimensionUpdater(store, wh.known_campaigns, wh.known_regions)
    rebuilt = wh.performance.join(F.broadcast(days), "full_date", "left_semi").checkpoint()
    campaign_dim = updater.campaigns(rebuilt.select("campaign_name"))
    updater.dates(rebuilt.select("full_date"))
    facts = dims.lookup_join(rebuilt, campaign_dim.select("campaign_id", "campaign_name"), "campaign_name")
    store.replace_days(facts, FACT_TABLES["performance"], load_id, days)


def insights_backfill_restate(
    spark: SparkSession,
    source_dir: str,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the performance facts, then restate the days of [start, end] (default:
    trailing 31 days); the table equals a single clean load."""
    src = RawSources(spark, source_dir)
    wh = InsightWarehouse.from_sources(src)
    root = warehouse_dir or run_dir(spark, "warehouse")
    store = WarehouseStore(spark, root)
    if store.read(FACT_TABLES["performance"]) is None:
        _stream_load(spark, source_dir, "performance", root)
    lo, hi = (as_date(start), as_date(end)) if start is not None and end is not None else trailing_period(None, None)
    restate_performance_days(wh, store, lo, hi, f"restate-{lo}-{hi}")
    return store.read(FACT_TABLES["performance"]).select(
        *ingest.STREAM_KEYS["performance"], *ingest.FACT_COLUMNS["performance"]
    )


def _region_store(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> WarehouseStore:
    root = warehouse_dir or run_dir(spark, "warehouse")
    store = WarehouseStore(spark, root)
    if store.read(FACT_TABLES["regions"]) is None:
        _stream_load(spark, source_dir, "regions", root)
    return store


def region_dedupe_report(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rows of the region fact table before and after a dedupe, and how many go."""
    store = _region_store(spark, source_dir, warehouse_dir)
    return maintenance.dedupe_report(store.read(FACT_TABLES["regions"]))


def region_dedupe(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Collapse the region fact table to one row per day, campaign and region."""
    store = _region_store(spark, source_dir, warehouse_dir)
    maintenance.dedupe_regions(store)
    return store.read(FACT_TABLES["regions"]).select(
        "full_date", "campaign_name", "region_name", "spend", "impressions", "created_at"
    )
