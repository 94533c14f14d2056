"""Jobs over the performance facts of all sources together: insight pages, posted batches
and export files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.operators import loads, overlaps
from adstar.operators.diagnostics import superseded_pages
from adstar.plans.warehouse import InsightWarehouse, RawSources
from adstar.session import run_dir
from adstar.sources import batches
from adstar.sources.store import WarehouseStore

UNIFIED = "fact_ads_performance_unified"


def _exported(src: RawSources) -> DataFrame:
    return loads.export_performance_rows(src.table("perf_csv_rows"))[0]


def _posted(src: RawSources) -> DataFrame:
    return loads.posted_performance_rows(batches.batch_elements(src.table("feed_batches"), "performance"))[0]


def load_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and campaigns whose spend would count twice, because several sources hold them."""
    src = RawSources(spark, source_dir)
    landed = InsightWarehouse.from_sources(src).performance_with("full_date", "campaign_name", "amount_spent")
    return overlaps.load_overlaps({"csv": _exported(src), "api": _posted(src), "insights": landed})


def unified_performance_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write one performance fact table from all sources, and return it.

    Pages that were delivered again count once, and so do export files and batches that were
    loaded again under another name. Where several sources hold a day of a campaign, insight
    pages win over posted batches, and those over export files."""
    src, store = RawSources(spark, source_dir), WarehouseStore(spark, warehouse_dir or run_dir(spark, "warehouse"))
    wh = InsightWarehouse.from_sources(src)
    sources = {
        "insights": overlaps.uniform_labels(wh.performance.join(superseded_pages(wh.records), "page_id", "left_anti")),
        "api": overlaps.without_reloads(overlaps.uniform_labels(_posted(src)), "batch_id"),
        "csv": overlaps.without_reloads(overlaps.uniform_labels(_exported(src)), "source_file"),
    }
    tagged = [facts.select(F.lit(name).alias("source"), *overlaps.FACTS) for name, facts in sources.items()]
    staged, folder = store.stage(reduce(DataFrame.unionByName, tagged), run_dir(spark, "unified").rsplit("/", 1)[-1])
    store.replace(overlaps.first_source_only(staged, list(sources)), UNIFIED)
    store.drop_staged(folder)
    return store.read(UNIFIED)
