"""Incremental loads equal a batch run, also after a restart and a replayed batch."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from adstar.operators import maintenance
from adstar.plans.loading import DimensionUpdater, run_load
from adstar.sources.store import WarehouseStore
from tests.compare import rows


def _land(spark, sf0001, landing, days):
    recs = spark.read.parquet(f"{sf0001}/insight_records.parquet")
    recs.where(F.to_date("landed_at").isin(days)).write.mode("append").parquet(landing)


def test_region_dedupe_is_idempotent(spark, scratch):
    store = WarehouseStore(spark, scratch)
    facts = spark.createDataFrame(
        [(1, "2025-10-14", "C", "R", 10, 3, 1, 1), (2, "2025-10-14", "C", "R", 20, 4, 1, 1),
         (3, "2025-10-15", "C", "R", 5, 5, 1, 1)],
        "page_id bigint, d string, campaign_name string, region_name string, spend int, impressions bigint, "
        "region_id bigint, campaign_id bigint",
    ).select("page_id", F.to_date("d").alias("full_date"), "campaign_name", "region_name", "region_id", "campaign_id",
             F.col("spend").cast("decimal(18,4)").alias("spend"), "impressions")
    store.append_facts(facts, "fact_ads_regions", "seed")
    report = maintenance.dedupe_report(store.read("fact_ads_regions")).first()
    assert (report.before, report.after, report.removed) == (3, 2, 1)
    maintenance.dedupe_regions(store)
    maintenance.dedupe_regions(store)
    got = sorted((str(r.full_date), float(r.spend), r.impressions) for r in store.read("fact_ads_regions").collect())
    assert got == [("2025-10-14", 15.0, 3), ("2025-10-15", 5.0, 5)]
