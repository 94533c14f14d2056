"""Round trips through files: landed pages, posted bodies, CSV exports and imports."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from adstar.operators import insights, loads
from adstar.sources import csv_files, landed
from tests.builders import action, record, records


def test_landed_pages_round_trip(spark, scratch):
    page = {"data": [
        {"date_start": "2025-10-14", "campaign_name": "Mess FB", "ad_name": "Ad", "spend": "100",
         "actions": [{"action_type": "lead", "value": "4"}],
         "cost_per_result": [{"indicator": "actions:lead", "values": [{"value": "20", "attribution_windows": ["default"]}]}]},
        {"date_start": "2025-10-14", "campaign_name": "Mess FB", "spend": "0"},
    ]}
    os.makedirs(f"{scratch}/pages")
    with open(f"{scratch}/pages/p1.json", "w") as f:
        json.dump(page, f)
    recs = landed.read_insight_pages(spark, f"{scratch}/pages")
    assert recs.count() == 2 and recs.select("page_id").distinct().count() == 1
    feed = insights.performance_feed(recs).collect()
    assert [(r.action_key, r.results, r.cost_per_result) for r in feed] == [("lead", 4, Decimal("20.0000"))]


def test_flatten_actions_last_wins(spark):
    rows = [record(reach="900", actions=[action("lead", "7"), action("lead", "2"), action("reach", None),
                                         action(None, "5")])]
    df = records(spark, rows)
    wide = insights.flatten_actions(df, ["lead", "reach", "clicks"]).first()
    assert (wide["lead"], wide["reach"], wide["clicks"]) == ("2", None, None)
    as_map = insights.flatten_actions(df).first()["action_fields"]
    assert as_map == {"lead": "2", "reach": None}


def test_export_then_import_round_trip(spark, scratch):
    # Made-up feed rows, including text that needs quoting and a padded label.
    feed = spark.createDataFrame(
        [("2025-10-14", 'Sale, "Final" FB', "lead", " Hà Nội City", Decimal("1234.5"), 7),
         ("", "C", "Unknown", "Line\nbreak", Decimal("0.005"), 0)],
        "date string, campaign string, action_key string, region string, spend decimal(18,4), impressions bigint",
    )
    out = f"{scratch}/export"
    csv_files.export_feed(feed, out, "regions")
    csv_files.export_feed(feed.limit(1), out, "regions")
    text = csv_files.read_export_text(spark, out, "regions").collect()
    assert len(text) == 3
    first = [r for r in text if r.Campaign == 'Sale, "Final" FB']
    assert len(first) == 2 and first[0].Spend == "1234,50" and first[0].Region == " Hà Nội City"
    cells = csv_files.read_csv_feed(spark, out, "regions")
    valid, rejected = loads.export_region_rows(cells.withColumn("source_file", F.col("source_file")))
    got = sorted((r.region_name, float(r.spend), r.impressions) for r in valid.collect())
    assert got == [("Hà Nội City", 1234.5, 7), ("Hà Nội City", 1234.5, 7)]
    assert [r.reason for r in rejected.collect()] == ["bad_date"]
