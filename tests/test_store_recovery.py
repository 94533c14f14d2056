"""Loads that arrive late, repeat, break off or carry nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adstar.functions import numbers
from adstar.operators import maintenance
from adstar.plans.loading import DimensionUpdater, run_load
from adstar.sources import csv_files
from adstar.sources.store import WarehouseStore
from tests.compare import rows


def _facts(spark, *found):
    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), "C", "R", 1, 1, spend, 2) for i, (d, spend) in enumerate(found)],
        "page_id long, full_date date, campaign_name string, region_name string, region_id long, campaign_id long, spend int, impressions long",
    ).withColumn("spend", F.col("spend").cast("decimal(18,4)"))


def test_replay_after_dedupe_restate_and_interruption(spark, scratch):
    store, table = WarehouseStore(spark, scratch), "fact_ads_regions"
    load = _facts(spark, ("2026-03-01", 10), ("2026-03-01", 20), ("2026-03-02", 5))
    total = lambda: sorted((str(r.full_date), float(r.spend)) for r in store.read(table).collect())
    store.append_facts(load, table, "first")
    maintenance.dedupe_regions(store)
    store.append_facts(load, table, "first")
    assert total() == [("2026-03-01", 15.0), ("2026-03-02", 5.0)]
    store.replace_days(_facts(spark, ("2026-03-01", 7)), table, "restate", maintenance.day_windows(spark, dt.date(2026, 3, 1), dt.date(2026, 3, 2)))
    assert total() == [("2026-03-01", 7.0)]
    store.append_facts(load, table, "first")
    assert total() == [("2026-03-01", 7.0)]
    # An attempt that wrote some rows but never reached its ledger entry.
    half = load.limit(1).withColumns({"date_key": F.lit(20260301), "load_id": F.lit("second"), "created_at": F.current_timestamp()})
    store.append(half, table, ["date_key"])
    store.append_facts(load, table, "second")
    assert total() == [("2026-03-01", 7.0), ("2026-03-01", 10.0), ("2026-03-01", 20.0), ("2026-03-02", 5.0)]


def test_csv_files_bind_by_their_own_header(spark, scratch):
    for i in range(20):
        with open(f"{scratch}/{i}.csv", "w", encoding="utf-8", newline="") as f:
            f.write('﻿Region,Date,Notes,Campaign\r\n"R, 1",2026-03-01,x,"C\r\n2"\r\n' if i % 2 else "Date,Campaign,ActionKey,Region,Spend,Impressions\n\n2026-03-01,C,k,R\n")
    found = {(r.line_no, r.campaign, r.region, r.action_key, r.spend) for r in csv_files.read_csv_feed(spark, scratch, "regions").collect()}
    assert found == {(2, "C\n2", "R, 1", "", ""), (2, "C", "R", "k", "")}


def test_oversized_numbers_count_as_unreadable(spark):
    cells = spark.createDataFrame([("999.999.999.999.999",), ("99999999999999999999999",), ("1.234,5",)], "c string")
    got = cells.select(numbers.storable(numbers.export_number("c")).cast("double"), numbers.export_count("c"), numbers.money(numbers.export_number("c")).cast("double")).collect()
    assert [tuple(r) for r in got] == [(0.0, 999999999999999, 0.0), (0.0, 0, 0.0), (1234.5, 1234, 1234.5)]


def test_a_table_is_replaced_whole_or_not_at_all(spark, scratch, monkeypatch):
    store, table = WarehouseStore(spark, scratch), "fact_ads_regions"
    total = lambda: sorted((str(r.full_date), float(r.spend)) for r in WarehouseStore(spark, scratch).read(table).collect())
    store.append_facts(_facts(spark, ("2026-03-01", 10), ("2026-03-01", 20), ("2026-03-02", 5), ("2026-03-02", 7)), table, "first")
    before = total()
    with monkeypatch.context() as broken:  # stopped after all rows are written
        broken.setattr(WarehouseStore, "_publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            maintenance.dedupe_regions(store)
    assert total() == before
    reader = store.read(table)
    maintenance.dedupe_regions(store)
    assert total() == [("2026-03-01", 15.0), ("2026-03-02", 6.0)]
    assert reader.count() == 4  # whoever has the old table open can still read it
    store.append_facts(_facts(spark, ("2026-03-03", 1)), table, "second")
    store.replace(store.read(table).where("spend > 5"), table, ["date_key"])
    assert total() == [("2026-03-01", 15.0), ("2026-03-02", 6.0)]
