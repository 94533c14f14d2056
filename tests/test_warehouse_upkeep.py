"""Keys, logs and summaries that loads leave in a store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adstar.operators import reports
from adstar.plans import incremental, loading, summaries
from adstar.plans.loading import DimensionUpdater, attach_keys, run_load
from adstar.plans.warehouse import InsightWarehouse, RawSources
from adstar.sources.store import WarehouseStore
from tests.compare import duck, rows


def _performance(spark, *found):
    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), c, spend, 2, 10) for i, (d, c, spend) in enumerate(found)], "page_id long, full_date date, campaign_name string, amount_spent int, results long, impressions long"
    ).withColumn("amount_spent", F.col("amount_spent").cast("decimal(18,4)"))


def test_summaries_recompute_only_changed_days(spark, scratch):
    store = WarehouseStore(spark, scratch)
    known = spark.createDataFrame([], "campaign_id long, campaign_name string, platform string, objective string, created_at timestamp")
    load = lambda *found: run_load(store, DimensionUpdater(store, known), "performance", "api", "feed_batches", _performance(spark, *found), spark.createDataFrame([], "reason string"))
    stored = lambda: {r["date_key"]: (float(r["total_spend"]), r["campaign_count"], r["updated_at"]) for r in store.read("summary_daily").collect()}
    assert summaries.refresh_summaries(store) == []
    load(("2026-03-01", "A", 10), ("2026-03-02", "A", 5))
    assert summaries.refresh_summaries(store) == [20260301, 20260302]
    first = stored()
    load(("2026-03-02", "B", 7))
    assert summaries.refresh_summaries(store) == [20260302] and summaries.refresh_summaries(store) == []
    now = stored()
    assert now[20260301] == first[20260301] and now[20260302][:2] == (12.0, 2)
    # A restated day that keeps no facts leaves the summaries.
    store.replace_days(_performance(spark).limit(0), "fact_ads_performance", "restate", spark.createDataFrame([(dt.date(2026, 3, 1),)], "full_date date"))
    assert summaries.refresh_summaries(store) == [20260301] and list(stored()) == [20260302]
    assert {(r["campaign_name"], float(r["total_spend"])) for r in store.read("summary_campaign").collect()} == {("A", 5.0), ("B", 7.0)}


def test_failed_loads_are_logged_and_can_be_repeated(spark, scratch):
    store = WarehouseStore(spark, scratch)
    known = spark.createDataFrame([], "campaign_id long, campaign_name string, platform string, objective string, created_at timestamp")
    rejected, facts = spark.createDataFrame([], "reason string"), _performance(spark, ("2026-03-01", "A", 10))
    broken = facts.withColumn("results", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        run_load(store, DimensionUpdater(store, known), "performance", "api", "feed_batches", broken, rejected, load_id="x")
    run_load(store, DimensionUpdater(store, known), "performance", "api", "feed_batches", facts, rejected, load_id="x")
    log = sorted((r["status"], r["rows_processed"], r["error_message"] is None) for r in store.read("etl_logs").collect())
    assert log == [("error", 0, False), ("success", 1, True)]


def test_keys_are_complete_and_unique(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",)], "gender string")
    twice = spark.createDataFrame([("a", 1), ("a", 4), ("b", 2)], "gender string, gender_id long")
    assert sorted(r["gender_id"] for r in attach_keys(facts, {"gender": ("gender_id", twice)}).collect()) == [1, 1, 2]
    with pytest.raises(Exception, match="no gender_id for gender b"):
        attach_keys(facts, {"gender": ("gender_id", twice.where("gender = 'a'"))}).collect()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_star_facts_join_back_to_their_labels(spark, request, folder):
    source = request.getfixturevalue(folder)
    wh = InsightWarehouse.from_sources(RawSources(spark, source))
    facts = incremental.demographics_star_facts(spark, source)
    joined = facts.join(wh.campaign_dim, "campaign_id").join(wh.age_dim, "age_id").join(wh.gender_dim, "gender_id").join(wh.date_dim, "date_key")
    assert rows(joined.toPandas(), wh.demographics.columns) == rows(wh.demographics.toPandas(), wh.demographics.columns)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_batch_has_a_log_row(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = {r["batch_id"]: r for r in loading.api_batch_load_log(spark, source).collect()}
    posted = duck(source, "SELECT batch_id, json_valid(body) AS ok, CASE WHEN json_valid(body) THEN json_type(body) END AS kind, CASE WHEN json_valid(body) THEN json_array_length(body) END AS n FROM feed_batches WHERE feed IN ('performance', 'demographics', 'regions')")
    assert set(found) == set(posted.batch_id)
    for batch_id, ok, kind, n in posted.itertuples(index=False):
        row = found[batch_id]
        error = "malformed" if not ok else None if kind == "ARRAY" else "Data must be an array"
        assert row["error_message"] == error and row["rows_processed"] + row["rows_failed"] == (0 if error else n)
        assert row["status"] == ("error" if error else "partial" if row["rows_failed"] else "success")


def test_summary_jobs_overwrite_their_tables(spark, sf0001, scratch):
    for _ in range(2):
        got = summaries.summary_daily(spark, sf0001, scratch)
    want = reports.summary_daily(InsightWarehouse.from_sources(RawSources(spark, sf0001)).performance)
    cols = [c for c in want.columns if c != "updated_at"]
    assert rows(WarehouseStore(spark, scratch).read("summary_daily").toPandas(), cols) == rows(got.toPandas(), cols) == rows(want.toPandas(), cols)
