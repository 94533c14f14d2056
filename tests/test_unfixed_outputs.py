"""Jobs whose output carries run times or approximations, checked against brute force
computations and exact counts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from adstar.plans import dashboard, diagnostics, feeds, incremental, loading, reference_sql, reporting, summaries
from tests.compare import assert_same, duck


def test_approx_distinct_ads_within_five_percent(spark, sf001):
    got = {r.day: r.ads_estimate for r in diagnostics.approx_distinct_ads_daily(spark, sf001).collect()}
    exact = duck(sf001, f"""
        SELECT day, count(DISTINCT ad_id) AS n FROM (
          SELECT ad_id, {reference_sql._ISO_DAY} AS day FROM insight_records
          WHERE breakdown = 'none' AND {reference_sql._num('spend')} > 0) x
        WHERE day IS NOT NULL GROUP BY day""")
    want = dict(zip(exact["day"], exact["n"]))
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r.day: r for r in diagnostics.approx_spend_quantiles_daily(spark, sf001).collect()}
    rows = duck(sf001, f"""
        SELECT day, CAST(spend AS DOUBLE) AS spend FROM (
          SELECT DISTINCT page_id, record_pos, {reference_sql._num('spend')} AS spend, {reference_sql._ISO_DAY} AS day
          FROM insight_records WHERE breakdown = 'none') x
        WHERE spend > 0 AND day IS NOT NULL""")
    by_day: dict = {}
    for day, spend in zip(rows["day"], rows["spend"]):
        by_day.setdefault(day, []).append(spend)
    assert set(got) == set(by_day)
    for day, spends in by_day.items():
        spends.sort()
        n = len(spends)
        r = got[day]
        assert r.records == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, s in enumerate(spends) if s == value]
            assert positions and min(abs(p - target) for p in positions) <= slack, (day, q, value)


def test_load_log_counts_match_the_loads(spark, sf001):
    log = {(r.source, r.table_name): r for r in loading.etl_load_log(spark, sf001).collect()}
    assert len(log) == 9
    checks = {
        ("csv", "fact_ads_performance"): reference_sql.CSV_PERFORMANCE_IMPORT,
        ("csv", "fact_ads_demographics"): reference_sql.CSV_DEMOGRAPHICS_IMPORT,
        ("csv", "fact_ads_regions"): reference_sql.CSV_REGIONS_IMPORT,
        ("api", "fact_ads_performance"): reference_sql.API_PERFORMANCE_INGEST,
        ("api", "fact_ads_demographics"): reference_sql.API_DEMOGRAPHICS_INGEST,
        ("api", "fact_ads_regions"): reference_sql.API_REGIONS_INGEST,
        ("insights", "fact_ads_performance"): reference_sql.PERFORMANCE_FACTS,
        ("insights", "fact_ads_demographics"): reference_sql.DEMOGRAPHIC_FACTS,
        ("insights", "fact_ads_regions"): reference_sql.REGION_FACTS,
    }
    for key, sql in checks.items():
        assert log[key].rows_processed == len(duck(sf001, sql)), key
        assert log[key].status == ("success" if log[key].rows_failed == 0 else "partial")
    rejects = duck(sf001, reference_sql.LOAD_REJECT_QUARANTINE)
    assert sum(log[k].rows_failed for k in log if k[0] != "insights") == len(rejects)


def test_summaries_and_campaign_dimension(spark, sf001):
    daily = summaries.summary_daily(spark, sf001).drop("updated_at")
    want = duck(sf001, f"""
        SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(sum(amount_spent) AS DECIMAL(28,4)) AS total_spend,
          CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(results) AS BIGINT) AS total_results,
          CAST(count(DISTINCT campaign_name) AS BIGINT) AS campaign_count,
          CASE WHEN sum(results) <> 0 THEN CAST(sum(amount_spent) AS DOUBLE) / sum(results) END AS avg_cpr,
          CASE WHEN sum(impressions) <> 0 THEN CAST(sum(amount_spent) AS DOUBLE) * 1000 / sum(impressions) END AS avg_cpm
        FROM ({reference_sql.PERFORMANCE_FACTS}) f GROUP BY full_date""")
    assert_same(daily, want)
    per_campaign = summaries.summary_campaign(spark, sf001).drop("updated_at")
    assert per_campaign.count() == len(duck(sf001, f"SELECT DISTINCT campaign_name, full_date FROM ({reference_sql.PERFORMANCE_FACTS}) f"))
    dim = feeds.dim_campaign_merge(spark, sf001).drop("created_at")
    known = duck(sf001, "SELECT campaign_id, campaign_name, platform, objective FROM known_campaigns")
    got = {r.campaign_name: r for r in dim.collect()}
    for rec in known.itertuples(index=False):
        assert (got[rec.campaign_name].campaign_id, got[rec.campaign_name].objective) == (rec.campaign_id, rec.objective)
    new = sorted(n for n in got if n not in set(known["campaign_name"]))
    top = int(known["campaign_id"].max())
    assert [got[n].campaign_id for n in new] == list(range(top + 1, top + 1 + len(new)))


def test_region_dedupe_means(spark, sf001):
    got = incremental.region_dedupe(spark, sf001).drop("created_at")
    want = duck(sf001, f"""
        SELECT full_date, campaign_name, region_name, CAST(round(sum(spend) / count(*), 4) AS DECIMAL(18,4)) AS spend,
          CAST(trunc(sum(impressions) / count(*)) AS BIGINT) AS impressions
        FROM ({reference_sql.REGION_FACTS}) f GROUP BY full_date, campaign_name, region_name""")
    assert_same(got, want)


def test_dashboard_refresh_counts(spark, sf0001, scratch):
    period = {"start": "2026-02-02", "end": "2026-04-26"}
    out = {r.report: r.row_count for r in dashboard.dashboard_refresh(spark, sf0001, target=scratch, **period).collect()}
    assert out["top_campaigns"] == reporting.top_campaigns(spark, sf0001, **period).count()
    assert out["daily_trend"] == reporting.daily_trend(spark, sf0001, **period).count()
    assert out["product_daily_ig"] == reporting.product_daily_ig(spark, sf0001, **period).count()
    assert out["kpi_overview"] == 1


def test_previous_day_selection(spark, sf001):
    now = dt.datetime(2026, 3, 10, 18, 30, tzinfo=dt.timezone.utc)  # 01:30 on 11 March at UTC+7
    got = feeds.previous_day_insights(spark, sf001, now=now)
    want = duck(sf001, f"""
        SELECT DISTINCT page_id, record_pos, breakdown, {reference_sql._ISO_DAY} AS day FROM insight_records
        WHERE {reference_sql._ISO_DAY} = DATE '2026-03-10'""")
    assert_same(got, want)
    assert got.where(F.col("day") != dt.date(2026, 3, 10)).count() == 0
