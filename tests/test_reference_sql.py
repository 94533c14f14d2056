"""Each job with reference SQL returns what the SQL states, over the real tables, for
its default parameters and, where it takes a period, for one that covers the data."""

from __future__ import annotations

import pytest

from adstar.plans import combined, diagnostics, exports, feeds, incremental, loading, reference_sql, reporting, summaries
from tests.compare import assert_same, duck

PERIOD = ("2026-03-01", "2026-04-26")

JOBS = {
    "performance_feed": feeds.performance_feed,
    "demographics_feed": feeds.demographics_feed,
    "region_ad_feed": feeds.region_ad_feed,
    "region_rollup_feed": feeds.region_rollup_feed,
    "action_max_by_type": feeds.action_max_by_type,
    "campaign_classification": feeds.campaign_classification,
    "ad_product_lines": feeds.ad_product_lines,
    "performance_stream_load": incremental.performance_stream_load,
    "demographics_stream_load": incremental.demographics_stream_load,
    "region_stream_load": incremental.region_stream_load,
    "insights_backfill_restate": incremental.insights_backfill_restate,
    "streaming_daily_spend": incremental.streaming_daily_spend,
    "region_dedupe_report": incremental.region_dedupe_report,
    "dim_date_build": feeds.dim_date_build,
    "dim_age_group_build": feeds.dim_age_group_build,
    "dim_gender_build": feeds.dim_gender_build,
    "dim_region_merge": feeds.dim_region_merge,
    "csv_performance_import": loading.csv_performance_import,
    "csv_demographics_import": loading.csv_demographics_import,
    "csv_regions_import": loading.csv_regions_import,
    "api_performance_ingest": loading.api_performance_ingest,
    "api_demographics_ingest": loading.api_demographics_ingest,
    "api_regions_ingest": loading.api_regions_ingest,
    "feed_batch_validation": loading.feed_batch_validation,
    "load_reject_quarantine": loading.load_reject_quarantine,
    "insight_quarantine": diagnostics.insight_quarantine,
    "landing_lag_report": diagnostics.landing_lag_report,
    "relanded_pages": diagnostics.relanded_pages,
    "demographics_sheet_export": exports.demographics_sheet_export,
    "region_sheet_export": exports.region_sheet_export,
    "load_overlap_report": combined.load_overlap_report,
    "unified_performance_facts": combined.unified_performance_facts,
    "summary_refresh_history": summaries.summary_refresh_history,
}
REPORTS = [name for name in reference_sql.DEFAULTS if name not in JOBS]
JOBS.update({name: getattr(reporting, name) for name in REPORTS})
WITH_PERIOD = [name for name, (_, trailing) in reference_sql.DEFAULTS.items() if trailing is not None]


@pytest.mark.parametrize("name", sorted(reference_sql.DEFAULTS))
def test_defaults(spark, sf001, name):
    sql, trailing = reference_sql.DEFAULTS[name]
    assert_same(JOBS[name](spark, sf001), duck(sf001, reference_sql.render(sql, trailing=trailing)))


@pytest.mark.parametrize("name", sorted(WITH_PERIOD))
def test_with_period(spark, sf001, name):
    sql, _ = reference_sql.DEFAULTS[name]
    got = JOBS[name](spark, sf001, start=PERIOD[0], end=PERIOD[1])
    assert_same(got, duck(sf001, reference_sql.render(sql, *PERIOD)))


@pytest.mark.parametrize("name", sorted(reference_sql.DEFAULTS))
def test_odd_tables(spark, odd, name):
    """Nulls, repeated rows and repeated keys give the same answers as the SQL."""
    sql, trailing = reference_sql.DEFAULTS[name]
    params = {} if trailing is None else {"start": "2026-02-01", "end": "2026-04-30"}
    got = JOBS[name](spark, odd, **params)
    assert_same(got, duck(odd, reference_sql.render(sql, params.get("start"), params.get("end"), trailing=trailing)))
