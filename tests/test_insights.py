"""Flattening of ad-insights records: cost attribution, result resolution, feeds."""

from __future__ import annotations

from decimal import Decimal


from adstar.operators import insights, loads
from tests.builders import action, entry, record, records, value


def _feed(spark, rows):
    out = insights.performance_feed(records(spark, rows)).orderBy("page_id", "record_pos", "entry_pos").collect()
    return [(r["action_key"], r["cost_per_result"], r["results"]) for r in out]


def _one(spend="100", **kw):
    return record(date_start="2025-10-14", campaign_name="Mess FB", ad_name="Ad", spend=spend, **kw)


def test_default_window_wins_over_larger_value(spark):
    rows = [_one(cost_per_result=[entry("actions:lead", values=[value("30"), value("20", ["default"])])],
                 actions=[action("lead", "4")])]
    assert _feed(spark, rows) == [("lead", Decimal("20.0000"), 4)]


def test_largest_value_and_half_up_imputation(spark):
    rows = [_one(cost_per_result=[entry("actions:lead", values=[value("10"), value("40")])])]
    assert _feed(spark, rows) == [("lead", Decimal("40.0000"), 3)]


def test_indicator_from_action_type_and_alias_field(spark):
    rows = [_one(cost_per_result=[entry(None, action_type="link_click", value="5")], inline_link_clicks="18")]
    assert _feed(spark, rows) == [("link_click", Decimal("5.0000"), 18)]


def test_plain_indicator_reads_top_level_field(spark):
    rows = [_one(cost_per_result=[entry("reach", value="0.1")], reach="900")]
    assert _feed(spark, rows) == [("reach", Decimal("0.1000"), 900)]


def test_other_prefix_gives_null_key_and_imputes(spark):
    rows = [_one(cost_per_result=[entry("video:view", value="8")])]
    assert _feed(spark, rows) == [(None, Decimal("8.0000"), 13)]


def test_zero_count_stops_alias_search(spark):
    rows = [_one(cost_per_result=[entry("actions:lead", value="25")], actions=[action("lead", "0"), action("leads", "9")])]
    assert _feed(spark, rows) == [("lead", Decimal("25.0000"), 4)]


def test_last_duplicate_action_wins(spark):
    rows = [_one(cost_per_result=[entry("actions:lead")], actions=[action("lead", "7"), action("lead", "2")])]
    assert _feed(spark, rows) == [("lead", None, 2)]


def test_no_cost_entry_gives_one_row_with_zero_results(spark):
    rows = [_one(actions=[action("lead", "7")])]
    out = insights.performance_feed(records(spark, rows)).collect()
    assert [(r["entry_pos"], r["action_key"], r["cost_per_result"], r["results"]) for r in out] == [(None, None, None, 0)]


def test_two_entries_repeat_spend_and_copies_count_once(spark):
    two = [entry("actions:lead", value="10"), entry("reach", value="1")]
    rows = [_one(cost_per_result=two, reach="50"), _one(cost_per_result=two, reach="50")]
    out = insights.performance_feed(records(spark, rows)).collect()
    assert sorted((r["entry_pos"], r["amount_spent"]) for r in out) == [(0, Decimal("100.0000")), (1, Decimal("100.0000"))]


def test_spend_filter_and_number_forms(spark):
    rows = [
        record(record_pos=0, date_start="2025-10-14", campaign_name="C", spend="1,234.567", impressions="2,500"),
        record(record_pos=1, date_start="2025-10-14", campaign_name="C", spend="N/A"),
        record(record_pos=2, date_start="2025-10-14", campaign_name="C", spend="0.00"),
        record(record_pos=3, date="2025-10-15", campaign_name=None, spend="5"),
    ]
    out = {r["record_pos"]: r for r in insights.performance_feed(records(spark, rows)).collect()}
    assert set(out) == {0, 3}
    assert out[0]["amount_spent"] == Decimal("1234.5700") and out[0]["impressions"] == 2500
    assert out[3]["date"] == "2025-10-15" and out[3]["campaign"] == ""


def test_performance_rejects(spark):
    rows = [
        record(record_pos=0, date_start="2025-10-14", campaign_name="C", spend="1"),
        record(record_pos=1, date_start="31/02/2025", campaign_name="C", spend="1"),
        record(record_pos=2, date_start="2025-10-14", campaign_name=None, spend="1"),
        record(record_pos=3, date_start="14/10/2025", campaign_name="C", spend="1", ad_name=""),
    ]
    valid, rejected = loads.insight_performance_rows(insights.performance_feed(records(spark, rows)))
    assert sorted((r["record_pos"], str(r["full_date"]), r["ad_name"]) for r in valid.collect()) == [
        (0, "2025-10-14", None), (3, "2025-10-14", None)]
    assert sorted((r["record_pos"], r["reason"]) for r in rejected.collect()) == [(1, "bad_date"), (2, "no_campaign")]


def test_demographics_feed_and_load_defaults(spark):
    rows = [
        record(record_pos=0, breakdown="age_gender", date_start="2025-10-14", campaign_name="C", spend="3.456",
               age=None, gender="Female", cost_per_result=[entry("actions:lead"), entry("reach")]),
        record(record_pos=1, breakdown="age_gender", date_start="2025-10-14", campaign_name="C", spend="1",
               age="", gender="", cost_per_result=[]),
    ]
    feed = insights.demographics_feed(records(spark, rows))
    got = {r["record_pos"]: r for r in feed.collect()}
    assert (got[0]["action_key"], got[0]["age"], got[0]["gender"], got[0]["spend"]) == (
        "lead", "Unknown", "Female", Decimal("3.4600"))
    assert got[1]["action_key"] == "Unknown"
    valid, _ = loads.insight_demographic_rows(feed)
    facts = {r["record_pos"]: r for r in valid.collect()}
    assert (facts[0]["age_range"], facts[0]["gender"]) == ("Unknown", "female")
    assert (facts[1]["age_range"], facts[1]["gender"], facts[1]["action_key"]) == ("13-17", "unknown", "Unknown")


def test_region_rollup_sums_every_landing(spark):
    rows = [
        record(page_id=1, record_pos=0, breakdown="region", date_start="2025-10-14", campaign_name="C",
               region="Hà Nội", spend="1.005", impressions="10.9"),
        record(page_id=1, record_pos=0, breakdown="region", date_start="2025-10-14", campaign_name="C",
               region="Hà Nội", spend="1.005", impressions="10.9"),
        record(page_id=2, record_pos=0, breakdown="region", date_start="2025-10-14", campaign_name="C",
               region="Hà Nội", spend="2", impressions="0.2"),
        record(page_id=2, record_pos=1, breakdown="region", date_start=None, campaign_name=None, region=None, spend="1"),
    ]
    out = insights.region_rollup_feed(records(spark, rows)).collect()
    assert [(r["date"], r["campaign"], r["region"], r["spend"], r["impressions"]) for r in out] == [
        ("", "Unknown", "Unknown", Decimal("1.0000"), 0),
        ("2025-10-14", "C", "Hà Nội", Decimal("3.0100"), 11),
    ]


def test_max_actions_by_type(spark):
    rows = [record(actions=[action("a", "3"), action("a", "1,200"), action("b", "-5"), action(None, "9"),
                            action("", "9"), action("c", "junk")])]
    out = insights.max_actions_by_type(records(spark, rows)).collect()
    assert sorted((r["action_type"], r["value"]) for r in out) == [("a", 1200.0), ("b", 0.0), ("c", 0.0)]


def test_previous_day_in_utc_plus_seven(spark):
    import datetime as dt

    rows = [
        record(record_pos=0, date_start="2025-10-14"),
        record(record_pos=1, date="2025-10-15"),
        record(record_pos=2, date_start="2025-10-13"),
    ]
    now = dt.datetime(2025, 10, 15, 18, 0, tzinfo=dt.timezone.utc)  # 01:00 on the 16th at UTC+7
    out = insights.select_previous_day(records(spark, rows), now).collect()
    assert [r["record_pos"] for r in out] == [1]
    assert insights.backfill_days(dt.date(2025, 1, 2), dt.date(2025, 1, 1)) == []
    assert len(insights.backfill_days(dt.date(2025, 10, 14), dt.date(2025, 12, 13))) == 61
