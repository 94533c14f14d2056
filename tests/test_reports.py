"""Reports and rankings on a small hand-built fact table with hand-derived answers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from adstar.functions import dates
from adstar.operators import rankings, reports
from adstar.plans import reporting
from tests.builders import PRODUCT_RULES

# (date, campaign, ad, spend, results, impressions); made-up figures.
FACTS = [
    ("2025-10-13", "Mess FB", "Pebble A", 100, 0, 1000),
    ("2025-10-14", "Mess FB", "Pebble A", 200, 4, 1000),
    ("2025-10-14", "Mess FB IG", "Harvest Pebble", 100, 2, 500),
    ("2025-10-15", "Night Mess", "Gift set", 50, 1, 250),
    ("2025-10-15", "Impression FB", "Extrait", 300, 0, 7000),
    ("2025-10-16", "Mess FB", "mùa gặt", 150, 5, 500),
    ("2025-10-16", "Visit IG", None, 200, 8, 750),
]
PERIOD = ("2025-10-14", "2025-10-16")


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(dt.date.fromisoformat(d), c, a, Decimal(s), r, i) for d, c, a, s, r, i in FACTS]
    return spark.createDataFrame(
        rows, "full_date date, campaign_name string, ad_name string, amount_spent decimal(18,4), results bigint, "
        "impressions bigint",
    )


@pytest.fixture(scope="module")
def campaigns(spark):
    return spark.createDataFrame([], "campaign_name string, objective string, platform string")


def test_kpi_overview(facts):
    r = reports.kpi_overview(facts, *PERIOD).first()
    assert (r.total_spend, r.total_impressions, r.total_results, r.avg_cpr, r.avg_cpm) == (1000.0, 10000, 20, 50.0, 100.0)
    assert (r.growth_spend, r.growth_impressions, r.growth_results, r.growth_cpm) == (900.0, 900.0, 100.0, 0.0)
    assert (r.previous_start, r.previous_end) == (dt.date(2025, 10, 11), dt.date(2025, 10, 13))


def test_kpi_overview_empty_period_is_one_row(facts):
    r = reports.kpi_overview(facts, "2020-01-01", "2020-01-02").collect()
    assert len(r) == 1 and r[0].total_spend == 0.0 and r[0].growth_spend == 100.0


def test_daily_trend(facts):
    got = [(r.spend, r.impressions) for r in reports.daily_trend(facts, *PERIOD).collect()]
    assert got == [(300.0, 1500), (350.0, 7250), (350.0, 1250)]


def test_breakdowns_sum_to_kpi(facts, campaigns):
    channels = {r.channel: r.total_spend for r in reports.breakdown_by_channel(facts, *PERIOD).collect()}
    assert channels == {"Facebook": 750.0, "Instagram": 250.0}
    objectives = {r.objective: (r.total_spend, r.cpr) for r in
                  reports.breakdown_by_objective(facts, campaigns, *PERIOD).collect()}
    assert objectives == {"Message": (500.0, 500.0 / 12), "Impression": (300.0, None), "Visit": (200.0, 25.0)}
    grid = reports.channel_objective_grid(facts, campaigns, *PERIOD).collect()
    assert sum(r.total_spend for r in grid) == 1000.0


def test_top_ads(facts, campaigns):
    fb = rankings.top_ads(facts, campaigns, "Message", "Facebook", "results", *PERIOD)
    assert [(r["rank"], r.ad_name, r.total_results) for r in fb.collect()] == [
        (1, "mùa gặt", 5), (2, "Pebble A", 4), (3, "Harvest Pebble", 2)]
    ig = rankings.top_ads(facts, campaigns, "Message", "Instagram", "results", *PERIOD)
    assert [(r.ad_name, r.total_results) for r in ig.collect()] == [("Harvest Pebble", 2), ("Gift set", 1)]
    assert rankings.top_ads(facts, campaigns, "Visit", None, "results", *PERIOD).count() == 0


def test_top_products_and_daily_grid(facts, campaigns):
    top = rankings.top_products(facts, campaigns, PRODUCT_RULES, "Message", "results", *PERIOD)
    assert [(r.product_line, r.total, r.spend) for r in top.collect()] == [
        ("PEBBLE", 6, 300.0), ("HARVEST", 5, 150.0), ("Mix Product", 1, 50.0)]
    grid = rankings.product_daily_grid(facts, campaigns, PRODUCT_RULES, "Facebook", *PERIOD)
    assert [(r.product_line, r["rank"], str(r.full_date), r.results) for r in grid.collect()] == [
        ("PEBBLE", 1, "2025-10-14", 6), ("PEBBLE", 1, "2025-10-16", 0),
        ("HARVEST", 2, "2025-10-14", 0), ("HARVEST", 2, "2025-10-16", 5)]
    one = rankings.product_daily_grid(facts, campaigns, PRODUCT_RULES, "Facebook", *PERIOD, limit=1)
    assert [str(r.full_date) for r in one.collect()] == ["2025-10-14"]


def test_limits_are_checked(facts, campaigns):
    for bad in (-1, "3", 2.5, True):
        with pytest.raises(ValueError):
            rankings.top_campaigns(facts, campaigns, limit=bad)
    assert rankings.top_campaigns(facts, campaigns, limit=0).count() == 0


def test_campaign_ties_break_by_name(spark, campaigns):
    rows = [(dt.date(2025, 1, 1), n, "a", Decimal(10), 1, 1) for n in ["b", "a", "c"]]
    df = spark.createDataFrame(rows, "full_date date, campaign_name string, ad_name string, "
                                     "amount_spent decimal(18,4), results bigint, impressions bigint")
    got = rankings.top_campaigns(df, campaigns, limit=2).collect()
    assert [(r["rank"], r.campaign_name) for r in got] == [(1, "a"), (2, "b")]


def test_trend_reads_only_what_it_sums(spark, sf0001, capsys):
    """The plan of a spend chart neither resolves results nor reads actions and labels."""
    reporting.daily_trend(spark, sf0001, "2026-03-01", "2026-03-31").explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "map_from_entries" not in optimized
    scanned = re.findall(r"ReadSchema: (.*)", optimized)
    assert scanned and not any("actions" in schema or "adset_name" in schema for schema in scanned)


def test_trailing_period_can_end_on_any_day():
    assert dates.trailing_period(as_of="2026-03-31") == (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    assert dates.trailing_period("2026-01-01", "2026-01-02", as_of="2026-03-31") == (dt.date(2026, 1, 1), dt.date(2026, 1, 2))
