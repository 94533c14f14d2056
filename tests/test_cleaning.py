"""Cleaning rules of the three load paths, classifiers and calendar attributes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.functions import numbers as N
from adstar.functions.dates import parse_feed_date
from adstar.operators import dimensions as dims
from adstar.operators import loads


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_export_numbers(spark):
    got = _one_col(spark, ["5.676,62", "12.5", "12abc", "", None, " 1.234 ", "nan", "12.345 ₫", "2,5", "-"],
                   N.export_number)
    assert [float(x) for x in got] == [5676.62, 125.0, 0, 0, 0, 1234.0, 0, 0, 2.5, 0]
    assert _one_col(spark, ["1.234", "2,5", "3,5", "-7,9"], N.export_count) == [1234, 2, 3, -7]


def test_feed_dates(spark):
    got = _one_col(spark, ["03/04/2025", "10/14/2025", "2025-4-3", "31/02/2025", "14/10/25", "", " 2025-04-03",
                           "2025-004-03", None], parse_feed_date)
    assert got == [dt.date(2025, 4, 3), dt.date(2025, 10, 14), dt.date(2025, 4, 3), None, None, None, None, None, None]


def test_export_rows_trim_and_reject(spark):
    rows = spark.createDataFrame(
        [("f.csv", 2, "2025-10-14", " Mess FB\t", "\tAd ", "5.676,62", " 7"),
         ("f.csv", 2, "2025-10-14", " Mess FB\t", "\tAd ", "5.676,62", " 7"),
         ("f.csv", 3, " 2025-10-14", "C", "", "1", "1"),
         ("f.csv", 4, "14/10/2025", "  ", None, "1", None)],
        "source_file string, line_no bigint, date string, campaign string, ad string, amount_spent string, results string",
    )
    for c in ["ad_set", "indicator", "action_key", "cost_per_result", "impressions"]:
        rows = rows.withColumn(c, F.lit(None).cast("string"))
    valid, rejected = loads.export_performance_rows(rows)
    got = valid.collect()
    assert len(got) == 1
    assert (got[0]["campaign_name"], got[0]["ad_name"], got[0]["amount_spent"], got[0]["results"], got[0]["adset_name"]) == (
        "Mess FB", "Ad", Decimal("5676.6200"), 7, "")
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [(3, "bad_date"), (4, "no_campaign")]


def test_classifiers(spark):
    names = ["mess fb", "Visit Impression", "Night Campaign", "Brand IG story", "Insta Facebook", "plain"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    n = F.col("n")
    got = df.select(C.objective_exact(n), C.objective_folded(n), C.channel(n), C.platform(n)).collect()
    assert [tuple(r) for r in got] == [
        ("Unknown", "Message", "Facebook", "Facebook"),
        ("Impression", "Impression", "Other", "Facebook"),
        ("Unknown", "Unknown", "Instagram", "Instagram"),
        ("Unknown", "Unknown", "Instagram", "Instagram"),
        ("Unknown", "Unknown", "Facebook", "Facebook"),
        ("Unknown", "Unknown", "Other", "Facebook"),
    ]


def test_product_line_priority_and_unicode(spark):
    rules = [(1, "PEBBLE", "PEBBLE"), (2, "HARVEST", "MÙA GẶT"), (3, "HARVEST", "HARVEST")]
    decomposed = "giáng sinh"
    df = spark.createDataFrame([("Harvest Pebble",), ("mùa gặt",), (decomposed,), ("Gift",)], "ad_name string")
    got = [r[0] for r in df.select(C.product_line(F.col("ad_name"), rules)).collect()]
    assert got == ["PEBBLE", "HARVEST", "Mix Product", "Mix Product"]


def test_calendar_weeks_and_names(spark):
    dates = spark.createDataFrame([(dt.date(2025, 10, 14),), (dt.date(2025, 12, 29),), (dt.date(2023, 1, 1),),
                                   (dt.date(2021, 1, 4),)], "full_date date")
    got = {r["full_date"]: r for r in dims.calendar(dates).collect()}
    assert [got[d]["week_of_year"] for d in sorted(got)] == [1, 52, 42, 1]
    sun = got[dt.date(2023, 1, 1)]
    assert (sun["day_of_week"], sun["day_name"], sun["is_weekend"], sun["month_name"], sun["date_key"]) == (
        7, "Sunday", 1, "January", 20230101)


def test_new_members_get_ids_in_code_point_order(spark):
    existing = spark.createDataFrame([(5, "b"), (9, "x")], "id bigint, name string")
    names = ["é", "a", "b", "Z", "a", "", "ab", None]
    cands = spark.createDataFrame([(n,) for n in names], "name string")
    got = dims.merge_members(existing, cands, "name", "id").collect()
    assert sorted((r["id"], r["name"]) for r in got) == [
        (5, "b"), (9, "x"), (10, ""), (11, "Z"), (12, "a"), (13, "ab"), (14, "é")]
