"""Pages delivered again, names spelled in several ways, and weeks split by channel."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from adstar.operators.diagnostics import RECORD_IDENTITY
from adstar.operators.dimensions import name_variants
from adstar.plans import feeds, reporting
from adstar.plans.warehouse import InsightWarehouse, RawSources


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_only_the_last_delivery_of_a_page_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    pages, landed = defaultdict(set), {}
    for r in spark.read.parquet(f"{source}/insight_records.parquet").select("page_id", "landed_at", *RECORD_IDENTITY).collect():
        pages[r["page_id"]].add(tuple(r[c] for c in RECORD_IDENTITY))
        landed[r["page_id"]] = max(r["landed_at"], landed.get(r["page_id"], r["landed_at"]))
    latest = {}
    for page, records in pages.items():
        latest[frozenset(records)] = max(landed[page], latest.get(frozenset(records), landed[page]))
    key = ["page_id", "record_pos", "entry_pos"]
    facts = [tuple(r) for r in InsightWarehouse.from_sources(RawSources(spark, source)).performance.select(*key).collect()]
    want = sorted(f for f in facts if landed[f[0]] == latest[frozenset(pages[f[0]])])
    assert sorted(tuple(r) for r in feeds.performance_facts_latest(spark, source).select(*key).collect()) == want


def test_name_variants(spark):
    # Made-up names: composed and decomposed accents, blanks of several kinds, other scripts.
    spent = {"Café Sale": 5, unicodedata.normalize("NFD", "Café Sale"): 7, " CAFÉ  \tsale": 7, "Cafe Sale": 50, "ЛЕТО": 1, "лето ": 1, "Alone": 3}
    facts = spark.createDataFrame([(n, s) for n, s in spent.items()] + [("Café Sale", 1)], "campaign_name string, amount_spent int")
    fold = lambda n: re.sub(r"\s+", " ", unicodedata.normalize("NFC", n).lower()).strip(" ")
    spent["Café Sale"], want = 6, {}
    for name in spent:
        same = [n for n in spent if fold(n) == fold(name)]
        if len(same) > 1:
            want[name] = (min(same, key=lambda n: (-spent[n], n)), len(same), float(spent[name]))
    found = {r["campaign_name"]: tuple(r)[1:] for r in name_variants(facts).collect()}
    assert found == want and len(want) == 5


def test_channels_add_up_to_the_week(spark, sf0001):
    whole = {(r.iso_year, r.iso_week, r.week_start): (r.spend, r.impressions, r.results) for r in reporting.weekly_trend(spark, sf0001).collect()}
    parts = defaultdict(lambda: [0.0, 0, 0])
    for r in reporting.weekly_trend_by_channel(spark, sf0001).collect():
        assert r.channel in ("Facebook", "Instagram", "Other")
        for i, value in enumerate((r.spend, r.impressions, r.results)):
            parts[r.iso_year, r.iso_week, r.week_start][i] += value
    assert {k: (round(v[0], 2), *v[1:]) for k, v in parts.items()} == {k: (round(v[0], 2), *v[1:]) for k, v in whole.items()}
