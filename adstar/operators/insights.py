"""Flatten landed ad-insights records into the three flat feeds.

A record is one element of a page's ``data`` array. Copies of a record (same
``page_id`` and ``record_pos``) are exact, so every per-record expression gives the
same answer for each copy; the operators therefore compute narrow rows first and
deduplicate those, which keeps the shuffle small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions import dates as D
from adstar.functions.numbers import MONEY, insight_number, insight_number_or_null, money
from adstar.schemas import RECORD_TEXT_FIELDS

RECORD_KEY = ["page_id", "record_pos"]
SUM_DECIMAL = "decimal(38,8)"  # exact sums of record figures

# Result-count aliases: for a cost entry's action key, the other action names tried,
# in order, after the key itself.
ACTION_ALIASES = {
    "offsite_conversion.fb_pixel_purchase": [
        "purchase",
        "onsite_web_purchase",
        "onsite_web_app_purchase",
        "web_in_store_purchase",
        "web_app_in_store_purchase",
        "omni_purchase",
    ],
    "link_click": ["inline_link_clicks"],
    "landing_page_view": ["omni_landing_page_view"],
    "lead": ["leads", "onsite_conversion.lead_grouped"],
    "post_engagement": ["page_engagement"],
    "onsite_conversion.messaging_conversation_started_7d": [],
}


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key. Rows that share a key are exact copies, and every
    per-record expression gives the same answer for each copy, so a whole-row
    ``distinct`` of narrow derived rows equals deduplicating on the key. It runs as a
    hash aggregate with map-side combine, unlike ``dropDuplicates`` on string columns,
    which falls back to sort-based aggregation."""
    return df.distinct()


def record_day(records: DataFrame) -> Column:
    """A record's activity day: date_start, else date, as strict ISO yyyy-MM-dd."""
    return D.parse_iso_day(F.coalesce(F.col("date_start"), F.col("date")))


def filter_positive_spend(records: DataFrame) -> DataFrame:
    """Keep records whose spend reads as a number above 0."""
    return records.where(insight_number("spend") > 0)


def select_previous_day(records: DataFrame, now: _dt.datetime, offset_hours: int = 7) -> DataFrame:
    """Records of yesterday, yesterday taken at UTC+``offset_hours`` relative to ``now``."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    local_now = now.astimezone(_dt.timezone(_dt.timedelta(hours=offset_hours)))
    target = local_now.date() - _dt.timedelta(days=1)
    day = record_day(records)
    return (
        records.select("page_id", "record_pos", "breakdown", day.alias("day"))
        .where(F.col("day") == F.lit(target))
        .distinct()
    )


def backfill_days(start: _dt.date, end: _dt.date) -> list[tuple[_dt.date, _dt.date]]:
    """One-day ``(since, until)`` windows over an inclusive range; empty when start > end."""
    if start > end:
        return []
    return [(start + _dt.timedelta(days=i),) * 2 for i in range((end - start).days + 1)]


def max_actions_by_type(records: DataFrame) -> DataFrame:
    """Per record and action type, the largest reported value, floored at 0.

    Actions without a type (null or '') are skipped; the max is idempotent, so copies
    of a record need no separate deduplication.
    """
    exploded = records.select(*RECORD_KEY, F.inline("actions"))
    return (
        exploded.where(F.col("action_type").isNotNull() & (F.col("action_type") != ""))
        .groupBy(*RECORD_KEY, "action_type")
        .agg(F.max(F.greatest(insight_number("value"), F.lit(0))).cast("double").alias("value"))
    )


def action_lookup() -> Column:
    """Per record, a map from name to text value: the last action of each type, plus
    every top-level field that no action of the same name hides. Built once per record,
    so resolving a name afterwards is a plain map lookup."""
    actions = F.coalesce(F.col("actions"), F.array().cast("array<struct<action_type:string,value:string>>"))
    kept = F.transform(_last_of_each_type(actions), lambda a: F.struct(a["action_type"].alias("key"), a["value"].alias("value")))
    fields = F.array(*[F.struct(F.lit(f).alias("key"), F.col(f).alias("value")) for f in RECORD_TEXT_FIELDS])
    visible = F.filter(fields, lambda f: ~F.exists(actions, lambda a: a["action_type"].eqNullSafe(f["key"])))
    return F.map_from_entries(F.concat(kept, visible))


def resolve_result_text(action_key: Column, lookup: Column | None = None) -> Column:
    """Text of the result count for an action key: the key, then its aliases in order,
    each looked up in :func:`action_lookup` (default: the ``_lookup`` column). The
    first non-null value wins. Null when nothing is found.

    The alias table is fixed, so each known key unrolls into a short-circuiting
    ``coalesce`` over literal names.
    """
    lookup = F.col("_lookup") if lookup is None else lookup

    def value(name: str | Column) -> Column:
        return F.try_element_at(lookup, F.lit(name) if isinstance(name, str) else name)

    hit = None
    for key, aliases in ACTION_ALIASES.items():
        found = F.coalesce(*[value(n) for n in [key, *aliases]])
        hit = F.when(action_key == key, found) if hit is None else hit.when(action_key == key, found)
    return F.when(action_key.isNotNull(), hit.otherwise(value(action_key)))


def resolve_result_count(action_key: Column, lookup: Column | None = None) -> Column:
    """:func:`resolve_result_text` read as a number (junk is 0, even 0 wins)."""
    return insight_number_or_null(resolve_result_text(action_key, lookup))


def attributed_cost(entry: Column) -> Column:
    """Cost per result of one cost entry: the first non-null value whose attribution
    windows hold 'default'; else the largest value; else the entry's own value. Junk
    values read as 0; null when the entry has no value at all."""
    values = entry["values"]
    default = F.filter(
        values,
        lambda v: v["value"].isNotNull() & F.coalesce(F.array_contains(v["attribution_windows"], "default"), F.lit(False)),
    )
    present = F.filter(values, lambda v: v["value"].isNotNull())
    largest = F.array_max(F.transform(present, lambda v: insight_number(v["value"])))
    return F.coalesce(
        insight_number_or_null(F.try_element_at(default, F.lit(1))["value"]),
        largest,
        insight_number_or_null(entry["value"]),
    )


def _last_of_each_type(actions: Column) -> Column:
    """Actions with a type, keeping only the last entry of each type."""
    n = F.size(actions)
    return F.filter(
        actions,
        lambda a, i: a["action_type"].isNotNull()
        & ~F.exists(F.slice(actions, i + 2, F.greatest(n, F.lit(1))), lambda b: b["action_type"].eqNullSafe(a["action_type"])),
    )


def flatten_actions(records: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Turn each ``actions`` entry into a field named by its action type and drop the
    array. The last entry of a type wins and hides a same-named top-level field.

    With ``types`` the named types become columns (the wide form; no pivot, no
    shuffle); without, the fields are returned as the map column ``action_fields``.
    """
    if types:
        with_lookup = records.withColumn("_lookup", action_lookup())
        rest = [c for c in records.columns if c != "actions" and c not in types]
        return with_lookup.select(*rest, *[F.try_element_at(F.col("_lookup"), F.lit(t)).alias(t) for t in types])
    kept = _last_of_each_type(F.col("actions"))
    fields = F.map_from_entries(F.transform(kept, lambda a: F.struct(a["action_type"], a["value"])))
    return records.withColumn("action_fields", fields).drop("actions")


def explode_cost_per_result(records: DataFrame) -> DataFrame:
    """One row per cost-per-result entry (``entry_pos`` from 0), or one row with null
    ``entry_pos`` when there is none, with the entry's indicator (falling back to
    ``actions:<action_type>``), its action key and its attributed cost."""
    exploded = records.select("*", F.posexplode_outer("cost_per_result").alias("entry_pos", "entry"))
    entry = F.col("entry")
    indicator = _entry_indicator(entry)
    return exploded.select(
        "*",
        indicator.alias("_indicator"),
        F.nullif(_action_key_of(indicator), F.lit("")).alias("_key"),
        attributed_cost(entry).alias("_cost"),
    )


def impute_results(found: Column, cost: Column, spend: Column) -> Column:
    """Result count: ``found``, unless it is null or 0 and the cost is positive, then
    spend / cost rounded half up; a remaining null is 0."""
    imputed = F.when((found.isNull() | (found == 0)) & cost.isNotNull() & (cost > 0), F.round(spend / cost, 0))
    return F.coalesce(imputed, found, F.lit(0)).cast("bigint")


def _entry_indicator(entry: Column) -> Column:
    fallback = F.when(entry["action_type"] != "", F.concat(F.lit("actions:"), entry["action_type"]))
    return F.coalesce(entry["indicator"], fallback)


def _action_key_of(indicator: Column) -> Column:
    return F.when(indicator.startswith("actions:"), F.substring(indicator, 9, 1 << 30)).when(
        (indicator != "") & ~indicator.contains(":"), indicator
    )


def performance_feed(records: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat performance feed: one row per cost-per-result entry of each ad-level record
    with spend above 0 (one row with a null ``entry_pos`` when there is none).

    Each entry repeats the record's full spend and impressions, so a record with two
    entries counts twice in spend sums; ``entry_pos`` lets callers keep one. Columns of
    the record named in ``keep`` are added as they are.
    """
    base = records.where(F.col("breakdown") == "none").withColumn("_spend", insight_number("spend"))
    base = base.where(F.col("_spend") > 0).withColumn("_lookup", action_lookup())
    # Each heavy expression is computed once in its own projection and referred to by
    # name afterwards, so it is never evaluated twice per row.
    keyed = explode_cost_per_result(base)
    key = F.col("_key")
    hit = keyed.select(
        "*", F.when(F.nullif(F.col("_indicator"), F.lit("")).isNotNull(), resolve_result_text(key)).alias("_hit")
    )
    resolved = hit.select("*", insight_number_or_null(F.col("_hit")).alias("_found"))
    cost = F.col("_cost")
    results = impute_results(F.col("_found"), cost, F.col("_spend"))
    day = F.coalesce(F.nullif(F.col("date_start"), F.lit("")), F.nullif(F.col("date"), F.lit("")), F.lit(""))
    feed = resolved.select(
        "page_id",
        "record_pos",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        day.alias("date"),
        F.coalesce(F.col("campaign_name"), F.lit("")).alias("campaign"),
        F.coalesce(F.col("adset_name"), F.lit("")).alias("ad_set"),
        F.coalesce(F.col("ad_name"), F.lit("")).alias("ad"),
        F.nullif(F.col("_indicator"), F.lit("")).alias("indicator"),
        key.alias("action_key"),
        money(F.col("_spend")).alias("amount_spent"),
        results.alias("results"),
        money(cost).alias("cost_per_result"),
        insight_number("impressions").cast("bigint").alias("impressions"),
        *keep,
    )
    return distinct_records(feed) if deduplicate else feed


def _first_entry_action_key(records: DataFrame) -> Column:
    indicator = F.try_element_at(F.col("cost_per_result"), F.lit(1))["indicator"]
    key = F.when(indicator.startswith("actions:"), F.substring(indicator, 9, 1 << 30)).otherwise(indicator)
    return F.when(F.coalesce(indicator, F.lit("")) == "", F.lit("Unknown")).otherwise(key)


def _breakdown_feed(
    records: DataFrame, breakdown: str, labels: list[str], deduplicate: bool, keep: tuple[str, ...] = ()
) -> DataFrame:
    base = records.where(F.col("breakdown") == breakdown).where(insight_number("spend") > 0)
    feed = base.select(
        "page_id",
        "record_pos",
        F.coalesce(F.col("date_start"), F.lit("")).alias("date"),
        F.coalesce(F.col("campaign_name"), F.lit("")).alias("campaign"),
        _first_entry_action_key(base).alias("action_key"),
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in labels],
        money(insight_number("spend")).alias("spend"),
        insight_number("impressions").cast("bigint").alias("impressions"),
        *keep,
    )
    return distinct_records(feed) if deduplicate else feed


def demographics_feed(records: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Age-and-gender feed: one row per record with spend above 0. The action key comes
    from the first cost entry only; absent labels are 'Unknown'; text is kept exactly.
    Columns of the record named in ``keep`` are added as they are."""
    return _breakdown_feed(records, "age_gender", ["age", "gender"], deduplicate, keep)


def region_ad_feed(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Ad-level region feed: as the demographics feed with the region label."""
    return _breakdown_feed(records, "region", ["region"], deduplicate)


def region_sums(records: DataFrame, by: tuple[str, ...] = (), deduplicate: bool = True) -> DataFrame:
    """Exact sums of region records per date, campaign and region, and per column in
    ``by``. Sums of parts of a page add up to those of the whole; see
    :func:`rounded_sums` for the figures that a load stores."""
    base = records.where(F.col("breakdown") == "region").where(insight_number("spend") > 0)
    narrow = base.select(
        *dict.fromkeys([*RECORD_KEY, *by]),
        F.coalesce(F.col("date_start"), F.lit("")).alias("date"),
        F.coalesce(F.col("campaign_name"), F.lit("Unknown")).alias("campaign"),
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        insight_number("spend").alias("spend"),
        insight_number("impressions").alias("impressions"),
    )
    return add_sums(distinct_records(narrow) if deduplicate else narrow, by)


def add_sums(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Records or partial sums added up per date, campaign, region and column in ``by``."""
    return parts.groupBy(*by, "date", "campaign", "region").agg(
        F.sum("spend").cast(SUM_DECIMAL).alias("spend"), F.sum("impressions").cast(SUM_DECIMAL).alias("impressions")
    )


def rounded_sums(sums: DataFrame) -> DataFrame:
    """Sums as stored: spend in cents, impressions as a whole number."""
    return sums.withColumns({"spend": money(F.col("spend")), "impressions": F.col("impressions").cast("bigint")})


def region_rollup_feed(records: DataFrame) -> DataFrame:
    """Region feed rolled up to date, campaign and region over every landed page
    (absent campaign or region is 'Unknown'), ordered by key."""
    return rounded_sums(region_sums(records)).orderBy("date", "campaign", "region")


def region_page_rollup(records: DataFrame) -> DataFrame:
    """Region feed rolled up within each landed page: what one page's load receives."""
    return rounded_sums(region_sums(records, ("page_id",)))


__all__ = [
    "ACTION_ALIASES",
    "explode_cost_per_result",
    "flatten_actions",
    "impute_results",
    "MONEY",
    "attributed_cost",
    "backfill_days",
    "demographics_feed",
    "distinct_records",
    "filter_positive_spend",
    "max_actions_by_type",
    "performance_feed",
    "record_day",
    "region_ad_feed",
    "region_page_rollup",
    "region_rollup_feed",
    "resolve_result_count",
    "select_previous_day",
]
