"""Turn feed rows into fact rows and rejected rows.

Three load paths clean rows differently and are kept apart on purpose:

* ``insights``: rows flattened from landed insight pages (the daily stream load).
* ``csv``: cells of the spreadsheet exports; labels are trimmed, blanks stay ''.
* ``api``: elements of posted JSON batches; blanks become null or a default.

Every split returns ``(valid, rejected)``; valid plus rejected rows equal the input,
and a rejected row carries the first failing check as ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions import numbers as N
from adstar.functions.dates import parse_feed_date
from adstar.functions.text import blank_to_null, trim_ws
from adstar.operators.insights import distinct_records


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- insights path


def insight_performance_rows(feed: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Performance feed rows -> fact rows (without ``campaign_id``, with the columns in
    ``keep``) and rejects.

    Rejected: the date is not a real yyyy-M-d, d/M/yyyy or M/d/yyyy day, or the
    campaign is ''. Empty optional labels become null and a missing cost becomes 0.
    """
    full_date = parse_feed_date(F.col("date"))
    reason = F.when(full_date.isNull(), F.lit("bad_date")).when(F.col("campaign") == "", F.lit("no_campaign"))
    tagged = feed.withColumn("full_date", full_date)
    valid, rejected = _split(tagged, reason)
    facts = valid.select(
        "page_id",
        "record_pos",
        "entry_pos",
        "full_date",
        F.col("campaign").alias("campaign_name"),
        blank_to_null(F.col("ad_set")).alias("adset_name"),
        blank_to_null(F.col("ad")).alias("ad_name"),
        blank_to_null(F.col("indicator")).alias("indicator"),
        blank_to_null(F.col("action_key")).alias("action_key"),
        "amount_spent",
        "results",
        F.coalesce(F.col("cost_per_result"), F.lit(0).cast(N.MONEY)).alias("cost_per_result"),
        "impressions",
        *keep,
    )
    return facts, rejected.select("page_id", "record_pos", "entry_pos", "reason")


def insight_demographic_rows(feed: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Demographics feed rows -> fact rows (with the columns in ``keep``) and rejects. A blank age becomes '13-17'
    and a blank gender 'unknown'; gender is lower-cased."""
    full_date = parse_feed_date(F.col("date"))
    reason = F.when(full_date.isNull(), F.lit("bad_date")).when(F.col("campaign") == "", F.lit("no_campaign"))
    tagged = feed.withColumn("full_date", full_date)
    valid, rejected = _split(tagged, reason)
    facts = valid.select(
        "page_id",
        "record_pos",
        "full_date",
        F.col("campaign").alias("campaign_name"),
        blank_to_null(F.col("action_key")).alias("action_key"),
        F.when(F.col("age") == "", F.lit("13-17")).otherwise(F.col("age")).alias("age_range"),
        F.when(F.col("gender") == "", F.lit("unknown")).otherwise(F.lower("gender")).alias("gender"),
        "spend",
        "impressions",
        *keep,
    )
    return facts, rejected.select("page_id", "record_pos", "reason")


def insight_region_rows(page_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-page region groups -> fact rows (without ``region_id``) and rejected groups."""
    full_date = parse_feed_date(F.col("date"))
    reason = (
        F.when(full_date.isNull(), F.lit("bad_date"))
        .when(F.col("campaign") == "", F.lit("no_campaign"))
        .when(F.col("region") == "", F.lit("no_region"))
    )
    tagged = page_groups.withColumn("full_date", full_date)
    valid, rejected = _split(tagged, reason)
    facts = valid.select(
        "page_id",
        "full_date",
        F.col("campaign").alias("campaign_name"),
        F.col("region").alias("region_name"),
        "spend",
        "impressions",
    )
    return facts, rejected.select("page_id", "date", "campaign", "region", "reason")


# ---------------------------------------------------------------- spreadsheet path

EXPORT_KEY = ["source_file", "line_no"]


def _cell(name: str) -> Column:
    """A cell with null (a line cut short) read as blank."""
    return F.coalesce(F.col(name), F.lit(""))


def _export_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = distinct_records(rows)
    full_date = parse_feed_date(_cell("date"))
    reason = F.when(full_date.isNull(), F.lit("bad_date")).when(
        trim_ws(_cell("campaign")) == "", F.lit("no_campaign")
    )
    return _split(rows.withColumn("full_date", full_date), reason)


def export_performance_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Performance export cells -> fact rows (without ``campaign_id``) and rejects."""
    valid, rejected = _export_split(rows)
    facts = valid.select(
        *EXPORT_KEY,
        "full_date",
        trim_ws(_cell("campaign")).alias("campaign_name"),
        trim_ws(_cell("ad_set")).alias("adset_name"),
        trim_ws(_cell("ad")).alias("ad_name"),
        trim_ws(_cell("indicator")).alias("indicator"),
        trim_ws(_cell("action_key")).alias("action_key"),
        N.storable(N.export_number("amount_spent")).alias("amount_spent"),
        N.export_count("results").alias("results"),
        N.storable(N.export_number("cost_per_result")).alias("cost_per_result"),
        N.export_count("impressions").alias("impressions"),
    )
    return facts, rejected.select(*EXPORT_KEY, "reason")


def export_demographic_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Age-and-gender export cells -> fact rows and rejects; '' is its own age member."""
    valid, rejected = _export_split(rows)
    facts = valid.select(
        *EXPORT_KEY,
        "full_date",
        trim_ws(_cell("campaign")).alias("campaign_name"),
        trim_ws(_cell("action_key")).alias("action_key"),
        trim_ws(_cell("age")).alias("age_range"),
        F.lower(trim_ws(_cell("gender"))).alias("gender"),
        N.storable(N.export_number("spend")).alias("spend"),
        N.export_count("impressions").alias("impressions"),
    )
    return facts, rejected.select(*EXPORT_KEY, "reason")


def export_region_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Region export cells -> fact rows (without ``region_id``) and rejects; no rollup."""
    valid, rejected = _export_split(rows)
    facts = valid.select(
        *EXPORT_KEY,
        "full_date",
        trim_ws(_cell("campaign")).alias("campaign_name"),
        trim_ws(_cell("region")).alias("region_name"),
        N.storable(N.export_number("spend")).alias("spend"),
        N.export_count("impressions").alias("impressions"),
    )
    return facts, rejected.select(*EXPORT_KEY, "reason")


# ---------------------------------------------------------------- posted JSON path

BATCH_KEY = ["batch_id", "row_pos"]


def _field(name: str) -> tuple[Column, Column]:
    """(text, variant type name) of one field of a posted row element ``element``."""
    path = f"$.{name}"
    value = F.try_variant_get(F.col("element"), path, "variant")
    text = F.try_variant_get(F.col("element"), path, "string")
    return text, F.schema_of_variant(value)


def _posted_label(name: str) -> Column:
    text, _ = _field(name)
    return blank_to_null(text)


def _posted_split(elements: DataFrame, require_region: bool = False) -> tuple[DataFrame, DataFrame]:
    date_text, date_type = _field("Date")
    full_date = F.when(date_type == "STRING", parse_feed_date(date_text))
    campaign, _ = _field("Campaign")
    reason = F.when(full_date.isNull(), F.lit("bad_date")).when(
        F.coalesce(campaign, F.lit("")) == "", F.lit("no_campaign")
    )
    if require_region:
        region, _ = _field("Region")
        reason = reason.when(F.coalesce(region, F.lit("")) == "", F.lit("no_region"))
    return _split(elements.withColumn("full_date", full_date), reason)


def _money_field(name: str) -> Column:
    text, kind = _field(name)
    return N.storable(N.posted_money(text, kind))


def _count_field(name: str) -> Column:
    text, kind = _field(name)
    return N.posted_count(text, kind)


def posted_performance_rows(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted performance elements -> fact rows (without ``campaign_id``) and rejects."""
    valid, rejected = _posted_split(elements)
    facts = valid.select(
        *BATCH_KEY,
        "full_date",
        _field("Campaign")[0].alias("campaign_name"),
        _posted_label("AdSet").alias("adset_name"),
        _posted_label("Ad").alias("ad_name"),
        _posted_label("Indicator").alias("indicator"),
        _posted_label("ActionKey").alias("action_key"),
        _money_field("AmountSpent").alias("amount_spent"),
        _count_field("Results").alias("results"),
        _money_field("CostPerResult").alias("cost_per_result"),
        _count_field("Impressions").alias("impressions"),
    )
    return facts, rejected.select(*BATCH_KEY, "reason")


def posted_demographic_rows(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted age-and-gender elements -> fact rows and rejects. A blank age is
    '13-17', a blank gender 'unknown'."""
    valid, rejected = _posted_split(elements)
    age = _posted_label("Age")
    gender = _posted_label("Gender")
    facts = valid.select(
        *BATCH_KEY,
        "full_date",
        _field("Campaign")[0].alias("campaign_name"),
        _posted_label("ActionKey").alias("action_key"),
        F.coalesce(age, F.lit("13-17")).alias("age_range"),
        F.coalesce(F.lower(gender), F.lit("unknown")).alias("gender"),
        _money_field("Spend").alias("spend"),
        _count_field("Impressions").alias("impressions"),
    )
    return facts, rejected.select(*BATCH_KEY, "reason")


def posted_region_rows(elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted region elements -> fact rows (without ``region_id``) and rejects; a row
    without a region is rejected."""
    valid, rejected = _posted_split(elements, require_region=True)
    facts = valid.select(
        *BATCH_KEY,
        "full_date",
        _field("Campaign")[0].alias("campaign_name"),
        _field("Region")[0].alias("region_name"),
        _money_field("Spend").alias("spend"),
        _count_field("Impressions").alias("impressions"),
    )
    return facts, rejected.select(*BATCH_KEY, "reason")
