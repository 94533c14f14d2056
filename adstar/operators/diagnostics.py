"""Data-quality views over the landed insight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.functions.dates import local_date, parse_feed_date
from adstar.functions.numbers import insight_number
from adstar.operators.insights import RECORD_KEY, distinct_records, record_day

# Fields that identify a record within a landed page, nulls comparing equal.
RECORD_IDENTITY = [
    "record_pos", "breakdown", "date_start", "date", "campaign_name", "adset_name", "ad_name", "ad_id",
    "age", "gender", "region",
]


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Every distinct record the three insight loads do not load, with the first
    reason that applies: no_spend, bad_date, no_campaign, no_region."""
    b = F.col("breakdown")
    day_text = F.when(b == "none", F.coalesce(F.col("date_start"), F.col("date"))).otherwise(F.col("date_start"))
    campaign = F.col("campaign_name")
    reason = (
        F.when(~(insight_number("spend") > 0), F.lit("no_spend"))
        .when(parse_feed_date(day_text).isNull(), F.lit("bad_date"))
        .when((campaign == "") | (campaign.isNull() & (b != "region")), F.lit("no_campaign"))
        .when((b == "region") & (F.col("region") == ""), F.lit("no_region"))
    )
    tagged = records.select(*RECORD_KEY, "breakdown", reason.alias("reason")).where(F.col("reason").isNotNull())
    return distinct_records(tagged)


def landing_lag(records: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Per landed page: breakdown, distinct records, first and last activity day, and
    days between the last day and the landing date at UTC+``offset_hours``."""
    narrow = records.select(*RECORD_KEY, "breakdown", "landed_at", record_day(records).alias("day"))
    per_page = distinct_records(narrow).groupBy("page_id").agg(
        F.first("breakdown").alias("breakdown"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("landed_at").alias("landed_at"),
    )
    return per_page.withColumn(
        "lag_days", F.datediff(local_date(F.col("landed_at"), offset_hours), F.col("last_day")).cast("int")
    )


def page_fingerprints(records: DataFrame) -> DataFrame:
    """(page_id, fingerprint, landed_at, spend) of every landed page. The fingerprint hashes
    the sorted identities of its records, of which a page holds at most a thousand."""
    narrow = records.select(
        *RECORD_KEY,
        "landed_at",
        F.to_json(F.struct(*RECORD_IDENTITY), {"ignoreNullFields": "false"}).alias("identity"),
        insight_number("spend").alias("spend"),
    )
    return distinct_records(narrow).groupBy("page_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("identity")), "\n"), 256).alias("fingerprint"),
        F.max("landed_at").alias("landed_at"),
        F.sum("spend").alias("spend"),
    )


def superseded_pages(records: DataFrame) -> DataFrame:
    """(page_id) of pages whose records another page delivered again, strictly later."""
    pages = page_fingerprints(records).select("page_id", "fingerprint", "landed_at")
    latest = pages.groupBy("fingerprint").agg(F.max("landed_at").alias("latest"))
    return pages.join(latest, "fingerprint").where(F.col("landed_at") < F.col("latest")).select("page_id")


def relanded_pages(records: DataFrame) -> DataFrame:
    """Pages that re-deliver an earlier page: the same set of record identities,
    landed strictly later. Each page is compared with the earliest page of its
    fingerprint, so no pairs are formed."""
    pages = page_fingerprints(records)
    first = pages.groupBy("fingerprint").agg(
        F.min_by(F.struct("page_id", "landed_at", "spend"), F.struct("landed_at", "page_id")).alias("orig")
    )
    joined = pages.join(first, "fingerprint").where(F.col("orig.landed_at") < F.col("landed_at"))
    micros_per_day = 86_400_000_000
    return joined.select(
        "page_id",
        F.col("orig.page_id").alias("original_page_id"),
        "landed_at",
        F.col("orig.landed_at").alias("original_landed_at"),
        F.floor((F.unix_micros("landed_at") - F.unix_micros(F.col("orig.landed_at"))) / F.lit(micros_per_day))
        .cast("int")
        .alias("lag_days"),
        (F.col("spend") - F.col("orig.spend")).cast("double").alias("spend_change"),
    )


def _spending_ad_records(records: DataFrame) -> DataFrame:
    spend = insight_number("spend")
    return records.where((F.col("breakdown") == "none") & (spend > 0)).select(
        *RECORD_KEY, "ad_id", spend.alias("spend"), record_day(records).alias("day")
    ).where(F.col("day").isNotNull())


def approx_distinct_ads(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``ad_id`` per day (HyperLogLog++, relative standard
    deviation ``rsd``). Copies of a record cannot change a distinct count, so no
    deduplication shuffle is needed."""
    return (
        _spending_ad_records(records)
        .groupBy("day")
        .agg(F.approx_count_distinct("ad_id", rsd).cast("double").alias("ads_estimate"))
    )


def approx_spend_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: distinct spending ad records and approximate median and 90th percentile
    of their spend (rank error at most n / ``accuracy``)."""
    rows = distinct_records(_spending_ad_records(records))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.percentile_approx(F.col("spend").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    ).select("day", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
