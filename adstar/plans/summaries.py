"""The stored daily and per-campaign summary tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.functions.dates import date_key
from adstar.functions.numbers import ratio
from adstar.operators import reports
from adstar.plans.warehouse import InsightWarehouse, RawSources
from adstar.session import run_dir
from adstar.sources.store import FACT_TABLES, WarehouseStore

SUMMARIES = {"summary_daily": reports.summary_daily, "summary_campaign": reports.summary_campaign}


def refresh_summaries(store: WarehouseStore) -> list[int]:
    """Bring both summary tables up to date with the performance facts, and return the days
    that were recomputed: those that loads or restatements have changed since the last
    refresh. Rows of other days stay as they are; their facts are not read. A refresh that
    breaks off is done again by the next one."""
    days, changes = store.changed_days(FACT_TABLES["performance"], "summaries")
    if not days:
        return []
    changed = F.col("date_key").isin(days)
    facts = store.read(FACT_TABLES["performance"]).where(changed)
    for table, summarize in SUMMARIES.items():
        fresh, stored = summarize(facts), store.read(table)
        store.replace(fresh if stored is None else stored.where(~changed).unionByName(fresh), table)
    store.mark_read(changes, "summaries")
    return days


def _rebuild(spark: SparkSession, source_dir: str, table: str, warehouse_dir: str | None) -> DataFrame:
    store = WarehouseStore(spark, warehouse_dir or run_dir(spark, "warehouse"))
    facts = InsightWarehouse.from_sources(RawSources(spark, source_dir)).performance
    store.replace(SUMMARIES[table](facts), table)
    return store.read(table)


def summary_daily(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Overwrite the daily summary table from all landed records, and return it."""
    return _rebuild(spark, source_dir, "summary_daily", warehouse_dir)


def summary_campaign(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Overwrite the per-campaign summary table from all landed records, and return it."""
    return _rebuild(spark, source_dir, "summary_campaign", warehouse_dir)


# The daily refresh starts at 06:01 in UTC+7.
RUN_AT = _dt.time(6, 1, tzinfo=_dt.timezone(_dt.timedelta(hours=7)))
HISTORY, LANDED_TOTALS = "summary_history", "landed_totals"


def run_start(day: _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(day, RUN_AT)


def run_date(landed_at: Column) -> Column:
    """Date of the first daily run at or after an instant, whatever the session's time zone."""
    day = F.lit(86_400_000_000)
    late = F.unix_micros(landed_at) - F.lit(int(run_start(_dt.date(1970, 1, 1)).timestamp() * 1_000_000))
    return F.date_from_unix_date(((late + F.pmod(-late, day)) / day).cast("int"))


def refresh_by_run(store: WarehouseStore, facts: DataFrame, through: _dt.date | None = None) -> list[_dt.date]:
    """Do every daily run that is due up to ``through`` (default: all that ``facts`` need), and
    return the days whose summaries changed.

    ``facts`` are performance facts with their ``landed_at``; a run brings those that landed
    since the run before. Their totals per campaign and day are kept by run, so earlier facts
    are not read again. ``summary_daily`` and ``summary_campaign`` change only for days with
    new facts, and ``summary_history`` gets one row per run and such day. It is written last:
    a refresh that breaks off is done again, and one without new facts changes nothing."""
    history = store.read(HISTORY)
    last = None if history is None else history.agg(F.max("run_date")).first()[0]
    if last is not None:
        facts = facts.where(F.col("landed_at") > F.lit(run_start(last)))
    if through is not None:
        facts = facts.where(F.col("landed_at") <= F.lit(run_start(through)))
    new = facts.groupBy(run_date(F.col("landed_at")).alias("run_date"), "full_date", "campaign_name").agg(
        F.count("*").alias("new_facts"),
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("amount_spent", "decimal(28,4)"), ("impressions", "bigint"), ("results", "bigint"))],
    )
    store.replace_partitions(new, LANDED_TOTALS, "run_date")
    totals = store.read(LANDED_TOTALS)
    if totals is None:
        return []
    due = F.lit(True) if last is None else F.col("run_date") > F.lit(last)
    if through is not None:
        totals = totals.where(F.col("run_date") <= F.lit(through))
    days = sorted(r[0] for r in totals.where(due).select("full_date").distinct().collect())
    if not days:
        return []
    totals = totals.where(F.col("full_date").isin(days))
    changed = F.col("date_key").isin([int(d.strftime("%Y%m%d")) for d in days])
    for table, summarize in SUMMARIES.items():
        fresh, stored = summarize(totals), store.read(table)
        store.replace(fresh if stored is None else stored.where(~changed).unionByName(fresh), table)
    runs = restatements(totals).where(due)
    store.replace(runs if history is None else history.unionByName(runs), HISTORY)
    return days


def restatements(totals: DataFrame) -> DataFrame:
    """How each run left each day that it brought facts for: the day's summary over the facts
    of this and all earlier runs. ``totals`` are sums per run, day and campaign."""
    first = F.row_number().over(Window.partitionBy("full_date", "campaign_name").orderBy("run_date")) == 1
    runs = totals.withColumn("campaigns", first.cast("int")).groupBy("run_date", "full_date").agg(
        *[F.sum(c).alias(c) for c in ("new_facts", "amount_spent", "impressions", "results", "campaigns")]
    )
    so_far = Window.partitionBy("full_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = {"amount_spent": "total_spend", "impressions": "total_impressions", "results": "total_results", "campaigns": "campaign_count"}
    return runs.select(
        "run_date", date_key(F.col("full_date")).alias("date_key"), "new_facts",
        *[F.sum(c).over(so_far).cast("decimal(28,4)" if c == "amount_spent" else "bigint").alias(name) for c, name in names.items()],
    ).select(
        "*", ratio(F.col("total_spend"), F.col("total_results")).alias("avg_cpr"), ratio(F.col("total_spend"), F.col("total_impressions"), 1000.0).alias("avg_cpm")
    )


def summary_refresh_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, through: _dt.date | None = None
) -> DataFrame:
    """Do the daily summary runs that the landed records call for, and return how each run
    restated each day."""
    store = WarehouseStore(spark, warehouse_dir or run_dir(spark, "warehouse"))
    wh = InsightWarehouse.from_sources(RawSources(spark, source_dir))
    refresh_by_run(store, wh.performance_with("full_date", "campaign_name", "amount_spent", "results", "impressions", "landed_at"), through)
    return store.read(HISTORY)
