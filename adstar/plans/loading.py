"""Load jobs: spreadsheet exports and posted JSON batches into the warehouse store.

Every load runs the same steps in the same order:

1. clean the input and split valid rows from rejected ones (first failing check);
2. stage the valid rows as a table in the store (they feed several steps, and the
   staged copy cuts their lineage); the staging folder is removed at the end;
3. add unseen members to the dimensions from valid rows only, and read them back;
4. append facts partitioned by date under the load's id (a replay writes nothing);
5. store the rejected rows with their reason and write one load-log row.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions import classify as C
from adstar.operators import dimensions as dims
from adstar.operators import loads
from adstar.plans.warehouse import RawSources
from adstar.session import run_dir
from adstar.sources import batches
from adstar.sources.csv_files import read_csv_feed
from adstar.sources.store import FACT_COLUMNS as STORED_FACT_COLUMNS
from adstar.sources.store import FACT_TABLES, LINEAGE_COLUMNS, WarehouseStore

FACT_COLUMNS = {
    "performance": [
        "full_date", "campaign_id", "campaign_name", "adset_name", "ad_name", "indicator", "action_key",
        "amount_spent", "results", "cost_per_result", "impressions",
    ],
    "demographics": ["full_date", "campaign_name", "action_key", "age_range", "gender", "spend", "impressions"],
    "regions": ["full_date", "campaign_name", "region_name", "region_id", "spend", "impressions"],
}

REJECT_COLUMNS = {
    "source_table": "string",
    "source_file": "string",
    "line_no": "bigint",
    "batch_id": "bigint",
    "row_pos": "int",
    "page_id": "bigint",
    "record_pos": "int",
    "entry_pos": "int",
    "date": "string",
    "campaign": "string",
    "region": "string",
    "reason": "string",
}


class DimensionUpdater:
    """Insert-if-absent updates of the stored dimensions. The first update of a
    dimension seeds it (known campaigns and regions, age bands, genders)."""

    def __init__(self, store: WarehouseStore, known_campaigns: DataFrame, known_regions: DataFrame | None = None):
        self.store = store
        self.known_campaigns = known_campaigns
        self.known_regions = known_regions

    def _existing(self, table: str, seed: Callable[[], DataFrame]) -> DataFrame:
        current = self.store.read(table)
        if current is None:
            self.store.append(seed(), table)
            current = self.store.read(table)
        return current

    def _add(self, table, seed, names, name_col, id_col, attributes=None) -> DataFrame:
        existing = self._existing(table, seed)
        new = dims.new_members(existing, names, name_col, id_col, attributes)
        self.store.append(new, table)
        return self.store.read(table)

    def campaigns(self, names: DataFrame, objective=C.objective_exact) -> DataFrame:
        return self._add(
            "dim_campaign",
            lambda: self.known_campaigns.select(*dims.CAMPAIGN_COLUMNS),
            names,
            "campaign_name",
            "campaign_id",
            dims.campaign_attributes(objective),
        )

    def regions(self, names: DataFrame) -> DataFrame:
        if self.known_regions is None:
            raise ValueError("known_regions is required to load regions")
        return self._add(
            "dim_region",
            lambda: self.known_regions.select("region_id", "region_name", "region_type"),
            names,
            "region_name",
            "region_id",
            dims.region_attributes(),
        )

    def ages(self, labels: DataFrame) -> DataFrame:
        spark = self.store.spark
        return self._add(
            "dim_age_group", lambda: dims.seeded(spark, dims.AGE_SEEDS, "age_id", "age_range"), labels, "age_range", "age_id"
        )

    def genders(self, labels: DataFrame) -> DataFrame:
        spark = self.store.spark
        return self._add(
            "dim_gender", lambda: dims.seeded(spark, dims.GENDER_SEEDS, "gender_id", "gender"), labels, "gender", "gender_id"
        )

    def dates(self, dates: DataFrame) -> DataFrame:
        existing = self.store.read("dim_date")
        new = dims.calendar(dates)
        if existing is not None:
            new = new.join(existing.select("date_key"), "date_key", "left_anti")
        self.store.append(new, "dim_date")
        return self.store.read("dim_date")


def normalized_rejects(rejected: DataFrame, source_table: str) -> DataFrame:
    """Rejected rows in the shared reject layout (absent key columns are null)."""
    cols = []
    for name, kind in REJECT_COLUMNS.items():
        if name == "source_table":
            cols.append(F.lit(source_table).alias(name))
        elif name in rejected.columns:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return rejected.select(*cols)


def run_load(
    store: WarehouseStore,
    updater: DimensionUpdater,
    feed: str,
    source: str,
    source_table: str,
    valid: DataFrame,
    rejected: DataFrame,
    load_id: str | None = None,
    objective: Callable[[Column], Column] = C.objective_exact,
    restated: DataFrame | None = None,
) -> str:
    """Run one load into ``store`` (steps in the module docstring); returns its id. The
    load replaces what is stored of the pages in ``restated`` (``page_id``)."""
    load_id = load_id or f"{source}-{feed}-{uuid.uuid4().hex[:12]}"
    started = _dt.datetime.now(_dt.timezone.utc)
    try:
        processed, failed = _load(store, updater, feed, source_table, valid, rejected, load_id, objective, restated)
    except Exception as error:
        _log_load(store, load_id, source, FACT_TABLES[feed], 0, 0, started, str(error).splitlines()[0][:1000] if str(error) else type(error).__name__)
        raise
    _log_load(store, load_id, source, FACT_TABLES[feed], processed, failed, started)
    return load_id


def _log_load(
    store: WarehouseStore, load_id: str, source: str, table: str, processed: int, failed: int, started: _dt.datetime, error: str | None = None
) -> None:
    """One log row per load; a load that failed and then succeeded has a row for each."""
    status = "error" if error is not None else "success" if failed == 0 else "partial"
    logged = store.read("etl_logs")
    if logged is not None and error is None and logged.where((F.col("load_id") == load_id) & (F.col("status") != "error")).limit(1).collect():
        return
    log = store.spark.createDataFrame(
        [(load_id, source, table, processed, failed, status, error, started, _dt.datetime.now(_dt.timezone.utc))],
        "load_id string, source string, table_name string, rows_processed bigint, rows_failed bigint, "
        "status string, error_message string, started_at timestamp, completed_at timestamp",
    )
    store.append(log, "etl_logs")


def attach_keys(facts: DataFrame, dimensions: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Fact rows with the surrogate key of each label. ``dimensions`` maps a label column to
    its key column and dimension. A label without a member stops the load, and a member
    stored twice counts once, so rows are neither lost nor repeated."""
    for label, (key, dim) in dimensions.items():
        members = dim.groupBy(label).agg(F.min(key).alias(key))
        facts = dims.lookup_join(facts, members, label)
        missing = F.raise_error(F.concat(F.lit(f"no {key} for {label} "), F.col(label))).cast("bigint")
        facts = facts.withColumn(key, F.coalesce(key, missing))
    return facts


def _load(
    store: WarehouseStore, updater: DimensionUpdater, feed: str, source_table: str, valid: DataFrame, rejected: DataFrame,
    load_id: str, objective: Callable[[Column], Column], restated: DataFrame | None,
) -> tuple[int, int]:
    """The steps of a load; returns its numbers of loaded and rejected rows."""
    table = FACT_TABLES[feed]
    valid, staged = store.stage(valid, load_id)
    keys = {"campaign_name": ("campaign_id", updater.campaigns(valid.select("campaign_name"), objective))}
    updater.dates(valid.select("full_date"))
    if feed == "demographics":
        keys["age_range"] = "age_id", updater.ages(valid.select("age_range"))
        keys["gender"] = "gender_id", updater.genders(valid.select("gender"))
    if feed == "regions":
        keys["region_name"] = "region_id", updater.regions(valid.select("region_name"))
    facts = attach_keys(valid, keys)
    date_keys = store.append_facts(facts, table, load_id, restated)
    stored_rejects = store.read("rejects")
    if stored_rejects is None or not stored_rejects.where(F.col("load_id") == load_id).limit(1).collect():
        rejects = normalized_rejects(rejected, source_table).withColumn("load_id", F.lit(load_id))
        store.append(rejects, "rejects", ["load_id"])
    loaded = store.load_rows(table, load_id, date_keys)
    processed = loaded.count() if loaded is not None and date_keys else 0
    stored_rejects = store.read("rejects")
    failed = 0 if stored_rejects is None else stored_rejects.where(F.col("load_id") == load_id).count()
    store.drop_staged(staged)
    return processed, failed


def fact_table(store: WarehouseStore, feed: str) -> DataFrame:
    """The fact table of a feed, without rows when nothing has been loaded yet."""
    table = FACT_TABLES[feed]
    types = {**LINEAGE_COLUMNS, **STORED_FACT_COLUMNS[table], "load_id": "string", "created_at": "timestamp"}
    facts = store.read(table)
    return facts if facts is not None else store.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in types.items()))


def loaded_facts(
    store: WarehouseStore, feed: str, load_id: str, key: list[str], drop: tuple[str, ...] = ()
) -> DataFrame:
    """The fact rows one load wrote, keyed by their input position."""
    facts = fact_table(store, feed).where(F.col("load_id") == load_id)
    return facts.select(*key, *[c for c in FACT_COLUMNS[feed] if c not in drop])


def _store(spark: SparkSession, warehouse_dir: str | None) -> WarehouseStore:
    return WarehouseStore(spark, warehouse_dir or run_dir(spark, "warehouse"))


# ------------------------------------------------------------------ spreadsheet exports

_EXPORT_SPLITS = {
    "performance": ("perf_csv_rows", loads.export_performance_rows),
    "demographics": ("demo_csv_rows", loads.export_demographic_rows),
    "regions": ("region_csv_rows", loads.export_region_rows),
}


def import_export_rows(
    spark: SparkSession, source_dir: str, feed: str, rows: DataFrame | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Load spreadsheet export cells of one feed with the spreadsheet rules; return the
    loaded fact rows. ``rows`` defaults to the feed's export table of ``source_dir``
    (read them from files with :func:`adstar.sources.csv_files.read_csv_feed`)."""
    src = RawSources(spark, source_dir)
    table, split = _EXPORT_SPLITS[feed]
    rows = rows if rows is not None else src.table(table)
    valid, rejected = split(rows)
    store = _store(spark, warehouse_dir)
    updater = DimensionUpdater(store, src.table("known_campaigns"), src.table("known_regions"))
    load_id = run_load(store, updater, feed, "csv", table, valid, rejected, objective=C.objective_folded)
    return loaded_facts(store, feed, load_id, loads.EXPORT_KEY)


# Columns of imported files, whatever their feed; those that a feed lacks are null.
_FILE_FACTS = {
    "full_date": "date", "campaign_name": "string", "adset_name": "string", "ad_name": "string", "indicator": "string",
    "action_key": "string", "age_range": "string", "gender": "string", "region_name": "string", "spend": "decimal(18,4)",
    "results": "bigint", "cost_per_result": "decimal(18,4)", "impressions": "bigint",
}


def import_csv_files(store: WarehouseStore, updater: DimensionUpdater, folders: dict[str, str]) -> DataFrame:
    """Load whole spreadsheet export files, from the text of each file to cleaned facts.

    ``folders`` maps feeds to the folder or glob with their files. Returns the loaded rows of
    all feeds: ``source_file``, ``line_no`` (the record's number in its file), ``feed`` and
    the facts, with ``amount_spent`` as ``spend``. Rejected records are quarantined with
    their file, number and reason."""
    parts = []
    for feed, folder in folders.items():
        valid, rejected = _EXPORT_SPLITS[feed][1](read_csv_feed(store.spark, folder, feed))
        load_id = run_load(store, updater, feed, "csv", "export_files", valid, rejected, objective=C.objective_folded)
        facts = loaded_facts(store, feed, load_id, loads.EXPORT_KEY).withColumnRenamed("amount_spent", "spend")
        parts.append(facts.select(
            *loads.EXPORT_KEY, F.lit(feed).alias("feed"),
            *[(F.col(c) if c in facts.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _FILE_FACTS.items()],
        ))
    return reduce(DataFrame.unionByName, parts)


def csv_performance_import(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bulk-load performance export rows; new campaigns and dates join the dimensions."""
    return import_export_rows(spark, source_dir, "performance", warehouse_dir=warehouse_dir)


def csv_demographics_import(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bulk-load age-and-gender export rows."""
    return import_export_rows(spark, source_dir, "demographics", warehouse_dir=warehouse_dir)


def csv_regions_import(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bulk-load region export rows; new regions join the dimension."""
    return import_export_rows(spark, source_dir, "regions", warehouse_dir=warehouse_dir)


# ------------------------------------------------------------------ posted JSON batches

_POSTED_SPLITS = {
    "performance": loads.posted_performance_rows,
    "demographics": loads.posted_demographic_rows,
    "regions": loads.posted_region_rows,
}


def ingest_batches(
    spark: SparkSession, source_dir: str, feed: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the posted batches of one feed with the service rules; return loaded facts.
    Bodies that are not JSON arrays load nothing; a re-sent body loads again."""
    src = RawSources(spark, source_dir)
    elements = batches.batch_elements(src.table("feed_batches"), feed)
    valid, rejected = _POSTED_SPLITS[feed](elements)
    store = _store(spark, warehouse_dir)
    updater = DimensionUpdater(store, src.table("known_campaigns"), src.table("known_regions"))
    load_id = run_load(store, updater, feed, "api", "feed_batches", valid, rejected)
    # The posted-batch result keys rows by batch position and names campaigns only.
    return loaded_facts(store, feed, load_id, loads.BATCH_KEY, drop=("campaign_id",))


def api_performance_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load posted performance batches, keeping rejected rows."""
    return ingest_batches(spark, source_dir, "performance", warehouse_dir)


def api_demographics_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load posted age-and-gender batches with the defaults for blank labels."""
    return ingest_batches(spark, source_dir, "demographics", warehouse_dir)


def api_regions_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load posted region batches, rejecting rows without a region."""
    return ingest_batches(spark, source_dir, "regions", warehouse_dir)


def api_batch_load_log(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every posted batch and return its log: one row per batch, refused ones too.

    Batches of a feed are loaded together. A refused body only affects its own row."""
    src, store = RawSources(spark, source_dir), _store(spark, warehouse_dir)
    updater = DimensionUpdater(store, src.table("known_campaigns"), src.table("known_regions"))
    posted = src.table("feed_batches").where(F.col("feed").isin(*FACT_TABLES))
    started, counts = _dt.datetime.now(_dt.timezone.utc), []
    for feed, split in _POSTED_SPLITS.items():
        load_id = run_load(store, updater, feed, "api", "feed_batches", *split(batches.batch_elements(posted, feed)))
        for table, column in ((FACT_TABLES[feed], "rows_processed"), ("rejects", "rows_failed")):
            rows = store.read(table)
            if rows is not None:
                counts.append(rows.where(F.col("load_id") == load_id).groupBy("batch_id").agg(F.count("*").alias(column)))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, spark.createDataFrame([], "batch_id bigint, rows_processed bigint, rows_failed bigint"))
    found = found.groupBy("batch_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_processed", "rows_failed")])
    table_name = reduce(lambda case, f: case.when(F.col("feed") == f, FACT_TABLES[f]), FACT_TABLES, F)
    log = batches.validate_batches(posted).join(found, "batch_id", "left").fillna(0, ["rows_processed", "rows_failed"]).select(
        "batch_id",
        F.lit("api").alias("source"),
        table_name.alias("table_name"),
        "rows_processed",
        "rows_failed",
        F.when(~F.col("accepted"), "error").when(F.col("rows_failed") == 0, "success").otherwise("partial").alias("status"),
        F.when(F.col("reason") == "not_array", "Data must be an array").otherwise(F.col("reason")).alias("error_message"),
        F.lit(started).alias("started_at"),
        F.current_timestamp().alias("completed_at"),
    )
    store.append(log, "batch_logs")
    return store.read("batch_logs").where(F.col("started_at") == F.lit(started))


def feed_batch_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or refuse every posted body, with the row count of accepted ones."""
    return batches.validate_batches(RawSources(spark, source_dir).table("feed_batches"))


# ------------------------------------------------------------------ rejects and log


def _all_splits(src: RawSources):
    """(source, fact table, input table, valid, rejected) of the six text and batch loads."""
    out = []
    for feed, (table, split) in _EXPORT_SPLITS.items():
        valid, rejected = split(src.table(table))
        out.append(("csv", FACT_TABLES[feed], table, valid, rejected))
    posted = src.table("feed_batches")
    for feed, split in _POSTED_SPLITS.items():
        valid, rejected = split(batches.batch_elements(posted, feed))
        out.append(("api", FACT_TABLES[feed], "feed_batches", valid, rejected))
    return out


def load_reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row the export and batch loads refuse, with its origin and reason."""
    src = RawSources(spark, source_dir)
    parts = [normalized_rejects(rej, table) for _, _, table, _, rej in _all_splits(src)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_table", "source_file", "line_no", "batch_id", "row_pos", "reason")


def etl_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed and failed row counts of all nine loads in the load-log layout."""
    from adstar.plans.warehouse import InsightWarehouse

    src = RawSources(spark, source_dir)
    wh = InsightWarehouse.from_sources(src)
    loads_ = [(s, t, v, r) for s, t, _, v, r in _all_splits(src)] + [
        ("insights", FACT_TABLES["performance"], wh.performance, wh.performance_rejects),
        ("insights", FACT_TABLES["demographics"], wh.demographics, wh.demographics_rejects),
        ("insights", FACT_TABLES["regions"], wh.regions, wh.region_rejects),
    ]
    parts = []
    for source, table, valid, rejected in loads_:
        tagged = valid.select(F.lit(True).alias("_ok")).unionByName(rejected.select(F.lit(False).alias("_ok")))
        parts.append(
            tagged.agg(
                F.count_if(F.col("_ok")).alias("rows_processed"), F.count_if(~F.col("_ok")).alias("rows_failed")
            ).select(F.lit(source).alias("source"), F.lit(table).alias("table_name"), "rows_processed", "rows_failed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "table_name",
        F.col("rows_processed").cast("bigint").alias("rows_processed"),
        F.col("rows_failed").cast("bigint").alias("rows_failed"),
        F.when(F.col("rows_failed") == 0, F.lit("success")).otherwise(F.lit("partial")).alias("status"),
        F.current_timestamp().alias("started_at"),
        F.current_timestamp().alias("completed_at"),
    )


__all__ = [
    "DimensionUpdater",
    "api_batch_load_log",
    "api_demographics_ingest",
    "api_performance_ingest",
    "api_regions_ingest",
    "csv_demographics_import",
    "csv_performance_import",
    "csv_regions_import",
    "etl_load_log",
    "feed_batch_validation",
    "import_csv_files",
    "import_export_rows",
    "ingest_batches",
    "load_reject_quarantine",
    "run_load",
]
