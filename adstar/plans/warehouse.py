"""The warehouse as one batch run over the raw tables.

:class:`InsightWarehouse` holds the lazily built facts and dimensions that the three
insight loads produce from every landed record. The incremental stream loads apply
the very same operators per micro-batch, so a batch run and a fully replayed stream
give the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adstar.functions import classify as C
from adstar.operators import dimensions as dims
from adstar.operators import insights, loads
from adstar.sources.store import FACT_COLUMNS, FACT_TABLES

RAW_TABLES = [
    "insight_records",
    "perf_csv_rows",
    "demo_csv_rows",
    "region_csv_rows",
    "feed_batches",
    "known_campaigns",
    "known_regions",
    "product_rules",
]


# Keys that identify a row of each growing table; copies share a key.
ROW_KEYS = {
    "insight_records": ["page_id", "record_pos"],
    "perf_csv_rows": ["source_file", "line_no"],
    "demo_csv_rows": ["source_file", "line_no"],
    "region_csv_rows": ["source_file", "line_no"],
    "feed_batches": ["batch_id"],
}


def spread(df: DataFrame, key: list[str]) -> DataFrame:
    """Hash-partition ``df`` by its row key over the cluster when it comes from fewer
    files than the cluster runs tasks: a few files with large row groups would
    otherwise leave the per-row parsing to one or two tasks. Inputs of many files are
    already split across tasks and pass through unchanged. Hashing (unlike round-robin)
    needs no sort to stay deterministic on retries."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, *key) if len(df.inputFiles()) < target else df


class RawSources:
    """Parquet tables of one source folder, read by name (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return spread(df, ROW_KEYS[name]) if name in ROW_KEYS else df

    def product_rules(self) -> list:
        return C.product_rules_list(self.table("product_rules"))


class InsightWarehouse:
    """Facts and dimensions of the three insight loads, built from all landed records."""

    def __init__(self, records: DataFrame, known_campaigns: DataFrame, known_regions: DataFrame | None = None):
        self.records = records
        self.known_campaigns = known_campaigns
        self.known_regions = known_regions

    @classmethod
    def from_sources(cls, sources: RawSources) -> InsightWarehouse:
        return _LazySourceWarehouse(sources)

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    # -------------------------------------------------------------- performance
    @cached_property
    def _performance(self) -> tuple[DataFrame, DataFrame]:
        return loads.insight_performance_rows(insights.performance_feed(self.records))

    @property
    def performance(self) -> DataFrame:
        """Valid performance facts (no campaign_id): the report input."""
        return self._performance[0]

    @property
    def performance_rejects(self) -> DataFrame:
        return self._performance[1]

    def performance_with(self, *columns: str) -> DataFrame:
        """Performance facts with their key and only the named columns, which may also be
        columns of the landed record. Copies are removed after all others are dropped, so
        nothing is computed or shuffled that the caller does not use."""
        keep = tuple(c for c in columns if c not in FACT_COLUMNS[FACT_TABLES["performance"]])
        feed = insights.performance_feed(self.records, deduplicate=False, keep=keep)
        facts = loads.insight_performance_rows(feed, keep)[0]
        return insights.distinct_records(facts.select("page_id", "record_pos", "entry_pos", *columns))

    @cached_property
    def performance_facts(self) -> DataFrame:
        """Performance facts with the campaign key, as the fact table stores them."""
        ids = self.campaign_dim.select("campaign_id", "campaign_name").checkpoint()
        facts = dims.lookup_join(self.performance, ids, "campaign_name")
        return facts.select(
            "page_id", "record_pos", "entry_pos", "full_date", "campaign_id", "campaign_name", "adset_name",
            "ad_name", "indicator", "action_key", "amount_spent", "results", "cost_per_result", "impressions",
        )

    # -------------------------------------------------------------- demographics
    @cached_property
    def _demographics(self) -> tuple[DataFrame, DataFrame]:
        return loads.insight_demographic_rows(insights.demographics_feed(self.records))

    @property
    def demographics(self) -> DataFrame:
        return self._demographics[0]

    @property
    def demographics_rejects(self) -> DataFrame:
        return self._demographics[1]

    # -------------------------------------------------------------- regions
    @cached_property
    def _regions(self) -> tuple[DataFrame, DataFrame]:
        return loads.insight_region_rows(insights.region_page_rollup(self.records))

    @property
    def regions(self) -> DataFrame:
        """Valid per-page region facts (no region_id)."""
        return self._regions[0]

    @property
    def region_rejects(self) -> DataFrame:
        return self._regions[1]

    @cached_property
    def region_facts(self) -> DataFrame:
        ids = self.region_dim.select("region_id", "region_name").checkpoint()
        return dims.lookup_join(self.regions, ids, "region_name").select(
            "page_id", "full_date", "campaign_name", "region_name", "region_id", "spend", "impressions"
        )

    # -------------------------------------------------------------- dimensions
    def campaign_names(self) -> DataFrame:
        """Campaign names of all valid facts, repeats included."""
        return (
            self.performance.select("campaign_name")
            .unionByName(self.demographics.select("campaign_name"))
            .unionByName(self.regions.select("campaign_name"))
        )

    @cached_property
    def campaign_dim(self) -> DataFrame:
        return dims.merge_campaigns(self.known_campaigns, self.campaign_names())

    @cached_property
    def region_dim(self) -> DataFrame:
        if self.known_regions is None:
            raise ValueError("known_regions is required for the region dimension")
        return dims.merge_regions(self.known_regions, self.regions.select("region_name"))

    @cached_property
    def date_dim(self) -> DataFrame:
        dates = (
            self.performance.select("full_date")
            .unionByName(self.demographics.select("full_date"))
            .unionByName(self.regions.select("full_date"))
        )
        return dims.build_dim_date(dates)

    @cached_property
    def age_dim(self) -> DataFrame:
        return dims.build_age_groups(self.spark, self.demographics.select("age_range"))

    @cached_property
    def gender_dim(self) -> DataFrame:
        return dims.build_genders(self.spark, self.demographics.select("gender"))


class _LazySourceWarehouse(InsightWarehouse):
    """An :class:`InsightWarehouse` over a source folder that opens each table only
    when a job first needs it."""

    def __init__(self, sources: RawSources):
        self.sources = sources

    @cached_property
    def records(self) -> DataFrame:
        return self.sources.table("insight_records")

    @cached_property
    def known_campaigns(self) -> DataFrame:
        return self.sources.table("known_campaigns")

    @cached_property
    def known_regions(self) -> DataFrame:
        return self.sources.table("known_regions")

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark


def report_campaigns(wh: InsightWarehouse) -> DataFrame:
    """Campaign attributes for reports: the stored dimension rows; names missing from it
    get the attributes a merge would give them (see attach_campaign_attributes)."""
    return wh.known_campaigns.select("campaign_name", "objective", "platform")




class StoredWarehouse(InsightWarehouse):
    """The warehouse as the loads left it in a store: facts come from their
    ``date_key``-partitioned tables (report periods then read only the days they
    cover) and dimensions from the stored dimension tables."""

    def __init__(self, store):
        self.store = store
        self.records = None
        self.known_campaigns = store.read("dim_campaign")
        self.known_regions = store.read("dim_region")

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _facts(self, feed: str) -> DataFrame:
        facts = self.store.read(FACT_TABLES[feed])
        if facts is None:
            raise ValueError(f"the store holds no {feed} facts")
        return facts

    @property
    def performance(self) -> DataFrame:
        return self._facts("performance")

    def performance_with(self, *columns: str) -> DataFrame:
        return self.performance

    @property
    def demographics(self) -> DataFrame:
        return self._facts("demographics")

    @property
    def regions(self) -> DataFrame:
        return self._facts("regions")

    @property
    def performance_facts(self) -> DataFrame:
        return self.performance

    @property
    def region_facts(self) -> DataFrame:
        return self.regions

    @property
    def campaign_dim(self) -> DataFrame:
        return self.store.read("dim_campaign")

    @property
    def region_dim(self) -> DataFrame:
        return self.store.read("dim_region")

    @property
    def date_dim(self) -> DataFrame:
        return self.store.read("dim_date")

    @property
    def age_dim(self) -> DataFrame:
        return self.store.read("dim_age_group")

    @property
    def gender_dim(self) -> DataFrame:
        return self.store.read("dim_gender")
