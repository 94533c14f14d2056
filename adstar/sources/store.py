"""The warehouse store: a folder of Parquet tables.

Layout under the root folder::

    dim_campaign/ dim_region/ dim_date/ dim_age_group/ dim_gender/
    fact_ads_performance/date_key=yyyyMMdd/...
    fact_ads_demographics/date_key=.../  fact_ads_regions/date_key=.../
    rejects/  etl_logs/  summary_daily/  summary_campaign/

Facts are partitioned by ``date_key`` so date filters prune whole folders. Every fact
row carries the ``load_id`` of the load that wrote it. ``committed_loads`` lists finished
loads; its entry is written last, so a replayed load that is listed writes nothing and one
that broke off is written anew. Dimensions only ever gain rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.functions.dates import date_key

FACT_TABLES = {
    "performance": "fact_ads_performance",
    "demographics": "fact_ads_demographics",
    "regions": "fact_ads_regions",
}


# Where a fact row came from: a landed record, an export line or a posted element.
LINEAGE_COLUMNS = {
    "page_id": "bigint",
    "record_pos": "int",
    "entry_pos": "int",
    "source_file": "string",
    "line_no": "bigint",
    "batch_id": "bigint",
    "row_pos": "int",
}

# Stored columns of each fact table after the lineage columns (then load_id, created_at).
FACT_COLUMNS = {
    "fact_ads_performance": {
        "full_date": "date", "campaign_id": "bigint", "campaign_name": "string", "adset_name": "string",
        "ad_name": "string", "indicator": "string", "action_key": "string", "amount_spent": "decimal(18,4)",
        "results": "bigint", "cost_per_result": "decimal(18,4)", "impressions": "bigint",
    },
    "fact_ads_demographics": {
        "full_date": "date", "campaign_id": "bigint", "campaign_name": "string", "action_key": "string",
        "age_range": "string", "gender": "string", "age_id": "bigint", "gender_id": "bigint",
        "spend": "decimal(18,4)", "impressions": "bigint",
    },
    "fact_ads_regions": {
        "full_date": "date", "campaign_id": "bigint", "campaign_name": "string", "region_id": "bigint",
        "region_name": "string", "spend": "decimal(18,4)", "impressions": "bigint",
    },
}


def uniform_facts(df: DataFrame, table: str) -> DataFrame:
    """Fact rows in the table's full stored layout, absent columns as typed nulls, so
    every file of a table has the same schema whichever load wrote it."""
    if table not in FACT_COLUMNS:
        return df
    layout = {**LINEAGE_COLUMNS, **FACT_COLUMNS[table]}
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in layout.items()],
        *[c for c in df.columns if c not in layout],
    )


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """The folder that holds the table now."""
        snapshots = self._snapshots(table)
        return f"{self.root}/_snapshots/{table}/{snapshots[-1]}" if snapshots else f"{self.root}/{table}"

    def _folder(self, path: str):
        """Hadoop's file system and path object of a folder."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder

    def _snapshots(self, table: str) -> list[str]:
        files, folder = self._folder(f"{self.root}/_current/{table}")
        if not files.exists(folder):
            return []
        return sorted(name for name in (f.getPath().getName() for f in files.listStatus(folder)) if name[0] != ".")

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        """Make ``df``, which may be computed from the table itself, its whole content."""
        snapshots = self._snapshots(table)
        number = int(snapshots[-1].split("-")[0]) + 1 if snapshots else 1
        name = f"{number:09d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by or []).parquet(f"{self.root}/_snapshots/{table}/{name}")
        self._publish(table, name)

    def _publish(self, table: str, name: str) -> None:
        files, folder = self._folder(f"{self.root}/_current/{table}/{name}")
        files.createNewFile(folder)

    def read(self, table: str) -> DataFrame | None:
        """The table, or None when nothing has been written to it yet."""
        try:
            found = self.spark.read.parquet(self.path(table))
            return found.where("full_date is not null") if table in FACT_COLUMNS else found
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def stage(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """Write ``df`` to a staging folder of this store and read it back: the result
        no longer depends on the input's lineage (a lost executor recomputes nothing
        upstream). Returns the staged frame and its folder."""
        path = f"{self.root}/_staging/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop_staged(self, path: str) -> None:
        """Remove a staging folder that :meth:`stage` wrote in this run."""
        files, folder = self._folder(path)
        files.delete(folder, True)

    # ---------------------------------------------------------------- facts
    def load_rows(self, table: str, load_id: str, date_keys: list[int] | None = None) -> DataFrame | None:
        """Stored rows of one load. With ``date_keys`` only those day partitions are
        read, so the cost does not grow with the table."""
        existing = self.read(table)
        if existing is None:
            return None
        if date_keys is not None:
            existing = existing.where(F.col("date_key").isin(date_keys))
        return existing.where(F.col("load_id") == load_id)

    def is_committed(self, table: str, load_id: str) -> bool:
        """True when ``load_id`` has finished writing to ``table``, whatever became of its
        rows since."""
        ledger = self.read("committed_loads")
        return ledger is not None and bool(ledger.where((F.col("load_id") == load_id) & (F.col("table_name") == table)).limit(1).collect())

    def commit(self, table: str, load_id: str, date_keys: list[int]) -> None:
        """Note a finished change of a table with the days it touched."""
        entry = self.spark.createDataFrame([(uuid.uuid4().hex, load_id, table, date_keys)], "change_id string, load_id string, table_name string, date_keys array<int>")
        self.append(entry.withColumn("committed_at", F.current_timestamp()), "committed_loads")

    def changed_days(self, table: str, reader: str) -> tuple[list[int], DataFrame | None]:
        """Days of a table that changed since ``reader`` last called :meth:`mark_read`, and
        the changes to mark."""
        changes = self.read("committed_loads")
        if changes is None:
            return [], None
        pending = changes.where(F.col("table_name") == table).select("change_id", "date_keys")
        seen = self.read(f"read_changes/{reader}")
        pending = pending if seen is None else pending.join(seen, "change_id", "left_anti")
        pending = self.spark.createDataFrame(pending.collect(), pending.schema)  # one row per load
        return sorted(r[0] for r in pending.select(F.explode("date_keys")).distinct().collect()), pending

    def mark_read(self, changes: DataFrame, reader: str) -> None:
        self.append(changes.select("change_id"), f"read_changes/{reader}")

    def append_facts(self, facts: DataFrame, table: str, load_id: str, restated: DataFrame | None = None) -> list[int]:
        """Append fact rows under ``load_id``, partitioned by date, and return the day
        keys the load covers. Nothing is written when that load is committed (a replay).
        Rows that an interrupted attempt left behind are replaced, and so are all earlier
        rows of the pages in ``restated`` (``page_id``), whose days ``facts`` must cover.
        Each day is written by as few tasks as its size allows."""
        keys = [r[0] for r in facts.select(date_key(F.col("full_date"))).distinct().collect()]
        if self.is_committed(table, load_id):
            return keys
        rows = uniform_facts(facts, table).withColumns(
            {"date_key": date_key(F.col("full_date")), "load_id": F.lit(load_id), "created_at": F.current_timestamp()}
        ).hint("rebalance", "date_key")
        left = self.load_rows(table, load_id, keys) if keys else None
        stored = left is not None
        restates = stored and restated is not None and bool(restated.limit(1).collect())
        if restates or (stored and left.limit(1).collect()):
            days = self.read(table).where(F.col("date_key").isin(keys) & (F.col("load_id") != load_id))
            if restates:
                days = days.join(restated.select("page_id").distinct(), "page_id", "left_anti")
            others, staged = self.stage(days, f"others-{load_id}")
            self._overwrite_days(others.unionByName(rows, allowMissingColumns=True), table)
            self.drop_staged(staged)
        elif keys:
            self.append(rows, table, ["date_key"])
        self.commit(table, load_id, keys)
        return keys

    def replace_days(self, facts: DataFrame, table: str, load_id: str, days: DataFrame | None = None) -> None:
        """Replace whole date partitions with ``facts``: every day present in ``facts`` or
        in ``days`` (``full_date``) is overwritten, other days stay untouched. A day that
        is left without facts keeps one row without a date, which readers skip."""
        stamped = lambda key: {"date_key": key, "load_id": F.lit(load_id), "created_at": F.current_timestamp()}
        rows = uniform_facts(facts, table).withColumns(stamped(date_key(F.col("full_date"))))
        if days is not None:
            emptied = days.join(facts.select("full_date").distinct(), "full_date", "left_anti")
            rows = rows.unionByName(emptied.select(*[c.alias(n) for n, c in stamped(date_key(F.col("full_date"))).items()]), allowMissingColumns=True)
        keys = [r[0] for r in rows.select("date_key").distinct().collect()] if table in FACT_COLUMNS else []
        self._overwrite_days(rows, table)
        if keys:
            self.commit(table, load_id, keys)

    def _overwrite_days(self, rows: DataFrame, table: str) -> None:
        self.replace_partitions(rows, table, "date_key")

    def replace_partitions(self, rows: DataFrame, table: str, column: str) -> None:
        """Overwrite the partitions (values of ``column``) that ``rows`` has, and no others."""
        (
            rows.hint("rebalance", column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(table))
        )

    def facts(self, table: str) -> DataFrame | None:
        return self.read(table)
