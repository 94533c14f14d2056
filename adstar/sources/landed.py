"""Readers for landed files: raw ad-insights pages and posted batch bodies.

Both use the file's path and modification time from the ``_metadata`` column: the page
or batch id is a 64-bit hash of the path, and the landing time is the file's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.schemas import INSIGHT_PAGE, RECORD_TEXT_FIELDS

BREAKDOWNS = ("none", "age_gender", "region")


def read_insight_pages(spark: SparkSession, path: str, breakdown: str = "none") -> DataFrame:
    """Unnest landed insights pages (JSON objects ``{"data": [...]}``, one per file)
    into records with the landing columns: ``page_id`` (hash of the file path),
    ``record_pos`` (position in ``data``), ``landed_at`` (file time) and ``breakdown``.
    Pages are read with the declared schema, so absent fields are null."""
    if breakdown not in BREAKDOWNS:
        raise ValueError(f"breakdown must be one of {BREAKDOWNS}")
    pages = spark.read.schema(INSIGHT_PAGE).option("multiLine", True).json(path)
    with_meta = pages.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode("data").alias("record_pos", "r"),
    )
    return with_meta.select(
        "page_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "landed_at",
        F.lit(breakdown).alias("breakdown"),
        *[F.col(f"r.{f}").alias(f) for f in RECORD_TEXT_FIELDS],
        F.col("r.actions").alias("actions"),
        F.col("r.cost_per_result").alias("cost_per_result"),
    )


def read_posted_bodies(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Posted batch bodies stored one per file, as rows of ``batch_id`` (hash of the
    file path), ``feed``, ``received_at`` (file time) and ``body`` (whole file text)."""
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("batch_id"),
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
