"""Dimension builds: insert-if-absent merges with stable surrogate keys.

Existing members never change or get renumbered. New members get
``max(existing id) + rank`` in code-point order of their name. Ranks are computed per
first-character bucket and offset by the sizes of earlier buckets, so no single task
has to see every new member.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adstar.functions import classify as C
from adstar.functions.dates import date_key

# Age bands seeded into the age dimension, with ids 1-7.
AGE_SEEDS = ["13-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"]
# Genders seeded into the gender dimension, with ids 1-3.
GENDER_SEEDS = ["female", "male", "unknown"]


def rank_in_code_point_order(names: DataFrame, col: str) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to distinct values of ``col`` in code-point order.

    Values sort first by their first character, so ranking inside each first-character
    bucket and adding the size of all earlier buckets gives the global rank. The bucket
    table is bounded by the alphabet, not by the data.
    """
    bucketed = names.withColumn("_bucket", F.substring(F.col(col), 1, 1))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_bucket").orderBy(col)
    ranked = bucketed.withColumn("_r", F.row_number().over(in_bucket))
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        "*", (F.col("_offset") + F.col("_r")).cast("bigint").alias("rank")
    ).drop("_bucket", "_offset", "_r")


def _max_id(existing: DataFrame, id_col: str) -> int:
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def new_members(
    existing: DataFrame,
    candidates: DataFrame,
    name_col: str,
    id_col: str,
    attributes: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct candidate names not already in ``existing`` (exact text), numbered
    after the largest existing id, with the columns of ``existing``."""
    base = _max_id(existing, id_col)
    new_names = (
        candidates.select(name_col)
        .where(F.col(name_col).isNotNull())
        .distinct()
        .join(existing.select(name_col), name_col, "left_anti")
    )
    new = rank_in_code_point_order(new_names, name_col).select(
        (F.lit(base) + F.col("rank")).cast("bigint").alias(id_col),
        name_col,
        *[expr.alias(name) for name, expr in (attributes or {}).items()],
    )
    return new.select(*existing.columns)


def merge_members(
    existing: DataFrame,
    candidates: DataFrame,
    name_col: str,
    id_col: str,
    attributes: dict[str, Column] | None = None,
) -> DataFrame:
    """Insert-if-absent: ``existing`` as it is plus :func:`new_members`."""
    return existing.unionByName(new_members(existing, candidates, name_col, id_col, attributes))


CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "platform", "objective", "created_at"]


def campaign_attributes(objective=C.objective_exact) -> dict[str, Column]:
    """Attributes of a new campaign member: platform and objective from its name
    (``objective`` differs by load path), created now."""
    name = F.col("campaign_name")
    return {"platform": C.platform(name), "objective": objective(name), "created_at": F.current_timestamp()}


def merge_campaigns(known: DataFrame, names: DataFrame, objective=C.objective_exact) -> DataFrame:
    """Campaign dimension: ``known`` unchanged, plus new names with a platform and an
    objective derived from the name (case-sensitive objective words by default)."""
    return merge_members(
        known.select(*CAMPAIGN_COLUMNS), names, "campaign_name", "campaign_id", campaign_attributes(objective)
    )


def region_attributes() -> dict[str, Column]:
    return {"region_type": C.region_type(F.col("region_name"))}


def merge_regions(known: DataFrame, names: DataFrame) -> DataFrame:
    """Region dimension: ``known`` unchanged plus new names typed City or Province."""
    return merge_members(
        known.select("region_id", "region_name", "region_type"), names, "region_name", "region_id", region_attributes()
    )


def seeded(spark: SparkSession, seeds: list[str], id_col: str, name_col: str) -> DataFrame:
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(seeds)], f"{id_col} bigint, {name_col} string")


def build_age_groups(spark: SparkSession, labels: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Age dimension: seven seeded bands (ids 1-7) plus unseen labels."""
    base = existing if existing is not None else seeded(spark, AGE_SEEDS, "age_id", "age_range")
    return merge_members(base, labels, "age_range", "age_id")


def build_genders(spark: SparkSession, labels: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Gender dimension: three seeded values (ids 1-3) plus unseen lower-cased labels."""
    base = existing if existing is not None else seeded(spark, GENDER_SEEDS, "gender_id", "gender")
    return merge_members(base, labels, "gender", "gender_id")


def calendar(dates: DataFrame, col: str = "full_date") -> DataFrame:
    """Calendar attributes of each distinct date: ISO week, Monday = 1, full English
    month and day names, weekend flag."""
    d = F.col(col)
    dow = (F.weekday(d) + 1).cast("int")
    return (
        dates.select(d.alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
        .select(
            date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.weekofyear("full_date").alias("week_of_year"),
            F.dayofmonth("full_date").alias("day_of_month"),
            dow.alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
        )
    )


def build_dim_date(dates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sparse date dimension: one row per date a loaded fact uses. Only dates not
    already present are added; existing rows are kept as they are."""
    new = calendar(dates)
    if existing is None:
        return new
    return existing.unionByName(new.join(existing.select("date_key"), "date_key", "left_anti"))


def attach_campaign_attributes(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``objective`` and ``platform`` to rows keyed by ``campaign_name``.

    ``campaigns`` is a campaign dimension; a stored attribute wins, even when null. A
    name not in it gets the attributes a new member would get. Call this on rows that
    are already aggregated per campaign so the join input stays small.
    """
    dim = campaigns.select(
        "campaign_name",
        F.col("objective").alias("_dim_objective"),
        F.col("platform").alias("_dim_platform"),
        F.lit(True).alias("_in_dim"),
    )
    name = F.col("campaign_name")
    joined = df.join(dim, "campaign_name", "left")
    return joined.withColumns(
        {
            "objective": F.when(F.col("_in_dim"), F.col("_dim_objective")).otherwise(C.objective_exact(name)),
            "platform": F.when(F.col("_in_dim"), F.col("_dim_platform")).otherwise(C.platform(name)),
        }
    ).drop("_dim_objective", "_dim_platform", "_in_dim")


# Largest dimension broadcast to every task; a bigger one is joined with salting.
MAX_BROADCAST_ROWS = 2_000_000
SALT_BUCKETS = 32


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join fact rows to a dimension keyed by ``key`` (unique in ``dim``).

    The dimension's row count is checked first: within ``max_broadcast_rows`` it is
    broadcast, so the fact side is never shuffled and a hot key costs nothing extra.
    Beyond that, both sides are salted: each fact row takes one of ``SALT_BUCKETS``
    salts and each dimension row is copied once per salt, so a key holding a third of
    the facts is spread over that many tasks instead of one.
    """
    n = dim.count()
    if n <= max_broadcast_rows:
        return facts.join(F.broadcast(dim), key, "left")
    salted_facts = facts.withColumn("_salt", (F.rand() * SALT_BUCKETS).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted_facts.join(salted_dim, [key, "_salt"], "left").drop("_salt")


def star_join(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach dimension attributes to fact rows: ``dims`` maps each join key to its
    dimension (see :func:`lookup_join`)."""
    out = facts
    for key, dim in dims.items():
        out = lookup_join(out, dim, key)
    return out


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names with composed accents, in lower case, with single inner and no outer blanks."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")


def name_variants(facts: DataFrame) -> DataFrame:
    """(campaign_name, main_name, spellings, spend) of every campaign name that has other
    spellings: names that only differ in case, white space or how accents are encoded. The
    main name has the largest spend, then comes first in code-point order. Only distinct
    names are folded."""
    spent = facts.groupBy("campaign_name").agg(F.sum("amount_spent").alias("spend")).withColumn("folded", folded_name("campaign_name"))
    groups = spent.groupBy("folded").agg(
        F.min_by("campaign_name", F.struct(-F.col("spend"), "campaign_name")).alias("main_name"), F.count("*").alias("spellings")
    )
    found = spent.join(groups.where("spellings > 1"), "folded")
    return found.select("campaign_name", "main_name", "spellings", F.col("spend").cast("double").alias("spend"))
