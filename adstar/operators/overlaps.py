"""The same spend loaded from several sources: finding it, and keeping it once.

Sources are given as a mapping from their name to their performance facts, the most trusted
source first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["adset_name", "ad_name", "indicator", "action_key"]
FACTS = ["full_date", "campaign_name", *LABELS, "amount_spent", "results", "cost_per_result", "impressions"]
DELIVERY = ["full_date", "campaign_name"]


def load_overlaps(sources: dict[str, DataFrame]) -> DataFrame:
    """Days and campaigns with facts from two sources or more: the number of facts and the
    spend of each source, 0 where it has none."""
    tagged = [facts.select(*DELIVERY, "amount_spent", F.lit(name).alias("source")) for name, facts in sources.items()]
    of = {name: F.col("source") == name for name in sources}
    found = reduce(DataFrame.unionByName, tagged).groupBy(*DELIVERY).agg(
        *[F.count_if(here).alias(f"{name}_rows") for name, here in of.items()],
        *[F.coalesce(F.sum(F.when(here, F.col("amount_spent"))), F.lit(0)).cast("double").alias(f"{name}_spend") for name, here in of.items()],
    )
    present = sum(((F.col(f"{name}_rows") > 0).cast("int") for name in sources), F.lit(0))
    return found.where(present > 1)


def without_reloads(facts: DataFrame, load: str) -> DataFrame:
    """Facts without those that another load has brought too. ``load`` is the column that
    tells loads (files, batches) apart. Equal facts within one load are legitimate, so each
    fact stays as often as in the load that has most of it."""
    counted = facts.groupBy(*FACTS, load).agg(F.count("*").alias("n"))
    most = counted.groupBy(*FACTS).agg(F.max("n").alias("n"))
    return most.select(*FACTS, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("n")).drop("n")


def uniform_labels(facts: DataFrame) -> DataFrame:
    """Facts with blank labels as null, as only some of the loads store them."""
    return facts.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in LABELS})


def first_source_only(facts: DataFrame, order: list[str]) -> DataFrame:
    """For each day and campaign only the facts of the first source in ``order`` that has any.

    Facts of the first source are never shuffled: others are held against the distinct days
    and campaigns of those before them."""
    kept = []
    for i, name in enumerate(order):
        own = facts.where(F.col("source") == name)
        earlier = facts.where(F.col("source").isin(order[:i])).select(*DELIVERY).distinct()
        kept.append(own.join(earlier, DELIVERY, "left_anti") if i else own)
    return reduce(DataFrame.unionByName, kept)
