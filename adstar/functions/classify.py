"""Classifiers that derive campaign, region and ad attributes from their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.functions.text import contains_any_ascii_ci

MIX_PRODUCT = "Mix Product"

# Objective words tested in this order on a campaign name, with the objective each gives.
OBJECTIVE_WORDS = [("Impression", "Impression"), ("Visit", "Visit"), ("Mess", "Message")]


def objective_exact(name: Column) -> Column:
    """Objective from a campaign name by case-sensitive contains (posted and insight
    loads): Impression, else Visit, else Mess -> Message, else Unknown."""
    expr = F.when(name.contains(OBJECTIVE_WORDS[0][0]), F.lit(OBJECTIVE_WORDS[0][1]))
    for word, objective in OBJECTIVE_WORDS[1:]:
        expr = expr.when(name.contains(word), F.lit(objective))
    return expr.otherwise(F.lit("Unknown"))


def objective_folded(name: Column) -> Column:
    """Objective by the same tests on the lower-cased name (spreadsheet imports)."""
    lowered = F.lower(name)
    expr = F.when(lowered.contains(OBJECTIVE_WORDS[0][0].lower()), F.lit(OBJECTIVE_WORDS[0][1]))
    for word, objective in OBJECTIVE_WORDS[1:]:
        expr = expr.when(lowered.contains(word.lower()), F.lit(objective))
    return expr.otherwise(F.lit("Unknown"))


def is_facebook(name: Column) -> Column:
    return contains_any_ascii_ci(name, ["FB", "Facebook"])


def is_instagram(name: Column) -> Column:
    return contains_any_ascii_ci(name, ["IG", "Instagram"])


def channel(name: Column) -> Column:
    """Facebook, else Instagram, else Other; A-Z case ignored, so 'Night' is Instagram."""
    return F.when(is_facebook(name), F.lit("Facebook")).when(is_instagram(name), F.lit("Instagram")).otherwise(
        F.lit("Other")
    )


def platform(name: Column) -> Column:
    """Instagram when the lower-cased name contains 'ig' or 'instagram', else Facebook."""
    lowered = F.lower(name)
    return F.when(lowered.contains("ig") | lowered.contains("instagram"), F.lit("Instagram")).otherwise(
        F.lit("Facebook")
    )


def region_type(name: Column) -> Column:
    """City when the name contains 'City' (case-sensitive), else Province."""
    return F.when(name.contains("City"), F.lit("City")).otherwise(F.lit("Province"))


def goal_filter(name: Column, objective: Column, goal: str) -> Column:
    """Segment test of the ranking reports: the stored objective equals ``goal`` or
    the campaign name contains the goal word (A-Z case ignored)."""
    word = {"Message": "Mess", "Impression": "Impression", "Visit": "Visit"}[goal]
    return F.coalesce(objective == goal, F.lit(False)) | contains_any_ascii_ci(name, [word])


MAX_PRODUCT_RULES = 10_000


def product_rules_list(rules: DataFrame) -> list[tuple[int, str, str]]:
    """Read the ordered keyword rules. The rule table is a fixed configuration lookup,
    so it is read to the driver to generate one expression; its size is checked."""
    rows = (
        rules.select("rule_order", "product_line", "keyword")
        .where(F.col("keyword").isNotNull() & F.col("product_line").isNotNull())
        .orderBy("rule_order")
        .limit(MAX_PRODUCT_RULES + 1)
        .collect()
    )
    if len(rows) > MAX_PRODUCT_RULES:
        raise ValueError(f"more than {MAX_PRODUCT_RULES} product rules")
    return [(r["rule_order"], r["product_line"], r["keyword"]) for r in rows]


def product_line(ad_name: Column, rules: list[tuple[int, str, str]], default: str = MIX_PRODUCT) -> Column:
    """Product line of the first rule (by rule order) whose keyword occurs in the
    upper-cased ad name; ``default`` when none does. Upper-casing is full Unicode and
    unnormalized, so decomposed accents do not match composed keywords."""
    upper = F.upper(ad_name)
    expr = None
    for _, line, keyword in rules:
        cond = upper.contains(keyword)
        expr = F.when(cond, F.lit(line)) if expr is None else expr.when(cond, F.lit(line))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
