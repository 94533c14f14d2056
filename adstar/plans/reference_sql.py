"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tests run these statements in DuckDB over the same Parquet tables, registered as
views under their table names, and compare the answers with the Spark jobs. They are
written independently of the Spark code: row-wise SQL with list lambdas instead of
DataFrame operators. ``$START`` and ``$END`` stand for a report period; use
:func:`render` to fill them in.
"""

from __future__ import annotations

import datetime as _dt


def _num(expr: str) -> str:
    """Insights number: drop ',' and read a decimal; null or junk is 0."""
    return f"coalesce(TRY_CAST(replace({expr}, ',', '') AS DECIMAL(28,8)), 0)"


def _feed_date(expr: str) -> str:
    """yyyy-M-d, else d/M/yyyy, else M/d/yyyy (four-digit year, real dates)."""
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN TRY_CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({expr}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN TRY_CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({expr}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN TRY_CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END)"
    )


_FIELD_BY_NAME = (
    "CASE c WHEN 'date_start' THEN date_start WHEN 'date' THEN date WHEN 'campaign_name' THEN campaign_name "
    "WHEN 'adset_name' THEN adset_name WHEN 'ad_name' THEN ad_name WHEN 'ad_id' THEN ad_id WHEN 'age' THEN age "
    "WHEN 'gender' THEN gender WHEN 'region' THEN region WHEN 'spend' THEN spend WHEN 'impressions' THEN impressions "
    "WHEN 'reach' THEN reach WHEN 'frequency' THEN frequency WHEN 'clicks' THEN clicks WHEN 'ctr' THEN ctr "
    "WHEN 'cpm' THEN cpm WHEN 'cpc' THEN cpc WHEN 'inline_link_clicks' THEN inline_link_clicks END"
)

_ALIASES = (
    "CASE akey "
    "WHEN 'offsite_conversion.fb_pixel_purchase' THEN ['purchase', 'onsite_web_purchase', 'onsite_web_app_purchase', "
    "'web_in_store_purchase', 'web_app_in_store_purchase', 'omni_purchase'] "
    "WHEN 'link_click' THEN ['inline_link_clicks'] "
    "WHEN 'landing_page_view' THEN ['omni_landing_page_view'] "
    "WHEN 'lead' THEN ['leads', 'onsite_conversion.lead_grouped'] "
    "WHEN 'post_engagement' THEN ['page_engagement'] "
    "ELSE [] END"
)

# Performance feed: one row per cost entry of each distinct ad-level record with spend.
PERFORMANCE_FEED = f"""
WITH rec AS (
  SELECT * FROM insight_records WHERE breakdown = 'none'
  QUALIFY row_number() OVER (PARTITION BY page_id, record_pos ORDER BY landed_at) = 1
), pos AS (
  SELECT *, unnest(CASE WHEN len(coalesce(cost_per_result, [])) > 0
                        THEN range(len(cost_per_result)) ELSE [NULL] END) AS entry_pos
  FROM rec WHERE {_num('spend')} > 0
), ent AS (
  SELECT *, cost_per_result[entry_pos + 1] AS entry FROM pos
), ind AS (
  SELECT *, coalesce(entry.indicator,
                     CASE WHEN entry.action_type <> '' THEN 'actions:' || entry.action_type END) AS ind0
  FROM ent
), keyed AS (
  SELECT *, nullif(ind0, '') AS ind,
    nullif(CASE WHEN starts_with(ind0, 'actions:') THEN substr(ind0, 9)
                WHEN ind0 <> '' AND NOT contains(ind0, ':') THEN ind0 END, '') AS akey,
    coalesce(
      CASE WHEN list_filter(entry."values", lambda v: v.value IS NOT NULL
                 AND coalesce(list_contains(v.attribution_windows, 'default'), false))[1] IS NOT NULL
           THEN {_num("list_filter(entry.\"values\", lambda v: v.value IS NOT NULL AND coalesce(list_contains(v.attribution_windows, 'default'), false))[1].value")} END,
      list_max(list_transform(list_filter(entry."values", lambda v: v.value IS NOT NULL), lambda v: {_num('v.value')})),
      CASE WHEN entry.value IS NOT NULL THEN {_num('entry.value')} END) AS cost
  FROM ind
), found AS (
  SELECT *,
    CASE WHEN ind IS NOT NULL AND akey IS NOT NULL THEN
      list_filter(list_transform(list_concat([akey], {_ALIASES}), lambda c:
        CASE WHEN len(list_filter(coalesce(actions, []), lambda a: a.action_type = c)) > 0
             THEN list_filter(actions, lambda a: a.action_type = c)[-1].value
             ELSE {_FIELD_BY_NAME} END), lambda x: x IS NOT NULL)[1]
    END AS hit
  FROM keyed
)
SELECT page_id, record_pos, CAST(entry_pos AS INTEGER) AS entry_pos,
  coalesce(nullif(date_start, ''), nullif(date, ''), '') AS date,
  coalesce(campaign_name, '') AS campaign, coalesce(adset_name, '') AS ad_set, coalesce(ad_name, '') AS ad,
  ind AS indicator, akey AS action_key,
  CAST(round({_num('spend')}, 2) AS DECIMAL(18,4)) AS amount_spent,
  CAST(CASE WHEN (hit IS NULL OR {_num('hit')} = 0) AND cost > 0 THEN round({_num('spend')} / cost, 0)
            WHEN hit IS NULL THEN 0 ELSE trunc({_num('hit')}) END AS BIGINT) AS results,
  CAST(round(cost, 2) AS DECIMAL(18,4)) AS cost_per_result,
  CAST(trunc({_num('impressions')}) AS BIGINT) AS impressions
FROM found
"""

# Performance facts: the feed without rejected rows, labels '' -> null, cost null -> 0.
PERFORMANCE_FACTS = f"""
SELECT page_id, record_pos, entry_pos, {_feed_date('date')} AS full_date, campaign AS campaign_name,
  nullif(ad_set, '') AS adset_name, nullif(ad, '') AS ad_name, indicator, action_key, amount_spent, results,
  coalesce(cost_per_result, 0) AS cost_per_result, impressions
FROM ({PERFORMANCE_FEED}) feed
WHERE {_feed_date('date')} IS NOT NULL AND campaign <> ''
"""

_OBJECTIVE = (
    "CASE WHEN k.campaign_name IS NOT NULL THEN k.objective "
    "WHEN contains(f.campaign_name, 'Impression') THEN 'Impression' WHEN contains(f.campaign_name, 'Visit') THEN 'Visit' "
    "WHEN contains(f.campaign_name, 'Mess') THEN 'Message' ELSE 'Unknown' END"
)

# Top campaigns by spend over a period, ties by name, with objective and ratios.
TOP_CAMPAIGNS = f"""
WITH f AS (
  SELECT campaign_name, CAST(sum(amount_spent) AS DOUBLE) AS total_spend,
    CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(results) AS BIGINT) AS total_results
  FROM ({PERFORMANCE_FACTS}) x WHERE full_date BETWEEN $START AND $END GROUP BY campaign_name
)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, f.campaign_name) AS INTEGER) AS rank,
  f.campaign_name, {_OBJECTIVE} AS objective, total_spend, total_impressions, total_results,
  CASE WHEN total_results <> 0 THEN total_spend / total_results END AS cpr,
  CASE WHEN total_impressions <> 0 THEN total_spend * 1000 / total_impressions END AS cpm
FROM f LEFT JOIN known_campaigns k ON k.campaign_name = f.campaign_name
ORDER BY total_spend DESC, f.campaign_name LIMIT 5
"""

# Daily spend and impressions over a period.
DAILY_TREND = f"""
SELECT full_date, CAST(sum(amount_spent) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions
FROM ({PERFORMANCE_FACTS}) x WHERE full_date BETWEEN $START AND $END GROUP BY full_date ORDER BY full_date
"""

# Totals per channel over a period (A-Z case folded contains, Facebook first).
BREAKDOWN_BY_CHANNEL = f"""
WITH f AS (
  SELECT CASE WHEN contains(lower(campaign_name), 'fb') OR contains(lower(campaign_name), 'facebook') THEN 'Facebook'
              WHEN contains(lower(campaign_name), 'ig') OR contains(lower(campaign_name), 'instagram') THEN 'Instagram'
              ELSE 'Other' END AS channel, amount_spent, impressions, results
  FROM ({PERFORMANCE_FACTS}) x WHERE full_date BETWEEN $START AND $END
)
SELECT channel, CAST(sum(amount_spent) AS DOUBLE) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions,
  CAST(sum(results) AS BIGINT) AS total_results,
  CASE WHEN sum(results) <> 0 THEN CAST(sum(amount_spent) AS DOUBLE) / sum(results) END AS cpr,
  CASE WHEN sum(impressions) <> 0 THEN CAST(sum(amount_spent) AS DOUBLE) * 1000 / sum(impressions) END AS cpm
FROM f GROUP BY channel ORDER BY total_spend DESC
"""



def render(
    sql: str, start: _dt.date | str | None = None, end: _dt.date | str | None = None, trailing: bool | None = True
) -> str:
    """Fill in a period. Without bounds: the trailing 31 days when ``trailing``, else
    all time."""
    if start is not None and end is not None:
        lo, hi = f"DATE '{start}'", f"DATE '{end}'"
    elif trailing:
        lo, hi = "CAST(current_date - INTERVAL 30 DAY AS DATE)", "current_date"
    else:
        lo, hi = "DATE '0001-01-01'", "DATE '9999-12-31'"
    return sql.replace("$START", lo).replace("$END", hi)



def _fold(expr: str) -> str:
    """Lower-case A-Z only."""
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _has(expr: str, *words: str) -> str:
    """Contains any of ``words``, ignoring the case of A-Z only."""
    return "(" + " OR ".join(f"contains({_fold(expr)}, '{w.lower()}')" for w in words) + ")"


def _round2(expr: str) -> str:
    """Half-up rounding to cents of a double, through its decimal expansion."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _distinct_records(where: str) -> str:
    return (f"SELECT * FROM insight_records WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY page_id, record_pos ORDER BY landed_at) = 1")


_CHANNEL = (f"CASE WHEN {_has('campaign_name', 'FB', 'Facebook')} THEN 'Facebook' "
            f"WHEN {_has('campaign_name', 'IG', 'Instagram')} THEN 'Instagram' ELSE 'Other' END")


def _breakdown_feed(breakdown: str, labels: list[str]) -> str:
    first = "cost_per_result[1].indicator"
    label_cols = ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in labels)
    return f"""
SELECT page_id, record_pos, coalesce(date_start, '') AS date, coalesce(campaign_name, '') AS campaign,
  CASE WHEN coalesce({first}, '') = '' THEN 'Unknown' WHEN starts_with({first}, 'actions:') THEN substr({first}, 9)
       ELSE {first} END AS action_key,
  {label_cols},
  CAST(round({_num('spend')}, 2) AS DECIMAL(18,4)) AS spend, CAST(trunc({_num('impressions')}) AS BIGINT) AS impressions
FROM ({_distinct_records(f"breakdown = '{breakdown}'")}) r WHERE {_num('spend')} > 0
"""


# Age-and-gender feed: one row per distinct record with spend.
DEMOGRAPHICS_FEED = _breakdown_feed("age_gender", ["age", "gender"])

# Ad-level region feed: one row per distinct record with spend.
REGION_AD_FEED = _breakdown_feed("region", ["region"])

_REGION_GROUPS = f"""
SELECT page_id, coalesce(date_start, '') AS date, coalesce(campaign_name, 'Unknown') AS campaign,
  coalesce(region, 'Unknown') AS region, {_num('spend')} AS spend, {_num('impressions')} AS impressions
FROM ({_distinct_records("breakdown = 'region'")}) r WHERE {_num('spend')} > 0
"""

# Region feed summed to date, campaign and region over all landed pages.
REGION_ROLLUP_FEED = f"""
SELECT date, campaign, region, CAST(round(sum(spend), 2) AS DECIMAL(18,4)) AS spend,
  CAST(trunc(sum(impressions)) AS BIGINT) AS impressions
FROM ({_REGION_GROUPS}) g GROUP BY date, campaign, region ORDER BY date, campaign, region
"""

# Largest value per record and action type, floored at 0.
ACTION_MAX_BY_TYPE = f"""
WITH a AS (SELECT page_id, record_pos, unnest(actions) AS a FROM ({_distinct_records('true')}) r)
SELECT page_id, record_pos, a.action_type AS action_type, CAST(max(greatest({_num('a.value')}, 0)) AS DOUBLE) AS value
FROM a WHERE a.action_type IS NOT NULL AND a.action_type <> '' GROUP BY page_id, record_pos, a.action_type
"""

_OBJECTIVE_OF_NAME = ("CASE WHEN contains({n}, 'Impression') THEN 'Impression' WHEN contains({n}, 'Visit') THEN 'Visit' "
                      "WHEN contains({n}, 'Mess') THEN 'Message' ELSE 'Unknown' END")
_PLATFORM_OF_NAME = "CASE WHEN contains(lower({n}), 'ig') OR contains(lower({n}), 'instagram') THEN 'Instagram' ELSE 'Facebook' END"

# Every campaign name classified by objective (both rules), channel and platform.
CAMPAIGN_CLASSIFICATION = f"""
SELECT campaign_name, {_OBJECTIVE_OF_NAME.format(n='campaign_name')} AS objective_api,
  CASE WHEN contains(lower(campaign_name), 'impression') THEN 'Impression' WHEN contains(lower(campaign_name), 'visit') THEN 'Visit'
       WHEN contains(lower(campaign_name), 'mess') THEN 'Message' ELSE 'Unknown' END AS objective_csv,
  {_CHANNEL} AS channel, {_PLATFORM_OF_NAME.format(n='campaign_name')} AS platform
FROM (SELECT DISTINCT campaign_name FROM insight_records WHERE campaign_name IS NOT NULL) c
"""

# Product line of every named ad: the lowest-order rule whose keyword it contains.
AD_PRODUCT_LINES = """
WITH ads AS (SELECT DISTINCT ad_name FROM insight_records WHERE ad_name IS NOT NULL AND ad_name <> '')
SELECT ads.ad_name, coalesce(arg_min(r.product_line, r.rule_order), 'Mix Product') AS product_line
FROM ads LEFT JOIN product_rules r ON contains(upper(ads.ad_name), r.keyword) GROUP BY ads.ad_name
"""

# Demographic facts of the insight load.
DEMOGRAPHIC_FACTS = f"""
SELECT page_id, record_pos, {_feed_date('date')} AS full_date, campaign AS campaign_name, nullif(action_key, '') AS action_key,
  CASE WHEN age = '' THEN '13-17' ELSE age END AS age_range,
  CASE WHEN gender = '' THEN 'unknown' ELSE lower(gender) END AS gender, spend, impressions
FROM ({DEMOGRAPHICS_FEED}) f WHERE {_feed_date('date')} IS NOT NULL AND campaign <> ''
"""

_REGION_VALID = f"""
SELECT page_id, {_feed_date('date')} AS full_date, campaign AS campaign_name, region AS region_name,
  CAST(round(sum(spend), 2) AS DECIMAL(18,4)) AS spend, CAST(trunc(sum(impressions)) AS BIGINT) AS impressions
FROM ({_REGION_GROUPS}) g
WHERE {_feed_date('date')} IS NOT NULL AND campaign <> '' AND region <> ''
GROUP BY page_id, date, campaign, region
"""

# Region dimension: known regions plus new names of the region load, numbered in name order.
DIM_REGION = f"""
WITH new AS (
  SELECT DISTINCT region_name FROM ({_REGION_VALID}) v
  WHERE region_name NOT IN (SELECT region_name FROM known_regions)
)
SELECT region_id, region_name, region_type FROM known_regions
UNION ALL
SELECT CAST((SELECT max(region_id) FROM known_regions) + row_number() OVER (ORDER BY region_name) AS BIGINT),
  region_name, CASE WHEN contains(region_name, 'City') THEN 'City' ELSE 'Province' END FROM new
"""

# Region facts of the insight load: per landed page, date, campaign and region.
REGION_FACTS = f"""
SELECT v.page_id, v.full_date, v.campaign_name, v.region_name, d.region_id, v.spend, v.impressions
FROM ({_REGION_VALID}) v LEFT JOIN ({DIM_REGION}) d ON d.region_name = v.region_name
"""

_PERF_NEW_IDS = f"""
SELECT campaign_name, CAST((SELECT max(campaign_id) FROM known_campaigns) + row_number() OVER (ORDER BY campaign_name) AS BIGINT) AS campaign_id
FROM (SELECT DISTINCT campaign_name FROM ({PERFORMANCE_FACTS}) f
      WHERE campaign_name NOT IN (SELECT campaign_name FROM known_campaigns)) n
"""

# Performance facts of the insight load with campaign keys (new names numbered after the known ones).
PERFORMANCE_LOAD = f"""
SELECT f.page_id, f.record_pos, f.entry_pos, f.full_date, coalesce(k.campaign_id, n.campaign_id) AS campaign_id,
  f.campaign_name, f.adset_name, f.ad_name, f.indicator, f.action_key, f.amount_spent, f.results, f.cost_per_result, f.impressions
FROM ({PERFORMANCE_FACTS}) f LEFT JOIN known_campaigns k ON k.campaign_name = f.campaign_name
LEFT JOIN ({_PERF_NEW_IDS}) n ON n.campaign_name = f.campaign_name
"""

_ALL_DATES = f"""
SELECT full_date FROM ({PERFORMANCE_FACTS}) a UNION SELECT full_date FROM ({DEMOGRAPHIC_FACTS}) b
UNION SELECT full_date FROM ({_REGION_VALID}) c
"""

# Sparse date dimension over the dates of the three insight loads.
DIM_DATE = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
  CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT full_date AS d FROM ({_ALL_DATES}) x) y
"""


def _seeded_dim(id_col: str, name_col: str, seeds: list[str]) -> str:
    values = ", ".join(f"({i + 1}, '{v}')" for i, v in enumerate(seeds))
    return f"""
WITH seeds({id_col}, {name_col}) AS (VALUES {values}),
new AS (SELECT DISTINCT {name_col} FROM ({DEMOGRAPHIC_FACTS}) f WHERE {name_col} NOT IN (SELECT {name_col} FROM seeds))
SELECT CAST({id_col} AS BIGINT) AS {id_col}, {name_col} FROM seeds
UNION ALL SELECT CAST({len(seeds)} + row_number() OVER (ORDER BY {name_col}) AS BIGINT), {name_col} FROM new
"""


# Age dimension: seven seeded bands plus new labels of the demographics load.
DIM_AGE_GROUP = _seeded_dim("age_id", "age_range", ["13-17", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"])

# Gender dimension: three seeded values plus new labels of the demographics load.
DIM_GENDER = _seeded_dim("gender_id", "gender", ["female", "male", "unknown"])


def _ratio(num: str, den: str, scale: str = "") -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE){scale} / {den} END"


_PERF_IN_PERIOD = f"SELECT * FROM ({PERFORMANCE_FACTS}) f WHERE full_date BETWEEN $START AND $END"
_DEMO_IN_PERIOD = f"SELECT * FROM ({DEMOGRAPHIC_FACTS}) f WHERE full_date BETWEEN $START AND $END"
_REGION_IN_PERIOD = f"SELECT * FROM ({REGION_FACTS}) f WHERE full_date BETWEEN $START AND $END"

# A campaign's objective and platform: the stored ones when known, else from its name.
_ATTRS = f"""
SELECT n.campaign_name,
  CASE WHEN k.campaign_name IS NOT NULL THEN k.objective ELSE {_OBJECTIVE_OF_NAME.format(n='n.campaign_name')} END AS objective,
  CASE WHEN k.campaign_name IS NOT NULL THEN k.platform ELSE {_PLATFORM_OF_NAME.format(n='n.campaign_name')} END AS platform
FROM (SELECT DISTINCT campaign_name FROM ({PERFORMANCE_FACTS}) f) n LEFT JOIN known_campaigns k ON k.campaign_name = n.campaign_name
"""


def _demo_report(keys: str, order: bool) -> str:
    return (f"SELECT {keys}, CAST(sum(spend) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions "
            f"FROM ({_DEMO_IN_PERIOD}) f GROUP BY {keys}" + (f" ORDER BY {keys}" if order else ""))


# Spend and impressions by age label / gender / both (default: all dates).
DEMOGRAPHICS_BY_AGE = _demo_report("age_range", True)
DEMOGRAPHICS_BY_GENDER = _demo_report("gender", False)
DEMOGRAPHICS_BY_AGE_GENDER = _demo_report("age_range, gender", True)

# Each campaign's demographic spend split with its share of the campaign's total.
DEMOGRAPHIC_SHARE_BY_CAMPAIGN = f"""
WITH g AS (SELECT campaign_name, age_range, gender, sum(spend) AS s, sum(impressions) AS i
           FROM ({_DEMO_IN_PERIOD}) f GROUP BY campaign_name, age_range, gender),
t AS (SELECT campaign_name, sum(CAST(s AS DOUBLE)) AS total FROM g GROUP BY campaign_name)
SELECT g.campaign_name, age_range, gender, CAST(s AS DOUBLE) AS spend, CAST(i AS BIGINT) AS impressions,
  CASE WHEN total <> 0 THEN {_round2('CAST(s AS DOUBLE) * 100.0 / total')} END AS spend_pct
FROM g JOIN t ON t.campaign_name = g.campaign_name
"""

# Spend by age and gender with the share of all demographic spend.
DEMOGRAPHICS_SUMMARY_VIEW = f"""
WITH g AS (SELECT age_range, gender, sum(spend) AS s, sum(impressions) AS i FROM ({DEMOGRAPHIC_FACTS}) f GROUP BY age_range, gender),
t AS (SELECT sum(s) AS total FROM g)
SELECT age_range, gender, CAST(s AS DOUBLE) AS total_spend, CAST(i AS BIGINT) AS total_impressions,
  CASE WHEN total <> 0 THEN {_round2('CAST(s AS DOUBLE) * 100.0 / CAST(total AS DOUBLE)')} END AS spend_pct
FROM g, t ORDER BY age_range, gender
"""

# Spend by region with the share of all region spend.
REGION_SUMMARY_VIEW = f"""
WITH g AS (SELECT region_name, sum(spend) AS s, sum(impressions) AS i FROM ({REGION_FACTS}) f GROUP BY region_name),
t AS (SELECT sum(s) AS total FROM g)
SELECT region_name, CAST(s AS DOUBLE) AS total_spend, CAST(i AS BIGINT) AS total_impressions,
  CASE WHEN total <> 0 THEN {_round2('CAST(s AS DOUBLE) * 100.0 / CAST(total AS DOUBLE)')} END AS spend_pct
FROM g, t ORDER BY total_spend DESC, region_name
"""

# Top regions by spend (limit 10).
TOP_REGIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, region_name) AS INTEGER) AS rank, region_name, spend
FROM (SELECT region_name, CAST(sum(spend) AS DOUBLE) AS spend FROM ({_REGION_IN_PERIOD}) f GROUP BY region_name) g
ORDER BY spend DESC, region_name LIMIT 10
"""

# Spend, impressions, region count and share per region type.
REGION_TYPE_BREAKDOWN = f"""
WITH r AS (SELECT region_name, sum(spend) AS s, sum(impressions) AS i FROM ({_REGION_IN_PERIOD}) f GROUP BY region_name),
g AS (SELECT coalesce(k.region_type, CASE WHEN contains(r.region_name, 'City') THEN 'City' ELSE 'Province' END) AS region_type,
        sum(s) AS s, sum(i) AS i, count(*) AS n
      FROM r LEFT JOIN known_regions k ON k.region_name = r.region_name GROUP BY 1),
t AS (SELECT sum(s) AS total FROM g)
SELECT region_type, CAST(s AS DOUBLE) AS spend, CAST(i AS BIGINT) AS impressions, CAST(n AS BIGINT) AS regions,
  CASE WHEN total <> 0 THEN {_round2('CAST(s AS DOUBLE) * 100.0 / CAST(total AS DOUBLE)')} END AS spend_pct
FROM g, t
"""

# Totals and ratios per ISO week.
WEEKLY_TREND = f"""
SELECT CAST(isoyear(full_date) AS INTEGER) AS iso_year, CAST(weekofyear(full_date) AS INTEGER) AS iso_week,
  CAST(full_date - CAST(isodow(full_date) - 1 AS INTEGER) AS DATE) AS week_start,
  CAST(sum(amount_spent) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(results) AS BIGINT) AS results,
  {_ratio('sum(amount_spent)', 'sum(results)')} AS cpr, {_ratio('sum(amount_spent)', 'sum(impressions)', ' * 1000')} AS cpm
FROM ({_PERF_IN_PERIOD}) f GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def _by_attr(attr: str, names: tuple[str, str, str], ratios: tuple[bool, bool], order: str = "") -> str:
    spend, imps, res = names
    cols = [f"CAST(sum(amount_spent) AS DOUBLE) AS {spend}", f"CAST(sum(impressions) AS BIGINT) AS {imps}",
            f"CAST(sum(results) AS BIGINT) AS {res}"]
    if ratios[0]:
        cols.append(f"{_ratio('sum(amount_spent)', 'sum(results)')} AS cpr")
    if ratios[1]:
        cols.append(f"{_ratio('sum(amount_spent)', 'sum(impressions)', ' * 1000')} AS cpm")
    return (f"SELECT a.{attr}, {', '.join(cols)} FROM ({_PERF_IN_PERIOD}) f "
            f"JOIN ({_ATTRS}) a ON a.campaign_name = f.campaign_name GROUP BY a.{attr} {order}")


# Spend, impressions, results, cpr and cpm per objective / platform (default: all dates).
OBJECTIVE_SUMMARY = _by_attr("objective", ("spend", "impressions", "results"), (True, True))
PLATFORM_SUMMARY = _by_attr("platform", ("spend", "impressions", "results"), (True, False))

# Totals per objective over a period, spend descending.
BREAKDOWN_BY_OBJECTIVE = _by_attr(
    "objective", ("total_spend", "total_impressions", "total_results"), (True, True), "ORDER BY total_spend DESC, objective"
)

# Per campaign totals with objective and channel, spend descending.
BREAKDOWN_BY_CAMPAIGN = f"""
SELECT f.campaign_name, a.objective, {_CHANNEL.replace('campaign_name', 'f.campaign_name')} AS channel,
  CAST(sum(amount_spent) AS DOUBLE) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions,
  CAST(sum(results) AS BIGINT) AS total_results,
  {_ratio('sum(amount_spent)', 'sum(results)')} AS cpr, {_ratio('sum(amount_spent)', 'sum(impressions)', ' * 1000')} AS cpm
FROM ({_PERF_IN_PERIOD}) f JOIN ({_ATTRS}) a ON a.campaign_name = f.campaign_name
GROUP BY f.campaign_name, a.objective ORDER BY total_spend DESC, f.campaign_name
"""

# Totals for every channel and objective pair.
CHANNEL_OBJECTIVE_GRID = f"""
SELECT {_CHANNEL.replace('campaign_name', 'f.campaign_name')} AS channel, a.objective,
  CAST(sum(amount_spent) AS DOUBLE) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions,
  CAST(sum(results) AS BIGINT) AS total_results,
  {_ratio('sum(amount_spent)', 'sum(results)')} AS cpr, {_ratio('sum(amount_spent)', 'sum(impressions)', ' * 1000')} AS cpm
FROM ({_PERF_IN_PERIOD}) f JOIN ({_ATTRS}) a ON a.campaign_name = f.campaign_name GROUP BY 1, 2 ORDER BY 1, 2
"""

# Daily campaign spend of the three fact tables side by side.
FACT_SPEND_RECONCILIATION = f"""
WITH u AS (
  SELECT full_date, campaign_name, amount_spent AS p, NULL AS d, NULL AS r FROM ({PERFORMANCE_FACTS}) a
  WHERE coalesce(entry_pos, 0) = 0
  UNION ALL SELECT full_date, campaign_name, NULL, spend, NULL FROM ({DEMOGRAPHIC_FACTS}) b
  UNION ALL SELECT full_date, campaign_name, NULL, NULL, spend FROM ({REGION_FACTS}) c
), g AS (
  SELECT full_date, campaign_name, CAST(coalesce(sum(p), 0) AS DOUBLE) AS perf_spend,
    CAST(coalesce(sum(d), 0) AS DOUBLE) AS demo_spend, CAST(coalesce(sum(r), 0) AS DOUBLE) AS region_spend
  FROM u GROUP BY full_date, campaign_name
)
SELECT *, greatest(perf_spend, demo_spend, region_spend) - least(perf_spend, demo_spend, region_spend) AS max_gap FROM g
"""

_DAILY_SUMMARY = f"""
SELECT full_date, sum(amount_spent) AS s, sum(impressions) AS i, sum(results) AS r FROM ({PERFORMANCE_FACTS}) f GROUP BY full_date
"""

# Every known date with zero-filled daily figures, newest first.
DAILY_OVERVIEW_VIEW = f"""
SELECT d.full_date, strftime(d.full_date, '%A') AS day_name, CAST(coalesce(s, 0) AS DOUBLE) AS spend,
  CAST(coalesce(i, 0) AS BIGINT) AS impressions, CAST(coalesce(r, 0) AS BIGINT) AS results,
  coalesce({_ratio('s', 'i', ' * 1000')}, 0) AS cpm, coalesce({_ratio('s', 'r')}, 0) AS cpr
FROM (SELECT DISTINCT full_date FROM ({_ALL_DATES}) x) d LEFT JOIN ({_DAILY_SUMMARY}) s ON s.full_date = d.full_date
ORDER BY d.full_date DESC
"""

_ALL_CAMPAIGN_NAMES = f"""
SELECT campaign_name FROM ({PERFORMANCE_FACTS}) a UNION SELECT campaign_name FROM ({DEMOGRAPHIC_FACTS}) b
UNION SELECT campaign_name FROM ({_REGION_VALID}) c
"""

# Every campaign of the merged dimension with all-time totals and rounded ratios.
CAMPAIGN_PERFORMANCE_VIEW = f"""
WITH dim AS (
  SELECT campaign_name, objective FROM known_campaigns
  UNION ALL SELECT campaign_name, {_OBJECTIVE_OF_NAME.format(n='campaign_name')} FROM ({_ALL_CAMPAIGN_NAMES}) n
  WHERE campaign_name NOT IN (SELECT campaign_name FROM known_campaigns)
), t AS (
  SELECT campaign_name, sum(amount_spent) AS s, sum(impressions) AS i, sum(results) AS r FROM ({PERFORMANCE_FACTS}) f
  GROUP BY campaign_name
)
SELECT dim.campaign_name, dim.objective, CAST(s AS DOUBLE) AS total_spend, CAST(i AS BIGINT) AS total_impressions,
  CAST(r AS BIGINT) AS total_results,
  CASE WHEN r > 0 THEN {_round2('CAST(s AS DOUBLE) / CAST(r AS DOUBLE)')} ELSE 0 END AS avg_cpr,
  CASE WHEN i > 0 THEN {_round2('CAST(s AS DOUBLE) * 1000 / CAST(i AS DOUBLE)')} ELSE 0 END AS cpm
FROM dim LEFT JOIN t ON t.campaign_name = dim.campaign_name
"""


def _segment(goal: str, channel: str | None) -> str:
    word = {"Message": "Mess", "Impression": "Impression", "Visit": "Visit"}[goal]
    cond = f"(coalesce(a.objective = '{goal}', false) OR {_has('f.campaign_name', word)})"
    if channel == "Facebook":
        cond += f" AND {_has('f.campaign_name', 'FB', 'Facebook')}"
    elif channel == "Instagram":
        cond += f" AND {_has('f.campaign_name', 'IG', 'Instagram')}"
    return (f"SELECT f.* FROM ({_PERF_IN_PERIOD}) f JOIN ({_ATTRS}) a ON a.campaign_name = f.campaign_name "
            f"WHERE f.ad_name IS NOT NULL AND f.ad_name <> '' AND {cond}")


def _top_ads(goal: str, channel: str | None) -> str:
    measure = "impressions" if goal == "Impression" else "results"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total_{measure} DESC, ad_name) AS INTEGER) AS rank, ad_name, campaign_name,
  total_{measure}, total_spend
FROM (SELECT ad_name, min(campaign_name) AS campaign_name, CAST(sum({measure}) AS BIGINT) AS total_{measure},
        CAST(sum(amount_spent) AS DOUBLE) AS total_spend FROM ({_segment(goal, channel)}) s GROUP BY ad_name) g
ORDER BY total_{measure} DESC, ad_name LIMIT 3
"""


TOP_ADS_MESSAGES_FB = _top_ads("Message", "Facebook")
TOP_ADS_MESSAGES_IG = _top_ads("Message", "Instagram")
TOP_ADS_IMPRESSIONS = _top_ads("Impression", None)
TOP_ADS_VISITS = _top_ads("Visit", None)

_LINE = ("coalesce((SELECT arg_min(r.product_line, r.rule_order) FROM product_rules r "
         "WHERE contains(upper(s.ad_name), r.keyword)), 'Mix Product')")


def _top_products(goal: str) -> str:
    measure = "impressions" if goal == "Impression" else "results"
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_line) AS INTEGER) AS rank, product_line, total, spend
FROM (SELECT {_LINE} AS product_line, CAST(sum({measure}) AS BIGINT) AS total, CAST(sum(amount_spent) AS DOUBLE) AS spend
      FROM ({_segment(goal, None)}) s GROUP BY 1) g
ORDER BY total DESC, product_line LIMIT 5
"""


TOP_PRODUCTS_MESSAGES = _top_products("Message")
TOP_PRODUCTS_IMPRESSIONS = _top_products("Impression")
TOP_PRODUCTS_VISITS = _top_products("Visit")


def _product_daily(channel: str) -> str:
    return f"""
WITH d AS (SELECT {_LINE} AS product_line, full_date, sum(results) AS results FROM ({_segment('Message', channel)}) s GROUP BY 1, 2),
top AS (SELECT product_line, CAST(row_number() OVER (ORDER BY sum(results) DESC, product_line) AS INTEGER) AS rank
        FROM d GROUP BY product_line ORDER BY sum(results) DESC, product_line LIMIT 5),
axis AS (SELECT DISTINCT full_date FROM d WHERE product_line IN (SELECT product_line FROM top))
SELECT top.product_line, top.rank, axis.full_date, CAST(coalesce(d.results, 0) AS BIGINT) AS results
FROM top CROSS JOIN axis LEFT JOIN d ON d.product_line = top.product_line AND d.full_date = axis.full_date
ORDER BY top.rank, axis.full_date
"""


PRODUCT_DAILY_FB = _product_daily("Facebook")
PRODUCT_DAILY_IG = _product_daily("Instagram")

# Daily spend of the period and of the period before it.
DAILY_TREND_COMPARE = f"""
SELECT CASE WHEN full_date BETWEEN $START AND $END THEN 'current' ELSE 'previous' END AS period, full_date,
  CAST(sum(amount_spent) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions
FROM ({PERFORMANCE_FACTS}) f
WHERE full_date BETWEEN $START - CAST(($END - $START) + 1 AS INTEGER) AND $END
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Per campaign spend and results of the period and of the period before it.
CAMPAIGN_PERIOD_GROWTH = f"""
WITH g AS (
  SELECT campaign_name,
    CAST(coalesce(sum(amount_spent) FILTER (WHERE full_date BETWEEN $START AND $END), 0) AS DOUBLE) AS spend,
    CAST(coalesce(sum(amount_spent) FILTER (WHERE full_date < $START), 0) AS DOUBLE) AS prev_spend,
    CAST(coalesce(sum(results) FILTER (WHERE full_date BETWEEN $START AND $END), 0) AS BIGINT) AS results,
    CAST(coalesce(sum(results) FILTER (WHERE full_date < $START), 0) AS BIGINT) AS prev_results
  FROM ({PERFORMANCE_FACTS}) f WHERE full_date BETWEEN $START - CAST(($END - $START) + 1 AS INTEGER) AND $END GROUP BY campaign_name
)
SELECT campaign_name, spend, prev_spend,
  CASE WHEN prev_spend = 0 THEN 100.0 ELSE (spend - prev_spend) / prev_spend * 100 END AS growth_spend,
  results, prev_results,
  CASE WHEN prev_results = 0 THEN 100.0 ELSE (CAST(results AS DOUBLE) - prev_results) / prev_results * 100 END AS growth_results
FROM g
"""

# Headline KPIs of the period with growth against the period before it.
KPI_OVERVIEW = f"""
WITH p AS (
  SELECT
    CAST(coalesce(sum(amount_spent) FILTER (WHERE full_date BETWEEN $START AND $END), 0) AS DOUBLE) AS cs,
    CAST(coalesce(sum(impressions) FILTER (WHERE full_date BETWEEN $START AND $END), 0) AS BIGINT) AS ci,
    CAST(coalesce(sum(results) FILTER (WHERE full_date BETWEEN $START AND $END), 0) AS BIGINT) AS cr,
    CAST(coalesce(sum(amount_spent) FILTER (WHERE full_date < $START), 0) AS DOUBLE) AS ps,
    CAST(coalesce(sum(impressions) FILTER (WHERE full_date < $START), 0) AS BIGINT) AS pi,
    CAST(coalesce(sum(results) FILTER (WHERE full_date < $START), 0) AS BIGINT) AS pr
  FROM ({PERFORMANCE_FACTS}) f WHERE full_date BETWEEN $START - CAST(($END - $START) + 1 AS INTEGER) AND $END
), m AS (
  SELECT *, CASE WHEN ci <> 0 THEN cs * 1000 / ci ELSE 0 END AS ccpm, CASE WHEN pi <> 0 THEN ps * 1000 / pi ELSE 0 END AS pcpm
  FROM p
)
SELECT cs AS total_spend, ci AS total_impressions, cr AS total_results, ccpm AS avg_cpm,
  CASE WHEN cr <> 0 THEN cs / cr ELSE 0 END AS avg_cpr,
  CASE WHEN ps = 0 THEN 100.0 ELSE (cs - ps) / ps * 100 END AS growth_spend,
  CASE WHEN pi = 0 THEN 100.0 ELSE (CAST(ci AS DOUBLE) - pi) / pi * 100 END AS growth_impressions,
  CASE WHEN pr = 0 THEN 100.0 ELSE (CAST(cr AS DOUBLE) - pr) / pr * 100 END AS growth_results,
  CASE WHEN pcpm = 0 THEN 100.0 ELSE (ccpm - pcpm) / pcpm * 100 END AS growth_cpm,
  CAST($START - CAST(($END - $START) + 1 AS INTEGER) AS DATE) AS previous_start, CAST($START - CAST(1 AS INTEGER) AS DATE) AS previous_end
FROM m
"""


# Every posted body judged: JSON array accepted, other JSON 'not_array', else 'malformed'.
FEED_BATCH_VALIDATION = """
SELECT batch_id, feed, coalesce(kind = 'ARRAY', false) AS accepted,
  CASE WHEN kind IS NULL THEN 'malformed' WHEN kind <> 'ARRAY' THEN 'not_array' END AS reason,
  CASE WHEN kind = 'ARRAY' THEN CAST(json_array_length(body) AS INTEGER) END AS row_count
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM feed_batches) b
"""

# Every distinct record the insight loads refuse, with the first reason.
INSIGHT_QUARANTINE = f"""
SELECT page_id, record_pos, breakdown, reason FROM (
  SELECT page_id, record_pos, breakdown,
    CASE WHEN NOT ({_num('spend')} > 0) THEN 'no_spend'
         WHEN {_feed_date("CASE WHEN breakdown = 'none' THEN coalesce(date_start, date) ELSE date_start END")} IS NULL THEN 'bad_date'
         WHEN campaign_name = '' OR (campaign_name IS NULL AND breakdown <> 'region') THEN 'no_campaign'
         WHEN breakdown = 'region' AND region = '' THEN 'no_region' END AS reason
  FROM ({_distinct_records('true')}) r
) x WHERE reason IS NOT NULL
"""

_ISO_DAY = ("CASE WHEN regexp_full_match(coalesce(date_start, date), '\\d{4}-\\d{2}-\\d{2}') "
            "THEN TRY_CAST(try_strptime(coalesce(date_start, date), '%Y-%m-%d') AS DATE) END")

# Per landed page: records, first and last day, landing time and lag at UTC+7.
LANDING_LAG_REPORT = f"""
SELECT page_id, any_value(breakdown) AS breakdown, CAST(count(*) AS BIGINT) AS records, min(day) AS first_day,
  max(day) AS last_day, max(landed_at) AS landed_at,
  CAST(CAST(max(landed_at) AT TIME ZONE 'UTC' + INTERVAL 7 HOUR AS DATE) - max(day) AS INTEGER) AS lag_days
FROM (SELECT page_id, breakdown, landed_at, {_ISO_DAY} AS day FROM ({_distinct_records('true')}) r) x
GROUP BY page_id
"""

# Pages whose set of record identities equals an earlier-landed page's.
RELANDED_PAGES = f"""
WITH r AS ({_distinct_records('true')}),
p AS (
  SELECT page_id, max(landed_at) AS landed_at, sum({_num('spend')}) AS spend,
    list_sort(list(struct_pack(record_pos := record_pos, breakdown := breakdown, date_start := date_start, date := date,
      campaign_name := campaign_name, adset_name := adset_name, ad_name := ad_name, ad_id := ad_id, age := age,
      gender := gender, region := region))) AS ids
  FROM r GROUP BY page_id
),
o AS (SELECT b.page_id, a.page_id AS original_page_id, b.landed_at, a.landed_at AS original_landed_at,
        b.spend - a.spend AS change,
        row_number() OVER (PARTITION BY b.page_id ORDER BY a.landed_at, a.page_id) AS k
      FROM p b JOIN p a ON a.ids = b.ids AND a.landed_at < b.landed_at)
SELECT page_id, original_page_id, landed_at, original_landed_at,
  CAST(floor(epoch_us(landed_at) - epoch_us(original_landed_at)) // 86400000000 AS INTEGER) AS lag_days,
  CAST(change AS DOUBLE) AS spend_change
FROM o WHERE k = 1
"""


def _trim(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^\\s+|\\s+$', '', 'g')"


def _xnum(expr: str) -> str:
    """Export number: trim, drop '.', ',' -> '.', read; blank or junk is 0."""
    return f"coalesce(TRY_CAST(replace(replace({_trim(expr)}, '.', ''), ',', '.') AS DECIMAL(28,8)), 0)"


def _export_rows(table: str) -> str:
    day = _feed_date("coalesce(date, '')")
    return f"SELECT *, {day} AS full_date FROM (SELECT DISTINCT * FROM {table}) r"


def _export_valid(table: str) -> str:
    return f"SELECT * FROM ({_export_rows(table)}) x WHERE full_date IS NOT NULL AND {_trim('campaign')} <> ''"


def _new_ids(names_sql: str, key: str, id_col: str, known: str) -> str:
    return (f"SELECT {key}, CAST((SELECT max({id_col}) FROM {known}) + row_number() OVER (ORDER BY {key}) AS BIGINT) AS {id_col} "
            f"FROM (SELECT DISTINCT {key} FROM ({names_sql}) n WHERE {key} NOT IN (SELECT {key} FROM {known})) m")


_PERF_CSV = f"""
SELECT source_file, line_no, full_date, {_trim('campaign')} AS campaign_name, {_trim('ad_set')} AS adset_name,
  {_trim('ad')} AS ad_name, {_trim('indicator')} AS indicator, {_trim('action_key')} AS action_key,
  CAST({_xnum('amount_spent')} AS DECIMAL(18,4)) AS amount_spent, CAST(trunc({_xnum('results')}) AS BIGINT) AS results,
  CAST({_xnum('cost_per_result')} AS DECIMAL(18,4)) AS cost_per_result, CAST(trunc({_xnum('impressions')}) AS BIGINT) AS impressions
FROM ({_export_valid('perf_csv_rows')}) v
"""

# Spreadsheet performance import: cleaned export rows with campaign keys.
CSV_PERFORMANCE_IMPORT = f"""
SELECT f.source_file, f.line_no, f.full_date, coalesce(k.campaign_id, n.campaign_id) AS campaign_id, f.campaign_name,
  f.adset_name, f.ad_name, f.indicator, f.action_key, f.amount_spent, f.results, f.cost_per_result, f.impressions
FROM ({_PERF_CSV}) f LEFT JOIN known_campaigns k ON k.campaign_name = f.campaign_name
LEFT JOIN ({_new_ids(_PERF_CSV, 'campaign_name', 'campaign_id', 'known_campaigns')}) n ON n.campaign_name = f.campaign_name
"""

# Spreadsheet age-and-gender import.
CSV_DEMOGRAPHICS_IMPORT = f"""
SELECT source_file, line_no, full_date, {_trim('campaign')} AS campaign_name, {_trim('action_key')} AS action_key,
  {_trim('age')} AS age_range, lower({_trim('gender')}) AS gender, CAST({_xnum('spend')} AS DECIMAL(18,4)) AS spend,
  CAST(trunc({_xnum('impressions')}) AS BIGINT) AS impressions
FROM ({_export_valid('demo_csv_rows')}) v
"""

_REGION_CSV = f"""
SELECT source_file, line_no, full_date, {_trim('campaign')} AS campaign_name, {_trim('region')} AS region_name,
  CAST({_xnum('spend')} AS DECIMAL(18,4)) AS spend, CAST(trunc({_xnum('impressions')}) AS BIGINT) AS impressions
FROM ({_export_valid('region_csv_rows')}) v
"""

# Spreadsheet region import with region keys.
CSV_REGIONS_IMPORT = f"""
SELECT f.source_file, f.line_no, f.full_date, f.campaign_name, f.region_name, coalesce(k.region_id, n.region_id) AS region_id,
  f.spend, f.impressions
FROM ({_REGION_CSV}) f LEFT JOIN known_regions k ON k.region_name = f.region_name
LEFT JOIN ({_new_ids(_REGION_CSV, 'region_name', 'region_id', 'known_regions')}) n ON n.region_name = f.region_name
"""

_ELEMENTS = """
SELECT batch_id, feed, CAST(i AS INTEGER) AS row_pos, json_extract(body, '$[' || i || ']') AS el
FROM (SELECT batch_id, feed, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
      FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM feed_batches) v
      WHERE kind = 'ARRAY') b
"""


def _jtext(key: str) -> str:
    return f"json_extract_string(el, '$.{key}')"


def _jtype(key: str) -> str:
    return f"json_type(el, '$.{key}')"


def _jlabel(key: str) -> str:
    return f"nullif({_jtext(key)}, '')"


def _jmoney(key: str) -> str:
    text = f"regexp_replace(replace({_jtext(key)}, '.', ''), ',', '.')"
    lead = f"regexp_extract({text}, '^\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?)', 1)"
    return (f"CAST(coalesce(CASE WHEN {_jtype(key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST({_jtext(key)} AS DECIMAL(28,8)) "
            f"WHEN {_jtype(key)} = 'VARCHAR' AND {lead} <> '' THEN TRY_CAST({lead} AS DECIMAL(28,8)) END, 0) AS DECIMAL(18,4))")


def _jcount(key: str) -> str:
    lead = f"regexp_extract({_jtext(key)}, '^\\s*([+-]?\\d+)', 1)"
    return (f"CAST(coalesce(CASE WHEN {_jtype(key)} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN trunc(TRY_CAST({_jtext(key)} AS DECIMAL(28,8))) "
            f"WHEN {_jtype(key)} = 'VARCHAR' AND {lead} <> '' THEN TRY_CAST({lead} AS BIGINT) END, 0) AS BIGINT)")


def _posted(feed: str, require_region: bool = False) -> str:
    date = f"CASE WHEN {_jtype('Date')} = 'VARCHAR' THEN {_feed_date(_jtext('Date'))} END"
    reason = (f"CASE WHEN {date} IS NULL THEN 'bad_date' WHEN coalesce({_jtext('Campaign')}, '') = '' THEN 'no_campaign' "
              + (f"WHEN coalesce({_jtext('Region')}, '') = '' THEN 'no_region' " if require_region else "") + "END")
    return f"SELECT *, {date} AS full_date, {reason} AS reason FROM ({_ELEMENTS}) e WHERE feed = '{feed}'"


# Posted performance rows that load, keyed by batch and position.
API_PERFORMANCE_INGEST = f"""
SELECT batch_id, row_pos, full_date, {_jtext('Campaign')} AS campaign_name, {_jlabel('AdSet')} AS adset_name,
  {_jlabel('Ad')} AS ad_name, {_jlabel('Indicator')} AS indicator, {_jlabel('ActionKey')} AS action_key,
  {_jmoney('AmountSpent')} AS amount_spent, {_jcount('Results')} AS results, {_jmoney('CostPerResult')} AS cost_per_result,
  {_jcount('Impressions')} AS impressions
FROM ({_posted('performance')}) p WHERE reason IS NULL
"""

# Posted age-and-gender rows that load, with the defaults for blank labels.
API_DEMOGRAPHICS_INGEST = f"""
SELECT batch_id, row_pos, full_date, {_jtext('Campaign')} AS campaign_name, {_jlabel('ActionKey')} AS action_key,
  coalesce({_jlabel('Age')}, '13-17') AS age_range, coalesce(lower({_jlabel('Gender')}), 'unknown') AS gender,
  {_jmoney('Spend')} AS spend, {_jcount('Impressions')} AS impressions
FROM ({_posted('demographics')}) p WHERE reason IS NULL
"""

_API_REGIONS = f"""
SELECT batch_id, row_pos, full_date, {_jtext('Campaign')} AS campaign_name, {_jtext('Region')} AS region_name,
  {_jmoney('Spend')} AS spend, {_jcount('Impressions')} AS impressions
FROM ({_posted('regions', True)}) p WHERE reason IS NULL
"""

# Posted region rows that load, with region keys.
API_REGIONS_INGEST = f"""
SELECT f.batch_id, f.row_pos, f.full_date, f.campaign_name, f.region_name, coalesce(k.region_id, n.region_id) AS region_id,
  f.spend, f.impressions
FROM ({_API_REGIONS}) f LEFT JOIN known_regions k ON k.region_name = f.region_name
LEFT JOIN ({_new_ids(_API_REGIONS, 'region_name', 'region_id', 'known_regions')}) n ON n.region_name = f.region_name
"""


def _export_rejects(table: str) -> str:
    return (f"SELECT '{table}' AS source_table, source_file, line_no, CAST(NULL AS BIGINT) AS batch_id, "
            f"CAST(NULL AS INTEGER) AS row_pos, CASE WHEN full_date IS NULL THEN 'bad_date' ELSE 'no_campaign' END AS reason "
            f"FROM ({_export_rows(table)}) x WHERE full_date IS NULL OR {_trim('campaign')} = ''")


def _posted_rejects(feed: str, require_region: bool = False) -> str:
    return (f"SELECT 'feed_batches' AS source_table, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS line_no, "
            f"batch_id, row_pos, reason FROM ({_posted(feed, require_region)}) p WHERE reason IS NOT NULL")


# Every row the export and batch loads refuse, with origin and reason.
LOAD_REJECT_QUARANTINE = " UNION ALL ".join(
    [_export_rejects(t) for t in ("perf_csv_rows", "demo_csv_rows", "region_csv_rows")]
    + [_posted_rejects("performance"), _posted_rejects("demographics"), _posted_rejects("regions", True)]
)


# Running daily spend, impressions and contributing pages of the performance facts.
STREAMING_DAILY_SPEND = f"""
SELECT full_date, CAST(sum(amount_spent) AS DOUBLE) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(count(DISTINCT page_id) AS BIGINT) AS pages
FROM ({PERFORMANCE_FACTS}) f GROUP BY full_date
"""

# Region fact rows before and after collapsing day, campaign and region duplicates.
REGION_DEDUPE_REPORT = f"""
SELECT CAST(count(*) AS BIGINT) AS before, CAST(count(DISTINCT (full_date, campaign_name, region_name)) AS BIGINT) AS after,
  CAST(count(*) - count(DISTINCT (full_date, campaign_name, region_name)) AS BIGINT) AS removed
FROM ({REGION_FACTS}) f
"""

def _sheet(feed_sql: str, labels: list[tuple[str, str]]) -> str:
    cols = ", ".join(f'{src} AS "{dst}"' for src, dst in labels)
    return (f"SELECT {cols}, replace(CAST(CAST(spend AS DECIMAL(38,2)) AS VARCHAR), '.', ',') AS \"Spend\", "
            f"CAST(impressions AS VARCHAR) AS \"Impressions\" FROM ({feed_sql}) f")


# The age-and-gender feed as exported text: decimal comma, two places.
DEMOGRAPHICS_SHEET_EXPORT = _sheet(
    DEMOGRAPHICS_FEED, [("date", "Date"), ("campaign", "Campaign"), ("action_key", "ActionKey"), ("age", "Age"), ("gender", "Gender")]
)

# The ad-level region feed as exported text.
REGION_SHEET_EXPORT = _sheet(
    REGION_AD_FEED, [("date", "Date"), ("campaign", "Campaign"), ("action_key", "ActionKey"), ("region", "Region")]
)

# Every action type that a campaign's loaded records report, with its count and cost.
CAMPAIGN_ACTION_COSTS = f"""
WITH s AS (SELECT DISTINCT page_id, record_pos, campaign_name, amount_spent FROM ({_PERF_IN_PERIOD}) f),
c AS (SELECT campaign_name, CAST(sum(amount_spent) AS DECIMAL(28,4)) AS campaign_spend FROM s GROUP BY campaign_name)
SELECT campaign_name, action_type, CAST(count(*) AS BIGINT) AS records, sum(value) AS actions, any_value(campaign_spend) AS campaign_spend,
  {_ratio('any_value(campaign_spend)', 'sum(value)')} AS cost_per_action
FROM ({ACTION_MAX_BY_TYPE}) a JOIN s USING (page_id, record_pos) JOIN c USING (campaign_name) GROUP BY campaign_name, action_type
"""

# Named ads: cost per result in the first and in the last seven days of delivery.
AD_FATIGUE_REPORT = f"""
WITH f AS (SELECT * FROM ({_PERF_IN_PERIOD}) p WHERE ad_name IS NOT NULL),
b AS (SELECT campaign_name AS c, adset_name AS s, ad_name AS a, min(full_date) AS lo, max(full_date) AS hi FROM f GROUP BY 1, 2, 3),
w AS (
  SELECT c, s, a, lo, hi, count(DISTINCT full_date) AS days, sum(amount_spent) AS spend, sum(results) AS results,
    sum(amount_spent) FILTER (full_date - lo < 7) AS es, sum(results) FILTER (full_date - lo < 7) AS er,
    sum(amount_spent) FILTER (hi - full_date < 7) AS ls, sum(results) FILTER (hi - full_date < 7) AS lr
  FROM f JOIN b ON c = campaign_name AND s IS NOT DISTINCT FROM adset_name AND a = ad_name GROUP BY c, s, a, lo, hi),
r AS (SELECT *, {_ratio('es', 'er')} AS early, {_ratio('ls', 'lr')} AS late FROM w)
SELECT c AS campaign_name, s AS adset_name, a AS ad_name, lo AS first_day, hi AS last_day, CAST(days AS BIGINT) AS active_days,
  CAST(spend AS DECIMAL(28,4)) AS spend, CAST(results AS BIGINT) AS results, early AS early_cpr, late AS late_cpr, {_ratio('late', 'early')} AS cpr_ratio
FROM r
"""

# Demographic spend of each product line by age and gender, through the ad of each record.
PRODUCT_LINE_AUDIENCE = f"""
WITH ads AS (SELECT DISTINCT page_id, record_pos, ad_name FROM insight_records WHERE ad_name <> ''),
s AS (SELECT * FROM ({_DEMO_IN_PERIOD}) d JOIN ads USING (page_id, record_pos)),
g AS (SELECT {_LINE} AS product_line, age_range, gender, sum(spend) AS spend, sum(impressions) AS impressions FROM s GROUP BY 1, 2, 3),
t AS (SELECT product_line, sum(spend) AS total FROM g GROUP BY 1)
SELECT product_line, age_range, gender, CAST(spend AS DOUBLE) AS spend, CAST(impressions AS BIGINT) AS impressions, {_ratio('spend', 'total', ' * 100')} AS spend_pct
FROM g JOIN t USING (product_line)
"""

# Days and campaigns that more than one source holds.
LOAD_OVERLAP_REPORT = f"""
WITH u AS (
  SELECT full_date, campaign_name, amount_spent, 'c' AS src FROM ({CSV_PERFORMANCE_IMPORT}) c UNION ALL
  SELECT full_date, campaign_name, amount_spent, 'a' FROM ({API_PERFORMANCE_INGEST}) a UNION ALL
  SELECT full_date, campaign_name, amount_spent, 'i' FROM ({PERFORMANCE_FACTS}) i)
SELECT full_date, campaign_name, count(*) FILTER (src = 'c') AS csv_rows, count(*) FILTER (src = 'a') AS api_rows, count(*) FILTER (src = 'i') AS insights_rows,
  CAST(coalesce(sum(amount_spent) FILTER (src = 'c'), 0) AS DOUBLE) AS csv_spend, CAST(coalesce(sum(amount_spent) FILTER (src = 'a'), 0) AS DOUBLE) AS api_spend,
  CAST(coalesce(sum(amount_spent) FILTER (src = 'i'), 0) AS DOUBLE) AS insights_spend
FROM u GROUP BY full_date, campaign_name HAVING count(DISTINCT src) > 1
"""

_UNIFIED_FACTS = ("full_date, campaign_name, nullif(adset_name, '') AS adset_name, nullif(ad_name, '') AS ad_name, nullif(indicator, '') AS indicator, "
                  "nullif(action_key, '') AS action_key, amount_spent, results, cost_per_result, impressions")


def _loaded_once(facts: str, load: str) -> str:
    """Facts numbered within their load: of the equal ones with one number, one stays."""
    columns = "full_date, campaign_name, adset_name, ad_name, indicator, action_key, amount_spent, results, cost_per_result, impressions"
    return (f"SELECT {columns} FROM (SELECT DISTINCT {columns}, row_number() OVER (PARTITION BY {load}, {columns}) AS k "
            f"FROM (SELECT {load}, {_UNIFIED_FACTS} FROM ({facts}) x) y) z")


# All sources in one table: pages before posted batches before export files.
UNIFIED_PERFORMANCE_FACTS = f"""
WITH old AS (SELECT DISTINCT original.page_id FROM ({RELANDED_PAGES}) r
    JOIN (SELECT DISTINCT page_id, landed_at FROM insight_records) later ON later.page_id = r.page_id
    JOIN (SELECT page_id, original_page_id FROM ({RELANDED_PAGES}) q UNION ALL SELECT original_page_id, original_page_id FROM ({RELANDED_PAGES}) q) family
      ON family.original_page_id = r.original_page_id
    JOIN (SELECT DISTINCT page_id, landed_at FROM insight_records) original ON original.page_id = family.page_id AND original.landed_at < later.landed_at),
i AS (SELECT {_UNIFIED_FACTS} FROM ({PERFORMANCE_FACTS}) f WHERE page_id NOT IN (SELECT page_id FROM old)),
a AS ({_loaded_once(API_PERFORMANCE_INGEST, 'batch_id')}),
c AS ({_loaded_once(CSV_PERFORMANCE_IMPORT, 'source_file')})
SELECT 'insights' AS source, * FROM i
UNION ALL SELECT 'api', * FROM a WHERE (full_date, campaign_name) NOT IN (SELECT (full_date, campaign_name) FROM i)
UNION ALL SELECT 'csv', * FROM c WHERE (full_date, campaign_name) NOT IN (SELECT (full_date, campaign_name) FROM i UNION ALL SELECT (full_date, campaign_name) FROM a)
"""

# One row per daily run at 06:01 in UTC+7 and day that it brought facts for.
SUMMARY_REFRESH_HISTORY = f"""
WITH l AS (SELECT DISTINCT page_id, record_pos, epoch_us(landed_at) AS us FROM insight_records),
f AS (SELECT p.*, DATE '1970-01-01' + CAST(ceil((us + 3540000000::HUGEINT) / 86400000000) AS INTEGER) AS run_date FROM ({PERFORMANCE_FACTS}) p JOIN l USING (page_id, record_pos)),
r AS (SELECT run_date, full_date, count(*) AS new_facts FROM f GROUP BY 1, 2)
SELECT r.run_date, CAST(strftime(r.full_date, '%Y%m%d') AS INTEGER) AS date_key, any_value(new_facts) AS new_facts,
  CAST(sum(amount_spent) AS DECIMAL(28,4)) AS total_spend, CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(results) AS BIGINT) AS total_results,
  count(DISTINCT campaign_name) AS campaign_count, {_ratio('sum(amount_spent)', 'sum(results)')} AS avg_cpr, {_ratio('sum(amount_spent)', 'sum(impressions)', ' * 1000')} AS avg_cpm
FROM r JOIN f ON f.full_date = r.full_date AND f.run_date <= r.run_date GROUP BY r.run_date, r.full_date
"""

# Query name -> (SQL, period default: True trailing 31 days, False all dates, None no period).
DEFAULTS = {
    "performance_feed": (PERFORMANCE_FEED, None),
    "demographics_sheet_export": (DEMOGRAPHICS_SHEET_EXPORT, None),
    "region_sheet_export": (REGION_SHEET_EXPORT, None),
    "demographics_feed": (DEMOGRAPHICS_FEED, None),
    "region_ad_feed": (REGION_AD_FEED, None),
    "region_rollup_feed": (REGION_ROLLUP_FEED, None),
    "action_max_by_type": (ACTION_MAX_BY_TYPE, None),
    "campaign_classification": (CAMPAIGN_CLASSIFICATION, None),
    "ad_product_lines": (AD_PRODUCT_LINES, None),
    "performance_stream_load": (PERFORMANCE_LOAD, None),
    "demographics_stream_load": (DEMOGRAPHIC_FACTS, None),
    "region_stream_load": (REGION_FACTS, None),
    "insights_backfill_restate": (PERFORMANCE_LOAD, None),
    "streaming_daily_spend": (STREAMING_DAILY_SPEND, None),
    "region_dedupe_report": (REGION_DEDUPE_REPORT, None),
    "dim_date_build": (DIM_DATE, None),
    "dim_age_group_build": (DIM_AGE_GROUP, None),
    "dim_gender_build": (DIM_GENDER, None),
    "dim_region_merge": (DIM_REGION, None),
    "csv_performance_import": (CSV_PERFORMANCE_IMPORT, None),
    "csv_demographics_import": (CSV_DEMOGRAPHICS_IMPORT, None),
    "csv_regions_import": (CSV_REGIONS_IMPORT, None),
    "api_performance_ingest": (API_PERFORMANCE_INGEST, None),
    "api_demographics_ingest": (API_DEMOGRAPHICS_INGEST, None),
    "api_regions_ingest": (API_REGIONS_INGEST, None),
    "feed_batch_validation": (FEED_BATCH_VALIDATION, None),
    "load_reject_quarantine": (LOAD_REJECT_QUARANTINE, None),
    "insight_quarantine": (INSIGHT_QUARANTINE, None),
    "landing_lag_report": (LANDING_LAG_REPORT, None),
    "relanded_pages": (RELANDED_PAGES, None),
    "fact_spend_reconciliation": (FACT_SPEND_RECONCILIATION, None),
    "daily_overview_view": (DAILY_OVERVIEW_VIEW, None),
    "campaign_performance_view": (CAMPAIGN_PERFORMANCE_VIEW, None),
    "demographics_summary_view": (DEMOGRAPHICS_SUMMARY_VIEW, None),
    "region_summary_view": (REGION_SUMMARY_VIEW, None),
    "demographics_by_age": (DEMOGRAPHICS_BY_AGE, False),
    "demographics_by_gender": (DEMOGRAPHICS_BY_GENDER, False),
    "demographics_by_age_gender": (DEMOGRAPHICS_BY_AGE_GENDER, False),
    "demographic_share_by_campaign": (DEMOGRAPHIC_SHARE_BY_CAMPAIGN, False),
    "top_regions": (TOP_REGIONS, False),
    "region_type_breakdown": (REGION_TYPE_BREAKDOWN, False),
    "weekly_trend": (WEEKLY_TREND, False),
    "objective_summary": (OBJECTIVE_SUMMARY, False),
    "platform_summary": (PLATFORM_SUMMARY, False),
    "top_campaigns": (TOP_CAMPAIGNS, False),
    "kpi_overview": (KPI_OVERVIEW, True),
    "daily_trend": (DAILY_TREND, True),
    "daily_trend_compare": (DAILY_TREND_COMPARE, True),
    "campaign_period_growth": (CAMPAIGN_PERIOD_GROWTH, True),
    "breakdown_by_campaign": (BREAKDOWN_BY_CAMPAIGN, True),
    "breakdown_by_channel": (BREAKDOWN_BY_CHANNEL, True),
    "breakdown_by_objective": (BREAKDOWN_BY_OBJECTIVE, True),
    "channel_objective_grid": (CHANNEL_OBJECTIVE_GRID, True),
    "top_ads_messages_fb": (TOP_ADS_MESSAGES_FB, True),
    "top_ads_messages_ig": (TOP_ADS_MESSAGES_IG, True),
    "top_ads_impressions": (TOP_ADS_IMPRESSIONS, True),
    "top_ads_visits": (TOP_ADS_VISITS, True),
    "top_products_messages": (TOP_PRODUCTS_MESSAGES, True),
    "top_products_impressions": (TOP_PRODUCTS_IMPRESSIONS, True),
    "top_products_visits": (TOP_PRODUCTS_VISITS, True),
    "product_daily_fb": (PRODUCT_DAILY_FB, True),
    "product_daily_ig": (PRODUCT_DAILY_IG, True),
    "campaign_action_costs": (CAMPAIGN_ACTION_COSTS, False),
    "ad_fatigue_report": (AD_FATIGUE_REPORT, False),
    "product_line_audience": (PRODUCT_LINE_AUDIENCE, False),
    "load_overlap_report": (LOAD_OVERLAP_REPORT, None),
    "unified_performance_facts": (UNIFIED_PERFORMANCE_FACTS, None),
    "summary_refresh_history": (SUMMARY_REFRESH_HISTORY, None),
}
