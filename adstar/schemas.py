"""Declared schemas of the raw inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

ACTION = T.StructType([T.StructField("action_type", _S), T.StructField("value", _S)])

COST_VALUE = T.StructType(
    [T.StructField("value", _S), T.StructField("attribution_windows", T.ArrayType(_S))]
)

COST_ENTRY = T.StructType(
    [
        T.StructField("indicator", _S),
        T.StructField("action_type", _S),
        T.StructField("value", _S),
        T.StructField("values", T.ArrayType(COST_VALUE)),
    ]
)

# Scalar text fields of one ad-insights record, in landed order.
RECORD_TEXT_FIELDS = [
    "date_start",
    "date",
    "campaign_name",
    "adset_name",
    "ad_name",
    "ad_id",
    "age",
    "gender",
    "region",
    "spend",
    "impressions",
    "reach",
    "frequency",
    "clicks",
    "ctr",
    "cpm",
    "cpc",
    "inline_link_clicks",
]

# One landed insights record: landing columns, then the element of the page's data array.
INSIGHT_RECORD = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("record_pos", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("breakdown", _S, False),
    ]
    + [T.StructField(name, _S) for name in RECORD_TEXT_FIELDS]
    + [
        T.StructField("actions", T.ArrayType(ACTION)),
        T.StructField("cost_per_result", T.ArrayType(COST_ENTRY)),
    ]
)

# A landed page of any breakdown as one JSON document.
PAGE_DOCUMENT = T.StructType(
    [*INSIGHT_RECORD.fields[:1], *INSIGHT_RECORD.fields[2:4], T.StructField("data", T.ArrayType(T.StructType(INSIGHT_RECORD.fields[4:])))]
)

# The element of a raw insights page ({"data": [...]}) as the ads API returns it.
INSIGHT_PAGE = T.StructType(
    [
        T.StructField(
            "data",
            T.ArrayType(
                T.StructType(
                    [T.StructField(name, _S) for name in RECORD_TEXT_FIELDS]
                    + [
                        T.StructField("actions", T.ArrayType(ACTION)),
                        T.StructField("cost_per_result", T.ArrayType(COST_ENTRY)),
                    ]
                )
            ),
        )
    ]
)

# Column names of the three flat feeds, as the exports and posted batches carry them.
PERFORMANCE_FEED_HEADER = [
    "Date",
    "Campaign",
    "AdSet",
    "Ad",
    "Indicator",
    "ActionKey",
    "AmountSpent",
    "Results",
    "CostPerResult",
    "Impressions",
]
DEMOGRAPHICS_FEED_HEADER = ["Date", "Campaign", "ActionKey", "Age", "Gender", "Spend", "Impressions"]
REGION_FEED_HEADER = ["Date", "Campaign", "ActionKey", "Region", "Spend", "Impressions"]

FEED_HEADERS = {
    "performance": PERFORMANCE_FEED_HEADER,
    "demographics": DEMOGRAPHICS_FEED_HEADER,
    "regions": REGION_FEED_HEADER,
}
