"""Small hand-built inputs for unit tests. All names and figures are made up."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from adstar.schemas import INSIGHT_RECORD, RECORD_TEXT_FIELDS

LANDED = _dt.datetime(2025, 10, 15, 1, 0, 0)


def record(page_id=1, record_pos=0, breakdown="none", landed_at=LANDED, actions=None, cost_per_result=None, **fields):
    row = {"page_id": page_id, "record_pos": record_pos, "landed_at": landed_at, "breakdown": breakdown}
    for f in RECORD_TEXT_FIELDS:
        row[f] = fields.get(f)
    row["actions"] = actions
    row["cost_per_result"] = cost_per_result
    return row


def entry(indicator=None, action_type=None, value=None, values=None):
    return {"indicator": indicator, "action_type": action_type, "value": value, "values": values}


def value(v, windows=None):
    return {"value": v, "attribution_windows": windows}


def action(t, v):
    return {"action_type": t, "value": v}


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in INSIGHT_RECORD.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], INSIGHT_RECORD)


# Product keyword rules used by the report tests: (rule order, product line, keyword).
PRODUCT_RULES = [
    (1, "PEBBLE", "PEBBLE"),
    (2, "HARVEST", "MÙA GẶT"),
    (3, "HARVEST", "HARVEST"),
]
