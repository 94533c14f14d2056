"""Compare a Spark result with a DuckDB answer over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "insight_records", "perf_csv_rows", "demo_csv_rows", "region_csv_rows", "feed_batches",
    "known_campaigns", "known_regions", "product_rules",
]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    """Equal as multisets of rows (or in order), floats to a relative tolerance."""
    pdf = spark_df.toPandas()
    cols = list(pdf.columns)
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    right = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None)]
    if not ordered:
        key = lambda t: tuple((x is None, str(x)) for x in t)
        left, right = sorted(left, key=key), sorted(right, key=key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
