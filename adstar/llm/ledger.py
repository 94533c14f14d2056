"""Results kept by content digest: work is done once per distinct text and version.

A ledger is a Parquet folder partitioned by ``version``; each row holds the SHA-256 of a
text and what was computed from it. Texts already in the ledger under a version are not
processed again, whichever document or path carries them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest() -> F.Column:
    return F.unhex(F.sha2("text", 256))


def stored(df: DataFrame, folder: str, version: str, schema: str) -> DataFrame:
    """The ledger's rows of one version; none when the folder is new."""
    spark = df.sparkSession
    try:
        return spark.read.schema(f"digest binary, {schema}").parquet(f"{folder}/version={version}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], f"digest binary, {schema}")


def complete(
    docs: DataFrame, folder: str, version: str, schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Process the distinct texts of ``docs`` that the ledger lacks under ``version``,
    append them, and return the columns of ``docs`` without ``text``, the size of the text
    as ``n_bytes``, and the columns of ``schema``, for every row.

    ``compute`` turns batches of (digest, text) into batches of (digest, ``schema``).
    Copies of a text are reduced to one inside each task before the shuffle, so a text
    that a third of the rows share costs as little as any other. A job that dies halfway
    appends nothing; two jobs that add the same text at once leave equal rows, of which
    readers take one."""
    distinct = docs.select(digest().alias("digest"), "text").groupBy("digest").agg(F.first("text").alias("text"))
    known = stored(docs, folder, version, schema).select("digest")
    distinct.join(known, "digest", "left_anti").mapInArrow(compute, f"digest binary, {schema}").write.mode("append").parquet(f"{folder}/version={version}")
    results = stored(docs, folder, version, schema).dropDuplicates(["digest"])
    keys = docs.withColumns({"n_bytes": F.octet_length("text").cast("long"), "digest": digest()}).drop("text")
    return keys.join(results, "digest", "left").drop("digest")
