"""Helpers shared by the corpus operators: source tables, staging, text batches and
connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.session import run_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on shared storage and read it back, so
    later steps neither recompute it nor depend on an executor that held it. The shuffle
    files behind it are of no more use then, so Spark is told to remove them at once."""
    return staged_at(df, run_dir(df.sparkSession, name))


def staged_at(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Stages:
    """Tables of one run that are only needed until the next step is written. Each has a new
    folder of its own, which :meth:`drop` removes."""

    def __init__(self):
        self.folders: dict[str, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = run_dir(df.sparkSession, name)
        self.folders[name] = staged_at(df, path, "zstd"), path
        return self.folders[name][0]

    def drop(self, *names: str) -> None:
        for name in names:
            table, path = self.folders.pop(name)
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Only the key and the text, under fixed names; a null text becomes ''. Other
    columns, whatever they are called, cannot clash with what an operator adds; with
    ``carry`` the whole input row goes along as the struct ``row``."""
    whole = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *whole)


def result_schema(keyed: DataFrame, added: str) -> str:
    """Types of a result that has the key (and the carried row) of ``keyed`` and ``added``."""
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in keyed.schema if f.name != "text"]
    return ", ".join([*kept, added])


def result(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    """The key (and the carried row) of ``batch`` with new columns."""
    kept = [n for n in batch.schema.names if n != "text"]
    return pa.record_batch([*[batch.column(n) for n in kept], *added.values()], [*kept, *added])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller pieces of each Arrow batch, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, without decoding. ``bytes.split()`` then cuts at
    exactly the ASCII white space and ``bytes.lower()`` changes exactly A-Z."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` has columns a and b (undirected, not null). Returns (id, component_id).
    Alternates two steps until nothing changes: every id hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Each step is one aggregation and one
    join, so a hub is combined before the shuffle and its join side can be split; the
    number of steps grows with the logarithm of the longest chain."""
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), name)
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stage(large, name)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.union(least.select("u", F.col("m").alias("v"))).distinct(), name)
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
