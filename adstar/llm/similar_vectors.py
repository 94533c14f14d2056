"""Near-duplicate embeddings through learned binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.llm import common

ROTATIONS = 4  # learned from different starts; together they give the code's bits


def learn_rotations(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: centre the vectors, turn them to their principal axes, then
    alternate between binary codes and the rotation that brings the vectors closest to
    them. Returns one projection to code bits.

    The centre serves the learning only. Codes are signs of the vectors as they are: taking
    a centre off widens the angle between similar vectors, without bound when they are near
    it, and they would no longer share keys."""
    centre = sample.mean(0)
    axes = np.linalg.svd((sample - centre).T @ (sample - centre) / len(sample) + 1e-12 * np.eye(sample.shape[1]))[0]
    turned, found = (sample - centre) @ axes, []
    for seed in range(ROTATIONS):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(axes @ rotation)
    return np.concatenate(found, 1)


def key_tables(rows: int, bits: int, least: float, missed: float = 0.01) -> list[np.ndarray]:
    """Which code bits form the key of each table. Keys have about log2(rows) bits, so a
    bucket holds few unrelated vectors at any size; there are as many tables as it takes to
    miss no more than ``missed`` of the pairs whose cosine is ``least``."""
    width = min(bits, max(8, math.ceil(math.log2(max(2, rows)))))
    same = (1 - math.acos(least) / math.pi) ** width
    rng = np.random.default_rng(width)
    return [np.sort(rng.choice(bits, width, replace=False)) for _ in range(math.ceil(math.log(missed) / math.log(1 - same)))]


def code_vectors(classes: DataFrame, counts: dict[int, int], least: float, sample: int) -> DataFrame:
    """(id, length, code, keys, most) of each vector: its code, its key in every table of its
    length, and how many bits the code of a linked vector may differ in."""
    first = Window.partitionBy(F.size("v")).orderBy(F.xxhash64("id"), "id")
    chosen = classes.select("v", F.row_number().over(first).alias("place")).where(F.col("place") <= sample).collect()
    models = {}
    for length, count in counts.items():
        examples = np.array([r["v"] for r in sorted(chosen, key=lambda r: r["place"]) if len(r["v"]) == length])
        projection = learn_rotations(examples / np.linalg.norm(examples, axis=1)[:, None])
        bits = projection.shape[1]
        # Codes of linked vectors differ in about this share of bits; twice that leaves room.
        models[length] = projection, key_tables(count, bits, least), int(2 * bits * math.acos(least) / math.pi) + 8
    shared = classes.sparkSession.sparkContext.broadcast(models)
    longs = max((-(-p.shape[1] // 64) for p, _, _ in models.values()), default=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches, 2048):
            ids, vectors = batch.column("id").to_numpy(), batch.column("v").to_pylist()
            lengths = np.array(list(map(len, vectors)))
            for length in np.unique(lengths).tolist():
                projection, tables, most = shared.value[length]
                here = np.flatnonzero(lengths == length)
                code = np.array([vectors[i] for i in here]) @ projection > 0
                packed = np.packbits(np.pad(code, ((0, 0), (0, longs * 64 - code.shape[1]))), axis=1).view(np.int64)
                keys = np.stack([code[:, t] @ (1 << np.arange(len(t), dtype=np.int64)) for t in tables], 1)
                same = lambda value: pa.array([value] * len(here), pa.int32())
                yield pa.record_batch([pa.array(ids[here]), same(length), pa.array(list(packed), pa.list_(pa.int64())), pa.array(list(keys), pa.list_(pa.int64())), same(most)], ["id", "length", "code", "keys", "most"])

    return classes.select("id", "v").mapInArrow(run, "id long, length int, code array<long>, keys array<long>, most int")


def similar_vectors(vectors: DataFrame, least: float = 0.9, sample: int = 5000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more, in double precision:
    (vec_id, n_links, component_id, kept), one row per input row.

    Only vectors of one length have a cosine. The codes of each length are learned from up
    to ``sample`` of its distinct vectors, chosen by a hash; every vector is coded and looked
    up. Vectors that share a bucket in one of the tables and whose codes are close are
    compared in full, so all links found are true. Equal vectors are one class, and their
    links are counted, not listed. Vectors are first divided by their largest component, so
    that very small and very large ones keep their direction.

    Vectors that are null, zero or hold null or non-finite components link with nothing.
    Rows without an id get no component."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = "vec_id is not null and v is not null and exists(v, x -> x <> 0) and forall(v, x -> coalesce(abs(x) < double('infinity'), false))"
    rows = rows.select("vec_id", F.expr(f"case when {sound} then transform(v, x -> x / array_max(transform(v, y -> abs(y)))) end").alias("v"))
    rows = common.stage(rows.select("vec_id", "v", F.expr("case when v is not null then struct(xxhash64(v) as one, xxhash64(1, v) as two) end").alias("key")), "vectors")
    classes = common.stage(rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")), "vector-classes")
    length = F.size("v").alias("length")
    counts = {r["length"]: r["count"] for r in classes.groupBy(length).count().where("count > 1").collect()}
    coded = code_vectors(classes.where(length.isin(list(counts))), counts, least, sample)
    longs = max((-(-n * ROTATIONS // 64) for n in counts), default=1)
    words = [F.col("code")[i].alias(f"c{i}") for i in range(longs)]
    looked_up = common.stage(coded.select("id", "length", "most", *words, F.posexplode("keys").alias("table", "bucket")), "vector-buckets")
    other = looked_up.select(F.col("id").alias("b"), "length", "table", "bucket", *[F.col(f"c{i}").alias(f"d{i}") for i in range(longs)])
    apart = sum((F.bit_count(F.col(f"c{i}").bitwiseXOR(F.col(f"d{i}"))) for i in range(longs)), F.lit(0))
    near = looked_up.withColumnRenamed("id", "a").join(other, ["length", "table", "bucket"]).where("a < b").where(apart <= F.col("most"))
    pairs = near.select("a", "b").distinct()

    full = classes.select("id", "copies", "v")
    both = pairs.join(full.toDF("a", "copies_a", "va"), "a").join(full.toDF("b", "copies_b", "vb"), "b")
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    links = common.stage(both.where(dot("va", "vb") / F.sqrt(dot("va", "va")) / F.sqrt(dot("vb", "vb")) >= least).select("a", "b", "copies_a", "copies_b"), "vector-links")
    partners = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a")).groupBy("id").agg(F.sum("n").alias("n"))
    found = classes.select("key", "id", "copies").join(partners, "id", "left").join(common.connected_components(links.select("a", "b")), "id", "left")
    found = found.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "id").alias("c"))
    component = F.coalesce("c", "vec_id")
    return rows.select("vec_id", "key").join(found, "key", "left").select("vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return similar_vectors(common.table(spark, source_dir, "embeddings"))
