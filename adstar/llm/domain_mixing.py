"""Mixing documents to target shares of domains that a classifier assigns softly."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, labelled

BUCKETS = 1 << 15


def traits(text: bytes) -> tuple[np.ndarray, int]:
    """Hash buckets of the distinct words and word endings of a text, and its word count."""
    words = text.lower().split()
    found = np.array([*map(zlib.crc32, words), *map(zlib.crc32, {w[-2:] for w in words})], np.int64)
    return np.unique(found % BUCKETS), len(words)


@dataclass
class DomainClassifier:
    """A softmax over the sum of the weights of a text's traits."""

    domains: list[str]
    weights: np.ndarray  # (BUCKETS, domains)
    bias: np.ndarray

    def posterior(self, found: np.ndarray) -> np.ndarray:
        scores = self.weights[found].sum(0) / np.sqrt(len(found) + 1) + self.bias
        p = np.exp(scores - scores.max())
        return p / p.sum()


def fit(examples: list[tuple[str, np.ndarray]], domains: list[str], shares: np.ndarray, passes: int = 12, rate: float = 0.5) -> DomainClassifier:
    """Learn from (domain, traits) by stochastic gradient steps that count every domain as
    often as its share of the labelled table. Without examples the posterior is the shares."""
    model = DomainClassifier(domains, np.zeros((BUCKETS, len(domains)), np.float32), np.log(shares))
    found = [(domains.index(d), own) for d, own in examples]
    seen = np.bincount([k for k, _ in found], minlength=len(domains))
    rng = np.random.default_rng(0)
    for step in range(passes):
        for i in rng.permutation(len(found)):
            k, own = found[i]
            gradient = -model.posterior(own)
            gradient[k] += 1
            weight = min(4.0, shares[k] * len(found) / seen[k])
            model.weights[own] += rate / (1 + step) * weight * gradient / np.sqrt(len(own) + 1)
    return model


def labelled_traits(docs: DataFrame, domain_of: DataFrame, rows: int) -> list[tuple[str, np.ndarray]]:
    """Domain and traits of up to ``rows`` whole documents of each domain. Tasks read the
    texts; the driver gets at most ``BUCKETS`` numbers of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            yield pa.record_batch([batch.column("label"), pa.array([traits(t)[0] for t in common.utf8(batch.column("text"))], pa.list_(pa.int64()))], ["label", "traits"])

    found = labelled.examples(docs, domain_of.withColumnRenamed("domain", "label"), rows).mapInArrow(run, "label string, traits array<long>").collect()
    return sorted(((r["label"], np.array(r["traits"], np.int64)) for r in found), key=lambda x: (x[0], x[1].tobytes()))


def assigned(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """(doc_id, n_tokens, p array<double>): words and domain posteriors of whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            found = [traits(t) for t in common.utf8(batch.column("text"))]
            p = [shared.value.posterior(f) for f, _ in found]
            yield common.result(batch, n_tokens=pa.array([n for _, n in found], pa.int64()), p=pa.array(p, pa.list_(pa.float64())))

    return docs.mapInArrow(run, common.result_schema(docs, "n_tokens long, p array<double>"))


def fit_rates(docs: DataFrame, weights: list[float], least: float, steps: int = 12, close: float = 1e-3) -> tuple[F.Column, list[float]]:
    """The rate of each document, as an expression over ``p``, and the domain totals aimed at.

    Least squares on the domain totals by projected gradient steps from a rate of 1. Rates
    depend on a document only through its posteriors, so a step is one number per domain;
    a pass over the narrow table sums what the next step needs. Steps are scaled by the
    curvature over documents that can still move, which makes a few passes enough."""
    k = len(weights)
    p = [F.col("p")[i] for i in range(k)]
    tokens = F.col("n_tokens").cast("double")
    now = np.array([x or 0.0 for x in docs.agg(*[F.sum(tokens * x) for x in p]).first()])
    share = np.array(weights, float) / sum(weights)
    # With a least rate of 1 nothing may shrink, so the total grows until no domain must.
    size = max(now / share) if least >= 1 else now.sum()
    target, rate = size * share, F.lit(1.0)
    for _ in range(steps):
        moved = docs.select("n_tokens", "p", rate.alias("rate"))
        free = F.when(F.col("rate") > least, tokens).otherwise(tokens if least >= 1 else 0.0)
        sums = moved.agg(*[F.sum(F.col("rate") * tokens * x) for x in p], *[F.sum(free * x * y) for x in p for y in p]).first()
        sums = np.array([x or 0.0 for x in sums])
        gap = target - sums[:k]
        if np.abs(gap).max() <= close * max(1.0, size):
            break
        step = np.linalg.pinv(sums[k:].reshape(k, k), rcond=1e-9) @ gap
        rate = F.greatest(F.lit(float(least)), rate + sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)))
    return rate, target.tolist()


def mix(docs: DataFrame, domain_of: DataFrame, weights: dict[str, float], least: float = 0.0, rows: int = 1500, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """How often to take each document so that the expected words per domain have the
    shares in ``weights``: (doc_id, n_tokens, p_<domain>..., rate, copies).

    ``domain_of`` (doc_id, domain) labels some documents; a classifier fitted on up to
    ``rows`` of each domain gives every document its posteriors. ``rate`` is never below
    ``least``; ``copies`` is the rate rounded up or down by a hash of the id, so that it
    is right on average and the same in every run.

    Null and empty texts have no words and do not count towards the totals; a domain that
    nothing belongs to stays empty; repeated rows and null ids are kept. With ``carry`` the
    input row comes along as ``row``, at the price of classifying the texts twice."""
    domains = sorted(weights)
    known = domain_of.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    keyed = common.keyed_texts(docs, id_col, text_col)
    seen = dict(known.groupBy("domain").count().collect())
    shares = np.array([seen.get(d, 0) + 1.0 for d in domains])
    model = fit(labelled_traits(keyed, known, rows), domains, shares / shares.sum())
    parts = common.stage(assigned(keyed, model), "domain-posteriors")
    rate, _ = fit_rates(parts, [weights[d] for d in domains], least)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    whole = assigned(common.keyed_texts(docs, id_col, text_col, carry), model) if carry else parts
    return whole.withColumn("rate", rate).select(
        "doc_id", *(["row"] if carry else []), "n_tokens", *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(domains)], "rate", F.floor(F.col("rate") + chance).cast("long").alias("copies")
    )


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain): toxic, poor or clean, from the toxicity and quality labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def document_mix(spark: SparkSession, source_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Rates that bring the documents to 85 percent clean, 10 percent poor and 5 percent
    toxic words, or to ``weights``, at the present total."""
    docs, labels = common.table(spark, source_dir, "documents"), common.table(spark, source_dir, "labels")
    return mix(docs, label_domains(labels), weights or {"clean": 0.85, "poor": 0.10, "toxic": 0.05})
