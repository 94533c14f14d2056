"""From raw documents to training ids: rules, deduplication, redaction, mixing, encoding.

Each stage takes (spark, docs, source_dir) and returns a table with the columns of
``documents``; the last returns ids. The output of a stage is written before the next one
starts, so a lost executor never sends the run back to its beginning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, domain_mixing, line_labels, near_duplicates, piece_codec, secrets


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and line rules. Null and empty texts go."""
    field = line_labels.fit_from_labels(common.table(spark, source_dir, "documents"), common.table(spark, source_dir, "labels"))
    return line_labels.verdicts(line_labels.measure_lines(docs, field, carry=True)).where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Rows
    that repeat an id and its text become one; rows without an id are compared by text."""
    dropped = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def secret_redaction(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = secrets.scan_secrets(docs, carry=True)
    text = secrets.redact(F.col("row.text"), F.col("spans"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("row.n_chars"))
    return found.select(*[c.alias(name) for name, c in columns.items()])


def domain_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated until nine tenths of the words are clean and one tenth comes from
    toxic text. Every document stays at least once."""
    domains = domain_mixing.label_domains(common.table(spark, source_dir, "labels"))
    mixed = domain_mixing.mix(docs, domains, {"clean": 0.9, "toxic": 0.1}, least=1.0, carry=True)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.greatest(F.col("copies"), F.lit(1)).cast("int")))).select("row.*")


def piece_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The ids of every document with the end id, and whether they decode to its text."""
    coded = piece_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), carry=True)
    return coded.select("doc_id", F.col("row.source").alias("source"), F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_dedup),
    ("secrets", secret_redaction),
    ("domain mix", domain_mix),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = common.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = common.stage(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
