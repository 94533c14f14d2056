"""Token counts of whole documents, kept in a digest cache."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, ledger
from adstar.session import run_dir


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, as the tokenizers library counts them without added
    special tokens. Returns (doc_id, n_bytes, n_tokens), one row per input row.

    Counts are looked up by the digest of the text and of the tokenizer file, so another
    tokenizer never reads this one's counts; only distinct texts that the cache lacks are
    encoded, and they are appended to it. ``cache_dir`` is a folder on shared storage that
    later runs can reuse (default: a new one for this run).

    Null and empty texts have 0 tokens; repeated rows and null ids are kept as they are;
    an empty table gives an empty result; other columns are not read."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from adstar.llm.wordwise import encoder

        encode = encoder(shared.value).encode
        for batch in common.slices(batches, 4096):
            counts = pc.divide(pc.binary_length(encode(batch.column("text"))), 4)
            yield pa.record_batch([batch.column("digest"), counts.cast(pa.int64())], ["digest", "n_tokens"])

    version = hashlib.sha256(definition.encode()).hexdigest()
    folder = cache_dir or run_dir(docs.sparkSession, "token-count-cache")
    return ledger.complete(common.keyed_texts(docs, id_col, text_col), folder, version, "n_tokens long", count)


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 512, tokenizer_path: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(common.table(spark, source_dir, "documents"), path)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
