"""Text quality by compression: a text is good if examples of good text help to compress
it more than examples of bad text do."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, labelled

LEVEL = 6
PIECE = 1000  # bytes compressed at a time, so that long texts lean on the examples too
PRIOR = 600  # bytes of neutral evidence, which keep very short texts near the usual share


@dataclass
class CompressionClassifier:
    """Two dictionaries and the logistic curve that turns a size difference into a score."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    shift: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self._coders = None

    def __getstate__(self):
        return {**self.__dict__, "_coders": None}

    def difference(self, texts: list[bytes]) -> np.ndarray:
        """Per text, (bad - good) / (bad + good) of the sizes to which its pieces compress,
        above 0 when the good dictionary helps more, and the weight of that evidence: both
        are 0 for an empty text and damped for short ones."""
        if self._coders is None:
            kinds = [zstandard.ZstdCompressionDict(d) for d in (self.good, self.bad)]
            params = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
            self._coders = [zstandard.ZstdCompressor(compression_params=params, dict_data=k) for k in kinds]
        good, bad = self._coders
        found = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
            a, b = (sum(len(coder.compress(p)) for p in pieces) for coder in (good, bad))
            found[i] = (b - a) / (b + a + PRIOR), (b + a) / (b + a + PRIOR) if text else 0.0
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.difference(texts) @ (self.slope, self.shift) + self.offset, -30, 30)))


def dictionary(lines: list[bytes], size: int, part: int = 500) -> bytes:
    """About ``size`` bytes of the lines' parts, in the order of a hash."""
    parts = sorted((x[i : i + part] for x in lines for i in range(0, len(x), part)), key=zlib.crc32)
    ends = np.cumsum([len(x) + 1 for x in parts]) if parts else np.zeros(0)
    return b"\n".join(parts[: int(np.searchsorted(ends, size))]).ljust(8)


def fit(good: list[str], bad: list[str], good_share: float = 0.5, size: int = 400 << 10) -> CompressionClassifier:
    """Build each dictionary from half of the examples of its kind and fit the curve on
    the other half, weighted to ``good_share``, the share of good texts where the scores
    will be used. With fewer than two examples of a kind every text gets one score."""
    kinds = [[t.encode() for t in texts] for texts in (good, bad)]
    if min(map(len, kinds)) < 2:
        return CompressionClassifier(b" " * 8, b" " * 8, offset=float(np.log((good_share + 0.01) / (1.01 - good_share))))
    # Lines that several examples share say nothing about quality, only which kind happened
    # to show them. The other lines are drawn by hash from whole texts until a dictionary is
    # full, long ones in parts, so that it shows many examples.
    lines = Counter(line for texts in kinds for t in texts[::2] for line in set(t.split(b"\n")))
    dictionaries = [dictionary([x for t in texts[::2] for x in t.split(b"\n") if lines[x] == 1], size) for texts in kinds]
    model = CompressionClassifier(*dictionaries)
    x = np.concatenate([model.difference(texts[1::2]) for texts in kinds])
    y = np.concatenate([np.full(len(texts[1::2]), 1.0 - i) for i, texts in enumerate(kinds)])
    weight = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y.mean()))
    scale, w = x.std(0) + 1e-9, np.zeros(2)
    x = x / scale
    offset = float(np.log((good_share + 0.01) / (1.01 - good_share)))  # a text without evidence scores the share
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w + offset, -30, 30)))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 1e-2 * w)
    model.slope, model.shift, model.offset = *map(float, w / scale), offset
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every whole text, from 0 to 1, higher for good text. Null and
    empty texts get the score of no evidence; repeated rows and null ids are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            yield common.result(batch, score=pa.array(shared.value.score(common.utf8(batch.column("text")))))

    keyed = common.keyed_texts(docs, id_col, text_col)
    return keyed.mapInArrow(run, common.result_schema(keyed, "score double"))


def document_quality(spark: SparkSession, source_dir: str, rows: int = 1500, least: float = 0.3) -> DataFrame:
    """Quality scores of all documents, learned from up to ``rows`` labelled documents of
    each kind outside the held-out fifth."""
    docs, labels = common.table(spark, source_dir, "documents"), common.table(spark, source_dir, "labels")
    known = labels.where(labelled.bucket(F.col("doc_id"), 5) != 0)
    share = known.agg(F.avg("quality")).first()[0]
    model = fit(*labelled.quality_texts(docs, known, rows), good_share=0.5 if share is None else share)
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", (labelled.bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
