"""Passages that repeat an earlier document, byte by byte.

A passage of ``width`` bytes is repeated if it also starts in a document with a smaller id.
Suffix sorting finds such passages in any text that fits on a disk; a corpus is cut so that
equal passages always meet in one task:

1. Each window of ``width`` bytes has an anchor, the least hash of its ``GRAM``-byte strings.
   Equal windows have equal anchors, so anchors of a single document need no further work.
2. Neighbouring windows with one anchor form a segment. Equal segments are first reduced to
   one, with the least document id; a passage that a third of all documents share then
   costs as little as any other.
3. Segments are dealt by anchor and sorted with all their suffixes. Suffixes that share
   ``width`` bytes are next to each other; the least id among them decides.
4. What a segment's first document must lose, and what the others must, is joined back."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common
from adstar.llm.suffix_sorting import SuffixSorter

GRAM = 16
WINDOWS = 64  # of one segment; longer runs of one anchor are cut
SORTED_BYTES = 5 << 20  # of segments sorted together, unless one anchor has more
SHARD_BYTES = 16 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def anchors(data: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each window: hashes and minima of doubled length, step by step."""
    gram = min(GRAM, width)
    gram = 1 << (gram.bit_length() - 1)
    found, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < gram:
        found = found[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + found[size:]
        size *= 2
    found, size, grams = mixed(found), 1, width - gram + 1
    while size * 2 <= grams:
        found = np.minimum(found[:-size], found[size:])
        size *= 2
    return np.minimum(found[: len(found) - (grams - size)], found[grams - size :])


def joined_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text starts (and the end)."""
    texts = common.utf8(column)
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def runs(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a batch of texts: (anchor, text, start in the batch, number of windows)."""
    if len(data) < width:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    found = anchors(data, width)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = text[: len(found)] == text[width - 1 :]  # the window ends in the text it starts in
    text = np.where(inside, text[: len(found)], -1)
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])]))
    size = np.diff(np.append(first, len(found)))
    count = np.where(text[first] >= 0, -(-size // WINDOWS), 0)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(first, count) + WINDOWS * place
    return found[at], text[at], at, np.minimum(WINDOWS, np.repeat(size, count) - WINDOWS * place)


def shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """(doc_id, anchors array<long>): the anchors of each document that others have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            found, text, _, _ = runs(*joined_texts(batch.column("text")), width)
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.concatenate([[True], (found[1:] != found[:-1]) | (text[1:] != text[:-1])])[: len(found)]
            yield pa.record_batch([pa.array(found[new].view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[text[new]])], ["anchor", "doc_id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose anchor is that of a neighbour; the last row waits for the next batch."""
        anchor, doc, carried = np.empty(0, np.int64), np.empty(0, np.int64), False
        for batch in chain(batches, [None]):
            if batch is not None:
                anchor, doc = np.append(anchor, batch.column("anchor").to_numpy()), np.append(doc, batch.column("doc_id").to_numpy())
            if not len(anchor):
                continue
            same = anchor[1:] == anchor[:-1]
            kept = np.append(carried, same) | np.append(same, False)
            ready = len(anchor) - (batch is not None)
            yield pa.record_batch([pa.array(anchor[:ready][kept[:ready]]), pa.array(doc[:ready][kept[:ready]])], ["anchor", "doc_id"])
            carried = bool(same[-1]) if len(same) else carried
            anchor, doc = anchor[ready:], doc[ready:]

    # A document names an anchor once, so one anchor never has more rows than documents.
    found = texts.mapInArrow(run, "anchor long, doc_id long").repartition("anchor").sortWithinPartitions("anchor")
    return found.mapInArrow(repeated, "anchor long, doc_id long").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def segments(texts: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """(anchor, segment, doc_id, start) of every segment whose anchor is shared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            data, starts = joined_texts(batch.column("text"))
            found, text, at, size = runs(data, starts, width)
            known = np.isin(found, batch.column("anchors").flatten().to_numpy().view(np.uint64))
            found, text, at, size = found[known], text[known], at[known], size[known] + width - 1
            ends = np.cumsum(size)
            taken = data[np.repeat(at - ends + size, size) + np.arange(size.sum())]
            parts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(taken)])
            yield pa.record_batch([pa.array(found.view(np.int64)), parts, pa.array(batch.column("doc_id").to_numpy()[text]), pa.array(at - starts[text])], ["anchor", "segment", "doc_id", "start"])

    return texts.join(shared, "doc_id").mapInArrow(run, "anchor long, segment binary, doc_id long, start long")


def repeats_within(strings: list[bytes], owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, start, end) of the ranges that strings with smaller owners repeat, in order."""
    sorter, found = SuffixSorter(strings, width), [np.empty(0, np.int64)]
    for at, first in sorter.groups():
        if len(at):
            owner = owners[np.searchsorted(sorter.starts, at, "right") - 1]
            least = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(at))))
            found.append(at[least < owner])
    at = np.sort(np.concatenate(found))
    # Neighbouring windows make one range; a mark between strings keeps them apart.
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    last = at[np.append(begins[1:], len(at)) - 1] if len(at) else at
    string = np.searchsorted(sorter.starts, at[begins], "right") - 1
    return string, at[begins] - sorter.starts[string], last - sorter.starts[string] + width


def owned_repeats(distinct: DataFrame, shards: int, width: int) -> DataFrame:
    """(anchor, content, owner, starts, ends) of each distinct segment, with the ranges in it
    that are repeated. Sorting goes anchor by anchor in groups of about
    ``SORTED_BYTES``, so a task needs as much memory as one group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def flush() -> pa.RecordBatch:
            anchor, segment, owner, content = (list(c) for c in zip(*held))
            # A segment that has its anchor to itself shares no window with another.
            anchors, counts = np.unique(anchor, return_counts=True)
            some = np.flatnonzero(counts[np.searchsorted(anchors, anchor)] > 1)
            string, *ranges = repeats_within([segment[i] for i in some], np.array(owner)[some], width) if len(some) else [some] * 3
            string = some[string]
            offsets = pa.array(np.searchsorted(string, np.arange(len(segment) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(r.astype(np.int32))) for r in ranges]
            return pa.record_batch([*[pa.array(c, pa.int64()) for c in (anchor, content, owner)], *lists], ["anchor", "content", "owner", "starts", "ends"])

        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "segment", "owner", "content")]):
                if size > SORTED_BYTES and row[0] != last:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[1]), row[0]
        if held:
            yield flush()

    dealt = distinct.repartition(shards, "anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, content long, owner long, starts array<int>, ends array<int>")


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """(doc_id, spans array<struct<start, end>>): byte ranges to remove; they may overlap."""
    stages = common.Stages()
    found = stages.write(segments(texts, shared_anchors(texts, width), width), "shared-segments")
    content = F.xxhash64("segment").alias("content")
    distinct = stages.write(found.groupBy("anchor", "segment").agg(F.min("doc_id").alias("owner")).select("anchor", "segment", "owner", content), "distinct-segments")
    size = distinct.agg(F.sum(F.octet_length("segment"))).first()[0] or 0
    owned = stages.write(owned_repeats(distinct, 1 + size // SHARD_BYTES, width), "repeated-windows")
    stages.drop("distinct-segments")
    # Anchor and content are independent 64-bit hashes, so together they name a segment.
    places = found.select("anchor", content, "doc_id", "start", F.octet_length("segment").alias("size")).join(owned, ["anchor", "content"])
    span = lambda start, end: F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
    whole = F.array(span(F.col("start"), F.col("start") + F.col("size")))
    some = F.zip_with("starts", "ends", lambda a, b: span(F.col("start") + a, F.col("start") + b))
    lost = places.select("doc_id", F.explode(F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(some)).alias("span"))
    spans = common.stage(lost.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "repeated-spans")
    stages.drop("shared-segments", "repeated-windows")
    return spans


def cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of a text without its spans, and how many separate runs went."""
    kept, at, n, end = [], 0, 0, -1
    for start, stop in sorted((s["start"], s["end"]) for s in spans):
        if start > end:
            kept.append(text[at:start])
            n += 1
        at = end = max(end, stop)
    return b"".join(kept) + text[at:], n


def remove_repeats(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts in a document
    with a smaller id: (doc_id, n_bytes, n_removed, n_spans, kept binary).

    Strings are judged on the input, and never cross documents. ``kept`` holds the remaining
    bytes; a cut can fall inside a character. Null, empty and short texts lose nothing. Ids
    are whole numbers; rows without one are returned whole and count for no other row, and
    rows that repeat an id do not count against each other. Other columns are ignored."""
    if width < 1:
        raise ValueError("width must be positive")
    keyed = common.keyed_texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    spans = repeated_spans(keyed.where(f"doc_id is not null and octet_length(text) >= {width}"), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            texts = common.utf8(batch.column("text"))
            left = [cut(t, s) if s else (t, 0) for t, s in zip(texts, batch.column("spans").to_pylist())]
            sizes = np.array([(len(t), len(t) - len(k), n) for t, (k, n) in zip(texts, left)], np.int64).reshape(-1, 3)
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(sizes[:, i]) for i in range(3)], pa.array([k for k, _ in left], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with a digest of what is left."""
    left = remove_repeats(common.table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
