"""Token ids of a corpus as compressed blocks, written and read in parallel.

A row of the output is a segment: whole documents in order, a frequency table shared by
the segment's blocks, and the blocks. A block holds up to ``BLOCK`` ids, coded by a
static range asymmetric numeral system with ``LANES`` interleaved coder states. Every
``CHECKPOINT`` steps the states and the place in the stream are noted, so decoding can
start there, and each block carries a CRC-32 of its ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.llm import common
from adstar.session import run_dir

LANES = 4096
BLOCK = 1 << 20
CHECKPOINT = 64
PRECISION = 18  # frequencies of a table add up to 2**PRECISION
LOW = np.uint64(1 << 31)  # coder states stay in [LOW, LOW * 2**32)
WORD = np.uint64(32)

BLOCK_TYPE = pa.struct([("n", pa.int64()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("marks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(BLOCK_TYPE)),
])
SEGMENT_SQL = (
    "part int, part_start long, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary, "
    "blocks array<struct<n:long,crc32:long,states:binary,words:binary,marks:binary>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, scaled to a fixed sum with none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << max(PRECISION, int(len(symbols)).bit_length() + 1)
    scaled = np.maximum(1, counts * (total - len(symbols)) // max(1, counts.sum()))
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(places: np.ndarray, frequencies: np.ndarray, ids_crc: int) -> dict:
    """Code ``places`` (positions in the table). Step t holds the LANES ids from t * LANES
    on; the coder runs backwards so that the decoder runs forwards."""
    freq = frequencies.astype(np.uint64)
    start = np.cumsum(freq) - freq
    bits = np.uint64(int(freq.sum()).bit_length() - 1)
    steps = -(-len(places) // LANES)
    state = np.full(LANES, LOW, np.uint64)
    words, marks, written = [], [], 0
    for t in range(steps - 1, -1, -1):
        at = places[t * LANES : (t + 1) * LANES]
        x, f = state[: len(at)], freq[at]
        full = x >= ((LOW >> bits) << WORD) * f
        out = x[full].astype("<u4")
        words.append(out)
        written += len(out)
        x = np.where(full, x >> WORD, x)
        high = x // f
        state[: len(at)] = (high << bits) + (x - high * f) + start[at]
        if t and t % CHECKPOINT == 0:
            marks.append(np.concatenate([[np.uint64(t), np.uint64(written)], state]))
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    marks = np.array(marks[::-1], np.uint64).reshape(-1, LANES + 2)
    marks[:, 1] = written - marks[:, 1]  # words before the checkpoint, counted from the front
    return {"n": len(places), "crc32": ids_crc, "states": state.astype("<u8").tobytes(), "words": stream.tobytes(), "marks": marks.astype("<u8").tobytes()}


def decode_block(block: dict, symbols: np.ndarray, frequencies: np.ndarray, slots: np.ndarray, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of a block, or those from ``begin`` to ``end`` starting at the nearest
    checkpoint. A whole block is held against its checksum."""
    freq = frequencies.astype(np.uint64)
    start = np.cumsum(freq) - freq
    bits = np.uint64(int(freq.sum()).bit_length() - 1)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    n = block["n"]
    end = n if end is None else min(end, n)
    words = np.frombuffer(block["words"], "<u4")
    state, first, at = np.frombuffer(block["states"], "<u8").copy(), 0, 0
    marks = np.frombuffer(block["marks"], "<u8").reshape(-1, LANES + 2)
    usable = marks[marks[:, 0] * LANES <= begin]
    if len(usable):
        first, at, state = int(usable[-1, 0]), int(usable[-1, 1]), usable[-1, 2:].copy()
    places = np.empty(max(0, end - first * LANES), slots.dtype)
    for t in range(first, -(-end // LANES)):
        size = min(LANES, n - t * LANES)
        x = state[:size]
        low = x & mask
        s = slots[low]
        x = freq[s] * (x >> bits) + low - start[s]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | words[at : at + len(short)]
        at += len(short)
        state[:size] = x
        kept = places[(t - first) * LANES : (t - first + 1) * LANES]
        kept[:] = s[: len(kept)]
    ids = symbols[places[begin - first * LANES :]]
    if begin == 0 and end == n and zlib.crc32(ids.tobytes()) != block["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def slot_table(frequencies: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)


def pack_segment(part: int, part_start: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, frequencies = frequency_table(ids)
    where = np.zeros(int(symbols[-1]) + 1, np.uint32)
    where[symbols] = np.arange(len(symbols))
    blocks = [encode_block(where[b], frequencies, zlib.crc32(b.tobytes())) for b in (ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK))]
    row = {"part": part, "part_start": part_start, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], SEGMENT)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, segment_ids: int = 2 * BLOCK, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending
    id order to ``folder``, a Parquet folder on any storage Spark can write.

    Documents are range-partitioned by id, so files are written side by side and their
    order is the order of ids. A task holds one segment at a time: about ``segment_ids``
    ids, or one document if that is longer. Null and empty texts are written as the end
    id alone; rows without an id come first; an empty table gives an empty folder."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from adstar.llm.wordwise import encoder

        encode, part = encoder(shared.value).encode, TaskContext.get().partitionId()
        doc_ids, texts, held, before = [], [], 0, 0
        for batch in common.slices(batches, 4096):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= segment_ids:
                    yield pack_segment(part, before, doc_ids, texts)
                    doc_ids, texts, held, before = [], [], 0, before + held
        if texts:
            yield pack_segment(part, before, doc_ids, texts)

    keyed = common.keyed_texts(docs, id_col, text_col)
    keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, SEGMENT_SQL).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its ids: (doc_id, start, ids), where ``start`` is
    the number of ids before it and ``ids`` are little-endian unsigned 32-bit integers."""
    segments = spark.read.schema(SEGMENT_SQL).parquet(folder)
    sizes = segments.groupBy("part").agg(F.max(F.col("part_start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row per written file: a handful of numbers, whatever the size of the corpus.
    offsets = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in common.slices(batches, 1):
            row = segment.to_pylist()[0]
            symbols, frequencies = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4")
            slots = slot_table(frequencies)
            ids = np.concatenate([decode_block(b, symbols, frequencies, slots) for b in row["blocks"]]).tobytes()
            ends = np.cumsum(row["lengths"])
            for i in range(0, len(ends), 512):
                some = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends[i : i + 512], row["lengths"][i : i + 512])]
                starts = row["part_start"] + ends[i : i + 512] - np.array(row["lengths"][i : i + 512])
                yield pa.record_batch([pa.array([row["part"]] * len(some), pa.int32()), pa.array(row["doc_ids"][i : i + 512], pa.int64()), pa.array(starts, pa.int64()), pa.array(some, pa.binary())], ["part", "doc_id", "at", "ids"])

    found = segments.mapInArrow(unpack, "part int, doc_id long, at long, ids binary")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("at")).alias("start"), "ids")


def document_token_files(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back and summarize each document's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or run_dir(spark, "token-files")
    write_token_files(common.table(spark, source_dir, "documents"), folder, path, end_id)
    read = read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
