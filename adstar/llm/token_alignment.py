"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so where their tokens overlap they are linked. How
often two ids are linked in the whole corpus tells which id of one vocabulary stands for an
id of the other.

The counts need every (pair of ids, document) record twice: to add up the pair, and to give
the document its share of the result. Tasks sort their records by second id, first id and
document, cut them by a radix of the second id, and write each part as compressed frames (a
run). Runs of one radix are merged frame by frame; runs of a frequent radix are dealt to
several merges, whose counts are then added."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adstar.llm import common
from adstar.llm.wordwise import CUT

RADIX = 16
ID_BITS, DOC_BITS = 20, 24  # of a 64-bit record: second id, first id, document
FRAME = 1 << 16
RUN = 1 << 21  # records a task holds before it writes runs
MERGE_BYTES = 64 << 20  # compressed runs of one merge
WORDS = 200_000  # distinct words a worker remembers

DOCUMENT_SQL = "doc_id {}, at long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN_SQL = "radix int, run_id long, first_at long, frame binary, largest long"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: visible Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


# How byte-level tokenizers split a text before they merge bytes: English contractions,
# letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_encoder(tokenizer_json: str, a_bytes: list[bytes]) -> tiktoken.Encoding | None:
    """The same tokenizer for tiktoken, which is several times faster on single words. This
    needs a plain byte-level BPE whose merges are in the order of their ids."""
    spec = json.loads(tokenizer_json)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not model.get("ignore_merges") and spec["normalizer"] is None
    plain &= (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) == ("ByteLevel", False, True)
    if not plain:
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    special = {t["id"] for t in spec["added_tokens"]}
    if merged != sorted(set(merged)) or len(merged) + 256 + len(special) != len(a_bytes):
        return None
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks={b: i for i, b in enumerate(a_bytes) if i not in special}, special_tokens={})


class Grown:
    """A numpy array that grows at its end."""

    def __init__(self, kind: type):
        self.data, self.size = np.empty(1024, kind), 0

    def extend(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.data):
            self.data = np.concatenate([self.data[: self.size], np.empty(self.size + 2 * len(more), self.data.dtype)])
        self.data[self.size : self.size + len(more)] = more
        self.size += len(more)


class WordAligner:
    """Aligned tokens of texts, word by word.

    Neither tokenizer joins a character with a single space behind it, so both cut there
    and each distinct word needs aligning once. The text is read with a space in front."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.first, self.second = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        byte_of, sp = byte_alphabet(), self.second
        special = {t.content for t in self.first.get_added_tokens_decoder().values()}
        vocabulary = self.first.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        self.b_bytes = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.vocab_size())]
        self.fast = rank_encoder(tokenizer_json, self.a_bytes)
        if max(len(self.a_bytes), len(self.b_bytes)) >= 1 << ID_BITS:
            raise ValueError(f"vocabularies must have fewer than {1 << ID_BITS} entries")
        self.a_size, self.b_size = (np.array([len(b) for b in x]) for x in (self.a_bytes, self.b_bytes))
        # Each id with the mark that follows it: inside a group, and at its end.
        self.marked = [f"{i}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for i in range(size)]
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = Grown(np.int64)  # five columns: tokens of each side, groups, links, exact or not
        self.pairs, self.pair_start = Grown(np.int64), Grown(np.int64)

    def learn(self, words: set[str]) -> None:
        """Align new words, all of them in one line of bytes."""
        new = [w for w in words if w not in self.places]
        if not new:
            return
        plain = [w for w in new if w and w == w.strip()]
        new = plain + [w for w in new if not w or w != w.strip()]
        a, b, want = self.first_ids(new, len(plain)), self.second.encode(new, num_threads=1), [b" " + w.encode() for w in new]
        exact = np.ones(len(new), bool)
        if b"".join([self.b_bytes[i] for ids in b for i in ids]) != b"".join(want):
            exact = np.array([w == b"".join([self.b_bytes[i] for i in y]) for y, w in zip(b, want)])
            a = a[exact[np.searchsorted(np.cumsum(list(map(len, want))), np.cumsum(self.a_size[a]))]]
            b, want = ([x if e else x[:0] for x, e in zip(side, exact)] for side in (b, want))
        n_b, b = np.array(list(map(len, b))), np.array([i for x in b for i in x], np.int64)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        word_end = np.cumsum([len(w) for w in want])
        every = np.sort(np.concatenate([a_end, b_end]), kind="stable")
        again = np.append(every[1:] == every[:-1], False)
        shared, every = every[again], every[~again]  # between two neighbouring ends lies one overlap
        links = (b[np.searchsorted(b_end, every)] << ID_BITS) | a[np.searchsorted(a_end, every)]
        until = lambda ends: np.searchsorted(ends, word_end, "right")
        n_a, n_groups, n_links = (np.diff(until(ends), prepend=0) for ends in (a_end, shared, every))
        # Ids in written order: by group, the first side before the second.
        group = np.concatenate([2 * np.searchsorted(shared, a_end), 2 * np.searchsorted(shared, b_end) + 1])
        closing = np.concatenate([shared[np.searchsorted(shared, ends)] == ends for ends in (a_end, b_end)]) if len(shared) else np.zeros(0, bool)
        offset = np.concatenate([a, b + 2 * len(self.a_bytes)]) + closing * np.concatenate([np.full(len(a), len(self.a_bytes)), np.full(len(b), len(self.b_bytes))])
        written = [self.marked[i] for i in offset[np.argsort(group, kind="stable")].tolist()]
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.sizes.extend(np.stack([n_a, n_b, n_groups, n_links, exact], 1).ravel())
        self.pair_start.extend(self.pairs.size + np.cumsum(n_links) - n_links)
        self.pairs.extend(links)

    def first_ids(self, words: list[str], plain: int) -> np.ndarray:
        """Ids of the first tokenizer for words that each follow a space. The first ``plain``
        words have no blank edges, so they are encoded as one text that is cut between them."""
        if self.fast is None:
            return np.array([i for e in self.first.encode_batch_fast([" " + w for w in words], add_special_tokens=False) for i in e.ids], np.int64)
        texts = ["".join([" " + w for w in words[i : min(i + 1000, plain)]]) for i in range(0, plain, 1000)] + [" " + w for w in words[plain:]]
        return np.array([i for t in texts for i in self.fast.encode_ordinary(t)], np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For a batch of texts: (tokens of each side, groups, links) per text, the written
        groups, and the sorted distinct records (pair << DOC_BITS | text) with their counts.
        A text is left without tokens if it is empty or a side does not give its bytes."""
        if len(self.places) > WORDS:
            self.forget()
        cut = [CUT.split(t) if t else [] for t in texts]
        self.learn(set().union(*cut))
        words = [[self.places[w] for w in c] for c in cut]
        sizes = self.sizes.data[: self.sizes.size].reshape(-1, 5)
        flat = np.array([i for w in words for i in w], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        wrong = np.unique(text[sizes[flat, 4] == 0])
        if len(wrong):
            keep = ~np.isin(text, wrong)
            flat, text = flat[keep], text[keep]
            for i in wrong:
                words[i] = []
        totals = np.stack([np.bincount(text, sizes[flat, i], len(texts)) for i in range(4)], 1).astype(np.int64)
        used, times = np.unique((text << 32) | flat, return_counts=True)
        text, flat = used >> 32, used & 0xFFFFFFFF
        n = sizes[flat, 3]
        at = np.repeat(self.pair_start.data[flat] - np.cumsum(n) + n, n) + np.arange(n.sum())
        records, counts = add_up((self.pairs.data[at] << DOC_BITS) | np.repeat(text, n), np.repeat(times, n))
        return totals, ["".join([self.groups[i] for i in w])[:-1] for w in words], records, counts


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, then the counts: compresses well."""
    steps = np.diff(keys, prepend=0).astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(steps.tobytes() + counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(12, -1)
    return np.cumsum(np.ascontiguousarray(raw[:8].T).view("<u8").ravel().astype(np.int64)), np.ascontiguousarray(raw[8:].T).view("<u4").ravel().astype(np.int64)


def merge(runs: dict[int, list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of sorted distinct pairs with their counts, from runs of frames.

    A heap holds the open frame of every run by its last record. Records up to the least
    of these are complete, so they are taken from all open frames at once. One frame per
    run is decompressed at a time. A pair cut by a block's end comes again in the next."""
    left = {run: iter(frames) for run, frames in runs.items()}
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    heap: list[tuple[int, int]] = []

    def advance(run: int) -> None:
        if (frame := next(left[run], None)) is None:
            held.pop(run, None)
        else:
            held[run] = unpack(frame)
            heapq.heappush(heap, (int(held[run][0][-1]), run))

    for run in runs:
        advance(run)
    while heap:
        bound, done = heap[0]
        parts = []
        for run, (keys, counts) in held.items():
            n = np.searchsorted(keys, bound, "right")
            parts.append((keys[:n], counts[:n]))
            held[run] = keys[n:], counts[n:]
        yield add_up(np.concatenate([k for k, _ in parts]) >> DOC_BITS, np.concatenate([c for _, c in parts]))
        while heap and heap[0][0] <= bound:
            advance(heapq.heappop(heap)[1])


_ALIGNERS: dict[int, WordAligner] = {}


def write_runs(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Align every text once and stage two kinds of rows: documents with their totals, and
    frames of runs (``frame`` is set)."""
    with open(tokenizer_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    keyed = common.keyed_texts(docs)
    kind = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"{DOCUMENT_SQL.format(kind)}, {RUN_SQL}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = WordAligner(*shared.value)
        aligner = _ALIGNERS[key]
        at = first = TaskContext.get().partitionId() << 33
        held, size, types = [], 0, None

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in types], types)

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = add_up(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]))
            radix = (keys >> (DOC_BITS + ID_BITS)) % RADIX
            for r in range(RADIX):
                some, n = keys[radix == r], counts[radix == r]
                parts = [slice(i, i + FRAME) for i in range(0, len(some), FRAME)]
                if parts:
                    same = lambda v, t: pa.array([v] * len(parts), t)
                    yield rows(len(parts), radix=same(r, pa.int32()), run_id=same(first, pa.int64()), first_at=same(first, pa.int64()), frame=pa.array([pack(some[p], n[p]) for p in parts], pa.binary()), largest=pa.array([int(some[p][-1]) for p in parts], pa.int64()))

        for batch in common.slices(batches):
            types = types or pa.schema([("doc_id", batch.schema.field("doc_id").type), *[(n, pa.int64()) for n in ("at", "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("radix", pa.int32()), ("run_id", pa.int64()), ("first_at", pa.int64()), ("frame", pa.binary()), ("largest", pa.int64())])
            totals, groups, keys, counts = aligner.align(batch.column("text").to_pylist())
            held.append((keys + (at - first), counts))
            size += len(keys)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield rows(batch.num_rows, doc_id=batch.column("doc_id"), at=pa.array(np.arange(at, at + batch.num_rows)), groups_sha256=pa.array(digests), **{n: pa.array(totals[:, i]) for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))})
            at += batch.num_rows
            if size >= RUN or at - first >= (1 << DOC_BITS) - 256:
                yield from flush()
                held, size, first = [], 0, at
        if size:
            yield from flush()

    return common.stage(keyed.mapInArrow(run, schema), "token-pair-runs")


def count_pairs(runs: DataFrame) -> DataFrame:
    """(radix, part, pair, n): how often each pair of ids is linked, merged run by run."""
    def run(table: pa.Table) -> pa.Table:
        frames: dict[int, list[bytes]] = {}
        for r in table.select(["run_id", "largest", "frame"]).sort_by([("run_id", "ascending"), ("largest", "ascending")]).to_pylist():
            frames.setdefault(r["run_id"], []).append(r["frame"])
        found = list(merge(frames))
        keys, counts = add_up(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))
        return pa.table({"pair": pa.array(keys), "n": pa.array(counts)})

    merged = runs.groupBy("radix", "part").applyInArrow(run, "pair long, n long")
    return merged.groupBy("pair").agg(F.sum("n").alias("n"))


def shares(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """(at, n_best, count_sum) of documents, one row per document and radix."""
    def run(frames: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, n, best = (known.column(c).to_numpy() for c in ("pair", "n", "best"))
        found = [np.empty((0, 3), np.int64)]  # a part may hold pairs but no run
        for first, frame in zip(frames.column("first_at").to_pylist(), frames.column("frame").to_pylist()):
            keys, counts = unpack(frame)
            where, doc = np.searchsorted(pairs, keys >> DOC_BITS), keys & ((1 << DOC_BITS) - 1)
            # Whole numbers beyond 2**53 would lose digits in a weighted bincount.
            docs, place = np.unique(doc, return_inverse=True)
            sums = np.zeros((len(docs), 2), np.int64)
            np.add.at(sums, place, np.stack([counts * best[where], counts * n[where]], 1))
            found.append(np.column_stack([docs + first, sums]))
        rows = np.concatenate(found)
        return pa.table({name: pa.array(rows[:, i]) for i, name in enumerate(("at", "n_best", "count_sum"))})

    return runs.groupBy("radix", "part").cogroup(totals.groupBy("radix", "part")).applyInArrow(run, "at long, n_best long, count_sum long")


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over ``docs`` (doc_id, text). Returns

    * the pairs: (a_id, b_id, n, best), where ``best`` marks the largest count of a b_id,
      ties included;
    * one row per document: (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best,
      count_sum), the last two over its links.

    The first tokenizer is a byte-level one of the tokenizers library, the second a
    SentencePiece model with byte fallback. Null and empty texts, and texts whose bytes a
    side does not give back, have no tokens. Repeated rows and null ids are kept; an empty
    table gives empty tables; other columns are ignored."""
    staged = write_runs(docs, tokenizer_path, model_path)
    runs = staged.where("frame is not null").select("radix", "run_id", "first_at", "frame", "largest")
    most = runs.groupBy("radix").agg(F.sum(F.octet_length("frame")).alias("size")).agg(F.max("size")).first()[0] or 0
    parts = 1 + most // MERGE_BYTES
    runs = runs.withColumn("part", F.pmod(F.xxhash64("run_id"), F.lit(parts)).cast("int"))
    second = F.shiftright("pair", ID_BITS)
    # Partitioned by the second id: at most as many rows as the first vocabulary has entries.
    counted = common.stage(count_pairs(runs).withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy(second))).cast("long")), "token-pairs")
    totals = counted.select((second % RADIX).cast("int").alias("radix"), F.explode(F.sequence(F.lit(0), F.lit(int(parts) - 1))).alias("part"), "pair", "n", "best")
    given = shares(runs, totals).groupBy("at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = staged.where("frame is null").select("doc_id", "at", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(given, "at", "left").drop("at")
    pairs = counted.select(F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("a_id"), second.cast("int").alias("b_id"), "n", (F.col("best") == 1).alias("best"))
    return pairs, documents.fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how its links fare in the corpus."""
    folder = os.environ["TOKENIZER_DIR"] if None in (tokenizer_path, model_path) else ""
    _, documents = align_tokens(common.table(spark, source_dir, "documents"), tokenizer_path or os.path.join(folder, "byte_bpe_50k.json"), model_path or os.path.join(folder, "piece_bpe_32k.model"))
    return documents
