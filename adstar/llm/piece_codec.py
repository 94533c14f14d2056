"""SentencePiece BPE encoding by backtracking over longest matches, and decoding."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common
from adstar.llm.wordwise import encode_pieces

SPACE = "▁"  # how pieces write a space


def space_runs(data: np.ndarray) -> np.ndarray:
    """Where runs of written spaces begin in UTF-8 bytes."""
    at = np.flatnonzero(data[:-2] == 0xE2)
    at = at[(data[at + 1] == 0x96) & (data[at + 2] == 0x81)]
    return at[np.diff(at, prepend=-4) != 3]


class BacktrackingEncoder:
    """Encodes as merging by score would, without merging the text itself.

    From each position the longest matching piece is tried first. A piece may follow
    another only if merging the two together would leave exactly these two; a position
    from which nothing fits is marked in a bit field and never entered again. Each prefix
    of a text has one valid encoding, so the first path that reaches the end is it.

    No piece holds a space after another character, so text is cut before each run of
    spaces and every distinct part is encoded once per worker."""

    def __init__(self, model: bytes, budget: int = 80 << 20):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        self.ids = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that span words; this encoder cuts texts at spaces")
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.packed = {p: np.array([i], "<u4").tobytes() for p, i in self.ids.items()}
        self.bytes = [np.array([sp.piece_to_id(f"<0x{b:02X}>")], "<u4").tobytes() for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for p in self.ids:
            self.automaton.add_word(p, len(p))
        self.widest = max(map(len, self.ids))
        # The longest piece that each piece begins with, itself left out.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.known_run = re.compile("([" + re.escape("".join(self.characters)) + "]+)")
        self.neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was known before ``words`` outgrew the budget
        self.held, self.budget = 0, budget

    def merge(self, text: str) -> list[str]:
        """Merge adjacent pieces, best score first and leftmost among equals."""
        piece, right = list(text), list(range(1, len(text) + 1))
        left, scores = list(range(-1, len(text) - 1)), self.scores
        queue = [(-scores[text[i : i + 2]], i, text[i : i + 2]) for i in range(len(text) - 1) if text[i : i + 2] in scores]
        heapq.heapify(queue)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = right[i]
            if not piece[i] or j >= len(piece) or piece[i] + piece[j] != joined:
                continue
            piece[i], piece[j], right[i] = joined, "", right[j]
            if right[j] < len(piece):
                left[right[j]] = i
                if (new := joined + piece[right[j]]) in scores:
                    heapq.heappush(queue, (-scores[new], i, new))
            if left[i] >= 0 and (new := piece[left[i]] + joined) in scores:
                heapq.heappush(queue, (-scores[new], left[i], new))
        return [p for p in piece if p]

    def compatible(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if key not in self.pairs:
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            self.pairs[key] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return self.pairs[key]

    def longest(self, text: str, at: int) -> str:
        """The longest piece that ``text`` has at ``at``, where a known character stands."""
        rest = text[at : at + self.widest]
        piece, shorter = rest[: self.automaton.longest_prefix(rest)], self.shorter
        while piece not in shorter:
            piece = piece[:-1]
        return piece

    def backtrack(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        failed, at, before, path, size = bytearray(len(text) // 8 + 1), 0, "", [], len(text)
        pairs, shorter, piece = self.pairs, self.shorter, self.longest(text, 0)
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get((before, piece))
                    if fits or (fits is None and self.compatible(before, piece)):
                        path.append(piece)
                        at, before = end, piece
                        piece = self.longest(text, at) if at < size else ""
                        break
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = path.pop()
                at, before, piece = at - len(last), path[-1] if path else "", shorter[last]
        return path

    def encode_part(self, part: str) -> bytes:
        """Ids of one part; characters outside the vocabulary become their bytes."""
        if 2 < len(part) < 64 and part[-2:] not in self.neighbours:  # no piece spans the last two characters
            return self.cached(part[:-1]) + self.cached(part[-1])
        if self.characters.issuperset(part) and part[:2] != SPACE * 2:
            packed = self.packed
            return b"".join([packed[p] for p in self.backtrack(part)])
        if part.startswith(SPACE * 2):  # runs of spaces have pieces of equal score, so pair checks can't settle them
            known = self.merge
        else:
            known = self.backtrack
        out = []
        for i, run in enumerate(self.known_run.split(part)):
            if i % 2:
                out += [self.packed[p] for p in known(run)]
            else:
                out += [self.bytes[b] for b in run.encode()]
        return b"".join(out)

    def cached(self, part: str) -> bytes:
        ids = self.words.get(part)
        if ids is None:
            ids = self.older.get(part) or self.encode_part(part)
            if self.held > self.budget:
                self.words, self.older, self.held = {}, self.words, 0
            self.words[part] = ids
            self.held += len(part) + len(ids) + 150
        return ids

    def encode_all(self, texts: list[str]) -> pa.Array:
        """Ids of whole texts as little-endian unsigned 32-bit integers, no end id."""
        normal = pa.array([self.library.normalize(t) for t in texts], pa.large_string())
        return encode_pieces(normal, space_runs, lambda parts: [self.cached(p.decode()) for p in parts])

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0].as_py()


_ENCODERS: dict[int, BacktrackingEncoder] = {}


def encoder(model: bytes) -> BacktrackingEncoder:
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = BacktrackingEncoder(model)
    return _ENCODERS[key]


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model, add its end id, and decode
    the ids again: (doc_id, ids array<int>, decoded string), one row per input row.

    Null and empty texts have only the end id and decode to ''. Repeated rows and null
    ids are kept. With ``carry`` the input row comes along as ``row``."""
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(shared.value)
        end = np.array([codec.library.eos_id()], "<u4").tobytes()
        for batch in common.slices(batches, 1024):
            coded = [np.frombuffer(ids + end, "<i4") for ids in codec.encode_all(batch.column("text").to_pylist()).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in coded])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(coded)))
            decoded = pa.array([codec.library.decode(c.tolist()) for c in coded], pa.string())
            yield common.result(batch, ids=ids, decoded=decoded)

    keyed = common.keyed_texts(docs, id_col, text_col, carry)
    return keyed.mapInArrow(convert, common.result_schema(keyed, "ids array<int>, decoded string"))


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids per document, with digests of the ids and of the decoded text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_and_decode(common.table(spark, source_dir, "documents"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
