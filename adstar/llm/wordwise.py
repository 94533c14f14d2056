"""Whole-text tokenization through cached pieces.

A byte-level BPE tokenizer first cuts a text at fixed places and never merges across
them, for instance before the space that follows a word. Cutting there gives pieces that
repeat a lot. Texts are cut and put together again as Arrow columns, a batch at a time;
each distinct piece of a batch is looked up once, and goes through the tokenizers library
if the worker has not met it."""

from __future__ import annotations

import re
from collections.abc import Callable
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# A space with a visible character on both sides.
CUT = re.compile(r" (?<=\S )(?=\S)")

# Classes of bytes. WIDE ones begin a character of two bytes that is not white space.
SOLID = np.array([32 < b < 127 for b in range(256)])
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
STOP = np.array([chr(b) in ",.;:!?" for b in range(256)])
WIDE = np.array([0xC3 <= b <= 0xDF for b in range(256)])

# A space and letters: the next such word never changes how this one is encoded.
WORD = re.compile(rb" (?:[A-Za-z]|[\xc3-\xdf][\x80-\xbf])+")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column without nulls, and where each text starts,
    with the end of the last."""
    column = texts.cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.empty(0, np.uint8)
    return data, starts - starts[0]


def word_ends(data: np.ndarray) -> np.ndarray:
    """Places where the tokenizer always cuts, whatever surrounds them: a space, or a line
    break, after a visible character; a single line break before one; a stop after a letter."""
    before, here = data[:-1], data[1:]
    solid = SOLID[before]
    blank = (here == 32) | (here == 10)
    found = (blank & solid) | (LETTER[before] & STOP[here])
    found[1:] |= blank[1:] & WIDE[data[:-2]]
    found[1:] |= (before[1:] == 10) & solid[:-1] & SOLID[here[1:]]
    return np.flatnonzero(found) + 1


def encode_pieces(
    texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray], ids_of: Callable[[list[bytes]], list[bytes]], size: int = 16 << 20
) -> pa.Array:
    """The joined ids of every text's pieces. ``cuts`` tells where to cut joined texts, and
    ``ids_of`` the ids of distinct pieces. About ``size`` bytes of text are cut at a time."""
    data, starts = text_bytes(texts)
    done, at = [], 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
        done.append(_encode_part(data[starts[at] : starts[end]], starts[at : end + 1] - starts[at], cuts, ids_of))
        at = end
    return pa.concat_arrays(done) if done else pa.array([], pa.large_binary())


def _encode_part(data: np.ndarray, starts: np.ndarray, cuts: Callable, ids_of: Callable) -> pa.Array:
    marks = np.zeros(len(data) + 1, bool)
    marks[starts] = marks[cuts(data)] = True
    bounds = np.flatnonzero(marks)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    ids = pa.array(ids_of(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
    _, lengths, joined = ids.buffers()
    ends = np.frombuffer(lengths, np.int64)[: len(bounds)] if len(ids) else np.zeros(1, np.int64)
    texts = ends[np.searchsorted(bounds, starts)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(texts), joined or pa.py_buffer(b"")])


class PieceCache:
    """Token ids (little-endian unsigned 32-bit) of pieces. When it outgrows ``budget``
    bytes, its content becomes the older half, from which pieces still in use come back."""

    def __init__(self, tokenizer: Tokenizer, budget: int = 94 << 20):
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.tokenizer, self.budget, self.held = tokenizer, budget, 0
        vocabulary, added = tokenizer.get_vocab(), tokenizer.get_added_tokens_decoder()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # a byte-level vocabulary writes each byte as one character
            self.lengths[i] = len(token.encode()) if i in added else len(token)

    def ids_of(self, pieces: list[bytes]) -> list[bytes]:
        if self.held > self.budget:
            self.recent, self.older, self.held = {}, self.recent, 0
        recent, older, is_word = self.recent, self.older, WORD.fullmatch
        new = [p for p in pieces if p not in recent]
        if older:
            self.put({p: older[p] for p in new if p in older})
            new = [p for p in new if p not in older]
        words = [p for p in new if is_word(p)]
        for at in range(0, len(words), 500):
            self.learn(words[at : at + 500])
        rest = [p for p in new if p not in recent]
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in rest], add_special_tokens=False)
        self.put({p: pack(f"<{len(ids)}I", *ids) for p, ids in zip(rest, (e.ids for e in encoded))})
        return [recent[p] for p in pieces]

    def learn(self, words: list[bytes]) -> None:
        """Encode words that each begin with a space as one text. Tokens keep all bytes, so
        their lengths tell which belong to which word."""
        ids = np.array(self.tokenizer.encode_batch_fast([b"".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(self.lengths[ids])
        cuts = np.cumsum([len(w) for w in words])
        last = np.searchsorted(ends, cuts)
        if last[-1] != len(ids) - 1 or (ends[last] != cuts).any():
            return  # not a plain byte-level tokenizer: words are encoded one by one
        joined, at = ids.tobytes(), [0, *(4 * last + 4).tolist()]
        self.put({word: joined[start:end] for word, start, end in zip(words, at, at[1:])})

    def put(self, known: dict[bytes, bytes]) -> None:
        self.recent.update(known)
        self.held += sum(map(len, known)) + sum(map(len, known.values())) + 150 * len(known)


class WholeTextEncoder:
    """The ids that the tokenizers library gives for whole texts, without added special
    tokens; special strings inside a text are treated as the library does by default."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = PieceCache(self.tokenizer)
        special = [np.frombuffer(t.content.encode(), np.uint8) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = any(len(word_ends(t)) for t in special)  # a special string must not be cut

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return np.empty(0, np.int64) if self.whole else word_ends(data)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of a column without nulls, as binary values."""
        return encode_pieces(texts, self.cuts, self.pieces.ids_of)


_ENCODERS: dict[int, WholeTextEncoder] = {}


def encoder(tokenizer_json: str) -> WholeTextEncoder:
    """One encoder per worker process and tokenizer file."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = WholeTextEncoder(tokenizer_json)
    return _ENCODERS[key]
