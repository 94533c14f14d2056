"""Suffix order and common prefixes of many short byte strings, by induced sorting.

Only suffixes that start at a local minimum are compared. All others follow from the suffix
one byte later: a sweep upwards over the first bytes orders those that fall, a sweep
downwards those that rise. Each sweep takes suffixes from a queue per first byte and puts
their predecessors into later queues, together with the length of the prefix they share
with the one before. Queues, once they hold more than ``MEMORY`` bytes, go on in temporary
files that vanish with the task."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20  # suffixes handled at a time
MEMORY = 128 << 20
SEVEN = np.uint64(0x7F7F7F7F7F7F7F7F)
STEP = 7  # most bytes that one name stands for


class Spill:
    """A place for arrays: in memory up to a limit, then in a temporary file."""

    def __init__(self, limit: int = MEMORY):
        self.limit, self.held, self.file = limit, 0, None

    def put(self, array: np.ndarray):
        if self.held + array.nbytes <= self.limit:
            self.held += array.nbytes
            return array
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        self.file.write(np.ascontiguousarray(array).data)
        return at, len(array), array.dtype

    def get(self, kept, drop: bool = True) -> np.ndarray:
        if isinstance(kept, np.ndarray):
            self.held -= kept.nbytes * drop
            return kept
        at, size, kind = kept
        self.file.seek(at)
        return np.frombuffer(self.file.read(size * kind.itemsize), kind)


class Queue:
    """Suffix positions in order, each with the prefix length shared with the one before."""

    def __init__(self, spill: Spill):
        self.spill, self.parts = spill, deque()

    def put(self, at: np.ndarray, shared: np.ndarray) -> None:
        self.parts.append((len(at), self.spill.put(at), self.spill.put(shared)))

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The next suffixes, about ``CHUNK`` of them."""
        found, size = [], 0
        while self.parts and (not size or size + self.parts[0][0] <= CHUNK):
            n, at, shared = self.parts.popleft()
            found.append((self.spill.get(at), self.spill.get(shared)))
            size += n
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def read(self, backwards: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes, which stay in the queue. Backwards, a prefix length refers to the
        suffix that then comes before; the first one's is 0."""
        if not backwards:
            for _, at, shared in self.parts:
                yield self.spill.get(at, False), self.spill.get(shared, False)
            return
        carry = 0
        for _, at, shared in reversed(self.parts):
            at, shared = self.spill.get(at, False), self.spill.get(shared, False)
            yield at[::-1], np.concatenate([[carry], shared[:0:-1]]).astype(np.uint8)
            carry = shared[0]


def range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """min(values[low : high + 1]) for many ranges, from minima over powers of two."""
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    table = [values]
    for i in range(int(level.max(initial=0))):
        step = 1 << i
        table.append(np.concatenate([np.minimum(table[-1][:-step], table[-1][step:]), table[-1][-step:]]))
    table = np.stack(table)
    return np.minimum(table[level, low], table[level, high - (1 << level) + 1])


def rank_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Dense ranks of the pairs, the order of the pairs, and how many differ. Pairs that fit
    into a word together with their place are sorted as words, which is much faster."""
    n = len(high)
    bits = [int(x).bit_length() for x in (low.max(initial=0), max(n - 1, 0), high.max(initial=0))]
    if sum(bits) < 64:
        packed = (((high << bits[0]) | low) << bits[1]) | np.arange(n)
        packed.sort()
        order = packed & ((1 << bits[1]) - 1)
        packed >>= bits[1]
        new = packed[1:] != packed[:-1]
    else:
        order = np.lexsort((low, high))
        new = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    ranks = np.empty(n, np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(new)])[:n]
    return ranks, order, int(new.sum()) + 1


class SuffixSorter:
    """Orders the suffixes of ``strings`` by their first ``width`` bytes, or to their end."""

    def __init__(self, strings: list[bytes], width: int):
        self.width = width
        # Bytes move up by one, which UTF-8 leaves room for, and 0 ends each string.
        raw = np.frombuffer(b"\xff".join(strings) + b"\xff" * (width + 16), np.uint8)
        self.text = (raw + np.uint8(1))
        self.size = sum(map(len, strings)) + len(strings)
        self.words = np.ndarray((len(self.text) - 7,), ">u8", self.text, strides=(1,))
        lengths = np.array(list(map(len, strings)), np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.spill = Spill()

    def minima(self) -> np.ndarray:
        """Starts of runs of one byte between larger bytes; every end mark is one."""
        text = self.text[: self.size]
        runs = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        values = text[runs].astype(np.int16)
        return runs[1:][(values[1:] < values[:-1]) & np.concatenate([values[2:] > values[1:-1], [True]])]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that suffixes at ``a`` and ``b`` share, up to ``width`` and to an end mark."""
        out, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        for at in range(0, self.width, 8):
            x, y = self.words[a[open_] + at].astype(np.uint64), self.words[b[open_] + at].astype(np.uint64)
            # The top bit of each byte that differs or is an end mark; the highest one counts.
            other = x ^ y
            stops = ((((other & SEVEN) + SEVEN) | other) | ~(((x & SEVEN) + SEVEN) | x)) & ~SEVEN
            same = 8 - np.frexp(stops.astype(np.float64))[1] // 8
            out[open_] += same
            open_ = open_[same == 8]
            if not len(open_):
                break
        return np.minimum(out, self.width).astype(np.uint8)

    def ordered_minima(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the local minima in suffix order, with shared prefixes.

        The text between two minima gets a name in byte order; names of twice as many pieces
        come from pairs of names, until no name splits further or ``width`` is covered."""
        stars = self.minima()
        gaps = np.diff(np.append(stars, self.size))
        gaps[self.text[stars] == 0] = 1
        count = -(-gaps // STEP)
        place = np.repeat(np.cumsum(count) - count, count)
        inner = np.arange(len(place)) - place
        pieces = np.repeat(stars, count) + STEP * inner
        length = np.minimum(STEP, np.repeat(gaps, count) - STEP * inner)
        # Up to the first byte of the next piece. A minimum there follows anything else that
        # has the same bytes, so the rest is filled with the largest value.
        rest = (np.uint64(8) * (7 - length).astype(np.uint64))
        keys = self.words[pieces].astype(np.uint64) | ((np.uint64(1) << rest) - np.uint64(1))
        ends = self.text[pieces] == 0
        keys[ends] = 0
        left = np.flatnonzero(ends)[np.searchsorted(np.flatnonzero(ends), np.arange(len(pieces)))] - np.arange(len(pieces))
        part = lambda shift, bits: ((keys >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)
        ranks = part(43, 21)
        for shift, bits in ((22, 21), (0, 22)):
            ranks, _, known = rank_pairs(ranks, part(shift, bits))
        span = 1
        while span < self.width:
            ahead = np.zeros(len(ranks), np.int64)
            ahead[:-span] = ranks[span:]
            ahead[left < span] = 0
            ranks, _, names = rank_pairs(ranks, ahead)
            span *= 2
            if names == known:
                break
            known = names
        first = np.cumsum(count) - count
        stars = stars[rank_pairs(ranks[first], np.zeros(len(first), np.int64))[1]]
        shared = np.zeros(len(stars), np.uint8)
        shared[1:] = self.shared(stars[:-1], stars[1:])
        return stars, shared

    def sweep(self, seeds: list[Queue], down: bool) -> list[Queue]:
        """Order the suffixes that precede others: upwards the falling ones, from the minima
        in ``seeds``; downwards the rising ones, from the falling ones."""
        text, queues, out = self.text, [Queue(self.spill) for _ in range(256)], [Queue(self.spill) for _ in range(256)]
        least = np.full(256, -1, np.int64)  # shared by all sources since the last one put into a queue
        last = None

        def spread(at: np.ndarray, shared: np.ndarray, allowed) -> None:
            before = text[at - 1]
            before[at == 0] = 0
            put = np.flatnonzero(allowed(before) & (before > 0))
            put = put[np.argsort(before[put], kind="stable")]
            values, begins = np.unique(before[put], return_index=True)
            lowest = np.minimum(least, int(shared.min()))
            if len(put):
                low = np.concatenate([[0], put[:-1] + 1])
                low[begins] = 0
                found = range_least(shared, low, put).astype(np.int64)
                found[begins] = np.minimum(found[begins], least[values])
                found = np.minimum(found + 1, self.width).astype(np.uint8)
                tails = np.minimum.accumulate(np.append(shared, np.uint8(self.width))[::-1])[::-1]
                for value, i, j in zip(values.tolist(), begins.tolist(), [*begins[1:].tolist(), len(put)]):
                    queues[value].put(at[put[i:j]] - 1, found[i:j])
                    lowest[value] = tails[put[j - 1] + 1]
            least[:] = lowest

        for value in range(255, 0, -1) if down else range(256):
            last = None
            while queues[value].parts:
                at, shared = queues[value].take()
                out[value].put(at, shared)
                spread(at, shared, (lambda b: b <= value) if down else (lambda b: b >= value))
                last = at[-1:]
            for i, (at, shared) in enumerate(seeds[value].read(backwards=down)):
                if i == 0:
                    shared = shared.copy()
                    shared[0] = 0 if last is None else self.shared(last, at[:1])[0]
                spread(at, shared, (lambda b: b < value) if down else (lambda b: b > value))
        return out

    def groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, group starts) of suffixes that share their first ``width`` bytes with
        another one, in suffix order."""
        stars, shared = self.ordered_minima()
        values = self.text[stars]
        cuts = np.searchsorted(values, np.arange(257))
        seeds = [Queue(self.spill) for _ in range(256)]
        for value in range(256):
            for i in range(cuts[value], cuts[value + 1], CHUNK):
                part = slice(i, min(i + CHUNK, cuts[value + 1]))
                seeds[value].put(stars[part], shared[part])
        falling = self.sweep(seeds, False)
        rising = self.sweep(falling, True)
        for value in range(1, 256):
            parts = [*falling[value].read()]
            ups = [*rising[value].read(backwards=True)]
            if parts and ups:
                at, common = ups[0]
                common = common.copy()
                common[0] = self.shared(parts[-1][0][-1:], at[:1])[0]
                ups[0] = at, common
            parts += ups
            if not parts:
                continue
            at, common = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]) >= self.width
            common[0] = False
            member = common | np.append(common[1:], False)
            yield at[member], np.flatnonzero(~common[member])
