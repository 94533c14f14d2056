"""Content and boilerplate lines by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, labelled

BLANK = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SHARES = (0.0, 0.02, 0.08, 0.2, 0.5)  # a share falls into the bin of the limits below it
MEASURES = 8
BINS = 6
WINDOW = 32  # lines of a training sequence


def level(part: int, whole: int) -> int:
    share = part / whole if whole else 0.0
    return sum(share > s for s in SHARES)


def measures(line: bytes, words: list[bytes], repeated: bool) -> tuple[int, ...]:
    """Binned properties of a line, one place in the weight table for each."""
    size, without = len(line), lambda some: len(line) - len(line.translate(None, some))
    return (
        level(without(SYMBOLS), size),
        BINS + level(without(CAPITALS), size),
        2 * BINS + level(without(DIGITS), size),
        3 * BINS + level(without(b"!?"), size),
        4 * BINS + level(len(words) - len(set(words)), len(words)),
        5 * BINS + min(BINS - 1, len(words).bit_length()),
        6 * BINS + (line[-1:] in (b".", b"!", b"?", b":", b'"')),
        7 * BINS + repeated,
    )


def read_lines(text: bytes) -> tuple[list[tuple[int, ...]], list[int], int]:
    """Measures and word counts of the lines that hold a word, and how many of these
    repeat an earlier line exactly."""
    seen: set[bytes] = set()
    found, counts, repeats = [], [], 0
    for line in text.split(b"\n"):
        if words := line.split():
            again = line in seen
            seen.add(line)
            repeats += again
            found.append(measures(line, words, again))
            counts.append(len(words))
    return found, counts, repeats


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    w = np.array([codes.setdefault(x, len(codes)) for x in words], np.int64)
    pairs = np.unique(w[:-1] * len(codes) + w[1:], return_inverse=True)[1]
    _, where, times = np.unique(pairs[:-1] * len(codes) + w[2:], return_inverse=True, return_counts=True)
    hit = np.flatnonzero(times[where] > 1)
    covered = np.zeros(len(w), bool)
    for shift in range(3):
        covered[hit + shift] = True
    return int(covered.sum())


@dataclass
class LineField:
    """A two-state field: ``weights`` favour content over boilerplate, ``moves[a, b]``
    scores a step from state a to state b (1 is content)."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, lines: list[tuple[int, ...]]) -> list[int]:
        """The most likely state of every line (Viterbi)."""
        if not lines:
            return []
        scores = self.weights[np.array(lines)].sum(1).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        zero, one, back = 0.0, scores[0], []
        for s in scores[1:]:
            back.append((m10 + one > m00 + zero, m11 + one >= m01 + zero))
            zero, one = max(m00 + zero, m10 + one), max(m01 + zero, m11 + one) + s
        state = int(one >= zero)
        states = [state]
        for from_one in reversed(back):
            state = int(from_one[state])
            states.append(state)
        return states[::-1]


def fit(content: list[str], boilerplate: list[str], steps: int = 300, rate: float = 0.05) -> LineField:
    """Maximize the conditional likelihood of line states by gradient steps. The lines of
    an example take the state of its kind. Without examples every line is content."""
    lines, states = [], []
    for texts, state in ((content, 1), (boilerplate, 0)):
        for t in texts:
            found = read_lines(t.encode())[0]
            lines += [found[i : i + WINDOW] for i in range(0, len(found), WINDOW)]
            states += [state] * (len(lines) - len(states))
    weights, moves = np.zeros(MEASURES * BINS), np.zeros((2, 2))
    if len(set(states)) < 2:
        return LineField(weights, moves)
    order = np.argsort([-len(x) for x in lines], kind="stable")
    sizes, y = np.array([len(lines[i]) for i in order]), np.array(states)[order]
    grid = np.zeros((len(lines), WINDOW, MEASURES), int)
    for row, i in enumerate(order):
        grid[row, : sizes[row]] = lines[i]
    inside = np.arange(WINDOW) < sizes[:, None]
    share = np.where(y == 1, 0.5 / (sizes * (y == 1)).sum(), 0.5 / (sizes * (y == 0)).sum())  # both kinds count alike
    params, mean, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, steps + 1):
        weights, moves = params[:-4], params[-4:].reshape(2, 2)
        emit = np.stack([np.zeros(inside.shape), weights[grid].sum(2)], 2) * inside[..., None]
        ahead, behind = [emit[:, 0]], [np.zeros((len(y), 2))]
        for t in range(1, WINDOW):
            moved = np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1) + emit[:, t]
            ahead.append(np.where(inside[:, t, None], moved, ahead[-1]))
        for t in range(WINDOW - 1, 0, -1):
            moved = np.logaddexp.reduce(moves + (emit[:, t] + behind[-1])[:, None, :], axis=2)
            behind.append(np.where(inside[:, t, None], moved, behind[-1]))
        behind = behind[::-1]
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        gradient = np.zeros_like(params)
        for t in range(WINDOW):
            on = inside[:, t]
            p = np.exp(ahead[t][on] + behind[t][on] - total[on, None])[:, 1]
            np.add.at(gradient, grid[on, t], ((y[on] - p) * share[on])[:, None])
            if t:
                joint = ahead[t - 1][on][:, :, None] + moves + (emit[on, t] + behind[t][on])[:, None, :] - total[on, None, None]
                gradient[-4:] -= (np.exp(joint) * share[on][:, None, None]).sum(0).ravel()
                gradient[-4] += share[on][y[on] == 0].sum()
                gradient[-1] += share[on][y[on] == 1].sum()
        gradient -= 1e-4 * params
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(params[:-4], params[-4:].reshape(2, 2))


MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words"]


def measure_lines(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Word and line counts of every whole text, with the words in content lines:
    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_words).

    Null and empty texts count 0 everywhere; repeated rows and null ids are kept. With
    ``carry`` the input row comes along as ``row``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            rows = []
            for text in common.utf8(batch.column("text")):
                lines, counts, repeats = read_lines(text)
                visible = text.translate(None, BLANK)
                rows.append((
                    sum(counts), len(visible.decode()), len(text) - len(text.translate(None, SYMBOLS)), repeats, repeated_words(text.split()),
                    sum(n for n, state in zip(counts, shared.value.label(lines)) if state),
                ))
            yield common.result(batch, **{name: pa.array(c, pa.int64()) for name, c in zip(MEASURED, zip(*rows))})

    keyed = common.keyed_texts(docs, id_col, text_col, carry)
    return keyed.mapInArrow(run, common.result_schema(keyed, ", ".join(f"{name} long" for name in MEASURED)))


def fit_from_labels(docs: DataFrame, labels: DataFrame, rows: int = 1000) -> LineField:
    """A field learned from up to ``rows`` labelled documents of each quality."""
    return fit(*labelled.quality_texts(docs, labels, rows))


def verdicts(measured: DataFrame, least_words: int = 50, most_repeats: int = 50, least_content: int = 50) -> DataFrame:
    """Adds ``base_failed`` (too short, or too many words in repeated windows) and
    ``kept``: not failed, and at least ``least_content`` percent of words in content lines."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (100 * F.col("content_words") >= least_content * F.col("n_words")))


def document_line_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line and repetition measures of every document, and whether it is kept."""
    docs = common.table(spark, source_dir, "documents")
    return verdicts(measure_lines(docs, fit_from_labels(docs, common.table(spark, source_dir, "labels"))))
