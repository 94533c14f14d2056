"""Document log-likelihood under a gated recurrent language model.

Frequent words form a lexicon that the network predicts; every other word is the symbol
RARE for the network, and its own probability comes from the corpus counts. So the model
gives each text a proper probability whatever words it holds, while the network and what
is sent to the tasks stay the same size for any corpus."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, labelled

CLASSES = 112  # the softmax picks a class, then a word of that class
EDGES = (2 * np.arange(CLASSES + 1)) ** 2  # where classes begin: frequent words are in small ones, so most words cost little
SYMBOLS = int(EDGES[-1])
CLASS_OF = np.repeat(np.arange(CLASSES), np.diff(EDGES))
END, RARE = 0, 1
HIDDEN = 32
LANES, STEPS = 128, 32  # texts side by side and words per window while learning
TASK_WORDS = 1 << 24  # words that one task learns from, unless there are more free cores
COUNTED = SYMBOLS - 2  # words whose counts every task knows; the counts of others are joined


def words_of(text: bytes) -> list[bytes]:
    """Words at ASCII white space, A-Z in lower case."""
    return text.lower().split()


# ---------------------------------------------------------------------------- counts
def word_counts(docs: DataFrame, held: int = 400_000) -> DataFrame:
    """(word, c) over all texts, with the ends of texts under the empty word. A task sums
    up to ``held`` distinct words at a time before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "c"])
            found.clear()
            return out

        found: Counter = Counter()
        for batch in common.slices(batches):
            for text in common.utf8(batch.column("text")):
                found.update(words_of(text))
            found[b""] += batch.num_rows
            if len(found) > held:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c")).where("c > 0")


# ---------------------------------------------------------------------------- network
def adjust(weights: np.ndarray, squares: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """One step up the gradient, shorter for weights that have moved much already."""
    squares += gradient * gradient
    gradient *= rate
    gradient /= np.sqrt(squares) + 1e-6
    weights += gradient


def summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their ``rows[:, i]``: neighbours of one key are added
    until none is left."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows.take(order, 1)
    while True:
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        odd = (np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))) % 2 == 1
        if not odd.any():
            return keys, rows
        at = np.flatnonzero(odd)
        rows[:, at - 1] += rows.take(at, 1)
        left = np.flatnonzero(~odd)
        keys, rows = keys[left], rows.take(left, 1)


@dataclass
class Network:
    """``inputs`` holds what each symbol adds to the three gates, ``turns`` what the state
    adds; ``classes`` and ``words`` (with a last column for the bias) give the two softmaxes."""

    inputs: np.ndarray
    turns: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    @staticmethod
    def start(counts: np.ndarray) -> Network:
        """Random gates; the biases alone already give the observed shares of symbols."""
        rng, share = np.random.default_rng(0), counts + 0.5
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        classes, words = small(CLASSES, HIDDEN + 1) * 0.1, small(SYMBOLS, HIDDEN + 1) * 0.1
        of_class = np.add.reduceat(share, EDGES[:-1])
        classes[:, -1] = np.log(of_class / share.sum())
        words[:, -1] = np.log(share / of_class[CLASS_OF])
        return Network(small(3, SYMBOLS, HIDDEN), small(HIDDEN, 3 * HIDDEN), classes, words)

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.turns, self.classes, self.words]

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple:
        """One word further: the new state, and what the way back needs."""
        given, turned = self.inputs.take(symbols, 1), h @ self.turns.reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2)
        gates, fresh = given[:2], given[2]
        gates += turned[:2]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates
        fresh += reset * turned[2]
        np.tanh(fresh, out=fresh)
        return fresh + keep * (h - fresh), (keep, reset, fresh, turned[2], h)

    def log_probabilities(self, h: np.ndarray, target: np.ndarray, squares: Network | None = None, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of ``target`` after each state. With ``squares``, also
        returns the gradient of the mean by the states and adjusts both softmaxes, each class
        of words right after its use."""
        order = np.argsort(target, kind="stable")
        h1 = np.ones((len(h), HIDDEN + 1), h.dtype)
        h1[:, :-1], target = h[order], target[order]
        group, result, back = CLASS_OF[target], np.zeros(len(h), h.dtype), np.zeros_like(h) if squares else None

        def softmax(at: slice, weights: np.ndarray, hit: np.ndarray) -> np.ndarray | None:
            x, cells = h1[at], np.arange(len(hit)) * len(weights) + hit
            scores = x @ weights.T  # states lie between -1 and 1, so these stay in range
            right = scores.take(cells)
            np.exp(scores, out=scores)
            total = scores @ np.ones(len(weights), scores.dtype)
            result[at] += right - np.log(total)
            if squares:
                scores.ravel()[cells] -= total
                share = (-1 / len(h) / total)[:, None].astype(h.dtype)
                back[at] += (scores @ weights[:, :-1]) * share
                return scores.T @ (x * share)

        slopes = [softmax(slice(i, i + 1024), self.classes, group[i : i + 1024]) for i in range(0, len(h), 1024)]
        if squares:
            adjust(self.classes, squares.classes, sum(slopes), rate)
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at, own = slice(edges[c], edges[c + 1]), slice(EDGES[c], EDGES[c + 1])
            slope = softmax(at, self.words[own], target[at] - EDGES[c])
            if squares:
                adjust(self.words[own], squares.words[own], slope, rate)
        placed = np.empty_like(order)
        placed[order] = np.arange(len(order))
        return result[placed], back[placed] if squares else None

    def learn(self, lines: np.ndarray, h: np.ndarray, squares: Network, rate: float) -> np.ndarray:
        """Truncated backpropagation over one window (steps + 1, lanes) of symbols; the
        state at its end is returned for the next window. A state is cleared after END."""
        states, notes, alive, size = [], [], (lines != END)[:, :, None], lines[1:].size
        for symbols, on in zip(lines[:-1], alive):
            h, note = self.step(symbols, h * on)
            states.append(h)
            notes.append(note)
        back = self.log_probabilities(np.concatenate(states), lines[1:].ravel(), squares, rate)[1].reshape(len(states), -1, HIDDEN)
        turns, flow, most = np.ascontiguousarray(self.turns.T).reshape(3, HIDDEN, HIDDEN), np.zeros_like(h), 10 / size
        given, moved = np.empty((3, *back.shape), h.dtype), 0
        for t in range(len(states) - 1, -1, -1):
            keep, reset, fresh, turned, before = notes[t]
            flow += back[t]
            np.minimum(flow, most, out=flow)  # or it can grow without bound in long windows
            np.maximum(flow, -most, out=flow)
            by_keep, by_reset, by_fresh = given[:, t]
            np.multiply(flow, 1 - keep, out=by_keep)
            np.multiply(by_keep, 1 - fresh * fresh, out=by_fresh)
            by_keep *= keep
            by_keep *= before - fresh
            by_turned = by_fresh * reset
            np.multiply(by_turned, turned, out=by_reset)
            by_reset *= 1 - reset
            flow *= keep
            flow += by_keep @ turns[0]
            flow += by_reset @ turns[1]
            flow += by_turned @ turns[2]
            flow *= alive[t]
            moved = moved + np.concatenate([before.T @ by_keep, before.T @ by_reset, before.T @ by_turned], 1)
        adjust(self.turns, squares.turns, moved, rate)
        used, slopes = summed(lines[:-1].ravel(), given.reshape(3, size, HIDDEN))
        own, past = self.inputs.take(used, 1), squares.inputs.take(used, 1)
        adjust(own, past, slopes, rate)
        self.inputs[:, used], squares.inputs[:, used] = own, past
        return h


def spell(lexicon: dict[bytes, int], text: bytes) -> list[int]:
    get = lexicon.get
    return [get(w, RARE) for w in words_of(text)]


def learn_locally(network: Network, texts: Iterator[list[int]], rate: float, least: int = 40) -> int:
    """Adjust ``network`` to the texts and return their words and ends. Texts that fill fewer
    than ``least`` windows are read again until that many have been learned."""
    kept, seen = [], 0

    def noted() -> Iterator[list[int]]:
        nonlocal seen
        for text in texts:
            seen += len(text) + 1
            if seen < least * LANES * STEPS:
                kept.append(text)
            yield text

    learn_pass(network, noted(), rate)
    for _ in range(min(least, least * LANES * STEPS // max(1, seen)) if seen else 0):
        learn_pass(network, iter(kept), rate)
    return seen


def learn_pass(network: Network, texts: Iterator[list[int]], rate: float) -> None:
    """One pass over the texts, each ended by END and laid end to end in lanes."""
    squares = Network(*[np.full_like(p, 1e-6) for p in network.parts()])
    lanes, h = [[END] for _ in range(LANES)], np.zeros((LANES, HIDDEN), np.float32)
    for text in texts:
        min(lanes, key=len).extend([*text, END])
        while min(map(len, lanes)) > STEPS:
            h = network.learn(np.array([lane[: STEPS + 1] for lane in lanes]).T, h, squares, rate)
            for lane in lanes:
                del lane[:STEPS]
    while True:  # what is left: fewer lanes, so longer windows
        left = [i for i, lane in enumerate(lanes) if len(lane) > 1]
        if not left:
            break
        lanes, h = [lanes[i] for i in left], h[left]
        steps = min(max(map(len, lanes)) - 1, 16 * STEPS, LANES * STEPS // len(left))
        window = np.full((steps + 1, len(left)), END)
        for i, lane in enumerate(lanes):
            window[: min(len(lane), steps + 1), i] = lane[: steps + 1]
        h = network.learn(window, h, squares, rate)
        lanes = [lane[steps:] for lane in lanes]


def packed(network: np.ndarray, words: int) -> pa.RecordBatch:
    """A flat network in half precision, which is far finer than the tasks' networks differ."""
    return pa.record_batch([pa.array([network.astype(np.float16).tobytes()], pa.binary()), pa.array([words], pa.int64())], ["network", "words"])


def mean_network(learned: DataFrame, parts: int, fan_in: int = 8) -> Network | None:
    """The mean of the tasks' networks, weighted by the words each has seen. Tasks average
    them in levels, ``fan_in`` at a time, so the driver gets a single one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = 0.0, 0
        for batch in common.slices(batches, 1):
            own = batch.column("words")[0].as_py()
            total, words = total + np.frombuffer(batch.column("network")[0].as_py(), np.float16) * np.float64(own), words + own
        if words:
            yield packed(total / words, words)

    while parts > 1:
        parts = -(-parts // fan_in)
        learned = learned.repartition(parts).mapInArrow(add, "network binary, words long")
    found = learned.first()
    if found is None:
        return None
    flat, empty = np.frombuffer(found["network"], np.float16), Network.start(np.ones(SYMBOLS))
    ends = np.cumsum([p.size for p in empty.parts()])
    return Network(*[flat[e - p.size : e].reshape(p.shape).astype(np.float32) for e, p in zip(ends, empty.parts())])


def train(docs: DataFrame, lexicon: dict[bytes, int], counts: np.ndarray, rounds: int = 1, rate: float = 0.2) -> Network:
    """Learn from all texts. In each round every task adjusts its own copy of the network to
    its texts, and the mean of the copies is where the next round starts. Small partitions are
    learned together, so that the networks to average stay few beside the texts."""
    spark, network = docs.sparkSession, Network.start(counts)
    texts = docs.select("text").coalesce(max(1, spark.sparkContext.defaultParallelism, int(counts.sum()) // TASK_WORDS))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(pickle.dumps((network, lexicon)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, known = pickle.loads(shared.value)
            words = learn_locally(own, (spell(known, t) for b in common.slices(batches) for t in common.utf8(b.column("text"))), rate)
            if words:
                yield packed(np.concatenate([p.ravel() for p in own.parts()]), words)

        parts = texts.rdd.getNumPartitions()
        network = mean_network(texts.mapInArrow(run, "network binary, words long"), parts) or network
    return network


def log_likelihoods(network: Network, texts: list[np.ndarray], lanes: int = 512, steps: int = 32) -> np.ndarray:
    """log10 probability of each whole text with its end. Texts of similar length run side
    by side; the state goes from window to window until a text ends."""
    result = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for first in range(0, len(order), lanes):
        group = order[first : first + lanes]
        sizes = np.array([len(texts[i]) + 1 for i in group])
        h = np.zeros((len(group), HIDDEN), np.float32)
        for at in range(0, sizes[0], steps):
            active = int((sizes > at).sum())
            window = np.full((steps + 1, active), END)
            for lane in range(active):
                text = texts[group[lane]]
                piece = text[max(0, at - 1) : at + steps]
                window[at == 0 :, lane][: len(piece)] = piece
            h, states, targets, owners = h[:active], [], [], []
            for t in range(min(steps, sizes[0] - at)):
                on = int((sizes > at + t).sum())
                h = network.step(window[t, :on], h[:on])[0]
                states.append(h)
                targets.append(window[t + 1, :on])
                owners.append(np.arange(on))
            found = network.log_probabilities(np.concatenate(states), np.concatenate(targets))[0]
            result[group[:active]] += np.bincount(np.concatenate(owners), found, active)
    return result / np.log(10)


# ---------------------------------------------------------------------------- scoring
def score_texts(docs: DataFrame, train_on: Callable[[DataFrame], DataFrame], at_once: int = 4 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-likelihood of every whole text under a model of the rows ``train_on`` selects:
    (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the log10 probability that the network gives the text and its end;
    ``base_score`` is that of single-word counts with one added to each. Words are counted
    over all training texts; rare words meet their counts in a join, so no task or driver
    holds the vocabulary. A task runs the network over about ``at_once`` words at a time.

    Null and empty texts have only their end. Repeated rows and null ids are kept. Without
    training texts every word is unknown and the scores are those of an untrained model."""
    keyed = common.keyed_texts(docs, id_col, text_col)
    learning = train_on(keyed)
    counts = common.stage(word_counts(learning), "language-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.where("word <> ''").orderBy(F.desc("c"), "word").limit(COUNTED).collect()
    ends = counts.where("word = ''").first()
    codes = {r["word"].encode(): i + 2 for i, r in enumerate(frequent)}
    times = np.array([ends["c"] if ends else 0, 0, *[r["c"] for r in frequent]], float)
    known = np.zeros(SYMBOLS)
    known[: len(times)] = times[:SYMBOLS]
    known[RARE] = outside = total - int(known.sum())
    network = train(learning, {w: i for w, i in codes.items() if i < SYMBOLS}, known)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps((network, codes, np.log10(times + 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, codes, logs = pickle.loads(shared.value)
        row = TaskContext.get().partitionId() << 40
        waiting, symbols, size = [], [], 0

        def score() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).append_column("score", pa.array(log_likelihoods(model, symbols), pa.float64()))
            return table.combine_chunks().to_batches()[0]

        for batch in common.slices(batches):
            texts = [words_of(t) for t in common.utf8(batch.column("text"))]
            coded = [np.array([codes.get(w, RARE) for w in words], np.int32) for words in texts]
            rare = [Counter([words[i] for i in np.flatnonzero(c == RARE)]) for words, c in zip(texts, coded)]
            columns = {
                "row": pa.array(range(row, row + len(texts)), pa.int64()),
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(c) + 1 for c in coded], pa.int64()),
                "n_rare": pa.array([sum(r.values()) for r in rare], pa.int64()),
                "n_outside": pa.array([int(((c == RARE) | (c >= SYMBOLS)).sum()) for c in coded], pa.int64()),
                "base": pa.array([logs[c].sum() + logs[END] for c in coded], pa.float64()),
                "outside": pa.array([logs[c[c >= SYMBOLS]].sum() for c in coded], pa.float64()),
                "rare": pa.array([list(r) for r in rare], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                "times": pa.array([list(r.values()) for r in rare], pa.list_(pa.int32())),
            }
            row += len(texts)
            waiting.append(pa.record_batch(list(columns.values()), list(columns)))
            symbols += [np.where(c < SYMBOLS, c, RARE).astype(np.int32) for c in coded]
            size += sum(map(len, coded))
            if size >= at_once:
                yield score()
                waiting, symbols, size = [], [], 0
        if waiting:
            yield score()

    kind = keyed.schema["doc_id"].dataType.simpleString()
    scored = common.stage(keyed.mapInArrow(run, f"row long, doc_id {kind}, n_tokens long, n_rare long, n_outside long, base double, outside double, rare array<string>, times array<int>, score double"), "language-scores")
    words = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    seen = words.join(counts, "word").groupBy("row").agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("logs"))
    n, logs = F.coalesce("n", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    end_unknown = F.lit(0 if ends else 1)
    outside_types = distinct - min(len(frequent), SYMBOLS - 2) - (1 if ends else 0)
    return scored.drop("rare", "times").join(seen, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + n - end_unknown).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.col("outside") + logs - F.col("n_outside") * float(np.log10(outside + outside_types + 1))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them."""
    held_out = labelled.bucket(F.col("doc_id"), 7) == 2
    scored = score_texts(common.table(spark, source_dir, "documents"), lambda docs: docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
