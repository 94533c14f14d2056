"""Cheapest repairs of damaged conversations.

A repaired conversation is empty, or an optional system message followed by pairs of user
and assistant messages. Each row may be kept (free), given the other role (1) or deleted
(2); an empty message may be inserted anywhere (5). Blank rows and repeated rows must go,
and a row that breaks off costs 5 more unless it is deleted. Of the cheapest repairs the
one whose edits, written as D, I, K and R, come first in ASCII order is taken.

Rows are put in order and cut into blocks of at most ``BLOCK`` rows, so that one very long
conversation is repaired by many tasks. Every block finds its best edits between each pair
of outer states; a second step then chooses the states at which the blocks meet."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.llm import common

BLOCK = 256
BLANKS = r"[\x20\x09-\x0D]"

# States by the last message written: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"  # the initials of the last three states; any other initial fits nowhere
COMPLETE = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def after(state: int) -> int:
    """The message that may be written next, besides a leading system message."""
    return ASSISTANT if state == USER else USER


def code(initial: F.Column, fault: F.Column) -> F.Column:
    """A row as one letter: A-D for a system row without and with each fault, E-H for a
    user row, I-L for an assistant row, M-P for any other."""
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(65 + 4 * place + fault)


class Lattice:
    """The edits of one block: nodes are (rows used, state), edges are edits. Messages are
    inserted before a row; at the end of the block only with ``last``, so that the same
    edits are never split between two blocks in two ways."""

    def __init__(self, rows: str, last: bool):
        self.rows, self.last = [divmod(ord(r) - 65, 4) for r in rows], last

    def moves(self, row: int, state: int) -> Iterator[tuple[int, str, int]]:
        """(cost, edit, next state) of the edits that use a row."""
        initial, fault = self.rows[row]
        yield DELETE, "D", state
        if fault in (BLANK, DUPLICATE):
            return
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if initial + 1 == after(state) or (initial + 1 == SYSTEM and state == START):
            yield KEEP + extra, "K", initial + 1
        yield REROLE + extra, "R", after(state)

    def ahead(self, node: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
        row, state = node
        if row < len(self.rows):
            for cost, edit, then in self.moves(row, state):
                yield cost, edit, (row + 1, then)
        if row < len(self.rows) or self.last:
            yield INSERT, "I", (row, after(state))

    def behind(self, node: tuple[int, int]) -> Iterator[tuple[int, str, tuple[int, int]]]:
        row, state = node
        for before in range(4):
            if row:
                for cost, edit, then in self.moves(row - 1, before):
                    if then == state:
                        yield cost, edit, (row - 1, before)
            if after(before) == state and (row < len(self.rows) or self.last):
                yield INSERT, "I", (row, before)

    def cheapest(self, begin: int, end: int) -> tuple[int, str] | None:
        """Cost and edits of the best way from state ``begin`` to state ``end``, by searches
        from both sides that stop once no cheaper or equal way can be left.

        Only keeping a row is free, and it always uses a row. So nodes of equal cost are
        settled in the order of the rows used, and a settled node has its least edits. Ways
        of equal cost to one node are never prefixes of each other, so the least edits of
        both halves make the least whole."""
        size = len(self.rows)
        sides = [({(0, begin): (0, "")}, {}, [(0, 0, begin)], self.ahead), ({(size, end): (0, "")}, {}, [(0, 0, end)], self.behind)]
        best = float("inf")
        while all(side[2] for side in sides) and sides[0][2][0][0] + sides[1][2][0][0] <= best:
            which = sides[0][2][0][0] > sides[1][2][0][0]
            found, settled, heap, edges = sides[which]
            other = sides[not which][0]
            cost, used, state = heapq.heappop(heap)
            node = (size - used if which else used, state)
            if node in settled:
                continue
            settled[node] = found[node]
            if node in other:
                best = min(best, cost + other[node][0])
            for price, edit, then in edges(node):
                label = (cost + price, edit + found[node][1] if which else found[node][1] + edit)
                if then not in settled and (then not in found or label < found[then]):
                    found[then] = label
                    heapq.heappush(heap, (label[0], size - then[0] if which else then[0], then[1]))
        first, second = {(0, begin): (0, ""), **sides[0][1]}, {(size, end): (0, ""), **sides[1][1]}
        ways = [(c + second[node][0], edits + second[node][1]) for node, (c, edits) in first.items() if node in second]
        for node, (c, edits) in first.items():
            ways += [(c + price + second[then][0], edits + edit + second[then][1]) for price, edit, then in self.ahead(node) if then in second]
        return min(ways, default=None)


@lru_cache(maxsize=1 << 15)
def block_ways(rows: str, first: bool, last: bool) -> tuple[tuple[int, ...], tuple[int, ...], tuple[str, ...]]:
    """Cost, place in ASCII order and edits of the best way between each pair of outer
    states (4 * begin + end). Pairs that cannot be joined cost -1."""
    lattice = Lattice(rows, last)
    ways = [lattice.cheapest(b, e) if (b == START or not first) and (e in COMPLETE or not last) else None for b in range(4) for e in range(4)]
    edits = ["" if w is None else w[1] for w in ways]
    order = {e: i for i, e in enumerate(sorted(set(edits)))}
    return tuple(-1 if w is None else w[0] for w in ways), tuple(order[e] for e in edits), tuple(edits)


def join_blocks(blocks: list[tuple[list[int], list[int]]]) -> tuple[int, list[int]]:
    """Total cost and the way (4 * begin + end) that each block takes, from the costs and
    ASCII places of its ways. A state is reached by the cheapest and then ASCII-least
    edits; ``places`` orders the edits that lead to each state so far."""
    costs, places, steps = {START: 0}, {START: 0}, []
    for prices, order in blocks:
        reached = {}
        for begin, cost in costs.items():
            for end in range(4):
                if (price := prices[4 * begin + end]) >= 0:
                    label = (cost + price, places[begin], order[4 * begin + end], begin)
                    reached[end] = min(label, reached.get(end, label))
        edits = sorted({label[1:3] for label in reached.values()})
        costs = {end: label[0] for end, label in reached.items()}
        places = {end: edits.index(label[1:3]) for end, label in reached.items()}
        steps.append({end: label[3] for end, label in reached.items()})
    state = min((s for s in COMPLETE if s in costs), key=lambda s: (costs[s], places[s]))
    total, taken = costs[state], []
    for step in reversed(steps):
        taken.append(4 * step[state] + state)
        state = step[state]
    return total, taken[::-1]


def messages(rows: str, begin: int, edits: str) -> list[tuple[str, int, str | None]]:
    """(edit, row used or -1, new role if any) of each edit in turn."""
    state, row, out = begin, 0, []
    for edit in edits:
        if edit == "K":
            state = (ord(rows[row]) - 65) // 4 + 1
        elif edit != "D":
            state = after(state)
        out.append((edit, -1 if edit == "I" else row, {USER: "user", ASSISTANT: "assistant"}[state] if edit in "RI" else None))
        row += edit != "I"
    return out


def ordered_rows(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The rows by conversation and turn, with their place in the whole table and their
    first fault: (at, conv_id, turn, role, text, initial, fault).

    Rows are range-partitioned, so a long conversation spreads over tasks. Rows of one turn
    follow by role and a hash of the text; equal rows are next to each other."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    plain = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    plain = plain.withColumn("digest", F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    placed = common.stage(plain.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "conversation-rows")
    repeated = placed.groupBy("conv_id", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("c"), F.col("digest").alias("d"), "first")
    joined = placed.join(repeated, placed.conv_id.eqNullSafe(F.col("c")) & (placed.digest == F.col("d")), "left")
    seen = F.regexp_replace("text", f"{BLANKS}+$", "")
    fault = F.when(seen == "", BLANK).when(F.col("at") > F.col("first"), DUPLICATE).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return joined.select("at", "conv_id", "turn", "role", "text", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def solve_blocks(rows: DataFrame) -> DataFrame:
    """One row per conversation and block, with its rows as letters (``rows``), its best
    ways and how many neighbours in it are out of turn."""
    block = F.col("at").bitwiseAND(-BLOCK)
    found = rows.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", code(F.col("initial"), F.col("fault")).alias("code")))).alias("codes"))
    ends = found.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high")).withColumnRenamed("conv_id", "c")
    found = found.join(ends, found.conv_id.eqNullSafe(F.col("c"))).select(
        "conv_id", "block", F.col("codes")[0]["at"].alias("first_at"), F.array_join("codes.code", "").alias("rows"), (F.col("block") == F.col("low")).alias("first"), (F.col("block") == F.col("high")).alias("last")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.select(["rows", "first", "last"]).to_pydict()
            costs, places, edits = zip(*map(block_ways, part["rows"], part["first"], part["last"])) if batch.num_rows else ((), (), ())
            added = [pa.array(costs, pa.list_(pa.int32())), pa.array(places, pa.list_(pa.int32())), pa.array(edits, pa.list_(pa.string()))]
            yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "costs", "places", "edits"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return common.stage(found.mapInArrow(run, f"{types}, costs array<int>, places array<int>, edits array<string>"), "conversation-blocks")


def choose_ways(blocks: DataFrame) -> DataFrame:
    """Per conversation its cost and, per block in order, the way taken: (conv_id, cost,
    block, way). A conversation is held as a few small numbers for every ``BLOCK`` rows."""
    listed = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs", "places"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches, 64):
            taken = [join_blocks([(p["costs"], p["places"]) for p in parts]) for parts in batch.column("parts").to_pylist()]
            yield pa.record_batch([batch.column("conv_id"), pa.array([t[0] for t in taken], pa.int64()), pa.array([t[1] for t in taken], pa.list_(pa.int32())), pa.array([[p["block"] for p in parts] for parts in batch.column("parts").to_pylist()], pa.list_(pa.int64()))], ["conv_id", "cost", "ways", "blocks"])

    kind = blocks.schema["conv_id"].dataType.simpleString()
    found = listed.mapInArrow(run, f"conv_id {kind}, cost long, ways array<int>, blocks array<long>")
    return found.select("conv_id", "cost", F.explode(F.arrays_zip("blocks", "ways")).alias("p")).select("conv_id", "cost", F.col("p.blocks").alias("block"), F.col("p.ways").alias("way"))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repair every conversation of ``rows``. Returns three tables:

    * the rows in order with their faults (:func:`ordered_rows`),
    * the edits per conversation and block: (conv_id, cost, block, audit),
    * the edited messages: (conv_id, block, step, edit, role, text), deleted ones included.

    Null roles and texts count as one space, a null turn comes first, and rows without a
    conversation id form one conversation. Equal rows beyond the first are duplicates. An
    empty table gives empty tables; other columns are ignored."""
    placed = common.stage(ordered_rows(rows, conv_col, turn_col, role_col, text_col), "conversation-faults")
    blocks = solve_blocks(placed)
    ways = choose_ways(blocks).withColumnsRenamed({"conv_id": "c", "block": "b"})
    taken = blocks.join(ways, blocks.conv_id.eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).select("conv_id", "cost", "block", "first_at", "rows", "way", F.get("edits", F.col("way")).alias("audit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            out = []
            for r in batch.to_pylist():
                out += [(r["conv_id"], r["block"], i, edit, None if row < 0 else r["first_at"] + row, role) for i, (edit, row, role) in enumerate(messages(r["rows"], r["way"] // 4, r["audit"]))]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string()])], ["conv_id", "block", "step", "edit", "used", "new_role"])

    taken = common.stage(taken, "conversation-edits")
    steps = taken.mapInArrow(run, f"conv_id {taken.schema['conv_id'].dataType.simpleString()}, block long, step int, edit string, used long, new_role string")
    texts = placed.select("at", "role", "text")
    edited = steps.join(texts, F.col("used") == F.col("at"), "left").select("conv_id", "block", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return placed, taken.select("conv_id", "cost", "block", "audit"), edited


def text_digests(edited: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of each conversation's remaining messages, written
    ``role:text`` and joined by line breaks. A digest needs its text in order, so each
    conversation streams through one task, message by message."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, done = None, None, []
        for batch in common.slices(batches, 4096):
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield pa.record_batch([pa.array([d[0] for d in done], batch.schema.field("conv_id").type), pa.array([d[1] for d in done])], ["conv_id", "repaired_sha256"])
                done = []
            kind = batch.schema.field("conv_id").type
        if digest is not None:
            yield pa.record_batch([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = edited.where("edit <> 'D'").select("conv_id", "block", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").mapInArrow(run, f"conv_id {lines.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def summarize_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: its missing turns (``gaps``), the rows with each fault,
    neighbours out of turn (``illegal``), and cost, edits and digest of the repair."""
    placed, taken, edited = repair_conversations(rows)
    n = lambda fault: F.count_if(F.col("fault") == fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = placed.groupBy("conv_id").agg(gaps.alias("gaps"), n(BLANK).alias("blank"), n(DUPLICATE).alias("duplicate"), n(TRUNCATED).alias("truncated"))
    return combine(counts, out_of_turn(placed), audits(taken), text_digests(edited))


def out_of_turn(placed: DataFrame) -> DataFrame:
    """(conv_id, illegal): neighbouring rows other than system-user, user-assistant and
    assistant-user. Neighbours are found inside blocks; only block ends are compared across
    them, so no task reads a whole long conversation."""
    block = F.col("at").bitwiseAND(-BLOCK)
    inside = placed.groupBy("conv_id", block.alias("block")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "initial"))), lambda x: F.when(x["initial"].isin("s", "u", "a"), x["initial"]).otherwise("x")), "").alias("turns"))
    whole = inside.groupBy("conv_id").agg(
        F.sum(F.aggregate(F.sequence(F.lit(1), F.length("turns")), F.lit(0), lambda n, i: n + (~F.substring(F.col("turns"), i, F.lit(2)).isin("su", "ua", "au") & (i < F.length("turns"))).cast("int"))).alias("inner"),
        F.array_sort(F.collect_list(F.struct("block", F.left("turns", F.lit(1)).alias("head"), F.right("turns", F.lit(1)).alias("tail")))).alias("ends"),
    )
    across = F.size(F.filter("ends", lambda x, i: (i > 0) & ~F.concat(F.get("ends", i - 1)["tail"], x["head"]).isin("su", "ua", "au")))
    return whole.select("conv_id", (F.col("inner") + across).cast("long").alias("illegal"))


def audits(taken: DataFrame) -> DataFrame:
    """(conv_id, cost, audit): the edits of all blocks in order."""
    return taken.groupBy("conv_id").agg(F.max("cost").alias("cost"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"]), "").alias("audit"))


def combine(*parts: DataFrame) -> DataFrame:
    """Tables with one row per conversation side by side, null ids included."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    names = [c for c in out.columns if c != "conv_id"]
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return out.groupBy("conv_id").agg(*[F.coalesce(F.max(c), F.lit(empty.get(c, 0))).alias(c) for c in names])
