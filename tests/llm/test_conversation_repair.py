"""Conversation repair against all paths and a plain reading of made-up damaged chats."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from adstar.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, block string"


def brute(rows):
    """Least (cost, edits) by trying every edit of every row, over (initial, fault) pairs.
    ``best`` maps a written state to its least label; up to three inserts are tried in a row."""
    step = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def inserts(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                for new in step[state].replace("s", ""):
                    best[new] = min(best.get(new, (999, "")), (cost + 5, edits + "I"))
        return best

    for initial, fault in rows:
        now = {}
        for state, (cost, edits) in inserts(best).items():
            ways = [(state, 2, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                ways += [(initial, extra, "K")] if initial and initial in step[state] else []
                ways += [(new, 1 + extra, "R") for new in step[state].replace("s", "")]
            for new, price, edit in ways:
                now[new] = min(now.get(new, (999, "")), (cost + price, edits + edit))
        best = now
    return min(label for state, label in inserts(best).items() if state in ("", "a"))


FAULTS = ["sound", "blank", "duplicate", "truncated"]


def letters(rows):
    return "".join(chr(65 + 4 * ("sua".find(i) % 4 if i else 3) + FAULTS.index(f)) for i, f in rows)


def test_both_searches_find_the_least_edits():
    every = [(i, f) for i in ("s", "u", "a", "") for f in FAULTS]
    random.seed(3)
    cases = [list(c) for n in range(3) for c in itertools.product(every, repeat=n)] + [random.choices(every, [9, 1, 1, 1, 20, 1, 1, 2, 20, 1, 1, 2, 2, 0, 0, 0], k=random.randint(3, 14)) for _ in range(1500)]
    for rows in cases:
        costs, _, edits = repair.block_ways(letters(rows), True, True)
        assert min((c, e) for c, e in zip(costs, edits) if c >= 0) == brute(rows), rows


def test_blocks_joined_give_the_same_edits():
    random.seed(4)
    for _ in range(800):
        rows = random.choices([(i, f) for i in ("s", "u", "a", "") for f in FAULTS], [6, 1, 1, 1, 20, 1, 1, 2, 20, 1, 1, 2, 2, 0, 0, 0], k=random.randint(2, 16))
        cuts = sorted(random.sample(range(1, len(rows)), min(len(rows) - 1, random.randint(1, 4))))
        parts = [letters(rows[a:b]) for a, b in zip([0, *cuts], [*cuts, len(rows)])]
        ways = [repair.block_ways(p, i == 0, i == len(parts) - 1) for i, p in enumerate(parts)]
        total, taken = repair.join_blocks([w[:2] for w in ways])
        assert (total, "".join(w[2][t] for w, t in zip(ways, taken))) == brute(rows), (rows, cuts)


def plain_summary(rows):
    """The expected row of one conversation, from its (turn, role, text) in order."""
    seen, found, blanks = set(), [], " \t\n\x0b\x0c\r"
    for _, role, text in rows:
        end = text.rstrip(blanks)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "sound"
        seen.add((role, text))
        found.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
    cost, audit = brute(found)
    left, last, out = iter(rows), None, []
    for edit in audit:
        row = next(left) if edit != "I" else (None, "", "")
        if edit != "D":
            role = row[1] if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            out.append(f"{role}:{row[2]}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[0] + b[0] for a, b in itertools.pairwise(found)]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **{f: sum(x == f for _, x in found) for f in FAULTS[1:]},
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest(),
    }


# Made-up chats for this test; faults are put in on purpose.
CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "Because.")],
    2: [(1, "user", "A?"), (1, "user", "A?"), (4, "assistant", "B")],
    3: [(0, "user", " \t"), (3, "user", "")],
    4: [(None, "assistant", "First."), (2, "", "No role."), (3, "robot", "Odd.")],
    None: [(5, "user", "No id."), (6, "assistant", "x" * 100_000 + ".")],
    6: [(i, "user" if i % 3 else "assistant", f"Line {i % 400}" + "." * (i % 7 > 0)) for i in range(900)],
}


def test_summaries_of_small_and_long_conversations(spark):
    rows = [(c, t, r, x, "clash", "clash") for c, chat in CHATS.items() for t, r, x in chat] + [(7, 1, None, None, None, None)]
    random.Random(5).shuffle(rows)
    found = {r["conv_id"]: r.asDict() for r in repair.summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv, chat in {**CHATS, 7: [(1, " ", " ")]}.items():
        assert {k: v for k, v in found.pop(conv).items() if k != "conv_id"} == plain_summary(chat), conv
    assert not found
    assert repair.summarize_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("rows, edits", [("", ""), ("EI", "KK"), ("AEI", "KKK"), ("E", "D")])
def test_plain_cases(rows, edits):
    assert repair.Lattice(rows, True).cheapest(repair.START, repair.ASSISTANT if "I" in rows else repair.START)[1] == edits
