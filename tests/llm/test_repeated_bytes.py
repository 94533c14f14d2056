"""Repeated passages against a plain search, and suffix groups against all substrings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adstar.llm import common, repeated_bytes, suffix_sorting


def plain_groups(strings, width):
    found, before = {}, 0
    for s in strings:
        for i in range(len(s) - width + 1):
            found.setdefault(s[i : i + width], []).append(before + i)
        before += len(s) + 1
    return {tuple(places) for places in found.values() if len(places) > 1}


@pytest.mark.parametrize("chunk, memory", [(1 << 20, 1 << 27), (7, 50)])
def test_suffix_groups(monkeypatch, chunk, memory):
    monkeypatch.setattr(suffix_sorting, "CHUNK", chunk)
    monkeypatch.setattr(suffix_sorting, "Spill", lambda kind=suffix_sorting.Spill: kind(memory))
    random.seed(1)
    for _ in range(400):
        letters = random.choice([b"ab", b"a", b"abcdefgh ", bytes(range(245))])
        base = [bytes(random.choices(letters, k=random.randint(1, 40))) for _ in range(random.randint(1, 8))]
        strings = sorted({*base, *[b[random.randint(0, 5) :] + bytes(random.choices(letters, k=3)) for b in base]})
        width = random.choice([1, 2, 3, 5, 9, 12, 17])
        found = {tuple(sorted(g.tolist())) for at, first in suffix_sorting.SuffixSorter(strings, width).groups() if len(at) for g in np.split(at, first[1:])}
        assert found == plain_groups(strings, width)


def plain_removal(texts, width):
    """(removed, spans, kept) per text, from the first document of every string."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        for i in range(len(text) - width + 1):
            first.setdefault(text[i : i + width], doc)
    for doc, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first[text[i : i + width]] < doc:
                gone[i : i + width] = b"\x01" * width
        out.append((sum(gone), sum(g and not b for b, g in zip(b"\x00" + gone, gone)), bytes(c for c, g in zip(text, gone) if not g)))
    return out


def test_removal_matches_a_plain_search(spark, odd):
    texts = [r["text"] for r in common.table(spark, odd, "documents").orderBy("doc_id").limit(400).collect()]
    passage = "A passage that several documents share, made up for this test. "
    texts += [None, "", "x" * 3000, "x" * 500 + "é" * 300, "ü" + passage * 3, passage, passage[1:], "y" + passage, "z" * 49, "z" * 49]
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor string, start int").repartition(5)
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert found == dict(enumerate(plain_removal([(t or "").encode() for t in texts], 50)))


def test_rows_without_or_with_repeated_ids(spark):
    text = "The same made-up words stand in every row of this small table, again and again."
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeated_bytes.remove_repeats(docs).collect())
    assert found == [(0, 0), (3, 0), (3, 0), (4, len(text))]
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
