"""Token alignment against both libraries and a plain count of overlaps."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from adstar.llm import common, token_alignment

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "  two  blanks ", "tab\t and\nlines \n x", "<|endoftext|> in </s> text", "日本語 テキスト é", "x▁y", "unusual\x00 bytes 🙂", "word " * 9000, "the cat sat. The cat sat!", "the cat sat. The cat sat!", "don't 's  it's 12345 ..."]


def plain(texts):
    """Expected rows, from whole-text encodings and a walk over their byte ranges."""
    first, second = Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    byte_of = token_alignment.byte_alphabet()
    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text or ""))]
        if not text or {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {b" " + text.encode()}:
            found.append(None)
            continue
        links, groups, i, j, ai, bj, ids = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = ai + len(a[i][1]), bj + len(b[j][1])
            if end_a <= end_b:
                ids[0].append(a[i][0])
                i, ai = i + 1, end_a
            if end_b <= end_a:
                ids[1].append(b[j][0])
                j, bj = j + 1, end_b
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in ids))
                ids = ([], [])
        found.append((len(a), len(b), groups, links))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = {}
    for doc, row in enumerate(found):
        if row is None:
            out[doc] = (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = row
            out[doc] = (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return out, counts, best


def columns(rows):
    return {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for r in rows}


def test_alignment_matches_whole_texts(spark, odd, monkeypatch):
    texts = TEXTS + [r["text"] for r in common.table(spark, odd, "documents").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, at int, frame int")
    pairs, documents = token_alignment.align_tokens(docs.repartition(5), BPE, PIECES)
    want, counts, best = plain(texts)
    assert columns(documents.collect()) == want
    assert {(r["a_id"], r["b_id"]): (r["n"], r["best"]) for r in pairs.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}


def test_empty_table_and_split_merges(spark, monkeypatch):
    pairs, documents = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), BPE, PIECES)
    assert pairs.count() == documents.count() == 0
    monkeypatch.setattr(token_alignment, "MERGE_BYTES", 50)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert columns(token_alignment.align_tokens(docs.repartition(6), BPE, PIECES)[1].collect()) == plain(TEXTS)[0]


def test_merge_equals_a_plain_count():
    rng = np.random.default_rng(0)
    runs, every = {}, Counter()
    for run in range(7):
        keys = np.unique(rng.integers(0, 900, 3000) << token_alignment.DOC_BITS | rng.integers(0, 50, 3000))
        counts = rng.integers(1, 9, len(keys))
        runs[run] = [token_alignment.pack(keys[i : i + 100], counts[i : i + 100]) for i in range(0, len(keys), 100)]
        for k, n in zip(keys >> token_alignment.DOC_BITS, counts):
            every[int(k)] += int(n)
    found = Counter()
    for keys, counts in token_alignment.merge(runs):
        assert (np.diff(keys) > 0).all()
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    assert found == every
