"""The CSV reader against Python's own parser, with files split at every kind of place."""

from __future__ import annotations

import csv
import io
import random

import pytest

from adstar.schemas import FEED_HEADERS
from adstar.sources import csv_files


def plain(content: str, feed: str) -> list[tuple]:
    text = content.removeprefix("﻿").replace("\r\n", "\n").replace("\r", "\n")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    names = [n.strip() for n in records[0]] if records else []
    return [(i, *[r[names.index(h)] if h in names and names.index(h) < len(r) else "" for h in FEED_HEADERS[feed]]) for i, r in enumerate(records[1:], 2)]


def made_up_file(rng: random.Random) -> str:
    header = [*FEED_HEADERS["regions"], "Notes"]
    rng.shuffle(header)
    cells = ["", "a", " b ", "1.234,5", 'say "hi"', "two\nlines", "\n\n", '"', '""', "x,y", "Đà Nẵng", "long " * 30]
    out, end = io.StringIO(newline=""), rng.choice(["\n", "\r\n", "\r"])
    writer = csv.writer(out, lineterminator=end, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
    writer.writerow(header)
    for _ in range(rng.randint(0, 60)):
        writer.writerow([rng.choice(cells) for _ in range(rng.choice([7, 7, 7, 8, 3]))])
        out.write(end * rng.choice([0, 0, 0, 1, 2]))
    text = out.getvalue()
    return rng.choice(["", "﻿"]) + (text.rstrip("\r\n") if rng.random() < 0.3 and not text.rstrip("\r\n").endswith('"\n') else text)


@pytest.mark.parametrize("block", ["128m", "100b"])
def test_records_of_split_files_match_the_parser(spark, scratch, block):
    rng, want = random.Random(11), []
    for i in range(25):
        content = made_up_file(rng)
        with open(f"{scratch}/file{i:02}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(content)
        want += [(f"file{i:02}.csv", *r) for r in plain(content, "regions")]
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, block)
        lines = csv_files.csv_lines(spark, scratch)
        found = [(r["source_file"].rsplit("/", 1)[1], *tuple(r)[1:]) for r in csv_files.read_csv_feed(spark, scratch, "regions").collect()]
        assert (lines.where("block > 0").count() > 0) == (block == "100b")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(found) == sorted(want)
