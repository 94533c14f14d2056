"""Secret scanning over an incremental ledger of text versions."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common, ledger
from adstar.session import run_dir

# Kind, pattern, whether letters match in either case, the group whose length counts, and
# the least length. Matches are taken left to right without overlap, then short ones go.
BASE_RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", False, 0, 16),
    ("hex", r"[0-9a-f]+", False, 0, 32),
]
# A private key goes up to its END line. Where that is missing, it has its header fields,
# the long runs of base64 after them and one short last line. Line breaks can be escaped.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:"
    r"(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[rn])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:(?:\s|\\[rn])*+[A-Za-z0-9+/]{16,}+=*+)++(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]++=*+(?![^\s\\]))?)?)"
)
# Publicly documented credential formats that the base rules do not name.
FORMAT_RULES = [
    ("private_key", PRIVATE_KEY, False, 0, 1),
    ("forge_token", r"gh[pousr]_[A-Za-z0-9]+", False, 0, 40),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", False, 0, 40),
]
RULES = BASE_RULES + FORMAT_RULES

SPANS = "array<struct<kind:string,start:int,end:int>>"


def quick_form(pattern: str, group: int, least: int) -> str:
    """For a single run of characters, ask for the least length in the pattern itself:
    the same matches, without stopping at every short run."""
    return f"{pattern[:-1]}{{{least},}}" if group == 0 and re.fullmatch(r"\[[^\]]+\]\+", pattern) else pattern


def find_spans(text: str, rules: list[tuple]) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of ``rules``."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, ledger_dir: str | None = None, rules: list[tuple] = RULES, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Secrets in every whole text: (doc_id, n_bytes, spans), one row per input row.

    Each row is one version of a path. Its text is addressed by content; only pairs of
    text and rule set that the ledger has not seen are scanned, and the findings are
    joined back to every row with that text. Changing a rule changes the rule version,
    which scans everything anew. ``ledger_dir`` is a folder on shared storage that later
    runs can reuse (default: a new one for this run).

    Null and empty texts have no spans; repeated rows and null ids are kept. With ``carry``
    the input row comes along as ``row``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(kind, re.compile(quick_form(p, group, least), re.ASCII | (re.IGNORECASE if folded else 0)), group, least) for kind, p, folded, group, least in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in common.slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, compiled)] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("digest"), pa.array(spans, kind)], ["digest", "spans"])

    version = hashlib.sha256(json.dumps(rules).encode()).hexdigest()
    folder = ledger_dir or run_dir(docs.sparkSession, "secret-ledger")
    return ledger.complete(common.keyed_texts(docs, id_col, text_col, carry), folder, version, f"spans {SPANS}", scan)


def joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: F.Column, spans: F.Column, mask: str = "[secret]") -> F.Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise(acc["done"]).alias("done"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(merged["done"], F.substring(text, merged["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secret counts per document, a digest of the base findings and all spans."""
    found = scan_secrets(common.table(spark, source_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin([r[0] for r in BASE_RULES]))
    return found.select("doc_id", *[of(r[0]) for r in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
