"""Near-duplicate documents by fast similarity sketches, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import common

SHINGLE = 5
PERCENT = 75
# A pair at the least similarity shares a band with probability 1 - (1 - 0.75**5)**44,
# which leaves out fewer than one such pair in 100,000.
BANDS, ROWS = 44, 5
SIZE = BANDS * ROWS
# One bit of each coordinate differs with probability (1 - similarity) / 2. Of pairs at the
# least similarity, fewer than one in ten million differ in more than APART bits.
APART = 60
ODD = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64((1 << 44) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of a common public 64-bit generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; with fewer words, of
    the whole sequence. Words are cut at ASCII white space, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    last = len(words) - width + 1
    found = np.full(last, width, np.uint64)
    for i in range(width):
        found = mix(found * ODD + codes[i : i + last])
    return np.unique(found)


def sketch(members: np.ndarray) -> np.ndarray:
    """SIZE coordinates, each the least value that fell into its bin. Round i throws every
    member into a random bin with a value between i and i + 1, until no bin is empty; from
    round SIZE on, a round fills one given bin, so all are filled after 2 * SIZE rounds."""
    bins = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, 1024 // len(members))
    for first in range(0, SIZE, at_once):
        rounds = np.arange(first, min(SIZE, first + at_once), dtype=np.uint64)[:, None]
        thrown = mix(members + mix(rounds + np.uint64(1)))
        where = ((thrown >> np.uint64(44)) * np.uint64(SIZE)) >> np.uint64(20)
        np.minimum.at(bins, where.ravel(), ((rounds << np.uint64(44)) | (thrown & LOW)).ravel())
        if bins.max() < np.iinfo(np.uint64).max:
            return bins
    for j in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        i = np.array([SIZE + j], np.uint64)
        bins[j] = ((i << np.uint64(44)) | (mix(members + mix(i + np.uint64(1))) & LOW)).min()
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    rows = bins.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * ODD + rows[:, i])
    return key.view(np.int64)


def outline(bins: np.ndarray) -> np.ndarray:
    """One bit of each coordinate, packed into 64-bit integers."""
    return np.packbits(np.pad((bins & np.uint64(1)).astype(bool), (0, -SIZE % 64))).view(np.int64)


OUTLINE = [f"bits{i}" for i in range(-(-SIZE // 64))]


def sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, outline) of every row; ``set_key`` is equal for
    equal sets and null for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches):
            sets = [shingles(t) for t in common.utf8(batch.column("text"))]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            bins = [sketch(s) if len(s) else None for s in sets]
            longs = lambda of: pa.array([None if b is None else of(b) for b in bins], pa.list_(pa.int64()))
            yield common.result(batch, n_shingles=pa.array(map(len, sets), pa.int64()), set_key=pa.array(keys, pa.binary()), bands=longs(band_keys), outline=longs(outline))

    return docs.mapInArrow(run, common.result_schema(docs, "n_shingles long, set_key binary, bands array<long>, outline array<long>"))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[int, np.ndarray] = {}

        def members(doc_id: int, text: bytes) -> np.ndarray:
            if doc_id not in recent:
                if len(recent) >= 64:
                    recent.pop(next(iter(recent)))
                recent[doc_id] = shingles(text)
            return recent[doc_id]

        for batch in common.slices(batches, 64):
            hits = []
            for a, b, x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), common.utf8(batch.column("text_a")), common.utf8(batch.column("text_b"))):
                one, two = members(a, x), members(b, y)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                hits.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(hits, pa.bool_()))

    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = common.stage(docs.join(needed, "doc_id", "left_semi"), "near-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return common.stage(both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "near-links")


def labelled(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Adds ``component``, the smallest id known to be reachable."""
    if components is None:
        return members.withColumn("component", F.col("id"))
    found = members.join(components, "id", "left")
    return found.withColumn("component", F.coalesce("component_id", "id")).drop("component_id")


def may_link(a: str, b: str) -> F.Column:
    """False for pairs of classes (structs) whose set sizes or outlines rule a link out."""
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * PERCENT
    return sizes & (sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in OUTLINE), F.lit(0)) <= APART)


def rare_shingles(docs: DataFrame, components: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rarest shingles of each document of ``docs``: (shingle, component, own), where ``own``
    has the id, the set's size and how many rarer shingles the set holds.

    With all sets in one order, from rare to frequent, two similar sets share a shingle
    within the first 100 - ``percent`` percent of each. So a document whose edits are its
    own meets nobody here, however many others resemble it. Shingles of one document only
    count for the order and are not returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.slices(batches, 64):
            sets = [shingles(t).view(np.int64) for t in common.utf8(batch.column("text"))]
            # Two texts may carry one id; a hash keeps their sets apart.
            of = pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], pa.int64())
            yield common.result(batch, n=pa.array(map(len, sets), pa.int64()), of=of, members=pa.array(sets, pa.list_(pa.int64())))

    once = docs.dropDuplicates(["doc_id", "text"])
    sets = common.stage(once.mapInArrow(run, common.result_schema(docs, "n long, of long, members array<long>")), "near-sets")
    each = sets.select(F.col("doc_id").alias("id"), "n", "of", F.explode("members").alias("shingle"))
    # A written table of its own, so that Spark can split the join at a frequent shingle.
    counts = common.stage(each.groupBy("shingle").agg(F.count("*").alias("c")).where("c > 1"), "near-shingle-counts")
    order = each.join(counts, "shingle").groupBy("id", "n", "of").agg(F.array_sort(F.collect_list(F.struct("c", "shingle"))).alias("order"))
    alone = F.col("n") - F.size("order")
    first = F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone
    early = order.where(first > 0).select("id", "n", alone.alias("alone"), F.posexplode(F.slice("order", F.lit(1), first.cast("int"))).alias("at", "s"))
    own = F.struct("id", "n", (F.col("alone") + F.col("at")).alias("before")).alias("own")
    return early.join(components, "id").select(F.col("s.shingle").alias("shingle"), "component", own)


def may_overlap(a: str, b: str, percent: int = PERCENT) -> F.Column:
    """False if this can't be the first shingle that two similar sets share: too few follow."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.before"), F.col(f"{b}.n") - F.col(f"{b}.before"))
    return rest * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if their sets of 5-word shingles share 75 percent or more of
    their union; ``component_id`` is the smallest id reachable over links and ``kept``
    marks the document that has it. Every link is confirmed on the full sets.

    Documents with equal sets are one class from the start. Classes that share a band are
    candidates. First each class is checked against the most similar of its bands' smallest
    members, twice; that joins nearly all of a large group with one check per member. Then
    the classes that still share a band with another group are compared through their rarest
    shingles, which finds every link between groups, while thousands of documents that
    merely resemble each other never yield all their pairs.

    Null and empty texts are linked with nothing. Ids are integers; rows with a null id get
    their own row with a null component. Repeated rows are kept."""
    keyed = common.keyed_texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = common.stage(sketched(keyed), "near-sketches")
    usable = sketches.where("set_key is not null and doc_id is not null")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("outline").alias("outline"))
    every = classes.select("id", F.explode("bands").alias("band"))
    shared = every.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("band")
    about = classes.select("id", F.struct("id", "n", *[F.col("outline")[i].alias(c) for i, c in enumerate(OUTLINE)]).alias("own"))
    members = common.stage(every.join(shared, "band", "left_semi").join(about, "id"), "near-bands")

    links, components = None, None

    def checked(pairs: DataFrame, texts: DataFrame) -> None:
        nonlocal links, components
        found = confirm(pairs, texts)
        links = found if links is None else links.union(found)
        components = common.stage(common.connected_components(links), "near-components")

    for _ in range(2):
        now = labelled(members, components)
        centres = now.groupBy("band").agg(F.min(F.struct("component", "own")).alias("c"), F.max("component").alias("last")).where("c.component < last").select("band", "c")
        offers = now.join(centres, "band").where("component <> c.component").where(may_link("own", "c.own"))
        best = offers.groupBy("id", F.col("c.own.id").alias("centre")).count().groupBy("id").agg(F.max(F.struct("count", "centre")).alias("best"))
        checked(best.select(F.col("best.centre").alias("a"), F.col("id").alias("b")), keyed)

    now = common.stage(labelled(members, components), "near-members")
    split = now.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("band")
    undecided = now.join(split, "band", "left_semi").select("id", "component").distinct()
    texts = common.stage(keyed.join(undecided.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "near-undecided")
    rare = common.stage(rare_shingles(texts, undecided), "near-rare")
    centres = rare.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last").select("shingle", "main")
    # Both are written, so that Spark can split the joins at a frequent shingle.
    apart = common.stage(rare.join(common.stage(centres, "near-centres"), "shingle"), "near-apart")
    strays = apart.where("component <> main").select("shingle", F.col("own").alias("a"), F.col("component").alias("of_a"))
    others = apart.select("shingle", F.col("own").alias("b"), F.col("component").alias("of_b"))
    left = strays.join(others, "shingle").where("of_a <> of_b").where(may_overlap("a", "b"))
    checked(left.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct(), texts)

    of_class = labelled(classes.select("set_key", "id"), components).select("set_key", F.col("component").alias("class_component"))
    component = F.coalesce("class_component", "doc_id")
    return sketches.drop("bands", "outline").join(of_class, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(common.table(spark, source_dir, "documents"))
