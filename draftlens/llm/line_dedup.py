"""Fuzzy line deduplication by MinHash over character shingles.

Lines of all documents are signed where they are read; a line that a task has
met before is not signed again.  Bands of few hashes bring most similar lines
into a common bucket.  Proposals count only when the exact Jaccard similarity
of the lines' shingle sets is high enough; linked lines form components, found
by distributed label propagation, and one line of each component stays.

Small buckets propose all their pairs.  In a crowded bucket a line is first
proposed against a few others, which joins groups of near copies with few
pairs.  Crowded buckets that still hold several components are then searched
for every similar pair between two components, in blocks of bounded size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from draftlens.llm.staging import staged
from draftlens.operators.graph import connected_components
from draftlens.sources.tables import read_table

SHINGLE = 8
BANDS = 8
HASHES_PER_BAND = 4
SIMILARITY = 0.8
SMALL_BUCKET = 5
BLOCK_CHARS = 1 << 18
TEXT_AT_ONCE = 1 << 16
KNOWN_LINES = 500_000


def line_bands(text: str, starts: np.ndarray, ends: np.ndarray, seed: int = 7) -> np.ndarray:
    """Band hashes (lines, BANDS) of the lines text[start:end], in UTF-16 units, each at least SHINGLE long."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass") + bytes(2 * SHINGLE), dtype=np.uint8)
    count = len(units) // 2 - SHINGLE + 1
    halves = [np.ndarray((count,), "<u8", units, offset, (2,)) for offset in (0, SHINGLE)]
    random = np.random.default_rng(seed).integers(0, 1 << 63, 2 + BANDS * HASHES_PER_BAND, dtype=np.uint64) | np.uint64(1)
    shingles = halves[0] * random[0] + (halves[1] * random[1] >> np.uint64(7))
    # 32 bits a shingle, and small texts at once, keep the repeated passes below within a core's cache.
    shingles = ((shingles ^ shingles >> np.uint64(29)) >> np.uint64(16)).astype(np.uint32)
    hashes = np.empty_like(shingles)
    spans = np.column_stack((starts, ends - SHINGLE + 1)).ravel()
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for i, factor in enumerate(random[2:]):
        np.multiply(shingles, np.uint32(factor & np.uint64(0xFFFFFFFF)), out=hashes)
        least = np.minimum.reduceat(hashes, spans)[::2].astype(np.uint64)
        bands[:, i % BANDS] = (bands[:, i % BANDS] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i % BANDS)
    return bands.view(np.int64)


def sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) rows, every line that is not blank: its place, digest, and bands when new to this task."""
    known: set[int] = set()

    def signed(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        whole = "\n".join(texts)
        places = ((i, n) for i, t in zip(ids, texts, strict=True) for n in range(t.count("\n") + 1))
        rows, fresh, at = [], [], 0
        for place, line in zip(places, whole.split("\n"), strict=True):
            size = len(line) if line.isascii() else len(line.encode("utf-16-le", "surrogatepass")) // 2
            if line and not line.isspace():
                digest = xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
                if size >= SHINGLE and digest not in known:
                    known.add(digest)
                    fresh.append((len(rows), at, at + size))
                rows.append((*place, digest - (digest >> 63 << 64)))
            at += size + 1
        bands = [None] * len(rows)
        if fresh:
            index, starts, ends = np.array(fresh).T
            for i, found in zip(index, line_bands(whole, starts, ends), strict=True):
                bands[i] = found
        if len(known) > KNOWN_LINES:
            known.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
             pa.array([r[2] for r in rows], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "line_no", "digest", "bands"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for number, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids.append(number)
            texts.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield signed(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield signed(ids, texts)


def shared_buckets(bands: np.ndarray, digests: np.ndarray) -> Iterator[tuple[int, int]]:
    """Sorted (band, digest) rows without repeats and without buckets of one line; both ends always stay."""
    new = np.ones(len(bands), dtype=bool)
    new[1:] = (bands[1:] != bands[:-1]) | (digests[1:] != digests[:-1])
    bands, digests = bands[new], digests[new]
    shared = np.ones(len(bands), dtype=bool)
    shared[1:-1] = (bands[1:-1] == bands[:-2]) | (bands[1:-1] == bands[2:])
    return zip(bands[shared].tolist(), digests[shared].tolist(), strict=True)


def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (band, digest) rows, pairs (a, b) to compare and members (a, null, bucket) of crowded buckets.

    The first and the last bucket of a task may go on in another one, so they
    count as crowded at any size.
    """

    def found() -> Iterator[tuple[int, int | None, int | None]]:
        rows = chain.from_iterable(shared_buckets(*(c.to_numpy() for c in b.columns)) for b in batches)
        bucket, few, is_first = None, [], True
        for bucket, members in groupby(rows, key=lambda r: r[0]):
            digests = (digest for digest, _ in groupby(r[1] for r in members))
            few = list(islice(digests, SMALL_BUCKET))
            yield from ((a, b, None) for a, b in combinations(few, 2))
            before = few[-1]
            for digest in digests:
                if few:
                    yield from ((member, None, bucket) for member in few)
                    first, few = few[0], []
                yield digest, None, bucket
                yield first, digest, None
                if before != first:
                    yield before, digest, None
                before = digest
            if is_first:
                yield from ((member, None, bucket) for member in few)
                is_first, few = False, []
        yield from ((member, None, bucket) for member in few)

    rows = found()
    while part := list(islice(rows, 50_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)],
                                         ["a", "b", "bucket"])


def shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def jaccard(x: set[str], y: set[str]) -> float:
    """Similarity of two sets of shingles."""
    shared = len(x & y)
    return shared / (len(x) + len(y) - shared)


def linked_components(lines: Iterable[tuple[int | None, int, str]], similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of components with similar lines, from (part, component, line); lines of one numbered part don't meet.

    With shingles ordered from rare to common, similar sets share one among
    their first ones, as many as may be missing from the other set and one
    more.  Only lines that share such a shingle are compared.
    """
    lines = list(lines)
    if len({component for _, component, _ in lines}) < 2:
        return
    members = [(part, component, shingles(line)) for part, component, line in lines]
    uses = Counter(chain.from_iterable(s for _, _, s in members))
    order = {shingle: n for n, shingle in enumerate(sorted(uses, key=uses.__getitem__))}
    lonely = sum(n == 1 for n in uses.values())
    filed: dict[int, dict[tuple[int, int], list[set[str]]]] = defaultdict(lambda: defaultdict(list))
    linked = set()
    for part, component, own in members:
        needed = math.ceil(similarity * len(own) - 1e-9)
        rare = sorted(map(order.__getitem__, own))[: len(own) - needed + 1]
        rare = rare[bisect_left(rare, lonely) :]
        compared = set()
        for shingle in rare:
            for (other_part, other), sets in filed[shingle].items():
                pair = (min(component, other), max(component, other))
                if other == component or pair in linked or (part is not None and other_part == part):
                    continue
                for candidate in sets:
                    if id(candidate) not in compared:
                        compared.add(id(candidate))
                        if needed > len(candidate) or len(own) < similarity * len(candidate):
                            continue
                        shared = len(own & candidate)
                        if shared >= similarity * (len(own) + len(candidate) - shared):
                            linked.add(pair)
                            yield pair
                            break
        for shingle in rare:
            filed[shingle][part, component].append(own)


def crowd_links(pairs: DataFrame, contents: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) components that similar lines of one crowded bucket join, for all such buckets."""
    members = staged(pairs.where("b IS NULL").select("bucket", F.col("a").alias("digest")).join(
        components, "digest", "left").withColumn("component", F.coalesce("component", "digest")), "line-crowds")
    mixed = members.join(contents.select("digest", "length"), "digest").groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.sum("length") / BLOCK_CHARS).cast("int").alias("blocks")).where("low < high").drop("low", "high")
    # Every two blocks of a bucket meet in one group; a group of one block compares its lines with each other.
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    meeting = members.join(mixed, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(contents, "digest").select(
        "bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "component", "line")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for (_, x, y), group in groupby(rows, key=lambda r: r[:3]):
            lines = ((r[3] if x != y else None, r[4], r[5]) for r in group)
            if found := list(linked_components(lines, similarity)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["src", "dst"])

    return meeting.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y").mapInArrow(
        search, "src long, dst long").distinct()


def similarities(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Similarity of each two lines."""
    # The pairs come sorted by one of their lines, so a few sets are enough to keep.
    known = lru_cache(maxsize=4)(shingles)
    for left, right in pairs:
        yield pa.array([jaccard(known(a.as_py()), known(b.as_py())) for a, b in zip(left, right, strict=True)],
                       pa.float64())


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """One row per line that is not blank: ``id_col``, ``line_no`` (from 0), ``keep_id``, ``keep_line_no``, ``kept``.

    Of equal or similar lines the first one of the document with the smallest
    identifier stays.  Lines under SHINGLE characters match only equal lines.
    Null texts have no lines, and documents without an identifier are left
    out.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = staged(texts.mapInArrow(sign_lines, "id long, line_no int, digest long, bands array<long>"), "lines")
    pairs = staged(lines.where("bands IS NOT NULL").select(F.explode("bands").alias("band"), "digest").repartitionByRange(
        "band", "digest").sortWithinPartitions("band", "digest").mapInArrow(
        propose, "a long, b long, bucket long").distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).where("digest IS NOT NULL").distinct()
    place = F.struct("id", "line_no")
    where = lines.join(wanted, "digest").groupBy("digest").agg(F.min(place).alias("place")).groupBy(
        "place.id").agg(F.collect_list(F.struct("digest", "place.line_no")).alias("wanted"))
    contents = staged(texts.join(staged(where, "line-places"), "id").withColumn("all", F.split("text", "\n")).select(
        F.explode(F.transform("wanted", lambda w: F.struct(
            w["digest"].alias("digest"), F.get("all", w["line_no"]).alias("line")))).alias("w")).select(
        "w.*").dropDuplicates(["digest"]).withColumn("length", F.length("line")), "line-contents")
    texts_of = contents.select("digest", "line")
    links = staged(pairs.join(texts_of.toDF("a", "line_a"), "a").join(texts_of.toDF("b", "line_b"), "b").where(
        F.arrow_udf(similarities, "double")("line_a", "line_b") >= similarity).select("a", "b"), "line-links")
    components = connected_components(links, "a", "b").withColumnRenamed("vertex", "digest")
    joined = connected_components(staged(crowd_links(pairs, contents, components, similarity), "line-crowd-links"))
    # A line that only a crowded bucket links is its own component up to here.
    classes = staged(components.join(joined.toDF("component", "class"), "component", "left").select(
        "digest", F.coalesce("class", "component").alias("class")).unionByName(
        joined.toDF("digest", "class").join(components, "digest", "left_anti")), "line-classes")
    classed = lines.select(place.alias("place"), "digest").join(classes, "digest", "left").select(
        "place", F.coalesce("class", "digest").alias("class"))
    keepers = staged(classed.groupBy("class").agg(F.min("place").alias("keep"), F.count("*").alias("n")).where(
        "n > 1").drop("n"), "line-keepers")
    return classed.join(keepers, "class", "left").withColumn("keep", F.coalesce("keep", "place")).select(
        F.col("place.id").alias(id_col), F.col("place.line_no").cast("long").alias("line_no"),
        F.col("keep.id").alias("keep_id"), F.col("keep.line_no").cast("long").alias("keep_line_no"),
        (F.col("keep") == F.col("place")).alias("kept"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document, with the line that stays for it."""
    return similar_lines(read_table(spark, data_dir, "documents"))
