"""Near copies by SimHash fingerprints, searched in BK-trees.

A fingerprint has a bit where over half of the text's shingle hashes have it.
Fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
blocks, so each goes to one shard per pair of blocks and no close pair is
missed.  A shard is searched with a BK-tree, whose edges carry the distance to
the parent: only edges within the radius of the query's distance are followed.
Crowded shards are divided again by pairs of blocks of their remaining bits,
which leaves too few free bits for a tree to outgrow a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from draftlens.llm.staging import keep_decided, staged
from draftlens.operators.graph import connected_components
from draftlens.sources.tables import read_table

HASH_SEED = 42
SHARD_LIMIT = 512
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of ASCII-lower-cased words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    set_bits, total = np.zeros(64, dtype=np.int64), len(words) - width + 1
    while len(part := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), dtype="<u8")):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a long with the same bits; null texts count as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class BkTree:
    """Integers arranged by Hamming distance: a child hangs on the edge numbered by its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while child := node[2].get(distance := (value ^ node[0]).bit_count()):
            node = child
        node[2][distance] = (value, item, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The items whose values differ from ``value`` in at most ``radius`` bits."""
        waiting = [self.root] if self.root else []
        while waiting:
            other, item, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                yield item
            waiting.extend(children[d] for d in range(distance - radius, distance + radius + 1) if d in children)


def linked_in_shard(members: Iterable[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """(identifier, smallest identifier linked to it, directly or not) among (fingerprint, identifier) members.

    Members may repeat, as several divisions of a crowded shard can lead to the
    same one, and an identifier may come with several fingerprints.
    """
    tree, parent = BkTree(), {}

    def top(item: int) -> int:
        while parent[item] != item:
            parent[item] = parent[parent[item]]
            item = parent[item]
        return item

    for value, item in dict.fromkeys(members):
        parent.setdefault(item, item)
        for near in tree.within(value, radius):
            a, b = top(item), top(near)
            parent[max(a, b)] = min(a, b)
        tree.add(value, item)
    return ((item, top(item)) for item in parent if top(item) != item)


def block_masks(free: int, radius: int) -> list[int]:
    """Bit masks of every pair of the ``radius + 2`` blocks that the free bits fall into."""
    bits = [b for b in range(64) if free >> b & 1]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, radius: int, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """(src, dst) links that connect all identifiers whose fingerprints are within ``radius`` bits.

    ``prints`` holds distinct (fingerprint, first).  Per shard there are fewer
    links than members, not one per pair.
    """
    whole = (1 << 64) - 1
    masks = block_masks(whole, radius)
    finer = {m: [m | f for f in block_masks(whole & ~m, radius)] for m in masks}
    in_shard = F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value")
    shards = prints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))).select(
        "mask", in_shard, "fingerprint", "first")
    shared = staged(shards.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1"), "shards")
    finer_masks = F.create_map(*[
        x for m in masks for x in (F.lit(_signed(m)).cast("long"),
                                   F.array(*[F.lit(_signed(f)).cast("long") for f in finer[m]]))])
    trees = shards.join(shared, ["mask", "value"]).withColumn(
        "mask", F.explode(F.when(F.col("members") > shard_limit, F.get(F.array(finer_masks), F.lit(0))[F.col("mask")])
                          .otherwise(F.array("mask")))).select("mask", in_shard, "fingerprint", "first")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        links = (link for _, members in groupby(rows, key=lambda r: r[:2])
                 for link in linked_in_shard(((r[2] & whole, r[3]) for r in members), radius))
        while part := list(islice(links, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["src", "dst"])

    return trees.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(
        search, "src long, dst long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                radius: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (a long) and ``component_id``.

    The component is the smallest identifier reachable over fingerprints that
    differ in at most ``radius`` bits.  Null and blank texts have fingerprint 0
    and are linked like any other.  Documents without an identifier have no
    component and link nothing.  Extra columns are ignored.
    """
    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"),
                                simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    classes = staged(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")), "fingerprint-classes")
    # An identifier that repeats with several texts joins their classes.
    repeated = prints.where("id IS NOT NULL").select("id", "fingerprint").distinct().groupBy("id").agg(
        F.collect_set("fingerprint").alias("all")).where(F.size("all") > 1).select(
        "id", F.explode("all").alias("fingerprint")).join(classes, "fingerprint").select(
        F.col("id").alias("src"), F.col("first").alias("dst"))
    links = staged(fingerprint_links(classes.select("fingerprint", "first"), radius).unionByName(repeated), "links")
    components = connected_components(links).withColumnRenamed("vertex", "first")
    known = staged(classes.join(components, "first", "left").where("rows > 1 OR component IS NOT NULL").select(
        "fingerprint", F.coalesce("component", "first").alias("component")), "fingerprint-components")
    return prints.join(known, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document, the one with the smallest identifier, of each group of near copies."""
    found = near_copies(docs, id_col=id_col, **options)
    return keep_decided(docs, found.select(id_col, (F.col(id_col) == F.col("component_id")).alias("kept")), id_col)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its component at two bits."""
    return near_copies(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
