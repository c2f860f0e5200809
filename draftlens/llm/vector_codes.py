"""Compression of embeddings into short codes by Lloyd's algorithm on integers.

Vectors are cut into equal parts, and every part is coded as its nearest entry
in a codebook of its position.  The codebooks are refined in rounds; each task
assigns its parts and sends only sums and counts per entry.

Within a task, blocks of parts and the codebook's entries both lie in trees of
bounding boxes.  Pairs of nodes go down both trees together: an entry node
that is farther from a node of parts than some other entry can be is dropped,
and a node left with a single entry is assigned whole, with its stored sum.
Only leaves that stay uncertain compare their parts with the remaining
entries.  All distances are integers, so ties and results never depend on how
the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.llm.staging import staged
from draftlens.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_ROWS = 4096
LEAF_PARTS = 16
# Components up to this size keep squared distances of long vectors within 64 bits.
LARGEST = 1 << 26
PENS = 1024


def tree_depth(size: int, leaf: int) -> int:
    """Levels below the root of a tree whose leaves hold at least one and at most about ``leaf`` of ``size`` points."""
    return max(0, (size // max(1, leaf)).bit_length() - 1)


def tree_bounds(size: int, depth: int) -> np.ndarray:
    """Where the nodes of one level begin in tree order, with the end of the last one."""
    return np.arange((1 << depth) + 1) * size >> depth


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the points in which every node of a tree is one slice, cut at the median of its widest side."""
    order = np.arange(len(points))
    for level in range(depth):
        bounds, finer = tree_bounds(len(points), level), tree_bounds(len(points), level + 1)
        for node in range(1 << level):
            own = order[bounds[node] : bounds[node + 1]]
            inside = points[own]
            side = int((inside.max(axis=0) - inside.min(axis=0)).argmax())
            order[bounds[node] : bounds[node + 1]] = own[
                np.argpartition(inside[:, side], finer[2 * node + 1] - bounds[node])]
    return order


@dataclass
class Tree:
    """Points in tree order, with the bounding boxes of every level's nodes and running sums over the points."""

    points: np.ndarray
    depth: int

    def __post_init__(self) -> None:
        self.bounds = [tree_bounds(len(self.points), level) for level in range(self.depth + 1)]
        self.low = [np.minimum.reduceat(self.points, b[:-1]) for b in self.bounds]
        self.high = [np.maximum.reduceat(self.points, b[:-1]) for b in self.bounds]

    def running_sums(self) -> np.ndarray:
        """Sums of the first 0, 1, 2... points, so that a node's sum is a difference of two rows."""
        return np.concatenate((np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)))


def nearest_entries(parts: Tree, entries: Tree, number: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int]]:
    """Slices of ``parts`` with their nearest entry: one number for a whole node, or one for each point of a leaf.

    ``number`` holds the entries' numbers in tree order; ties go to the lowest.
    """
    node, other, level, entry_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        low, high = parts.low[level][node], parts.high[level][node]
        entry_low, entry_high = entries.low[entry_level][other], entries.high[entry_level][other]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(high - entry_low, entry_high - low)
        nearest, farthest = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        limit = np.repeat(np.minimum.reduceat(farthest, first), np.diff(first, append=len(node)))
        near = nearest <= limit
        node, other = node[near], other[near]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        left = np.diff(first, append=len(node))
        bounds, entry_bounds = parts.bounds[level], entries.bounds[entry_level]
        single = (left == 1) & (entry_bounds[other[first] + 1] - entry_bounds[other[first]] == 1)
        for n, e in zip(node[first[single]], other[first[single]], strict=True):
            yield int(bounds[n]), int(bounds[n + 1]), int(number[entry_bounds[e]])
        open_pairs = np.repeat(~single, left)
        node, other = node[open_pairs], other[open_pairs]
        if not len(node):
            return
        if level == parts.depth and entry_level == entries.depth:
            break
        if entry_level < entries.depth:
            node, other, entry_level = np.repeat(node, 2), np.repeat(2 * other, 2), entry_level + 1
            other[1::2] += 1
        if level < parts.depth:
            order = np.argsort(np.concatenate((2 * node, 2 * node + 1)), kind="stable")
            node = np.concatenate((2 * node, 2 * node + 1))[order]
            other, level = np.tile(other, 2)[order], level + 1
    first = np.flatnonzero(np.diff(node, prepend=-1))
    for n, near in zip(node[first], np.split(other, first[1:]), strict=True):
        at = np.concatenate([np.arange(entry_bounds[e], entry_bounds[e + 1]) for e in near])
        at = at[np.argsort(number[at])]
        start, end = int(bounds[n]), int(bounds[n + 1])
        points, candidates = parts.points[start:end], entries.points[at]
        # The part's own square is the same for every entry and left out.
        distance = (candidates * candidates).sum(axis=1) - 2 * (points @ candidates.T)
        yield start, end, number[at[distance.argmin(axis=1)]]


def codebook_tree(codebook: np.ndarray) -> tuple[Tree, np.ndarray]:
    """A codebook's entries as a tree, and their numbers in tree order."""
    depth = tree_depth(len(codebook), 1)
    order = tree_order(codebook, depth)
    return Tree(codebook[order], depth), order


def block_parts(block: dict, width: int) -> Iterator[tuple[np.ndarray, Tree]]:
    """For each position, the tree order of a block's parts and their tree."""
    size = len(block["ids"])
    values = np.frombuffer(block["values"], "<i8").reshape(size, PARTS, width)
    orders = np.frombuffer(block["orders"], "<i4").reshape(PARTS, size)
    for position, order in enumerate(orders):
        yield order, Tree(np.ascontiguousarray(values[order, position]), tree_depth(size, LEAF_PARTS))


def vector_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (id, label, values) in blocks of at most BLOCK_ROWS, each with the tree orders of its parts."""

    def file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = np.zeros((part.num_rows, PARTS * width), dtype=np.int64)
                for row, own in zip(values, part.column(2), strict=True):
                    row[: len(own)] = own.values.to_numpy(zero_copy_only=False)
                if np.abs(values).max(initial=0) > LARGEST:
                    raise ValueError(f"vectors hold components beyond {LARGEST // SCALE}")
                depth = tree_depth(len(values), LEAF_PARTS)
                orders = [tree_order(own, depth) for own in values.reshape(-1, PARTS, width).swapaxes(0, 1)]
                whole = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, part.column(0)), pa.ListArray.from_arrays(whole, part.column(1)),
                     pa.array([values.astype("<i8").tobytes()]), pa.array([np.array(orders, "<i4").tobytes()])],
                    ["ids", "labels", "values", "orders"])

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return staged(vectors.select("id", "label", "values").mapInArrow(
        file_blocks, f"ids array<{types['id']}>, labels array<{types['label']}>, values binary, orders binary"),
        "vector-blocks")


def first_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """The ``values`` of the ``count`` smallest identifiers, those without one last.

    The first rows of every partition meet in a fixed number of groups before
    the last sort.
    """
    order = [F.col("id").asc_nulls_last(), F.col("values")]
    in_pen = Window.partitionBy("pen").orderBy(*order)
    first = vectors.select("id", "values", F.pmod(F.spark_partition_id(), F.lit(PENS)).alias("pen")).withColumn(
        "at", F.row_number().over(in_pen)).where(F.col("at") <= count).orderBy(*order).limit(count)
    return [r["values"] for r in first.select("values").collect()]


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean of its parts, rounded down; unused ones stay."""
    width = codebooks.shape[2]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [codebook_tree(book) for book in codebooks]
        total = np.zeros((*codebooks.shape[:2], 1 + width), dtype=np.int64)
        for block in (row for b in batches for row in b.to_pylist()):
            for own, (entries, number), (_, parts) in zip(total, trees, block_parts(block, width), strict=True):
                sums = parts.running_sums()
                for start, end, entry in nearest_entries(parts, entries, number):
                    if isinstance(entry, int):
                        own[entry, 0] += end - start
                        own[entry, 1:] += sums[end] - sums[start]
                    else:
                        np.add.at(own[:, 0], entry, 1)
                        np.add.at(own[:, 1:], entry, parts.points[start:end])
        position, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(entry, pa.int32()),
             pa.array(list(total[position, entry]), pa.list_(pa.int64()))], ["position", "entry", "sums"])

    # One row per codebook entry at most.
    summed = blocks.select("ids", "values", "orders").mapInArrow(
        gather, "position int, entry int, sums array<long>").groupBy("position", "entry").agg(
        *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(1 + width)]).collect()
    after = codebooks.copy()
    for position, entry, count, *sums in summed:
        after[position, entry] = np.array(sums, dtype=np.int64) // count
    return after


def coded(blocks: DataFrame, codebooks: np.ndarray, label_type: str, id_type: str) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of every vector under the given codebooks."""
    width = codebooks.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [codebook_tree(book) for book in codebooks]
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                block = row.select(["values", "orders"]).to_pylist()[0] | {"ids": row.column("ids")[0]}
                codes = np.empty((len(block["ids"]), PARTS), dtype=np.uint8)
                error = np.zeros(len(codes), dtype=np.int64)
                for position, (order, parts) in enumerate(block_parts(block, width)):
                    found = np.empty(len(codes), dtype=np.int64)
                    for start, end, entry in nearest_entries(parts, *trees[position]):
                        found[start:end] = entry
                    codes[order, position] = found
                    error[order] += ((parts.points - codebooks[position, found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), row.column("labels").flatten(),
                     pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["id", "label", "code", "error"])

    return blocks.mapInArrow(encode, f"id {id_type}, label {label_type}, code string, error long")


def vector_codes(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 rounds: int = ROUNDS) -> DataFrame:
    """One row per usable vector: ``id_col``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components become whole numbers of 1/1024, rounded down.  The codebooks
    start as the parts of the 256 smallest identifiers.  ``error`` is the
    vector's squared distance from what its code stands for, and
    ``label_error`` its sum over equal labels, null being one of them.  Vectors
    that are null or hold null or non-finite components are left out; shorter
    ones are filled up with zeros to the longest, in four equal parts.  An
    empty table gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & finite)
    vectors = staged(usable.select("id", "label", F.transform(
        "vector", lambda x: F.floor(x * SCALE).cast("long")).alias("values")), "whole-vectors")
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    width = -(-(vectors.agg(F.max(F.size("values"))).first()[0] or PARTS) // PARTS)
    first = first_vectors(vectors, ENTRIES)
    seeds = np.zeros((max(1, len(first)), PARTS * width), dtype=np.int64)
    for row, own in zip(seeds, first, strict=False):
        row[: len(own)] = own
    codebooks = np.ascontiguousarray(seeds.reshape(-1, PARTS, width).swapaxes(0, 1))
    blocks = vector_blocks(vectors, width)
    for _ in range(rounds if first else 0):
        codebooks = refined(blocks, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = staged(coded(blocks, codebooks, types["label"], types["id"]), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-byte code of every embedding, with its error and that of its label."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
