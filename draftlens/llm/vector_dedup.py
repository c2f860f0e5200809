"""Near-equal embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; the nearest
vertex of the cross-polytope (its largest coordinate, with sign) is its hash.
Each table also files the vector under the runner-up of every hash function.
Vectors that share a bucket are compared exactly, in blocks of bounded size,
and each linked pair is counted in the first bucket it shares, so counts and
components leave a task, never lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.staging import staged
from draftlens.operators.graph import connected_components
from draftlens.sources.tables import read_table

TABLES = 8
BUCKET_ROWS = 128
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 15


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2)
        step *= 2
    return x.reshape(rows, width)


def hash_plan(largest_class: int, width: int, bucket_rows: int = BUCKET_ROWS) -> list[int]:
    """Coordinates that each hash function of a table looks at, for buckets of about ``bucket_rows`` vectors."""
    wanted, plan = max(2.0, largest_class / bucket_rows), []
    while wanted > 1:
        dims = min(width, 1 << max(0, math.ceil(math.log2(wanted)) - 1))
        plan.append(dims)
        wanted /= 2 * dims
    return plan


def bucket_codes(vectors: np.ndarray, plan: list[int], tables: int = TABLES, seed: int = 5) -> np.ndarray:
    """Codes of shape (rows, tables, 1 + functions): the bucket of the hashes, then with one runner-up each."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width), dtype=np.float32)
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    codes = np.empty((len(vectors), tables, 1 + len(plan)), dtype=np.int64)
    at = np.arange(len(vectors))
    for table in range(tables):
        best, second = [], []
        for dims in plan:
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice(np.float32([-1, 1]), width)) / np.float32(math.sqrt(width))
            turned = turned[:, :dims]
            both = np.concatenate((turned, -turned), axis=1)
            first = both.argmax(axis=1)
            best.append(first)
            both[at, first] = -np.inf
            second.append(both.argmax(axis=1))
        for probe in range(1 + len(plan)):
            code = np.full(len(vectors), table, dtype=np.int64)
            for i, dims in enumerate(plan):
                code = code * (2 * dims) + (second[i] if i == probe - 1 else best[i])
            codes[:, table, probe] = code * tables + table
    return codes


def compare_block(ids, rows, vectors, codes, side, bucket: int, threshold: float):
    """Links of one block of a bucket: (linked vectors per member, smallest linked member per member).

    ``side`` tells the two parts of a block apart; pairs are formed across
    them, or within the block when it has one part.  A pair that also shares an
    earlier bucket adds nothing to the counts here.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
    a, b = left[a], right[b]
    if side.min() == side.max():
        a, b = a[a < b], b[a < b]
    counts, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
    for start in range(0, len(a), PAIRS_AT_ONCE):
        i, j = a[start : start + PAIRS_AT_ONCE], b[start : start + PAIRS_AT_ONCE]
        same = codes[i][:, :, :, None] == codes[j][:, :, None, :]
        first = np.where(same, codes[i][:, :, :, None], np.iinfo(np.int64).max).min(axis=(1, 2, 3)) == bucket
        counts += np.bincount(i[first], rows[j[first]], len(ids)).astype(np.int64)
        counts += np.bincount(j[first], rows[i[first]], len(ids)).astype(np.int64)
    while len(a) and (label[a] != label[b]).any():
        smaller = np.minimum(label[a], label[b])
        np.minimum.at(label, a, smaller)
        np.minimum.at(label, b, smaller)
    return counts, label


def vector_links(classes: DataFrame, width: int, plan: list[int], threshold: float) -> DataFrame:
    """(first, linked, least) per class and block; ``classes`` holds label, vector, first and rows."""
    probes = 1 + len(plan)

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                codes = bucket_codes(flat / np.linalg.norm(flat.astype(np.float64), axis=1, keepdims=True), plan)
                own = [pa.array(list(map(bytes, np.ascontiguousarray(x).view(np.uint8).reshape(len(flat), -1))))
                       for x in (flat.astype("<f8"), codes)]
                listed = pa.array(list(codes.reshape(len(flat), -1)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), batch.column("first"), batch.column("rows"), *own, listed],
                    ["label", "first", "rows", "vector", "codes", "buckets"])

    filed = staged(classes.mapInArrow(
        file_vectors, "label string, first long, rows long, vector binary, codes binary, buckets array<long>"), "filed")
    members = filed.select("*", F.explode(F.array_distinct("buckets")).alias("bucket")).drop("buckets")
    sizes = staged(members.groupBy("label", "bucket").agg(F.count("*").alias("members")).where("members > 1"),
                   "bucket-sizes")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("first"), F.col("blocks"))
    dealt = members.join(sizes, ["label", "bucket"]).withColumn("blocks", blocks).withColumn("side", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "label", "bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
        "side", "first", "rows", "vector", "codes")
    order = ["label", "bucket", "low", "high"]

    def compare(block: pa.Table) -> pa.Table:
        ids, weights, side = (block.column(c).to_numpy() for c in ("first", "rows", "side"))
        vectors = np.frombuffer(b"".join(block.column("vector").to_pylist()), "<f8").reshape(len(ids), width)
        codes = np.frombuffer(b"".join(block.column("codes").to_pylist()), "<i8").reshape(len(ids), TABLES, probes)
        linked, least = compare_block(ids, weights, vectors, codes, side, block.column("bucket")[0].as_py(), threshold)
        found = pa.table({"first": ids, "linked": linked, "least": least})
        return found.filter(pa.array((linked > 0) | (least != ids)))

    return dealt.groupBy("label", "bucket", "low", "high").applyInArrow(
        compare, "first long, linked long, least long")


def near_equal_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is at least ``threshold``.  Null or zero vectors, vectors
    with null or non-finite components, and rows without an identifier link
    with nothing.  Equal vectors are compared once and counted as often as they
    occur.  Vectors of one table have one length; others raise an error.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col(
        "label").isNotNull() & F.col("id").isNotNull()
    key = F.when(usable, F.sha2(F.to_json("vector"), 256)).alias("vector_key")
    keyed = staged(rows.select("id", "label", key, F.when(usable, F.col("vector")).alias("vector")), "vectors")
    classes = staged(keyed.where("vector_key IS NOT NULL").groupBy("label", "vector_key").agg(
        F.min("id").alias("first"), F.count("*").alias("rows"), F.any_value("vector").alias("vector")), "vector-classes")
    shape = classes.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).agg(
        F.max("n").alias("n"), F.max("width").alias("width")).first()
    alone = keyed.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                         F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if shape["n"] is None:
        return alone
    found = staged(vector_links(classes.select("label", "vector", "first", "rows"), shape["width"],
                                hash_plan(shape["n"], shape["width"]), threshold), "vector-links")
    components = connected_components(found.where("least != first").select(
        F.col("first").alias("src"), F.col("least").alias("dst")))
    known = staged(classes.join(found.groupBy("first").agg(F.sum("linked").alias("linked")), "first", "left").join(
        components.withColumnRenamed("vertex", "first"), "first", "left").select(
        "label", "vector_key", F.coalesce("component", "first").alias("component"),
        (F.coalesce("linked", F.lit(0)) + F.col("rows") - 1).alias("links")).where("links > 0"), "linked-classes")
    component = F.coalesce("component", "id")
    return keyed.drop("vector").join(known, ["label", "vector_key"], "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component among vectors of its label at a cosine of 0.93."""
    return near_equal_vectors(read_table(spark, data_dir, "embeddings"))
