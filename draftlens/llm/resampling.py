"""Resampling of a corpus toward the word distribution of a target.

Features are runs of one to three words, hashed into a fixed number of
buckets.  A document weighs the log ratio of target to corpus frequency, summed
over its features; Gumbel noise from its identifier turns the highest scores
into a random draw in which heavier documents are likelier.

Checksums are computed for many features at once: the distinct features of a
block of documents are filed by length into matrices of bytes, every checksum
of a matrix advances column by column, and the buckets go back to where the
features stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.llm.staging import staged
from draftlens.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
WORDS_AT_ONCE = 1 << 17
# Features longer than this are rare at any one length and are hashed one by one.
MATRIX_BYTES = 256


def word_bytes() -> bytes:
    """Translation of UTF-8 bytes: A-Z to lower case, other ASCII characters than letters and digits to spaces."""
    plain = "".join(c.lower() if c.isalnum() else " " for c in map(chr, range(128)))
    return plain.encode("ascii") + bytes(range(128, 256))


def checksum_steps() -> np.ndarray:
    """What each value of a CRC-32's low byte adds when the checksum moves on by one byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


def checksums(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``text``, an array of bytes."""
    found, steps = np.empty(len(starts), dtype=np.uint32), checksum_steps()
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        length = lengths[same[0]]
        if length > MATRIX_BYTES:
            found[same] = [zlib.crc32(text[at : at + length]) for at in starts[same]]
            continue
        matrix = text[np.arange(length)[:, None] + starts[same]]
        crcs = np.full(len(same), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix:
            crcs = steps[(crcs ^ column) & 0xFF] ^ crcs >> 8
        found[same] = ~crcs
    return found


def feature_buckets(words: list[bytes], document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (document, bucket) of every run of up to LONGEST_RUN words that stays within one document."""
    text = np.frombuffer(b" ".join(words), dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)
    numbers = dict.fromkeys(words)
    for n, word in enumerate(numbers):
        numbers[word] = n
    word = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    run, owners, places, slices, distinct = np.zeros(len(words), dtype=np.int64), [], [], [], 0
    for more in range(LONGEST_RUN):
        at = np.flatnonzero(document[more:] == document[: len(document) - more])
        same, kinds = pd.factorize(run[at] * len(numbers) + word[at + more])
        first = np.empty(len(kinds), dtype=np.int64)
        first[same[::-1]] = at[::-1]
        run[at] = same
        owners.append(document[at])
        places.append(same + distinct)
        slices.append((starts[first], ends[first + more] - starts[first]))
        distinct += len(kinds)
    buckets = checksums(text, *map(np.concatenate, zip(*slices, strict=True))) % BUCKETS
    return np.concatenate(owners), buckets[np.concatenate(places)]


def hashed_documents(texts: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts in order: words per document, and the document and bucket of every feature."""
    table = word_bytes()

    def block(counts: list[int], words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array(counts, dtype=np.int64)
        if not words:
            return sizes, np.empty(0, np.int64), np.empty(0, np.uint32)
        return sizes, *feature_buckets(words, np.repeat(np.arange(len(sizes)), sizes))

    for batch in texts:
        counts, words = [], []
        for text in batch:
            own = (text.as_py() or "").encode("utf-8").translate(table).split()
            counts.append(len(own))
            words += own
            if len(words) >= WORDS_AT_ONCE:
                yield block(counts, words)
                counts, words = [], []
        if counts:
            yield block(counts, words)


def bucket_counts(rows: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features of all texts in each bucket; BUCKETS rows at most reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for _, _, buckets in hashed_documents(b.column(0) for b in batches):
            total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "features"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, features in rows.select(text_col).mapInArrow(count, "bucket int, features long").groupBy("bucket").agg(
            F.sum("features")).collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log ratios of target to corpus frequency, in whole thousandths."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def ranked(rows: DataFrame, order: list, share: float) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given order; ranks beyond ``share`` of all rows are null.

    Rows are sorted into ranges, and each range counts on from the ones before
    it, so no task sees more than its range.
    """
    dealt = staged(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy("range").agg(F.count("*").alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"), "size"),
                    "range-starts")
    drawn = math.floor((starts.agg(F.sum("size")).first()[0] or 0) * share + 1e-9)
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(starts.drop("size"), "range").withColumn("rank", place).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")).drop("range", "start")


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """One row per document: ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, by falling score and then rising identifier; ``rank`` is
    null for all others.  Null texts have no features and weigh 0.  A document
    without an identifier is scored as one with an empty identifier and comes
    last among equal scores.  ``target`` needs only ``text_col``; without
    target texts, documents of rare features weigh less.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = list(hashed_documents([batch.column(1)]))
            words = np.concatenate([b[0] for b in blocks] or [np.empty(0, np.int64)])
            weights = [np.bincount(owner, gains[buckets], len(sizes)) for sizes, owner, buckets in blocks]
            features = sum(np.maximum(words - more, 0) for more in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features, pa.int64()),
                 pa.array(np.concatenate([*weights, []]).astype(np.int64))], ["id", "words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        weigh, f"id {id_type}, words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn_at = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_at + 0.5) / 2.0**32)))
    scored = staged(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "scores")
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features")]
    placed = ranked(scored.where(F.col("words") >= least_words), order, percent / 100)
    rest = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight toward the benchmark texts, and the rank of the twentieth that is drawn."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
