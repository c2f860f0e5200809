"""Shards of near-equal bytes from sampled key ranges.

A size-weighted sample of the keys gives quantile boundaries, so every key
range holds about the same number of bytes.  Each range is then measured
exactly: its running byte total cuts it wherever it is fuller than planned.
The resulting pieces, whose number depends only on the number of shards, are
dealt to the shards, the largest first, each to the lightest shard so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.llm.staging import staged
from draftlens.sources.tables import read_table

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 8
RECORD_OVERHEAD = 16


def range_of(bounds, key):
    """How many of the sorted ``bounds`` are at or below ``key``: a binary search in a fixed number of steps."""
    steps = F.array(*[F.lit(2 ** bit) for bit in range(15, -1, -1)])
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= F.size(bounds)) & (F.get(bounds, at + step - 1) <= key),
                                at + step).otherwise(at))


def sampled_bounds(rows: DataFrame, ranges: int, samples_per_range: int, seed: int) -> DataFrame:
    """One row with ``bounds``: sorted keys that cut ``rows`` (key, bytes) into ranges of similar bytes.

    A record is drawn about ``bytes / total * samples`` times, so the sample's
    quantiles are quantiles of bytes.  At most about ``ranges *
    samples_per_range`` keys are gathered, whatever the input size.
    """
    total = rows.agg(F.greatest(F.sum("bytes"), F.lit(1)).cast("double").alias("total")).select("total").scalar()
    chance = F.pmod(F.xxhash64(F.col("key.row"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = rows.withColumn("times", F.floor(
        F.col("bytes") * F.lit(float(ranges * samples_per_range)) / total + chance).cast("int")).where("times > 0")
    return drawn.select(F.explode(F.array_repeat("key", F.col("times"))).alias("key")).agg(
        F.sort_array(F.collect_list("key")).alias("drawn")).select(
        F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.lit(ranges - 1)),
            lambda i: F.get("drawn", F.floor(i * F.size("drawn") / F.lit(ranges)).cast("int")))).alias("bounds")
    ).select(F.filter("bounds", lambda b: b.isNotNull()).alias("bounds"))


def dealt_pieces(pieces: DataFrame, shards: int) -> DataFrame:
    """Give each of a few thousand ``pieces`` (range, part, bytes) its shard: largest first, to the lightest."""
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("chosen"))

    def place(state, piece):
        lightest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == lightest, load + piece["bytes"]).otherwise(
                load)).alias("loads"),
            F.array_append(state["chosen"], lightest).alias("chosen"))

    listed = pieces.agg(F.sort_array(F.collect_list(
        F.struct("bytes", "range", "part", "records", "first_at")), asc=False).alias("all"))
    return listed.select("all", F.aggregate("all", start, place)["chosen"].alias("chosen")).select(
        F.explode(F.arrays_zip("all", "chosen")).alias("p")).select(
        "p.all.*", F.col("p.chosen").alias("shard"))


def shard_by_bytes(records: DataFrame, key: str, size, shards: int, keep: dict | None = None,
                   ranges_per_shard: int = RANGES_PER_SHARD, seed: int = 17) -> DataFrame:
    """Assign every record to one of ``shards`` shards of near-equal total size.

    ``size`` is a column of bytes per record (null counts as 0); ``keep`` names
    further columns to carry to the result.  Returns ``key``, ``bytes``, the
    kept columns, ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard).  Null keys sort first; records that share a key, even all of them,
    are told apart by their row number and may be cut between shards.  An
    empty table gives an empty result.
    """
    rows = staged(records.select(
        F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("bytes"),
        F.struct(*[c.alias(n) for n, c in (keep or {}).items()], F.lit(0).alias("_")).alias("kept")), "shard-rows")
    ranges = shards * ranges_per_shard
    bounds = staged(sampled_bounds(rows, ranges, SAMPLES_PER_RANGE, seed), "shard-bounds")
    planned = rows.agg(F.greatest(F.ceil(F.sum("bytes") / F.lit(ranges)), F.lit(1)).alias("planned"))
    in_range = Window.partitionBy("range").orderBy("key")
    placed = rows.withColumn("bounds", bounds.select("bounds").scalar()).withColumn(
        "range", range_of(F.col("bounds"), F.col("key"))).drop("bounds").withColumn(
        "at", F.row_number().over(in_range)).withColumn(
        "before", F.sum("bytes").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes"))
    placed = staged(placed.withColumn(
        "part", F.floor(F.col("before") / planned.select("planned").scalar())).drop("before"), "shard-ranges")
    pieces = placed.groupBy("range", "part").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("records"), F.min("at").alias("first_at"))
    in_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt_pieces(pieces, shards).select(
        "range", "part", "shard", "first_at",
        F.coalesce(F.sum("records").over(in_shard), F.lit(0)).alias("offset"))
    # At most two pieces a range: a few thousand rows however large the input.
    return placed.join(F.broadcast(dealt), ["range", "part"]).select(
        F.col("key.key").alias(key), "bytes", *[F.col(f"kept.{n}").alias(n) for n in (keep or {})],
        "shard", (F.col("offset") + F.col("at") - F.col("first_at")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; a document weighs its UTF-8 bytes plus 16."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = shard_by_bytes(docs, "doc_id", F.octet_length(text) + RECORD_OVERHEAD, shards,
                           keep={"text_crc32": F.crc32(text.cast("binary"))})
    return dealt.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
