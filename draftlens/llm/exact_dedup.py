"""Equal texts, found by merging sorted runs of digests in rounds.

Every input partition forms a run: its digests in order, each once, with the
identifier that stays and the number of rows.  In each round neighbouring runs
are merged into one, until a single run holds every digest.  Runs are cut into
ranges of digests, so even the last merge is spread over all tasks, and a text
that makes up a third of the table counts as one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.staging import keep_decided, staged
from draftlens.sources.tables import read_table

RANGES_PER_RUN = 16
DIGEST_ORDER = ["run", "range", "digest", "sha256", "bytes"]


def combined(digests: DataFrame, keep: str) -> DataFrame:
    """One row per run and verified digest: the row that stays and the number of rows.

    Digests are equal only when the 64-bit digest, the SHA-256 and the length
    all agree.
    """
    stays = F.max("stays") if keep == "largest" else F.min("stays")
    return digests.groupBy(*DIGEST_ORDER).agg(stays.alias("stays"), F.sum("rows").alias("rows"))


def merge_runs(runs: DataFrame, fan_in: int, keep: str) -> DataFrame:
    """One round: each ``fan_in`` neighbouring runs become one sorted run.

    The same range of these runs meets in one task, which puts it in order and
    combines neighbouring equal digests.
    """
    met = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).repartition("run", "range")
    return combined(met.sortWithinPartitions(*DIGEST_ORDER), keep)


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                fan_in: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; null counts as the empty text.  Of a
    group the ``smallest`` or ``largest`` identifier stays; a null identifier
    stays only in a group that has no other.  Of rows that also repeat the
    identifier, one is kept.  An empty table gives an empty result.

    Runs are merged in pairs; a larger ``fan_in`` takes fewer rounds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row_of = F.monotonically_increasing_id()
    digests = staged(docs.select(
        F.struct(F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull(),
                 F.col(id_col).alias("id"), row_of.alias("row")).alias("stays"),
        F.spark_partition_id().alias("run"),
        F.xxhash64(text).alias("digest"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha256"),
        F.octet_length(text).alias("bytes")), "digests")
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    # The upper bits of a digest give its range; there are more ranges than input partitions, to spread them evenly.
    place = F.floor((F.col("digest") / F.lit(2.0**64) + 0.5) * (left * RANGES_PER_RUN)).cast("int")
    merged = combined(digests.select("*", place.alias("range"), F.lit(1).cast("long").alias("rows")), keep)
    while left > 1:
        merged = merge_runs(merged, fan_in, keep)
        left = -(-left // fan_in)
    # Only groups of several rows are joined back; Spark splits the partition of a large group.
    groups = staged(merged.where("rows > 1").select("digest", "sha256", "bytes", F.col("stays").alias("first"), "rows"),
                    "digest-groups")
    found = digests.join(groups, ["digest", "sha256", "bytes"], "left")
    first = F.coalesce("first", "stays")
    return found.select(
        F.col("stays.id").alias(id_col), first["id"].alias("keep_id"),
        F.coalesce("rows", F.lit(1).cast("long")).alias("group_size"),
        (first["row"] == F.col("stays.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return keep_decided(docs, equal_texts(docs, id_col, text_col, keep), id_col)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, the one with the largest doc_id."""
    return equal_texts(read_table(spark, data_dir, "documents"), keep="largest")
