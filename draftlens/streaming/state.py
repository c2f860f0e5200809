"""State of the streams: outputs of single micro-batches, and tables versioned per micro-batch.

``foreachBatch`` gives each micro-batch an id that is replayed unchanged
after a failure.  A ``BatchVersionedTable`` stores the state produced by
batch N in its own folder and lists it in an append-only commit log; the
state a batch starts from is the newest version of an earlier batch.  A
replayed batch therefore recomputes from the same input and overwrites its
own folder, so a restart neither loses nor double-applies a batch, and every
version is a written table that cuts the lineage of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.sources.tables import read_if_written

_LOG = "commits"


class BatchVersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/v{batch_id:09d}"

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/{_LOG}")

    def latest(self, before_batch: int | None = None) -> DataFrame | None:
        """The newest committed version, optionally only among batches before ``before_batch``."""
        log = self._log()
        if log is None:
            return None
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        rows = log.agg(F.max("batch_id").alias("b")).collect()
        if not rows or rows[0]["b"] is None:
            return None
        return self.spark.read.parquet(self._version_path(rows[0]["b"]))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write the state after ``batch_id`` and list it in the commit log."""
        df.write.mode("overwrite").parquet(self._version_path(batch_id))
        entry = self.spark.createDataFrame([(int(batch_id),)], "batch_id long")
        entry.write.mode("append").parquet(f"{self.root}/{_LOG}")


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's append-only output into its own folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={int(batch_id)}")


def batch_outputs(spark: SparkSession, root: str) -> DataFrame | None:
    """What all batches wrote with ``write_batch_output``, with the batch's id in ``batch``."""
    return read_if_written(spark, root)


class BucketedVersionedTable:
    """A keyed state table split into hash buckets, each versioned per micro-batch.

    A batch rewrites only the buckets its rows fall into; the manifest (an
    append-only Parquet log of batch, bucket, path) tells which version of
    each bucket is current.  Replaying a batch rewrites the same folders, so
    the exactly-once behaviour of ``BatchVersionedTable`` is kept while the
    write volume of a batch follows the data it touches.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def _manifest(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.root}/{_LOG}")

    def _current_paths(self, before_batch: int | None) -> dict[int, str]:
        log = self._manifest()
        if log is None:
            return {}
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        rows = log.groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path")).collect()
        return {r["bucket"]: r["path"] for r in rows}

    def latest(self, before_batch: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows (of all or of some buckets), optionally as of before ``before_batch``."""
        paths = self._current_paths(before_batch)
        chosen = [p for b, p in paths.items() if buckets is None or b in buckets]
        if not chosen:
            return None
        return self.spark.read.parquet(*chosen)

    def commit(self, batch_id: int, rows: DataFrame, merge) -> None:
        """Merge ``rows`` into the buckets they touch and list the new bucket versions.

        ``merge`` turns prior rows plus new rows of the touched buckets into
        their new state (for example a latest-version aggregate).
        """
        tagged = self.bucket_of(rows)
        touched = [r["_bucket"] for r in tagged.select("_bucket").distinct().collect()]
        if not touched:
            return
        prior = self.latest(before_batch=batch_id, buckets=touched)
        new_rows = tagged.drop("_bucket")
        combined = new_rows if prior is None else prior.unionByName(new_rows)
        path = f"{self.root}/batch={int(batch_id)}"
        self.bucket_of(merge(combined)).write.mode("overwrite").partitionBy("_bucket").parquet(path)
        entries = [(int(batch_id), int(b), f"{path}/_bucket={b}") for b in touched]
        self.spark.createDataFrame(entries, "batch_id long, bucket int, path string").write.mode("append").parquet(
            f"{self.root}/{_LOG}")
