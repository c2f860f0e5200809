"""Stored tables that are rewritten in part and switched together.

Every table lies in hash buckets of its key columns.  A change writes new
files for the buckets it touches and no others; one append to the manifest
then makes the new buckets of all tables current at once.  A run that stops
before that leaves files that no reader looks at.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.sources.tables import read_if_written

BUCKETS = 32
_ENTRY = "version long, table_name string, bucket int, path string, columns string"


def matching(rows: DataFrame, keys: dict[str, Column], wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``keys`` are among those ``wanted`` (or, with ``left_anti``, are not); NULL equals NULL."""
    wanted = wanted.select(*[F.col(name).alias(f"_wanted_{name}") for name in keys])
    same = F.lit(True)
    for name, value in keys.items():
        same = same & value.eqNullSafe(F.col(f"_wanted_{name}"))
    return rows.join(wanted, same, how)


class BucketedTables:
    """Tables under ``root``, each in ``buckets`` buckets; a bucket should fill a few files at most."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _bucket(self, keys: list[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def _entries(self) -> list:
        log = read_if_written(self.spark, f"{self.root}/manifest")
        if log is None:
            return []
        newest = F.max_by(F.struct("path", "columns"), "version").alias("newest")
        return log.groupBy("table_name", "bucket").agg(newest).select("table_name", "bucket", "newest.*").collect()

    def version(self) -> int:
        """The number of changes committed so far."""
        log = read_if_written(self.spark, f"{self.root}/manifest")
        return 0 if log is None else log.agg(F.max("version")).first()[0]

    def current(self, name: str, buckets: list[int] | None = None, written: list[tuple] = ()) -> DataFrame:
        """A table's current rows, of all or of some buckets; those just ``written`` come before the committed ones."""
        own = {e["bucket"]: (e["path"], e["columns"]) for e in self._entries() if e["table_name"] == name}
        own |= {bucket: (path, columns) for table, bucket, path, columns in written if table == name}
        columns = T.StructType.fromJson(json.loads(next(iter(own.values()))[1]))
        paths = [path for bucket, (path, _) in own.items() if path and (buckets is None or bucket in buckets)]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    @contextmanager
    def open_buckets(self) -> Iterator[None]:
        """While this lasts, a task that writes keeps one file open per bucket instead of sorting its rows by bucket."""
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(self.buckets))
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def write(self, name: str, keys: list[str], rows: DataFrame, touched: DataFrame | None = None) -> list[tuple]:
        """New versions of the buckets that ``touched`` keys fall into, for ``commit``.

        ``rows`` take the place of all rows with a touched key.  Without
        ``touched`` they are the whole table.  Each task adds a file to every
        bucket it has rows of, so that the rows are not moved between tasks.
        """
        numbers = list(range(self.buckets))
        if touched is not None:
            numbers = [r[0] for r in touched.select(self._bucket(keys)).distinct().collect()]
            if not numbers:
                return []
            others = matching(self.current(name, numbers), {k: F.col(k) for k in keys}, touched, "left_anti")
            rows = others.unionByName(rows.select(*others.columns))
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.withColumn("_bucket", self._bucket(keys)).write.partitionBy("_bucket").parquet(path, compression="zstd")
        written = read_if_written(self.spark, path)
        filled = set() if written is None else {r[0] for r in written.select("_bucket").distinct().collect()}
        return [(name, n, f"{path}/_bucket={n}" if n in filled else None, rows.schema.json()) for n in numbers]

    def commit(self, entries: list[tuple]) -> None:
        """Make newly written buckets current, all at once."""
        if entries:
            version = self.version() + 1
            self.spark.createDataFrame([(version, *e) for e in entries], _ENTRY).coalesce(1).write.mode(
                "append").parquet(f"{self.root}/manifest")
