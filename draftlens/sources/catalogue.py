"""Catalogue tables bucketed by a join key.

Tables that share the key and the number of buckets are joined bucket by
bucket, without moving a row.  A replacement is written as a table of its own;
then the name that readers use, a view, is pointed at it in one catalogue
change.  Readers never meet half a table, and a write that stops part-way
changes nothing for them.  Earlier versions stay in the catalogue until their
owner drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The power of two that keeps buckets within ``rows_per_bucket`` on average."""
    return 1 << max(-(-rows // rows_per_bucket) - 1, 0).bit_length()


def replace_bucketed(df: DataFrame, name: str, key: str, buckets: int, folder: str | None = None) -> DataFrame:
    """Replace the catalogue table ``name`` by ``df``, bucketed and sorted by ``key``, and reopen it.

    Files go to a new folder below ``folder``, or to the warehouse without one.
    """
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    # Rows meet in their bucket's task first, so that a bucket is one file and not one per task.
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    if folder is not None:
        writer = writer.option("path", f"{folder.rstrip('/')}/{version}")
    writer.saveAsTable(version)
    spark = df.sparkSession
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)
