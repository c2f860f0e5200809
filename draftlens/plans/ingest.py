"""Ingesting and merging the daily CSV export files.

``ingest_export`` writes the typed complete rows as the staging table and the
rejected lines beside it.  ``SnapshotStore`` keeps one current row per game
participant and upserts deliveries into it: the version with the highest
(snapshot_at, file_name, line_no) wins, so applying files again, or out of
order, changes nothing.  Each apply writes a new version folder and then
appends one row to a commit log; a stop before the log row leaves the
previous version current, and the next run merges the files that no committed
version has merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.schema import COMPLETE, MATCH_COLUMN_NAMES
from draftlens.session import work_dir
from draftlens.sources.export_csv import malformed, parse_export_lines, well_formed
from draftlens.sources.tables import read_export_lines, read_if_written, write_parquet

ORDER_KEY = ["snapshot_at", "file_name", "line_no"]
CURRENT_COLUMNS = MATCH_COLUMN_NAMES + ["file_name", "snapshot_at"]


def ingest_export(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write complete typed rows to ``out_dir/staging`` and rejected lines to ``out_dir/quarantine``.

    Lines are parsed once into ``out_dir/parsed``; both outputs are cut from
    that stored table.  Returns both tables reopened from storage.
    """
    spark = lines.sparkSession
    write_parquet(parse_export_lines(lines), f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    staged = well_formed(parsed).where(F.col("datacompleteness") == COMPLETE).select(
        "file_name", "line_no", *MATCH_COLUMN_NAMES)
    write_parquet(staged, f"{out_dir}/staging")
    write_parquet(malformed(parsed), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/staging"), spark.read.parquet(f"{out_dir}/quarantine")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (gameid, participantid): the one with the highest delivery order.

    A max_by aggregate (not a window), so a participant delivered many times
    is reduced map-side before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns if c not in ("gameid", "participantid")])
    best = rows.groupBy("gameid", "participantid").agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in ORDER_KEY])).alias("_v"))
    return best.select("gameid", "participantid", "_v.*").select(*rows.columns)


def mergeable_rows(lines: DataFrame) -> DataFrame:
    """Well-formed lines with a game and participant, as upsert candidates."""
    return mergeable_parsed(parse_export_lines(lines))


def mergeable_parsed(parsed: DataFrame, columns: list[str] = MATCH_COLUMN_NAMES) -> DataFrame:
    """Upsert candidates from already parsed lines, with those ``columns`` that their use needs."""
    rows = well_formed(parsed)
    return rows.where(F.col("gameid").isNotNull() & F.col("participantid").isNotNull()).select(
        *columns, *ORDER_KEY)


def value_changes(parsed: DataFrame) -> DataFrame:
    """Every value that differs between a game participant's delivery and the one just before it.

    ``parsed`` is a stored table of export lines parsed with their cells; on an
    unstored one the plan is far slower to compile.  Values are compared as typed and reported as delivered.  The window spans one participant's
    deliveries, which are few.
    """
    versions = Window.partitionBy("gameid", "participantid").orderBy(*ORDER_KEY)
    rows = well_formed(parsed).where(F.col("gameid").isNotNull() & F.col("participantid").isNotNull()).withColumn(
        "prior", F.lag(F.struct("cells", *MATCH_COLUMN_NAMES)).over(versions)).where(F.col("prior").isNotNull())
    changes = [F.when(~F.col(name).eqNullSafe(F.col("prior")[name]), F.struct(
        F.lit(name).alias("column_name"), F.col("prior")["cells"][i].alias("old_value"),
        F.col("cells")[i].alias("new_value"))) for i, name in enumerate(MATCH_COLUMN_NAMES)]
    return rows.select("file_name", "line_no", "snapshot_at", "gameid", "participantid",
                       F.explode(F.array_compact(F.array(*changes))).alias("change")).select(
        "file_name", "line_no", "snapshot_at", "gameid", "participantid", "change.*")


class SnapshotStore:
    """A stored current match table, upserted by (gameid, participantid).

    Beside each version lie the names of the files it merged and the lines it
    rejected; both count once the version's row is in the commit log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/commits"

    def last_version(self) -> int:
        """The newest committed version; 0 before the first."""
        log = read_if_written(self.spark, self.log_path)
        return 0 if log is None else log.agg(F.max("version")).first()[0] or 0

    def _committed(self, kind: str) -> DataFrame | None:
        stored = read_if_written(self.spark, f"{self.root}/{kind}")
        return None if stored is None else stored.where(F.col("version") <= self.last_version()).drop("version")

    def applied_files(self) -> DataFrame | None:
        """Names of the files merged so far."""
        return self._committed("files")

    def quarantine(self) -> DataFrame | None:
        """Malformed lines of the merged files, with their reasons."""
        return self._committed("quarantine")

    def current_with_order(self) -> DataFrame | None:
        last = self.last_version()
        return self.spark.read.parquet(f"{self.root}/v{last:06d}") if last else None

    def current(self) -> DataFrame | None:
        """The current table, one row per game participant, with its file and snapshot."""
        cur = self.current_with_order()
        return None if cur is None else cur.select(*CURRENT_COLUMNS)

    def apply(self, rows: DataFrame, files: DataFrame | None = None, rejected: DataFrame | None = None) -> None:
        """Upsert candidate rows (from ``mergeable_rows``) and commit a new version."""
        version, prior = self.last_version() + 1, self.current_with_order()
        candidates = rows if prior is None else prior.unionByName(rows)
        write_parquet(latest_versions(candidates), f"{self.root}/v{version:06d}")
        for kind, table in (("files", files), ("quarantine", rejected)):
            if table is not None:
                write_parquet(table, f"{self.root}/{kind}/version={version}")
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(self.log_path)

    def apply_lines(self, lines: DataFrame, batches: int = 1) -> None:
        """Merge every file not merged before, however late it arrives, in ``batches`` versions.

        The pending lines are parsed once into a stored table; the merged rows
        and the quarantine are both cut from it.  The merge keeps the highest
        delivery order, so files may be applied in any order.
        """
        applied = self.applied_files()
        pending = lines if applied is None else lines.join(applied, "file_name", "left_anti")
        parsed_path = f"{self.root}/parsed-after-v{self.last_version():06d}"
        write_parquet(parse_export_lines(pending), parsed_path)
        names = pending.select("file_name").distinct()
        write_parquet(names, f"{parsed_path}-files")
        parsed, names = self.spark.read.parquet(parsed_path), self.spark.read.parquet(f"{parsed_path}-files")
        if names.isEmpty():
            return
        for batch in range(batches):
            in_batch = F.pmod(F.xxhash64("file_name"), F.lit(batches)) == batch
            part = parsed.where(in_batch)
            self.apply(mergeable_parsed(part), names.where(in_batch), malformed(part))


# --- (spark, data_dir) entry points ---------------------------------------------

def ingest_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complete rows of every well-formed export line, with file and line number."""
    staged, _ = ingest_export(read_export_lines(spark, data_dir), work_dir(spark, "export-ingest"))
    return staged


def quarantine_malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected export data line with its reason."""
    _, rejected = ingest_export(read_export_lines(spark, data_dir), work_dir(spark, "export-ingest"))
    return rejected


def export_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that the provider changed between successive deliveries of a game participant."""
    path = f"{work_dir(spark, 'export-revisions')}/parsed"
    write_parquet(parse_export_lines(read_export_lines(spark, data_dir), with_cells=True), path)
    return value_changes(spark.read.parquet(path))


def merge_export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current match table after upserting every export file in delivery order."""
    store = SnapshotStore(spark, work_dir(spark, "export-merge"))
    store.apply_lines(read_export_lines(spark, data_dir), batches=2)
    return store.current()
