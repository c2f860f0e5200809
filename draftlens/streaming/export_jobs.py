"""Streaming jobs over landed export files.

The source is a folder where each delivered CSV file lands as Parquet rows
of (file_name, snapshot_at, line_no, line); a landed file must hold whole
CSV files, so every micro-batch sees a file's header with its data lines.
Each job is a ``foreachBatch`` update.  The last three store only a summary of
the batch itself, and readers combine the summaries, so what a batch writes
does not grow with the stream:

* ``upsert``            current row per game participant (latest delivery wins),
                        stored in game-hash buckets so a batch rewrites only what it touches
* ``champion_presence`` champion statistics over the current complete rows
* ``daily_games``       first arrival of each game, for on-time/late counts
* ``dedup_lines``       each distinct data line once, with copies
* ``new_champions``     first pick of each champion, plus an alert log

All merges are order-insensitive (max_by / min_by over the delivery order
snapshot_at, file_name, line_no), so files landing late are applied
correctly whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from draftlens.functions import leading_date
from draftlens.operators.reshape import filled
from draftlens.plans.ingest import CURRENT_COLUMNS, latest_versions, mergeable_parsed
from draftlens.plans.model import (
    SCOPE,
    champion_dimension,
    champion_statistics,
    complete_rows,
    draft_ban_facts,
    draft_pick_facts,
    team_rows,
)
from draftlens.schema import BAN_SLOTS, EXPORT_LINE_SCHEMA, MATCH_COLUMN_NAMES, PICK_SLOTS
from draftlens.sources.export_csv import malformed, parse_export_lines, well_formed
from draftlens.streaming.state import (
    BatchVersionedTable,
    BucketedVersionedTable,
    batch_outputs,
    write_batch_output,
)

LATE_AFTER_DAYS = 8
DELIVERY_ORDER = ["snapshot_at", "file_name", "line_no"]


def export_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Streaming DataFrame of export lines from Parquet files landing in ``landing_dir``.

    Without ``files_per_trigger`` a micro-batch takes all files that have landed.
    """
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _start(lines: DataFrame, update: Callable[[DataFrame, int], None], checkpoint_dir: str,
           available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- upsert of participant rows -------------------------------------------------

# Game-hash buckets of the current table.  A batch rewrites at most one bucket
# per game it carries, so the count should grow with the table: far more
# buckets than games per batch keeps each batch's rewrite small.
CURRENT_BUCKETS = 16


def current_table(spark: SparkSession, state_root: str, buckets: int = CURRENT_BUCKETS) -> BucketedVersionedTable:
    """The current match rows, bucketed by game so a batch rewrites only the buckets it touches."""
    return BucketedVersionedTable(spark, f"{state_root}/current", key="gameid", buckets=buckets)


def upsert_update(spark: SparkSession, state_root: str,
                  columns: list[str] = MATCH_COLUMN_NAMES) -> Callable[[DataFrame, int], None]:
    """Merges a batch into the current table, which holds ``columns`` of the match rows."""
    table = current_table(spark, state_root)

    def update(batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once and kept for its two outputs.
        parsed = parse_export_lines(batch).select(*EXPORT_LINE_SCHEMA.names, "reason", "bad_column", *columns).persist()
        table.commit(batch_id, mergeable_parsed(parsed, columns), latest_versions)
        write_batch_output(malformed(parsed), f"{state_root}/quarantine", batch_id)
        parsed.unpersist()

    return update


def start_upsert(lines: DataFrame, state_root: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the current match table up to date as files land."""
    return _start(lines, upsert_update(lines.sparkSession, state_root), checkpoint_dir, available_now)


def current_rows(spark: SparkSession, state_root: str) -> DataFrame | None:
    cur = current_table(spark, state_root).latest()
    return None if cur is None else cur.select(*CURRENT_COLUMNS)


# --- champion statistics over the current rows -------------------------------------

# The columns that the statistics are computed from.
DRAFT_COLUMNS = ["gameid", "participantid", "datacompleteness", *SCOPE, "side", "position", "teamname", "champion",
                 "result", *PICK_SLOTS, *BAN_SLOTS]


def start_champion_presence(lines: DataFrame, state_root: str, checkpoint_dir: str, available_now: bool = True):
    """Keep champion statistics of the current complete rows up to date.

    After each upsert the statistics are recomputed from the stored current
    table and stored as a new version, so revised games replace their earlier
    contribution instead of adding to it.  That table holds the drafts alone:
    it is merged anew with every batch, at a cost that follows its width.
    """
    spark = lines.sparkSession
    upsert = upsert_update(spark, state_root, DRAFT_COLUMNS)
    current = current_table(spark, state_root)
    stats = BatchVersionedTable(spark, f"{state_root}/champion_stats")

    def update(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        rows = complete_rows(current.latest())
        stats.commit(batch_id, champion_statistics(
            draft_pick_facts(rows), draft_ban_facts(rows), team_rows(rows), champion_dimension(rows)))

    return _start(lines, update, checkpoint_dir, available_now)


def champion_presence(spark: SparkSession, state_root: str) -> DataFrame | None:
    return BatchVersionedTable(spark, f"{state_root}/champion_stats").latest()


# --- first arrival of each game ------------------------------------------------------

def _first_arrivals(rows: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    return rows.groupBy("gameid").agg(
        F.min_by(F.struct("league", "date", *DELIVERY_ORDER), order).alias("f")).select("gameid", "f.*")


def start_daily_games(lines: DataFrame, state_root: str, checkpoint_dir: str, available_now: bool = True):
    """Record the first delivery of every game."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = well_formed(parse_export_lines(batch)).where(F.col("gameid").isNotNull()).select(
            "gameid", "league", "date", *DELIVERY_ORDER)
        write_batch_output(_first_arrivals(rows), f"{state_root}/first_arrivals", batch_id)

    return _start(lines, update, checkpoint_dir, available_now)


def daily_games(spark: SparkSession, state_root: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame | None:
    """On-time and late games per league and game day.

    A game is on time when its first delivery precedes midnight starting
    game day + ``late_after_days`` (eight days: more than seven days late is
    late).
    """
    arrivals = batch_outputs(spark, f"{state_root}/first_arrivals")
    if arrivals is None:
        return None
    dated = _first_arrivals(arrivals).withColumn("game_date", leading_date("date")).where(F.col("game_date").isNotNull())
    # Midnight UTC at the start of game day + late_after_days, whatever the session time zone.
    deadline = F.to_timestamp(F.concat(F.date_add("game_date", late_after_days).cast("string"), F.lit(" 00:00:00Z")),
                              "yyyy-MM-dd HH:mm:ssX")
    on_time = F.col("snapshot_at") < deadline
    return dated.groupBy("league", "game_date").agg(
        F.count_distinct(F.when(on_time, F.col("gameid"))).alias("on_time_games"),
        F.count_distinct(F.when(~on_time, F.col("gameid"))).alias("late_games"))


# --- distinct lines -------------------------------------------------------------------

def _line_summary(rows: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    return rows.groupBy("line").agg(
        F.min_by(F.struct("snapshot_at", "file_name", "line_no"), order).alias("f"),
        F.sum("copies").cast("long").alias("copies"),
    ).select("line", "f.*", "copies")


def start_dedup_lines(lines: DataFrame, state_root: str, checkpoint_dir: str, available_now: bool = True):
    """Track each distinct data line with its first occurrence and number of copies."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("line_no") > 1).select("line", *DELIVERY_ORDER, F.lit(1).cast("long").alias("copies"))
        write_batch_output(_line_summary(rows), f"{state_root}/lines", batch_id)

    return _start(lines, update, checkpoint_dir, available_now)


def distinct_lines(spark: SparkSession, state_root: str) -> DataFrame | None:
    summaries = batch_outputs(spark, f"{state_root}/lines")
    if summaries is None:
        return None
    return _line_summary(summaries).select("line", F.col("file_name").alias("first_file"), F.col("line_no").alias("first_line_no"),
                        F.col("snapshot_at").alias("first_snapshot_at"), "copies")


# --- first pick of each champion -------------------------------------------------------

def _first_picks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("champion").agg(
        F.min(F.struct("first_seen_at", "first_file", "first_gameid")).alias("f")).select("champion", "f.*")


def start_new_champions(lines: DataFrame, state_root: str, checkpoint_dir: str, available_now: bool = True):
    """Record the first pick of every champion and append an alert the first time one is seen."""
    spark = lines.sparkSession
    path = f"{state_root}/first_picks"

    def update(batch: DataFrame, batch_id: int) -> None:
        teams = well_formed(parse_export_lines(batch)).where(F.col("position") == "team")
        picks = teams.select(F.col("snapshot_at").alias("first_seen_at"), F.col("file_name").alias("first_file"),
                             F.col("gameid").alias("first_gameid"),
                             F.explode(F.array(*[F.col(s) for s in PICK_SLOTS])).alias("champion")).where(
            filled(F.col("champion")))
        write_batch_output(_first_picks(picks), path, batch_id)
        seen = batch_outputs(spark, path)
        alerts = seen.where(F.col("batch") == batch_id).drop("batch").join(
            seen.where(F.col("batch") < batch_id).select("champion"), on="champion", how="left_anti")
        write_batch_output(alerts, f"{state_root}/alerts", batch_id)

    return _start(lines, update, checkpoint_dir, available_now)


def first_champion_picks(spark: SparkSession, state_root: str) -> DataFrame | None:
    picks = batch_outputs(spark, f"{state_root}/first_picks")
    return None if picks is None else _first_picks(picks)
