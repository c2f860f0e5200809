"""Feeding the streaming jobs: land export files in delivery order, with a stop and restart.

The export_lines table holds every delivered file at once.  To drive the
streams the way files arrive, its files are landed into a folder in order of
snapshot time, one delivery at a time; each stream takes a delivery as one
micro-batch, however many files it fills, stops, and restarts from its
checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.session import work_dir
from draftlens.sources.tables import read_export_lines
from draftlens.streaming import export_jobs as jobs

DELIVERIES = 6


def land_deliveries(lines: DataFrame, landing_dir: str, deliveries: int, first: int, last: int) -> None:
    """Land deliveries first..last-1 of ``deliveries`` consecutive snapshot-time ranges."""
    files = lines.groupBy("file_name").agg(F.min("snapshot_at").alias("at"))
    ranked = files.withColumn("d", F.ntile(deliveries).over(
        Window.orderBy("at", "file_name")))
    for d in range(first + 1, last + 1):
        chosen = ranked.where(F.col("d") == d).select("file_name")
        batch = lines.join(chosen, on="file_name", how="left_semi")
        batch.repartition("file_name").write.mode("overwrite").parquet(f"{landing_dir}/delivery-{d:04d}")


def run_with_restart(spark: SparkSession, data_dir: str, start, name: str) -> str:
    root = work_dir(spark, f"stream-{name}")
    landing, state, checkpoint = f"{root}/landing", f"{root}/state", f"{root}/checkpoint"
    lines = read_export_lines(spark, data_dir)
    for d in range(DELIVERIES):
        land_deliveries(lines, landing, DELIVERIES, d, d + 1)
        start(jobs.export_line_stream(spark, landing, None), state, checkpoint, True).awaitTermination()
    return state


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    state = run_with_restart(spark, data_dir, jobs.start_upsert, "ingest")
    return jobs.current_rows(spark, state)


def stream_champion_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    state = run_with_restart(spark, data_dir, jobs.start_champion_presence, "presence")
    return jobs.champion_presence(spark, state)


def stream_daily_games_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    state = run_with_restart(spark, data_dir, jobs.start_daily_games, "daily")
    return jobs.daily_games(spark, state)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    state = run_with_restart(spark, data_dir, jobs.start_dedup_lines, "dedup")
    return jobs.distinct_lines(spark, state)


def stream_new_champion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    state = run_with_restart(spark, data_dir, jobs.start_new_champions, "alerts")
    return jobs.first_champion_picks(spark, state)
