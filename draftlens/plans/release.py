"""Full rebuilds: store staging once, write the ten tables, validate, publish.

A build never writes into a folder readers use.  Each run takes a fresh
folder; publishing a release appends one row to an append-only release log
(a Parquet table committed atomically by Spark), and readers open the most
recent release listed there.  A build stopped part-way leaves an unlisted
folder behind, so readers keep seeing the previous release; rerunning simply
builds again into a new folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from draftlens.functions import row_digest
from draftlens.plans.ingest import SnapshotStore
from draftlens.plans.model import MatchModel, complete_rows
from draftlens.plans.quality import (
    MIN_ROWS,
    check_max_presence,
    check_min_rows,
    check_null_rates,
    check_orphan_keys,
    check_pick_ratio,
    check_row_cardinality,
    check_win_rate_ranges,
    failed_errors,
    measured,
    metrics_row,
    observed,
    validate_model,
)
from draftlens.plans.reports import reconcile_games
from draftlens.plans.upkeep import StoredModel
from draftlens.schema import MODEL_TABLES
from draftlens.session import work_dir
from draftlens.sources.tables import (
    read_export_lines,
    read_if_written,
    read_match_rows,
    read_model,
    table_path,
    write_parquet,
)

BASE_TABLES = MODEL_TABLES[:8]
DERIVED_TABLES = MODEL_TABLES[8:]


def store_staging(match_rows: DataFrame, path: str) -> DataFrame:
    """Write the complete rows once and reopen them as the shared staging input."""
    write_parquet(complete_rows(match_rows), path)
    return match_rows.sparkSession.read.parquet(path)


def build_model(match_rows: DataFrame, model_dir: str, staging_dir: str) -> dict[str, DataFrame]:
    """Rebuild all ten tables into ``model_dir`` and reopen them read-only."""
    return build_observed_model(match_rows, model_dir, staging_dir)[0]


def build_observed_model(match_rows: DataFrame, model_dir: str, staging_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rebuild all ten tables into ``model_dir``; returns them with the metrics observed while they were written.

    Staging is written once and every table reads it from storage; the two
    derived tables are computed from the stored draft and team facts instead
    of recomputing the unpivots.
    """
    spark = match_rows.sparkSession
    staging = store_staging(match_rows, staging_dir)
    model = MatchModel(staging)
    observations = write_tables({name: getattr(model, name) for name in BASE_TABLES}, model_dir)
    stored = read_model(spark, model_dir, BASE_TABLES)
    derived = MatchModel(staging)
    # Reuse the stored facts for the derived tables.
    for name in BASE_TABLES:
        derived.__dict__[name] = stored[name]
    observations += write_tables({name: getattr(derived, name) for name in DERIVED_TABLES}, model_dir)
    return read_model(spark, model_dir), metrics_row(spark, observations)


WRITERS = 8


def write_tables(tables: dict[str, DataFrame], model_dir: str, writers: int = WRITERS) -> list[Observation]:
    """Write independent tables as concurrent Spark jobs; returns the observed metrics of each.

    Each table is one job; submitting several at once lets small tables
    share the executors instead of running one after another.
    """
    watched = {name: observed(df, name) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=writers) as pool:
        futures = [pool.submit(write_parquet, df, table_path(model_dir, name)) for name, (df, _) in watched.items()]
        for f in futures:
            f.result()
    return [observation for _, observation in watched.values()]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    frames = [tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("long")) for name in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def stored_row_counts(spark: SparkSession, model_dir: str, names: list[str] = MODEL_TABLES) -> DataFrame:
    """Row counts of stored tables, taken from the footers of their files alone.

    Only Spark's newer Parquet source hands aggregates down to the footers, so
    the counting runs in a session of its own that reads with it.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return row_counts(read_model(footers, model_dir, names))


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: ``rows_before``, ``rows_added``, ``rows_removed`` and ``rows_after``.

    Equal rows of both sides are paired one to one, NULL equalling NULL; what
    is left was added or removed.  Both sides go through one aggregate, as
    digests of their rows.
    """
    frames = []
    for name, old in before.items():
        sides = old.withColumn("_old", F.lit(1)).unionByName(after[name].withColumn("_old", F.lit(0)))
        rows = sides.select("_old", row_digest(old.columns).alias("_row")).groupBy("_row.a", "_row.b").agg(
            F.sum("_old").alias("_before"), F.sum(1 - F.col("_old")).alias("_after"))
        gained = F.col("_after") - F.col("_before")
        totals = {"rows_before": F.col("_before"), "rows_added": F.greatest(gained, F.lit(0)),
                  "rows_removed": F.greatest(-gained, F.lit(0)), "rows_after": F.col("_after")}
        frames.append(rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in totals.items()]).select(
            F.lit(name).alias("table_name"), *totals))
    return reduce(lambda x, y: x.unionByName(y), frames)


def compare_round_trip(written: dict[str, DataFrame], reread: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read back, columns, and whether names, types and the bag of rows survived."""
    def columns(df: DataFrame) -> list:
        return [(f.name, f.dataType) for f in df.schema.fields]

    kept = [name for name in written if columns(written[name]) == columns(reread[name])]
    lost = {name: reread[name] for name in written if name not in kept}
    width = F.create_map(*[F.lit(x) for name in written for x in (name, len(reread[name].columns))])
    frames = []
    if kept:
        frames.append(table_changes({n: written[n] for n in kept}, {n: reread[n] for n in kept}).select(
            "table_name", F.col("rows_after").alias("row_count"),
            (F.col("rows_added") + F.col("rows_removed") == 0).alias("same")))
    if lost:
        frames.append(row_counts(lost).withColumn("same", F.lit(False)))
    return reduce(lambda x, y: x.unionByName(y), frames).select(
        "table_name", "row_count", width[F.col("table_name")].cast("int").alias("column_count"), "same")


def refreshed_match_rows(match_rows: DataFrame, delivered: DataFrame | None) -> DataFrame:
    """``match_rows`` with every delivered game participant in place of all copies of its older row."""
    if delivered is None:
        return match_rows
    current = delivered.select(*match_rows.columns)
    return match_rows.join(current.select("gameid", "participantid"), ["gameid", "participantid"], "left_anti").select(
        *match_rows.columns).unionByName(current)


def refresh_model(model: StoredModel, store: SnapshotStore, lines: DataFrame) -> dict[str, int]:
    """Merge the export files not merged before, and bring the stored model up to date with them.

    Malformed lines go to the store's quarantine.  The model always equals a
    full rebuild on the refreshed rows, in however many refreshes the files
    came.  Returns how many scopes of each table were computed again.
    """
    applied = store.applied_files()
    store.apply_lines(lines)
    delivered = store.current()
    if delivered is None:
        return dict.fromkeys(MODEL_TABLES, 0)
    return model.refresh(delivered if applied is None else delivered.join(applied, "file_name", "left_anti"))


def publish_release(match_rows: DataFrame, release_root: str) -> DataFrame:
    """Build a release in a new folder, validate it, and list it only if no error check failed.

    Returns the release's check rows with the release id and whether it was
    published.
    """
    spark = match_rows.sparkSession
    release_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    release_dir = f"{release_root}/release-{release_id}"
    tables, metrics = build_observed_model(match_rows, f"{release_dir}/model", f"{release_dir}/staging")
    checks_path = f"{release_dir}/checks"
    write_parquet(validate_model(tables, metrics), checks_path)
    checks = spark.read.parquet(checks_path)
    publishable = failed_errors(checks).limit(1).count() == 0
    if publishable:
        log = spark.createDataFrame(
            [(release_id, f"{release_dir}/model", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "release_id string, model_dir string, published_at timestamp")
        log.write.mode("append").parquet(f"{release_root}/release_log")
    return checks.select(F.lit(release_id).alias("release_id"), "*", F.lit(publishable).alias("published"))


def current_release(spark: SparkSession, release_root: str) -> dict[str, DataFrame] | None:
    """The most recently published model, or None if nothing was published."""
    log = read_if_written(spark, f"{release_root}/release_log")
    if log is None:
        return None
    latest = log.orderBy(F.col("published_at").desc(), F.col("release_id").desc()).limit(1).collect()
    return read_model(spark, latest[0]["model_dir"]) if latest else None


# --- (spark, data_dir) entry points ---------------------------------------------

def build_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild into a fresh folder; returns the row count of each stored table.

    The summed game totals of the champion statistics are stored beside the
    model, with the number of distinct games.
    """
    out = work_dir(spark, "match-model")
    tables = build_model(read_match_rows(spark, data_dir), f"{out}/model", f"{out}/staging")
    write_parquet(reconcile_games(tables["fact_champion_stats"], tables["fact_team_game"]), f"{out}/totals")
    return spark.createDataFrame(
        stored_row_counts(spark, f"{out}/model").collect(), "table_name string, row_count long")


def export_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten tables to a new folder, read them back and compare."""
    out = work_dir(spark, "model-export")
    staging = store_staging(read_match_rows(spark, data_dir), f"{out}/staging")
    written = MatchModel(staging).tables()
    write_tables(written, f"{out}/model")
    return compare_round_trip(written, read_model(spark, f"{out}/model"))


def refresh_model_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added to and removed from each model table by the delivered export files."""
    out = work_dir(spark, "model-refresh")
    model = StoredModel(spark, f"{out}/model")
    model.build(read_match_rows(spark, data_dir))
    before = model.current()
    refresh_model(model, SnapshotStore(spark, f"{out}/exports"), read_export_lines(spark, data_dir))
    return table_changes(before, model.current())


def validate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the model, and run all eighteen checks on it."""
    out = work_dir(spark, "match-model")
    return validate_model(*build_observed_model(read_match_rows(spark, data_dir), f"{out}/model", f"{out}/staging"))


def publish_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish a release under a fresh release root."""
    return publish_release(read_match_rows(spark, data_dir), work_dir(spark, "releases"))


def _model_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    model = MatchModel.from_dir(spark, data_dir)
    return {name: getattr(model, name) for name in names}


def check_min_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum table sizes."""
    return check_min_rows(measured(_model_tables(spark, data_dir, [table for _, table, _ in MIN_ROWS])))


def check_row_cardinality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten player rows and two team rows per game row."""
    return check_row_cardinality(measured(_model_tables(
        spark, data_dir, ["dim_game", "fact_player_game", "fact_team_game"])))


def check_pick_ratio_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks near ten per game."""
    return check_pick_ratio(measured(_model_tables(spark, data_dir, ["dim_game", "fact_draft_pick"])))


def check_null_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value shares."""
    return check_null_rates(measured(_model_tables(spark, data_dir, ["fact_player_game", "fact_draft_pick"])))


def check_orphan_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity of picks and player rows."""
    return check_orphan_keys(_model_tables(
        spark, data_dir, ["dim_champion", "dim_game", "fact_draft_pick", "fact_player_game"]))


def check_win_rate_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible overall and Blue-side win rates."""
    return check_win_rate_ranges(measured(_model_tables(spark, data_dir, ["fact_player_game", "fact_team_game"])))


def check_max_presence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence never above 200 %."""
    return check_max_presence(measured(_model_tables(spark, data_dir, ["fact_champion_stats"])))
