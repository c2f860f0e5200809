"""Data audits on the raw match rows: game shape, copies, spellings, patch labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions import leading_date, patch_major, patch_minor
from draftlens.plans.model import complete_rows, team_rows
from draftlens.schema import TEAM_POSITION
from draftlens.sources.tables import read_match_rows, read_patch_calendar


def integrity_report(staging: DataFrame) -> DataFrame:
    """Games that break the ten-player-plus-two-team shape.

    Rows equal on (gameid, participantid) are copies, so distinct rows are
    counted per participant with one aggregate, then per game with another;
    both combine map-side, so a game delivered many times stays cheap.
    """
    per_row = staging.groupBy("gameid", "participantid").agg(
        F.count(F.lit(1)).alias("copies"), F.first("position").alias("position"),
        F.first("gamelength").alias("gamelength"))
    pos = F.col("position")
    per_game = per_row.groupBy("gameid").agg(
        F.count_if(pos.isNotNull() & (pos != TEAM_POSITION)).cast("long").alias("player_rows"),
        F.count_if(pos == TEAM_POSITION).cast("long").alias("team_rows"),
        F.count_if(pos.isNull()).cast("long").alias("null_position_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct(F.when(pos == TEAM_POSITION, F.col("gamelength"))).cast("long").alias("gamelengths"),
    )
    broken = ((F.col("player_rows") != 10) | (F.col("team_rows") != 2) | (F.col("null_position_rows") > 0)
              | (F.col("repeated_rows") > 0) | (F.col("gamelengths") != 1))
    return per_game.where(broken)


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return rows.groupBy("gameid", "participantid").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1)


def league_spellings(rows: DataFrame) -> DataFrame:
    """League spellings that collapse to the same code after trimming and upper-casing."""
    canonical = F.upper(F.regexp_replace("league", r"(?U)^\s+|\s+$", ""))
    per = rows.where(F.col("league").isNotNull()).groupBy(canonical.alias("canonical"), "league").agg(
        F.count(F.lit(1)).alias("rows"))
    shared = per.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return per.join(shared.select("canonical"), on="canonical", how="left_semi").select("canonical", "league", "rows")


def live_patch_days(calendar: DataFrame, last_day: DataFrame) -> DataFrame:
    """One row per calendar day from the first release: the patch live that day.

    A patch is live from its release until the next release; the last one
    until ``last_day`` (a one-row frame with column ``last_day``).  The table
    grows with the calendar span, not with the number of games, and turns the
    as-of lookup of each game into an equi-join on the day.
    """
    ordered = Window.orderBy("released_on", "patch")
    cal = calendar.select("patch", "major", "minor", "released_on").withColumn(
        "idx", F.row_number().over(ordered)).withColumn("next_on", F.lead("released_on").over(ordered))
    spans = cal.crossJoin(last_day).withColumn(
        "until", F.coalesce(F.date_sub("next_on", 1), F.greatest("last_day", "released_on")))
    return spans.select(F.explode(F.sequence("released_on", "until")).alias("day"),
                        F.col("idx").alias("live_idx"))


def patch_audit(staging: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per league: games on the live patch, one behind, other, or unparsed."""
    games = team_rows(staging).select("gameid", "league", "date", "patch").distinct().select(
        "league", leading_date("date").alias("day"), patch_major("patch").alias("major"),
        patch_minor("patch").alias("minor"))
    last_day = games.agg(F.max("day").alias("last_day"))
    days = live_patch_days(calendar, last_day)
    indexed = calendar.select("major", "minor", F.row_number().over(Window.orderBy("released_on", "patch")).alias(
        "rep_idx"))
    joined = games.join(days, on="day", how="left").join(indexed, on=["major", "minor"], how="left")
    unparsed = F.col("day").isNull() | F.col("major").isNull() | F.col("live_idx").isNull()
    behind = F.col("live_idx") - F.col("rep_idx")
    return joined.groupBy("league").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(unparsed).cast("long").alias("games_unparsed"),
        F.count_if(~unparsed & (behind == 0)).cast("long").alias("on_live"),
        F.count_if(~unparsed & (behind == 1)).cast("long").alias("one_behind"),
        F.count_if(~unparsed & F.coalesce(~behind.isin(0, 1), F.lit(True))).cast("long").alias("other"),
    )


# --- (spark, data_dir) entry points ---------------------------------------------

def game_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete games with missing, extra, repeated or disagreeing rows."""
    return integrity_report(complete_rows(read_match_rows(spark, data_dir)))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows delivered more than once."""
    return repeated_rows(read_match_rows(spark, data_dir))


def league_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """League codes spelled several ways."""
    return league_spellings(read_match_rows(spark, data_dir))


def patch_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported versus live patch per league."""
    return patch_audit(complete_rows(read_match_rows(spark, data_dir)), read_patch_calendar(spark, data_dir))
