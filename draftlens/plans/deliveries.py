"""What the delivered export files changed: an audit of every load, and the champion table's history.

Files apply in the order of their snapshots.  Both reports are computed for
all files at once.  A version of a game participant counts from the file that
brings it to the file that replaces it, so the champion table after any file
is a running sum of what came and went, and no file is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.operators.reshape import draft_entries
from draftlens.plans.ingest import ORDER_KEY, mergeable_parsed
from draftlens.plans.model import SCOPE, complete_rows, team_rows
from draftlens.schema import BAN_SLOTS, COMPLETE, MATCH_COLUMN_NAMES, PICK_SLOTS
from draftlens.session import work_dir
from draftlens.sources.export_csv import malformed, parse_export_lines, well_formed
from draftlens.sources.tables import read_export_lines, stored

FILE = ["snapshot_at", "file_name"]
PARTICIPANT = ["gameid", "participantid"]
STATE = ["picks", "wins", "bans", "total_games"]
# What the champion table is computed from, besides the game.
COUNTED = ["datacompleteness", "position", *SCOPE, "result", *PICK_SLOTS, *BAN_SLOTS]


def load_audit(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file that accounts for each of its data lines.

    ``parsed`` holds ``lines`` as ``parse_export_lines`` reads them.  A line is
    malformed, lacks its key, or brings a participant that is new, changed or
    repeated.  ``completed_games`` are the games first complete in the file.
    """
    # The window spans one participant's deliveries, which are few.
    earlier = Window.partitionBy(*PARTICIPANT).orderBy(*ORDER_KEY)
    values = F.struct(*MATCH_COLUMN_NAMES)
    versions = mergeable_parsed(parsed).select(
        "file_name", F.lag(values).over(earlier).alias("before"), values.alias("now"))
    brought = versions.groupBy("file_name").agg(
        F.count_if(F.col("before").isNull()).alias("inserted"),
        F.count_if(F.col("before").isNotNull() & (F.col("before") != F.col("now"))).alias("updated"),
        F.count_if(F.col("before") == F.col("now")).alias("unchanged"))
    keyless = F.col("reason").isNull() & (F.col("gameid").isNull() | F.col("participantid").isNull())
    read = parsed.groupBy("file_name").agg(
        F.count("*").alias("data_lines"), F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.count_if(keyless).alias("keyless"))
    complete = well_formed(parsed).where((F.col("datacompleteness") == COMPLETE) & F.col("gameid").isNotNull())
    completed = complete.groupBy("gameid").agg(F.min_by("file_name", F.struct(*ORDER_KEY)).alias("file_name")).groupBy(
        "file_name").agg(F.count("*").alias("completed_games"))
    counts = ["data_lines", "malformed", "keyless", "inserted", "updated", "unchanged", "completed_games"]
    files = lines.select("file_name", "snapshot_at").distinct()
    for part in (read, brought, completed):
        files = files.join(part, "file_name", "left")
    return files.select("file_name", "snapshot_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def changes_of_rows(parsed: DataFrame) -> DataFrame:
    """Complete team rows with ``sign`` 1 in the file that brings them and -1 in the one that replaces them."""
    # The window spans one participant's deliveries, which are few, and sorts only the columns that are counted.
    following = F.lead(F.struct(*FILE)).over(Window.partitionBy(*PARTICIPANT).orderBy(*ORDER_KEY))
    versions = mergeable_parsed(parsed, [*PARTICIPANT, *COUNTED]).withColumn("until", following)
    # Only a participant's last line within a file stands after it.
    rows = team_rows(complete_rows(versions.where(~F.col("until").eqNullSafe(F.struct(*FILE)))))
    came = F.struct(*FILE, F.lit(1).alias("sign"))
    gone = F.when(F.col("until").isNotNull(), F.struct(*[F.col("until")[c].alias(c) for c in FILE], F.lit(-1).alias("sign")))
    return rows.select("gameid", *COUNTED, F.inline(F.array_compact(F.array(came, gone))))


def champion_history(changes: DataFrame) -> DataFrame:
    """One row per file and champion of a scope whose statistics differ from those before the file.

    A champion that is no longer picked in a scope has one row of zeros.  As
    in the champion table, a scope with a missing value has no bans and no
    number of games.
    """
    named = F.lit(True)
    for c in SCOPE:
        named = named & F.col(c).isNotNull()
    is_pick = F.col("kind") == "pick"

    def added(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    drafted = draft_entries(changes, [*FILE, *SCOPE, "sign", "result"], PICK_SLOTS, BAN_SLOTS).groupBy(
        *FILE, *SCOPE, "champion").agg(
        added(is_pick, F.col("sign")).alias("picks"), added(~is_pick & named, F.col("sign")).alias("bans"),
        added(is_pick & F.col("result").isNotNull(), F.col("sign") * F.col("result")).alias("wins"),
        added(is_pick & F.col("result").isNotNull(), F.col("sign")).alias("decided"), F.lit(0).alias("games"))
    # A game counts in a scope while any of its team rows does.
    of_game = Window.partitionBy(*SCOPE, "gameid").orderBy(*FILE)
    rows = changes.where(named).groupBy(*FILE, *SCOPE, "gameid").agg(F.sum("sign").alias("rows")).withColumn(
        "after", F.sum("rows").over(of_game))
    games = rows.groupBy(*FILE, *SCOPE).agg(F.sum(
        (F.col("after") > 0).cast("int") - (F.col("after") > F.col("rows")).cast("int")).alias("games")).where("games <> 0")
    champions = drafted.where("picks > 0").select(*SCOPE, "champion").distinct()
    counted = games.join(champions, SCOPE).select(
        *FILE, *SCOPE, "champion", *[F.lit(0).alias(c) for c in ("picks", "bans", "wins", "decided")], "games")
    steps = drafted.unionByName(counted).groupBy(*FILE, *SCOPE, "champion").agg(
        *[F.sum(c).alias(c) for c in ("picks", "bans", "wins", "decided", "games")])
    # One row per file at most in each of these windows.
    of_champion = Window.partitionBy(*SCOPE, "champion").orderBy(*FILE)
    totals = steps.select(*FILE, *SCOPE, "champion", *[
        F.sum(c).over(of_champion).alias(c) for c in ("picks", "bans", "wins", "decided", "games")])
    there = F.col("picks") > 0
    state = F.struct(*[F.when(there, value).otherwise(0).cast("long").alias(name) for name, value in zip(STATE, (
        F.col("picks"), F.when(F.col("decided") > 0, F.col("wins")), F.col("bans"), F.when(named, F.col("games"))),
        strict=True)])
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in STATE])
    compared = totals.select(*FILE, *SCOPE, "champion", state.alias("state")).withColumn(
        "before", F.coalesce(F.lag("state").over(of_champion), nothing))
    return compared.where(~F.col("state").eqNullSafe(F.col("before"))).select(
        "file_name", "snapshot_at", *SCOPE, "champion", "state.*")


def champions_after(history: DataFrame, file: tuple | None = None) -> DataFrame:
    """The champion table as it stood after ``file`` (snapshot time and name), or after the last one."""
    if file is not None:
        history = history.where(F.struct(*FILE) <= F.struct(F.lit(file[0]), F.lit(file[1])))
    latest = history.groupBy(*SCOPE, "champion").agg(
        F.max_by(F.struct(*STATE), F.struct(*FILE)).alias("state"))
    return latest.select(*SCOPE, "champion", "state.*").where("picks > 0")


# --- (spark, data_dir) entry points ---------------------------------------------

def _parsed(lines: DataFrame, out: str) -> DataFrame:
    return stored(parse_export_lines(lines), f"{out}/parsed")


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored audit of all delivered files; a file that is loaded again counts once."""
    out = work_dir(spark, "load-audit")
    lines = read_export_lines(spark, data_dir).dropDuplicates(["file_name", "line_no"])
    return stored(load_audit(lines, _parsed(lines, out)), f"{out}/audit")


def champion_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of the champion table; the current table and the rejected lines lie beside it."""
    out = work_dir(spark, "champion-history")
    parsed = _parsed(read_export_lines(spark, data_dir), out)
    stored(malformed(parsed), f"{out}/quarantine")
    changes = stored(changes_of_rows(parsed), f"{out}/changes")
    history = stored(champion_history(changes), f"{out}/history")
    stored(champions_after(history), f"{out}/current")
    return history
