"""Declared shapes and fixed lookup values of the match data."""

from __future__ import annotations

from pyspark.sql import types as T

# The wide match export, in its usual column order: (name, Spark type name).
MATCH_COLUMNS: list[tuple[str, str]] = [
    ("gameid", "string"), ("datacompleteness", "string"), ("url", "string"),
    ("league", "string"), ("year", "long"), ("split", "string"), ("playoffs", "long"),
    ("date", "string"), ("game", "int"), ("patch", "string"), ("participantid", "int"),
    ("side", "string"), ("position", "string"), ("playername", "string"),
    ("playerid", "long"), ("teamname", "string"), ("teamid", "string"),
    ("champion", "string"),
    ("ban1", "string"), ("ban2", "string"), ("ban3", "string"), ("ban4", "string"), ("ban5", "string"),
    ("pick1", "string"), ("pick2", "string"), ("pick3", "string"), ("pick4", "string"), ("pick5", "string"),
    ("gamelength", "int"), ("result", "int"), ("kills", "int"), ("deaths", "int"),
    ("assists", "int"), ("teamkills", "int"), ("teamdeaths", "int"), ("firstblood", "int"),
    ("firstdragon", "int"), ("dragons", "int"), ("firstherald", "int"), ("heralds", "int"),
    ("void_grubs", "int"), ("firstbaron", "int"), ("barons", "int"), ("towers", "int"),
    ("dpm", "double"), ("damageshare", "double"), ("damagetochampions", "double"),
    ("visionscore", "double"), ("vspm", "double"), ("cspm", "double"),
    ("goldat10", "double"), ("golddiffat10", "double"), ("goldat15", "double"),
    ("xpat15", "double"), ("csat15", "double"), ("golddiffat15", "double"),
    ("csdiffat15", "double"),
]

MATCH_COLUMN_NAMES: list[str] = [name for name, _ in MATCH_COLUMNS]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType()}

MATCH_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in MATCH_COLUMNS])

# Raw export lines: one row per line of a delivered CSV file.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("snapshot_at", T.TimestampType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

PICK_SLOTS = [f"pick{n}" for n in range(1, 6)]
BAN_SLOTS = [f"ban{n}" for n in range(1, 6)]

# Position of the team summary rows; every other non-NULL position is a player.
TEAM_POSITION = "team"
COMPLETE = "complete"

# Display order of the five positions; anything else sorts as 99.
ROLE_ORDER = {"top": 1, "jng": 2, "mid": 3, "bot": 4, "sup": 5}
OTHER_ROLE_ORDER = 99

# League code -> region, first rule wins, exact and case-sensitive.
REGION_BY_LEAGUE: list[tuple[str, tuple[str, ...]]] = [
    ("Korea", ("LCK", "LCK CL")),
    ("China", ("LPL", "LDL")),
    ("Europe", ("LEC", "EMEA Masters")),
    ("North America", ("LCS", "LCS Challengers", "NACL")),
    ("Latin America", ("LLA",)),
    ("Brazil", ("CBLOL", "CBLOL Academy")),
    ("Pacific", ("PCS",)),
    ("Japan", ("LJL",)),
    ("Turkey", ("TCL",)),
    ("Oceania", ("LCO",)),
    ("Vietnam", ("VCS",)),
]
# Names containing one of these fragments are international events.
INTERNATIONAL_MARKERS = ("MSI", "Worlds")
INTERNATIONAL = "International"
OTHER_REGION = "Other"

# The ten model tables, in build order, under their stored names.
MODEL_TABLES = [
    "dim_game", "dim_league", "dim_date", "dim_champion",
    "fact_player_game", "fact_team_game", "fact_draft_pick", "fact_draft_ban",
    "fact_champion_stats", "fact_synergies_duo",
]
