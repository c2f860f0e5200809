"""Reference SQL for the model tables, in portable DuckDB dialect.

Each constant is a standalone statement over views named after the input
tables (``match_rows``, ``export_lines``, ``patch_calendar``,
``champion_pool``).  The test suite runs them on DuckDB and compares the
results with the Spark plans as bags of rows, so a misreading has to be made
twice, in two engines and two languages, to go unnoticed.
"""

from __future__ import annotations

from draftlens.schema import BAN_SLOTS, PICK_SLOTS

# Shared fragments ------------------------------------------------------------

STAGING = "staging AS (SELECT * FROM match_rows WHERE datacompleteness = 'complete')"
TEAM = "team AS (SELECT * FROM staging WHERE position = 'team')"
PLAYER = "player AS (SELECT * FROM staging WHERE position IS NOT NULL AND position <> 'team')"
UNIQUE = "urows AS (SELECT DISTINCT * FROM staging)"
UTEAM = "uteam AS (SELECT * FROM urows WHERE position = 'team')"
UPLAYER = "uplayer AS (SELECT * FROM urows WHERE position IS NOT NULL AND position <> 'team')"


def game_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?') "
            f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END")


def leading_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END")


def game_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def major_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d+\\.\\d+') THEN CAST(split_part({col}, '.', 1) AS INTEGER) END"


def minor_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d+\\.\\d+') THEN CAST(split_part({col}, '.', 2) AS INTEGER) END"


def pct_sql(num: str, den: str, digits: int | None = 1) -> str:
    value = f"(CAST({num} AS DOUBLE) * 100.0 / NULLIF(CAST({den} AS DOUBLE), 0))"
    return value if digits is None else f"ROUND({value}, {digits})"


def _unpivot(source: str, keep: str, slots: list[str], order: str) -> str:
    branches = [
        f"SELECT {keep}, {i + 1} AS {order}, {slot} AS champion FROM {source} "
        f"WHERE {slot} IS NOT NULL AND {slot} <> ''"
        for i, slot in enumerate(slots)
    ]
    return " UNION ALL ".join(branches)


PICKS = "picks AS (" + _unpivot("team", "gameid, league, split, patch, side, teamname, result", PICK_SLOTS,
                                "pick_order") + ")"
BANS = "bans AS (" + _unpivot("team", "gameid, league, split, patch, side, teamname", BAN_SLOTS, "ban_order") + ")"
UPICKS = "upicks AS (" + _unpivot("uteam", "gameid, league, split, patch, side, teamname, result", PICK_SLOTS,
                                  "pick_order") + ")"
UBANS = "ubans AS (" + _unpivot("uteam", "gameid, league, split, patch, side, teamname", BAN_SLOTS,
                                "ban_order") + ")"

REGION_CASE = """CASE
    WHEN league IN ('LCK', 'LCK CL') THEN 'Korea'
    WHEN league IN ('LPL', 'LDL') THEN 'China'
    WHEN league IN ('LEC', 'EMEA Masters') THEN 'Europe'
    WHEN league IN ('LCS', 'LCS Challengers', 'NACL') THEN 'North America'
    WHEN league IN ('LLA') THEN 'Latin America'
    WHEN league IN ('CBLOL', 'CBLOL Academy') THEN 'Brazil'
    WHEN league IN ('PCS') THEN 'Pacific'
    WHEN league IN ('LJL') THEN 'Japan'
    WHEN league IN ('TCL') THEN 'Turkey'
    WHEN league IN ('LCO') THEN 'Oceania'
    WHEN league IN ('VCS') THEN 'Vietnam'
    WHEN league LIKE '%MSI%' OR league LIKE '%Worlds%' THEN 'International'
    ELSE 'Other' END"""

ROLE_ORDER_CASE = ("CASE {c} WHEN 'top' THEN 1 WHEN 'jng' THEN 2 WHEN 'mid' THEN 3 "
                   "WHEN 'bot' THEN 4 WHEN 'sup' THEN 5 ELSE 99 END")


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Model tables ----------------------------------------------------------------

STAGING_COMPLETE_ROWS = with_(STAGING) + "SELECT * FROM staging"

DIM_GAME = with_(STAGING, TEAM) + f"""
SELECT DISTINCT gameid, league, year, split, playoffs, {game_date_sql('date')} AS date,
       game AS game_num, patch, gamelength AS gamelength_sec,
       ROUND(gamelength / 60.0, 1) AS gamelength_min
FROM team"""

DIM_LEAGUE = with_(STAGING) + f"SELECT league, {REGION_CASE} AS region FROM (SELECT DISTINCT league FROM staging)"

DIM_DATE = with_(STAGING, f"""dated AS (
    SELECT {game_date_sql('date')} AS d, patch,
           COALESCE({major_sql('patch')}, 2147483647) AS mj,
           COALESCE({minor_sql('patch')}, 2147483647) AS mn
    FROM staging WHERE date IS NOT NULL)""", """days AS (
    SELECT d, arg_min(patch, (mj, mn, patch)) FILTER (WHERE patch IS NOT NULL) AS patch
    FROM dated GROUP BY d)""") + """
SELECT d AS date, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       monthname(d) AS month_name, CAST(weekofyear(d) AS BIGINT) AS week_num,
       CAST(dayofweek(d) AS BIGINT) AS day_of_week, dayname(d) AS day_name,
       CASE WHEN d IS NOT NULL THEN patch END AS patch
FROM days"""

DIM_CHAMPION = with_(STAGING, PLAYER, f"""counts AS (
    SELECT champion, position, COUNT(*) AS n FROM player WHERE champion IS NOT NULL GROUP BY ALL)""",
                     f"""ranked AS (
    SELECT champion, position, ROW_NUMBER() OVER (PARTITION BY champion
        ORDER BY n DESC, {ROLE_ORDER_CASE.format(c='position')}, position) AS rn FROM counts)""") + f"""
SELECT champion AS champion_name, position AS primary_role,
       {ROLE_ORDER_CASE.format(c='position')} AS role_order
FROM ranked WHERE rn = 1"""

FACT_PLAYER_GAME = with_(STAGING, PLAYER) + """
SELECT gameid, league, split, patch, playoffs, side, position, playername, teamname, champion,
       result, kills, deaths, assists, CAST(kills + assists AS BIGINT) AS kp_raw, dpm,
       damageshare AS damage_share, vspm, cspm, damagetochampions AS damage_total,
       goldat15 AS gold_at15, xpat15 AS xp_at15, csat15 AS cs_at15, golddiffat15 AS gold_diff15,
       csdiffat15 AS cs_diff15, goldat10 AS gold_at10, golddiffat10 AS gold_diff10
FROM player WHERE playername IS NOT NULL"""

FACT_TEAM_GAME = with_(STAGING, TEAM) + """
SELECT gameid, league, split, patch, playoffs, side, teamname, result,
       teamkills AS team_kills, teamdeaths AS team_deaths, firstdragon AS first_dragon, dragons,
       firstbaron AS first_baron, barons, firstherald AS first_herald, heralds, void_grubs, towers,
       firstblood AS first_blood, visionscore AS vision_score, goldat15 AS gold_at15,
       golddiffat15 AS gold_diff15, gamelength AS gamelength_sec,
       ROUND(gamelength / 60.0, 1) AS gamelength_min
FROM team"""

FACT_DRAFT_PICK = with_(STAGING, TEAM, PICKS) + "SELECT * FROM picks"
FACT_DRAFT_BAN = with_(STAGING, TEAM, BANS) + "SELECT * FROM bans"


def _champion_stats_sql(ban_only: bool, null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="

    def scope_on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} {eq} {b}.{k}" for k in ("league", "split", "patch"))

    ctes = [STAGING, TEAM, PICKS, BANS, PLAYER,
            DIM_CHAMPION_CTE,
            "pc AS (SELECT league, split, patch, champion, COUNT(*) AS picks, SUM(result) AS wins "
            "FROM picks GROUP BY ALL)",
            "bc AS (SELECT league, split, patch, champion, COUNT(*) AS bans FROM bans GROUP BY ALL)",
            "gt AS (SELECT league, split, patch, COUNT(DISTINCT gameid) AS total_games FROM team GROUP BY ALL)"]
    if ban_only:
        base = (f"SELECT COALESCE(pc.league, bc.league) AS league, COALESCE(pc.split, bc.split) AS split, "
                f"COALESCE(pc.patch, bc.patch) AS patch, COALESCE(pc.champion, bc.champion) AS champion, "
                f"COALESCE(pc.picks, 0) AS picks, CASE WHEN pc.picks IS NULL THEN 0 ELSE pc.wins END AS wins, "
                f"COALESCE(bc.bans, 0) AS bans FROM pc FULL OUTER JOIN bc ON {scope_on('pc', 'bc')} "
                f"AND pc.champion = bc.champion")
    else:
        base = (f"SELECT pc.league, pc.split, pc.patch, pc.champion, pc.picks, pc.wins, "
                f"COALESCE(bc.bans, 0) AS bans FROM pc LEFT JOIN bc ON {scope_on('pc', 'bc')} "
                f"AND pc.champion = bc.champion")
    ctes.append(f"s AS ({base})")
    return with_(*ctes) + f"""
SELECT s.league, s.split, s.patch, s.champion, dc.primary_role, CAST(s.picks AS BIGINT) AS picks,
       CAST(s.wins AS BIGINT) AS wins, CAST(s.bans AS BIGINT) AS bans,
       {pct_sql('s.picks', 'gt.total_games')} AS pick_rate_pct,
       {pct_sql('s.bans', 'gt.total_games')} AS ban_rate_pct,
       {pct_sql('s.picks + s.bans', 'gt.total_games')} AS presence_pct,
       {pct_sql('s.wins', 's.picks')} AS winrate_pct,
       CAST(gt.total_games AS BIGINT) AS total_games
FROM s LEFT JOIN gt ON {scope_on('s', 'gt')}
LEFT JOIN dc ON dc.champion_name = s.champion"""


def _dim_champion_cte() -> str:
    counts = ("dcc AS (SELECT champion, position, COUNT(*) AS n FROM player "
              "WHERE champion IS NOT NULL GROUP BY ALL)")
    ranked = (f"dcr AS (SELECT champion, position, ROW_NUMBER() OVER (PARTITION BY champion "
              f"ORDER BY n DESC, {ROLE_ORDER_CASE.format(c='position')}, position) AS rn FROM dcc)")
    final = "dc AS (SELECT champion AS champion_name, position AS primary_role FROM dcr WHERE rn = 1)"
    return ",\n".join([counts, ranked, final])


DIM_CHAMPION_CTE = _dim_champion_cte()

FACT_CHAMPION_STATS = _champion_stats_sql(False, False)
CHAMPION_STATS_WITH_BAN_ONLY = _champion_stats_sql(True, False)
CHAMPION_STATS_NULL_SAFE = _champion_stats_sql(False, True)

FACT_SYNERGIES_DUO = with_(STAGING, TEAM, PICKS, """pairs AS (
    SELECT a.league, a.split, a.champion AS champ1, b.champion AS champ2, a.result
    FROM picks a JOIN picks b ON a.gameid = b.gameid AND a.side = b.side AND a.champion < b.champion)""",
                           """g AS (
    SELECT league, split, champ1, champ2, COUNT(*) AS games, SUM(result) AS wins
    FROM pairs GROUP BY ALL HAVING COUNT(*) >= 3)""") + f"""
SELECT league, split, champ1, champ2, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       {pct_sql('wins', 'games')} AS winrate_pct,
       games * 100.0 / SUM(games) OVER (PARTITION BY league, split) AS pick_rate_pct
FROM g"""

SYNERGY_TRIOS = with_(STAGING, TEAM, PICKS, """t AS (
    SELECT a.league, a.split, a.champion AS champ1, b.champion AS champ2, c.champion AS champ3, a.result
    FROM picks a JOIN picks b ON a.gameid = b.gameid AND a.side = b.side AND a.champion < b.champion
    JOIN picks c ON a.gameid = c.gameid AND a.side = c.side AND b.champion < c.champion)""") + f"""
SELECT league, split, champ1, champ2, champ3, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(SUM(result) AS BIGINT) AS wins, {pct_sql('SUM(result)', 'COUNT(*)')} AS winrate_pct
FROM t GROUP BY ALL HAVING COUNT(*) >= 3"""


# Reports ---------------------------------------------------------------------

def _stats_with(*ctes: str) -> str:
    # The statistics query as a CTE named ``stats`` followed by more CTEs.
    body = FACT_CHAMPION_STATS[len("WITH "):]
    return "WITH " + body.replace("\nSELECT s.league", ",\nstats AS (SELECT s.league", 1) + ")" + (
        ",\n" + ",\n".join(ctes) if ctes else "") + "\n"


GAMES_RECONCILIATION = _stats_with() + """
SELECT (SELECT CAST(SUM(total_games) AS BIGINT) FROM stats) AS summed_total_games,
       (SELECT CAST(COUNT(DISTINCT gameid) AS BIGINT) FROM team) AS distinct_games"""

TOP_CHAMPIONS_BY_PRESENCE = _stats_with("""per AS (
    SELECT champion, CAST(SUM(picks) AS BIGINT) AS picks, CAST(SUM(bans) AS BIGINT) AS bans,
           ROUND(SUM(CAST(ROUND(presence_pct * 10) AS BIGINT)) / COUNT(presence_pct) / 10.0, 1) AS avg_presence,
           """ + pct_sql("SUM(wins)", "SUM(picks)") + """ AS winrate
    FROM stats GROUP BY champion)""") + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_presence DESC NULLS LAST, champion) AS INTEGER) AS rank,
       champion, picks, bans, avg_presence, winrate
FROM per ORDER BY avg_presence DESC NULLS LAST, champion LIMIT 5"""

TOP_LEAGUES_BY_GAMES = with_(STAGING, TEAM, "g AS (" + DIM_GAME.split("\n", 3)[-1] + ")") + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, league NULLS LAST) AS INTEGER) AS rank, league,
       CAST(COUNT(*) AS BIGINT) AS games
FROM g GROUP BY league ORDER BY games DESC, league NULLS LAST LIMIT 8"""

DOMINANT_CHAMPIONS = _stats_with("""r AS (
    SELECT league, split, patch, CAST(ROW_NUMBER() OVER (PARTITION BY league, split, patch
           ORDER BY presence_pct DESC, picks DESC, champion) AS INTEGER) AS rank,
           champion, presence_pct, picks, bans
    FROM stats WHERE presence_pct IS NOT NULL)""") + "SELECT * FROM r WHERE rank <= 5"

# Dashboard analyses ------------------------------------------------------------

def _versioned(source: str, cols: str) -> str:
    return (f"SELECT {cols}, {major_sql('patch')} AS major, {minor_sql('patch')} AS minor FROM {source} "
            f"WHERE {major_sql('patch')} IS NOT NULL")


META_OVERVIEW = with_(STAGING, TEAM, PICKS, BANS,
                      "vp AS (" + _versioned("picks", "champion, result") + ")",
                      "vb AS (" + _versioned("bans", "champion") + ")",
                      "vt AS (" + _versioned("team", "gameid") + ")",
                      """d AS (SELECT major, minor, champion, TRUE AS is_pick, result FROM vp
                             UNION ALL SELECT major, minor, champion, FALSE, NULL FROM vb)""",
                      """c AS (SELECT major, minor, champion, COUNT(*) FILTER (WHERE is_pick) AS picks,
                                    CASE WHEN COUNT(*) FILTER (WHERE is_pick) = 0 THEN 0
                                         ELSE SUM(result) FILTER (WHERE is_pick) END AS wins,
                                    COUNT(*) FILTER (WHERE NOT is_pick) AS bans
                             FROM d GROUP BY ALL)""",
                      "g AS (SELECT major, minor, COUNT(DISTINCT gameid) AS games FROM vt GROUP BY ALL)") + f"""
SELECT printf('%d.%02d', c.major, c.minor) AS patch, champion, CAST(picks AS BIGINT) AS picks,
       CAST(wins AS BIGINT) AS wins, CAST(bans AS BIGINT) AS bans, CAST(games AS BIGINT) AS games,
       {pct_sql('picks', 'games')} AS pick_rate_pct, {pct_sql('bans', 'games')} AS ban_rate_pct,
       {pct_sql('picks + bans', 'games')} AS presence_pct, {pct_sql('wins', 'picks')} AS winrate_pct
FROM c LEFT JOIN g USING (major, minor)"""

TOP_CHAMPIONS_BY_WINRATE = with_(STAGING, TEAM, PICKS) + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(result) * 1.0 / COUNT(*) DESC, COUNT(*) DESC, champion) AS INTEGER)
           AS rank, champion, CAST(COUNT(*) AS BIGINT) AS picks, CAST(SUM(result) AS BIGINT) AS wins,
       {pct_sql('SUM(result)', 'COUNT(*)')} AS winrate_pct
FROM picks GROUP BY champion HAVING COUNT(*) >= 50
ORDER BY SUM(result) * 1.0 / COUNT(*) DESC, COUNT(*) DESC, champion LIMIT 10"""

TOP_CHAMPIONS_BY_GAMES = with_(STAGING, TEAM, PICKS) + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, champion) AS INTEGER) AS rank, champion,
       CAST(COUNT(*) AS BIGINT) AS picks, CAST(SUM(result) AS BIGINT) AS wins
FROM picks GROUP BY champion ORDER BY COUNT(*) DESC, champion LIMIT 10"""

CHAMPIONS_PER_PATCH = with_(STAGING, TEAM, PICKS) + """
SELECT patch, CAST(COUNT(DISTINCT champion) AS BIGINT) AS champions, CAST(COUNT(*) AS BIGINT) AS picks,
       CAST(COUNT(DISTINCT gameid) AS BIGINT) AS games
FROM picks GROUP BY patch"""

ROLE_PICK_VS_WIN = with_(STAGING, TEAM, PICKS, PLAYER, DIM_CHAMPION_CTE,
                         "g AS (SELECT COUNT(DISTINCT gameid) AS games FROM team)") + f"""
SELECT p.champion, dc.primary_role, CAST(COUNT(*) AS BIGINT) AS picks, CAST(SUM(p.result) AS BIGINT) AS wins,
       {pct_sql('COUNT(*)', 'MAX(g.games)')} AS pick_rate_pct, {pct_sql('SUM(p.result)', 'COUNT(*)')} AS winrate_pct
FROM picks p CROSS JOIN g LEFT JOIN dc ON dc.champion_name = p.champion
GROUP BY p.champion, dc.primary_role"""

PATCH_TREND = with_(STAGING, TEAM, PICKS, BANS,
                    "vp AS (" + _versioned("picks", "champion, result") + ")",
                    "vb AS (" + _versioned("bans", "champion") + ")",
                    "vt AS (" + _versioned("team", "gameid") + ")",
                    "v AS (SELECT major, minor, COUNT(DISTINCT gameid) AS games FROM vt GROUP BY ALL)",
                    "ch AS (SELECT champion FROM vp UNION SELECT champion FROM vb)",
                    "pc AS (SELECT major, minor, champion, COUNT(*) AS picks, SUM(result) AS wins FROM vp GROUP BY ALL)",
                    "bc AS (SELECT major, minor, champion, COUNT(*) AS bans FROM vb GROUP BY ALL)",
                    f"""grid AS (SELECT ch.champion, v.major, v.minor, v.games,
                               COALESCE(pc.picks, 0) AS picks, COALESCE(pc.wins, 0) AS wins,
                               COALESCE(bc.bans, 0) AS bans,
                               {pct_sql('COALESCE(pc.picks, 0) + COALESCE(bc.bans, 0)', 'v.games')} AS presence_pct
                        FROM ch CROSS JOIN v
                        LEFT JOIN pc ON pc.champion = ch.champion AND pc.major = v.major AND pc.minor = v.minor
                        LEFT JOIN bc ON bc.champion = ch.champion AND bc.major = v.major AND bc.minor = v.minor)""") + f"""
SELECT champion, printf('%d.%02d', major, minor) AS patch, CAST(games AS BIGINT) AS games,
       CAST(picks AS BIGINT) AS picks, CAST(wins AS BIGINT) AS wins, CAST(bans AS BIGINT) AS bans, presence_pct,
       {pct_sql('wins', 'picks')} AS winrate_pct,
       ROUND(presence_pct - LAG(presence_pct) OVER (PARTITION BY champion ORDER BY major, minor), 1)
           AS presence_change
FROM grid"""

GOLD_DIFF_BY_POSITION = with_(STAGING, PLAYER) + f"""
SELECT position, CAST(COUNT(*) AS BIGINT) AS rows,
       AVG(golddiffat15) FILTER (WHERE result = 1) AS avg_gold_diff15_win,
       AVG(golddiffat15) FILTER (WHERE result = 0) AS avg_gold_diff15_loss,
       {pct_sql('COUNT(*) FILTER (WHERE golddiffat15 > 0 AND result = 1)', 'COUNT(*) FILTER (WHERE golddiffat15 > 0)')}
           AS winrate_ahead_pct
FROM player WHERE playername IS NOT NULL AND golddiffat15 IS NOT NULL AND result IS NOT NULL
GROUP BY position"""

OBJECTIVE_WINRATE = with_(STAGING, TEAM, """o AS (
    SELECT 'first_blood' AS objective, firstblood AS flag, result FROM team UNION ALL
    SELECT 'first_dragon', firstdragon, result FROM team UNION ALL
    SELECT 'first_herald', firstherald, result FROM team UNION ALL
    SELECT 'first_baron', firstbaron, result FROM team)""", f"""a AS (
    SELECT objective,
           COUNT(*) FILTER (WHERE flag = 1) AS games_with,
           COUNT(*) FILTER (WHERE flag = 1 AND result = 1) AS wins_with,
           COUNT(*) FILTER (WHERE flag = 0) AS games_without,
           COUNT(*) FILTER (WHERE flag = 0 AND result = 1) AS wins_without
    FROM o WHERE flag IS NOT NULL AND result IS NOT NULL GROUP BY objective)""") + f"""
SELECT objective, CAST(ROW_NUMBER() OVER (ORDER BY
           ROUND({pct_sql('wins_with', 'games_with', None)} - {pct_sql('wins_without', 'games_without', None)}, 1)
           DESC NULLS LAST, objective) AS INTEGER) AS rank,
       CAST(games_with AS BIGINT) AS games_with, {pct_sql('wins_with', 'games_with')} AS winrate_with_pct,
       CAST(games_without AS BIGINT) AS games_without, {pct_sql('wins_without', 'games_without')} AS winrate_without_pct,
       ROUND({pct_sql('wins_with', 'games_with', None)} - {pct_sql('wins_without', 'games_without', None)}, 1) AS gap_pct
FROM a"""

EARLY_GAME_BY_LEAGUE = with_(STAGING, TEAM) + f"""
SELECT league, CAST(COUNT(DISTINCT gameid) AS BIGINT) AS games, AVG(ABS(golddiffat15)) AS avg_abs_gold_diff15,
       CAST(COUNT(*) FILTER (WHERE golddiffat15 > 0) AS BIGINT) AS ahead_rows,
       {pct_sql('COUNT(*) FILTER (WHERE golddiffat15 > 0 AND result = 1)', 'COUNT(*) FILTER (WHERE golddiffat15 > 0)')}
           AS ahead_winrate_pct
FROM team WHERE golddiffat15 IS NOT NULL AND result IS NOT NULL GROUP BY league"""

KILL_PARTICIPATION = with_(STAGING, TEAM, PLAYER) + f"""
SELECT p.playername, CAST(COUNT(*) AS BIGINT) AS games, CAST(SUM(p.kills + p.assists) AS BIGINT) AS kills_assists,
       CAST(SUM(t.teamkills) AS BIGINT) AS team_kills,
       {pct_sql('SUM(p.kills + p.assists)', 'SUM(t.teamkills)')} AS kp_pct
FROM player p JOIN team t ON p.gameid = t.gameid AND p.side = t.side
WHERE p.playername IS NOT NULL GROUP BY p.playername"""

# Per-entity analyses over distinct complete rows ----------------------------------

CHAMPION_ROLE_MATRIX = with_(STAGING, UNIQUE, UPLAYER, """c AS (
    SELECT champion, position, COUNT(*) AS games, SUM(result) AS wins FROM uplayer
    WHERE champion IS NOT NULL AND champion <> '' GROUP BY ALL)""") + f"""
SELECT champion, position, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       {pct_sql('wins', 'games')} AS winrate_pct,
       {pct_sql('games', 'SUM(games) OVER (PARTITION BY champion)')} AS share_pct
FROM c"""

FIRST_PICK_PRIORITY = with_(STAGING, UNIQUE, UTEAM, """b AS (
    SELECT pick1 AS champion, result FROM uteam WHERE side = 'Blue' AND pick1 IS NOT NULL AND pick1 <> '')""") + f"""
SELECT champion, CAST(COUNT(*) AS BIGINT) AS first_picks, CAST(SUM(result) AS BIGINT) AS wins,
       {pct_sql('COUNT(*)', '(SELECT COUNT(*) FROM b)')} AS share_pct, {pct_sql('SUM(result)', 'COUNT(*)')} AS winrate_pct
FROM b GROUP BY champion"""

BAN_SLOT_PROFILE = with_(STAGING, UNIQUE, UTEAM, UBANS,
                         "c AS (SELECT side, ban_order, champion, COUNT(*) AS bans FROM ubans GROUP BY ALL)") + f"""
SELECT side, CAST(ban_order AS INTEGER) AS ban_order, champion, CAST(bans AS BIGINT) AS bans,
       {pct_sql('bans', 'SUM(bans) OVER (PARTITION BY side, ban_order)')} AS share_pct
FROM c"""

CHAMPION_WINRATE_BY_LENGTH = with_(STAGING, UNIQUE, UPLAYER) + f"""
SELECT champion, CASE WHEN gamelength < 1680 THEN 'short' WHEN gamelength < 2100 THEN 'medium' ELSE 'long' END
           AS bucket, CAST(COUNT(*) AS BIGINT) AS games, CAST(SUM(result) AS BIGINT) AS wins,
       {pct_sql('SUM(result)', 'COUNT(*)')} AS winrate_pct
FROM uplayer WHERE champion IS NOT NULL AND champion <> '' AND gamelength IS NOT NULL AND result IS NOT NULL
GROUP BY ALL"""

SIDE_WINRATE_BY_PATCH = with_(STAGING, UNIQUE, UTEAM) + f"""
SELECT league, printf('%d.%02d', {major_sql('patch')}, {minor_sql('patch')}) AS patch,
       CAST(COUNT(*) AS BIGINT) AS games, CAST(SUM(result) AS BIGINT) AS blue_wins,
       {pct_sql('SUM(result)', 'COUNT(*)')} AS blue_winrate_pct
FROM uteam WHERE side = 'Blue' AND result IS NOT NULL AND {major_sql('patch')} IS NOT NULL
GROUP BY league, {major_sql('patch')}, {minor_sql('patch')}"""

TEAM_SPLIT_RECORDS = with_(STAGING, UNIQUE, UTEAM) + f"""
SELECT league, split, teamid, MIN(teamname) AS teamname, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(COUNT(*) FILTER (WHERE result = 1) AS BIGINT) AS wins,
       CAST(COUNT(*) FILTER (WHERE result = 0) AS BIGINT) AS losses,
       {pct_sql('COUNT(*) FILTER (WHERE result = 1)', 'COUNT(*)')} AS winrate_pct
FROM uteam WHERE result IS NOT NULL GROUP BY league, split, teamid"""

QUALIFYING_GAMES = """q AS (
    SELECT gameid, MAX(teamid) FILTER (WHERE side = 'Blue') AS blue_team,
           MAX(teamid) FILTER (WHERE side = 'Red') AS red_team,
           MAX(result) FILTER (WHERE side = 'Blue') AS blue_win
    FROM uteam GROUP BY gameid
    HAVING COUNT(*) = 2 AND COUNT(*) FILTER (WHERE side = 'Blue') = 1 AND COUNT(*) FILTER (WHERE side = 'Red') = 1
       AND MAX(teamid) FILTER (WHERE side = 'Blue') IS NOT NULL AND MAX(teamid) FILTER (WHERE side = 'Red') IS NOT NULL
       AND MAX(teamid) FILTER (WHERE side = 'Blue') <> MAX(teamid) FILTER (WHERE side = 'Red')
       AND MAX(result) FILTER (WHERE side = 'Blue') + MAX(result) FILTER (WHERE side = 'Red') = 1)"""

HEAD_TO_HEAD_RECORDS = with_(STAGING, UNIQUE, UTEAM, QUALIFYING_GAMES) + """
SELECT LEAST(blue_team, red_team) AS team_a, GREATEST(blue_team, red_team) AS team_b,
       CAST(COUNT(*) AS BIGINT) AS games,
       CAST(SUM(CASE WHEN blue_team < red_team THEN blue_win ELSE 1 - blue_win END) AS BIGINT) AS team_a_wins,
       CAST(COUNT(*) - SUM(CASE WHEN blue_team < red_team THEN blue_win ELSE 1 - blue_win END) AS BIGINT) AS team_b_wins
FROM q GROUP BY ALL"""

TEAM_OBJECTIVE_PROFILE = with_(STAGING, UNIQUE, UTEAM) + f"""
SELECT teamid, CAST(COUNT(DISTINCT gameid) AS BIGINT) AS games, AVG(dragons) AS avg_dragons,
       AVG(barons) AS avg_barons, AVG(heralds) AS avg_heralds, AVG(void_grubs) AS avg_void_grubs,
       AVG(towers) AS avg_towers, AVG(visionscore) AS avg_visionscore,
       {pct_sql('COUNT(*) FILTER (WHERE firstdragon = 1)', 'COUNT(firstdragon)')} AS first_dragon_pct,
       {pct_sql('COUNT(*) FILTER (WHERE firstbaron = 1)', 'COUNT(firstbaron)')} AS first_baron_pct
FROM uteam WHERE teamid IS NOT NULL GROUP BY teamid"""

COMEBACK_RATE = with_(STAGING, UNIQUE, UTEAM) + f"""
SELECT league, CAST(COUNT(*) AS BIGINT) AS team_games,
       CAST(COUNT(*) FILTER (WHERE golddiffat15 <= -2000) AS BIGINT) AS behind,
       CAST(COUNT(*) FILTER (WHERE golddiffat15 <= -2000 AND result = 1) AS BIGINT) AS comebacks,
       {pct_sql('COUNT(*) FILTER (WHERE golddiffat15 <= -2000 AND result = 1)', 'COUNT(*) FILTER (WHERE golddiffat15 <= -2000)')}
           AS comeback_pct
FROM uteam WHERE golddiffat15 IS NOT NULL AND result IS NOT NULL GROUP BY league"""

PLAYER_CAREER_STATS = with_(STAGING, UNIQUE, UPLAYER) + """
SELECT playerid, MIN(playername) AS playername, CAST(COUNT(DISTINCT gameid) AS BIGINT) AS games,
       CAST(SUM(result) AS BIGINT) AS wins, CAST(SUM(kills) AS BIGINT) AS kills, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(SUM(assists) AS BIGINT) AS assists,
       CAST(((SUM(kills) + SUM(assists)) * 200 + GREATEST(SUM(deaths), 1)) // (2 * GREATEST(SUM(deaths), 1))
            AS DOUBLE) / 100.0 AS kda,
       CAST(COUNT(DISTINCT CASE WHEN champion <> '' THEN champion END) AS BIGINT) AS champions,
       CAST(COUNT(DISTINCT teamid) AS BIGINT) AS teams
FROM uplayer WHERE playerid IS NOT NULL GROUP BY playerid"""

PLAYER_CHAMPION_POOL = with_(STAGING, UNIQUE, UPLAYER, """c AS (
    SELECT playerid, champion, COUNT(*) AS games, SUM(result) AS wins FROM uplayer
    WHERE playerid IS NOT NULL AND champion IS NOT NULL AND champion <> '' GROUP BY ALL)""") + f"""
SELECT playerid, champion, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       {pct_sql('wins', 'games')} AS winrate_pct,
       CAST(ROW_NUMBER() OVER (PARTITION BY playerid ORDER BY games DESC, champion) AS INTEGER) AS rank
FROM c"""

PLAYER_EARLY_LEAD = with_(STAGING, UNIQUE, UPLAYER) + f"""
SELECT playerid, position, CAST(COUNT(*) AS BIGINT) AS games, AVG(golddiffat15) AS avg_gold_diff15,
       AVG(csdiffat15) AS avg_cs_diff15, CAST(COUNT(*) FILTER (WHERE golddiffat15 > 0) AS BIGINT) AS ahead,
       {pct_sql('COUNT(*) FILTER (WHERE golddiffat15 > 0 AND result = 1)', 'COUNT(*) FILTER (WHERE golddiffat15 > 0)')}
           AS ahead_winrate_pct
FROM uplayer WHERE playerid IS NOT NULL AND golddiffat15 IS NOT NULL GROUP BY playerid, position"""

GAME_LENGTH_PERCENTILES = with_(STAGING, UNIQUE, UTEAM, """g AS (
    SELECT gameid, league, MIN(gamelength) AS len FROM uteam WHERE gamelength IS NOT NULL GROUP BY ALL)""") + """
SELECT league, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(quantile_disc(len, 0.5) AS INTEGER) AS p50_sec, CAST(quantile_disc(len, 0.9) AS INTEGER) AS p90_sec,
       CAST(MAX(len) AS INTEGER) AS max_sec
FROM g GROUP BY league"""

DUPLICATE_ROW_REPORT = """
SELECT gameid, participantid, CAST(COUNT(*) AS BIGINT) AS copies
FROM match_rows GROUP BY gameid, participantid HAVING COUNT(*) > 1"""

GAME_INTEGRITY_REPORT = with_(STAGING, """d AS (
    SELECT gameid, participantid, ANY_VALUE(position) AS position, ANY_VALUE(gamelength) AS gamelength,
           COUNT(*) AS copies FROM staging GROUP BY ALL)""", """g AS (
    SELECT gameid,
           COUNT(*) FILTER (WHERE position IS NOT NULL AND position <> 'team') AS player_rows,
           COUNT(*) FILTER (WHERE position = 'team') AS team_rows,
           COUNT(*) FILTER (WHERE position IS NULL) AS null_position_rows,
           SUM(copies) - COUNT(*) AS repeated_rows,
           COUNT(DISTINCT gamelength) FILTER (WHERE position = 'team') AS gamelengths
    FROM d GROUP BY gameid)""") + """
SELECT gameid, CAST(player_rows AS BIGINT) AS player_rows, CAST(team_rows AS BIGINT) AS team_rows,
       CAST(null_position_rows AS BIGINT) AS null_position_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(gamelengths AS BIGINT) AS gamelengths
FROM g WHERE player_rows <> 10 OR team_rows <> 2 OR null_position_rows > 0 OR repeated_rows > 0 OR gamelengths <> 1"""

UNPLAYED_CATALOG_CHAMPIONS = with_(STAGING, TEAM, PLAYER, PICKS, BANS, """seen AS (
    SELECT champion FROM player UNION SELECT champion FROM picks UNION SELECT champion FROM bans)""") + """
SELECT champion, released_on, resource FROM champion_pool
WHERE champion NOT IN (SELECT champion FROM seen WHERE champion IS NOT NULL)"""

LANE_MATCHUPS = with_(STAGING, UNIQUE, UPLAYER) + f"""
SELECT a.position, a.champion, b.champion AS opponent, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(COUNT(*) FILTER (WHERE a.result = 1) AS BIGINT) AS wins,
       {pct_sql('COUNT(*) FILTER (WHERE a.result = 1)', 'COUNT(*)')} AS winrate_pct
FROM uplayer a JOIN uplayer b ON a.gameid = b.gameid AND a.position = b.position AND a.side <> b.side
WHERE a.champion IS NOT NULL AND a.champion <> '' AND b.champion IS NOT NULL AND b.champion <> ''
GROUP BY ALL"""

LEAGUE_NAME_VARIANTS = """WITH c AS (
    SELECT upper(regexp_replace(league, '^\\s+|\\s+$', '', 'g')) AS canonical, league, COUNT(*) AS rows
    FROM match_rows WHERE league IS NOT NULL GROUP BY ALL)
SELECT canonical, league, CAST(rows AS BIGINT) AS rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) >= 2)"""

PATCH_LABEL_AUDIT = with_(STAGING, TEAM, f"""g AS (
    SELECT league, {leading_date_sql('date')} AS day, {major_sql('patch')} AS major, {minor_sql('patch')} AS minor
    FROM (SELECT DISTINCT gameid, league, date, patch FROM team))""", """cal AS (
    SELECT major, minor, released_on, ROW_NUMBER() OVER (ORDER BY released_on, patch) AS idx FROM patch_calendar)""",
                          """j AS (
    SELECT g.league, g.day, g.major,
           (SELECT MAX(idx) FROM cal WHERE cal.released_on <= g.day) AS live_idx,
           (SELECT MAX(idx) FROM cal WHERE cal.major = g.major AND cal.minor = g.minor) AS rep_idx
    FROM g)""") + """
SELECT league, CAST(COUNT(*) AS BIGINT) AS games,
       CAST(COUNT(*) FILTER (WHERE day IS NULL OR major IS NULL OR live_idx IS NULL) AS BIGINT) AS games_unparsed,
       CAST(COUNT(*) FILTER (WHERE day IS NOT NULL AND major IS NOT NULL AND live_idx IS NOT NULL
                             AND live_idx - rep_idx = 0) AS BIGINT) AS on_live,
       CAST(COUNT(*) FILTER (WHERE day IS NOT NULL AND major IS NOT NULL AND live_idx IS NOT NULL
                             AND live_idx - rep_idx = 1) AS BIGINT) AS one_behind,
       CAST(COUNT(*) FILTER (WHERE day IS NOT NULL AND major IS NOT NULL AND live_idx IS NOT NULL
                             AND (rep_idx IS NULL OR live_idx - rep_idx NOT IN (0, 1))) AS BIGINT) AS other
FROM j GROUP BY league"""

_UENTRIES = "uentries AS (" + " UNION ALL ".join(
    [f"SELECT * EXCLUDE (champion), 'pick' AS kind, pick{i} AS champion FROM uteam "
     f"WHERE pick{i} IS NOT NULL AND pick{i} <> ''" for i in range(1, 6)]
    + [f"SELECT * EXCLUDE (champion), 'ban' AS kind, ban{i} AS champion FROM uteam "
       f"WHERE ban{i} IS NOT NULL AND ban{i} <> ''" for i in range(1, 6)]) + ")"

PLAYOFF_META_SHIFT = with_(STAGING, UNIQUE, UTEAM, _UENTRIES, """s AS (
    SELECT *, CASE WHEN playoffs = 1 THEN 'playoffs' ELSE 'regular' END AS stage FROM uentries
    WHERE playoffs IS NOT NULL)""", """g AS (
    SELECT COUNT(DISTINCT gameid) FILTER (WHERE playoffs <> 1) AS g_regular,
           COUNT(DISTINCT gameid) FILTER (WHERE playoffs = 1) AS g_playoffs
    FROM uteam WHERE playoffs IS NOT NULL)""", f"""c AS (
    SELECT champion, {pct_sql("COUNT(*) FILTER (WHERE stage = 'regular')", 'MAX(g_regular)')} AS regular_presence_pct,
           {pct_sql("COUNT(*) FILTER (WHERE stage = 'playoffs')", 'MAX(g_playoffs)')} AS playoff_presence_pct
    FROM s CROSS JOIN g GROUP BY champion)""") + """
SELECT champion, regular_presence_pct, playoff_presence_pct,
       ROUND(playoff_presence_pct - regular_presence_pct, 1) AS shift FROM c"""

META_DIVERSITY = with_(STAGING, UNIQUE, UTEAM, UPICKS, f"""c AS (
    SELECT {major_sql('patch')} AS major, {minor_sql('patch')} AS minor, champion, COUNT(*) AS n
    FROM upicks WHERE {major_sql('patch')} IS NOT NULL GROUP BY ALL)""", """r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY major, minor ORDER BY n DESC, champion) AS rk FROM c)""") + f"""
SELECT printf('%d.%02d', major, minor) AS patch, CAST(SUM(n) AS BIGINT) AS picks, CAST(COUNT(*) AS BIGINT) AS champions,
       -SUM(n * 1.0 / t.total * ln(n * 1.0 / t.total)) AS entropy,
       {pct_sql('SUM(n) FILTER (WHERE rk <= 10)', 'MAX(t.total)')} AS top_ten_share_pct
FROM r JOIN (SELECT major, minor, SUM(n) AS total FROM c GROUP BY ALL) t USING (major, minor)
GROUP BY major, minor"""

CHAMPION_RELEASE_ADOPTION = with_(STAGING, UNIQUE, UTEAM, UPICKS, f"""p AS (
    SELECT champion, {leading_date_sql('u.date')} AS game_date
    FROM upicks JOIN (SELECT DISTINCT gameid, side, date FROM uteam) u USING (gameid, side))""") + """
SELECT c.champion, c.released_on, MIN(p.game_date) AS first_pick_date,
       CAST(date_diff('day', c.released_on, MIN(p.game_date)) AS INTEGER) AS days_to_first_pick,
       CAST(COUNT(p.game_date) FILTER (WHERE p.game_date BETWEEN c.released_on AND c.released_on + INTERVAL 30 DAY)
            AS BIGINT) AS picks_30d,
       CAST(COUNT(p.game_date) AS BIGINT) AS picks_total
FROM champion_pool c LEFT JOIN p ON p.champion = c.champion
WHERE c.released_on >= DATE '2026-01-01'
GROUP BY c.champion, c.released_on"""

COMPOSITION_CLASS_WINRATE = with_(STAGING, UNIQUE, UTEAM, """fullteams AS (
    SELECT gameid, participantid, result, [pick1, pick2, pick3, pick4, pick5] AS picks FROM uteam
    WHERE result IS NOT NULL AND pick1 IS NOT NULL AND pick1 <> '' AND pick2 IS NOT NULL AND pick2 <> ''
      AND pick3 IS NOT NULL AND pick3 <> '' AND pick4 IS NOT NULL AND pick4 <> '' AND pick5 IS NOT NULL
      AND pick5 <> '')""", """tags AS (SELECT DISTINCT champion, unnest(classes) AS class FROM champion_pool)""",
                                  """classes AS (SELECT DISTINCT class FROM tags WHERE class IS NOT NULL)""", """cnt AS (
    SELECT f.gameid, f.participantid, f.result, k.class,
           CAST((SELECT COUNT(*) FROM unnest(f.picks) AS p(champion)
                 JOIN tags t ON t.champion = p.champion AND t.class = k.class) AS INTEGER) AS class_count
    FROM fullteams f CROSS JOIN classes k)""") + f"""
SELECT class, class_count, CAST(COUNT(*) AS BIGINT) AS teams, CAST(SUM(result) AS BIGINT) AS wins,
       {pct_sql('SUM(result)', 'COUNT(*)')} AS winrate_pct
FROM cnt GROUP BY class, class_count"""

PRESENCE_ROLLUP_BY_REGION = with_(STAGING, UNIQUE, UTEAM, _UENTRIES,
                                  f"re AS (SELECT *, {REGION_CASE} AS region FROM uentries)",
                                  f"rt AS (SELECT *, {REGION_CASE} AS region FROM uteam)", """c AS (
    SELECT 'league' AS level, region, league, champion, COUNT(*) FILTER (WHERE kind = 'pick') AS picks,
           COUNT(*) FILTER (WHERE kind = 'ban') AS bans FROM re GROUP BY region, league, champion
    UNION ALL
    SELECT 'region', region, NULL, champion, COUNT(*) FILTER (WHERE kind = 'pick'),
           COUNT(*) FILTER (WHERE kind = 'ban') FROM re GROUP BY region, champion
    UNION ALL
    SELECT 'all', NULL, NULL, champion, COUNT(*) FILTER (WHERE kind = 'pick'),
           COUNT(*) FILTER (WHERE kind = 'ban') FROM re GROUP BY champion)""", """g AS (
    SELECT 'league' AS level, region, league, COUNT(DISTINCT gameid) AS games FROM rt GROUP BY region, league
    UNION ALL SELECT 'region', region, NULL, COUNT(DISTINCT gameid) FROM rt GROUP BY region
    UNION ALL SELECT 'all', NULL, NULL, COUNT(DISTINCT gameid) FROM rt)""") + f"""
SELECT c.level, c.region, c.league, c.champion, CAST(c.picks AS BIGINT) AS picks, CAST(c.bans AS BIGINT) AS bans,
       CAST(g.games AS BIGINT) AS games, {pct_sql('c.picks + c.bans', 'g.games')} AS presence_pct
FROM c LEFT JOIN g ON c.level = g.level AND c.region IS NOT DISTINCT FROM g.region
                  AND c.league IS NOT DISTINCT FROM g.league"""

TEAM_WIN_STREAKS = with_(STAGING, UNIQUE, UTEAM, f"""pg AS (
    SELECT teamid, gameid, MIN(result) AS result, MIN({game_time_sql('date')}) AS time FROM uteam
    WHERE teamid IS NOT NULL AND result IS NOT NULL AND {game_time_sql('date')} IS NOT NULL
    GROUP BY teamid, gameid HAVING MIN(result) = MAX(result))""", """isl AS (
    SELECT teamid, result,
           ROW_NUMBER() OVER (PARTITION BY teamid ORDER BY time, gameid)
           - ROW_NUMBER() OVER (PARTITION BY teamid, result ORDER BY time, gameid) AS island FROM pg)""",
                         "runs AS (SELECT teamid, result, COUNT(*) AS n FROM isl GROUP BY teamid, result, island)") + """
SELECT teamid, CAST(SUM(n) AS BIGINT) AS games,
       CAST(COALESCE(MAX(n) FILTER (WHERE result = 1), 0) AS INTEGER) AS longest_win_streak,
       CAST(COALESCE(MAX(n) FILTER (WHERE result = 0), 0) AS INTEGER) AS longest_loss_streak
FROM runs GROUP BY teamid"""

PLAYER_ROLLING_FORM = with_(STAGING, UNIQUE, UPLAYER, f"""one AS (
    SELECT playerid, gameid, arg_min({game_time_sql('date')}, participantid) AS time,
           arg_min((kills + assists) * 1.0 / GREATEST(deaths, 1), participantid) AS kda
    FROM uplayer WHERE playerid IS NOT NULL AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
      AND {game_time_sql('date')} IS NOT NULL
    GROUP BY playerid, gameid)""") + """
SELECT playerid, gameid,
       CAST(COUNT(*) OVER w AS INTEGER) AS window_games, kda, AVG(kda) OVER w AS rolling_kda
FROM one WINDOW w AS (PARTITION BY playerid ORDER BY time, gameid ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

DASHBOARD_SLICE = with_(STAGING, TEAM, PICKS, PLAYER, DIM_CHAMPION_CTE, f"""dg AS (
    SELECT DISTINCT gameid, {game_date_sql('date')} AS date FROM team)""") + f"""
SELECT * FROM picks
WHERE league IN ('LCK', 'LPL', 'LEC', 'LDL') AND split IN ('Spring', 'Summer')
  AND {REGION_CASE} IN ('Korea', 'China', 'Europe')
  AND gameid IN (SELECT gameid FROM dg WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-08-31')
  AND champion IN (SELECT champion_name FROM dc WHERE primary_role IN ('mid', 'bot'))"""


SERIES_RESULTS = """
WITH sides AS (SELECT series_id, gameid, teamid, MIN(result) lo, MAX(result) hi, MIN(game) game, MAX(best_of) bo
               FROM cup_player_games GROUP BY ALL),
pairs AS (SELECT a.series_id, a.gameid, a.teamid AS team_a, b.teamid AS team_b, a.lo AS a_won,
                 LEAST(a.game, b.game) AS game, GREATEST(a.bo, b.bo) AS bo
          FROM sides a JOIN sides b ON a.series_id = b.series_id AND a.gameid = b.gameid AND a.teamid < b.teamid
          WHERE a.lo = a.hi AND b.lo = b.hi AND a.lo + b.lo = 1
            AND (SELECT COUNT(*) FROM sides s WHERE s.series_id = a.series_id AND s.gameid = a.gameid) = 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, team_a, team_b ORDER BY game, gameid) AS i FROM pairs),
scores AS (SELECT series_id, team_a, team_b, MAX(bo) AS best_of, COUNT(*) AS games,
                  COUNT(*) FILTER (a_won = 1) AS team_a_wins, COUNT(*) FILTER (a_won = 0) AS team_b_wins,
                  MAX(a_won) FILTER (i = 1) AS opened
           FROM ranked GROUP BY ALL),
won AS (SELECT *, CASE WHEN team_a_wins > team_b_wins AND 2 * team_a_wins > best_of THEN team_a
                       WHEN team_b_wins > team_a_wins AND 2 * team_b_wins > best_of THEN team_b END AS winner FROM scores)
SELECT series_id, team_a, team_b, best_of, games, team_a_wins, team_b_wins, winner,
       COALESCE(winner <> CASE opened WHEN 1 THEN team_a ELSE team_b END, FALSE) AS comeback
FROM won
"""

CHAMPION_PAIR_COUNTERS = f"""
WITH {STAGING}, {UNIQUE}, {UTEAM},
picked AS (SELECT gameid, side, result, UNNEST([{', '.join(PICK_SLOTS)}]) AS champion FROM uteam),
named AS (SELECT * FROM picked WHERE champion <> '')
SELECT a.champion, b.champion AS opponent, COUNT(*) AS games, COUNT(*) FILTER (a.result = 1) AS wins,
       ROUND(COUNT(*) FILTER (a.result = 1) * 100.0 / COUNT(*), 1) AS winrate_pct
FROM named a JOIN named b ON a.gameid = b.gameid AND a.side <> b.side
GROUP BY ALL
"""

BEST_DUO_BY_FILTER = f"""
WITH duos AS ({FACT_SYNERGIES_DUO.strip().rstrip(';')}),
pooled AS (SELECT GROUPING(league) = 1 AS all_leagues, league, GROUPING(split) = 1 AS all_splits, split, champ1, champ2,
                  SUM(games)::BIGINT AS games, SUM(wins)::BIGINT AS wins
           FROM duos GROUP BY champ1, champ2, CUBE (league, split))
SELECT *, ROUND(wins * 100.0 / games, 1) AS winrate_pct FROM pooled
QUALIFY ROW_NUMBER() OVER (PARTITION BY all_leagues, league, all_splits, split
                           ORDER BY wins / games DESC, games DESC, champ1, champ2) = 1
"""

PLAYER_ROLLING_FORM_BY_POSITION = f"""
WITH {STAGING},
played AS (SELECT playerid, gameid, participantid, position, kills, deaths, assists, {game_time_sql('date')} AS played_at
           FROM (SELECT playerid, gameid, participantid, position, kills, deaths, assists, date FROM staging
                 UNION SELECT playerid, gameid, participantid, position, kills, deaths, assists, date
                 FROM cup_player_games)
           WHERE position <> 'team' AND playerid IS NOT NULL),
one AS (SELECT *, (kills + assists) / GREATEST(deaths, 1) AS kda FROM played
        WHERE played_at IS NOT NULL AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY playerid, gameid ORDER BY participantid) = 1)
SELECT playerid, gameid, position, (COUNT(*) OVER recent)::INT AS window_games, kda, AVG(kda) OVER recent AS rolling_kda
FROM one
WINDOW recent AS (PARTITION BY playerid, position ORDER BY played_at, gameid ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

CHAMPION_CONTEST_RATE = with_(STAGING, TEAM, PICKS, BANS, """entries AS (
    SELECT league, split, patch, champion, gameid FROM picks
    UNION ALL SELECT league, split, patch, champion, gameid FROM bans)""", """g AS (
    SELECT GROUPING(league) = 1 AS all_leagues, league, GROUPING(split) = 1 AS all_splits, split,
           GROUPING(patch) = 1 AS all_patches, patch, COUNT(DISTINCT gameid) AS games
    FROM team GROUP BY CUBE (league, split, patch))""", """c AS (
    SELECT GROUPING(league) = 1 AS all_leagues, league, GROUPING(split) = 1 AS all_splits, split,
           GROUPING(patch) = 1 AS all_patches, patch, champion, COUNT(DISTINCT gameid) AS contested_games
    FROM entries GROUP BY champion, CUBE (league, split, patch))""") + f"""
SELECT c.all_leagues, c.league, c.all_splits, c.split, c.all_patches, c.patch, c.champion, g.games,
       c.contested_games, {pct_sql('c.contested_games', 'g.games')} AS contest_pct
FROM c JOIN g ON c.all_leagues = g.all_leagues AND c.all_splits = g.all_splits AND c.all_patches = g.all_patches
    AND c.league IS NOT DISTINCT FROM g.league AND c.split IS NOT DISTINCT FROM g.split
    AND c.patch IS NOT DISTINCT FROM g.patch"""

PREGAME_FEATURES = f"""
WITH {STAGING}, {UNIQUE}, {UTEAM},
games AS (SELECT gameid, MIN({game_time_sql('date')}) AS t, MAX(teamid) FILTER (side = 'Blue') AS blue,
                 MAX(teamid) FILTER (side = 'Red') AS red
          FROM uteam GROUP BY gameid
          HAVING COUNT(*) = 2 AND COUNT(*) FILTER (side = 'Blue') = 1 AND COUNT(*) FILTER (side = 'Red') = 1
             AND blue <> red AND SUM(result) = 1 AND COUNT(result) = 2 AND t IS NOT NULL),
sides AS (SELECT gameid, t, teamid, CASE side WHEN 'Blue' THEN red ELSE blue END AS opponent, result,
                 {', '.join(PICK_SLOTS)}
          FROM uteam JOIN games USING (gameid)),
picked AS (SELECT gameid, teamid, t, result, UNNEST([{', '.join(PICK_SLOTS)}]) AS champion,
                  UNNEST([1, 2, 3, 4, 5]) AS slot FROM sides),
slots AS (SELECT p.gameid, p.teamid, p.slot, AVG(q.result) AS share
          FROM picked p JOIN picked q ON p.champion = q.champion AND q.t < p.t
          WHERE p.champion <> '' GROUP BY ALL),
drafts AS (SELECT gameid, teamid, AVG(share) AS picks_winrate_before FROM slots GROUP BY ALL),
histories AS (
    SELECT s.gameid, s.teamid, COUNT(e.gameid) AS games_before, AVG(e.result) AS winrate_before,
           DATE_DIFF('second', MAX(e.t), s.t) / 3600 AS rest_hours,
           COUNT(*) FILTER (e.opponent = s.opponent) AS met_before,
           COUNT(*) FILTER (e.opponent = s.opponent AND e.result = 1) AS met_wins_before, s.result
    FROM sides s LEFT JOIN sides e ON e.teamid = s.teamid AND e.t < s.t
    GROUP BY s.gameid, s.teamid, s.t, s.result)
SELECT gameid, teamid, games_before, winrate_before, rest_hours, met_before, met_wins_before, picks_winrate_before, result
FROM histories LEFT JOIN drafts USING (gameid, teamid)
"""

PLAYER_FORM_BY_GAME_STATE = f"""
WITH {STAGING}, {UNIQUE}, {UTEAM}, {UPLAYER},
played AS (
    SELECT p.playername, p.result, p.dpm, p.kills + p.assists AS part, t.teamkills AS kills,
           CASE SIGN(t.golddiffat15) WHEN 1 THEN 'ahead' WHEN -1 THEN 'behind' ELSE 'level' END AS state
    FROM uplayer p JOIN uteam t ON p.gameid = t.gameid AND p.side = t.side
    WHERE p.playername IS NOT NULL AND t.golddiffat15 IS NOT NULL)
SELECT playername, state, COUNT(*) AS games, COUNT(*) FILTER (result = 1) AS wins,
       {pct_sql('COUNT(*) FILTER (result = 1)', 'COUNT(*)')} AS winrate_pct, AVG(dpm) AS avg_dpm,
       {pct_sql('SUM(part) FILTER (kills IS NOT NULL)', 'SUM(kills) FILTER (part IS NOT NULL)')} AS kill_participation_pct
FROM played GROUP BY playername, state
"""
