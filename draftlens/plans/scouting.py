"""Scouting aids: similar champions, implausible stat lines, final-pick advice.

These answer open questions, so each documents its method.  All of them are
aggregate-first: baselines, profiles and log-odds are computed per champion
or group before anything is joined back to single rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import BucketedRandomProjectionLSH, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.operators.reshape import filled
from draftlens.plans.model import player_rows, team_rows
from draftlens.plans.rows import distinct_complete
from draftlens.schema import BAN_SLOTS, PICK_SLOTS, ROLE_ORDER
from draftlens.session import checkpoint_root, work_dir
from draftlens.sources.tables import stored

SIMILAR_PER_CHAMPION = 5
LSH_BUCKET = 1.5
LSH_TABLES = 6

ANOMALY_Z = 6.0
MIN_BASELINE_ROWS = 30
LENGTH_BUCKET_SEC = 300
PLAY_STATS = ["kills", "deaths", "assists", "dpm", "damageshare", "vspm", "cspm"]
# Smallest spread assumed for each statistic, so a group whose values barely
# vary (a support's usual zero kills) does not turn one kill into an outlier.
MIN_SPREAD = {"kills": 1.5, "deaths": 1.5, "assists": 2.0, "dpm": 60.0, "damageshare": 0.03, "vspm": 0.2,
              "cspm": 0.5}

RECOMMENDATIONS = 5
SYNERGY_PRIOR = 10.0
DRAFTS_AT_ONCE = 1000


# --- champion similarity ----------------------------------------------------------------

def champion_profiles(rows: DataFrame) -> DataFrame:
    """One row per champion: role shares, draft rates and average play statistics."""
    players = player_rows(rows).where(filled(F.col("champion")))
    roles = players.groupBy("champion").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg((F.col("position") == r).cast("double")).alias(f"share_{r}") for r in ROLE_ORDER],
        *[F.avg(c).alias(f"avg_{c}") for c in PLAY_STATS],
        F.avg("result").alias("winrate"),
    )
    teams = team_rows(rows)
    games = teams.agg(F.count_distinct("gameid").alias("_games"))
    draft = teams.select(F.inline(F.array(
        *[F.struct(F.lit(1).alias("p"), F.lit(0).alias("b"), F.col(s).alias("champion")) for s in PICK_SLOTS],
        *[F.struct(F.lit(0).alias("p"), F.lit(1).alias("b"), F.col(s).alias("champion")) for s in BAN_SLOTS],
    ))).where(filled(F.col("champion"))).groupBy("champion").agg(F.sum("p").alias("_picks"), F.sum("b").alias("_bans"))
    prof = roles.join(draft, on="champion", how="left").crossJoin(games)
    feature_cols = [f"share_{r}" for r in ROLE_ORDER] + [f"avg_{c}" for c in PLAY_STATS] + [
        "winrate", "pick_rate", "ban_rate"]
    prof = prof.withColumn("pick_rate", F.coalesce(F.col("_picks") / F.col("_games"), F.lit(0.0))).withColumn(
        "ban_rate", F.coalesce(F.col("_bans") / F.col("_games"), F.lit(0.0)))
    return prof.select("champion", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols])


def similar_champions(rows: DataFrame, k: int = SIMILAR_PER_CHAMPION) -> DataFrame:
    """For each champion, the ``k`` nearest champions in standardised profile space.

    Candidate pairs come from random-projection LSH buckets (approximate
    nearest neighbours), so no champion is compared with every other one;
    each champion keeps its ``k`` closest candidates by exact distance.
    """
    checkpoint_root(rows.sparkSession)
    prof = champion_profiles(rows).checkpoint(eager=True)
    feats = [c for c in prof.columns if c != "champion"]
    vec = VectorAssembler(inputCols=feats, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(
        vec).select("champion", "features")
    w = Window.partitionBy("champion").orderBy("distance", "similar_champion")
    wanted = min(k, scaled.count() - 1)
    bucket, left, found = LSH_BUCKET, scaled, None
    # Champions far from all others get wider buckets until each has its neighbours.
    while wanted > 0 and not left.isEmpty():
        lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="hashes", bucketLength=bucket,
                                          numHashTables=LSH_TABLES, seed=7).fit(scaled)
        near = lsh.approxSimilarityJoin(left, scaled, float("inf"), distCol="distance").select(
            F.col("datasetA.champion").alias("champion"), F.col("datasetB.champion").alias("similar_champion"),
            "distance").where(F.col("champion") != F.col("similar_champion")).withColumn(
            "rank", F.row_number().over(w).cast("int")).withColumn(
            "found", F.count("*").over(Window.partitionBy("champion"))).where(
            (F.col("rank") <= k) & (F.col("found") >= wanted)).drop("found").checkpoint(eager=True)
        found = near if found is None else found.unionByName(near)
        left = left.join(near, "champion", "left_anti").checkpoint(eager=True)
        bucket *= 2
    if found is None:
        return scaled.select("champion", F.lit(0).alias("rank"), F.col("champion").alias("similar_champion"),
                             F.lit(0.0).alias("distance")).limit(0)
    return found.select("champion", "rank", "similar_champion", "distance")


# --- stat line anomalies ----------------------------------------------------------------

def stat_anomalies(rows: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Player stat lines far from what their position, champion and game length make plausible.

    Baselines are the approximate median and median absolute deviation of
    each statistic per (position, champion, 5-minute length bucket), falling
    back to (position, length bucket) for sparse groups.  A value is flagged
    when its robust z-score exceeds ``z``, or when it is impossible (negative,
    or a damage share above 1).  Games without a length are compared with each other.
    """
    players = stored(player_rows(rows).select(
        "gameid", "participantid", "playername", "position", "champion",
        F.coalesce((F.greatest("gamelength", F.lit(0)) / LENGTH_BUCKET_SEC).cast("int"), F.lit(-1)).alias("length_bucket"),
        *[F.col(c).cast("double").alias(c) for c in PLAY_STATS]), f"{work_dir(rows.sparkSession, 'stat-lines')}/players")

    def baseline(keys, least, median, spread):
        """Per group one struct for each statistic that enough lines have; small enough to go to every task."""
        middle = players.groupBy(*keys).agg(*[F.when(
            F.count(c) >= least, F.percentile_approx(c, 0.5, 1000)).alias(f"median_{c}") for c in PLAY_STATS]).where(
            F.coalesce(*[f"median_{c}" for c in PLAY_STATS]).isNotNull())
        middle = stored(middle, f"{work_dir(rows.sparkSession, 'stat-medians')}/medians")
        around = players.join(F.broadcast(middle), keys).groupBy(*keys).agg(*[F.struct(
            F.first(f"median_{c}").alias(median), F.percentile_approx(
                F.abs(F.col(c) - F.col(f"median_{c}")), 0.5, 1000).alias(spread)).alias(f"{median}_{c}")
            for c in PLAY_STATS])
        return F.broadcast(around)

    joined = players.join(baseline(["position", "champion", "length_bucket"], MIN_BASELINE_ROWS, "m1", "d1"),
                          ["position", "champion", "length_bucket"], "left").join(
        baseline(["position", "length_bucket"], 1, "m2", "d2"), ["position", "length_bucket"], "left").select(
        "gameid", "participantid", "playername", "position", "champion", F.inline(F.array(*[F.struct(
            F.lit(c).alias("stat"), F.col(c).alias("value"), F.col(f"m1_{c}.m1").alias("m1"), F.col(f"m1_{c}.d1").alias("d1"),
            F.col(f"m2_{c}.m2").alias("m2"), F.col(f"m2_{c}.d2").alias("d2")) for c in PLAY_STATS]))).where(
        F.col("value").isNotNull())
    median = F.coalesce("m1", "m2")
    floor = F.coalesce(*[F.when(F.col("stat") == k, F.lit(v)) for k, v in MIN_SPREAD.items()], F.lit(1e-9))
    scale = F.greatest(F.coalesce("d1", "d2") * 1.4826, floor)
    robust = (F.col("value") - median) / scale
    impossible = (F.col("value") < 0) | ((F.col("stat") == "damageshare") & (F.col("value") > 1))
    flagged = joined.withColumn("robust_z", robust).where(impossible | (F.abs(F.col("robust_z")) > z))
    return flagged.select(
        "gameid", "participantid", "playername", "position", "champion", "stat", "value",
        median.alias("baseline_median"), "robust_z",
        F.when(impossible, F.lit("impossible")).otherwise(F.lit("outlier")).alias("reason"))


# --- final pick recommendation ----------------------------------------------------------

def drafts_by_game(rows: DataFrame) -> DataFrame:
    """One row per game: its half, and the side, result, picks and bans of its teams."""
    return team_rows(rows).groupBy("gameid").agg(F.collect_list(F.struct(
        "side", "result", F.array(*PICK_SLOTS).alias("picks"), F.array(*BAN_SLOTS).alias("bans"))).alias("teams")).select(
        "gameid", F.pmod(F.xxhash64("gameid"), F.lit(2)).cast("int").alias("half"), "teams")


def champion_effects(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each half of the games teaches the other: champions' win log-odds, and what pairs add to them."""
    def odds(wins, played, prior):
        return F.log((wins + prior / 2) / (played - wins + prior / 2))

    taught = games.select((1 - F.col("half")).alias("half"), F.expr(
        "flatten(transform(filter(teams, t -> t.result IS NOT NULL), t -> transform(filter(t.picks, c -> c <> ''), "
        "c -> struct(t.side AS side, t.result AS result, c AS champion))))").alias("picks"))
    single = taught.select("half", F.inline("picks")).groupBy("half", "champion").agg(
        odds(F.sum("result"), F.count("*"), SYNERGY_PRIOR).alias("lo"))
    pairs = taught.select("half", "picks", F.explode("picks").alias("a")).select(
        "half", "a", F.explode("picks").alias("b")).where("a.champion <> b.champion").groupBy(
        "half", (F.col("a.side") == F.col("b.side")).alias("same_team"), F.col("a.champion").alias("champion"),
        F.col("b.champion").alias("candidate")).agg(F.sum("b.result").alias("w"), F.count("*").alias("g"))
    of_pick, of_candidate = single.withColumnRenamed("lo", "lo_pick"), single.toDF("half", "candidate", "lo_candidate")
    return single, pairs.join(of_pick, ["half", "champion"]).join(of_candidate, ["half", "candidate"]).select(
        "half", "same_team", "champion", "candidate",
        (F.col("g") / (F.col("g") + SYNERGY_PRIOR) * (odds(F.col("w"), F.col("g"), SYNERGY_PRIOR) - F.col(
            "lo_candidate") - F.when(F.col("same_team"), F.col("lo_pick")).otherwise(-F.col("lo_pick")))).alias("adds"))


class PickAdvisor:
    """Scores every champion as the last pick of many drafts at once.

    It holds one number per half and pair of champions, however many games taught them.
    """

    def __init__(self, single: DataFrame, effects: DataFrame):
        alone, pairs = single.toPandas(), effects.toPandas()
        names = sorted(set(alone.champion))
        number = {name: i for i, name in enumerate(names)}
        self.champions = pa.array(names, pa.string())
        self.alone = np.full((2, len(names)), np.nan)
        self.alone[alone.half, alone.champion.map(number).astype(int)] = alone.lo
        at = (pairs.half, pairs.same_team.astype(int), pairs.champion.map(number).astype(int),
              pairs.candidate.map(number).astype(int))
        self.adds = np.zeros((2, 2, len(names), len(names)))
        self.adds[at] = pairs.adds.fillna(0.0)
        self.known = np.zeros(self.adds.shape, dtype=bool)
        self.known[at] = True

    def numbered(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """List and number of each known champion in an array of lists."""
        of_list = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        number = pc.index_in(lists.flatten(), value_set=self.champions).fill_null(-1).to_numpy(zero_copy_only=False)
        return of_list[number >= 0], number[number >= 0]

    def best(self, drafts: pa.RecordBatch, n: int) -> pa.RecordBatch:
        """The ``n`` best last picks for each side, given its ``half``, ``own`` and ``other`` picks and all ``bans``."""
        half = drafts["half"].to_numpy()
        scores = np.zeros((len(half), len(self.champions)))
        known, barred = np.zeros(scores.shape, dtype=bool), np.zeros(scores.shape, dtype=bool)
        barred[self.numbered(drafts["bans"])] = True
        for same_team, column in ((0, "other"), (1, "own")):
            draft, picked = self.numbered(drafts[column])
            barred[draft, picked] = True
            if len(draft):
                first = np.flatnonzero(np.diff(draft, prepend=-1))
                to = draft[first]
                lead = np.nan_to_num(self.alone[half[draft], picked])
                scores[to] += np.add.reduceat(self.adds[half[draft], same_team, picked], first)
                scores[to] += np.add.reduceat(lead if same_team else -lead, first)[:, None]
                known[to] |= np.logical_or.reduceat(self.known[half[draft], same_team, picked], first)
        scores = np.where(known & ~barred, scores + self.alone[half], -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        found = np.take_along_axis(scores, order, axis=1)
        draft, place = np.nonzero(found > -np.inf)
        return pa.RecordBatch.from_arrays([
            drafts["gameid"].take(pa.array(draft)), drafts["side"].take(pa.array(draft)),
            pa.array(place + 1, pa.int32()), self.champions.take(pa.array(order[draft, place])),
            pa.array(1.0 / (1.0 + np.exp(-found[draft, place])))],
            ["gameid", "side", "rank", "champion", "win_probability"])


def pick_recommendations(rows: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """Ranked fifth-pick suggestions for each team of each game.

    Games fall into two halves by a hash of their code; each half is advised
    by what the other half teaches: every champion's smoothed win log-odds,
    and what each pair adds to them, on one team and against each other.  A
    candidate's score adds its own log-odds to its pair effects with the
    team's first four picks and against the opponent's picks.  Banned
    champions, the opponent's picks and the team's first four are left out.
    A draft is scored in the task that holds it, so no row is made per
    candidate beyond the ``n`` best.
    """
    games = stored(drafts_by_game(rows), f"{work_dir(rows.sparkSession, 'pick-advice')}/games")
    advisor = PickAdvisor(*champion_effects(games))
    other_side = "CASE WHEN t.side = 'Blue' THEN 'Red' ELSE 'Blue' END"
    drafts = games.select("gameid", "half", "teams", F.explode(F.expr(
        f"array_distinct(flatten(transform(teams, t -> array(t.side, {other_side}))))")).alias("side")).selectExpr(
        "gameid", "half", "side",
        "flatten(transform(filter(teams, t -> t.side = side), t -> slice(t.picks, 1, 4))) AS own",
        f"flatten(transform(filter(teams, t -> {other_side} = side), t -> t.picks)) AS other",
        "flatten(transform(teams, t -> t.bans)) AS bans")

    def advise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DRAFTS_AT_ONCE):
                yield advisor.best(batch.slice(start, DRAFTS_AT_ONCE), n)

    return drafts.mapInArrow(advise, "gameid string, side string, rank int, champion string, win_probability double")


# --- (spark, data_dir) entry points ---------------------------------------------

def champion_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar champions by draft and play profile."""
    return similar_champions(distinct_complete(spark, data_dir))


def stat_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible player stat lines."""
    return stat_anomalies(distinct_complete(spark, data_dir))


def champion_pick_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested final picks for both teams of every game."""
    return pick_recommendations(distinct_complete(spark, data_dir))
