"""Predictive models: winner from the 15-minute state, winner from the draft, role clusters.

Test games are those whose game id ends in 0 or 5; everything else may be
used for training.  Models are Spark ML estimators (or plain aggregates), so
training and scoring run on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.reshape import filled
from draftlens.plans.model import player_rows, team_rows
from draftlens.plans.rows import distinct_complete, distinct_team_rows
from draftlens.schema import PICK_SLOTS

SEED = 20260112
PRIOR_GAMES = 5.0
MIN_PLAYER_ROWS = 20
ROLE_CLUSTERS = 5


def is_test_game(gameid: Column | None = None) -> Column:
    g = F.col("gameid") if gameid is None else gameid
    return g.endswith("0") | g.endswith("5")


def early_game_features(rows: DataFrame) -> DataFrame:
    """One row per game: the Blue side's 15-minute state and the game's result for Blue.

    Team rows give gold leads and first objectives; the Blue players' rows add
    summed creep-score and experience at 15.
    """
    blue_team = team_rows(rows).where(F.col("side") == "Blue").groupBy("gameid").agg(
        F.first("golddiffat15", ignorenulls=True).alias("gd15"),
        F.first("golddiffat10", ignorenulls=True).alias("gd10"),
        F.first("firstblood", ignorenulls=True).alias("fb"),
        F.first("firstdragon", ignorenulls=True).alias("fd"),
        F.first("firstherald", ignorenulls=True).alias("fh"),
        F.first("result", ignorenulls=True).alias("label"),
    )
    sides = player_rows(rows).groupBy("gameid").agg(
        F.sum(F.when(F.col("side") == "Blue", F.col("csdiffat15"))).alias("cs15"),
        F.sum(F.when(F.col("side") == "Blue", F.col("xpat15"))).alias("xp_blue"),
        F.sum(F.when(F.col("side") == "Red", F.col("xpat15"))).alias("xp_red"),
    )
    joined = blue_team.join(sides, on="gameid", how="left")
    return joined.select(
        "gameid", F.col("label").cast("double").alias("label"), "gd15",
        F.coalesce("gd10", F.lit(0.0)).alias("gd10"),
        F.coalesce(F.col("fb").cast("double"), F.lit(0.5)).alias("fb"),
        F.coalesce(F.col("fd").cast("double"), F.lit(0.5)).alias("fd"),
        F.coalesce(F.col("fh").cast("double"), F.lit(0.5)).alias("fh"),
        F.coalesce("cs15", F.lit(0.0)).alias("cs15"),
        F.coalesce(F.col("xp_blue") - F.col("xp_red"), F.lit(0.0)).alias("xp15"),
    )


EARLY_FEATURES = ["gd15", "gd10", "fb", "fd", "fh", "cs15", "xp15"]


def early_game_predictions(rows: DataFrame) -> DataFrame:
    """Blue win probability for each test game with a known 15-minute gold lead."""
    feats = early_game_features(rows).where(F.col("gd15").isNotNull())
    assembler = VectorAssembler(inputCols=EARLY_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = assembler.transform(feats.where(~is_test_game() & F.col("label").isNotNull()))
    scaler_model = scaler.fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(scaler_model.transform(train))
    test = scaler_model.transform(assembler.transform(feats.where(is_test_game() & F.col("label").isNotNull())))
    scored = model.transform(test)
    return scored.select("gameid", vector_to_array("probability")[1].alias("blue_win_probability"))


def _draft_sides(rows: DataFrame) -> DataFrame:
    """Games with exactly one Blue and one Red team row, each with five filled picks."""
    teams = team_rows(rows)
    full = F.lit(True)
    for s in PICK_SLOTS:
        full = full & filled(F.col(s))
    per = teams.groupBy("gameid").agg(
        F.count_if(F.col("side") == "Blue").alias("blues"),
        F.count_if(F.col("side") == "Red").alias("reds"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(full).alias("full"),
    )
    ok = per.where((F.col("n") == 2) & (F.col("blues") == 1) & (F.col("reds") == 1) & (F.col("full") == 2))
    return ok.select("gameid")


def champion_log_odds(picks: DataFrame, prior: float = PRIOR_GAMES) -> DataFrame:
    """Smoothed log-odds of winning when a champion is picked (training picks only)."""
    per = picks.where(F.col("result").isNotNull()).groupBy("champion").agg(
        F.sum("result").alias("w"), F.count(F.lit(1)).alias("n"))
    return per.select("champion", F.log((F.col("w") + prior) / (F.col("n") - F.col("w") + prior)).alias("lo"))


def draft_predictions(rows: DataFrame) -> DataFrame:
    """Blue win probability of each test game from the two drafts alone.

    An additive log-odds model: each picked champion contributes its smoothed
    training log-odds, Blue's picks for and Red's against, plus the training
    Blue-side log-odds.
    """
    teams = team_rows(rows)
    picks = teams.select("gameid", "side", "result", F.explode(F.array(*[F.col(s) for s in PICK_SLOTS])).alias(
        "champion")).where(filled(F.col("champion")))
    train = picks.where(~is_test_game())
    odds = champion_log_odds(train)
    blue_rate = teams.where(~is_test_game() & (F.col("side") == "Blue") & F.col("result").isNotNull()).agg(
        F.log((F.sum("result") + 1.0) / (F.count(F.lit(1)) - F.sum("result") + 1.0)).alias("side_lo"))
    test_games = _draft_sides(rows.where(is_test_game()))
    test_picks = picks.where(is_test_game()).join(test_games, on="gameid", how="left_semi")
    signed = test_picks.join(odds, on="champion", how="left").select(
        "gameid", (F.when(F.col("side") == "Blue", 1.0).otherwise(-1.0) * F.coalesce("lo", F.lit(0.0))).alias("c"))
    score = signed.groupBy("gameid").agg(F.sum("c").alias("s")).crossJoin(blue_rate)
    return score.select("gameid", (1.0 / (1.0 + F.exp(-(F.col("s") + F.col("side_lo"))))).alias("blue_win_probability"))


# Statistics that tell positions apart and are present on every counted row:
# farm, vision and share of the team's damage.
ROLE_FEATURES = ["cspm", "vspm", "damageshare"]
KMEANS_RESTARTS = 5


def player_profiles(rows: DataFrame, min_rows: int = MIN_PLAYER_ROWS) -> DataFrame:
    """Per-player averages of numeric statistics (never position or champion)."""
    players = player_rows(rows).where(F.col("playerid").isNotNull() & F.col("cspm").isNotNull()
                                      & F.col("vspm").isNotNull() & F.col("damageshare").isNotNull()
                                      & F.col("dpm").isNotNull())
    per = players.groupBy("playerid").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.avg(c).alias(c) for c in ROLE_FEATURES])
    return per.where(F.col("n") >= min_rows).select("playerid", *ROLE_FEATURES)


def role_clusters(rows: DataFrame, k: int = ROLE_CLUSTERS, seed: int = SEED) -> DataFrame:
    """k-means clusters of players' standardised average statistics.

    k-means can stop in a local optimum that merges two close positions, so
    it restarts from several seeds and keeps the lowest within-cluster cost.
    """
    from draftlens.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    profiles = player_profiles(rows)
    vec = VectorAssembler(inputCols=ROLE_FEATURES, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    scaled = scaled.checkpoint(eager=True)
    models = [KMeans(k=k, seed=seed + i, maxIter=100, initSteps=5).fit(scaled) for i in range(KMEANS_RESTARTS)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(scaled).select("playerid", F.col("prediction").cast("int").alias("cluster"))


# --- (spark, data_dir) entry points ---------------------------------------------

def early_game_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blue win probability of test games from the 15-minute state."""
    return early_game_predictions(distinct_complete(spark, data_dir))


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blue win probability of test games from the drafts."""
    return draft_predictions(distinct_complete(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters of players by average statistics."""
    return role_clusters(distinct_complete(spark, data_dir))


FIRST_OBJECTIVES = {"first_blood": "firstblood", "first_dragon": "firstdragon",
                    "first_herald": "firstherald", "first_baron": "firstbaron"}


def ridge_log_odds(x: np.ndarray, games: np.ndarray, wins: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Coefficients that maximise the log-likelihood minus half their squares, by damped Newton steps."""
    def loss(b: np.ndarray) -> float:
        return float(games @ np.logaddexp(0, x @ b) - wins @ (x @ b) + b @ b / 2)

    b = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ b)))
        gradient = x.T @ (games * p - wins) + b
        step = np.linalg.solve(x.T @ (x * (games * p * (1 - p))[:, None]) + np.eye(len(b)), gradient)
        if np.abs(step).max() < 1e-9:
            return b - step
        while loss(b - step) > loss(b) and np.abs(step).max() >= 1e-9:
            step = step / 2
        b = b - step
    raise RuntimeError(f"the fit still moves after {rounds} rounds")


def objective_effects(teams: DataFrame) -> DataFrame:
    """Odds ratio of winning with each first objective, the other ones held equal.

    Games are counted per combination of the four objectives.  A flag is 0 or
    1, so there are at most 81 combinations and the fit needs only their counts.
    """
    blue = F.when(F.col("side") == "Blue", 1).when(F.col("side") == "Red", -1)
    flags = list(FIRST_OBJECTIVES.values())
    games = teams.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(blue == 1).alias("blues"), F.count_if(blue == -1).alias("reds"),
        F.count_if(F.col("result") == 1).alias("winners"), F.count_if(F.col("result") == 0).alias("losers"),
        F.max(F.when(blue == 1, F.col("result"))).alias("blue_win"),
        *[F.when(F.count(f) == 2, F.sum(F.col(f) * blue)).cast("int").alias(f) for f in flags]).where(
        "rows = 2 AND blues = 1 AND reds = 1 AND winners = 1 AND losers = 1").dropna(subset=flags)
    counted = games.groupBy(*flags).agg(F.count(F.lit(1)).alias("games"), F.sum("blue_win").alias("wins")).collect()
    table = np.array([tuple(r) for r in counted], dtype=float).reshape(-1, len(flags) + 2)
    x, n, wins = table[:, :-2], table[:, -2], table[:, -1]
    fitted = ridge_log_odds(np.column_stack((np.ones(len(x)), x)), n, wins)[1:]
    return teams.sparkSession.createDataFrame(
        [(name, int(n[x[:, i] != 0].sum()), float(np.exp(fitted[i]))) for i, name in enumerate(FIRST_OBJECTIVES)],
        "objective string, games long, odds_ratio double")


def objective_win_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each first objective adds to the odds of winning."""
    return objective_effects(distinct_team_rows(spark, data_dir))
