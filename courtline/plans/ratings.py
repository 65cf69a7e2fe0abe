"""Team ratings and graph analytics: Massey and Elo ratings, team components, assist PageRank."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.columns import date_from_text
from courtline.plans.plays import actions, assist_pairs_of
from courtline.plans.teams import final_games
from courtline.session import checkpoint_root, configure
from courtline.sources.feeds import Feeds

def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


# ------------------------------------------------------------------- Massey

def massey_ratings_of(spark: SparkSession, schedule: DataFrame, tol: float = 1e-12) -> DataFrame:
    """Least-squares ratings on score margins, summing to zero in each connected group.

    The games are aggregated into the normal equations L r = b, where L is the
    team graph's Laplacian (games played on the diagonal, minus games between
    two teams off it) and b the summed margins.  They are solved by conjugate
    gradients, one row per team.  Started from zero, these end in the solution
    whose ratings sum to zero over every connected set of teams.
    """
    _ensure_checkpoint_dir(spark)
    g = final_games(schedule).select(
        F.col("homeTeam_teamId").alias("h"), F.col("awayTeam_teamId").alias("a"),
        (F.col("homeTeam_score") - F.col("awayTeam_score")).alias("m"))
    sides = g.select("h", "a", "m").unionByName(g.select(F.col("a").alias("h"), F.col("h").alias("a"), (-F.col("m")).alias("m")))
    links = sides.groupBy("h", "a").agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("m")).checkpoint()
    state = links.groupBy(F.col("h").alias("team_id")).agg(
        F.sum("n").alias("games"), F.sum("m").cast("double").alias("left")
    ).select("team_id", "games", F.lit(0.0).alias("rating"), "left", F.col("left").alias("way")).checkpoint()
    size = lambda df: df.agg(F.sum(F.col("left") * F.col("left"))).first()[0] or 0.0
    first = now = size(state)
    while now > tol * tol * first:
        near = links.join(state.select(F.col("team_id").alias("a"), "way"), "a").groupBy(F.col("h").alias("team_id")).agg(
            F.sum(F.col("n") * F.col("way")).alias("near"))
        state = state.join(near, "team_id").withColumn("pull", F.col("games") * F.col("way") - F.col("near")).checkpoint()
        step = now / state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = state.select("team_id", "games", (F.col("rating") + step * F.col("way")).alias("rating"),
                             (F.col("left") - step * F.col("pull")).alias("left"), "way")
        before, now = now, size(state)
        state = state.withColumn("way", F.col("left") + now / before * F.col("way"))
    return state.select("team_id", "rating", "games")


def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return massey_ratings_of(spark, Feeds.in_folder(spark, folder).schedule)


# --------------------------------------------------------------- components

def player_team_components_of(players: DataFrame) -> DataFrame:
    """Connected components of the player-team graph, labelled by smallest team id.

    Each round moves labels team -> player -> team and then takes over the
    label of the team that a label names, so that they travel ever further; it
    ends when no team label changes.  Labels are checkpointed each round so
    lineage stays short.
    """
    spark = players.sparkSession
    _ensure_checkpoint_dir(spark)
    edges = (players.where(F.col("season").isNotNull() & (F.col("teamId") != 0))
             .select(F.col("playerId").alias("player_id"), F.col("teamId").alias("team_id"))
             .distinct().checkpoint())
    labels = edges.select("team_id").distinct().withColumn("label", F.col("team_id")).checkpoint()
    changed = 1
    while changed:
        by_player = (edges.join(labels, "team_id").groupBy("player_id")
                     .agg(F.min("label").alias("label")))
        new = (edges.join(by_player, "player_id").groupBy("team_id")
               .agg(F.min("label").alias("label")))
        named = new.select(F.col("team_id").alias("label"), F.col("label").alias("further"))
        new = new.join(named, "label").select("team_id", F.least("label", "further").alias("label")).checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "old"), "team_id")
                   .where(F.col("label") != F.col("old")).count())
        labels = new
    members = edges.join(labels, "team_id")
    sizes = members.groupBy("label").agg(
        F.countDistinct("team_id").cast("bigint").alias("teams_in_component"),
        F.countDistinct("player_id").cast("bigint").alias("players_in_component"))
    return labels.join(sizes, "label").select(
        "team_id", F.col("label").cast("bigint").alias("component"),
        "teams_in_component", "players_in_component")


def player_team_components(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return player_team_components_of(Feeds.in_folder(spark, folder).players)


# ----------------------------------------------------------------- PageRank

def pagerank_of(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                max_rounds: int = 1000, rounds: int = 5) -> DataFrame:
    """Weighted PageRank by power iteration on DataFrames.

    ``edges`` holds src, dst, w.  Dangling nodes (no out-edges) spread their
    rank evenly, which gives every node the same amount; so the ranks are the
    solution of x = 1 + damping * inflow(x), scaled to a sum of one, and a
    round needs no total from the one before.  One Spark job runs ``rounds``
    rounds and ends in a checkpoint, which keeps the lineage short.  Iteration
    stops when the ranks are within ``tol`` (L1) of the fixed point; ranks
    that have not settled after ``max_rounds`` are an error.
    """
    spark = edges.sparkSession
    _ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    ranks = (edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
             .distinct().withColumn("x", F.lit(1.0)).withColumn("old", F.lit(0.0)).checkpoint())
    shrink = damping ** rounds
    for _ in range(0, max_rounds, rounds):
        new = ranks.select("node", "x", F.col("x").alias("old"))
        for _ in range(rounds):
            flow = norm.join(new.select(F.col("node").alias("src"), "x"), "src").select(
                F.col("dst").alias("node"), (damping * F.col("x") * F.col("p")).alias("x"), F.lit(0.0).alias("old"))
            new = flow.unionByName(new.select("node", F.lit(1.0).alias("x"), "old")).groupBy("node").agg(
                F.sum("x").alias("x"), F.sum("old").alias("old"))
        ranks = new.checkpoint()
        s = ranks.agg(F.sum("x").alias("all"), F.sum(F.abs(F.col("x") - F.col("old"))).alias("moved")).first()
        if not s["all"] or s["moved"] * shrink / (1 - shrink) < tol * s["all"]:
            break
    else:
        raise RuntimeError(f"ranks have not settled after {max_rounds} rounds")
    return ranks.select("node", (F.col("x") / F.lit(s["all"] or 1.0)).alias("rank"))


def assist_pagerank_of(a: DataFrame) -> DataFrame:
    pairs = assist_pairs_of(a).select(F.col("assist_person_id").alias("src"),
                                      F.col("player_id").alias("dst"),
                                      F.col("assists").cast("double").alias("w"))
    return pagerank_of(pairs).select(F.col("node").alias("player_id"), "rank")


def assist_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return assist_pagerank_of(actions(spark, folder))


# ---------------------------------------------------------------- daily Elo

def team_elo_daily_of(schedule: DataFrame, start: float = 1500.0, gain: float = 20.0) -> DataFrame:
    """Elo ratings with one update a day: ``team_id``, ``elo`` after the last day and ``games``.

    All games of a day are rated by the ratings before it, so those of two teams
    are summed up first, wherever they are.  Only what is left, a row for each
    day and pairing, goes through one task in the order of the days, which holds
    no more than a rating for each team.  Games without a readable date count as
    those of a first day.
    """
    day, _ = date_from_text(F.col("gameDateEst"))
    won = (F.signum(F.col("homeTeam_score") - F.col("awayTeam_score")) + 1) / 2
    pairings = final_games(schedule).groupBy(
        day.alias("day"), F.col("homeTeam_teamId").alias("home"), F.col("awayTeam_teamId").alias("away")
    ).agg(F.count("*").alias("games"), F.sum(won).alias("won"))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        elo, games, moved, today = defaultdict(lambda: start), Counter(), Counter(), None
        for batch in batches:
            for day_, home, away, n, points in batch.itertuples(index=False):
                if day_ != today:
                    for team, change in moved.items():
                        elo[team] += change
                    moved, today = Counter(), day_
                change = gain * (points - n / (1 + 10 ** ((elo[away] - elo[home]) / 400)))
                moved.update({home: change})
                moved.subtract({away: change})
                games.update({home: n})
                games.update({away: n})
        yield pd.DataFrame([(team, elo[team] + moved[team], n) for team, n in games.items()], columns=["team_id", "elo", "games"])

    ordered = pairings.select(F.coalesce(F.unix_date("day"), F.lit(-(1 << 31))).alias("day"), "home", "away", "games", "won")
    return ordered.repartition(1).sortWithinPartitions("day", "home", "away").mapInPandas(rate, "team_id long, elo double, games long")


def team_elo_daily(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return team_elo_daily_of(Feeds.in_folder(spark, folder).schedule)
