"""Points of each player, forecast at every deadline from what was known then.

All tables here describe the game itself: some fifty downloads of some seven
hundred players a season, however many managers there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague import schemas
from minileague.functions import metric
from minileague.plans.league import League
from minileague.runtime import materialize
from minileague.sources.bodies import parsed_body

#: What is known of a player before a gameweek.
FEATURES = ["ep_next", "form", "ict_index", "now_cost", "event_points", "mean_points", "fixtures", "home", "difficulty"]
#: Weight of the assumption that a feature tells nothing, in players and gameweeks.
RIDGE = 50.0
#: No player scores more in a gameweek; odd downloads may claim it.
MOST_POINTS = 50.0


def deadlines(league: League) -> DataFrame:
    """``gw, deadline`` as the latest master document has them; gameweeks without a readable time are left out."""
    latest = league.bootstrap_docs.agg(F.max_by("doc.events", F.struct("fetched_at", "snapshot_id")).alias("events"))
    times = latest.select(F.inline("events")).select(F.col("id").alias("gw"), F.try_to_timestamp("deadline_time").alias("deadline"))
    return times.where("gw is not null and deadline is not null").groupBy("gw").agg(F.max("deadline").alias("deadline"))


def _before_deadlines(downloads: DataFrame, times: DataFrame) -> DataFrame:
    """Each download once for every gameweek (``at_gw``) before whose deadline it came."""
    all_times = times.agg(F.collect_list(F.struct(F.col("gw").alias("at_gw"), "deadline")).alias("times"))
    later = F.filter("times", lambda time: time["deadline"] > F.col("fetched_at"))
    return downloads.withColumn("times", all_times.scalar()).withColumn("times", later).select("*", F.inline("times")).drop("times", "deadline")


def _known_fixtures(league: League, times: DataFrame) -> DataFrame:
    """``at_gw, team, fixtures, home, difficulty``: the gameweek's matches by the latest list before its deadline."""
    feeds = league.fixture_feeds.select("feed_id", "fetched_at", parsed_body(schemas.FIXTURE_BODY).alias("matches")).where("matches is not null")
    latest = _before_deadlines(feeds, times).groupBy("at_gw").agg(F.max_by("matches", F.struct("fetched_at", "feed_id")).alias("matches"))
    match = latest.select("at_gw", F.inline("matches")).where("event = at_gw")
    sides = F.array(
        F.struct(F.col("team_h").alias("team"), F.lit(1).alias("home"), F.col("team_h_difficulty").alias("difficulty")),
        F.struct(F.col("team_a").alias("team"), F.lit(0).alias("home"), F.col("team_a_difficulty").alias("difficulty")),
    )
    return match.select("at_gw", F.inline(sides)).groupBy("at_gw", "team").agg(
        F.count("*").alias("fixtures"), F.sum("home").alias("home"), F.avg("difficulty").alias("difficulty")
    )


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """Ridge regression of past points on what was known before them, applied to rows whose points are to come."""
    known, coming = rows[rows["points"].notna()], rows[rows["points"].isna()]
    features = pd.concat([known[FEATURES], coming[FEATURES]]).astype(float).replace([np.inf, -np.inf], np.nan)
    features = features.fillna(features.median()).fillna(0.0).to_numpy().clip(-1e6, 1e6)
    past, new = features[: len(known)], features[len(known) :]
    if len(known):
        points = known["points"].to_numpy(float)
        centre, spread = past.mean(axis=0), past.std(axis=0)
        past, new = (past - centre) / np.where(spread > 0, spread, 1), (new - centre) / np.where(spread > 0, spread, 1)
        weights = np.linalg.solve(past.T @ past + RIDGE * np.eye(len(FEATURES)), past.T @ (points - points.mean()))
        predicted = points.mean() + new @ weights
    else:
        predicted = new[:, FEATURES.index("ep_next")]  # nothing was learned yet but the game's own forecast
    return pd.DataFrame({"gw": coming["at_gw"], "id": coming["id"], "predicted": predicted.clip(-MOST_POINTS, MOST_POINTS)})


def forecast_player_points(league: League) -> DataFrame:
    """``gw, id, predicted, actual`` for every attributes row of a player listed before the deadline.

    For each gameweek a model is fitted to the gameweeks before it, with the
    points as they were known at its deadline. Each past gameweek counts with
    the features that were known at its own deadline.
    """
    times = deadlines(league)
    docs = league.bootstrap_docs.dropDuplicates(["snapshot_id"])
    players = docs.select("snapshot_id", F.inline("doc.elements")).where("id is not null").dropDuplicates(["snapshot_id", "id"])
    seen = _before_deadlines(docs.select("snapshot_id", "gw", "fetched_at"), times)
    latest = F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id")

    # Points of each past gameweek, as its latest download before the deadline of at_gw had them.
    past = seen.where("gw < at_gw").groupBy("at_gw", "gw").agg(latest)
    points = past.join(players.select("snapshot_id", "id", F.col("event_points").alias("points")), "snapshot_id").where("points is not null")
    means = points.groupBy("at_gw", "id").agg(F.avg("points").alias("mean_points"))
    known = materialize(
        seen.groupBy("at_gw").agg(latest)
        .join(players, "snapshot_id")
        .join(means, ["at_gw", "id"], "left")
        .join(_known_fixtures(league, times), ["at_gw", "team"], "left")
        .select(
            "at_gw", "id", *[metric(c).alias(c) for c in ("ep_next", "form", "ict_index")], "now_cost", "event_points", "mean_points",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("fixtures", "home")], "difficulty",
        )
    )
    earlier = known.select(F.col("at_gw").alias("gw"), *[F.col(c).alias(c) for c in ("id", *FEATURES)])
    examples = points.select("at_gw", "gw", "id", "points").join(earlier, ["gw", "id"])
    columns = ["at_gw", "id", "points", *FEATURES]
    coming = known.withColumn("points", F.lit(None).cast("int"))
    forecasts = examples.select(columns).union(coming.select(columns)).groupBy("at_gw").applyInPandas(_fit, "gw int, id bigint, predicted double")
    actual = league.attributes.select("gw", "id", F.col("event_points").alias("actual"))
    return forecasts.join(actual, ["gw", "id"]).select("gw", "id", "predicted", "actual")
