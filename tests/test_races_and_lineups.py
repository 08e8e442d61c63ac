"""Lineups, price periods and leagues from round to round. All league data is made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import combinations

from pyspark.sql import functions as F

from minileague import jobs, schemas
from minileague.plans.lineups import best_eleven
from tests import golden


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.LANDED[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def plain_best(squad):
    """Greatest points of any legal eleven, by trying them all."""
    def legal(players):
        kinds = [kind for _, _, kind in players]
        return kinds.count(1) == 1 and kinds.count(2) >= 3 and kinds.count(4) >= 1

    return max((-sum(lost for lost, _, _ in players) for players in combinations(squad, 11) if legal(players)), default=None)


def test_best_eleven_equals_all_tries(spark):
    rng = random.Random(8)
    squads = [[(-rng.randint(-2, 12), i, rng.choice([1, 2, 2, 3, 3, 4, 5])) for i in range(rng.randint(10, 15))] for _ in range(60)]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(squads)], "n int, squad array<struct<lost:int,id:bigint,type:int>>")
    found = {r.n: r.eleven for r in rows.select("n", best_eleven(F.col("squad")).alias("eleven")).collect()}
    wanted = {i: plain_best(s) for i, s in enumerate(squads)}
    assert {i: None if e is None else -sum(p.lost for p in e) for i, e in found.items()} == wanted
    assert None in wanted.values() and len(set(wanted.values())) > 5
    assert all(e is None or (len({p.id for p in e}) == 11 and {tuple(p) for p in e} <= set(squads[i])) for i, e in found.items())


def test_lineups_of_small_squads_have_no_eleven(spark, scratch):
    golden.write_landing(spark, scratch)
    got = {(r.gw, r.ent_id): (r.best, r.fielded, r.left_out, r.lineup) for r in jobs.best_lineup(spark, scratch).collect()}
    # Player 14 has no fixture in gameweek 1; manager 4's only player has none in gameweek 2.
    assert got[1, 1] == (None, 16, None, None) and got[1, 3] == (None, 10, None, None)
    assert set(got) == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)}


def test_picks_are_accounted_for(spark, scratch):
    golden.write_landing(spark, scratch, managers=golden.MANAGERS[1:])
    got = {(r.gw, r.outcome): (r.picks, r.managers) for r in jobs.reconcile_load(spark, scratch).collect()}
    assert got == {
        (1, "unregistered manager"): (3, 1), (1, "no attributes"): (1, 1), (1, "loaded"): (5, 2),
        (2, "unregistered manager"): (3, 1), (2, "no attributes"): (1, 1), (2, "loaded"): (6, 2),
    }


def test_prices_hold_until_the_next_download_without_them(spark, scratch):
    golden.write_landing(spark, scratch)
    day = lambda n: golden.T0 + dt.timedelta(days=n)
    events = [{"id": n, "deadline_time": f"{day(n):%Y-%m-%dT%H:%M:%SZ}"} for n in (1, 2, 4, 9)]
    body = lambda players: json.dumps({"events": events, "elements": [{"id": i, "now_cost": c} for i, c in players]})
    docs = [
        (1, 1, day(1), body([(7, 50), (8, 44)])),
        (2, 1, day(2), body([(7, 99)])),  # another download of the same moment counts
        (3, 1, day(2), body([(7, 51), (7, 50), (8, None)])),
        (4, 1, day(3), "{'elements': []}"),
        (5, 1, day(4), body([(7, 51), (8, 44)])),
        (6, 1, day(5), body([(7, 50), (8, 44)])),
    ]
    land(spark, scratch, "bootstrap_snapshots", docs + docs[:1])
    got = sorted((r.id, float(r.price), r.valid_from, r.valid_to, r.first_gw, r.last_gw) for r in jobs.player_price_history(spark, scratch).collect())
    assert got == [
        (7, 5.0, day(1), day(4), 1, 2), (7, 5.0, day(5), None, 9, 9), (7, 5.1, day(4), day(5), 4, 4),
        (8, 4.4, day(1), day(2), 1, 1), (8, 4.4, day(4), None, 4, 9),
    ]


def test_leagues_from_round_to_round(spark, scratch):
    golden.write_landing(spark, scratch)
    # Net points: manager 1 has 18 and 15, 2 has 16 and 17, 3 has 10 and 6. Manager 4 never scores.
    runs = {r.ent_id: tuple(r)[2:] for r in jobs.rank_runs(spark, scratch).collect()}
    assert runs == {1: (2, 2, 1, 0), 2: (1, 1, 2, 1), 3: (0, 0, None, 0)}
    found = {(r.gw, r.level): (r.members, r.points) for r in jobs.points_percentiles(spark, scratch).collect()}
    assert found[1, 10] == (3, 10) and found[1, 50] == (3, 16) and found[1, 99] == (3, 18)
    assert found[2, 25] == (3, 16) and found[2, 50] == (3, 33) and len(found) == 12
