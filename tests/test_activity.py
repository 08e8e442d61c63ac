"""Transfers, chips and substitutions of four made-up squads, worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from minileague import jobs, schemas
from minileague.sinks import TableStore
from tests import golden


def squad(picks, chip=None, subs=None, transfers=None):
    return json.dumps(
        {
            "active_chip": chip,
            "automatic_subs": subs and [{"element_in": i, "element_out": o, "event": 1} for i, o in subs],
            "entry_history": {"event_transfers": transfers, "event_transfers_cost": 4},
            "picks": [{"element": e, "position": p, "multiplier": m} for e, p, m in picks],
        }
    )


def test_activity_by_hand(spark, scratch):
    golden.write_landing(spark, scratch)
    # Points in gameweek 1: player 10 has 8, 11 has 2, 12 has 6, 13 has -2; 14 has no fixture.
    bodies = [
        squad([(10, 1, 2), (11, 12, 1), (12, 13, 1)], "boost", [], 3),
        squad([(12, 1, 3), (13, 2, 1), (14, 12, 0)], "triple", [(13, 14)]),
        squad([(10, 1, 2), (11, 12, 0), (14, 2, 1)], "wildcard", [(14, 11)], 0),
        squad([(10, 1, 1), (13, 12, 0)], None, [(10, 13)], 1),
    ]
    rows = [(i, i, 1, dt.datetime(2026, 9, 1), 200, b) for i, b in enumerate(bodies, 1)]
    spark.createDataFrame(rows, schemas.LANDED["entry_pages"]).write.mode("overwrite").parquet(f"{scratch}/entry_pages.parquet")
    by_manager = lambda df: {r.ent_id: r[4:] for r in df.collect()}
    assert by_manager(jobs.transfer_activity(spark, scratch)) == {1: (3, 4), 2: (None, 4), 3: (0, 4), 4: (1, 4)}
    assert by_manager(jobs.chip_usage(spark, scratch)) == {1: ("boost", 8), 2: ("triple", 6), 3: ("wildcard", None)}
    assert by_manager(jobs.automatic_sub_points(spark, scratch)) == {1: (0, 0), 2: (1, -2), 3: (1, None), 4: (1, 10)}


def test_reset_empties_only_the_standings_history(spark, scratch):
    golden.write_landing(spark, f"{scratch}/landing")
    store = f"{scratch}/store"
    jobs.load_managers(spark, f"{scratch}/landing", store)
    stored = jobs.standings_all_gameweeks(spark, f"{scratch}/landing", store).count()
    assert sum(r.removed for r in jobs.reset_standings_history(spark, store).collect()) == stored > 0
    tables = TableStore(spark, store)
    assert tables.read("stat").count() == 0 and tables.exists("stat") and tables.read("managers").count() == 4
    assert jobs.reset_standings_history(spark, store).count() == 0
    assert jobs.gameweek_standings(spark, f"{scratch}/landing", store, 1).count() > 0
