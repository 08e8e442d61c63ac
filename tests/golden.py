"""A made-up league small enough to check by hand, landed as raw payloads.

Five teams (Elm has no fixture in gameweek 1, Dune none in gameweek 2),
three positions, four managers, five players over two gameweeks, and one
postponed fixture. All names and numbers are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from minileague import schemas

T0 = dt.datetime(2026, 8, 20, 12, 0, 0)

TEAMS = [(1, "Ash"), (2, "Birch"), (3, "Cedar"), (4, "Dune"), (5, "Elm")]
POSITIONS = [(1, "Keeper"), (2, "Defender"), (3, "Forward")]
MANAGERS = [(1, "Reds", "Ann", "Lee"), (2, "Blues", "Bo", "Kim"), (3, "Greens", "Cy", "Roy"), (4, "Golds", "Di", "Fox")]
PLAYERS = [(10, "Silva", 1, 3), (11, "Silva", 2, 2), (12, "Okoro", 3, 1), (13, "Müller", 4, 3), (14, "Novak", 5, 2)]
FIXTURES = [(1, 1, 2), (1, 3, 4), (2, 2, 3), (2, 5, 1), (None, 4, 5)]
# gw -> player -> (event_points, now_cost)
STATS = {
    1: {10: (8, 100), 11: (2, 55), 12: (6, 45), 13: (-2, 80), 14: (0, 50)},
    2: {10: (3, 101), 11: (7, 55), 12: (1, 45), 13: (0, 79), 14: (5, 50)},
}
# (gw, manager) -> (picks [(element, multiplier)], cost, chip)
SQUADS = {
    (1, 1): ([(10, 2), (11, 1), (12, 0)], 0, None),
    (1, 2): ([(12, 3), (13, 1), (10, 0)], 0, "triple"),
    (1, 3): ([(14, 2), (10, 1), (11, 1)], 0, "boost"),
    (2, 1): ([(11, 2), (14, 1), (10, 0)], 4, None),
    (2, 2): ([(14, 2), (11, 1), (12, 0)], 0, None),
    (2, 3): ([(10, 2), (12, 1), (11, 1)], 8, None),
    (2, 4): ([(13, 2)], 4, None),
}


def bootstrap_body(gw: int, ep_next=None) -> str:
    return json.dumps(
        {
            "events": [{"id": g, "finished": g < gw} for g in (1, 2)],
            "teams": [{"id": i, "name": n} for i, n in TEAMS],
            "element_types": [{"id": i, "singular_name": n} for i, n in POSITIONS],
            "elements": [
                {
                    "id": pid,
                    "web_name": name,
                    "team": team,
                    "element_type": pos,
                    "event_points": STATS[gw][pid][0],
                    "now_cost": STATS[gw][pid][1],
                    "form": "1.0",
                    "ict_index": 2.5,
                    "ep_next": ep_next,
                }
                for pid, name, team, pos in PLAYERS
            ],
        },
        ensure_ascii=False,
    )


def fixture_body(fixtures=FIXTURES) -> str:
    return json.dumps(
        [
            {"id": k, "event": e, "team_h": h, "team_a": a, "team_h_difficulty": 2, "team_a_difficulty": 3}
            for k, (e, h, a) in enumerate(fixtures, 1)
        ]
    )


def league_body(managers=MANAGERS) -> str:
    return json.dumps(
        {
            "league": {"id": 77, "name": "Golden", "league_type": "x"},
            "new_entries": {
                "has_next": False,
                "page": 1,
                "results": [
                    {"entry": i, "entry_name": club, "player_first_name": f, "player_last_name": l}
                    for i, club, f, l in managers
                ],
            },
        },
        ensure_ascii=False,
    )


def entry_body(picks, cost, chip) -> str:
    return json.dumps(
        {
            "active_chip": chip,
            "automatic_subs": [],
            "entry_history": {"event_transfers_cost": cost},
            "picks": [{"element": e, "position": n, "multiplier": m} for n, (e, m) in enumerate(picks, 1)],
        }
    )


def landed_rows(fixtures=FIXTURES, managers=MANAGERS, ep_next=None):
    """The four landed tables as lists of tuples in their declared column order."""
    entry = [
        (100 + n, ent, gw, T0 + dt.timedelta(days=7 * gw, minutes=n), 200, entry_body(*SQUADS[(gw, ent)]))
        for n, (gw, ent) in enumerate(sorted(SQUADS))
    ]
    league = [(900, 77, 1, T0, league_body(managers))]
    boot = [(gw, gw, T0 + dt.timedelta(days=7 * gw), bootstrap_body(gw, ep_next)) for gw in (1, 2)]
    feeds = [(1, T0, fixture_body(fixtures))]
    return {"entry_pages": entry, "league_pages": league, "bootstrap_snapshots": boot, "fixture_feeds": feeds}


def write_landing(spark, folder: str, **kwargs) -> str:
    """Write the golden payloads as ``folder/<table>.parquet`` and return ``folder``."""
    for name, rows in landed_rows(**kwargs).items():
        spark.createDataFrame(rows, schemas.LANDED[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
