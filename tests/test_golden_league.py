"""Hand-checked results on the golden league, and its edge-case variants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from minileague import jobs
from minileague.operators.validation import KeyViolationError
from minileague.plans import reports, standings
from minileague.plans.league import League
from minileague.sinks import TableStore
from tests import golden
from tests.conftest import normalise


def table(df, order=None):
    rows = df.collect() if order is None else df.orderBy(*order).collect()
    return [tuple(normalise(v) for v in r) for r in rows]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return golden.write_landing(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def league(spark, landing):
    return League.from_folder(spark, landing)


def test_gameweek_standings(league):
    gw1 = table(standings.gameweek_standings(league, 1))
    assert gw1 == [
        ("Ann Lee", "Reds", 1, 18, 0, 0, 0, 16, 6, 20.0),
        ("Bo Kim", "Blues", 1, 16, 2, 2, 0, 18, 8, 22.5),
        ("Cy Roy", "Greens", 1, 10, 6, 8, 0, None, None, 15.5),
    ]
    gw2 = table(standings.gameweek_standings(league, 2))
    assert gw2 == [
        ("Bo Kim", "Blues", 2, 17, 0, 0, 0, 10, 1, 15.0),
        ("Ann Lee", "Reds", 2, 15, 2, 2, 4, 14, 3, 20.6),
        ("Cy Roy", "Greens", 2, 6, 9, 11, 8, 6, None, 20.1),
        ("Di Fox", "Golds", 2, None, 0, None, 4, None, None, None),
    ]


def test_season_standings_value_at_gameweek(league):
    assert table(standings.season_standings(league, 2)) == [
        ("Ann Lee", "Reds", 33, 0, 0, 4, 30, 9, 20.6),
        ("Bo Kim", "Blues", 33, 0, 0, 0, 28, 9, 15.0),
        ("Cy Roy", "Greens", 16, 17, 17, 8, 6, None, 20.1),
        ("Di Fox", "Golds", None, 0, None, 4, None, None, None),
    ]
    # The value gameweek selects only the squad value; totals keep every gameweek.
    values = [r[-1] for r in table(standings.season_standings(league, 1))]
    assert values == [20.0, 22.5, 15.5, None]


def test_season_to_date_ends_with_season_table(league):
    last = table(standings.season_to_date_standings(league).where(F.col("gw") == 2).drop("gw"))
    assert last == table(standings.season_standings(league, 2))
    first = table(standings.season_to_date_standings(league).where(F.col("gw") == 1).drop("gw"))
    assert first == [r[:2] + r[3:] for r in table(standings.gameweek_standings(league, 1))]


def test_running_next_adds_up_to_leader(league):
    rows = table(standings.season_standings(league, 2))
    running = 0
    for r in rows:
        if r[2] is None:
            continue
        running += r[3]
        assert running == r[4]


def test_captain_summary(league):
    got = table(reports.captain_summary(league, 2), ["name"])
    assert got == [
        (1, "Ann Lee", "Silva", None, -4),
        (2, "Bo Kim", "Novak", None, 0),
        (3, "Cy Roy", "Silva", None, -8),
    ]


BREAKDOWNS = {
    "web_name": [("Okoro", 19, 2), ("Silva", 62, 8), ("Novak", 15, 2), ("Müller", -2, 1)],
    "element_type": [("Keeper", 19, 2), ("Forward", 28, 4), ("Defender", 47, 7)],
    "team": [("Ash", 30, 3), ("Cedar", 19, 2), ("Elm", 15, 2), ("Birch", 32, 5), ("Dune", -2, 1)],
    "against": [("Dune", 18, 1), ("Birch", 25, 3), ("Cedar", 26, 4), ("Elm", 6, 1), ("Ash", 19, 4)],
}


@pytest.mark.parametrize("dimension", sorted(BREAKDOWNS))
def test_breakdowns(league, dimension):
    expected = BREAKDOWNS[dimension]
    means = table(reports.mean_points(league, dimension))
    assert means == [(label, round(points / picks, 6)) for label, points, picks in expected]
    counts = dict(table(reports.pick_counts(league, dimension, k=None)))
    assert counts == {label: picks for label, _, picks in expected}


def test_export_sizes(league):
    assert reports.starter_export(league).count() == 13
    assert reports.captain_export(league).count() == 5


def test_unknown_gameweek_gives_empty_typed_result(league):
    df = standings.gameweek_standings(league, 99)
    assert df.count() == 0
    assert df.columns == ["name", "club", "gw", "total", "next", "leader", "transfers", "captain", "bench", "value"]


def test_double_fixture_rejects_the_gameweek(spark, tmp_path):
    fixtures = golden.FIXTURES[:-1] + [(2, 4, 5)]
    folder = golden.write_landing(spark, str(tmp_path / "land"), fixtures=fixtures)
    lg = League.from_folder(spark, folder)
    assert table(lg.attribute_violations) == [(2, 14, 2)]
    assert {r[0] for r in table(lg.attributes.select("gw").distinct())} == {1}
    assert {r[0] for r in table(lg.picks.select("gw").distinct())} == {1}
    store = str(tmp_path / "store")
    jobs.backfill_season(spark, folder, store)
    with pytest.raises(KeyViolationError):
        jobs.reload_gameweek(spark, folder, store, gw=2)


def test_shared_names_stay_separate_in_captain_summary(spark, tmp_path):
    managers = [golden.MANAGERS[0], (2, "Blues", "Ann", "Lee")] + golden.MANAGERS[2:]
    folder = golden.write_landing(spark, str(tmp_path / "land"), managers=managers)
    lg = League.from_folder(spark, folder)
    assert reports.captain_summary(lg, 2).count() == 3
    names = table(standings.gameweek_standings(lg, 2).select("name", "club"))
    assert ("Ann Lee", "Reds") in names and ("Ann Lee", "Blues") in names


@pytest.mark.parametrize("ep_next, expected", [(1.5, 1.5), ("1.5", 1.5), (None, 0.0), ("", 0.0), ("n/a", 0.0)])
def test_expected_points_text_and_numbers(spark, tmp_path, ep_next, expected):
    folder = golden.write_landing(spark, str(tmp_path / "land"), ep_next=ep_next)
    xpts = {r[0] for r in League.from_folder(spark, folder).attributes.select("xPTS").collect()}
    assert xpts == {expected}


def test_reload_gameweek_is_idempotent_and_keeps_other_gameweeks(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    jobs.backfill_season(spark, landing, store)
    s = TableStore(spark, store)
    before = {n: table(s.read(n), s.read(n).columns) for n in ("attributes", "picks", "entry_history")}
    jobs.reload_gameweek(spark, landing, store, gw=2)
    jobs.reload_gameweek(spark, landing, store, gw=2)
    after = {n: table(s.read(n), s.read(n).columns) for n in ("attributes", "picks", "entry_history")}
    assert before == after
    # A gameweek that now has no rows is emptied; gameweek 1 stays.
    empty = spark.createDataFrame([], s.read("picks").schema)
    s.replace_gameweeks(empty, "picks", [2])
    assert {r[0] for r in table(s.read("picks").select("gw").distinct())} == {1}


def test_insert_if_absent_keeps_stored_managers(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    jobs.load_managers(spark, landing, store)
    later = [(1, "Renamed", "Ann", "Lee"), (5, "Teals", "Ed", "Ng")]
    folder = golden.write_landing(spark, str(tmp_path / "land2"), managers=later)
    rows = dict((r[0], r[1:]) for r in table(jobs.load_managers(spark, folder, store)))
    assert rows[1] == ("Reds", "Ann Lee")
    assert rows[5] == ("Teals", "Ed Ng")
    assert len(rows) == 5


def test_csv_dialect(spark, tmp_path):
    from minileague.sinks import append_csv, write_csv

    df = spark.createDataFrame(
        [("A;B \"C\" Jr.", 12.5, None), ("Plain", 3.0, 7)], "club string, value double, n int"
    ).withColumn("price", F.lit("85.4").cast("decimal(6,1)"))
    out = str(tmp_path / "export")
    write_csv(df.coalesce(1), out)
    part = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    text = open(os.path.join(out, part), encoding="utf-8").read()
    assert text.startswith("﻿club;value;n;price\n")
    assert '"A;B ""C"" Jr.";12,5;;85,4' in text
    assert "Plain;3,0;7;85,4" in text
    gw = str(tmp_path / "gw")
    append_csv(df.coalesce(1), gw)
    append_csv(df.coalesce(1), gw)
    lines = []
    for f in sorted(os.listdir(gw)):
        if f.endswith(".csv"):
            lines += open(os.path.join(gw, f), encoding="utf-8").read().splitlines()
    assert len(lines) == 4 and not any(line.startswith("﻿") or line.startswith("club") for line in lines)
