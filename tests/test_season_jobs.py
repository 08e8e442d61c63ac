"""Jobs on a whole season: transfers, updates of a store, published reports, forecasts. All league data is made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from minileague import jobs, schemas, sources
from minileague.plans.stored import StoredLeague
from minileague.sinks import TableStore
from tests import golden
from tests.conftest import data_dir


def land(spark, folder, name, rows, mode="overwrite"):
    spark.createDataFrame(rows, schemas.LANDED[name]).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_transfers_skip_free_hits_and_stop_at_gaps(spark, scratch):
    golden.write_landing(spark, scratch)
    squads = {  # (manager, gameweek): players and chip
        (1, 1): ([10, 11, 12], None),
        (1, 2): ([100, 9, 11], "freehit"),
        (1, 3): ([77], "freehit"),
        (1, 4): ([12, 100, 9, 11], "wildcard"),
        (1, 6): ([1], None),
        (1, 7): ([1, 1, None], None),
        (2, 1): ([5], "freehit"),
        (2, 2): ([6], None),
        (2, 3): ([], None),
        (9, 1): ([1], None),  # not registered
        (9, 2): ([2], None),
    }
    rows = [(i, ent, gw, golden.T0, 200, golden.entry_body([(p, 1) for p in players], 0, chip)) for i, ((ent, gw), (players, chip)) in enumerate(squads.items())]
    land(spark, scratch, "entry_pages", rows)
    got = {(r.gw, r.id): (r.transfers_in, r.transfers_out) for r in jobs.load_transfers(spark, scratch, f"{scratch}/store").collect()}
    assert got == {(2, 1): ("9,100", "10,12"), (3, 1): ("77", "10,11,12"), (4, 1): ("9,100", "10"), (7, 1): ("", ""), (3, 2): ("", "6")}


def test_ownership_counts_each_league_once(spark, scratch):
    golden.write_landing(spark, scratch)
    pages = [(900, 77, 1, golden.T0, golden.league_body()), (901, 77, 1, golden.T0, golden.league_body()), (902, 5, 1, golden.T0, golden.league_body(golden.MANAGERS[:1]))]
    land(spark, scratch, "league_pages", pages)
    got = {(r.league_id, r.gw, r.el_id): tuple(r)[3:] for r in jobs.league_player_ownership(spark, scratch).collect()}
    # Player 14 has no fixture in gameweek 1, 13 none in gameweek 2.
    assert got[77, 1, 10] == ("Silva", 3, 3, 2, 1, 1.0)
    assert got[77, 1, 12] == ("Okoro", 3, 2, 1, 1, 1.0)
    assert got[5, 2, 11] == ("Silva", 1, 1, 1, 1, 2.0)
    assert {k for k in got if k[0] == 5} == {(5, 1, 10), (5, 1, 11), (5, 1, 12), (5, 2, 10), (5, 2, 11), (5, 2, 14)}
    assert (77, 1, 14) not in got and got[77, 2, 14] == ("Novak", 3, 2, 2, 1, 1.0)


def stored(spark, store):
    tables = TableStore(spark, store)
    return {name: sorted(map(str, tables.read(name).collect())) for name in (*jobs.DIMENSIONS, *jobs.FACTS)}


def test_update_rewrites_only_what_changed(spark, scratch):
    landing, store, fresh = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/fresh"
    golden.write_landing(spark, landing)
    pages = golden.landed_rows()["entry_pages"]
    land(spark, landing, "entry_pages", [p for p in pages if p[1] != 3])
    jobs.load_dimensions(spark, landing, store)
    jobs.backfill_season(spark, landing, store)
    # Manager 3 lands late, and manager 1 turns out to have had another captain in gameweek 2.
    late = [p for p in pages if p[1] == 3]
    late.append((999, 1, 2, golden.T0 + dt.timedelta(days=90), 200, golden.entry_body([(11, 1), (14, 2), (10, 0)], 4, None)))
    land(spark, landing, "entry_pages", late, "append")
    got = {(r.table_name, r.gw): (r.rows_added, r.rows_removed) for r in jobs.update_season(spark, landing, store).collect()}
    assert got == {
        ("picks", 1): (2, 0), ("picks", 2): (5, 2),
        **{(name, gw): (1, 0) for name in ("entry_history", "transfer_history") for gw in (1, 2)},
    }
    jobs.load_dimensions(spark, landing, fresh)
    jobs.backfill_season(spark, landing, fresh)
    assert stored(spark, store) == stored(spark, fresh)
    assert jobs.update_season(spark, landing, store).count() == 0
    assert stored(spark, store) == stored(spark, fresh)


def test_update_keeps_gameweeks_that_are_now_rejected(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    golden.write_landing(spark, landing)
    jobs.load_dimensions(spark, landing, store)
    jobs.backfill_season(spark, landing, store)
    before = stored(spark, store)
    # A postponed match moves into gameweek 2, in which a squad page now also lists a player twice in gameweek 1.
    moved = [(2 if e is None else e, h, a) for e, h, a in golden.FIXTURES]
    land(spark, landing, "fixture_feeds", [(2, golden.T0 + dt.timedelta(days=1), golden.fixture_body(moved))], "append")
    twice = golden.entry_body([(10, 2), (10, 1), (12, 0)], 12, None)
    land(spark, landing, "entry_pages", [(998, 1, 1, golden.T0 + dt.timedelta(days=91), 200, twice)], "append")
    got = {(r.table_name, r.gw): (r.rows_added, r.rows_removed) for r in jobs.update_season(spark, landing, store).collect()}
    assert got == {("entry_history", 1): (1, 1), ("transfer_history", 1): (1, 1)}
    after = stored(spark, store)
    assert after["attributes"] == before["attributes"] and after["picks"] == before["picks"] and after["fixtures"] != before["fixtures"]
    keys = {name: spark.read.parquet(f"{store}/rejected_keys/{name}").collect() for name in ("attributes", "picks")}
    assert {r.gw for r in keys["attributes"]} == {2} and [tuple(r) for r in keys["picks"]] == [(1, 1, 10, 2)]


def test_backfill_counts_only_its_own_gameweeks(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    golden.write_landing(spark, landing)
    everything = {(r.table_name, r.gw): r.row_count for r in jobs.backfill_season(spark, landing, store).collect()}
    assert everything["picks", 1] == 8 and everything["picks", 2] == 9
    rows = golden.landed_rows()
    for name in ("entry_pages", "bootstrap_snapshots"):
        of_second = [r for r in rows[name] if (r[2] if name == "entry_pages" else r[1]) == 2]
        land(spark, landing, name, of_second)
    again = {(r.table_name, r.gw): r.row_count for r in jobs.backfill_season(spark, landing, store).collect()}
    assert again == {k: n for k, n in everything.items() if k[1] == 2}


def test_reports_come_from_the_store_alone(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    golden.write_landing(spark, landing)
    counts = {r.report: r.row_count for r in jobs.publish_season_reports(spark, landing, store, value_gw=2).collect()}
    assert len(counts) == 13
    expected = {name: getattr(jobs, name)(spark, landing) for name in counts if name != "season_standings"}
    expected["season_standings"] = jobs.season_standings(spark, landing, value_gw=2)
    for name, table in expected.items():
        report = spark.read.parquet(f"{store}/reports/{name}")
        assert report.columns == table.columns
        assert sorted(map(str, report.collect())) == sorted(map(str, table.collect())) and report.count() == counts[name] > 0, name
    assert TableStore(spark, store).read("stat").count() == counts["standings_all_gameweeks"]
    # Pages that land later change nothing until the next load.
    land(spark, landing, "entry_pages", golden.landed_rows()["entry_pages"][:1])
    assert {r.report: r.row_count for r in jobs.publish_reports(spark, store, 2).collect()} == counts
    assert TableStore(spark, store).read("stat").count() == counts["standings_all_gameweeks"]
    csv = spark.read.option("sep", ";").option("header", True).csv(f"{store}/data_csv")
    assert csv.count() == counts["export_picks"]


def test_stored_season_parses_no_payload(spark, scratch):
    golden.write_landing(spark, f"{scratch}/landing")
    store = TableStore(spark, f"{scratch}/store")
    jobs.load_dimensions(spark, f"{scratch}/landing", store.root)
    jobs.backfill_season(spark, f"{scratch}/landing", store.root)
    league = StoredLeague(store)
    pages = league.entry_history.join(league.managers.withColumnRenamed("id", "ent_id"), "ent_id")
    text = pages._jdf.queryExecution().toString()
    assert f"{store.root}/entry_history" in text and "/landing/" not in text and "from_json" not in text


def test_stored_tables_are_listed_whole(spark, scratch):
    golden.write_landing(spark, scratch)
    rows = jobs.scan_stored_tables(spark, scratch, f"{scratch}/store").collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.key, r.label, json.loads(r.row)))
    assert {name: len(found) for name, found in by_table.items()} == {
        "managers": 4, "teams": 5, "fixtures": 5, "positions": 3, "players": 5, "attributes": 8, "picks": 17
    }
    assert ("1", "Ann Lee", {"id": 1, "club": "Reds", "name": "Ann Lee"}) in by_table["managers"]
    assert ("13", "Müller", {"id": 13, "web_name": "Müller", "team": 4, "element_type": 3}) in by_table["players"]
    assert [found for key, _, found in by_table["picks"] if (found["gw"], found["ent_id"], found["el_id"]) == (1, 2, 12)] == [
        {"ent_id": 2, "el_id": 12, "mult": 3, "points": 6, "gw": 1}
    ]


def test_enriched_picks_are_read_through_their_view(spark, scratch):
    golden.write_landing(spark, scratch)
    jobs.player_info(spark, scratch)
    question = "SELECT name, sum(mult * points) AS points FROM player_info WHERE gw = 1 GROUP BY name"
    assert {r.name: r.points for r in spark.sql(question).collect()} == {"Ann Lee": 18, "Bo Kim": 16, "Cy Roy": 10}
    land(spark, scratch, "entry_pages", [r for r in golden.landed_rows()["entry_pages"] if r[1] == 2])
    jobs.player_info(spark, scratch)
    assert {r.name: r.points for r in spark.sql(question).collect()} == {"Bo Kim": 16}


@pytest.fixture(scope="module")
def forecasts(spark):
    return {(r.gw, r.id): r for r in jobs.forecast_player_points(spark, data_dir("sf0.001")).collect()}


def test_forecasts_tell_something(forecasts):
    actual = [r.actual for r in forecasts.values()]
    mean = sum(actual) / len(actual)
    missed = sum((r.actual - r.predicted) ** 2 for r in forecasts.values())
    assert len(forecasts) > 10_000 and missed <= 0.96 * sum((y - mean) ** 2 for y in actual)


def test_forecasts_do_not_know_the_future(spark, forecasts, scratch):
    """Downloads after a deadline are altered, which changes no forecast made before it."""
    source, cut = data_dir("sf0.001"), dt.datetime(2026, 12, 1)
    later = F.col("fetched_at") >= F.lit(cut)
    for name, field in (("bootstrap_snapshots", r'"(event_points|now_cost)": ?\d+'), ("fixture_feeds", r'"(team_h_difficulty|team_a_difficulty)": ?\d+')):
        table = sources.read_landed(spark, source, name)
        changed = F.regexp_replace("body", field, '"$1": 7')
        table.withColumn("body", F.when(later, changed).otherwise(F.col("body"))).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("entry_pages", "league_pages"):
        sources.read_landed(spark, source, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    again = {(r.gw, r.id): r for r in jobs.forecast_player_points(spark, scratch).collect()}
    early = [k for k in again if k[0] <= 13]  # the deadline of gameweek 13 is in November
    assert len(early) > 5000 and all(abs(again[k].predicted - forecasts[k].predicted) < 1e-9 for k in early)
    assert any(abs(again[k].predicted - forecasts[k].predicted) > 1e-6 for k in again if k[0] > 20)
