"""Runnable jobs: each reads a folder of landed tables and returns a DataFrame.

Every job takes ``(spark, landing)`` where ``landing`` holds
``entry_pages.parquet``, ``league_pages.parquet``,
``bootstrap_snapshots.parquet`` and ``fixture_feeds.parquet``. Jobs that
store tables or write exports take ``store`` (a folder); when it is omitted a
fresh folder under ``spark.checkpoint.dir`` is used. Jobs that write return
the stored result read back. Gameweek parameters default to ``GAMEWEEK``;
pass the gameweek you want.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import schemas, sources
from minileague.operators.changes import changed_rows
from minileague.operators.fixtures import fixture_counts_by_team as _fixture_counts
from minileague.operators.fixtures import fixture_sides as _fixture_sides
from minileague.operators.ranking import table_order
from minileague.operators.validation import KeyViolationError, drop_gameweeks, rejected_gameweeks
from minileague.plans import activity, forecast, lineups, prices, races, reports, squads, standings, worklist
from minileague.plans.league import League
from minileague.plans.stored import StoredLeague
from minileague.runtime import materialize, new_store_root
from minileague.sinks import TableStore, append_csv, write_csv
from minileague.sources.bodies import parsed_body
from minileague.streaming import (
    stream_build_attributes,
    stream_load_managers,
    stream_load_picks,
    stream_standings_all_gameweeks,
)


# Default gameweek for the one-gameweek reports and the squad-value gameweek.
GAMEWEEK = 20
# The season's last gameweek, for reports on a whole season.
LAST_GAMEWEEK = 38

DIMENSIONS = ("managers", "teams", "positions", "players", "fixtures")
# Fact tables, in the order in which they are written.
FACTS = ("attributes", "picks", "entry_history", "transfer_history")

log = logging.getLogger("minileague")


def _league(spark: SparkSession, landing: str, gw: int | None = None) -> League:
    """The landed season; with ``gw`` only that gameweek's squad pages are read."""
    return League.from_folder(spark, landing, None if gw is None else [gw])


def _store(spark: SparkSession, store: str | None) -> TableStore:
    return TableStore(spark, store or new_store_root(spark))


def _report_rejections(store: TableStore, label: str, violations: DataFrame) -> None:
    """Store all repeated keys that reject gameweeks, and log their number and place."""
    n, path = store.keep_rejected_keys(violations, label)
    if n:
        log.warning("%s: gameweeks rejected for %s repeated keys, listed in %s", label, n, path)


def _quarantine_game_documents(league: League, s: TableStore) -> None:
    """Keep unparsable master documents and fixture lists aside for inspection."""
    boot = league.bootstrap_snapshots.select("*", parsed_body(schemas.BOOTSTRAP_BODY).alias("doc"))
    feeds = league.fixture_feeds.select("*", parsed_body(schemas.FIXTURE_BODY).alias("doc"))
    bad_boot = boot.where("doc is null").dropDuplicates(["snapshot_id"])
    bad_feeds = feeds.where("doc is null")
    s.replace_table(bad_boot, "bootstrap_quarantine")
    s.replace_table(bad_feeds, "fixture_feed_quarantine")


# ---- dimensions ----------------------------------------------------------


def load_managers(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Managers from every member page; a stored manager keeps its club and name.

    Unparsable member pages are written to ``league_page_quarantine``.
    """
    league = _league(spark, landing)
    s = _store(spark, store)
    s.replace_table(sources.quarantine_league_pages(league.league_pages), "league_page_quarantine")
    s.insert_if_absent(league.managers, "managers")
    return s.read("managers")


def load_teams(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Teams (id, name) of the master documents; the first name seen is kept."""
    s = _store(spark, store)
    s.insert_if_absent(_league(spark, landing).teams, "teams")
    return s.read("teams")


def load_positions(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Positions (id, name) of the master documents; the first name seen is kept."""
    s = _store(spark, store)
    s.insert_if_absent(_league(spark, landing).positions, "positions")
    return s.read("positions")


def load_players(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Replace the players table with the latest master document's player list."""
    s = _store(spark, store)
    s.replace_table(_league(spark, landing).players, "players")
    return s.read("players")


def load_fixtures(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Replace the fixtures table with the latest fixture list, postponed matches kept."""
    s = _store(spark, store)
    s.replace_table(_league(spark, landing).fixtures, "fixtures")
    return s.read("fixtures")


def _together(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write_dimensions(league: League, s: TableStore) -> None:
    """Bring the dimension tables up to date; stored managers, teams and positions keep their names."""
    s.create_tables(DIMENSIONS)
    s.replace_table(sources.quarantine_league_pages(league.league_pages), "league_page_quarantine")
    _quarantine_game_documents(league, s)
    s.insert_if_absent(league.managers, "managers")
    s.insert_if_absent(league.teams, "teams")
    s.insert_if_absent(league.positions, "positions")
    s.replace_table(league.players, "players")
    s.replace_table(league.fixtures, "fixtures")


def load_dimensions(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Load managers, teams and positions (insert if absent), players and fixtures (replace).

    Returns one row per table with the number of rows it holds afterwards.
    """
    s = _store(spark, store)
    _write_dimensions(_league(spark, landing), s)
    return _together([s.row_counts(name) for name in DIMENSIONS])


def scan_stored_tables(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Listings of the stored dimension and fact tables after a full load.

    One row per stored row: the table name, its first two columns as text
    (the listing view) and the whole row as JSON (the dump view).
    """
    s = _store(spark, store)
    load_dimensions(spark, landing, s.root)
    backfill_season(spark, landing, s.root)
    parts = []
    for name in ["managers", "teams", "fixtures", "positions", "players", "attributes", "picks"]:
        t = s.read(name)
        first, second = ("id", "name") if name == "managers" else t.columns[:2]
        parts.append(
            t.select(
                F.lit(name).alias("table_name"),
                F.col(first).cast("string").alias("key"),
                F.col(second).cast("string").alias("label"),
                F.to_json(F.struct(*t.columns)).alias("row"),
            )
        )
    return _together(parts)


# ---- game tables ---------------------------------------------------------


def read_player_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Per gameweek, the stats of that gameweek's latest master download."""
    return _league(spark, landing).player_stats


def fixture_sides(spark: SparkSession, landing: str) -> DataFrame:
    """Every fixture of the current list from both sides: (gw, team, against)."""
    return _fixture_sides(_league(spark, landing).fixtures)


def fixture_counts_by_team(spark: SparkSession, landing: str) -> DataFrame:
    """Fixtures per team and gameweek: 0 marks a blank, 2+ a double gameweek."""
    league = _league(spark, landing)
    return _fixture_counts(league.fixtures, league.teams)


def attribute_key_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Player-gameweek keys with two or more attribute rows (double fixtures)."""
    return _league(spark, landing).attribute_violations


def build_attributes(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Per-player gameweek snapshots of every landed gameweek, stored by gameweek.

    Double-fixture gameweeks are left out (see ``attribute_key_violations``).
    """
    league = _league(spark, landing)
    s = _store(spark, store)
    _report_rejections(s, "attributes", league.attribute_violations)
    s.replace_gameweeks(league.attributes, "attributes", validated=True)
    return s.read("attributes")


# ---- squad pages -----------------------------------------------------------


def select_entry_fetches(spark: SparkSession, landing: str) -> DataFrame:
    """The squad page fetch that counts for each manager and gameweek."""
    return sources.select_entry_fetches(sources.read_landed(spark, landing, "entry_pages"))


def read_raw_picks(spark: SparkSession, landing: str) -> DataFrame:
    """Each chosen squad page flattened to one row per picked player."""
    return _league(spark, landing).raw_picks


def quarantine_entry_pages(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Every unusable squad page fetch with its reason, written to ``entry_page_quarantine``."""
    s = _store(spark, store)
    s.replace_table(
        sources.quarantine_entry_pages(sources.read_landed(spark, landing, "entry_pages")),
        "entry_page_quarantine",
    )
    return s.read("entry_page_quarantine")


def quarantine_league_pages(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Every unparsable member page fetch, written to ``league_page_quarantine``."""
    s = _store(spark, store)
    s.replace_table(
        sources.quarantine_league_pages(sources.read_landed(spark, landing, "league_pages")),
        "league_page_quarantine",
    )
    return s.read("league_page_quarantine")


def missing_entry_fetches(spark: SparkSession, landing: str) -> DataFrame:
    """Registered manager gameweeks that still lack a usable squad page."""
    return worklist.missing_entry_fetches(_league(spark, landing))


def pick_key_violations(spark: SparkSession, landing: str) -> DataFrame:
    """Manager-gameweek-player keys that occur twice among scored picks."""
    return _league(spark, landing).pick_violations


def load_transfers(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Players brought in and let go per manager and gameweek, stored by gameweek."""
    s = _store(spark, store)
    s.replace_gameweeks(squads.squad_transfers(_league(spark, landing)), "transfers", validated=True)
    return s.read("transfers")


def _write_facts(league: League, s: TableStore, gameweeks=None) -> None:
    """Write the four gameweek fact tables; rejected gameweeks are simply absent.

    Histories hold one row for each counting page, so their keys can't repeat.
    """
    s.replace_gameweeks(league.attributes, "attributes", gameweeks, validated=True)
    s.replace_gameweeks(league.picks, "picks", gameweeks, validated=True)
    s.replace_gameweeks(league.entry_history, "entry_history", gameweeks, validated=True)
    s.replace_gameweeks(league.transfer_history, "transfer_history", gameweeks, validated=True)


def load_picks(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Scored picks of registered managers, every gameweek, stored by gameweek.

    Also writes entry_history and transfer_history. A gameweek repeating a
    pick key is left out (see ``pick_key_violations``).
    """
    league = _league(spark, landing)
    s = _store(spark, store)
    _report_rejections(s, "picks", league.pick_violations)
    s.replace_gameweeks(league.picks, "picks", validated=True)
    s.replace_gameweeks(league.entry_history, "entry_history")
    s.replace_gameweeks(league.transfer_history, "transfer_history")
    return s.read("picks")


def load_entry_history(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Transfer penalty and chip per registered manager and gameweek, stored by gameweek."""
    s = _store(spark, store)
    s.replace_gameweeks(_league(spark, landing).entry_history, "entry_history")
    return s.read("entry_history")


def load_transfer_history(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Transfer penalty per registered manager and gameweek (``id`` is the manager)."""
    s = _store(spark, store)
    s.replace_gameweeks(_league(spark, landing).transfer_history, "transfer_history")
    return s.read("transfer_history")


def backfill_season(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Load attributes, picks, entry and transfer history of every landed gameweek.

    Rejected gameweeks are skipped and logged with their offending keys; returns
    rows written per table and gameweek.
    """
    league = _league(spark, landing)
    s = _store(spark, store)
    _report_rejections(s, "attributes", league.attribute_violations)
    _report_rejections(s, "picks", league.pick_violations)
    s.create_tables(FACTS)
    _write_facts(league, s)
    # Gameweeks that were stored before and are not in this load don't count.
    written = {name: getattr(league, name).select("gw").distinct() for name in FACTS}
    return _together([s.row_counts(name, by_gameweek=True).join(F.broadcast(gws), "gw", "left_semi") for name, gws in written.items()]).select(
        "table_name", "gw", "row_count"
    )


def update_season(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Bring a stored season up to date with all that has landed, rewriting only gameweeks that changed.

    Returns ``table_name, gw, rows_added, rows_removed`` for these; a row with
    a changed value counts in both. A gameweek that is rejected keeps its
    stored rows: attributes and picks if players would have two fixtures, picks
    alone if a pick repeats. Its offending keys are stored and logged. A second
    run changes nothing and returns no rows.
    """
    league = _league(spark, landing)
    s = _store(spark, store)
    _write_dimensions(league, s)
    _report_rejections(s, "attributes", league.attribute_violations)
    _report_rejections(s, "picks", league.pick_violations)
    s.create_tables(FACTS)
    double = rejected_gameweeks(league.attribute_violations)
    rejected = {"attributes": double, "picks": double.union(rejected_gameweeks(league.pick_violations)).distinct()}

    def changes(name: str) -> DataFrame:
        before = s.read(name)
        if name in rejected:
            before = drop_gameweeks(before, rejected[name])
        return changed_rows(before, getattr(league, name)).select(F.lit(name).alias("table_name"), "gw", "rows_added", "rows_removed")

    changed = materialize(_together([changes(name) for name in FACTS]))
    gameweeks = changed.select("table_name", "gw").collect()  # at most one row for each table and gameweek
    for name in FACTS:
        if own := [row.gw for row in gameweeks if row.table_name == name]:
            s.replace_gameweeks(getattr(league, name).where(F.col("gw").isin(own)), name, own, validated=True)
    return changed


def reload_gameweek(
    spark: SparkSession, landing: str, store: str | None = None, gw: int = GAMEWEEK
) -> DataFrame:
    """Rebuild one gameweek of the four fact tables in place; other gameweeks stay.

    Validation comes first: a rejected gameweek raises and nothing is
    written. A gameweek that now has no rows is emptied. Rerunning gives the
    same tables.
    """
    league = _league(spark, landing, gw)
    s = _store(spark, store)
    for label, violations in (
        ("attributes", league.attribute_violations),
        ("picks", league.pick_violations),
    ):
        n, path = s.keep_rejected_keys(violations.where(F.col("gw") == gw), label)
        if n:
            raise KeyViolationError(f"gameweek {gw} rejected ({label}): {n} repeated keys, listed in {path}")
    one = F.col("gw") == F.lit(int(gw))
    s.replace_gameweeks(league.attributes.where(one), "attributes", [gw])
    s.replace_gameweeks(league.picks.where(one), "picks", [gw])
    s.replace_gameweeks(league.entry_history.where(one), "entry_history", [gw])
    s.replace_gameweeks(league.transfer_history.where(one), "transfer_history", [gw])
    return s.read("picks").where(one)


# ---- enriched picks ----------------------------------------------------------


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the session view ``name``, replacing an earlier one."""
    df.createOrReplaceTempView(name)
    return df


def player_info(spark: SparkSession, landing: str) -> DataFrame:
    """The enriched pick table behind every report, also published as view ``player_info``."""
    return define_view(_league(spark, landing).player_info, "player_info")


def labelled_picks(spark: SparkSession, landing: str) -> DataFrame:
    """Enriched picks with team, opponent and position names and multiplied points."""
    return _league(spark, landing).labelled_picks


def export_picks(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Every starter pick of the season, labelled; written as ``data_csv`` under the store."""
    s = _store(spark, store)
    rows = reports.starter_export(_league(spark, landing))
    write_csv(rows, f"{s.root}/data_csv")
    return rows


def export_captains(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Every captain pick of the season, labelled; written as ``captains_csv`` under the store."""
    s = _store(spark, store)
    rows = reports.captain_export(_league(spark, landing))
    write_csv(rows, f"{s.root}/captains_csv")
    return rows


# ---- captain summaries ---------------------------------------------------------


def captain_summary(spark: SparkSession, landing: str, gw: int = GAMEWEEK) -> DataFrame:
    """Each manager's captain, chip and (negative) transfer penalty in one gameweek."""
    return reports.captain_summary(_league(spark, landing, gw), gw)


def captain_summary_all_gameweeks(spark: SparkSession, landing: str) -> DataFrame:
    """Captain, chip and signed penalty of every manager in every gameweek."""
    return reports.captain_summary(_league(spark, landing), None)


# ---- activity ------------------------------------------------------------------


def transfer_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Transfers made and points paid for them per manager and gameweek."""
    return activity.transfer_activity(_league(spark, landing))


def chip_usage(spark: SparkSession, landing: str) -> DataFrame:
    """Chips played, with the points they added."""
    return activity.chip_usage(_league(spark, landing))


def automatic_sub_points(spark: SparkSession, landing: str) -> DataFrame:
    """Points gained by automatic substitutions per manager and gameweek."""
    return activity.automatic_sub_points(_league(spark, landing))


def reset_standings_history(spark: SparkSession, store: str) -> DataFrame:
    """Empty the stored standings history; returns the rows removed per gameweek."""
    s = TableStore(spark, store)
    removed = materialize(s.read("stat").groupBy("gw").agg(F.count(F.lit(1)).alias("removed")))
    s.reset_table("stat")
    return removed


def league_player_ownership(spark: SparkSession, landing: str) -> DataFrame:
    """How many managers of each league own, start and captain each player, per gameweek."""
    return squads.player_ownership(_league(spark, landing))


def forecast_player_points(spark: SparkSession, landing: str) -> DataFrame:
    """Each player's points, forecast at every deadline from what was known then, beside the actual ones."""
    return forecast.forecast_player_points(_league(spark, landing))


def best_lineup(spark: SparkSession, landing: str) -> DataFrame:
    """The best legal eleven of each squad, and the points its manager left on the bench."""
    return lineups.best_lineups(_league(spark, landing))


def reconcile_load(spark: SparkSession, landing: str) -> DataFrame:
    """Per gameweek, how many picks of the counting squad pages were loaded, and why others were not."""
    return lineups.pick_outcomes(_league(spark, landing))


def player_price_history(spark: SparkSession, landing: str) -> DataFrame:
    """Every price a player has had, from when to when, and for which deadlines."""
    return prices.price_history(_league(spark, landing))


def rank_runs(spark: SparkSession, landing: str) -> DataFrame:
    """How long each manager led each of their leagues, and their longest unbroken climb."""
    return races.rank_runs(_league(spark, landing))


def points_percentiles(spark: SparkSession, landing: str) -> DataFrame:
    """Season points that it takes to stand at given percentiles of each league, after every round."""
    return races.points_percentiles(_league(spark, landing))


# ---- breakdowns ----------------------------------------------------------------


def mean_by_player(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten player names by mean multiplied points per starter pick."""
    return reports.mean_points(_league(spark, landing), "web_name")


def mean_by_position(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten positions by mean multiplied points per starter pick."""
    return reports.mean_points(_league(spark, landing), "element_type")


def mean_by_team(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten player teams by mean multiplied points per starter pick."""
    return reports.mean_points(_league(spark, landing), "team")


def mean_by_opponent(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten opponents by mean multiplied points per starter pick."""
    return reports.mean_points(_league(spark, landing), "against")


def count_by_player(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten player names by starter picks over the season."""
    return reports.pick_counts(_league(spark, landing), "web_name")


def count_by_position(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten positions by starter picks over the season."""
    return reports.pick_counts(_league(spark, landing), "element_type")


def count_by_team(spark: SparkSession, landing: str) -> DataFrame:
    """Starter picks per player team over the season, all teams."""
    return reports.pick_counts(_league(spark, landing), "team", k=None)


def count_by_opponent(spark: SparkSession, landing: str) -> DataFrame:
    """Starter picks per opponent over the season, all opponents."""
    return reports.pick_counts(_league(spark, landing), "against", k=None)


def count_by_player_gw(spark: SparkSession, landing: str, gw: int = GAMEWEEK) -> DataFrame:
    """Top ten player names by starter picks in one gameweek."""
    return reports.pick_counts(_league(spark, landing, gw), "web_name", gw)


def count_by_position_gw(spark: SparkSession, landing: str, gw: int = GAMEWEEK) -> DataFrame:
    """Top ten positions by starter picks in one gameweek."""
    return reports.pick_counts(_league(spark, landing, gw), "element_type", gw)


def count_by_team_gw(spark: SparkSession, landing: str, gw: int = GAMEWEEK) -> DataFrame:
    """Starter picks per player team in one gameweek, all teams."""
    return reports.pick_counts(_league(spark, landing, gw), "team", gw, k=None)


def count_by_opponent_gw(spark: SparkSession, landing: str, gw: int = GAMEWEEK) -> DataFrame:
    """Starter picks per opponent in one gameweek, all opponents."""
    return reports.pick_counts(_league(spark, landing, gw), "against", gw, k=None)


def count_by_player_all_gameweeks(spark: SparkSession, landing: str) -> DataFrame:
    """Top ten player names by starter picks in each gameweek, whole season."""
    return reports.pick_counts_by_gameweek(_league(spark, landing), "web_name")


# ---- standings ------------------------------------------------------------------


def gameweek_standings(
    spark: SparkSession, landing: str, store: str | None = None, gw: int = GAMEWEEK
) -> DataFrame:
    """One gameweek's league table, stored as that gameweek of ``stat`` and appended to ``stat_gw_csv``."""
    s = _store(spark, store)
    table = standings.gameweek_standings(_league(spark, landing, gw), gw)
    s.replace_gameweeks(table, "stat", [gw], validated=True)
    stored = s.read("stat").where(F.col("gw") == gw).orderBy(*table_order())
    append_csv(stored, f"{s.root}/stat_gw_csv")
    return stored


def season_standings(
    spark: SparkSession, landing: str, store: str | None = None, value_gw: int = GAMEWEEK
) -> DataFrame:
    """The season league table, squad value at ``value_gw``; exported to ``stat_season_csv``."""
    s = _store(spark, store)
    table = standings.season_standings(_league(spark, landing), value_gw)
    write_csv(table, f"{s.root}/stat_season_csv")
    return table


def standings_all_gameweeks(spark: SparkSession, landing: str, store: str | None = None) -> DataFrame:
    """Every gameweek's league table, stored as the ``stat`` history by gameweek."""
    s = _store(spark, store)
    table = standings.standings_all_gameweeks(_league(spark, landing))
    s.replace_gameweeks(table, "stat", validated=True)
    return s.read("stat").orderBy("gw", *table_order())


def manager_gameweek_history(spark: SparkSession, landing: str) -> DataFrame:
    """Per manager and gameweek: net points, season total so far and overall rank."""
    return standings.manager_gameweek_history(_league(spark, landing))


def season_to_date_standings(spark: SparkSession, landing: str) -> DataFrame:
    """The season table as it stood after each gameweek."""
    return standings.season_to_date_standings(_league(spark, landing))


def season_standings_by_league(
    spark: SparkSession, landing: str, value_gw: int = GAMEWEEK
) -> DataFrame:
    """The season table inside every landed league."""
    return standings.season_standings_by_league(_league(spark, landing), value_gw)


def gameweek_standings_by_league(
    spark: SparkSession, landing: str, gw: int = GAMEWEEK
) -> DataFrame:
    """One gameweek's table inside every landed league."""
    return standings.gameweek_standings_by_league(_league(spark, landing, gw), gw)


# ---- published reports -----------------------------------------------------------


def publish_reports(spark: SparkSession, store: str, value_gw: int = LAST_GAMEWEEK) -> DataFrame:
    """Write every report of a stored season under ``reports``, and return the number of rows of each.

    Reads stored tables alone. The gameweek tables also become the ``stat``
    history; the season table and both exports are written as CSV as well. A
    rerun replaces all of it.
    """
    s = TableStore(spark, store)
    league = StoredLeague(s)
    tables = {
        "captain_summary_all_gameweeks": reports.captain_summary(league, None),
        "mean_by_player": reports.mean_points(league, "web_name"),
        "mean_by_position": reports.mean_points(league, "element_type"),
        "mean_by_team": reports.mean_points(league, "team"),
        "mean_by_opponent": reports.mean_points(league, "against"),
        "count_by_player": reports.pick_counts(league, "web_name"),
        "count_by_position": reports.pick_counts(league, "element_type"),
        "count_by_team": reports.pick_counts(league, "team", k=None),
        "count_by_opponent": reports.pick_counts(league, "against", k=None),
        "standings_all_gameweeks": standings.standings_all_gameweeks(league),
        "season_standings": standings.season_standings(league, value_gw),
        "export_picks": reports.starter_export(league),
        "export_captains": reports.captain_export(league),
    }
    written = {name: s.write_report(table, name) for name, table in tables.items()}
    s.replace_gameweeks(written["standings_all_gameweeks"], "stat", validated=True)
    write_csv(written["season_standings"].orderBy(*table_order()), f"{s.root}/stat_season_csv")
    write_csv(written["export_picks"], f"{s.root}/data_csv")
    write_csv(written["export_captains"], f"{s.root}/captains_csv")
    return _together([table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count") for name, table in written.items()])


def publish_season_reports(spark: SparkSession, landing: str, store: str | None = None, value_gw: int = LAST_GAMEWEEK) -> DataFrame:
    """Load the landed season into the store, then publish every report from there."""
    s = _store(spark, store)
    load_dimensions(spark, landing, s.root)
    backfill_season(spark, landing, s.root)
    return publish_reports(spark, s.root, value_gw)


__all__ = [
    "attribute_key_violations",
    "backfill_season",
    "build_attributes",
    "captain_summary",
    "captain_summary_all_gameweeks",
    "count_by_opponent",
    "count_by_opponent_gw",
    "count_by_player",
    "count_by_player_all_gameweeks",
    "count_by_player_gw",
    "count_by_position",
    "count_by_position_gw",
    "count_by_team",
    "count_by_team_gw",
    "define_view",
    "export_captains",
    "export_picks",
    "fixture_counts_by_team",
    "fixture_sides",
    "forecast_player_points",
    "gameweek_standings",
    "gameweek_standings_by_league",
    "labelled_picks",
    "league_player_ownership",
    "load_dimensions",
    "load_entry_history",
    "load_fixtures",
    "load_managers",
    "load_picks",
    "load_players",
    "load_positions",
    "load_teams",
    "load_transfer_history",
    "load_transfers",
    "manager_gameweek_history",
    "mean_by_opponent",
    "mean_by_player",
    "mean_by_position",
    "mean_by_team",
    "missing_entry_fetches",
    "pick_key_violations",
    "player_info",
    "publish_reports",
    "publish_season_reports",
    "quarantine_entry_pages",
    "quarantine_league_pages",
    "read_player_stats",
    "read_raw_picks",
    "reload_gameweek",
    "scan_stored_tables",
    "season_standings",
    "season_standings_by_league",
    "season_to_date_standings",
    "select_entry_fetches",
    "standings_all_gameweeks",
    "stream_build_attributes",
    "stream_load_managers",
    "stream_load_picks",
    "stream_standings_all_gameweeks",
    "update_season",
]
