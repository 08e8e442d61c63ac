"""One landed season and every table derived from it, as lazy DataFrames.

``League`` bundles the four landed payload tables and exposes the stored
tables of the pipeline as properties: managers, teams, positions, players,
fixtures, attributes, picks, entry and transfer history, and the enriched
pick table behind every report. Each property is built once per object.

Data flow and partitioning::

    entry_pages ─ parse ─ max_by per (ent_id, gw) ──┐   (map-side combined)
    league_pages ─ parse ─ min_by per id ── managers ┴─ join on ent_id
        └─ explode picks ─ ⋈ broadcast attributes ─ key check ─ ⋈ broadcast players

The join with managers is the only shuffle of manager-level rows. Everything
after it keeps the ``ent_id`` partitioning: the key check groups by
(gw, ent_id, el_id) and per-manager sums group by (ent_id, gw), both of
which the existing partitioning already satisfies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minileague import sources
from minileague.functions import starters, weighted_points
from minileague.operators.enrich import attribute_rows, with_labels, with_opponent, with_stats
from minileague.runtime import materialize
from minileague.operators.validation import drop_gameweeks, key_violations, rejected_gameweeks


class League:
    """A season of landed payloads and its derived tables."""

    def __init__(
        self,
        entry_pages: DataFrame | None,
        league_pages: DataFrame | None,
        bootstrap_snapshots: DataFrame | None,
        fixture_feeds: DataFrame | None,
        gameweeks: list[int] | None = None,
    ) -> None:
        """``gameweeks`` scopes squad pages and player stats to those rounds.

        The filter is applied to the landed squad pages, so it reaches the
        Parquet scan (and prunes gameweek folders when the landing is
        partitioned that way); dimensions and the latest player list are
        always built from every download.
        """
        self.gameweeks = None if gameweeks is None else sorted({int(g) for g in gameweeks})
        if entry_pages is not None and self.gameweeks is not None:
            entry_pages = entry_pages.where(F.col("gw").isin(self.gameweeks))
        self.entry_pages = entry_pages
        self.league_pages = league_pages
        self.bootstrap_snapshots = bootstrap_snapshots
        self.fixture_feeds = fixture_feeds

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, gameweeks: list[int] | None = None
    ) -> "League":
        """Read the four landed tables from ``folder/<name>.parquet``."""
        return cls(
            sources.read_landed(spark, folder, "entry_pages"),
            sources.read_landed(spark, folder, "league_pages"),
            sources.read_landed(spark, folder, "bootstrap_snapshots"),
            sources.read_landed(spark, folder, "fixture_feeds"),
            gameweeks,
        )

    # ---- dimensions -----------------------------------------------------

    @cached_property
    def managers(self) -> DataFrame:
        return sources.read_managers(self.league_pages)

    @cached_property
    def memberships(self) -> DataFrame:
        return sources.league_memberships(self.league_pages)

    @cached_property
    def bootstrap_docs(self) -> DataFrame:
        """Valid master documents, parsed once (the table is game-sized)."""
        return materialize(sources.parse_bootstrap(self.bootstrap_snapshots))

    @cached_property
    def teams(self) -> DataFrame:
        return sources.read_teams(self.bootstrap_docs)

    @cached_property
    def positions(self) -> DataFrame:
        return sources.read_positions(self.bootstrap_docs)

    @cached_property
    def players(self) -> DataFrame:
        return sources.read_players(self.bootstrap_docs)

    @cached_property
    def fixtures(self) -> DataFrame:
        return sources.read_fixtures(self.fixture_feeds)

    @cached_property
    def player_stats(self) -> DataFrame:
        stats = sources.read_player_stats(self.bootstrap_docs)
        if self.gameweeks is not None:
            stats = stats.where(F.col("gw").isin(self.gameweeks))
        return stats

    # ---- attributes -----------------------------------------------------

    @cached_property
    def attribute_candidates(self) -> DataFrame:
        """Attribute rows before the double-fixture check (one per player and fixture)."""
        joined = with_opponent(with_stats(self.players, self.player_stats), self.fixtures)
        return materialize(attribute_rows(joined))

    @cached_property
    def attribute_violations(self) -> DataFrame:
        """(gw, id) keys with two or more candidate rows: double-fixture gameweeks."""
        return key_violations(self.attribute_candidates, ["gw", "id"])

    @cached_property
    def attributes(self) -> DataFrame:
        """Per-player gameweek snapshot; double-fixture gameweeks have no rows."""
        rejected = rejected_gameweeks(self.attribute_violations)
        return drop_gameweeks(self.attribute_candidates, rejected)

    # ---- squad pages ----------------------------------------------------

    @cached_property
    def chosen_pages(self) -> DataFrame:
        return sources.chosen_pages(self.entry_pages)

    @cached_property
    def registered_pages(self) -> DataFrame:
        """Chosen pages of managers listed on some league page, with name and club.

        Every pick-level table and the key check start here, so the rows are
        computed once and written to the shared checkpoint folder. Nothing is
        cached under the path of a landed table: the next job reads what has
        landed by then.
        """
        managers = self.managers.select(
            F.col("id").alias("ent_id"), "name", "club"
        )
        return materialize(self.chosen_pages.join(managers, "ent_id", "inner"))

    @cached_property
    def raw_picks(self) -> DataFrame:
        return sources.read_raw_picks(self.chosen_pages)

    @cached_property
    def entry_history(self) -> DataFrame:
        return sources.read_entry_history(self.registered_pages)

    @cached_property
    def transfer_history(self) -> DataFrame:
        return self.entry_history.select("gw", F.col("ent_id").alias("id"), "cost")

    @cached_property
    def pick_candidates(self) -> DataFrame:
        """Picks of registered managers scored with their player's gameweek attributes."""
        return pick_candidates(self.registered_pages, self.attributes)

    @cached_property
    def pick_violations(self) -> DataFrame:
        """(gw, ent_id, el_id) keys that occur more than once among scored picks.

        A manager has one page for each gameweek and a player one attribute
        row, so only pages that name a player twice can repeat a key.
        """
        players = F.col("picks.element")
        suspects = self.registered_pages.where(F.size(F.array_distinct(players)) < F.size(players))
        return materialize(key_violations(pick_candidates(suspects, self.attributes), ["gw", "ent_id", "el_id"]))

    @cached_property
    def scored_picks(self) -> DataFrame:
        """Scored picks with gameweeks that repeat a key removed (internal, wide)."""
        return drop_gameweeks(self.pick_candidates, rejected_gameweeks(self.pick_violations))

    @cached_property
    def picks(self) -> DataFrame:
        """The stored picks table: (gw, ent_id, el_id, mult, points)."""
        return self.scored_picks.select("gw", "ent_id", "el_id", "mult", "points")

    # ---- enriched picks -------------------------------------------------

    @cached_property
    def enriched_picks(self) -> DataFrame:
        """Scored picks joined to the current players; internal columns kept."""
        players = F.broadcast(self.players)
        return self.scored_picks.join(
            players.withColumnRenamed("id", "el_id"), "el_id", "inner"
        )

    @cached_property
    def player_info(self) -> DataFrame:
        return self.enriched_picks.select(
            "ent_id", "gw", "name", "club", "mult", "points", "value", "against",
            "web_name", "team", "element_type",
        )

    @cached_property
    def labelled_picks(self) -> DataFrame:
        labelled = with_labels(self.player_info, self.teams, self.positions)
        return labelled.select(
            "ent_id", "gw", "name", "club", "mult", "points", "value", "against",
            "web_name", "team", "element_type", weighted_points().alias("mult_points"),
        )

    @cached_property
    def starter_totals(self) -> DataFrame:
        """Starter picks added up by gameweek, player name, position, team and opponent.

        Every breakdown starts here; the rows follow the game's players, not its managers.
        """
        starting = self.labelled_picks.where(starters())
        return starting.groupBy("gw", "web_name", "element_type", "team", "against").agg(
            F.count(F.lit(1)).alias("picks"),
            F.count("mult_points").alias("scored"),
            F.sum("mult_points").alias("mult_points"),
        )

    # ---- per manager and gameweek ---------------------------------------

    @cached_property
    def manager_gameweeks(self) -> DataFrame:
        return manager_gameweeks(self.enriched_picks, self.registered_pages)


def pick_candidates(registered_pages: DataFrame, attributes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode chosen pages of registered managers and score each pick.

    Each pick joins its player's attribute row of the same gameweek (inner:
    unknown players and players without a fixture drop out). The manager's
    name, club, chip and penalty come along from the page, value and
    opponent from the attribute row; ``keep`` names extra page columns.
    """
    picks = registered_pages.select(
        "gw", "ent_id", "name", "club", "active_chip", "cost", *keep, F.inline("picks")
    )
    attrs = F.broadcast(
        attributes.select(
            "gw", F.col("id").alias("element"), F.col("event_points").alias("points"), "value", "against"
        )
    )
    return picks.join(attrs, ["gw", "element"], "inner").select(
        "gw",
        "ent_id",
        F.col("element").alias("el_id"),
        F.col("multiplier").alias("mult"),
        "points",
        "name",
        "club",
        "active_chip",
        "cost",
        "value",
        "against",
        *keep,
    )


def manager_gameweeks(enriched_picks: DataFrame, registered_pages: DataFrame) -> DataFrame:
    """Per (ent_id, gw): name, club and the five standings measures.

    ``starter``, ``captain``, ``bench`` and ``value`` sum the manager's picks
    of that gameweek and ``transfers`` the page's penalty; each is null when
    it has no rows. Both inputs keep the ``ent_id`` partitioning of the
    managers join, so the grouping needs no further shuffle.
    """
    mult_points = weighted_points()
    pick_rows = enriched_picks.select(
        "ent_id", "gw", "name", "club",
        F.when(F.col("mult") > 0, mult_points).alias("starter"),
        F.when(F.col("mult") >= 2, mult_points).alias("captain"),
        F.when(F.col("mult") == 0, F.col("points")).alias("bench"),
        F.col("value"),
        F.lit(None).cast("int").alias("transfers"),
    )
    transfer_rows = registered_pages.select(
        "ent_id", "gw", "name", "club",
        F.lit(None).cast("int").alias("starter"),
        F.lit(None).cast("int").alias("captain"),
        F.lit(None).cast("int").alias("bench"),
        F.lit(None).cast("decimal(6,1)").alias("value"),
        F.col("cost").alias("transfers"),
    )
    return (
        pick_rows.unionByName(transfer_rows)
        .groupBy("ent_id", "gw", "name", "club")
        .agg(
            F.sum("starter").alias("starter"),
            F.sum("captain").alias("captain"),
            F.sum("bench").alias("bench"),
            F.sum("value").alias("value"),
            F.sum("transfers").alias("transfers"),
        )
    )


__all__ = ["League", "manager_gameweeks", "pick_candidates"]
