"""The season as a store holds it, for reports that read no payload."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minileague.plans.league import League
from minileague.runtime import materialize
from minileague.sinks import TableStore


class StoredLeague(League):
    """A ``League`` whose tables come from a store that was loaded before.

    Everything derived from them works as on landed payloads. What lands after
    the load changes nothing here.
    """

    def __init__(self, store: TableStore) -> None:
        super().__init__(None, None, None, None)
        self.store = store

    @cached_property
    def managers(self) -> DataFrame:
        return self.store.read("managers")

    @cached_property
    def teams(self) -> DataFrame:
        return self.store.read("teams")

    @cached_property
    def positions(self) -> DataFrame:
        return self.store.read("positions")

    @cached_property
    def players(self) -> DataFrame:
        return self.store.read("players")

    @cached_property
    def fixtures(self) -> DataFrame:
        return self.store.read("fixtures")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.store.read("attributes")

    @cached_property
    def entry_history(self) -> DataFrame:
        return self.store.read("entry_history")

    @cached_property
    def registered_pages(self) -> DataFrame:
        """Chip and penalty of each manager and gameweek, with the manager's name and club."""
        managers = self.managers.select(F.col("id").alias("ent_id"), "name", "club")
        return materialize(self.entry_history.join(managers, "ent_id"))

    @cached_property
    def scored_picks(self) -> DataFrame:
        """Stored picks with their manager, chip and penalty, and the player's price and opponent.

        All reports start here, so the join is computed once.
        """
        known = F.broadcast(self.attributes.select("gw", F.col("id").alias("el_id"), "value", "against"))
        return materialize(self.store.read("picks").join(known, ["gw", "el_id"]).join(self.registered_pages, ["ent_id", "gw"]))

    @cached_property
    def manager_gameweeks(self) -> DataFrame:
        """Both league tables start here."""
        return materialize(super().manager_gameweeks)

    @cached_property
    def starter_totals(self) -> DataFrame:
        return materialize(super().starter_totals)
