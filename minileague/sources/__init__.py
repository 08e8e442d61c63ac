"""Readers for landed crawler payloads: one HTTP response body per row."""

from minileague.sources.bootstrap import (
    parse_bootstrap,
    read_player_stats,
    read_players,
    read_positions,
    read_teams,
)
from minileague.sources.entry_pages import (
    chosen_pages,
    parse_entry_pages,
    quarantine_entry_pages,
    read_entry_history,
    read_raw_picks,
    select_entry_fetches,
)
from minileague.sources.fixture_feeds import read_fixtures
from minileague.sources.landed import read_landed, stream_landed
from minileague.sources.league_pages import (
    league_memberships,
    parse_league_pages,
    quarantine_league_pages,
    read_managers,
)

__all__ = [
    "chosen_pages",
    "league_memberships",
    "parse_bootstrap",
    "parse_entry_pages",
    "parse_league_pages",
    "quarantine_entry_pages",
    "quarantine_league_pages",
    "read_entry_history",
    "read_fixtures",
    "read_landed",
    "read_managers",
    "read_player_stats",
    "read_players",
    "read_positions",
    "read_raw_picks",
    "read_teams",
    "select_entry_fetches",
    "stream_landed",
]
