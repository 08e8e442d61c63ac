"""Payload and table schemas.

Payload schemas declare only the fields the pipeline reads; unknown fields
are ignored by ``from_json``. The three player metrics are read as text so
that both ``4.2`` and ``"4.2"`` parse (they are turned into doubles later).
Each payload schema carries a ``_corrupt`` column that Spark fills with the
raw text when a body is not valid JSON for the schema.
"""

from pyspark.sql import types as T

CORRUPT = "_corrupt"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Squad page of one manager for one gameweek.
PICK = _struct(("element", T.LongType()), ("position", T.IntegerType()), ("multiplier", T.IntegerType()))
SUBSTITUTION = _struct(("element_in", T.LongType()), ("element_out", T.LongType()))
ENTRY_BODY = _struct(
    ("active_chip", T.StringType()),
    ("entry_history", _struct(("event_transfers", T.IntegerType()), ("event_transfers_cost", T.IntegerType()))),
    ("picks", T.ArrayType(PICK)),
    ("automatic_subs", T.ArrayType(SUBSTITUTION)),
    (CORRUPT, T.StringType()),
)

# One page of a league's member list.
LEAGUE_MEMBER = _struct(
    ("entry", T.LongType()),
    ("entry_name", T.StringType()),
    ("player_first_name", T.StringType()),
    ("player_last_name", T.StringType()),
)
LEAGUE_BODY = _struct(
    ("new_entries", _struct(("results", T.ArrayType(LEAGUE_MEMBER)))),
    (CORRUPT, T.StringType()),
)

# The game's master document.
BOOTSTRAP_TEAM = _struct(("id", T.IntegerType()), ("name", T.StringType()))
BOOTSTRAP_POSITION = _struct(("id", T.IntegerType()), ("singular_name", T.StringType()))
BOOTSTRAP_ELEMENT = _struct(
    ("id", T.LongType()),
    ("web_name", T.StringType()),
    ("team", T.IntegerType()),
    ("element_type", T.IntegerType()),
    ("event_points", T.IntegerType()),
    ("ict_index", T.StringType()),
    ("form", T.StringType()),
    ("now_cost", T.IntegerType()),
    ("ep_next", T.StringType()),
)
BOOTSTRAP_EVENT = _struct(("id", T.IntegerType()), ("deadline_time", T.StringType()))
BOOTSTRAP_BODY = _struct(
    ("events", T.ArrayType(BOOTSTRAP_EVENT)),
    ("teams", T.ArrayType(BOOTSTRAP_TEAM)),
    ("element_types", T.ArrayType(BOOTSTRAP_POSITION)),
    ("elements", T.ArrayType(BOOTSTRAP_ELEMENT)),
    (CORRUPT, T.StringType()),
)

# Full-season fixture list: a top-level JSON array.
FIXTURE = _struct(
    ("event", T.IntegerType()),
    ("team_h", T.IntegerType()),
    ("team_a", T.IntegerType()),
    ("team_h_difficulty", T.IntegerType()),
    ("team_a_difficulty", T.IntegerType()),
)
FIXTURE_BODY = T.ArrayType(FIXTURE)

# Landed tables: one fetched response per row.
ENTRY_PAGES = _struct(
    ("fetch_id", T.LongType()),
    ("ent_id", T.LongType()),
    ("gw", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
)
LEAGUE_PAGES = _struct(
    ("page_fetch_id", T.LongType()),
    ("league_id", T.LongType()),
    ("page", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)
BOOTSTRAP_SNAPSHOTS = _struct(
    ("snapshot_id", T.LongType()),
    ("gw", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)
FIXTURE_FEEDS = _struct(
    ("feed_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
)
LANDED = {
    "entry_pages": ENTRY_PAGES,
    "league_pages": LEAGUE_PAGES,
    "bootstrap_snapshots": BOOTSTRAP_SNAPSHOTS,
    "fixture_feeds": FIXTURE_FEEDS,
}

# Stored tables.
MANAGERS = _struct(("id", T.LongType()), ("club", T.StringType()), ("name", T.StringType()))
TEAMS = _struct(("id", T.IntegerType()), ("name", T.StringType()))
POSITIONS = _struct(("id", T.IntegerType()), ("name", T.StringType()))
PLAYERS = _struct(
    ("id", T.LongType()),
    ("web_name", T.StringType()),
    ("team", T.IntegerType()),
    ("element_type", T.IntegerType()),
)
FIXTURES = FIXTURE
PLAYER_STATS = _struct(
    ("gw", T.IntegerType()),
    ("id", T.LongType()),
    ("event_points", T.IntegerType()),
    ("ict_index", T.DoubleType()),
    ("form", T.DoubleType()),
    ("now_cost", T.IntegerType()),
    ("ep_next", T.DoubleType()),
)
ATTRIBUTES = _struct(
    ("gw", T.IntegerType()),
    ("id", T.LongType()),
    ("event_points", T.IntegerType()),
    ("ict", T.DoubleType()),
    ("form", T.DoubleType()),
    ("value", T.DecimalType(6, 1)),
    ("xPTS", T.DoubleType()),
    ("against", T.IntegerType()),
)
RAW_PICKS = _struct(
    ("gw", T.IntegerType()),
    ("ent_id", T.LongType()),
    ("element", T.LongType()),
    ("multiplier", T.IntegerType()),
)
PICKS = _struct(
    ("gw", T.IntegerType()),
    ("ent_id", T.LongType()),
    ("el_id", T.LongType()),
    ("mult", T.IntegerType()),
    ("points", T.IntegerType()),
)
ENTRY_HISTORY = _struct(
    ("gw", T.IntegerType()),
    ("ent_id", T.LongType()),
    ("cost", T.IntegerType()),
    ("active_chip", T.StringType()),
)
TRANSFER_HISTORY = _struct(("gw", T.IntegerType()), ("id", T.LongType()), ("cost", T.IntegerType()))
TRANSFERS = _struct(
    ("gw", T.IntegerType()),
    ("id", T.LongType()),
    ("transfers_in", T.StringType()),
    ("transfers_out", T.StringType()),
)
STAT = _struct(
    ("name", T.StringType()),
    ("club", T.StringType()),
    ("gw", T.IntegerType()),
    ("total", T.LongType()),
    ("next", T.LongType()),
    ("leader", T.LongType()),
    ("transfers", T.LongType()),
    ("captain", T.LongType()),
    ("bench", T.LongType()),
    ("value", T.DoubleType()),
)

ENTRY_PAGE_QUARANTINE = _struct(
    ("fetch_id", T.LongType()),
    ("ent_id", T.LongType()),
    ("gw", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("reason", T.StringType()),
)
LEAGUE_PAGE_QUARANTINE = _struct(
    ("page_fetch_id", T.LongType()),
    ("league_id", T.LongType()),
    ("page", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
)

# Primary keys of the stored tables; facts are partitioned by gw.
KEYS = {
    "managers": ["id"],
    "teams": ["id"],
    "positions": ["id"],
    "players": ["id"],
    "fixtures": [],
    "attributes": ["gw", "id"],
    "picks": ["gw", "ent_id", "el_id"],
    "entry_history": ["gw", "ent_id"],
    "transfer_history": ["gw", "id"],
    "transfers": ["gw", "id"],
    "stat": ["gw", "name", "club"],
    "entry_page_quarantine": ["fetch_id"],
    "league_page_quarantine": ["page_fetch_id"],
    "landed_bootstrap_snapshots": ["snapshot_id"],
    "landed_fixture_feeds": ["feed_id"],
    "bootstrap_quarantine": ["snapshot_id"],
    "fixture_feed_quarantine": ["feed_id"],
}
TABLES = {
    "managers": MANAGERS,
    "teams": TEAMS,
    "positions": POSITIONS,
    "players": PLAYERS,
    "fixtures": FIXTURES,
    "attributes": ATTRIBUTES,
    "picks": PICKS,
    "entry_history": ENTRY_HISTORY,
    "transfer_history": TRANSFER_HISTORY,
    "transfers": TRANSFERS,
    "stat": STAT,
    "entry_page_quarantine": ENTRY_PAGE_QUARANTINE,
    "league_page_quarantine": LEAGUE_PAGE_QUARANTINE,
    "landed_bootstrap_snapshots": BOOTSTRAP_SNAPSHOTS,
    "landed_fixture_feeds": FIXTURE_FEEDS,
    "bootstrap_quarantine": BOOTSTRAP_SNAPSHOTS,
    "fixture_feed_quarantine": FIXTURE_FEEDS,
}
GAMEWEEK_TABLES = ("attributes", "picks", "entry_history", "transfer_history", "transfers", "stat")
