"""Reference SQL (DuckDB dialect) for the jobs in ``minileague.jobs``.

Each constant computes, over views named ``entry_pages``, ``league_pages``,
``bootstrap_snapshots`` and ``fixture_feeds``, the rows one job returns. It
is written in the plain form - window ranking over whole tables, separate
sums aligned by outer joins, one JSON parse per use - so that it checks the
distributed rewrites in the library independently. Tests run both and
compare the rows.
"""

from minileague.jobs import GAMEWEEK

_GW = int(GAMEWEEK)

# Shared definitions of the stored tables, as CTE bodies.
BASE_CTES = f"""
ep AS (
  SELECT fetch_id, ent_id, gw, fetched_at, status, body,
         coalesce(status = 200 AND CASE WHEN json_valid(body)
                  THEN json_type(body) = 'OBJECT' AND json_type(body, '$.picks') = 'ARRAY' END, false) AS usable
  FROM entry_pages),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ent_id, gw ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM ep WHERE usable) WHERE rn = 1),
lp AS (
  SELECT page_fetch_id, league_id, page, fetched_at, body,
         coalesce(CASE WHEN json_valid(body)
                  THEN json_type(body) = 'OBJECT' AND json_type(body, '$.new_entries.results') = 'ARRAY' END, false) AS ok
  FROM league_pages),
appearances AS (
  SELECT league_id, page_fetch_id, fetched_at, pos, m.entry AS id, m.entry_name AS club,
         concat_ws(' ', m.player_first_name, m.player_last_name) AS name
  FROM (
    SELECT league_id, page_fetch_id, fetched_at,
           unnest(arr) AS m, generate_subscripts(arr, 1) AS pos
    FROM (SELECT *, from_json(json_extract(body, '$.new_entries.results'),
                 '[{{"entry":"BIGINT","entry_name":"VARCHAR","player_first_name":"VARCHAR","player_last_name":"VARCHAR"}}]') AS arr
          FROM lp WHERE ok))
  WHERE m.entry IS NOT NULL),
managers AS (
  SELECT id, club, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, page_fetch_id, pos) AS rn FROM appearances)
  WHERE rn = 1),
memberships AS (SELECT DISTINCT league_id, id AS ent_id FROM appearances),
bs AS (SELECT * FROM bootstrap_snapshots WHERE json_valid(body)),
team_rows AS (
  SELECT fetched_at, snapshot_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
  FROM (SELECT *, from_json(json_extract(body, '$.teams'), '[{{"id":"INTEGER","name":"VARCHAR"}}]') AS arr FROM bs)),
teams AS (
  SELECT e.id AS id, e.name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY e.id ORDER BY fetched_at, snapshot_id, pos) AS rn
    FROM team_rows WHERE e.id IS NOT NULL) WHERE rn = 1),
position_rows AS (
  SELECT fetched_at, snapshot_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
  FROM (SELECT *, from_json(json_extract(body, '$.element_types'), '[{{"id":"INTEGER","singular_name":"VARCHAR"}}]') AS arr FROM bs)),
positions AS (
  SELECT e.id AS id, e.singular_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY e.id ORDER BY fetched_at, snapshot_id, pos) AS rn
    FROM position_rows WHERE e.id IS NOT NULL) WHERE rn = 1),
latest_bs AS (SELECT * FROM bs ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
players AS (
  SELECT unnest(from_json(json_extract(body, '$.elements'),
         '[{{"id":"BIGINT","web_name":"VARCHAR","team":"INTEGER","element_type":"INTEGER"}}]'), recursive := true)
  FROM latest_bs),
gw_bs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gw ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM bs)
  WHERE rn = 1),
raw_stats AS (
  SELECT gw, unnest(from_json(json_extract(body, '$.elements'),
         '[{{"id":"BIGINT","event_points":"INTEGER","ict_index":"VARCHAR","form":"VARCHAR","now_cost":"INTEGER","ep_next":"VARCHAR"}}]'),
         recursive := true)
  FROM gw_bs),
player_stats AS (
  SELECT gw, id, event_points,
         CASE WHEN regexp_matches(ict_index, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN TRY_CAST(trim(ict_index) AS DOUBLE) END AS ict_index,
         CASE WHEN regexp_matches(form, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN TRY_CAST(trim(form) AS DOUBLE) END AS form,
         now_cost,
         CASE WHEN regexp_matches(ep_next, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN TRY_CAST(trim(ep_next) AS DOUBLE) END AS ep_next
  FROM raw_stats),
ff AS (
  SELECT * FROM fixture_feeds
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
  ORDER BY fetched_at DESC, feed_id DESC LIMIT 1),
fixtures AS (
  SELECT unnest(from_json(body,
         '[{{"event":"INTEGER","team_h":"INTEGER","team_a":"INTEGER","team_h_difficulty":"INTEGER","team_a_difficulty":"INTEGER"}}]'),
         recursive := true)
  FROM ff),
sides AS (
  SELECT event AS gw, team_h AS team, team_a AS against FROM fixtures
  UNION ALL
  SELECT event AS gw, team_a AS team, team_h AS against FROM fixtures),
attribute_candidates AS (
  SELECT s.gw, s.id, coalesce(s.event_points, 0) AS event_points, coalesce(s.ict_index, 0) AS ict,
         coalesce(s.form, 0) AS form,
         CAST(CAST(coalesce(s.now_cost, 0) AS DECIMAL(18, 1)) / 10 AS DECIMAL(6, 1)) AS value,
         coalesce(s.ep_next, 0) AS xPTS, f.against
  FROM player_stats s
  JOIN players p ON p.id = s.id
  JOIN sides f ON f.gw = s.gw AND f.team = p.team),
attribute_violations AS (
  SELECT gw, id, count(*) AS n_rows FROM attribute_candidates GROUP BY gw, id HAVING count(*) > 1),
attributes AS (
  SELECT * FROM attribute_candidates WHERE gw NOT IN (SELECT gw FROM attribute_violations)),
raw_picks AS (
  SELECT gw, ent_id, unnest(from_json(json_extract(body, '$.picks'),
         '[{{"element":"BIGINT","multiplier":"INTEGER"}}]'), recursive := true)
  FROM chosen),
pick_candidates AS (
  SELECT r.gw, r.ent_id, r.element AS el_id, r.multiplier AS mult, a.event_points AS points
  FROM raw_picks r
  JOIN managers m ON m.id = r.ent_id
  JOIN attributes a ON a.gw = r.gw AND a.id = r.element),
pick_violations AS (
  SELECT gw, ent_id, el_id, count(*) AS n_rows FROM pick_candidates
  GROUP BY gw, ent_id, el_id HAVING count(*) > 1),
picks AS (
  SELECT * FROM pick_candidates WHERE gw NOT IN (SELECT gw FROM pick_violations)),
entry_history AS (
  SELECT gw, ent_id, CAST(json_extract_string(body, '$.entry_history.event_transfers_cost') AS INTEGER) AS cost,
         json_extract_string(body, '$.active_chip') AS active_chip
  FROM chosen WHERE ent_id IN (SELECT id FROM managers)),
transfer_history AS (SELECT gw, ent_id AS id, cost FROM entry_history),
player_info AS (
  SELECT p.ent_id, p.gw, m.name, m.club, p.mult, p.points, a.value, a.against, l.web_name, l.team, l.element_type
  FROM picks p
  JOIN managers m ON m.id = p.ent_id
  JOIN attributes a ON a.gw = p.gw AND a.id = p.el_id
  JOIN players l ON l.id = p.el_id),
labelled_picks AS (
  SELECT i.ent_id, i.gw, i.name, i.club, i.mult, i.points, i.value, o.name AS against, i.web_name,
         t.name AS team, ps.name AS element_type, i.mult * i.points AS mult_points
  FROM player_info i
  LEFT JOIN teams t ON t.id = i.team
  LEFT JOIN teams o ON o.id = i.against
  LEFT JOIN positions ps ON ps.id = i.element_type)
"""


def _with(body: str, extra: str = "") -> str:
    ctes = BASE_CTES + ("," + extra if extra else "")
    return f"WITH {ctes}\n{body}"


# ---- one-to-one table definitions -------------------------------------------

LOAD_MANAGERS_SQL = _with("SELECT id, club, name FROM managers")
LOAD_TEAMS_SQL = _with("SELECT id, name FROM teams")
LOAD_POSITIONS_SQL = _with("SELECT id, name FROM positions")
LOAD_PLAYERS_SQL = _with("SELECT id, web_name, team, element_type FROM players")
LOAD_FIXTURES_SQL = _with(
    "SELECT event, team_h, team_a, team_h_difficulty, team_a_difficulty FROM fixtures"
)
READ_PLAYER_STATS_SQL = _with(
    "SELECT gw, id, event_points, ict_index, form, now_cost, ep_next FROM player_stats"
)
BUILD_ATTRIBUTES_SQL = _with(
    "SELECT gw, id, event_points, ict, form, value, xPTS, against FROM attributes"
)
ATTRIBUTE_KEY_VIOLATIONS_SQL = _with("SELECT gw, id, n_rows FROM attribute_violations")
FIXTURE_SIDES_SQL = _with("SELECT gw, team, against FROM sides")
FIXTURE_COUNTS_BY_TEAM_SQL = _with(
    """
SELECT g.gw, t.id AS team,
       (SELECT count(*) FROM fixtures f WHERE f.event = g.gw AND (f.team_h = t.id OR f.team_a = t.id)) AS fixtures
FROM (SELECT DISTINCT event AS gw FROM fixtures WHERE event IS NOT NULL) g, teams t
"""
)
SELECT_ENTRY_FETCHES_SQL = _with("SELECT ent_id, gw, fetch_id, fetched_at FROM chosen")
READ_RAW_PICKS_SQL = _with("SELECT gw, ent_id, element, multiplier FROM raw_picks")
LOAD_PICKS_SQL = _with("SELECT gw, ent_id, el_id, mult, points FROM picks")
LOAD_ENTRY_HISTORY_SQL = _with("SELECT gw, ent_id, cost, active_chip FROM entry_history")
LOAD_TRANSFER_HISTORY_SQL = _with("SELECT gw, id, cost FROM transfer_history")
PICK_KEY_VIOLATIONS_SQL = _with("SELECT gw, ent_id, el_id, n_rows FROM pick_violations")
PLAYER_INFO_SQL = _with("SELECT * FROM player_info")
LABELLED_PICKS_SQL = _with("SELECT * FROM labelled_picks")
EXPORT_PICKS_SQL = _with("SELECT * FROM labelled_picks WHERE mult > 0")
EXPORT_CAPTAINS_SQL = _with("SELECT * FROM labelled_picks WHERE mult >= 2")
RELOAD_GAMEWEEK_SQL = _with(f"SELECT gw, ent_id, el_id, mult, points FROM picks WHERE gw = {_GW}")

QUARANTINE_ENTRY_PAGES_SQL = _with(
    """
SELECT DISTINCT fetch_id, ent_id, gw, fetched_at, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'unparsable' END AS reason
FROM ep WHERE NOT usable
"""
)
QUARANTINE_LEAGUE_PAGES_SQL = _with(
    "SELECT DISTINCT page_fetch_id, league_id, page, fetched_at FROM lp WHERE NOT ok"
)
MISSING_ENTRY_FETCHES_SQL = _with(
    """
SELECT w.ent_id, CAST(w.gw AS INTEGER) AS gw
FROM (
  SELECT m.id AS ent_id, unnest(generate_series(coalesce(f.first_gw, 1), l.last_gw)) AS gw
  FROM managers m
  LEFT JOIN (SELECT ent_id, min(gw) AS first_gw FROM chosen GROUP BY ent_id) f ON f.ent_id = m.id,
  (SELECT max(gw) AS last_gw FROM bootstrap_snapshots) l
) w
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.ent_id = w.ent_id AND c.gw = w.gw)
"""
)

LOAD_DIMENSIONS_SQL = _with(
    """
SELECT 'managers' AS table_name, count(*) AS row_count FROM managers
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'fixtures', count(*) FROM fixtures
"""
)
BACKFILL_SEASON_SQL = _with(
    """
SELECT 'attributes' AS table_name, gw, count(*) AS row_count FROM attributes GROUP BY gw
UNION ALL SELECT 'picks', gw, count(*) FROM picks GROUP BY gw
UNION ALL SELECT 'entry_history', gw, count(*) FROM entry_history GROUP BY gw
UNION ALL SELECT 'transfer_history', gw, count(*) FROM transfer_history GROUP BY gw
"""
)

# ---- captain summaries ----------------------------------------------------------

CAPTAIN_SUMMARY_SQL = _with(
    f"""
SELECT i.ent_id, i.name, i.web_name AS captain, e.active_chip, -e.cost AS transfer_cost
FROM player_info i JOIN entry_history e ON e.gw = i.gw AND e.ent_id = i.ent_id
WHERE i.gw = {_GW} AND i.mult >= 2
"""
)
CAPTAIN_SUMMARY_ALL_GAMEWEEKS_SQL = _with(
    """
SELECT i.gw, i.ent_id, i.name, i.web_name AS captain, e.active_chip, -e.cost AS transfer_cost
FROM player_info i JOIN entry_history e ON e.gw = i.gw AND e.ent_id = i.ent_id
WHERE i.mult >= 2
"""
)

# ---- breakdowns -------------------------------------------------------------------


def _mean_sql(dim: str) -> str:
    return _with(
        f"""
SELECT {dim}, CAST(sum(mult_points) AS DOUBLE) / count(mult_points) AS mean_points
FROM labelled_picks WHERE mult > 0 AND {dim} IS NOT NULL
GROUP BY {dim} ORDER BY mean_points DESC, {dim} LIMIT 10
"""
    )


def _count_sql(dim: str, gw: int | None, limit: bool) -> str:
    where = f" AND gw = {gw}" if gw is not None else ""
    cut = " LIMIT 10" if limit else ""
    return _with(
        f"""
SELECT {dim}, count(*) AS picks
FROM labelled_picks WHERE mult > 0 AND {dim} IS NOT NULL{where}
GROUP BY {dim} ORDER BY picks DESC, {dim}{cut}
"""
    )


MEAN_BY_PLAYER_SQL = _mean_sql("web_name")
MEAN_BY_POSITION_SQL = _mean_sql("element_type")
MEAN_BY_TEAM_SQL = _mean_sql("team")
MEAN_BY_OPPONENT_SQL = _mean_sql("against")
COUNT_BY_PLAYER_SQL = _count_sql("web_name", None, True)
COUNT_BY_POSITION_SQL = _count_sql("element_type", None, True)
COUNT_BY_TEAM_SQL = _count_sql("team", None, False)
COUNT_BY_OPPONENT_SQL = _count_sql("against", None, False)
COUNT_BY_PLAYER_GW_SQL = _count_sql("web_name", _GW, True)
COUNT_BY_POSITION_GW_SQL = _count_sql("element_type", _GW, True)
COUNT_BY_TEAM_GW_SQL = _count_sql("team", _GW, False)
COUNT_BY_OPPONENT_GW_SQL = _count_sql("against", _GW, False)
COUNT_BY_PLAYER_ALL_GAMEWEEKS_SQL = _with(
    """
SELECT gw, web_name, picks FROM (
  SELECT gw, web_name, count(*) AS picks,
         row_number() OVER (PARTITION BY gw ORDER BY count(*) DESC, web_name) AS rk
  FROM labelled_picks WHERE mult > 0 AND web_name IS NOT NULL
  GROUP BY gw, web_name)
WHERE rk <= 10
"""
)

# ---- standings ----------------------------------------------------------------------


def _table_sql(key: str = "", where: str = "true", value_when: str = "true", tables: str = "", first: str = "", third: str = "") -> str:
    """A league table for each ``key``: picks and penalties as one list of entries, summed by kind.

    ``tables`` joins each entry to the tables that it counts in.
    """
    by = f"{key}, " if key else ""
    partition = f"PARTITION BY {key}" if key else ""
    return _with(
        f"""
SELECT {first}name, club, {third}total, CAST(coalesce(abs(lag(total) OVER place - total), 0) AS BIGINT) AS next,
       CAST(max(total) OVER ({partition}) - total AS BIGINT) AS leader, transfers, captain, bench, value
FROM (
  SELECT {by}name, club,
         CAST(sum(mult * points) FILTER (mult > 0) - sum(cost) AS BIGINT) AS total, CAST(sum(cost) AS BIGINT) AS transfers,
         CAST(sum(mult * points) FILTER (mult > 1) AS BIGINT) AS captain, CAST(sum(points) FILTER (mult = 0) AS BIGINT) AS bench,
         CAST(sum(value) FILTER ({value_when}) AS DOUBLE) AS value
  FROM entries {tables}
  WHERE name IS NOT NULL AND club IS NOT NULL AND {where}
  GROUP BY ALL)
WINDOW place AS ({partition} ORDER BY total DESC NULLS LAST, name, club)
""",
        """
entries AS (
  SELECT ent_id, gw, name, club, mult, points, value, NULL AS cost FROM player_info
  UNION ALL
  SELECT id, gw, name, club, NULL, NULL, NULL, cost FROM transfer_history JOIN managers USING (id))""",
    )


_GW_OUT = f"CAST({_GW} AS INTEGER) AS gw, "
GAMEWEEK_STANDINGS_SQL = _table_sql(where=f"gw = {_GW}", third=_GW_OUT)
SEASON_STANDINGS_SQL = _table_sql(value_when=f"gw = {_GW}")
STANDINGS_ALL_GAMEWEEKS_SQL = _table_sql("gw", third="gw, ")
SEASON_STANDINGS_BY_LEAGUE_SQL = _table_sql("league_id", value_when=f"gw = {_GW}", tables="JOIN memberships USING (ent_id)", first="league_id, ")
GAMEWEEK_STANDINGS_BY_LEAGUE_SQL = _table_sql("league_id", f"gw = {_GW}", tables="JOIN memberships USING (ent_id)", first="league_id, ", third=_GW_OUT)
SEASON_TO_DATE_STANDINGS_SQL = _table_sql("upto", value_when="gw = upto", tables="JOIN (SELECT DISTINCT gw AS upto FROM entries) ON gw <= upto", first="upto, ")

MANAGER_GAMEWEEK_HISTORY_SQL = _with(
    """
SELECT ent_id, gw, name, club, points, season_total,
       CASE WHEN season_total IS NOT NULL
            THEN rank() OVER (PARTITION BY gw ORDER BY season_total DESC NULLS LAST) END AS overall_rank
FROM (
  SELECT k.ent_id, k.gw, k.name, k.club,
         CAST(s.v - t.v AS BIGINT) AS points,
         CAST(sum(s.v) OVER w - sum(t.v) OVER w AS BIGINT) AS season_total
  FROM (SELECT DISTINCT ent_id, gw, name, club FROM player_info
        UNION SELECT e.ent_id, e.gw, m.name, m.club FROM entry_history e JOIN managers m ON m.id = e.ent_id) k
  LEFT JOIN (SELECT ent_id, gw, sum(mult * points) AS v FROM player_info WHERE mult > 0 GROUP BY ALL) s
         ON s.ent_id = k.ent_id AND s.gw = k.gw
  LEFT JOIN (SELECT ent_id, gw, sum(cost) AS v FROM entry_history GROUP BY ALL) t
         ON t.ent_id = k.ent_id AND t.gw = k.gw
  WINDOW w AS (PARTITION BY k.ent_id ORDER BY k.gw ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""
)

# ---- streams: once every row has landed they equal the batch tables ----------------

STREAM_LOAD_MANAGERS_SQL = LOAD_MANAGERS_SQL
STREAM_LOAD_PICKS_SQL = LOAD_PICKS_SQL
STREAM_BUILD_ATTRIBUTES_SQL = BUILD_ATTRIBUTES_SQL
STREAM_STANDINGS_ALL_GAMEWEEKS_SQL = STANDINGS_ALL_GAMEWEEKS_SQL

# ---- squads side by side ------------------------------------------------------

# For each entry, the latest earlier one without a free hit, if no gameweek between is missing.
LOAD_TRANSFERS_SQL = _with(
    """
SELECT e.gw, e.ent_id AS id,
       coalesce((SELECT string_agg(element, ',' ORDER BY element) FROM squads s WHERE s.gw = e.gw AND s.ent_id = e.ent_id
                 AND element NOT IN (SELECT element FROM squads o WHERE o.gw = b.gw AND o.ent_id = e.ent_id)), '') AS transfers_in,
       coalesce((SELECT string_agg(element, ',' ORDER BY element) FROM squads s WHERE s.gw = b.gw AND s.ent_id = e.ent_id
                 AND element NOT IN (SELECT element FROM squads o WHERE o.gw = e.gw AND o.ent_id = e.ent_id)), '') AS transfers_out
FROM entry_history e
JOIN entry_history b ON b.ent_id = e.ent_id AND b.gw < e.gw AND coalesce(b.active_chip, '') <> 'freehit'
WHERE (SELECT count(*) FROM entry_history f WHERE f.ent_id = e.ent_id AND f.gw > b.gw AND f.gw < e.gw AND f.active_chip = 'freehit')
      = e.gw - b.gw - 1
""",
    "squads AS (SELECT DISTINCT gw, ent_id, element FROM raw_picks WHERE element IS NOT NULL)",
)
LEAGUE_PLAYER_OWNERSHIP_SQL = _with(
    """
SELECT league_id, gw, el_id, any_value(l.web_name) AS web_name, any_value(managers) AS managers, count(*) AS owners,
       count(*) FILTER (mult > 0) AS starters, count(*) FILTER (mult >= 2) AS captains,
       sum(mult) / any_value(managers) AS effective_ownership
FROM picks p
JOIN memberships USING (ent_id)
JOIN (SELECT league_id, gw, count(DISTINCT ent_id) AS managers FROM picks JOIN memberships USING (ent_id) GROUP BY ALL)
     USING (league_id, gw)
LEFT JOIN players l ON l.id = p.el_id
GROUP BY league_id, gw, el_id
"""
)

# ---- leagues from round to round, prices, and what became of landed picks -----------

_ROUNDS = """scores AS (
  SELECT ent_id, gw, sum(mult * points) - any_value(cost) AS score
  FROM picks JOIN entry_history USING (ent_id, gw) WHERE mult > 0 GROUP BY ent_id, gw HAVING score IS NOT NULL),
rounds AS (SELECT DISTINCT league_id, gw FROM scores JOIN memberships USING (ent_id)),
standing AS (
  SELECT r.league_id, r.gw, m.ent_id, sum(s.score) AS points
  FROM rounds r JOIN memberships m USING (league_id) JOIN scores s ON s.ent_id = m.ent_id AND s.gw <= r.gw GROUP BY ALL)"""

# A run is what lies between two rounds that break it; those are counted upwards.
RANK_RUNS_SQL = _with(
    """
SELECT league_id, ent_id, any_value(firsts) AS rounds_top, coalesce(max(n) FILTER (kind = 'top'), 0) AS longest_top,
       min_by(since, (-n, since)) FILTER (kind = 'top') AS top_from, coalesce(max(n) FILTER (kind = 'climb'), 0) AS longest_climb
FROM (SELECT league_id, ent_id, count(*) FILTER (place = 1) AS firsts FROM moves GROUP BY ALL)
LEFT JOIN (
  SELECT league_id, ent_id, 'top' AS kind, count(*) AS n, min(gw) AS since FROM moves WHERE place = 1 GROUP BY league_id, ent_id, behind
  UNION ALL
  SELECT league_id, ent_id, 'climb', count(*), min(gw) FROM moves WHERE climbs GROUP BY league_id, ent_id, stays) USING (league_id, ent_id)
GROUP BY league_id, ent_id
""",
    _ROUNDS
    + """,
places AS (SELECT *, rank() OVER (PARTITION BY league_id, gw ORDER BY points DESC) AS place FROM standing),
steps AS (SELECT *, coalesce(place < lag(place) OVER (PARTITION BY league_id, ent_id ORDER BY gw), false) AS climbs FROM places),
moves AS (
  SELECT *, count(*) FILTER (place > 1) OVER w AS behind, count(*) FILTER (NOT climbs) OVER w AS stays
  FROM steps WINDOW w AS (PARTITION BY league_id, ent_id ORDER BY gw))""",
)
POINTS_PERCENTILES_SQL = _with(
    """
SELECT league_id, gw, level, count(*) AS members, list_sort(list(points))[CAST(ceil(count(*) * level / 100) AS BIGINT)] AS points
FROM standing, (SELECT unnest([10, 25, 50, 75, 90, 99]) AS level)
GROUP BY league_id, gw, level
""",
    _ROUNDS,
)
PLAYER_PRICE_HISTORY_SQL = _with(
    """
SELECT id, CAST(now_cost / 10 AS DECIMAL(6, 1)) AS price, valid_from, valid_to,
       (SELECT min(gw) FROM deadlines WHERE deadline >= valid_from AND (valid_to IS NULL OR deadline < valid_to)) AS first_gw,
       (SELECT max(gw) FROM deadlines WHERE deadline >= valid_from AND (valid_to IS NULL OR deadline < valid_to)) AS last_gw
FROM (
  SELECT id, now_cost, fetched_at AS valid_from,
         (SELECT min(s.fetched_at) FROM snapshots s WHERE s.fetched_at > p.fetched_at
            AND NOT EXISTS (FROM listed l WHERE l.id = p.id AND l.fetched_at = s.fetched_at AND l.now_cost = p.now_cost)) AS valid_to
  FROM listed p
  WHERE NOT EXISTS (
    FROM listed l WHERE l.id = p.id AND l.now_cost = p.now_cost
      AND l.fetched_at = (SELECT max(s.fetched_at) FROM snapshots s WHERE s.fetched_at < p.fetched_at)))
""",
    """snapshots AS (SELECT fetched_at, max_by(body, snapshot_id) AS body FROM bs GROUP BY fetched_at),
listings AS (
  SELECT fetched_at, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
  FROM (SELECT *, from_json(json_extract(body, '$.elements'), '[{"id":"BIGINT","now_cost":"INTEGER"}]') AS arr FROM snapshots)),
listed AS (
  SELECT e.id AS id, fetched_at, e.now_cost AS now_cost FROM listings WHERE e.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.id, fetched_at ORDER BY pos DESC) = 1),
deadlines AS (
  SELECT e.id AS gw, CAST(CAST(e.deadline_time AS TIMESTAMPTZ) AS TIMESTAMP) AS deadline
  FROM (SELECT unnest(from_json(json_extract(body, '$.events'), '[{"id":"INTEGER","deadline_time":"VARCHAR"}]')) AS e FROM latest_bs))""",
)
RECONCILE_LOAD_SQL = _with(
    """
SELECT gw, outcome, count(*) AS picks, count(DISTINCT ent_id) AS managers
FROM (
  SELECT gw, ent_id,
         CASE WHEN ent_id NOT IN (SELECT id FROM managers) THEN 'unregistered manager'
              WHEN element IS NULL OR element NOT IN (SELECT id FROM players) THEN 'unknown player'
              WHEN gw IN (SELECT gw FROM attribute_violations UNION SELECT gw FROM pick_violations) THEN 'gameweek rejected'
              WHEN (gw, element) NOT IN (SELECT (gw, id) FROM attributes) THEN 'no attributes'
              ELSE 'loaded' END AS outcome
  FROM raw_picks)
GROUP BY gw, outcome
"""
)
