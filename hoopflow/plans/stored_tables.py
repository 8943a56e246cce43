"""Jobs over the stored tables: the tracking fact (``location_data``), the
roster (``players_data``) and the matchups (``team_data``), plus the load
ledger (``ingest_log``).

Each job takes a session and the folder that holds the tables, and returns a
DataFrame.  Reads name only the columns a job uses, so the Parquet scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopflow.operators import joins, ledger, quality, stored
from hoopflow.schemas import LOCATION, PLAYERS, STORED, TEAMS
from hoopflow.session import table
from hoopflow.sources.stored import read_stored


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "location_data").select(*LOCATION.names)


def _players(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "players_data").select(*PLAYERS.names)


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "team_data").select(*TEAMS.names)


def preview_table(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Any ten rows of the stored fact, unchanged."""
    return _fact(spark, root).limit(rows)


def preview_players_data(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Any ten rows of the stored roster table, unchanged."""
    return _players(spark, root).limit(rows)


def preview_team_data(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Any ten rows of the stored team table, unchanged."""
    return _teams(spark, root).limit(rows)


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact read with its declared schema."""
    return read_stored(spark, f"{root.rstrip('/')}/location_data.parquet", "location_data")


def check_varchar_widths(spark: SparkSession, root: str) -> DataFrame:
    """Stored values longer than their database column."""
    return stored.check_varchar_widths({name: table(spark, root, name) for name in STORED})


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Players whose roster rows disagree on name, jersey, position or team."""
    return stored.roster_conflicts(_players(spark, root))


def team_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each team's names and abbreviations with first and last game dates."""
    return stored.team_name_history(_teams(spark, root))


def player_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's season split into stints with one team."""
    return stored.player_team_history(_players(spark, root))


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """One current record per player with the number of games."""
    return stored.player_directory(_players(spark, root))


def back_to_back_games(spark: SparkSession, root: str) -> DataFrame:
    """Team game days that follow a game day of the same team."""
    return stored.back_to_back_games(_teams(spark, root))


def head_to_head_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Games between each pair of teams and how many the lower id hosted."""
    return stored.head_to_head_matchups(_teams(spark, root))


def dedupe_dimension_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored roster with exact repeats removed."""
    return stored.dedupe_rows(_players(spark, root))


def repair_double_loads(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with repeated loads of a game undone."""
    return stored.repair_double_loads(_fact(spark, root), _teams(spark, root))


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Frames, clock range and tracked seconds per game period."""
    return quality.period_summary(_fact(spark, root))


def play_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Frames, period, clocks and duration of each play."""
    return quality.play_duration_stats(_fact(spark, root))


def duplicate_frames_across_plays(spark: SparkSession, root: str) -> DataFrame:
    """Moments the feed lists under more than one play."""
    return quality.duplicate_frames_across_plays(_fact(spark, root))


def out_of_court_points(spark: SparkSession, root: str) -> DataFrame:
    """Tracking rows positioned off the court."""
    return quality.out_of_court_points(_fact(spark, root))


def tracking_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per game: size and defects of its stored tracking data."""
    return quality.tracking_quality_report(_fact(spark, root), _teams(spark, root))


def frame_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes inside plays where frames lie over 0.1 s apart."""
    return quality.frame_gaps(_fact(spark, root))


def unrostered_tracked_players(spark: SparkSession, root: str) -> DataFrame:
    """Players tracked in a game but on none of its roster rows."""
    return quality.unrostered_tracked_players(_fact(spark, root), _players(spark, root))


def untracked_roster_players(spark: SparkSession, root: str) -> DataFrame:
    """Rostered players never tracked in that game."""
    return quality.untracked_roster_players(_players(spark, root), _fact(spark, root))


def join_tracking_players(spark: SparkSession, root: str) -> DataFrame:
    """Tracking rows with their player's roster details."""
    return joins.join_tracking_players(_fact(spark, root), _players(spark, root))


def join_tracking_teams(spark: SparkSession, root: str) -> DataFrame:
    """Tracking rows with their game's matchup and the entity's side."""
    return joins.join_tracking_teams(_fact(spark, root), _teams(spark, root))


def join_players_teams(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with their team's name, abbreviation and side."""
    return joins.join_players_teams(_players(spark, root), _teams(spark, root))


def stored_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ledger and the three stored tables agree per game."""
    return ledger.stored_load_audit(
        table(spark, root, "ingest_log"),
        _teams(spark, root),
        _players(spark, root),
        _fact(spark, root),
    )


# Reference SQL (DuckDB dialect, the tables registered as views under their
# names) stating what each job above returns; the tests compare them.

SCAN_PARQUET_SQL = "SELECT * FROM location_data"

CHECK_VARCHAR_WIDTHS_SQL = """
WITH cells AS (
  SELECT 'location_data' AS t, 'game_id' AS c, game_id AS v, 10 AS w FROM location_data
  UNION ALL SELECT 'location_data', 'event_id', event_id, 3 FROM location_data
  UNION ALL SELECT 'players_data', 'last_name', last_name, 50 FROM players_data
  UNION ALL SELECT 'players_data', 'first_name', first_name, 50 FROM players_data
  UNION ALL SELECT 'players_data', 'jersey_number', jersey_number, 3 FROM players_data
  UNION ALL SELECT 'players_data', 'position', position, 10 FROM players_data
  UNION ALL SELECT 'players_data', 'game_id', game_id, 10 FROM players_data
  UNION ALL SELECT 'players_data', 'team_id', team_id, 20 FROM players_data
  UNION ALL SELECT 'team_data', 'home_team_name', home_team_name, 50 FROM team_data
  UNION ALL SELECT 'team_data', 'home_team_abbreviation', home_team_abbreviation, 3 FROM team_data
  UNION ALL SELECT 'team_data', 'visitant_team_name', visitant_team_name, 50 FROM team_data
  UNION ALL SELECT 'team_data', 'visitant_team_abbreviation', visitant_team_abbreviation, 3 FROM team_data
  UNION ALL SELECT 'team_data', 'game_id', game_id, 10 FROM team_data
)
SELECT t AS table_name, c AS column_name, v AS value,
       CAST(length(rtrim(v, ' ')) AS INTEGER) AS length, CAST(w AS INTEGER) AS width,
       count(*) AS rows
FROM cells
WHERE v IS NOT NULL AND length(rtrim(v, ' ')) > w
GROUP BY ALL
"""

ROSTER_CONFLICTS_SQL = """
WITH a AS (
  SELECT player_id, 'name' AS attribute,
         CASE WHEN last_name IS NOT NULL OR first_name IS NOT NULL
              THEN to_json(struct_pack(l := last_name, f := first_name))::VARCHAR END AS v
  FROM players_data
  UNION ALL SELECT player_id, 'jersey_number', jersey_number FROM players_data
  UNION ALL SELECT player_id, 'position', position FROM players_data
  UNION ALL SELECT player_id, 'team_id', team_id FROM players_data
)
SELECT player_id, attribute, count(DISTINCT v) AS "values"
FROM a WHERE player_id IS NOT NULL AND v IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT v) >= 2
"""

TEAM_NAME_HISTORY_SQL = """
WITH s AS (
  SELECT home_team_id AS team_id, home_team_name AS team_name,
         home_team_abbreviation AS abbreviation, game_id, game_date FROM team_data
  UNION ALL
  SELECT visitant_team_id, visitant_team_name, visitant_team_abbreviation, game_id, game_date
  FROM team_data
)
SELECT team_id, team_name, abbreviation, min(game_date) AS first_date,
       max(game_date) AS last_date, count(DISTINCT game_id) AS games
FROM s WHERE team_id IS NOT NULL GROUP BY ALL
"""

PLAYER_TEAM_HISTORY_SQL = """
WITH g AS (
  SELECT DISTINCT player_id, team_id, game_id, game_date FROM players_data
  WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND game_id IS NOT NULL
    AND game_date IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS pos,
         CASE WHEN lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id)
                   = team_id THEN 0 ELSE 1 END AS brk
  FROM g
), r AS (
  SELECT *, sum(brk) OVER (PARTITION BY player_id ORDER BY pos) AS run FROM o
)
SELECT player_id, CAST(run AS INTEGER) AS stint, any_value(team_id) AS team_id,
       arg_min(game_date, pos) AS first_date, arg_max(game_date, pos) AS last_date,
       count(*) AS games
FROM r GROUP BY player_id, run
"""

PLAYER_DIRECTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY player_id
    ORDER BY game_date DESC NULLS LAST, game_id DESC NULLS LAST,
             last_name ASC NULLS FIRST, first_name ASC NULLS FIRST,
             jersey_number ASC NULLS FIRST, position ASC NULLS FIRST, team_id ASC NULLS FIRST) AS rn
  FROM players_data WHERE player_id IS NOT NULL
)
SELECT r.player_id, last_name, first_name, jersey_number, position, team_id,
       game_date AS last_game_date, n.games
FROM r JOIN (SELECT player_id, count(DISTINCT game_id) AS games FROM players_data
             WHERE player_id IS NOT NULL GROUP BY 1) n USING (player_id)
WHERE rn = 1
"""

BACK_TO_BACK_GAMES_SQL = """
WITH g AS (
  SELECT DISTINCT home_team_id AS team_id, game_id, game_date FROM team_data
  UNION SELECT DISTINCT visitant_team_id, game_id, game_date FROM team_data
), d AS (
  SELECT team_id, game_date, count(DISTINCT game_id) AS n FROM g
  WHERE team_id IS NOT NULL AND game_date IS NOT NULL AND game_id IS NOT NULL GROUP BY ALL
)
SELECT a.team_id, a.game_date, a.n AS games_today, b.n AS games_yesterday
FROM d a JOIN d b ON a.team_id = b.team_id AND b.game_date = a.game_date - INTERVAL 1 DAY
"""

HEAD_TO_HEAD_MATCHUPS_SQL = """
WITH g AS (
  SELECT DISTINCT game_id, home_team_id, visitant_team_id FROM team_data
  WHERE game_id IS NOT NULL AND home_team_id IS NOT NULL AND visitant_team_id IS NOT NULL
    AND home_team_id <> visitant_team_id
)
SELECT least(home_team_id, visitant_team_id) AS team_a,
       greatest(home_team_id, visitant_team_id) AS team_b,
       count(DISTINCT game_id) AS games,
       count(DISTINCT CASE WHEN home_team_id < visitant_team_id THEN game_id END) AS team_a_home
FROM g GROUP BY 1, 2
"""

DEDUPE_DIMENSION_ROWS_SQL = "SELECT DISTINCT * FROM players_data"

REPAIR_DOUBLE_LOADS_SQL = """
WITH c AS (
  SELECT team_id, player_id, location_x, location_y, location_z, game_clock, shot_clock,
         period, game_id, event_id, game_date, count(*) AS m
  FROM location_data GROUP BY ALL
), k AS (
  SELECT game_id, count(*) AS k FROM team_data WHERE game_id IS NOT NULL GROUP BY 1
), n AS (
  SELECT c.*, CASE WHEN k.k IS NULL THEN m ELSE greatest(1, m // k.k) END AS keep
  FROM c LEFT JOIN k USING (game_id)
)
SELECT team_id, player_id, location_x, location_y, location_z, game_clock, shot_clock,
       period, game_id, event_id, game_date
FROM n, range(keep)
"""

PERIOD_SUMMARY_SQL = """
SELECT game_id, period, count(DISTINCT game_clock) AS frames, max(game_clock) AS first_clock,
       min(game_clock) AS last_clock, count(DISTINCT game_clock) * 0.04 AS tracked_seconds
FROM location_data
WHERE game_id IS NOT NULL AND period IS NOT NULL AND game_clock IS NOT NULL
GROUP BY ALL
"""

PLAY_DURATION_STATS_SQL = """
SELECT game_id, event_id,
       count(DISTINCT CASE WHEN period IS NOT NULL AND game_clock IS NOT NULL
                           THEN (period, game_clock) END) AS frames,
       min(period) AS period, max(game_clock) AS start_clock, min(game_clock) AS end_clock,
       CAST(max(game_clock) AS DOUBLE) - CAST(min(game_clock) AS DOUBLE) AS duration
FROM location_data
WHERE game_id IS NOT NULL AND event_id IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_FRAMES_ACROSS_PLAYS_SQL = """
SELECT game_id, period, game_clock, count(DISTINCT event_id) AS plays, count(*) AS rows
FROM location_data
WHERE game_id IS NOT NULL AND period IS NOT NULL AND game_clock IS NOT NULL
  AND event_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT event_id) >= 2
"""

OUT_OF_COURT_POINTS_SQL = """
SELECT * FROM location_data
WHERE (location_x < 0 OR location_x > 94 OR isnan(location_x))
   OR (location_y < 0 OR location_y > 50 OR isnan(location_y))
   OR (location_z < 0 OR isnan(location_z))
"""

TRACKING_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT *, coalesce(location_x < 0 OR location_x > 94 OR isnan(location_x)
                     OR location_y < 0 OR location_y > 50 OR isnan(location_y)
                     OR location_z < 0 OR isnan(location_z), false) AS off
  FROM location_data WHERE game_id IS NOT NULL
), m AS (
  SELECT game_id, event_id, period, game_clock, count(*) FILTER (WHERE player_id = -1) AS b
  FROM f GROUP BY ALL
), per_game AS (
  SELECT game_id, count(*) AS rows, count(*) FILTER (WHERE player_id = -1) AS ball_rows,
         count(*) FILTER (WHERE shot_clock IS NULL) AS null_shot_clock_rows,
         count(*) FILTER (WHERE off) AS out_of_court_rows
  FROM f GROUP BY 1
), per_moment AS (
  SELECT game_id, count(*) AS moments, count(*) FILTER (WHERE b = 0) AS moments_without_ball
  FROM m GROUP BY 1
), loads AS (
  SELECT game_id, count(*) AS loads FROM team_data WHERE game_id IS NOT NULL GROUP BY 1
)
SELECT game_id, rows, moments, ball_rows, moments_without_ball, null_shot_clock_rows,
       out_of_court_rows, coalesce(loads, 0) AS loads
FROM per_game JOIN per_moment USING (game_id) LEFT JOIN loads USING (game_id)
"""

FRAME_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT game_id, event_id, period, game_clock FROM location_data
  WHERE game_id IS NOT NULL AND event_id IS NOT NULL AND period IS NOT NULL
    AND game_clock IS NOT NULL
), s AS (
  SELECT game_id, event_id, period,
         lag(game_clock) OVER (PARTITION BY game_id, event_id, period ORDER BY game_clock DESC)
           AS from_clock,
         game_clock AS to_clock
  FROM m
)
SELECT game_id, event_id, period, from_clock, to_clock,
       CAST(from_clock AS DOUBLE) - CAST(to_clock AS DOUBLE) AS seconds
FROM s WHERE CAST(from_clock AS DOUBLE) - CAST(to_clock AS DOUBLE) > 0.1
"""

UNROSTERED_TRACKED_PLAYERS_SQL = """
SELECT l.game_id, l.team_id, l.player_id, count(*) AS rows
FROM location_data l
WHERE l.player_id <> -1 AND l.game_id IS NOT NULL AND l.team_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM players_data p
    WHERE p.game_id = l.game_id AND p.player_id = l.player_id
      AND TRY_CAST(p.team_id AS BIGINT) = l.team_id)
GROUP BY ALL
"""

UNTRACKED_ROSTER_PLAYERS_SQL = """
SELECT DISTINCT game_id, team_id, player_id, last_name, first_name FROM players_data p
WHERE game_id IS NOT NULL AND player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_data l
                  WHERE l.game_id = p.game_id AND l.player_id = p.player_id)
"""

JOIN_TRACKING_PLAYERS_SQL = """
WITH r AS (
  SELECT DISTINCT game_id, TRY_CAST(team_id AS BIGINT) AS team_id, player_id, last_name,
         first_name, jersey_number, position FROM players_data
)
SELECT l.*, r.last_name, r.first_name, r.jersey_number, r.position
FROM location_data l LEFT JOIN r
  ON l.game_id = r.game_id AND l.team_id = r.team_id AND l.player_id = r.player_id
"""

JOIN_TRACKING_TEAMS_SQL = """
WITH t AS (SELECT DISTINCT * FROM team_data)
SELECT l.*, t.home_team_name, t.visitant_team_name,
       CASE WHEN l.team_id = t.home_team_id THEN 'home'
            WHEN l.team_id = t.visitant_team_id THEN 'visitor' END AS side
FROM location_data l LEFT JOIN t ON l.game_id = t.game_id
"""

JOIN_PLAYERS_TEAMS_SQL = """
WITH t AS (SELECT DISTINCT * FROM team_data), s AS (
  SELECT game_id, CAST(home_team_id AS VARCHAR) AS team_id, home_team_name AS team_name,
         home_team_abbreviation AS team_abbreviation, 'home' AS side FROM t
  UNION ALL
  SELECT game_id, CAST(visitant_team_id AS VARCHAR), visitant_team_name,
         visitant_team_abbreviation, 'visitor' FROM t
)
SELECT p.*, s.team_name, s.team_abbreviation, s.side
FROM players_data p LEFT JOIN s ON p.game_id = s.game_id AND p.team_id = s.team_id
"""

STORED_LOAD_AUDIT_SQL = """
WITH ids AS (
  SELECT game_id FROM ingest_log UNION SELECT game_id FROM team_data
  UNION SELECT game_id FROM players_data UNION SELECT game_id FROM location_data
), c AS (
  SELECT i.game_id,
    (SELECT count(*) FROM ingest_log x WHERE x.game_id = i.game_id) AS logged_loads,
    (SELECT count(*) FROM team_data x WHERE x.game_id = i.game_id) AS team_rows,
    (SELECT count(*) FROM players_data x WHERE x.game_id = i.game_id) AS roster_rows,
    (SELECT count(*) FROM location_data x WHERE x.game_id = i.game_id) AS fact_rows
  FROM ids i WHERE i.game_id IS NOT NULL
)
SELECT *, CASE WHEN logged_loads = 0 THEN 'unlogged' WHEN team_rows = 0 THEN 'missing_team'
               WHEN fact_rows = 0 THEN 'missing_fact' WHEN roster_rows = 0 THEN 'missing_roster'
               WHEN team_rows <> logged_loads THEN 'load_mismatch' ELSE 'ok' END AS status
FROM c
"""
