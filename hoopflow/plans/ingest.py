"""Jobs over the landing table (``game_files``) and the link manifest.

Each job takes a session and the folder that holds the tables, and returns a
DataFrame.  The landing table is reduced to the current delivery of each
game-file path, parsed once, and every output is a projection or generator
over that one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from hoopflow.operators import catalog, dimensions, games, ledger, tracking
from hoopflow.schemas import TEAMS
from hoopflow.session import run_folder, table
from hoopflow.sources.landing import current_game_files, json_members


def parsed_game_files(spark: SparkSession, root: str) -> DataFrame:
    """The current delivery of every game-file path, parsed and validated."""
    return games.parse_games(current_game_files(table(spark, root, "game_files")))


def current_valid_games(spark: SparkSession, root: str) -> DataFrame:
    """Parsed current game files that are valid game documents."""
    return games.valid_games(parsed_game_files(spark, root))


def tracking_points(spark: SparkSession, root: str) -> DataFrame:
    """Where the ball and every player were in each moment of each play of
    each current valid game file: the stored fact's rows."""
    return tracking.tracking_points(current_valid_games(spark, root))


def explode_plays(spark: SparkSession, root: str) -> DataFrame:
    """One row per play of each current valid game file."""
    return tracking.plays(current_valid_games(spark, root))


def explode_moments(spark: SparkSession, root: str) -> DataFrame:
    """One row per moment of each play of each current valid game file."""
    return tracking.moments(current_valid_games(spark, root))


def cast_game_date(spark: SparkSession, root: str) -> DataFrame:
    """Each current valid game file's date text and the date it names."""
    return current_valid_games(spark, root).select("path", "game_date_text", "game_date")


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    """One team row per current valid game file."""
    return dimensions.game_teams(current_valid_games(spark, root))


def home_roster(spark: SparkSession, root: str) -> DataFrame:
    """Home roster rows of every current valid game file's first play."""
    return dimensions.home_roster(current_valid_games(spark, root))


def visitor_roster(spark: SparkSession, root: str) -> DataFrame:
    """Visiting roster rows of every current valid game file's first play."""
    return dimensions.visitor_roster(current_valid_games(spark, root))


def union_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Both sides' roster rows of every current valid game file, repeats kept."""
    return dimensions.union_rosters(current_valid_games(spark, root))


def distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """The roster table rows of every current valid game file, repeated
    entries of one file kept once."""
    return dimensions.distinct_players(current_valid_games(spark, root))


def union_stored_and_new(spark: SparkSession, root: str) -> DataFrame:
    """Stored team rows plus the team rows of the current valid game files,
    as a union that keeps every row."""
    stored = table(spark, root, "team_data").select(*TEAMS.names)
    return stored.unionByName(game_teams(spark, root))


def filter_json_members(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose member name contains ``.json``."""
    return json_members(table(spark, root, "game_files"))


def archive_name(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest link with the local archive name it is saved under."""
    return ledger.manifest_archives(table(spark, root, "url_manifest"))


def quarantine_invalid_files(spark: SparkSession, root: str) -> DataFrame:
    """Current game files that fail validation, with the first broken rule.
    The quarantined rows, bodies included, are written to a fresh folder
    under the checkpoint folder, apart from any loaded data; the listing is
    read back from there."""
    path = run_folder(spark, "quarantine")
    games.quarantined(parsed_game_files(spark, root)).write.parquet(path)
    return spark.read.parquet(path).drop("body")


def classify_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Status of each current game file against the load ledger."""
    return ledger.classify_deliveries(
        parsed_game_files(spark, root), table(spark, root, "ingest_log")
    )


def record_loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows a load of the current valid game files writes."""
    return ledger.loaded_file_rows(parsed_game_files(spark, root))


def detect_new_urls(spark: SparkSession, root: str) -> DataFrame:
    """Manifest links that no earlier load came from."""
    return ledger.detect_new_urls(
        table(spark, root, "url_manifest"), table(spark, root, "ingest_log")
    )


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Current valid game files that landed over seven days after their game."""
    return ledger.late_deliveries(current_valid_games(spark, root))


def scan_game_json(spark: SparkSession, root: str) -> DataFrame:
    """Each current game file that is a JSON object with a text ``gameid``,
    a text ``gamedate`` and an ``events`` list: its id, date text and number
    of plays (zero allowed).  The other files are written, with path and
    reason, to a fresh quarantine folder under the checkpoint folder."""
    path = run_folder(spark, "scan-headers")
    games.game_headers(current_game_files(table(spark, root, "game_files"))).write.parquet(path)
    headers = spark.read.parquet(path)
    headers.filter(F.col("reason").isNotNull()).select("path", "reason").write.parquet(
        run_folder(spark, "scan-quarantine")
    )
    return headers.filter(F.col("reason").isNull()).drop("reason")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per stored table and column, the raw values of the current valid game
    files and how many of them the column's type cannot hold."""
    return games.cast_losses(current_valid_games(spark, root))



# Reference SQL (DuckDB dialect, the tables registered as views under their
# names, session time zone UTC) stating what the jobs above return; the
# tests compare them.

# Current delivery of each game-file path, its JSON, and whether it is a
# valid game document (CTEs cur, doc, checked, games).
VALID_FILES_CTE = """
cur AS (
  SELECT path, archive, member, modified, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified DESC) AS rn
    FROM game_files WHERE contains(member, '.json')) WHERE rn = 1
),
doc AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM cur),
checked AS (
  SELECT *,
    j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.gameid') <> 'NULL', false)
    AND json_exists(j, '$.gamedate')
    AND coalesce(json_type(j, '$.events') = 'ARRAY' AND json_array_length(j, '$.events') > 0, false)
    AND coalesce(list_bool_and(list_transform(json_extract(j, '$.events[*]'), lambda p:
          json_type(p) = 'OBJECT'
          AND coalesce(json_type(p, '$.home') = 'OBJECT', false)
          AND coalesce(json_type(p, '$.visitor') = 'OBJECT', false)
          AND coalesce(json_type(p, '$.moments') = 'ARRAY', false)
          AND coalesce(list_bool_and(list_transform(json_extract(p, '$.moments[*]'), lambda m:
                json_type(m) = 'ARRAY' AND json_array_length(m) >= 6
                AND coalesce(json_type(m, '$[5]') = 'ARRAY', false)
                AND coalesce(list_bool_and(list_transform(json_extract(m, '$[5][*]'), lambda e:
                      json_type(e) = 'ARRAY' AND json_array_length(e) = 5)), true))), true))), true)
      AS valid
  FROM doc
),
games AS (
  SELECT path, archive, member, modified, body, j,
         json_extract_string(j, '$.gameid') AS game_id,
         json_extract_string(j, '$.gamedate') AS date_text,
         TRY_CAST(nullif(regexp_extract(json_extract_string(j, '$.gamedate'),
                  '^\\s*(\\d{4}-\\d{1,2}-\\d{1,2})\\s*$', 1), '') AS DATE) AS game_date
  FROM checked WHERE valid
)"""

# Plays and moments of the files of CTE ``{src}`` (columns game_id,
# game_date, path, j).
PLAYS_CTE = """
plays AS (
  SELECT g.game_id, g.game_date, g.path, u.i - 1 AS play_index, u.p
  FROM {src} g, unnest(json_extract(g.j, '$.events[*]')) WITH ORDINALITY AS u(p, i)
),
moments AS (
  SELECT game_id, game_date, json_extract_string(p, '$.eventId') AS event_id, m
  FROM plays, unnest(json_extract(p, '$.moments[*]')) AS u(m)
)"""

_PLAYS_SQL = VALID_FILES_CTE + ",\n" + PLAYS_CTE.format(src="games")

# Fact rows of the moments CTE.
POINTS_SELECT = """
SELECT TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) AS team_id,
       TRY_CAST(json_extract_string(e, '$[1]') AS BIGINT) AS player_id,
       TRY_CAST(json_extract_string(e, '$[2]') AS FLOAT) AS location_x,
       TRY_CAST(json_extract_string(e, '$[3]') AS FLOAT) AS location_y,
       TRY_CAST(json_extract_string(e, '$[4]') AS FLOAT) AS location_z,
       TRY_CAST(json_extract_string(m, '$[2]') AS FLOAT) AS game_clock,
       TRY_CAST(json_extract_string(m, '$[3]') AS FLOAT) AS shot_clock,
       TRY_CAST(json_extract_string(m, '$[0]') AS INTEGER) AS period,
       game_id, event_id, game_date
FROM moments, unnest(json_extract(m, '$[5][*]')) AS u(e)
"""

TRACKING_POINTS_SQL = "WITH " + _PLAYS_SQL + POINTS_SELECT

EXPLODE_PLAYS_SQL = "WITH " + _PLAYS_SQL + """
SELECT game_id, json_extract_string(p, '$.eventId') AS event_id, game_date,
       CAST(play_index AS INTEGER) AS play_index,
       CAST(coalesce(json_array_length(p, '$.moments'), 0) AS INTEGER) AS moments
FROM plays
"""

EXPLODE_MOMENTS_SQL = "WITH " + _PLAYS_SQL + """
SELECT game_id, event_id,
       TRY_CAST(json_extract_string(m, '$[0]') AS INTEGER) AS period,
       TRY_CAST(json_extract_string(m, '$[1]') AS BIGINT) AS wall_ms,
       TRY_CAST(json_extract_string(m, '$[2]') AS FLOAT) AS game_clock,
       TRY_CAST(json_extract_string(m, '$[3]') AS FLOAT) AS shot_clock,
       CAST(json_array_length(m, '$[5]') AS INTEGER) AS entities
FROM moments
"""

CAST_GAME_DATE_SQL = "WITH " + VALID_FILES_CTE + """
SELECT path, date_text AS game_date_text, game_date FROM games
"""

GAME_TEAMS_SQL = "WITH " + VALID_FILES_CTE + """
SELECT json_extract_string(j, '$.events[0].home.name') AS home_team_name,
       json_extract_string(j, '$.events[0].home.abbreviation') AS home_team_abbreviation,
       TRY_CAST(json_extract_string(j, '$.events[0].home.teamid') AS BIGINT) AS home_team_id,
       json_extract_string(j, '$.events[0].visitor.name') AS visitant_team_name,
       json_extract_string(j, '$.events[0].visitor.abbreviation') AS visitant_team_abbreviation,
       TRY_CAST(json_extract_string(j, '$.events[0].visitor.teamid') AS BIGINT) AS visitant_team_id,
       game_id, game_date
FROM games
"""

_ROSTER_SQL = "WITH " + VALID_FILES_CTE + """,
sides AS (
  SELECT path, game_id, game_date, 'home' AS side,
         json_extract(j, '$.events[0].home') AS block FROM games
  UNION ALL
  SELECT path, game_id, game_date, 'visitor', json_extract(j, '$.events[0].visitor') FROM games
),
entries AS (
  SELECT path, game_id, game_date, side, json_extract_string(pl, '$.*') AS v,
         CAST(TRY_CAST(json_extract_string(block, '$.teamid') AS BIGINT) AS VARCHAR) AS team_id
  FROM sides, unnest(json_extract(block, '$.players[*]')) AS u(pl)
),
roster AS (
  SELECT path, side, v[1] AS last_name, v[2] AS first_name, TRY_CAST(v[3] AS BIGINT) AS player_id,
         v[4] AS jersey_number, v[5] AS position, game_id, team_id, game_date
  FROM entries
)"""

_ROSTER_COLUMNS = "last_name, first_name, player_id, jersey_number, position, game_id, team_id, game_date"

HOME_ROSTER_SQL = _ROSTER_SQL + f"\nSELECT {_ROSTER_COLUMNS} FROM roster WHERE side = 'home'\n"

VISITOR_ROSTER_SQL = _ROSTER_SQL + f"\nSELECT {_ROSTER_COLUMNS} FROM roster WHERE side = 'visitor'\n"

UNION_ROSTERS_SQL = _ROSTER_SQL + f"\nSELECT {_ROSTER_COLUMNS} FROM roster\n"

DISTINCT_PLAYERS_SQL = _ROSTER_SQL + f"""
SELECT {_ROSTER_COLUMNS} FROM (SELECT DISTINCT path, {_ROSTER_COLUMNS} FROM roster)
"""

UNION_STORED_AND_NEW_SQL = GAME_TEAMS_SQL + "UNION ALL SELECT * FROM team_data\n"

RECORD_LOADED_FILES_SQL = "WITH " + VALID_FILES_CTE + """
SELECT path, game_id, sha256(body) AS content_sha256, modified FROM games
"""

LATE_DELIVERIES_SQL = "WITH " + VALID_FILES_CTE + """
SELECT path, game_id, game_date, modified,
       (epoch_us(modified) - epoch_us(CAST(game_date AS TIMESTAMP))) / 3600e6 AS delay_hours
FROM games
WHERE game_date IS NOT NULL
  AND epoch_us(modified) - epoch_us(CAST(game_date AS TIMESTAMP)) > 7 * 86400e6
"""

CLASSIFY_DELIVERIES_SQL = "WITH " + VALID_FILES_CTE + """
SELECT c.path,
       CASE WHEN c.j IS NOT NULL AND json_type(c.j) = 'OBJECT'
            THEN json_extract_string(c.j, '$.gameid') END AS game_id,
       CASE WHEN NOT c.valid THEN 'invalid'
            WHEN NOT EXISTS (SELECT 1 FROM ingest_log l WHERE l.path = c.path) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM ingest_log l
                         WHERE l.path = c.path AND l.content_sha256 = sha256(c.body)) THEN 'unchanged'
            ELSE 'changed' END AS status
FROM checked c
"""

FILTER_JSON_MEMBERS_SQL = "SELECT * FROM game_files WHERE contains(member, '.json')"

ARCHIVE_NAME_SQL = """
SELECT url, listed_at,
       left(split_part(url, '/', -1), greatest(length(split_part(url, '/', -1)) - 3, 0)) || '.7z'
         AS archive
FROM url_manifest
"""

DETECT_NEW_URLS_SQL = """
WITH m AS (
  SELECT trim(url) AS url, min(listed_at) AS first_listed FROM url_manifest
  WHERE trim(url) <> '' GROUP BY 1
)
SELECT url, left(split_part(url, '/', -1), greatest(length(split_part(url, '/', -1)) - 3, 0)) || '.7z'
         AS archive, first_listed
FROM m WHERE url NOT IN (SELECT trim(url) FROM ingest_log WHERE url IS NOT NULL)
"""

SCAN_GAME_JSON_SQL = "WITH " + VALID_FILES_CTE + """
SELECT path, json_extract_string(j, '$.gameid') AS game_id,
       json_extract_string(j, '$.gamedate') AS game_date_text,
       CAST(json_array_length(j, '$.events') AS INTEGER) AS plays
FROM doc
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.gameid') = 'VARCHAR'
  AND json_type(j, '$.gamedate') = 'VARCHAR' AND json_type(j, '$.events') = 'ARRAY'
"""

QUARANTINE_INVALID_FILES_SQL = "WITH " + VALID_FILES_CTE + """,
r AS (
  SELECT path, member, modified,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(j, '$.gameid'), 'NULL') = 'NULL' THEN 'no_gameid'
         WHEN NOT json_exists(j, '$.gamedate') THEN 'no_gamedate'
         WHEN NOT coalesce(json_type(j, '$.events') = 'ARRAY'
                           AND json_array_length(j, '$.events') > 0, false) THEN 'no_events'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(j, '$.events[*]'), lambda p:
                json_type(p) = 'OBJECT' AND coalesce(json_type(p, '$.home') = 'OBJECT', false)
                AND coalesce(json_type(p, '$.visitor') = 'OBJECT', false)
                AND coalesce(json_type(p, '$.moments') = 'ARRAY', false))), true) THEN 'bad_play'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(j, '$.events[*].moments[*]'),
                lambda m: json_type(m) = 'ARRAY' AND json_array_length(m) >= 6)), true)
           THEN 'bad_moment'
         WHEN NOT valid THEN 'bad_entity'
    END AS reason,
    CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
         THEN json_extract_string(j, '$.gameid') END AS game_id
  FROM checked
)
SELECT path, member, modified, reason, game_id FROM r WHERE reason IS NOT NULL
"""

LOAD_GAMES_SQL = TRACKING_POINTS_SQL


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    """The nested structure of the current game files' JSON: one row per
    path with its type, merged over all files."""
    return catalog.discover_schema(current_game_files(table(spark, root, "game_files")))


def _loss_rows(table_name: str, source: str, cells: list[tuple[str, str, str]]) -> str:
    """SQL counting, per column, raw values present and those lost by the
    typed value, over CTE ``source``; ``cells`` are (column, raw, typed)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{table_name}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE ({raw}) IS NOT NULL) AS raw_values, "
        f"count(*) FILTER (WHERE ({raw}) IS NOT NULL AND ({typed}) IS NULL) AS lost FROM {source}"
        for c, raw, typed in cells
    )


def _item(expr: str, i: int) -> str:
    return f"json_extract_string({expr}, '$[{i}]')"


def _date_of(text: str) -> str:
    return (
        f"TRY_CAST(nullif(regexp_extract({text}, '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})\\s*$', 1), '')"
        " AS DATE)"
    )


_BIGINT = "TRY_CAST({} AS BIGINT)"
_FLOAT = "TRY_CAST({} AS FLOAT)"

CONFORM_SCHEMA_SQL = (
    "WITH "
    + VALID_FILES_CTE
    + """,
pl AS (SELECT g.game_id, g.date_text, u.p FROM games g, unnest(json_extract(g.j, '$.events[*]')) AS u(p)),
mo AS (
  SELECT game_id, date_text, json_extract_string(p, '$.eventId') AS event_id, m
  FROM pl, unnest(json_extract(p, '$.moments[*]')) AS u(m)
),
en AS (SELECT mo.*, u.e FROM mo, unnest(json_extract(mo.m, '$[5][*]')) AS u(e)),
sides AS (
  SELECT game_id, date_text, game_date, json_extract(j, '$.events[0].home') AS block FROM games
  UNION ALL
  SELECT game_id, date_text, game_date, json_extract(j, '$.events[0].visitor') FROM games
),
ro AS (
  SELECT game_id, date_text, game_date, json_extract_string(block, '$.teamid') AS raw_team,
         json_extract_string(pl, '$.*') AS v
  FROM sides, unnest(json_extract(block, '$.players[*]')) AS u(pl)
),
tm AS (
  SELECT game_id, date_text, game_date, json_extract(j, '$.events[0].home') AS h,
         json_extract(j, '$.events[0].visitor') AS w
  FROM games
)
"""
    + _loss_rows(
        "location_data",
        "en",
        [
            ("team_id", _item("e", 0), _BIGINT.format(_item("e", 0))),
            ("player_id", _item("e", 1), _BIGINT.format(_item("e", 1))),
            ("location_x", _item("e", 2), _FLOAT.format(_item("e", 2))),
            ("location_y", _item("e", 3), _FLOAT.format(_item("e", 3))),
            ("location_z", _item("e", 4), _FLOAT.format(_item("e", 4))),
            ("game_clock", _item("m", 2), _FLOAT.format(_item("m", 2))),
            ("shot_clock", _item("m", 3), _FLOAT.format(_item("m", 3))),
            ("period", _item("m", 0), f"TRY_CAST({_item('m', 0)} AS INTEGER)"),
            ("game_id", "game_id", "game_id"),
            ("event_id", "event_id", "event_id"),
            ("game_date", "date_text", _date_of("date_text")),
        ],
    )
    + "\nUNION ALL\n"
    + _loss_rows(
        "players_data",
        "ro",
        [
            ("last_name", "v[1]", "v[1]"),
            ("first_name", "v[2]", "v[2]"),
            ("player_id", "v[3]", _BIGINT.format("v[3]")),
            ("jersey_number", "v[4]", "v[4]"),
            ("position", "v[5]", "v[5]"),
            ("game_id", "game_id", "game_id"),
            ("team_id", "raw_team", _BIGINT.format("raw_team")),
            ("game_date", "date_text", "game_date"),
        ],
    )
    + "\nUNION ALL\n"
    + _loss_rows(
        "team_data",
        "tm",
        [
            ("home_team_name", "json_extract_string(h, '$.name')", "json_extract_string(h, '$.name')"),
            ("home_team_abbreviation", "json_extract_string(h, '$.abbreviation')", "json_extract_string(h, '$.abbreviation')"),
            ("home_team_id", "json_extract_string(h, '$.teamid')", _BIGINT.format("json_extract_string(h, '$.teamid')")),
            ("visitant_team_name", "json_extract_string(w, '$.name')", "json_extract_string(w, '$.name')"),
            ("visitant_team_abbreviation", "json_extract_string(w, '$.abbreviation')", "json_extract_string(w, '$.abbreviation')"),
            ("visitant_team_id", "json_extract_string(w, '$.teamid')", _BIGINT.format("json_extract_string(w, '$.teamid')")),
            ("game_id", "game_id", "game_id"),
            ("game_date", "date_text", "game_date"),
        ],
    )
    + "\n"
)
