"""Movement jobs over the stored tracking fact: time on court, distance,
speed, possession, passing, shots, court cells, lineups and spacing.

Each job takes a session and the folder that holds the tables and returns a
DataFrame.  All of them read only the fact's key and coordinate columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopflow.operators import motion
from hoopflow.schemas import PLAYERS
from hoopflow.session import table

_FACT_COLUMNS = (
    "team_id",
    "player_id",
    "location_x",
    "location_y",
    "location_z",
    "game_clock",
    "period",
    "game_id",
)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "location_data").select(*_FACT_COLUMNS)


def player_seconds_on_court(spark: SparkSession, root: str) -> DataFrame:
    return motion.player_seconds_on_court(_fact(spark, root))


def player_distance_per_game(spark: SparkSession, root: str) -> DataFrame:
    return motion.player_distance_per_game(_fact(spark, root))


def player_speed_stats(spark: SparkSession, root: str) -> DataFrame:
    return motion.player_speed_stats(_fact(spark, root))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return motion.approx_speed_percentiles(_fact(spark, root))


def approx_distinct_players_per_team(spark: SparkSession, root: str) -> DataFrame:
    return motion.approx_distinct_players_per_team(_fact(spark, root))


def ball_possession_time(spark: SparkSession, root: str) -> DataFrame:
    return motion.ball_possession_time(_fact(spark, root))


def possession_runs(spark: SparkSession, root: str) -> DataFrame:
    return motion.possession_runs(_fact(spark, root))


def pass_network_rank(spark: SparkSession, root: str) -> DataFrame:
    return motion.pass_network_rank(_fact(spark, root))


def player_role_clusters(spark: SparkSession, root: str) -> DataFrame:
    return motion.player_role_clusters(_fact(spark, root))


def shot_attempts(spark: SparkSession, root: str) -> DataFrame:
    return motion.shot_attempts(_fact(spark, root))


def court_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return motion.court_heatmap(_fact(spark, root))


def lineup_stints(spark: SparkSession, root: str) -> DataFrame:
    return motion.lineup_stints(_fact(spark, root))


def teammate_pair_court_time(spark: SparkSession, root: str) -> DataFrame:
    return motion.teammate_pair_court_time(_fact(spark, root))


def team_spacing(spark: SparkSession, root: str) -> DataFrame:
    return motion.team_spacing(_fact(spark, root))


def nearest_defender_distance(spark: SparkSession, root: str) -> DataFrame:
    return motion.nearest_defender_distance(_fact(spark, root))


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    players = table(spark, root, "players_data").select(*PLAYERS.names)
    return motion.player_game_log(players, _fact(spark, root))


# Reference SQL (DuckDB dialect, the tables registered as views under their
# names) stating what the exact jobs above return; the tests compare them.

FRAMES_SQL = """
fr AS (
  SELECT game_id, period, game_clock, team_id, player_id,
         avg(location_x) AS x, avg(location_y) AS y, avg(location_z) AS z
  FROM location_data
  WHERE game_id IS NOT NULL AND period IS NOT NULL AND game_clock IS NOT NULL
    AND team_id IS NOT NULL AND player_id IS NOT NULL AND location_x IS NOT NULL
    AND location_y IS NOT NULL
  GROUP BY ALL
)"""

_STEPS_SQL = FRAMES_SQL + """,
st0 AS (
  SELECT game_id, team_id, player_id, period, game_clock,
         CAST(lag(game_clock) OVER w AS DOUBLE) - CAST(game_clock AS DOUBLE) AS dt,
         sqrt(power(lag(x) OVER w - x, 2) + power(lag(y) OVER w - y, 2)) AS len
  FROM fr WHERE player_id <> -1
  WINDOW w AS (PARTITION BY game_id, team_id, player_id, period ORDER BY game_clock DESC)
),
st AS (
  SELECT game_id, team_id, player_id, period, game_clock,
         CASE WHEN dt <= 0.1 THEN dt END AS dt, CASE WHEN dt <= 0.1 THEN len END AS len
  FROM st0
)"""

HOLDERS_SQL = FRAMES_SQL + """,
ball AS (SELECT * FROM fr WHERE player_id = -1),
cand AS (
  SELECT p.game_id, p.period, p.game_clock, p.team_id, p.player_id,
         sqrt(power(p.x - b.x, 2) + power(p.y - b.y, 2)) AS d
  FROM ball b JOIN fr p
    ON p.game_id = b.game_id AND p.period = b.period AND p.game_clock = b.game_clock
  WHERE p.player_id <> -1 AND b.z <= 8
),
held AS (
  SELECT game_id, period, game_clock, team_id, player_id FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, period, game_clock
                                 ORDER BY d, player_id, team_id) AS rn
    FROM cand WHERE d <= 3) WHERE rn = 1
)"""

PLAYER_SECONDS_ON_COURT_SQL = "WITH " + FRAMES_SQL + """
SELECT game_id, team_id, player_id, count(*) AS frames, count(*) * 0.04 AS seconds
FROM fr WHERE player_id <> -1 GROUP BY ALL
"""

PLAYER_DISTANCE_PER_GAME_SQL = "WITH " + _STEPS_SQL + """
SELECT game_id, team_id, player_id, count(dt) AS steps, coalesce(sum(len), 0.0) AS distance_ft
FROM st GROUP BY ALL
"""

PLAYER_SPEED_STATS_SQL = "WITH " + _STEPS_SQL + """
SELECT game_id, team_id, player_id, count(*) AS steps, avg(len / dt) AS mean_speed,
       max(len / dt) AS max_speed
FROM st WHERE dt IS NOT NULL GROUP BY ALL
"""

BALL_POSSESSION_TIME_SQL = "WITH " + HOLDERS_SQL + """
SELECT game_id, team_id, player_id, count(*) AS frames, count(*) * 0.04 AS seconds
FROM held GROUP BY ALL
"""

POSSESSION_RUNS_SQL = "WITH " + HOLDERS_SQL + """,
o AS (
  SELECT *, CASE WHEN lag(team_id) OVER w = team_id THEN 0 ELSE 1 END AS brk
  FROM held WINDOW w AS (PARTITION BY game_id, period ORDER BY game_clock DESC)
),
r AS (
  SELECT *, sum(brk) OVER (PARTITION BY game_id, period ORDER BY game_clock DESC) AS run FROM o
)
SELECT game_id, period, any_value(team_id) AS team_id, max(game_clock) AS start_clock,
       min(game_clock) AS end_clock, count(*) AS frames, count(DISTINCT player_id) AS holders
FROM r GROUP BY game_id, period, run
"""

SHOT_ATTEMPTS_SQL = "WITH " + FRAMES_SQL + """,
s AS (
  SELECT game_id, period, game_clock,
         CASE WHEN sqrt(power(x - 5.25, 2) + power(y - 25, 2)) <= 4 THEN 5.25
              WHEN sqrt(power(x - 88.75, 2) + power(y - 25, 2)) <= 4 THEN 88.75 END AS hoop_x,
         z
  FROM fr WHERE player_id = -1 AND z > 10
),
s1 AS (SELECT game_id, period, hoop_x, game_clock, max(z) AS z FROM s
       WHERE hoop_x IS NOT NULL GROUP BY ALL),
o AS (
  SELECT *, CASE WHEN CAST(lag(game_clock) OVER w AS DOUBLE) - CAST(game_clock AS DOUBLE) <= 0.1
                 THEN 0 ELSE 1 END AS brk
  FROM s1 WINDOW w AS (PARTITION BY game_id, period, hoop_x ORDER BY game_clock DESC)
),
r AS (
  SELECT *, sum(brk) OVER (PARTITION BY game_id, period, hoop_x ORDER BY game_clock DESC) AS run
  FROM o
)
SELECT game_id, period, max(game_clock) AS start_clock, min(game_clock) AS end_clock,
       hoop_x, count(*) AS frames, max(z) AS max_height
FROM r GROUP BY game_id, period, hoop_x, run
"""

COURT_HEATMAP_SQL = "WITH " + FRAMES_SQL + """
SELECT player_id, CAST(floor(x / 2) AS INTEGER) AS cell_x, CAST(floor(y / 2) AS INTEGER) AS cell_y,
       count(*) AS frames
FROM fr GROUP BY ALL
"""

LINEUP_STINTS_SQL = "WITH " + FRAMES_SQL + """,
t AS (
  SELECT game_id, period, game_clock, team_id, list_sort(list(DISTINCT player_id)) AS lineup
  FROM fr WHERE team_id <> -1 GROUP BY ALL
)
SELECT game_id, team_id, lineup, count(*) AS frames, count(*) * 0.04 AS seconds
FROM t WHERE len(lineup) = 5 GROUP BY ALL
"""

TEAMMATE_PAIR_COURT_TIME_SQL = "WITH " + FRAMES_SQL + """
SELECT a.game_id, a.team_id, a.player_id AS player_a, b.player_id AS player_b,
       count(*) AS frames, count(*) * 0.04 AS seconds
FROM fr a JOIN fr b
  ON a.game_id = b.game_id AND a.period = b.period AND a.game_clock = b.game_clock
 AND a.team_id = b.team_id AND a.player_id < b.player_id
WHERE a.team_id <> -1
GROUP BY ALL
"""

TEAM_SPACING_SQL = "WITH " + FRAMES_SQL + """,
t AS (
  SELECT game_id, period, game_clock, team_id FROM fr WHERE team_id <> -1
  GROUP BY ALL HAVING count(DISTINCT player_id) = 5
),
p AS (
  SELECT a.game_id, a.period, a.game_clock, a.team_id,
         avg(sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2))) AS spacing
  FROM fr a JOIN fr b
    ON a.game_id = b.game_id AND a.period = b.period AND a.game_clock = b.game_clock
   AND a.team_id = b.team_id AND a.player_id < b.player_id
  JOIN t ON t.game_id = a.game_id AND t.period = a.period AND t.game_clock = a.game_clock
        AND t.team_id = a.team_id
  GROUP BY ALL
)
SELECT game_id, team_id, count(*) AS frames, avg(spacing) AS mean_spacing FROM p GROUP BY ALL
"""

NEAREST_DEFENDER_DISTANCE_SQL = "WITH " + FRAMES_SQL + """,
d AS (
  SELECT p.game_id, p.team_id, p.player_id, p.period, p.game_clock,
         min(sqrt(power(p.x - q.x, 2) + power(p.y - q.y, 2))) AS d
  FROM fr p JOIN fr q
    ON p.game_id = q.game_id AND p.period = q.period AND p.game_clock = q.game_clock
   AND q.team_id <> p.team_id AND q.team_id <> -1
  WHERE p.player_id <> -1
  GROUP BY ALL
)
SELECT game_id, team_id, player_id, count(*) AS frames, avg(d) AS mean_distance FROM d GROUP BY ALL
"""

PLAYER_GAME_LOG_SQL = "WITH " + _STEPS_SQL + """,
per AS (
  SELECT game_id, team_id, player_id, count(*) AS n, coalesce(sum(len), 0.0) AS dist
  FROM st GROUP BY ALL
),
r AS (
  SELECT DISTINCT game_id, TRY_CAST(team_id AS BIGINT) AS team_id, player_id FROM players_data
)
SELECT r.game_id, r.team_id, r.player_id, coalesce(n, 0) * 0.04 AS seconds,
       coalesce(dist, 0.0) AS distance_ft, coalesce(n, 0) > 0 AS tracked
FROM r LEFT JOIN per USING (game_id, team_id, player_id)
WHERE r.game_id IS NOT NULL AND r.team_id IS NOT NULL AND r.player_id IS NOT NULL
"""
