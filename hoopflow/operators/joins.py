"""Joins of the fact with the per-game dimensions.

The dimensions are per game, so every join key includes ``game_id``.  Both
dimensions are made distinct before the join, so a game loaded twice does
not double the fact rows.  The dimension sides hold one row per rostered
player per game (or one per game), i.e. thousands of times fewer rows than
the fact; Spark's adaptive execution broadcasts them when their measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges
otherwise, so no unchecked broadcast is forced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopflow.schemas import LOCATION, PLAYERS


def join_tracking_players(location: DataFrame, players: DataFrame) -> DataFrame:
    """Every fact row with the roster details of its player in that game and
    team; the ball and unrostered players keep nulls."""
    roster = (
        players.dropDuplicates()
        .select(
            "game_id",
            F.col("team_id").try_cast("bigint").alias("team_id"),
            "player_id",
            "last_name",
            "first_name",
            "jersey_number",
            "position",
        )
    )
    return location.join(roster, ["game_id", "team_id", "player_id"], "left").select(
        *LOCATION.names, "last_name", "first_name", "jersey_number", "position"
    )


def join_tracking_teams(location: DataFrame, teams: DataFrame) -> DataFrame:
    """Every fact row with its game's matchup and the entity's side
    (``home``, ``visitor``, or null for the ball and unknown teams)."""
    matchups = teams.dropDuplicates().select(
        "game_id",
        "home_team_id",
        "visitant_team_id",
        "home_team_name",
        "visitant_team_name",
    )
    joined = location.join(matchups, "game_id", "left")
    side = (
        F.when(F.col("team_id") == F.col("home_team_id"), "home")
        .when(F.col("team_id") == F.col("visitant_team_id"), "visitor")
    )
    return joined.select(*LOCATION.names, "home_team_name", "visitant_team_name", side.alias("side"))


def join_players_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every roster row with its team's name, abbreviation and side in that
    game, matched on the game and the team id text."""
    distinct = teams.dropDuplicates()
    sides = F.array(
        F.struct(
            F.col("home_team_id").cast("string").alias("team_id"),
            F.col("home_team_name").alias("team_name"),
            F.col("home_team_abbreviation").alias("team_abbreviation"),
            F.lit("home").alias("side"),
        ),
        F.struct(
            F.col("visitant_team_id").cast("string").alias("team_id"),
            F.col("visitant_team_name").alias("team_name"),
            F.col("visitant_team_abbreviation").alias("team_abbreviation"),
            F.lit("visitor").alias("side"),
        ),
    )
    team_sides = distinct.select("game_id", F.inline(sides))
    return players.join(team_sides, ["game_id", "team_id"], "left").select(
        *PLAYERS.names, "team_name", "team_abbreviation", "side"
    )
