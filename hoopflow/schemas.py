"""Schemas of the raw game documents and of the three stored tables.

The stored tables are the tracking fact (``location_data``), the per-game
roster (``players_data``) and the per-game matchup (``team_data``).  Column
names, order and types are fixed here so every writer and reader agrees.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

LOCATION = StructType(
    [
        StructField("team_id", LongType()),
        StructField("player_id", LongType()),
        StructField("location_x", FloatType()),
        StructField("location_y", FloatType()),
        StructField("location_z", FloatType()),
        StructField("game_clock", FloatType()),
        StructField("shot_clock", FloatType()),
        StructField("period", IntegerType()),
        StructField("game_id", StringType()),
        StructField("event_id", StringType()),
        StructField("game_date", DateType()),
    ]
)

PLAYERS = StructType(
    [
        StructField("last_name", StringType()),
        StructField("first_name", StringType()),
        StructField("player_id", LongType()),
        StructField("jersey_number", StringType()),
        StructField("position", StringType()),
        StructField("game_id", StringType()),
        StructField("team_id", StringType()),
        StructField("game_date", DateType()),
    ]
)

TEAMS = StructType(
    [
        StructField("home_team_name", StringType()),
        StructField("home_team_abbreviation", StringType()),
        StructField("home_team_id", LongType()),
        StructField("visitant_team_name", StringType()),
        StructField("visitant_team_abbreviation", StringType()),
        StructField("visitant_team_id", LongType()),
        StructField("game_id", StringType()),
        StructField("game_date", DateType()),
    ]
)

STORED = {"location_data": LOCATION, "players_data": PLAYERS, "team_data": TEAMS}

# Database column widths of the stored tables' text columns (varchar(n)).
VARCHAR_WIDTHS = {
    "location_data": {"game_id": 10, "event_id": 3},
    "players_data": {
        "last_name": 50,
        "first_name": 50,
        "jersey_number": 3,
        "position": 10,
        "game_id": 10,
        "team_id": 20,
    },
    "team_data": {
        "home_team_name": 50,
        "home_team_abbreviation": 3,
        "visitant_team_name": 50,
        "visitant_team_abbreviation": 3,
        "game_id": 10,
    },
}

# A side of a play.  Players stay JSON text until a roster is wanted, so that
# an odd list of players cannot reject its game.
_SIDE = StructType(
    [
        StructField("name", StringType()),
        StructField("teamid", StringType()),
        StructField("abbreviation", StringType()),
        StructField("players", StringType()),
    ]
)

# Players are objects whose key names vary between feeds, so they are read as
# ordered maps and their values taken by position.
PLAYER_ENTRIES = ArrayType(MapType(StringType(), StringType()))

# A moment mixes numbers, null and a nested entity list, so its items are
# read as text; the entity list comes back as JSON text and is parsed again.
_PLAY = StructType(
    [
        StructField("eventId", StringType()),
        StructField("home", _SIDE),
        StructField("visitor", _SIDE),
        StructField("moments", ArrayType(ArrayType(StringType()))),
    ]
)

CORRUPT = "_corrupt"

GAME = StructType(
    [
        StructField("gameid", StringType()),
        StructField("gamedate", StringType()),
        StructField("events", ArrayType(_PLAY)),
    ]
)

ENTITIES = ArrayType(ArrayType(StringType()))
