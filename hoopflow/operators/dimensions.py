"""Team and roster rows of each game file, taken from its first play.

A game document repeats both teams' blocks in every play; only the first
play's blocks count.  Player objects are read as ordered maps and their
five values taken by position, because key names differ between feeds.
All work is per-row projection and ``explode`` over the parsed ``plays``
array, so these run in the same stage as the parse, with no shuffle; only
:func:`distinct_players` shuffles, once, to drop repeated roster rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.functions.scalars import whole_number
from hoopflow.schemas import PLAYER_ENTRIES, PLAYERS

# Positional meaning of a player object's five values, in document order.
PLAYER_VALUES = ("last_name", "first_name", "player_id", "jersey_number", "position")

SIDES = ("home", "visitor")


def _first_play(side: str) -> Column:
    return F.get(F.col("plays"), 0)[side]


def game_teams(games: DataFrame) -> DataFrame:
    """One ``team_data`` row per valid game file: both teams' name,
    abbreviation and id from the first play, with the game id and date."""
    home, visitor = _first_play("home"), _first_play("visitor")
    return games.select(
        home["name"].alias("home_team_name"),
        home["abbreviation"].alias("home_team_abbreviation"),
        whole_number(home["teamid"]).alias("home_team_id"),
        visitor["name"].alias("visitant_team_name"),
        visitor["abbreviation"].alias("visitant_team_abbreviation"),
        whole_number(visitor["teamid"]).alias("visitant_team_id"),
        "game_id",
        "game_date",
    )


def raw_roster(games: DataFrame, side: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Untyped roster entries of one side of each file's first play: the raw
    team id and the entry's five raw values (``raw_<name>``), plus the
    ``keep`` columns of the file."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    block = _first_play(side)
    return games.select(
        *keep,
        "game_id",
        "game_date",
        block["teamid"].alias("raw_team_id"),
        F.explode(F.from_json(block["players"], PLAYER_ENTRIES)).alias("entry"),
    ).select(
        *keep,
        "game_id",
        "game_date",
        "raw_team_id",
        *[F.get(F.map_values("entry"), i).alias(f"raw_{name}") for i, name in enumerate(PLAYER_VALUES)],
    )


def raw_rosters(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Untyped roster entries of both sides of each file's first play in one
    pass over the parsed files (home entries first, then visitor): ``side``,
    the raw team id, the entry's five raw values and the ``keep`` columns.
    Both sides come out of one generator, so the files are read and parsed
    once for the two of them."""
    first = F.get(F.col("plays"), 0)
    sides = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                first[side]["teamid"].alias("raw_team_id"),
                first[side]["players"].alias("players"),
            )
            for side in SIDES
        ]
    )
    return (
        games.select(*keep, "game_id", "game_date", F.inline(sides))
        .select(*keep, "game_id", "game_date", "side", "raw_team_id", F.explode(F.from_json("players", PLAYER_ENTRIES)).alias("entry"))
        .select(
            *keep,
            "game_id",
            "game_date",
            "side",
            "raw_team_id",
            *[F.get(F.map_values("entry"), i).alias(f"raw_{name}") for i, name in enumerate(PLAYER_VALUES)],
        )
    )


def typed_roster(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roster entries typed to the ``players_data`` schema; the team id is
    the side's whole-number ``teamid`` written as decimal text."""
    return raw.select(
        *keep,
        F.col("raw_last_name").alias("last_name"),
        F.col("raw_first_name").alias("first_name"),
        whole_number(F.col("raw_player_id")).alias("player_id"),
        F.col("raw_jersey_number").alias("jersey_number"),
        F.col("raw_position").alias("position"),
        F.col("game_id"),
        whole_number(F.col("raw_team_id")).cast("string").alias("team_id"),
        F.col("game_date"),
    )


def side_roster(games: DataFrame, side: str) -> DataFrame:
    """Roster rows of one side (``'home'`` or ``'visitor'``) of every game
    file's first play, in list order, repeats kept."""
    return typed_roster(raw_roster(games, side))


def home_roster(games: DataFrame) -> DataFrame:
    return side_roster(games, "home")


def visitor_roster(games: DataFrame) -> DataFrame:
    return side_roster(games, "visitor")


def union_rosters(games: DataFrame) -> DataFrame:
    """Both sides' roster rows as one multiset (``UNION ALL``), made in one
    pass over the files."""
    return typed_roster(raw_rosters(games))


def distinct_players(games: DataFrame) -> DataFrame:
    """The ``players_data`` rows of each game file: both sides, with rows
    equal in all eight columns kept once per file.

    The file's path is part of the key, so two files holding the same game
    each keep their rows, as loading both stores them.  Rosters are a few
    dozen rows per file, so the shuffle is small next to the fact.
    """
    keep = ("path",)
    both = typed_roster(raw_rosters(games, keep), keep)
    return both.dropDuplicates(["path", *PLAYERS.names]).select(*PLAYERS.names)
