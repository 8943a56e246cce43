"""Queries over the stored roster (``players_data``) and team (``team_data``)
tables: conflicts, histories, directories, schedules, de-duplication and
width checks, plus the repair of games loaded more than once into the fact.

Every query is grouping, windows and joins on the stored tables; nothing is
gathered on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.schemas import LOCATION, VARCHAR_WIDTHS


def roster_conflicts(players: DataFrame) -> DataFrame:
    """Players whose roster rows disagree: per player and attribute (name
    pair, jersey, position, team), the number of distinct non-null values,
    where there are two or more.

    The four attributes are unpivoted into one column and counted with a
    single grouping, so the roster is shuffled once.
    """
    name = F.when(
        F.col("last_name").isNotNull() | F.col("first_name").isNotNull(),
        # A pair with a null part compares equal to another with the same null.
        F.to_json(F.array("last_name", "first_name")),
    )
    attrs = F.array(
        F.struct(F.lit("name").alias("attribute"), name.alias("value")),
        F.struct(F.lit("jersey_number").alias("attribute"), F.col("jersey_number").alias("value")),
        F.struct(F.lit("position").alias("attribute"), F.col("position").alias("value")),
        F.struct(F.lit("team_id").alias("attribute"), F.col("team_id").alias("value")),
    )
    return (
        players.filter(F.col("player_id").isNotNull())
        .select("player_id", F.inline(attrs))
        .filter(F.col("value").isNotNull())
        .groupBy("player_id", "attribute")
        .agg(F.count_distinct("value").alias("values"))
        .filter(F.col("values") >= 2)
    )


def team_appearances(teams: DataFrame) -> DataFrame:
    """Both sides of each stored team row as ``(team_id, team_name,
    abbreviation, side, game_id, game_date)`` rows."""
    sides = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"),
            F.col("home_team_name").alias("team_name"),
            F.col("home_team_abbreviation").alias("abbreviation"),
            F.lit("home").alias("side"),
        ),
        F.struct(
            F.col("visitant_team_id").alias("team_id"),
            F.col("visitant_team_name").alias("team_name"),
            F.col("visitant_team_abbreviation").alias("abbreviation"),
            F.lit("visitor").alias("side"),
        ),
    )
    return teams.select("game_id", "game_date", F.inline(sides))


def team_name_history(teams: DataFrame) -> DataFrame:
    """Each team's names and abbreviations with the first and last game
    dates and the number of games under them."""
    return (
        team_appearances(teams)
        .filter(F.col("team_id").isNotNull())
        .groupBy("team_id", "team_name", "abbreviation")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count_distinct("game_id").alias("games"),
        )
    )


def player_team_history(players: DataFrame) -> DataFrame:
    """Each player's season split into stints with one team: a stint is a
    maximal run of the player's games (by date, then game id) with one team.

    Runs are numbered with the gaps-and-islands pattern: the difference of
    two row numbers is constant within a run.  One shuffle on player_id; a
    player's rows are one per game, so no group outgrows a season.
    """
    games = (
        players.select("player_id", "team_id", "game_id", "game_date")
        .dropna()
        .dropDuplicates()
    )
    by_player = Window.partitionBy("player_id").orderBy("game_date", "game_id", "team_id")
    by_team = Window.partitionBy("player_id", "team_id").orderBy("game_date", "game_id")
    runs = games.select(
        "*",
        (F.row_number().over(by_player) - F.row_number().over(by_team)).alias("_island"),
        F.row_number().over(by_player).alias("_pos"),
    )
    stints = runs.groupBy("player_id", "team_id", "_island").agg(
        F.min("_pos").alias("_start"),
        F.min_by("game_date", "_pos").alias("first_date"),
        F.max_by("game_date", "_pos").alias("last_date"),
        F.count(F.lit(1)).alias("games"),
    )
    order = Window.partitionBy("player_id").orderBy("_start")
    return stints.select(
        "player_id",
        F.row_number().over(order).cast("int").alias("stint"),
        "team_id",
        "first_date",
        "last_date",
        "games",
    )


def player_directory(players: DataFrame) -> DataFrame:
    """One current record per player: the values of the latest roster row
    (greatest date, nulls last, then greatest game id, then the least of the
    remaining values in code-point order, nulls first) and the player's
    number of distinct games.  One shuffle on player_id for the ranking;
    the game count is a partial aggregate joined on the same key."""
    values = ["last_name", "first_name", "jersey_number", "position", "team_id"]
    ranked = players.filter(F.col("player_id").isNotNull())
    w = Window.partitionBy("player_id").orderBy(
        F.col("game_date").desc_nulls_last(),
        F.col("game_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in values],
    )
    latest = (
        ranked.select("player_id", *values, "game_date", F.row_number().over(w).alias("_rn"))
        .filter("_rn = 1")
        .select("player_id", *values, F.col("game_date").alias("last_game_date"))
    )
    games = ranked.groupBy("player_id").agg(F.count_distinct("game_id").alias("games"))
    return latest.join(games, "player_id").select(
        "player_id", *values, "last_game_date", "games"
    )


def team_games(teams: DataFrame) -> DataFrame:
    """Distinct ``(team_id, game_id, game_date)`` of the stored games, both
    sides, without nulls."""
    return (
        team_appearances(teams)
        .select("team_id", "game_id", "game_date")
        .dropna()
        .dropDuplicates()
    )


def back_to_back_games(teams: DataFrame) -> DataFrame:
    """Team game days that follow a game day of the same team: a self-join of
    per-day game counts on ``(team_id, date - 1)``, both sides shuffled on
    the team."""
    days = team_games(teams).groupBy("team_id", "game_date").agg(
        F.count_distinct("game_id").alias("games_today")
    )
    before = days.select(
        "team_id",
        F.date_add("game_date", 1).alias("game_date"),
        F.col("games_today").alias("games_yesterday"),
    )
    return days.join(before, ["team_id", "game_date"]).select(
        "team_id", "game_date", "games_today", "games_yesterday"
    )


def head_to_head_matchups(teams: DataFrame) -> DataFrame:
    """Games between each unordered pair of teams, and how many of them the
    lower-id team hosted."""
    games = (
        teams.select("game_id", "home_team_id", "visitant_team_id")
        .dropna()
        .filter(F.col("home_team_id") != F.col("visitant_team_id"))
        .dropDuplicates()
    )
    team_a = F.least("home_team_id", "visitant_team_id")
    team_b = F.greatest("home_team_id", "visitant_team_id")
    return (
        games.select(
            team_a.alias("team_a"),
            team_b.alias("team_b"),
            "game_id",
            (F.col("home_team_id") == team_a).alias("_a_home"),
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count_distinct(F.when(F.col("_a_home"), F.col("game_id"))).alias("team_a_home"),
        )
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed: all columns compared, nulls equal."""
    return df.dropDuplicates()


def repair_double_loads(location: DataFrame, teams: DataFrame) -> DataFrame:
    """Undo repeated loads in the fact.  A game with ``k`` team rows was
    loaded ``k`` times, so each distinct fact row of it occurring ``m`` times
    is kept ``max(1, floor(m / k))`` times; frames that a single load
    repeats keep their repeats.  Games without team rows, and rows without a
    game id, pass unchanged.

    Rows are counted per distinct value (a partial aggregate, so repeats
    shrink before the shuffle), joined to the per-game load count (one row
    per game, small next to the fact) and expanded back with ``explode`` of
    ``array_repeat``: memory per row is bounded by that row's multiplicity.
    """
    loads = (
        teams.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    cols = LOCATION.names
    counted = location.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    keep = F.when(
        F.col("_k").isNull(), F.col("_m")
    ).otherwise(F.greatest(F.lit(1), F.floor(F.col("_m") / F.col("_k"))))
    joined = counted.join(loads, "game_id", "left")
    return joined.select(
        *cols, F.explode(F.array_repeat(F.lit(1), keep.cast("int"))).alias("_one")
    ).select(*cols)


def check_varchar_widths(tables: dict[str, DataFrame], widths: dict | None = None) -> DataFrame:
    """Values longer than their database column, counted in characters
    without trailing spaces; nulls never violate.  One row per table,
    column and distinct violating value, with the number of rows holding
    it.  Each table is scanned once, all its text columns unpivoted
    together."""
    widths = widths or VARCHAR_WIDTHS
    parts = []
    for name, df in tables.items():
        cols = widths.get(name, {})
        if not cols:
            continue
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(w).alias("width"))
                for c, w in cols.items()
            ]
        )
        parts.append(
            df.select(F.inline(cells))
            .withColumn("length", F.char_length(F.rtrim("value")).cast("int"))
            .filter(F.col("length") > F.col("width"))
            .groupBy("column_name", "value", "length", "width")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "length", F.col("width").cast("int").alias("width"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def upsert_team_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new team rows into the stored team table so each game keeps one
    row.  ``incoming`` must already hold one row per game (the newest); it
    replaces every stored row of its game.  Other stored games keep one row:
    one with a date if any, then the least by the columns in order, nulls
    first.  Stored rows without a game id are dropped."""
    cols = stored.columns
    others = stored.filter(F.col("game_id").isNotNull()).join(
        incoming.select("game_id").distinct(), "game_id", "left_anti"
    )
    w = Window.partitionBy("game_id").orderBy(
        F.col("game_date").isNull(), *[F.col(c).asc_nulls_first() for c in cols]
    )
    kept = others.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*cols)
    return kept.unionByName(incoming.select(*cols))
