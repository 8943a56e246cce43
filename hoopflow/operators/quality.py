"""Checks and summaries over the stored tracking fact (``location_data``).

The fact is the one table that grows with the data (millions of rows per
game-season at full scale), so every query here aggregates it with a
partial (map-side) aggregate before any shuffle, or joins it only against
per-game-sized keys.  Nothing is collected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Court size in feet.
COURT_X = 94.0
COURT_Y = 50.0

# Seconds between frames at 25 frames per second.
FRAME_SECONDS = 0.04


def out_of_court(x: Column, y: Column, z: Column) -> Column:
    """True when a position lies outside the court (0-94 by 0-50 feet,
    bounds included) or below the floor, or a coordinate is NaN; null when
    every failing test involves a null."""
    def outside(c: Column, lo: float, hi: float | None) -> Column:
        test = (c < lo) | F.isnan(c)
        return test if hi is None else test | (c > hi)

    return outside(x, 0.0, COURT_X) | outside(y, 0.0, COURT_Y) | outside(z, 0.0, None)


def present(df: DataFrame, *names: str) -> DataFrame:
    """Rows without a null in the named columns, or in any.  Unlike ``dropna``
    it keeps rows whose number is NaN."""
    return df.filter(reduce(and_, [F.col(name).isNotNull() for name in names or df.columns]))


def out_of_court_points(location: DataFrame) -> DataFrame:
    """Every fact row, with its multiplicity, positioned off the court."""
    return location.filter(
        out_of_court(F.col("location_x"), F.col("location_y"), F.col("location_z"))
    )


def period_summary(location: DataFrame) -> DataFrame:
    """Per game and period: distinct frame clocks, the clock range and the
    tracked seconds at 25 frames per second."""
    return (
        present(location.select("game_id", "period", "game_clock"))
        .groupBy("game_id", "period")
        .agg(
            F.count_distinct("game_clock").alias("frames"),
            F.max("game_clock").alias("first_clock"),
            F.min("game_clock").alias("last_clock"),
        )
        .withColumn("tracked_seconds", F.col("frames") * F.lit(FRAME_SECONDS))
    )


def play_duration_stats(location: DataFrame) -> DataFrame:
    """Per play: distinct (period, clock) frames, first period, start and
    end clock and the duration between them."""
    return (
        location.filter(F.col("game_id").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("game_id", "event_id")
        .agg(
            F.count_distinct(F.when(F.col("period").isNotNull() & F.col("game_clock").isNotNull(), F.struct("period", "game_clock"))).alias("frames"),
            F.min("period").alias("period"),
            F.max("game_clock").alias("start_clock"),
            F.min("game_clock").alias("end_clock"),
        )
        .withColumn(
            "duration",
            F.col("start_clock").cast("double") - F.col("end_clock").cast("double"),
        )
    )


def duplicate_frames_across_plays(location: DataFrame) -> DataFrame:
    """Moments (game, period, exact clock) that the feed lists under two or
    more plays, with the number of plays and of fact rows."""
    return (
        present(location.select("game_id", "period", "game_clock", "event_id"))
        .groupBy("game_id", "period", "game_clock")
        .agg(
            F.count_distinct("event_id").alias("plays"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("plays") >= 2)
    )


def tracking_quality_report(location: DataFrame, teams: DataFrame) -> DataFrame:
    """Per game: rows, moments, ball rows, moments without a ball, rows
    without a shot clock, off-court rows and stored loads.

    Two aggregation levels: first per moment (one row per game, play,
    period and clock, with its row counts), then per game.  The first level
    is a partial aggregate, so the fact is reduced before its one shuffle.
    """
    facts = location.filter(F.col("game_id").isNotNull())
    off = F.coalesce(
        out_of_court(F.col("location_x"), F.col("location_y"), F.col("location_z")),
        F.lit(False),
    )
    per_moment = facts.groupBy("game_id", "event_id", "period", "game_clock").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("player_id") == -1, 1)).alias("ball_rows"),
        F.count(F.when(F.col("shot_clock").isNull(), 1)).alias("null_shot_clock_rows"),
        F.count(F.when(off, 1)).alias("out_of_court_rows"),
    )
    per_game = per_moment.groupBy("game_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("moments"),
        F.sum("ball_rows").alias("ball_rows"),
        F.count(F.when(F.col("ball_rows") == 0, 1)).alias("moments_without_ball"),
        F.sum("null_shot_clock_rows").alias("null_shot_clock_rows"),
        F.sum("out_of_court_rows").alias("out_of_court_rows"),
    )
    loads = teams.filter(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("loads")
    )
    return per_game.join(loads, "game_id", "left").select(
        "game_id",
        *[F.col(c).cast("long").alias(c) for c in ("rows", "moments", "ball_rows", "moments_without_ball", "null_shot_clock_rows", "out_of_court_rows")],
        F.coalesce(F.col("loads"), F.lit(0)).cast("long").alias("loads"),
    )


def frame_gaps(location: DataFrame, max_step: float = 0.1) -> DataFrame:
    """Holes inside a play: consecutive distinct moments of one game, play
    and period, by clock descending, more than ``max_step`` seconds apart.
    Moments are distinct first (a partial aggregate), then ordered in a
    window per play and period: a play is a few hundred moments at most."""
    moments = (
        present(location.select("game_id", "event_id", "period", "game_clock"))
        .dropDuplicates()
    )
    w = Window.partitionBy("game_id", "event_id", "period").orderBy(F.col("game_clock").desc())
    prev = F.lag("game_clock").over(w)
    stepped = moments.select(
        "game_id",
        "event_id",
        "period",
        prev.alias("from_clock"),
        F.col("game_clock").alias("to_clock"),
    ).withColumn(
        "seconds", F.col("from_clock").cast("double") - F.col("to_clock").cast("double")
    )
    return stepped.filter(F.col("seconds") > max_step)


def unrostered_tracked_players(location: DataFrame, players: DataFrame) -> DataFrame:
    """Players tracked in a game but on no roster row of that game and team:
    tracked keys are counted first (a partial aggregate per game, team and
    player), then anti-joined against the roster keys."""
    tracked = (
        location.filter(F.col("player_id") != -1)
        .select("game_id", "team_id", "player_id")
        .dropna()
        .groupBy("game_id", "team_id", "player_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rostered = players.select(
        "game_id", F.col("team_id").try_cast("bigint").alias("team_id"), "player_id"
    ).dropna().dropDuplicates()
    return tracked.join(rostered, ["game_id", "team_id", "player_id"], "left_anti")


def untracked_roster_players(players: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct roster entries whose player never appears in that game's
    tracking."""
    roster = (
        players.select("game_id", "team_id", "player_id", "last_name", "first_name")
        .filter(F.col("game_id").isNotNull() & F.col("player_id").isNotNull())
        .dropDuplicates()
    )
    tracked = location.select("game_id", "player_id").dropna().dropDuplicates()
    return roster.join(tracked, ["game_id", "player_id"], "left_anti").select(
        "game_id", "team_id", "player_id", "last_name", "first_name"
    )
