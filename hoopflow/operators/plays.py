"""Plays read from the tracking fact: frames ready to be drawn, who guarded whom,
on-ball screens, the play-by-play, gapless tracking, and what a new delivery would change.

As in :mod:`hoopflow.operators.motion`, a frame's entities are gathered into an
array, which the sport bounds, and windows cover one game period at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.operators.motion import BALL, ENTITY_KEYS, FRAME_KEYS, STEP_SECONDS, ball_holders, frame_entities, frames, given, holder, shot_attempts
from hoopflow.operators.quality import FRAME_SECONDS, present


def play_frames(location: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per frame of each play, numbered in playing order, with the
    ball's position and the players of both sides by id, named from the game's
    roster.  Rows missing a key or an x-y coordinate are ignored; an entity
    counts once per frame, so repeated loads change nothing.

    Rosters and sides are gathered into one row per game before the join, so
    a frame is joined once instead of once for each player."""
    frame = ["game_id", "event_id", "period", "game_clock"]
    place = F.min(F.struct("location_x", "location_y", "location_z", "team_id")).alias("at")
    entities = present(location, *frame, "player_id", "location_x", "location_y").groupBy(*frame, "player_id").agg(place, F.max("shot_clock").alias("shot_clock"))
    gathered = entities.groupBy(*frame).agg(F.array_sort(F.collect_list(F.struct("player_id", "at"))).alias("all"), F.max("shot_clock").alias("shot_clock"))

    named = present(players.select("game_id", "player_id", "last_name", "jersey_number"), "game_id", "player_id")
    named = named.groupBy("game_id", "player_id").agg(F.min("last_name").alias("last_name"), F.min("jersey_number").alias("jersey_number"))
    rosters = named.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("player_id", F.struct("last_name", "jersey_number")))).alias("roster"))
    sides = teams.groupBy("game_id").agg(F.collect_set("home_team_id").alias("home"), F.collect_set("visitant_team_id").alias("visitor"))
    joined = gathered.join(rosters, "game_id", "left").join(sides, "game_id", "left")

    def player(e: Column) -> Column:
        side = F.when(F.array_contains("home", e["at"]["team_id"]), "home").when(F.array_contains("visitor", e["at"]["team_id"]), "visitor")
        known = F.try_element_at("roster", e["player_id"])
        return F.struct(
            e["player_id"].alias("player_id"),
            e["at"]["team_id"].alias("team_id"),
            side.alias("side"),
            known["last_name"].alias("last_name"),
            known["jersey_number"].alias("jersey_number"),
            e["at"]["location_x"].alias("x"),
            e["at"]["location_y"].alias("y"),
        )

    ball = F.get(F.filter("all", lambda e: e["player_id"] == BALL), 0)["at"]
    order = Window.partitionBy("game_id", "event_id").orderBy("period", F.col("game_clock").desc())
    return joined.select(
        "game_id",
        "event_id",
        F.row_number().over(order).alias("frame"),
        "period",
        "game_clock",
        "shot_clock",
        *[ball[f"location_{axis}"].alias(f"ball_{axis}") for axis in "xyz"],
        F.transform(F.filter("all", lambda e: e["player_id"] != BALL), player).alias("players"),
    )


def _distance(a: Column, b: Column) -> Column:
    """Feet between two entities on the floor."""
    return F.sqrt((a["x"] - b["x"]) * (a["x"] - b["x"]) + (a["y"] - b["y"]) * (a["y"] - b["y"]))


def defensive_matchups(location: DataFrame) -> DataFrame:
    """Per attacker and defender, over all games: in how many games and frames
    the defender was the opponent nearest to the attacker while the attacker's
    team held the ball, how often the attacker held it, and their mean distance
    in feet.  Ties go to the smaller player id, then team id.  Frames without a
    holder or without defenders count for nobody."""

    def guarded(h: Column) -> Column:
        players = F.filter("entities", lambda e: e["player_id"] != BALL)
        attack = F.filter(players, lambda e: e["team_id"] == h["team_id"])
        defence = F.filter(players, lambda e: e["team_id"] != h["team_id"])

        def guard(a: Column, others: Column) -> Column:
            near = F.transform(others, lambda d: F.struct(_distance(a, d).alias("d"), d["player_id"].alias("player_id"), d["team_id"].alias("team_id")))
            return F.struct(a["player_id"].alias("attacker_id"), (a["player_id"] == h["player_id"]).alias("on_ball"), F.array_min(near).alias("by"))

        return given(defence, lambda others: F.transform(attack, lambda a: guard(a, others)))

    # Frames without a holder or defenders give one empty row.  Without "outer" Spark would first compute all pairs to see whether there are any.
    pairs = frame_entities(frames(location)).select("game_id", F.inline_outer(given(holder(F.col("entities")), guarded))).filter("by IS NOT NULL")
    return (
        pairs.groupBy("attacker_id", F.col("by.player_id").alias("defender_id"))
        .agg(F.count_distinct("game_id").alias("games"), F.count("*").alias("frames"), F.count_if("on_ball").alias("on_ball_frames"), F.avg("by.d").alias("mean_distance"))
        .select("attacker_id", "defender_id", "games", "frames", (F.col("frames") * FRAME_SECONDS).alias("seconds"), "on_ball_frames", "mean_distance")
    )


def ball_screens(location: DataFrame, at_defender: float = 3.0, at_holder: float = 10.0) -> DataFrame:
    """On-ball screens: runs of frames, at most 0.1 seconds apart, in which the
    same teammate of the same ball holder stands nearest to the holder's
    defender, within ``at_defender`` feet of the defender and ``at_holder`` feet of the holder.
    Ties go to the smaller player id.  ``switched`` tells whether another
    defender guards the holder when this touch of the ball ends.

    Every step after the gathering of frames works within one game period, so
    the numbering of touches and of screens share one exchange."""
    held = frame_entities(frames(location)).select(*FRAME_KEYS, "entities", holder(F.col("entities")).alias("h")).filter("h IS NOT NULL")

    def nearest(side: Column, to: Column) -> Column:
        def measured(e: Column) -> Column:
            return F.struct(_distance(e, to).alias("d"), *[e[name].alias(name) for name in ("player_id", "team_id", "x", "y")])

        return F.array_min(F.transform(side, measured))

    players = F.filter("entities", lambda e: e["player_id"] != BALL)
    own = F.filter("players", lambda e: e["team_id"] == F.col("h.team_id"))
    found = (
        held.withColumn("players", players)
        .withColumn("at", F.get(F.filter(own, lambda e: e["player_id"] == F.col("h.player_id")), 0))
        .withColumn("guard", nearest(F.filter("players", lambda e: e["team_id"] != F.col("h.team_id")), F.col("at")))
        .withColumn("mate", nearest(F.filter(own, lambda e: e["player_id"] != F.col("h.player_id")), F.col("guard")))
    )
    screener = F.when((F.col("mate.d") <= at_defender) & (_distance(F.col("mate"), F.col("at")) <= at_holder), F.col("mate.player_id"))
    told = found.select(*FRAME_KEYS, "h.team_id", F.col("h.player_id").alias("handler_id"), F.col("guard.player_id").alias("defender_id"), screener.alias("screener_id"))

    period = Window.partitionBy("game_id", "period").orderBy(F.col("game_clock").desc())
    so_far = period.rowsBetween(Window.unboundedPreceding, 0)

    def runs(df: DataFrame, name: str, new: Column) -> DataFrame:
        return df.withColumn("new", F.coalesce(new.cast("int"), F.lit(1))).withColumn(name, F.sum("new").over(so_far))

    handler, pair = F.struct("team_id", "handler_id"), F.struct("team_id", "handler_id", "screener_id")
    touches = runs(told, "touch", F.lag(handler).over(period) != handler)
    touch = Window.partitionBy("game_id", "period", "touch").orderBy(F.col("game_clock").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = touches.withColumn("last_defender", F.last("defender_id", ignorenulls=True).over(touch)).filter("screener_id IS NOT NULL")
    gap = F.lag("game_clock").over(period).cast("double") - F.col("game_clock").cast("double")
    screens = runs(last, "screen", (F.lag(pair).over(period) != pair) | (gap > STEP_SECONDS))
    return (
        screens.groupBy("game_id", "period", "screen", "team_id", "handler_id", "screener_id")
        .agg(
            F.max("game_clock").alias("start_clock"),
            F.min("game_clock").alias("end_clock"),
            F.max_by("defender_id", "game_clock").alias("defender_id"),
            F.min_by("last_defender", "game_clock").alias("last_defender"),
            F.count("*").alias("frames"),
        )
        .select(
            "game_id", "period", "start_clock", "end_clock", "team_id", "handler_id", "screener_id", "defender_id",
            (F.col("last_defender") != F.col("defender_id")).alias("switched"), "frames",
        )
    )


def play_by_play(location: DataFrame, players: DataFrame) -> DataFrame:
    """One row per touch: a run of held frames of one game period with the same
    holder and no shot between, and how it ended: ``shot``, ``pass`` to a
    teammate, ``turnover`` to an opponent, or the period's ``end``.

    A shot belongs to the frame before it, so counting the shots that started by
    a frame's clock tells touches apart and names their outcome in one pass."""
    fr = frames(location)
    shots = shot_attempts(location).select("game_id", "period", F.col("start_clock").alias("game_clock"), F.lit(1).alias("shot"))
    events = ball_holders(fr).withColumn("shot", F.lit(0)).unionByName(shots, allowMissingColumns=True)
    period = Window.partitionBy("game_id", "period")
    order = period.orderBy(F.col("game_clock").desc(), "shot")
    so_far = F.sum("shot").over(order.rowsBetween(Window.unboundedPreceding, 0))
    held = events.select("*", so_far.alias("shots"), F.sum("shot").over(period).alias("all_shots")).filter("shot = 0")
    same = F.struct("team_id", "player_id", "shots")
    new = F.coalesce((F.lag(same).over(order) != same).cast("int"), F.lit(1))
    numbered = held.withColumn("new", new).withColumn("touch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    keys = ["game_id", "period", "touch", "team_id", "player_id", "shots", "all_shots"]
    touches = numbered.groupBy(*keys).agg(F.max("game_clock").alias("start_clock"), F.min("game_clock").alias("end_clock"))
    later = period.orderBy("touch")
    following = {name: F.lead(name).over(later) for name in ("team_id", "player_id", "shots")}
    outcome = (
        F.when(F.coalesce(following["shots"], F.col("all_shots")) > F.col("shots"), "shot")
        .when(following["team_id"].isNull(), "end")
        .when(following["team_id"] == F.col("team_id"), "pass")
        .otherwise("turnover")
    )
    told = touches.select("game_id", "period", "start_clock", "end_clock", "team_id", "player_id", outcome.alias("outcome"), following["player_id"].alias("next_player_id"))
    names = players.groupBy("game_id", "player_id").agg(F.min("last_name").alias("last_name"))
    following_names = names.select("game_id", F.col("player_id").alias("next_player_id"), F.col("last_name").alias("next_last_name"))
    joined = told.join(names, ["game_id", "player_id"], "left").join(following_names, ["game_id", "next_player_id"], "left")
    return joined.select("game_id", "period", "start_clock", "end_clock", "team_id", "player_id", "last_name", "outcome", "next_player_id", "next_last_name")


def continuous_tracking(location: DataFrame, longest: float = 0.5) -> DataFrame:
    """Every entity in every frame once.  Where one is missing between two of its
    positions at most ``longest`` seconds apart, its place is read off the
    straight line between them (``filled``); longer absences stay open."""
    positions = frames(location)
    order = Window.partitionBy("game_id", "period").orderBy(F.col("game_clock").desc())
    numbered = positions.select(*FRAME_KEYS).distinct().withColumn("frame", F.row_number().over(order))
    own = positions.join(numbered, list(FRAME_KEYS))
    track = Window.partitionBy("game_id", "period", "team_id", "player_id").orderBy("frame")
    ahead = own.select("*", *[F.lead(name).over(track).alias(f"next_{name}") for name in ("frame", "game_clock", "x", "y", "z")])
    gone = F.col("game_clock").cast("double") - F.col("next_game_clock").cast("double")
    gaps = ahead.withColumn("gone", gone).filter((F.col("gone") <= longest) & (F.col("next_frame") > F.col("frame") + 1))
    missing = gaps.withColumn("frame", F.explode(F.sequence(F.col("frame") + 1, F.col("next_frame") - 1))).withColumnRenamed("game_clock", "from_clock")
    share = (F.col("from_clock").cast("double") - F.col("game_clock").cast("double")) / F.col("gone")
    between = [(F.col(axis) + (F.col(f"next_{axis}") - F.col(axis)) * share).alias(axis) for axis in "xyz"]
    filled = missing.join(numbered, ["game_id", "period", "frame"]).select(*ENTITY_KEYS, *between, F.lit(True).alias("filled"))
    return positions.select(*ENTITY_KEYS, "x", "y", "z", F.lit(False).alias("filled")).unionByName(filled)


def changed_plays(new: DataFrame, stored: DataFrame, paths: DataFrame) -> DataFrame:
    """How the fact rows ``new`` differ from the ``stored`` ones, play by play:
    rows that only one side holds, repeats counting once and dates aside.
    ``paths`` (``game_id``, ``path``) lists the games to compare.  All rows are
    compared in one grouping instead of a join of both sides."""
    compared = [name for name in stored.columns if name != "game_date"]

    def side(df: DataFrame, mark: int) -> DataFrame:
        return df.join(paths.select("game_id"), "game_id", "left_semi").select(*compared, F.lit(mark).alias("side"))

    rows = side(new, 1).unionByName(side(stored, 2)).groupBy(*compared).agg(F.bit_or("side").alias("sides"))
    counted = rows.groupBy("game_id", "event_id").agg(
        F.count_if(F.col("sides") == 1).alias("new_rows"), F.count_if(F.col("sides") == 2).alias("old_rows"), F.bit_or("sides").alias("held")
    )
    change = F.when(F.col("held") == 1, "added").when(F.col("held") == 2, "removed").otherwise("changed")
    differing = counted.filter("new_rows + old_rows > 0").join(paths, "game_id")
    return differing.select("game_id", "event_id", "path", change.alias("change"), "new_rows", "old_rows")


def archive_dates(ledger: DataFrame) -> DataFrame:
    """(game_id, archive_date) from the names of the archives that games came in,
    ``landing/MM.DD.YYYY.…``; of several dates the one loaded last counts."""
    parts = [F.regexp_extract("path", r"^landing/(\d{2})\.(\d{2})\.(\d{4})\.", place) for place in (3, 1, 2)]
    dated = ledger.select("game_id", "loaded_at", F.concat_ws("-", *parts).try_cast("date").alias("archive_date"))
    return present(dated, "game_id", "archive_date").groupBy("game_id").agg(F.max(F.struct("loaded_at", "archive_date"))["archive_date"].alias("archive_date"))


def missing_roster_rows(players: DataFrame, missing: DataFrame, location: DataFrame) -> DataFrame:
    """A roster row for each of the ``missing`` players (``game_id``, ``team_id``,
    ``player_id``), all null but the ids where no other game's roster has the
    player in that team.  The details come whole from one such row, the one with
    the latest date; the date is the game's own."""
    details = ["last_name", "first_name", "jersey_number", "position"]
    known = players.select("player_id", F.col("team_id").try_cast("bigint").alias("team_id"), F.struct("game_date", "game_id", *details).alias("row"))
    latest = present(known, "player_id", "team_id").groupBy("player_id", "team_id").agg(F.max("row").alias("row"))
    dates = location.groupBy("game_id").agg(F.max("game_date").alias("game_date"))
    found = missing.select("game_id", "team_id", "player_id").join(latest, ["player_id", "team_id"], "left").join(dates, "game_id", "left")
    columns = {name: F.col(f"row.{name}") for name in details} | {"team_id": F.col("team_id").cast("string")}
    return found.select(*[columns.get(name, F.col(name)).alias(name) for name in players.columns], F.col("row").isNotNull().alias("known"))
