"""Movement analytics over the tracking fact: frames, steps, speed,
distance, possession, shots, court cells, lineups and spacing.

Everything starts from :func:`frames`, which reduces the fact to one row per
game, period, clock, team and player with mean coordinates, so frames
repeated across plays or loads count once.  The fact is shuffled once, by game
and period, for this and all that follows within a period.

Per-frame questions (who holds the ball, who is the nearest opponent, how
spread out a team is) are answered by gathering a frame's entities into an
array and evaluating array expressions on it, instead of self-joining the
fact: a frame holds a ball and about ten players, so the array is bounded by
the sport, not by the data.  Per-player questions (steps, speed, distance)
use windows partitioned by game, team, player and period: a partition is at
most one player's frames of one period.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.operators.quality import FRAME_SECONDS, present

BALL = -1

# Hoop centres in court feet (x); both hoops sit at y = 25.
HOOPS_X = (5.25, 88.75)
HOOP_Y = 25.0

FRAME_KEYS = ("game_id", "period", "game_clock")
ENTITY_KEYS = (*FRAME_KEYS, "team_id", "player_id")

# Consecutive frames more than this many seconds apart are not one step.
STEP_SECONDS = 0.1

# Rows of the fact that one task takes: about ten game periods.  Up to 200 tasks
# Spark shuffles without holding rows in memory, so more are only made where
# tasks would exceed the greater number.
TASK_ROWS, MOST_TASK_ROWS = 250_000, 2_500_000
UNSORTED_TASKS = 200

# Ball handling thresholds, in feet.
HOLD_RADIUS = 3.0
HOLD_MAX_HEIGHT = 8.0


def _tasks(rows: int, at_least: int) -> int:
    """How many tasks share ``rows`` rows of the fact."""
    return max(at_least, min(UNSORTED_TASKS, rows // TASK_ROWS + 1), rows // MOST_TASK_ROWS + 1)


def frames(location: DataFrame) -> DataFrame:
    """One row per game, period, clock, team and player, with the mean of its
    rows' coordinates (``x``, ``y``, ``z`` as doubles).  Rows missing any key
    or x-y coordinate are ignored.

    The rows are shuffled by game and period first: later groupings by frame
    and windows over a period then need no exchange of their own.  The number
    of tasks follows from the number of rows, so that the memory of one stays
    bounded however long the fact is: its rows compress so well that Spark,
    which goes by compressed bytes, would give millions of them to one task."""
    tasks = _tasks(location.count(), location.sparkSession.sparkContext.defaultParallelism)
    return (
        present(location.select(*ENTITY_KEYS, "location_x", "location_y", "location_z"), *ENTITY_KEYS, "location_x", "location_y")
        .repartition(tasks, "game_id", "period")
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.avg("location_x").alias("x"),
            F.avg("location_y").alias("y"),
            F.avg("location_z").alias("z"),
        )
    )


def _distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def steps(fr: DataFrame, max_gap: float = STEP_SECONDS) -> DataFrame:
    """Player frames (ball excluded) with the step into them from the
    previous frame of the same game, team, player and period, clock
    descending: ``dt`` and ``length`` are null when there is no previous
    frame or the clocks are more than ``max_gap`` seconds apart."""
    w = Window.partitionBy("game_id", "team_id", "player_id", "period").orderBy(
        F.col("game_clock").desc()
    )
    players = fr.filter(F.col("player_id") != BALL)
    prev_clock = F.lag("game_clock").over(w)
    prev_x = F.lag("x").over(w)
    prev_y = F.lag("y").over(w)
    with_prev = players.select(
        "game_id",
        "team_id",
        "player_id",
        "period",
        "game_clock",
        (prev_clock.cast("double") - F.col("game_clock").cast("double")).alias("_dt"),
        _distance(prev_x, prev_y, F.col("x"), F.col("y")).alias("_len"),
    )
    is_step = F.col("_dt") <= max_gap
    return with_prev.select(
        "game_id",
        "team_id",
        "player_id",
        "period",
        "game_clock",
        F.when(is_step, F.col("_dt")).alias("dt"),
        F.when(is_step, F.col("_len")).alias("length"),
    )


def player_seconds_on_court(location: DataFrame) -> DataFrame:
    """Frames and seconds (25 per second) each player was tracked per game."""
    return (
        frames(location)
        .filter(F.col("player_id") != BALL)
        .groupBy("game_id", "team_id", "player_id")
        .agg(F.count(F.lit(1)).alias("frames"))
        .withColumn("seconds", F.col("frames") * F.lit(FRAME_SECONDS))
    )


def player_distance_per_game(location: DataFrame) -> DataFrame:
    """Steps and feet run per player and game (0 when the player has no step)."""
    return (
        steps(frames(location))
        .groupBy("game_id", "team_id", "player_id")
        .agg(
            F.count("dt").alias("steps"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("distance_ft"),
        )
    )


def player_speed_stats(location: DataFrame) -> DataFrame:
    """Steps, mean and top speed (feet per second) per player and game."""
    speed = F.col("length") / F.col("dt")
    return (
        steps(frames(location))
        .filter(F.col("dt").isNotNull())
        .groupBy("game_id", "team_id", "player_id")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )


def approx_speed_percentiles(location: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Each player's median, 90th and 99th percentile step speed over all
    games, from a mergeable quantile sketch: partial sketches are built per
    task and merged, so no player's speeds are gathered in one place.  The
    rank error is about ``1 / accuracy`` of the player's steps, and every
    returned value is an observed speed."""
    speed = F.col("length") / F.col("dt")
    return (
        steps(frames(location))
        .filter(F.col("dt").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.percentile_approx(speed, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "player_id",
            "steps",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_players_per_team(location: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team: exact distinct games and a HyperLogLog++ estimate of the
    distinct players it tracked (relative standard deviation ``rsd``)."""
    return (
        location.filter(F.col("team_id").isNotNull() & (F.col("team_id") != BALL))
        .groupBy("team_id")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.approx_count_distinct("player_id", rsd).cast("double").alias("players_estimate"),
        )
    )


def court_heatmap(location: DataFrame, cell: float = 2.0) -> DataFrame:
    """Frames each player (and the ball, -1) spent in each ``cell``-foot
    court cell over the whole table; cells off the court are kept."""
    return (
        frames(location)
        .select(
            "player_id",
            F.floor(F.col("x") / cell).cast("int").alias("cell_x"),
            F.floor(F.col("y") / cell).cast("int").alias("cell_y"),
        )
        .groupBy("player_id", "cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def frame_entities(fr: DataFrame) -> DataFrame:
    """One row per frame (game, period, clock) with its entities as an array
    of ``(team_id, player_id, x, y, z)`` structs."""
    return fr.groupBy(*FRAME_KEYS).agg(
        F.collect_list(F.struct("team_id", "player_id", "x", "y", "z")).alias("entities")
    )


def given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then``
    uses it, also for each element of an array."""
    return F.get(F.transform(F.array(value), then), 0)


def holder(ents: Column) -> Column:
    """Who holds the ball among a frame's entities: the player nearest to it in
    x-y, within 3 feet, while the ball is at most 8 feet high (a struct with
    ``player_id`` and ``team_id``, or null).  Ties go to the smaller player id;
    of several balls the one with the least team id counts."""

    def nearest(ball: Column) -> Column:
        near = F.transform(
            F.filter(ents, lambda e: e["player_id"] != BALL),
            lambda e: F.struct(
                _distance(e["x"], e["y"], ball["x"], ball["y"]).alias("d"),
                e["player_id"].alias("player_id"),
                e["team_id"].alias("team_id"),
            ),
        )
        return F.when(ball["z"] <= HOLD_MAX_HEIGHT, F.array_min(F.filter(near, lambda c: c["d"] <= HOLD_RADIUS)))

    return given(F.array_min(F.filter(ents, lambda e: e["player_id"] == BALL)), nearest)


def ball_holders(fr: DataFrame) -> DataFrame:
    """Frames with a holder (see :func:`holder`).  Columns: game_id, period,
    game_clock, team_id, player_id."""
    held = frame_entities(fr).select(*FRAME_KEYS, holder(F.col("entities")).alias("_h"))
    return held.filter(F.col("_h").isNotNull()).select(
        *FRAME_KEYS, F.col("_h.team_id").alias("team_id"), F.col("_h.player_id").alias("player_id")
    )


def ball_possession_time(location: DataFrame) -> DataFrame:
    """Frames and seconds each player held the ball per game."""
    return (
        ball_holders(frames(location))
        .groupBy("game_id", "team_id", "player_id")
        .agg(F.count(F.lit(1)).alias("frames"))
        .withColumn("seconds", F.col("frames") * F.lit(FRAME_SECONDS))
    )


def _runs(df: DataFrame, part: list[str], order: Column, same: list[str]) -> DataFrame:
    """Number maximal runs of rows with equal ``same`` columns within
    ``part`` in ``order``: adds ``_run``, constant within a run and
    increasing along the order (gaps-and-islands)."""
    w = Window.partitionBy(*part).orderBy(order)
    changed = F.lag(F.struct(*same)).over(w) != F.struct(*same)
    return df.withColumn("_new", F.coalesce(changed, F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def possession_runs(location: DataFrame) -> DataFrame:
    """Team possessions: maximal runs of held frames of one game period, by
    clock descending, whose holders share a team.  Frames without a holder
    are skipped and do not break a run."""
    runs = _runs(
        ball_holders(frames(location)),
        ["game_id", "period"],
        F.col("game_clock").desc(),
        ["team_id"],
    )
    return runs.groupBy("game_id", "period", "team_id", "_run").agg(
        F.max("game_clock").alias("start_clock"),
        F.min("game_clock").alias("end_clock"),
        F.count(F.lit(1)).alias("frames"),
        F.count_distinct("player_id").alias("holders"),
    ).drop("_run")


def passes(location: DataFrame) -> DataFrame:
    """Passes between teammates: consecutive holder runs (same holder) of a
    game period, by clock descending, whose holders differ but share a team.
    Counted per ``(team_id, passer, receiver)`` as ``passes``."""
    runs = _runs(
        ball_holders(frames(location)),
        ["game_id", "period"],
        F.col("game_clock").desc(),
        ["team_id", "player_id"],
    )
    per_run = runs.groupBy("game_id", "period", "_run").agg(
        F.first("team_id").alias("team_id"), F.first("player_id").alias("player_id")
    )
    w = Window.partitionBy("game_id", "period").orderBy("_run")
    linked = per_run.select(
        F.lag("team_id").over(w).alias("from_team"),
        F.lag("player_id").over(w).alias("passer"),
        F.col("team_id"),
        F.col("player_id").alias("receiver"),
    )
    return (
        linked.filter((F.col("from_team") == F.col("team_id")) & (F.col("passer") != F.col("receiver")))
        .groupBy("team_id", "passer", "receiver")
        .agg(F.count(F.lit(1)).alias("passes"))
    )


def shot_attempts(location: DataFrame) -> DataFrame:
    """Shot attempts: maximal runs of ball frames more than 10 feet high and
    within 4 feet (x-y) of a hoop centre, per game, period and hoop, with
    consecutive clocks at most 0.1 s apart."""
    fr = frames(location).filter((F.col("player_id") == BALL) & (F.col("z") > 10.0))
    hoop = F.when(
        _distance(F.col("x"), F.col("y"), F.lit(HOOPS_X[0]), F.lit(HOOP_Y)) <= 4.0, F.lit(HOOPS_X[0])
    ).when(_distance(F.col("x"), F.col("y"), F.lit(HOOPS_X[1]), F.lit(HOOP_Y)) <= 4.0, F.lit(HOOPS_X[1]))
    # A ball frame can repeat under several team ids; one shot frame per clock.
    shots = (
        fr.select("game_id", "period", "game_clock", hoop.alias("hoop_x"), "z")
        .filter(F.col("hoop_x").isNotNull())
        .groupBy("game_id", "period", "hoop_x", "game_clock")
        .agg(F.max("z").alias("z"))
    )
    w = Window.partitionBy("game_id", "period", "hoop_x").orderBy(F.col("game_clock").desc())
    gap = F.lag("game_clock").over(w).cast("double") - F.col("game_clock").cast("double")
    flagged = shots.withColumn("_new", F.coalesce((gap > STEP_SECONDS).cast("int"), F.lit(1))).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return flagged.groupBy("game_id", "period", "hoop_x", "_run").agg(
        F.max("game_clock").alias("start_clock"),
        F.min("game_clock").alias("end_clock"),
        F.count(F.lit(1)).alias("frames"),
        F.max("z").alias("max_height"),
    ).select("game_id", "period", "start_clock", "end_clock", "hoop_x", "frames", "max_height")


def team_frames(fr: DataFrame) -> DataFrame:
    """One row per frame and team (ball excluded) with the team's players in
    that frame as an array of ``(player_id, x, y)`` sorted by player id."""
    return (
        fr.filter(F.col("team_id") != BALL)
        .groupBy(*FRAME_KEYS, "team_id")
        .agg(F.array_sort(F.collect_list(F.struct("player_id", "x", "y"))).alias("players"))
    )


def lineup_stints(location: DataFrame) -> DataFrame:
    """Frames and seconds of every five-man lineup per team and game."""
    tf = team_frames(frames(location))
    lineup = F.transform("players", lambda p: p["player_id"])
    return (
        tf.filter(F.size("players") == 5)
        .groupBy("game_id", "team_id", lineup.alias("lineup"))
        .agg(F.count(F.lit(1)).alias("frames"))
        .withColumn("seconds", F.col("frames") * F.lit(FRAME_SECONDS))
    )


def teammate_pair_court_time(location: DataFrame) -> DataFrame:
    """Frames and seconds each pair of teammates shared the court per game.

    Frames are first counted per distinct set of players on court (a
    lineup), and only each distinct lineup is expanded into its pairs, so
    the pair expansion scales with the number of distinct lineups, not with
    the number of frames."""
    tf = team_frames(frames(location))
    ids = F.transform("players", lambda p: p["player_id"])
    per_lineup = tf.groupBy("game_id", "team_id", ids.alias("ids")).agg(F.count(F.lit(1)).alias("_n"))
    n = F.size("ids")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(
                F.slice("ids", i + 2, n),
                lambda b: F.struct(F.get(F.col("ids"), i).alias("player_a"), b.alias("player_b")),
            ),
        )
    )
    return (
        per_lineup.filter(n >= 2)
        .select("game_id", "team_id", "_n", F.inline(pairs))
        .groupBy("game_id", "team_id", "player_a", "player_b")
        .agg(F.sum("_n").alias("frames"))
        .withColumn("seconds", F.col("frames") * F.lit(FRAME_SECONDS))
    )


def team_spacing(location: DataFrame) -> DataFrame:
    """Mean x-y distance over the ten pairs of a team's five players, per
    frame, averaged per team and game over frames with exactly five."""
    tf = team_frames(frames(location)).filter(F.size("players") == 5)
    idx = F.sequence(F.lit(0), F.lit(4))

    def pair_sum(p: Column) -> Column:
        return F.aggregate(
            idx,
            F.lit(0.0),
            lambda acc, i: acc
            + F.aggregate(
                idx,
                F.lit(0.0),
                lambda acc2, j: acc2
                + F.when(
                    j > i,
                    _distance(F.get(p, i)["x"], F.get(p, i)["y"], F.get(p, j)["x"], F.get(p, j)["y"]),
                ).otherwise(F.lit(0.0)),
            ),
        )

    return (
        tf.select("game_id", "team_id", (pair_sum(F.col("players")) / F.lit(10.0)).alias("spacing"))
        .groupBy("game_id", "team_id")
        .agg(F.count(F.lit(1)).alias("frames"), F.avg("spacing").alias("mean_spacing"))
    )


def nearest_defender_distance(location: DataFrame) -> DataFrame:
    """Per player and game, the mean over frames of the x-y distance to the
    nearest opponent in the same frame (an entity of another team, the
    ball's team -1 excepted); frames without an opponent are skipped."""
    fe = frame_entities(frames(location))

    def per_player(ents: Column) -> Column:
        players = F.filter(ents, lambda e: e["player_id"] != BALL)
        return F.transform(
            players,
            lambda p: F.struct(
                p["team_id"].alias("team_id"),
                p["player_id"].alias("player_id"),
                F.array_min(
                    F.transform(
                        F.filter(ents, lambda q: (q["team_id"] != p["team_id"]) & (q["team_id"] != BALL)),
                        lambda q: _distance(p["x"], p["y"], q["x"], q["y"]),
                    )
                ).alias("d"),
            ),
        )

    return (
        fe.select("game_id", F.inline(per_player(F.col("entities"))))
        .filter(F.col("d").isNotNull())
        .groupBy("game_id", "team_id", "player_id")
        .agg(F.count(F.lit(1)).alias("frames"), F.avg("d").alias("mean_distance"))
    )


def player_game_log(players: DataFrame, location: DataFrame) -> DataFrame:
    """Every rostered player per game with tracked seconds and feet run, zero
    when never tracked.  Seconds and distance come from one pass over the
    frames (steps carry every player frame)."""
    per_player = (
        steps(frames(location))
        .groupBy("game_id", "team_id", "player_id")
        .agg(
            F.count(F.lit(1)).alias("_frames"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("_dist"),
        )
    )
    roster = (
        players.select("game_id", F.col("team_id").try_cast("bigint").alias("team_id"), "player_id")
        .dropna()
        .dropDuplicates()
    )
    j = roster.join(per_player, ["game_id", "team_id", "player_id"], "left")
    return j.select(
        "game_id",
        "team_id",
        "player_id",
        (F.coalesce(F.col("_frames"), F.lit(0)) * F.lit(FRAME_SECONDS)).alias("seconds"),
        F.coalesce(F.col("_dist"), F.lit(0.0)).alias("distance_ft"),
        (F.coalesce(F.col("_frames"), F.lit(0)) > 0).alias("tracked"),
    )


# PageRank damping factor of the passing networks.
DAMPING = 0.85


def _team_pagerank(edges):
    """PageRank of one team's passing graph, solved exactly as a linear
    system (a team's graph has a few dozen nodes at most)."""
    import numpy as np
    import pandas as pd

    team = edges["team_id"].iloc[0]
    nodes = np.union1d(edges["passer"].to_numpy(), edges["receiver"].to_numpy())
    n = len(nodes)
    pos = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((n, n))
    for a, b, c in zip(edges["passer"], edges["receiver"], edges["passes"]):
        w[pos[a], pos[b]] += c
    out = w.sum(axis=1)
    # Transition matrix: out-edges by weight, nodes without passes made
    # spread evenly over all nodes.
    t = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1.0)[:, None], 1.0 / n)
    # r = (1 - d) / n + d * t^T r, with sum(r) = 1.
    a = np.eye(n) - DAMPING * t.T
    r = np.linalg.solve(a, np.full(n, (1.0 - DAMPING) / n))
    r = r / r.sum()
    return pd.DataFrame(
        {
            "team_id": np.full(n, team, dtype="int64"),
            "player_id": nodes.astype("int64"),
            "passes_made": out.astype("int64"),
            "passes_received": w.sum(axis=0).astype("int64"),
            "rank": r,
        }
    )


def pass_network_rank(location: DataFrame) -> DataFrame:
    """PageRank of each team's players in the team's passing network over
    all games.  Passes are counted per (team, passer, receiver) with
    Spark aggregates; only that edge list, a few hundred rows per team,
    reaches Python, one team per group."""
    edges = passes(location)
    return edges.groupBy("team_id").applyInPandas(
        _team_pagerank,
        "team_id long, player_id long, passes_made long, passes_received long, rank double",
    )


def player_court_points(location: DataFrame) -> DataFrame:
    """Per player (ball excluded), over all frames: mean x-y distance to the
    nearer hoop centre (``hoop_distance``) and mean ``|y - 25|``
    (``lateral``)."""
    to_hoop = F.least(
        _distance(F.col("x"), F.col("y"), F.lit(HOOPS_X[0]), F.lit(HOOP_Y)),
        _distance(F.col("x"), F.col("y"), F.lit(HOOPS_X[1]), F.lit(HOOP_Y)),
    )
    return (
        frames(location)
        .filter(F.col("player_id") != BALL)
        .groupBy("player_id")
        .agg(
            F.avg(to_hoop).alias("hoop_distance"),
            F.avg(F.abs(F.col("y") - F.lit(HOOP_Y))).alias("lateral"),
        )
    )


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the centre nearest to (hoop_distance, lateral); ties go to
    the lower index."""
    d = [
        (F.col("hoop_distance") - F.lit(cx)) ** 2 + (F.col("lateral") - F.lit(cy)) ** 2
        for cx, cy in centres
    ]
    best = F.lit(0)
    best_d = d[0]
    for i in range(1, len(d)):
        best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d[i])
    return best


def player_role_clusters(location: DataFrame, k: int = 3, seed: int = 7, max_rounds: int = 100) -> DataFrame:
    """Three court roles by where players stand: k-means over each player's
    (hoop_distance, lateral) point.

    Spark ML's distributed k-means finds the start; Lloyd rounds then run
    as DataFrame aggregates until no assignment changes, so every player
    ends in the cluster whose centroid (the mean of its members) is
    nearest.  Only the ``k`` centroids reach the driver.  The per-player
    points are written once under the checkpoint folder, so every round
    re-reads them instead of re-aggregating the fact.  Clusters are numbered
    by ascending centroid hoop_distance.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from hoopflow.session import stage

    points = stage(player_court_points(location), "court-points")
    vec = VectorAssembler(inputCols=["hoop_distance", "lateral"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned = points.withColumn("cluster", _nearest(centres))
    for _ in range(max_rounds):
        stats = assigned.groupBy("cluster").agg(
            F.avg("hoop_distance").alias("cx"), F.avg("lateral").alias("cy")
        ).collect()
        means = {r["cluster"]: (r["cx"], r["cy"]) for r in stats}
        new = [means.get(i, centres[i]) for i in range(len(centres))]
        moved = max(abs(a - b) for was, now in zip(centres, new) for a, b in zip(was, now))
        if moved < 1e-9 and len(means) == len(centres):  # sums differ a little with the order of their rows
            break
        centres = new
        assigned = points.withColumn("cluster", _nearest(centres))
    else:
        raise RuntimeError(f"players still change clusters after {max_rounds} rounds")
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = F.create_map(*[x for new_i, old in enumerate(order) for x in (F.lit(old), F.lit(new_i))])
    return assigned.select(
        "player_id", "hoop_distance", "lateral", relabel[F.col("cluster")].cast("int").alias("cluster")
    )
