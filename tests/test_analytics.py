"""Checks of the jobs without an exact SQL statement: estimates against
exact counts, PageRank against a brute-force power iteration, k-means
against its laws, and the preview against the table."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from hoopflow.operators import motion, plays
from hoopflow.plans import ingest, movement, stored_tables
from hoopflow.session import table
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_player_estimate(spark, folder):
    root = data_dir(folder)
    got = {r["team_id"]: r for r in movement.approx_distinct_players_per_team(spark, root).collect()}
    _, exact = duck(
        root,
        "SELECT team_id, count(DISTINCT game_id), count(DISTINCT player_id) FROM location_data "
        "WHERE team_id IS NOT NULL AND team_id <> -1 GROUP BY 1",
    )
    assert set(got) == {t for t, _, _ in exact}
    for team, games, players in exact:
        assert got[team]["games"] == games
        assert abs(got[team]["players_estimate"] - players) <= 0.05 * max(players, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_percentiles_lie_within_rank_error(spark, folder):
    root = data_dir(folder)
    got = {r["player_id"]: r for r in movement.approx_speed_percentiles(spark, root).collect()}
    _, speeds = duck(root, "WITH " + movement._STEPS_SQL + " SELECT player_id, len / dt FROM st WHERE dt IS NOT NULL")
    by_player = defaultdict(list)
    for pid, v in speeds:
        by_player[pid].append(v)
    assert set(got) == set(by_player)
    for pid, values in by_player.items():
        values.sort()
        n = len(values)
        assert got[pid]["steps"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[pid][col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _pagerank(edges, d=0.85, rounds=500):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(nodes)
    out = Counter()
    for a, _, c in edges:
        out[a] += c
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a, b, c in edges:
            nxt[b] += d * r[a] * c / out[a]
        r = nxt
    return r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pass_network_rank_matches_power_iteration(spark, folder):
    root = data_dir(folder)
    fact = spark.read.parquet(f"{root}/location_data.parquet")
    edges = motion.passes(fact).collect()
    got = {(r["team_id"], r["player_id"]): r for r in movement.pass_network_rank(spark, root).collect()}
    teams = defaultdict(list)
    for e in edges:
        teams[e["team_id"]].append((e["passer"], e["receiver"], e["passes"]))
    assert len(got) == sum(len({a for a, _, _ in es} | {b for _, b, _ in es}) for es in teams.values())
    for team, es in teams.items():
        ranks = _pagerank(es)
        assert abs(sum(ranks.values()) - 1.0) < 1e-9
        for player, rank in ranks.items():
            row = got[(team, player)]
            assert abs(row["rank"] - rank) < 1e-6
            assert row["passes_made"] == sum(c for a, _, c in es if a == player)
            assert row["passes_received"] == sum(c for _, b, c in es if b == player)


def test_pagerank_of_a_made_up_graph(spark):
    # A three-player team that passes in a line; the last player never passes.
    edges = spark.createDataFrame(
        [(7, 1, 2, 3), (7, 2, 3, 1), (7, 2, 1, 1)], "team_id long, passer long, receiver long, passes long"
    )
    got = {r["player_id"]: r["rank"] for r in edges.groupBy("team_id").applyInPandas(
        motion._team_pagerank, "team_id long, player_id long, passes_made long, passes_received long, rank double"
    ).collect()}
    want = _pagerank([(1, 2, 3), (2, 3, 1), (2, 1, 1)])
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_role_clusters_keep_the_k_means_laws(spark, folder):
    rows = movement.player_role_clusters(spark, data_dir(folder)).collect()
    pts = np.array([[r["hoop_distance"], r["lateral"]] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    assert set(lab) == {0, 1, 2}
    cent = np.array([pts[lab == k].mean(axis=0) for k in range(3)])
    assert list(np.argsort(cent[:, 0])) == [0, 1, 2]
    dist = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    assert np.all(dist[np.arange(len(lab)), lab] <= dist.min(axis=1) + 1e-9)


@pytest.mark.parametrize(
    "preview, name",
    [
        (stored_tables.preview_table, "location_data"),
        (stored_tables.preview_players_data, "players_data"),
        (stored_tables.preview_team_data, "team_data"),
    ],
)
def test_preview_rows_come_from_the_table(spark, preview, name):
    root = data_dir("sf0.01")
    rows = preview(spark, root).collect()
    table = Counter(tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").collect())
    assert len(rows) == min(10, table.total())
    for row, n in Counter(tuple(r) for r in rows).items():
        assert table[row] >= n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_schema_counts(spark, folder):
    root = data_dir(folder)
    got = {(r["table_name"], r["column_name"]): (r["raw_values"], r["lost"]) for r in ingest.conform_schema(spark, root).collect()}
    assert len(got) == 11 + 8 + 8
    fact_rows = ingest.tracking_points(spark, root).count()
    assert got[("location_data", "game_id")] == (fact_rows, 0)
    assert got[("location_data", "team_id")][0] == fact_rows
    teams = ingest.game_teams(spark, root).count()
    assert got[("team_data", "game_id")] == (teams, 0)


def test_tasks_grow_with_the_fact(spark, monkeypatch):
    monkeypatch.setattr(motion, "TASK_ROWS", 100, raising=False)
    rows = spark.range(5000).selectExpr(
        "CAST(id % 500 AS STRING) AS game_id", "CAST(id % 4 AS INT) AS period", "CAST(id AS FLOAT) AS game_clock", "id % 3 AS team_id", "id AS player_id",
        *[f"CAST(1 AS FLOAT) AS location_{axis}" for axis in "xyz"],
    )
    assert motion.frames(rows).rdd.getNumPartitions() == 51
    assert motion._tasks(1_000_000_000, 8) == 401
