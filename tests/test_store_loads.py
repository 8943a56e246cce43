"""Loads into a named store and database, and moving loaded files away. The
game documents are made up for the tests."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from hoopflow.plans import loads


def _land(landing: str, name: str, game: str, moments: int = 1, players: int = 0) -> None:
    def team(n: int) -> dict:
        roster = [{"last": f"L{n}{i}", "first": "F", "id": 10 * n + i, "jersey": "7", "position": "G"} for i in range(players)]
        return {"name": f"Team {n}", "teamid": n, "abbreviation": f"T{n}", "players": roster}

    moment = [1, 1446000000000, 700.0, 20.0, None, [[-1, -1, 5.0, 6.0, 7.0], [1, 11, 1.0, 2.0, 0]]]
    play = {"eventId": "1", "home": team(1), "visitor": team(2), "moments": [moment] * moments}
    os.makedirs(landing, exist_ok=True)
    with open(os.path.join(landing, name), "w") as file:
        json.dump({"gameid": game, "gamedate": "2015-10-27", "events": [play]}, file)


def _database() -> tuple[str, dict[str, str]]:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_a_failed_database_load_moves_nothing(spark, scratch):
    _land(f"{scratch}/landing", "a.json", "0000000001")
    missing = (f"jdbc:derby:memory:t{uuid.uuid4().hex}", _database()[1])  # never created
    with pytest.raises(Exception):
        loads.load_and_retire(spark, f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/store", missing)
    assert "a.json" in os.listdir(f"{scratch}/landing")


NAMES = ("location_data", "players_data", "team_data")
