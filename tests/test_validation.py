"""Parsing and validation of game documents on small rows built here.

Every document below is made up for the test: invented ids, names and
coordinates, and deliberately broken bodies.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hoopflow.functions.scalars import float32, whole_number
from hoopflow.operators import dimensions, games
from hoopflow.sources.landing import current_game_files

T0 = dt.datetime(2016, 1, 2, 10, 0, 0)


def _player(last, first, pid, jersey, pos, keys=("lastname", "firstname", "playerid", "jersey", "position")):
    return dict(zip(keys, [last, first, pid, jersey, pos]))


def _play(event_id, moments, home_players=None):
    home = {
        "name": "Made Up Hawks",
        "teamid": 101,
        "abbreviation": "MUH",
        "players": home_players
        or [_player("O'Neil", "Zoë", 1, "7", "G"), _player("Smith-Jones", None, 2, "12", "F-C", keys=("a", "b", "c", "d", "e"))],
    }
    visitor = {"name": "Invented Owls", "teamid": 202, "abbreviation": "INO", "players": [_player("Lee Jr.", "Al", 3, "0", "C")]}
    return {"eventId": event_id, "home": home, "visitor": visitor, "moments": moments}


def _moment(clock, entities, shot=24.0):
    return [1, 1451642400000, clock, shot, None, entities]


ENTS = [[-1, -1, 10.5, 20.25, 3.0], [101, 1, 11.0, 20.0, 0], [202, 3, 50.0, 25.0, 0]]

GOOD = {
    "gameid": "0000000001",
    "gamedate": " 2016-1-5 ",
    "events": [_play("1", [_moment(720.0, ENTS), _moment(719.96, ENTS[:2], shot=None)]), _play("2", [])],
}


def _files(spark, rows):
    return spark.createDataFrame(
        [(f"landing/a/{m}", "a.7z", m, T0 + dt.timedelta(seconds=i), b) for i, (m, b) in enumerate(rows)],
        "path string, archive string, member string, modified timestamp, body string",
    )


BROKEN = {
    "truncated.json": (json.dumps(GOOD)[:-7], "not_json"),
    "array.json": ("[1, 2]", "not_object"),
    "noid.json": (json.dumps({**GOOD, "gameid": None}), "no_gameid"),
    "nodate.json": (json.dumps({k: v for k, v in GOOD.items() if k != "gamedate"}), "no_gamedate"),
    "empty.json": (json.dumps({**GOOD, "events": []}), "no_events"),
    "play.json": (json.dumps({**GOOD, "events": [{"eventId": "1", "home": GOOD["events"][0]["home"]}]}), "bad_play"),
    "moment.json": (json.dumps({**GOOD, "events": [_play("1", [[1, 2, 3, 4, 5]])]}), "bad_moment"),
    "entity.json": (json.dumps({**GOOD, "events": [_play("1", [_moment(700.0, [[1, 2, 3, 4]])])]}), "bad_entity"),
}


@pytest.fixture
def parsed(spark):
    rows = [("good.json", json.dumps(GOOD)), ("notes.JSON", json.dumps(GOOD)), ("good.json.bak", json.dumps(GOOD))]
    rows += [(m, b) for m, (b, _) in BROKEN.items()]
    return games.parse_games(current_game_files(_files(spark, rows)))


def test_reasons_name_the_first_broken_rule(parsed):
    got = {r["member"]: r["reason"] for r in games.quarantined(parsed).collect()}
    assert got == {m: reason for m, (_, reason) in BROKEN.items()}


def test_only_json_members_are_read(parsed):
    members = {r["member"] for r in parsed.collect()}
    assert "notes.JSON" not in members and "good.json.bak" in members


def test_rosters_take_values_by_position(parsed):
    valid = games.valid_games(parsed)
    home = dimensions.home_roster(valid).collect()
    assert {(r["last_name"], r["first_name"], r["player_id"], r["team_id"]) for r in home} == {
        ("O'Neil", "Zoë", 1, "101"),
        ("Smith-Jones", None, 2, "101"),
    }
    assert dimensions.distinct_players(valid).count() == 6  # three per file, two files


@pytest.mark.parametrize(
    "text, expected",
    [(" 2016-1-5 ", dt.date(2016, 1, 5)), ("01.12.2015", None), ("2016-02-30", None), ("2016-02-29", dt.date(2016, 2, 29))],
)
def test_game_dates(spark, text, expected):
    doc = json.dumps({**GOOD, "gamedate": text})
    valid = games.valid_games(games.parse_games(_files(spark, [("g.json", doc)])))
    assert valid.first()["game_date"] == expected


def test_latest_delivery_of_a_path_wins(spark):
    newer = json.dumps({**GOOD, "gameid": "0000000002"})
    files = _files(spark, [("g.json", json.dumps(GOOD)), ("g.json", newer)])
    ids = [r["game_id"] for r in games.parse_games(current_game_files(files)).collect()]
    assert ids == ["0000000002"]


def test_headers_name_what_they_lack(spark):
    docs = {
        "a.json": json.dumps({**GOOD, "events": []}),
        "b.json": json.dumps({"gameid": "1", "gamedate": "x"}),
        "c.json": json.dumps({"gameid": 1, "gamedate": "x", "events": []}),
        "d.json": "[]",
        "e.json": "{",
    }
    rows = {r["path"].split("/")[-1]: r for r in games.game_headers(_files(spark, list(docs.items()))).collect()}
    assert rows["a.json"]["reason"] is None and rows["a.json"]["plays"] == 0
    assert rows["b.json"]["reason"] == "no_events"
    assert rows["c.json"]["reason"] == "no_gameid"
    assert rows["d.json"]["reason"] == "not_object"
    assert rows["e.json"]["reason"] == "not_json"


def _reason(spark, body):
    return games.parse_games(_files(spark, [("g.json", body)])).first()["reason"]


def test_only_one_complete_json_value_is_valid(spark):
    good = json.dumps(GOOD)
    broken = [good + " junk", good + good, good.replace('"', "'"), good.replace("720.0", "NaN"), good + "}", ""]
    files = _files(spark, [(f"{i}.json", body) for i, body in enumerate(broken)])
    assert [r["reason"] for r in games.parse_games(files).collect()] == ["not_json"] * len(broken)
    assert [r["reason"] for r in games.game_headers(files).collect()] == ["not_json"] * len(broken)
    assert _reason(spark, f" {good}\n") is None


def test_odd_players_do_not_reject_a_game(spark):
    odd = _play("1", [_moment(720.0, ENTS)], home_players=[["Lee", "Al", 3]])
    parsed = games.parse_games(_files(spark, [("g.json", json.dumps({**GOOD, "events": [odd]}))]))
    assert parsed.first()["reason"] is None
    assert dimensions.distinct_players(games.valid_games(parsed)).count() == 1  # the visitors' only


def test_a_side_given_as_text_is_a_bad_play(spark):
    assert _reason(spark, json.dumps({**GOOD, "events": [{**GOOD["events"][0], "home": "Hawks"}]})) == "bad_play"


def test_casts_take_numbers_only(spark):
    texts = ["7", "7.0", "1e3", "1.5e1", "1.5", "2.5e0", "-0.25", "NaN", "Infinity", "1.5d", "2f", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {r.t: (r.whole, r.real) for r in df.select("t", whole_number(F.col("t")).alias("whole"), float32(F.col("t")).alias("real")).collect()}
    assert rows == {
        "7": (7, 7.0), "7.0": (7, 7.0), "1e3": (1000, 1000.0), "1.5e1": (15, 15.0), "1.5": (None, 1.5), "2.5e0": (None, 2.5), "-0.25": (None, -0.25),
        "NaN": (None, None), "Infinity": (None, None), "1.5d": (None, None), "2f": (None, None), "": (None, None), None: (None, None),
    }
