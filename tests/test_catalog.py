"""Catalog tables enforce the database widths; schema discovery merges the
structure of made-up documents."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from hoopflow.operators.catalog import create_tables, discover_schema, type_paths
from hoopflow.operators.sinks import conform


def test_create_tables_enforces_widths(spark, scratch):
    names = create_tables(spark, os.path.join(scratch, "catalog"))
    assert names == [
        "game_facts.ball_and_players_location",
        "teams_dimensions.players_data",
        "teams_dimensions.team_data",
    ]
    create_tables(spark, os.path.join(scratch, "catalog"))  # a second run changes nothing
    # Invented team rows; the second name is one character over the width.
    row = ("Made Up Hawks", "MUH", 1, "Invented Owls", "INO", 2, "0000000001", dt.date(2016, 1, 2))
    good = spark.createDataFrame([row], "a string, b string, c long, d string, e string, f long, g string, h date")
    cols = ["home_team_name", "home_team_abbreviation", "home_team_id", "visitant_team_name",
            "visitant_team_abbreviation", "visitant_team_id", "game_id", "game_date"]
    conform(good.toDF(*cols), "team_data").write.insertInto("teams_dimensions.team_data")
    assert spark.table("teams_dimensions.team_data").count() == 1
    long_name = spark.createDataFrame([("x" * 51,) + row[1:]], good.schema).toDF(*cols)
    with pytest.raises(Exception):
        conform(long_name, "team_data").write.insertInto("teams_dimensions.team_data")
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_type_paths_flatten_objects_and_arrays():
    assert type_paths("OBJECT<a: ARRAY<OBJECT<`b c`: BIGINT>>, d: STRING>") == [
        ("$", "OBJECT"),
        ("$.a", "ARRAY"),
        ("$.a[*]", "OBJECT"),
        ("$.a[*].b c", "BIGINT"),
        ("$.d", "STRING"),
    ]


def test_discover_schema_merges_documents(spark):
    # Two made-up documents whose player objects use different key names.
    docs = [
        {"gameid": "1", "events": [{"home": {"players": [{"lastname": "A"}]}}]},
        {"gameid": "2", "events": [{"home": {"players": [{"last_name": "B"}]}}], "gamedate": "2016-01-01"},
        "not json {",
    ]
    files = spark.createDataFrame([(json.dumps(d) if isinstance(d, dict) else d,) for d in docs], "body string")
    got = {r["path"]: r["type"] for r in discover_schema(files).collect()}
    assert got["$.events[*].home.players[*].lastname"] == "STRING"
    assert got["$.events[*].home.players[*].last_name"] == "STRING"
    assert got["$.gamedate"] == "STRING"


def test_discover_schema_reads_documents_that_one_variant_cannot_hold(spark):
    # A made-up document: the repeated key keeps it, like a very large one, from being one variant.
    body = '{"gameid":"1","gameid":"1","extra":{"x":1.5,"y":1},"events":[{"pad":"x"},{"last":true}]}'
    files = spark.createDataFrame([(body,), ('{"gameid":"2"}',)], "body string")
    assert {tuple(r) for r in discover_schema(files).collect()} == {
        ("$", "OBJECT"), ("$.gameid", "STRING"), ("$.extra", "OBJECT"), ("$.extra.x", "DECIMAL(2,1)"), ("$.extra.y", "BIGINT"),
        ("$.events", "ARRAY"), ("$.events[*]", "OBJECT"), ("$.events[*].pad", "STRING"), ("$.events[*].last", "BOOLEAN"),
    }
