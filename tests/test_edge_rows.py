"""Ledger, join, archive and stream rules on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from hoopflow.operators.joins import join_tracking_players
from hoopflow.schemas import LOCATION, PLAYERS
from hoopflow.sources.archives import scan_archives

T0 = dt.datetime(2016, 1, 2, 10, 0, 0)


def test_distinct_roster_rows_each_join(spark):
    place = (1, 2, 0.0, 0.0, 0.0, 1.0, 1.0, 1, "g", "1", dt.date(2016, 1, 2))
    roster = [("Lee", "Al", 2, "7", "G", "g", "1", day) for day in (dt.date(2016, 1, 2), None, None)]
    joined = join_tracking_players(spark.createDataFrame([place], LOCATION), spark.createDataFrame(roster, PLAYERS))
    assert joined.count() == 2


def test_a_folder_without_archives_gives_no_rows(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as out:
        out.write("no archive")
    assert scan_archives(spark, scratch).collect() == []


def test_reloading_again_changes_nothing(spark, scratch):
    """Two changed files of one game: the newer one is stored, and stays."""
    from hoopflow.plans.loads import reload_changed_into
    from tests.test_validation import GOOD, _files, _moment, _play

    docs = [("old.json", json.dumps(GOOD)), ("new.json", json.dumps({**GOOD, "events": [_play("9", [_moment(5.0, [[1, 2, 3.0, 4.0, 0]])])]}))]
    files = _files(spark, docs)
    ledger = "path string, url string, content_sha256 string, game_id string, loaded_at timestamp"
    spark.createDataFrame([("gone", None, "0", "x", T0)], ledger).write.parquet(f"{scratch}/ingest_log")
    for run in range(3):
        reload_changed_into(spark, files, None, scratch)
        fact = spark.read.parquet(f"{scratch}/location_data").collect()
        assert [(r["event_id"], r["player_id"]) for r in fact] == [("9", 2)], f"run {run}"
        assert spark.read.parquet(f"{scratch}/ingest_log").count() == 2
