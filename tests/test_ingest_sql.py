"""The landing-table jobs equal their reference SQL, run by DuckDB on the
same tables, at sf0.01 and on the small table copy with nulls and repeats."""

from __future__ import annotations

import pytest

from hoopflow.plans import ingest as ig
from tests.compare import assert_same_rows
from tests.conftest import data_dir

PAIRS = {
    "tracking_points": (ig.tracking_points, ig.TRACKING_POINTS_SQL),
    "explode_plays": (ig.explode_plays, ig.EXPLODE_PLAYS_SQL),
    "explode_moments": (ig.explode_moments, ig.EXPLODE_MOMENTS_SQL),
    "cast_game_date": (ig.cast_game_date, ig.CAST_GAME_DATE_SQL),
    "game_teams": (ig.game_teams, ig.GAME_TEAMS_SQL),
    "home_roster": (ig.home_roster, ig.HOME_ROSTER_SQL),
    "visitor_roster": (ig.visitor_roster, ig.VISITOR_ROSTER_SQL),
    "union_rosters": (ig.union_rosters, ig.UNION_ROSTERS_SQL),
    "distinct_players": (ig.distinct_players, ig.DISTINCT_PLAYERS_SQL),
    "union_stored_and_new": (ig.union_stored_and_new, ig.UNION_STORED_AND_NEW_SQL),
    "record_loaded_files": (ig.record_loaded_files, ig.RECORD_LOADED_FILES_SQL),
    "late_deliveries": (ig.late_deliveries, ig.LATE_DELIVERIES_SQL),
    "classify_deliveries": (ig.classify_deliveries, ig.CLASSIFY_DELIVERIES_SQL),
    "filter_json_members": (ig.filter_json_members, ig.FILTER_JSON_MEMBERS_SQL),
    "archive_name": (ig.archive_name, ig.ARCHIVE_NAME_SQL),
    "detect_new_urls": (ig.detect_new_urls, ig.DETECT_NEW_URLS_SQL),
    "conform_schema": (ig.conform_schema, ig.CONFORM_SCHEMA_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = PAIRS[name]
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)
