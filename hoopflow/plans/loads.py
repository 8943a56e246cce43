"""Load jobs: landed game files into the three stored tables, as Parquet
datasets and JDBC tables, in batch.

Every file is parsed once: the parsed files are written once under the
checkpoint folder and every output (fact, roster, teams, ledger rows,
quarantine) is read from that copy.  A lost executor then re-reads written
files instead of re-parsing multi-megabyte documents, and the plans of the
outputs stay independent of each other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.functions.scalars import archive_name, sha256_hex, stripped
from hoopflow.operators import dimensions, games, plays, quality, sinks, stored, tracking
from hoopflow.operators.compaction import merge_small_files
from hoopflow.operators.database import Target, append_once, differences, replace_games
from hoopflow.operators.ledger import detect_new_urls
from hoopflow.plans.ingest import VALID_FILES_CTE
from hoopflow.schemas import STORED, TEAMS
from hoopflow.session import run_folder, stage, table
from hoopflow.sources.folder import landing_folder, move_files
from hoopflow.sources.landing import current_game_files, latest_per_path
from hoopflow.sources.stored import read_stored

# Session settings naming the database the loads write to.  Without them a
# local session uses a database private to its process (embedded Derby, in
# memory); on a cluster each executor would fill its own, so a URL is required.
JDBC_URL_CONF = "spark.hoopflow.jdbc.url"
JDBC_DRIVER_CONF = "spark.hoopflow.jdbc.driver"
JDBC_USER_CONF = "spark.hoopflow.jdbc.user"
JDBC_PASSWORD_CONF = "spark.hoopflow.jdbc.password"

_DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_target(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """URL and connection properties of the database to load into."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    props: dict[str, str] = {}
    if not url:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"set {JDBC_URL_CONF} to the database that the executors share")
        url = f"jdbc:derby:memory:hoopflow_{uuid.uuid4().hex};create=true"
        props["driver"] = _DERBY_DRIVER
    driver = spark.conf.get(JDBC_DRIVER_CONF, None)
    if driver:
        props["driver"] = driver
    for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF)):
        value = spark.conf.get(conf, None)
        if value:
            props[key] = value
    return url, props


def parsed_files(files: DataFrame) -> DataFrame:
    """Every column of the parse of ``files``, the body's SHA-256, and the body
    itself only for files that fail validation (for the quarantine)."""
    parsed = games.parse_games(files)
    keep = [c for c in parsed.columns if c != "body"]
    return parsed.select(
        *keep,
        sha256_hex(F.col("body")).alias("content_sha256"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )


def staged_parse(files: DataFrame, name: str) -> DataFrame:
    """Parse ``files`` once and write the result under the checkpoint folder."""
    return stage(parsed_files(files), name)


def load_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    """The three stored tables' new rows from parsed files: fact rows,
    roster rows with each file's repeats kept once, one team row per file."""
    valid = games.valid_games(parsed)
    return {
        "location_data": tracking.tracking_points(valid),
        "players_data": dimensions.distinct_players(valid),
        "team_data": dimensions.game_teams(valid),
    }


def ledger_rows(parsed: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """One ``ingest_log`` row per valid parsed file.  The link is the
    manifest link whose archive name is the file's archive, when known."""
    valid = parsed.filter(F.col("reason").isNull()).select(
        "path", "archive", "game_id", "content_sha256"
    )
    if manifest is not None:
        links = (
            manifest.select(stripped("url").alias("url"))
            .filter(F.col("url") != "")
            .select("url", archive_name(F.col("url")).alias("archive"))
            .groupBy("archive")
            .agg(F.min("url").alias("url"))
        )
        valid = valid.join(links, "archive", "left")
    else:
        valid = valid.withColumn("url", F.lit(None).cast("string"))
    return valid.select(
        "path", "url", "content_sha256", "game_id", F.current_timestamp().alias("loaded_at")
    )


def load_into(
    files: DataFrame,
    store: str,
    database: Target | None = None,
    manifest: DataFrame | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append the games of ``files`` (current game files) to the store at
    ``store`` and, with ``database`` (URL and properties), to its tables.
    The store holds the three stored tables, the ``quarantine`` of invalid
    files with reason and body, the ``ingest_log`` and a ``width_report`` of
    values over the database widths, written before the database is.

    A load that breaks off is finished by calling this again with the same
    ``load`` name, also from another session: what it has stored is kept and
    nothing is stored twice.  The files are parsed once, by the first call, and
    a finished load adds nothing.  Returns the parsed files, once all of them
    are stored."""
    load = load or uuid.uuid4().hex
    work = os.path.join(store, "loads", load)
    parsed = sinks.write_once(parsed_files(files), os.path.join(work, "parsed"))

    def add(df: DataFrame, name: str) -> DataFrame:
        return sinks.append_files_once(df, os.path.join(store, name), os.path.join(work, name), load)

    add(games.quarantined(parsed), "quarantine")
    stored_rows = {name: add(sinks.conform(df, name), name) for name, df in load_outputs(parsed).items()}
    add(stored.check_varchar_widths(stored_rows), "width_report")
    if database is not None:
        for name in ("team_data", "location_data", "players_data"):
            append_once(stored_rows[name], name, load, database)
    add(ledger_rows(parsed, manifest), "ingest_log")
    return parsed


def load_games(spark: SparkSession, root: str) -> DataFrame:
    """Load every current game file of the landing table under ``root`` into a
    fresh store and the session's database, in one run (see :func:`load_into`).
    Returns the fact rows this run appended."""
    store = run_folder(spark, "load-games")
    load_into(current_game_files(table(spark, root, "game_files")), store, jdbc_target(spark), table(spark, root, "url_manifest"))
    return read_stored(spark, os.path.join(store, "location_data"), "location_data")


def newest_per_game(df: DataFrame) -> DataFrame:
    """Rows of ``df`` (with ``game_id``, ``modified``, ``path``) of each
    game's newest file: latest ``modified``, then greatest ``path``.  Only these
    keys are compared; the documents stay where they are."""
    newest = df.groupBy("game_id").agg(F.max(F.struct("modified", "path")).alias("_newest")).select("game_id", "_newest.*")
    return df.join(newest, ["game_id", "modified", "path"], "left_semi")


def changed_files(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid parsed files whose path and content hash match no ledger row
    (new paths included)."""
    pairs = ledger.select("path", "content_sha256").distinct()
    valid = parsed.filter(F.col("reason").isNull())
    return valid.join(pairs, ["path", "content_sha256"], "left_anti")


def reload_changed_into(
    spark: SparkSession,
    files: DataFrame,
    manifest: DataFrame | None,
    store: str,
    database: Target | None = None,
) -> DataFrame:
    """Replace, in the store at ``store`` (the three tables laid out in
    ``game_id=...`` folders, plus ``ingest_log``) and with ``database`` in its
    tables too, every game that has a changed or new current file by that
    file's rows, and log the loaded files.  A game keeps no old row in any
    table.  Only the replaced games are rewritten; files whose content was
    already loaded add nothing, so a second run changes nothing, and one after
    a run that broke off finishes it.  Invalid files go to ``quarantine`` and
    values over the database widths to ``width_report``, before the database is
    written.  Returns the ledger rows written."""
    ledger = spark.read.parquet(os.path.join(store, "ingest_log"))
    # Changed files that a newer one of their game has overtaken are remembered, so no later run takes them for news.
    overtaken = os.path.join(store, "overtaken_files")
    spark.createDataFrame([], "path string, content_sha256 string").write.mode("append").parquet(overtaken)
    seen = ledger.select("path", "content_sha256").unionByName(spark.read.schema("path string, content_sha256 string").parquet(overtaken))
    parsed = staged_parse(files, "reload-parse")
    games.quarantined(parsed).write.mode("append").parquet(os.path.join(store, "quarantine"))
    changed = stage(changed_files(parsed, seen), "reload-changed")
    chosen = stage(newest_per_game(changed), "reload-chosen")
    rows = {name: stage(sinks.conform(df, name), f"reload-{name}") for name, df in load_outputs(chosen).items()}
    stored.check_varchar_widths(rows).write.mode("append").parquet(os.path.join(store, "width_report"))
    for name, df in rows.items():
        sinks.replace_games_parquet(df, os.path.join(store, name), name, chosen)
    if database is not None:
        replace_games(rows, chosen, database)
    logged = stage(ledger_rows(chosen, manifest), "reload-ledger")
    logged.write.mode("append").parquet(os.path.join(store, "ingest_log"))
    changed.join(chosen, ["path", "content_sha256"], "left_anti").select("path", "content_sha256").write.mode("append").parquet(overtaken)
    return logged


def ingest_new_archives(
    spark: SparkSession,
    manifest: DataFrame,
    deliveries: DataFrame,
    store: str,
    database: Target | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Take in the archives behind the links of ``manifest`` that no earlier
    load came from: the current files of ``deliveries`` that an archive of that
    name delivered are loaded as by :func:`reload_changed_into`.  Links without
    a delivered archive are added to ``missing_archives`` in the store.  Only
    when all rows are stored are the valid delivered files logged with their
    link and, with ``archive``, moved there (``deliveries`` then has their
    ``uri``).  Returns the ledger rows of the games this run wrote."""
    ledger = spark.read.parquet(os.path.join(store, "ingest_log"))
    links = stage(detect_new_urls(manifest, ledger), "new-links")
    named = deliveries.where(F.col("archive").isNotNull())
    links.join(named.select("archive"), "archive", "left_anti").select("url", "archive", F.current_timestamp().alias("looked_at")).write.mode("append").parquet(
        os.path.join(store, "missing_archives")
    )
    current = latest_per_path(deliveries).join(links.select("archive"), "archive", "left_semi")
    files = stage(current.where(F.col("member").contains(".json")), "new-deliveries")
    written = reload_changed_into(spark, files, links, store, database)
    delivered = stage(parsed_files(files).where(F.col("reason").isNull()).drop("plays", "body"), "delivered-games")
    # Files that added nothing are logged too, so that their links count as taken.
    rest = ledger_rows(delivered.withColumn("reason", F.lit(None).cast("string")), links).join(written, ["path", "content_sha256"], "left_anti")
    rest.select(written.columns).write.mode("append").parquet(os.path.join(store, "ingest_log"))
    if archive is not None:
        stage(delivered.select("uri", "path").mapInPandas(move_files(archive), "path string, moved boolean"), "retired-files")
    return written


def upsert_teams_into(spark: SparkSession, files: DataFrame, store: str, database: Target | None = None) -> DataFrame:
    """Merge the team rows of the valid ``files`` into the ``team_data`` of the
    store at ``store`` (in ``game_id=...`` folders) and of ``database``, so that
    each game keeps one row, the newest file's.  Each place is merged with what
    it holds itself; only games whose rows change are written.  Returns the
    store's merged table."""
    newest = newest_per_game(stage(parsed_files(files).where(F.col("reason").isNull()), "upsert-parse"))
    rows = stage(sinks.conform(dimensions.game_teams(newest), "team_data"), "upsert-rows")
    path = os.path.join(store, "team_data")

    def merge(held: DataFrame) -> tuple[DataFrame, DataFrame]:
        merged = stage(sinks.conform(stored.upsert_team_rows(held, rows), "team_data"), "upsert-merged")
        games_changed = stage(differences(merged, held).select("game_id").distinct(), "upsert-changed")
        same = F.col("game_id").eqNullSafe(F.col("_changed"))
        return merged.join(games_changed.select(F.col("game_id").alias("_changed")), same, "left_semi"), games_changed

    changed, which = merge(read_stored(spark, path, "team_data"))
    sinks.replace_games_parquet(changed, path, "team_data", which)
    if database is not None:
        url, properties = database
        changed, which = merge(sinks.read_jdbc(spark, url, "team_data", properties))
        replace_games({"team_data": changed}, which, database)
    return read_stored(spark, path, "team_data")


def load_and_retire(
    spark: SparkSession, landing: str, archive: str, store: str, database: tuple[str, dict[str, str]] | None = None
) -> DataFrame:
    """Load the game files lying under ``landing`` into ``store`` and
    ``database`` (see :func:`load_into`) and, only after both hold their
    rows, move every valid game file to ``archive`` at the same relative
    path.  Invalid files and other members stay.  A failure before that
    moves nothing.  Returns the moved paths."""
    parsed = load_into(current_game_files(landing_folder(spark, landing)), store, database)
    moved = parsed.filter(F.col("reason").isNull()).select("uri", "path")
    return stage(moved.mapInPandas(move_files(archive), "path string, moved boolean"), "retired-files")


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Merge the small files that game-by-game appends leave in the three
    tables of ``store`` (see :func:`merge_small_files`), and report each table's
    rows and files.  The replaced files stay in ``store/_compaction``."""
    report = []
    for name in STORED:
        path = os.path.join(store, name)
        files = merge_small_files(spark, path, os.path.join(store, "_compaction", name))
        report.append((name, read_stored(spark, path, name).count(), *files))
    return spark.createDataFrame(report, "table_name string, rows bigint, files_before bigint, files_after bigint, bytes_after bigint")


# Reference SQL (DuckDB dialect, the tables registered as views under their
# names) of the jobs above; the tests compare them.  (A load returns the
# fact rows of the current valid game files: ``ingest.LOAD_GAMES_SQL``.)

def _newest_per_game_cte() -> str:
    return VALID_FILES_CTE + """,
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY modified DESC, path DESC) AS rn
    FROM games) WHERE rn = 1
)"""


UPSERT_TEAM_DATA_SQL = "WITH " + _newest_per_game_cte() + """,
new_rows AS (
  SELECT json_extract_string(j, '$.events[0].home.name') AS home_team_name,
         json_extract_string(j, '$.events[0].home.abbreviation') AS home_team_abbreviation,
         TRY_CAST(json_extract_string(j, '$.events[0].home.teamid') AS BIGINT) AS home_team_id,
         json_extract_string(j, '$.events[0].visitor.name') AS visitant_team_name,
         json_extract_string(j, '$.events[0].visitor.abbreviation') AS visitant_team_abbreviation,
         TRY_CAST(json_extract_string(j, '$.events[0].visitor.teamid') AS BIGINT) AS visitant_team_id,
         game_id, game_date
  FROM newest
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id
      ORDER BY game_date IS NULL, home_team_name NULLS FIRST, home_team_abbreviation NULLS FIRST,
               home_team_id NULLS FIRST, visitant_team_name NULLS FIRST,
               visitant_team_abbreviation NULLS FIRST, visitant_team_id NULLS FIRST,
               game_id NULLS FIRST, game_date NULLS FIRST) AS rn
    FROM team_data
    WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM new_rows)) WHERE rn = 1
)
SELECT * FROM kept UNION ALL SELECT * FROM new_rows
"""


def repair_double_loads_in(spark: SparkSession, store: str) -> DataFrame:
    """Undo repeated loads in the fact of the store at ``store`` (tables in
    ``game_id=...`` folders), in place: only games with two or more team
    rows are read, repaired and written back, replacing their folders;
    every other game's files stay untouched.  Their team rows, which tell how
    often a game was loaded, are then reduced to one, so a second run changes
    nothing.  ``repaired_games`` in the store remembers the games in between:
    a run that breaks off there is finished by the next.  Returns the repaired
    rows written."""
    fact_path, team_path, done_path = (os.path.join(store, name) for name in ("location_data", "team_data", "repaired_games"))
    teams = read_stored(spark, team_path, "team_data")
    spark.createDataFrame([], "game_id string").write.mode("append").parquet(done_path)
    done = stage(spark.read.schema("game_id string").parquet(done_path), "repaired-before")
    doubled = stage(teams.filter(F.col("game_id").isNotNull()).groupBy("game_id").count().filter("count > 1").select("game_id"), "doubled-games")
    fact = read_stored(spark, fact_path, "location_data").join(doubled.join(done, "game_id", "left_anti"), "game_id", "left_semi")
    # A folder can't be overwritten while it is read.
    staged = stage(stored.repair_double_loads(fact, teams), "repaired-fact")
    sinks.replace_games_parquet(staged, fact_path, "location_data")
    doubled.write.mode("append").parquet(done_path)
    once = stored.upsert_team_rows(teams.join(doubled, "game_id", "left_semi").select(*TEAMS.names), teams.limit(0))
    sinks.replace_games_parquet(stage(once, "repaired-teams"), team_path, "team_data")
    spark.createDataFrame([], "game_id string").write.mode("overwrite").parquet(done_path)
    return staged


def backfill_dates_in(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Fill in the missing dates of games in the store at ``store`` (tables in
    ``game_id=...`` folders, and the ``ingest_log``) from the names of the
    archives they came in.  Dates already there stay, and only games that gain
    one are rewritten, so a second run writes nothing.  Rows without a game id
    have no archive and stay as they are.  Returns the rewritten rows."""
    dates = stage(plays.archive_dates(spark.read.parquet(os.path.join(store, "ingest_log"))), "archive-dates")
    out = {}
    for name, schema in STORED.items():
        path = os.path.join(store, name)
        rows = read_stored(spark, path, name)
        undated = rows.filter("game_date IS NULL").select("game_id").distinct().join(dates, "game_id")
        fixed = rows.join(undated, "game_id").withColumn("game_date", F.coalesce("game_date", "archive_date")).select(*schema.names)
        out[name] = stage(fixed, f"dated-{name}")
        sinks.replace_games_parquet(out[name], path, name)
    return out


def complete_rosters_in(spark: SparkSession, store: str) -> DataFrame:
    """Add, to the rosters in the store at ``store`` (tables in ``game_id=...``
    folders), the players whom a game tracked but its roster misses, as another
    game's roster names them.  Players whom none names are added to
    ``unknown_players``.  Stored rows stay, and a second run finds nobody to
    add.  Returns the rows added."""
    path = os.path.join(store, "players_data")
    players, location = read_stored(spark, path, "players_data"), read_stored(spark, os.path.join(store, "location_data"), "location_data")
    found = stage(plays.missing_roster_rows(players, quality.unrostered_tracked_players(location, players), location), "missing-players")
    unknown = found.filter("NOT known").select("game_id", "team_id", "player_id")
    unknown.write.mode("overwrite").parquet(os.path.join(store, "unknown_players"))
    added = found.filter("known").drop("known")
    sinks.append_parquet(added, path, "players_data", by_game=True)
    return added


def dedupe_dimensions_in(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Remove exact repeats from the roster and team tables of the store at
    ``store`` in place, game by game: only games holding repeats are
    rewritten.  Returns the rewritten rows per table."""
    out = {}
    for name in ("players_data", "team_data"):
        path = os.path.join(store, name)
        rows = read_stored(spark, path, name)
        repeated = (
            rows.groupBy(*rows.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter("_n > 1")
            .select(F.col("game_id").alias("_game"))
            .distinct()
        )
        same = rows["game_id"].eqNullSafe(repeated["_game"])
        fixed = stage(stored.dedupe_rows(rows.join(repeated, same, "left_semi")), f"dedupe-{name}")
        sinks.replace_games_parquet(fixed, path, name)
        out[name] = fixed
    return out
