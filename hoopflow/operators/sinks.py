"""Writers and readers of the three stored tables: Parquet datasets and JDBC
tables.

Parquet datasets are appended to (new files beside the old ones) or, when
laid out in ``game_id=...`` folders, replaced game by game with dynamic
partition overwrite, so only the folders of the games being replaced are
rewritten.  JDBC tables are appended to in batches from every partition in
parallel.  Values longer than the database's ``varchar`` widths are found
by :func:`hoopflow.operators.stored.check_varchar_widths` before a write;
a table the loads create is sized to hold them.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hoopflow.schemas import STORED, VARCHAR_WIDTHS

# Database tables of the stored tables.
JDBC_TABLES = {
    "location_data": "game_facts.ball_and_players_location",
    "players_data": "teams_dimensions.players_data",
    "team_data": "teams_dimensions.team_data",
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the stored table's columns, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED[name].fields])


def column_types(name: str, widths: dict[str, int] | None = None) -> str:
    """``createTableColumnTypes`` of a stored table: its text columns as
    ``VARCHAR(n)`` of the database widths, or of ``widths`` where given."""
    widths = {**VARCHAR_WIDTHS[name], **(widths or {})}
    return ", ".join(f"{c} VARCHAR({w})" for c, w in widths.items())


def fitted_widths(dfs: list[DataFrame], name: str) -> dict[str, int]:
    """Per text column of table ``name``, the greater of the database width
    and the longest value in ``dfs``: the widths a new table needs to hold
    every row.  One aggregate per DataFrame; one row reaches the driver."""
    widths = dict(VARCHAR_WIDTHS[name])
    for df in dfs:
        row = df.agg(
            *[F.max(F.char_length(F.rtrim(F.col(c)))).alias(c) for c in widths]
        ).first()
        for c in widths:
            if row is not None and row[c] is not None:
                widths[c] = max(widths[c], int(row[c]))
    return widths


def append_parquet(df: DataFrame, path: str, name: str, by_game: bool = False) -> None:
    """Append rows of stored table ``name`` to the Parquet dataset at
    ``path``; existing files are not rewritten."""
    writer = conform(df, name).write.mode("append")
    if by_game:
        writer = writer.partitionBy("game_id")
    writer.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the folder ``path``, unless an earlier call has finished
    doing so, and read it back.  What a call that broke off left there is
    overwritten."""
    spark = df.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, on any file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def append_files_once(df: DataFrame, path: str, work: str, load: str) -> DataFrame:
    """Append ``df`` to the dataset at ``path`` as part of the load named
    ``load``, and read these rows back.  The files are written to the folder
    ``work`` and, once all are there, renamed into the dataset, as Spark's own
    commits do.  Their names begin with the load's, so a call that follows one
    which broke off renames only what is left, and further calls add nothing."""
    if not re.fullmatch(r"[A-Za-z0-9-]+", load):
        raise ValueError(f"a load is named by letters, digits and hyphens, not {load!r}")
    spark = df.sparkSession
    write_once(df, work)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder(path))
    for status in files.listStatus(folder(work)):
        name = status.getPath().getName()
        if name.startswith("part-") and not files.rename(status.getPath(), folder(f"{path}/{load}_{name}")):
            raise OSError(f"can't move {name} from {work} to {path}")
    return spark.read.schema(df.schema).option("pathGlobFilter", f"{load}_*").parquet(path)


def replace_games_parquet(df: DataFrame, path: str, name: str, games: DataFrame | None = None) -> None:
    """Replace, in the dataset at ``path`` laid out in ``game_id=...``
    folders, the folders of the games ``df`` holds by ``df``'s rows.  Games in
    ``games`` (column ``game_id``) that have no rows in ``df`` lose their old
    ones: an empty file takes their place.  Other games' folders are left
    untouched (dynamic partition overwrite)."""
    rows = conform(df, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("game_id").parquet(path)
    if games is None:
        return
    spark = df.sparkSession
    emptied = games.select("game_id").distinct().join(df.select("game_id"), "game_id", "left_anti")
    try:
        held = spark.read.schema(STORED[name]).parquet(path)
    except AnalysisException as missing:  # nothing is stored yet
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return
    folders = held.select("game_id", F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).join(emptied, "game_id", "left_semi").distinct()
    for row in folders.toLocalIterator():  # games that stay but lost every row of a table: rarely any
        rows.drop("game_id").limit(0).write.mode("overwrite").parquet(unquote(row.folder))


def _text_types(url: str, name: str, widths: dict[str, int] | None) -> str | None:
    """Column types for a table Spark creates at ``url``.  Embedded Derby is
    the exception: Spark binds null text there as CLOB, which a VARCHAR
    column refuses, so Derby tables keep Spark's own CLOB text columns and
    the widths are only checked, not enforced."""
    if url.startswith("jdbc:derby:"):
        return None
    return column_types(name, widths)


def append_jdbc(
    df: DataFrame,
    url: str,
    name: str,
    properties: dict[str, str],
    batchsize: int = 10_000,
    partitions: int | None = None,
    widths: dict[str, int] | None = None,
    table: str | None = None,
) -> None:
    """Append rows of stored table ``name`` to its database table, or to
    ``table``, without reading the table.  Each partition inserts in batches of ``batchsize``
    in its own transaction; ``partitions`` caps the number of concurrent
    connections.  A missing table is created with the database widths, or
    ``widths`` where given."""
    writer = conform(df, name).write.mode("append").option("batchsize", batchsize)
    types = _text_types(url, name, widths)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.jdbc(url, table or JDBC_TABLES[name], properties=properties)


def overwrite_jdbc(
    df: DataFrame,
    url: str,
    name: str,
    properties: dict[str, str],
    widths: dict[str, int] | None = None,
) -> None:
    """Replace the rows of a stored table's database table, keeping the
    table's definition (truncate, then insert)."""
    writer = conform(df, name).write.mode("overwrite").option("truncate", "true")
    types = _text_types(url, name, widths)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, JDBC_TABLES[name], properties=properties)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    slice_column: str | None = None,
    slices: int = 1,
) -> DataFrame:
    """Read a whole stored table back from its database table, typed to the
    stored schema.  With ``slice_column`` (a whole-number column) the read is
    split into ``slices`` ranges between its least and greatest value, read
    in parallel; rows whose value is null fall in the first range."""
    table = JDBC_TABLES[name]
    if slice_column and slices > 1:
        bounds = _lower_names(
            spark.read.jdbc(
                url,
                f'(SELECT MIN("{slice_column}") AS lo, MAX("{slice_column}") AS hi FROM {table}) b',
                properties=properties,
            )
        ).first()
        if bounds is not None and bounds["lo"] is not None:
            lo, hi = int(bounds["lo"]), int(bounds["hi"])
            df = spark.read.jdbc(
                url,
                table,
                column=slice_column,
                lowerBound=lo,
                upperBound=max(hi, lo + 1),
                numPartitions=slices,
                properties=properties,
            )
            return conform(_lower_names(df), name)
    return conform(_lower_names(spark.read.jdbc(url, table, properties=properties)), name)


def _lower_names(df: DataFrame) -> DataFrame:
    """Databases may report unquoted column names in upper case."""
    return df.toDF(*[c.lower() for c in df.columns])
