"""The landing table: one row per delivered file (path, archive, member,
modified, body).  A path may be delivered more than once; the latest
delivery is the one that counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def json_members(files: DataFrame) -> DataFrame:
    """Members whose file name contains ``.json`` anywhere, case-sensitive
    (``x.json.bak`` passes, ``x.JSON`` does not).  Everything else is junk."""
    return files.filter(F.col("member").contains(".json"))


def latest_per_path(files: DataFrame) -> DataFrame:
    """Keep each path's latest delivery.  Rows equal in path and modified are
    copies, so one of them is kept.

    The latest time of each path is found on the keys alone (a partial
    aggregate, so only one small row per path and task is shuffled), and
    the deliveries are semi-joined to it on ``(path, modified)``.  A path
    delivered very often therefore spreads its old deliveries over many
    tasks instead of sorting them all in one, as a window per path would.
    The bodies are shuffled once, into ``spark.sql.shuffle.partitions``
    partitions asked for explicitly: adaptive execution would otherwise
    merge them by bytes, and a few megabytes of game documents cost seconds
    of JSON parsing each, leaving all but one core idle.  The join and the
    removal of copies reuse that partitioning."""
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest = files.groupBy("path").agg(F.max("modified").alias("modified"))
    copies = Window.partitionBy("path", "modified").orderBy(F.lit(0))
    return (
        files.repartition(parts, "path", "modified")
        .join(newest, ["path", "modified"], "left_semi")
        .withColumn("_copy", F.row_number().over(copies))
        .filter("_copy = 1")
        .select(*files.columns)
    )


def current_game_files(files: DataFrame) -> DataFrame:
    """Latest delivery of every game-file path."""
    return latest_per_path(json_members(files))
