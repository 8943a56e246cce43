"""Merge the small files of a Parquet dataset, without changing a row.

Each load appends files of its own, and a season of games leaves thousands that
hold a few kilobytes each: listing and opening them then costs more than reading.

A folder of files can't be replaced in one step, so every merge first writes
down what it is going to do.  Its folder under ``journal`` holds the merged
files and, written last, the list of ``moves``: the small files out of the
dataset, then the merged ones into it.  A merge that broke off before the list was complete
has changed nothing; one that broke off later is finished by the next call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.operators.sinks import exists, write_once
from hoopflow.sources.folder import move_files

# A dataset may hold one file more than its size divided by this.
FILE_BYTES = 64 * 1024 * 1024


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(``uri``, ``path``, ``bytes``) of the Parquet files right in a folder,
    empty ones too; ``path`` is the file's name.  Raises where files lie in
    partition folders, whose names hold a column."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    name = F.substring_index("path", "/", -1)
    files = found.select(F.col("path").alias("uri"), name.alias("path"), F.col("length").alias("bytes"))
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    if not files.filter(F.substring_index(F.substring_index("uri", "/", -2), "/", 1) != folder).isEmpty():
        raise ValueError(f"{path} is partitioned; merge the files of one partition folder at a time")
    return files


def _size(files: DataFrame) -> tuple[int, int]:
    row = files.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return row[0], row[1]


def _finish(spark: SparkSession, path: str, run: str) -> None:
    """Do the moves that a merge has written down, as far as they are not done."""
    if not exists(spark, f"{run}/moves/_SUCCESS"):
        return
    moves = spark.read.schema("uri string, path string, bytes bigint, step string").parquet(f"{run}/moves")
    for step, target in (("out", f"{run}/replaced"), ("in", path)):
        files = moves.filter(F.col("step") == step).select("uri", "path")
        write_once(files.mapInPandas(move_files(target), "path string, moved boolean"), f"{run}/{step}")


def _runs(spark: SparkSession, journal: str) -> list[str]:
    if not exists(spark, journal):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(journal)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(status.getPath().getName() for status in listed)


def merge_small_files(spark: SparkSession, path: str, journal: str, file_bytes: int = FILE_BYTES) -> tuple[int, int, int]:
    """Merge the files under ``file_bytes`` of the dataset at ``path`` where it
    holds more than ``1 + size / file_bytes`` files; otherwise change none.
    Larger files stay as they are.  Returns the number of files before and
    after, and their size after.

    The replaced files are kept in ``journal``, a folder on the same file system
    and for this dataset alone, to be deleted when they are no longer wanted.
    Nothing else may read or write the dataset meanwhile."""
    before, _ = _size(data_files(spark, path))
    for run in _runs(spark, journal):
        _finish(spark, path, f"{journal}/{run}")
    files = data_files(spark, path)
    count, size = _size(files)
    if count <= 1 + size / file_bytes:
        return before, count, size

    run = f"{journal}/{uuid.uuid4().hex}"
    small = files.filter(F.col("bytes") < file_bytes)
    rows = spark.read.option("mergeSchema", "true").parquet(path).filter(F.col("_metadata.file_size") < file_bytes)
    wanted, attempt = max(1, _size(small)[1] // (2 * file_bytes)), 0
    while True:
        merged = f"{run}/merged-{attempt}"
        rows.coalesce(wanted).write.parquet(merged)  # whole files to a task, no shuffle
        made, size = _size(data_files(spark, merged))
        if made <= 1 + size / file_bytes:
            break
        # Many tiny files shrink when merged: use fewer, by the size they really have.
        rows, wanted, attempt = spark.read.parquet(merged), max(1, size // (2 * file_bytes)), attempt + 1
    moves = small.withColumn("step", F.lit("out")).unionByName(data_files(spark, merged).withColumn("step", F.lit("in")))
    moves.write.parquet(f"{run}/moves")
    _finish(spark, path, run)
    return before, *_size(data_files(spark, path))
