"""Merging small files keeps every row, also when a run breaks off."""

from __future__ import annotations

import os

import pytest

from hoopflow.operators import compaction, sinks
from hoopflow.plans import loads
from hoopflow.schemas import STORED
from hoopflow.session import table
from tests.conftest import data_dir


def _store(spark, scratch: str) -> dict[str, object]:
    rows = {name: table(spark, data_dir("odd"), name).select(*STORED[name].names) for name in STORED}
    for name, df in rows.items():
        sinks.append_parquet(df.repartition(6), os.path.join(scratch, name), name)
    return rows


def _same(spark, scratch: str, rows: dict[str, object]) -> None:
    for name, df in rows.items():
        held = spark.read.parquet(os.path.join(scratch, name))
        assert held.schema == df.schema
        assert held.exceptAll(df).isEmpty() and df.exceptAll(held).isEmpty()


def _files(folder: str) -> dict[str, float]:
    return {name: os.stat(os.path.join(folder, name)).st_mtime for name in os.listdir(folder) if name.endswith(".parquet")}


def test_small_files_are_merged_once(spark, scratch):
    rows = _store(spark, scratch)
    report = {row.table_name: row for row in loads.compact_store(spark, scratch).collect()}
    assert report["location_data"].files_before == 6
    assert all(row.files_after == 1 and row.rows == rows[name].count() for name, row in report.items())
    _same(spark, scratch, rows)
    files = _files(f"{scratch}/location_data")
    loads.compact_store(spark, scratch)
    assert _files(f"{scratch}/location_data") == files


@pytest.mark.parametrize("broken", ["merged", "out", "in"])
def test_a_broken_merge_is_finished(spark, scratch, monkeypatch, broken):
    """The run ends once files are merged but no move is listed, or before either
    step of the moves."""
    rows = _store(spark, scratch)
    size, write = compaction._size, compaction.write_once

    def stop():
        raise ConnectionError("made up for the test")

    def stop_at_merged(files):
        return stop() if "/merged-" in files.inputFiles()[0] else size(files)

    def stop_at_step(df, path):
        return stop() if path.endswith(f"/{broken}") else write(df, path)

    if broken == "merged":
        monkeypatch.setattr(compaction, "_size", stop_at_merged)
    else:
        monkeypatch.setattr(compaction, "write_once", stop_at_step)
    with pytest.raises(ConnectionError):
        loads.compact_store(spark, scratch)
    monkeypatch.setattr(compaction, "_size", size)
    monkeypatch.setattr(compaction, "write_once", write)
    loads.compact_store(spark, scratch)
    _same(spark, scratch, rows)


def test_large_files_stay_and_partitions_are_refused(spark, scratch):
    path = f"{scratch}/numbers"
    spark.range(200_000).coalesce(1).write.parquet(path)
    large = set(_files(path))
    for _ in range(5):
        spark.range(10).coalesce(1).write.mode("append").parquet(path)
    before, after, _ = compaction.merge_small_files(spark, path, f"{scratch}/journal", file_bytes=500_000)
    assert (before, after) == (6, 2) and large < set(_files(path))
    assert spark.read.parquet(path).count() == 200_050
    spark.range(10).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{scratch}/parts")
    with pytest.raises(ValueError):
        compaction.merge_small_files(spark, f"{scratch}/parts", f"{scratch}/journal-2")
