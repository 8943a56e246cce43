"""Downloading listed links into the raw folder and finding the archives
lying there.  The links and archive bytes are made up for the test and are
served from local files."""

from __future__ import annotations

import os

from hoopflow.sources.archives import fetch_archives, scan_archives


def test_fetch_then_scan(spark, scratch):
    served = os.path.join(scratch, "served")
    os.makedirs(served)
    sizes = {"01.02.2016.AAA.at.BBB.7z": 1000, "01.03.2016.CCC.at.DDD.7z": 2500}
    for name, size in sizes.items():
        with open(os.path.join(served, name), "wb") as f:
            f.write(os.urandom(size))
    urls = [f"file://{served}/{name}" for name in sizes]
    manifest = spark.createDataFrame([(u,) for u in urls + urls[:1]], "url string")
    raw = os.path.join(scratch, "raw")
    fetched = {r["archive"]: r["bytes"] for r in fetch_archives(manifest, raw, tasks=2).collect()}
    assert fetched == sizes
    os.makedirs(os.path.join(raw, "sub"))
    for extra in ("sub/inner.7z", "readme.txt", "LOUD.7Z"):
        with open(os.path.join(raw, extra), "wb") as f:
            f.write(b"not an archive")
    found = {r["archive"]: r["bytes"] for r in scan_archives(spark, raw).collect()}
    assert found == sizes
