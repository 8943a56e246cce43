"""The raw folder of downloaded or hand-dropped 7z archives: listing them,
expanding them into their member files, and the download of listed links
into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.functions.scalars import archive_name


def scan_archives(spark: SparkSession, raw: str) -> DataFrame:
    """The files lying directly in ``raw`` whose name ends in ``.7z``
    (case-sensitive): ``archive`` (file name) and ``bytes`` (size).
    Subfolders are not searched, and a folder without archives gives no rows.
    Only file metadata is read, not the archives' content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.7z").load(raw)
    return files.select(
        F.substring_index(F.col("path"), "/", -1).alias("archive"),
        F.col("length").cast("long").alias("bytes"),
    )


def _expand(batch_bytes: int):
    """A ``mapInPandas`` function turning each archive row into one row per
    member file, yielding batches of about ``batch_bytes`` of member bytes
    so no archive's members travel in a single Arrow batch."""

    def expand(batches):
        import pandas as pd

        from hoopflow.sources.sevenzip import read_members

        for batch in batches:
            for archive, content in zip(batch["archive"], batch["content"]):
                rows, size = [], 0
                try:
                    for member, body in read_members(content):
                        rows.append((archive, member, body))
                        size += len(body)
                        if size >= batch_bytes:
                            yield pd.DataFrame(rows, columns=["archive", "member", "body"])
                            rows, size = [], 0
                except ValueError as error:
                    raise ValueError(f"{archive}: {error}") from error
                if rows:
                    yield pd.DataFrame(rows, columns=["archive", "member", "body"])

    return expand


def expand_archives(spark: SparkSession, raw: str, batch_bytes: int = 64 << 20) -> DataFrame:
    """One row per member file of every 7z archive lying directly in ``raw``
    (the archives ``scan_archives`` lists): ``archive`` (file name),
    ``member`` (path inside the archive) and ``body`` (the member's bytes as
    UTF-8 text).  Directory entries give no rows; empty files give empty
    text.  A damaged or unsupported archive fails the job with its name.

    Archives are read as binary files, so Spark spreads them over tasks;
    each task decodes its archives one folder at a time in Python
    (``mapInPandas``).  An archive cannot be split, so one archive is
    decoded by one task: a game's archive is tens of megabytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.7z").load(raw)
    archives = files.select(F.substring_index(F.col("path"), "/", -1).alias("archive"), "content")
    members = archives.mapInPandas(_expand(batch_bytes), "archive string, member string, body binary")
    return members.select("archive", "member", F.col("body").cast("string").alias("body"))


def _download(raw: str, timeout: float):
    """A ``mapInPandas`` function fetching each link and writing its bytes
    under ``raw`` with the file system ``raw`` names."""

    def fetch(batches):
        import urllib.request

        import pandas as pd
        from pyarrow import fs as pafs

        target_fs, base = pafs.FileSystem.from_uri(raw if "://" in raw else "file://" + raw)
        target_fs.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for url, name in zip(batch["url"], batch["archive"]):
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    content = response.read()
                with target_fs.open_output_stream(f"{base}/{name}") as out:
                    out.write(content)
                sizes.append(len(content))
            yield pd.DataFrame({"url": batch["url"], "archive": batch["archive"], "bytes": sizes})

    return fetch


def fetch_archives(manifest: DataFrame, raw: str, tasks: int = 0, timeout: float = 60.0) -> DataFrame:
    """Download every distinct link of ``manifest`` into ``raw`` under its
    archive name, on the executors: links are spread over ``tasks`` tasks
    (default: the session's shuffle partitions), so downloads run in
    parallel and no archive passes through the driver.  A failed download
    fails the job.  Returns ``(url, archive, bytes)`` per link; the result
    is computed when an action runs on it."""
    parts = tasks or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = manifest.select("url").filter(F.col("url").isNotNull()).distinct()
    return (
        links.select("url", archive_name(F.col("url")).alias("archive"))
        .repartition(parts, "url")
        .mapInPandas(_download(raw, timeout), "url string, archive string, bytes long")
    )
