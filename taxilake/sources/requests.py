"""Watched request folders: listing files as request versions and logging new or edited ones.

Spark's file stream source ignores a file that is edited in place, so
edited requests would never rerun. Instead each poll lists the folder with
the ``binaryFile`` source, compares ``(path, modified_at)`` with the last
saved listing, appends the new or re-timed versions to a versions log (which
the request stream reads), and only then saves the listing as the new
cursor. A crash between the two steps repeats a poll's versions, which the
stream's handled-versions state absorbs; it never loses one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import REQUEST_FILE_SCHEMA
from ..session import path_exists


def scan_request_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level ``*.json`` files of ``folder`` as ``(path, modified_at, size_bytes, body)``.

    ``path`` is ``<folder name>/<file name>``; ``modified_at`` is the file time
    as a UTC wall-clock value (millisecond precision). Sub-folders, names not
    ending in lower-case ``.json`` and, as the source does, empty files and
    names starting with ``_`` or ``.`` are not listed.
    """
    folder_name = folder.rstrip("/").rsplit("/", 1)[-1]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .option("recursiveFileLookup", "false").load(folder))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return files.select(
        F.concat(F.lit(folder_name + "/"), F.substring_index("path", "/", -1)).alias("path"),
        F.timestamp_add("MICROSECOND", F.unix_micros("modificationTime"), epoch).alias("modified_at"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("content").cast("string").alias("body"))


def _latest_cursor(spark: SparkSession, cursor_root: str) -> DataFrame:
    if not path_exists(spark, cursor_root):
        return spark.createDataFrame([], "path string, modified_at timestamp_ntz")
    snapshots = spark.read.schema("path string, modified_at timestamp_ntz, poll bigint").parquet(cursor_root)
    last = snapshots.agg(F.max("poll")).first()[0]
    return snapshots.where(F.col("poll") == last).select("path", "modified_at")


def log_changed_versions(spark: SparkSession, folder: str, log_path: str, cursor_root: str) -> int:
    """Append the folder's new or re-timed files to the versions log, then save the cursor.

    Returns the number of versions appended. Files whose time moved backwards
    count as changed; deleted files simply drop out of the next cursor.
    """
    listing = scan_request_folder(spark, folder).cache()
    changed = listing.join(_latest_cursor(spark, cursor_root), ["path", "modified_at"], "left_anti")
    appended = changed.count()
    if appended:
        changed.select(*[f.name for f in REQUEST_FILE_SCHEMA.fields]).write.mode("append").parquet(log_path)
    poll = int(time.time() * 1000)
    (listing.select("path", "modified_at").write.mode("overwrite")
     .parquet(f"{cursor_root.rstrip('/')}/poll={poll}"))
    listing.unpersist()
    return appended
