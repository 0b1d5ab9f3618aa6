"""Deciding which request file versions to run, each once, while directory listings stream in.

The first poll that lists a version shows it as new, or with another time than before. So
nothing has to be compared with earlier listings: it is enough to remember the keys. They
live in the stream's state store, one entry each, and a batch looks up only the keys it lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans import requests as _requests
from ..plans.requests import run_key
from ..session import run_dir
from .changelog import read_log, write_batch
from .request_stream import listing_stream

_EPOCH = "1970-01-01 00:00:00"
_KEY_SCHEMA = T.StructType([
    T.StructField("run_key", T.StringType()), T.StructField("path", T.StringType()), T.StructField("modified", T.LongType()),
    T.StructField("poll_id", T.LongType()), T.StructField("polled", T.LongType())])


def _first_poll(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first listing of a key never seen before; nothing for a known one."""
    known = state.exists
    first = None
    for rows in batches:
        if not known:
            first = pd.concat([first, rows]).sort_values(["polled", "poll_id", "path", "modified"]).head(1)
    if not known:
        state.update((True,))
        yield first[["run_key", "path", "modified", "poll_id", "polled"]]


def stream_run_keys(polls: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Log each version's run key at the first poll that lists it, and never again.

    ``polls`` streams directory listings; each poll's rows arrive together, and polls of one folder in order. A file that is
    deleted and restored with its old time keeps its key, however long ago that was seen, also after a restart.
    """
    def micros(name: str):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(name))

    listed = polls.where(F.col("is_file") & F.col("path").endswith(".json")).select(
        run_key(F.col("path"), F.col("modified_at")).alias("run_key"), "path", micros("modified_at").alias("modified"), "poll_id",
        micros("polled_at").alias("polled"))
    keys = listed.groupBy("run_key").applyInPandasWithState(
        _first_poll, _KEY_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    query = (keys.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/run_keys", batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def logged_run_keys(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every run key so far, with its version and the poll that first listed it."""
    def time(name: str):
        return F.timestamp_add("MICROSECOND", name, F.lit(_EPOCH).cast("timestamp_ntz"))

    return read_log(spark, f"{out_dir}/run_keys", _KEY_SCHEMA).select(
        "run_key", "path", time("modified").alias("modified_at"), F.col("poll_id").alias("first_poll_id"),
        time("polled").alias("first_polled_at"))


def stream_request_run_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_request_run_keys")
    stream_run_keys(listing_stream(spark, data_dir, "request_polls.parquet"), root, f"{root}/checkpoint")
    return logged_run_keys(spark, root)


# Reference SQL (DuckDB): once every poll has streamed in, the keys equal the batch job's.
STREAM_REQUEST_RUN_KEYS_SQL = _requests.REQUEST_RUN_KEYS_SQL
