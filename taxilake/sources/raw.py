"""Readers of raw inputs: monthly trip files, the zone lookup, and the record tables.

A folder of tables holds one Parquet dataset per table name
(``trip_records``, ``zone_shapes``, ``request_files``, ``request_polls``,
``landed_files``, ``trip_loads``). Readers select only the columns a job uses,
so Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_TRIP_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet dataset of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, schema: T.StructType, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, with a fixed schema.

    ``glob`` picks files by name. A name without wildcards is one dataset of the folder, which may be a single
    file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if any(mark in glob for mark in "*?[{"):
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # Streams take a single file only by a pattern, so the last letter stands as one.
    return reader.parquet(f"{folder.rstrip('/')}/{glob[:-1]}[{glob[-1]}]")


def scan_trips_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The ten loaded columns of a raw monthly trip file; other columns are not read."""
    return spark.read.parquet(path).select(*[raw for raw, _, _ in RAW_TRIP_COLUMNS])


def scan_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV by header names: ``LocationID``, ``zone``, ``borough``, ``the_geom``.

    Every field is read as text (no inference); shapes hold commas and are
    quoted. Values keep their blanks and case; an empty field is null.
    """
    raw = (spark.read
           .option("header", "true")
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", "true")
           .option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "FAILFAST")
           .csv(path))
    return raw.select(F.col("LocationID"), F.col("zone"), F.col("borough"), F.col("the_geom"))
