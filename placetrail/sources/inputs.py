"""Reading the input tables that feed the jobs.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table. They are
read with fixed schemas so a job never depends on what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrail import schemas

INPUT_SCHEMAS = {
    "envelopes": schemas.ENVELOPE,
    "gazetteer": schemas.GAZETTEER,
    "loader_files": schemas.LOADER_FILE,
    "tweet_export": schemas.TWEET_EXPORT,
    "people_lines": schemas.PEOPLE_LINES,
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table under its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a stream of arriving files.

    The path is given as a pattern so that a single-file table and a folder of
    arriving files are read the same way.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = input_path(data_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
