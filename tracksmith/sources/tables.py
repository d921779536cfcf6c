"""Catalogue table names, their positional layouts and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.text import DEFAULT_SEP, split_fields

# Column names of each stored catalogue table, in the field order of its text file.
CATALOG_LAYOUTS: dict[str, list[str]] = {
    "unique_artists": ["artistid", "artistmbid", "trackid", "artistname"],
    "tracks_per_year": ["songyear", "uniqueID", "artistname", "Songname"],
    "unique_tracks": ["trackid", "songid", "artistname", "songtitle"],
}

# Position of the key field in each layout (the track id of a dated track is second).
KEY_FIELD = {"unique_artists": 0, "tracks_per_year": 1, "unique_tracks": 0}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(root, name))


def read_delimited(
    spark: SparkSession, paths: str | list[str], columns: list[str], sep: str = DEFAULT_SEP
) -> DataFrame:
    """Read headerless delimited text: one row per line, fields split by position.

    Blank lines are rows, quotes are literal and nothing is trimmed; missing
    fields are NULL and extra fields are dropped. ``read.csv`` is deliberately
    not used: it merges fields at quotes, turns ``''`` into NULL and drops
    blank lines.
    """
    lines = spark.read.text(paths)
    return lines.select(*split_fields(F.col("value"), columns, sep))
