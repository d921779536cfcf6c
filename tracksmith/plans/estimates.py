"""Approximate summaries and samples of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import sketches
from tracksmith.sources.tables import read_table

QUANTILE_PROBS = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_artists_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct credited names per year string (HLL++, 1% rsd)."""
    dated = read_table(spark, root, "tracks_per_year")
    out = sketches.approx_distinct_by(dated, "songyear", "artistname", rsd=0.01)
    return out.select("songyear", F.col("est").cast("bigint").alias("est_artists"), F.col("rows").alias("tracks"))


def approx_tracks_per_artist_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the tracks-per-credited-name distribution."""
    tracks = read_table(spark, root, "unique_tracks")
    return sketches.count_quantiles(tracks, "artistname", QUANTILE_PROBS, accuracy=10000)


def heavy_hitter_artists(spark: SparkSession, root: str) -> DataFrame:
    """Credited names holding at least 1% of track rows, with estimated counts."""
    tracks = read_table(spark, root, "unique_tracks")
    return sketches.heavy_hitters(tracks, "artistname", support=0.01)


def sample_tracks_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 1% sample of dated tracks keyed by track id."""
    dated = read_table(spark, root, "tracks_per_year")
    return sketches.keyed_sample(dated, "uniqueID", 0.01, seed=7)


SAMPLE_TRACKS_BY_YEAR_SQL = """
SELECT songyear, uniqueID, artistname, Songname FROM tracks_per_year
WHERE uniqueID IS NOT NULL
  AND CAST(('0x' || substr(md5('7:' || uniqueID), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
"""
