"""The published count reports and the per-year views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import labels, reports, years
from tracksmith.plans.sql_parts import LABELLED_ARTISTS_CTE, PLAIN_YEAR
from tracksmith.sources.tables import read_table


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    return labels.normalized_artists(artists, lexicon, seed=42)


def gender_count(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows per normalized gender label (first published report)."""
    return reports.gender_count(_labelled(spark, root))


GENDER_COUNT_SQL = "WITH " + LABELLED_ARTISTS_CTE + """
SELECT gender, count(*) AS count FROM labelled GROUP BY gender ORDER BY count, gender
"""


def gender_yearly_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact-name (artist row, dated track) pairs per gender and year string."""
    dated = read_table(spark, root, "tracks_per_year")
    return reports.gender_yearly_count(_labelled(spark, root), dated)


GENDER_YEARLY_COUNT_SQL = "WITH " + LABELLED_ARTISTS_CTE + """
SELECT l.gender, t.songyear, count(*) AS count
FROM labelled l JOIN tracks_per_year t ON l.artistname = t.artistname
GROUP BY l.gender, t.songyear
"""


def yearly_track_count(spark: SparkSession, root: str) -> DataFrame:
    """Dated track rows per year string (third published report)."""
    return reports.yearly_track_count(read_table(spark, root, "tracks_per_year"))


YEARLY_TRACK_COUNT_SQL = """
SELECT songyear, count(*) AS count FROM tracks_per_year GROUP BY songyear ORDER BY count, songyear
"""


def cumulative_tracks_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Running total of dated tracks over plain years with each year's share."""
    return years.cumulative_by_year(read_table(spark, root, "tracks_per_year"))


CUMULATIVE_TRACKS_BY_YEAR_SQL = """
WITH y AS (SELECT CAST(songyear AS INTEGER) AS year, count(*) AS tracks
           FROM tracks_per_year WHERE """ + PLAIN_YEAR.format(x="songyear") + """ GROUP BY 1)
SELECT year, tracks, CAST(sum(tracks) OVER (ORDER BY year) AS BIGINT) AS cumulative,
       tracks / sum(tracks) OVER () AS share
FROM y
"""


def yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change against the previous year that has tracks."""
    return years.yearly_change(read_table(spark, root, "tracks_per_year"))


YEARLY_CHANGE_SQL = """
WITH y AS (SELECT CAST(songyear AS INTEGER) AS year, count(*) AS tracks
           FROM tracks_per_year WHERE """ + PLAIN_YEAR.format(x="songyear") + """ GROUP BY 1),
p AS (SELECT year, tracks, lag(year) OVER (ORDER BY year) AS prev_year,
             lag(tracks) OVER (ORDER BY year) AS prev_tracks FROM y)
SELECT year, tracks, prev_year, prev_tracks, tracks - prev_tracks AS delta,
       CAST(tracks AS DOUBLE) / prev_tracks AS ratio, year - prev_year AS gap
FROM p
"""


def top_artists_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Ten credited names with most dated tracks per year string."""
    return years.top_names_by_year(read_table(spark, root, "tracks_per_year"), 10)


TOP_ARTISTS_BY_YEAR_SQL = """
WITH c AS (SELECT songyear, artistname, count(*) AS tracks FROM tracks_per_year
           WHERE artistname IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY songyear ORDER BY tracks DESC, artistname) AS rank FROM c)
SELECT songyear, CAST(rank AS INTEGER) AS rank, artistname, tracks FROM r WHERE rank <= 10
"""


def artist_active_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last plain year and active years per credited name."""
    return years.active_span(read_table(spark, root, "tracks_per_year"))


ARTIST_ACTIVE_SPAN_SQL = """
SELECT artistname, CAST(min(CAST(songyear AS INTEGER)) AS INTEGER) AS first_year,
       CAST(max(CAST(songyear AS INTEGER)) AS INTEGER) AS last_year,
       count(DISTINCT songyear) AS active_years, count(*) AS tracks
FROM tracks_per_year
WHERE artistname IS NOT NULL AND """ + PLAIN_YEAR.format(x="songyear") + """
GROUP BY artistname
"""


def distinct_artists_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct credited names and rows per year string."""
    return years.distinct_names_by_year(read_table(spark, root, "tracks_per_year"))


DISTINCT_ARTISTS_BY_YEAR_SQL = """
SELECT songyear, count(DISTINCT artistname) AS artists, count(*) AS tracks
FROM tracks_per_year GROUP BY songyear
"""

_PAIRS_SQL = "WITH " + LABELLED_ARTISTS_CTE + """,
pairs AS (SELECT l.gender, l.is_imputed, t.songyear
          FROM labelled l JOIN tracks_per_year t ON l.artistname = t.artistname)"""


def decade_gender_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per decade and gender with decade subtotals and a grand total."""
    dated = read_table(spark, root, "tracks_per_year")
    return years.decade_rollup(_labelled(spark, root), dated)


DECADE_GENDER_ROLLUP_SQL = _PAIRS_SQL + """,
d AS (SELECT CAST(songyear AS INTEGER) - CAST(songyear AS INTEGER) % 10 AS decade, gender
      FROM pairs WHERE """ + PLAIN_YEAR.format(x="songyear") + """)
SELECT CAST(decade AS INTEGER) AS decade, gender, 2 AS level, count(*) AS pairs FROM d GROUP BY decade, gender
UNION ALL SELECT CAST(decade AS INTEGER), NULL, 1, count(*) FROM d GROUP BY decade
UNION ALL SELECT NULL, NULL, 0, count(*) FROM d
"""


def gender_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each gender among the year's matched pairs."""
    dated = read_table(spark, root, "tracks_per_year")
    return years.gender_share(_labelled(spark, root), dated)


GENDER_SHARE_BY_YEAR_SQL = _PAIRS_SQL + """,
g AS (SELECT songyear, gender, count(*) AS pairs FROM pairs GROUP BY 1, 2)
SELECT songyear, gender, pairs, CAST(sum(pairs) OVER (PARTITION BY songyear) AS BIGINT) AS year_pairs,
       pairs / sum(pairs) OVER (PARTITION BY songyear) AS share
FROM g
"""


def gender_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Female and male pair counts side by side per year string."""
    dated = read_table(spark, root, "tracks_per_year")
    return years.gender_pivot(_labelled(spark, root), dated)


GENDER_YEAR_PIVOT_SQL = _PAIRS_SQL + """
SELECT songyear, count(*) FILTER (WHERE gender = 'female') AS female,
       count(*) FILTER (WHERE gender = 'male') AS male, count(*) AS total
FROM pairs WHERE gender IN ('female', 'male') GROUP BY songyear
"""


def imputed_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """How much of each year's pairs rests on imputed labels."""
    dated = read_table(spark, root, "tracks_per_year")
    return years.imputed_share(_labelled(spark, root), dated)


IMPUTED_SHARE_BY_YEAR_SQL = _PAIRS_SQL + """
SELECT songyear, count(*) AS pairs, count(*) FILTER (WHERE is_imputed) AS imputed,
       CAST(count(*) FILTER (WHERE is_imputed) AS DOUBLE) / count(*) AS share
FROM pairs GROUP BY songyear
"""


def join_loss_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Tracks lost and duplicated per year by the exact name join."""
    artists = read_table(spark, root, "unique_artists")
    dated = read_table(spark, root, "tracks_per_year")
    per_name = artists.where(F.col("artistname").isNotNull()).groupBy("artistname").agg(
        F.count(F.lit(1)).alias("m")
    )
    per_name_year = dated.groupBy("artistname", "songyear").agg(F.count(F.lit(1)).alias("t"))
    joined = per_name_year.join(per_name, "artistname", "left").fillna(0, ["m"])
    out = joined.groupBy("songyear").agg(
        F.sum("t").alias("tracks"),
        F.sum(F.when(F.col("m") >= 1, F.col("t")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("m") == 0, F.col("t")).otherwise(0)).alias("lost"),
        F.sum(F.col("t") * F.col("m")).alias("pairs"),
    )
    return out.withColumn("duplicated", F.col("pairs") - F.col("matched"))


JOIN_LOSS_BY_YEAR_SQL = """
WITH m AS (SELECT artistname, count(*) AS m FROM unique_artists WHERE artistname IS NOT NULL GROUP BY 1),
t AS (SELECT y.songyear, coalesce(m.m, 0) AS m FROM tracks_per_year y LEFT JOIN m ON y.artistname = m.artistname)
SELECT songyear, count(*) AS tracks, count(*) FILTER (WHERE m >= 1) AS matched,
       count(*) FILTER (WHERE m = 0) AS lost, CAST(sum(m) AS BIGINT) AS pairs,
       CAST(sum(m) AS BIGINT) - count(*) FILTER (WHERE m >= 1) AS duplicated
FROM t GROUP BY songyear
"""
