"""Jobs that classify artist names and normalize their labels.

Each ``name(spark, root)`` function reads the catalogue tables under ``root``
and returns a DataFrame; ``*_SQL`` states the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import labels
from tracksmith.operators.sketches import imputation_sensitivity
from tracksmith.plans.sql_parts import LABELLED_ARTISTS_CTE, LEXICON_CTE, TOKEN_EXPR
from tracksmith.sources.tables import read_table


def classify_names(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon class of every distinct artist name by its first token."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    return labels.classify_names(artists, lexicon)


CLASSIFY_NAMES_SQL = "WITH " + LEXICON_CTE + """,
names AS (SELECT DISTINCT artistname FROM unique_artists),
tok AS (SELECT artistname, """ + TOKEN_EXPR.format(name="artistname") + """ AS token FROM names)
SELECT t.artistname, t.token,
       CASE WHEN t.token IS NULL THEN 'unknown' ELSE coalesce(l.label, 'unknown') END AS label
FROM tok t LEFT JOIN lex l ON t.token = l.token
"""


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows with raw class, keyed draw, two-valued gender and imputation flag."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    out = labels.normalized_artists(artists, lexicon, seed=42)
    return out.select("artistid", "artistname", "raw_label", "draw", "gender", "is_imputed")


NORMALIZE_LABELS_SQL = "WITH " + LABELLED_ARTISTS_CTE + """
SELECT artistid, artistname, raw_label, draw, gender, is_imputed FROM labelled
"""


def label_imputation_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the artists-per-gender report over imputation seeds 1..100."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    raw = labels.label_artists(artists, lexicon, "raw_label")
    return imputation_sensitivity(raw, seeds=range(1, 101), reference_seed=42)


LABEL_IMPUTATION_SENSITIVITY_SQL = "WITH " + LABELLED_ARTISTS_CTE + """,
seeds AS (SELECT range AS s FROM range(1, 101)),
runs AS (
  SELECT s.s AS seed,
         CASE WHEN r.raw_label = 'mostly_female' THEN 'female'
              WHEN r.raw_label IN ('mostly_male', 'andy') THEN 'male'
              WHEN r.raw_label = 'unknown' THEN
                CASE WHEN CAST(('0x' || substr(md5(CAST(s.s AS VARCHAR) || ':' || r.artistid), 1, 8)) AS BIGINT)
                          / 4294967296.0 > 0.3 THEN 'male' ELSE 'female' END
              ELSE r.raw_label END AS gender
  FROM labelled r, seeds s
),
per_run AS (SELECT seed, gender, count(*) AS n FROM runs GROUP BY 1, 2),
genders AS (SELECT DISTINCT gender FROM per_run),
grid AS (SELECT g.gender, s.s AS seed, coalesce(p.n, 0) AS n
         FROM genders g CROSS JOIN seeds s
         LEFT JOIN per_run p ON p.seed = s.s AND p.gender IS NOT DISTINCT FROM g.gender)
SELECT g.gender, CAST(min(n) AS BIGINT) AS min_count, CAST(max(n) AS BIGINT) AS max_count,
       CAST(avg(n) AS DOUBLE) AS mean_count,
       CAST((SELECT count(*) FROM labelled l WHERE l.gender IS NOT DISTINCT FROM g.gender) AS BIGINT) AS seed42_count
FROM grid g GROUP BY g.gender
"""
