"""Audits of the stored catalogue: ids, years, names and the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import labels, names, quality
from tracksmith.plans.sql_parts import LABELLED_ARTISTS_CTE, LEXICON_CTE, NORM_EXPR, TOKEN_EXPR, ULOWER
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, empties, padding, distinct values and lengths of every catalogue column."""
    tables = {t: read_table(spark, root, t).select(*cols) for t, cols in CATALOG_LAYOUTS.items()}
    return quality.column_profile(tables)


def _profile_sql() -> str:
    parts = []
    for t, cols in CATALOG_LAYOUTS.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = '') AS empties, "
                f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^\\s|\\s$')) AS padded, "
                f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


CATALOG_PROFILE_SQL = _profile_sql()


def duplicate_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids on several rows: exact repeats versus conflicting restatements."""
    return quality.duplicate_ids(read_table(spark, root, "unique_artists"), "artistid")


DUPLICATE_ARTIST_IDS_SQL = """
SELECT artistid, count(*) AS rows,
       count(DISTINCT (artistmbid, trackid, artistname)) AS variants,
       count(DISTINCT (artistmbid, trackid, artistname)) > 1 AS conflict,
       coalesce(list_sort(list(DISTINCT artistname) FILTER (WHERE artistname IS NOT NULL)), []) AS names
FROM unique_artists GROUP BY artistid HAVING count(*) > 1
"""


def canonical_artists(spark: SparkSession, root: str) -> DataFrame:
    """One row per artist id, NULL values and a flag where its rows disagree."""
    return quality.canonical_rows(read_table(spark, root, "unique_artists"), "artistid")


CANONICAL_ARTISTS_SQL = """
WITH g AS (SELECT artistid, count(*) AS rows, count(DISTINCT (artistmbid, trackid, artistname)) AS v,
                  any_value(artistmbid) AS m, any_value(trackid) AS t, any_value(artistname) AS n
           FROM unique_artists GROUP BY artistid)
SELECT artistid,
       CASE WHEN v = 1 THEN (SELECT artistmbid FROM unique_artists u WHERE u.artistid IS NOT DISTINCT FROM g.artistid LIMIT 1) END AS artistmbid,
       CASE WHEN v = 1 THEN (SELECT trackid FROM unique_artists u WHERE u.artistid IS NOT DISTINCT FROM g.artistid LIMIT 1) END AS trackid,
       CASE WHEN v = 1 THEN (SELECT artistname FROM unique_artists u WHERE u.artistid IS NOT DISTINCT FROM g.artistid LIMIT 1) END AS artistname,
       v > 1 AS conflict, rows
FROM g
"""


def mbid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """External ids shared by several artist ids, and artist ids with several external ids."""
    artists = read_table(spark, root, "unique_artists")
    linked = artists.where(F.col("artistmbid").isNotNull() & (F.col("artistmbid") != ""))
    return quality.shared_links(linked, "artistmbid", "artistid", "mbid", "artist")


MBID_CONFLICTS_SQL = """
WITH l AS (SELECT DISTINCT artistmbid, artistid FROM unique_artists WHERE artistmbid IS NOT NULL AND artistmbid <> '')
SELECT 'mbid' AS kind, artistmbid AS value, list_sort(list(artistid)) AS others FROM l GROUP BY artistmbid HAVING count(*) >= 2
UNION ALL
SELECT 'artist', artistid, list_sort(list(artistmbid)) FROM l GROUP BY artistid HAVING count(*) >= 2
"""


def conflicting_track_years(spark: SparkSession, root: str) -> DataFrame:
    """Track ids listed with more than one distinct year string."""
    dated = read_table(spark, root, "tracks_per_year")
    return quality.multi_valued(dated, "uniqueID", "songyear", "years")


CONFLICTING_TRACK_YEARS_SQL = """
SELECT uniqueID, list_sort(list(DISTINCT songyear)) AS years, count(*) AS rows
FROM tracks_per_year WHERE uniqueID IS NOT NULL GROUP BY uniqueID HAVING count(DISTINCT songyear) >= 2
"""


def invalid_song_years(spark: SparkSession, root: str) -> DataFrame:
    """Year strings that are not a plain four-digit year from 1900 to 2099."""
    return quality.invalid_years(read_table(spark, root, "tracks_per_year"))


INVALID_SONG_YEARS_SQL = """
WITH c AS (SELECT songyear, count(*) AS rows FROM tracks_per_year
           WHERE NOT coalesce(regexp_full_match(songyear, '[0-9]{4}')
                              AND TRY_CAST(songyear AS INTEGER) BETWEEN 1900 AND 2099, false)
           GROUP BY songyear)
SELECT songyear, rows,
       CASE WHEN regexp_full_match(regexp_replace(songyear, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
            THEN TRY_CAST(regexp_replace(songyear, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS as_integer
FROM c
"""


def orphan_year_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Dated-track rows whose track id is on no stored track row."""
    dated = read_table(spark, root, "tracks_per_year")
    return quality.orphans(dated, read_table(spark, root, "unique_tracks"))


ORPHAN_YEAR_TRACKS_SQL = """
SELECT songyear, uniqueID, artistname, Songname FROM tracks_per_year y
WHERE NOT EXISTS (SELECT 1 FROM unique_tracks t WHERE t.trackid = y.uniqueID)
"""


def track_title_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Dated rows whose name or title disagrees with the stored row of the same id."""
    dated = read_table(spark, root, "tracks_per_year")
    return quality.title_mismatches(dated, read_table(spark, root, "unique_tracks"))


_LOOSE = ULOWER.format(x="regexp_replace({x}, '^\\s+|\\s+$', '', 'g')")

TRACK_TITLE_MISMATCH_SQL = """
WITH p AS (
  SELECT y.uniqueID, y.songyear, y.artistname AS year_name, t.artistname AS track_name,
         y.Songname AS year_title, t.songtitle AS track_title,
         y.artistname IS DISTINCT FROM t.artistname AS nd, y.Songname IS DISTINCT FROM t.songtitle AS td
  FROM tracks_per_year y JOIN unique_tracks t ON y.uniqueID = t.trackid)
SELECT uniqueID, songyear,
       CASE WHEN nd AND td THEN 'both' WHEN nd THEN 'name' ELSE 'title' END AS kind,
       year_name, track_name, year_title, track_title,
       (NOT nd OR coalesce(""" + _LOOSE.format(x="year_name") + " = " + _LOOSE.format(x="track_name") + """, false))
       AND (NOT td OR coalesce(""" + _LOOSE.format(x="year_title") + " = " + _LOOSE.format(x="track_title") + """, false))
       AS exact_case_only
FROM p WHERE nd OR td
"""


def song_versions(spark: SparkSession, root: str) -> DataFrame:
    """Songs released as several tracks, with title and credit variants."""
    return quality.versions(read_table(spark, root, "unique_tracks"))


SONG_VERSIONS_SQL = """
SELECT songid, count(DISTINCT trackid) AS tracks, count(DISTINCT songtitle) AS titles,
       count(DISTINCT artistname) AS artists
FROM unique_tracks WHERE songid IS NOT NULL GROUP BY songid HAVING count(DISTINCT trackid) >= 2
"""


def shared_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Names on several artist rows and the extra join pairs they cause."""
    artists = read_table(spark, root, "unique_artists")
    dated = read_table(spark, root, "tracks_per_year")
    per_name = artists.where(F.col("artistname").isNotNull()).groupBy("artistname").agg(
        F.count(F.lit(1)).alias("artist_rows"), F.countDistinct("artistid").alias("artist_ids")
    ).where(F.col("artist_rows") >= 2)
    tracks = names.name_counts(dated, out="tracks")
    out = per_name.join(tracks, "artistname", "left").fillna(0, ["tracks"])
    return out.select(
        "artistname", "artist_rows", "artist_ids", "tracks",
        (F.col("artist_rows") * F.col("tracks")).alias("pairs"),
        (F.col("artist_rows") * F.col("tracks") - F.col("tracks")).alias("extra_pairs"),
    )


SHARED_ARTIST_NAMES_SQL = """
WITH a AS (SELECT artistname, count(*) AS artist_rows, count(DISTINCT artistid) AS artist_ids
           FROM unique_artists WHERE artistname IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
t AS (SELECT artistname, count(*) AS tracks FROM tracks_per_year GROUP BY 1)
SELECT a.artistname, artist_rows, artist_ids, coalesce(tracks, 0) AS tracks,
       artist_rows * coalesce(tracks, 0) AS pairs, artist_rows * coalesce(tracks, 0) - coalesce(tracks, 0) AS extra_pairs
FROM a LEFT JOIN t ON a.artistname = t.artistname
"""


def artist_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tracks, distinct songs and dated tracks per credited name of the track table."""
    tracks = read_table(spark, root, "unique_tracks")
    dated = read_table(spark, root, "tracks_per_year")
    per_name = tracks.groupBy("artistname").agg(
        F.count(F.lit(1)).alias("tracks"), F.countDistinct("songid").alias("songs")
    )
    dated_counts = dated.groupBy(F.col("artistname").alias("__n")).agg(F.count(F.lit(1)).alias("dated"))
    joined = per_name.join(dated_counts, per_name["artistname"].eqNullSafe(dated_counts["__n"]), "left")
    return joined.select("artistname", "tracks", "songs", F.coalesce(F.col("dated"), F.lit(0)).alias("dated"))


ARTIST_TRACK_COUNTS_SQL = """
WITH t AS (SELECT artistname, count(*) AS tracks, count(DISTINCT songid) AS songs FROM unique_tracks GROUP BY 1),
d AS (SELECT artistname, count(*) AS dated FROM tracks_per_year GROUP BY 1)
SELECT t.artistname, tracks, songs, coalesce(dated, 0) AS dated
FROM t LEFT JOIN d ON t.artistname IS NOT DISTINCT FROM d.artistname
"""


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names equal after trimming, case folding and NFC but stored differently."""
    artists = read_table(spark, root, "unique_artists")
    tracks = read_table(spark, root, "unique_tracks")
    return names.spelling_variants(artists, tracks)


NAME_VARIANTS_SQL = """
WITH n AS (SELECT artistname, 1 AS a, 0 AS t FROM unique_artists WHERE artistname IS NOT NULL
           UNION ALL SELECT artistname, 0, 1 FROM unique_tracks WHERE artistname IS NOT NULL),
f AS (SELECT """ + NORM_EXPR.format(x="artistname") + """ AS normal_form, artistname, a, t FROM n)
SELECT normal_form, list_sort(list(DISTINCT artistname)) AS variants,
       CAST(sum(a) AS BIGINT) AS artist_rows, CAST(sum(t) AS BIGINT) AS track_rows
FROM f GROUP BY normal_form HAVING count(DISTINCT artistname) >= 2
"""


def similar_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct normalized artist names one edit apart."""
    artists = read_table(spark, root, "unique_artists")
    forms = artists.select("artistname").where(F.col("artistname").isNotNull()).distinct().select(
        names.normal_form(F.col("artistname")).alias("name")
    )
    return names.one_edit_pairs(forms, "name", 6)


SIMILAR_ARTIST_NAMES_SQL = """
WITH f AS (SELECT DISTINCT """ + NORM_EXPR.format(x="artistname") + """ AS s FROM unique_artists
           WHERE artistname IS NOT NULL),
g AS (SELECT s FROM f WHERE length(s) >= 6)
SELECT a.s AS name_a, b.s AS name_b FROM g a JOIN g b ON a.s < b.s
WHERE abs(length(a.s) - length(b.s)) <= 1 AND levenshtein(a.s, b.s) = 1
"""


def duplicate_songs_by_title(spark: SparkSession, root: str) -> DataFrame:
    """The same song under different song ids: equal normalized artist and title."""
    tracks = read_table(spark, root, "unique_tracks")
    normed = tracks.select(
        names.normal_form(F.col("artistname")).alias("artist_norm"),
        names.normal_form(F.col("songtitle")).alias("title_norm"),
        "songid",
    ).where(
        F.col("artist_norm").isNotNull() & (F.col("artist_norm") != "")
        & F.col("title_norm").isNotNull() & (F.col("title_norm") != "")
    )
    grouped = normed.groupBy("artist_norm", "title_norm").agg(
        F.array_sort(F.collect_set("songid")).alias("songids"), F.count(F.lit(1)).alias("tracks")
    )
    return grouped.where(F.size("songids") >= 2)


DUPLICATE_SONGS_BY_TITLE_SQL = """
WITH f AS (SELECT """ + NORM_EXPR.format(x="artistname") + """ AS artist_norm,
                  """ + NORM_EXPR.format(x="songtitle") + """ AS title_norm, songid FROM unique_tracks)
SELECT artist_norm, title_norm, list_sort(list(DISTINCT songid) FILTER (WHERE songid IS NOT NULL)) AS songids,
       count(*) AS tracks
FROM f WHERE artist_norm IS NOT NULL AND artist_norm <> '' AND title_norm IS NOT NULL AND title_norm <> ''
GROUP BY 1, 2 HAVING count(DISTINCT songid) >= 2
"""


def guest_credits(spark: SparkSession, root: str) -> DataFrame:
    """Track rows per (main artist, guest) split off guest credits."""
    return names.guest_pairs(read_table(spark, root, "unique_tracks"))


GUEST_CREDITS_SQL = """
WITH m AS (
  SELECT artistname,
         least(coalesce(nullif(strpos(artistname, ' feat. '), 0), 1 << 30),
               coalesce(nullif(strpos(artistname, ' ft. '), 0), 1 << 30),
               coalesce(nullif(strpos(artistname, ' Featuring '), 0), 1 << 30)) AS p
  FROM unique_tracks WHERE artistname IS NOT NULL),
s AS (
  SELECT substr(artistname, 1, p - 1) AS main,
         substr(artistname, p + CASE WHEN strpos(artistname, ' feat. ') = p THEN 7
                                     WHEN strpos(artistname, ' ft. ') = p THEN 5 ELSE 11 END) AS guest
  FROM m WHERE p < 1 << 30)
SELECT main, guest, count(*) AS tracks FROM s GROUP BY 1, 2
"""


def normalized_name_join_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gender-by-year pairs joining on a forgiving name key."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    dated = read_table(spark, root, "tracks_per_year")
    labelled = labels.normalized_artists(artists, lexicon, seed=42)
    return names.loose_pair_counts(labelled, dated)


_MAIN_CREDIT = """CASE WHEN p < 1 << 30 THEN substr({x}, 1, p - 1) ELSE {x} END"""
_MARKER_P = """least(coalesce(nullif(strpos({x}, ' feat. '), 0), 1 << 30),
                coalesce(nullif(strpos({x}, ' ft. '), 0), 1 << 30),
                coalesce(nullif(strpos({x}, ' Featuring '), 0), 1 << 30))"""

NORMALIZED_NAME_JOIN_COUNTS_SQL = "WITH " + LABELLED_ARTISTS_CTE + """,
ak AS (SELECT gender, """ + NORM_EXPR.format(x=_MAIN_CREDIT.format(x="artistname")) + """ AS key
       FROM (SELECT *, """ + _MARKER_P.format(x="artistname") + """ AS p FROM labelled)),
tk AS (SELECT songyear, """ + NORM_EXPR.format(x=_MAIN_CREDIT.format(x="artistname")) + """ AS key
       FROM (SELECT *, """ + _MARKER_P.format(x="artistname") + """ AS p FROM tracks_per_year))
SELECT ak.gender, tk.songyear, count(*) AS count
FROM ak JOIN tk ON ak.key = tk.key
WHERE ak.key IS NOT NULL AND ak.key <> ''
GROUP BY 1, 2
"""


def unmatched_track_names(spark: SparkSession, root: str) -> DataFrame:
    """Dated-track names with no exact artist match and the tracks they lose."""
    artists = read_table(spark, root, "unique_artists")
    return names.unmatched_names(artists, read_table(spark, root, "tracks_per_year"))


UNMATCHED_TRACK_NAMES_SQL = """
WITH d AS (SELECT artistname, count(*) AS tracks FROM tracks_per_year GROUP BY 1),
u AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM unique_artists a WHERE a.artistname = d.artistname)),
f AS (SELECT DISTINCT """ + NORM_EXPR.format(x="artistname") + """ AS form FROM unique_artists WHERE artistname IS NOT NULL)
SELECT artistname, tracks,
       coalesce(""" + NORM_EXPR.format(x="artistname") + """ IN (SELECT form FROM f), false) AS normalized_match,
       coalesce(contains(artistname, ' feat. ') OR contains(artistname, ' ft. ') OR contains(artistname, ' Featuring '), false) AS guest_credit
FROM u
"""


def lexicon_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon tokens colliding after normalization, with spellings and labels."""
    return names.lexicon_collisions(read_table(spark, root, "name_lexicon"))


LEXICON_CONFLICTS_SQL = """
WITH f AS (SELECT """ + NORM_EXPR.format(x="token") + """ AS normal_form, token, label FROM name_lexicon)
SELECT normal_form, list_sort(list(DISTINCT token)) AS spellings, list_sort(list(DISTINCT label)) AS labels,
       count(DISTINCT label) > 1 AS conflict, count(*) AS rows
FROM f GROUP BY normal_form HAVING count(*) >= 2
"""


def unknown_first_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent first-name tokens the lexicon misses."""
    artists = read_table(spark, root, "unique_artists")
    return names.unknown_tokens(artists, read_table(spark, root, "name_lexicon"), 100)


UNKNOWN_FIRST_TOKENS_SQL = "WITH " + LEXICON_CTE + """,
t AS (SELECT artistname, """ + TOKEN_EXPR.format(name="artistname") + """ AS token FROM unique_artists),
u AS (SELECT t.* FROM t LEFT JOIN lex l ON t.token = l.token
      WHERE t.token IS NOT NULL AND coalesce(l.label, 'unknown') = 'unknown'),
g AS (SELECT token, count(*) AS artist_rows, count(DISTINCT artistname) AS names FROM u GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY artist_rows DESC, token) AS INTEGER) AS rank, token, artist_rows, names
FROM g QUALIFY rank <= 100
"""


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows, distinct names and credited tracks per raw lexicon label."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    return names.coverage(artists, lexicon, read_table(spark, root, "unique_tracks"))


LABEL_COVERAGE_SQL = "WITH " + LEXICON_CTE + """,
t AS (SELECT artistname, """ + TOKEN_EXPR.format(name="artistname") + """ AS token FROM unique_artists),
c AS (SELECT t.artistname, CASE WHEN t.token IS NULL THEN 'unknown' ELSE coalesce(l.label, 'unknown') END AS label
      FROM t LEFT JOIN lex l ON t.token = l.token),
nl AS (SELECT DISTINCT artistname, label FROM c WHERE artistname IS NOT NULL),
tr AS (SELECT nl.label, count(*) AS tracks FROM nl JOIN unique_tracks u ON u.artistname = nl.artistname GROUP BY 1)
SELECT c.label, count(*) AS artist_rows, count(DISTINCT c.artistname) AS names,
       coalesce(any_value(tr.tracks), 0) AS tracks
FROM c LEFT JOIN tr ON c.label = tr.label GROUP BY c.label
"""
