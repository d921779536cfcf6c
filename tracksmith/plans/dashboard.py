"""Jobs behind the dashboard: song facts, countries, title words, and reports kept up to date with deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import facts, labels, merges, origins, upkeep, words
from tracksmith.plans.catalog_jobs import publish_all, report_rows
from tracksmith.plans.deliveries import MERGE_ARTIST_DELIVERY_SQL, MERGE_YEAR_DELIVERY_SQL, merge_delivery
from tracksmith.plans.sql_parts import LABELLED_ARTISTS_CTE, NORM_EXPR, PLAIN_YEAR, REPORTS_SELECT, ULOWER, labelled_artists_cte
from tracksmith.sinks.reports import publish_report
from tracksmith.sinks.storage import input_fingerprint, latest_version, publish_version, read_latest, stage_once, workspace
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table


def artist_countries(spark: SparkSession, root: str) -> DataFrame:
    """The country of every distinct artist name, stored once per input."""
    tables = [read_table(spark, root, t) for t in ("unique_artists", "search_responses", "origin_docs", "country_labels")]
    names = tables[0].select("artistname").where(F.col("artistname").isNotNull()).distinct()
    folder = workspace(spark, "artist_countries", input_fingerprint(*tables))
    return stage_once(spark, lambda: origins.name_countries(names, *tables[1:]), folder)[0]


def country_report(spark: SparkSession, root: str) -> DataFrame:
    """Artists and dated tracks per country of origin, published as ``country_report``."""
    artists, dated = read_table(spark, root, "unique_artists"), read_table(spark, root, "tracks_per_year")
    reports = workspace(spark, "dashboard")
    publish_report(origins.country_counts(artists, dated, artist_countries(spark, root)), reports, "country_report")
    return read_latest(spark, f"{reports}/country_report")


_COUNTRY_VALUE = " ".join(
    f"WHEN json_type(j, '$.entities.\"' || entity_id || '\".claims.{claim}[0].mainsnak.datavalue.value.id') = 'VARCHAR' "
    f"THEN json_extract_string(j, '$.entities.\"' || entity_id || '\".claims.{claim}[0].mainsnak.datavalue.value.id')"
    for claim in origins.COUNTRY_CLAIMS
)

COUNTRIES_CTE = f"""
hits AS (SELECT artistname, CASE WHEN json_type(j, '$.search[0].id') = 'VARCHAR' THEN json_extract_string(j, '$.search[0].id') END AS entity_id
         FROM (SELECT artistname, CASE WHEN json_valid(body) THEN body END AS j FROM search_responses
               QUALIFY row_number() OVER (PARTITION BY artistname ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1)),
claims AS (SELECT entity_id, CASE {_COUNTRY_VALUE} END AS value_id
           FROM (SELECT entity_id, CASE WHEN json_valid(body) THEN body END AS j FROM origin_docs
                 QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, body DESC) = 1)),
countries AS (SELECT artistname, coalesce(l.country, c.value_id, 'unknown') AS country
              FROM (SELECT DISTINCT artistname FROM unique_artists WHERE artistname IS NOT NULL)
              LEFT JOIN hits USING (artistname) LEFT JOIN claims c USING (entity_id) LEFT JOIN country_labels l USING (value_id))"""

COUNTRY_REPORT_SQL = "WITH " + COUNTRIES_CTE + """
SELECT coalesce(country, 'unknown') AS country, CAST(sum(a) AS BIGINT) AS artists, CAST(sum(t) AS BIGINT) AS tracks
FROM (SELECT artistname, 1 AS a, 0 AS t FROM unique_artists UNION ALL SELECT artistname, 0, 1 FROM tracks_per_year)
LEFT JOIN countries USING (artistname) GROUP BY 1
"""


def build_song_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every dated track once with its year, artist, gender and country, stored as the current fact table."""
    artists, dated, lexicon = (read_table(spark, root, t) for t in ("unique_artists", "tracks_per_year", "name_lexicon"))
    folder = workspace(spark, "song_facts")
    publish_version(facts.song_facts(dated, artists, lexicon, artist_countries(spark, root)), folder)
    return read_latest(spark, folder)


# The loose name key: the text before the first guest marker, trimmed, lower-cased and composed.
_NAME_KEY = NORM_EXPR.format(x="regexp_extract({x}, '^(.*?)( feat\\. | ft\\. | Featuring |$)', 1, 's')")

BUILD_SONG_FACTS_SQL = "WITH " + LABELLED_ARTISTS_CTE + "," + COUNTRIES_CTE + f""",
own AS (SELECT artistid, artistname, any_value(gender) AS gender, {_NAME_KEY.format(x="artistname")} AS key
        FROM labelled WHERE artistname IS NOT NULL GROUP BY artistid, artistname),
exact AS (SELECT artistname, count(DISTINCT artistid) AS n, min(row(artistid, artistname, gender)) AS best FROM own GROUP BY artistname),
loose AS (SELECT key, count(DISTINCT artistid) AS n, min(row(artistid, artistname, gender)) AS best FROM own WHERE key <> '' GROUP BY key),
matched AS (SELECT d.*, CASE WHEN e.n > 0 THEN 'exact' WHEN l.n > 0 THEN 'normalized' ELSE 'none' END AS match,
                   coalesce(e.n, l.n, 0) AS candidates, coalesce(e.best, l.best) AS best
            FROM tracks_per_year d LEFT JOIN exact e ON e.artistname = d.artistname LEFT JOIN loose l ON l.key = {_NAME_KEY.format(x="d.artistname")})
SELECT songyear, uniqueID, m.artistname, Songname, CASE WHEN {PLAIN_YEAR.format(x="songyear")} THEN CAST(songyear AS INTEGER) END AS year,
       match, candidates, best[1] AS artistid, best[3] AS gender, c.country
FROM matched m LEFT JOIN countries c ON c.artistname = best[2]
"""


def title_word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Words of song titles per decade, with their share in it and in the decade before."""
    return words.title_words_by_decade(read_table(spark, root, "tracks_per_year"))


TITLE_WORD_TRENDS_SQL = f"""
WITH t AS (SELECT CAST(songyear AS INTEGER) // 10 * 10 AS decade,
                  list_distinct(regexp_extract_all(nfc_normalize({ULOWER.format(x="Songname")}), '[\\pL\\pM\\pN]+')) AS words
           FROM tracks_per_year WHERE {PLAIN_YEAR.format(x="songyear")} AND Songname IS NOT NULL),
n AS (SELECT decade, count(*) AS total FROM t GROUP BY 1),
w AS (SELECT decade, word, count(*) AS tracks FROM (SELECT decade, unnest(words) AS word FROM t) GROUP BY 1, 2)
SELECT w.decade, w.word, w.tracks, w.tracks / n.total AS share, CASE WHEN b.total > 0 THEN coalesce(p.tracks, 0) / b.total END AS prev_share
FROM w JOIN n USING (decade) LEFT JOIN n b ON b.decade = w.decade - 10 LEFT JOIN w p ON p.decade = w.decade - 10 AND p.word = w.word
"""


def update_reports(lines: DataFrame, lexicon: DataFrame, base: dict[str, DataFrame], store: str) -> DataFrame:
    """Merge a delivery into the stored catalogue under ``store`` and publish its reports again.

    ``base`` has the tables that the first delivery is merged into. Reports are stored for a pair of table versions. If
    they are those from just before this delivery, only its changes are counted; else the merged tables are. So a run
    that was stopped, or a delivery that comes twice or late, ends with the same tables and reports. Returns the
    reports' rows.
    """
    spark, reports = lines.sparkSession, f"{store}/reports"

    def versions() -> dict[str, tuple[int, str, str] | None]:
        return {table: latest_version(spark, f"{store}/{table}") for table in ("unique_artists", "tracks_per_year")}

    def state(of: dict) -> str:
        return "-".join(str(v[0] if v else 0) for v in of.values())

    before = versions()
    merged = {table: merge_delivery(lines, table, f"{store}/{table}", base[table])[0] for table in CATALOG_LAYOUTS}
    after = versions()
    counted = latest_version(spark, f"{reports}/_counted")
    if not counted or counted[1] != state(after):
        if counted and counted[1] == state(before) and all(before.values()):
            rows = _counted_changes(lines, lexicon, {t: spark.read.parquet(v[2]) for t, v in before.items()}, merged, spark.read.parquet(counted[2]))
        else:
            rows = report_rows(labels.label_artists(merged["unique_artists"], lexicon), merged["tracks_per_year"])
        publish_version(rows, f"{reports}/_counted", tag=state(after), files=1)
    rows = read_latest(spark, f"{reports}/_counted")
    publish_all(rows, reports, tag=state(after))
    return rows


def _counted_changes(lines: DataFrame, lexicon: DataFrame, before: dict, after: dict, published: DataFrame) -> DataFrame:
    changed = {}
    for table, old in before.items():
        key = merges.key_of(table)
        keys = merges.split_delivery(lines, table)[0].select(key).distinct()
        changed[table] = upkeep.changes(old, after[table], keys, key)
    artists = labels.normalized_artists(changed["unique_artists"], lexicon)
    # Only artists whose name a changed track has are labelled again.
    names = changed["tracks_per_year"].select("artistname").distinct()
    met = labels.normalized_artists(after["unique_artists"].join(names, "artistname", "left_semi"), lexicon)
    return upkeep.updated_counts(published, artists, met, changed["tracks_per_year"], before["tracks_per_year"])


def update_catalog_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalogue merged with all delivered lines, and its three reports."""
    base = {table: read_table(spark, root, table) for table in CATALOG_LAYOUTS}
    lexicon = read_table(spark, root, "name_lexicon")
    store = workspace(spark, "catalogue", input_fingerprint(*base.values(), lexicon))
    return update_reports(read_table(spark, root, "delivery_lines"), lexicon, base, store)


UPDATE_CATALOG_REPORTS_SQL = (
    f"WITH merged_artists AS ({MERGE_ARTIST_DELIVERY_SQL}), merged_dated AS ({MERGE_YEAR_DELIVERY_SQL}),"
    + labelled_artists_cte("merged_artists") + REPORTS_SELECT.format(dated="merged_dated")
)
