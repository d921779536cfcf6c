"""Jobs over delivered lines: validation, upserts, change previews, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import labels, merges, ordering
from tracksmith.plans.sql_parts import SPLIT_LINES_CTE, labelled_artists_cte
from tracksmith.sinks.storage import (
    content_fingerprint,
    has_version,
    input_fingerprint,
    latest_version,
    publish_version,
    read_latest,
    stage_once,
    workspace,
)
from tracksmith.sources.deliveries import QUARANTINE_STATUSES, validate_lines
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table


def validate_to(lines: DataFrame, quarantine_root: str) -> DataFrame:
    """Status of every delivered line; lines that cannot be loaded are stored in quarantine.

    The quarantine is stored once under ``quarantine_root``; a rerun keeps it.
    """
    checked = validate_lines(lines)
    bad = checked.where(F.col("status").isin(*QUARANTINE_STATUSES)).join(
        lines.select("line_id", "value", "received_at"), "line_id"
    )
    stage_once(lines.sparkSession, lambda: bad, quarantine_root)
    return checked


def validate_delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line checked against its file's four-field layout."""
    lines = read_table(spark, root, "delivery_lines")
    path = workspace(spark, "validate_delivery_lines", input_fingerprint(lines), "quarantine")
    return validate_to(lines, path)


VALIDATE_DELIVERY_LINES_SQL = "WITH " + SPLIT_LINES_CTE + """,
v AS (SELECT s.line_id, s.file_name, d.value, s.parts, len(s.parts) AS n,
             CASE WHEN suffix(d.value, chr(13)) THEN substr(d.value, 1, length(d.value) - 1) ELSE d.value END AS text,
             CASE WHEN s.file_name = 'tracks_per_year.txt' THEN s.parts[2] ELSE s.parts[1] END AS k
      FROM split s JOIN delivery_lines d ON d.line_id = s.line_id),
st AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN n < 4 THEN 'short' WHEN n > 4 THEN 'extra'
                      WHEN k = '' THEN 'empty_key' ELSE 'ok' END AS status FROM v)
SELECT line_id, file_name, CAST(n AS INTEGER) AS fields, status,
       suffix(value, chr(13)) AS has_crlf, prefix(value, chr(65279)) AS has_bom,
       status IN ('ok', 'extra') AND len(list_filter(parts, lambda p: regexp_matches(p, '^\\s|\\s$'))) > 0 AS padded
FROM st
"""


def merge_delivery(
    lines: DataFrame, table: str, store_root: str, base: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Upsert the lines delivered for ``table`` into its versioned stored table.

    The current version (or ``base`` for the first merge) is merged with the
    winning delivered rows and committed as one new version tagged with the
    delivery's fingerprint; quarantined lines are stored beside it. The newest
    line behind each key is stored too, so an older delivery that arrives late
    does not win, and a delivery that was merged before changes nothing. Returns
    (merged table, quarantine).
    """
    spark = lines.sparkSession
    relevant = lines.where(F.col("file_name") == f"{table}.txt")
    tag = "d" + content_fingerprint(relevant, "line_id", "value", "received_at").replace("-", "_")
    quarantine_root = f"{store_root}/_quarantine/{tag}"
    good, quarantine = merges.split_delivery(relevant, table)
    quarantined, _ = stage_once(spark, lambda: quarantine, quarantine_root)
    current = latest_version(spark, store_root)
    if current is not None and has_version(spark, store_root, tag):
        return spark.read.parquet(current[2]), quarantined
    if current is None and base is None:
        raise FileNotFoundError(f"no stored version under {store_root} and no base table given")
    stored = spark.read.parquet(current[2]) if current is not None else base
    key, stamps = merges.key_of(table), f"{store_root}/_newest"
    delivered = merges.winners(good, table)
    if latest_version(spark, stamps):
        newest = read_latest(spark, stamps)
        delivered = merges.not_outdated(delivered, newest, key)
    else:
        newest = delivered.limit(0)
    # Stored first: a run stopped before the table's new version can be repeated.
    publish_version(merges.latest_lines(newest, delivered, key), stamps)
    merged = merges.upsert(stored.select(*CATALOG_LAYOUTS[table]), delivered, table)
    publish_version(merged, store_root, tag=tag)
    return read_latest(spark, store_root), quarantined


def _merge(spark: SparkSession, root: str, table: str) -> DataFrame:
    lines = read_table(spark, root, "delivery_lines")
    base = read_table(spark, root, table)
    store_root = workspace(spark, "merged", table, input_fingerprint(base))
    merged, _ = merge_delivery(lines, table, store_root, base)
    return merged


def merge_artist_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stored artists upserted with delivered artist lines, newest delivery winning."""
    return _merge(spark, root, "unique_artists")


def merge_track_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stored tracks upserted with delivered track lines, newest delivery winning."""
    return _merge(spark, root, "unique_tracks")


def merge_year_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Stored dated tracks upserted with delivered lines, newest delivery winning."""
    return _merge(spark, root, "tracks_per_year")


def _merge_sql(table: str) -> str:
    cols = CATALOG_LAYOUTS[table]
    key_pos = 2 if table == "tracks_per_year" else 1
    key = cols[key_pos - 1]
    fields = ", ".join(f"parts[{i + 1}] AS {c}" for i, c in enumerate(cols))
    col_list = ", ".join(cols)
    return "WITH " + SPLIT_LINES_CTE + f""",
good AS (SELECT line_id, received_at, {fields} FROM split
         WHERE file_name = '{table}.txt' AND len(parts) >= 4 AND parts[{key_pos}] <> ''),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, line_id DESC) AS rn
                       FROM good) WHERE rn = 1)
SELECT {col_list} FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.{key} = s.{key})
UNION ALL
SELECT {col_list} FROM win
"""


MERGE_ARTIST_DELIVERY_SQL = _merge_sql("unique_artists")
MERGE_TRACK_DELIVERY_SQL = _merge_sql("unique_tracks")
MERGE_YEAR_DELIVERY_SQL = _merge_sql("tracks_per_year")


def label_drift_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows per gender before and after merging the delivered artist lines.

    Shows how much a pending delivery would move the first published report
    before it is merged: the stored artists and the artists with the delivery
    upserted (newest good line per id winning) are labelled the same way
    (lexicon, keyed imputation with seed 42) and counted per gender.
    """
    lines = read_table(spark, root, "delivery_lines")
    artists = read_table(spark, root, "unique_artists").select(*CATALOG_LAYOUTS["unique_artists"])
    lexicon = read_table(spark, root, "name_lexicon")
    good, _ = merges.split_delivery(lines, "unique_artists")
    delivered = merges.winners(good, "unique_artists").select(*CATALOG_LAYOUTS["unique_artists"])
    # A row's label depends only on the row, so the merged table's labels are
    # the kept stored rows' labels plus the delivered rows' labels.
    return merges.upsert_drift(
        labels.normalized_artists(artists, lexicon, seed=42),
        labels.normalized_artists(delivered, lexicon, seed=42),
        "artistid",
        ["gender"],
    )


LABEL_DRIFT_BY_DELIVERY_SQL = f"""
SELECT coalesce(b.gender, a.gender) AS gender, coalesce(b.n, 0) AS before, coalesce(a.n, 0) AS after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM (WITH {labelled_artists_cte("unique_artists")}
      SELECT gender, count(*) AS n FROM labelled GROUP BY gender) b
FULL JOIN (WITH merged_artists AS ({MERGE_ARTIST_DELIVERY_SQL}),
           {labelled_artists_cte("merged_artists")}
           SELECT gender, count(*) AS n FROM labelled GROUP BY gender) a
ON b.gender = a.gender
"""


def delivery_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Which delivered track ids are new, changed or unchanged against the stored tracks."""
    lines = read_table(spark, root, "delivery_lines")
    tracks = read_table(spark, root, "unique_tracks")
    good, _ = merges.split_delivery(lines, "unique_tracks")
    return merges.change_status(merges.winners(good, "unique_tracks"), tracks, "unique_tracks")


DELIVERY_CHANGE_SUMMARY_SQL = "WITH " + SPLIT_LINES_CTE + """,
good AS (SELECT line_id, received_at, parts[1] AS trackid, parts[2] AS songid, parts[3] AS artistname,
                parts[4] AS songtitle FROM split
         WHERE file_name = 'unique_tracks.txt' AND len(parts) >= 4 AND parts[1] <> ''),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trackid ORDER BY received_at DESC, line_id DESC) AS rn
                       FROM good) WHERE rn = 1)
SELECT w.trackid, w.line_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM unique_tracks t WHERE t.trackid = w.trackid) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM unique_tracks t WHERE t.trackid = w.trackid
                         AND t.songid IS NOT DISTINCT FROM w.songid AND t.artistname IS NOT DISTINCT FROM w.artistname
                         AND t.songtitle IS NOT DISTINCT FROM w.songtitle) THEN 'unchanged'
            ELSE 'changed' END AS status
FROM win w
"""


def late_delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines received more than an hour before some earlier-numbered line."""
    return ordering.late_rows(read_table(spark, root, "delivery_lines"), 3600)


LATE_DELIVERY_LINES_SQL = """
WITH l AS (SELECT line_id, file_name, received_at,
                  max(received_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead
           FROM delivery_lines)
SELECT line_id, file_name, received_at,
       CAST(floor((epoch_us(lead) - epoch_us(received_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM l WHERE epoch_us(lead) - epoch_us(received_at) > 3600000000
"""
