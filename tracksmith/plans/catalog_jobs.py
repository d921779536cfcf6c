"""The catalogue chain: ingest delivered lines, label artists, publish reports.

Three stages, each usable alone or chained:

* ingest: delivered lines -> ``unique_artists``, ``tracks_per_year`` and
  ``unique_tracks`` Parquet tables (fields split by position; ``line_id`` is
  kept as a lineage column), write-once; lines of any other file are kept in
  ``other_files``;
* enrich: stored artists -> ``unique_artists_with_gender`` (raw lexicon
  class), write-once;
* reports: labels normalized with the keyed draw, then artists per gender,
  pairs per gender and year, tracks per year; each published under its name
  and exported as one headed CSV file.

:func:`refresh_to` runs all three as resumable stages: each stage's output is
committed once, a restart reuses committed stages and ignores partial ones,
and reports are published only after all three are computed and stored.

File counts follow the catalogue convention (6 artist files, 3 per track
table); pass ``files=None`` at scale to keep Spark's natural partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import labels, reports
from tracksmith.plans.sql_parts import REPORTS_SELECT, SPLIT_LINES_CTE, labelled_artists_cte
from tracksmith.sinks.reports import export_csv, publish_report
from tracksmith.sinks.storage import (
    committed_attempt,
    content_fingerprint,
    input_fingerprint,
    latest_version,
    stage_once,
    workspace,
    write_once,
)
from tracksmith.sources.deliveries import lines_for_table, split_lines
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table

CATALOG_FILES = {"unique_artists": 6, "tracks_per_year": 3, "unique_tracks": 3}
ENRICHED_FILES = 6
OTHER_FILES = "other_files"
REPORT_NAMES = ("gender_count", "gender_yearly", "yearly_track_count_sorted")

Store = Callable[[DataFrame, str, "int | None"], DataFrame]


def ingest_lines(lines: DataFrame, store: Store, files: dict | None = CATALOG_FILES) -> dict[str, DataFrame]:
    """Split delivered lines into the three catalogue tables and store each.

    Lines whose file is none of the three are stored as ``OTHER_FILES``, if there are any.
    """
    out = {}
    for table, cols in CATALOG_LAYOUTS.items():
        rows = lines_for_table(lines, table).select("line_id", *cols)
        out[table] = store(rows, table, (files or {}).get(table))
    known = F.col("file_name").isin(*[f"{table}.txt" for table in CATALOG_LAYOUTS])
    other = lines.where(~F.coalesce(known, F.lit(False)))
    if not other.isEmpty():
        out[OTHER_FILES] = store(split_lines(other), OTHER_FILES, None)
    return out


def as_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored catalogue rows as ``line_id, table_name, field1..field4``."""
    parts = []
    for table, df in tables.items():
        if table == OTHER_FILES:
            parts.append(df)
            continue
        cols = CATALOG_LAYOUTS[table]
        parts.append(df.select("line_id", F.lit(table).alias("table_name"),
                               *[F.col(c).alias(f"field{i + 1}") for i, c in enumerate(cols)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_to(lines: DataFrame, out_root: str, files: dict | None = CATALOG_FILES) -> dict[str, DataFrame]:
    """Write-once ingest into ``<out_root>/<table>``; returns the stored tables."""
    return ingest_lines(lines, lambda df, t, n: write_once(df, f"{out_root}/{t}", n), files)


def enrich_to(artists: DataFrame, lexicon: DataFrame, path: str, files: int | None = ENRICHED_FILES) -> DataFrame:
    """Write-once ``unique_artists_with_gender`` (raw class in ``gender``)."""
    cols = CATALOG_LAYOUTS["unique_artists"]
    labelled = labels.label_artists(artists.select(*cols), lexicon, "gender")
    return write_once(labelled, path, files)


def report_rows(labelled: DataFrame, dated: DataFrame, seed: int = 42) -> DataFrame:
    """The three reports as ``report, gender, songyear, count`` rows."""
    norm = labels.normalize(labelled.withColumnRenamed("gender", "raw_label"), "raw_label", "artistid", seed)
    gc = reports.gender_count(norm).select(
        F.lit("gender_count").alias("report"), "gender", F.lit(None).cast("string").alias("songyear"), "count"
    )
    gy = reports.gender_yearly_count(norm, dated).select(
        F.lit("gender_yearly").alias("report"), "gender", "songyear", "count"
    )
    yt = reports.yearly_track_count(dated).select(
        F.lit("yearly_track_count_sorted").alias("report"), F.lit(None).cast("string").alias("gender"), "songyear", "count"
    )
    return gc.unionByName(gy).unionByName(yt)


def _report_view(rows: DataFrame, name: str) -> DataFrame:
    one = rows.where(F.col("report") == name)
    if name == "gender_count":
        return one.select("gender", "count").orderBy("count", "gender")
    if name == "gender_yearly":
        return one.select("gender", "songyear", "count")
    return one.select("songyear", "count").orderBy("count", "songyear")


def publish_all(rows: DataFrame, reports_root: str, tag: str) -> None:
    """Publish each report under its name and export it as one CSV file.

    A report whose newest version already carries ``tag`` is left as is, so a
    rerun over the same stored rows publishes nothing new.
    """
    spark = rows.sparkSession
    for name in REPORT_NAMES:
        current = latest_version(spark, f"{reports_root}/{name}")
        if current is not None and current[1] == tag:
            continue
        view = _report_view(rows, name)
        export_csv(view, reports_root, name, tag=tag)
        publish_report(view, reports_root, name, tag=tag)


def build_reports_to(labelled: DataFrame, dated: DataFrame, reports_root: str, seed: int = 42) -> DataFrame:
    """Compute all three reports, store them together, then publish each.

    Computed rows are kept per input, so new input replaces the published reports
    and a rerun over the same input computes nothing.
    """
    spark = labelled.sparkSession
    keyed = input_fingerprint(labelled, dated) if labelled.inputFiles() and dated.inputFiles() else (
        f"{content_fingerprint(labelled)}-{content_fingerprint(dated)}"
    )
    computed = f"{reports_root}/_computed/{keyed}"
    rows, _ = stage_once(spark, lambda: report_rows(labelled, dated, seed), computed, files=1)
    tag = committed_attempt(spark, computed).rstrip("/").split("/")[-1].replace("attempt-", "")
    publish_all(rows, reports_root, tag=tag)
    return rows


def refresh_to(
    lines: DataFrame, lexicon: DataFrame, run_root: str, seed: int = 42, files: dict | None = CATALOG_FILES
) -> DataFrame:
    """Delivered lines to published reports as resumable, write-once stages."""
    spark = lines.sparkSession

    def staged(df: DataFrame, table: str, n: int | None) -> DataFrame:
        return stage_once(spark, lambda: df, f"{run_root}/ingest/{table}", n)[0]

    tables = ingest_lines(lines, staged, files)
    enriched, _ = stage_once(
        spark,
        lambda: labels.label_artists(tables["unique_artists"].select(*CATALOG_LAYOUTS["unique_artists"]), lexicon, "gender"),
        f"{run_root}/enrich/unique_artists_with_gender",
        ENRICHED_FILES if files else None,
    )
    dated = tables["tracks_per_year"].select(*CATALOG_LAYOUTS["tracks_per_year"])
    return build_reports_to(enriched, dated, f"{run_root}/reports", seed)


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines stored as the three catalogue tables; returns the stored rows."""
    lines = read_table(spark, root, "delivery_lines")
    out_root = workspace(spark, "ingest_catalog", input_fingerprint(lines))
    return as_fields(ingest_to(lines, out_root))


INGEST_CATALOG_SQL = "WITH " + SPLIT_LINES_CTE + """
SELECT line_id, regexp_replace(file_name, '\\.txt$', '') AS table_name,
       parts[1] AS field1, parts[2] AS field2, parts[3] AS field3, parts[4] AS field4
FROM split
"""


def enrich_artists(spark: SparkSession, root: str) -> DataFrame:
    """Stored artists labelled with their raw lexicon class, stored once."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    path = workspace(spark, "enrich_artists", input_fingerprint(artists, lexicon), "unique_artists_with_gender")
    return enrich_to(artists, lexicon, path)


ENRICH_ARTISTS_SQL = "WITH " + labelled_artists_cte("unique_artists") + """
SELECT artistid, artistmbid, trackid, artistname, raw_label AS gender FROM raw
"""


def build_reports(spark: SparkSession, root: str) -> DataFrame:
    """The three published reports over the stored catalogue."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    dated = read_table(spark, root, "tracks_per_year")
    labelled = labels.label_artists(artists, lexicon, "gender")
    reports_root = workspace(spark, "build_reports")
    return build_reports_to(labelled, dated, reports_root)


BUILD_REPORTS_SQL = "WITH " + labelled_artists_cte("unique_artists") + REPORTS_SELECT.format(dated="tracks_per_year")


def refresh_song_reports(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain from delivered lines to published reports, resumable."""
    lines = read_table(spark, root, "delivery_lines")
    lexicon = read_table(spark, root, "name_lexicon")
    run_root = workspace(spark, "refresh_song_reports", input_fingerprint(lines, lexicon))
    return refresh_to(lines, lexicon, run_root)


REFRESH_SONG_REPORTS_SQL = "WITH " + SPLIT_LINES_CTE + """,
ua AS (SELECT parts[1] AS artistid, parts[2] AS artistmbid, parts[3] AS trackid, parts[4] AS artistname
       FROM split WHERE file_name = 'unique_artists.txt'),
ty AS (SELECT parts[1] AS songyear, parts[2] AS uniqueID, parts[3] AS artistname, parts[4] AS Songname
       FROM split WHERE file_name = 'tracks_per_year.txt'),
""" + labelled_artists_cte("ua") + REPORTS_SELECT.format(dated="ty")
