"""Streaming jobs over delivered lines and logged lookup responses.

Sources are file streams over a folder of Parquet files (new files are new
arrivals). Every job keeps its progress in a checkpoint folder, so stopping
and restarting resumes after the last committed micro-batch:

* :func:`ingest_stream` appends split lines to one Parquet file sink
  partitioned by table, whose commit log makes each line land exactly once;
* the aggregations (:func:`yearly_count_stream`, :func:`gender_year_stream`,
  :func:`dedupe_stream`, :func:`hourly_stream`, :func:`latest_status_stream`)
  run in update mode into a table of updates (:mod:`tracksmith.streaming.updates`).

No aggregation uses a watermark that would drop late rows: their state is
bounded by their key domain (years, labels, hours, names, distinct lines),
not by time, and every late row still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracksmith.functions.json_paths import first_search_hit
from tracksmith.functions.text import split_pieces, strip_one_cr
from tracksmith.sinks.storage import file_system
from tracksmith.sources.deliveries import split_lines
from tracksmith.sources.tables import CATALOG_LAYOUTS
from tracksmith.streaming.updates import keep_updates


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, or one file)."""
    fs, fs_path = file_system(spark, path)
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        # A single file is read through a one-file glob (a file cannot be a stream base path).
        path = f"{path[:-1]}[{path[-1]}]"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# Parts into which the lines of each name are dealt before they meet its labels.
NAME_PARTS = 16


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(lines: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append split delivered lines to the stored tables under ``out_root``.

    One query reads each arrival once and writes a Parquet file sink
    partitioned by ``table_name``, so every table is its own folder
    (``table_name=unique_tracks`` ...) and the sink's commit log makes each
    line appear exactly once, across restarts included.
    """
    writer = (
        split_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("table_name")
        .option("path", out_root)
    )
    return _run(writer, checkpoint, once)


def ingested_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Committed rows of the ingest sink: ``line_id, table_name, field1..field4``."""
    rows = spark.read.parquet(out_root)
    return rows.select("line_id", "table_name", "field1", "field2", "field3", "field4")


def ingested_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One stored table of the ingest sink with its column names (the partition is pruned)."""
    cols = CATALOG_LAYOUTS[table]
    rows = spark.read.parquet(out_root).where(F.col("table_name") == table)
    return rows.select("line_id", *[F.col(f"field{i + 1}").alias(c) for i, c in enumerate(cols)])


def _update(agg: DataFrame, out_root: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(keep_updates(out_root))
    return _run(writer, checkpoint, once)


def yearly_count_stream(lines: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Dated-track lines counted per year string (the line's first field)."""
    dated = lines.where(F.col("file_name") == "tracks_per_year.txt").select(
        F.get(split_pieces(F.col("value")), 0).alias("songyear")
    )
    return _update(dated.groupBy("songyear").agg(F.count(F.lit(1)).alias("count")), out_root, checkpoint, once)


def gender_year_stream(
    lines: DataFrame, labelled: DataFrame, out_root: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Pairs of streamed dated-track lines and labelled artist rows per gender and year.

    The static side is reduced to (name, gender, rows) first, so each streamed
    line joins one row per gender of its name and the pair count is a sum. A
    stream's joins are not split at run time, so the lines of every name are
    dealt into ``NAME_PARTS`` parts and a very common name meets several tasks.
    """
    pieces = split_pieces(F.col("value"))
    dated = lines.where(F.col("file_name") == "tracks_per_year.txt").select(
        F.get(pieces, 0).alias("songyear"), F.get(pieces, 2).alias("artistname"),
        F.pmod(F.xxhash64("line_id"), F.lit(NAME_PARTS)).cast("int").alias("part"),
    ).where(F.col("artistname").isNotNull())
    # Stored once in the checkpoint folder: every micro-batch joins the stored
    # counts instead of relabelling the artist table.
    per_name = labelled.where(F.col("artistname").isNotNull()).groupBy("artistname", "gender").agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint()
    parts = per_name.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(NAME_PARTS - 1))))
    pairs = dated.join(parts, ["artistname", "part"])
    agg = pairs.groupBy("gender", "songyear").agg(F.sum("n").alias("count"))
    return _update(agg, out_root, checkpoint, once)


def dedupe_stream(lines: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """First arrival (earliest received_at, then smallest line_id) of each distinct line text per file."""
    texts = lines.select("file_name", strip_one_cr(F.col("value")).alias("text"), "received_at", "line_id")
    agg = texts.groupBy("file_name", "text").agg(
        F.min(F.struct("received_at", "line_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    ).select("file_name", "text", F.col("first.received_at").alias("received_at"),
             F.col("first.line_id").alias("line_id"), "copies")
    return _update(agg, out_root, checkpoint, once)


def hourly_stream(lines: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Lines per file in tumbling one-hour event-time windows of ``received_at``."""
    agg = lines.groupBy(F.window("received_at", "1 hour").alias("w"), "file_name").agg(
        F.count(F.lit(1)).alias("lines")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "file_name", "lines")
    return _update(agg, out_root, checkpoint, once)


def latest_status_stream(responses: DataFrame, out_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per name, the newest response (by fetched_at, then body; NULL body lowest) and its outcome."""
    hit = first_search_hit(F.col("body"))
    parsed = responses.select(
        "artistname", "fetched_at", "body", "http_status", hit["first_id"].alias("first_id"), hit["status"].alias("status")
    )
    agg = parsed.groupBy("artistname").agg(
        F.max(F.struct("fetched_at", "body", "http_status", "first_id", "status")).alias("best"),
        F.count(F.lit(1)).alias("attempts"),
    ).select(
        "artistname",
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best.http_status").alias("http_status"),
        F.col("best.first_id").alias("first_id"),
        F.col("best.status").alias("status"),
        "attempts",
    )
    return _update(agg, out_root, checkpoint, once)
