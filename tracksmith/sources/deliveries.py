"""Delivered catalogue lines: splitting, validation and routing to tables.

A delivery is a table of raw lines ``(line_id, file_name, value, received_at)``.
``file_name`` names the catalogue file the line belongs to (for example
``unique_tracks.txt``) and decides the table and the field names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.functions.text import DEFAULT_SEP, split_pieces, strip_one_cr
from tracksmith.sinks.storage import file_system
from tracksmith.sources.tables import CATALOG_LAYOUTS, KEY_FIELD


def table_of(file_name: Column) -> Column:
    """Table name of a delivered file: the file name without ``.txt``."""
    return F.regexp_replace(file_name, r"\.txt$", "")


def split_lines(lines: DataFrame, sep: str = DEFAULT_SEP) -> DataFrame:
    """``line_id, table_name, field1..field4`` for every delivered line, in one pass."""
    pieces = split_pieces(F.col("value"), sep)
    return lines.select(
        "line_id",
        table_of(F.col("file_name")).alias("table_name"),
        *[F.get(pieces, i).alias(f"field{i + 1}") for i in range(4)],
    )


def lines_for_table(lines: DataFrame, table: str, sep: str = DEFAULT_SEP) -> DataFrame:
    """Lines delivered for one table with its column names plus lineage columns.

    Adds ``fields`` (piece count) and keeps ``line_id`` and ``received_at``.
    The filter on ``file_name`` reaches the Parquet scan.
    """
    names = CATALOG_LAYOUTS[table]
    pieces = split_pieces(F.col("value"), sep)
    return lines.where(F.col("file_name") == f"{table}.txt").select(
        "line_id",
        "received_at",
        F.size(pieces).alias("fields"),
        *[F.get(pieces, i).alias(n) for i, n in enumerate(names)],
    )


def bad_line_reason(table: str) -> Column:
    """Why a delivered line of ``table`` cannot be merged, NULL for a good line.

    Works on the output of :func:`lines_for_table`.
    """
    key = CATALOG_LAYOUTS[table][KEY_FIELD[table]]
    return (
        F.when(F.col("fields") < 4, F.lit("short"))
        .when(F.col(key) == "", F.lit("empty_key"))
    )


def line_status(value: Column, file_name: Column, sep: str = DEFAULT_SEP) -> Column:
    """Status of a delivered line against its file's four-field layout.

    ``blank`` (empty line), ``short`` (under four fields), ``extra`` (over four),
    ``empty_key`` (key field is ``''``; the second field for dated-track files) or ``ok``.
    """
    pieces = split_pieces(value, sep)
    n = F.size(pieces)
    key = F.when(file_name == "tracks_per_year.txt", F.get(pieces, 1)).otherwise(F.get(pieces, 0))
    return (
        F.when(strip_one_cr(value) == "", F.lit("blank"))
        .when(n < 4, F.lit("short"))
        .when(n > 4, F.lit("extra"))
        .when(key == "", F.lit("empty_key"))
        .otherwise(F.lit("ok"))
    )


def validate_lines(lines: DataFrame, sep: str = DEFAULT_SEP) -> DataFrame:
    """One status row per delivered line, see :func:`line_status`.

    Flags: trailing CR, leading byte-order mark, and padded fields on ``ok`` and
    ``extra`` lines.
    """
    pieces = split_pieces(F.col("value"), sep)
    n = F.size(pieces)
    status = line_status(F.col("value"), F.col("file_name"), sep)
    padded_piece = F.exists(pieces, lambda p: p.rlike(r"^\s|\s$"))
    return lines.select(
        "line_id",
        "file_name",
        n.cast("int").alias("fields"),
        status.alias("status"),
        F.col("value").endswith("\r").alias("has_crlf"),
        F.col("value").startswith("\ufeff").alias("has_bom"),
        (status.isin("ok", "extra") & padded_piece).alias("padded"),
    )


QUARANTINE_STATUSES = ("blank", "short", "empty_key")


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Places from which the lines of all text files under ``folder`` can be numbered: ``file, block, row, value, size``.

    ``row`` rises by one from line to line within a block, and ``size`` is the file's. Only a line feed ends a line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", F.col("_metadata.file_size").alias("size"),
    )


def bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """File, line number, status and text of every line under ``folder`` that cannot be loaded.

    ``file`` is the path below ``folder``, and its last part gives the line's layout. Lines are counted per block of a
    file in one scan, and only bad lines of the other scan meet these counts, so no file is read as a whole by one task
    and no good line is shuffled. Both scans cut files into the same blocks.
    """
    base = file_system(spark, folder)[1].toUri().getRawPath()
    lines = numbered_lines(spark, folder)
    blocks = lines.groupBy("file", "block").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes"), F.max("size").alias("size")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte-order mark from a file's first line, which is then three bytes longer than it seems.
    marked = F.max("size").over(Window.partitionBy("file")) - F.sum("bytes").over(Window.partitionBy("file")) >= 2
    placed = blocks.select("file", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"), marked.alias("marked"))
    name = F.substring_index("file", "/", -1)
    suspects = lines.withColumn("status", line_status(F.col("value"), name)).where(F.col("status").isin(*QUARANTINE_STATUSES))
    numbered = suspects.join(placed, ["file", "block"]).withColumn("line_number", F.col("row") - F.col("first") + F.col("before") + 1)
    whole = F.when(F.col("marked") & (F.col("line_number") == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    checked = numbered.withColumn("value", whole).withColumn("status", line_status(F.col("value"), name))
    below = F.substring_index("file", f"{base}/", -1)
    relative = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    return checked.where(F.col("status").isin(*QUARANTINE_STATUSES)).select(relative.alias("file"), "line_number", "status", "value")
