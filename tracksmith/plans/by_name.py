"""Artists and dated tracks stored in buckets by artist name, for joins on the name that shuffle neither table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.sinks.storage import latest_version, workspace
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table

TABLES = ("unique_artists", "tracks_per_year")


def store_by_name(tables: dict[str, DataFrame], folder: str, parts: int) -> dict[str, DataFrame]:
    """Store each table under ``folder`` in ``parts`` buckets of ``artistname``, as the successor of its earlier copy.

    Equal names, NULL included, lie in the bucket of the same number in every table. The bucketing is kept in the
    session's table catalogue, under a name made from the folder; another session calls :func:`attach_by_name`.
    """
    stored = {}
    for table, df in tables.items():
        spark, root, name = df.sparkSession, f"{folder}/{table}", _table_name(folder, table)
        last = latest_version(spark, root)
        # A folder of its own, so that nothing is overwritten, not even what a stopped run left.
        path = f"{root}/v={(last[0] if last else 0) + 1:010d}-{parts}-{uuid.uuid4().hex}"
        # Dealt as the buckets are, so that each bucket is one sorted file.
        dealt = df.repartition(parts, "artistname")
        dealt.write.mode("overwrite").bucketBy(parts, "artistname").sortBy("artistname").option("path", path).saveAsTable(name)
        stored[table] = spark.table(name)
    return stored


def attach_by_name(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The latest tables that :func:`store_by_name` stored under ``folder``, in a session that does not know them."""
    attached = {}
    for table in TABLES:
        name, (_, tag, path) = _table_name(folder, table), latest_version(spark, f"{folder}/{table}")
        parts = tag.partition("-")[0]
        columns = ", ".join(f"`{c}` STRING" for c in CATALOG_LAYOUTS[table])
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # forgets the name; the files of an external table stay
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (artistname) SORTED BY (artistname) INTO {parts} BUCKETS LOCATION '{path}'")
        attached[table] = spark.table(name)
    return attached


def _table_name(folder: str, table: str) -> str:
    return f"{table}_{hashlib.sha1(folder.encode()).hexdigest()[:12]}"


def name_pairs(artists: DataFrame, dated: DataFrame) -> DataFrame:
    """Per name: its bucket, its rows in both stored tables, and the pairs that a join on the name gives."""
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")  # the file's name has the bucket's number

    def counted(table: DataFrame, out: str) -> DataFrame:
        rows = table.select("artistname", bucket.alias("part")).where(F.col("artistname").isNotNull())
        return rows.groupBy("artistname").agg(F.min("part").alias(f"{out}_part"), F.count(F.lit(1)).alias(out))

    both = counted(artists, "artist_rows").join(counted(dated, "dated_rows"), "artistname", "full_outer")
    rows = [F.coalesce(c, F.lit(0).cast("long")) for c in ("artist_rows", "dated_rows")]
    part = F.coalesce("artist_rows_part", "dated_rows_part").alias("part")
    return both.select("artistname", part, rows[0].alias("artist_rows"), rows[1].alias("dated_rows"), (rows[0] * rows[1]).alias("pairs"))


def store_catalog_by_name(spark: SparkSession, root: str, parts: int | None = None) -> DataFrame:
    """Store artists and dated tracks by name, and count the pairs that each name gives.

    ``parts`` is the number of buckets, by default the session's number of shuffle partitions.
    """
    parts = max(2, parts or int(spark.conf.get("spark.sql.shuffle.partitions")))
    stored = store_by_name({table: read_table(spark, root, table) for table in TABLES}, workspace(spark, "by_name"), parts)
    return name_pairs(*stored.values())


# All columns of the result but the part, which may be any.
NAME_PAIRS_SQL = """
SELECT artistname, coalesce(a, 0) AS artist_rows, coalesce(t, 0) AS dated_rows, coalesce(a, 0) * coalesce(t, 0) AS pairs
FROM (SELECT artistname, count(*) AS a FROM unique_artists GROUP BY 1)
FULL JOIN (SELECT artistname, count(*) AS t FROM tracks_per_year GROUP BY 1) USING (artistname)
WHERE artistname IS NOT NULL
"""
