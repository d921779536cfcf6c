"""Audits of catalogue ids and values.

Each audit is one or two aggregations keyed by an id or a value. Where an audit
must compare rows of one id (canonical rows, duplicates) it uses aggregates
that combine map-side (counts, min/max of a row struct, distinct counts), so a
key holding a large share of the rows never lands in one task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.operators.common import spread

WHITESPACE_EDGE = r"^\s|\s$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empties, padded values, distinct values and max length per column.

    All columns of all tables are unpivoted into one ``(table, column, value)``
    stream, counted per distinct value (combining map-side), then summarized
    per column: one shuffle for every column of every table.
    """
    stacked = None
    for name, df in tables.items():
        cells = spread(df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]))
        long = cells.unpivot([], cells.columns, "column_name", "value").select(
            F.lit(name).alias("table_name"), "column_name", "value"
        )
        stacked = long if stacked is None else stacked.unionByName(long)
    per_value = stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    spark = stacked.sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string")
    profiled = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(v == "", F.col("n"))).alias("empties"),
        F.sum(F.when((v != "") & v.rlike(WHITESPACE_EDGE), F.col("n"))).alias("padded"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    # One row per column by now; the list of columns keeps those of empty tables in the result.
    counts = ["rows", "nulls", "empties", "padded", "distinct_values"]
    return columns.join(profiled, ["table_name", "column_name"], "left").na.fill(0, counts).select("table_name", "column_name", *counts, "max_length")


def duplicate_ids(df: DataFrame, key: str, name: str = "artistname") -> DataFrame:
    """Ids on more than one row: rows, distinct row variants, conflict flag, names."""
    others = [c for c in df.columns if c != key]
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*others)).alias("variants"),
        F.array_sort(F.collect_set(name)).alias("names"),
    )
    return out.where(F.col("rows") > 1).select(
        key, "rows", "variants", (F.col("variants") > 1).alias("conflict"), "names"
    )


def canonical_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per id: its values when all its rows agree, else NULLs and a conflict flag.

    Agreement is tested with the minimum and maximum of the row struct, two
    aggregates that combine map-side.
    """
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(*others)).alias("lo"),
        F.max(F.struct(*others)).alias("hi"),
    )
    same = F.col("lo").eqNullSafe(F.col("hi"))
    return agg.select(
        key,
        *[F.when(same, F.col("lo")[c]).alias(c) for c in others],
        (~same).alias("conflict"),
        "rows",
    )


def shared_links(df: DataFrame, a: str, b: str, kind_a: str, kind_b: str) -> DataFrame:
    """Values of ``a`` linked to several distinct ``b`` and vice versa.

    Output ``kind, value, others`` with ``others`` sorted; links are
    deduplicated before grouping.
    """
    links = df.select(a, b).distinct()

    def side(key: str, other: str, kind: str) -> DataFrame:
        grouped = links.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(other)).alias("others")
        )
        return grouped.where(F.col("n") >= 2).select(
            F.lit(kind).alias("kind"), F.col(key).alias("value"), "others"
        )

    return side(a, b, kind_a).unionByName(side(b, a, kind_b))


def multi_valued(df: DataFrame, key: str, value: str, values_name: str) -> DataFrame:
    """Non-NULL keys with two or more distinct values: sorted values and row count."""
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_set(value)).alias(values_name),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.size(values_name) >= 2)


def invalid_years(dated: DataFrame, low: int = 1900, high: int = 2099) -> DataFrame:
    """Distinct year strings that are not four ASCII digits in [low, high]."""
    y = F.col("songyear")
    valid = y.rlike(r"\A[0-9]{4}\z") & y.try_cast("int").between(low, high)
    counts = dated.where(~F.coalesce(valid, F.lit(False))).groupBy("songyear").agg(
        F.count(F.lit(1)).alias("rows")
    )
    trimmed = trim_ws(y)
    as_int = F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("int"))
    return counts.select("songyear", "rows", as_int.alias("as_integer"))


def orphans(dated: DataFrame, tracks: DataFrame) -> DataFrame:
    """Dated rows whose track id is on no stored track row (NULL ids included)."""
    # Distinct ids: a track id repeated on many stored rows is one build-side row.
    ids = tracks.select(F.col("trackid").alias("__id")).where(F.col("__id").isNotNull()).distinct()
    return dated.join(ids, dated["uniqueID"] == ids["__id"], "left_anti")


def title_mismatches(dated: DataFrame, tracks: DataFrame) -> DataFrame:
    """Dated rows paired with stored rows of the same id whose name or title differ."""
    t = tracks.select(
        F.col("trackid"), F.col("artistname").alias("track_name"), F.col("songtitle").alias("track_title")
    )
    pairs = dated.join(t, dated["uniqueID"] == t["trackid"], "inner").select(
        "uniqueID",
        "songyear",
        F.col("artistname").alias("year_name"),
        "track_name",
        F.col("Songname").alias("year_title"),
        "track_title",
    )
    name_diff = ~F.col("year_name").eqNullSafe(F.col("track_name"))
    title_diff = ~F.col("year_title").eqNullSafe(F.col("track_title"))

    def loose_equal(a: str, b: str) -> Column:
        return F.coalesce(F.lower(trim_ws(F.col(a))) == F.lower(trim_ws(F.col(b))), F.lit(False))

    kind = F.when(name_diff & title_diff, "both").when(name_diff, "name").otherwise("title")
    case_only = (~name_diff | loose_equal("year_name", "track_name")) & (
        ~title_diff | loose_equal("year_title", "track_title")
    )
    return pairs.where(name_diff | title_diff).select(
        "uniqueID", "songyear", kind.alias("kind"), "year_name", "track_name", "year_title", "track_title",
        case_only.alias("exact_case_only"),
    )


# Parts into which the tracks of each song are dealt, so that those of a very common one don't meet in one task.
SONG_PARTS = 8


def versions(tracks: DataFrame) -> DataFrame:
    """Songs with two or more distinct track ids, with title and credit variety.

    Counting distinct values shuffles each row three times, so songs on a single row are left out before it.
    """
    known = tracks.where(F.col("songid").isNotNull())
    repeated = known.groupBy("songid").agg(F.count("trackid").alias("rows")).where(F.col("rows") >= 2)
    parts = repeated.select(F.col("songid").alias("__song"), F.explode(F.sequence(F.lit(0), F.lit(SONG_PARTS - 1))).alias("__part"))
    part = F.pmod(F.xxhash64("trackid"), F.lit(SONG_PARTS))
    # Spark's size estimate ignores explode(), so it might broadcast more than it knows.
    candidates = known.join(parts.hint("merge"), (F.col("songid") == F.col("__song")) & (part == F.col("__part")), "left_semi")
    grouped = candidates.groupBy("songid").agg(
        F.countDistinct("trackid").alias("tracks"),
        F.countDistinct("songtitle").alias("titles"),
        F.countDistinct("artistname").alias("artists"),
    )
    return grouped.where(F.col("tracks") >= 2)
