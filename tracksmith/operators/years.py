"""Per-year views of dated tracks and of name-matched pairs.

Aggregations first reduce rows to the year domain (at most 10,000 plain
four-digit years, a few hundred in practice); ordered windows over years
(running totals, previous year) then run on those aggregated rows only.
Per-year rankings use a window whose ``rank <= k`` filter Spark turns into a
partial per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.operators.reports import pair_counts, plain_year


def tracks_per_plain_year(dated: DataFrame) -> DataFrame:
    """``(year, tracks)`` over plain four-digit years."""
    return plain_year(dated).groupBy("year").agg(F.count(F.lit(1)).alias("tracks"))


def cumulative_by_year(dated: DataFrame) -> DataFrame:
    """Running total of tracks over plain years and each year's share."""
    per_year = tracks_per_plain_year(dated)
    ordered = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "tracks",
        F.sum("tracks").over(ordered).alias("cumulative"),
        (F.col("tracks") / F.sum("tracks").over(everything)).cast("double").alias("share"),
    )


def yearly_change(dated: DataFrame) -> DataFrame:
    """Change of track counts against the previous present year."""
    per_year = tracks_per_plain_year(dated)
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_tracks = F.lag("tracks").over(w)
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "tracks",
        prev_year.cast("int").alias("prev_year"),
        prev_tracks.alias("prev_tracks"),
        (F.col("tracks") - prev_tracks).alias("delta"),
        (F.col("tracks") / prev_tracks).cast("double").alias("ratio"),
        (F.col("year") - prev_year).cast("int").alias("gap"),
    )


def top_names_by_year(dated: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` credited names per year string by track count, ties by name."""
    counts = (
        dated.where(F.col("artistname").isNotNull())
        .groupBy("songyear", "artistname")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    w = Window.partitionBy("songyear").orderBy(F.col("tracks").desc(), F.col("artistname"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "songyear", F.col("rank").cast("int").alias("rank"), "artistname", "tracks"
    )


def active_span(dated: DataFrame) -> DataFrame:
    """First and last plain year, active years and tracks per credited name."""
    rows = plain_year(dated).where(F.col("artistname").isNotNull())
    return rows.groupBy("artistname").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.countDistinct("year").alias("active_years"),
        F.count(F.lit(1)).alias("tracks"),
    )


def distinct_names_by_year(dated: DataFrame) -> DataFrame:
    """Exact distinct credited names and rows per year string."""
    return dated.groupBy("songyear").agg(
        F.countDistinct("artistname").alias("artists"),
        F.count(F.lit(1)).alias("tracks"),
    )


def gender_year_pairs(labelled: DataFrame, dated: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pair counts per (gender, songyear[, extra artist columns])."""
    return pair_counts(labelled, dated, "artistname", ["gender", *(extra or [])], ["songyear"])


def decade_rollup(labelled: DataFrame, dated: DataFrame) -> DataFrame:
    """Pairs on plain years per decade and gender, with decade subtotals and a total."""
    pairs = pair_counts(labelled, plain_year(dated), "artistname", ["gender"], ["year"])
    with_decade = pairs.withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
    rolled = with_decade.rollup("decade", "gender").agg(
        F.sum("count").alias("pairs"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select("decade", "gender", level.cast("int").alias("level"), "pairs")


def gender_share(labelled: DataFrame, dated: DataFrame) -> DataFrame:
    pairs = gender_year_pairs(labelled, dated).withColumnRenamed("count", "pairs")
    year_total = F.sum("pairs").over(Window.partitionBy("songyear"))
    return pairs.select(
        "songyear",
        "gender",
        "pairs",
        year_total.alias("year_pairs"),
        (F.col("pairs") / year_total).cast("double").alias("share"),
    )


def gender_pivot(labelled: DataFrame, dated: DataFrame, genders=("female", "male")) -> DataFrame:
    pairs = gender_year_pairs(labelled, dated).where(F.col("gender").isin(*genders))
    wide = pairs.groupBy("songyear").pivot("gender", list(genders)).agg(F.sum("count"))
    filled = wide.select("songyear", *[F.coalesce(F.col(g), F.lit(0)).cast("bigint").alias(g) for g in genders])
    total = None
    for g in genders:
        total = F.col(g) if total is None else total + F.col(g)
    return filled.withColumn("total", total)


def imputed_share(labelled: DataFrame, dated: DataFrame) -> DataFrame:
    """Pairs per year and how many rest on an imputed artist label."""
    pairs = pair_counts(labelled, dated, "artistname", ["is_imputed"], ["songyear"])
    per_year = pairs.groupBy("songyear").agg(
        F.sum("count").alias("pairs"),
        F.sum(F.when(F.col("is_imputed"), F.col("count")).otherwise(0)).alias("imputed"),
    )
    return per_year.withColumn("share", (F.col("imputed") / F.col("pairs")).cast("double"))
