"""Bringing count reports up to date from changed rows, without counting whole tables again.

A change is a table's row with a ``change`` of +1 (added) or -1 (removed); a
replaced row is one of each. Sums of changes are added to the counts that were
published before. For pairs of artists and tracks with the same name, new pairs
minus old ones are

    changed artists x tracks before  +  artists now x changed tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = ["report", "gender", "songyear"]


def changes(before: DataFrame, after: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows that a merge removed and added; ``keys`` has the keys of the merged lines, which are all that can differ."""
    removed, added = (df.join(keys, key, "left_semi").withColumn("change", F.lit(by).cast("long")) for df, by in ((before, -1), (after, 1)))
    return removed.unionByName(added)


def changed_pairs(changed: DataFrame, own: list[str], others: DataFrame, theirs: list[str], name: str = "artistname") -> DataFrame:
    """The change in the number of pairs of equal, non-NULL names, per ``own`` and ``theirs`` columns.

    Only rows of ``others`` whose name has changed are counted, each name once per group before the join.
    """
    moved = changed.where(F.col(name).isNotNull()).groupBy(name, *own).agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    met = others.join(moved.select(name).distinct(), name, "left_semi").groupBy(name, *theirs).agg(F.count(F.lit(1)).alias("n"))
    return moved.join(met, name).select(*own, *theirs, (F.col("change") * F.col("n")).alias("change"))


def updated_counts(published: DataFrame, artists: DataFrame, artists_now: DataFrame, dated: DataFrame, dated_before: DataFrame) -> DataFrame:
    """The rows of the three published reports after changes to labelled artists and dated tracks.

    ``artists`` and ``dated`` are changes; ``artists_now`` and ``dated_before`` are whole tables. Groups that no longer
    have rows are left out.
    """
    pairs = changed_pairs(artists, ["gender"], dated_before, ["songyear"]).unionByName(
        changed_pairs(dated, ["songyear"], artists_now, ["gender"]).select("gender", "songyear", "change")
    )
    none = F.lit(None).cast("string")
    parts = [
        published.withColumnRenamed("count", "change"),
        artists.select(F.lit("gender_count").alias("report"), "gender", none.alias("songyear"), "change"),
        pairs.select(F.lit("gender_yearly").alias("report"), "gender", "songyear", "change"),
        dated.select(F.lit("yearly_track_count_sorted").alias("report"), none.alias("gender"), "songyear", "change"),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy(*REPORT).agg(F.sum("change").alias("count")).where(F.col("count") > 0)
