"""Grouped counts and name-join pair counts.

The gender-by-year report counts (artist row, dated track) pairs whose names
are exactly equal. A name held by ``a`` artist rows and ``t`` tracks gives
``a * t`` pairs, so instead of materializing the many-to-many join both sides
are first counted per name (and label or year) and the join multiplies the
counts. The join then sees one row per (name, label) and (name, year): a name
that credits a tenth of all tracks is one row per year, not a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.text import is_plain_year


def count_by(df: DataFrame, keys: list[str], sort: bool = False, name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group. Optionally sorted by count, then keys."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(F.col(name), *[F.col(k) for k in keys]) if sort else out


def pair_counts(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_keys: list[str],
    right_keys: list[str],
    name: str = "count",
) -> DataFrame:
    """Counts of matching (left row, right row) pairs per ``left_keys + right_keys``.

    Rows match when ``on`` is exactly equal; NULL never matches. Equal to
    ``left.join(right, on).groupBy(keys).count()`` without its fan-out.
    """
    lcount = left.where(F.col(on).isNotNull()).groupBy(on, *left_keys).agg(F.count(F.lit(1)).alias("__l"))
    rcount = right.where(F.col(on).isNotNull()).groupBy(on, *right_keys).agg(F.count(F.lit(1)).alias("__r"))
    joined = lcount.join(rcount, on, "inner")
    return joined.groupBy(*left_keys, *right_keys).agg(F.sum(F.col("__l") * F.col("__r")).alias(name))


def gender_count(labelled: DataFrame) -> DataFrame:
    """Artist rows per normalized label, ascending by count then label."""
    return count_by(labelled, ["gender"], sort=True)


def gender_yearly_count(labelled: DataFrame, dated: DataFrame) -> DataFrame:
    """Name-matched (artist row, dated track) pairs per normalized label and year string."""
    return pair_counts(labelled, dated, "artistname", ["gender"], ["songyear"])


def yearly_track_count(dated: DataFrame) -> DataFrame:
    """Dated track rows per raw year string, ascending by count then year."""
    return count_by(dated, ["songyear"], sort=True)


def plain_year(dated: DataFrame) -> DataFrame:
    """Dated tracks whose year is four ASCII digits, with ``year`` as an integer."""
    return dated.where(is_plain_year(F.col("songyear"))).withColumn("year", F.col("songyear").cast("int"))
