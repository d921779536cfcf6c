"""Places in a global order, and running sums along it, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.llm.scratch import Scratch

_ROWS = 1 << 33  # monotonically_increasing_id leaves so many places to each partition


def in_order(scratch: Scratch, rows: DataFrame, name: str, *keys: Column | str) -> DataFrame:
    """``rows``, stored sorted by ``keys``, with ``_part`` and ``_row``: the partition and the place in it.

    Partitions are ranges of the whole key, so the rows of one hot value of the
    first key spread over several as long as the later keys tell them apart.
    """
    place = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", place)
    return scratch.keep(placed, name).selectExpr("*", f"_at DIV {_ROWS} AS _part", f"_at % {_ROWS} AS _row").drop("_at")


def _before(ordered: DataFrame, value: Column, within: list[str]) -> DataFrame:
    """Per partition (and group): the sum of ``value`` over the earlier partitions."""
    sums = ordered.groupBy(*within, "_part").agg(F.sum(value).alias("_own"))
    window = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*within, "_part", F.coalesce(F.sum("_own").over(window), F.lit(0)).alias("_before"))


def with_running_sum(ordered: DataFrame, value: Column, name: str, within: list[str]) -> DataFrame:
    """``ordered`` plus the sum of ``value`` over the rows before each one, in its group by ``within``."""
    window = Window.partitionBy(*within, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum(value).over(window), F.lit(0))
    return (
        ordered.withColumn(name, here).join(_before(ordered, value, within), [*within, "_part"])
        .withColumn(name, F.col(name) + F.col("_before")).drop("_before")
    )

