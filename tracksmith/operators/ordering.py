"""Prefix scans over a global order without a single-partition window.

A running maximum "over all rows before this one" is a window with no
partition key, which Spark would run in a single task. Here the order column
is cut into quantile buckets; each bucket's maximum is computed in parallel,
the few bucket maxima are scanned in order (one row per bucket), and every row
combines the maximum of earlier buckets with a window inside its own bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.operators.common import default_parallelism

def _bucketize(df: DataFrame, order: str, buckets: int) -> DataFrame:
    qs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order, qs, 1.0 / (4 * buckets)) if qs else []
    if not cuts:
        return df.withColumn("__bucket", F.lit(0))
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    with_double = df.withColumn("__order_d", F.col(order).cast("double"))
    b = Bucketizer(splits=splits, inputCol="__order_d", outputCol="__bucket", handleInvalid="keep")
    return b.transform(with_double).drop("__order_d").withColumn("__bucket", F.col("__bucket").cast("int"))


def max_before(df: DataFrame, order: str, value: str, out: str = "lead", buckets: int | None = None) -> DataFrame:
    """Append ``out``: the greatest ``value`` among rows with a smaller ``order``.

    ``order`` must be unique (ties would see each other's values in one
    bucket but not across a bucket boundary).
    """
    # About as many buckets as the input has splits, so buckets do not grow with the input.
    n = buckets or max((default_parallelism(df.sparkSession) or 64) * 4, df.rdd.getNumPartitions())
    bucketed = _bucketize(df, order, n)
    per_bucket = bucketed.groupBy("__bucket").agg(F.max(value).alias("__bmax"))
    # One row per bucket: the scan over buckets is bounded by the bucket count.
    earlier = per_bucket.select(
        "__bucket",
        F.max("__bmax").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"),
    )
    within = Window.partitionBy("__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = bucketed.withColumn("__inner", F.max(value).over(within))
    joined = scanned.join(F.broadcast(earlier), "__bucket")
    return joined.withColumn(out, F.greatest("__inner", "__prior")).drop("__bucket", "__inner", "__prior")


def late_rows(lines: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Lines received more than ``tolerance_seconds`` before an earlier-id line."""
    with_lead = max_before(lines, "line_id", "received_at", "lead")
    lateness_us = F.unix_micros("lead") - F.unix_micros("received_at")
    return with_lead.where(lateness_us > F.lit(tolerance_seconds * 1_000_000)).select(
        "line_id", "file_name", "received_at", F.floor(lateness_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")
    )
