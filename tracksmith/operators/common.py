"""Helpers shared by operators: checked broadcasts and null-safe joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    ``bound_by`` is an input whose row count bounds ``df``'s (for example the
    raw table ``df`` aggregates); counting it is a plain scan, so the check
    does not run ``df``'s own work twice. Beyond the bound the side is returned
    as is and Spark plans a shuffle join, which AQE may still turn into a
    broadcast from the measured shuffle size.
    """
    probe = df if bound_by is None else bound_by
    limited = probe.limit(max_rows + 1).count()
    return F.broadcast(df) if limited <= max_rows else df


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where NULL matches NULL, keeping one ``key`` column."""
    r = right.withColumnRenamed(key, "__rkey")
    joined = left.join(r, left[key].eqNullSafe(r["__rkey"]), how)
    return joined.drop("__rkey")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over the cluster before CPU-heavy per-row work, when needed.

    A table stored as a few large row groups is read by a few tasks. When the
    input has fewer partitions than the cluster's default parallelism, rows
    are hash-partitioned on ``keys`` (all columns by default) so JSON parsing
    uses every core; hashing needs no sort and is deterministic on retry. A
    large input, already split finer, is left untouched.
    """
    target = default_parallelism(df.sparkSession)
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as is
        return df
    if target is None or current >= target:
        return df
    return df.repartition(target, *[F.col(k) for k in (keys or df.columns)])


def default_parallelism(spark) -> int | None:
    """The cluster's default parallelism, or None when the session does not expose it."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no local SparkContext
        return None
