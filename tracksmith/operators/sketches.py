"""Approximate summaries, reproducible samples and imputation sensitivity.

* distinct names per year: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, one mergeable sketch per year instead of
  a shuffle of every (year, name) pair;
* quantiles of tracks per name: Greenwald-Khanna (``percentile_approx``) with
  rank error 1/accuracy;
* heavy hitters: ``approx_top_k``, one mergeable sketch of bounded size per
  partition, in the same scan that counts the rows;
* samples: the keyed draw, so a track is in or out of every run and year.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.draws import keyed_draw
from tracksmith.operators.labels import RECODE, UNKNOWN, impute, recode


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` and exact row count."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).alias("est"),
        F.count(F.lit(1)).alias("rows"),
    )


def count_quantiles(
    df: DataFrame, key: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """Quantiles of rows-per-``key`` (non-NULL keys) with rank error at most 1/accuracy.

    Returns ``p``, ``value`` and ``names`` (the exact number of keys).
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    summary = per_key.agg(
        F.percentile_approx("c", list(probs), accuracy).alias("values"),
        F.count(F.lit(1)).alias("names"),
    )
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    exploded = summary.select(F.posexplode("values").alias("i", "value"), "names")
    return exploded.select(
        F.element_at(prob_array, F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint").alias("value"),
        "names",
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, items: int = 10_000) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts.

    Estimates overcount by at most 3/``items`` of the rows; every value with a
    true share of ``support`` or more is returned, and none below
    ``support - 3/items``. NULL is not a value but counts as a row.
    """
    most = min(items, math.ceil(1 / max(support - 3 / items, 1 / items)))
    top = F.expr(f"approx_top_k(`{column}`, {most}, {items}) FILTER (WHERE `{column}` IS NOT NULL)")
    counted = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return counted.select("n", F.inline("top")).where(F.col("count") >= support * F.col("n")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("est_tracks")
    )


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 7) -> DataFrame:
    """Rows whose keyed draw of ``key`` is below ``fraction``; NULL keys are never sampled."""
    return df.where(F.col(key).isNotNull() & (keyed_draw(F.col(key), seed) < fraction))


def imputation_sensitivity(
    raw: DataFrame,
    seeds: Iterable[int] = range(1, 101),
    reference_seed: int = 42,
    label: str = "raw_label",
    key: str = "artistid",
) -> DataFrame:
    """Spread of per-gender artist counts when the imputation seed varies.

    Only rows whose recoded label is ``unknown`` depend on the seed. Those are
    reduced to (key, rows) first, a bounded array of seeds is exploded per
    distinct key, and the per-seed counts are summed; the fixed labels are
    counted once. Output: gender, min/max/mean count over the seeds (a run
    without the gender counts 0) and the count at ``reference_seed``.
    """
    seeds = list(seeds)
    n_seeds = len(seeds)
    recoded = raw.select(F.col(key).alias("key"), recode(F.col(label), RECODE).alias("g"))
    fixed = recoded.where(F.col("g").isNull() | (F.col("g") != UNKNOWN)).groupBy(
        F.col("g").alias("gender")
    ).agg(F.count(F.lit(1)).alias("fixed"))
    unknown_keys = recoded.where(F.col("g") == UNKNOWN).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    runs = F.array(
        *[F.struct(F.lit(s).alias("seed"), F.lit(False).alias("ref")) for s in seeds],
        F.struct(F.lit(reference_seed).alias("seed"), F.lit(True).alias("ref")),
    )
    drawn = unknown_keys.select("key", "n", F.explode(runs).alias("run")).select(
        "n",
        F.col("run.seed").alias("seed"),
        F.col("run.ref").alias("ref"),
        impute(F.lit(UNKNOWN), keyed_draw(F.col("key"), F.col("run.seed"))).alias("gender"),
    )
    per_run = drawn.groupBy("ref", "seed", "gender").agg(F.sum("n").alias("imp"))
    imp = per_run.groupBy("gender").agg(
        F.min(F.when(~F.col("ref"), F.col("imp"))).alias("imp_min"),
        F.max(F.when(~F.col("ref"), F.col("imp"))).alias("imp_max"),
        F.sum(F.when(~F.col("ref"), F.col("imp"))).alias("imp_sum"),
        F.count(F.when(~F.col("ref"), F.col("seed"))).alias("imp_runs"),
        F.sum(F.when(F.col("ref"), F.col("imp"))).alias("imp_ref"),
    )
    both = fixed.join(imp, fixed["gender"].eqNullSafe(imp["gender"]), "full_outer").select(
        F.coalesce(fixed["gender"], imp["gender"]).alias("gender"),
        F.coalesce(F.col("fixed"), F.lit(0)).alias("fixed"),
        "imp_min", "imp_max", "imp_sum", "imp_runs", "imp_ref",
    )
    in_every_run = F.coalesce(F.col("imp_runs"), F.lit(0)) == n_seeds
    present = F.coalesce(F.col("imp_runs"), F.lit(0)) > 0
    out = both.select(
        "gender",
        (F.col("fixed") + F.when(in_every_run, F.col("imp_min")).otherwise(0)).cast("bigint").alias("min_count"),
        (F.col("fixed") + F.when(present, F.col("imp_max")).otherwise(0)).cast("bigint").alias("max_count"),
        (F.col("fixed") + F.coalesce(F.col("imp_sum"), F.lit(0)) / F.lit(float(n_seeds))).cast("double").alias("mean_count"),
        (F.col("fixed") + F.coalesce(F.col("imp_ref"), F.lit(0))).cast("bigint").alias("seed42_count"),
    )
    # A gender produced only by the reference seed is not part of the runs.
    return out.where(present | (F.col("fixed") > 0))
