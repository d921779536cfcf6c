"""Results of streaming aggregations, as a plain Parquet table of updates.

An aggregation in ``update`` mode emits the new value of every key that a
micro-batch changed. These rows are one partition of the table, ``batch_id``. A
batch that is replayed after a restart replaces its own partition, and the row
of a key's latest batch is its current value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.sinks.storage import path_exists


def keep_updates(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's rows in its own partition of ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)

    return write


def current_rows(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key; none before the first batch. ``schema`` lists the table's columns."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    updates = spark.read.schema(f"{schema}, batch_id long").parquet(table)
    values = [c for c in updates.columns if c not in [*keys, "batch_id"]]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")
