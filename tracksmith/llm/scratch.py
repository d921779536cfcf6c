"""Intermediate tables that cut a job's lineage.

They are Parquet folders under the session's shared checkpoint folder, so every
executor can read them and a lost executor repeats only the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracksmith.sinks.storage import file_system, shared_dir


class Scratch:
    """The intermediate tables of one run, in a folder that no other run uses."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for name in names:
            self.made.remove(name)
            fs, path = file_system(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)
