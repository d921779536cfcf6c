"""Session settings sized from the input, for runs far larger than a laptop's.

Shuffle partitions are set so that each reduce task covers about
``target_partition_bytes`` of input (shuffled data is usually much smaller,
after map-side aggregation), capped so that map tasks times reduce partitions
stays manageable; AQE then coalesces small partitions and splits skewed ones
at run time. File splits stay near the
default 128 MiB so scan tasks fit in executor memory. Only SQL settings that
may change at run time are touched; apply them before building a job.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tracksmith.sinks.storage import file_system

MIB = 1 << 20


def input_bytes(*dfs: DataFrame) -> int:
    """Total size of the files behind file-based DataFrames (metadata only).

    Files are grouped by folder and each folder is listed once, so a table of
    a million files costs one listing per folder, not a call per file.
    """
    total = 0
    for df in dfs:
        spark = df.sparkSession
        names_by_dir: dict[str, set[str]] = defaultdict(set)
        for f in df.inputFiles():
            folder, _, name = f.rpartition("/")
            names_by_dir[folder].add(name)
        for folder, names in names_by_dir.items():
            fs, jpath = file_system(spark, folder)
            total += sum(st.getLen() for st in fs.listStatus(jpath) if st.getPath().getName() in names)
    return total


def root_bytes(spark: SparkSession, root: str) -> int:
    """Total size of everything under ``root``, from one content summary."""
    fs, jpath = file_system(spark, root)
    return int(fs.getContentSummary(jpath).getLength())


MAX_SHUFFLE_PARTITIONS = 50_000


def suggested_settings(total_input_bytes: int, target_partition_bytes: int = 2048 * MIB) -> dict[str, str]:
    """SQL settings for an input of ``total_input_bytes``."""
    wanted = math.ceil(total_input_bytes / target_partition_bytes)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MIB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
    }


def apply_settings(spark: SparkSession, *inputs: DataFrame, total_bytes: int | None = None) -> dict[str, str]:
    """Set :func:`suggested_settings` for the given inputs (or ``total_bytes``) on the session.

    Settings given explicitly when the application was launched (for example
    ``spark-submit --conf``) are kept; only the others are set. Returns what
    was set.
    """
    size = total_bytes if total_bytes is not None else input_bytes(*inputs)
    try:
        launched = spark.sparkContext.getConf()
    except Exception:  # sessions without a SparkContext (Spark Connect) set everything
        launched = None
    applied = {}
    for key, value in suggested_settings(size).items():
        if launched is not None and launched.contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied
