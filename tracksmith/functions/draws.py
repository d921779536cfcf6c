"""Reproducible uniform draws keyed by a row's id.

``rand()`` depends on partitioning and task order, so a label imputed with it
changes from run to run. The keyed draw instead hashes ``seed:key`` with MD5 and
reads the first 8 hex digits as an unsigned 32-bit integer divided by 2^32. The
value is a pure function of seed and key: any partitioning, retry or engine
(DuckDB: ``CAST('0x' || substr(md5(...), 1, 8) AS BIGINT)``) gives the same draw,
and Catalyst may push filters past it because it is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_draw(key: Column, seed: int | Column = 42) -> Column:
    """Uniform value in [0, 1) from ``md5(seed || ':' || key)``; NULL for a NULL key."""
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_text, F.lit(":"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
