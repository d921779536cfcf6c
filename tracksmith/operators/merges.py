"""Upserting delivered lines into stored catalogue tables.

A delivery for a table is split into named fields; malformed lines (under
four fields, empty key) go to quarantine with a reason. Per key the good line
with the latest ``received_at`` wins (ties: greater ``line_id``), chosen with a
``max(struct(received_at, line_id, fields...))`` aggregate that combines
map-side, so a key delivered many times is never gathered into one task. The
merged table keeps every stored row whose key was not delivered and adds one
row per delivered key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.sources.deliveries import bad_line_reason, lines_for_table
from tracksmith.sources.tables import CATALOG_LAYOUTS, KEY_FIELD


def key_of(table: str) -> str:
    return CATALOG_LAYOUTS[table][KEY_FIELD[table]]


def split_delivery(lines: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows) of the lines delivered for ``table``."""
    rows = lines_for_table(lines, table)
    reason = bad_line_reason(table)
    quarantine = rows.where(reason.isNotNull()).select(
        "line_id", F.lit(f"{table}.txt").alias("file_name"), reason.alias("reason"), "received_at"
    )
    good = rows.where(reason.isNull())
    return good, quarantine


def winners(good: DataFrame, table: str) -> DataFrame:
    """One row per delivered key: the newest good line, with its ``line_id``."""
    cols = CATALOG_LAYOUTS[table]
    key = key_of(table)
    best = good.groupBy(key).agg(
        F.max(F.struct("received_at", "line_id", *[c for c in cols if c != key])).alias("w")
    )
    return best.select(*[F.col(key) if c == key else F.col(f"w.{c}").alias(c) for c in cols], F.col("w.line_id").alias("line_id"), F.col("w.received_at").alias("received_at"))


def not_outdated(delivered: DataFrame, newest: DataFrame, key: str) -> DataFrame:
    """The winners that are no older than the line that last set their key. ``newest``: key, line_id, received_at."""
    last = newest.select(F.col(key).alias("__k"), F.struct("received_at", "line_id").alias("__last"))
    joined = delivered.join(last, delivered[key] == last["__k"], "left")
    return joined.where(F.col("__last").isNull() | (F.struct("received_at", "line_id") >= F.col("__last"))).drop("__k", "__last")


def latest_lines(newest: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Per key, the newest line that has set it: key, line_id, received_at."""
    both = newest.select(key, "line_id", "received_at").unionByName(delivered.select(key, "line_id", "received_at"))
    return both.groupBy(key).agg(F.max(F.struct("received_at", "line_id")).alias("m")).select(key, "m.line_id", "m.received_at")


def upsert(stored: DataFrame, delivered: DataFrame, table: str) -> DataFrame:
    """Stored rows of undelivered keys, unchanged, plus one row per delivered key."""
    cols = CATALOG_LAYOUTS[table]
    key = key_of(table)
    keys = delivered.select(F.col(key).alias("__k"))
    kept = stored.join(keys, stored[key] == keys["__k"], "left_anti")
    return kept.select(*cols).unionByName(delivered.select(*cols))


def change_status(delivered: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """For each delivered key: ``new``, ``unchanged`` (some stored row equal) or ``changed``."""
    cols = CATALOG_LAYOUTS[table]
    key = key_of(table)
    # Distinct stored rows: repeats of one row add nothing to the comparison.
    s = stored.select(*[F.col(c).alias(f"__s_{c}") for c in cols]).distinct()
    joined = delivered.join(s, delivered[key] == s[f"__s_{key}"], "left")
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"__s_{c}"))
        same = eq if same is None else same & eq
    per_key = joined.groupBy(key, "line_id").agg(
        F.max(F.col(f"__s_{key}").isNotNull()).alias("found"),
        F.max(same).alias("equal"),
    )
    status = F.when(~F.col("found"), "new").when(F.col("equal"), "unchanged").otherwise("changed")
    return per_key.select(key, "line_id", status.alias("status"))


def upsert_drift(stored: DataFrame, delivered: DataFrame, key: str, keys: list[str]) -> DataFrame:
    """Rows per ``keys`` before and after upserting ``delivered`` into ``stored``, and the change.

    ``delivered`` has one row per ``key``; it replaces every stored row of
    that key. Both inputs carry ``keys`` already, so per-row work on the
    stored side (labelling) runs once: stored rows are marked as replaced or
    kept and counted both ways in one aggregation, delivered rows are counted
    on their own, and the small per-key counts are joined.
    """
    replaced = delivered.select(F.col(key).alias("__k"))
    marked = stored.join(replaced, stored[key] == replaced["__k"], "left")
    s = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__before"),
        F.count(F.when(F.col("__k").isNull(), F.lit(1))).alias("__kept"),
    )
    d = delivered.groupBy(*keys).agg(F.count(F.lit(1)).alias("__delivered"))
    joined = s.join(d, keys, "full_outer")
    before_n = F.coalesce(F.col("__before"), F.lit(0))
    after_n = F.coalesce(F.col("__kept"), F.lit(0)) + F.coalesce(F.col("__delivered"), F.lit(0))
    return joined.select(*keys, before_n.alias("before"), after_n.alias("after"), (after_n - before_n).alias("change"))
