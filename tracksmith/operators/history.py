"""Every version of a catalogue record across deliveries, with the time it was valid.

Merging keeps only the newest line of each record. Here the stored row is a
record's first version, and each delivered line that changes a field starts the
next one. Lines are put in order by their own arrival times, so the history is
the same in whatever order or portions they were delivered. Its last version
equals the merged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.operators.merges import key_of, split_delivery
from tracksmith.sources.tables import CATALOG_LAYOUTS


def _others(table: str) -> list[str]:
    """The fields beside the key. Rows are compared within a key, so they are shuffled without it."""
    return [c for c in CATALOG_LAYOUTS[table] if c != key_of(table)]


def first_versions(stored: DataFrame, table: str) -> DataFrame:
    """One row per stored key, valid from no known time; ``row`` holds only NULLs if the key's rows differ."""
    others = F.struct(*_others(table))
    per_key = stored.where(F.col(key_of(table)).isNotNull()).groupBy(F.col(key_of(table)).alias("key")).agg(
        F.min(others).alias("least"), F.max(others).alias("greatest")
    )
    known = F.when(F.col("least").eqNullSafe(F.col("greatest")), True)
    row = F.struct(known.alias("known"), *[F.when(known, F.col(f"least.{c}")).alias(c) for c in _others(table)])
    return per_key.select("key", F.lit(None).cast("timestamp").alias("valid_from"), row.alias("row"))


def delivered_states(lines: DataFrame, table: str) -> DataFrame:
    """What each delivered key became at each instant; of several lines at one instant the last one counts."""
    good, _ = split_delivery(lines, table)
    row = F.struct(F.lit(True).alias("known"), *_others(table))
    last = good.groupBy(F.col(key_of(table)).alias("key"), F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("line_id", row.alias("row"))).alias("last")
    )
    return last.select("key", "valid_from", "last.row")


def record_versions(stored: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """``key, version, valid_from, valid_to, field1..field4`` for the records of one table.

    ``valid_from`` is NULL for a stored row, ``valid_to`` for a record's last version.
    """
    states = first_versions(stored, table).unionByName(delivered_states(lines, table))
    in_time = Window.partitionBy("key").orderBy(F.col("valid_from").asc_nulls_first())
    # Rows are never NULL themselves, so only a key's first state has no row before it.
    changed = states.withColumn("before", F.lag("row").over(in_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    fields = [F.when(F.col("row.known"), F.col("key")) if c == key_of(table) else F.col(f"row.{c}") for c in CATALOG_LAYOUTS[table]]
    return changed.select(
        "key", F.row_number().over(in_time).alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"),
        *[field.alias(f"field{i + 1}") for i, field in enumerate(fields)],
    )


def catalog_versions(tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Versions of the records of several tables, by ``table_name``."""
    parts = [record_versions(df, lines, table).select(F.lit(table).alias("table_name"), "*") for table, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
