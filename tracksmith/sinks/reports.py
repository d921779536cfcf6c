"""Publishing count reports under a name, and exporting them as CSV.

A report is a small aggregated table. Publishing stores it as a new version
under ``<root>/<name>``; other reports are untouched and readers of the name
see the newest committed version. The CSV export writes one headed file per
report; reports are aggregates bounded by their key domain (labels x years), so
gathering one into a single file is cheap. Strings keep leading and trailing
spaces, ``''`` is written quoted and NULL unquoted, so all three survive a round
trip through :func:`read_csv_export`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.sinks.storage import publish_version, read_latest

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
}


def publish_report(df: DataFrame, root: str, name: str, tag: str | None = None) -> str:
    """Store ``df`` as the current version of report ``name``; returns its path."""
    return publish_version(df, f"{root.rstrip('/')}/{name}", tag=tag)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_latest(spark, f"{root.rstrip('/')}/{name}")


def export_csv(df: DataFrame, root: str, name: str, tag: str | None = None) -> str:
    """Write a report as one headed CSV file, in the report's row order."""
    return publish_version(
        df.coalesce(1), f"{root.rstrip('/')}/{name}.csv", tag=tag, fmt="csv", **CSV_OPTIONS
    )


# Quoted empty fields are read as this marker first: Spark would otherwise turn
# them into NULL, since it compares every parsed value with ``nullValue``.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported report back with ``''`` and NULL kept apart."""
    raw = spark.read.schema(schema).options(**{**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in raw.schema.fields
    ])
