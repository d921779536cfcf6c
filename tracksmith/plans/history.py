"""Jobs over the history of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksmith.operators import history
from tracksmith.plans.sql_parts import SPLIT_LINES_CTE
from tracksmith.sources.tables import CATALOG_LAYOUTS, KEY_FIELD, read_table


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each artist, track and dated track across deliveries."""
    tables = {table: read_table(spark, root, table) for table in CATALOG_LAYOUTS}
    return history.catalog_versions(tables, read_table(spark, root, "delivery_lines"))


def _versions_sql(table: str) -> str:
    columns, place = CATALOG_LAYOUTS[table], KEY_FIELD[table] + 1
    key = columns[place - 1]
    own = ", ".join(f"{c} AS field{i + 1}" for i, c in enumerate(columns))
    fields = ", ".join(f"field{i + 1}" for i in range(4))
    return f"""
SELECT '{table}' AS table_name, key, CAST(row_number() OVER t AS INTEGER) AS version, valid_from, lead(valid_from) OVER t AS valid_to, {fields}
FROM (SELECT *, lag(row({fields})) OVER o AS before, row_number() OVER o AS place
      FROM (SELECT {key} AS key, CAST(NULL AS TIMESTAMP) AS valid_from,
                   {", ".join(f"CASE WHEN count(DISTINCT row({', '.join(columns)})) = 1 THEN any_value(row({', '.join(columns)}))[{i + 1}] END AS field{i + 1}" for i in range(4))}
            FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}
            UNION ALL
            SELECT parts[{place}], received_at, parts[1], parts[2], parts[3], parts[4] FROM split
            WHERE file_name = '{table}.txt' AND len(parts) >= 4 AND parts[{place}] <> ''
            QUALIFY row_number() OVER (PARTITION BY parts[{place}], received_at ORDER BY line_id DESC) = 1)
      WINDOW o AS (PARTITION BY key ORDER BY valid_from NULLS FIRST))
WHERE place = 1 OR row({fields}) IS DISTINCT FROM before
WINDOW t AS (PARTITION BY key ORDER BY valid_from NULLS FIRST)
"""


CATALOG_HISTORY_SQL = "WITH " + SPLIT_LINES_CTE + " UNION ALL ".join(_versions_sql(table) for table in CATALOG_LAYOUTS)
