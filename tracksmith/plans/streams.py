"""Streaming jobs run to completion over the delivered lines and responses.

Each job streams ``<root>/<table>.parquet`` with a checkpoint under the
shared folder, runs until all available input is processed (``availableNow``),
and returns the stored result. Running it again continues from its checkpoint
and reads only files that were added. If a file that it has read was rewritten or
is gone, or a table that the stream is joined with has changed, it starts afresh.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tracksmith.operators import labels
from tracksmith.plans.sql_parts import SPLIT_LINES_CTE, labelled_artists_cte
from tracksmith.sinks.storage import file_states, input_fingerprint, latest_version, publish_version, workspace
from tracksmith.sources.tables import read_table, table_path
from tracksmith.streaming import deliveries as streams
from tracksmith.streaming.retries import current_failures, retry_stream
from tracksmith.streaming.updates import current_rows


def _base(spark: SparkSession, name: str, source: DataFrame, *joined: DataFrame) -> str:
    """The folder of a stream's checkpoint and result, which is a new one unless ``source`` has only gained files."""
    files = file_states(source)
    folders = "\n".join(sorted({path.rpartition("/")[0] for path in files}))
    root = workspace(spark, "streams", name, hashlib.sha1(folders.encode()).hexdigest()[:16], input_fingerprint(*joined))
    last = latest_version(spark, f"{root}/files")
    known = {r.path: r.state for r in spark.read.parquet(last[2]).collect()} if last else {}
    start = last[1] if last and known.items() <= files.items() else uuid.uuid4().hex
    if not last or start != last[1] or len(known) < len(files):
        publish_version(spark.createDataFrame(list(files.items()), "path string, state string"), f"{root}/files", tag=start, files=1)
    return f"{root}/{start}"


def _lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return streams.file_stream(spark, table_path(root, "delivery_lines")), read_table(spark, root, "delivery_lines")


def stream_ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines appended to the three stored tables by a restartable stream."""
    stream, batch = _lines(spark, root)
    base = _base(spark, "ingest", batch)
    streams.ingest_stream(stream, f"{base}/tables", f"{base}/checkpoint").awaitTermination()
    return streams.ingested_rows(spark, f"{base}/tables")


def stream_yearly_track_count(spark: SparkSession, root: str) -> DataFrame:
    """Dated-track lines per year string, kept current per micro-batch."""
    stream, batch = _lines(spark, root)
    base = _base(spark, "yearly_track_count", batch)
    streams.yearly_count_stream(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_rows(spark, f"{base}/updates", ["songyear"], "songyear string, count long")


STREAM_YEARLY_TRACK_COUNT_SQL = "WITH " + SPLIT_LINES_CTE + """
SELECT parts[1] AS songyear, count(*) AS count FROM split WHERE file_name = 'tracks_per_year.txt' GROUP BY 1
"""


def stream_gender_yearly_count(spark: SparkSession, root: str) -> DataFrame:
    """Gender-by-year pairs maintained as dated-track lines stream in."""
    stream, batch = _lines(spark, root)
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    labelled = labels.normalized_artists(artists, lexicon, seed=42)
    base = _base(spark, "gender_yearly_count", batch, artists, lexicon)
    streams.gender_year_stream(stream, labelled, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_rows(spark, f"{base}/updates", ["gender", "songyear"], "gender string, songyear string, count long")


STREAM_GENDER_YEARLY_COUNT_SQL = "WITH " + SPLIT_LINES_CTE + ", " + labelled_artists_cte("unique_artists") + """,
d AS (SELECT parts[1] AS songyear, parts[3] AS artistname FROM split WHERE file_name = 'tracks_per_year.txt')
SELECT l.gender, d.songyear, count(*) AS count FROM d JOIN labelled l ON l.artistname = d.artistname GROUP BY 1, 2
"""


def stream_delivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each distinct line text per file, with its copy count."""
    stream, batch = _lines(spark, root)
    base = _base(spark, "delivery_dedupe", batch)
    streams.dedupe_stream(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    view = current_rows(
        spark, f"{base}/updates", ["file_name", "text"],
        "file_name string, text string, received_at timestamp, line_id long, copies long",
    )
    return view.select("line_id", "file_name", "text", "received_at", "copies")


STREAM_DELIVERY_DEDUPE_SQL = """
WITH t AS (SELECT line_id, file_name, received_at,
                  CASE WHEN suffix(value, chr(13)) THEN substr(value, 1, length(value) - 1) ELSE value END AS text
           FROM delivery_lines)
SELECT arg_min(line_id, (received_at, line_id)) AS line_id, file_name, text, min(received_at) AS received_at,
       count(*) AS copies
FROM t GROUP BY file_name, text
"""


def stream_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines per file in hourly event-time windows, late lines included."""
    stream, batch = _lines(spark, root)
    base = _base(spark, "hourly_arrivals", batch)
    streams.hourly_stream(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_rows(
        spark, f"{base}/updates", ["window_start", "window_end", "file_name"],
        "window_start timestamp, window_end timestamp, file_name string, lines long",
    )


STREAM_HOURLY_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end, file_name, count(*) AS lines
FROM delivery_lines GROUP BY 1, 2, 3
"""


def stream_latest_lookup_status(spark: SparkSession, root: str) -> DataFrame:
    """Each searched name's newest lookup outcome, kept current as responses stream in."""
    stream = streams.file_stream(spark, table_path(root, "search_responses"))
    batch = read_table(spark, root, "search_responses")
    base = _base(spark, "latest_lookup_status", batch)
    streams.latest_status_stream(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_rows(
        spark, f"{base}/updates", ["artistname"],
        "artistname string, fetched_at timestamp, http_status int, first_id string, status string, attempts long",
    )


STREAM_LATEST_LOOKUP_STATUS_SQL = """
WITH p AS (SELECT artistname, fetched_at, http_status, body, CASE WHEN json_valid(body) THEN body END AS j
           FROM search_responses),
h AS (SELECT *, CASE WHEN json_type(j, '$.search') = 'ARRAY' THEN json_array_length(j, '$.search') END AS hits,
             CASE WHEN json_type(j, '$.search[0].id') = 'VARCHAR' THEN json_extract_string(j, '$.search[0].id') END AS first_id
      FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY artistname ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY artistname) AS attempts FROM h)
SELECT artistname, fetched_at, http_status, first_id,
       CASE WHEN first_id IS NOT NULL THEN 'ok' WHEN hits = 0 THEN 'empty' ELSE 'failed' END AS status, attempts
FROM r WHERE rn = 1
"""

STREAM_INGEST_DELIVERIES_SQL = "WITH " + SPLIT_LINES_CTE + """
SELECT line_id, regexp_replace(file_name, '\\.txt$', '') AS table_name,
       parts[1] AS field1, parts[2] AS field2, parts[3] AS field3, parts[4] AS field4
FROM split
"""


def stream_lookup_retries(spark: SparkSession, root: str) -> DataFrame:
    """Every failed lookup and when it is due again, kept current as responses stream in and time passes."""
    stream = streams.file_stream(spark, table_path(root, "search_responses"))
    base = _base(spark, "lookup_retries", read_table(spark, root, "search_responses"))
    retry_stream(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_failures(spark, f"{base}/updates")


STREAM_LOOKUP_RETRIES_SQL = """
WITH r AS (SELECT artistname, fetched_at, bool_or(coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.search') = 'ARRAY', false)) AS usable
           FROM search_responses GROUP BY 1, 2),
n AS (SELECT *, lead(fetched_at) OVER t AS following, count(*) FILTER (usable) OVER t AS answers FROM r WINDOW t AS (PARTITION BY artistname ORDER BY fetched_at)),
f AS (SELECT *, row_number() OVER (PARTITION BY artistname, answers ORDER BY fetched_at) AS attempt FROM n WHERE NOT usable),
d AS (SELECT *, fetched_at + INTERVAL 1 DAY * CAST(least(2 ** (attempt - 1), 16) AS INTEGER) AS due_at FROM f)
SELECT artistname, fetched_at AS failed_at, CAST(attempt AS INTEGER) AS attempt, due_at,
       CASE WHEN following <= due_at THEN 'superseded' WHEN due_at <= (SELECT max(fetched_at) FROM search_responses) THEN 'due' ELSE 'waiting' END AS status
FROM d
"""
