"""Entity lookup jobs over logged search responses and entity documents."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.urls import DEFAULT_DOCS_PREFIX, DEFAULT_SEARCH_API, search_url
from tracksmith.operators import labels, lookups
from tracksmith.plans.sql_parts import LEXICON_CTE, TOKEN_EXPR
from tracksmith.sinks.storage import input_fingerprint, latest_version, publish_version, read_latest, stage_once, versions, workspace
from tracksmith.sources.tables import read_table


def search_first_hits(spark: SparkSession, root: str) -> DataFrame:
    """First hit and outcome of every logged search response."""
    parsed = lookups.parse_search_responses(read_table(spark, root, "search_responses"))
    return parsed.select("artistname", "fetched_at", "hits", "first_id", "status")


_J = "CASE WHEN json_valid(body) THEN body END"

SEARCH_FIRST_HITS_SQL = """
WITH p AS (SELECT artistname, fetched_at, """ + _J + """ AS j FROM search_responses),
h AS (SELECT artistname, fetched_at,
             CASE WHEN json_type(j, '$.search') = 'ARRAY' THEN CAST(json_array_length(j, '$.search') AS INTEGER) END AS hits,
             CASE WHEN json_type(j, '$.search[0].id') = 'VARCHAR' THEN json_extract_string(j, '$.search[0].id') END AS first_id
      FROM p)
SELECT artistname, fetched_at, hits, first_id,
       CASE WHEN first_id IS NOT NULL THEN 'ok' WHEN hits = 0 THEN 'empty' ELSE 'failed' END AS status
FROM h
"""


def entity_first_claims(spark: SparkSession, root: str) -> DataFrame:
    """First gender claim of every entity document, with a failure status."""
    claims = lookups.entity_claims(read_table(spark, root, "entity_docs"), "P21")
    return claims.select("entity_id", "fetched_at", "value_id", "status", "claims")


def _claim_status_sql(doc: str, entity: str) -> str:
    """SQL expressions (value_id, status) for the first P21 claim path of a document."""
    keys = ["entities", None, "claims", "P21", 0, "mainsnak", "datavalue", "value", "id"]
    paths = ["'$'"]
    for k in keys:
        if k is None:
            paths.append(paths[-1] + " || '.\"' || " + entity + " || '\"'")
        elif isinstance(k, int):
            paths.append(paths[-1] + f" || '[{k}]'")
        else:
            paths.append(paths[-1] + f" || '.{k}'")
    types = [f"json_type({doc}, {p})" for p in paths]
    missing = " OR ".join(
        f"({types[i]} = 'OBJECT' AND {types[i + 1]} IS NULL)" for i, k in enumerate(keys) if not isinstance(k, int)
    )
    value = f"CASE WHEN {types[-1]} = 'VARCHAR' THEN json_extract_string({doc}, {paths[-1]}) END"
    status = (
        f"CASE WHEN {types[-1]} = 'VARCHAR' THEN 'ok' WHEN coalesce({missing}, false) THEN 'missing_key' "
        "ELSE 'failed' END"
    )
    claims = f"CASE WHEN {types[4]} = 'ARRAY' THEN CAST(json_array_length({doc}, {paths[4]}) AS INTEGER) END"
    return value, status, claims


_VALUE, _STATUS, _CLAIMS = _claim_status_sql("j", "entity_id")

ENTITY_FIRST_CLAIMS_SQL = """
WITH p AS (SELECT entity_id, fetched_at, """ + _J + """ AS j FROM entity_docs)
SELECT entity_id, fetched_at, """ + _VALUE + """ AS value_id, """ + _STATUS + """ AS status, """ + _CLAIMS + """ AS claims
FROM p
"""


def entity_redirects(spark: SparkSession, root: str) -> DataFrame:
    """Entity documents served under another id than the one requested."""
    return lookups.redirects(read_table(spark, root, "entity_docs"))


ENTITY_REDIRECTS_SQL = """
WITH p AS (SELECT entity_id, """ + _J + """ AS j FROM entity_docs),
k AS (SELECT entity_id, json_keys(j, '$.entities') AS keys FROM p WHERE json_type(j, '$.entities') = 'OBJECT')
SELECT entity_id, keys[1] AS served_id, count(*) AS docs FROM k
WHERE len(keys) = 1 AND NOT list_contains(keys, entity_id)
GROUP BY 1, 2
"""


def lookup_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Search responses per UTC day by outcome and HTTP status."""
    return lookups.lookup_health(read_table(spark, root, "search_responses"))


LOOKUP_HEALTH_DAILY_SQL = """
WITH p AS (SELECT artistname, fetched_at, http_status, """ + _J + """ AS j FROM search_responses),
h AS (SELECT *, CASE WHEN json_type(j, '$.search') = 'ARRAY' THEN json_array_length(j, '$.search') END AS hits,
             json_type(j, '$.search[0].id') = 'VARCHAR' AS has_id FROM p)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CASE WHEN coalesce(has_id, false) THEN 'ok' WHEN hits = 0 THEN 'empty' ELSE 'failed' END AS status,
       http_status, count(*) AS responses, count(DISTINCT artistname) AS names
FROM h GROUP BY 1, 2, 3
"""


def resolved_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct artist name resolved through the logged lookups, stored once.

    Parsing every logged response and document is the expensive part of the
    lookup jobs, so the resolution is written once per input (write-once,
    keyed by the input files) and shared by every job that needs it.
    """
    artists = read_table(spark, root, "unique_artists")
    responses = read_table(spark, root, "search_responses")
    docs = read_table(spark, root, "entity_docs")
    value_labels = read_table(spark, root, "value_labels")
    names = artists.select("artistname").where(F.col("artistname").isNotNull()).distinct()
    root_dir = workspace(spark, "resolved_entities", input_fingerprint(artists, responses, docs, value_labels))
    stored, _ = stage_once(spark, lambda: lookups.resolve_names(names, responses, docs, value_labels), root_dir)
    return stored





def lookup_artist_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct artist name resolved to a gender value id, label and status."""
    return resolved_entities(spark, root).select("artistname", "entity_id", "value_id", "label", "status")


_DOC_VALUE, _DOC_STATUS, _ = _claim_status_sql("d.j", "r.entity_id")

RESOLVED_CTE = """
names AS (SELECT DISTINCT artistname FROM unique_artists WHERE artistname IS NOT NULL),
resp AS (SELECT artistname, body FROM (
           SELECT *, row_number() OVER (PARTITION BY artistname ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
           FROM search_responses) WHERE rn = 1),
docs AS (SELECT entity_id, """ + _J + """ AS j, body FROM (
           SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
           FROM entity_docs) WHERE rn = 1),
r AS (SELECT n.artistname,
             CASE WHEN json_valid(resp.body) THEN
               CASE WHEN json_type(resp.body, '$.search[0].id') = 'VARCHAR'
                    THEN json_extract_string(resp.body, '$.search[0].id') END END AS entity_id
      FROM names n LEFT JOIN resp ON n.artistname = resp.artistname),
c AS (SELECT r.artistname, r.entity_id,
             CASE WHEN d.body IS NULL THEN 'failed' ELSE """ + _DOC_STATUS + """ END AS status,
             """ + _DOC_VALUE + """ AS v
      FROM r LEFT JOIN docs d ON d.entity_id = r.entity_id),
resolved AS (SELECT c.artistname, c.entity_id, CASE WHEN status = 'ok' THEN v END AS value_id,
                    CASE WHEN status = 'ok' THEN coalesce(vl.label, v) ELSE 'unknown' END AS label, status,
                    status = 'ok' AND vl.label IS NOT NULL AS mapped
             FROM c LEFT JOIN value_labels vl ON vl.value_id = c.v)"""

LOOKUP_ARTIST_ENTITIES_SQL = "WITH " + RESOLVED_CTE + """
SELECT artistname, entity_id, value_id, label, status FROM resolved
"""


def label_artists_combined(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows labelled from the entity lookup when usable, else the lexicon."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    lex = labels.classify_names(artists, lexicon).select("artistname", "label")
    return lookups.combined_labels(artists, lex, resolved_entities(spark, root))


LABEL_ARTISTS_COMBINED_SQL = "WITH " + RESOLVED_CTE + ", " + LEXICON_CTE + """,
lexn AS (SELECT artistname, """ + TOKEN_EXPR.format(name="artistname") + """ AS token FROM (SELECT DISTINCT artistname FROM unique_artists)),
lexl AS (SELECT n.artistname, CASE WHEN n.token IS NULL THEN 'unknown' ELSE coalesce(l.label, 'unknown') END AS label
         FROM lexn n LEFT JOIN lex l ON n.token = l.token)
SELECT a.artistid, a.artistname,
       CASE WHEN r.mapped THEN r.label ELSE x.label END AS label,
       CASE WHEN r.mapped THEN 'lookup' ELSE 'lexicon' END AS source
FROM unique_artists a
LEFT JOIN resolved r ON r.artistname = a.artistname AND r.mapped
LEFT JOIN lexl x ON x.artistname IS NOT DISTINCT FROM a.artistname
"""


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How the lexicon's class of a name compares with its mapped lookup label."""
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    lex = labels.classify_names(artists, lexicon).select("artistname", "label")
    return lookups.label_agreement(lex, resolved_entities(spark, root), artists)


LABEL_AGREEMENT_SQL = "WITH " + RESOLVED_CTE + ", " + LEXICON_CTE + """,
lexn AS (SELECT artistname, """ + TOKEN_EXPR.format(name="artistname") + """ AS token
         FROM (SELECT DISTINCT artistname FROM unique_artists WHERE artistname IS NOT NULL)),
lexl AS (SELECT n.artistname, CASE WHEN n.token IS NULL THEN 'unknown' ELSE coalesce(l.label, 'unknown') END AS label
         FROM lexn n LEFT JOIN lex l ON n.token = l.token),
rows AS (SELECT artistname, count(*) AS rows FROM unique_artists WHERE artistname IS NOT NULL GROUP BY 1)
SELECT x.label AS lexicon_label, r.label AS lookup_label, count(*) AS names, CAST(sum(w.rows) AS BIGINT) AS artist_rows
FROM lexl x JOIN resolved r ON r.artistname = x.artistname AND r.mapped JOIN rows w ON w.artistname = x.artistname
GROUP BY 1, 2
"""


def lookup_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names still lacking a usable search response."""
    return lookups.work_list(read_table(spark, root, "unique_artists"), read_table(spark, root, "search_responses"))


LOOKUP_WORK_LIST_SQL = """
WITH n AS (SELECT artistname, count(*) AS artist_rows FROM unique_artists
           WHERE artistname IS NOT NULL AND regexp_replace(artistname, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1),
s AS (SELECT artistname, count(*) AS attempts, max(fetched_at) AS last_attempt,
             bool_or(CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.search') = 'ARRAY', false) ELSE false END) AS answered
      FROM search_responses GROUP BY 1)
SELECT n.artistname, coalesce(s.attempts, 0) AS attempts, s.last_attempt, n.artist_rows
FROM n LEFT JOIN s ON n.artistname = s.artistname
WHERE NOT coalesce(s.answered, false)
"""


def lookup_retry_plan(spark: SparkSession, root: str, base_seconds: int = 60, max_seconds: int = 86400) -> DataFrame:
    """Names still lacking a usable search response, with their last failure and when to retry."""
    return lookups.retry_plan(
        read_table(spark, root, "unique_artists"), read_table(spark, root, "search_responses"), base_seconds, max_seconds
    )


LOOKUP_RETRY_PLAN_SQL = """
WITH n AS (SELECT artistname, count(*) AS artist_rows FROM unique_artists
           WHERE artistname IS NOT NULL AND regexp_replace(artistname, '^\\s+|\\s+$', '', 'g') <> '' GROUP BY 1),
r AS (SELECT artistname, fetched_at,
             CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 429 THEN 'throttled'
                  WHEN http_status = 503 THEN 'unavailable' ELSE 'unreadable' END AS failure,
             CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.search') = 'ARRAY', false) ELSE false END AS usable
      FROM search_responses),
s AS (SELECT artistname, count(DISTINCT fetched_at) AS attempts, max(fetched_at) AS last_attempt,
             max(failure) FILTER (WHERE fetched_at = last_at) AS last_failure, bool_or(usable) AS answered
      FROM (SELECT *, max(fetched_at) OVER (PARTITION BY artistname) AS last_at FROM r) GROUP BY 1),
p AS (SELECT n.artistname, n.artist_rows, coalesce(s.attempts, 0) AS attempts, s.last_attempt, s.last_failure
      FROM n LEFT JOIN s ON n.artistname = s.artistname WHERE NOT coalesce(s.answered, false)),
d AS (SELECT *, CASE WHEN attempts > 0
                     THEN least(60 * (CAST(1 AS BIGINT) << least(attempts - 1, 40)), 86400) END AS delay_seconds FROM p)
SELECT artistname, artist_rows, attempts, last_attempt, last_failure, delay_seconds,
       last_attempt + to_seconds(delay_seconds) AS retry_at
FROM d
"""


def search_request_urls(
    spark: SparkSession, root: str, api: str = DEFAULT_SEARCH_API, docs: str = DEFAULT_DOCS_PREFIX
) -> DataFrame:
    """Search URL for every distinct artist name and document URL of its first hit."""
    return lookups.request_urls(
        read_table(spark, root, "unique_artists"), read_table(spark, root, "search_responses"), api, docs
    )


SEARCH_REQUEST_URLS_SQL = """
WITH names AS (SELECT DISTINCT artistname FROM unique_artists
               WHERE artistname IS NOT NULL AND regexp_replace(artistname, '^\\s+|\\s+$', '', 'g') <> ''),
resp AS (SELECT artistname, body FROM (
           SELECT *, row_number() OVER (PARTITION BY artistname ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
           FROM search_responses) WHERE rn = 1),
r AS (SELECT n.artistname,
             CASE WHEN json_valid(resp.body) THEN
               CASE WHEN json_type(resp.body, '$.search[0].id') = 'VARCHAR'
                    THEN json_extract_string(resp.body, '$.search[0].id') END END AS entity_id
      FROM names n LEFT JOIN resp ON n.artistname = resp.artistname)
SELECT artistname,
       '""" + DEFAULT_SEARCH_API + """?action=wbsearchentities&format=json&language=en&search='
         || replace(url_encode(artistname), '%20', '+') AS search_url,
       '""" + DEFAULT_DOCS_PREFIX + """' || entity_id || '.json' AS entity_url
FROM r
"""


def _script_of(name: str | None) -> str | None:
    """Unicode script family of the first letter of a name (e.g. LATIN, GREEK)."""
    if name is None:
        return None
    for ch in name:
        if ch.isalpha():
            return unicodedata.name(ch, "UNKNOWN").split(" ")[0]
    return None


def enrich_with_udf(spark: SparkSession, root: str) -> DataFrame:
    """Artist rows with a per-name Python function's result appended.

    The function here labels each name with the script of its first letter;
    any ``str -> str`` function can be passed to the operator.
    """
    artists = read_table(spark, root, "unique_artists")
    return lookups.enrich_with_udf(artists, "artistname", _script_of, "script")


def _responses(
    spark: SparkSession, folder: str, keys: DataFrame, key: str, url: Column, fetch, partitions: int | None, cache: DataFrame
) -> DataFrame:
    """One stored response per key; keys whose last fetch failed, and new ones, are fetched again."""
    if latest_version(spark, folder) is None:
        publish_version(lookups.batch_lookup(keys, key, url, fetch, partitions, cache=cache), folder)
        return read_latest(spark, folder)
    stored = read_latest(spark, folder)
    answered = stored.where("source = 'cache' OR http_status BETWEEN 200 AND 299")
    due = keys.join(answered.select(key), key, "left_anti")
    if due.isEmpty():
        return stored
    fetched = lookups.batch_lookup(due, key, url, fetch, partitions, cache=cache)
    publish_version(answered.unionByName(fetched), folder)
    return read_latest(spark, folder)


def batch_lookup(
    spark: SparkSession, root: str, fetch=lookups.offline_fetch, partitions: int | None = None
) -> DataFrame:
    """Search response per distinct name and entity document per first hit.

    The logged search responses and entity documents that are usable serve as a
    response cache; keys without one go to ``fetch``. By default nothing is sent over the
    network (those keys are reported as failed rows); pass
    ``lookups.default_fetch`` to query the live endpoints, and ``partitions``
    to bound the number of concurrent requests. Responses are stored under the
    shared folder, keyed by the input files; a later call fetches only what
    failed before.
    """
    artists = read_table(spark, root, "unique_artists")
    responses = read_table(spark, root, "search_responses")
    docs = read_table(spark, root, "entity_docs")
    names = artists.select("artistname").where(F.col("artistname").isNotNull()).distinct()
    run = workspace(spark, "batch_lookup", input_fingerprint(artists, responses, docs))
    searches = _responses(
        spark, f"{run}/search_responses", names, "artistname", search_url(F.col("artistname")), fetch, partitions, lookups.usable_answers(responses)
    )
    hits = lookups.parse_search_responses(searches).where(F.col("first_id").isNotNull())
    entities = hits.select(F.col("first_id").alias("entity_id")).distinct()
    doc_url = F.concat(F.lit(DEFAULT_DOCS_PREFIX), F.col("entity_id"), F.lit(".json"))
    fetched_docs = _responses(
        spark, f"{run}/entity_docs", entities, "entity_id", doc_url, fetch, partitions, lookups.usable_documents(docs).withColumn("http_status", F.lit(200))
    )
    cols = ["url", "http_status", "error", "fetched_at", "source"]
    return searches.select(F.lit("search").alias("kind"), F.col("artistname").alias("key"), *cols).unionByName(
        fetched_docs.select(F.lit("entity").alias("kind"), F.col("entity_id").alias("key"), *cols)
    )


# A service answers a table of distinct keys with rows of key and body; a key without a body is a failed request.
Service = Callable[[DataFrame], DataFrame]


def over_http(key: str, url: Column, fetch=lookups.default_fetch, partitions: int | None = 16) -> Service:
    """A service that sends one request per key, each failure on its own."""

    def ask(keys: DataFrame) -> DataFrame:
        answered = lookups.batch_lookup(keys, key, url, fetch, partitions)
        return answered.select(key, F.when(F.col("http_status").between(200, 299), F.col("body")).alias("body"))

    return ask


def _requests(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """All requests logged under ``folder``."""
    paths = [path for _, _, path in versions(spark, folder)]
    schema = f"{key} string, body string, fetched_at timestamp"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _ask_missing(keys: DataFrame, key: str, service: Service, usable: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Ask for the keys that have no stored answer, log these requests with their usable answers, and return the whole log."""
    spark = keys.sparkSession
    answered = _requests(spark, folder, key).where(F.col("body").isNotNull()).select(key)
    due = keys.join(answered, key, "left_anti")
    if not due.isEmpty():
        answers = usable(service(due)).groupBy(key).agg(F.max("body").alias("body"))
        publish_version(due.join(answers, key, "left").select(key, "body", F.current_timestamp().alias("fetched_at")), folder)
    return _requests(spark, folder, key)


def lookup_run(artists: DataFrame, value_labels: DataFrame, search: Service, documents: Service, store: str) -> DataFrame:
    """One run of the name lookups: ask only for what ``store`` lacks, first the searches, then their first hits' documents.

    Usable answers are stored as soon as a service has answered, so a run that stops or finds a service down loses
    nothing, and no request is sent again once it is answered. Returns each name's state after this run.
    """
    names = lookups.asked_names(artists)
    searches = _ask_missing(names, "artistname", search, lookups.usable_answers, f"{store}/searches")
    found = lookups.parse_search_responses(searches).where(F.col("first_id").isNotNull())
    hits = found.join(names, "artistname", "left_semi").select(F.col("first_id").alias("entity_id")).distinct()
    docs = _ask_missing(hits, "entity_id", documents, lookups.usable_documents, f"{store}/documents")
    return lookups.finished_lookups(names, searches, docs, value_labels)
