"""Entity lookups from logged search responses and entity documents.

A name is resolved in two hops: name -> latest logged search response -> id of
its first hit -> latest logged document of that entity -> value id of the
first claim of a property (gender, ``P21``, by default). Both hops are left
joins of distinct keys against per-key "latest row" aggregates, so every name
keeps exactly one row and every failure becomes a status, never an exception.

Fetching new responses (:func:`batch_lookup`) is the only network-facing step.
It runs a caller-supplied fetch function over distinct keys in parallel
partitions with failures isolated per row; its result is meant to be stored
once (write-once) because tasks may be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.json_paths import first_claim, first_search_hit
from tracksmith.functions.urls import DEFAULT_DOCS_PREFIX, DEFAULT_SEARCH_API, entity_doc_url, search_url
from tracksmith.operators.common import broadcast_if_small, null_safe_join, spread
from tracksmith.operators.quality import trim_ws


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key`` (NULLs lowest), and its row count.

    One aggregation of ``max(struct(order..., payload...))``, which combines
    map-side: a key with many logged retries never gathers its rows in a task.
    """
    packed = F.struct(*[F.col(c) for c in order + [p for p in payload if p not in order]])
    agg = df.groupBy(key).agg(F.max(packed).alias("__best"), F.count(F.lit(1)).alias("attempts"))
    return agg.select(key, *[F.col(f"__best.{c}").alias(c) for c in dict.fromkeys(order + payload)], "attempts")


def _expand(df: DataFrame, packed: F.Column, fields: list[str]) -> DataFrame:
    """Compute a struct once in its own projection, then read its fields.

    Catalyst keeps a non-trivial expression that is referenced several times
    in its own projection, so each document is parsed and navigated once.
    """
    with_struct = df.withColumn("__packed", packed)
    return with_struct.select(*df.columns, *[F.col(f"__packed.{f}").alias(f) for f in fields])


def parse_search_responses(responses: DataFrame) -> DataFrame:
    """Every logged response with ``hits``, ``first_id`` and ``status``."""
    return _expand(spread(responses, "artistname", "fetched_at"), first_search_hit(F.col("body")), ["hits", "first_id", "status"])


def entity_claims(docs: DataFrame, prop: str = "P21") -> DataFrame:
    """Every entity document with the first claim's ``value_id``, ``status`` and ``claims``."""
    return _expand(spread(docs, "entity_id", "fetched_at"), first_claim(F.col("body"), F.col("entity_id"), prop), ["value_id", "status", "claims"])


def redirects(docs: DataFrame) -> DataFrame:
    """(requested id, served id, documents) for documents keyed under one other id."""
    entities = F.try_variant_get(F.try_parse_json(F.col("body")), "$.entities", "map<string,variant>")
    keys = F.map_keys(entities)
    served = docs.select("entity_id", keys.alias("keys")).where(
        F.col("keys").isNotNull() & (F.size("keys") == 1) & ~F.array_contains("keys", F.col("entity_id"))
    )
    return served.groupBy("entity_id", F.col("keys")[0].alias("served_id")).agg(F.count(F.lit(1)).alias("docs"))


def lookup_health(responses: DataFrame) -> DataFrame:
    """Responses and distinct names per UTC day, outcome and HTTP status."""
    parsed = parse_search_responses(responses)
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    return parsed.groupBy(day.alias("day"), "status", "http_status").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("artistname").alias("names")
    )


def resolve_names(
    names: DataFrame,
    responses: DataFrame,
    docs: DataFrame,
    value_labels: DataFrame,
    name: str = "artistname",
    prop: str = "P21",
) -> DataFrame:
    """One row per name: entity id, value id, label and status of its lookup.

    status is ``ok`` when the whole path gives a string, ``missing_key`` when
    the deepest resolving prefix is an object lacking the next key, else
    ``failed`` (including no response, no document and unusable bodies).
    label: the mapped label, the value id when unmapped, ``unknown`` unless ok.
    """
    latest_resp = latest_per_key(responses, name, ["fetched_at", "body"], ["body"]).select(
        name, first_search_hit(F.col("body"))["first_id"].alias("entity_id")
    )
    latest_doc = latest_per_key(docs, "entity_id", ["fetched_at", "body"], ["body"]).select(
        "entity_id", F.col("body").alias("doc")
    )
    resolved = (
        names.join(latest_resp, name, "left")
        .join(latest_doc, "entity_id", "left")
    )
    claimed = _expand(resolved, first_claim(F.col("doc"), F.col("entity_id"), prop), ["value_id", "status"])
    status = F.when(F.col("doc").isNull(), F.lit("failed")).otherwise(F.col("status"))
    with_claim = claimed.select(
        name, "entity_id", F.when(status == "ok", F.col("value_id")).alias("value_id"), status.alias("status")
    )
    vl = broadcast_if_small(value_labels.select(F.col("value_id").alias("__vid"), F.col("label").alias("__label")))
    labelled = with_claim.join(vl, with_claim["value_id"] == vl["__vid"], "left")
    ok = F.col("status") == "ok"
    label = F.when(ok, F.coalesce(F.col("__label"), F.col("value_id"))).otherwise(F.lit("unknown"))
    mapped = ok & F.col("__label").isNotNull()
    return labelled.select(name, "entity_id", "value_id", label.alias("label"), "status", mapped.alias("mapped"))


def work_list(artists: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct non-blank names with no usable logged search response yet."""
    names = artists.where(F.col("artistname").isNotNull() & (trim_ws(F.col("artistname")) != "")).groupBy(
        "artistname"
    ).agg(F.count(F.lit(1)).alias("artist_rows"))
    parsed = parse_search_responses(responses)
    per_name = parsed.groupBy("artistname").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.col("hits").isNotNull()).alias("answered"),
    )
    joined = names.join(per_name, "artistname", "left")
    return joined.where(~F.coalesce(F.col("answered"), F.lit(False))).select(
        "artistname",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        "last_attempt",
        "artist_rows",
    )


def retry_plan(
    artists: DataFrame, responses: DataFrame, base_seconds: int = 60, max_seconds: int = 86400
) -> DataFrame:
    """When each name without a usable search response is next due for a lookup.

    Per distinct non-blank name: ``attempts`` (distinct logged fetch times, so
    a response logged twice is one attempt), the latest attempt's time and
    why it failed (``timeout`` for no status, ``throttled`` for 429,
    ``unavailable`` for 503, ``unreadable`` for any other body without a
    ``search`` array), and ``retry_at``: the last attempt plus an exponential
    backoff of ``base_seconds * 2^(attempts - 1)``, at most ``max_seconds``.
    Names never tried have no attempt time and a NULL ``retry_at`` (due now).
    The latest attempt is one ``max`` over a ``bigint`` packing the fetch time
    (microseconds, shifted left by 3) with a failure code: a fixed-width
    buffer, so the aggregation stays hash-based and combines map-side, and a
    name retried many times never gathers its rows in one task. Equal times
    resolve to the failure name that sorts last.
    """
    names = artists.where(F.col("artistname").isNotNull() & (trim_ws(F.col("artistname")) != "")).groupBy(
        "artistname"
    ).agg(F.count(F.lit(1)).alias("artist_rows"))
    status = F.col("http_status")
    # Failure names, numbered in their sort order.
    kinds = ["throttled", "timeout", "unavailable", "unreadable"]
    code = (
        F.when(status.isNull(), F.lit(1))
        .when(status == 429, F.lit(0))
        .when(status == 503, F.lit(2))
        .otherwise(F.lit(3))
    )
    packed = F.shiftleft(F.unix_micros("fetched_at"), 3) + code
    parsed = parse_search_responses(responses).withColumn("packed", packed)
    per_name = parsed.groupBy("artistname").agg(
        F.count_distinct("fetched_at").alias("attempts"),
        F.max("packed").alias("last"),
        F.max(F.col("hits").isNotNull()).alias("answered"),
    )
    pending = names.join(per_name, "artistname", "left").where(~F.coalesce(F.col("answered"), F.lit(False)))
    attempts = F.coalesce(F.col("attempts"), F.lit(0))
    exponent = F.least(F.greatest(attempts - 1, F.lit(0)), F.lit(40)).cast("int")
    delay = F.least(F.lit(base_seconds).cast("bigint") * F.pow(F.lit(2), exponent).cast("bigint"), F.lit(max_seconds).cast("bigint"))
    delay = F.when(attempts > 0, delay)
    last_attempt = F.timestamp_micros(F.shiftright("last", 3))
    last_failure = F.when(
        F.col("last").isNotNull(),
        F.element_at(F.array(*[F.lit(k) for k in kinds]), (F.col("last").bitwiseAND(7) + 1).cast("int")),
    )
    return pending.select(
        "artistname",
        "artist_rows",
        attempts.alias("attempts"),
        last_attempt.alias("last_attempt"),
        last_failure.alias("last_failure"),
        delay.alias("delay_seconds"),
        F.timestamp_micros(F.unix_micros(last_attempt) + delay * F.lit(1_000_000)).alias("retry_at"),
    )


def request_urls(
    artists: DataFrame,
    responses: DataFrame,
    api: str = DEFAULT_SEARCH_API,
    docs: str = DEFAULT_DOCS_PREFIX,
) -> DataFrame:
    """Search URL per distinct non-blank name and document URL of its latest first hit."""
    names = artists.select("artistname").where(
        F.col("artistname").isNotNull() & (trim_ws(F.col("artistname")) != "")
    ).distinct()
    latest = latest_per_key(responses, "artistname", ["fetched_at", "body"], ["body"]).select(
        "artistname", first_search_hit(F.col("body"))["first_id"].alias("entity_id")
    )
    joined = names.join(latest, "artistname", "left")
    return joined.select(
        "artistname",
        search_url(F.col("artistname"), api).alias("search_url"),
        F.when(F.col("entity_id").isNotNull(), entity_doc_url(F.col("entity_id"), docs)).alias("entity_url"),
    )


def combined_labels(
    artists: DataFrame, lexicon_labelled: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Each artist row labelled from its lookup when usable, else from the lexicon.

    ``lexicon_labelled`` holds ``artistname, label`` per distinct name and
    ``resolved`` the output of :func:`resolve_names`.
    """
    lookup = resolved.where(F.col("mapped")).select("artistname", F.col("label").alias("lookup_label"))
    with_lex = null_safe_join(artists.select("artistid", "artistname"), lexicon_labelled.select("artistname", F.col("label").alias("lex_label")), "artistname", "left")
    joined = with_lex.join(lookup, "artistname", "left")
    mapped = F.col("lookup_label").isNotNull()
    return joined.select(
        "artistid",
        "artistname",
        F.when(mapped, F.col("lookup_label")).otherwise(F.col("lex_label")).alias("label"),
        F.when(mapped, F.lit("lookup")).otherwise(F.lit("lexicon")).alias("source"),
    )


def default_fetch(url: str, timeout: float = 10.0) -> tuple[int | None, str | None]:
    """GET ``url`` and return (HTTP status, body text); raises on transport errors."""
    import urllib.error
    import urllib.request

    request = urllib.request.Request(url, headers={"User-Agent": "tracksmith/0.1"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetcher(fetch: Callable[[str], tuple[int | None, str | None]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, times = [], [], [], []
            for url in batch["url"]:
                try:
                    status, body = fetch(url)
                    statuses.append(status)
                    bodies.append(body)
                    errors.append(None)
                except Exception as exc:  # failures stay on their row
                    statuses.append(None)
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                times.append(pd.Timestamp.now(tz="UTC"))
            yield batch.assign(
                http_status=pd.array(statuses, dtype="Int32"),
                body=bodies,
                error=errors,
                fetched_at=times,
            )

    return run


def offline_fetch(url: str) -> tuple[int | None, str | None]:
    """A fetch function for runs without network access: every request fails."""
    raise ConnectionError(f"offline: no cached response for {url}")


def batch_lookup(
    keys: DataFrame,
    key: str,
    url: F.Column,
    fetch: Callable[[str], tuple[int | None, str | None]] = default_fetch,
    partitions: int | None = None,
    cache: DataFrame | None = None,
) -> DataFrame:
    """Fetch one response per distinct key in parallel, one output row per key.

    ``cache`` (``key, body, http_status, fetched_at``, e.g. a response log)
    answers keys it holds with their latest logged response; only the other
    keys are fetched. ``partitions`` bounds the number of concurrent requests.
    The result holds ``key, url, http_status, body, error, fetched_at,
    source``; store it once, since a retried task fetches again.
    """
    work = keys.select(F.col(key).alias("key"), url.alias("url")).where(F.col("url").isNotNull()).distinct()
    cached = None
    if cache is not None:
        latest = latest_per_key(
            cache.withColumnRenamed(key, "key"), "key", ["fetched_at", "body"], ["body", "http_status"]
        ).drop("attempts")
        cached = work.join(latest, "key").select(
            "key", "url", F.col("http_status").cast("int").alias("http_status"), "body",
            F.lit(None).cast("string").alias("error"), "fetched_at", F.lit("cache").alias("source"),
        )
        work = work.join(latest.select("key"), "key", "left_anti")
    if partitions:
        work = work.repartition(partitions, "key")
    fetched = work.mapInPandas(
        _fetcher(fetch),
        schema="key string, url string, http_status int, body string, error string, fetched_at timestamp",
    ).withColumn("source", F.lit("fetch"))
    out = fetched if cached is None else fetched.unionByName(cached)
    return out.withColumnRenamed("key", key)


def enrich_with_udf(
    df: DataFrame, column: str, fn: Callable[[str | None], str | None], out: str
) -> DataFrame:
    """Append ``fn(column)`` as ``out``, calling ``fn`` once per distinct value.

    Distinct values are mapped in Arrow batches by a pandas UDF and joined back
    null-safely, so repeated values cost one call and row count is kept.
    """
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import StringType

    @pandas_udf(StringType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(None if pd.isna(v) else v))

    mapping = df.select(column).distinct().withColumn(out, apply(F.col(column)))
    return null_safe_join(df, mapping, column, "left")


def label_agreement(lexicon_labelled: DataFrame, resolved: DataFrame, artist_rows: DataFrame) -> DataFrame:
    """Cross-tabulate lexicon classes against mapped lookup labels.

    One row per (lexicon label, lookup label) over names with a mapped lookup
    label: distinct names and the artist rows holding them. Shows how often
    the first-name lexicon agrees with what entity lookups say.
    """
    lookup = resolved.where(F.col("mapped")).select("artistname", F.col("label").alias("lookup_label"))
    rows = artist_rows.where(F.col("artistname").isNotNull()).groupBy("artistname").agg(
        F.count(F.lit(1)).alias("rows")
    )
    both = lexicon_labelled.select("artistname", F.col("label").alias("lexicon_label")).join(
        lookup, "artistname"
    ).join(rows, "artistname")
    return both.groupBy("lexicon_label", "lookup_label").agg(
        F.count(F.lit(1)).alias("names"), F.sum("rows").alias("artist_rows")
    )


def usable_answers(responses: DataFrame) -> DataFrame:
    """The search responses that answer their request: JSON with a ``search`` array, even an empty one."""
    return responses.where(first_search_hit(F.col("body"))["hits"].isNotNull())


def usable_documents(docs: DataFrame) -> DataFrame:
    """The entity documents that are JSON."""
    return docs.where(F.try_parse_json("body").isNotNull())


def asked_names(artists: DataFrame) -> DataFrame:
    """The distinct names that can be searched for: neither NULL nor blank."""
    return artists.where(F.col("artistname").isNotNull() & (trim_ws(F.col("artistname")) != "")).select("artistname").distinct()


def finished_lookups(names: DataFrame, searches: DataFrame, documents: DataFrame, value_labels: DataFrame) -> DataFrame:
    """What is known of each name after some runs, and how many requests it took.

    ``searches`` and ``documents`` log every request, with a NULL body for each that failed: ``artistname`` or
    ``entity_id``, ``body`` and ``fetched_at``. ``doc_requests`` is NULL for a name without a first hit.
    """
    answers, docs = (log.where(F.col("body").isNotNull()) for log in (searches, documents))
    resolved = resolve_names(names, answers, docs, value_labels)
    sent = searches.groupBy("artistname").agg(F.count(F.lit(1)).cast("int").alias("searches"))
    fetched = documents.groupBy("entity_id").agg(F.count(F.lit(1)).cast("int").alias("doc_requests"))
    return resolved.join(sent, "artistname", "left").join(fetched, "entity_id", "left").select(
        "artistname", F.coalesce("searches", F.lit(0)).alias("searches"), "doc_requests", "entity_id", "value_id", "label", "status"
    )
