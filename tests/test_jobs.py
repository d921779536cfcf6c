"""End-to-end jobs: ingest, enrich, reports, refresh, merges, landing, lookups."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from tracksmith.operators import labels, lookups
from tracksmith.plans import catalog_jobs, deliveries
from tracksmith.plans import lookups as lookup_jobs
from tracksmith.sinks.reports import read_report
from tracksmith.sinks.storage import IncompleteOutputError, child_dirs, workspace
from tracksmith.sources import landing
from tracksmith.sources.tables import read_delimited, read_table


def test_read_delimited_text_round_trip(spark, scratch_dir):
    root = data_dir("sf0.001")
    dated = read_table(spark, root, "tracks_per_year")
    cols = dated.columns
    text_dir = os.path.join(scratch_dir, "text")
    dated.select(F.concat_ws("<SEP>", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("value")).write.text(text_dir)
    back = read_delimited(spark, text_dir, cols)
    assert back.count() == dated.count()
    per_year = {r.songyear: r["count"] for r in back.groupBy("songyear").count().collect()}
    want = dict(duck(root).sql("SELECT songyear, count(*) FROM tracks_per_year GROUP BY 1").fetchall())
    assert per_year == want


def test_ingest_is_write_once_and_returns_stored_rows(spark, scratch_dir):
    lines = read_table(spark, data_dir("sf0.001"), "delivery_lines")
    out = os.path.join(scratch_dir, "ingest")
    tables = catalog_jobs.ingest_to(lines, out)
    assert sorted(child_dirs(spark, out)) == ["tracks_per_year", "unique_artists", "unique_tracks"]
    assert len([f for f in os.listdir(f"{out}/unique_artists") if f.startswith("part-")]) == 6
    assert len([f for f in os.listdir(f"{out}/unique_tracks") if f.startswith("part-")]) == 3
    assert set(tables["tracks_per_year"].columns) == {"line_id", "songyear", "uniqueID", "artistname", "Songname"}
    total = sum(t.count() for t in tables.values())
    assert total == lines.count()
    again = catalog_jobs.ingest_to(lines.limit(3), out)
    assert sum(t.count() for t in again.values()) == total


def test_ingest_keeps_lines_of_other_files(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "unique_tracks.txt", "t<SEP>s<SEP>a<SEP>x"), (2, "labels.txt", "p<SEP>q"), (3, None, "r")],
        "line_id long, file_name string, value string",
    ).withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    rows = catalog_jobs.as_fields(catalog_jobs.ingest_to(lines, os.path.join(scratch_dir, "ingest"))).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "unique_tracks", "t", "s", "a", "x"), (2, "labels", "p", "q", None, None), (3, None, "r", None, None, None)
    ]


def test_reports_in_one_folder_follow_their_input(spark):
    counts = []
    for tables in ("sf0.001", "odd", "sf0.001"):
        rows = catalog_jobs.build_reports(spark, data_dir(tables)).where("report = 'gender_count'")
        published = read_report(spark, workspace(spark, "build_reports"), "gender_count")
        counts.append(sorted((r.gender or "", r["count"]) for r in published.collect()))
        assert counts[-1] == sorted((r.gender or "", r["count"]) for r in rows.collect())
    assert counts[0] == counts[2] != counts[1]


def test_an_older_delivery_never_wins(spark, scratch_dir):
    def delivery(line_id, title, day):
        row = (line_id, "unique_tracks.txt", f"t1<SEP>s<SEP>a<SEP>{title}", day)
        return spark.createDataFrame([row], "line_id long, file_name string, value string, day string").select(
            "line_id", "file_name", "value", F.to_timestamp("day").alias("received_at")
        )

    base = spark.createDataFrame([("t1", "s", "a", "stored"), ("t2", "s", "b", "kept")], "trackid string, songid string, artistname string, songtitle string")
    store = os.path.join(scratch_dir, "merged")
    old, new = delivery(1, "old", "2024-01-01"), delivery(2, "new", "2024-01-02")
    titles = []
    for lines in (old, new, old, delivery(0, "older", "2023-12-31")):
        merged, _ = deliveries.merge_delivery(lines, "unique_tracks", store, base)
        titles.append(sorted(r.songtitle for r in merged.collect()))
    assert titles == [["kept", "old"], ["kept", "new"], ["kept", "new"], ["kept", "new"]]


def test_enrich_rejects_partial_output(spark, scratch_dir):
    root = data_dir("sf0.001")
    path = os.path.join(scratch_dir, "unique_artists_with_gender")
    os.makedirs(path)
    with pytest.raises(IncompleteOutputError, match="unique_artists_with_gender"):
        catalog_jobs.enrich_to(read_table(spark, root, "unique_artists"), read_table(spark, root, "name_lexicon"), path)


def test_enrich_keeps_rows_and_six_files(spark, scratch_dir):
    root = data_dir("odd")
    artists = read_table(spark, root, "unique_artists")
    path = os.path.join(scratch_dir, "enriched")
    out = catalog_jobs.enrich_to(artists, read_table(spark, root, "name_lexicon"), path)
    assert out.count() == artists.count()
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 6
    assert {r.gender for r in out.select("gender").distinct().collect()} <= {
        "male", "female", "mostly_male", "mostly_female", "andy", "unknown"
    }


def test_refresh_resumes_and_publishes_sorted_reports(spark, scratch_dir):
    root = data_dir("sf0.001")
    lines = read_table(spark, root, "delivery_lines")
    lexicon = read_table(spark, root, "name_lexicon")
    run = os.path.join(scratch_dir, "run")
    # A stop during enrichment left a partial attempt behind.
    os.makedirs(os.path.join(run, "enrich", "unique_artists_with_gender", "attempt-0000"))
    first = sorted(tuple(r) for r in catalog_jobs.refresh_to(lines, lexicon, run).collect())
    versions = child_dirs(spark, os.path.join(run, "reports", "gender_count"))
    second = sorted(tuple(r) for r in catalog_jobs.refresh_to(lines, lexicon, run).collect())
    assert first == second
    assert child_dirs(spark, os.path.join(run, "reports", "gender_count")) == versions
    gc = [tuple(r) for r in read_report(spark, os.path.join(run, "reports"), "gender_count").collect()]
    assert gc == sorted(gc, key=lambda r: (r[1], r[0]))
    yt = [tuple(r) for r in read_report(spark, os.path.join(run, "reports"), "yearly_track_count_sorted").collect()]
    assert yt == sorted(yt, key=lambda r: (r[1], r[0]))
    assert sum(c for _, c in yt) == lines.where("file_name = 'tracks_per_year.txt'").count()


def test_normalize_is_idempotent_and_partition_free(spark):
    root = data_dir("odd")
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    once = labels.normalized_artists(artists, lexicon)
    a = sorted(tuple(r) for r in once.select("artistid", "gender", "draw").collect())
    b = sorted(tuple(r) for r in labels.normalized_artists(artists.repartition(5), lexicon)
               .select("artistid", "gender", "draw").collect())
    assert a == b
    twice = labels.normalize(once.select("artistid", F.col("gender").alias("raw_label")))
    assert twice.where(F.col("gender") != F.col("raw_label")).count() == 0


def test_merge_rerun_changes_nothing_and_quarantines(spark, scratch_dir):
    root = data_dir("odd")
    lines = read_table(spark, root, "delivery_lines")
    base = read_table(spark, root, "unique_tracks")
    store = os.path.join(scratch_dir, "tracks")
    merged, quarantine = deliveries.merge_delivery(lines, "unique_tracks", store, base)
    n = merged.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() > 0
    versions = child_dirs(spark, store)
    merged2, _ = deliveries.merge_delivery(lines, "unique_tracks", store)
    assert merged2.count() == n and child_dirs(spark, store) == versions


def test_fetch_manifest_lands_skips_and_isolates_failures(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    for name in ("new.txt", "old.txt"):
        with open(os.path.join(src, name), "w") as f:
            f.write("x<SEP>y\n")
    manifest = spark.createDataFrame(
        [(f"file://{src}/new.txt",), (f"file://{src}/old.txt",), (f"file://{src}/missing.txt",),
         (f" file://{src}/new.txt ",), ("file:///a/dup.txt",), ("file:///b/dup.txt",), (None,)],
        "url string",
    )
    landed = spark.createDataFrame([("/landing/old.txt", 8)], "path string, length long")
    dest = os.path.join(scratch_dir, "landing")
    out = {r.basename: r.status for r in landing.fetch_manifest(manifest, landed, dest).collect()}
    assert out == {"new.txt": "downloaded", "old.txt": "skipped", "missing.txt": "failed", "dup.txt": "conflict"}
    assert sorted(os.listdir(dest)) == ["new.txt"]
    # Landing again into the same folder skips the file already there and tries the missing one again.
    again = {r.basename: (r.status, r.bytes) for r in landing.fetch_manifest(manifest, landed, dest).collect()}
    assert again["new.txt"] == ("skipped", os.path.getsize(os.path.join(dest, "new.txt")))
    assert again["missing.txt"][0] == "failed"
    assert sorted(os.listdir(dest)) == ["new.txt"]


def test_batch_lookup_isolates_failures(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), ("boom",)], "name string")

    def fake_fetch(url):
        # Made-up responses; "boom" stands for a transport failure.
        if url.endswith("boom"):
            raise ConnectionError("no route")
        return 200, '{"search":[{"id":"Q%s"}]}' % url[-1]

    out = {r.name: (r.http_status, r.error is None) for r in
           lookups.batch_lookup(keys, "name", F.concat(F.lit("mem://"), F.col("name")), fake_fetch, 2).collect()}
    assert out == {"a": (200, True), "b": (200, True), "boom": (None, False)}


def test_enrich_with_udf_keeps_rows(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), (None, 3), ("y", 4)], "n string, i int")
    out = lookups.enrich_with_udf(df, "n", lambda v: None if v is None else v.upper(), "u")
    assert sorted((r.i, r.u) for r in out.collect()) == [(1, "X"), (2, "X"), (3, None), (4, "Y")]


def test_batch_lookup_answers_from_cache_and_fetches_the_rest(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    # Made-up response log: "a" answered twice (the later one wins), "b" once.
    cache = spark.createDataFrame(
        [("a", '{"search":[]}', 200, "2024-01-01 00:00:00"), ("a", '{"search":[{"id":"Q1"}]}', 200, "2024-01-02 00:00:00"),
         ("b", "<html>", 503, "2024-01-01 00:00:00")],
        "name string, body string, http_status int, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    calls = spark.sparkContext.accumulator(0)

    def fake_fetch(url):
        calls.add(1)
        return 200, '{"search":[]}'

    out = {r.name: r for r in lookups.batch_lookup(keys, "name", F.concat(F.lit("mem://"), F.col("name")),
                                                  fake_fetch, cache=cache).collect()}
    assert out["a"].source == "cache" and "Q1" in out["a"].body
    assert out["b"].source == "cache" and out["b"].http_status == 503
    assert out["c"].source == "fetch" and out["c"].http_status == 200
    assert calls.value == 1


def test_offline_fetch_reports_misses_as_failed(spark):
    keys = spark.createDataFrame([("zzz",)], "name string")
    row = lookups.batch_lookup(keys, "name", F.lit("https://example.invalid/x"), lookups.offline_fetch).first()
    assert row.body is None and row.error.startswith("ConnectionError: offline")


def test_lookup_job_fetches_again_only_what_failed(spark):
    root = data_dir("sf0.001")
    offline = {(r.kind, r.key): r for r in lookup_jobs.batch_lookup(spark, root).collect()}
    failed = {k for k, r in offline.items() if r.error}
    assert failed
    calls = spark.sparkContext.accumulator(0)

    def answer(url):
        calls.add(1)
        return 200, "{}"

    for _ in range(2):  # the second call finds everything answered
        online = {(r.kind, r.key): r for r in lookup_jobs.batch_lookup(spark, root, answer).collect()}
        assert online.keys() == offline.keys() and not any(r.error for r in online.values())
        assert {k for k, r in online.items() if r.source == "fetch"} == failed
        assert calls.value == len(failed)


def test_retry_plan_backoff_and_failure_kinds(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    artists = spark.createDataFrame(
        [(n,) for n in ["throttled", "throttled", "down", "slow", "answered", "capped", "never", "  ", None]],
        "artistname string",
    )
    ok = '{"search": [{"id": "Q1"}]}'
    rows = [
        ("throttled", "<html>503</html>", t0, 503),
        ("throttled", '{"error": "rate"}', t0 + dt.timedelta(minutes=5), 429),
        ("down", "<html>503</html>", t0, 503),
        # A response logged twice is one attempt.
        ("down", "<html>503</html>", t0, 503),
        ("slow", None, t0, None),
        ("answered", ok, t0, 200),
        ("answered", None, t0 + dt.timedelta(hours=1), None),
        ("unlisted", '{"search": [', t0, 200),
    ] + [("capped", '{"search": [', t0 + dt.timedelta(minutes=i), 200) for i in range(12)]
    responses = spark.createDataFrame(rows, "artistname string, body string, fetched_at timestamp, http_status int")
    got = {r["artistname"]: r for r in lookups.retry_plan(artists, responses, base_seconds=60, max_seconds=3600).collect()}
    assert set(got) == {"throttled", "down", "slow", "capped", "never"}
    assert (got["throttled"]["attempts"], got["throttled"]["last_failure"], got["throttled"]["delay_seconds"]) == (2, "throttled", 120)
    assert got["throttled"]["artist_rows"] == 2
    assert got["throttled"]["retry_at"] == t0 + dt.timedelta(minutes=7)
    assert (got["down"]["attempts"], got["down"]["last_failure"], got["down"]["delay_seconds"]) == (1, "unavailable", 60)
    assert (got["slow"]["last_failure"], got["slow"]["retry_at"]) == ("timeout", t0 + dt.timedelta(minutes=1))
    capped = got["capped"]
    assert (capped["attempts"], capped["last_failure"], capped["delay_seconds"]) == (12, "unreadable", 3600)
    assert capped["retry_at"] == t0 + dt.timedelta(minutes=11, hours=1)
    never = got["never"]
    assert (never["attempts"], never["last_attempt"], never["delay_seconds"], never["retry_at"]) == (0, None, None, None)
