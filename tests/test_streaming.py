"""Streaming jobs resume from their checkpoint and count every line exactly once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracksmith.operators import labels
from tracksmith.plans import streams as stream_jobs
from tracksmith.sources.tables import read_table
from tracksmith.streaming import deliveries as streams
from tracksmith.streaming.updates import current_rows, keep_updates


def _deliver(lines, folder: str, part: int) -> None:
    """Write one arrival file of delivered lines into the stream's source folder."""
    lines.coalesce(1).write.mode("error").parquet(os.path.join(folder, f"arrival={part}"))


def _split_arrivals(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "delivery_lines")
    # Arrivals are cut by a hash, so received_at order differs from arrival order.
    bucket = F.abs(F.xxhash64("line_id")) % 3
    return lines, [lines.where(bucket == i) for i in range(3)]


def test_ingest_stream_survives_restart_without_duplicates(spark, scratch_dir):
    lines, arrivals = _split_arrivals(spark, scratch_dir)
    src = os.path.join(scratch_dir, "incoming")
    out, cps = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "cp")
    _deliver(arrivals[0], src, 0)
    stream = streams.file_stream(spark, src, max_files_per_trigger=1)
    streams.ingest_stream(stream, out, cps).awaitTermination()
    _deliver(arrivals[1], src, 1)
    _deliver(arrivals[2], src, 2)
    for _ in range(2):  # a second restart with nothing new must add nothing
        stream = streams.file_stream(spark, src, max_files_per_trigger=1)
        streams.ingest_stream(stream, out, cps).awaitTermination()
    stored = streams.ingested_table(spark, out, "unique_tracks").select("line_id")
    assert streams.ingested_rows(spark, out).count() == lines.count()
    want = lines.where("file_name = 'unique_tracks.txt'").count()
    assert stored.count() == want
    assert stored.distinct().count() == want


def test_yearly_count_stream_matches_batch_after_restart(spark, scratch_dir):
    lines, arrivals = _split_arrivals(spark, scratch_dir)
    src = os.path.join(scratch_dir, "incoming")
    log, cp = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")
    _deliver(arrivals[2], src, 0)
    streams.yearly_count_stream(streams.file_stream(spark, src), log, cp).awaitTermination()
    _deliver(arrivals[0], src, 1)
    _deliver(arrivals[1], src, 2)
    streams.yearly_count_stream(streams.file_stream(spark, src, 1), log, cp).awaitTermination()
    got = {r.songyear: r["count"] for r in current_rows(spark, log, ["songyear"], "songyear string, count long").collect()}
    dated = lines.where("file_name = 'tracks_per_year.txt'").select(
        F.split(F.regexp_replace("value", "\r$", ""), "<SEP>", -1)[0].alias("songyear")
    )
    want = {r.songyear: r["count"] for r in dated.groupBy("songyear").count().collect()}
    assert got == want


def test_gender_and_dedupe_streams_match_batch(spark, scratch_dir):
    root = data_dir("odd")
    lines, arrivals = _split_arrivals(spark, scratch_dir)
    src = os.path.join(scratch_dir, "incoming")
    for i, part in enumerate(arrivals):
        _deliver(part, src, i)
    labelled = labels.normalized_artists(read_table(spark, root, "unique_artists"), read_table(spark, root, "name_lexicon"))
    g_log, g_cp = os.path.join(scratch_dir, "g"), os.path.join(scratch_dir, "gcp")
    streams.gender_year_stream(streams.file_stream(spark, src, 1), labelled, g_log, g_cp).awaitTermination()
    got = {(r.gender, r.songyear): r["count"] for r in current_rows(
        spark, g_log, ["gender", "songyear"], "gender string, songyear string, count long").collect()}
    pieces = F.split(F.regexp_replace("value", "\r$", ""), "<SEP>", -1)
    dated = lines.where("file_name = 'tracks_per_year.txt'").select(
        pieces[0].alias("songyear"), F.get(pieces, 2).alias("artistname"))
    want = {(r.gender, r.songyear): r["count"] for r in
            dated.join(labelled, "artistname").groupBy("gender", "songyear").count().collect()}
    assert got == want

    d_log, d_cp = os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "dcp")
    streams.dedupe_stream(streams.file_stream(spark, src, 1), d_log, d_cp).awaitTermination()
    view = current_rows(spark, d_log, ["file_name", "text"],
                        "file_name string, text string, received_at timestamp, line_id long, copies long")
    assert view.agg(F.sum("copies")).first()[0] == lines.count()
    first = lines.withColumn("text", F.regexp_replace("value", "\r$", "")).groupBy("file_name", "text").agg(
        F.min(F.struct("received_at", "line_id")).alias("f"))
    want_ids = {r.f.line_id for r in first.collect()}
    assert {r.line_id for r in view.collect()} == want_ids


def test_very_common_name_counts_exactly(spark, scratch_dir):
    rows = [(i, "tracks_per_year.txt", f"{1999 + i % 2}<SEP>u{i}<SEP>{'hot' if i % 10 else 'rare'}<SEP>x") for i in range(500)]
    src = os.path.join(scratch_dir, "incoming")
    _deliver(spark.createDataFrame(rows, "line_id long, file_name string, value string"), src, 0)
    labelled = spark.createDataFrame([("hot", "male")] * 3 + [("hot", "female"), ("rare", "male")], "artistname string, gender string")
    log = os.path.join(scratch_dir, "log")
    streams.gender_year_stream(streams.file_stream(spark, src), labelled, log, os.path.join(scratch_dir, "cp")).awaitTermination()
    view = current_rows(spark, log, ["gender", "songyear"], "gender string, songyear string, count long")
    # Even ids hold all 50 rare lines and 200 hot ones, odd ids 250 hot ones.
    assert {(r.gender, r.songyear): r["count"] for r in view.collect()} == {
        ("male", "1999"): 650, ("female", "1999"): 200, ("male", "2000"): 750, ("female", "2000"): 250
    }


def test_stream_job_continues_when_a_file_arrives(spark, scratch_dir):
    _, arrivals = _split_arrivals(spark, scratch_dir)
    folder = os.path.join(scratch_dir, "delivery_lines.parquet")
    seen = 0
    for part in arrivals[:2]:
        part.coalesce(1).write.mode("append").parquet(folder)
        seen += part.count()
        rows = stream_jobs.stream_ingest_deliveries(spark, scratch_dir)
        assert rows.count() == rows.select("line_id").distinct().count() == seen


def test_stream_jobs_start_afresh_when_a_table_was_rewritten(spark, scratch_dir):
    def put(name, rows, schema):
        made = os.path.join(scratch_dir, f"made-{len(os.listdir(scratch_dir))}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(made)
        part = next(f for f in os.listdir(made) if f.startswith("part-"))
        os.replace(os.path.join(made, part), os.path.join(scratch_dir, f"{name}.parquet"))

    def lines(n):
        rows = [(i, "tracks_per_year.txt", f"1999<SEP>u{i}<SEP>Ann<SEP>x", dt.datetime(2024, 1, 1)) for i in range(n)]
        put("delivery_lines", rows, "line_id long, file_name string, value string, received_at timestamp")

    def artist(token):
        put("unique_artists", [("1", "", "", "Ann")], "artistid string, artistmbid string, trackid string, artistname string")
        put("name_lexicon", [("ann", token)], "token string, label string")

    artist("female")
    for n in (2, 5, 3):
        lines(n)
        assert [tuple(r) for r in stream_jobs.stream_yearly_track_count(spark, scratch_dir).collect()] == [("1999", n)]
        assert stream_jobs.stream_ingest_deliveries(spark, scratch_dir).count() == n
        assert [tuple(r) for r in stream_jobs.stream_gender_yearly_count(spark, scratch_dir).collect()] == [("female", "1999", n)]
    artist("male")  # the streamed table stays as it is
    assert [tuple(r) for r in stream_jobs.stream_gender_yearly_count(spark, scratch_dir).collect()] == [("male", "1999", 3)]


def test_a_replayed_batch_replaces_itself_and_the_latest_one_counts(spark, scratch_dir):
    table, schema = os.path.join(scratch_dir, "updates"), "songyear string, count long"
    assert current_rows(spark, table, ["songyear"], schema).count() == 0
    keep = keep_updates(table)
    for batch_id, rows in [(0, [("1999", 3), (None, 1)]), (0, [("1999", 4), (None, 1)]), (1, []), (10, [("1999", 6)]), (9, [("1999", 5)])]:
        keep(spark.createDataFrame(rows, schema), batch_id)
    assert dict(current_rows(spark, table, ["songyear"], schema).collect()) == {"1999": 6, None: 1}
    assert spark.read.parquet(table).count() == 4
