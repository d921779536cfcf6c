"""Failed lookups fall due as time passes, whatever the order of arrival and however often the stream is restarted."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import data_dir, normalize_rows
from tracksmith.plans.streams import stream_lookup_retries
from tracksmith.sources.tables import read_table
from tracksmith.streaming.deliveries import file_stream
from tracksmith.streaming.retries import FAILURES, current_failures, retry_stream

SCHEMA = "artistname string, body string, fetched_at timestamp"
ANSWER = '{"search":[]}'


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_a_name_falls_due_without_a_new_response_and_across_restarts(spark, scratch_dir):
    def after(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        retry_stream(file_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        found = current_failures(spark, f"{scratch_dir}/out").collect()
        return {(r.artistname, (r.failed_at - day(0)).days): (r.attempt, (r.due_at - day(0)).days, r.status) for r in found}

    assert after(("Ann", None, day(0))) == {("Ann", 0): (1, 1, "waiting")}
    assert after(("Bob", ANSWER, day(1))) == {("Ann", 0): (1, 1, "due")}
    assert after(("Ann", "busy", day(3))) == {("Ann", 0): (1, 1, "due"), ("Ann", 3): (2, 5, "waiting")}
    # An answer and a failure arrive late, when the clock has passed them.
    assert after(("Ann", ANSWER, day(2)), ("Cyd", None, day(1))) == {("Ann", 0): (1, 1, "due"), ("Ann", 3): (1, 4, "waiting"), ("Cyd", 1): (1, 2, "due")}
    # Another body of the first response is usable, so it never was a failure.
    assert after(("Ann", ANSWER, day(0)), ("Cyd", None, day(2))) == {("Ann", 3): (1, 4, "waiting"), ("Cyd", 1): (1, 2, "superseded"), ("Cyd", 2): (2, 4, "waiting")}


def test_arrivals_in_portions_give_the_result_of_one(spark, scratch_dir):
    responses = read_table(spark, data_dir("odd"), "search_responses")
    want = normalize_rows(tuple(r) for r in stream_lookup_retries(spark, data_dir("odd")).collect())
    for part in (2, 0, 1):
        responses.where(f"pmod(xxhash64(artistname, fetched_at, body), 3) = {part}").coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "search_responses.parquet"))
        got = stream_lookup_retries(spark, scratch_dir)
    assert normalize_rows(tuple(r) for r in got.collect()) == want


def test_only_failures_are_stored(spark, scratch_dir):
    rows = [
        ("Ann", ANSWER, day(0)), ("Ann", ANSWER, day(0)), ("Bob", ANSWER, day(1)), ("Bob", None, None), (None, ANSWER, day(1)),
        ("Cyd", ANSWER, day(0)), ("Cyd", "busy", day(1)), ("Cyd", "busy", day(1)),
    ]

    def stored(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        retry_stream(file_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        updates = spark.read.schema(f"{FAILURES}, batch_id long").parquet(f"{scratch_dir}/out")
        return {(r.artistname, r.failed_at, r.status) for r in updates.collect()}, current_failures(spark, f"{scratch_dir}/out").count()

    assert stored(*rows[:5]) == (set(), 0)
    assert stored(*rows[5:]) == ({("Cyd", day(1), "waiting")}, 1)
    # Another body of the response is usable: that takes the failure back.
    assert stored(("Cyd", ANSWER, day(1))) == ({("Cyd", day(1), "waiting"), ("Cyd", day(1), None)}, 0)
