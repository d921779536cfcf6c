"""Landing and lookups that are run again until nothing is missing, on sources made up for the tests."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracksmith.operators.lookups import work_list
from tracksmith.plans import landing as landing_jobs
from tracksmith.plans import lookups as lookup_jobs
from tracksmith.sources import landing
from tracksmith.sources.tables import read_table


def test_runs_fetch_only_what_has_not_landed(spark, scratch_dir):
    source, dest, ledger = (os.path.join(scratch_dir, name) for name in ("source", "landing", "ledger"))
    os.makedirs(source)
    os.makedirs(dest)
    open(f"{dest}/cut.txt", "w").close()  # what an interrupted download left
    for name in ("good.txt", "cut.txt"):
        with open(f"{source}/{name}", "w") as file:
            file.write(f"{name}\n")
    urls = spark.createDataFrame([(f"file://{source}/{name}.txt",) for name in ("good", "cut", "late", "good")], "url string")
    first = landing_jobs.land_run(urls, dest, ledger)
    assert {r.basename: r.status for r in first.collect()} == {"good.txt": "downloaded", "cut.txt": "downloaded", "late.txt": "failed"}
    missing = landing_jobs.missing_files(first).collect()
    assert [r.basename for r in missing] == ["late.txt"] and "No such file or directory" in missing[0].error
    with open(f"{source}/late.txt", "w") as file:
        file.write("at last\n")
    os.replace(f"{source}/good.txt", f"{source}/gone.txt")  # no longer needed
    second = landing_jobs.land_run(urls, dest, ledger)
    assert landing_jobs.missing_files(second).isEmpty()
    late = next(r for r in landing.runs_by_file(second).collect() if r.basename == "late.txt")
    assert (late.runs, late.bytes, late.md5) == ({1: "failed", 2: "downloaded"}, 8, hashlib.md5(b"at last\n").hexdigest())
    assert sorted(os.listdir(dest)) == ["cut.txt", "good.txt", "late.txt"]


def test_a_broken_download_never_counts_as_landed(spark, scratch_dir):
    urls = spark.createDataFrame([("mem://x/a.txt",)], "url string")

    def breaks(url: str, target: str) -> int:
        open(target, "w").close()
        raise ConnectionError("reset after 0 bytes")

    ledger = landing_jobs.land_run(urls, f"{scratch_dir}/landing", f"{scratch_dir}/ledger", breaks)
    assert [(r.status, r.error) for r in ledger.collect()] == [("failed", "ConnectionError: reset after 0 bytes")]
    again = landing_jobs.land_run(urls, f"{scratch_dir}/landing", f"{scratch_dir}/ledger", breaks)
    assert [r.status for r in again.collect()] == ["failed", "failed"]


def test_answered_requests_are_never_sent_again(spark, scratch_dir):
    artists = spark.createDataFrame([("Ann",), ("Ann",), ("Bob",), ("Cyd",), (" ",), (None,)], "artistname string")
    labels = spark.createDataFrame([("V1", "female")], "value_id string, label string")
    document = '{"entities":{"Q1":{"claims":{"P21":[{"mainsnak":{"datavalue":{"value":{"id":"V1"}}}}]}}}}'
    answers = {"Ann": '{"search":[{"id":"Q1"}]}', "Bob": '{"search":[]}', "Cyd": "<html>busy</html>", "Q1": document}
    asked = []

    def service(key, up):
        def ask(keys):
            names = [r[0] for r in keys.collect()]
            asked.append(sorted(names))
            return spark.createDataFrame([(n, answers.get(n) if up else None) for n in names], f"{key} string, body string")

        return ask

    for up in (False, True, True):
        result = lookup_jobs.lookup_run(artists, labels, service("artistname", up), service("entity_id", up), scratch_dir)
    assert asked == [["Ann", "Bob", "Cyd"], ["Ann", "Bob", "Cyd"], ["Q1"], ["Cyd"]]
    assert {tuple(r) for r in result.collect()} == {
        ("Ann", 2, 1, "Q1", "V1", "female", "ok"), ("Bob", 2, None, None, None, "unknown", "failed"), ("Cyd", 3, None, None, None, "unknown", "failed")
    }


def test_requests_over_http_fail_one_by_one(spark):
    def fetch(url: str) -> tuple[int, str]:
        if url.endswith("a"):
            raise TimeoutError
        return (200 if url.endswith("b") else 503), url

    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    ask = lookup_jobs.over_http("name", F.concat(F.lit("mem://"), "name"), fetch)
    assert dict(ask(keys).collect()) == {"a": None, "b": "mem://b", "c": None}


def test_logged_failures_are_fetched(spark):
    root = data_dir("odd")
    unanswered = work_list(read_table(spark, root, "unique_artists"), read_table(spark, root, "search_responses"))
    failed = unanswered.where("attempts > 0").select(F.col("artistname").alias("key"))
    rows = lookup_jobs.batch_lookup(spark, root).where("kind = 'search'").join(failed, "key", "left_semi")
    assert rows.count() > 0
    assert rows.where("source <> 'fetch'").isEmpty()
