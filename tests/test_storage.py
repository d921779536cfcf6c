"""Write-once outputs, resumable stages, versioned publishing and CSV exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tracksmith.sinks.reports import export_csv, publish_report, read_csv_export, read_report
from tracksmith.sinks.storage import (
    IncompleteOutputError,
    content_fingerprint,
    latest_version,
    stage_once,
    write_once,
)


def _parts(path: str) -> list[str]:
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_write_once_keeps_first_output_and_file_count(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = spark.range(1500).withColumn("v", F.lit("a"))
    stored = write_once(first, path, files=6)
    assert len(_parts(path)) == 6
    assert stored.count() == 1500
    again = write_once(spark.range(3).withColumn("v", F.lit("b")), path, files=6)
    assert again.count() == 1500 and again.where("v = 'b'").count() == 0


def test_content_fingerprint_ignores_order_but_keeps_repeats(spark):
    rows = [(1, "a"), (2, "b"), (3, None)]
    base = content_fingerprint(spark.createDataFrame(rows, "k int, v string"))
    shuffled = content_fingerprint(spark.createDataFrame(rows[::-1], "k int, v string").repartition(3))
    assert base == shuffled
    # A repeated pair of rows cancels out of an XOR of hashes; the count
    # alone cannot tell these two tables apart either.
    twice_a = spark.createDataFrame([(1, "a"), (1, "a"), (3, None)], "k int, v string")
    twice_b = spark.createDataFrame([(2, "b"), (2, "b"), (3, None)], "k int, v string")
    assert content_fingerprint(twice_a) != content_fingerprint(twice_b)
    assert content_fingerprint(spark.createDataFrame([], "k int, v string")).startswith("0-")


def test_write_once_rejects_incomplete_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partial")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.parquet"), "wb") as f:
        f.write(b"not finished")
    with pytest.raises(IncompleteOutputError, match="partial"):
        write_once(spark.range(3), path)


def test_stage_resumes_and_ignores_partial_attempt(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(root, "attempt-deadbeef"))  # a stop left this half-written
    calls = []

    def build():
        calls.append(1)
        return spark.range(10)

    df, computed = stage_once(spark, build, root)
    assert computed and df.count() == 10
    df2, computed2 = stage_once(spark, build, root)
    assert not computed2 and df2.count() == 10
    assert len(calls) == 1


def test_publish_replaces_only_that_report(spark, scratch_dir):
    publish_report(spark.range(3), scratch_dir, "a")
    publish_report(spark.range(5), scratch_dir, "b")
    publish_report(spark.range(1), scratch_dir, "a")
    assert read_report(spark, scratch_dir, "a").count() == 1
    assert read_report(spark, scratch_dir, "b").count() == 5
    assert latest_version(spark, os.path.join(scratch_dir, "a"))[0] == 2


def test_csv_export_round_trip_keeps_spaces_empties_and_nulls(spark, scratch_dir):
    rows = [(" a ", 1), ("", 2), (None, 3), ('say "hi", ok', 4)]
    df = spark.createDataFrame(rows, "name string, count long").orderBy("count")
    path = export_csv(df, scratch_dir, "report")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "name,count"
    back = read_csv_export(spark, path, "name string, count long").orderBy("count").collect()
    assert [(r.name, r["count"]) for r in back] == rows


def test_suggested_settings_scale_with_input(spark):
    from tracksmith.plans.tuning import input_bytes, suggested_settings
    from tests.conftest import data_dir
    from tracksmith.sources.tables import read_table

    n = input_bytes(read_table(spark, data_dir("sf0.001"), "unique_tracks"))
    assert n > 0
    assert suggested_settings(n)["spark.sql.shuffle.partitions"] == "200"
    assert suggested_settings(10 * 1024**4)["spark.sql.shuffle.partitions"] == str(10 * 1024**4 // (2048 * 1024**2))
    assert suggested_settings(100 * 1024**4)["spark.sql.shuffle.partitions"] == "50000"


def test_input_size_lists_folders_and_launch_settings_are_kept(spark, scratch_dir):
    from tracksmith.plans.tuning import apply_settings, input_bytes, root_bytes, suggested_settings

    path = os.path.join(scratch_dir, "sized")
    stored = write_once(spark.range(5000).withColumn("v", F.lit("x")), path, files=3)
    on_disk = sum(os.path.getsize(os.path.join(path, f)) for f in _parts(path))
    assert input_bytes(stored) == on_disk
    assert root_bytes(spark, path) >= on_disk
    keys = list(suggested_settings(0))
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = apply_settings(spark, total_bytes=10 * 1024**4)
        # Set when the test session was launched, so left alone.
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert applied["spark.sql.files.maxPartitionBytes"] == str(128 * 1024**2)
    finally:
        for k in applied:
            if before[k] is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, before[k])
