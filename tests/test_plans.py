"""Physical plans: pruned scans, JVM-only report plans, bounded windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracksmith.operators.names import one_edit_pairs
from tracksmith.plans import audits, deliveries, estimates, history, labelling, lookups, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.yearly_track_count(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<songyear:string>"]


def test_pair_counts_aggregate_both_sides_before_the_join(spark):
    plan = plan_of(reports.gender_yearly_count(spark, data_dir("sf0.001")))
    assert "struct<songyear:string,artistname:string>" in plan
    # Partial aggregation on both sides of the name join, then the final sum.
    assert plan.count("HashAggregate") >= 6
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [
    reports.yearly_track_count, reports.join_loss_by_year, reports.cumulative_tracks_by_year,
    audits.catalog_profile, audits.duplicate_artist_ids, audits.mbid_conflicts,
    lookups.search_first_hits, lookups.entity_first_claims, deliveries.delivery_change_summary,
    estimates.approx_distinct_artists_by_year,
])
def test_plans_without_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_name_normalization_is_arrow_batched(spark):
    plan = plan_of(labelling.classify_names(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_similar_names_are_never_collected_on_the_driver(spark):
    # Made-up names, few enough for Spark to broadcast them if it may.
    names = spark.range(300).select(F.format_string("singer %03d", "id").alias("name"))
    pairs = one_edit_pairs(names)
    # Each number differs in one digit from 9 others per digit: 9 + 9 + 2 within 000 to 299.
    assert len(pairs.collect()) == 300 * 20 // 2
    plan = plan_of(pairs)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_record_versions_shuffle_each_key_once(spark):
    plan = plan_of(history.catalog_history(spark, data_dir("sf0.001")))
    shuffled = re.findall(r"partial_m(?:in|ax)\(struct\(.*", plan)
    assert len(shuffled) == 6 and not any(re.search(r"struct\([^)]*\b(artistid|uniqueID)\b", line) for line in shuffled)


def test_songs_on_a_single_row_are_left_out_before_distinct_counts(spark):
    plan = plan_of(audits.song_versions(spark, data_dir("sf0.001")))
    # Plans are printed from the last step to the first.
    assert plan.index("Expand") < plan.index("SortMergeJoin LeftSemi") and "Broadcast" not in plan


def test_top_names_limit_runs_before_the_shuffle(spark):
    plan = plan_of(reports.top_artists_by_year(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_prefix_scan_windows_are_partitioned(spark):
    plan = plan_of(deliveries.late_delivery_lines(spark, data_dir("sf0.001")))
    assert "windowspecdefinition(__bucket" in plan
