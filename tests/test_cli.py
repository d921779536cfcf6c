"""The command-line entry point finds every job and runs one."""

from __future__ import annotations

from tests.conftest import data_dir
from tracksmith.__main__ import jobs, main


def test_every_job_is_listed():
    registry = jobs()
    assert len(registry) >= 70
    for name in ("gender_yearly_count", "refresh_song_reports", "stream_ingest_deliveries", "name_gender_model"):
        assert name in registry


def test_runs_a_job_and_stores_it(spark, scratch_dir, capsys):
    out = f"{scratch_dir}/yearly"
    # The shared test session keeps its own settings; sizing is tested on its own.
    assert main(["yearly_track_count", data_dir("sf0.001"), "--out", out, "--no-tune"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "stored at" in capsys.readouterr().out
