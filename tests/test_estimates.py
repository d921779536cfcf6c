"""Approximate summaries stay within their error bounds of the exact values."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from tracksmith.operators.sketches import heavy_hitters
from tracksmith.plans import estimates


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_names_per_year_within_bound(spark, tables):
    root = data_dir(tables)
    got = {r.songyear: (r.est_artists, r.tracks) for r in estimates.approx_distinct_artists_by_year(spark, root).collect()}
    exact = duck(root).sql(
        "SELECT songyear, count(DISTINCT artistname), count(*) FROM tracks_per_year GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for year, n, rows in exact:
        est, tracks = got[year]
        assert tracks == rows
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n), (year, est, n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, tables):
    root = data_dir(tables)
    counts = [c for (c,) in duck(root).sql(
        "SELECT count(*) FROM unique_tracks WHERE artistname IS NOT NULL GROUP BY artistname"
    ).fetchall()]
    rows = estimates.approx_tracks_per_artist_quantiles(spark, root).collect()
    assert sorted(r.p for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r.names == len(counts)
        below = sum(c < r.value for c in counts) / len(counts)
        at_most = sum(c <= r.value for c in counts) / len(counts)
        assert below <= r.p + 0.005 and at_most >= r.p - 0.005, (r, below, at_most)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_complete_and_close(spark, tables):
    root = data_dir(tables)
    con = duck(root)
    ((n,),) = con.sql("SELECT count(*) FROM unique_tracks").fetchall()
    true = dict(con.sql(
        "SELECT artistname, count(*) FROM unique_tracks WHERE artistname IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.artistname: r.est_tracks for r in estimates.heavy_hitter_artists(spark, root).collect()}
    for name, c in true.items():
        if c >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert true[name] >= 0.005 * n
        assert abs(est - true[name]) <= 0.001 * n


def test_heavy_hitters_small_sketches_keep_bound(spark):
    """With a sketch of 24 values the overcount stays within an eighth of the rows."""
    rows = [("hot",)] * 400 + [("warm",)] * 150 + [(f"cold{i}",) for i in range(450)] + [(None,)] * 20
    df = spark.createDataFrame(rows, "artistname string").repartition(4)
    got = {r.artistname: r.est_tracks for r in heavy_hitters(df, "artistname", support=0.3, items=24).collect()}
    true = {"hot": 400, "warm": 150}
    assert "hot" in got
    for name, est in got.items():
        assert true.get(name, 1) >= (0.3 - 0.125) * 1020
        assert true[name] <= est <= true[name] + 1020 / 8
    assert heavy_hitters(df.where("artistname IS NULL"), "artistname").count() == 0
    assert heavy_hitters(df.limit(0), "artistname").count() == 0
