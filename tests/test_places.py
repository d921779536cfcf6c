"""Places of bad lines in text files, and tables stored by name, on small rows made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck
from tracksmith.plans import by_name
from tracksmith.plans.reports import gender_yearly_count
from tracksmith.sources.deliveries import bad_lines
from tracksmith.sources.tables import read_table

GOOD = "k<SEP>b<SEP>c<SEP>d"


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(text.encode())


def test_line_numbers_do_not_depend_on_how_files_are_cut(spark, scratch_dir):
    lines = [GOOD if i % 7 else ("short<SEP>é", "", "<SEP>b<SEP>c<SEP>d", "\r")[i // 7 % 4] for i in range(900)]
    write(scratch_dir, "2024-01-01/unique_tracks.txt", "".join(f"{line}\n" for line in lines))
    write(scratch_dir, "a b+c%/tracks_per_year.txt", f"<SEP>k<SEP>c<SEP>d\n{GOOD}\nk<SEP><SEP>c<SEP>d")
    want = {("2024-01-01/unique_tracks.txt", i + 1, ("short", "blank", "empty_key", "blank")[i // 7 % 4], lines[i]) for i in range(0, 900, 7)}
    want |= {("a b+c%/tracks_per_year.txt", 3, "empty_key", "k<SEP><SEP>c<SEP>d")}
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (usual, "1000b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            assert {tuple(r) for r in bad_lines(spark, scratch_dir).collect()} == want
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_a_byte_order_mark_stays_in_the_first_line(spark, scratch_dir):
    mark = "\ufeff"
    write(scratch_dir, "blank/unique_tracks.txt", f"{mark}\n{mark}\n\n")
    write(scratch_dir, "kept/unique_tracks.txt", f"{mark}<SEP>b<SEP>c<SEP>d\nx")
    write(scratch_dir, "open/unique_tracks.txt", f"{mark}x")
    assert sorted(tuple(r) for r in bad_lines(spark, scratch_dir).collect()) == [
        ("blank/unique_tracks.txt", 1, "short", mark), ("blank/unique_tracks.txt", 2, "short", mark), ("blank/unique_tracks.txt", 3, "blank", ""),
        ("kept/unique_tracks.txt", 2, "short", "x"), ("open/unique_tracks.txt", 1, "short", f"{mark}x"),
    ]


def test_tables_stored_by_name_join_without_a_shuffle(spark, scratch_dir):
    root = data_dir("odd")
    tables = {table: read_table(spark, root, table) for table in by_name.TABLES}
    small = {table: df.limit(3) for table, df in tables.items()}
    by_name.store_by_name(small, scratch_dir, 5)
    by_name.store_by_name(tables, scratch_dir, 7)  # replaces the copy before
    for stored in (by_name.attach_by_name(spark, scratch_dir),):
        for table, df in tables.items():
            assert stored[table].exceptAll(df).isEmpty() and df.exceptAll(stored[table]).isEmpty()
        hint = stored["unique_artists"].hint("merge")
        joined = hint.join(stored["tracks_per_year"], "artistname")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        pairs = by_name.name_pairs(*stored.values())
        assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert {r.part for r in pairs.collect()} <= set(range(7))
        assert pairs.agg(F.sum("pairs")).first()[0] == gender_yearly_count(spark, root).agg(F.sum("count")).first()[0]


def test_names_lie_in_the_same_part_of_both_tables(spark):
    root = data_dir("odd")
    found = by_name.store_catalog_by_name(spark, root)
    assert_same_rows(found.drop("part"), duck(root), by_name.NAME_PAIRS_SQL)
    stored = [spark.table(by_name._table_name(by_name.workspace(spark, "by_name"), table)) for table in by_name.TABLES]
    parts = [t.select("artistname", F.regexp_extract("_metadata.file_name", r"_(\d+)\.c", 1).alias("part")).distinct() for t in stored]
    assert parts[0].union(parts[1]).groupBy("artistname").agg(F.count_distinct("part").alias("n")).where("n > 1").isEmpty()
