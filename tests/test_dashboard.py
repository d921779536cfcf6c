"""Laws of the history, fact, country, word and report jobs, on small rows made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize_rows
from tracksmith.operators import facts, history, origins, words
from tracksmith.operators.labels import label_artists
from tracksmith.plans import dashboard
from tracksmith.plans.catalog_jobs import report_rows
from tracksmith.plans.deliveries import merge_delivery
from tracksmith.sinks.reports import publish_report, read_report
from tracksmith.sinks.storage import latest_version, read_latest
from tracksmith.sources.tables import CATALOG_LAYOUTS, read_table

LINES = "line_id long, file_name string, value string, at string"
ARTISTS = "artistid string, artistmbid string, trackid string, artistname string"
DATED = "songyear string, uniqueID string, artistname string, Songname string"


def delivered(spark, rows):
    return spark.createDataFrame(rows, LINES).select("line_id", "file_name", "value", F.to_timestamp("at").alias("received_at"))


def test_history_follows_arrival_times_not_line_order(spark):
    stored = spark.createDataFrame([("a", "m", "t", "One"), ("b", "m", "t", "x"), ("b", "m", "t", None), (None, "m", "t", "y")], ARTISTS)
    file = "unique_artists.txt"
    rows = [
        (9, file, "a<SEP>m<SEP>t<SEP>Two", "2024-01-02"), (1, file, "a<SEP>m<SEP>t<SEP>Three", "2024-01-04"),
        (2, file, "a<SEP>m<SEP>t<SEP>Two", "2024-01-03"), (3, file, "a<SEP>m<SEP>t<SEP>One", "2024-01-01"),
        (4, file, "a<SEP>m<SEP>t<SEP>lost", "2024-01-04 00:00:00"), (5, file, "a<SEP>m<SEP>t<SEP>Four", "2024-01-04"), (6, file, "a<SEP>short", "2024-01-09"),
    ]
    got = history.record_versions(stored, delivered(spark, rows), "unique_artists").orderBy("key", "version").collect()
    assert [(r.key, r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.field1, r.field4) for r in got] == [
        ("a", 1, None, 2, "a", "One"), ("a", 2, 2, 4, "a", "Two"), ("a", 3, 4, None, "a", "Four"), ("b", 1, None, None, None, None)
    ]


def test_history_of_stored_rows_that_repeat_differ_or_are_empty(spark):
    stored = spark.createDataFrame(
        [("same", "m", None, "Ann")] * 2 + [("differ", "m", "t", "Ann"), ("differ", "m", "t", None), ("empty", None, None, None), (None, "m", "t", "x")],
        ARTISTS,
    )
    lines = ["differ<SEP>m<SEP>t<SEP>Ann", "empty<SEP><SEP><SEP>", "new<SEP>m<SEP>t<SEP>Bob", "new<SEP>m<SEP>t<SEP>Bob"]
    rows = [(i, "unique_artists.txt", line, f"2024-01-0{i + 1}") for i, line in enumerate(lines)]
    got = history.record_versions(stored, delivered(spark, rows), "unique_artists").select("key", "version", "field1", "field2", "field3", "field4").collect()
    assert {tuple(r) for r in got} == {
        ("same", 1, "same", "m", None, "Ann"), ("differ", 1, None, None, None, None), ("differ", 2, "differ", "m", "t", "Ann"),
        ("empty", 1, "empty", None, None, None), ("empty", 2, "empty", "", "", ""), ("new", 1, "new", "m", "t", "Bob"),
    } and len(got) == 6


def test_last_versions_equal_the_merged_rows(spark, scratch_dir):
    root = data_dir("odd")
    versions = history.catalog_versions({"unique_tracks": read_table(spark, root, "unique_tracks")}, read_table(spark, root, "delivery_lines"))
    last = versions.where(F.col("valid_to").isNull() & F.col("valid_from").isNotNull()).select("field1", "field2", "field3", "field4")
    merged, _ = merge_delivery(read_table(spark, root, "delivery_lines"), "unique_tracks", f"{scratch_dir}/merged", read_table(spark, root, "unique_tracks"))
    assert last.count() > 0
    assert last.exceptAll(merged.select(*CATALOG_LAYOUTS["unique_tracks"])).count() == 0


def test_facts_keep_every_track_once_however_many_artists_share_its_name(spark):
    shared = [(f"AR{i:04}", "", "", "Shared") for i in range(3000)]
    artists = spark.createDataFrame([*shared, ("AR1", "", "", "Zoë"), ("AR0", "", "", " zoë "), ("AR9", "", "", None)], ARTISTS)
    tracks = [("1999", f"t{i}", "Shared", "s") for i in range(5000)] + [
        ("1999 ", "u", "Zoë", "s"), ("2001", "u", "ZOË feat. Shared", "s"), (None, "v", None, None), ("2001", "w", "Nobody", "s"), ("2001", "w", "Nobody", "s")
    ]
    countries = spark.createDataFrame([("Shared", "France"), (" zoë ", "Peru")], "artistname string, country string")
    lexicon = spark.createDataFrame([("zoë", "female")], "token string, label string")
    got = facts.song_facts(spark.createDataFrame(tracks, DATED), artists, lexicon, countries)
    groups = got.groupBy("uniqueID", "artistname", "year", "match", "candidates", "artistid", "gender", "country").count().where("uniqueID NOT LIKE 't%'")
    assert got.count() == len(tracks)
    assert got.where("match = 'exact' AND candidates = 3000 AND artistid = 'AR0000' AND country = 'France' AND year = 1999").count() == 5000
    assert {tuple(r) for r in groups.collect()} == {
        ("u", "Zoë", None, "exact", 1, "AR1", "female", None, 1), ("u", "ZOË feat. Shared", 2001, "normalized", 2, "AR0", "female", "Peru", 1),
        ("v", None, None, "none", 0, None, None, None, 1), ("w", "Nobody", 2001, "none", 0, None, None, None, 2),
    }


def test_countries_fall_back_in_order_and_totals_add_up(spark):
    def doc(entity, **claims):
        listed = ",".join(f'"{c}":[{{"mainsnak":{{"datavalue":{{"value":{{"id":"{v}"}}}}}}}}]' for c, v in claims.items())
        return (entity, f'{{"entities":{{"{entity}":{{"claims":{{{listed}}}}}}}}}', "2024-01-01")

    docs = [doc("Q1", P495="C1", P27="C2"), doc("Q2", P27="C2"), doc("Q3", P495="C9"), doc("Q4"), ("Q1", "{", "2023-01-01")]
    names = ["a", "b", "c", "d", "e"]
    found = [(n, f'{{"search":[{{"id":"Q{i}"}}]}}', "2024-01-01") for i, n in enumerate(names, 1)]
    stamp = F.to_timestamp("fetched_at").alias("fetched_at")
    responses = spark.createDataFrame(found, "artistname string, body string, fetched_at string").select("artistname", "body", stamp)
    table = spark.createDataFrame(docs, "entity_id string, body string, fetched_at string").select("entity_id", "body", stamp)
    labels = spark.createDataFrame([("C1", "France"), ("C2", "Peru")], "value_id string, country string")
    countries = origins.name_countries(spark.createDataFrame([(n,) for n in names], "artistname string"), responses, table, labels)
    assert dict(countries.collect()) == {"a": "France", "b": "Peru", "c": "C9", "d": "unknown", "e": "unknown"}
    artists = spark.createDataFrame([("1", "", "", n) for n in [*names, "a", None]], ARTISTS)
    dated = spark.createDataFrame([("1999", "t", n, "s") for n in ["a", "a", "b", "nobody", None]], DATED)
    assert {tuple(r) for r in origins.country_counts(artists, dated, countries).collect()} == {("France", 2, 2), ("Peru", 1, 1), ("C9", 1, 0), ("unknown", 3, 2)}


def test_the_country_report_leaves_other_reports_alone(spark, scratch_dir):
    kept = publish_report(spark.range(3), f"{scratch_dir}/reports", "other")
    publish_report(spark.range(2), f"{scratch_dir}/reports", "country_report")
    publish_report(spark.range(1), f"{scratch_dir}/reports", "country_report")
    assert latest_version(spark, f"{scratch_dir}/reports/other")[2] == kept
    assert read_report(spark, f"{scratch_dir}/reports", "country_report").count() == 1


def test_title_words_ignore_case_and_unicode_form(spark):
    titles = [
        ("1985", "ΟΔΟΣ ΟΔΟΣ"), ("1986", "οδος"), ("1989", None), ("1980", "!?"), ("1991", "Café 12\" (Live)"), ("1992", "CAFÉ don't"), ("2011", "café"), ("199x", "café"),
    ]
    got = words.title_words_by_decade(spark.createDataFrame([(y, "t", "a", s) for y, s in titles], DATED)).collect()
    assert {tuple(r) for r in got} == {
        (1980, "οδος", 2, 2 / 3, None), (1990, "café", 2, 1.0, 0.0), (1990, "12", 1, 0.5, 0.0), (1990, "live", 1, 0.5, 0.0),
        (1990, "don", 1, 0.5, 0.0), (1990, "t", 1, 0.5, 0.0), (2010, "café", 1, 1.0, None),
    }


def test_deliveries_in_any_order_and_portion_end_in_the_same_reports(spark, scratch_dir):
    root = data_dir("odd")
    base = {table: read_table(spark, root, table) for table in CATALOG_LAYOUTS}
    lexicon, lines = read_table(spark, root, "name_lexicon"), read_table(spark, root, "delivery_lines")
    portions = [lines.where(F.col("line_id") % 3 == i) for i in range(3)]
    random.Random(2).shuffle(portions)
    stores = {"whole": [lines], "portions": [*portions, portions[0]]}
    rows = {}
    for name, deliveries in stores.items():
        store = os.path.join(scratch_dir, name)
        for portion in deliveries:
            result = dashboard.update_reports(portion, lexicon, base, store)
        rows[name] = normalize_rows(tuple(r) for r in result.collect())
        merged = {table: read_latest(spark, f"{store}/{table}") for table in CATALOG_LAYOUTS}
        again = report_rows(label_artists(merged["unique_artists"], lexicon), merged["tracks_per_year"])
        assert rows[name] == normalize_rows(tuple(r) for r in again.collect())
        published = read_report(spark, f"{store}/reports", "gender_count").collect()
        assert normalize_rows(("gender_count", r.gender, None, r["count"]) for r in published) == [r for r in rows[name] if r[0] == "gender_count"]
    assert rows["whole"] == rows["portions"]
    assert latest_version(spark, f"{store}/reports/_counted")[0] == 3
