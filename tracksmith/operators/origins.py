"""Countries of origin of artists, from the country claims of their entity documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.json_paths import first_claim, first_search_hit
from tracksmith.operators.lookups import latest_per_key

UNKNOWN = "unknown"
# Country of origin, which groups have, before citizenship, which people have.
COUNTRY_CLAIMS = ("P495", "P27")


def claimed_country(doc: Column, entity_id: Column) -> Column:
    """The value id of the first country claim that gives one, in the order of ``COUNTRY_CLAIMS``."""
    return F.coalesce(*[first_claim(doc, entity_id, claim, parsed=True)["value_id"] for claim in COUNTRY_CLAIMS])


def name_countries(names: DataFrame, responses: DataFrame, docs: DataFrame, country_labels: DataFrame) -> DataFrame:
    """``artistname, country`` for each row of ``names`` (distinct, not NULL).

    A name leads to the first hit of its latest search response, and that entity's latest document to a value id. A
    value id without a label stands for itself; a name without a value id is ``unknown``.
    """
    hits = latest_per_key(responses, "artistname", ["fetched_at", "body"], ["body"]).select(
        "artistname", first_search_hit(F.col("body"))["first_id"].alias("entity_id")
    )
    latest = latest_per_key(docs, "entity_id", ["fetched_at", "body"], ["body"]).withColumn("doc", F.try_parse_json("body"))
    claims = latest.select("entity_id", claimed_country(F.col("doc"), F.col("entity_id")).alias("value_id")).where(F.col("value_id").isNotNull())
    named = names.select("artistname").join(hits, "artistname", "left").join(claims, "entity_id", "left").join(country_labels, "value_id", "left")
    return named.select("artistname", F.coalesce("country", "value_id", F.lit(UNKNOWN)).alias("country"))


def country_counts(artists: DataFrame, dated: DataFrame, countries: DataFrame) -> DataFrame:
    """Artist rows and dated tracks per country of ``countries``; names that it lacks count as ``unknown``.

    Both tables are counted per name first, so a name that credits a tenth of all tracks is one row of the join.
    """
    one, none = F.count(F.lit(1)), F.lit(0).cast("long")
    per_name = artists.groupBy("artistname").agg(one.alias("artists")).withColumn("tracks", none).unionByName(
        dated.groupBy("artistname").agg(one.alias("tracks")).withColumn("artists", none)
    )
    placed = per_name.join(countries, "artistname", "left")
    return placed.groupBy(F.coalesce("country", F.lit(UNKNOWN)).alias("country")).agg(F.sum("artists").alias("artists"), F.sum("tracks").alias("tracks"))
