"""Jobs that learn structure from the catalogue: id clusters and a name model."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.operators import graph, labels, model
from tracksmith.plans.lookups import resolved_entities
from tracksmith.sinks.storage import input_fingerprint, path_exists, workspace, write_text
from tracksmith.sources.tables import read_table

log = logging.getLogger(__name__)


def artist_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids grouped into one artist through shared external ids, transitively."""
    artists = read_table(spark, root, "unique_artists")
    return graph.components(artists, "artistid", "artistmbid")


ARTIST_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT a.artistid AS x, b.artistid AS y FROM unique_artists a JOIN unique_artists b
    ON a.artistmbid = b.artistmbid
  WHERE a.artistmbid <> '' AND a.artistid IS NOT NULL AND b.artistid IS NOT NULL),
reach(x, y) AS (
  SELECT DISTINCT artistid, artistid FROM unique_artists WHERE artistid IS NOT NULL
  UNION
  SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x)
SELECT x AS artistid, min(y) AS cluster_id, count(DISTINCT y) AS size FROM reach GROUP BY x
"""


def _fit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    artists = read_table(spark, root, "unique_artists")
    lexicon = read_table(spark, root, "name_lexicon")
    responses = read_table(spark, root, "search_responses")
    docs = read_table(spark, root, "entity_docs")
    value_labels = read_table(spark, root, "value_labels")
    resolved = resolved_entities(spark, root)
    targets = labels.classify_names(artists, lexicon).where(
        (F.col("label") == labels.UNKNOWN) & F.col("artistname").isNotNull()
    )
    predictions, metrics = model.train_and_predict(resolved.select("artistname", "label"), targets)
    return predictions, metrics, [artists, lexicon, responses, docs, value_labels]


def name_gender_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted gender for names the lexicon cannot classify, from a model of looked-up names.

    Held-out accuracy and the majority baseline are logged and written as
    ``metrics.json`` under the shared folder.
    """
    predictions, metrics, inputs = _fit(spark, root)
    row = metrics.first().asDict()
    log.info("name model held-out metrics: %s", row)
    run = workspace(spark, "name_gender_model", input_fingerprint(*inputs))
    if not path_exists(spark, f"{run}/metrics.json"):
        write_text(spark, f"{run}/metrics.json", json.dumps(row, default=str))
    return predictions


def name_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out size, accuracy and majority baseline of the name model."""
    return _fit(spark, root)[1]
