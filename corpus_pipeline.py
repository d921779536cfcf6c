"""Prepares a document corpus for training: five stages, each over all that the one before it kept.

1. ``toxicity``: drops documents that the toxicity model rejects.
2. ``near_duplicates``: keeps one document of each group of near copies.
3. ``decontamination``: drops documents that hold benchmark items.
4. ``mixture``: repeats or leaves out documents so that sources meet their target weights.
5. ``shards``: places the documents in 16 shards of equal counts.

The first four return the columns of ``docs``; the last adds ``shard`` and ``slot``.
Columns that the stages do not know pass through, whatever their names. A null text counts as an empty
one, and rows without an id are never taken for copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.decontamination import overlaps
from tracksmith.llm.mixture import mixed
from tracksmith.llm.near_duplicates import near_duplicates
from tracksmith.llm.scratch import Scratch
from tracksmith.llm.shards import balanced_shards
from tracksmith.llm.toxicity import held_out, toxicity, train


def _mark() -> Column:
    """A hash that stands for a document's text."""
    return F.xxhash64("text")


def _whole(docs: DataFrame) -> DataFrame:
    """``doc, id, mark``: each row as one struct, whose columns cannot clash with those of a stage."""
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), _mark().alias("mark"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5. A null text is scored as an empty one."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity(train(docs, labels), F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; repeated rows count as copies too."""
    groups = near_duplicates(docs)
    kept = Scratch(spark, "kept").keep(
        groups.where("kept AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")), "ids"
    )
    found = _whole(docs).join(kept, "id")
    single = found.where("rows = 1").select("doc")
    repeated = found.where("rows > 1").dropDuplicates(["id", "mark"]).select("doc")
    return single.union(repeated).union(_whole(docs).where("id IS NULL").select("doc")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. They are told apart by their text, so an id may be missing or repeated."""
    marked = docs.select(_mark().alias("_held"), "text")
    held = overlaps(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_held").select("_held").distinct()
    held = Scratch(spark, "held").keep(held, "marks")
    return docs.join(held, _mark() == held["_held"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture takes it. Repeated rows are taken equally often."""
    plan = mixed(docs).groupBy("doc_id", "mark").agg(F.min("copies").cast("int").alias("copies"))
    plan = Scratch(spark, "copies").keep(plan.where("copies > 0"), "plan")
    rows = _whole(docs)
    taken = rows.join(plan, F.col("id").eqNullSafe(F.col("doc_id")) & (rows["mark"] == plan["mark"]))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows plus ``shard`` and ``slot``, equal texts together."""
    return balanced_shards(docs, "text", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is stored and read again."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
