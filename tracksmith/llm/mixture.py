"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to repeat or leave
out documents that meet the targets, entropy balancing takes the one closest to
using every word once: a document's rate is the exponential of its source's dual
variable. The duals are found by Newton's method on sums per source, each source
where its row lies. Entropy is taken over words, so long and short documents of
a source have the same rate.

Rates become whole copies: along the documents of a source, from long to short,
every document takes its whole part, and the fractions take turns. What then
still lacks or exceeds the target is made up by documents small against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.order import in_order, with_running_sum
from tracksmith.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)  # given to the sources in order, again and again
TOTAL_SHARE = 1.5  # words of the mix against words of the input
MOST_COPIES = 2
CORRECTIONS = 3
SPACES = r"[ \t-\r]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def source_targets(words: DataFrame) -> DataFrame:
    """``_source, source_size, target`` from ``source, size`` rows; a null source comes last.

    The targets share ``TOTAL_SHARE`` of all words by weight. None is above
    ``MOST_COPIES`` times its source; what is cut off goes to the others by weight.
    """
    # One row per source from here on, so windows over all of them stay small.
    by_source = words.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    full = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("fill", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        by_source.withColumn("weight", weight).withColumn("most", MOST_COPIES * F.col("source_size"))
        .withColumn("fill", F.col("most") / F.col("weight"))
        # The level at which this source and all that fill up later would stand.
        .withColumn("level", (TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .select(key(F.col("source")).alias("_source"), "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce("level", "fill")).alias("target"))
    )


def key(source: Column) -> Column:
    """A source's name as a join key that also tells a null source from an empty name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _rates(sources: DataFrame) -> DataFrame:
    """``sources`` plus ``rate``: each Newton step moves the dual by its gap over its slope."""
    step = lambda dual, _: dual - 1 + F.col("target") / (F.col("source_size") * F.exp(dual))
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(80)), F.lit(0.0), step)
    rate = F.when(F.col("target") > 0, F.least(F.exp(dual), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    return sources.withColumn("rate", rate)


def mixed(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, size, source_size, target, copies`` for every row of ``docs`` (doc_id, source, text).

    ``mark`` is a hash of the text. Copies depend on the rows alone, so reruns
    agree. Texts without words are taken at their source's rate too but add
    nothing; repeated rows are counted one by one.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    words = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("mark")), "words")
    sources = scratch.keep(_rates(source_targets(words)), "sources")
    keyed = words.withColumn("_source", key(F.col("source"))).drop("source").withColumn("_turn", F.xxhash64("doc_id", "mark"))
    ordered = in_order(scratch, keyed, "ordered", "_source", F.col("size").desc(), "_turn", "doc_id")
    ranked = with_running_sum(ordered, F.lit(1), "_rank", ["_source"]).join(sources, "_source")
    part = F.col("rate") - F.floor("rate")
    turn = F.floor((F.col("_rank") + 1) * part + 0.5) - F.floor(F.col("_rank") * part + 0.5)
    plan = scratch.keep(ranked.withColumn("copies", F.least(F.floor("rate") + turn, F.lit(MOST_COPIES)).cast("long")), "copies-0")
    for again in range(CORRECTIONS):
        # Stored, so that its size is known: a small table is sent to the rows, and a large source stays spread over many tasks.
        taken = scratch.keep(plan.groupBy("_source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")), f"gaps-{again}")
        with_gap = plan.join(taken, "_source")
        more, less = F.col("gap") > 0, F.col("gap") < 0
        fits = (F.col("size") > 0) & (F.col("size") * 4 <= F.abs("gap")) & ((more & (F.col("copies") < MOST_COPIES)) | (less & (F.col("copies") > 0)))
        summed = with_running_sum(with_gap, F.when(fits, F.col("size")).otherwise(0), "_filled", ["_source"])
        change = F.when(fits & (F.col("_filled") + F.col("size") <= F.abs("gap")), F.signum("gap")).otherwise(0).cast("long")
        plan = scratch.keep(summed.withColumn("copies", F.col("copies") + change).drop("_filled", "gap"), f"copies-{again + 1}")
    return plan.select("doc_id", "mark", "size", "source_size", "target", "copies")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    plan = mixed(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
