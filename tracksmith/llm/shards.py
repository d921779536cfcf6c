"""Even shards that keep linked rows together, by balanced label propagation.

Rows with the same group value are linked. Every row starts in a shard given by
its hash. In each round the members of a group want to join the shard that
already holds most of them, and a shard admits only as many as its capacity has
room for. Rows of one group in one shard move alike, so the rounds join a table
of such cells and not the rows. Groups that found no room stay spread over
several shards in the rounds; each is then gathered where most of it is. At the
end rows are put in order of shard and group and cut into ranges of equal length:
row counts differ by one at most, and as every group lies in one piece, a cut
parts at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.order import in_order, with_running_sum
from tracksmith.llm.scratch import Scratch

SHARDS = 16
ROUNDS = 8
# Rows that a shard may hold during the rounds, against an even share; the last cut evens them out.
SLACK = 1.25


def _propagate(scratch: Scratch, cells: DataFrame, rows: int, shards: int, rounds: int) -> DataFrame:
    """The cells' shards after the rounds. ``cells``: _group, _origin, n, shard (where the cell is now)."""
    capacity = SLACK * rows / shards
    fixed = rows / shards  # single rows fill every shard evenly; their count is taken off below
    linked = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    single = fixed - linked / shards
    for turn in range(rounds):
        here = cells.groupBy("_group", "shard").agg(F.sum("n").alias("here"))
        wish = here.groupBy("_group").agg(F.max(F.struct("here", F.xxhash64("_group", "shard").alias("even"), "shard")).alias("top")).select("_group", F.col("top.shard").alias("wish"))
        asked = cells.join(wish, "_group")
        # One row per shard.
        load = cells.groupBy("shard").agg(F.sum("n").alias("load"))
        come = asked.where("wish <> shard").groupBy("wish").agg(F.sum("n").alias("come"))
        room = come.join(load, come["wish"] == load["shard"], "left").select(
            "wish", ((F.lit(capacity - single) - F.coalesce("load", F.lit(0))) / F.col("come")).alias("share")
        )
        chance = F.pmod(F.xxhash64("_group", "shard", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = asked.join(F.broadcast(room), "wish", "left").select(
            "_group", "_origin", "n", F.when((F.col("wish") != F.col("shard")) & (chance < F.col("share")), F.col("wish")).otherwise(F.col("shard")).alias("shard"),
            ((F.col("wish") != F.col("shard")) & (chance < F.col("share"))).alias("moved"),
        )
        stored = scratch.keep(moved, f"round-{turn}")
        cells = stored.drop("moved")
        if stored.where("moved").isEmpty():
            break
    return cells


def _gathered(cells: DataFrame) -> DataFrame:
    """``_group, _origin, _label`` of the cells, with one label for each group: the shard that holds most of it."""
    here = cells.groupBy("_group", "shard").agg(F.sum("n").alias("here"))
    home = here.groupBy("_group").agg(F.max(F.struct("here", F.xxhash64("_group", "shard").alias("even"), "shard")).alias("top"))
    return cells.select("_group", "_origin").join(home, "_group").select("_group", "_origin", F.col("top.shard").alias("_label"))


def balanced_shards(
    rows: DataFrame, group: str, key: str, shards: int = SHARDS, rounds: int = ROUNDS, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Rows with equal ``group`` (nulls are equal) are kept together as far as even
    counts allow. ``key`` spreads rows at the start; repeated rows are placed one
    by one. Columns of ``rows`` named like the new ones are replaced; others may have any name.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "shards")
    first = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(shards)).cast("int")
    given = [c for c in rows.columns if c not in (shard, slot)]
    # As one struct the given columns cannot clash with those added here.
    named = rows.select(F.struct(*[rows[c] for c in given]).alias("_row_given"), F.xxhash64(F.col(group)).alias("_group"), F.xxhash64(F.col(key)).alias("_key"), first.alias("_origin"))
    counted = scratch.keep(named.groupBy("_group", "_origin").agg(F.count(F.lit(1)).alias("n")), "cells")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    several = counted.groupBy("_group").agg(F.sum("n").alias("all")).where("all > 1").select("_group")
    cells = counted.join(several, "_group").withColumn("shard", F.col("_origin"))
    settled = _propagate(scratch, scratch.keep(cells, "linked"), total, shards, rounds)
    # Only keys and counts are put in order; the rows themselves move once, to meet their places.
    keys = named.groupBy("_group", "_key", "_origin").agg(F.count(F.lit(1)).alias("n"))
    labelled = keys.join(_gathered(settled), ["_group", "_origin"], "left")
    labelled = labelled.withColumn("_single", F.col("_label").isNull()).withColumn("_label", F.coalesce("_label", "_origin"))
    ordered = in_order(scratch, labelled, "ordered", "_label", "_single", "_group", "_key")
    places = scratch.keep(with_running_sum(ordered, F.col("n"), "_first", []).select("_group", "_key", "_first"), "places")
    repeat = F.row_number().over(Window.partitionBy("_group", "_key").orderBy("_first")) - 1
    ranked = named.join(places, ["_group", "_key"]).withColumn("_rank", F.col("_first") + repeat)
    size, longer = divmod(total, shards)
    edge = longer * (size + 1)  # the first shards hold one row more
    where = F.when(F.col("_rank") < edge, F.expr(f"_rank DIV {size + 1}")).otherwise(F.expr(f"{longer} + (_rank - {edge}) DIV {max(size, 1)}"))
    start = F.col(shard) * size + F.least(F.col(shard), F.lit(longer))
    placed = ranked.select("_row_given", "_rank", where.cast("int").alias(shard))
    return placed.select("_row_given.*", shard, (F.col("_rank") - start).cast("long").alias(slot))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal counts, with equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copy")
    )
    placed = balanced_shards(docs, "copy", "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
