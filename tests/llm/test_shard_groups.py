"""Groups of copies beside one that is larger than several shards."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracksmith.llm import shards


def test_a_cut_parts_at_most_one_group_beside_a_hot_one(spark):
    ids = spark.range(9000)
    # A third of the rows share one text; the others are pairs and single rows.
    text = F.when(F.col("id") < 3000, "hot").when(F.col("id") < 6000, F.concat(F.lit("pair"), F.expr("id DIV 2"))).otherwise(F.col("id").cast("string"))
    placed = shards.balanced_shards(ids.withColumn("text", text), "text", "id").cache()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} <= {562, 563}
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() <= shards.SHARDS - 1
