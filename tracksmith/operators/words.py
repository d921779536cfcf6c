"""Words of titles and how common they are, decade by decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.functions.names import normal_form
from tracksmith.operators.reports import plain_year

WORD = r"[\p{L}\p{M}\p{N}]+"  # letters, marks and numbers


def title_words_by_decade(dated: DataFrame) -> DataFrame:
    """``decade, word, tracks, share, prev_share``: tracks whose title has a word, and their share in this and the last decade.

    Rows without a plain four-digit year or without a title do not count. Titles are lower-cased and composed (NFC), so
    spellings that differ in these only give the same words. ``prev_share`` is 0 if the decade before lacks the word and
    NULL if it has no tracks.
    """
    counted = plain_year(dated).where(F.col("Songname").isNotNull()).withColumn("decade", F.col("year") - F.col("year") % 10)
    titles = counted.groupBy("decade", "Songname").agg(F.count(F.lit(1)).alias("n"))  # each title is cut into words once
    words = titles.select("decade", "n", F.explode(F.array_distinct(F.regexp_extract_all(normal_form(F.col("Songname")), F.lit(WORD), 0))).alias("word"))
    tracks = words.groupBy("decade", "word").agg(F.sum("n").alias("tracks"))
    # At most a thousand decades have four digits.
    totals = counted.groupBy("decade").agg(F.count(F.lit(1)).alias("total"))
    before = totals.select((F.col("decade") + 10).alias("decade"), F.lit(True).alias("has_before"))
    shares = tracks.join(F.broadcast(totals.join(before, "decade", "left")), "decade").withColumn("share", F.col("tracks") / F.col("total"))
    by_word = Window.partitionBy("word").orderBy("decade")
    last = F.when(F.lag("decade").over(by_word) == F.col("decade") - 10, F.lag("share").over(by_word))
    return shares.select("decade", "word", "tracks", "share", F.when(F.col("has_before"), F.coalesce(last, F.lit(0.0))).alias("prev_share"))
