"""Benchmark passages inside documents, found with spaced seeds.

A seed is a fixed mask over neighbouring words: it hashes some positions and
ignores the others, so a replaced word under an ignored position does not hide a
passage. Seeds of the benchmark and of the documents are joined. Around each hit
the whole benchmark item is laid over the document and compared word by word. If
at least half of its words stand at their places, all of these count; otherwise
those of the best stretch, in which few words are replaced. Inserted and left-out
words move the rest of a passage, so what is found at neighbouring places is added
up. A document holds an item with half of its words, or with a passage of 13.
Items too short for a mask are found where they stand as a whole line or sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.scratch import Scratch

# Hashed word positions of each mask.
MASKS = ((0, 1, 3, 4, 5), (0, 2, 3, 6, 7))
LEAST_SHARE = 0.5
LEAST_PASSAGE = 13  # words of an item that count as copied, however long the item is
REPLACED = 2  # matching words that a stretch must hold for each replaced one
NEIGHBOURS = 8  # inserted or left-out words between parts of one passage
SPACES = r"[ \t-\r]+"
SENTENCES = r"\n|(?<=[.!?])[ \t-\r]"
# Seeds up to this number, each a hash, an item's id and two numbers, are sent to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 500_000


def tokens(text: Column) -> Column:
    """Hashes of the lower-case words of a text; a null text has none."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.transform(F.when(trimmed != "", F.split(trimmed, SPACES)).otherwise(F.array()), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, at: str) -> DataFrame:
    """``rows`` (with ``words``) plus ``at`` and ``seed`` for each word position and each mask that fits there."""
    placed = rows.where(F.size("words") > MASKS[0][-1]).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias(at))
    word = lambda d: F.get("words", F.col(at) + d)
    hashes = [F.when(F.col(at) + mask[-1] < F.size("words"), F.xxhash64(F.lit(i), *map(word, mask))) for i, mask in enumerate(MASKS)]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def _short_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id, item_id, item_words, start`` of items that are a whole line or sentence of a text."""
    is_short = F.size("words").between(1, MASKS[0][-1])
    short = items.where(is_short).select("item_id", F.size("words").alias("item_words"), F.xxhash64("words").alias("whole"))
    lines = texts.select("id", F.posexplode(F.split("text", SENTENCES)).alias("line", "words")).withColumn("words", tokens(F.col("words")))
    hits = lines.where(is_short).select("id", "line", F.xxhash64("words").alias("whole")).join(short, "whole")
    first = hits.groupBy(F.col("id").alias("hit"), "item_id", "item_words").agg(F.min("line").alias("line"))
    # Only texts with a hit are read again, to count the words before it.
    before = F.aggregate(F.slice(F.split("text", SENTENCES), 1, F.col("line")), F.lit(0), lambda n, piece: n + F.size(tokens(piece)))
    found = first.join(texts, F.col("hit").eqNullSafe(F.col("id")))
    return found.groupBy("id", "item_id", "item_words").agg(F.min(before).alias("start"))


def _matched(same: Column, skipped: Column) -> Column:
    """Places in the item of the words that count, for ``same``: whether each word from the ``skipped``-th on matches."""
    zero = lambda *names: [F.lit(0).alias(n) for n in names]
    none = F.struct(*zero("score", "from", "at"), F.struct(*zero("score", "from", "to")).alias("best"))

    def step(done: Column, match: Column) -> Column:
        score = F.greatest(done["score"] + F.when(match, 1).otherwise(-REPLACED), F.lit(0))
        start = F.when(score > 0, done["from"]).otherwise(done["at"] + 1)
        found = F.struct(score.alias("score"), start.alias("from"), done["at"].alias("to"))
        best = F.when(score > done["best"]["score"], found).otherwise(done["best"])
        return F.struct(score.alias("score"), start.alias("from"), (done["at"] + 1).alias("at"), best.alias("best"))

    places = F.filter(F.transform(same, lambda match, i: F.when(match, i)), lambda i: i.isNotNull())
    whole = F.size(places) >= LEAST_SHARE * F.size("item")
    stretch = F.transform(F.array(F.aggregate(same, none, step)["best"]), lambda b: F.filter(places, lambda i: i.between(b["from"], b["to"])))
    return F.transform(F.when(whole, places).otherwise(F.flatten(stretch)), lambda i: i + skipped)


def overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id, item_id, matched, item_words, share, start`` for each benchmark item that a document holds.

    ``docs`` has ``id_col`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``matched`` words of the item are found when it begins at word
    ``start`` of the document, or up to ``NEIGHBOURS`` words beside it (below 0 when
    the document begins inside the item). An item found at several places is reported at its best one; rows
    that share an id are reported as one. Items of fewer than six words fit no
    mask; they count where they are a whole line or sentence. Null texts hold nothing.
    """
    scratch = Scratch(docs.sparkSession, "overlaps")
    items = benchmark.select("item_id", tokens(F.col("text")).alias("words")).where("item_id IS NOT NULL").distinct()
    items = scratch.keep(items.withColumn("item", F.xxhash64("item_id", "words")), "items")
    seeds = scratch.keep(_seeds(items, "item_at").select("seed", "item_at", "item", F.size("words").alias("item_words")), "seeds")
    texts = docs.select(F.col(id_col).alias("id"), "text")
    worded = texts.select("id", tokens(F.col("text")).alias("words"))
    start = (F.col("at") - F.col("item_at")).alias("start")
    if seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        hits = _seeds(worded, "at").join(F.broadcast(seeds), "seed").select("id", "words", "item", "item_words", start)
    else:
        # Texts stay out of the shuffle by seed and meet their hits by id.
        keys = _seeds(worded, "at").select(F.col("id").alias("hit"), "at", "seed").join(seeds, "seed").select("hit", "item", "item_words", start).distinct()
        hits = keys.join(worded, F.col("hit").eqNullSafe(F.col("id"))).drop("hit")
    skipped = F.greatest(-F.col("start"), F.lit(0))
    own = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("item_words") - skipped)
    near = hits.select("id", "item", "item_words", "start", skipped.alias("skipped"), own.alias("own"))
    beside_item = near.join(items.select("item", "item_id", F.col("words").alias("whole")), "item")
    same = F.zip_with("own", F.slice("whole", F.col("skipped") + 1, F.col("item_words")), lambda a, b: a == b)
    # As a generated column the comparison stays behind the join, where only hits are left.
    laid = beside_item.select("id", "item_id", F.col("whole").alias("item"), "item_words", "start", "skipped", F.explode(F.array(F.transform(same, lambda x: F.coalesce(x, F.lit(False))))).alias("same"))
    parts = laid.select("id", "item_id", "item_words", F.struct("start", _matched(F.col("same"), F.col("skipped")).alias("places")).alias("part"))
    found = parts.groupBy("id", "item_id", "item_words").agg(F.collect_set("part").alias("parts"))
    beside = lambda p: F.filter("parts", lambda q: F.abs(q["start"] - p["start"]) <= NEIGHBOURS)
    total = lambda p: F.size(F.array_distinct(F.flatten(F.transform(beside(p), lambda q: q["places"]))))
    sums = F.transform("parts", lambda p: F.struct(total(p).alias("matched"), F.size(p["places"]).alias("own"), (-p["start"]).alias("before")))
    summed = found.select("id", "item_id", "item_words", F.array_max(sums).alias("best"))
    best = summed.where((F.col("best.matched") >= LEAST_SHARE * F.col("item_words")) | (F.col("best.matched") >= LEAST_PASSAGE))
    held = best.select("id", "item_id", F.col("best.matched").alias("matched"), "item_words", (-F.col("best.before")).alias("start"))
    if not items.where(F.size("words").between(1, MASKS[0][-1])).isEmpty():
        held = held.unionByName(_short_items(texts, items).withColumn("matched", F.col("item_words")))
    return held.select(F.col("id").alias(id_col), "item_id", "matched", "item_words", (F.col("matched") / F.col("item_words")).alias("share"), "start")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
