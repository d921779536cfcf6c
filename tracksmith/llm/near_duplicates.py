"""Groups of near-duplicate texts, found with SetSketch registers.

A text's set holds its distinct runs of ``words`` words. Two texts are linked
when the sets' Jaccard similarity reaches ``percent`` / 100, and a group is
everything reachable over links.

1. One pass over the texts makes a SetSketch per text: ``REGISTERS`` minima of
   exponential variables, truncated to exponentially spaced levels. Sketches of
   two sets merge by taking the larger register, and registers agree about as
   often as the sets overlap.
2. Texts with the same set form one class, so exact copies cost one sketch.
3. Registers are banded: two classes that agree on all registers of any band
   are candidates. Of two linked sets with the least similarity, about one pair
   in a million shares no band.
4. Each bucket of a band compares its members with one hub, the member that
   meets the most others over all bands, not each with each. A candidate pair
   first passes a joint likelihood estimate from both sketches, then the exact
   test on the full sets.
5. Members that their hub did not tie to its group could still be linked to other
   members, and a lost link would part a group. Sets that similar share one of
   their rarest shingles, so these members meet over those, not each with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.hashing import Words, blocks, mix, runs
from tracksmith.llm.scratch import Scratch
from tracksmith.operators.graph import connected

BANDS = 36
ROWS = 5
REGISTERS = BANDS * ROWS
LEVEL_BASE = 1.001
RATE = 20.0
# Linked sets are estimated this far below the least similarity about once in a
# thousand million pairs.
ESTIMATE_SLACK = 0.2


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    value, first = runs(words, k)
    counts = words.counts()
    short = {j: runs(words, j) for j in range(1, k) if (counts == j).any()}
    for i, n in enumerate(counts):
        if n >= k:
            own = np.sort(value[first[i] : first[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n:
            one, at = short[n]
            yield one[at[i] : at[i] + 1]
        else:
            yield value[:0]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SetSketch registers per set; an empty set has zeros.

    Every element sends rising arrival times to random registers, and a register
    keeps its earliest. An element stops once its next arrival is later than
    all that the registers of its set hold.
    """
    sizes = np.array([len(s) for s in sets])
    least = np.full((len(sets), REGISTERS), np.inf)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), sizes)
    element = np.concatenate([*sets, np.zeros(0, np.uint64)])
    time = np.zeros(len(element))
    step = 0
    while len(element):
        step += 1
        draw = mix(element + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (RATE * REGISTERS)
        slot = ((mix(draw) >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        np.minimum.at(flat, owner * REGISTERS + slot.astype(np.int64), time)
        on = time < least.max(axis=1)[owner]
        owner, element, time = owner[on], element[on], time[on]
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(least) / np.log(LEVEL_BASE))
    return np.clip(level, 0, 65535).astype("<u2")


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1), lower=True):
                sets = list(shingle_sets(words, k))
                keys = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))]).tobytes() for s in sets]
                ids = batch.column(0)[words.texts]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([r.tobytes() for r in registers(sets)], pa.binary())],
                    ["id", "n", "content", "registers"])

    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1), lower=True):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.texts], pa.array([s.tobytes() for s in shingle_sets(words, k)], pa.binary())],
                    ["node", "shingles"])

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            shingles = np.frombuffer(packed.as_buffer(), np.int64)
            n = len(shingles)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, node)), pa.array(np.full(n, n)), pa.array(shingles)], ["node", "n", "shingle"])


def sharing_rare_shingles(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different labels that hold every pair of at least ``percent`` similarity.

    ``sets`` has ``node, shingles`` and ``labels`` has ``node, label``. Shingles are put in one order,
    rare ones first. The first shingle that two sets share has all their others behind it in both, so
    ``rest``, the shingles from it to the end, must reach the least overlap of two such sets. Few
    shingles of a set have so many behind them, and those are its rarest.
    """
    elements = sets.join(labels.select("node"), "node").select("node", "shingles").mapInArrow(_elements, "node long, n long, shingle long")
    shared = elements.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common_first = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle"))
    heads = (
        elements.join(shared, "shingle").withColumn("rest", F.row_number().over(common_first))
        .where(f"100 * rest >= {percent} * n").join(labels, "node").select("shingle", "node", "n", "rest", "label")
    )
    heads = Scratch(sets.sparkSession, "rare-shingles").keep(heads, "heads")
    between = heads.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    side = lambda c: heads.select("shingle", *(F.col(x).alias(f"{c}_{x}") for x in ("node", "n", "rest", "label")))
    smaller = side("a").where(f"{100 + percent} * a_rest >= {2 * percent} * a_n").join(between, "shingle")
    return (
        smaller.join(side("b"), "shingle")
        .where("a_label <> b_label AND (a_n < b_n OR a_n = b_n AND a_node < b_node)")
        .where(f"{100 + percent} * least(a_rest, b_rest) >= {percent} * (a_n + b_n)")
        .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
    )


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets of ``n`` and ``m`` elements, given their registers."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - above - below
    u, v = n / (n + m), m / (n + m)
    wins = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (LEVEL_BASE - 1) / LEVEL_BASE) / np.log(LEVEL_BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = wins(u - v * j), wins(v - u * j)
        return above * np.log(p) + below * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-9, 1))

    low, high = np.zeros(len(n)), np.minimum(n, m) / np.maximum(n, m)
    for _ in range(30):
        third = (high - low) / 3
        left = likelihood(low + third) > likelihood(high - third)
        low, high = np.where(left, low, low + third), np.where(left, high - third, high)
    return (low + high) / 2


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, m = (batch.column(i).to_numpy() for i in (2, 3))
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (4, 5))
                near = estimate(a, b, n, m) >= percent / 100 - ESTIMATE_SLACK
                yield batch.select([0, 1]).filter(pa.array(near))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                found.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group and ``kept`` marks the
    rows that carry it. Letters A-Z compare without case. A text without words,
    or a null one, has no shingles and is a group of its own. Repeated rows get
    repeated results. Rows without an id take part in no group: their
    ``component_id`` is null and they are kept. Ids are whole numbers.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = scratch.keep(
        texts.mapInArrow(_sketch(words), "id long, n long, content binary, registers binary"), "sketches"
    )
    classes = scratch.keep(
        sketches.where("n > 0 AND id IS NOT NULL")
        .groupBy("content").agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("registers").alias("registers")),
        "classes",
    )
    width = 2 * ROWS
    bands = classes.select("node", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket"), "node"
    )
    buckets = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = scratch.keep(bands.join(buckets, "bucket"), "shared")
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = (
        shared.join(reach, "node").groupBy("bucket")
        .agg(F.max(F.struct("reach", -F.col("node"))).alias("top"))
        .select("bucket", (-F.col("top")["col2"]).alias("hub"))
    )
    members = scratch.keep(shared.join(hubs, "bucket").select("bucket", "node", "hub"), "members")

    meta = classes.select("node", "n", "registers")
    wanted = members.select(F.col("node").alias("id")).distinct()
    full = scratch.keep(
        texts.where("id IS NOT NULL").join(wanted, "id", "left_semi").mapInArrow(_sets(words), "node long, shingles binary")
        .join(classes.select("node", "content"), "node").groupBy("node").agg(F.first("shingles").alias("shingles")),
        "sets",
    )

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a, b`` whose sets are similar enough."""
        side = lambda t, c, *cols: t.select(F.col("node").alias(c), *(F.col(x).alias(f"{c}_{x}") for x in cols))
        sized = pairs.distinct().join(side(meta, "a", "n", "registers"), "a").join(side(meta, "b", "n", "registers"), "b")
        likely = (
            sized.where(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
            .select("a", "b", "a_n", "b_n", "a_registers", "b_registers")
            .mapInArrow(_likely(percent), "a long, b long")
        )
        sets = likely.join(side(full, "a", "shingles"), "a").join(side(full, "b", "shingles"), "b")
        return scratch.keep(sets.select("a", "b", "a_shingles", "b_shingles").mapInArrow(_linked(percent), "a long, b long"), name)

    stars = confirm(members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")), "stars")
    group = connected(stars, "a", "b")
    labelled = members.join(group, "node", "left").select("bucket", "node", F.coalesce("label", "node").alias("label"))
    labelled = scratch.keep(labelled, "labelled")
    parted = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")
    still_open = scratch.keep(labelled.join(parted, "bucket").select("node", "label").distinct(), "open")
    rest = sharing_rare_shingles(full, still_open, percent)
    links = stars.union(confirm(rest, "bridges"))
    component = connected(links, "a", "b")
    by_content = classes.join(component, "node", "left").select("content", F.coalesce("label", "node").alias("label"))
    result = sketches.join(by_content.withColumnRenamed("content", "_content"), (F.col("content") == F.col("_content")) & (F.col("n") > 0), "left")
    group_id = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return result.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), group_id.alias("component_id"),
        F.col("id").eqNullSafe(group_id).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4)
