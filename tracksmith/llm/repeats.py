"""Periodic runs of words in texts, and texts without their repetitions.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least ``TIMES`` periods and ``LEAST`` words, and that no
neighbouring word extends with that period. Runs may overlap.

1. For each octave of periods, P to 2P - 1, a text is laid out in tiles: one
   begins P words before every multiple of P, its boundary, and reaches 7P words
   beyond. A tile is solved alone, from the Z-values of its boundary: how many
   words on from the boundary equal those one period later, and how many before
   it. A run's period is the only one of its octave that holds for two periods
   from a boundary within the run, so each tile gives one fragment at most.
   Tiles of all texts of a block are solved at once, in time and memory that
   grow with the text's length times its logarithm.
2. Fragments are shuffled by text and period, and those that meet are stitched
   into whole runs, so a run may be as long as its text.

Tiles stay in the task that reads the text: moving them would take more than
solving them. A null text counts as an empty one and has no runs. Texts that
share a doc_id are told apart by their content; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.llm.hashing import blocks

TIMES = 4
LEAST = 6
_CELLS = 1 << 20  # words compared at a time


def reach(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int, step: int = 1) -> np.ndarray:
    """How many words in a row are equal from places ``a`` and ``b`` on, ``limit`` at most; ``step`` -1 goes backwards."""
    out = np.full(len(a), limit)
    open_ = np.arange(len(a))
    done, width = 0, 4
    while len(open_) and done < limit:
        width = min(2 * width, limit - done, max(1, _CELLS // len(open_)))
        at = step * np.arange(done, done + width)
        differ = words[a[open_, None] + at] != words[b[open_, None] + at]
        stop = differ.any(axis=1)
        out[open_[stop]] = done + differ[stop].argmax(axis=1)
        open_ = open_[~stop]
        done += width
    return out


def primes_of(n: int) -> list[int]:
    """The distinct prime factors of a number."""
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def octave(words: np.ndarray, n: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments of runs with periods ``least`` to twice that: period, first word, and the last word that equals the one a period later, plus one.

    ``words`` holds ``n`` words and, beyond them, values that equal no other.
    """
    # Word P + r after a boundary lies in the next row of this layout, in column r.
    rows = words[: (n // least + 2) * least].reshape(-1, least)
    tile, period = np.nonzero(rows[1:] == rows[:-1, :1])
    period = period + least
    # A run's period holds for two periods from the boundary on, so also at these places.
    for ahead in {min(1 << k, 2 * least - 1) for k in range((2 * least).bit_length())}:
        same = words[tile * least + ahead] == words[tile * least + period + ahead]
        tile, period = tile[same], period[same]
    holding = np.zeros(len(rows), np.int8)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(tile):  # the smallest open period of every tile; two that hold mean that neither is a run's smallest one
        lead = np.concatenate([[True], tile[1:] != tile[:-1]])
        at, p = tile[lead], period[lead]
        right = reach(words, at * least, at * least + p, 5 * least)
        holds = right >= 2 * p
        holding[at[holds]] += 1
        found.append((at[holds], p[holds], right[holds]))
        further = ~lead & (holding[tile] < 2)
        tile, period = tile[further], period[further]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    tile, period, right = map(np.concatenate, zip(*found, strict=True))
    single = holding[tile] == 1
    for p in np.unique(period[single]):
        own = np.flatnonzero(single & (period == p))
        for part in {int(p) // factor for factor in primes_of(int(p))}:
            start = tile[own] * least
            single[own] &= reach(words, start, start + part, int(p)) < p
    tile, period, right = tile[single], period[single], right[single]
    start = tile * least
    return period, start - reach(words, start - 1, start + period - 1, least, -1), start + right


def fragments(column: pa.Array) -> Iterator[pa.RecordBatch]:
    """Fragments of the runs of every text, by the text's place in the column."""
    for block in blocks(column):
        counts = block.counts()
        longest, total = int(counts.max()), int(counts.sum())
        # Texts lie one after another, each followed by a value of its own.
        ends = np.cumsum(counts + 1)
        n = total + len(counts)
        words = np.arange(n + 2 * longest + 16, dtype=np.uint64)
        words[np.arange(total) + np.repeat(np.arange(len(counts)), counts)] = block.hashes
        least = 1
        while TIMES * least <= longest:
            period, first, last = octave(words, n, least)
            if len(period):
                text = np.searchsorted(ends, first, "right")
                begin = ends[text] - counts[text] - 1
                columns = (text + block.texts.start, period, first - begin, last - begin)
                yield pa.record_batch([pa.array(c, pa.int32()) for c in columns], ["text", "period", "first", "last"])
            least *= 2


def _found(docs: DataFrame) -> DataFrame:
    """Fragments of all texts, with the id and mark of each text."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in fragments(batch["text"]):
                own = batch.select(["doc_id", "mark"]).take(found["text"])
                yield pa.record_batch([*own.columns, *found.columns[1:]], ["doc_id", "mark", "period", "first", "last"])

    return docs.mapInArrow(solve, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, mark long, period int, first int, last int")


def _stitched(found: DataFrame) -> DataFrame:
    """Whole runs from fragments that meet."""
    text = ["doc_id", "mark", "period"]
    order = Window.partitionBy(*text).orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    numbered = found.withColumn("apart", apart).withColumn("run", F.sum(F.col("apart").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*text, "run").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    length = F.col("last") - F.col("start") + F.col("period")
    return runs.withColumn("length", length).where(length >= F.greatest(F.lit(LEAST), TIMES * F.col("period")))


def collapsed(text: Column, runs: Column) -> Column:
    """The text's words, joined by one blank, without those that a run repeats from its second period on."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, every: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), every.to_pylist(), strict=True):
            words = (value or "").encode().split()
            if own:
                gone = np.zeros(len(words) + 1, np.int64)
                for run in own:
                    gone[run["start"] + run["period"]] += 1
                    gone[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return kept(text, runs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs``: doc_id, ``runs`` as structs of start, period and length in that order, and ``collapsed``."""
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    run = F.struct(*[F.col(c).cast("long").alias(c) for c in ("start", "period", "length")])
    runs = _stitched(_found(marked)).groupBy(F.col("doc_id").alias("run_doc"), F.col("mark").alias("run_mark")).agg(F.sort_array(F.collect_list(run)).alias("runs"))
    own = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("mark") == F.col("run_mark"))
    joined = marked.join(runs, own, "left").withColumn("runs", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)))
    return joined.select("doc_id", "runs", collapsed(F.col("text"), F.col("runs")).alias("collapsed"))


def summary(found: DataFrame) -> DataFrame:
    """Per text: the number of runs, the longest one (of several the first, then that of the smallest period), and digests of runs and text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length DIV -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
