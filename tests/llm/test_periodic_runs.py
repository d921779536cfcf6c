"""Periodic runs against a search over all periods, on texts made up for the test."""

from __future__ import annotations

import random

from tracksmith.llm import repeats


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, period and length of every run, by trying each period at each place."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if size >= max(6, 4 * q) and not any(all(words[x] == words[x + d] for x in range(i, i + size - d)) for d in range(1, q)):
                found.append((i, q, size))
            i = j + 1
    return sorted(found)


def without_repetitions(words: list[str]) -> str:
    gone = {x for start, period, length in all_runs(words) for x in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def thue_morse(n: int) -> list[str]:
    """Words without any run, on which simple rolling hashes fail."""
    return ["ab"[bin(i).count("1") % 2] for i in range(n)]


def texts() -> list[list[str]]:
    draw = random.Random(4)
    out = [[], ["one"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 90, thue_morse(64) * 5 + thue_morse(7), thue_morse(700)]
    for _ in range(400):
        words: list[str] = []
        for _ in range(draw.randint(1, 5)):
            base = draw.choices("abcdefgh"[: draw.choice((2, 8))], k=draw.randint(1, 14))
            words += (base * 9)[: draw.randint(1, 9 * len(base))] + draw.choices("abcde", k=draw.randint(0, 5))
        out.append(words)
    long = [f"w{draw.random()}" for _ in range(900)]
    return [*out, long[:50] + long * 5]


def test_runs_and_collapsed_texts_match_a_search_over_all_periods(spark):
    words = texts()
    rows = [(i, " \n".join(w), 1, "x") for i, w in enumerate(words)] + [(None, None, 1, None), (0, "a a a a a a a", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int, runs string").repartition(3)
    got = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in repeats.periodic_runs(docs).collect()}
    want = {(i, without_repetitions(w)): all_runs(w) for i, w in enumerate(words)}
    assert got == want | {(None, ""): [], (0, "a"): [(0, 1, 7)]}


def test_summary_takes_the_longest_run_and_the_first_of_several(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b b b b b b"), (2, "none")], "doc_id int, text string")
    one, none = repeats.summary(repeats.periodic_runs(docs)).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 1, 6, 1, 6000)
    assert none[:6] == (2, 0, None, None, None, None)
    assert repeats.summary(repeats.periodic_runs(docs.limit(0))).count() == 0
