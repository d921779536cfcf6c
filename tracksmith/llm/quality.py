"""Quality rules that clean line by line before they judge a document.

Every line is tested: markup-like symbols, shouting, navigation (items set apart
by bars, or one a line), notices on licences, copyright and cookies, missing
sentence structure or sentence ends, one word said over and over, and lines
already seen in the text. Lines that fail are taken out. Sentence ends are only
asked for in texts that have them at most of their line ends: verse, code and
text with fixed line lengths do not. A
document is kept when it is long enough, does not repeat itself, and keeps most
of its text after cleaning.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.hashing import Words, blocks, mix, runs

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document is dropped when cleaning removes more than this share of its text.
MAX_LOST_SHARE = 0.3

SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = re.compile(r"[ \t-\r]+")
BARS = re.compile(r"(?:^|\s)[|>»·•](?:\s|$)")
# Two or more items without spaces around their bars.
TIGHT_BARS = re.compile(r"[|»·•](?<=[^\s|>»·•].)(?=[^\s|>»·•])")
SENTENCE_END = re.compile(r"""[.!?:;…。！？：；।؟۔။]["'”’»«)\]}*_]*\s*$""")
# Phrases of notices that stand on many pages and say nothing of their subject.
NOTICE = re.compile(
    r"all rights reserved|(?:©|\(c\)|copyright)\s*(?:©|\(c\))?\s*(?:19|20)\d\d|\b(?:licen[sc]ed|released|distributed) under (?:the|a)\b.*\blicen[sc]e"
    r"|\b(?:uses?|accept|reject|allow|of) (?:all |our )?cookies\b|\bcookie (?:policy|settings|preferences)\b|\bprivacy policy\b"
    r"|\bterms of (?:use|service)\b|\b(?:our|these|accept|agree to) (?:the )?terms and conditions\b|\bterms and conditions(?: (?:apply|of (?:use|service|sale))\b|\W*$)"
    r"|tous droits réservés|\butilise(?:nt|z)? des cookies\b|politique de confidentialité|mentions légales"
    r"|todos los derechos reservados|\b(?:utiliza|usa)(?:mos)? cookies\b|política de (?:privacidad|cookies)"
    r"|alle rechte vorbehalten|\bverwende[nt] cookies\b|datenschutzerklärung",
    re.IGNORECASE,
)
# Every notice holds one of these; looking for them first is faster.
NOTICE_SIGNS = (
    "reserved", "copyright", "©", "(c)", "licen", "cookie", "privacy", "terms", "réservés", "confidentialité", "légales", "reservados",
    "privacidad", "vorbehalten", "datenschutz",
)
NOTICE_WORDS = 40  # a longer line needs one phrase for each so many words, so a paragraph that mentions one stays
MENU_LINES = 6  # short lines without a sentence end, one after the other, that make a menu

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_share double, cleaned string"
)


def line_fault(line: str, seen: bool) -> str | None:
    """Why a line is taken out, or None for a line that stays. ``seen``: an equal line came before."""
    words = [w for w in SPACES.split(line) if w]
    if not words:
        return None
    if seen:
        return "repeated"
    low = line.lower()
    if any(sign in low for sign in NOTICE_SIGNS) and (notices := len(NOTICE.findall(line))) and notices * NOTICE_WORDS >= len(words):
        return "notice"
    if (bars := len(TIGHT_BARS.findall(line))) >= 2 and bars * 6 >= len(words):
        return "navigation"
    if len(words) < 4:
        return None
    if len(BARS.findall(line)) * 6 >= len(words):
        return "navigation"
    if len(SYMBOLS.findall(line)) * 3 >= len(words):
        return "symbols"
    if len(words) >= 8:
        letters = sum(c.isalpha() for c in line)
        few = sum(map(len, words))
        # Scripts such as Burmese write vowels as marks on letters.
        if letters * 2 < few and 2 * (letters + sum(unicodedata.category(c)[0] == "M" for c in line)) < few:
            return "no words"
        if sum(c.isupper() for c in line) * 2 > letters:
            return "shouting"
        if len(set(words)) * 4 < len(words) and sum(a == b for a, b in zip(words, words[1:], strict=False)) * 2 > len(words):
            return "stuck"
    return None


def unended(lines: list[str]) -> dict[int, str]:
    """Faults of lines that lack a sentence end: those of menus, and longer ones in a text whose lines mostly end with one."""
    faults: dict[int, str] = {}
    menu: list[int] = []
    full, broken = 0, []
    for i, line in enumerate([*lines, "."]):
        if not (n := len(line.split(None, 4))):
            continue
        ended = SENTENCE_END.search(line.rstrip()[-40:]) is not None
        if n < 4 and not ended:
            menu.append(i)
            continue
        if len(menu) >= MENU_LINES:
            faults |= dict.fromkeys(menu, "navigation")
        menu = []
        if n >= 4:
            full += ended
            broken += [] if ended else [i]
    return faults | dict.fromkeys(broken, "no sentence end") if full > len(broken) else faults


def clean(text: str) -> tuple[str, int, int]:
    """The text without failing lines, the characters they held, and the number of repeated lines."""
    stay, lost, repeated, before = [], 0, 0, set()
    lines = text.split("\n")
    open_ended = unended(lines)
    for i, line in enumerate(lines):
        fault = line_fault(line, line in before) or open_ended.get(i)
        before.add(line)
        repeated += fault == "repeated"
        if fault:
            lost += len(line)
        else:
            stay.append(line)
    return "\n".join(stay), lost, repeated


def repeated_words(words: Words, k: int = 3) -> np.ndarray:
    """For each text, its words that lie in a run of ``k`` words found more than once in that text."""
    value, first = runs(words, k)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    value = mix(value ^ mix(text.astype(np.uint64)))
    order = np.argsort(value)
    equal = value[order][1:] == value[order][:-1]
    again = np.zeros(len(value), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    start = np.flatnonzero(again) - first[text[again]] + words.first[text[again]]
    inside = np.zeros(len(words.hashes) + 1, np.int64)
    for d in range(k):
        inside[start + d] = 1
    total = np.concatenate([[0], np.cumsum(inside)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _judge(column: pa.Array) -> Iterator[pa.StructArray]:
    fields = [pa.field("n_words", pa.int64()), pa.field("word_chars", pa.int64()), pa.field("n_symbols", pa.int64()),
              pa.field("n_dup_lines", pa.int64()), pa.field("n_repeat_words", pa.int64()), pa.field("base_failed", pa.bool_()),
              pa.field("kept", pa.bool_()), pa.field("lost_share", pa.float64()), pa.field("cleaned", pa.string())]
    for words in blocks(column):
        texts = [t or "" for t in column[words.texts].to_pylist()]
        n, repeat = words.counts(), repeated_words(words)
        # Characters of UTF-8 begin at every byte but 0x80 to 0xBF.
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        by_word = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])
        cleaned, lost, repeated = zip(*map(clean, texts), strict=True)
        failed = (n < MIN_WORDS) | (100 * repeat > MAX_REPEATED_PERCENT * n)
        share = np.array(lost) / np.maximum([len(t) for t in texts], 1)
        yield pa.StructArray.from_arrays(
            [pa.array(n), pa.array(by_word[words.first[1:]] - by_word[words.first[:-1]]),
             pa.array([len(SYMBOLS.findall(t)) for t in texts], pa.int64()), pa.array(repeated, pa.int64()), pa.array(repeat),
             pa.array(failed), pa.array(~failed & (share <= MAX_LOST_SHARE)), pa.array(share), pa.array(cleaned, pa.string())],
            fields=fields)


def quality(text: Column) -> Column:
    """Counts, verdict and cleaned text of a text column, as one struct (see ``RESULT``).

    A null text counts as an empty one: no words, not kept, nothing lost.
    """

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = list(_judge(texts))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return judge(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-first quality verdicts of all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed", "q.kept",
        "q.lost_share",
    )
