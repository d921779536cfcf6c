"""Secrets in texts, by patterns and by reading assignments.

Fixed patterns find assigned passwords and tokens, access keys and long hex
strings. Beside them, source code and configuration are read as assignments: a
small lexer yields pairs of a name and a literal (``name = "x"``, ``name: x``,
``{"name": "x"}``, ``<name>x</name>``), constants are followed from one name to
the next (``a = "x"`` and later ``password = a``), and each literal is scored by
how sensitive the names are that it reaches. Private key blocks count under any
name, and phrases under names of passwords.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Possessive parts read names and literals of any length in one pass.
# name = "text", name := 'text', "name": "text", name: text, name=other and <name>text</name>
PAIR = re.compile(
    r"""(?:(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]{0,2}[ \t]*+(?::=|=>|[:=](?![:=]))[ \t]*+"""
    r"""|<(?P<tag>[A-Za-z_][\w.-]*+)>)"""
    r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s"'<>,;(){}\[\]]++))""",
    re.ASCII,
)
IDENTIFIER = re.compile(r"[A-Za-z_]\w*+", re.ASCII)
# A line that gives a name several plain words without quotes.
PHRASE = re.compile(
    r"^[ \t]*+(?:export[ \t]++|-[ \t]++)?(?P<name>[A-Za-z_][\w.-]*+)[ \t]*+[:=][ \t]*+(?P<phrase>[\w'-]++(?:[ \t]++[\w'-]++){2,}+)[ \t\r]*+$", re.MULTILINE
)
KEY_START = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
KEY_BLOCK = re.compile(KEY_START.pattern + r"(?:[^-]|-(?!----))*+-----END [^-\n]*+-----")
PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
PLACEHOLDER = re.compile(r"^(?:x+|\*+|\.+|<.*>|\$\{?.*|%.*%|changeme|example|your.*|none|null|true|false|undefined)$", re.IGNORECASE)

# How much each part of a name tells that the value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.8, "credentials": 0.8,
    "token": 0.8, "apikey": 0.9, "bearer": 0.7, "auth": 0.5, "private": 0.4, "access": 0.3, "signing": 0.3,
    "encryption": 0.3, "client": 0.1, "api": 0.4, "key": 0.4,
}
THRESHOLD = 1.2
PASSWORDS = {"password", "passwd", "passphrase", "pwd"}


class Span(NamedTuple):
    """A finding, in code points, end exclusive."""

    start: int
    kind: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns; a match that is too short is dropped and not tried again."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def name_score(name: str) -> float:
    """The sensitivity of a name, from its parts: ``dbPassword`` reads as db and password."""
    return min(1.0, sum(SENSITIVE.get(p.lower(), 0) for p in set(PARTS.findall(name))))


def names_password(name: str) -> bool:
    return any(p.lower() in PASSWORDS for p in PARTS.findall(name))


def literal_score(value: str) -> float:
    """How much a literal looks like a made secret rather than a word: length, mixture and entropy.

    Among several words, as in ``Bearer 4f9...``, the one that looks most like a secret counts, if it is long and has digits.
    """
    if len(value) < 8 or PLACEHOLDER.match(value):
        return 0.0
    if " " in value:
        return max((literal_score(w) for w in value.split() if len(w) >= 16 and any(map(str.isdigit, w))), default=0.0)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = sum(any(t(c) for c in value) for t in (str.islower, str.isupper, str.isdigit)) + any(not c.isalnum() for c in value)
    return min(1.0, entropy / 5 + 0.15 * (mixed - 1))


def is_secret(value: str, names: set[str]) -> bool:
    """Whether a literal is secret, by its own look and the names that it reaches."""
    if KEY_START.search(value):
        return True
    if " " in value.strip() and len(value) >= 8 and not PLACEHOLDER.match(value) and any(map(names_password, names)):
        return True
    look, name = literal_score(value), max(map(name_score, names))
    return look > 0 and name >= 0.6 and name + look >= THRESHOLD


def literal_spans(text: str) -> list[Span]:
    """Literals whose own look and the names that they reach say that they are secret."""
    names: dict[str, set[str]] = {}  # each constant's own name and those that it was passed on to
    literals: list[tuple[str, str, int, int]] = []
    origin: dict[str, str] = {}
    for m in PAIR.finditer(text):
        name = m["name"] or m["tag"]
        kind = m.lastgroup
        value = m[kind]
        if kind == "bare" and IDENTIFIER.fullmatch(value) and value in origin:
            origin[name] = origin[value]
            names[origin[value]].add(name)
            continue
        key = f"{name}@{m.start()}"
        names[key], origin[name] = {name}, key
        literals.append((key, value, m.start(kind), m.end(kind)))
    found = [Span(start, 3, end) for key, value, start, end in literals if is_secret(value, names[key])]
    found += [Span(m.start("phrase"), 3, m.end("phrase")) for m in PHRASE.finditer(text) if is_secret(m["phrase"], {m["name"]})]
    found += [Span(m.start(), 3, m.end()) for m in KEY_BLOCK.finditer(text)]
    whole: list[Span] = []
    for s in sorted(found, key=lambda s: (s.start, -s.end)):
        if not whole or s.end > whole[-1].end:
            whole.append(s)
    return whole


def find(text: str) -> tuple[list[Span], list[Span]]:
    """Base findings, and all findings; a literal inside a base finding adds nothing and is left out."""
    base = base_spans(text)
    more: list[Span] = []
    if any(sign in text for sign in ("=", ":", "</", "-----BEGIN ")):
        at = reach = 0  # how many base findings begin by now, and how far they go
        for s in literal_spans(text):
            while at < len(base) and base[at].start <= s.start:
                reach = max(reach, base[at].end)
                at += 1
            if s.end > reach:
                more.append(s)
    return base, sorted(base + more)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def secrets(text: Column) -> Column:
    """Findings of a text column: base and all spans as ``kind:start:end``, comma-joined, with counts.

    A null text counts as an empty one.
    """

    @F.arrow_udf("n_assign long, n_access long, n_hex long, n_literal long, base string, spans string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            base, every = find(value.as_py() or "")
            count = Counter(s.kind for s in every)
            rows.append((*(count[k] for k in range(4)), written(base), written(every)))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        names = ["n_assign", "n_access", "n_hex", "n_literal", "base", "spans"]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(columns)], names)

    return scan(text)


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every finding replaced by ``mark``; findings that overlap become one."""
    out, at = [], 0
    for s in find(text)[1]:
        if s.start >= at:
            out += [text[at : s.start], mark]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, with a digest of the base findings."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", secrets(F.col("text")).alias("s")).select(
        "doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2("s.base", 256).alias("base_sha256"), "s.spans", "s.n_literal"
    )
