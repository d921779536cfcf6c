"""Personal data in texts: fixed patterns, and terms that give a person away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them may not be enough: a rare word that stands beside the same address
in text after text reveals it too. The corpus tells how much. With N documents,
n(e) that hold the entity e, n(t) that hold the term t and n(e, t) that hold t
close to e, the term's disclosure is

    log(N * n(e, t) / (n(e) * n(t))) / log(N / n(e))

the pointwise mutual information against all the information that e carries: 0
for a term that tells nothing, 1 for one that is only ever seen with e. Terms
above one threshold are generalised, above a second one removed, and that at all
of their places in all texts: a term gives the person away also where the entity
is not named. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.scratch import Scratch

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Kind: (a character that every match has, the pattern). Possessive parts match the
# same texts as greedy ones here, without a stack that grows with the match, and an
# e-mail address or IP address is tried only where a run of its characters begins.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = (*PATTERNS, "term")

WINDOW = 100  # characters on each side of an entity in which a term counts as close
LEAST_TEXTS = 3  # different texts that must show a term close to an entity
GENERALISE, REMOVE = 0.6, 0.9
# Terms up to this number are sent to every task that counts or marks them; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
# A word of letters between white space, with at most one punctuation mark after it.
_BEFORE_TERM, _AFTER_TERM = r"(?<!\S)", r"(?=[.,;:!?]?(?:\s|$))"
TERM = rf"{_BEFORE_TERM}\p{{L}}{{3,}}+{_AFTER_TERM}"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    twice = lambda d: 2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)
    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(twice(d)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _matches(texts: DataFrame) -> DataFrame:
    """Pattern matches in ``texts`` (id, row, mark, text), and one row without a kind for a text without any.

    ``gap`` and ``length`` are the widths of the text since the match before it
    and of the match; ``value`` and the text around it are set if it passes its check.
    """
    def kind(i: int, sign: str, pattern: str) -> Column:
        held = F.col("text").contains(sign) if sign else F.col("text").rlike("[0-9][ -]?[0-9]")
        part = lambda n: F.when(held, F.regexp_extract_all("text", F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(n)))
        return F.struct(F.lit(i).alias("kind"), part(1).alias("gaps"), part(2).alias("values"))

    found = F.filter(F.array(*[kind(i, *p) for i, p in enumerate(PATTERNS.values())]), lambda k: F.size(k["values"]) > 0)
    # Each explode keeps the regular expressions below it from being run once per match.
    by_kind = texts.select("id", "row", "mark", "text", F.inline_outer(found))
    width = F.char_length(F.array_join("gaps", "")) + F.char_length(F.array_join("values", ""))
    tailed = by_kind.withColumn("tail", F.when(F.col("kind").isNotNull(), F.col("text").substr(width + 1, F.lit(WINDOW))))
    # One small struct per match, so that no row carries all gaps of its text.
    around = F.transform("values", lambda match, i: F.struct(
        match.alias("match"), F.char_length(F.get("gaps", i)).alias("gap"), F.right(F.get("gaps", i), F.lit(WINDOW)).alias("before"),
        F.left(F.coalesce(F.get("gaps", i + 1), "tail"), F.lit(WINDOW)).alias("after"),
    ))
    each = tailed.select("id", "row", "mark", "kind", F.posexplode_outer(around).alias("at", "one")).select("id", "row", "mark", "kind", "at", "one.*")
    valid = F.element_at(F.array(*[F.struct(_valid(k, F.col("match")).alias("ok")) for k in PATTERNS]), F.col("kind") + 1)["ok"]
    return each.select(
        "id", "row", "mark", "kind", "at", "gap", F.char_length("match").alias("length"), F.when(valid, F.col("match")).alias("value"), "before", "after"
    )


def _mentions(matches: DataFrame) -> DataFrame:
    """The valid matches with their bounds: row, mark, kind, start, end, value, before, after."""
    earlier = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("gap") + F.col("length")).over(earlier), F.lit(0)) + F.col("gap")
    return matches.where("kind IS NOT NULL").withColumn("start", start.cast("int")).where("value IS NOT NULL").select(
        "row", "mark", "kind", "start", (F.col("start") + F.col("length")).alias("end"), "value", "before", "after"
    )


def _close_terms(mentions: DataFrame) -> DataFrame:
    """The terms on both sides of each mention: row, mark, kind, value, term."""
    sides = F.array(
        F.struct(F.col("before").alias("side"), F.lit(True).alias("left")), F.struct(F.col("after").alias("side"), F.lit(False).alias("left"))
    )
    part = lambda i: F.regexp_extract_all("side", F.lit(rf"(?s)\G(.*?)({TERM})"), F.lit(i))
    sided = mentions.select("row", "mark", "kind", "value", F.inline(sides))
    found = F.array(F.struct(part(1).alias("gaps"), part(2).alias("terms")))
    size = lambda a, i: F.aggregate(F.slice(a, F.lit(1), i), F.lit(0), lambda n, x: n + F.char_length(x))
    split = sided.select("row", "mark", "kind", "value", "side", "left", F.inline(found))
    each = split.select("row", "mark", "kind", "value", "side", "left", "gaps", "terms", F.posexplode("terms").alias("i", "term"))
    at = size("gaps", F.col("i") + 1) + size("terms", F.col("i"))
    # A side of full length may begin or end inside a word.
    cut = (F.char_length("side") == WINDOW) & F.when(F.col("left"), F.col("at") == 0).otherwise(F.col("at") + F.char_length("term") == WINDOW)
    return each.withColumn("at", at).where(~cut).select("row", "mark", "kind", "value", F.lower("term").alias("term"))


def _disclosing(scratch: Scratch, docs: DataFrame, mentions: DataFrame, close: DataFrame) -> DataFrame:
    """``kind, value, term, disclosure`` of the terms that tell more of an entity than ``GENERALISE``."""
    seen = (
        close.groupBy("kind", "value", "term", "mark").agg(F.countDistinct("row").alias("rows"))
        .groupBy("kind", "value", "term").agg(F.count(F.lit(1)).alias("texts"), F.sum("rows").alias("n_both")).where(f"texts >= {LEAST_TEXTS}")
    )
    pairs = scratch.keep(seen, "pairs")
    # Each term once per text. Texts are counted before the shuffle, and one row per term meets the pairs.
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    n_term = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    n_entity = mentions.groupBy("kind", "value").agg(F.countDistinct("row").alias("n_entity"))
    n = F.lit(float(docs.count()))
    share = F.log(n * F.col("n_both") / (F.col("n_entity") * F.col("n_term"))) / F.log(n / F.col("n_entity"))
    return (
        pairs.join(n_entity, ["kind", "value"]).join(n_term, "term").where(n > F.col("n_entity"))
        .select("kind", "value", "term", share.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)
    )


def _holder() -> Column:
    """Stands for a row's id and text; rows that share both have the same spans."""
    return F.xxhash64("id", "mark").alias("holder")


def _places(rows: DataFrame, telling: DataFrame) -> DataFrame:
    """``holder, terms`` of the texts that hold terms of ``telling`` (term, disclosure), with the spans of all their places."""
    texts = rows.select(_holder(), "text")
    # Each spelling once per text; only texts with a telling term are searched for its places.
    word = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("word")
    told = lambda words, terms: words.join(terms, F.lower("word") == terms["term"])
    if telling.count() <= BROADCAST_TERMS:
        held = told(texts.select("holder", "text", word), F.broadcast(telling))
    else:
        held = texts.join(told(texts.select("holder", word), telling).select("holder", "word", "disclosure").distinct(), "holder")
    between = F.split("text", F.concat(F.lit(_BEFORE_TERM), "word", F.lit(_AFTER_TERM)), -1)
    length = F.char_length("word")

    def step(done: Column, piece: Column) -> Column:
        start = done["next"] + F.char_length(piece)
        return F.struct((start + length).alias("next"), F.array_append(done["starts"], start).alias("starts"))

    # The last piece is followed by the end of the text.
    none = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(between, none, step, lambda done: F.slice(done["starts"], F.lit(1), F.size(done["starts"]) - 1))
    span = lambda at: F.struct(at.alias("start"), F.lit(len(PATTERNS)).alias("kind"), (at + length).alias("end"), F.col("disclosure").alias("disclosure"))
    return held.select("holder", F.transform(starts, span).alias("terms")).groupBy("holder").agg(F.flatten(F.collect_set("terms")).alias("terms"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` for every row: an array of (start, kind, end, disclosure), in order.

    Bounds are code points, ends exclusive, and ``kind`` is a place in ``KINDS``.
    Matches of one pattern do not overlap and are taken from the left; one that
    fails its check is dropped and not tried again. ``disclosure`` is set for
    terms, which are marked wherever they stand. Null texts count as empty, and repeated rows get repeated results.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.select("id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("mark"), "text")
    found = scratch.keep(_matches(rows), "matches")
    mentions = scratch.keep(_mentions(found), "mentions")
    telling = _disclosing(scratch, texts, mentions, _close_terms(mentions)).groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    terms = _places(rows, scratch.keep(telling, "telling"))
    spans = mentions.select("row", F.struct("start", "kind", "end", F.lit(None).cast("double").alias("disclosure")).alias("span"))
    by_row = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))
    every = found.groupBy("row").agg(F.first("id").alias("id"), F.first("mark").alias("mark")).join(by_row, "row", "left")
    both = every.select("id", "spans", _holder()).join(terms, "holder", "left")
    return both.select(F.col("id").alias(id_col), F.array_sort(F.concat(F.coalesce("spans", F.array()), F.coalesce("terms", F.array()))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with its personal data named by kind, generalised terms as [TERM], and telling terms removed."""
    mark = lambda s: F.when(s["disclosure"] >= REMOVE, "").otherwise(F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit("]")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]  # a span that begins inside an earlier one adds nothing of its own
        more = F.concat(text.substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), mark(s))
        return F.struct(F.concat(done["out"], F.when(fresh, more).otherwise("")).alias("out"), F.greatest(done["at"], s["end"].cast("long")).alias("at"))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.char_length(text))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the pattern matches, and all spans."""
    found = personal_spans(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)), F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), count(len(PATTERNS)).alias("n_term"),
    )
