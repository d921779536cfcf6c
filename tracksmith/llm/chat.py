"""Chats in one training format, whatever layout they come in.

A record's layout is known by a hash of its nested field paths, of which only
those count that some mapping reads. Each hash that occurs is looked up once: the
first entry of ``LAYOUTS`` whose paths are all there gives a declarative mapping
to canonical turns (role, text), and every record gets its mapping by its hash.
There are message lists, prompt and completion pairs, instruction records, and
rows that hold one turn each; further fields of a record, such as an id or a
source, do not matter. New layouts are added by the paths that they need and a
mapping. Records that fit none are reported with a hash of all their paths.

The template marks each turn as ``<|start|>role``, a line break, the text and
``<|end|>``. Control strings inside texts get a backslash after their first
character, and one more if they already have some, so the text can be read back
exactly. The loss mask covers the assistant's texts and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"
# What may follow the first character of a control string of this or another common template.
CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
TURNS = "array<struct<role: string, text: string>>"

_text = lambda record, path: F.try_variant_get(record, path, "string")


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


def _messages(record: Column, path: str, role: str, text: str) -> Column:
    items = F.try_variant_get(record, path, f"array<struct<{role}: string, {text}: string>>")
    return F.transform(items, lambda m: _turn(m[role], m[text]))


def _instruction(record: Column) -> Column:
    task, more = _text(record, "$.instruction"), _text(record, "$.input")
    return F.array(_turn("user", F.when(more != "", F.concat_ws("\n", task, more)).otherwise(task)), _turn("assistant", _text(record, "$.output")))


# Field paths that each known layout needs, and how its records become turns. Whole chats come before single turns.
LAYOUTS = (
    (("messages[].content", "messages[].role"), lambda r: _messages(r, "$.messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), lambda r: _messages(r, "$.conversations", "from", "value")),
    (("instruction", "output"), _instruction),
    (("completion", "prompt"), lambda r: F.array(_turn("user", _text(r, "$.prompt")), _turn("assistant", _text(r, "$.completion")))),
    (("prompt", "response"), lambda r: F.array(_turn("user", _text(r, "$.prompt")), _turn("assistant", _text(r, "$.response")))),
    (("role", "text"), lambda r: F.array(_turn(_text(r, "$.role"), _text(r, "$.text")))),
)
# Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The sorted paths of a variant record's fields, one level of lists of objects deep."""
    keys = lambda v: F.map_keys(F.try_variant_get(v, "$", "map<string, variant>"))

    def below(name: Column) -> Column:
        items = F.try_variant_get(F.get(F.map_values(F.map_filter(F.try_variant_get(record, "$", "map<string, variant>"), lambda k, _: k == name)), F.lit(0)), "$", "array<map<string, variant>>")
        inner = F.array_distinct(F.flatten(F.transform(items, F.map_keys)))
        return F.when(F.size(inner) > 0, F.transform(inner, lambda k: F.concat(name, F.lit("[]."), k))).otherwise(F.array(name))

    return F.array_sort(F.flatten(F.transform(keys(record), below)))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def mapped_paths(record: Column) -> Column:
    """Those of a record's field paths that some mapping reads."""
    return F.array_intersect(field_paths(record), F.array(*[F.lit(p) for p in sorted({p for needed, _ in LAYOUTS for p in needed})]))


def known_layouts(prints: DataFrame) -> DataFrame:
    """``print, layout`` for each hash in ``prints`` (print, paths) that has a mapping: its place in ``LAYOUTS``.

    There are at most as many hashes as sets of paths that mappings read, however many records there are.
    """
    fits = lambda needed: F.size(F.array_except(F.array(*map(F.lit, needed)), "paths")) == 0
    found = prints.groupBy("print").agg(F.first("paths").alias("paths"))
    return found.select("print", F.coalesce(*[F.when(fits(needed), i) for i, (needed, _) in enumerate(LAYOUTS)]).alias("layout")).where("layout IS NOT NULL")


def canonical_turns(record: Column, layout: Column) -> Column:
    """The turns of a variant record by the mapping at place ``layout``, or null without one.

    A null text becomes an empty one, and a turn without a role is the user's.
    """
    turns = F.coalesce(*[F.when(layout == i, mapping(record)) for i, (_, mapping) in enumerate(LAYOUTS)])
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = lambda t: F.coalesce(F.get(F.array(names[F.lower(t["role"])]), F.lit(0)), t["role"], F.lit("user"))
    return F.transform(turns, lambda t: _turn(role(t), F.coalesce(t["text"], F.lit(""))))


def escape(text: Column) -> Column:
    """``text`` with every control string made harmless; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{CONTROL})", "$1")


def segments(role: Column, text: Column) -> Column:
    """A turn as template pieces (text, loss); what is trained on is in pieces of its own."""
    piece = lambda t, loss: F.struct(t.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(START), escape(F.regexp_replace(role, r"\s+", " ")), F.lit("\n"))
    return F.array(piece(head, F.lit(False)), piece(escape(text), role == "assistant"), piece(F.lit(f"{END}\n"), F.lit(False)))


def formatted(rows: DataFrame, id_col: str = "conv_id", order_col: str = "turn", record_col: str = "record") -> DataFrame:
    """``id, segments, formatted, unknown`` for each chat; ``rows`` holds variant records in ``record_col``.

    Records with the same id make one chat, in the order of ``order_col``; equal
    places are put in order of their content, and a null place comes first.
    Records of unknown layout add no turn; ``unknown`` lists them as (place,
    fingerprint), with a null fingerprint for a null record. A chat is one string in the end, so its
    records meet in one row; they are formatted before that.
    """
    records = rows.select(F.col(id_col).alias("id"), F.col(order_col).alias("place"), F.col(record_col).alias("given"), mapped_paths(F.col(record_col)).alias("paths"))
    records = records.withColumn("print", fingerprint(F.col("paths")))
    layouts = known_layouts(records.select("print", "paths"))
    turns = records.join(F.broadcast(layouts), "print", "left").select(
        "id", "place", "given", F.posexplode_outer(canonical_turns(F.col("given"), F.col("layout"))).alias("at", "turn")
    )
    known = F.col("turn").isNotNull()
    layout = F.when(~known & F.col("given").isNotNull(), fingerprint(field_paths(F.col("given"))))
    pieces = turns.select("id", F.struct("place", "at", F.when(known, segments(F.col("turn.role"), F.col("turn.text"))).alias("pieces"), layout.alias("layout")).alias("t"))
    chats = pieces.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    unknown = F.transform(F.filter("turns", lambda t: t["pieces"].isNull()), lambda t: F.struct(t["place"].alias("place"), t["layout"].alias("fingerprint")))
    joined = chats.select("id", F.flatten(F.filter(F.transform("turns", lambda t: t["pieces"]), lambda p: p.isNotNull())).alias("segments"), unknown.alias("unknown"))
    return joined.select(F.col("id").alias(id_col), "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "unknown")


def read_back(text: Column) -> Column:
    """The turns of a formatted chat, with their original texts."""
    whole = rf"(?s)<\|start\|>([^\n]*)\n(.*?)<\|end\|>\n"
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(whole), F.lit(1)).alias("role"), F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("text"))
    return F.transform(pairs, lambda p: _turn(unescape(p["role"]), unescape(p["text"])))


def summary(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from formatted chats: turns, text under the loss mask, and digests of both."""
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = chats.select(id_col, "formatted", read_back(F.col("formatted")).alias("turns"), trained.alias("trained"))
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
