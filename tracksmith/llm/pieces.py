"""Subword pieces: encoding texts with a SentencePiece BPE model, and decoding them again.

Merging pairs by score gives every prefix of a text its own last piece, and two
pieces can stand side by side only if merging their joined text gives these two
again. So no merge queue is needed:

1. An automaton over all pieces of several characters lists those that end at each place of the text.
2. At each place, the one that may follow the last piece of the prefix before it
   is stored as the last piece of the prefix that ends here.
3. From the end of the text, the stored pieces are read backwards.

The time grows with the length of the text, however long its words are. Where no
piece spans the start of a word, words are solved one by one and remembered.

A null text counts as an empty one. A character that the model lacks becomes its
UTF-8 bytes. Encoding adds the model's ids for begin and end.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank in pieces
UNKNOWN = " ⁇ "
REMEMBERED = 1 << 18  # words, and pairs of pieces, that a worker keeps in each of two generations


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


class Remembered(dict):
    """Answers of a function. When they become many, those that are not asked for again are forgotten."""

    def __init__(self, answer: Callable) -> None:
        self.answer = answer
        self.earlier: dict = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        value = self.earlier.get(key)
        if value is None:
            value = self.answer(key)
        self[key] = value
        return value


class Pieces:
    """The pieces of a model, by text and by id."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = {int(text[1:-1], 16): i for i, text in enumerate(self.text) if self.model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        apart = set(self.bytes.values()) | {i for i in range(len(self.text)) if self.model.is_control(i) or self.model.is_unknown(i)}
        self.ids = {text: i for i, text in enumerate(self.text) if i not in apart}
        self.scores = {text: self.model.get_score(i) for text, i in self.ids.items()}
        self.surface = [self._surface(i) for i in range(len(self.text))]
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            if len(text) > 1:
                self.automaton.add_word(text, (text, len(text) - 1))
        self.automaton.make_automaton()
        self.words = self._words()
        self.fits = Remembered(lambda pair: self.merged("".join(pair)) == [p for p in pair if p])
        self.packed = Remembered(lambda word: np.array(self.solve(word), "<u4").tobytes())

    def _surface(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.text[i][1:-1], 16)])
        if self.model.is_control(i):
            return b""
        return (UNKNOWN if self.model.is_unknown(i) else self.text[i].replace(SPACE, " ")).encode()

    def _words(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: before words, and around line ends and tabs."""
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.ids):
            return re.compile(r"(?s).+")
        within = {c for text in self.ids if len(text) > 1 for c in text}
        alone = "".join(c for c in "\t\n\r" if c not in within)
        return re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the pair of the best score, the leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = ["".join(parts[at : at + 2])]

    def solve(self, word: str) -> list[int]:
        """The ids of a text, from the last piece of each of its prefixes."""
        last = ["", *word]  # by the prefix's length; its last character, where no longer piece fits
        fits, stored = self.fits, -1
        for at, (piece, before) in self.automaton.iter(word):
            if at != stored and fits[last[at - before], piece]:
                last[at + 1] = piece
                stored = at
        ids: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids of a text between those for begin and end, as little-endian unsigned 32-bit integers."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return begin + b"".join(map(self.packed.__getitem__, self.words.findall(self.model.normalize(text)))) + end

    def decode(self, ids: list[int]) -> str:
        """The text of ids; each byte that belongs to no character becomes a replacement character."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each-byte")
        first = next((i for i in ids if not self.model.is_control(i)), None)
        return text[1:] if first is not None and self.text[first].startswith(SPACE) else text


@functools.lru_cache(2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode(text: Column, model: bytes) -> Column:
    """The ids of a text column as an array, those for begin and end included."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        packed = [pieces(model).encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; a null array gives null."""

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return pa.array([None if a is None else pieces(model).decode(a) for a in arrays.to_pylist()], pa.string())

    return text(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """``ids``, as little-endian unsigned 32-bit integers in a row, and ``decoded``, the text that they give, in one pass."""

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = [pieces(model).encode(t or "") for t in texts.to_pylist()]
        decoded = [pieces(model).decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text that they decode to.

    ``model`` is the path of the model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", round_trip(F.col("text"), content).alias("coded")).select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
