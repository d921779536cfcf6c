"""Subword pieces against the reference implementation of the model's library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tracksmith.llm import pieces

PARTS = ["a", "b", " ", "  ", "▁", "the", "ing", "\n", "\t", "\r", "é", "😀", "ａ", "漢", "12", "==", "//", "\x00", "\xa0", " th", "er", "<s>", "ال"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_and_texts_equal_those_of_the_library(spark, model):
    draw = random.Random(6)
    texts = ["".join(draw.choices(PARTS[: draw.randint(1, len(PARTS))], k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["", " ", " " * 99, "a" * 5000, "=-" * 3000, "word " * 4000, None]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    coded = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("own"), pieces.round_trip(F.col("text"), model).alias("both"))
    got = coded.select("*", pieces.decode(F.col("own"), model).alias("back")).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.own == want
        assert bytes(r.both.ids) == b"".join(i.to_bytes(4, "little") for i in want)
        assert r.back == r.both.decoded == library.decode(want)


def test_any_ids_decode_as_in_the_library(model):
    draw = random.Random(7)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    for _ in range(2000):
        ids = [draw.choice((0, draw.randrange(3, 259), draw.randrange(259, 32000))) for _ in range(draw.randint(0, 9))]
        assert own.decode(ids) == library.decode(ids)
