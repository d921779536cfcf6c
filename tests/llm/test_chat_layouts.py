"""Chat records with more fields than their layout needs, and records of unknown layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracksmith.llm import chat


def test_further_fields_do_not_hide_a_layout(spark):
    # Made-up chats.
    records = [
        (1, '{"id": 7, "messages": [{"role": "user", "content": "a", "name": "n"}, {"role": "assistant", "content": "b"}]}'),
        (2, '{"prompt": "a", "completion": "b", "source": "s"}'),
        (3, '{"instruction": "a", "input": "", "output": "b", "text": "a b"}'),
        (4, '{"prompt": "a", "prompt_id": "x", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}'),
        (5, '{"lines": ["a", "b"]}'), (6, '{"lines": ["c"]}'), (7, '{"other": 1}'), (8, None),
    ]
    rows = spark.createDataFrame(records, "conv_id int, body string").select("conv_id", F.lit(0).alias("turn"), F.try_parse_json("body").alias("record"))
    got = {r.conv_id: r for r in chat.formatted(rows).select("conv_id", "unknown", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    for i in range(1, 5):
        assert [tuple(t) for t in got[i].turns] == [("user", "a"), ("assistant", "b")] and not got[i].unknown
    prints = [[u.fingerprint for u in got[i].unknown] for i in range(5, 9)]
    assert prints[0] == prints[1] != prints[2] and all(len(p) == 1 for p in prints) and prints[3] == [None]
