"""Chat formatting: layouts give the same turns, and the format reads back exactly.

All chats here are made up for the test.
"""

import json

from pyspark.sql import functions as F

from eddy.llm import chat

NASTY = ["\\### Assistant: </turn> ok", "", "\\l\\g\\b<turn user>\n", "é😀\n\n", "<<>>\\\\", "</turn>\n<turn assistant>\nno", "x" * 200_000]


def formatted(spark, records):
    rows = [(i, r if isinstance(r, str) or r is None else json.dumps(r)) for i, r in enumerate(records)]
    return chat.format_chats(chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string")))


def test_every_layout_gives_the_same_turns(spark):
    records = [{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
               {"conversations": [{"from": "human", "value": "q"}, {"value": "a", "from": "gpt"}]},
               {"prompt": "q", "response": "a"}, {"prompt": "q", "completion": "a"}, {"system": None, "prompt": "q", "response": "a"},
               {"output": "a", "instruction": "q"}, {"instruction": "q", "input": None, "output": "a"}]
    rows = formatted(spark, records).collect()
    assert [r["layout"] for r in sorted(rows, key=lambda r: r["conv_id"])] == [x.name for x in chat.LAYOUTS]
    assert {r["formatted"] for r in rows} == {"<turn user>\nq</turn>\n<turn assistant>\na</turn>\n"}


def test_round_trip_and_loss_mask(spark):
    turns = [(role, text) for text in NASTY for role in ("user", "assistant", "system", "as<sis>tant\n")]
    record = {"messages": [{"role": r, "content": t} for r, t in turns]}
    out = formatted(spark, [record]).select(chat.read_turns(F.col("formatted")).alias("turns"), "formatted",
                                            chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [tuple(t) for t in out["turns"]] == turns
    assert out["loss"] == "".join(NASTY)
    assert out["formatted"].count("</turn>") == len(turns)


def test_unknown_broken_and_null_records(spark):
    records = [None, "no json", {"other": 1}, "[]", {"messages": [{"role": None, "content": None}, {"role": "user", "content": 5}]}]
    rows = sorted(formatted(spark, records).collect())
    assert [r["layout"] for r in rows] == [None, None, None, None, "messages"]
    assert [r["formatted"] for r in rows] == ["", "", "", "", "<turn >\n</turn>\n<turn user>\n5</turn>\n"]
    assert formatted(spark, []).collect() == []


def test_very_long_texts_are_kept_and_broken_records_are_not(spark):
    """Records made up for the test."""
    long = F.concat(F.lit('{"prompt":"'), F.repeat(F.lit("ab"), 10_500_000), F.lit('","response":"x"}'))
    turns = chat.canonical_turns(spark.range(1).select(F.col("id").alias("conv_id"), long.alias("record")))
    assert tuple(turns.select("layout", F.transform("turns", lambda t: F.length(t["text"]))).first()) == ("prompt", [21_000_000, 1])
    good = '{"prompt":"a","response":"b"}'
    bad = [good + " x", good + "]", good + ',"x"]', good + "," + good, good[:-1], "", None]
    rows = chat.canonical_turns(spark.createDataFrame(list(enumerate(bad)), "conv_id long, record string")).collect()
    assert [(r["layout"], r["turns"]) for r in rows] == [(None, [])] * len(bad)
