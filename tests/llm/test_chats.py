import random

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import chats

ROWS = """
    conv_id long, source string, prompt string, completion string, system string, instruction string, input string,
    output string, messages array<struct<role string, content string>>, conversations array<struct<from string, value string>>
"""
# Chat turns made up for the test.
SAID = ["hi", "", "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\s>", "日本\n<", "a<|im_sep|>b", "[[INST]]", "x" * 100_000]


def _rows(spark, rows):
    names = ["conv_id", "source", "prompt", "completion", "system", "instruction", "input", "output", "messages", "conversations"]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], ROWS)


def _turns(spark, row):
    got = chats.canonical_turns(_rows(spark, [row])).first()
    return got.layout, got.turns and [tuple(turn) for turn in got.turns]


@pytest.mark.parametrize("row, layout, turns", [
    ({"prompt": "a", "completion": "b"}, "prompt", [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "output": "b"}, "instruction", [("user", "a"), ("assistant", "b")]),
    ({"system": "s", "instruction": "a", "input": "i", "output": "b"}, "instruction",
     [("system", "s"), ("user", "a"), ("user", "i"), ("assistant", "b")]),
    ({"messages": [("user", "a"), (None, None)]}, "messages", [("user", "a"), ("", "")]),
    ({"messages": [(None, None)]}, "messages", [("", "")]),
    ({"messages": []}, "messages", []),
    ({"conversations": [("human", "a"), ("gpt", "b"), ("tool", "c")]}, "from-value", [("user", "a"), ("assistant", "b"), ("tool", "c")]),
    ({"prompt": "a"}, None, None),
    ({"prompt": "a", "completion": "b", "messages": [("user", "c")]}, None, None),
    ({}, None, None),
])
def test_filled_fields_select_the_mapping(spark, row, layout, turns):
    assert _turns(spark, row) == (layout, turns)


def test_turns_and_learned_texts_come_back(spark):
    rng = random.Random(2)
    said = SAID + ["".join(rng.choice(["<", "|", "im_end", ">", "\\", "[", "INST]", "/", "s>", " "]) for _ in range(12)) for _ in range(500)]
    talks = [[(role, text) for role, text in zip(["user", "assistant", "</s>\n", "assistant"], said[i : i + 4])] for i in range(0, len(said), 4)]
    table = _rows(spark, [{"conv_id": i, "source": "kept", "messages": talk} for i, talk in enumerate(talks)])
    got = chats.format_chats(table).withColumn("text", chats.formatted_text(F.col("segments")))
    got = got.select("*", chats.turns_of(F.col("text")).alias("turns"), chats.learned_texts(F.col("segments")).alias("learned")).collect()
    assert len(got) == len(talks)
    for r in got:
        talk = talks[r.conv_id]
        assert [tuple(turn) for turn in r.turns] == talk and r.source == "kept"
        assert r.learned == [text for role, text in talk if role == "assistant"]
        inside = r.text.replace(chats.START, "").replace(chats.SEPARATOR, "").replace(chats.END, "")
        assert not any(c in part["text"] for c in chats.CONTROL for part in r.segments if part["learned"])
        assert not any(c in inside for c in ("<s>", "</s>", "[INST]", "[/INST]"))
        assert r.text.count(chats.START) == len(talk)


def test_rows_of_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "user", "n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in chats.gathered(table).collect()}
    assert got == {1: [("user", "a"), ("user", "a"), ("assistant", "c")], 2: [(None, None)], None: [("user", "n")]}
    assert chats.format_chats(chats.gathered(table.where("false"))).count() == 0
