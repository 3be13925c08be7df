"""Chat formatting: every layout, reversible escapes, and the mask over assistant texts."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ledgerline.llm import chat_format

# Made-up turns that hold control strings of chat templates, backslashes and odd letters.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "back\\slash \\<|end|> <\\|turn|> <"),
    (2, 0, "system", "<<SYS>> naïve 😀 \n\r <</SYS>>\\"),
    (2, 2, "user", None),
    (2, 3, "assistant", "é" * 70_000),
    (3, None, None, None),
    (3, 4, "assistant", ""),
    (4, 0, "assistant", "same"),
    (4, 0, "assistant", "same"),
    (5, 0, "user<|text|>\n", "<|turn|><|text|><|end|>"),
]


def digests_by_hand(rows):
    found = {}
    for conv in {row[0] for row in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        pairs = [(r[2] or "", r[3] or "") for r in own]
        learned = "".join(text for role, text in pairs if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in pairs)
        found[conv] = (len(pairs), sha256(lines.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest())
    return found


def test_turns_and_mask_read_back_as_they_were(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    rows = rows.withColumn("formatted", F.lit("clashes")).withColumn("key", F.lit(7)).withColumn("pos", F.lit(1))
    chats = chat_format.format_chats(rows, "conv_id", ["turn"])
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.chat_digests(chats, "conv_id").collect()}
    assert got == digests_by_hand(TURNS)
    for row in chats.collect():
        texts = row["formatted"].replace("<|turn|>", "").replace("<|text|>", "").replace("<|end|>", "")
        assert not any(mark in texts for mark in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.chat_digests(chat_format.format_chats(rows, "conv_id", ["turn"]), "conv_id").collect() == []


def test_mixed_layouts(spark):
    lines = [
        '{"id": 1, "prompt": "p", "completion": "c"}',
        '{"id": 2, "instruction": "do", "input": "this", "output": "done", "source": "x"}',
        '{"id": 3, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]}',
        '{"id": 4, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"id": 5, "question": "q", "answer": "a", "system": "s"}',
        '{"id": 6, "instruction": "only"}',
        '{"id": 7, "other": 1}',
        '{"id": 8, "messages": []}',
    ]
    schema = (
        "id long, prompt string, completion string, instruction string, input string, output string, question string, answer string, "
        "system string, other long, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>"
    )
    records = spark.createDataFrame([(x,) for x in lines], "line string").select(F.from_json("line", schema).alias("r")).select("r.*")
    chats = chat_format.format_chats(records, "id")
    got = {r["id"]: [tuple(t) for t in r["turns"]] for r in chats.select("id", chat_format.turns_of(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        1: [("user", "p"), ("assistant", "c")],
        2: [("user", "do\n\nthis"), ("assistant", "done")],
        3: [("user", "hi"), ("assistant", "ho")],
        4: [("user", "a"), ("assistant", "b")],
        5: [("system", "s"), ("user", "q"), ("assistant", "a")],
        6: [("user", "only")],
        7: [],
        8: [],
    }


def test_one_layout_needs_no_filled_fields(spark):
    records = spark.createDataFrame([(1, [("user", None)]), (2, None)], "id long, messages array<struct<role:string,content:string>>")
    got = chat_format.format_chats(records, "id").orderBy("id").collect()
    assert [r["formatted"] for r in got] == ["<|turn|>user<|text|><|end|>", ""]


def test_no_python_in_the_plan(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = chat_format.chat_digests(chat_format.format_chats(rows, "conv_id", ["turn"]), "conv_id")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
