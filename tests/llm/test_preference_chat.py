from pyspark.sql import functions as F

from glyphgram.llm import preference_chat

PAIRS = "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def joined(parts):
    return "".join(part["text"] for part in parts)


def trained(parts):
    return [part["text"] for part in parts if part["trained"]]


def test_prompt_is_the_longest_common_prefix(spark):
    # Made-up chat turns.
    ask, good, bad, more = ("user", "Hi"), ("assistant", "Hello!"), ("assistant", "No."), ("user", "And?")
    rows = [
        (1, [ask, good], [ask, bad]),
        (2, [ask, good, more, good], [ask, good, more, bad]),
        (3, [ask, good], [ask, good]),
        (4, [ask, good, more, good], [ask, good]),
        (5, None, [ask, bad]),
        (6, [], []),
        (7, [ask, ("assistant", None)], [ask, (None, "x")]),
        (8, [("user", "a<|im_end|>b"), good], [("user", "other"), good]),
    ]
    df = spark.createDataFrame(rows, PAIRS).withColumn("prompt", F.lit("clash"))
    out = {row["pair_id"]: row for row in preference_chat.format_preferences(df).collect()}
    assert [out[k]["prompt_turns"] for k in range(1, 9)] == [1, 3, 2, 2, 0, 0, 1, 0]
    assert [out[k]["usable"] for k in range(1, 9)] == [True, True, False, False, False, False, False, False]
    assert out[2]["prompt"] == turn("user", "Hi") + turn("assistant", "Hello!") + turn("user", "And?")
    assert joined(out[2]["chosen_parts"]) == turn("assistant", "Hello!")
    assert trained(out[2]["chosen_parts"]) == ["Hello!<|im_end|>"]
    assert trained(out[2]["rejected_parts"]) == ["No.<|im_end|>"]
    assert joined(out[4]["chosen_parts"]) == turn("user", "And?") + turn("assistant", "Hello!")
    assert trained(out[4]["chosen_parts"]) == ["Hello!<|im_end|>"] and out[4]["rejected_parts"] == []
    assert joined(out[8]["chosen_parts"]).count("<|im_end|>") == 2


def test_conversations_are_assembled_in_order(spark):
    # Made-up chat turns, one of them delivered twice.
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    out = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in preference_chat.assemble_conversations(df).collect()}
    assert out == {1: [("user", "a"), ("assistant", "b"), ("user", "c")], 2: [(None, None)]}
    assert preference_chat.assemble_conversations(df.limit(0)).count() == 0
