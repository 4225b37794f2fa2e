from strata.llm.chat import chat_texts

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, content string"


def chats(spark, conversations):
    """Chat turns made up for the test."""
    rows = [(c, n, role, text, "x", "y") for c, turns in conversations for n, (role, text) in turns]
    return {r["conv_id"]: (r["n_turns"], r["text"]) for r in chat_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_conversations_that_begin_longer_ones_are_left_out(spark):
    turns = [(0, ("user", "hello")), (1, ("assistant", "hi")), (2, ("user", "more")), (3, ("assistant", "yes"))]
    odd = [(0, ("user", None)), (None, (None, "late")), (0, ("user", None))]
    found = chats(spark, [
        (5, turns[:2]), (6, turns[:3]), (7, turns), (9, turns), (8, [turns[0], (1, ("assistant", "other"))]),
        (10, [(0, ("assistant", "hello"))]), (11, odd), (None, turns), (12, turns[1:2]), (13, [(7, t) for _, t in turns[:1]]),
    ])
    assert set(found) == {7, 8, 10, 11, 12}
    assert found[8] == (2, "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n")
    assert found[11] == (2, "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nlate<|im_end|>\n")


def test_missing_and_empty_texts_differ(spark):
    found = chats(spark, [(1, [(0, ("user", ""))]), (2, [(0, ("user", None)), (1, ("user", "b"))])])
    assert set(found) == {1, 2}
