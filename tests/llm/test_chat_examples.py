import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursepulse.llm.chat_examples import conversation_digests, read_reply, read_turns, reply_examples

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# Made-up turns, among them ones that imitate control marks, escaped ones, and roles with marks in them.
ODD = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|user|>a\\b", "", None, "a|>b<", "$1 \\", "é \n😀" * 2000, "<|assistant|>x<|end|>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_is_the_only_trained_text_of_its_example(spark):
    rows = [(1, 2, "user", "c", None), (1, 0, "user", "a", None), (1, 1, "assistant", "b<|end|>", None), (1, 3, "assistant", "d", None), (2, 0, "user", "e", None)]
    examples = reply_examples(spark.createDataFrame(rows, SCHEMA))
    found = examples.select("conv_id", "example", read_reply(examples).alias("reply"), read_turns(F.col("formatted")).alias("turns"), "whole").orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.reply, [t.text for t in r.turns], r.whole) for r in found] == [
        (1, 1, "b<|end|>", ["a", "b<|end|>"], False), (1, 2, "d", ["a", "b<|end|>", "c", "d"], True), (2, 1, "", ["e"], True),
    ]


def check(spark, talks):
    """Compare the digests with plain Python for lists of (role, text)."""
    rows = [(c, t, role, text, "other column") for c, turns in enumerate(talks) for t, (role, text) in enumerate(turns)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for c, turns in enumerate(talks):
        replies = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[c].n_turns == len(turns)
        assert found[c].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(replies), sha(replies))


def test_digests_of_odd_turns(spark):
    roles = ["user", "assistant", None, "a|>b", "x<|end", "<", "|", "|\\>"]
    check(spark, [[(r, t), ("assistant", t), ("user", t)] for r in roles for t in ODD] + [[("assistant", "x")] * 150])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), st.text("<|>\\/s[]INTend", max_size=12)), min_size=1, max_size=4), min_size=1, max_size=60))
def test_any_text_is_read_back(spark, talks):
    check(spark, talks)


def test_repeated_rows_null_numbers_and_empty_tables(spark):
    rows = [(None, None, "user", "a", None), (None, 1, "assistant", "b", None), (None, 1, "assistant", "b", None)]
    found = conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in found] == [(None, 3, 2)]
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
