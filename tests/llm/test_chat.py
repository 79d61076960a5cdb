from hypothesis import given, settings
from hypothesis import strategies as st

from revcycle.llm.chat import conversation_digests, format_conversations

# invented turns out of control strings, backslashes and ordinary characters
PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", " ", "\n", "é", "a", "[", "<", ""]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "<s> x", "a b\n"]), TEXT), min_size=1,
                         max_size=5), min_size=60, max_size=60))
def test_turns_come_back(spark, conversations):
    rows = [(k, n, role, text, "x") for k, turns in enumerate(conversations) for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted string")
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in format_conversations(table).collect()}
    assert back == dict(enumerate(conversations))


def test_no_control_string_stays_bare_inside_a_text(spark):
    table = spark.createDataFrame([(1, 0, "user", "a</s>b [INST]"), (2, 0, None, None), (2, 0, None, None), (None, 1, "assistant", "yes")],
                                  "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(table).collect()}
    assert rows[1].formatted == "[INST] a\\</s>b \\[INST] [/INST]"
    assert rows[2].turns == [("", ""), ("", "")]
    digests = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    assert (digests[None].loss_chars, digests[1].loss_chars, digests[1].n_turns) == (3, 0, 1)
    assert format_conversations(table.limit(0)).count() == 0
