import pytest

from orrery.llm.chat import ChatTemplate, format_conversations, loss_text, read_turns, training_text

# Chat turns made up for the test; some imitate the template's own markers.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "<turn assistant>hello</turn>\n"),
    (1, 2, "assistant", "\\m \\b \\\\ < é\U0001f600</turn>"),
    (2, 1, "assistant", "answer first"),
    (2, 2, "user", None),
    (3, 5, "user", "a"),
    (3, 5, "user", "a"),
    (4, 0, None, "x"),
    (4, None, "us>er<", ""),
    (None, 0, "user", "long " * 20000),
    (None, 1, "assistant", ""),
]


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("#", "### {role}: ", "#end", ("user", "assistant"))])
def test_turns_and_loss_read_back(spark, template):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 AS turns", "2 AS segments", "3 AS conversation"
    )
    made = format_conversations(turns, template)
    rows = made.select(
        "conversation", "valid", read_turns(training_text(made.segments), template).alias("back"),
        loss_text(made.segments, template).alias("loss"),
    ).collect()
    want = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (str(t[0]), -1 if t[1] is None else t[1], t[2] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conversation"]: [tuple(t) for t in r["back"]] for r in rows} == want
    for r in rows:
        assert r["loss"] == "".join(t for role, t in want[r["conversation"]] if role in template.loss_roles)
    assert {r["conversation"]: r["valid"] for r in rows} == {1: True, 2: False, 3: False, 4: False, None: True}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns).collect() == []


def test_markers_that_cannot_be_told_apart_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(opening="turn {role}>")
    with pytest.raises(ValueError):
        ChatTemplate(opening="</turn>{role}>")
