"""Conversation layouts with fields that other layouts use too."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkcorpus.llm import chat


def test_fields_of_other_layouts_do_not_hide_a_layout(spark):
    # Made-up turns.
    records = {
        '{"instruction": "q", "input": "", "output": "a", "text": "q a"}': "instruction_input",
        '{"prompt": "q", "prompt_id": "7", "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}': "messages",
        '{"messages": [{"role": "system"}, {"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}': "messages",
        '{"question": "q", "answer": "a", "turn": 3, "output": "b"}': "question_answer",
    }
    found = chat.canonical_turns(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")).collect()
    for n, layout in enumerate(records.values()):
        assert {r.layout for r in found if r.conv_id == n} == {layout}
        assert [(r.role, r.text) for r in found if r.conv_id == n and r.role != "system"] == [("user", "q"), ("assistant", "a")]
    assert [(r.conv_id, r.text) for r in found if r.role == "system"] == [(2, "")]


def test_tables_may_have_columns_of_other_layouts(spark):
    # Made-up turns.
    table = spark.createDataFrame([(1, 0, "user", "q")], "conv_id long, turn int, role string, text string")
    assert chat.table_turns(table.withColumns({"prompt": F.lit("p"), "input": F.lit("i")})).collect() == [(1, 0, "user", "q")]
