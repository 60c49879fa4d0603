"""Records of mixed layouts, against a plain conversion of each record by itself."""

from __future__ import annotations

import json
import random

from linkcorpus.llm import chat


def plain(record: str | None) -> list[tuple]:
    try:
        fields = json.loads(record or "")
    except ValueError:
        return [(None, None, None)]
    if "messages" in fields:
        return [(n, t["role"], t["content"] or "") for n, t in enumerate(fields["messages"])]
    if "conversations" in fields:
        roles = {"human": "user", "gpt": "assistant"}
        return [(n, roles.get(t["from"], t["from"]), t["value"]) for n, t in enumerate(fields["conversations"])]
    for asked, answered in (("instruction", "output"), ("prompt", "response"), ("prompt", "completion"), ("question", "answer")):
        if asked in fields and answered in fields:
            said = [("user", fields[asked]), ("user", fields.get("input") or ""), ("assistant", fields[answered] or "")]
            said = [said[0], *([said[1]] if asked == "instruction" and said[1][1] else []), said[2]]
            return [(n, role, text) for n, (role, text) in enumerate(said)]
    return [(None, None, None)]


def test_mixed_records_equal_a_plain_conversion(spark):
    # Made-up chat turns; most records have one layout, some carry fields of their own.
    rng = random.Random(4)
    records: list = []
    for n in range(600):
        q, a = f"question {n}", f"answer {n}"
        layouts = [
            {"messages": [{"role": "user", "content": q}, {"role": "assistant", "content": a if n % 7 else None}]},
            {"conversations": [{"from": "human", "value": q}, {"from": "gpt", "value": a}, {"from": "critic", "value": ""}]},
            {"instruction": q, "input": "" if n % 2 else "more", "output": a},
            {"instruction": q, "output": None},
            {"prompt": q, "completion": a},
            {"question": q, "answer": a},
            {"title": q},
        ]
        record = layouts[0] if n % 3 else rng.choice(layouts)
        if n % 5 == 0:
            record = {**record, f"extra {rng.randrange(20)}": 1, "a\nb": 2}
        if n % 10 == 0:
            record = {**record, "a": 1, "b": 2}
        records.append(json.dumps(record))
    records += [None, "", "no json", "{}", records[0]]
    table = spark.createDataFrame([(n, r, "kept out") for n, r in enumerate(records)], "conv_id long, record string, layout string")
    found: dict = {}
    for row in chat.canonical_turns(table).collect():
        found.setdefault(row["conv_id"], []).append((row["turn"], row["role"], row["text"]))
    assert {n: sorted(turns, key=str) for n, turns in found.items()} == {n: sorted(plain(r), key=str) for n, r in enumerate(records)}


def test_no_records(spark):
    assert chat.canonical_turns(spark.createDataFrame([], "conv_id long, record string")).collect() == []
