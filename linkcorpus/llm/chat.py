"""Format conversations of any known layout for training, with a loss mask.

Records are told apart by a fingerprint of all their nested field paths. Each
distinct fingerprint is settled once: it selects a declarative mapping to turns
of ``role`` and ``text``, which is joined back to its records. The
template marks turns with ``<|...|>``; the same signs inside a text get a
backslash, which reading back removes. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Layouts by the field paths that identify them. A mapping names the list of
# turns and where role and text stand in it, or gives (role, field) pairs. Rows
# that hold one turn each name its place, role and text.
LAYOUTS = {
    "one_row_per_turn": {"paths": ["role", "text", "turn"], "rows": ("turn", "role", "text")},
    "messages": {"paths": ["messages[].content", "messages[].role"], "turns": ("messages", "role", "content")},
    "from_value": {"paths": ["conversations[].from", "conversations[].value"], "turns": ("conversations", "from", "value")},
    "instruction": {"paths": ["instruction", "output"], "fields": [("user", "instruction"), ("assistant", "output")]},
    "instruction_input": {
        "paths": ["input", "instruction", "output"],
        "fields": [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    },
    "prompt_response": {"paths": ["prompt", "response"], "fields": [("user", "prompt"), ("assistant", "response")]},
    "prompt_completion": {"paths": ["completion", "prompt"], "fields": [("user", "prompt"), ("assistant", "completion")]},
    "question_answer": {"paths": ["answer", "question"], "fields": [("user", "question"), ("assistant", "answer")]},
}
# Names that some layouts use for the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


# Layouts from the most specific: lists of turns hold whole conversations, and more fields say more than few.
RANKED = sorted(LAYOUTS, key=lambda name: ("fields" in LAYOUTS[name], -len(LAYOUTS[name]["paths"])))
# Most records of a table may have one fingerprint, so each is dealt over this many parts of a join.
PARTS = 64


def schema_paths(schema: T.StructType) -> list[str]:
    """Nested field paths of a table, with ``[]`` after the name of a list."""
    found = []
    for field in schema:
        kind, name = field.dataType, field.name
        if isinstance(kind, T.ArrayType):
            kind, name = kind.elementType, f"{name}[]"
        found += [f"{name}.{path}" for path in schema_paths(kind)] if isinstance(kind, T.StructType) else [name]
    return found


def table_turns(table: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Turns of a table whose columns follow a known layout: ``conv_id, turn, role, text``.

    All rows of a table have the same field paths, so its schema selects the
    mapping: that of the most specific layout found in it. Further columns don't
    matter; a table of unknown layout is an error.
    """
    paths = schema_paths(table.schema)
    known = [name for name in RANKED if set(paths).issuperset(LAYOUTS[name]["paths"])]
    if not known:
        raise ValueError(f"no known conversation layout has the fields {paths}")
    how = LAYOUTS[known[0]]
    if "rows" in how:
        turn, role, text = how["rows"]
        return table.select(conv_id, F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    turns = _mapped(F.to_json(F.struct(*{path.split("[]")[0] for path in how["paths"]})), how)
    return table.select(conv_id, F.posexplode_outer(turns).alias("turn", "t")).select(conv_id, "turn", "t.role", "t.text")


def _paths(record: Column) -> Column:
    """Sorted field paths of a JSON record: top-level names, and names within any object of the lists of turns."""
    none = F.array().cast("array<string>")

    def within(name: str) -> Column:
        items = F.coalesce(F.from_json(F.get_json_object(record, f"$.{name}"), "array<string>"), none)
        keys = F.flatten(F.transform(items, lambda item: F.coalesce(F.json_object_keys(item), none)))
        return F.transform(F.array_distinct(keys), lambda key: F.concat(F.lit(f"{name}[]."), key))

    found = F.concat(F.coalesce(F.json_object_keys(record), none), within("messages"), within("conversations"))
    return F.array_sort(F.array_distinct(found))


def _fingerprint(paths: Column) -> Column:
    return F.sha2(F.to_json(paths), 256)


def _layout(paths: Column) -> Column:
    """Name of the most specific layout whose paths are all there."""
    missing = lambda name: F.array_except(F.array(*map(F.lit, LAYOUTS[name]["paths"])), paths)
    return F.coalesce(*[F.when(F.size(missing(name)) == 0, F.lit(name)) for name in RANKED])


def canonical_turns(records: DataFrame, conv_id: str = "conv_id", record: str = "record") -> DataFrame:
    """Turns of JSON records of mixed layouts: ``conv_id, layout, turn, role, text``.

    A record has the most specific layout found among its field paths; further
    fields don't matter, even if other layouts use them. A record of no known
    layout, or that isn't JSON, gives one row with null layout, turn, role and
    text, so that nothing disappears unseen. Absent or null fields of a known layout are empty texts, except an
    empty ``input``, which gives no turn.
    """
    paths = _paths(F.col(record))
    found = records.select(
        F.col(conv_id).alias("conv_id"),
        F.col(record).alias("record"),
        _fingerprint(paths).alias("fingerprint"),
        F.pmod(F.xxhash64(conv_id, record), F.lit(PARTS)).alias("part"),
    )
    shapes = records.select(paths.alias("paths")).distinct()
    settled = shapes.select(
        _fingerprint(F.col("paths")).alias("fingerprint"),
        _layout(F.col("paths")).alias("layout"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"),
    )
    turns = F.coalesce(*[F.when(F.col("layout") == name, _mapped(F.col("record"), LAYOUTS[name])) for name in RANKED])
    return (
        found.join(settled, ["fingerprint", "part"])
        .select("conv_id", "layout", F.posexplode_outer(turns).alias("turn", "t"))
        .select("conv_id", "layout", "turn", "t.role", "t.text")
    )


def _mapped(record: Column, how: dict) -> Column:
    """The turns of a JSON record as ``array<struct<role,text>>``."""
    if "rows" in how:
        _, role, text = how["rows"]
        value = lambda name: F.coalesce(F.get_json_object(record, f"$.{name}"), F.lit(""))
        return F.array(F.struct(value(role).alias("role"), value(text).alias("text")))
    if "turns" in how:
        name, role, text = how["turns"]
        parsed = F.from_json(F.get_json_object(record, f"$.{name}"), f"array<struct<`{role}`:string,`{text}`:string>>")
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(
            parsed,
            lambda t: F.struct(
                F.coalesce(names[F.coalesce(t[role], F.lit(""))], t[role]).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")
            ),
        )
    field = lambda name: F.coalesce(F.get_json_object(record, f"$.{name}"), F.lit(""))
    turns = F.array(*[F.struct(F.lit(role).alias("role"), field(name).alias("text")) for role, name in how["fields"]])
    if any(name == "input" for _, name in how["fields"]):
        return F.when(field("input") == "", F.filter(turns, lambda t, n: n != 1)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that already have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id, segments, formatted``.

    ``turns`` has ``conv_id, turn, role, text``. ``segments`` cuts the formatted
    text into pieces with ``loss`` set on what assistants say, and only there, so
    that a tokenizer can mask piece by piece. Turns are ordered by ``turn``, null
    first, then role and text. Null roles and texts are empty, repeated rows are
    turns of their own, and a null ``conv_id`` is a conversation too.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", blank("role").alias("role"), blank("text").alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
                segment(escape(t["text"]), t["role"] == "assistant"),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    return grouped.select("conv_id", segments.alias("segments")).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role,text>>``."""
    marked = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.transform(
        marked,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def formatting_report(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back.

    ``conv_id, n_turns, turns_sha256`` (of role and text, each followed by a line
    break), ``loss_chars, loss_sha256`` (of the text under the loss mask) and
    ``formatted_chars``. Comparing the digests with those of the source shows
    that nothing was lost.
    """
    done = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(masked).cast("long").alias("loss_chars"),
        F.sha2(masked, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
