"""Chat records of different layouts as one training format.

Each record is JSON.  The paths of its fields, without their types, are hashed; the hash
selects a layout, which says where the turns, their roles and their texts are.  The turns
are written with markers around them::

    <turn user>
    text</turn>

Inside roles and texts the characters ``\\``, ``<`` and ``>`` are written as ``\\b``,
``\\l`` and ``\\g``, so no text can hold a marker, and reading back gives the same turns.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """How to read one kind of record.

    ``paths`` are all field paths.  Either ``turns`` is the array of turns with the fields
    ``role`` and ``text``, whose role names ``names`` translates, or ``fields`` lists a role
    and a field for each turn; a field that is missing or null gives no turn.
    """

    name: str
    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    names: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()


SPEAKERS = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout("speakers", ("conversations[].from", "conversations[].value"), "conversations", "from", "value", SPEAKERS),
    Layout("prompt", ("prompt", "response"), fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("completion", ("completion", "prompt"), fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("system prompt", ("prompt", "response", "system"),
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction", ("instruction", "output"), fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", ("input", "instruction", "output"),
           fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def path_skeleton(paths: tuple[str, ...]) -> str:
    """The nested field names as ``schema_skeleton`` writes them, from sorted paths."""
    heads: dict[str, list[str]] = {}
    for path in sorted(paths):
        head, _, rest = path.partition("[].")
        heads.setdefault(head, []).extend([rest] if rest else [])
    return "<" + ",".join(f"{h}<<{','.join(rest)}>>" if rest else h for h, rest in heads.items()) + ">"


def schema_skeleton(record: Column) -> Column:
    """Nested field names of a variant, sorted, without any type."""
    schema = F.regexp_replace(F.schema_of_variant(record), r"`", "")
    untyped = F.regexp_replace(schema, r": (STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\([0-9]+,[0-9]+\)|VARIANT)", "")
    return F.regexp_replace(F.regexp_replace(untyped, r"OBJECT|ARRAY|: ", ""), r", ", ",")


def fingerprint(skeleton: str) -> str:
    return hashlib.sha256(skeleton.encode()).hexdigest()


def canonical_turns(records: DataFrame, id_col: str = "conv_id", json_col: str = "record") -> DataFrame:
    """``(id, layout, turns)`` of each JSON record.

    A null text or role is empty.  A record that is null, no JSON or of an unknown layout
    has a null layout and no turns, and so has one of more than 128 MB, which no variant can
    hold.  Repeated rows give repeated results; other columns are ignored.
    """
    # in an array with a mark of its own behind it, a record can't have anything after its end
    mark = F.md5(F.col(json_col))
    wrapped = F.from_json(F.concat(F.lit("["), F.col(json_col), F.lit(',"'), mark, F.lit('"]')), "variant", {"maxStringLen": "2000000000"})
    whole = F.variant_get("_pair", "$[1]", "string") == F.col("_mark")
    parsed = records.select(F.col(id_col), wrapped.alias("_pair"), mark.alias("_mark")).select(
        F.col(id_col), F.when(whole, F.variant_get("_pair", "$[0]", "variant")).alias("_record")).withColumn(
        "_print", F.sha2(schema_skeleton(F.col("_record")), 256))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in reversed(LAYOUTS):
        match = F.col("_print") == fingerprint(path_skeleton(known.paths))
        layout = F.when(match, F.lit(known.name)).otherwise(layout)
        turns = F.when(match, _read(known)).otherwise(turns)
    return parsed.select(F.col(id_col), layout.alias("layout"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def _read(layout: Layout) -> Column:
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if not layout.turns:
        parts = F.array(*[F.struct(F.lit(role).alias("role"), F.variant_get("_record", f"$.{field}", "string").alias("text"))
                          for role, field in layout.fields])
        return F.filter(parts, lambda t: t["text"].isNotNull())
    found = F.variant_get("_record", f"$.{layout.turns}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")

    def renamed(role: Column) -> Column:
        out = role
        for theirs, ours in layout.names:
            out = F.when(role == theirs, F.lit(ours)).otherwise(out)
        return out

    return F.transform(found, lambda t: turn(renamed(t[layout.role]), t[layout.text]))


def escape(text: Column) -> Column:
    for char, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def format_chats(chats: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with ``turns``.

    ``loss_spans`` are the ``(start, length)`` in code points of each assistant text, where
    a model is trained; a chat without turns is an empty string.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">\n")).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("learned")))
    start = F.struct(F.lit(1).alias("pos"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["pos"] + F.length(part["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(part["text"]).alias("length")))
        return F.struct((begin + F.length(part["text"]) + len("</turn>\n")).alias("pos"),
                        F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return chats.withColumn("_parts", parts).withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit("</turn>\n"))), ""),
        "loss_spans": F.aggregate("_parts", start, step)["spans"]}).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat."""
    pieces = F.filter(F.split(formatted, "</turn>\n", -1), lambda p: p != "")
    cut = F.transform(pieces, lambda p: F.split(p, ">\n", 2))
    return F.transform(cut, lambda p: F.struct(unescape(F.substring(p[0], len("<turn ") + 1, 2 ** 31 - 1)).alias("role"),
                                               unescape(p[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns and loss text of each formatted chat, read back from the format, as digests."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = loss_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(F.col(id_col), F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                        F.sha2(turns, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
