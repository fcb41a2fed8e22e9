"""Turn chat records of many layouts into one training text with a loss mask.

Public chat data comes as prompt and response, as instruction, input and output, or as
lists of messages under various names. The nested field paths of a record are hashed, and
this fingerprint selects a declared mapping that yields canonical turns of role and text.

The template writes each turn as ``### role: text</turn>`` and a line break. A backslash is
put into every control string that occurs inside a text, so no text can imitate a turn, and
reading the output back gives the exact texts. All of it is Spark SQL expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
ASSISTANT = "assistant"
TURNS = "array<struct<role string, text string>>"
# The JSON parser refuses any record with a text longer than this.
LONGEST_TEXT = 20_000_000


@dataclass(frozen=True)
class Layout:
    """A record's shape, shown by an ``example``, and where its turns are.

    Either ``fields`` lists (role, paths) for each turn, whose non-empty texts are joined
    by a blank line, or ``messages`` is the path of a list with a role and a text field.
    """

    name: str
    example: str
    fields: Sequence[tuple[str, Sequence[str]]] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)


_SHARED = {"human": "user", "gpt": ASSISTANT}
LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', messages="$.messages"),
    Layout(
        "conversations",
        '{"conversations": [{"from": "", "value": ""}]}',
        messages="$.conversations",
        role="from",
        text="value",
        roles=_SHARED,
    ),
    Layout("prompt", '{"prompt": "", "response": ""}', [("user", ["$.prompt"]), (ASSISTANT, ["$.response"])]),
    Layout("completion", '{"prompt": "", "completion": ""}', [("user", ["$.prompt"]), (ASSISTANT, ["$.completion"])]),
    Layout(
        "instruction",
        '{"instruction": "", "input": "", "output": ""}',
        [("user", ["$.instruction", "$.input"]), (ASSISTANT, ["$.output"])],
    ),
    Layout(
        "instruction without input",
        '{"instruction": "", "output": ""}',
        [("user", ["$.instruction"]), (ASSISTANT, ["$.output"])],
    ),
)


def shape_fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types of their values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\(\d+,\d+\))?(?=[,>])", ""))


def _fits(shape: Column, layout: Layout) -> Column:
    return shape == shape_fingerprint(F.parse_json(F.lit(layout.example)))


def _turns_of_messages(messages: Column, layout: Layout) -> Column:
    def turn(message: Column) -> Column:
        role = F.coalesce(message[layout.role], F.lit(""))
        for theirs, ours in layout.roles.items():
            role = F.when(role == theirs, ours).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(message[layout.text], F.lit("")).alias("text"))

    return F.transform(messages, turn)


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        kind = f"array<struct<`{layout.role}` string, `{layout.text}` string>>"
        return _turns_of_messages(F.try_variant_get(record, layout.messages, kind), layout)
    read: Callable[[str], Column] = lambda path: F.nullif(F.try_variant_get(record, path, "string"), F.lit(""))
    return F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(read, paths)).alias("text"))
            for role, paths in layout.fields
        ]
    )


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record_column: str = "record") -> DataFrame:
    """Add ``layout`` (its name) and ``turns`` to every row, read from a JSON record.

    Null fields count as empty. A null or malformed record, or one of a shape that no
    layout declares, keeps its row with both columns null, so that nothing is lost unseen.
    One that cannot be parsed and is longer than ``LONGEST_TEXT`` raises an error, as it may
    only be too large; ``turns_from_lists`` has no such limit.
    Columns of those two names in the input are replaced.
    """
    parsed = F.try_parse_json(F.col(record_column))
    refused = parsed.isNull() & (F.length(record_column) > LONGEST_TEXT)
    error = F.raise_error(F.lit(f"chat record of over {LONGEST_TEXT} characters is malformed or too large to parse"))
    known = records.withColumn("_record", F.when(refused, error).otherwise(parsed))
    known = known.withColumn("_shape", shape_fingerprint(F.col("_record")))
    fits = [_fits(F.col("_shape"), layout) for layout in layouts]
    choose = lambda values: F.coalesce(*[F.when(fit, value) for fit, value in zip(fits, values)])
    return known.withColumns(
        {
            "layout": choose([F.lit(layout.name) for layout in layouts]),
            "turns": choose([_turns(F.col("_record"), layout).cast(TURNS) for layout in layouts]),
        }
    ).drop("_record", "_shape")


def turns_from_lists(
    conversations: DataFrame, layouts: Sequence[Layout] = LAYOUTS, list_column: str = "messages"
) -> DataFrame:
    """Add ``turns`` to every row, read from a column that lists messages as structs of texts.

    The field paths of an empty record select the mapping, and the texts stay out of it, so
    they can be of any length. The turns are null if no layout declares such a list.
    """
    names = conversations.schema[list_column].dataType.elementType.fieldNames()
    shape = shape_fingerprint(F.parse_json(F.lit(json.dumps({list_column: [dict.fromkeys(names, "")]}))))
    able = [x for x in layouts if x.messages == f"$.{list_column}" and {x.role, x.text} <= set(names)]
    turns = [F.when(_fits(shape, layout), _turns_of_messages(F.col(list_column), layout)) for layout in able]
    return conversations.withColumn("turns", F.coalesce(*turns, F.lit(None)).cast(TURNS))


def escape(text: Column, *more: str) -> Column:
    """Put a backslash into each control string; ``more`` are two-character strings to break as well."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, pair: F.replace(t, F.lit(pair), F.lit(f"{pair[0]}\\{pair[1]}")), ("</", "##", *more), doubled)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted``, one text for all ``turns``, and ``loss``, which says of each turn whether
    a model is to learn its text (the assistant's turns)."""
    written = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(START), escape(t["role"], AFTER_ROLE), F.lit(AFTER_ROLE), escape(t["text"]), F.lit(END)
        ),
    )
    return conversations.withColumns(
        {"formatted": F.array_join(written, ""), "loss": F.transform("turns", lambda t: t["role"] == ASSISTANT)}
    )


def read_back(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    pieces = F.split(formatted, END)

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, AFTER_ROLE)
        role = F.substring(piece, F.lit(len(START) + 1), colon - len(START) - 1)
        text = F.substring(piece, colon + len(AFTER_ROLE), F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversations_of(turn_rows: DataFrame) -> DataFrame:
    """The list ``messages`` of each ``conv_id`` from rows of (conv_id, turn, role, text), in order of ``turn``.

    Rows with equal turn numbers are ordered by role and text; null texts and roles are empty.
    A conversation becomes one text in the end, so its turns have to fit into one task.
    """
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: m.dropFields("turn"))
    return turn_rows.groupBy("conv_id").agg(messages.alias("messages"))


def format_conversations(turn_rows: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and sum up what the output holds.

    Returns for each conversation, read back from its formatted text: the number of turns,
    a digest of all roles and texts, length and digest of the text to learn, and the length
    of the formatted text, followed by that text and its loss mask.
    """
    formatted = format_turns(turns_from_lists(conversations_of(turn_rows)))
    formatted = formatted.withColumn("read", read_back(F.col("formatted")))
    everything = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.filter(F.arrays_zip("read", "loss"), lambda x: x["loss"])
    learned = F.array_join(F.transform(masked, lambda x: x["read"]["text"]), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss",
    )
