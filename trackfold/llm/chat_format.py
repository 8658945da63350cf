"""Chat conversations as training text with a loss mask, in DataFrame operations only.

A declarative template names, per role, the marks around a turn and whether
its text counts in the loss.  A finite-state machine over the roles checks the
order of turns.  Control strings inside texts get one more backslash in front,
which reading takes away again, so every conversation can be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks around one role's text; ``loss`` says whether the text is learned."""

    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turns by role, marks for any other role, and the roles that may follow each state.

    Each mark begins or ends with a control string and has a blank next to the
    text, so that a text's own last backslash never touches a mark.
    """

    turns: dict[str, Turn]
    other_role: tuple[str, str, str]
    control: tuple[str, ...]
    follows: dict[str, tuple[str, ...]]


INSTRUCTIONS = Template(
    turns={
        "system": Turn("<<SYS>> ", " <</SYS>>\n"),
        "user": Turn("[INST] ", " [/INST]\n"),
        "assistant": Turn("<s> ", " </s>\n", loss=True),
    },
    other_role=("<<ROLE>> ", " <<TEXT>> ", " <</ROLE>>\n"),
    control=("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<<TEXT>>", "<</ROLE>>"),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _any_control(template: Template) -> str:
    return "(?:" + "|".join(re.escape(c) for c in template.control) + ")"


def escape(text: Column, template: Template) -> Column:
    """Put one more backslash in front of every control string."""
    return F.regexp_replace(text, rf"(\\*{_any_control(template)})", r"\\$1")


def unescape(text: Column, template: Template) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"\\(\\*{_any_control(template)})", "$1")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One training text per conversation from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, formatted, segments, valid``.  ``segments`` splits
    ``formatted`` into marks and texts, each with its loss flag; ``valid`` says
    whether the state machine accepts the order of roles.  Turns go by number,
    ties by role and text, missing numbers first; repeated rows stay repeated
    turns.  Null roles and texts count as empty.  Rows without a conversation
    id form one conversation.  A conversation is one training text, so it has
    to fit into one row.  Other columns are not read.
    """
    before, between, after = template.other_role
    none = F.lit("")
    role, text = F.col("_role"), escape(F.col("_text"), template)
    listed = role.isin(*template.turns)
    mark_open = F.concat(F.lit(before), escape(role, template), F.lit(between))
    mark_close, loss = F.lit(after), F.lit(False)
    for name, turn in template.turns.items():
        mark_open = F.when(role == name, F.lit(turn.open)).otherwise(mark_open)
        mark_close = F.when(role == name, F.lit(turn.close)).otherwise(mark_close)
        loss = F.when(role == name, F.lit(turn.loss)).otherwise(loss)
    segment = lambda value, flag: F.struct(value.alias("text"), flag.alias("loss"))

    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", none).alias("_role"), F.coalesce("text", none).alias("_text"))
        .withColumn("_state", F.when(listed, role).otherwise(F.lit("?")))
        .withColumn("_parts", F.array(segment(mark_open, F.lit(False)), segment(text, loss), segment(mark_close, F.lit(False))))
    )
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "_role", "_text", "_state", "_parts"))).alias("_turns")
    )
    # The machine's state is the last role; "!" is the state of a refused order.
    def step(state: Column, turn: Column) -> Column:
        after_step = F.lit("!")
        for last, roles in template.follows.items():
            after_step = F.when((state == last) & turn["_state"].isin(*roles), turn["_state"]).otherwise(after_step)
        return after_step

    return whole.select(
        "conv_id",
        F.flatten(F.transform("_turns", lambda t: t["_parts"])).alias("segments"),
        (F.aggregate("_turns", none, step) != "!").alias("valid"),
    ).select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "valid")


def read_conversations(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read turns back from ``formatted``: adds ``turns``, an array of ``role, text`` with escapes undone."""
    # Inside a text a backslash stands before every control string, so a mark's blank and control never match there.
    before, between, after = template.other_role
    shapes = [(re.escape(t.open), re.escape(t.close)) for t in template.turns.values()] + [(re.escape(before), re.escape(after))]
    whole_turn = "(?s)" + "|".join(f"{a}.*?{b}" for a, b in shapes)

    def read(turn: Column) -> Column:
        inner = lambda a, b: turn.substr(F.lit(len(a) + 1), F.length(turn) - len(a) - len(b))
        split = F.split(inner(before, after), re.escape(between), 2)
        result = F.struct(unescape(split[0], template).alias("role"), unescape(split[1], template).alias("text"))
        for name, t in template.turns.items():
            own = F.struct(F.lit(name).alias("role"), unescape(inner(t.open, t.close), template).alias("text"))
            result = F.when(turn.startswith(t.open), own).otherwise(result)
        return result

    turns = F.regexp_extract_all("formatted", F.lit(whole_turn), F.lit(0))
    return formatted.withColumn("turns", F.transform(turns, read))


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format all conversations, read them back, and digest what was read.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid``.
    """
    read = read_conversations(format_conversations(turns, template), template)
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), ""
    )
    as_lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(as_lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
