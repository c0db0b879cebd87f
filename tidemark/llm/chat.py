"""Chat formatting: turns of a conversation as one training text with a loss mask.

A template states the control strings around a turn, which roles may follow
which, and which roles' texts are learned from.  A finite-state machine over
the roles checks the order of turns.  The output is a list of text segments,
each flagged for the loss, whose concatenation is the formatted text.

Control strings inside a text get an escape character after their first
character, and the escape character itself is doubled, so the text can be read
back exactly and never acts as a control string.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    begin: str = "<|turn|>"
    after_role: str = "<|text|>"
    end: str = "</s>"
    #: Further strings that models treat as control strings; escaped inside texts like those above.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    escape: str = "\x1a"
    #: The machine's transitions: from the last role ("" at the start) to the roles that may follow.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or self.escape in control:
                raise ValueError(f"a control string has two characters or more and no escape character: {control!r}")
            for marker in (self.begin, self.after_role, self.end):
                if any(marker.startswith(control[i:]) or control[i:].startswith(marker) for i in range(1, len(control))):
                    raise ValueError(f"the end of a text and {marker!r} could together read as {control!r}")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.after_role, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        text = F.replace(text, F.lit(self.escape), F.lit(self.escape * 2))
        for control in self.controls:
            text = F.replace(text, F.lit(control), F.lit(control[0] + self.escape + control[1:]))
        return text

    def unescaped(self, text: Column) -> Column:
        e = f"\\x{{{ord(self.escape):x}}}"
        return F.regexp_replace(text, f"{e}({e}?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``segments`` (text and loss flag, in order), ``formatted``
    (all segments joined) and ``valid`` (whether the machine accepts the order
    of roles).  Turns are ordered by ``turn``, equal ones by role and text;
    repeated rows are turns of their own.  A null role or text is empty, a null
    ``turn`` comes first, and rows without conv_id form one conversation.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(template.begin), template.escaped(t.role), F.lit(template.after_role))
        return F.array(segment(opening, F.lit(False)), segment(template.escaped(t.text), t.role.isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))

    steps = [(f"{before}\n{after}", after) for before, roles in template.next_roles.items() for after in roles]
    machine = F.create_map(*map(F.lit, chain.from_iterable(steps)))
    # No transition leads on from null, so an order that is wrong once stays wrong.
    state = F.aggregate("turns", F.lit(""), lambda s, t: F.try_element_at(machine, F.concat(s, F.lit("\n"), t.role)))
    return (ordered.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), state.isNotNull().alias("valid"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.split(formatted, re.escape(template.end))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role_and_text = F.split(F.substr(part, F.lit(len(template.begin) + 1)), re.escape(template.after_role))
        return F.struct(template.unescaped(role_and_text[0]).alias("role"), template.unescaped(role_and_text[1]).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and read them back: turns and learned text as lengths and digests."""
    lines = F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescaped(s.text))
    read = format_conversations(turns, template).select("conv_id", "formatted", "valid", lines.alias("lines"),
                                                        F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
