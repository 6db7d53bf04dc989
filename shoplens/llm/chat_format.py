"""Formatting conversations as training text with a loss mask, from a declarative template.

A template names the marks around a turn, the roles whose text is learned, and
which role may follow which. Turn order is checked by running the roles through
that table as a finite-state machine. Marks inside a text are escaped, so the
formatted text can always be read back. All work is done by Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """Turns read ``turn_start role role_end text turn_end``. Marks must differ and hold no backslash."""

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    followers: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)
        }
    )
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = [mark.strip() for mark in (self.turn_start, self.role_end, self.turn_end)]
        if not all(marks) or len(set(marks)) < 3 or any("\\" in mark for mark in marks):
            raise ValueError("a template needs three different marks without backslashes")

    def _codes(self) -> list[tuple[str, str]]:
        """What stands for each mark inside a role or text; a backslash starts every code and nothing else."""
        return [(self.turn_start.strip(), "\\1"), (self.turn_end.strip(), "\\2"), (self.role_end.strip(), "\\3")]

    def escaped(self, text: Column, role: bool = False) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\0"))
        for mark, code in self._codes()[: 3 if role else 2]:
            text = F.replace(text, F.lit(mark), F.lit(code))
        return text

    def plain(self, text: Column) -> Column:
        """The inverse of ``escaped``."""
        for mark, code in self._codes():
            text = F.replace(text, F.lit(code), F.lit(mark))
        return F.replace(text, F.lit("\\0"), F.lit("\\"))

    def next_state(self, state: Column, role: Column) -> Column:
        after = F.lit(BROKEN)
        for known, roles in self.followers.items():
            after = F.when((state == known) & role.isin(*roles), role).otherwise(after)
        return after


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: its ``segments`` (text and whether it bears loss), the ``formatted`` text they
    make up, and ``in_order``, whether the roles follow the template's order and end on a final role.

    Turns are taken by number, equal numbers by role and text; repeated rows are turns of their own. Null roles
    and texts count as empty, turns without a number come first, and conversations out of order are formatted too.
    """
    blank = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    gathered = turns.groupBy(F.col(f"`{conversation}`").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(f"`{turn}`").alias("at"), blank(role).alias("role"), blank(text).alias("text")))).alias("turns")
    )
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), template.escaped(t["role"], role=True), F.lit(template.role_end)), F.lit(False)),
        segment(template.escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.turn_end), F.lit(False)),
    )))
    last = F.aggregate("turns", F.lit(START), lambda state, t: template.next_state(state, t["role"]))
    return gathered.select(F.col("id").alias(conversation), segments.alias("segments"), last.isin(*template.final).alias("in_order")).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of (``role``, ``text``)."""
    parts = F.split(formatted, re.escape(template.turn_end))
    heads = len(template.turn_start)

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, heads + 1, 1 << 30), template.role_end, 1)
        text = F.substring(part, F.length(role) + heads + len(template.role_end) + 1, F.length(part))
        return F.struct(template.plain(role).alias("role"), template.plain(text).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.plain(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats every conversation and reports lengths and checksums of what the formatted text reads back as."""
    read = format_conversations(turns, template).select(
        "conv_id", "in_order", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments"), template).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "in_order",
    )
