"""Writes conversations as training text, with a loss flag for each part of it.

A template declares how turns are marked, whose text is learned and which role may follow which.
Control strings inside texts are escaped, so that the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers must begin with "<|", which escaped texts never contain."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: From each state (the last role, or "start") the roles that may follow.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Puts one more backslash into each "<", any backslashes, "|"."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Runs the roles through a state machine; a step that the template doesn't allow ends in no state for good."""
    steps = [F.lit(x) for state, nexts in template.order.items() for role in nexts for x in (f"{state}>{role}", role)]
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(F.create_map(*steps)[F.concat(state, F.lit(">"), role)], F.lit("")))
    return last.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: formatted, segments (text and loss, in order) and in_order.

    Turns (conv_id, turn, role, text) are sorted by turn, ties by role and text; equal rows are
    turns of their own. A null role or text is empty. The segments' texts add up to `formatted`;
    `loss` is true for the texts of the template's learned roles alone, not for their markers. `in_order`
    says whether the roles follow the template's order; other conversations are formatted as well.
    Rows without conv_id are one conversation. A conversation is one row and has to fit in a task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        parts = (
            (F.concat(F.lit(template.start), _role_line(turn["role"]), F.lit("\n")), F.lit(False)),
            (escape(turn["text"]), turn["role"].isin(*template.learned)),
            (F.lit(template.end), F.lit(False)),
        )
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    made = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), _in_order(F.col("turns.role"), template).alias("in_order"))
    return made.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "in_order")


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Reads the rows of `format_conversations` back.

    Adds turns (role and text, in order, from `formatted`) and learned, the unescaped text of the
    segments with a loss flag, one after the other.
    """

    def turn(part: Column) -> Column:
        body = F.substr(part, F.instr(part, F.lit("\n")) + 1)
        text = F.substr(body, F.lit(1), F.char_length(body) - len(template.end))
        return F.struct(_role_of(F.substring_index(part, "\n", 1)).alias("role"), unescape(text).alias("text"))

    parts = F.slice(F.split("formatted", "\\Q" + template.start + "\\E"), 2, 1 << 30)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.withColumns({"turns": F.transform(parts, turn), "learned": F.array_join(learned, "")})


def formatting_digest(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation what is read back from its formatted text: lengths, and SHA-256 digests in hexadecimal.

    turns_sha256 is over role, line feed, text and line feed of each turn, loss_sha256 over all
    learned text. in_order tells whether the roles take turns as the template wants.
    """
    read = read_conversations(format_conversations(turns, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
