"""Chat formatting: a state machine over roles and a declarative template.

The template says how a turn opens and closes, which roles may follow which,
and which roles are learned.  Each conversation becomes a list of text
segments with a loss flag.  Control strings inside a text are escaped by
lengthening the run of backslashes between ``<`` and ``|``, which undoes
exactly.  Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class Template:
    """Turn marks, role order and loss.

    ``follows`` maps a state (the previous role, or ``start``) to the roles
    allowed next; ``learned`` roles carry loss on their text; ``final`` are
    the roles a complete conversation may end on.
    """

    opening: str = OPEN
    closing: str = CLOSE
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    learned: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Text in which no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``valid``, ``end_state``.

    Turns are ordered by ``turn`` (nulls last), then role and text, so ties
    have one order.  A null role or text counts as empty.  ``valid`` tells
    whether the state machine accepts the roles; conversations that it rejects
    are formatted all the same.  Rows with a null ``conv_id`` form one
    conversation.  One conversation must fit in one row, as its text is one
    training example.
    """
    t = template or Template()
    steps = F.create_map(*(F.lit(x) for s, nexts in t.follows.items() for n in nexts for x in (f"{s}>{n}", n)))
    turn = F.struct(
        F.col("turn").isNull().alias("late"),
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda s, x: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(">"), x["role"])), F.lit("rejected")),
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda x: F.array(
                F.struct(F.concat(F.lit(t.opening), _escape_role(x["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(x["text"]).alias("text"), x["role"].isin(*t.learned).alias("loss")),
                F.struct(F.lit(t.closing + "\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return whole.select("conv_id", segments.alias("segments"), state.alias("end_state")).withColumn(
        "valid", F.col("end_state").isin(*t.final)
    )


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """Array of (role, text) read back from formatted text."""
    t = template or Template()
    parts = F.split(formatted, rf"\Q{t.opening}\E")
    tail = len(t.closing) + 1

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        body = F.substr(x, F.length(role) + 2, F.length(x) - F.length(role) - 1 - tail)
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations and describe what can be read back from them.

    Returns the number and digest of the turns, the characters under the loss
    mask with their digest, and the length of the formatted text.
    """
    done = format_conversations(turns, template).select(
        "conv_id",
        "valid",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    back = done.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
