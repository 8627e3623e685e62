"""Turn conversations into training text with a mask of what the model should learn.

A template names, for each role, the control strings around its turns, and which roles count for the loss.
A small state machine over the roles says whether the turns come in a valid order.  Control strings inside
a text are escaped, so that the formatted text can always be read back exactly, and no text can pose as a
turn.  Everything here is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """Declares the format.

    ``turns``: role -> (string before the text, string after it).  ``other`` is the same for any other role, whose
    name then stands before the text, closed by the third string.  ``learn``: roles under the loss mask.
    ``follows``: the state machine, state -> roles that may come next; a state is the last role.

    Control strings start with ``[`` or ``<``, have neither further on, and no backslash second."""

    turns: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[TEXT]")
    learn: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        for mark in self.marks():
            if not re.fullmatch(r"[\[<][^\[<\\][^\[<]*", mark):
                raise ValueError(f"not usable as a control string: {mark!r}")

    def marks(self) -> list[str]:
        return sorted({m for pair in self.turns.values() for m in pair} | set(self.other))

    def _inner(self) -> str:
        return "|".join(_quoted(m[1:]) for m in self.marks())

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of each control string; one more if some are there."""
        return F.regexp_replace(text, rf"([\[<])(\\*)({self._inner()})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([\[<])\\(\\*)({self._inner()})", "$1$2$3")


def _quoted(mark: str) -> str:
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", mark)


def _segments(template: Template, role: Column, text: Column) -> Column:
    """The pieces a turn is written as: array of (text, loss)."""

    def pieces(before: Column, after: Column, learned: bool) -> Column:
        made = [(before, False), (template.escape(text), learned), (after, False)]
        return F.array(*[F.struct(t.alias("text"), F.lit(on).alias("loss")) for t, on in made])

    start, close, middle = template.other
    cases = F.when(F.lit(False), pieces(F.lit(""), F.lit(""), False))
    for name, (before, after) in template.turns.items():
        cases = cases.when(role == name, pieces(F.lit(before), F.lit(after), name in template.learn))
    named = F.concat(F.lit(start), template.escape(role), F.lit(middle))
    return cases.otherwise(pieces(named, F.lit(close), False))


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``segments`` (array of text and loss flag), ``formatted`` (their texts joined) and ``valid`` (whether
    the state machine accepts the order of the roles).  Turns are ordered by ``turn``, NULL first, then by role
    and text, so repeated turn numbers have a fixed order too.  NULL roles and texts count as empty; NULL
    ``conv_id`` is a conversation of its own.  Invalid conversations are formatted like others: drop them by
    ``valid``.  Other columns are not used."""
    template = template or Template()
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"))
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles])
    order = F.aggregate(
        "_turns",
        F.lit(START),
        lambda state, t: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), t.role)), t.role),
    )
    segments = F.flatten(F.transform("_turns", lambda t: _segments(template, t.role, t.text)))
    written = gathered.select("conv_id", order.isNotNull().alias("valid"), segments.alias("segments"))
    return written.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_back(formatted: Column, template: Template | None = None) -> Column:
    """The turns of a formatted text: array of (role, text, loss)."""
    template = template or Template()
    start, close, middle = template.other
    pairs = {**template.turns, None: (start, close)}
    pattern = "(?s)" + "|".join(f"{_quoted(before)}.*?{_quoted(after)}" for before, after in pairs.values())

    def turn(written: Column) -> Column:
        def result(role: Column, text: Column, learned: bool) -> Column:
            return F.struct(role.alias("role"), template.unescape(text).alias("text"), F.lit(learned).alias("loss"))

        def inside(before: str, after: str) -> Column:
            return F.substring(written, F.lit(len(before) + 1), F.length(written) - len(before) - len(after))

        named = inside(start, close)
        at = F.instr(named, middle)
        role = template.unescape(F.substring(named, F.lit(1), at - 1))
        rest = result(role, F.substring(named, at + len(middle), F.length(named)), False)
        cases = F.when(F.lit(False), rest)
        for name, (before, after) in template.turns.items():
            cases = cases.when(written.startswith(before), result(F.lit(name), inside(before, after), name in template.learn))
        return cases.otherwise(rest)

    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(0)), turn)


def conversation_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Format conversations and report on each what its formatted text says: the turns, the text under the
    loss mask, and the length."""
    made = format_conversations(turns, template).withColumn("_read", read_back(F.col("formatted"), template))
    whole = F.array_join(F.transform("_read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("_read", lambda t: t.loss), lambda t: t.text), "")
    return made.select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
