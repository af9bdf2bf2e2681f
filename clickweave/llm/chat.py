"""Chat formatting: turns of a conversation become one training text with a loss mask.

A template states how a turn is written, which roles may follow each other and which texts the
model learns.  The role order is checked by a finite-state machine, and everything runs as
built-in DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    A turn reads ``open`` + label of the role + ``colon`` + text + ``close``.  Roles without a
    label are written as they are.  ``moves`` maps a state to the roles it accepts and the state
    each leads to; a conversation begins in ``start``.  Texts of ``learned`` roles carry loss.
    """

    open: str = "### "
    colon: str = ": "
    close: str = "</turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant"})
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    start: str = "start"
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # No tail of a text may join the head of ``close`` to form an earlier ``close``.
        if self.close[0] in self.close[1:] or len(self.close) < 2:
            raise ValueError("close needs two characters or more and a first one that is unique")
        if ESCAPE in self.open + self.colon + self.close + "".join(self.labels.values()):
            raise ValueError("control strings can't hold the escape character")
        if len(set(self.labels.values())) < len(self.labels):
            raise ValueError("two roles have the same label")

    def controls(self) -> list[str]:
        """Strings that mean something to a reader of the format."""
        return [self.close.strip(), self.close,
                *(f"{self.open}{label}{self.colon}" for label in self.labels.values())]


def escape(text: Column, controls: list[str]) -> Column:
    """Double every escape character and put one after the first character of each control string.

    The result holds no control string, and ``unescape`` gives the text back.
    """
    breaks = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls)
    return F.regexp_replace(text, F.lit(rf"\\|{breaks}"), F.lit(r"\\$0"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"(?s)\\(.)"), F.lit("$1"))


def _lookup(table: dict[str, str], key: Column) -> Column:
    pairs = [F.lit(x) for item in table.items() for x in item]
    return F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("string")


def _role_label(template: ChatTemplate, role: Column) -> Column:
    """The label of a known role; other roles are escaped, and marked where they equal a label."""
    plain = escape(role, [template.colon, *template.controls()])
    taken = role.isin(*template.labels.values()) | role.startswith("=")
    return F.coalesce(_lookup(template.labels, role),
                      F.when(taken, F.concat(F.lit("="), plain)).otherwise(plain))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Returns conv_id; ``valid``, whether the roles follow the template's moves to their end;
    ``first_bad`` (int, 0-based position of the first role that doesn't, else null); and
    ``segments``, an array of (text, loss) whose texts joined give the formatted conversation.

    Turns are taken by number, those without a number last; repeated numbers keep all their rows,
    by role and text.  A null role or text counts as empty.  Conversations with a bad order are
    formatted too, so that the caller decides.  A null conv_id is one conversation.  An empty
    table gives an empty result; other columns are ignored.  A conversation is one training
    example and so must fit in a row.
    """
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn"), role.alias("role"),
        text.alias("text")))).alias("turns"))

    steps = {f"{state}\n{r}": after for state, roles in template.moves.items()
             for r, after in roles.items()}

    def move(seen: Column, turn: Column) -> Column:
        after = _lookup(steps, F.concat(seen["state"], F.lit("\n"), turn["role"]))
        return F.struct(after.alias("state"),
                        (seen["passed"] + F.when(after.isNull(), 0).otherwise(1)).alias("passed"))

    passed = F.aggregate("turns", F.struct(F.lit(template.start).alias("state"),
                                           F.lit(0).alias("passed")), move, lambda s: s["passed"])

    def write(turn: Column) -> Column:
        head = F.concat(F.lit(template.open), _role_label(template, turn["role"]),
                        F.lit(template.colon))
        parts = ((head, F.lit(False)),
                 (escape(turn["text"], template.controls()), turn["role"].isin(*template.learned)),
                 (F.lit(template.close), F.lit(False)))
        return F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts))

    return chats.select(
        "conv_id", (passed == F.size("turns")).alias("valid"),
        F.when(passed < F.size("turns"), passed).alias("first_bad"),
        F.flatten(F.transform("turns", write)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The texts under the loss mask, unescaped and joined with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def parse_chat(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted conversation: array of (role, text), as they were given."""
    template = template or ChatTemplate()
    roles = {label: role for role, label in template.labels.items()}

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, template.colon, 1)
        label = F.substring(head, F.lit(len(template.open) + 1), F.length(head))
        other = F.when(label.startswith("="), F.substring(label, F.lit(2), F.length(label)))
        text = F.substring(turn, F.length(head) + len(template.colon) + 1, F.length(turn))
        return F.struct(F.coalesce(_lookup(roles, label), unescape(F.coalesce(other, label)))
                        .alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, re.escape(template.close))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def chat_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Counts and digests of each formatted conversation, read back from its written form.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the learned texts.  They tell whether a corpus changed between runs.
    """
    chats = format_chats(turns, template).select(
        "conv_id", "valid", "first_bad", formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    read = chats.withColumn("turns", parse_chat(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "first_bad")
