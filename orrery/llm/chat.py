"""Format conversations for training from a declarative template.

A template names the marker of each role, which roles' texts count for the
loss, and which role may follow which. Each conversation becomes a list of
text segments, each with its loss flag; their concatenation is the training
text. Marker characters inside texts are escaped reversibly, so the turns can
be read back whatever the texts say.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and rules of a chat format.

    ``opening`` has ``{role}`` where the role stands, and ``closing`` ends a
    turn. Both start with ``mark``, which never occurs in an escaped text.
    ``follows`` maps a state, which is the last role or "start", to the roles
    that may come next.
    """

    mark: str = "<"
    opening: str = "<turn {role}>"
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self):
        before, _, after = self.opening.partition("{role}")
        if not (before.startswith(self.mark) and after and self.closing.startswith(self.mark)):
            raise ValueError("markers must start with the mark, and the role needs an end")
        if len(self.mark) != 1 or {self.mark, after[0]} & set("\\bma") or before == self.closing[: len(before)]:
            raise ValueError("the mark must be one character, and opening and closing must differ")

    def escape(self, text: Column) -> Column:
        """Every backslash becomes ``\\b`` and every mark ``\\m``."""
        return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit(self.mark), F.lit("\\m"))

    def unescape(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("\\m"), F.lit(self.mark)), F.lit("\\b"), F.lit("\\"))

    def escape_role(self, role: Column) -> Column:
        """As ``escape``, and what starts the role's end becomes ``\\a``."""
        return F.replace(self.escape(role), F.lit(self.opening.partition("{role}")[2][0]), F.lit("\\a"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(role, F.lit("\\a"), F.lit(self.opening.partition("{role}")[2][0])))


def _is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine; any step it doesn't know leads to a dead end."""
    steps = [F.lit(f"{state}\n{role}") for state, nexts in template.follows.items() for role in nexts]

    def step(state: Column, role: Column) -> Column:
        known = F.array_contains(F.array(*steps), F.concat(state, F.lit("\n"), role))
        return F.when(known, role).otherwise(F.lit("\n"))

    return F.aggregate(roles, F.lit("start"), step) != "\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """``(conversation, segments, valid)``, one row per conversation.

    ``segments`` is an array of ``(text, loss)``: for each turn its opening,
    its escaped text and its closing. ``valid`` says whether the roles came in
    an order that the template allows; conversations that don't are formatted
    all the same, for the caller to drop or keep.

    Turns are ordered by number; equal numbers by role and text, so repeated
    rows stay repeated. A null text is an empty one, a null role an empty name,
    which is never valid. Rows without a conversation id form one conversation.
    A conversation is one row of the result, so its turns must fit in a task.
    Other columns are ignored; an empty table gives an empty result.
    """
    own = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    before, _, after = template.opening.partition("{role}")

    def segments(t: Column) -> Column:
        opening = F.concat(F.lit(before), template.escape_role(t["role"]), F.lit(after))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    grouped = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(own)).alias("turns"))
    return grouped.select(
        "conversation",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _is_valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
    )


def training_text(segments: Column) -> Column:
    """The text that the segments make up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped."""
    return template.unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``(role, text)`` turns of a formatted text, found by its markers alone."""
    before, _, after = template.opening.partition("{role}")

    def turn(part: Column) -> Column:
        name = F.substring_index(part, after, 1)
        body = F.substr(part, F.length(name) + len(after) + 1)
        role = F.substr(name, F.lit(len(before) + 1))
        return F.struct(template.unescape_role(role).alias("role"), template.unescape(body).alias("text"))

    parts = F.split(formatted, "\\Q" + template.closing + "\\E", -1)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), turn)
