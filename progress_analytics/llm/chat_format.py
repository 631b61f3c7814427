"""Formats conversations for training, with typed content and a loss mask.

A message's content is a list of typed parts.  Text stays text; an image, an
audio clip or a document leaves a placeholder, and is listed with its reference
and the number of tokens that the placeholder will expand to.  Everything runs
on built-in functions.

Control strings all begin with ``<|``.  In a text, each ``<`` that is followed
by any number of backslashes and a ``|`` gets one backslash more, so no text
can forge a turn, and removing one backslash restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens for each unit of an attachment: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
#: Characters that a role can't hold as they are.
ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_text(role: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    for plain, code in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _role_from(text: Column) -> Column:
    for plain, code in reversed(ROLE_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A message content of one text part."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("double").alias("units"),
        )
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _join_texts(content: Column) -> Column:
    """Neighbouring text parts as one, so that no control string can hide in two of them."""

    def add(parts: Column, part: Column) -> Column:
        last = F.get(parts, F.size(parts) - 1)
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.struct(part["type"].alias("type"), text.alias("text"), part["ref"].alias("ref"), part["units"].alias("units"))
        both = last["type"].eqNullSafe("text") & part["type"].eqNullSafe("text")
        before = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
        return F.when(both, F.concat(before, F.array(joined))).otherwise(F.concat(parts, F.array(part)))

    return F.when(F.size(content) < 2, content).otherwise(F.aggregate(content, F.slice(content, 1, 0), add))


def _visit(part: Column, learned: Column) -> Column:
    """A part as a segment: escaped text, or a placeholder that is never learned.

    Only known types name their placeholder; another one could forge a mark.
    """
    is_text = part["type"].eqNullSafe("text")
    name = F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"]).when(part["type"].isNull(), "").otherwise("other")
    placeholder = F.concat(F.lit("<|"), name, F.lit("|>"))
    return _segment(
        F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder), learned & is_text
    )


def _attachment(part: Column, turn: Column) -> Column:
    tokens = F.lit(1)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        units = F.coalesce(part["units"], F.lit(1.0))
        tokens = F.when(part["type"] == kind, F.ceil(units * per_unit).cast("long")).otherwise(tokens)
    return F.struct(turn.alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "content",
    learn_from: str = "assistant",
) -> DataFrame:
    """(conversation, segments, attachments, formatted): one row per conversation.

    ``content`` is an array of (type, text, ref, units).  ``segments`` are the
    parts of ``formatted`` in order, each with its place in the loss mask: only
    text of role ``learn_from`` is learned.  ``attachments`` lists (turn, type,
    ref, tokens) in the order of the placeholders; unknown types and null units
    count as one unit or token.

    Messages stand in order of turn; equal turns, repeated rows included, are
    ordered by role and content.  A null role, content or text is empty; null
    conversation ids form one conversation.  Messages are formatted where they
    are, then one conversation's are put together, since it is one text.
    """
    learned = F.col(role).eqNullSafe(learn_from)
    parts = F.coalesce(F.col(content), F.expr(f"slice(`{content}`, 1, 0)"), F.array())
    head = _segment(F.concat(F.lit(TURN), _role_text(F.col(role)), F.lit("\n")), F.lit(False))
    tail = _segment(F.lit(END), F.lit(False))
    rows = messages.withColumn(content, _join_texts(parts)).select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.col(role).alias("role"),
            F.concat(F.array(head), F.transform(content, lambda p: _visit(p, learned)), F.array(tail)).alias("segments"),
            F.transform(
                F.filter(content, lambda p: ~p["type"].eqNullSafe("text")), lambda p: _attachment(p, F.col(turn))
            ).alias("attachments"),
        ).alias("message"),
    )
    joined = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    return joined.select(
        F.col("conversation").alias(conversation),
        F.flatten("messages.segments").alias("segments"),
        F.flatten("messages.attachments").alias("attachments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, TURN.replace("|", r"\|")), lambda piece, place: place > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(_role_from(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted text and loss mask.

    ``messages`` has conv_id, turn, role and text.
    """
    formatted = format_conversations(messages.withColumn("content", text_part(F.col("text"))))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
