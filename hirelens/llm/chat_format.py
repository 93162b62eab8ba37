"""Conversations as training text: typed content parts, a reversible template and a loss mask.

A turn reads ``[INST]role[/INST]content</s>``. Control strings inside a role or a text get a
backslash after their first character, so they can't be mistaken for the template's own.
Images, audio and documents become placeholders; each part of a message has lines of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, CONTENT, END = "[INST]", "[/INST]", "</s>"
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}

#: A part of a message: ``text``, or a reference to an attachment and its size. Images have a
#: width and a height in pixels, audio has seconds, documents have pages.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
#: Tokens that stand for an image patch of 28 by 28 pixels, a second of audio and a page.
PATCH, PER_SECOND, PER_PAGE = 28, 12.5, 800

_CONTROL = r"/?INST\]|/?s>|IMG\]|AUDIO\]|DOC\]"


def escaped(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", r"$1$2$3")


def text_parts(text: Column) -> Column:
    """A message that is only text, as parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast("array<struct<kind: string, text: string>>")


def _by_kind(part: Column, visit: dict[str, Column], otherwise: Column) -> Column:
    for kind, value in visit.items():
        otherwise = F.when(part["kind"] == kind, value).otherwise(otherwise)
    return otherwise


def _flat(part: Column) -> Column:
    """What the part becomes in the text; an unknown kind counts as a document."""
    places = {kind: F.lit(mark) for kind, mark in PLACEHOLDERS.items()}
    return _by_kind(part, places | {"text": escaped(F.coalesce(part["text"], F.lit("")))}, F.lit(PLACEHOLDERS["document"]))


def _tokens(part: Column) -> Column:
    """Tokens that the part's placeholder expands to; unknown sizes count as 0."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    sizes = {"image": patches, "audio": F.ceil(part["seconds"] * PER_SECOND)}
    return F.coalesce(_by_kind(part, sizes, part["pages"] * F.lit(PER_PAGE)).cast("long"), F.lit(0))


def format_conversations(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans, attachments``, one row per conversation.

    ``messages`` has ``conv_id, turn, role, parts``; ``parts`` is an array of structs with
    ``kind`` and ``text``, or with all fields of ``PART``. Turns are in the order of ``turn``,
    null last; equal ones in the order of role and parts. A null role, text or list of parts is empty.

    ``loss_spans`` marks what the assistant wrote: the turn's place, and where in that turn's
    text the content starts (from 1) and how many characters it has. ``attachments`` lists for
    each placeholder, in order, the turn's place, kind, reference and expanded tokens.
    """
    kinds = messages.schema["parts"].dataType.elementType.names
    visited = messages.select(
        "conv_id",
        F.col("turn").isNull().alias("last"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform("parts", _flat), "\n"), F.lit("")).alias("content"),
        _attachments(F.col("parts")).alias("files") if "ref" in kinds else F.expr("cast(array() as array<struct<kind: string, ref: string, tokens: bigint>>)").alias("files"),
    )
    turns = visited.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("last", "turn", "role", "content", "files"))).alias("turns")
    )

    def head(turn: Column) -> Column:
        return F.concat(F.lit(ROLE), escaped(turn["role"]), F.lit(CONTENT))

    def span(turn: Column, place: Column) -> Column:
        content = F.struct(
            place.alias("turn"), (F.length(head(turn)) + 1).alias("start"), F.length(turn["content"]).alias("length")
        )
        return F.when(turn["role"] == "assistant", content)

    def files(turn: Column, place: Column) -> Column:
        return F.transform(turn["files"], lambda f: F.struct(place.alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))

    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(END))), "").alias("formatted"),
        F.filter(F.transform("turns", span), lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.transform("turns", files)).alias("attachments"),
    )


def _attachments(parts: Column) -> Column:
    found = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: ~p["kind"].eqNullSafe("text"))
    return F.transform(found, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))


def _turn_texts(formatted: Column) -> Column:
    """The turns of a formatted conversation, without their ends."""
    return F.filter(F.split(formatted, END), lambda t: t != "")


def read_turns(formatted: Column) -> Column:
    """``role, text`` of each turn of a formatted conversation."""

    def turn(text: Column) -> Column:
        parts = F.split(text, r"\[/INST\]", 2)
        role = F.substr(parts[0], F.lit(len(ROLE) + 1))
        return F.struct(unescaped(role).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(_turn_texts(formatted), turn)


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    turns = _turn_texts(formatted)
    return F.transform(loss_spans, lambda s: unescaped(F.substr(F.get(turns, s["turn"]), s["start"], s["length"])))
