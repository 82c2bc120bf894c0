"""Chats as training text: typed parts become ordered placeholders, texts can't forge a turn.

A turn reads ``<|turn|>role<|text|>content<|end|>``. Inside roles and texts every ``<``
that some backslashes and a ``|`` follow gets one more backslash, so no text holds a
control string, other texts stay as they are, and taking one backslash away restores
them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message."""
    named = {"kind": F.lit("text"), "text": text}
    fields = [f.split(":") for f in PART[7:-1].split(",")]
    return F.array(F.struct(*(named.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields)))


def _placeholder(kind: Column) -> Column:
    """``<|kind|>``, with a sign more where that would be a control string."""
    name = F.regexp_replace(kind, "[^A-Za-z0-9_]", "_")
    taken = F.concat(F.lit("<|"), name, F.lit("|>")).isin(TURN, TEXT, END)
    return F.concat(F.lit("<|"), name, F.when(taken, "_").otherwise(""), F.lit("|>"))


def _content(parts: Column, is_text: Callable[[Column], Column]) -> Column:
    """Texts and placeholders of a message in their order.

    Texts that follow each other are escaped as one, or their pieces could add up to a control string.
    """
    def add(so_far: Column, part: Column) -> Column:
        text = F.concat(so_far["text"], F.when(is_text(part), F.coalesce(part["text"], F.lit(""))).otherwise(""))
        closed = F.concat(so_far["done"], escape(so_far["text"]), _placeholder(part["kind"]))
        return F.when(is_text(part), F.struct(so_far["done"].alias("done"), text.alias("text"))).otherwise(
            F.struct(closed.alias("done"), F.lit("").alias("text")))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, add, lambda end: F.concat(end["done"], escape(end["text"])))


def format_chats(messages: DataFrame, patch: int = 28, tokens_per_second: float = 25.0, tokens_per_page: int = 1024) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, parts of type ``PART``).

    ``formatted`` joins the turns, by turn number and equal numbers by role and content.
    ``attachments`` lists for each placeholder, in order, its turn (from 0), kind, ref and
    the number of tokens it expands to: image patches of ``patch`` pixels square, audio by
    its seconds, documents by their pages, at least one; ``attachment_tokens`` is their sum.
    ``loss`` holds the trained spans, all content of assistant turns: the turn, and start
    and length in characters within that turn. Null parts, texts and roles are empty; a part
    of unknown kind becomes a placeholder of that kind with one token; kinds named like a
    control string (``turn``, ``end``) get a ``_`` behind their name.
    """
    part_count = lambda p: F.greatest(F.lit(1), F.coalesce(
        F.when(p["kind"] == "image", F.ceil(p["width"] / patch) * F.ceil(p["height"] / patch))
        .when(p["kind"] == "audio", F.ceil(p["seconds"] * tokens_per_second))
        .when(p["kind"] == "document", p["pages"].cast("long") * tokens_per_page), F.lit(1))).cast("long")
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        _content(parts, is_text).alias("content"),
        F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.struct(
            p["kind"].alias("kind"), p["ref"].alias("ref"), part_count(p).alias("tokens"))).alias("attachments"))
    turns = turns.withColumn("head", F.concat(F.lit(TURN), escape("role"), F.lit(TEXT)))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("turn", "role", "content", "head", "attachments"))).alias("turns"))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["content"]).alias("length"),
        (t["role"] == "assistant").alias("trained")))
    attached = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attachments"], lambda a: F.struct(
        i.alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["trained"]), lambda s: s.dropFields("trained")).alias("loss"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they stand there, without their end marks."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.slice(turns, F.lit(1), F.size(turns) - 1)


def turn_role(turn: Column) -> Column:
    return unescape(F.substring(F.substring_index(turn, TEXT, 1), F.lit(len(TURN) + 1), F.length(turn)))


def turn_text(turn: Column) -> Column:
    """Content of a turn without escapes; placeholders stay."""
    return unescape(F.substring_index(turn, TEXT, -1))


def trained_text(turns: Column, loss: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing between spans."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(F.get(turns, s["turn"]), s["start"] + 1, s["length"]))), "")
