"""Rebuild conversations from event logs and render them for training."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Template: each turn is <turn>role<says>text</turn> and a line feed.
TURN = re.compile(r"<turn>([^<]*(?:<\\[^<]*)*)<says>([^<]*(?:<\\[^<]*)*)</turn>\n")


def escape(text: Column) -> Column:
    r"""Put a backslash after every ``<`` and every backslash, so no control string can occur in a text."""
    return F.regexp_replace(text, r"([<\\])", r"$1\\")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"([<\\])\\", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log of ``conv_id, seq, message, role, kind, text`` events.

    Within a message, in order of ``seq``: ``delta`` appends its text;
    ``edit`` and ``regenerate`` discard what was there and start with theirs.
    Events are folded per message, so a long conversation is spread over tasks.
    A null text is empty; the first role that isn't null is the message's;
    events of one ``seq`` are ordered by kind and text.
    """
    restarts = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(restarts, event)).alias("restart"), F.array_sort(F.collect_list(event)).alias("log"))
    live = F.filter("log", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(live, lambda e: e.text), "").alias("text"))


def render_chats(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that count towards the loss.

    ``messages`` has ``conv_id, message, role, text``; messages are ordered by
    ``message``.  Returns ``conv_id``, ``formatted`` and ``loss``: start and
    length, in characters of ``formatted``, of each text of ``learn_role``.
    Texts and roles are escaped, so :func:`read_turns` returns them exactly.
    Null roles and texts are empty.  Offsets come from running sums over the
    rendered turns, so only the finished text of a conversation is held whole.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    head = F.concat(F.lit("<turn>"), escape(role), F.lit("<says>"))
    parts = messages.select("conv_id", "message", role.alias("role"), head.alias("head"), escape(text).alias("body"))
    parts = parts.withColumn("piece", F.concat("head", "body", F.lit("</turn>\n")))
    order = Window.partitionBy("conv_id").orderBy("message", "piece").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("at", F.sum(F.length("piece").cast("long")).over(order) - F.length("piece"))
    span = F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    # "at" rises with the turns, as no piece is empty
    return parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learn_role, span))).alias("loss"),
    ).select("conv_id", F.array_join("turns.piece", "").alias("formatted"), "loss")
