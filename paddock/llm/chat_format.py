"""Chat logs as training text: events become final messages, messages become one formatted text.

A chat service logs events, not messages: a message is opened, its text is streamed
bit by bit, edited or generated again. The log of a conversation, in order of its
events, tells which version of a message is the last one; only that version is
formatted. Marks around each turn begin with ``<|``. Where a text holds that pair
itself, with or without backslashes between the two characters, it gets one
backslash more, so no text can pass for a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROLE, TEXT, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: Actions of an event: the first two add to a text, the last two begin it anew.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """The last version of every message: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (orders the messages of a conversation),
    ``seq`` (orders the events of a message), ``action``, ``role`` and ``text``; other
    columns are not used. An ``edit`` brings the whole new text and ``regenerate``
    starts over from its own text; ``open`` and ``delta`` add to what there is. Events
    that arrive twice count once, in any order of arrival. A null text adds nothing.
    The role is that of the first event that names one; null if none does.
    """
    log = Window.partitionBy("conv_id").orderBy("message", "seq")
    renewed = F.count_if(F.col("action").isin(EDIT, REGENERATE)).over(log.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    event = F.struct(renewed.alias("version"), "seq", "action", "text")
    kept = events.select("conv_id", "message", event.alias("event"), F.when(F.col("role").isNotNull(), F.struct("seq", "role")).alias("named"))
    messages = kept.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set("event")).alias("events"), F.max("event.version").alias("last"), F.min("named").alias("named")
    )
    parts = F.filter("events", lambda e: e["version"] == F.col("last"))
    return messages.select("conv_id", "message", F.col("named.role").alias("role"), F.array_join(F.transform(parts, lambda e: e["text"]), "").alias("text"))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, whose texts in a row are the formatted conversation.

    ``loss`` marks the segments to train on: the texts of ``trained_role``. A
    conversation is one value, so its text has to fit one. A null role or text is
    formatted as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    turn = F.array(
        segment(F.concat(F.lit(ROLE), escape(role), F.lit(TEXT)), F.lit(False)), segment(escape(text), role == trained_role), segment(F.lit(END), F.lit(False))
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", turn.alias("turn")))).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, each a struct of ``role`` and ``text``, as they were before formatting."""
    ends = F.split(text, r"<\|eot_id\|>")
    halves = F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda t: F.split(t, r"<\|end_header_id\|>\n\n", 2))
    return F.transform(halves, lambda h: F.struct(unescape(F.substring(h[0], len(ROLE) + 1, 1 << 30)).alias("role"), unescape(h[1]).alias("text")))


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))
