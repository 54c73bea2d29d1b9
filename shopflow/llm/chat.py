"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds what a chat client sent: streamed parts of messages, edits that
replace a message, and regenerations that start it anew. The events of each
message are folded in order of their sequence numbers, and the messages of a
conversation are rendered with turn marks and a mask of the text to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_LINE_BREAK = "<|line|>"  # in a role, which ends with its line


def escape(text: Column) -> Column:
    """Take the meaning of control strings from a text: every ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message_id``, ``seq`` of the first event, ``role`` and ``text`` of every message.

    ``events`` has ``conv_id``, ``seq``, ``message_id``, ``role``, ``event`` and
    ``text``. ``delta`` appends its text, ``edit`` replaces the message by its
    text, ``regenerate`` empties it. Null texts count as empty, unknown events
    change nothing, a null ``seq`` comes first, and the first role that is not
    null holds. An event that was logged twice counts once if all its columns
    are equal; events of equal ``seq`` apply in order of event and text.
    """
    one = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    ordered = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(one)).alias("log"))
    # Only what follows the last edit or regeneration is left of a message.
    return ordered.selectExpr(
        "conv_id", "message_id", "array_min(transform(log, e -> e.seq)) as seq",
        "get(filter(transform(log, e -> e.role), r -> r is not null), 0) as role",
        """array_join(transform(filter(
               slice(log, greatest(1, array_max(transform(log, (e, i) ->
                   if(e.event in ('edit', 'regenerate'), i + 1, 1)))), size(log)),
               e -> e.event in ('delta', 'edit')), e -> e.text), '') as text""")


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` to learn (``start``, ``length``, code points).

    ``messages`` has ``conv_id``, ``seq``, ``message_id``, ``role`` and ``text``;
    they are rendered by ``seq``, null first, then role, text and id. The mask
    covers the text of every assistant message without its marks. Null roles and
    texts are rendered as empty. All messages without a ``conv_id`` form one
    conversation.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(_LINE_BREAK)),
                    F.lit("\n"))
    turns = messages.select(
        "conv_id", F.struct("seq", "role", "text", "message_id").alias("place"), head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), (F.col("role") == "assistant").alias("learn"))
    turn = F.struct("place", F.concat("head", "body", F.lit(END + "\n")).alias("rendered"),
                    F.length("head").alias("head"), F.length("body").alias("body"), "learn")
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).selectExpr(
        "conv_id", "array_join(turns.rendered, '') as formatted",
        """aggregate(turns, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>)),
               (done, t) -> named_struct('at', done.at + length(t.rendered), 'spans', if(t.learn,
                   concat(done.spans, array(named_struct('start', done.at + t.head, 'length', t.body))), done.spans)),
               done -> done.spans) as loss_spans""")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered chat as an array of ``role`` and ``text``, with control strings restored."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.length(formatted) + 1)
    role = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(role(part), F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(part, F.length(role(part)) + 2,
                             F.length(part) - F.length(role(part)) - 2 - len(END))).alias("text")))
