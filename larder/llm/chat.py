"""Training text from chat logs: fold each conversation's events into final messages, then render them.

A log row (``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``) changes the
message at one turn: a ``delta`` appends text, an ``edit`` replaces it, and a
``regenerate`` starts it again.  Messages fold apart from each other, so a long
conversation is spread over tasks until its final messages are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Kinds of event after which only later text counts.
RESTARTS = ("edit", "regenerate")
# Strings that tokenizers of chat models take for control tokens, after their first character.
_CONTROL = r"(/?s>|/?INST\]|\|im_start\|>|\|im_end\|>)"


def escape(text: Column) -> Column:
    """``text`` without any control string: a backslash is added after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``role``, ``text`` after all its events in order of ``seq``.

    An event delivered twice counts once.  Null texts are empty, a null kind is
    a delta, and the last event that names a role decides it (none: empty).
    """
    log = F.array_sort(F.collect_set(F.struct("seq", "kind", "role", "text")))
    folded = events.groupBy("conv_id", "turn").agg(log.alias("log"))
    restarts = F.filter("log", lambda e: e["kind"].isin(*RESTARTS))
    named = F.filter("log", lambda e: e["role"].isNotNull())
    return (folded.withColumn("since", F.try_element_at(restarts, F.lit(-1))["seq"])
            .withColumn("live", F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since"))))
            .select("conv_id", "turn", F.coalesce(F.try_element_at(named, F.lit(-1))["role"], F.lit("")).alias("role"),
                    F.array_join(F.transform("live", lambda e: e["text"]), "").alias("text")))


def rendered(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id`` and ``segments``: the conversation's text in pieces, each with ``loss`` for what a model learns.

    Messages stand in order of ``turn`` (null first).  The joined pieces are the
    training text; only the messages of ``learned`` roles are under the loss.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))

    def pieces(m: Column) -> Column:
        role = F.replace(F.replace(m["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        head = F.concat(F.lit(START), escape(role), F.lit("\n"))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (head, F.lit(False)), (escape(m["text"]), m["role"].isin(*learned)), (F.lit(END), F.lit(False)))])

    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")))


def joined(segments: Column) -> Column:
    """The training text of ``segments``."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_back(formatted: Column) -> Column:
    """The messages (``role``, ``text``) of a training text, exactly as they were rendered."""
    def message(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.regexp_replace(F.regexp_replace(unescape(head), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - 1 - len(END))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), message)


def formatted(events: DataFrame) -> DataFrame:
    """Event logs to ``conv_id`` and ``segments``; an empty log gives no rows."""
    return rendered(final_messages(events))
