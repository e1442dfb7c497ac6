"""Rebuild conversations from their event log and render them for training.

A log row says what happened to one message: ``open`` (names the role),
``delta`` (adds streamed text), ``edit`` (replaces the text) or ``regenerate``
(drops the text; new deltas follow). Events of a message are folded in sequence
order; what precedes the last ``edit`` or ``regenerate`` does not count.

A message is rendered as ``<s>role``, a line break, the text and `` </s>``.
Control strings inside a text get a backslash in front, and one that already has
backslashes gets one more, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that mean something to a chat template.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]"]
_ANY = "(?:" + "|".join(c.replace("[", r"\[").replace("]", r"\]") for c in CONTROLS) + ")"
END = " </s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{_ANY})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{_ANY})", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per message, ``conv_id, message, role, text``, after all its events.

    Events may repeat (deliveries with one ``seq`` count once). NULL text is
    empty; an unknown kind has no effect. A message without ``open`` has a NULL role.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    fresh = F.coalesce(F.array_max(F.transform(F.filter("log", lambda e: e["kind"].isin("edit", "regenerate")), lambda e: e["seq"])),
                       F.lit(-(1 << 62)))
    live = F.filter("log", lambda e: (e["seq"] >= F.col("fresh")) & e["kind"].isin("delta", "edit"))
    roles = F.filter("log", lambda e: e["kind"] == "open")
    return folded.withColumn("fresh", fresh).select(
        "conv_id", "message", F.try_element_at(roles, F.lit(1))["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_conversations(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, loss``.

    ``events`` needs ``conv_id, message, seq, kind, role, text``; other columns
    are ignored. Messages are in the order of ``message``. ``loss`` lists the
    ``start`` and ``length`` (characters) of every text of the role ``learn`` in
    ``formatted``. NULL roles render as an empty role, and NULL ids of
    conversations as one conversation.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", " ")
    turns = fold_events(events).select("conv_id", "message", F.col("role") == learn, role, escape(F.col("text"))).toDF(
        "conv_id", "message", "learn", "role", "body")
    head = F.concat(F.lit("<s>"), "role", F.lit("\n"))
    turns = turns.select("conv_id", "message", "learn", F.length("body").alias("length"), F.length(head).alias("head"),
                         F.concat(head, "body", F.lit(END)).alias("turn"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("turn").cast("long")).over(before) - F.length("turn") + F.col("head")
    turns = turns.select("conv_id", F.struct("message", "turn", "learn", start.alias("start"), "length").alias("turn"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]),
                        lambda t: F.struct(t["start"].alias("start"), t["length"].cast("long").alias("length")))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` of every message of a rendered conversation."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(4)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
