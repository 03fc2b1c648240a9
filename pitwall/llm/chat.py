"""Rebuilding chat messages from an event log and rendering conversations for training.

The log holds, for each conversation, numbered events of its messages: a new
message, a streamed piece of text, an edit or a regeneration, which both start
the text anew. Folding the events in order gives the final messages.

In the rendered text a turn is ``<|role|>`` + text + ``<|end|>``. Control
strings inside texts get a backslash after their first character, one more if
they have some already, so taking one away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What models read as control strings, without the first character: own marks and those of common templates.
CONTROL = r"(/?s>|/?INST\]|/?SYS>>|\|[^|<>]*\|>)"
TURN_END = "<|end|>"
FRESH_TEXT = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Make control strings harmless; ``unescape`` undoes it."""
    return F.regexp_replace(text, r"([<\[])(\\*)(?=" + CONTROL + ")", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(?=" + CONTROL + ")", r"$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): final messages from events (conv_id, seq, turn, role, kind, piece).

    A message is the text of its last ``message``, ``edit`` or ``regenerate``
    event and of all ``delta`` events after it, in ``seq`` order. Deltas before
    any such event start from an empty text; NULL pieces are empty; an event
    sent twice (same ``seq``) counts once; other kinds are ignored.
    """
    message = ["conv_id", "turn"]
    events = events.where(F.col("kind").isin("delta", *FRESH_TEXT)).select(*message, "seq", "role", "kind", "piece") \
        .dropDuplicates([*message, "seq"])
    restart = F.max(F.when(F.col("kind").isin(*FRESH_TEXT), F.col("seq"))).over(Window.partitionBy(*message))
    live = events.withColumn("restart", restart).where("restart IS NULL OR seq >= restart")
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("piece", F.lit("")).alias("piece"))))
    return live.groupBy(*message).agg(F.min_by("role", "seq").alias("role"), F.array_join(pieces["piece"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): one text per conversation and the spans a model learns from.

    Spans (start, end, in code points) cover the texts of assistant turns. Turns
    are ordered by ``turn``. A NULL role is an empty one, a NULL text is empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.select(
        "conv_id", "turn", F.concat(F.lit("<|"), F.regexp_replace(role, r"([\\|])", r"\\$1"), F.lit("|>")).alias("opening"),
        escape(text).alias("text"), (role == "assistant").alias("learn"))
    order = Window.partitionBy("conv_id").orderBy("turn", "opening", "text")
    length = F.length("opening") + F.length("text") + len(TURN_END)
    turns = turns.withColumns({"number": F.row_number().over(order), "end": F.sum(length).over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - len(TURN_END)})
    span = F.when(F.col("learn"), F.struct((F.col("end") - F.length("text")).cast("int").alias("start"), F.col("end").cast("int").alias("end")))
    body = F.concat("opening", "text", F.lit(TURN_END))
    whole = F.sort_array(F.collect_list(F.struct("number", body.alias("body"))))
    return turns.groupBy("conv_id").agg(F.array_join(whole["body"], "").alias("formatted"),
                                        F.sort_array(F.collect_list(span)).alias("loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text), parsed from the formatted text alone."""
    parts = F.regexp_extract_all("formatted", F.lit(r"(?s)<\|((?:[^\\|]|\\.)*)\|>(.*?)<\|end\|>"), F.lit(0))
    mark = r"(?s)^<\|((?:[^\\|]|\\.)*)\|>(.*)<\|end\|>$"
    return rendered.withColumn("turns", F.transform(parts, lambda p: F.struct(
        F.regexp_replace(F.regexp_extract(p, mark, 1), r"\\(.)", "$1").alias("role"),
        unescape(F.regexp_extract(p, mark, 2)).alias("text"))))


def format_report(events: DataFrame) -> DataFrame:
    """Digests of every formatted conversation's turns and learned text, read back from the rendered text."""
    done = read_back(render(fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
