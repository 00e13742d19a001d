"""Chat formatting from an event log.

A conversation is stored as events: a message is opened, grows by streamed
deltas, may be edited, or generated anew.  The log is folded into the final
messages, and those are rendered into one training text with a loss mask over
the assistant's words.

Rendered, a turn is ``<s>[INST]role[/INST]text</s>``.  Where a text holds one of
these marks itself, a backslash goes behind its first character (and one more
where backslashes stand there already), so no text can forge a mark and
:func:`read_turns` gives back every text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(?=\\*(/?s>|/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(?=\\*(/?s>|/?INST\]))", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id, turns`` with ``turns`` in order.

    ``events`` has ``conv_id, message_id, turn, sequence, kind, role, text``.  By
    sequence, a ``message``, ``edit`` or ``regenerate`` sets a message's text and a
    ``delta`` adds to it; null texts are empty.  The last role that is named
    counts.  Messages are ordered by turn (null first), ties by role and text.
    """
    event = F.struct("sequence", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    messages = events.groupBy("conv_id", "message_id").agg(
        F.min("turn").alias("turn"), F.sort_array(F.collect_list(event)).alias("log"))
    log = F.col("log")
    resets = F.filter(F.sequence(F.lit(1), F.size(log)), lambda i: F.element_at(log, i)["kind"] != DELTA)
    start = F.coalesce(F.array_max(resets), F.lit(1))
    role = F.element_at(F.filter(log["role"], lambda r: r.isNotNull()), -1)
    final = messages.select("conv_id", F.struct(
        "turn", F.coalesce(F.when(F.size(F.filter(log["role"], lambda r: r.isNotNull())) > 0, role), F.lit("")).alias("role"),
        F.array_join(F.slice(log, start, F.size(log))["text"], "").alias("text")).alias("message"))
    return final.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: the text and the ``[start, end)`` code points that are trained on."""
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<s>[INST]"), escape(t["role"]), F.lit("[/INST]")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len("</s>")).alias("at"),
                        F.when(piece["trained"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return (conversations.select("conv_id", pieces.alias("pieces"))
            .select("conv_id",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "").alias("formatted"),
                    F.aggregate("pieces", empty, advance)["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation."""
    turns = F.filter(F.split(formatted, "</s>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len("<s>[INST]") + 1, 2**31 - 1), "[/INST]", 1)).alias("role"),
        unescape(F.substring_index(t, "[/INST]", -1)).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before rendering."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def message_events(conversations: DataFrame) -> DataFrame:
    """Rows of finished turns (``conv_id, turn, role, text``) as an event log: each row opens a message of its own."""
    return conversations.select("conv_id", F.monotonically_increasing_id().alias("message_id"), "turn",
                                F.col("turn").alias("sequence"), F.lit(MESSAGE).alias("kind"), "role", "text")


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    rendered = render(fold_events(message_events(conversations)))
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                           read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """All stored conversations, formatted."""
    return format_digests(spark.read.parquet(f"{root}/conversations.parquet"))
