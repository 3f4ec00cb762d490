"""Chat formatting: typed content parts become one marked-up text for each conversation, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: Tokens that one unit of an attachment stands for: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

# Control strings of this template and of common ones: <|...|>, <s>, </s>, <<SYS>>, [INST] and their
# closing forms. Their first character is escaped, also where a text ends in the middle of one.
ANGLE = r"<(?=\||/?s>|</?SYS>>|[^>]{0,7}\z)"
BRACKET = r"\[(?=/?INST\]|[^\]]{0,5}\z)"
ESCAPES = (("<", "&lt;"), ("[", "&#91;"), ("\n", "&#10;"))
AMPERSAND = r"&(?=amp;|lt;|#91;|#10;|[^;]{0,3}\z)"


def escape(text: Column) -> Column:
    """The text without control strings; unescape gives it back exactly."""
    plain = F.regexp_replace(text, AMPERSAND, "&amp;")
    return F.regexp_replace(F.regexp_replace(plain, ANGLE, "&lt;"), BRACKET, "&#91;")


def unescape(text: Column) -> Column:
    for raw, escaped in ESCAPES:
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def text_parts(text: Column) -> Column:
    """A plain text as the only part of a message."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("long").alias("units"),
        )
    )


def flattened(part: Column) -> Column:
    """What a part leaves in the text: its escaped text, or a placeholder with its type."""
    placeholder = F.when(part["type"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.coalesce(placeholder, F.lit("<|attachment|>"))
    )


def attachment(part: Column) -> Column:
    """Type, reference and token count of a part that is not text."""
    tokens = F.lit(0)
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = F.when(part["type"] == kind, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """(conversation, formatted, loss_spans, attachments) for every conversation.

    parts: array of (type, text, ref, units). Messages are ordered by turn, those
    of one turn by role and content. loss_spans are the [first, last) code
    points of the assistant's messages in `formatted`; attachments are in the
    order of their placeholders. Null roles, texts and part lists count as
    empty, a part of unknown type is a plain attachment without tokens.
    """
    listed = F.coalesce(F.col(parts), F.array().cast(messages.schema[parts].dataType))
    name = F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    rendered = messages.select(
        F.col(conversation).alias("_conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.concat(F.lit(TURN), name, F.lit("\n")).alias("_head"),
        F.array_join(F.transform(listed, flattened), "").alias("body"),
        F.transform(F.filter(listed, lambda part: ~part["type"].eqNullSafe("text")), attachment).alias("attachments"),
    )
    earlier = Window.partitionBy("_conversation").orderBy("turn", "role", "body", "attachments").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("_head") + F.length("body") + len(END)
    placed = rendered.withColumn("first", F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.length("_head"))
    message = F.struct("first", "_head", "body", "role", "attachments")
    gathered = placed.groupBy("_conversation").agg(F.array_sort(F.collect_list(message)).alias("_messages"))
    spans = F.transform(
        F.filter("_messages", lambda m: m["role"] == TRAINED_ROLE),
        lambda m: F.struct(m["first"].alias("first"), (m["first"] + F.length(m["body"])).alias("last")),
    )
    return gathered.select(
        F.col("_conversation").alias(conversation),
        F.array_join(F.transform("_messages", lambda m: F.concat(m["_head"], m["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten(F.transform("_messages", lambda m: m["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn, read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(F.substr(F.substring_index(piece, "\n", 1), F.lit(len(TURN) + 1))).alias("role"),
            unescape(F.substr(piece, F.length(F.substring_index(piece, "\n", 1)) + 2)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["first"] + 1, span["last"] - span["first"]))), ""
    )
