"""Format conversations of typed parts into training strings with a loss mask, by column expressions alone.

A message is a list of parts: text, or an image, audio clip or document given by
reference.  Parts are visited in order.  Text is written as it is, but for control
strings, which are escaped; any other part becomes a placeholder, and its reference
is recorded with the number of tokens that it will be expanded to.

A message is written as ``<|start|>role<|content|>parts<|end|>``.  A control string
inside a text gets a backslash behind its first character, and one more if it has
some there already, so that removing one backslash from each gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, CONTENT, END = "<|start|>", "<|content|>", "<|end|>"
PARTS = "array<struct<type:string,text:string,reference:string,units:long>>"
# Strings that this template or common tokenizers read as control: <| <s> </s> [INST] [/INST] [SYS] [/SYS]
CONTROL = r"(\||/?s>|/?(?:INST|SYS)\])"
# Tokens for each image tile, second of audio and page of a document.
TOKENS = {"image": 256, "audio": 25, "document": 800}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def text_part(text: Column) -> Column:
    """A message that is one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("reference"), none.alias("units"))).cast(PARTS)


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["type"].isin(*TOKENS), F.lit(False))


def _joined(parts: Column) -> Column:
    """The parts with each run of texts as one, so that no control string can arise where two texts meet."""

    def visit(done, part):
        last, text = F.get(done, F.size(done) - 1), lambda p: F.coalesce(p["text"], F.lit(""))
        follows = (F.size(done) > 0) & _is_text(part) & _is_text(last)
        both = text_part(F.concat(text(last), text(part)))
        return F.when(follows, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), both)).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast(PARTS), visit)


def _visited(part: Column) -> Column:
    return F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), part["type"], F.lit("|>")))


def _attachment(part: Column) -> Column:
    each = F.coalesce(*[F.when(part["type"] == kind, n) for kind, n in TOKENS.items()])
    tokens = (each * F.coalesce(part["units"], F.lit(1))).cast("long")
    return F.struct(part["type"].alias("type"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of the messages (conv_id, turn, role, parts): the formatted string and what belongs to it.

    ``formatted`` joins the messages by turn; equal turns go by role and content.
    ``loss`` has the start and end, in characters, of each text of ``learned_role``;
    texts that follow each other count as one.  ``attachments`` lists type, reference and tokens in the order
    of their placeholders; ``attachment_tokens`` is their sum.

    Null texts, roles and parts are empty; parts of unknown type are text; an
    attachment without units counts as one.  Messages without conv_id form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    parts = F.when(F.size(parts) > 1, _joined(parts)).otherwise(parts)
    head = F.concat(F.lit(START), escaped(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    visited = messages.select(
        "conv_id", "turn", "role", head.alias("head"), parts.alias("parts"), F.transform(parts, _visited).alias("written")
    ).withColumn("message", F.concat("head", F.array_join("written", ""), F.lit(END)))

    def span(part, i):
        before = F.aggregate(F.slice("written", 1, i), F.length("head").cast("long"), lambda n, w: n + F.length(w))
        return F.struct(_is_text(part).alias("text"), before.alias("start"), (before + F.length(F.col("written")[i])).alias("end"))

    spans = F.filter(F.transform("parts", span), lambda s: s["text"])
    learned = F.when(F.col("role") == learned_role, spans).otherwise(F.slice(spans, 1, 0))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "message")
    before = F.coalesce(F.sum(F.length("message")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = visited.select(
        "conv_id",
        before.alias("at"),
        "message",
        learned.alias("spans"),
        F.transform(F.filter("parts", lambda p: ~_is_text(p)), _attachment).alias("attachments"),
    )
    rows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "message", "spans", "attachments"))).alias("rows"))
    shifted = F.transform(
        "rows", lambda r: F.transform(r["spans"], lambda s: F.struct((r["at"] + s["start"]).alias("start"), (r["at"] + s["end"]).alias("end")))
    )
    return rows.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: r["message"]), "").alias("formatted"),
        F.flatten(shifted).alias("loss"),
        F.flatten(F.transform("rows", lambda r: r["attachments"])).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_messages(formatted: Column) -> Column:
    """The (role, text) of each message of a formatted string, unescaped; placeholders stay in the text."""
    messages = F.filter(F.split(formatted, r"<\|start\|>"), lambda m: m != "")

    def read(message):
        role_and_text = F.split(F.regexp_replace(message, r"<\|end\|>$", ""), r"<\|content\|>")
        return F.struct(unescaped(role_and_text[0]).alias("role"), unescaped(role_and_text[1]).alias("text"))

    return F.transform(messages, read)


def read_learned(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between its parts."""
    cut = F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(cut, "")
