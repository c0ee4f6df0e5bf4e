"""Conversations as training text, with typed content parts, attachments and a loss mask.

A turn is a list of typed parts. A visitor writes each part: texts are escaped,
and an image, a recording or a document becomes a placeholder. The references of
all attachments are listed in the order of their placeholders, each with the
number of tokens that a model puts in its place.

A turn is written as ``<|turn|>``, the role, ``<|text|>``, its parts with
``<|part|>`` between them, and ``<|end|>``. Strings that a tokenizer may take for
control tokens get a backslash after their first character when they stand in a
text or a role. If backslashes are there already, one is added, so taking one
away restores any text.

All of this is Spark expressions. A conversation is one training example and
must fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
# The first character of <|...|>, <s>, </s>, [INST] and [/INST], with or without backslashes after it.
CONTROL = r"(<(?=\\*\|)|<(?=\\*/?s>)|\[(?=\\*/?INST\]))"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, CONTROL + r"\\", "$1")


class PartVisitor:
    """Writes content parts: structs of kind, text, ref, width, height, seconds and pages.

    A subclass may write a kind in another way or count its tokens by another rule.
    """

    #: Side of the square of pixels that an image token stands for; tokens of a second of sound and of a page.
    patch, per_second, per_page = 14, 25, 1024

    def visit(self, part: Column) -> Column:
        """The part as a struct of written, kind, ref and tokens; the last three are null for a text.

        A part without a kind is a text, and one of an unknown kind an attachment of unknown size.
        """
        kind = F.coalesce(part["kind"], F.lit("text"))
        known = F.when(kind == "text", self.text(part)).when(kind == "image", self.image(part)).when(kind == "audio", self.audio(part))
        return known.when(kind == "document", self.document(part)).otherwise(self.attachment(part, "attachment", F.lit(None)))

    def text(self, part: Column) -> Column:
        nothing = F.lit(None).cast("string")
        written = escape(F.coalesce(part["text"], F.lit("")))
        return F.struct(written.alias("written"), nothing.alias("kind"), nothing.alias("ref"), F.lit(None).cast("bigint").alias("tokens"))

    def image(self, part: Column) -> Column:
        return self.attachment(part, "image", F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch))

    def audio(self, part: Column) -> Column:
        return self.attachment(part, "audio", F.ceil(part["seconds"] * self.per_second))

    def document(self, part: Column) -> Column:
        return self.attachment(part, "document", part["pages"] * self.per_page)

    def attachment(self, part: Column, name: str, tokens: Column) -> Column:
        """A placeholder. Without a known size it stands for one token."""
        size = F.greatest(F.coalesce(tokens.cast("bigint"), F.lit(1)), F.lit(1)).cast("bigint")
        return F.struct(F.lit(f"<|{name}|>").alias("written"), part["kind"].alias("kind"), part["ref"].alias("ref"), size.alias("tokens"))


def text_parts(text: str) -> Column:
    """The content of turns that are only text, from the column ``text``."""
    types = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in types.items()]))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """conv_id, segments (written, loss), attachments (kind, ref, tokens) and expanded_tokens of every conversation.

    The segments end to end are the formatted conversation; those with ``loss``
    are what a model learns to write. ``turns`` has conv_id, turn, role and parts.
    Turns go by number, those without one first, and equal numbers by role and
    content. A null role, text or list of parts counts as empty, turns with a null conv_id are one
    conversation, and repeated rows are repeated turns. An empty table gives an
    empty result, and other columns are ignored.
    """
    visit = (visitor or PartVisitor()).visit
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform("parts", visit).alias("parts"))
    content = F.coalesce(F.array_join(F.transform("parts", lambda p: p["written"]), PART), F.lit(""))
    found = F.transform(F.filter("parts", lambda p: p["tokens"].isNotNull()), lambda p: F.struct(p["kind"], p["ref"], p["tokens"]))
    attached = F.coalesce(found, F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))
    written = read.select("conv_id", F.struct("turn", "role", content.alias("content"), attached.alias("attached")).alias("turn"))
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments(turn: Column) -> Column:
        head, tail = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(END)
        pieces = ((head, F.lit(False)), (turn["content"], turn["role"] == LEARNT_ROLE), (tail, F.lit(False)))
        return F.array(*[F.struct(text.alias("written"), loss.alias("loss")) for text, loss in pieces])

    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    tokens = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"])
    formatted = whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), attachments.alias("attachments"))
    return formatted.withColumn("expanded_tokens", tokens)


def formatted_text(segments: str = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["written"]), "")


def read_turns(formatted: Column) -> Column:
    """role and text of each turn, read back from a formatted conversation. Placeholders stay, texts are as they were."""

    def turn(written: Column) -> Column:
        text = F.substring_index(F.substring_index(written, TEXT, -1), END, 1)
        return F.struct(
            unescape(F.substring_index(written, TEXT, 1)).alias("role"),
            unescape(F.replace(text, F.lit(PART), F.lit(""))).alias("text"),
        )

    written = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(written, 2, F.size(written)), turn)


def format_report(turns: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from each formatted conversation: its turns, and what lies under the loss mask."""
    rows = format_conversations(turns).select("conv_id", "segments", formatted_text().alias("formatted"))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["written"]))
    rows = rows.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
