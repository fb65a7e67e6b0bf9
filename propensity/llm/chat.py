"""Formats conversations of typed content parts as training text.

Each turn holds parts of text, images, audio or documents.  A visitor walks
them in order: text is kept (with control strings escaped), and any other part
becomes a placeholder whose attachment and expanded token count are recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: What a placeholder stands for once a model expands it, in tokens.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}

# What could steer a model if it stood in a text: markers of this template
# (<|...|>) and of other common ones.  Java regular expressions of how each
# goes on after its first character.
_CONTROL = r"\\*(?:\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_BARE = rf"([<\[])(?={_CONTROL})"
_ESCAPED = rf"([<\[])\\(?={_CONTROL})"
_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"

PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    """Puts a backslash behind the first character of each control string."""
    return F.regexp_replace(text, _BARE, r"$1\\")


def unescape(text: Column) -> Column:
    """Takes exactly those backslashes away again."""
    return F.regexp_replace(text, _ESCAPED, "$1")


def text_part(text: Column) -> Column:
    """A turn's content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens")))


def _visit(part: Column) -> Column:
    marker = F.concat(F.lit("<|"), F.coalesce(part["type"], F.lit("unknown")), F.lit("|>"))
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(marker)


def _expanded(part: Column) -> Column:
    usual = F.lit(0)
    for kind, tokens in EXPANDED_TOKENS.items():
        usual = F.when(part["type"] == kind, F.lit(tokens)).otherwise(usual)
    return F.coalesce(part["tokens"], usual)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, parts``.

    ``formatted`` holds the turns by ``turn`` (ties by role, then content);
    ``loss`` lists the spans of assistant content by character, without the
    markers; ``attachments`` lists the other parts in placeholder order with
    reference and expanded token count.  Parts of a turn stand on lines of their
    own, so two of them never form a control string.  A null role is an empty one, null
    parts are none, and line breaks in a role become spaces.  A conversation is
    one output row, so it has to fit in a task; conversations are spread.
    """
    role = F.translate(escape(F.coalesce(F.col("role"), F.lit(""))), "\n", " ")
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.concat_ws("\n", F.transform(parts, _visit)).alias("body"),
        F.transform(F.filter(parts, lambda p: ~F.equal_null(p["type"], F.lit("text"))), lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))).alias("attached"))
    whole = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"))
    tail = f"{CLOSE}\n"
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(head(t)) + F.length(t["body"]) + len(tail)).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["loss"], F.array(F.struct(
                (acc["at"] + F.length(head(t))).alias("start"),
                (acc["at"] + F.length(head(t)) + F.length(t["body"])).alias("end")))))
            .otherwise(acc["loss"]).alias("loss")))
    return whole.select(
        "conv_id", F.concat_ws("", F.transform("turns", lambda t: F.concat(
            head(t), t["body"], F.lit(tail)))).alias("formatted"),
        spans["loss"].alias("loss"), F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``.
    Placeholders come back as they stand, texts without their escapes."""
    pairs = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURN), 1).alias("role"),
                         F.regexp_extract_all(formatted, F.lit(_TURN), 2).alias("text"))
    return F.transform(pairs, lambda p: F.struct(
        unescape(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))))
