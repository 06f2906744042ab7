"""Chat formatting: typed content parts to training text with placeholders and a loss mask.

A turn's content is a list of parts (text, image, audio, document). Parts are visited in order:
text is written with its control strings escaped, every attachment becomes a placeholder, and its
reference and the number of tokens that the placeholder expands to are recorded.

A conversation reads ``<|turn|>role<|text|>...<|end|>`` for each turn. A control string inside a
role or a text gets a backslash after its first character, and one more if it has some already, so
that removing one backslash gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<type:string,text:string,ref:string,units:bigint>>"

#: What follows the first character of a control string, in this template or in other common ones.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """``text`` without live control strings; ``unescape`` gives back the original."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """Content that is one text part; null counts as empty."""
    return F.array(
        F.struct(
            F.lit("text").alias("type"),
            F.coalesce(text, F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(0).cast("bigint").alias("units"),
        )
    ).cast(PARTS)


def _written(parts: Column) -> Column:
    """What all parts write together; parts of unknown kinds write their text.

    Texts that follow each other are escaped as one, as a control string could form where they meet.
    """

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])[part["type"]]
        text = F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))
        other = F.struct(F.concat(so_far["done"], escape(so_far["text"]), placeholder).alias("done"), F.lit("").alias("text"))
        return F.when(placeholder.isNull(), F.struct(so_far["done"].alias("done"), text.alias("text"))).otherwise(other)

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda end: F.concat(end["done"], escape(end["text"])))


def _tokens(part: Column) -> Column:
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return (per_unit[part["type"]] * F.coalesce(part["units"], F.lit(1))).cast("bigint")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    Reads conv_id, turn, role and parts (``PARTS``), and ignores other columns. Null roles and
    missing parts count as empty. Turns follow their number, nulls first; rows that share a number
    follow role and text, and repeated rows stay. A conversation is one training text, so its turns
    meet in one row.

    Returns conv_id, n_turns, formatted, loss_spans (start and length in code points of each
    assistant content, in order) and attachments (turn, kind, ref, tokens, in order).
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    content = _written(parts)
    attached = F.transform(
        F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
        lambda p: F.struct(F.col("turn").alias("turn"), p["type"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").cast("bigint").alias("turn"),
            head.alias("head"),
            content.alias("content"),
            F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"),
            attached.alias("attached"),
        ).alias("t"),
    )
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # Lengths of the pieces before each turn give its place in the text.
    sizes = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["content"]) + len(END))
    starts = F.aggregate(
        "sizes",
        F.array(F.lit(0)),
        lambda found, size: F.concat(found, F.array(F.element_at(found, -1) + size)),
    )
    spans = F.transform(
        F.filter(F.arrays_zip("turns", "starts"), lambda x: x["turns"]["learned"]),
        lambda x: F.struct(
            (x["starts"] + F.length(x["turns"]["head"])).alias("start"), F.length(x["turns"]["content"]).alias("length")
        ),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "")
    return (
        grouped.withColumn("sizes", sizes)
        .withColumn("starts", F.slice(starts, 1, F.size("turns")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            text.alias("formatted"),
            spans.alias("loss_spans"),
            F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, read back as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda piece: F.struct(
            unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
            unescape(F.regexp_replace(F.regexp_replace(piece, r"(?s)^.*?<\|text\|>", ""), r"<\|end\|>$", "")).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its pieces."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and digests of the turns and of the learned text."""
    read = format_conversations(turns).select(
        "*", parse_turns(F.col("formatted")).alias("read"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
