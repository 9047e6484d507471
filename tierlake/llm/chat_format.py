"""Chat formatting of turns made of typed content parts.

A turn holds parts: text, images, audio and documents.  A visitor turns each part into its
place in the formatted text: escaped text, or a placeholder with a reference to the
attachment and the number of tokens it expands to.  Everything is a column expression.

The template writes ``<|turn|>role<|says|>parts<|end|>`` for each turn.  A backslash is put
behind the first character of every control string found in a text and in front of every
backslash, so no text can forge a mark and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
#: Control strings of this template and of other common ones: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"<\||</?s>|\[/?INST\]"
PART_TYPE = ("struct<kind: string, text: string, ref: string, width: int, height: int, "
             "seconds: double, pages: int>")


def escape(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, rf"(?=(?:{CONTROL}))(.)", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """A text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


def visit(part: Column, fields: set[str], patch: int, audio_rate: float, page_tokens: int) -> Column:
    """Placeholder text and expanded tokens of one part, by its kind.

    Unknown and missing kinds count as text; missing sizes as 0.
    """
    get = lambda name: F.coalesce(part[name], F.lit(0)) if name in fields else F.lit(0)
    tokens = (F.when(part["kind"] == "image", F.ceil(get("width") / patch) * F.ceil(get("height") / patch))
              .when(part["kind"] == "audio", F.ceil(get("seconds") * audio_rate))
              .when(part["kind"] == "document", (get("pages") * page_tokens).cast("long")))
    ref = part["ref"] if "ref" in fields else F.lit(None).cast("string")
    return F.struct(
        F.when(tokens.isNull(), escape(F.coalesce(part["text"], F.lit(""))))
        .otherwise(F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).alias("content"),
        F.when(tokens.isNotNull(), part["kind"]).alias("kind"), ref.alias("ref"),
        tokens.cast("long").alias("tokens"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", parts: str = "parts", trained: tuple[str, ...] = ("assistant",),
                 patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 1024) -> DataFrame:
    """One row per conversation: formatted text, loss mask, attachments in order.

    ``parts`` is an array of structs with ``kind`` and ``text`` and, for attachments, ``ref``
    and their size (see ``PART_TYPE``).  ``mask`` holds for each turn the characters before
    its content, the characters of its content, and whether the loss covers the content.
    Turns are ordered by number, then role and content, nulls first; repeated turns are all
    kept; a null role or null parts count as empty.
    """
    fields = set(turns.schema[parts].dataType.elementType.names)
    seen = turns.select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.transform(F.coalesce(F.col(parts), F.array().cast(turns.schema[parts].dataType)),
                    lambda p: visit(p, fields, patch, audio_rate, page_tokens)).alias("seen"))
    content = F.array_join(F.transform("seen", lambda p: p["content"]), PART)
    gathered = seen.select("id", F.struct("turn", "role", content.alias("content"), "seen").alias("t")) \
        .groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))
    attached = F.filter(F.flatten(F.transform("turns", lambda t: t["seen"])),
                        lambda p: p["kind"].isNotNull())
    return gathered.select(
        F.col("id").alias(conversation),
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(END))), "")
        .alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            F.length(head(t)).alias("before"), F.length(t["content"]).alias("chars"),
            t["role"].isin(*trained).alias("loss"))).alias("mask"),
        F.transform(attached, lambda p: F.struct(p["kind"], p["ref"], p["tokens"])).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + p["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column, mask: Column) -> Column:
    """Turns read back from formatted text: role, text, and the text under the loss mask."""
    mark = lambda s: s.replace("|", r"\|")
    pieces = F.split(formatted, mark(TURN), -1)
    return F.zip_with(
        F.slice(pieces, F.lit(2), F.size(pieces) - 1), mask,
        lambda piece, m: F.struct(
            unescape(F.split(piece, mark(SAYS), 2)[0]).alias("role"),
            unescape(F.substring(piece, m["before"] - len(TURN) + 1, m["chars"])).alias("text"),
            m["loss"].alias("loss")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and digest what the output holds."""
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    back = chats.withColumn("turns", read_turns(F.col("formatted"), F.col("mask")))
    trained = F.filter("turns", lambda t: t["loss"])
    loss = F.array_join(F.transform(trained, lambda t: t["text"]), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), digest(loss).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
