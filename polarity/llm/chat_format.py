"""Format conversations with typed content parts as training text.

A turn becomes ``<turn>role<said>content</turn>`` and a line break.  Text parts
are escaped (``&`` as ``&amp;``, ``<`` as ``&lt;``), so no text can imitate a
mark and every text can be read back exactly.  Images, audio and documents
become placeholders such as ``<image/>`` in their place; the output lists their
references and the tokens they expand to.  Loss spans cover what the assistant
says, in code points of the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from polarity.sources.tables import read_table

TURN, SAID, END = "<turn>", "<said>", "</turn>\n"
#: Tokens for each unit: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 640}
PART_TYPE = "struct<type:string,text:string,ref:string,units:int>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")).cast(PART_TYPE))


def _by_type(part: Column, text: Column, attachment) -> Column:
    chosen = F.when(F.coalesce(part["type"], F.lit("text")) == "text", text)
    for kind, tokens in TOKENS_PER_UNIT.items():
        chosen = chosen.when(part["type"] == kind, attachment(kind, tokens))
    return chosen


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "content") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans`` (start, end),
    ``attachments`` (type, ref, tokens) in order and ``attachment_tokens``.

    ``content`` is an array of PART_TYPE.  Null roles, texts and contents count as
    empty, null units as one; parts of an unknown type are left out.  Turns with
    equal numbers follow role and content.  A conversation is one value of the
    result, so it must fit in a task; other columns are ignored.
    """
    body = F.array_join(F.transform(F.col("_parts"), lambda p: _by_type(
        p, escape(F.coalesce(p["text"], F.lit(""))), lambda kind, _: F.lit(f"<{kind}/>"))), "")
    attachments = F.filter(F.transform(F.col("_parts"), lambda p: _by_type(
        p, F.lit(None), lambda kind, tokens: F.struct(
            F.lit(kind).alias("type"), p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)).cast("long") * tokens).alias("tokens")))), lambda a: a.isNotNull())
    before = (Window.partitionBy("_conversation").orderBy("_turn", "_role", "_parts")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (
        turns.select(F.col(conversation).alias("_conversation"), F.col(turn).alias("_turn"),
                     F.coalesce(F.col(role), F.lit("")).alias("_role"),
                     F.coalesce(F.col(content), F.array().cast(f"array<{PART_TYPE}>")).alias("_parts"))
        .withColumn("_head", F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(SAID)))
        .withColumn("_body", body)
        .withColumn("_start", F.coalesce(F.sum(F.length("_head") + F.length("_body") + len(END)).over(before), F.lit(0))))
    said = F.col("_start") + F.length("_head")
    pieces = F.array_sort(F.collect_list(F.struct(
        "_start", F.concat("_head", "_body", F.lit(END)).alias("text"), attachments.alias("attachments"),
        F.when(F.col("_role") == "assistant", F.struct(
            said.alias("start"), (said + F.length("_body")).alias("end"))).alias("loss"))))
    return placed.groupBy("_conversation").agg(pieces.alias("_pieces")).select(
        F.col("_conversation").alias(conversation),
        F.array_join("_pieces.text", "").alias("formatted"),
        F.filter("_pieces.loss", lambda span: span.isNotNull()).alias("loss_spans"),
        F.flatten("_pieces.attachments").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring(F.split_part(t, F.lit(SAID), F.lit(1)), len(TURN) + 1, 2**31 - 1)).alias("role"),
        unescape(F.split_part(t, F.lit(SAID), F.lit(2))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and digest what is read back from the result."""
    chats = format_chats(conversations.withColumn("content", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return chat_digests(read_table(spark, data_dir, "conversations"))
