"""Turn message threads with quoted replies into chat conversations without the quotes.

A quoted line starts with one ``>`` for each level of quotation. Quoted passages are
normalised, hashed and joined to the messages that first said them, which tells what each
message replies to. The quotes then go, and messages are put in the order of the replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import staged

_QUOTE = r"^(\s*>)+"
# Control characters that part the text of one quote level from the next, and sentences.
_LEVEL, _END = "\x1e", "\x1f"
_SENTENCE_END = rf"(?<=[.!?])\s+|{_END}"
#: Lines that mail programs put above a quote, in English, German, French and Spanish.
ATTRIBUTION = r"(?i)^\s*(on\b.*\bwrote|am\b.*\bschrieb\b.*|le\b.*\ba écrit|el\b.*\bescribió)\s*:\s*$"


def quote_level(line: Column) -> Column:
    """The number of quotation marks that a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), r"[^>]", ""))


def message_passages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, size, passage`` for each sentence; ``passage`` is its hash.

    Neighbouring lines of one level are read as one text, so a sentence is the same wherever
    its lines break. An empty line ends a sentence.
    """
    line = F.col("line")
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(quote_level(x).alias("level"), F.trim(F.regexp_replace(x, _QUOTE, "")).alias("said")))
    rows = messages.select("conv_id", "turn", F.explode(F.array(lines)).alias("lines"))

    def joined(x: Column, i: Column) -> Column:
        """A line behind what parts it from the one before: its level where that changes, else a space or an end."""
        new_level = F.concat(F.lit(_LEVEL), x.level.cast("string"), F.lit(_END))
        return F.concat(F.when((i > 0) & (F.get("lines", i - 1).level == x.level), F.when(x.said == "", _END).otherwise(" ")).otherwise(new_level), x.said)

    blocks = rows.select("conv_id", "turn", F.explode(F.split(F.array_join(F.transform("lines", joined), ""), _LEVEL)).alias("block"))
    level = F.substring_index("block", _END, 1)
    said = F.expr(f"substr(block, instr(block, '{_END}') + 1)")
    parts = blocks.where("block <> ''").select("conv_id", "turn", level.cast("int").alias("level"), F.explode(F.split(said, _SENTENCE_END)).alias("line"))
    normal = parts.select("conv_id", "turn", "level", F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))).alias("said")).where("said <> ''")
    return normal.select("conv_id", "turn", "level", F.length("said").alias("size"), F.xxhash64("said").alias("passage"))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, reply_to, linked, quoted``: the earlier message that each message quotes most.

    A passage belongs to the first message of the conversation that says it unquoted. The
    outermost quotes count before nested ones, and of equals the later message.
    """
    passages = message_passages(messages)
    said = passages.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("source"))
    quoted = passages.where("level > 0").distinct()
    matched = quoted.join(said, ["conv_id", "passage"], "left").withColumn("source", F.when(F.col("source") < F.col("turn"), F.col("source")))
    shares = matched.groupBy("conv_id", "turn", "source").agg(F.min("level").alias("level"), F.sum("size").alias("size"), F.count("*").alias("passages"))
    best = F.max(F.when(F.col("source").isNotNull(), F.struct(-F.col("level"), "size", "source")))
    linked = F.sum(F.when(F.col("source").isNotNull(), F.col("passages")).otherwise(0))
    return shares.groupBy("conv_id", "turn").agg(
        best["source"].alias("reply_to"), linked.alias("linked"), F.sum("passages").alias("quoted")
    )


def thread_starts(links: DataFrame) -> DataFrame:
    """``conv_id, turn, thread``: the message at which each replying message's thread starts.

    Each round doubles the distance that a message looks back. Messages that have reached
    the start take no part in the next round.
    """
    looking = staged(links.where("reply_to is not null").select("conv_id", "turn", F.col("reply_to").alias("thread")), "threads")
    done, steps = looking.where("false"), looking
    while True:
        above = steps.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        longer = looking.join(above, ["conv_id", "thread"], "left")
        longer = longer.select("conv_id", "turn", F.coalesce("further", "thread").alias("thread"), F.col("further").isNotNull().alias("moved"))
        longer = staged(longer, "threads")
        done, looking = done.unionByName(longer.where("not moved").drop("moved")), longer.where("moved").drop("moved")
        if looking.isEmpty():
            return done
        steps = done.unionByName(looking)


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Chat messages in the order of replies, from ``messages`` (``conv_id, turn, role, text``).

    Rows are sorted by ``conv_id``, ``thread`` (the turn that started it) and ``turn``; a
    message never replies to a later one, so replies follow what they answer. ``text`` has
    neither quoted lines nor the line that announces them, and ``chat`` is the message with its role as a chat template has it.
    ``n_quoted`` counts distinct quoted passages, ``n_linked`` those found in earlier messages.
    Rows without a turn are threads of their own, a null text is empty, and repeated rows stay.
    Other columns are ignored.
    """
    messages = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    links = staged(reply_links(messages.where("conv_id is not null and turn is not null")), "reply-links")
    links = links.join(thread_starts(links), ["conv_id", "turn"], "left")
    lines = F.split("text", "\n")

    def is_own(line: Column, i: Column) -> Column:
        announces = line.rlike(ATTRIBUTION) & F.coalesce(F.get(lines, i + 1), F.lit("")).rlike(_QUOTE)
        return ~line.rlike(_QUOTE) & ~announces

    own = F.filter(lines, is_own)
    joined = messages.withColumn("text", F.trim(F.array_join(own, "\n"))).join(links, ["conv_id", "turn"], "left")
    return joined.select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        "reply_to",
        "role",
        "text",
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text").alias("chat"),
        F.coalesce("quoted", F.lit(0)).alias("n_quoted"),
        F.coalesce("linked", F.lit(0)).alias("n_linked"),
    ).orderBy("conv_id", "thread", "turn")
