"""Rebuild conversations from messages that quote one another.

Mail and forum replies repeat what they answer, marked with ``>``.  Each message's
lines are parsed into passages with a quote level, the passages are normalised and
hashed, and a quoted passage is linked to the message of the same conversation that last
wrote it before.  That gives the message a reply answers.  The quotes themselves can then
go, and the conversation reads as a chat in reply order: each message is followed by its
answers, every one with all that was said below it, before the next branch begins.

Everything is DataFrame functions.  A quoted passage has one writer, so texts that many
messages share make no pairs.  Only numbers and digests are linked; texts move at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.frames import bind, join_on, read_table, stored

MARKS = r"^(?:\s*>)+"
# Turns are put in order in spans of this many, so that no task handles a whole long conversation.
SPAN = 4096


def quote_level(line: Column) -> Column:
    """How many ``>`` a line starts with, blanks between them aside."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def own_text(text: Column) -> Column:
    """A text without its quoted lines and the blank lines around them."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: quote_level(x) == 0)
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(text: Column) -> Column:
    """``(level, digest)`` of each run of lines with one quote level and no blank line.

    Case and white space don't count.
    """
    body = lambda x: F.lower(F.trim(F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"[\s\x01]+", " ")))
    lines = F.transform(F.split(text, "\n", -1), lambda x: F.struct(quote_level(x).alias("level"), body(x).alias("body")))
    # Every passage starts with \x01 and its level; blank lines become empty ones.
    new = lambda all_, i: (i == 0) | (F.get(all_, i - 1)["level"] != all_[i]["level"]) | (F.get(all_, i - 1)["body"] == "")
    marked = bind(lines, lambda all_: F.array_join(F.transform(all_, lambda x, i: F.when(x["body"] == "", "").when(
        new(all_, i), F.concat(F.lit("\x01"), x["level"].cast("string"), F.lit("\n"), x["body"])).otherwise(x["body"])), "\n"))
    runs = F.filter(F.split(marked, "\x01", -1), lambda r: F.trim(F.translate(r, "\n", " ")) != "")
    said = lambda r: F.regexp_replace(r, r"^\d+\n|\n+$", "")
    return F.transform(runs, lambda r: F.struct(
        F.substring_index(r, "\n", 1).cast("int").alias("level"), F.substring(F.unhex(F.sha2(said(r), 256)), 1, 16).alias("digest")))


def reply_order(replies: DataFrame) -> DataFrame:
    """Add ``path`` to rows ``(conv, turn, reply_to)``: sorted by it and ``turn``, they stand in reply order.

    Messages that each answer the turn before them form a run.  A run's path is that of
    the run it hangs from, the message it answers there (later ones first) and its own
    first turn.  Paths double in length with every pass, so passes grow with the
    logarithm of how deeply branches nest.  Rows of one turn stand together, below the
    latest message that one of them answers; those without a turn come first.
    """
    turns = replies.filter("turn is not null").groupBy("conv", "turn").agg(F.max("reply_to").alias("parent"))
    begins = F.col("parent").isNull() | (F.col("parent") != F.col("turn") - 1) | (F.col("turn") % SPAN == 0)
    near = Window.partitionBy("conv", F.floor(F.col("turn") / SPAN)).orderBy("turn")
    turns = stored(turns.withColumn("head", F.last(F.when(begins, F.col("turn")), ignorenulls=True).over(near)), "turns")
    heads = turns.select("conv", F.col("turn").alias("parent"), F.col("head").alias("up"))
    step = F.array(F.struct((-F.col("parent")).alias("at"), F.col("head").alias("first")))
    runs = join_on(turns.filter("turn = head"), heads, ["conv", "parent"], "left").select(
        "conv", "head", "up", F.when(F.col("up").isNull(), F.slice(step, 1, 0)).otherwise(step).alias("path"))
    runs = stored(runs, "runs")
    while not runs.filter("up is not null").isEmpty():
        above = runs.select("conv", F.col("head").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        longer = F.when(F.col("before").isNull(), F.col("path")).otherwise(F.concat("before", "path"))
        runs = stored(join_on(runs, above, ["conv", "up"], "left").select("conv", "head", F.col("next").alias("up"), longer.alias("path")), "runs")
    placed = join_on(turns.select("conv", "turn", "head"), runs.select("conv", "head", "path"), ["conv", "head"])
    return join_on(replies, placed.select("conv", "turn", "path"), ["conv", "turn"], "left")


def link_replies(messages: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per message, in reply order: the conversation, ``turn``, ``reply_to``, ``role``, ``text``, ``chat``.

    ``reply_to`` is the turn of the message whose words the reply quotes: at the
    shallowest level that has a known writer, the latest such message.  Messages that
    quote nothing known answer the conversation's opening; the opening answers nothing
    (null).  ``text`` has no quotes and ``chat`` adds the role's marker.  A null turn can't
    be quoted and answers the opening.  Null texts count as empty, null roles as ``user``.
    """
    m = stored(messages.select(
        F.monotonically_increasing_id().alias("row"), F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("user")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")), "messages")
    parts = m.filter("turn is not null").select("row", "conv", "turn", F.explode(passages(F.col("text"))).alias("p")).select("row", "conv", "turn", "p.*")
    before = Window.partitionBy("conv", "digest").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writer = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(before)
    quoted = parts.withColumn("writer", writer).filter("level > 0 and writer is not null")
    answers = quoted.groupBy("row").agg(F.max(F.struct((-F.col("level")).alias("l"), "writer"))["writer"].alias("answered"))
    openings = m.groupBy("conv").agg(F.min("turn").alias("opening"))
    linked = join_on(m.select("row", "conv", "turn").join(answers, "row", "left"), openings, ["conv"], "left")
    reply = F.coalesce("answered", F.when(F.col("turn").eqNullSafe(F.col("opening")), None).otherwise(F.col("opening")))
    order = reply_order(stored(linked.select("row", "conv", "turn", reply.alias("reply_to")), "replies"))
    said = own_text(F.col("text"))
    return m.join(order.select("row", "reply_to", "path"), "row").orderBy("conv", "path", "turn", "row").select(
        F.col("conv").alias(conversation), F.col("turn").alias(turn), "reply_to", F.col("role").alias(role),
        said.alias(text), F.concat(F.lit("<|"), "role", F.lit("|>\n"), said).alias("chat"))


def linked_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a chat in reply order, without quotes."""
    return link_replies(read_table(spark, tables_dir, "conversations"))
