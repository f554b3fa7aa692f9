"""Rebuild reply-ordered conversations from messages that quote each other.

A line that starts with ``>`` marks is a quotation; the number of marks is its
level. Each quoted passage, a run of lines of one level, is normalised and
hashed, and joined to the latest earlier message of the same conversation that
says it unquoted. Passages that no message says as a whole are looked up line by
line. A message answers the message that most of its first-level quotations come
from; what several earlier messages say, such as greetings, only breaks ties,
and then the later message counts. Quotations are then removed. Everything is
DataFrame expressions.

Replies form trees; a message's ``thread`` is the root of its tree and ``depth``
its distance from there, found by doubling pointers. Sorting by conversation,
thread, depth and turn puts every message after the one it answers.

Nulls and odd rows: a null text is empty. A quotation whose source is not an
earlier message of the conversation is removed but links nothing. Messages
without a conversation or turn start threads of their own. Rows that repeat a
conversation and turn are kept, and answer the same message. Long conversations
and phrases that many messages share are aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.text import saved

MARKS = r"^[ \t]*((?:>[ \t]*)+)"
#: Turns of a conversation that are searched at a time.
TURNS = 1024


def level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def passages(lines: Column) -> Column:
    """Runs of lines of one level, each line in lower case, without quotation marks and repeated white space; empty lines are left out.

    A control character for the level stands on both sides of every line, so that one pattern cuts where it changes.
    """
    says = lambda x: F.lower(F.btrim(F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"\s+", " ")))
    sign = lambda x: F.when(level(x) == 0, "\x01").when(level(x) == 1, "\x02").otherwise("\x03")
    signed = F.filter(F.transform(lines, lambda x: F.concat(sign(x), says(x), sign(x))), lambda x: F.length(x) > 2)
    return F.split(F.array_join(signed, "\n"), "|".join(rf"(?<={c})\n(?!{c})" for c in (r"\x01", r"\x02", r"\x03")))


def spoken(messages: DataFrame) -> DataFrame:
    """Every own or first-level quoted passage of ``conv``, ``turn`` and ``lines``, as a whole and, if it has several, by line."""
    found = messages.select("conv", "turn", F.explode(passages(F.col("lines"))).alias("passage")).where(F.substring("passage", 1, 1).isin("\x01", "\x02"))
    plain = F.translate("passage", "\x02", "\x01")
    parts = F.split(plain, "\n")
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.size(parts).alias("n"), F.xxhash64(plain).alias("said")))
    single = F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), F.lit(1).alias("n"), F.xxhash64(x).alias("said")))
    quoted = F.substring("passage", 1, 1) == "\x02"
    return found.select("conv", "turn", quoted.alias("quoted"), F.xxhash64(plain).alias("passage"), F.inline(F.when(F.size(parts) > 1, F.concat(whole, single)).otherwise(whole)))


def sources(lines: DataFrame) -> DataFrame:
    """Per quotation the latest earlier turn that says it (``source``) and the ``first`` one.

    Turns are compared within blocks, and blocks by their ends, so a phrase that a long conversation repeats is never in one task.
    """
    seen = lines.groupBy("conv", "said", "turn").agg(F.max(F.when(~F.col("quoted"), F.col("turn"))).alias("own"), F.max("quoted").alias("quoted")).withColumn("block", F.floor(F.col("turn") / TURNS))
    within = Window.partitionBy("conv", "said", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv", "said").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = seen.groupBy("conv", "said", "block").agg(F.min("own").alias("low"), F.max("own").alias("high"))
    ends = ends.select("conv", "said", "block", F.min("low").over(before).alias("low_before"), F.max("high").over(before).alias("high_before")).where("high_before IS NOT NULL")
    near = seen.withColumns({"low": F.min("own").over(within), "high": F.max("own").over(within)}).where("quoted")
    found = near.join(ends, ["conv", "said", "block"], "left")
    return found.select("conv", "said", "turn", F.coalesce("low_before", "low").alias("first"), F.coalesce("high", "high_before").alias("source")).where("source IS NOT NULL")


def replies(lines: DataFrame) -> DataFrame:
    """Per message that quotes an earlier one: ``conv``, ``turn`` and the ``parent`` it answers."""
    found = lines.where("quoted").join(sources(lines), ["conv", "said", "turn"])
    known = F.max("whole").over(Window.partitionBy("conv", "turn", "passage"))
    votes = found.withColumn("known", known).where("whole OR NOT known").groupBy("conv", "turn", "source").agg(F.sum(F.when(F.col("first") == F.col("source"), F.col("n")).otherwise(0)).alias("sure"), F.sum("n").alias("n"))
    return votes.groupBy("conv", "turn").agg(F.max_by("source", F.struct("sure", "n", "source")).alias("parent"))


def threads(parents: DataFrame) -> DataFrame:
    """For every reply the root of its tree and its depth; each pass doubles the distance that is covered.

    A reply whose pointer has reached a root is set aside, so late passes handle long threads only.
    """
    moving = saved(parents.select("conv", "turn", F.col("parent").alias("thread"), F.lit(1).cast("long").alias("depth")), "threads")
    done = None
    while True:
        everything = moving if done is None else moving.unionByName(done)
        above = everything.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        step = saved(moving.join(above, ["conv", "thread"], "left").select("conv", "turn", F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")), "threads")
        arrived = step.where("NOT moved").drop("moved")
        done = arrived if done is None else done.unionByName(arrived)
        moving = step.where("moved").drop("moved")
        if moving.isEmpty():
            return done


def reply_order(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", text_col: str = "text") -> DataFrame:
    """All columns of ``messages`` with quotations removed from the text, and ``parent_turn``, ``thread_turn`` and ``depth``.

    Sorted so that every message follows the one it answers.
    """
    split = F.split(F.coalesce(text_col, F.lit("")), "\n", -1)
    placed = messages.where(F.col(conv_col).isNotNull() & F.col(turn_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), split.alias("lines"))
    parents = saved(replies(saved(spoken(placed), "passages")), "replies")
    links = parents.join(threads(parents), ["conv", "turn"]).select(F.col("conv").alias("__conv"), F.col("turn").alias("__turn"), F.col("parent").alias("__parent"), F.col("thread").alias("__thread"), F.col("depth").alias("__depth"))
    unquoted = F.btrim(F.array_join(F.filter(split, lambda x: level(x) == 0), "\n"), F.lit("\n"))
    joined = messages.join(links, (F.col(conv_col) == F.col("__conv")) & (F.col(turn_col) == F.col("__turn")), "left")
    new = {"parent_turn": F.col("__parent"), "thread_turn": F.coalesce("__thread", turn_col), "depth": F.coalesce("__depth", F.lit(0))}
    kept = [(unquoted if c == text_col else F.col(c)).alias(c) for c in messages.columns if c not in new]
    return joined.select(*kept, *(v.alias(k) for k, v in new.items())).orderBy(conv_col, "thread_turn", "depth", turn_col)
