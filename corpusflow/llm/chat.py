"""Chat formatting: reply trees become training conversations.

A tree of messages holds many conversations, one for each path from the first
message to a reply without replies. The paths are enumerated with self-joins,
ranked by the scores of their messages, and the chosen ones written in a chat
template that can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.sources.store import checkpoint

TURN, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat models take for markers, by their first character and the rest.
_MARKERS = r"([<\[])(\\*)(\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"
_MARKED = r"([<\[])\\(\\*)(\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every marker string, so that none is left."""
    return F.regexp_replace(text, F.lit(_MARKERS), F.lit(r"$1\\$2$3"))


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, F.lit(_MARKED), F.lit("$1$2$3"))


def reply_tree(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Each row replies to the one before it by ``turn``; rows that share a turn
    follow each other by role and text, a null first.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = turns.select("conv_id", node.alias("node"), "role", "text")
    return rows.select("conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def root_paths(messages: DataFrame) -> DataFrame:
    """Every path from a root to a message without replies: (``conv_id``, ``leaf``, ``node``, ``distance``).

    ``distance`` counts from the leaf. Each round joins the paths with jumps of
    twice the length, so a thread of a thousand replies takes ten rounds. A
    message whose parent is missing is a root; messages that reply to each other
    in a circle are on no path.
    """
    links = messages.select("conv_id", "node", "parent").distinct()
    known = links.select("conv_id", F.col("node").alias("parent")).distinct()
    jumps = checkpoint(links.join(known, ["conv_id", "parent"], "left_semi").select("conv_id", "node", F.col("parent").alias("up")))
    answered = jumps.select("conv_id", F.col("up").alias("node")).distinct()
    leaves = links.select("conv_id", "node").distinct().join(answered, ["conv_id", "node"], "left_anti")
    paths = checkpoint(leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance")))
    step, most = 1, links.count()
    while step <= most and not jumps.isEmpty():
        longer = paths.join(jumps, ["conv_id", "node"])
        longer = longer.select("conv_id", "leaf", F.col("up").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = checkpoint(paths.union(longer))
        onward = jumps.select("conv_id", F.col("node").alias("up"), F.col("up").alias("further"))
        jumps = checkpoint(jumps.join(onward, ["conv_id", "up"]).select("conv_id", "node", F.col("further").alias("up")))
        step *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best ``branches`` paths of each reply tree in a chat template.

    ``messages`` has ``conv_id``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``; other columns are ignored. A path is as good as the average score
    of its messages (a null score counts 0); among equals the smallest leaf is
    first. Returns ``conv_id``, ``branch`` (from 1), ``leaf``, ``formatted``, and
    ``loss_spans``, the code points of ``formatted`` that a model is trained on:
    the texts of role ``assistant``. A null text or role is an empty one; a line
    feed in a role becomes a space.
    """
    rows = root_paths(messages).join(
        messages.select("conv_id", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), ["conv_id", "node"]
    )
    ranked = rows.groupBy("conv_id", "leaf").agg(F.avg("score").alias("quality"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("quality"), "leaf"))
    chosen = ranked.withColumn("branch", place).where(F.col("branch") <= branches).drop("quality")
    role = F.translate(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    rows = rows.join(chosen, ["conv_id", "leaf"]).withColumns({
        "head": F.concat(F.lit(TURN), role, F.lit("\n")),
        "body": escaped(F.coalesce("text", F.lit(""))),
    })
    size = F.length("head") + F.length("body") + len(END)
    thread = Window.partitionBy("conv_id", "branch", "leaf").orderBy(F.desc("distance"))
    rows = rows.withColumn("end", F.sum(size).over(thread.rowsBetween(Window.unboundedPreceding, 0)) - len(END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end"))
    turn = F.struct("end", F.concat("head", "body", F.lit(END)).alias("turn"), F.when(F.col("role") == "assistant", span).alias("loss"))
    turns = rows.groupBy("conv_id", "branch", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        "branch",
        "leaf",
        F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    body = lambda part: F.substring(part, len(TURN) + 1, F.length(part))
    role = lambda part: F.substring_index(body(part), "\n", 1)
    text = lambda part: F.substring(body(part), F.length(role(part)) + 2, F.length(part))
    return F.transform(parts, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(text(p)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and report what the output says when it is read back."""
    rows = format_conversations(reply_tree(turns))
    rows = rows.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    cut = lambda s: F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    rows = rows.withColumn("loss", F.array_join(F.transform("loss_spans", lambda s: unescaped(cut(s))), ""))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
