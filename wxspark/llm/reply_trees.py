"""Reply trees as training conversations.

Messages point to the message they answer, so a thread is a tree and each way
from its root to a leaf is one conversation. Branches are ranked by the mean
score of their messages; the best are formatted as chat text. Ways are found by
joining the messages with themselves: each join doubles the distance that is
bridged, so a thread of depth n takes log2(n) joins.

Chat text marks turns as ``<|im_start|>role\\ntext<|im_end|>\\n``. Where a text
itself holds ``<|``, backslashes are put between the two characters (one more
than it had), so no text can pose as a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def _reach_roots(nodes: DataFrame) -> DataFrame:
    """tree, node, root, total, length: the sum of scores and number of messages from the root to each node."""
    above = nodes.select("tree", "node", F.col("parent").alias("up"), F.col("node").alias("root"), "score", F.lit(1).cast("long").alias("length"))
    above = above.checkpoint()
    left = above.where("up is not null").count()
    while left:
        upper = above.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("up2"), F.col("root").alias("root2"), F.col("score").alias("score2"), F.col("length").alias("length2"))
        on_way = above.where("up is not null").join(upper, (F.col("tree") == F.col("t")) & (F.col("up") == F.col("n")))
        higher = on_way.select(
            "tree", "node", F.col("up2").alias("up"), F.col("root2").alias("root"),
            (F.col("score") + F.col("score2")).alias("score"), (F.col("length") + F.col("length2")).alias("length"))
        above = above.where("up is null").unionByName(higher).checkpoint()
        before, left = left, above.where("up is not null").count()
        if left == before:  # only circles are left
            break
    return above.where("up is null").select("tree", "node", "root", F.col("score").alias("total"), "length")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths: tree, leaf, place (0: the root), role, text.

    ``messages`` has tree, node, parent, role, text and score; other columns are
    ignored. (tree, node) must be unique; rows without them are left out. A
    parent that does not exist makes its message a root; messages that answer
    each other in a circle are left out. Null texts and roles count as empty,
    null scores as 0. Of equal branches the one with the smaller leaf is first.
    """
    nodes = messages.where(F.col("tree").isNotNull() & F.col("node").isNotNull()).select(
        "tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    nodes = nodes.join(known, (F.col("tree") == F.col("t")) & (F.col("parent") == F.col("n")), "left")
    nodes = nodes.withColumn("parent", F.col("n")).drop("t", "n").checkpoint()

    parents = nodes.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    leaves = _reach_roots(nodes).join(parents, ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree", "root").orderBy(F.desc(F.col("total") / F.col("length")), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)

    # Steps of 1, 2, 4, ... messages upwards; with each, twice as many of a path's messages are known.
    members = chosen.select("tree", F.col("node").alias("leaf"), "length", "node", (F.col("length") - 1).alias("place")).checkpoint()
    step = nodes.where("parent is not null").select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("parent").alias("up"))
    longest = members.agg(F.max("length")).first()[0] or 0
    size = 1
    while size < longest:
        higher = members.join(step, (F.col("tree") == F.col("t")) & (F.col("node") == F.col("n")))
        members = members.unionByName(higher.select("tree", "leaf", "length", F.col("up").alias("node"), (F.col("place") - size).alias("place"))).checkpoint()
        size *= 2
        if size < longest:
            again = step.select(F.col("t").alias("t2"), F.col("n").alias("n2"), F.col("up").alias("up2"))
            step = step.join(again, (F.col("t") == F.col("t2")) & (F.col("up") == F.col("n2"))).select("t", "n", F.col("up2").alias("up")).checkpoint()
    return members.join(nodes.select("tree", "node", "role", "text"), ["tree", "node"]).select("tree", "leaf", "place", "role", "text")


def format_paths(paths: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One chat text per path: tree, leaf, chat, loss (begin and end, in characters, of the texts to learn from)."""
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = paths.select("tree", "leaf", "place", (F.col("role") == learn_from).alias("learn"), head.alias("head"), escape(F.col("text")).alias("body"))
    so_far = Window.partitionBy("tree", "leaf").orderBy("place")
    turns = turns.withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) - len(END))
    span = F.when(F.col("learn"), F.struct((F.col("end") - F.length("body")).alias("begin"), "end"))
    turns = turns.select("tree", "leaf", F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")).alias("t"))
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("tree", "leaf", F.array_join("t.turn", "").alias("chat"), F.array_compact("t.span").alias("loss"))


def read_turns(chat: Column) -> Column:
    """The turns of a chat text again: an array of role and text."""
    turns = F.split(chat, r"<\|im_start\|>")
    turns = F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0)))

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        text = F.substr(x, F.length(role) + 2, F.length(x) - F.length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def read_learned(chat: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescape(F.substr(chat, (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int"))))


def thread_of_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Plain conversations (``id_col``, turn, role, text) as trees in which each turn answers the one before."""
    place = F.row_number().over(Window.partitionBy(id_col).orderBy("turn", "role", "text"))
    rows = turns.select(F.col(id_col).alias("tree"), place.alias("node"), "role", "text")
    return rows.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def chat_fingerprints(turns: DataFrame) -> DataFrame:
    """Format conversations and fingerprint what is read back from the chat texts, one row per conversation."""
    chats = format_paths(best_paths(thread_of_turns(turns)))
    chats = chats.withColumn("turns", read_turns(F.col("chat"))).withColumn("learned", F.array_join(read_learned(F.col("chat"), F.col("loss")), ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return chats.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"))
