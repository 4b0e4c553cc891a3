"""Format the branches of reply trees as chats.

A path from a root to a leaf is one conversation. Paths are found by self-joins that double
their reach: with links to the ancestor 2**k steps up, k + 1 joins cover 2**(k + 1) turns.
The template marks turns with control strings:

    <|im_start|>role
    text<|im_end|>

Inside roles and texts, a backslash goes between `<` and `|`, so that no control string can
appear there; reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.scratch import Scratch

START, END, NEWLINE = "<|im_start|>", "<|im_end|>\n", "<|newline|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chain(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Conversations without branches as reply trees: each row answers the one before it.

    Rows with the same turn follow each other by role and text, a null turn comes first, and
    rows with a null conversation id form one conversation.
    """
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    place = F.row_number().over(order)
    numbered = messages.select(F.col(conversation).alias("tree"), place.alias("place"), "role", "text")
    node = lambda k: F.struct("tree", k.alias("place"))
    return numbered.select(
        "tree", node(F.col("place")).alias("node"), F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def paths(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """leaf, node and distance for each node above each leaf, the leaf included."""
    nodes = replies.select("node", "parent")
    # A link to a node that isn't there makes a root.
    links = nodes.join(nodes.select(F.col("node").alias("parent")), "parent").select("node", F.col("parent").alias("up"))
    links = scratch.save(links)
    leaves = nodes.join(links.select(F.col("up").alias("node")), "node", "left_anti")
    found = scratch.save(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("distance")))
    reach, count = 1, None
    while not links.isEmpty():
        count = count or replies.count()
        if reach > count:
            raise ValueError("the replies hold a cycle")
        higher = found.join(links, "node").select("leaf", F.col("up").alias("node"), (F.col("distance") + reach).alias("distance"))
        found = scratch.save(found.unionByName(higher))
        next_up = links.select(F.col("node").alias("up"), F.col("up").alias("top"))
        links = scratch.save(links.join(next_up, "up").select("node", F.col("top").alias("up")))
        reach *= 2
    return found


def format_branches(replies: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best `branches` root-to-leaf paths of each tree as formatted chats.

    replies: tree, node (unique), parent (null for a root), role, text and score. Paths rank by
    their mean score, then by leaf; null scores count as 0. Returns tree, rank (from 1), chat
    (the formatted text) and loss: the places of the texts to train on, in code points, as
    structs of start and length. Null roles and texts are empty. A cycle raises an error.
    """
    scratch = Scratch(replies.sparkSession, "reply-trees")
    replies = scratch.save(replies.select("tree", "node", "parent", "role", "text", "score"))
    steps = paths(replies, scratch).join(replies.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score")), "node")
    ranked = steps.groupBy("leaf").agg(F.first("tree").alias("tree"), F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = ranked.select("leaf", rank.alias("rank")).where(F.col("rank") <= branches)

    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(NEWLINE))
    text = escape(F.coalesce("text", F.lit("")))
    turns = replies.select("tree", "node", (F.coalesce("role", F.lit("")) == trained_role).alias("trained"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("body"))
    turns = steps.select("leaf", "node", "distance").join(chosen, "leaf").join(turns, "node")
    turn = F.concat("head", "body", F.lit(END))
    earlier = Window.partitionBy("leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn).cast("bigint")).over(earlier), F.lit(0)) + F.length("head")
    spans = F.when(F.col("trained"), F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
    parts = turns.select("leaf", "tree", "rank", (-F.col("distance")).alias("place"), turn.alias("turn"), spans.alias("span"))
    chats = parts.groupBy("leaf").agg(F.first("tree").alias("tree"), F.first("rank").alias("rank"), F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("loss"))
    return chats.select("tree", "rank", F.array_join("turns.turn", "").alias("chat"), "loss")


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as an array of structs of role and text."""
    parts = F.split(chat, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def read(turn: Column) -> Column:
        inner = F.substr(turn, F.lit(len(START) + 1))
        cut = F.instr(inner, "\n")
        role = unescape(F.replace(F.substr(inner, F.lit(1), cut - 1), F.lit(NEWLINE), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(inner, cut + 1)).alias("text"))

    return F.transform(turns, read)


def read_trained(chat: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(chat, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
