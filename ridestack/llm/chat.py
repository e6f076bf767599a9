"""Format reply trees as conversations for chat training, with DataFrame functions only.

Messages point to the message they answer.  Every path from a root to a leaf is a
branch; branches are ranked by their mean score and each chosen one becomes one
text in a chat template.  Paths are found by joining the messages with themselves:
each round doubles how far up a message sees, so a branch of a thousand messages
takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestack.llm.shared import written

START, END = "<|im_start|>", "<|im_end|>\n"
# Characters that begin a control string of this or another common template, with
# their stand-ins; "&" comes first so that stand-ins in a text survive as well.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escaped(text: Column) -> Column:
    """The text without any character that could begin a control string."""
    for plain, stand_in in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(stand_in))
    return text


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    for plain, stand_in in reversed(ESCAPES):
        text = F.replace(text, F.lit(stand_in), F.lit(plain))
    return text


def replies_from_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each answers the one before.

    Equal turns are ordered by role and text; a null turn comes last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    message = F.row_number().over(order).cast("long")
    return turns.select("conv_id", "role", "text", message.alias("message")).select(
        "*", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score")
    )


def _joined(left: DataFrame, right: DataFrame, left_key: str, how: str) -> DataFrame:
    """Join messages of the same conversation, a null one included; ``right`` has ``_conv`` and ``_message``."""
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col(left_key) == F.col("_message")), how)


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each conversation's best branches: ``conv_id``, ``branch`` (from 1), ``depth`` (from 1), ``message``.

    ``messages`` has ``conv_id``, ``message``, ``parent`` and ``score`` (null: 0).  A message
    whose parent is null or missing is a root; messages that answer each other in
    a circle are on no branch.  Ties go to the leaf with the smaller number.
    """
    nodes = messages.select("conv_id", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth"))
    known = nodes.select(F.col("conv_id").alias("_conv"), F.col("message").alias("_message"))
    level = written(_joined(nodes, known, "parent", "left").withColumn("parent", F.col("_message")).drop("_conv", "_message"), "replies")
    levels = [level]
    most = level.count()
    # ``parent`` of the n-th level is 2**n messages up, or null above the root.
    while 2 ** len(levels) <= 2 * most and not level.where("parent is not null").isEmpty():
        above = level.select(
            F.col("conv_id").alias("_conv"), F.col("message").alias("_message"), F.col("parent").alias("_parent"), F.col("total").alias("_total"), F.col("depth").alias("_depth")
        )
        level = written(
            _joined(level, above, "parent", "left").select(
                "conv_id", "message", F.col("_parent").alias("parent"),
                (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            ),
            "replies",
        )
        levels.append(level)

    answered = levels[0].where("parent is not null").select(F.col("conv_id").alias("_conv"), F.col("parent").alias("_message")).distinct()
    leaves = _joined(level.where("parent is null"), answered, "message", "left_anti")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    path = written(chosen.select("conv_id", "branch", "depth", "message"), "branches")
    for n, level in enumerate(levels[:-1]):
        above = level.where("parent is not null").select(F.col("conv_id").alias("_conv"), F.col("message").alias("_message"), "parent")
        higher = _joined(path, above, "message", "inner").select("conv_id", "branch", (F.col("depth") - 2**n).alias("depth"), F.col("parent").alias("message"))
        path = written(path.union(higher), "branches")
    return path


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``conv_id``, ``branch``, the ``formatted`` text and its loss mask ``loss``.

    ``messages`` has ``role`` and ``text`` besides the columns of ``best_branches``; null ones
    count as empty.  ``loss`` lists (start, length), in characters of ``formatted``, of
    the parts to learn: the texts of the assistant.
    """
    texts = messages.select(F.col("conv_id").alias("_conv"), F.col("message").alias("_message"), "role", "text")
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    turns = _joined(best_branches(messages, branches), texts, "message", "inner").select(
        "conv_id", "branch", "depth", (F.col("role") == "assistant").alias("learn"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
    )
    earlier = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.length("head"))
    parts = F.array_sort(F.collect_list(F.struct("depth", "head", "body", "start", "learn")))
    return turns.groupBy("conv_id", "branch").agg(parts.alias("parts")).select(
        "conv_id", "branch",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), F.length(p["body"]).alias("length"))).alias("loss"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Undo ``format_chats``: ``turns`` (role, text) and ``learned``, all text under the loss mask."""

    def role(head: Column) -> Column:
        return unescaped(F.replace(head, F.lit("&#10;"), F.lit("\n")))

    pieces = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            role(F.substring_index(F.substr(piece, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"),
        ),
    )
    learned = F.array_join(F.transform("loss", lambda p: unescaped(F.substr("formatted", p["start"] + 1, p["length"]))), "")
    return chats.withColumns({"turns": turns, "learned": learned})
