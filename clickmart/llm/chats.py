"""Format reply trees as conversations for training.

Messages answer each other, so that a discussion is a tree and every path from
its root to a leaf reads as one conversation. Self-joins double the distance to
the known ancestor in each round, so a path of n messages takes log n of them.
Branches are ranked by the scores of their messages, and each chosen path becomes
one text with marks around its turns. Marks inside messages are escaped, so the
turns can be read back from the text. Only what the assistant says counts for the
loss; its places are listed beside the text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARK, ESCAPE = "<|", "\\"
LEARNED_ROLE = "assistant"
TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text: Column) -> Column:
    """Text without a mark in it: backslashes are doubled, and one parts the signs that open a mark."""
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    return F.replace(doubled, F.lit(MARK), F.lit(MARK[0] + ESCAPE + MARK[1]))


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def same_message(left: str, right: str, message: str) -> Column:
    """Whether column ``message`` of ``left`` names the message of ``right`` in the same tree; null is a tree too."""
    return F.col(f"{left}.tree_id").eqNullSafe(F.col(f"{right}.tree_id")) & (F.col(f"{left}.{message}") == F.col(f"{right}.message_id"))


def ancestor_steps(replies: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Follow the replies of ``(tree_id, message_id, parent_id, score)`` up to their roots.

    Returns a table for every power of two, with the ancestor ``up`` that many
    replies above each message that has one, and the sum ``total`` of the scores
    and number ``depth`` of messages from every message to its root. Only
    messages that aren't at their root yet are joined again.
    """
    first = stored(replies.withColumnsRenamed({"parent_id": "up", "score": "total"}).withColumn("depth", F.lit(1)))
    largest = first.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    steps, rooted = [first.where("up IS NOT NULL")], first.where("up IS NULL")
    while 2 ** (len(steps) - 1) <= largest and not steps[-1].isEmpty():
        known = steps[-1].unionByName(rooted).alias("next")
        joined = steps[-1].alias("own").join(known, same_message("own", "next", "up"), "left")
        more = [(F.col(f"own.{c}") + F.coalesce(f"next.{c}", F.lit(0))).alias(c) for c in ("total", "depth")]
        joined = stored(joined.select("own.tree_id", "own.message_id", "next.up", *more))
        steps.append(joined.where("up IS NOT NULL"))
        rooted = rooted.unionByName(joined.where("up IS NULL"))
    return steps, rooted


def ranked_paths(replies: DataFrame, keep: int = 1) -> DataFrame:
    """``(tree_id, leaf_id, rank, place, message_id)``: the messages of each tree's ``keep`` best paths, from the root on.

    ``replies`` has ``(tree_id, message_id, parent_id, score)``. A path is worth
    the sum of its scores; equal ones rank by the id of their leaf. A message
    whose parent is null or missing is a root. Messages that answer each other
    in a circle have no root and are on no path. Of repeated messages the
    smallest parent and the highest score count.
    """
    replies = replies.groupBy("tree_id", "message_id").agg(F.min("parent_id").alias("parent_id"), F.max("score").alias("score"))
    steps, rooted = ancestor_steps(replies)
    leaves = rooted.alias("own").join(steps[0].alias("reply"), same_message("reply", "own", "up"), "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("total"), "message_id")
    chosen = leaves.select("tree_id", "message_id", "depth", F.row_number().over(best).alias("rank")).where(F.col("rank") <= keep)
    paths = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "rank", F.col("depth").alias("place"), "message_id")
    for power in reversed(range(len(steps))):
        above = paths.alias("own").join(steps[power].alias("step"), same_message("own", "step", "message_id"))
        above = above.select("own.tree_id", "leaf_id", "rank", (F.col("place") - 2**power).alias("place"), F.col("step.up").alias("message_id"))
        paths = stored(paths.unionByName(above))
    return paths


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, rank, text, learned)``: every path of ``ranked_paths`` as one text.

    ``messages`` has ``(tree_id, message_id, role, text)``; a null role or text
    is empty, and rows that repeat a message id follow each other. ``learned``
    lists ``(begin, end)`` of the assistant's words in the text, in code points.
    """
    rows = paths.alias("own").join(messages.alias("said"), same_message("own", "said", "message_id"))
    role, text = (F.coalesce(f"said.{c}", F.lit("")) for c in ("role", "text"))
    head, body = F.concat(F.lit(TURN), escaped(role), F.lit(TEXT)), escaped(text)
    rows = rows.select("own.tree_id", "leaf_id", "rank", "place", role.alias("role"), head.alias("head"), body.alias("body"))
    path = Window.partitionBy("tree_id", "leaf_id", "rank").orderBy("place", "role", "body")
    rows = rows.withColumn("turn", F.row_number().over(path)).withColumn(
        "end", F.sum(F.length("head") + F.length("body") + len(END)).over(path.rowsBetween(Window.unboundedPreceding, 0)) - len(END)
    )
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct((F.col("end") - F.length("body")).alias("begin"), "end"))
    turn = F.struct("turn", F.concat("head", "body", F.lit(END)).alias("text"), span.alias("span"))
    whole = rows.groupBy("tree_id", "leaf_id", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "tree_id", "leaf_id", "rank", F.array_join("turns.text", "").alias("text"), F.array_compact("turns.span").alias("learned")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, text, learned)`` of conversations stored by turn, ``(conv_id, turn, role, text)``; see ``format_paths``.

    Every row answers the one before it, so each conversation is a tree of one
    path. A null turn comes first; rows that share a turn are ordered by a hash.
    """
    said = turns.select(F.col("conv_id").alias("tree_id"), "turn", F.xxhash64("turn", "role", "text").alias("message_id"), "role", "text")
    before = F.lag("message_id").over(Window.partitionBy("tree_id").orderBy("turn", "message_id"))
    replies = said.select("tree_id", "turn", "message_id").distinct()
    replies = replies.select("tree_id", "message_id", before.alias("parent_id"), F.lit(0).cast("double").alias("score"))
    return format_paths(said, ranked_paths(replies)).select(F.col("tree_id").alias("conv_id"), "text", "learned")


def parse_conversation(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    return [(unescaped(role), unescaped(said)) for role, said in TURNS.findall(text)]


def summarise_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back, to compare with their source.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text
    and line feed per turn), ``loss_chars`` and ``loss_sha256`` (all learned text
    on end, unescaped) and ``formatted_chars``.
    """

    def summarise(batches):
        for batch in batches:
            rows = []
            for text, learned in zip(batch["text"].to_pylist(), batch["learned"].to_pylist(), strict=True):
                turns = parse_conversation(text)
                loss = "".join(unescaped(text[s["begin"] : s["end"]]) for s in learned)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(F.col("conv_id").cast("long"), "text", "learned").mapInArrow(summarise, schema)
