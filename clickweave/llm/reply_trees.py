"""Conversations from trees of replies.

Every way from a tree's first message to a reply without an answer is a branch.
Self-joins that double their reach enumerate the branches' messages, the best
branches of each tree are chosen by score, and each becomes one formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.storage import store

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the best branches of every tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``. A message whose parent is null or missing starts a branch. Branches
    are ranked by mean score (null counts as 0), then by more messages, then by
    the last node. Nodes are told apart within their tree. Of messages that repeat a
    node, the first by parent, role, text and score counts; those without a node are left out. Returns ``tree``, ``leaf``, ``rank``, ``position`` (from 0 at the
    root), ``role`` and ``text``. Replies that answer each other in a circle raise
    an error.
    """
    once = messages.where("node is not null").groupBy("tree", "node").agg(F.min(F.struct("parent", "role", "text", "score")).alias("said"))
    parent = F.when(F.col("said.parent").isNotNull(), F.struct("tree", F.col("said.parent").alias("node")))
    messages = store(once.select("tree", F.struct("tree", "node").alias("node"), parent.alias("parent"), "said.role", "said.text", "said.score"), "messages")
    nodes = messages.select("node")
    up = messages.select("node", F.col("parent").alias("above")).join(nodes.withColumnRenamed("node", "above"), "above", "left_semi")
    up = store(up.select("node", "above"), "parents")
    leaves = nodes.join(up.select(F.col("above").alias("node")), "node", "left_anti")
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("height"))
    reach, total = 1, messages.count()
    if total and leaves.isEmpty():
        raise ValueError("the replies answer each other in a circle")
    while not up.isEmpty():
        if reach > total:
            raise ValueError("the replies answer each other in a circle")
        further = paths.join(up, "node").select("leaf", F.col("above").alias("node"), (F.col("height") + reach).alias("height"))
        paths = store(paths.union(further), "paths")
        twice = up.select("node", F.col("above").alias("middle")).join(up.select(F.col("node").alias("middle"), "above"), "middle")
        up, reach = store(twice.select("node", "above"), "parents"), 2 * reach
    scores = messages.select("node", "tree", F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = paths.join(scores, "node").groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.max("height").alias("top"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("top"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    return (
        paths.join(chosen.select("leaf", "rank", "top"), "leaf")
        .join(messages.select("tree", "node", "role", "text"), "node")
        .select("tree", F.col("leaf.node").alias("leaf"), "rank", (F.col("top") - F.col("height")).alias("position"), "role", "text")
    )


def _escape(text: str) -> str:
    """Keeps ``<|`` out of a text: one backslash more between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def _unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """Text of a conversation, and the spans of the assistant's texts in it, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = _escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{START}{name}\n", _escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, as they were."""
    name = lambda role: _unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))
    return [(name(role), _unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_texts(formatted: str, spans: list[tuple[int, int]]) -> list[str]:
    """The texts that a loss mask covers, as they were."""
    return [_unescape(formatted[start:end]) for start, end in spans]


def format_branches(turns: DataFrame) -> DataFrame:
    """One row per branch: ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss_spans``.

    Turns start with ``<|im_start|>``, their role and a line break, and end with
    ``<|im_end|>``. These strings inside a text are escaped and can be restored.
    The spans, in code points, cover the assistant's texts only. A null role or
    text is empty. A conversation is one value, so it has to fit in a task.
    """
    tree, leaf = (turns.schema[c].dataType.simpleString() for c in ("tree", "leaf"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in formatted]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [*(batch.column(c) for c in ("tree", "leaf", "rank")), pa.array([t for t, _ in formatted], pa.string()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "leaf", "rank", "formatted", "loss_spans"])

    grouped = turns.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(write, f"tree {tree}, leaf {leaf}, rank int, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as trees of one branch: each turn answers the one before it.

    Rows of one conversation are ordered by turn, then by role and text; repeated
    rows are turns of their own. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = lambda number: F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), number)
    return conversations.withColumn("number", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree"),
        node(F.col("number")).alias("node"),
        F.when(F.col("number") > 1, node(F.col("number") - 1)).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
