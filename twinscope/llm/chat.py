"""Chat formatting: the best path through each reply tree becomes one training text.

Messages answer other messages, so a conversation is a tree. Self-joins that
double their reach each time find, for every message, its root, its depth and
the total score of its path; the best-ranked leaf of each tree picks the path. Its messages are written with turn marks and a loss mask that
covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.session import shared_folder

TURN, END = "<|turn|>", "<|end|>\n"

#: A text longer than this goes on in a further part, so one row never holds an endless conversation.
PART_CHARS = 4 << 20

#: Where a control string of this or another chat template starts, and the escape character itself.
_CONTROL = re.compile(r"\\|<(?=\||/?s>|</?SYS>>|/?SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MESSAGE = re.compile(r"<\|turn\|>((?:[^\\\n]|\\.)*)\n", re.DOTALL)

FORMATTED = "part int, turns int, text string, loss array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    """Break up control strings with a backslash; ``unescape`` gives the text back."""
    return _CONTROL.sub(lambda match: "\\\\" if match[0] == "\\" else match[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_message(role: str, text: str) -> tuple[str, int, int]:
    """A message with its marks, and where its text begins and ends."""
    head = TURN + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_messages(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each message in a formatted text."""
    at = 0
    while at < len(text):
        head = _MESSAGE.match(text, at)
        end = text.index(END, head.end())
        yield unescape(head[1]), unescape(text[head.end() : end])
        at = end + len(END)


def best_paths(messages: DataFrame) -> DataFrame:
    """The messages on the best path of each reply tree, with its root ``tree`` and their ``position`` from 0.

    ``messages`` has ``conversation``, ``message`` (unique in it), ``parent``
    (null for a root) and ``score``. A leaf ranks by the sum of the scores from
    its root, then by the longer path, then by the smaller message. A message
    whose parent is missing counts as a root, a null score as 0; messages in a
    circle lead to no leaf from a root and are left out. A null conversation is
    one like any other.
    """
    spark = messages.sparkSession
    shared_folder(spark)
    messages = messages.withColumn("conversation", F.struct("conversation"))  # joins match a null inside a struct
    known = messages.select("conversation", F.col("message").alias("parent"))
    nodes = (
        messages.select("conversation", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
        .join(known.withColumn("_known", F.lit(True)), ["conversation", "parent"], "left")
        .select(
            "conversation",
            "message",
            F.when(F.col("_known"), F.col("parent")).alias("up"),
            F.when(F.col("_known").isNull(), F.col("message")).alias("tree"),
            "score",
            F.lit(1).alias("depth"),
        )
        .checkpoint()
    )
    has_reply = nodes.select("conversation", F.col("up").alias("message")).where("message is not null").distinct()
    jumps, rooted, climbing = [], nodes.where("up is null"), nodes.where("up is not null")
    total = nodes.count()
    while climbing.limit(1).count() and 1 << len(jumps) < 2 * total:
        jumps.append(climbing.select("conversation", "message", "up"))
        above = rooted.unionByName(climbing).select(
            "conversation",
            F.col("message").alias("up"),
            F.col("up").alias("_up"),
            F.col("tree").alias("_tree"),
            F.col("score").alias("_score"),
            F.col("depth").alias("_depth"),
        )
        climbed = (
            climbing.join(above, ["conversation", "up"])
            .select(
                "conversation",
                "message",
                F.col("_up").alias("up"),
                F.col("_tree").alias("tree"),
                (F.col("score") + F.col("_score")).alias("score"),
                (F.col("depth") + F.col("_depth")).alias("depth"),
            )
            .checkpoint()
        )
        rooted = rooted.unionByName(climbed.where("up is null"))
        climbing = climbed.where("up is not null")
    leaves = rooted.join(has_reply, ["conversation", "message"], "left_anti")
    best = leaves.groupBy("conversation", "tree").agg(
        F.max_by("message", F.struct("score", "depth", F.negative("message"))).alias("message")
    )
    path = best.select("conversation", "message").checkpoint()
    for jump in reversed(jumps):  # every distance to the root is a sum of different jumps
        path = path.unionByName(
            path.join(jump, ["conversation", "message"]).select("conversation", F.col("up").alias("message"))
        ).checkpoint()
    return path.join(rooted, ["conversation", "message"]).select(
        "conversation.conversation", "tree", "message", (F.col("depth") - 1).alias("position")
    )


def format_conversations(messages: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format the best path of each reply tree.

    ``messages`` has ``conversation``, ``message``, ``parent``, ``score``,
    ``role`` and ``text``; other columns are not read. One row comes back for
    each ``tree``, named by its first message (``part`` 0), with further parts
    where the text passes ``part_chars``; parts break between messages. A
    conversation has several trees where messages have no parent in it. ``loss`` marks the texts of
    the role ``assistant`` by start and length in characters. Null roles and
    texts count as empty, and control strings in them are escaped. Repeated
    rows need distinct ``message`` values; an empty table gives an empty one.
    """
    path = best_paths(messages).withColumn("conversation", F.struct("conversation"))
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = path.join(messages.select(F.struct("conversation").alias("conversation"), "message", *said), ["conversation", "message"])
    kinds = [messages.schema[c].dataType.simpleString() for c in ("conversation", "message")]
    ordered = (
        turns.select("conversation.conversation", "tree", "position", "role", "text")
        .repartition("conversation", "tree")
        .sortWithinPartitions("conversation", "tree", "position")
    )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        now, texts, loss, size, part = None, [], [], 0, 0

        def close() -> None:
            rows.append(
                {"conversation": now[0], "tree": now[1], "part": part, "turns": len(texts), "text": "".join(texts), "loss": list(loss)}
            )

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pylist(rows, schema=schema)
            rows.clear()
            return batch

        schema = None
        for batch in batches:
            schema = schema or pa.schema(
                [
                    *(pa.field(name, batch.schema.field(name).type) for name in ("conversation", "tree")),
                    ("part", pa.int32()),
                    ("turns", pa.int32()),
                    ("text", pa.string()),
                    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                ]
            )
            for row in batch.to_pylist():
                message, begin, end = format_message(row["role"], row["text"])
                tree = row["conversation"], row["tree"]
                if tree != now or size + len(message) > part_chars:
                    if texts:
                        close()
                    part = part + 1 if tree == now else 0
                    now, texts, loss, size = tree, [], [], 0
                if row["role"] == "assistant":
                    loss.append({"start": size + begin, "length": end - begin})
                texts.append(message)
                size += len(message)
            if rows:
                yield flush()
        if texts:
            close()
            yield flush()

    return ordered.mapInArrow(formatted, f"conversation {kinds[0]}, tree {kinds[1]}, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text under the loss mask.

    Both tell whether a template keeps every message whole. One row comes back
    for each tree, whose parts are read one after another, whatever their number.
    """
    kind = formatted.select("conversation").schema[0].dataType
    ordered = formatted.repartition("conversation", "tree").sortWithinPartitions("conversation", "tree", "part")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, row, all_turns, under_loss = None, None, None, None
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if row is None or (part["conversation"], part["tree"]) != now:
                    if row is not None:
                        done.append(row | {"turns_sha256": all_turns.hexdigest(), "loss_sha256": under_loss.hexdigest()})
                    now, all_turns, under_loss = (part["conversation"], part["tree"]), hashlib.sha256(), hashlib.sha256()
                    row = {"conversation": now[0], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                for role, text in parse_messages(part["text"]):
                    all_turns.update(f"{role}\n{text}\n".encode())
                    row["n_turns"] += 1
                for span in part["loss"]:
                    said = unescape(part["text"][span["start"] : span["start"] + span["length"]])
                    under_loss.update(said.encode())
                    row["loss_chars"] += len(said)
                row["formatted_chars"] += len(part["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=fields(batch))
        if row is not None:
            last = row | {"turns_sha256": all_turns.hexdigest(), "loss_sha256": under_loss.hexdigest()}
            yield pa.RecordBatch.from_pylist([last], schema=fields(batch))

    def fields(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema(
            [
                pa.field("conversation", batch.schema.field("conversation").type),
                ("n_turns", pa.int64()),
                ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()),
                ("loss_sha256", pa.string()),
                ("formatted_chars", pa.int64()),
            ]
        )

    return ordered.mapInArrow(
        digests,
        f"conversation {kind.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )
