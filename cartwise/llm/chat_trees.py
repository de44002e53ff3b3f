"""Format reply trees as training conversations.

Messages point to the message they reply to.  Self-joins that double their reach in
every round give each message its depth and the score of its path from the root.
Each tree's best leaves are chosen, the rounds are run backwards to collect
the messages of their paths, and each path becomes one conversation in a chat template.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.frames import written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Characters after which a conversation goes on in a further piece, always at the end of a turn.
PIECE_CHARS = 4 << 20
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: Column) -> Column:
    r"""Text without control strings: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def as_reply_chains(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """Plain conversations as trees with one branch: every row replies to the one before it.

    Rows are ordered by turn, null turns first, then by role and text, so repeated turns all stay.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, role_col, text_col)
    numbered = turns.select(F.col(conv_col).alias("tree"), F.row_number().over(order).cast("bigint").alias("message"),
                            F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return numbered.withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf paths: tree, path, position, message.

    ``messages`` has tree, message, parent and score.  Paths rank by the mean
    score of their messages, then by length, then by the leaf's number, and
    ``path`` is the rank.  A parent that does not exist counts as none, a null score
    as 0, and messages in a circle of replies belong to no path.
    """
    def at(a: str, b: str) -> Column:
        return F.col(f"n.{a}").eqNullSafe(F.col(f"up.{b}"))

    known = messages.select("tree", F.col("message").alias("parent")).distinct()
    nodes = messages.select("tree", "message", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), "parent")
    linked = nodes.alias("n").join(known.alias("up"), at("tree", "tree") & (F.col("n.parent") == F.col("up.parent")), "left")
    step = written(linked.select("n.tree", "n.message", "n.total", F.lit(1).cast("bigint").alias("depth"),
                                 F.col("up.parent").alias("up")), "reply-steps")
    # Only messages that have not reached their root take part in a further round.
    rounds, rooted, unfinished = [step], step.where("up is null"), step.where("up is not null").count()
    while unfinished:
        climbing = step.where("up is not null")
        both = climbing.alias("n").join(rooted.union(climbing).alias("up"), at("tree", "tree") & (F.col("n.up") == F.col("up.message")))
        step = written(both.select(
            "n.tree", "n.message", (F.col("n.total") + F.col("up.total")).alias("total"),
            (F.col("n.depth") + F.col("up.depth")).alias("depth"), F.col("up.up").alias("up")), "reply-steps")
        rounds.append(step)
        rooted = rooted.union(step.where("up is null"))
        before, unfinished = unfinished, step.where("up is not null").count()
        if before == unfinished:
            break
    replied = messages.where("parent is not null").select("tree", F.col("parent").alias("message")).distinct()
    leaves = rooted.alias("n").join(
        replied.alias("up"), at("tree", "tree") & at("message", "message"), "left_anti")
    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "message")
    chosen = leaves.withColumn("path", F.row_number().over(rank)).where(F.col("path") <= branches)
    paths = written(chosen.select("tree", "path", F.col("depth").alias("position"), "message"), "reply-paths")
    # A message's ancestor 2^k steps up is what round k holds; each round doubles the paths' known part.
    for k in range(len(rounds) - 1, -1, -1):
        jump = rounds[k].where("up is not null")
        higher = paths.alias("n").join(jump.alias("up"), at("tree", "tree") & at("message", "message")).select(
            "n.tree", "n.path", (F.col("n.position") - F.lit(1 << k)).alias("position"), F.col("up.up").alias("message"))
        paths = paths.union(written(higher, "reply-paths"))
    return paths


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Each path as text in the chat template: tree, path, piece, whole, text and loss.

    ``loss`` lists the start and length, in characters, of the assistant's texts.
    A null role or text is empty.  A conversation is one row unless it
    exceeds ``PIECE_CHARS``; its pieces then follow one another, each
    starts at a turn, and ``whole`` is false.
    """
    same = F.col("p.tree").eqNullSafe(F.col("m.tree")) & (F.col("p.message") == F.col("m.message"))
    turns = paths.alias("p").join(messages.alias("m"), same).select(
        "p.tree", "p.path", "p.position", escape(F.coalesce("m.role", F.lit(""))).alias("role"),
        escape(F.coalesce("m.text", F.lit(""))).alias("text"))
    kind = turns.schema["tree"].dataType.simpleString()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piece, parts, loss, held = None, 0, [], [], 0

        def close(whole: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([current[0]], tree_type), pa.array([current[1]], pa.int32()), pa.array([piece], pa.int32()), pa.array([whole]),
                pa.array(["".join(parts)]), pa.array([loss], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                ["tree", "path", "piece", "whole", "text", "loss"])

        for batch in batches:
            tree_type = batch.schema.field("tree").type
            for tree, path, _, role, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if current is not None and ((tree, path) != current or held >= PIECE_CHARS):
                    ended = (tree, path) != current
                    yield close(ended and piece == 0)
                    piece = 0 if ended else piece + 1
                    parts, loss, held = [], [], 0
                current = (tree, path)
                head = f"{TURN_START}{role}\n"
                if role == "assistant":
                    loss.append({"start": held + len(head), "length": len(text)})
                parts += [head, text, TURN_END, "\n"]
                held += len(head) + len(text) + len(TURN_END) + 1
        if current is not None:
            yield close(piece == 0)

    ordered = turns.repartition("tree", "path").sortWithinPartitions("tree", "path", "position")
    return ordered.mapInArrow(lay_out, f"tree {kind}, path int, piece int, whole boolean, text string, "
                                       "loss array<struct<start: bigint, length: bigint>>")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted piece was made of."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans.

    One row for each tree and path: n_turns, turns_sha256 (of role, line end,
    text, line end for each turn), loss_chars and loss_sha256 (of all text under
    the loss mask) and formatted_chars.
    """
    kind = formatted.schema["tree"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        names = ["tree", "path", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def close() -> pa.RecordBatch:
            n, turns, chars, loss, size = state
            values = [*current, n, turns.hexdigest(), chars, loss.hexdigest(), size]
            types = [tree_type, pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            tree_type = batch.schema.field("tree").type
            for row in batch.to_pylist():
                if current != (row["tree"], row["path"]):
                    if current is not None:
                        yield close()
                    current, state = (row["tree"], row["path"]), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row["text"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in row["loss"]:
                    text = unescape(row["text"][span["start"]:span["start"] + span["length"]])
                    state[2] += len(text)
                    state[3].update(text.encode("utf-8", "surrogatepass"))
                state[4] += len(row["text"])
        if current is not None:
            yield close()

    result = (f"tree {kind}, path int, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")
    # Only conversations in several pieces have to be brought together.
    pieces = formatted.where("not whole").repartition("tree", "path").sortWithinPartitions("tree", "path", "piece")
    return formatted.where("whole").mapInArrow(digest, result).union(pieces.mapInArrow(digest, result))
