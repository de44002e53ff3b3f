"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

The index is a tree over the distinct fingerprints in Gray order, in which
neighbours share most bits.  A leaf holds some consecutive fingerprints, and every
node above knows the bits that all fingerprints below it have in common.  The tree
is searched against itself from the top: two nodes whose common bits already differ
too often are left out with everything below them.  The levels are tables and
each step down is a pair of joins, so no task holds more than a few leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.frames import written

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
# Fingerprints in a leaf, and nodes below one node, as powers of two.
LEAF_BITS, NODE_BITS = 7, 6

CHUNK_WORDS = 1 << 18
_LANES = np.uint64(0x0001000100010001)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each group of ``sizes`` consecutive hashes the bits set in over half of them; 0 for an empty group."""
    out = np.zeros(len(sizes), "u8")
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    # Four bits are counted in one addition, in lanes of 16 bits; longer groups are counted in pieces.
    longest = (1 << 16) - 1
    pieces = -(-sizes[some] // longest)
    first = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat((np.cumsum(sizes) - sizes)[some], pieces) + nth * longest
    counts = np.zeros((len(starts), 64), "i8")
    for k in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, starts)
        for lane in range(4):
            counts[:, 16 * lane + k] = (lanes >> np.uint64(16 * lane)) & np.uint64(longest)
    bits = 2 * np.add.reduceat(counts, first) > sizes[some][:, None]
    out[some] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def _shingle_hashes(text: str | None) -> list[int]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < SHINGLE_WORDS:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
    return list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, hashes, sizes = [], [], []
        for text in batch["text"].to_pylist():
            found = _shingle_hashes(text)
            hashes += found
            sizes.append(len(found))
            if len(hashes) >= CHUNK_WORDS:
                codes.append(majority_bits(np.array(hashes, "u8"), np.array(sizes)))
                hashes, sizes = [], []
        codes.append(majority_bits(np.array(hashes, "u8"), np.array(sizes, "i8")))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(codes).view("i8"))], ["id", "code"])


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in Gray order, as a signed number that sorts alike."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-1 << 63))


def _shared_bits(codes: DataFrame, node: Column, *more: Column) -> DataFrame:
    """Nodes with the bits that all their codes share: ``mask`` marks these bits and ``value`` holds them."""
    low, high = F.expr("bit_and(value)"), F.expr("bit_or(value | ~mask)")
    return codes.groupBy(node.alias("node")).agg(
        low.bitwiseXOR(F.bitwise_not(high)).alias("mask"), low.alias("value"), *more)


def gray_tree(codes: DataFrame) -> list[DataFrame]:
    """The index over distinct ``code`` values, leaves first, each level one table up to a single root.

    Nodes are numbered in Gray order, so a node's number without its last bits is its parent's.
    """
    rank = gray_rank(F.col("code"))
    ordered = written(codes.repartitionByRange(rank).sortWithinPartitions(rank)
                      .select("code", F.monotonically_increasing_id().alias("at")), "gray-order")
    part = F.shiftright("at", 33)
    sizes = ordered.groupBy(part.alias("part")).count()
    # One row for each partition of the sort, however many fingerprints there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.join(F.broadcast(offsets), part == F.col("part")).select(
        place.alias("place"), F.col("code").alias("value"), F.lit(-1).cast("long").alias("mask"), "code")
    levels = [written(_shared_bits(placed, F.shiftright("place", LEAF_BITS), F.collect_list("code").alias("codes")),
                      "gray-leaves")]
    while levels[-1].where("node > 0").head(1):
        levels.append(written(_shared_bits(levels[-1], F.shiftright("node", NODE_BITS)), "gray-nodes"))
    return levels


def near_leaves(levels: list[DataFrame], max_bits: int) -> DataFrame:
    """Pairs of leaves (a, b), a up to b, that may hold codes within ``max_bits`` of each other."""
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels[:-1]):
        left, right = (level.select(F.shiftright("node", NODE_BITS).alias(end), F.col("node").alias(f"{end}_node"),
                                    F.col("mask").alias(f"{end}_mask"), F.col("value").alias(f"{end}_value"))
                       for end in ("a", "b"))
        apart = F.expr(f"a_node <= b_node and bit_count((a_value ^ b_value) & a_mask & b_mask) <= {int(max_bits)}")
        pairs = written(pairs.join(left, "a").join(right, "b").where(apart).select(
            F.col("a_node").alias("a"), F.col("b_node").alias("b")), "near-nodes")
    return pairs


def _parts(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the place of the first one that links lead to within the leaf."""
    linked = np.bitwise_count(codes[:, None] ^ codes) <= max_bits
    part = np.arange(len(codes))
    while True:
        lower = np.where(linked, part, len(codes)).min(axis=1)
        lower = lower[lower]
        if (lower == part).all():
            return part
        part = lower


def _compare_leaves(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            lists = [(column.offsets.to_numpy(), column.values.to_numpy().view("u8"))
                     for column in (batch["a_codes"], batch["b_codes"])]
            for i, own in enumerate(batch["own"].to_pylist()):
                a, b = (values[offsets[i]:offsets[i + 1]] for offsets, values in lists)
                if own:
                    part = _parts(a, max_bits)
                    inner = np.flatnonzero(part != np.arange(len(a)))
                    ends.append(np.stack([a[inner], a[part[inner]]]))
                    continue
                x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b) <= max_bits)
                if len(x):
                    # Links within the leaves are known, so one link between two linked groups is enough.
                    x, y = _parts(a, max_bits)[x], _parts(b, max_bits)[y]
                    pairs = np.unique(x * len(b) + y)
                    ends.append(np.stack([a[pairs // len(b)], b[pairs % len(b)]]))
            if ends:
                a, b = np.concatenate(ends, axis=1).view("i8")
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return links


def near_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct ``code`` values within ``max_bits`` of each other, directly or in chains."""
    levels = gray_tree(codes)
    pairs, leaves = near_leaves(levels, max_bits), levels[0]
    full = pairs.join(leaves.select(F.col("node").alias("a"), F.col("codes").alias("a_codes")), "a").join(
        leaves.select(F.col("node").alias("b"), F.col("codes").alias("b_codes")), "b")
    return full.select(F.expr("a = b").alias("own"), "a_codes", "b_codes").mapInArrow(
        _compare_leaves(max_bits), "a long, b long")


def simhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint and class of every document: ``id_col``, ``code``, ``component_id``.

    ``code`` has a bit set where over half of the hashes of the text's three-word shingles
    have it, repeats counted; ASCII letters are lower-cased and ASCII blanks separate
    words.  A shorter text is one shingle, and a null or blank one has the code 0.
    Documents are linked if their codes differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id that links lead to.  One row comes out for
    each row in, repeated rows included; rows without an id get the class of their text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = written(rows.mapInArrow(_sign, f"id {rows.schema['id'].dataType.simpleString()}, code long"), "fingerprints")
    firsts = written(signed.groupBy("code").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = written(near_codes(firsts.select("code"), max_bits), "fingerprint-links")
    parts = firsts.join(connected_components(links).toDF("code", "part"), "code", "left").withColumn(
        "part", F.coalesce("part", "code"))
    least = parts.groupBy("part").agg(F.min("first").alias("component_id"))
    classes = parts.join(least, "part").select("code", "component_id")
    return signed.join(classes, "code").select(F.col("id").alias(id_col), "code", "component_id")
