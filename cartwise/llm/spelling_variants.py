"""Group the spellings of a word: rare spellings lead to a common one that is one letter away.

Every edit of a word could be looked up in the vocabulary, but almost none is there.
So the edits are first tried in Bloom filters, one for each word length, in which a
word sets a few bits of a single block.  Only edits that pass are joined with the
vocabulary, which removes the false ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.frames import written

MIN_LETTERS = 5
MIN_COUNT = 3
# A common spelling occurs at least so many times as often as its variant.
DOMINANCE = 2
# Filters of more lengths than fit in this size are sent one group after the other.
FILTER_BYTES = 32 << 20

HELD_WORDS = 400_000
BITS_PER_WORD = 16
_BITS_SET = 4

# Words are runs of these letters, as Latin-1 bytes.
LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
_LOWER = bytes(b if b in LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, "u8")
_BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """The runs of letters up to U+00FF in Latin-1, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LOWER).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        long = [w for w in held if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in long], pa.string()),
                                           pa.array([held[w] for w in long], pa.int64())], ["word", "n"])

    held = Counter()
    for batch in batches:
        for text in batch["text"]:
            held.update(words_of(text.as_py()))
            if len(held) >= HELD_WORDS:
                yield counted()
                held.clear()
    yield counted()


def vocabulary(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least five letters that occur ``min_count`` times or more: ``word``, ``n``."""
    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their numbers, and their letters as one row each."""
    coded = [w.encode("latin-1") for w in words]
    sizes = np.array([len(w) for w in coded], "i8")
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        step = max(1, (1 << 20) // size)
        for i in range(0, len(at), step):
            some = at[i:i + step]
            yield some, np.frombuffer(b"".join([coded[j] for j in some]), "u1").reshape(-1, size)


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, _BASE, "u8"))


def _slots(names: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each name, and the bits that it sets there."""
    names = (names ^ (names >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    names ^= names >> np.uint64(29)
    block = ((names >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    bits = np.zeros(len(names), "u8")
    for k in range(_BITS_SET):
        bits |= np.uint64(1) << ((names >> np.uint64(6 * k)) & np.uint64(63))
    return block.astype("i8"), bits


class BloomFilters:
    """One filter for each word length, in blocks of 64 bits."""

    def __init__(self, blocks: dict[int, int]):
        self.blocks = blocks
        self.first = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))
        self.bits = np.zeros(sum(blocks.values()), "u8")

    def holds(self, size: int, names: np.ndarray) -> np.ndarray:
        block, bits = _slots(names, self.blocks[size])
        return self.bits[block + self.first[size]] & bits == bits


def _filter_bits(filters: BloomFilters):
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _letters(batch["word"].to_pylist()):
                size = letters.shape[1]
                block, bits = _slots((_VALUES[letters] * _powers(size)).sum(axis=1), filters.blocks[size])
                yield pa.RecordBatch.from_arrays([pa.array(block + filters.first[size]), pa.array(bits.view("i8"))],
                                                 ["block", "bits"])
    return marks


def filter_groups(lengths: dict[int, int], max_bytes: int) -> list[dict[int, int]]:
    """Blocks for the filter of each word length, in groups of lengths that fit into ``max_bytes``.

    A length whose filter alone exceeds that gets a fuller filter, which lets more false edits pass.
    """
    groups, room = [], 0
    for size, n in sorted(lengths.items()):
        blocks = min(64 + n * BITS_PER_WORD // 64, max_bytes // 8)
        if blocks > room:
            groups.append({})
            room = max_bytes // 8
        groups[-1][size] = blocks
        room -= blocks
    return groups


def build_filters(words: DataFrame, blocks: dict[int, int]) -> BloomFilters:
    """Filters that hold all ``words`` of the lengths in ``blocks``."""
    filters = BloomFilters(blocks)
    mine = words.where(F.length("word").between(min(blocks), max(blocks))).select("word")
    marks = mine.mapInArrow(_filter_bits(filters), "block long, bits long").groupBy("block").agg(F.expr("bit_or(bits)"))
    # At most one row for each block of a filter of bounded size.
    for batch in marks.toArrow().to_batches():
        filters.bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy().view("u8")
    return filters


def _edits(filters: BloomFilters, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and what an edit makes of them, if a filter holds it.

    An edit removes a letter or puts a later one in its place; all others are these seen from the other word.
    """
    size = letters.shape[1]
    powers = _powers(size)
    values = _VALUES[letters]
    if size - 1 in filters.blocks:
        ahead = np.cumsum(values * powers, axis=1)
        behind = np.cumsum((values[:, 1:] * powers[:-1])[:, ::-1], axis=1)[:, ::-1]
        names = np.zeros_like(values)
        names[:, 1:] = ahead[:, :-1]
        names[:, :-1] += behind
        # Of equal letters in a row only the first is removed.
        row, at = np.nonzero(np.concatenate([np.ones((len(letters), 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1))
        fine = filters.holds(size - 1, names[row, at])
        row, at = row[fine], at[fine]
        keep = np.arange(size) != at[:, None]
        yield row, letters[row][keep].reshape(-1, size - 1)
    if size in filters.blocks:
        whole = (values * powers).sum(axis=1)
        for letter in LETTERS:
            row, at = np.nonzero(letters < letter)
            names = whole[row] + (_VALUES[letter] - values[row, at]) * powers[at]
            fine = filters.holds(size, names)
            row, at = row[fine], at[fine]
            edited = letters[row]
            edited[np.arange(len(row)), at] = letter
            yield row, edited


def _probe(sent):
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = sent.value
        for batch in batches:
            for numbers, letters in _letters(batch["word"].to_pylist()):
                for row, edited in _edits(filters, letters):
                    if len(row):
                        size = edited.shape[1]
                        data = edited.tobytes().decode("latin-1")
                        near = [data[i:i + size] for i in range(0, len(data), size)]
                        mine = batch.take(pa.array(numbers[row]))
                        yield pa.RecordBatch.from_arrays([mine["word"], mine["n"], pa.array(near, pa.string())],
                                                         ["word", "n", "near"])
    return edits


def near_words(spark: SparkSession, words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Pairs of ``words`` one edit apart, once in each direction: ``word``, ``n``, ``near``, ``near_n``."""
    lengths = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().toLocalIterator()}
    pairs = words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).where("false")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    for blocks in filter_groups(lengths, filter_bytes):
        sent = spark.sparkContext.broadcast(build_filters(words, blocks))
        tried = words.where(F.length("word").between(min(blocks), max(blocks) + 1))
        found = tried.repartition(spark.sparkContext.defaultParallelism * 2, "word").mapInArrow(
            _probe(sent), "word string, n long, near string")
        pairs = pairs.union(written(found.join(known, "near").select("word", "n", "near", "near_n"), "near-words"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the last ``root`` to rows of (word, form); each round doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while steps.where("moved").head(1):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
    return steps.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT,
                      filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The vocabulary of the texts with the common spelling of each word.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, with A to Z in lower
    case, of at least five letters and ``min_count`` occurrences.  Words are near if one
    letter inserted, removed or replaced makes one from the other.  ``n_near`` counts
    a word's near words.  ``form`` is the most frequent of them (of equals the first by
    code point) with its count ``form_n``, if it occurs at least twice as often as the
    word; else both are null.  ``root`` is where the forms lead in the end, the
    word itself if it has none.  Null and empty texts hold no words; repeated rows count each time.
    """
    words = written(vocabulary(docs, text_col, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(docs.sparkSession, words, filter_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    most = -F.col("best.less")
    common = most >= DOMINANCE * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, most).alias("form_n")), "word-forms")
    roots = _with_roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
