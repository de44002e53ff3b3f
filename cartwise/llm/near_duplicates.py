"""Near-duplicate documents by the weighted Jaccard similarity of their five-word shingles.

A text is the multiset of its shingles.  Its signature comes from Poisson
processes, one for each shingle and each dyadic interval of the shingle's count:
every process deals out points in time order to the signature's slots, a point
counts if it lies below the text's own count, and a slot keeps the earliest.
Two texts agree in a slot with a probability of exactly their weighted Jaccard
similarity.  Points later than the last filled slot are never drawn.

Bands of slots propose pairs, and the multisets themselves decide them.  Exact
copies share one signature and one node, so a group of copies costs no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.frames import small_or_shuffled, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SLOTS = 140
# A pair of just the wanted similarity is overlooked once in so many times at most, by the bands or by the slots.
MISSED_ONCE_IN = 50_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_POWERS = np.multiply.accumulate(np.full(1 << 16, _BASE, "u8"))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(raw: bytes, piece: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of non-blank bytes, a piece of the buffer at a time."""
    hashes, begins, at = [], [], 0
    while at < len(raw):
        cut = raw.find(b" ", at + piece)
        end = len(raw) if cut < 0 else cut
        buf = np.frombuffer(raw, "u1", end - at, at)
        full = np.concatenate([[False], buf > 32, [False]])
        starts = np.flatnonzero(full[1:] & ~full[:-1])
        if len(starts):
            body = buf[starts[0]:]
            offset = np.arange(starts[0], len(buf)) - np.repeat(starts, np.diff(np.append(starts, len(buf))))
            value = np.where(body > 32, body + np.uint64(1), np.uint64(0)) * _POWERS[offset & 0xFFFF]
            hashes.append(_mix(np.add.reduceat(value, starts - starts[0])))
            begins.append(starts + at)
        at = end + 1
    if not hashes:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    return np.concatenate(hashes), np.concatenate(begins)


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle and count of every distinct shingle.

    Words are the lower-case runs between blanks.  A text of fewer than five
    words is one shingle, and a blank text has none.
    """
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    words, starts = _word_hashes(b" ".join(raw) + b" ")
    owner = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
    last = SHINGLE_WORDS - 1
    owners, shingles = [], []
    if len(words) > last:
        rolled = words[:-last].copy()
        for j in range(1, SHINGLE_WORDS):
            rolled = rolled * _BASE + words[j:len(words) - last + j]
        whole = owner[last:] == owner[:-last]
        owners.append(owner[:-last][whole])
        shingles.append(rolled[whole])
    sizes = np.bincount(owner, minlength=len(texts))
    for i in np.flatnonzero((sizes > 0) & (sizes <= last)):
        value = 0
        for h in words[owner == i].tolist():
            value = (value * int(_BASE) + h) % (1 << 64)
        owners.append(np.array([i]))
        shingles.append(np.array([value], "u8"))
    if not owners:
        return np.zeros(0, "i8"), np.zeros(0, "u8"), np.zeros(0, "i8")
    # The text number takes the upper 14 bits, so that one sort groups both.
    keys = np.sort((np.concatenate(owners).astype("u8") << np.uint64(50))
                   | (_mix(np.concatenate(shingles)) >> np.uint64(14)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(50)).astype("i8"), keys & np.uint64((1 << 50) - 1), counts


def _gap(seed: np.ndarray, k: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Time from a process's point k - 1 to its point k."""
    u = (_mix(seed + k * _STEP) >> np.uint64(11)).astype("f8") * 2.0 ** -53
    return -np.log1p(-u) / length


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of slots for each text; a text without shingles has infinite slots."""
    doc, seed, base, weight = [], [], [], []
    below = 0
    while len(owner) and (count > below).any():
        here = count > below
        doc.append(owner[here])
        seed.append(_mix(shingle[here] + np.full(1, below, "u8") * _STEP))
        base.append(np.full(here.sum(), below))
        weight.append(count[here])
        below = max(1, 2 * below)
    best = np.full(n_texts * SLOTS, np.inf)
    if not doc:
        return best.reshape(n_texts, SLOTS)
    doc, seed, base, weight = map(np.concatenate, (doc, seed, base, weight))
    length = np.maximum(base, 1)
    total = np.bincount(owner, weights=count, minlength=n_texts)
    limit = SLOTS * (np.log(SLOTS) + 4) / np.maximum(total, 1)
    drawn = np.zeros(len(doc), "u8")
    time = _gap(seed, drawn, length)
    live = np.flatnonzero(time <= limit[doc])
    while True:
        while len(live):
            bits = _mix(~seed[live] + drawn[live] * _STEP)
            slot = (bits >> np.uint64(32)) % np.uint64(SLOTS)
            place = base[live] + ((bits & np.uint64(0xFFFFFFFF)) % length[live].astype("u8")).astype("i8")
            counts = place < weight[live]
            np.minimum.at(best, doc[live][counts] * SLOTS + slot[counts].astype("i8"), time[live][counts])
            drawn[live] += np.uint64(1)
            time[live] += _gap(seed[live], drawn[live], length[live])
            live = live[time[live] <= limit[doc[live]]]
        open_texts = np.isinf(best.reshape(n_texts, SLOTS)).any(axis=1) & (total > 0)
        if not open_texts.any():
            return best.reshape(n_texts, SLOTS)
        limit[open_texts] *= 2
        live = np.flatnonzero(open_texts[doc] & (time <= limit[doc]))


def band_slots(similarity: float) -> int:
    """The most slots a band can have so that hardly any pair of the similarity shares none of the bands."""
    return max((n for n in range(1, 21) if MISSED_ONCE_IN * (1 - similarity ** n) ** (SLOTS // n) <= 1), default=1)


def agreeing_slots(similarity: float) -> int:
    """How many slots all but very few pairs of the similarity agree in: a bound of their binomial distribution."""
    missed = 0.0
    for n in range(SLOTS + 1):
        missed += math.comb(SLOTS, n) * similarity ** n * (1 - similarity) ** (SLOTS - n)
        if MISSED_ONCE_IN * missed > 1:
            return n
    return SLOTS


def _slot_keys(slots: np.ndarray) -> np.ndarray:
    """A hash of each slot's number and content."""
    return _mix((slots.astype("f4").view("u4").astype("u8") << np.uint64(8)) + np.arange(SLOTS, dtype="u8"))


def _band_keys(keys: np.ndarray, size: int) -> np.ndarray:
    bands = SLOTS // size
    parts = keys[:, :bands * size].reshape(len(keys), bands, size)
    band = parts[:, :, 0]
    for j in range(1, size):
        band = _mix(band * _BASE + parts[:, :, j])
    return band.view("i8")


def _chunks(texts: list[str], max_chars: int = 1 << 20, max_texts: int = 4096) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= max_chars or i + 1 - start >= max_texts:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("i4")), pa.array(values))


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Signatures of texts, in single slots and in bands of ``size`` slots."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in _chunks(texts):
                owner, shingle, count = shingle_counts(texts[a:b])
                some = np.bincount(owner, minlength=b - a) > 0
                slots = _slot_keys(signatures(owner, shingle, count, b - a)[some])
                yield pa.RecordBatch.from_arrays(
                    [batch["node"][a:b], batch["id"][a:b], _lists(_band_keys(slots, size).ravel(), some * (SLOTS // size)),
                     _lists((slots >> np.uint64(32)).astype("u4").view("i4").ravel(), some * SLOTS)],
                    ["node", "id", "bands", "slots"])
    return sign


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle with its occurrence number, so that sets of them overlap as the multisets do."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for a, b in _chunks(texts):
            owner, shingle, count = shingle_counts(texts[a:b])
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items = (_mix(np.repeat(shingle, count) + nth.astype("u8") * _STEP) >> np.uint64(32)).astype("u4").view("i4")
            sizes = np.bincount(owner, weights=count, minlength=b - a).astype("i8")
            yield pa.RecordBatch.from_arrays([batch["node"][a:b], _lists(items, sizes)], ["node", "items"])


def _similar(similarity: float) -> Column:
    """Whether the multisets of_a and of_b reach the similarity."""
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return shared >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - shared)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``id_col``, ``class_id`` and ``text_hash``.

    Documents are in one class if a chain of links joins them, each between
    texts of at least the given similarity.  ``class_id`` is the smallest id in
    the class.  One row comes out for each row in; repeated rows share their
    class.  Null and blank texts belong to no class but their own id's, and a row
    without an id gets the class of its text.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    signed = rows.where("text is not null").mapInArrow(
        _sign(band_slots(similarity)), f"node binary, id {rows.schema['id'].dataType.simpleString()}, bands array<bigint>, slots array<int>")
    nodes = written(signed.groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands"),
                                                F.first("slots").alias("slots")), "signatures")

    members = nodes.where(F.size("bands") > 0).select("node", "id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").count().where("count > 1")
    members = written(members.join(sizes, "band").select("band", "node", "count"), "band-members")
    # A band's leader is the member with the most neighbours in all its bands: the text that others derive from.
    reach = members.groupBy("node").agg(F.sum("count").alias("reach"))
    leaders = members.join(reach, "node").groupBy("band").agg(
        F.max_by("node", F.struct("reach", "node")).alias("leader"))
    members = written(members.join(leaders, "band").select("band", "node", "leader"), "band-leaders")

    # The multisets of all texts that share a band with another.
    firsts = nodes.select("node", F.col("id").alias("first_id"))
    ends = small_or_shuffled(written(members.select("node").distinct().join(firsts, "node"), "band-texts"))
    needed = (rows["node"] == ends["node"]) & rows["id"].eqNullSafe(ends["first_id"])
    sets = rows.join(ends, needed, "left_semi").select("node", "text") \
        .mapInArrow(_multisets, "node binary, items array<int>").dropDuplicates(["node"])
    sets = written(sets, "shingle-sets")

    # Every text against the leader of each of its bands first; most groups are whole after that.
    stars = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stars.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").where(_similar(similarity))
    links = written(links.select("a", "b"), "links")
    labels = connected_components(links)

    # Then what can still join two classes: pairs in a band with a member outside the band's largest class.
    # The join itself compares them, signatures first, so that only links leave it.
    placed = members.join(labels, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    parts = placed.groupBy("band", "part").count().groupBy("band").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = written(placed.join(parts.drop("n"), "band").where("node <> leader")
                     .select("band", "node", "part", F.expr("part <> main").alias("minor")), "mixed-bands")
    full = placed.join(nodes.select("node", "slots"), "node").join(sets, "node")
    left = full.where("minor").select(F.col("band").alias("band_a"), F.col("node").alias("a"),
                                      F.col("part").alias("part_a"), F.col("slots").alias("slots_a"),
                                      F.col("items").alias("of_a"))
    right = full.select(F.col("band").alias("band_b"), F.col("node").alias("b"), F.col("part").alias("part_b"), "minor",
                        F.col("slots").alias("slots_b"), F.col("items").alias("of_b"))
    alike = F.size(F.array_intersect("slots_a", "slots_b")) >= agreeing_slots(similarity)
    apart = F.expr("band_a = band_b and part_a <> part_b and (not minor or a < b)")
    more = written(left.join(right, apart & alike & _similar(similarity)).select("a", "b").distinct(), "more-links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    firsts = firsts.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = firsts.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = firsts.join(classes, "component").select("node", "class_id")
    # What separates words: the blank and all control characters.
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x00-\x20]"), F.lit(False))
    keyed = rows.select("id", F.when(~blank, F.col("node")).alias("node"))
    return keyed.join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.col("node").alias("text_hash"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each class, the one with the smallest id, and all their columns.

    Of repeated rows one stays.  Null and blank texts duplicate nothing and all stay.
    """
    found = written(near_duplicate_classes(docs, id_col, text_col, similarity)
                    .toDF("_id", "_class", "_node").where("_node is not null"), "classes")
    copies = found.groupBy("_id", "_node").agg(F.first("_class").alias("_class"), F.count(F.lit(1)).alias("n"))
    marks = copies.where("n > 1 or not _id <=> _class").select("_id", "_node", F.expr("_id <=> _class").alias("_repeated"))
    marks = small_or_shuffled(written(marks, "surplus-copies"))
    same = docs[id_col].eqNullSafe(marks["_id"]) & (F.unhex(F.md5(docs[text_col].cast("string"))) == marks["_node"])
    marked = docs.join(marks, same, "left")
    single = marked.where("_repeated is null").select(*[docs[c] for c in docs.columns])
    repeated = marked.where("_repeated").select(*[docs[c] for c in docs.columns]).dropDuplicates([id_col, text_col])
    return single.unionByName(repeated)
