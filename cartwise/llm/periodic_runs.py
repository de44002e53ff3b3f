"""Find stretches of a text that repeat the same words over and over, and cut them to one copy.

The word ids of many texts are compressed together by Re-Pair: pairs of neighbours
that occur more than once become symbols, until no pair repeats.  What is left is
paired up as it stands, so that one symbol covers each text.  A run lies whole in the
smallest symbol around it and crosses the border between that symbol's halves.  So it
is enough to search each symbol's border, once however often the symbol occurs, and to
carry the finds to all its places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words, and twice its period.
RUN_WORDS = 12
CHUNK_WORDS = 1 << 18

# Primes below 2^31 and the bases of the two hashes of a stretch of words.
_HASHES = ((2147483647, 1103515245), (2147483629, 1283145381))


class _Words:
    """The word ids of several texts in a row, with hashes that compare any two stretches."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.tables = []
        for prime, base in _HASHES:
            powers = np.ones(1, "i8")
            while len(powers) <= len(ids):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            sums = np.cumsum((ids + 1) * powers[:len(ids)] % prime)
            self.tables.append((prime, powers, np.concatenate([[0], sums])))

    def equal(self, at: np.ndarray, gap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``size`` words from ``at`` and from ``at + gap`` are the same."""
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            here = (sums[at + size] - sums[at]) % prime
            there = (sums[at + gap + size] - sums[at + gap]) % prime
            same &= here * powers[gap] % prime == there
        return same


def _furthest(holds: Callable[[np.ndarray, np.ndarray], np.ndarray], limit: np.ndarray) -> np.ndarray:
    """For each entry the largest size up to its limit for which ``holds(entries, sizes)``; smaller sizes hold too."""
    got = np.zeros(len(limit), "i8")
    level = np.zeros(len(limit), "i8")

    def grow(entries: np.ndarray, k: int) -> np.ndarray:
        size = got[entries] + (1 << k)
        fine = size <= limit[entries]
        fine[fine] = holds(entries[fine], size[fine])
        got[entries[fine]] = size[fine]
        return fine

    entries, k = np.arange(len(limit)), 0
    while len(entries):
        fine = grow(entries, k)
        level[entries[~fine]] = k
        entries, k = entries[fine], k + 1
    for k in range(k - 1, -1, -1):
        grow(np.flatnonzero(level > k), k)
    return got


def _choose_pairs(at: np.ndarray, rank: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the repeated pairs to replace: no two overlap, and each outranks those beside it.

    The pair ``at`` a place overlaps the next one if that stands at ``after``.  Of the
    overlapping pairs in a row of equal symbols every second one is taken.
    """
    beside = after[:-1] == at[1:]
    begins = np.concatenate([[0], np.flatnonzero(~beside | (rank[1:] != rank[:-1])) + 1])
    value, linked = rank[begins], beside[begins[1:] - 1]
    top = np.ones(len(begins), bool)
    top[1:] &= ~linked | (value[1:] > value[:-1])
    top[:-1] &= ~linked | (value[:-1] > value[1:])
    sizes = np.diff(np.append(begins, len(at)))
    return np.repeat(top, sizes) & ((np.arange(len(at)) - np.repeat(begins, sizes)) % 2 == 0)


def _symbols(ids: np.ndarray, text_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compress the texts and yield the new symbols of each round.

    Each round gives, for every place where a new symbol stands, the number of the
    symbol, its first word, the first word of its right half and the word after it.
    """
    # Each symbol is noted at its first word, and its beginning at the word after it.
    symbol, end = ids.astype("i8"), np.arange(1, len(ids) + 1)
    begin = np.arange(-1, len(ids))
    edge = np.zeros(len(ids) + 1, bool)
    edge[0], edge[text_ends] = True, True
    head = np.ones(len(ids), bool)
    fresh = int(ids.max(initial=0)) + 1
    live = np.flatnonzero(~edge[1:])
    while len(live):
        # A pair that occurs once will never repeat, so only pairs beside new symbols join those looked at.
        _, keys, counts = np.unique(symbol[live] << 32 | symbol[end[live]], return_inverse=True, return_counts=True)
        repeated = counts[keys] > 1
        live, keys = live[repeated], keys[repeated]
        if not len(live):
            break
        chosen = _choose_pairs(live, (counts[keys] << 32) + keys, end[live])
        at, name = live[chosen], keys[chosen]
        middle = end[at]
        yield name, at, middle, end[middle]
        symbol[at], end[at], head[middle] = fresh + name, end[middle], False
        begin[end[at]] = at
        fresh += len(counts)
        live = np.unique(np.concatenate([live, begin[at[~edge[at]]]]))
        live = live[head[live] & ~edge[end[live]]]
    # What is left joins its neighbour, and so on up to whole texts.
    start = np.flatnonzero(head)
    while not edge[end[start]].all():
        first = np.flatnonzero(edge[start])
        nth = np.arange(len(start)) - np.repeat(first, np.diff(np.append(first, len(start))))
        at = start[(nth % 2 == 0) & ~edge[end[start]]]
        middle = end[at]
        yield np.arange(len(at)), at, middle, end[middle]
        end[at], head[middle] = end[middle], False
        start = start[head[start]]


def _border_runs(words: _Words, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within each symbol that cross its ``middle``: the symbol's number, first word, word after it, period."""
    half = (end - start) // 2
    found = []
    for side, longest in ((1, np.minimum(end - middle, half)), (0, np.minimum(middle - start, half))):
        owner = np.repeat(np.arange(len(start)), longest)
        period = np.arange(1, len(owner) + 1) - np.repeat(np.cumsum(longest) - longest, longest)
        # Such a run repeats the word before the middle to the right, or the word after it to the left.
        at = middle[owner] - np.where(side, 1, period)
        same = words.ids[at] == words.ids[at + period]
        found.append((owner[same], at[same], period[same]))
    owner, at, period = map(np.concatenate, zip(*found))
    ahead = _furthest(lambda i, n: words.equal(at[i], period[i], n), end[owner] - period - at)
    behind = _furthest(lambda i, n: words.equal(at[i] - n, period[i], n), at - start[owner])
    first, after = at - behind, at + ahead + period
    whole = after - first >= np.maximum(RUN_WORDS, 2 * period)
    return owner[whole], first[whole], after[whole], period[whole]


def find_runs(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts of ``sizes`` words, given as the word ids of all texts in a row.

    One row (first word, word after it, period) for each run, in order of the first
    word and the period.  Places count over all texts.
    """
    ends = np.cumsum(sizes)
    words, runs = _Words(ids), [np.zeros((0, 3), "i8")]
    text_start = np.repeat(ends - sizes, sizes)
    text_end = np.repeat(ends, sizes)
    for name, start, middle, end in _symbols(ids, ends):
        long = end - start >= RUN_WORDS
        if not long.any():
            continue
        _, first, name = np.unique(name[long], return_index=True, return_inverse=True)
        start, middle, end = start[long], middle[long], end[long]
        owner, run, after, period = _border_runs(words, start[first], middle[first], end[first])
        # Each run at every place of its symbol.
        order = np.argsort(name, kind="stable")
        places = np.bincount(name, minlength=len(first))
        before = np.cumsum(places) - places
        copies = places[owner]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = start[order[np.repeat(before[owner], copies) + nth]] - np.repeat(start[first][owner], copies)
        run, after, period = (np.repeat(x, copies) for x in (run, after, period))
        run, after = run + shift, after + shift
        # A run that goes on beyond the symbol is found whole in a larger one.
        left, right = run > text_start[run], after < text_end[run]
        grows = np.zeros(len(run), bool)
        grows[left] = ids[run[left] - 1] == ids[run[left] - 1 + period[left]]
        grows[right] |= ids[after[right]] == ids[after[right] - period[right]]
        runs.append(np.stack([run, after, period], axis=1)[~grows])
    found = np.concatenate(runs)
    found = found[np.lexsort(found.T[[2, 1, 0]])]
    # The same stretch under a multiple of its period is the same run.
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[:len(found)]]
    return found[np.lexsort(found.T[[2, 0]])]


def _chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    held, total = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace").split())
        total += len(held[-1])
        if total >= CHUNK_WORDS:
            yield held
            held, total = [], 0
    yield held


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in _chunks(batch["text"].to_pylist()):
            sizes = np.array([len(t) for t in texts], "i8")
            total = int(sizes.sum())
            number = defaultdict(count().__next__)
            ids = np.fromiter((number[w] for t in texts for w in t), "i8", total)
            runs = find_runs(ids, sizes)
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            surplus = np.zeros(total + 1, "i8")
            np.add.at(surplus, runs[:, 0] + runs[:, 2], 1)
            np.add.at(surplus, runs[:, 1], -1)
            kept = np.cumsum(surplus)[:-1] == 0
            for i in np.unique(owner).tolist():
                texts[i] = list(compress(texts[i], kept[ends[i] - sizes[i]:ends[i]].tolist()))
            fields = (runs[:, 0] - (ends - sizes)[owner], runs[:, 1] - runs[:, 0], runs[:, 2])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [batch["id"][at:at + len(texts)], pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                     [pa.array(f) for f in fields], ["start", "length", "period"])),
                 pa.array([b" ".join(t).decode() for t in texts], pa.string())], ["id", "n_words", "runs", "kept"])
            at += len(texts)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's periodic runs, and its text with one period of each: ``id_col``, ``n_words``, ``runs``, ``kept``.

    Words are what ASCII blanks separate.  A run is a stretch of at least twelve
    words in which every word equals the one ``period`` words later, with room for two
    periods and no further word on either side that fits.  ``period`` is the smallest
    such number, and ``start`` counts words from 0.  ``runs`` is in order of start and
    period; runs may overlap.  ``kept`` joins by single blanks the words that no run holds after
    its first period.  One row comes out for each row in, repeated rows and null ids included;
    a null or blank text has no runs and keeps an empty text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_collapse, f"id {kind}, n_words long, "
                                       "runs array<struct<start:long,length:long,period:long>>, kept string")
    return found.withColumnRenamed("id", id_col)
