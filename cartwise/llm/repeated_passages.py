"""Remove passages that an earlier document already holds.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id.  Every 50-byte string is dealt to a bucket by the smallest hash among
its 8-byte grams, leaving out those too common for one bucket, so equal strings meet, and neighbours that share the gram travel
as one stretch of text.  In a bucket, strings get names as in a difference-cover
suffix sort: names of triples, of triples of those names, and again, until two
overlapping names cover 50 bytes.  Sorting the names puts equal strings side by
side, and each group tells its earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 50, 8
# Text that a bucket receives on average; stretches overlap, so it is 3.2 times the text dealt.
BUCKET_BYTES = 4 << 20
CHUNK_BYTES = 3 << 20
# One document in so many is read to find the grams that would overfill a bucket.
COUNTED = 16

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_HITS = [("id", pa.int64()), ("key", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())]


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _B
    return x ^ (x >> np.uint64(29))


def _smallest_grams(raw: bytes, common: np.ndarray, slice_bytes: int = 1 << 15) -> np.ndarray:
    """For every start of a 50-byte string, the smallest hash of its grams that are not common.

    A string of common grams alone has its own name instead.
    """
    last = len(raw) - LENGTH + 1
    least = np.concatenate([_slice_grams(raw, a, min(slice_bytes, last - a), common) for a in range(0, last, slice_bytes)])
    if len(common) and (bare := np.flatnonzero(least == _NONE)).size:
        least[bare] = window_names(np.frombuffer(raw, "u1"))[bare]
    return least


def _slice_grams(raw: bytes, at: int, strings: int, common: np.ndarray) -> np.ndarray:
    n = strings + LENGTH - GRAM
    least = _spread(_spread(np.ndarray((n,), "<u8", raw, at, (1,)) * _A))
    if len(common):
        # Few grams share their last bits with a common one, and only those are looked up.
        marked = np.zeros(1 << 16, bool)
        marked[common & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(marked[least & np.uint64(0xFFFF)])
        least[maybe[np.isin(least[maybe], common)]] = _NONE
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:len(least) - (width - reach)], least[width - reach:])


def window_names(text: np.ndarray, slice_bytes: int = 1 << 15) -> np.ndarray:
    """A 64-bit name of the 50-byte string at every position, a slice that fits the cache at a time."""
    last = len(text) - LENGTH + 1
    return np.concatenate([_names(text[a:a + slice_bytes + LENGTH - 1]) for a in range(0, last, slice_bytes)])


def _names(text: np.ndarray) -> np.ndarray:
    names, reach = text.astype("u8") + np.uint64(1), 1
    while reach * 3 <= LENGTH:
        n = len(names) - 2 * reach
        names = _spread(names[:n] * _A + names[reach:n + reach] * _B + names[2 * reach:] * _C)
        reach *= 3
    rest = LENGTH - reach
    return _spread(names[:len(names) - rest] * _A + names[rest:] * _C)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _stretches(raw: bytes, begins: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document number, first and last string start, and gram hash of every stretch."""
    least = _smallest_grams(raw, common)
    long = np.flatnonzero(sizes >= LENGTH)
    counts = sizes[long] - LENGTH + 1
    at, owner = _ranges(begins[long], counts), np.repeat(long, counts)
    gram = least[at]
    new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(new[1:], len(at)) - 1
    return owner[new], at[new], at[last], gram[new]


def _deal(n_buckets: int, common: np.ndarray):
    """Documents to stretches, packed for each bucket.

    A stretch that an earlier document of the same chunk holds is decided here;
    it travels without its text.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=5)
        for batch in _chunked(batches):
            order = np.argsort(batch[0], kind="stable")
            ids, keys = batch[0][order], batch[1][order]
            texts = [batch[2][i] for i in order]
            sizes = np.array([len(t) for t in texts], "i8")
            raw = b"".join(texts)
            if not (sizes >= LENGTH).any():
                continue
            begins = np.cumsum(sizes) - sizes
            owner, first, last, gram = _stretches(raw, begins, sizes, common)
            seen: dict[bytes, int] = {}
            pieces = [raw[a:b] for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
            earliest = np.array([seen.setdefault(p, i) for i, p in enumerate(pieces)], "i8")
            known = ids[owner[earliest]] < ids[owner]
            starts = first - begins[owner]
            if known.any():
                hit = owner[known]
                hits = np.concatenate([ids[hit], keys[hit], starts[known], (starts + last - first)[known] + LENGTH]).astype("<i8")
                yield _packed([int(ids[0]) % n_buckets], [packer.compress(hits.tobytes())], [b""])
            bucket = (_spread(gram) % np.uint64(n_buckets)).astype("i8")
            rest = np.flatnonzero(~known)
            rest = rest[np.argsort(bucket[rest], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[rest], prepend=-1, append=-1))
            names, heads, bodies = [], [], []
            for a, b in zip(edges[:-1], edges[1:]):
                own = rest[a:b]
                doc = owner[own]
                head = np.concatenate([ids[doc], keys[doc], starts[own], (last - first)[own] + LENGTH]).astype("<i8")
                names.append(int(bucket[own[0]]))
                heads.append(packer.compress(np.ascontiguousarray(head.view("u1").reshape(-1, 8).T).tobytes()))
                bodies.append(packer.compress(b"".join([pieces[i] for i in own.tolist()])))
            if names:
                yield _packed(names, heads, bodies)
    return deal


def _weigh(common: np.ndarray):
    """Documents to the bytes that each gram's stretches take."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, texts in _chunked(batches):
            sizes = np.array([len(t) for t in texts], "i8")
            _, first, last, gram = _stretches(b"".join(texts), np.cumsum(sizes) - sizes, sizes, common)
            grams, which = np.unique(gram, return_inverse=True)
            taken = np.bincount(which, last - first + LENGTH).astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(grams.view("i8")), pa.array(taken)], ["gram", "n_bytes"])
    return weigh


def common_grams(long: DataFrame) -> np.ndarray:
    """Hashes of the grams whose strings would overfill a bucket, estimated on a part of the documents.

    Without them strings go by their next smallest gram, which may become too common in turn.
    """
    part = long.where(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == 0)
    common = np.zeros(0, "u8")
    while True:
        weights = part.mapInArrow(_weigh(common), "gram bigint, n_bytes bigint").groupBy("gram").agg(F.sum("n_bytes").alias("n_bytes"))
        heavy = weights.where(F.col("n_bytes") * COUNTED > BUCKET_BYTES).select("gram").collect()
        more = np.union1d(common, np.array([r[0] for r in heavy], "i8").view("u8"))
        if len(more) == len(common):
            return common
        common = more


def _packed(buckets: list[int], heads: list[bytes], bodies: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int64()), pa.array(heads, pa.binary()), pa.array(bodies, pa.binary())], ["bucket", "head", "body"])


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    ids, keys, texts, held = [], [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(batch["id"].to_pylist(), batch["key"].to_pylist(), batch["text"].to_pylist()):
            ids.append(doc_id)
            keys.append(key)
            texts.append(text)
            held += len(text)
            if held >= CHUNK_BYTES:
                yield np.array(ids, "i8"), np.array(keys, "i8"), texts
                ids, keys, texts, held = [], [], [], 0
    if ids:
        yield np.array(ids, "i8"), np.array(keys, "i8"), texts


def _match(bucket: pa.Table) -> pa.Table:
    """Stretches of one bucket to those parts of them that an earlier document holds."""
    unpacker = zstandard.ZstdDecompressor()
    heads, bodies, hits = [np.zeros((4, 0), "i8")], [], [np.zeros((4, 0), "i8")]
    for head, body in zip(bucket["head"].to_pylist(), bucket["body"].to_pylist()):
        raw = unpacker.decompress(head)
        if body:
            heads.append(np.ascontiguousarray(np.frombuffer(raw, "u1").reshape(8, -1).T).view("<i8").reshape(4, -1))
            bodies.append(unpacker.decompress(body))
        else:
            hits.append(np.frombuffer(raw, "<i8").reshape(4, -1))
    found = np.concatenate([*hits, _later(np.concatenate(heads, axis=1), b"".join(bodies))], axis=1)
    return pa.table([pa.array(x.astype(t.to_pandas_dtype())) for x, (_, t) in zip(found, _HITS)], names=[n for n, _ in _HITS])


def _later(heads: np.ndarray, body: bytes) -> np.ndarray:
    """Ids, keys, starts and stops of what an earlier document of the bucket holds."""
    if not body:
        return heads
    ids, keys, starts, sizes = heads
    text = np.frombuffer(body, "u1")
    counts = sizes - LENGTH + 1
    order = np.argsort(ids, kind="stable")
    names = window_names(text)[_ranges((np.cumsum(sizes) - sizes)[order], counts[order])]
    ids, keys, starts, counts = ids[order], keys[order], starts[order], counts[order]
    owner = np.repeat(np.arange(len(ids), dtype="i4"), counts)
    by_name = np.argsort(names)
    names = names[by_name]
    head = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    doc = ids[owner[by_name]]
    later = np.zeros(len(names) + 1, bool)
    later[by_name] = doc > np.repeat(np.minimum.reduceat(doc, head), np.diff(np.append(head, len(names))))
    later = later[:-1]
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])
    begin = np.flatnonzero(later & (edge | ~np.concatenate([[False], later[:-1]])))
    end = np.flatnonzero(later & np.concatenate([edge[1:] | ~later[1:], [True]]))
    own = owner[begin]
    offset = (np.cumsum(counts) - counts)[own]
    return np.stack([ids[own], keys[own], starts[own] + begin - offset, starts[own] + end - offset + LENGTH])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for their way to the spans."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = pa.array([packer.compress(t) for t in batch["text"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], packed], ["id", "key", "packed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        kept, removed, sizes = [], [], []
        for packed, starts, stops in zip(batch["packed"].to_pylist(), batch["starts"].to_pylist(), batch["stops"].to_pylist()):
            text = unpacker.decompress(packed)
            merged: list[list[int]] = []
            for a, b in sorted(zip(starts or (), stops or ())):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *(x for pair in merged for x in pair), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            removed.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                                          pa.array(removed, span)], ["id", "n_bytes", "kept", "removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its repeated passages: ``id_col``, n_bytes, kept and removed.

    ``kept`` holds the remaining UTF-8 bytes and ``removed`` the maximal removed
    ranges, by byte.  Strings are judged on the texts as given and never cross
    documents.  A null text is empty.  Equal ids are one document for this
    purpose, so repeated rows do not empty each other.  Rows without an id stay whole.
    """
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "utf-8")
    # Only where texts share an id does a hash have to tell them apart.
    texts_of_id = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        (F.min(F.hash(text_col)) != F.max(F.hash(text_col))).alias("differ"))
    key = F.lit(0) if texts_of_id.where("differ").isEmpty() else F.hash(text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), key.alias("key"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    n_buckets = int(size * 3.2 / BUCKET_BYTES) + 1
    long = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    common = common_grams(long)
    dealt = long.mapInArrow(_deal(n_buckets, common), "bucket bigint, head binary, body binary")
    kind = "id bigint, key int, start bigint, stop bigint"
    found = dealt.groupBy("bucket").applyInArrow(_match, kind)
    spans = found.groupBy("id", "key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    packed = rows.mapInArrow(_pack, "id bigint, key int, packed binary")
    cut = packed.join(spans, ["id", "key"], "left").select("id", "packed", "starts", "stops").mapInArrow(
        _cut, "id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, stop: bigint>>")
    return cut.withColumnRenamed("id", id_col)
