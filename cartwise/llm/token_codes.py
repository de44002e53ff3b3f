"""Token ids in a directly addressable file format.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that have one, and so on.  A bitmap for
each level says which ids go on, and a directory of running counts turns an id's
position in one level into its position in the next.  Any token is thus read by one step
for each of its chunks, without decoding its neighbours.

A file set is a Parquet folder whose rows are blocks of whole documents, in
ascending order of the document id.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.frames import small_or_shuffled

# A block is closed once it holds this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
# Bits between two entries of the rank directory.
RANK_BITS = 512
# Distinct words, and pieces of words, whose ids a worker remembers before it starts afresh.
REMEMBERED = 300_000
# Lower-case Latin letters followed by signs, if any.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

BLOCKS = ("part int, block int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
          "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of an array of ids."""
    levels, rest = [], ids.astype("u4")
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits).astype("u4"), np.arange(0, len(bits), RANK_BITS // 8)) \
            if len(bits) else np.zeros(0, "u4")
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else ones
        levels.append({"chunks": (rest & 255).astype("u1").tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(levels[0]["chunks"], "u1").astype("<u4")
    at = np.arange(len(ids))
    for k, level in enumerate(levels):
        if k:
            ids[at] |= np.frombuffer(level["chunks"], "u1").astype("u4") << np.uint32(8 * k)
        more = np.unpackbits(np.frombuffer(level["more"], "u1"), count=len(at), bitorder="little")
        at = at[more.astype(bool)]
    return ids


def id_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id of a block, read by its position."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * k)
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        first = position // RANK_BITS
        before = int.from_bytes(level["ranks"][4 * first:4 * first + 4], "little")
        before += int.from_bytes(level["more"][first * RANK_BITS // 8:byte], "little").bit_count()
        position = before + (level["more"][byte] & ((1 << bit) - 1)).bit_count()
    return value


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words that recur.

    Most distinct words of a large corpus occur once; remembering these would cost memory and save nothing.
    The tokenizer must treat words between spaces and line ends independently
    and drop white space; the text's ids are then those of its words, one after another.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        rules, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Where case never counts and signs part from letters, words share the ids of their letters and signs.
        self.in_pieces = bool(rules and cut and rules.normalize_str("AÉ") == "aé"
                              and [piece for piece, _ in cut.pre_tokenize_str("a.,")] == ["a", ".,"])
        self.pieces: dict[str, bytes] = {}
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, "u4")
        self.ends = np.zeros(1 << 14, "i8")

    def _learn_piece(self, piece: str) -> bytes:
        """Ids of lower-case letters or of signs, straight from the tokenizer's model."""
        coded = piece if piece.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
        found = self.pieces[piece] = array("I", [token.id for token in self.tokenizer.model.tokenize(coded)]).tobytes()
        return found

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word as unsigned 32-bit integers."""
        out, known = [], self.pieces
        for word in words:
            match = _PLAIN.fullmatch(word.lower()) if self.in_pieces else None
            if match:
                letters, signs = match.groups()
                found = known.get(letters) or self._learn_piece(letters)
                out.append(found + (known.get(signs) or self._learn_piece(signs)) if signs else found)
            else:
                out.append(array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes())
        return out

    def _learn(self, words: list[str], recurring: int) -> None:
        """Place the ids of new words after the remembered ones; all but the first ``recurring`` are overwritten next time."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        found = self._encoded(words)
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        n, used = len(self.rows), int(self.ends[len(self.rows) - 1]) if self.rows else 0
        while len(self.ends) < n + len(words):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < used + sizes.sum():
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[n:n + len(words)] = used + np.cumsum(sizes)
        self.ids[used:used + sizes.sum()] = np.frombuffer(b"".join(found), "u4")
        self.rows.update(zip(words[:recurring], range(n, n + recurring)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) > REMEMBERED:
            self.forget()
        places = coded.indices.to_numpy()
        rows = np.fromiter(map(self.rows.get, distinct, repeat(-1)), "i8", len(distinct))
        recurs = np.bincount(places, minlength=len(distinct)) > 1
        new = np.concatenate([np.flatnonzero((rows < 0) & recurs), np.flatnonzero((rows < 0) & ~recurs)])
        rows[new] = len(self.rows) + np.arange(len(new))
        self._learn([distinct[i] for i in new.tolist()], int(recurs[new].sum()))
        rows = rows[places]
        ends = self.ends[rows]
        starts = np.where(rows > 0, self.ends[rows - 1], 0)
        sizes = ends - starts
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - (after - sizes), sizes) + np.arange(sizes.sum())]
        # Every text has a word, if only an empty one.
        last = np.cumsum(pc.list_value_length(words).to_numpy()) - 1
        return np.split(ids, after[last][:-1])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a worker process, whose later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def _chunks(batch: pa.RecordBatch, max_bytes: int = 1 << 22) -> Iterator[tuple[list, pa.Array]]:
    """Document ids and texts of a batch, some four million bytes at a time."""
    texts = pc.fill_null(batch["text"], "")
    held = np.cumsum(pc.binary_length(texts).to_numpy().astype("i8")) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), len(held)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch["id"].slice(a, b - a).to_pylist(), texts.slice(a, b - a)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids to a new folder, ordered by document id.

    ``tokenizer_json`` is the content of a tokenizer file.  ``end_id`` is
    appended to each document.  A null text counts as empty; repeated rows are
    written one after another, and rows without an id come first.
    """
    schema = docs.sparkSession.createDataFrame([], BLOCKS)
    kind = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        tail = np.array([] if end_id is None else [end_id], "u4")
        doc_ids, ids, held, block, start = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "block": block, "start_in_part": start, "n_ids": held, "doc_ids": doc_ids,
                   "doc_sizes": [len(x) for x in ids], "levels": encode_levels(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=kind)

        for batch in batches:
            for names, texts in _chunks(batch):
                for name, found in zip(names, encoder.encode(texts)):
                    doc_ids.append(name)
                    ids.append(np.concatenate([found, tail]))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield close()
                        doc_ids, ids, held, block, start = [], [], 0, block + 1, start + held
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, schema.schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it), n_tokens
    and token_bytes, the ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each written partition.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_levels(row["levels"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts, pa.int64()),
                    pa.array(row["doc_sizes"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_bytes"])

    placed = blocks.join(small_or_shuffled(bases), "part").select(
        (F.col("base") + F.col("start_in_part")).alias("start"), "doc_ids", "doc_sizes", "levels")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary")


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens by document and offset: ``wanted`` (doc_id, offset) with ``token``.

    Only the wanted ids are read from a block.  Offsets outside a document give no row.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    docs = blocks.select("part", "block", "doc_sizes", F.posexplode("doc_ids").alias("nth", "doc_id"))
    first = F.aggregate(F.slice("doc_sizes", 1, F.col("nth")), F.lit(0).cast("bigint"), lambda a, b: a + b)
    docs = docs.select("part", "block", "doc_id", first.alias("first"), F.get("doc_sizes", F.col("nth")).alias("size"))
    found = wanted.select("doc_id", "offset").join(docs, "doc_id").where("offset >= 0 and offset < size")
    asked = found.select("part", "block", "doc_id", "offset", (F.col("first") + F.col("offset")).alias("position"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["offset"],
                pa.array([id_at(r["levels"], r["position"]) for r in rows], pa.int64())], ["doc_id", "offset", "token"])

    joined = asked.join(blocks.select("part", "block", "levels"), ["part", "block"])
    kind = wanted.schema["offset"].dataType.simpleString()
    return joined.select("doc_id", "offset", "position", "levels").mapInArrow(
        pick, f"doc_id bigint, offset {kind}, token bigint")
