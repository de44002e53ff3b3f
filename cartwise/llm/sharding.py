"""Cut a collection into shards of bounded size by extendible hashing.

Rows belong to buckets by the first bits of a hash.  Only a bucket that exceeds
the byte limit is split, by one more bit, until every bucket fits.  A directory
with an entry for each prefix of the deepest split then leads every row to its shard.
A text that exceeds the limit by itself gets a shard of its own beforehand, so that it causes no splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import small_or_shuffled, written

MAX_BITS = 40


def _prefix(code: Column | str, bits: Column | int) -> Column:
    """The first ``bits`` of a code of ``MAX_BITS`` bits."""
    return F.call_function("shiftright", F.col(code) if isinstance(code, str) else code, F.lit(MAX_BITS) - bits)


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Buckets that fit the limit: columns depth, prefix, shard_bytes, from rows of (code, bytes).

    A bucket is split while it exceeds the limit and holds more than one code;
    one code alone stays a bucket of its own, however large.
    """
    fitting, open_rows, depth = [], sizes, 0
    while True:
        buckets = open_rows.groupBy(_prefix("code", depth).alias("prefix")).agg(
            F.sum("bytes").alias("shard_bytes"), F.min("code").alias("least"), F.max("code").alias("most"))
        buckets = written(buckets.withColumn("depth", F.lit(depth)), "shard-buckets")
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("least") == F.col("most"))
        fitting.append(buckets.where(fits).select("depth", "prefix", "shard_bytes"))
        split = buckets.where(~fits).select("prefix")
        if split.isEmpty():
            return reduce(DataFrame.union, fitting)
        split = small_or_shuffled(split)
        open_rows = open_rows.join(split, _prefix("code", depth) == split["prefix"], "left_semi")
        depth += 1


def assign_shards(docs: DataFrame, max_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``shard`` (a string of bits) and ``shard_bytes``, each shard in one partition.

    No shard holds more than ``max_bytes`` bytes of text, unless it is one text
    that is larger by itself; its shard is named ``large-`` and a number.  A row's place in the input enters its hash, so
    repeated rows spread over shards like others.  Null ids and null or empty
    texts take part with no bytes.  Columns ``shard`` and ``shard_bytes`` of the input are replaced.
    """
    docs = docs.drop("shard", "shard_bytes")
    text = F.col(text_col).cast("string")
    row = F.monotonically_increasing_id()
    code = F.shiftrightunsigned(F.xxhash64(F.col(id_col), text, row), 64 - MAX_BITS)
    coded = written(docs.withColumns({"_row": row, "_code": code}), "coded-rows")
    bytes_of = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    alone = bytes_of > max_bytes
    directory = written(shard_directory(coded.where(~alone).select(F.col("_code").alias("code"), bytes_of.alias("bytes")),
                                        max_bytes), "shard-directory")
    deepest = directory.agg(F.max("depth")).first()[0] or 0
    # Every prefix of the deepest split leads to the bucket that covers it.
    spare = F.lit(deepest) - F.col("depth")
    first = F.call_function("shiftleft", F.col("prefix"), spare)
    last = F.call_function("shiftleft", F.col("prefix") + 1, spare) - 1
    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    entries = directory.select(F.explode(F.sequence(first, last)).alias("_entry"),
                               F.when(F.col("depth") == 0, "").otherwise(bits).alias("shard"), "shard_bytes")
    entries = small_or_shuffled(entries)
    placed = coded.where(~alone).join(entries, _prefix("_code", deepest) == entries["_entry"]).drop("_entry")
    large = coded.where(alone).withColumns({"shard": F.concat(F.lit("large-"), F.hex("_row")), "shard_bytes": bytes_of})
    return placed.unionByName(large).drop("_code", "_row").repartition("shard")
