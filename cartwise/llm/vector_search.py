"""Nearest neighbours by cosine through multi-index hashing of binary codes.

A rotation learned on a sample turns each vector into 64 bits that keep
neighbours close in Hamming distance.  Codes are cut into eight substrings with a
table for each.  Two codes within radius r agree in some substring up to r / 8
bits, so probing the near values of every table finds all codes within the
radius.  Those are ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CODE_BITS, PARTS = 64, 8
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
# Bits in which two values of a substring differ.
_DIFFER = np.bitwise_count(np.arange(256, dtype="u1")[:, None] ^ np.arange(256, dtype="u1"))


@dataclass
class BinaryCodes:
    """A learned rotation and the radius within which true neighbours lie."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Eight bytes for each unit vector."""
        bits = np.zeros((len(unit), CODE_BITS), bool)
        turned = (unit - self.center) @ self.rotation
        bits[:, :turned.shape[1]] = turned > 0
        return np.packbits(bits, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector is not null and not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_codes(rows: DataFrame, k: int = 5, sample_rows: int = 12_000, recall: float = 0.98,
                turns: int = 30, seed: int = 3) -> BinaryCodes | None:
    """Fit codes on up to ``sample_rows`` rows of (id, vector).

    The rotation alternates between rounding the rotated principal components to
    bits and turning them towards those bits.  The radius is the one that
    holds the share ``recall`` of the sample's true ``k`` nearest neighbours.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()
    if sample.empty:
        return None
    unit = _unit(np.stack(sample["vector"]).astype("f8"))
    center = unit.mean(axis=0)
    width = min(unit.shape[1], CODE_BITS)
    axes = np.linalg.eigh(np.cov((unit - center).T).reshape(unit.shape[1], -1))[1][:, ::-1][:, :width]
    flat = (unit - center) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(turns):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    codes = BinaryCodes(center, axes @ turn, CODE_BITS)
    probes = unit[:400]
    near = probes @ unit.T
    near[np.arange(len(probes)), np.arange(len(probes))] = -np.inf
    best = np.argsort(-near, axis=1)[:, :min(k, len(unit) - 1)]
    packed = codes.encode(unit).view("u8").ravel()
    apart = np.bitwise_count(packed[:len(probes), None] ^ packed[best])
    codes.radius = int(np.quantile(apart, recall)) + 1 if apart.size else CODE_BITS
    return codes


class MultiIndex:
    """Tables from each substring's values to the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.whole = codes.view("u8").ravel()
        self.order = [np.argsort(codes[:, j], kind="stable") for j in range(PARTS)]
        self.first = [np.searchsorted(codes[o, j], np.arange(257)) for j, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from the given one in at most ``radius`` bits."""
        seen = np.zeros(len(self.whole), bool)
        for j in range(PARTS):
            values = np.flatnonzero(_DIFFER[code[j]] <= radius // PARTS)
            starts, sizes = self.first[j][values], self.first[j][values + 1] - self.first[j][values]
            at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            seen[self.order[j][at]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.whole[rows] ^ code.view("u8")[0]) <= radius]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query row: query_id, rank, ``id_col`` and score.

    All other rows are candidates.  Equal cosines go to the smaller id.  Null and
    zero vectors, and vectors with a null or non-finite component, take no part; neither do rows without an
    id and vectors of another length than most.  A repeated query row is asked once.  Where the radius holds fewer than
    ``k`` rows it grows until it holds enough.
    """
    rows = vectors.where(is_query | True).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (lengths["length"] if lengths else 0))
    codes = learn_codes(rows.select("id", "vector"), k)
    n, n_asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_asking // BLOCK_QUERIES) or 1

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = rows.select("id", "vector", dealt(row_blocks).alias("rows_of"), every(query_blocks).alias("queries_of"))
    asked = rows.where("asks").dropDuplicates(["id"]).select(
        "id", "vector", dealt(query_blocks).alias("queries_of"), every(row_blocks).alias("rows_of"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block = block.sort_values("id", kind="stable")
            ids, x = block["id"].to_numpy(), np.stack(block["vector"])
            q = np.stack(queries["vector"])
            index, probes = MultiIndex(codes.encode(_unit(x))), codes.encode(_unit(q))
            lengths = np.sqrt((x * x).sum(axis=1))
            for own, vector, code in zip(queries["id"], q, probes):
                radius = codes.radius
                near = index.within(code, radius)
                while (ids[near] != own).sum() < k and radius < CODE_BITS:
                    radius = min(CODE_BITS, radius + PARTS)
                    near = index.within(code, radius)
                near = near[ids[near] != own]
                score = (x[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                best = np.argsort(-score, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": own, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    kind = rows.schema["id"].dataType.simpleString()
    keys = ["rows_of", "queries_of"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
