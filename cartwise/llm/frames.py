"""Helpers that the text operators share: intermediate tables and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import shared_workdir

# A joined side is copied to every executor only up to this many rows and bytes.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder that every executor can reach.

    It lies in the shared checkpoint folder; where none is set, as in a local
    session, it lies in the warehouse folder.
    """
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return shared_workdir(spark, purpose)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and return a reader of it.

    Later steps read the table instead of recomputing it, and a lost executor
    costs a re-read at most.
    """
    path = f"{work_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcasting if its counted rows and the bytes in them are few
    enough; a larger one is left to be joined by a shuffle."""
    if df.count() > max_rows:
        return df
    wide = [f.name for f in df.schema if f.dataType.typeName() in ("string", "binary", "array", "struct", "map")]
    if wide:
        size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*wide))))).first()[0] or 0
        if size > max_bytes:
            return df
    return F.broadcast(df)


def fraction(*columns, seed: int = 0):
    """A number in [0, 1) that depends on the columns' values and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))
