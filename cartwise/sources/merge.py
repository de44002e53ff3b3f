"""Merging log batches into a table keyed by log_seq.

A batch is merged by inserting only the log_seq values the table does not
hold yet, so re-delivered batches, repeated rows and reruns never duplicate
a row.  A ledger records every merged batch; a restart skips batches already
in it and resumes after the last one.

The table is plain Parquet written in log_seq order within each batch, so
the lookup of a batch's key range reads only files whose column statistics
overlap it: consecutive batches touch a few files, not the whole table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas

LEDGER_SCHEMA = "batch_id string, first_seq long, last_seq long, inserted long"


class KeyedLogTable:
    """A log table keyed by log_seq, with its ledger of merged batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_dir = f"{self.path}/rows"
        self.ledger_dir = f"{self.path}/ledger"

    def ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(schemas.USER_LOG).parquet(self.table_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], schemas.USER_LOG)

    def merged(self, batch_id: str) -> bool:
        return self.ledger().where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0

    def merge(self, batch: DataFrame, batch_id: str) -> int:
        """Insert the batch's new log_seq values; returns how many rows were added.

        A batch already in the ledger is skipped.  If a run stops between the
        insert and the ledger entry, the rerun finds its rows present and
        inserts nothing twice.
        """
        if self.merged(batch_id):
            return 0
        rows = batch.select(*schemas.LOG_COLUMNS).dropDuplicates(["log_seq"])
        bounds = rows.agg(F.min("log_seq").alias("lo"), F.max("log_seq").alias("hi")).first()
        if bounds["lo"] is None:
            new = rows.limit(0)
        else:
            present = self.rows().where(F.col("log_seq").between(bounds["lo"], bounds["hi"])).select("log_seq")
            new = rows.join(present, "log_seq", "left_anti")
        new = new.persist()
        try:
            inserted = new.count()
            if inserted:
                new.sortWithinPartitions("log_seq").write.mode("append").parquet(self.table_dir)
        finally:
            new.unpersist()
        entry = self.spark.createDataFrame([(batch_id, bounds["lo"], bounds["hi"], inserted)], LEDGER_SCHEMA)
        entry.write.mode("append").parquet(self.ledger_dir)
        return inserted
