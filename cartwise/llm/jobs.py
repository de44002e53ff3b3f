"""Jobs of the text operators over the tables of one folder.

Each takes (spark, tables_dir), where tables_dir holds ``<name>.parquet``
tables, and applies one operator to the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (chat_trees, decontamination, language_id, mixing, near_duplicates, periodic_runs, quality,
                          repeated_passages, sharding, simhash, token_codes, vector_search)
from cartwise.llm.frames import work_folder, written
from cartwise.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language_id.train_language_network(docs.where(~held_out))
    found = language_id.predict_language(docs, network)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document; ``is_first`` marks the one document that stands for its class."""
    found = near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return found.withColumn("is_first", F.col("doc_id") == F.col("class_id"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with changed numbers, names or units."""
    return decontamination.find_benchmark_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents cut into shards of at most 16 MiB of text."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a good one is labelled of high quality and not toxic.

    The host is the document's source and the path its language section.
    """
    labels = _table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return quality.document_quality(_table(spark, tables_dir, "documents"), labels, F.col("source"), F.col("lang"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size, place and checksum of every document's token ids, read back from the written files.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to $TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{work_folder(spark, 'token-files')}/ids"
    token_codes.write_token_files(_table(spark, tables_dir, "documents"), tokenizer, path, end_id=2)
    found = token_codes.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What each conversation of ``turns`` holds after formatting, read back from the written text."""
    messages = written(chat_trees.as_reply_chains(turns), "turns")
    path = f"{work_folder(turns.sparkSession, 'conversations')}/text"
    chat_trees.format_paths(chat_trees.best_paths(messages), messages).write.parquet(path)
    found = chat_trees.conversation_digests(turns.sparkSession.read.parquet(path))
    return found.withColumnRenamed("tree", "conv_id").drop("path")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def digested_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all runs and of the text
    without them."""
    found = periodic_runs.collapse_runs(docs)
    # Of equally long runs the first, and of these the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document in hexadecimal, and the smallest document it is linked to."""
    found = simhash.simhash_classes(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
