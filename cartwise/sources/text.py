"""Readers for the comma-separated text exports of the shop tables.

The exports carry one header line per file and declare no types.  Headers
are removed by value, so a header repeated mid-file (as left by naive file
concatenation) never becomes a data row, and every field is converted with
``try_cast`` so that a malformed value turns into NULL instead of failing the
job under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise import schemas
from cartwise.session import materialize


def read_lines(spark: SparkSession, paths: str | list[str], header: str | None = None) -> DataFrame:
    """Text scan with the header lines removed (column ``value``).

    ``header`` is the header text; when omitted, the first line of the input
    is taken as the header of every file.
    """
    lines = spark.read.text(paths)
    if header is None:
        first = lines.head(1)
        if not first:
            return lines
        header = first[0]["value"]
    return lines.where(F.col("value") != F.lit(header))


def split_fields(lines: DataFrame, fields: dict[str, int], sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` (no quoting) and pick fields by position.

    Positions count from 1; a negative position counts from the end of the
    line.  A position beyond the line's fields gives NULL.
    """
    parts = F.split(F.col("value"), sep, -1)
    return lines.select(*[F.try_element_at(parts, F.lit(pos)).alias(name) for name, pos in fields.items()])


def read_csv_strings(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV with every declared column read as text, by its name in the header.

    The files of different paths may order their columns differently; those of one
    folder must agree, else the read fails.  A declared column that a header lacks is an
    error.  Header lines repeated among the rows are dropped, in any column order.
    """
    names = [f.name for f in schema.fields]
    parts = []
    for path in [paths] if isinstance(paths, str) else paths:
        raw = spark.read.csv(path, header=True, enforceSchema=False, mode="PERMISSIVE")
        if missing := [n for n in names if n not in raw.columns]:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        repeated = reduce(lambda a, b: a & b, [F.coalesce(F.col(n).isin(*raw.columns), F.lit(False)) for n in names])
        parts.append(raw.where(~repeated).select(*names))
    return reduce(DataFrame.union, parts)


def number_log_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A log export without ``log_seq``, its lines numbered from 1 in arrival order, without gaps.

    The files follow each other by name, and each has a header with the columns in its own
    order; a file without a required column is an error.  Every other line is a row, repeated or empty ones
    too; an empty or malformed field is NULL.  Header lines repeated among the rows are left out.

    Each file piece that a task reads counts its lines.  A running sum over the pieces tells
    where the numbers of each begin, so neither the number nor the size of the files matters.
    """
    columns = [f for f in schemas.USER_LOG.fields if f.name != "log_seq"]
    names = F.array(*[F.lit(f.name) for f in columns])
    piece = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin")]
    fields = F.transform(F.split("value", ",", -1), lambda x: F.btrim(x, F.lit(' "')))
    lines = spark.read.text(paths).select(*piece, F.monotonically_increasing_id().alias("at"), fields.alias("fields"))
    # A line that names every column is a header; the first line of a file has to be one.
    lines = materialize(lines.withColumn("is_header", F.size(F.array_intersect("fields", names)) == len(columns)))

    pieces = lines.groupBy("file", "begin").agg(
        F.min("at").alias("first"), F.count_if(~F.col("is_header")).alias("n"), F.min_by("fields", "at").alias("header"),
        F.sort_array(F.collect_list(F.when(F.col("is_header"), F.col("at")))).alias("headers"))
    pieces = materialize(pieces)
    bad = pieces.where("begin = 0").select("file", F.array_except(names, "header").alias("missing")).where(F.size("missing") > 0)
    for row in bad.take(1):
        raise ValueError(f"{row['file']} has no column {', '.join(row['missing'])}")
    # One row for each file piece, of which even a very large log has few.
    earlier = Window.orderBy("file", "begin").rowsBetween(Window.unboundedPreceding, -1)
    header = F.first("header").over(Window.partitionBy("file").orderBy("begin"))
    pieces = pieces.select("file", "begin", "first", "headers", header.alias("header"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    rows = lines.where(~F.col("is_header")).join(pieces, ["file", "begin"])
    headers_before = F.size(F.filter("headers", lambda h: h < F.col("at")))
    number = F.col("before") + F.col("at") - F.col("first") - headers_before + 1
    return rows.select(number.alias("log_seq"), *[
        F.get("fields", F.array_position("header", f.name).cast("int") - 1).try_cast(f.dataType).alias(f.name)
        for f in columns])


def read_csv_typed(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """CSV with a declared, nullable schema; a malformed field becomes NULL."""
    text = read_csv_strings(spark, paths, schema)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_packed_union(spark: SparkSession, *paths: str) -> DataFrame:
    """The packed train and test files read as one input, each with its header.

    The profile codes stay text, exactly as in the files, so that the young
    test can tell ``1`` from ``x`` or ``-1``.
    """
    text = read_csv_strings(spark, list(paths), schemas.PACKED_LOG)
    return text.select(
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.coalesce(F.col("age_range"), F.lit("")).alias("age_range"),
        F.coalesce(F.col("gender"), F.lit("")).alias("gender"),
        F.col("merchant_id").try_cast("bigint").alias("merchant_id"),
        F.col("label").try_cast("int").alias("label"),
        F.coalesce(F.col("activity_log"), F.lit("")).alias("activity_log"),
    )
