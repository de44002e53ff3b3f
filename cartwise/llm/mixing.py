"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate, the ratio of the text wanted from it to
the text it has.  A document's number of copies inverts the Poisson distribution
of that mean at a number hashed from the document, so the draw needs no state, is the
same in every run, and the sources' shares meet their targets on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import fraction, small_or_shuffled, written

# A larger mean is drawn as a sum of Poisson numbers of at most this mean.
MEAN_PER_DRAW = 100.0


def poisson_quantile(u: Column, mean: Column) -> Column:
    """Smallest k whose cumulative Poisson probability exceeds u; the mean is at most ``MEAN_PER_DRAW``."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("k"))

    def step(state: Column, i: Column) -> Column:
        p = state["p"] * mean / i
        return F.struct(p.alias("p"), (state["below"] + p).alias("below"),
                        (state["k"] + F.when(u >= state["below"], 1).otherwise(0)).alias("k"))

    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["k"])


def copies(mean: Column, *identity: Column, seed: int = 0) -> Column:
    """Number of copies of a row, a Poisson number of the given mean fixed by the row's identity."""
    draws = F.greatest(F.lit(1), F.ceil(mean / MEAN_PER_DRAW).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, i: total + poisson_quantile(
        fraction(i, *identity, seed=seed), mean / draws))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
                 text_col: str = "text", epochs: float = 1.0, flatten: float = 0.7) -> DataFrame:
    """Mean repetition rate of each source: columns source, rate.

    ``weights`` gives the target share of each source, in any unit; a source
    that it leaves out gets none.  Without weights, the targets are the sources'
    sizes to the power ``flatten``, which lifts small sources.  The mix is
    ``epochs`` times as large as the documents.  Rows without a source are a source
    of their own, the one that ``weights`` names ''.  Sizes are bytes of text.
    """
    size = F.sum(F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + F.lit(1)).cast("double")
    sizes = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")).agg(size.alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(named, "source", "left").fillna(0.0, ["weight"])
    sizes = written(sizes, "source-sizes")
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    return sizes.select("source", (share * F.lit(epochs * (total[0] or 0.0)) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", epochs: float = 1.0,
                flatten: float = 0.7, seed: int = 17) -> DataFrame:
    """The mixed collection in random order: the documents' columns and ``copy``, from 1 for each document.

    A column ``copy`` of the input is replaced.  Equal rows get equal numbers of
    copies; null ids and texts take part like others.  The order is random over
    the whole collection: rows are dealt to partitions, and sorted in them, by a hash.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs, weights, source_col, text_col, epochs, flatten)
    rates = small_or_shuffled(rates.toDF("_source", "_rate"))
    joined = docs.join(rates, F.coalesce(docs[source_col].cast("string"), F.lit("")) == rates["_source"])
    identity = (F.col(id_col), F.xxhash64(F.col(text_col)))
    counted = joined.withColumn("_copies", copies(F.col("_rate"), *identity, seed=seed)).where("_copies > 0")
    mixed = counted.select(*[counted[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), *identity, F.col("copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.withColumn("_order", order).repartition(parts, "_order").sortWithinPartitions("_order").drop("_order")
