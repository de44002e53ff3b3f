"""Model building blocks: a repeatable split, class weights, category coding,
pipelines, and evaluation metrics computed as distributed aggregates.

The metrics are plain DataFrame aggregates rather than driver-side loops:
the confusion counts and the per-score label counts are reduced on the
executors, and only a handful of numbers ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.session import materialize

HASH_BUCKETS = 10_000
MAX_CATEGORIES = 8
# Ordered score ranges for the exact AUC: enough to spread the distinct
# scores over many tasks, few enough that the range totals are tiny.
AUC_RANGES = 256


def split_side(fraction: float = 0.8, seed: int = 42) -> Column:
    """'train' or 'holdout' from a seeded 64-bit hash of the pair key.

    Depends only on (user_id, merchant_id) and the seed, so repeated rows,
    reruns and any partitioning give the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), F.col("merchant_id")), F.lit(HASH_BUCKETS))
    return F.when(bucket < F.lit(int(round(fraction * HASH_BUCKETS))), F.lit("train")).otherwise(F.lit("holdout"))


def split_train_holdout(df: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """The rows with a ``split`` column, 'train' or 'holdout'."""
    return df.withColumn("split", split_side(fraction, seed))


def label_counts(df: DataFrame, label: str = "label") -> dict:
    """Rows per label value (a one-row-per-label aggregate)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


# Fixed weights of the alternative weighting: repeat buyers count five times
# as much as the others.
FIXED_WEIGHTS = {0: 0.2, 1: 1.0}


def class_weights(df: DataFrame, label: str = "label", weight: str = "weight",
                  weights: str = "balanced") -> DataFrame:
    """Per-row class weights: balanced n / (2 * n_c), or the fixed 0.2 / 1.0.

    A single label present is an error under either scheme.
    """
    counts = label_counts(df, label)
    if weights == "fixed":
        if len(counts) < 2:
            raise ValueError(f"class weights need both labels; found only {sorted(counts)} in the training rows")
        expr = F.lit(None).cast("double")
        for value, w in FIXED_WEIGHTS.items():
            expr = F.when(F.col(label) == F.lit(value), F.lit(w)).otherwise(expr)
        return df.withColumn(weight, expr)
    if len(counts) < 2:
        raise ValueError(f"class weights need both labels; found only {sorted(counts)} in the training rows")
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for value, n_c in counts.items():
        expr = F.when(F.col(label) == F.lit(value), F.lit(n / (2.0 * n_c))).otherwise(expr)
    return df.withColumn(weight, expr)


def category_codes(df: DataFrame, features: tuple[str, ...] = schemas.MODEL_FEATURES,
                   max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """For each feature with at most ``max_categories`` distinct values, its codes.

    One row per (feature, value): slot, value as a double, and index, with 0
    first when present and the other values ascending, numbered from 0.  The
    distinct values are a partial aggregate; only features below the limit
    reach the numbering window, so each window group holds at most
    ``max_categories`` rows.
    """
    slots = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(i).alias("slot"),
                               F.col(name).cast("double").alias("value")) for i, name in enumerate(features)])
    values = df.select(F.explode(slots).alias("x")).select("x.*").where(F.col("value").isNotNull())
    distinct = values.groupBy("feature", "slot", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_feature = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("n_values"))
    small = per_feature.where(F.col("n_values") <= max_categories).select("feature")
    kept = distinct.join(F.broadcast(small), "feature", "left_semi")
    order = Window.partitionBy("feature").orderBy((F.col("value") != 0).cast("int"), F.col("value"))
    return kept.select("feature", F.col("slot").cast("int").alias("slot"), "value",
                       (F.row_number().over(order) - 1).cast("int").alias("index"))


def logistic_regression(max_iter: int = 100, reg_param: float = 0.1, weight_col: str | None = None,
                        elastic_net: float = 0.0) -> LogisticRegression:
    """Binary logistic regression: L2, standardised features, an intercept, threshold 0.5."""
    lr = LogisticRegression(labelCol="label", featuresCol="indexed", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net, standardization=True, fitIntercept=True)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def random_forest(num_trees: int = 20, max_depth: int = 5, subsampling: float = 0.382,
                  seed: int = 42) -> RandomForestClassifier:
    """Random forest of ``num_trees`` Gini trees, each grown on a subsample of the rows."""
    return RandomForestClassifier(labelCol="label", featuresCol="indexed", numTrees=num_trees,
                                  maxDepth=max_depth, impurity="gini", subsamplingRate=subsampling, seed=seed)


def feature_pipeline(features: tuple[str, ...], classifier) -> Pipeline:
    """Assemble the features, code the small-range ones as categories, classify.

    A value not seen in training is kept as an extra category instead of
    failing the scoring job, and a missing value is carried as NaN (training
    rows have none), so scoring can pass every row through the model once
    and blank the rows with a missing feature afterwards.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=MAX_CATEGORIES,
                            handleInvalid="keep")
    return Pipeline(stages=[assembler, indexer, classifier])


def positive_score(predictions: DataFrame, probability: str = "probability") -> Column:
    """The predicted probability of label 1."""
    return vector_to_array(F.col(probability))[1]


def classification_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy and weighted precision, recall and F1, as one row.

    Weights are the label shares; a class never predicted has precision 0,
    and F1 is 0 when precision and recall are both 0.  Empty input gives
    n = 0 and NULL metrics.
    """
    conf = df.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("cnt"))
    # Each confusion cell counts for its true class (rows, hits) and for its
    # predicted class (predictions): one pass over the cells, no join.
    cell = F.array(
        F.struct(F.col("y").alias("c"), F.col("cnt").alias("n"),
                 F.when(F.col("p") == F.col("y"), F.col("cnt")).otherwise(F.lit(0)).alias("hit"),
                 F.lit(0).cast("bigint").alias("pred"), F.lit(True).alias("is_class")),
        F.struct(F.col("p").alias("c"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("hit"),
                 F.col("cnt").alias("pred"), F.lit(False).alias("is_class")))
    per_class = (conf.select(F.explode(cell).alias("x")).select("x.*")
                 .groupBy("c").agg(F.sum("n").alias("n_c"), F.sum("hit").alias("tp"), F.sum("pred").alias("p_c"),
                                   F.max("is_class").alias("is_class"))
                 .where(F.col("is_class")))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("p_c").cast("double")), F.lit(0.0))
    recall = F.col("tp").cast("double") / F.col("n_c").cast("double")
    per_class = per_class.withColumns({"prec": precision, "rec": recall})
    per_class = per_class.withColumn(
        "f1", F.when((F.col("prec") + F.col("rec")) > 0,
                     2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec"))).otherwise(F.lit(0.0)))
    total = F.sum("n_c")

    def weighted(c: str) -> Column:
        return F.try_divide(F.sum(F.col("n_c") * F.col(c)), total.cast("double"))

    return per_class.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum("tp").cast("double"), total.cast("double")).alias("accuracy"),
        weighted("prec").alias("weighted_precision"),
        weighted("rec").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", ranges: int = AUC_RANGES) -> DataFrame:
    """Exact area under the ROC curve with ties counted one half, as one row.

    AUC = sum over scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    The rows are first reduced to label counts per distinct score.  The
    distinct scores are cut into ordered ranges at approximate quantiles (a
    scalar subquery), the negatives below each range come from a running sum
    over the range totals, and the negatives below each score inside its
    range from a window partitioned by range, so no step gathers all scores
    in one task.  NULL when either class is absent.
    """
    # Kept, as the bounds, the offsets and the sum all read it: the scores are derived once.
    per_score = materialize(df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    qs = [i / ranges for i in range(1, ranges)]
    bounds = per_score.agg(F.percentile_approx("s", qs, 10_000).alias("b")).scalar()
    # Range of a score = number of bounds below it: its position in the sorted
    # union of the bounds with itself, minus one.
    position = F.array_position(F.sort_array(F.array_union(bounds, F.array(F.col("s")))), F.col("s"))
    ranged = per_score.withColumn("r", (position - 1).cast("int"))
    range_neg = ranged.groupBy("r").agg(F.sum("neg").alias("range_neg"))
    offsets = range_neg.select(
        "r", F.coalesce(F.sum("range_neg").over(Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("neg_before"))
    within = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    scored = ranged.withColumn("neg_in", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    scored = scored.join(F.broadcast(offsets), "r")
    totals = scored.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg_in") + F.col("neg") / 2.0)).alias("u"))
    return totals.select("n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                                  F.col("u") / F.col("n_pos").cast("double") / F.col("n_neg").cast("double"))
                         .alias("auc"))
