"""The repeat-buyer model: will a new buyer of a merchant buy there again?

Training rows are the cleaned ``training_features``; they are split 80/20 by
a seeded hash of the pair key and materialized once (checkpointed to the
shared folder when one is set), so the iterative fit, the holdout
predictions and every metric read them without re-deriving the features
from the log.  Holdout quality is reported as exact AUC, accuracy and
weighted F1, each under its own name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators import ml
from cartwise.operators.filters import unknown_to_null
from cartwise.plans.features import scoring_features, training_features
from cartwise.session import materialize
from cartwise.sources.tables import read_table

SEED = 42
FRACTION = 0.8


@dataclass
class ModelRun:
    """A fitted model with its holdout predictions and quality."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    features: tuple[str, ...]


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """auc, accuracy, weighted_precision, weighted_recall and weighted_f1 of a holdout, as one row."""
    auc = ml.roc_auc(predictions, "score", "label").select("auc")
    quality = ml.classification_metrics(predictions, "prediction", "label").drop("n")
    return auc.join(quality, how="left").select("auc", "accuracy", "weighted_precision", "weighted_recall",
                                                 "weighted_f1")


def train_repeat_buyer_model(features_df: DataFrame, feature_cols: tuple[str, ...] = schemas.MODEL_FEATURES,
                             classifier: str = "logistic", weighted: bool = False, reg_param: float = 0.1,
                             elastic_net: float = 0.0, seed: int = SEED, fraction: float = FRACTION) -> ModelRun:
    """Fit on the train side of the split and predict the holdout side."""
    # The fit, the holdout predictions and each metric all read the split
    # rows: materialize them once instead of re-deriving the features from
    # the log for every job.
    split = materialize(ml.split_train_holdout(features_df, fraction, seed))
    train = split.where(F.col("split") == "train").drop("split")
    holdout = split.where(F.col("split") == "holdout").drop("split")
    weight_col = None
    if weighted:
        train = ml.class_weights(train)
        weight_col = "weight"
    if classifier == "logistic":
        estimator = ml.logistic_regression(reg_param=reg_param, weight_col=weight_col, elastic_net=elastic_net)
    elif classifier == "random_forest":
        estimator = ml.random_forest(seed=seed)
    else:
        raise ValueError(f"unknown classifier {classifier!r}")
    if train.select("label").distinct().limit(2).count() < 2:
        raise ValueError("the training side holds a single label; the classifier needs both")
    model = ml.feature_pipeline(feature_cols, estimator).fit(train)
    scored = model.transform(holdout)
    predictions = scored.select(
        "user_id", "merchant_id", F.col("label").cast("int").alias("label"),
        ml.positive_score(scored).alias("score"),
        F.when(ml.positive_score(scored) >= 0.5, 1).otherwise(0).cast("int").alias("prediction"))
    return ModelRun(model, predictions, holdout_metrics(predictions), tuple(feature_cols))


def save_model(run: ModelRun, path: str) -> None:
    """Store the fitted pipeline (assembler, category coding, classifier) for later scoring."""
    run.model.write().overwrite().save(path)


def load_model(path: str, features: tuple[str, ...] = schemas.MODEL_FEATURES) -> ModelRun:
    """A stored pipeline, ready for :func:`score_pairs` (no holdout attached)."""
    model = PipelineModel.load(path)
    return ModelRun(model, None, None, tuple(features))


def score_pairs(run: ModelRun, rows: DataFrame) -> DataFrame:
    """Fill ``prob`` for scoring rows: the model's probability of label 1 where
    every model feature is present, NULL where one is missing.

    Every row goes through the model once (a missing feature travels as NaN)
    and the probability is then blanked where a feature is missing, so the
    scoring rows are derived from the log a single time.
    """
    cleaned = unknown_to_null(rows)
    present = F.lit(True)
    for c in run.features:
        present = present & F.col(c).isNotNull()
    scored = run.model.transform(cleaned.withColumn("_present", present))
    return scored.select("user_id", "merchant_id",
                         F.when(F.col("_present"), ml.positive_score(scored)).cast("double").alias("prob"))


def tune_repeat_buyer_model(features_df: DataFrame, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0),
                            seed: int = SEED) -> tuple[DataFrame, ModelRun]:
    """Try model settings on the same split, rank them by holdout AUC and keep the best.

    Returns one row per setting with its holdout quality, in which ``best`` marks
    the setting with the highest AUC (ties to the earlier setting), and the
    fitted run of that setting, ready for :func:`save_model` and :func:`score_pairs`.
    """
    settings = [("logistic", r, w) for w in (False, True) for r in reg_params] + [("random_forest", None, False)]
    # Every setting reads the same rows: cut their lineage once.
    features_df = materialize(features_df)
    rows, runs = [], []
    try:
        for i, (kind, reg, weighted) in enumerate(settings):
            run = train_repeat_buyer_model(features_df, classifier=kind, weighted=weighted,
                                           reg_param=reg if reg is not None else 0.1, seed=seed)
            runs.append(run)
            m = run.metrics.first()
            rows.append((i, kind, reg, weighted, m["auc"], m["accuracy"], m["weighted_f1"]))
    finally:
        features_df.unpersist()
    spark = features_df.sparkSession
    out = spark.createDataFrame(rows, "setting int, classifier string, reg_param double, balanced_weights boolean, "
                                      "auc double, accuracy double, weighted_f1 double")
    best = max(rows, key=lambda r: (r[4] if r[4] is not None else -1.0, -r[0]))[0]
    return out.withColumn("best", F.col("setting") == F.lit(best)), runs[best]


def stand_in_metrics(features_df: DataFrame) -> DataFrame:
    """Accuracy and weighted scores of the rule 'two or more purchases predicts a repeat buyer'."""
    rows = features_df.withColumn("prediction", F.when(F.col("purchase") >= 2, 1).otherwise(0))
    return ml.classification_metrics(rows, "prediction", "label")


def stand_in_auc(features_df: DataFrame) -> DataFrame:
    """Exact AUC of the score purchase + favorite."""
    return ml.roc_auc(features_df.withColumn("score", F.col("purchase") + F.col("favorite")), "score", "label")


# Jobs over a folder of tables --------------------------------------------------------------

def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, info, log = (read_table(spark, tables_dir, n) for n in ("train_pairs", "user_info", "user_log"))
    return training_features(pairs, info, log)


def split_train_holdout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.split_train_holdout(_training(spark, tables_dir), FRACTION, SEED).select(
        "user_id", "merchant_id", "label", "split")


def class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.class_weights(materialize(_training(spark, tables_dir))).select("user_id", "merchant_id", "label", "weight")


def index_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.category_codes(_training(spark, tables_dir))


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in_metrics(_training(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stand_in_auc(_training(spark, tables_dir))


def repeat_buyer_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_repeat_buyer_model(_training(spark, tables_dir)).predictions


def weighted_repeat_buyer_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_repeat_buyer_model(_training(spark, tables_dir), weighted=True).predictions


def repeat_buyer_model_ten_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_repeat_buyer_model(_training(spark, tables_dir), feature_cols=schemas.ALL_FEATURES).predictions


def random_forest_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_repeat_buyer_model(_training(spark, tables_dir), classifier="random_forest").predictions


def tune_repeat_buyer_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_repeat_buyer_model(_training(spark, tables_dir))[0]


def score_test_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = train_repeat_buyer_model(_training(spark, tables_dir))
    pairs, info, log = (read_table(spark, tables_dir, n) for n in ("test_pairs", "user_info", "user_log"))
    return score_pairs(run, scoring_features(pairs, info, log))
