"""From raw tables to the file handed in: a tuned model and a probability for every test pair.

The features here are complete by construction: an unknown age or gender keeps
its own code and a pair without log rows has counts of 0.  So every pair can be scored,
and the model learns from incomplete pairs as well.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.operators.joins import attach_activity
from cartwise.operators.ml import positive_score
from cartwise.plans.features import FEATURE_COLUMNS, activity_of_pairs
from cartwise.plans.modeling import save_model, tune_repeat_buyer_model
from cartwise.session import shared_workdir
from cartwise.sources.sinks import write_csv
from cartwise.sources.tables import read_table


def complete_features(pairs: DataFrame, info: DataFrame, log: DataFrame) -> DataFrame:
    """The pairs with all their columns and the ten features, none of them NULL.

    A user's profile is the smallest known age and gender among their profile rows, so a
    user listed twice does not double a pair.
    """
    known_age = F.when(F.col("age_range").between(1, 8), F.col("age_range"))
    known_gender = F.when(F.col("gender").isin(schemas.FEMALE, schemas.MALE), F.col("gender"))
    profiles = info.groupBy("user_id").agg(F.min(known_age).alias("age_range"), F.min(known_gender).alias("gender"))
    joined = attach_activity(pairs.join(profiles, "user_id", "left"), activity_of_pairs(log, pairs))
    return joined.na.fill({"age_range": schemas.UNKNOWN_AGE, "gender": schemas.UNKNOWN_GENDER}).na.fill(
        0, list(schemas.ACTIVITY_COLUMNS)).select(*pairs.columns, *FEATURE_COLUMNS)


def score_with(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """user_id, merchant_id and the model's probability of a repeat buyer as ``prob``."""
    scored = model.transform(pairs)
    return scored.select("user_id", "merchant_id", positive_score(scored).alias("prob"))


def run_submission(train: DataFrame, test: DataFrame, info: DataFrame, log: DataFrame, out_dir: str,
                   single_file: bool = False) -> DataFrame:
    """Tune the repeat-buyer model, keep the best one fitted, and score every distinct test pair with it.

    Settings are compared by the area under the ROC curve on a fifth of the labelled pairs that none
    of them is fitted on.  Under ``out_dir`` appear ``settings`` (that area and other
    figures for each setting), ``model`` (the best fitted one) and ``submission`` (CSV with the header
    user_id,merchant_id,prob).  The pairs are scored by the model as loaded from there.
    Returns the rows of the written file.
    """
    labelled = train.select("user_id", "merchant_id", "label").distinct()
    settings, best = tune_repeat_buyer_model(complete_features(labelled, info, log))
    write_csv(settings.coalesce(1), f"{out_dir}/settings")
    save_model(best, f"{out_dir}/model")
    wanted = complete_features(test.select("user_id", "merchant_id").distinct(), info, log)
    scored = score_with(PipelineModel.load(f"{out_dir}/model"), wanted)
    write_csv(scored, f"{out_dir}/submission", single_file)
    return train.sparkSession.read.csv(f"{out_dir}/submission", header=True, schema=schemas.TEST_PAIRS)


# Jobs over a folder of tables --------------------------------------------------------------

def submission_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, n) for n in ("train_pairs", "test_pairs", "user_info", "user_log")]
    return run_submission(*tables, shared_workdir(spark, "submission"))
