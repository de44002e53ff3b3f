"""The repeat-buyer model: split, weights, metrics and fitted quality."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.operators import ml
from cartwise.plans import modeling as M
from cartwise.plans.features import training_features
from cartwise.sources.tables import read_table


@pytest.fixture(scope="module")
def features_sf01(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pairs, info, log = (read_table(spark, folder, n) for n in ("train_pairs", "user_info", "user_log"))
    return training_features(pairs, info, log).cache()


def test_split_depends_only_on_the_pair_and_seed(spark):
    rows = [(u, m, u % 2) for u in range(200) for m in range(60)]
    df = spark.createDataFrame(rows, "user_id long, merchant_id long, label int")
    a = ml.split_train_holdout(df).select("user_id", "merchant_id", "split")
    b = ml.split_train_holdout(df.union(df).repartition(5)).select("user_id", "merchant_id", "split").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where(F.col("split") == "train").count() / a.count()
    assert abs(share - 0.8) <= 0.02
    c = ml.split_train_holdout(df, seed=7).select("user_id", "merchant_id", "split")
    assert a.exceptAll(c).count() > 0


def test_class_weights_sum_to_half_per_label(spark):
    df = spark.createDataFrame([(i, 1, 1 if i < 3 else 0) for i in range(10)], "user_id long, merchant_id long, label int")
    w = ml.class_weights(df)
    sums = {r[0]: r[1] for r in w.groupBy("label").agg(F.sum("weight")).collect()}
    assert sums == pytest.approx({0: 5.0, 1: 5.0})
    with pytest.raises(ValueError):
        ml.class_weights(df.where(F.col("label") == 0))


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 40, 2000).astype(float).tolist()
    labels = [int(rng.random() < 0.1 + s / 80) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    got = ml.roc_auc(df, ranges=16).first()
    assert got["auc"] == pytest.approx(brute_auc(scores, labels), abs=1e-12)
    assert got["n_pos"] == sum(labels)
    one_class = ml.roc_auc(df.where(F.col("label") == 0)).first()
    assert one_class["auc"] is None


def test_weighted_metrics_match_a_direct_count(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 500)
    p = np.where(rng.random(500) < 0.7, y, 1 - y)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(y, p)], "label int, prediction int")
    got = ml.classification_metrics(df).first()
    f1s, precs, recs, weights = [], [], [], []
    for c in (0, 1):
        tp = int(((p == c) & (y == c)).sum())
        prec = tp / max(int((p == c).sum()), 1)
        rec = tp / int((y == c).sum())
        precs.append(prec)
        recs.append(rec)
        f1s.append(2 * prec * rec / (prec + rec) if prec + rec else 0.0)
        weights.append((y == c).mean())
    assert got["accuracy"] == pytest.approx(float((p == y).mean()))
    assert got["weighted_f1"] == pytest.approx(float(np.dot(weights, f1s)))
    assert got["weighted_precision"] == pytest.approx(float(np.dot(weights, precs)))
    empty = ml.classification_metrics(df.where(F.col("label") > 5)).first()
    assert empty["n"] == 0 and empty["accuracy"] is None


def test_category_codes_put_zero_first(spark):
    df = spark.createDataFrame([(a, g, n) for a, g, n in [(3, 0, 1), (1, 1, 2), (0, 1, 3), (3, 0, 4)]] +
                               [(1, 0, 10 + i) for i in range(10)], "age_range int, gender int, lognum int")
    codes = {(r["feature"], r["value"]): r["index"] for r in ml.category_codes(df, ("age_range", "gender", "lognum")).collect()}
    assert codes == {("age_range", 0.0): 0, ("age_range", 1.0): 1, ("age_range", 3.0): 2,
                     ("gender", 0.0): 0, ("gender", 1.0): 1}


@pytest.mark.parametrize("kind,weighted", [("logistic", False), ("logistic", True), ("random_forest", False)])
def test_models_rank_repeat_buyers(features_sf01, kind, weighted):
    run = M.train_repeat_buyer_model(features_sf01, classifier=kind, weighted=weighted)
    metrics = run.metrics.first()
    assert metrics["auc"] >= 0.6
    preds = run.predictions
    assert preds.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    if weighted:
        assert preds.where(F.col("prediction") == 1).count() > 0


def test_scored_test_pairs_order_by_purchases(spark, data_root, features_sf01):
    folder = os.path.join(data_root, "sf0.1")
    run = M.train_repeat_buyer_model(features_sf01)
    from cartwise.plans.features import scoring_features
    pairs, info, log = (read_table(spark, folder, n) for n in ("test_pairs", "user_info", "user_log"))
    rows = scoring_features(pairs, info, log)
    scored = M.score_pairs(run, rows)
    assert scored.count() == rows.count()
    from cartwise.operators.filters import unknown_to_null
    cleaned = unknown_to_null(rows)
    missing = cleaned.where(" OR ".join(f"{c} IS NULL" for c in run.features)).count()
    assert scored.where(F.col("prob").isNull()).count() == missing
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1) | F.isnan("prob")).count() == 0
    joined = scored.join(rows.select("user_id", "merchant_id", "purchase").distinct(), ["user_id", "merchant_id"])
    one = joined.where(F.col("purchase") == 1).agg(F.avg("prob")).first()[0]
    many = joined.where(F.col("purchase") >= 2).agg(F.avg("prob")).first()[0]
    assert many > one


def test_fixed_class_weights(spark):
    df = spark.createDataFrame([(i, 1, 1 if i < 3 else 0) for i in range(10)], "user_id long, merchant_id long, label int")
    got = {r["label"]: r["weight"] for r in ml.class_weights(df, weights="fixed").select("label", "weight").distinct().collect()}
    assert got == {0: 0.2, 1: 1.0}
