"""Physical plans: no Python in the hot path, pruned scans, top-k without a full sort."""

import os

import pytest

from cartwise.plans import leaderboards as L
from cartwise.plans.features import pair_activity_job


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_as_take_ordered(spark, data_root):
    plan = plan_text(L.top_items_job(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scan_is_pruned_and_filtered(spark, data_root):
    plan = plan_text(L.top_items_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111)" in plan
    assert "ReadSchema: struct<item_id:bigint,time_stamp:int,action_type:int>" in plan


def test_pair_features_scan_the_log_once(spark, data_root):
    plan = plan_text(pair_activity_job(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 1


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)
