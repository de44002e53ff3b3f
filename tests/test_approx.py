"""Approximate reports stay within their error bounds of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators.aggregates import pair_activity
from cartwise.plans import approx as AP
from cartwise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "user_log")


def within(est: dict, exact: dict):
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] if exact[k] else float(est[k] != 0) for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_users_per_merchant(log):
    est = {r[0]: r[1] for r in AP.approx_distinct_users_per_merchant(log).collect()}
    exact = {r[0]: r[1] for r in log.where(F.col("seller_id").isNotNull())
             .groupBy("seller_id").agg(F.count_distinct("user_id")).collect()}
    within(est, exact)


def test_daily_active_users(log):
    est = {r[0]: r[1] for r in AP.approx_daily_active_users(log).collect()}
    exact = {r[0]: r[1] for r in log.where(F.col("time_stamp").isNotNull())
             .groupBy("time_stamp").agg(F.count_distinct("user_id")).collect()}
    within(est, exact)


def test_heavy_hitters(log):
    rows = log.where((F.col("time_stamp") == 1111) & F.col("action_type").isin(1, 2, 3) & F.col("item_id").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("item_id").count().collect()}
    n = sum(exact.values())
    est = {r["item_id"]: r["cnt_est"] for r in AP.approx_top_items(log).collect()}
    for item, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert item in est
        if cnt < 0.005 * n:
            assert item not in est
    for item, cnt in est.items():
        assert abs(cnt - exact[item]) <= 0.005 * n


def test_lognum_quantiles_positions(log):
    got = {r["merchant_id"]: r for r in AP.approx_lognum_quantiles(log).collect()}
    values = {}
    for r in pair_activity(log).select("merchant_id", "lognum").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[m]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_pos = max(1, math.ceil(q * n))
            slack = 0.01 * n
            ok = [i + 1 for i, v in enumerate(vals) if v == got[m][col]]
            assert any(abs(p - exact_pos) <= slack for p in ok) or vals[exact_pos - 1] == got[m][col]
