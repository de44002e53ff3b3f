"""Laws that hold on the real tables whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators.aggregates import pair_activity
from cartwise.plans import activity as AC
from cartwise.plans import demographics as D
from cartwise.plans import leaderboards as L
from cartwise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return {n: read_table(spark, folder, n) for n in ("user_log", "user_info", "train_pairs")}


def test_dedup_modes_are_ordered_per_item(tables):
    log = tables["user_log"]
    counts = {}
    for mode in ("none", "within_day", "first_seen"):
        counts[mode] = {r["item_id"]: r["cnt"] for r in L.day_counts(log, "item_id", dedup=mode).collect()}
    for item, n in counts["first_seen"].items():
        assert n <= counts["within_day"][item] <= counts["none"][item]


def test_histograms_sum_to_profile_rows(tables):
    info = tables["user_info"]
    total = info.count()
    assert D.gender_distribution(info).agg(F.sum("cnt")).first()[0] == total
    assert D.age_distribution(info).agg(F.sum("cnt")).first()[0] == total


def test_pair_activity_laws(tables):
    act = pair_activity(tables["user_log"])
    bad = act.where(
        (F.col("click") + F.col("shoppingcart") + F.col("purchase") + F.col("favorite") > F.col("lognum"))
        | (F.col("itemNum") < 1) | (F.col("itemNum") > F.col("lognum"))
        | (F.col("dayNum") < 1) | (F.col("dayNum") > F.col("lognum")))
    assert bad.count() == 0


def test_new_buyers_sum_to_first_time_buyers(tables):
    log = tables["user_log"]
    per_merchant = AC.merchant_buyers_on_day(log)
    assert per_merchant.where(~((F.col("new_buyers") <= F.col("buyers"))
                                & (F.col("buyers") <= F.col("purchases")))).count() == 0
    total = per_merchant.agg(F.sum("new_buyers")).first()[0] or 0
    assert total == AC.first_time_buyers(log).count()


def test_boards_do_not_depend_on_partitioning(tables):
    log = tables["user_log"]
    a = L.top_items_dedup(log).collect()
    b = L.top_items_dedup(log.repartition(7, "item_id")).collect()
    assert a == b


def test_crosstab_margins_give_the_breakdowns(tables):
    log, info = tables["user_log"], tables["user_info"]
    cross = D.buyer_age_gender_crosstab(log, info)
    by_age = {r[0]: r[1] for r in cross.groupBy("age_range").agg(F.sum("cnt")).collect()}
    assert by_age == {r["age_range"]: r["cnt"] for r in D.buyer_age_distribution(log, info).collect()}
