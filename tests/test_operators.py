"""Row operators and joins on the hand-built shop."""

import pytest

from cartwise.operators import filters as FL
from cartwise.operators import joins as J
from cartwise.operators.aggregates import count_by, sum_by
from tests import fixtures


@pytest.fixture(scope="module")
def shop(spark):
    return fixtures.tables(spark)


def seqs(df):
    return sorted(r["log_seq"] for r in df.collect())


def test_day_and_engagement_filters(shop):
    log, *_ = shop
    day = FL.on_day(log, 1111)
    assert len(seqs(day)) == 10
    assert seqs(FL.engagements(day, "known")) == [2, 3, 4, 5, 8, 9, 10, 11, 12]
    assert seqs(FL.engagements(day, "non_click")) == [2, 3, 4, 5, 8, 9, 10, 11, 12]
    assert seqs(FL.purchases(log)) == [1, 2, 7, 8, 9, 11, 12]


def test_non_click_keeps_null_and_undefined_actions(spark):
    from cartwise import schemas
    log = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1111, None), (2, 1, 1, 1, 1, 1, 1111, 9),
                                 (3, 1, 1, 1, 1, 1, 1111, 0)], schemas.USER_LOG)
    assert seqs(FL.engagements(log, "non_click")) == [1, 2]
    assert seqs(FL.engagements(log, "known")) == []
    with pytest.raises(ValueError):
        FL.engagements(log, "other")


def test_young_unknown_and_incomplete(shop):
    _, info, *_ = shop
    assert sorted(r["user_id"] for r in FL.young_users(info).collect()) == [1, 2, 6]
    cleaned = FL.unknown_to_null(info)
    assert [tuple(r) for r in cleaned.where("user_id = 4").collect()] == [(4, None, None)]
    assert sorted(r["user_id"] for r in FL.drop_incomplete(cleaned).collect()) == [1, 2, 3, 6]


def test_zero_counts_and_renames(shop):
    log, *_ = shop
    counts = count_by(log, "seller_id").unionByName(
        log.limit(1).selectExpr("CAST(999 AS BIGINT) AS seller_id", "CAST(0 AS BIGINT) AS cnt"))
    assert sorted(r["seller_id"] for r in FL.drop_zero_counts(counts).collect()) == [100, 200]
    renamed = FL.select_renamed(log, {"seller_id": "merchant_id", "user_id": "user_id"})
    assert renamed.columns == ["merchant_id", "user_id"]
    sums = {r[0]: r[1] for r in sum_by(counts, "seller_id", "cnt").collect()}
    assert sums == {100: 6, 200: 6, 999: 0}


def test_joins_keep_or_drop_as_documented(shop, spark):
    log, info, train, _ = shop
    doubled = info.unionByName(info.where("user_id = 1"))
    assert len(seqs(J.events_of_users(log, J.young_user_ids(doubled)))) == 8
    buyers = spark.createDataFrame([(2,), (9,)], "user_id long")
    assert [r["user_id"] for r in J.profiles_of_buyers(info, buyers).collect()] == [2]
    with_profile = J.attach_profile(train, info)
    assert with_profile.count() == train.count()
    activity = spark.createDataFrame([(1, 100, 4)], "user_id long, merchant_id long, lognum long")
    attached = {(r["user_id"], r["merchant_id"]): r["lognum"] for r in J.attach_activity(train, activity).collect()}
    assert attached[(1, 100)] == 4 and attached[(6, 100)] is None
    assert len(seqs(J.log_of_pairs(log, train.where("label = 1")))) == 6


@pytest.mark.parametrize("join", [J.salted_semi_join, J.salted_left_join])
def test_salted_joins_never_broadcast_the_repeated_keys(shop, join):
    log, info, *_ = shop
    keys = info.select("user_id")
    joined = join(log, keys, ["user_id"])
    assert "Broadcast" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert seqs(joined) == list(range(1, 13))
