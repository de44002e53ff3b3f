"""Hand-computed results on the twelve-row shop for day 1111."""

import pytest

from cartwise.operators.aggregates import dedup_actions
from cartwise.plans import demographics as D
from cartwise.plans import features as FE
from cartwise.plans import leaderboards as L
from cartwise.plans import packing as P
from tests import fixtures


@pytest.fixture(scope="module")
def shop(spark):
    return fixtures.tables(spark)


def board(df, key):
    return [(r[key], r["cnt"]) for r in df.orderBy("rank").collect()]


def test_top_items_counts_every_row(shop):
    log, *_ = shop
    assert board(L.top_items(log), "item_id") == [(20, 3), (10, 2), (11, 2), (21, 2)]


def test_first_seen_drops_action_seen_earlier_on_another_day(shop):
    log, *_ = shop
    assert board(L.top_items_dedup(log), "item_id") == [(20, 2), (21, 2), (10, 1), (11, 1)]


def test_within_day_counts_distinct_user_actions(shop):
    log, *_ = shop
    assert board(L.top_items_within_day(log), "item_id") == [(10, 2), (20, 2), (21, 2), (11, 1)]


def test_every_row_mode_counts_repeats(shop):
    log, *_ = shop
    assert board(L.top_items_dedup(log, dedup="none"), "item_id") == [(20, 3), (10, 2), (11, 2), (21, 2)]


def test_young_merchants_first_seen(shop):
    log, info, *_ = shop
    assert board(L.top_young_merchants(log, info), "merchant_id") == [(100, 2), (200, 1)]


def test_packed_boards_from_the_packed_shop(shop):
    log, info, train, test = shop
    packed = P.pack_user_log(log, info, train, test)
    assert board(L.top_young_merchants_packed(packed), "merchant_id") == [(100, 4), (200, 1)]
    # The as-coded rule: purchases and favourites on any day; carts never,
    # since no row's label field is 1111.
    assert board(L.top_young_merchants_packed_as_coded(packed), "merchant_id") == [(100, 3), (200, 2)]


def test_histograms_keep_null_apart_from_unknown(shop):
    _, info, *_ = shop
    gender = {r["gender"]: r["cnt"] for r in D.gender_distribution(info).collect()}
    assert gender == {0: 3, 1: 1, 2: 1, None: 1}
    age = {r["age_range"]: r["cnt"] for r in D.age_distribution(info).collect()}
    assert age == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, None: 1}


def test_buyer_gender_breakdown(shop):
    log, info, *_ = shop
    got = {r["gender"]: r["cnt"] for r in D.buyer_gender_distribution(log, info).collect()}
    assert got == {0: 2, 1: 1, 2: 1}


def test_training_features_keep_four_complete_pairs(shop):
    log, info, train, _ = shop
    got = sorted(tuple(r) for r in FE.training_features(train, info, log).collect())
    assert got == [
        (1, 100, 1, 1, 0, 4, 0, 2, 2, 0, 2, 2, 2),
        (2, 100, 0, 3, 1, 2, 1, 0, 0, 1, 1, 1, 1),
        (2, 200, 1, 3, 1, 2, 0, 0, 2, 0, 2, 1, 2),
        (3, 200, 0, 4, 0, 2, 0, 0, 2, 0, 1, 1, 1),
    ]


def test_scoring_features_keep_every_pair_and_null_activity(shop):
    log, info, _, test = shop
    rows = FE.scoring_features(test, info, log).collect()
    assert len(rows) == 7
    inactive = [r for r in rows if (r["user_id"], r["merchant_id"]) == (6, 100)][0]
    assert all(inactive[c] is None for c in FE.FEATURE_COLUMNS[2:])
    unknown = [r for r in rows if r["user_id"] == 4][0]
    assert (unknown["age_range"], unknown["gender"]) == (0, 2)


def test_dedup_keeps_first_arrived_row(shop):
    log, *_ = shop
    kept = {(r["user_id"], r["item_id"], r["action_type"]): r["log_seq"] for r in dedup_actions(log).collect()}
    assert kept[(1, 10, 2)] == 1
    assert kept[(1, 11, 1)] == 3
    assert kept[(3, 20, 2)] == 8
    assert len(kept) == 9


def test_single_feature_aggregates_agree_with_pair_activity(shop):
    from cartwise.operators import aggregates as A
    log, *_ = shop
    full = {(r["user_id"], r["merchant_id"]): r for r in A.pair_activity(log).collect()}
    for fn, cols in ((A.pair_event_count, ["lognum"]),
                     (A.pair_action_counts, ["click", "shoppingcart", "purchase", "favorite"]),
                     (A.pair_distinct_items, ["itemNum"]), (A.pair_distinct_categories, ["catNum"]),
                     (A.pair_active_days, ["dayNum"])):
        for r in fn(log).collect():
            assert all(r[c] == full[(r["user_id"], r["merchant_id"])][c] for c in cols)


def test_action_key(shop):
    from cartwise.operators import aggregates as A
    log, *_ = shop
    keys = {r["log_seq"]: r["action_key"] for r in A.with_action_key(log).collect()}
    assert keys[1] == "1#10#2"


def test_unpack_activity_keeps_entries_as_an_array(spark):
    from pyspark.sql import functions as F

    from cartwise.functions.packed import unpack_activity
    df = spark.createDataFrame([("10:5:3:1111:2##11:1",)], "activity_log string")
    got = df.select(unpack_activity(F.col("activity_log")).alias("e")).first()["e"]
    assert [tuple(x) for x in got] == [(10, 5, 3, 1111, 2), (11, None, None, None, 1)]


def test_ranks_from_zero_on_request(shop):
    from cartwise.operators.topk import with_rank
    log, *_ = shop
    board = L.top_items(log).drop("rank")
    assert [r["rank"] for r in with_rank(board, "item_id", base=0).orderBy("rank").collect()] == [0, 1, 2, 3]
