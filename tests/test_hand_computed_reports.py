"""Reports on the twelve-row shop, with results worked out by hand from its rows."""

import pytest

from cartwise.operators.aggregates import distinct_buyers, gender_ratio
from cartwise.plans import activity, demographics, leaderboards, packing
from tests import fixtures

THIRD = pytest.approx(1 / 3)


@pytest.fixture(scope="module")
def shop(spark):
    return fixtures.tables(spark)


def rows(df, *columns):
    """The rows as tuples, NULLs first."""
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda r: [(x is not None, x) for x in r])


def test_boards_of_the_day(shop):
    log, info, *_ = shop
    assert rows(leaderboards.top_brands_on_day(log)) == [(1, 5, 4), (2, 6, 2)]
    assert rows(leaderboards.top_categories_on_day(log)) == [(1, 8, 5), (2, 7, 2)]
    assert rows(leaderboards.top_items_per_merchant(log)) == [(100, 1, 10, 2), (100, 2, 11, 2), (200, 1, 20, 3), (200, 2, 21, 2)]
    assert rows(leaderboards.top_items_per_merchant(log, k=1)) == [(100, 1, 10, 2), (200, 1, 20, 3)]
    assert rows(leaderboards.top_items_by_age_bucket(log, info)) == [
        (None, 1, 21, 1), (0, 1, 20, 1), (1, 1, 11, 2), (1, 2, 10, 1), (3, 1, 10, 1), (3, 2, 21, 1), (4, 1, 20, 2)]


def test_what_repeats_do_to_the_boards(shop):
    log, *_ = shop
    assert rows(leaderboards.dedup_inflation_by_item(log)) == [(10, 2, 2, 1, 1), (11, 2, 1, 1, 1), (20, 3, 2, 2, 1), (21, 2, 2, 2, 0)]
    assert rows(leaderboards.leaderboard_rank_changes(log)) == [
        (10, 2, 2, 3, 1, -1), (11, 3, 2, 4, 1, -1), (20, 1, 3, 1, 2, 0), (21, 4, 2, 2, 2, 2)]
    assert rows(activity.repeated_action_users(log)) == [(1, 1, 4, 3, 1), (2, 3, 2, 1, 1)]


def test_activity_of_the_season(shop):
    log, info, *_ = shop
    assert rows(activity.daily_action_counts(log)) == [
        (511, 2, 1, 1), (1110, 2, 1, 1), (1111, 0, 1, 1), (1111, 1, 2, 1), (1111, 2, 5, 4), (1111, 3, 2, 2)]
    assert rows(activity.item_conversion_funnel(log)) == [
        (10, 1, 0, 2, 1, 1, 2.0), (11, 0, 2, 0, 0, 0, None), (20, 0, 0, 4, 0, 3, None), (21, 0, 0, 1, 1, 1, None)]
    assert rows(activity.merchant_young_share(log, info)) == [(100, 5, 5, 1.0), (200, 6, 2, THIRD)]
    assert rows(activity.merchant_daily_engagement(log)) == [
        (100, 1110, 0, 1, 0, 1), (100, 1111, 2, 1, 1, 2), (200, 511, 0, 1, 0, 1), (200, 1111, 0, 4, 1, 4)]
    assert rows(activity.double11_lift(log)) == [(100, 4, 1, 1.0, 4.0), (200, 5, 1, 1.0, 5.0)]


def test_buyers_of_the_day(shop):
    log, _, train, _ = shop
    assert rows(distinct_buyers(log)) == [(1, 1), (2, 1), (3, 2), (4, 1)]
    assert rows(activity.merchant_buyers_on_day(log)) == [(100, 1, 1, 0), (200, 3, 4, 2)]
    assert rows(activity.buyer_merchant_spread(log)) == [(1, 4)]
    assert [r[:3] for r in rows(activity.cart_abandonment_by_item(log))] == [(11, 1, 1)]
    assert [r[:4] for r in rows(activity.repeat_rate_by_buyer_spread(log, train))] == [(0, 2, 0, 0.0), (1, 5, 2, 0.4)]
    assert [r[:4] for r in rows(activity.repeat_rate_by_prior_activity(log, train))] == [(0, 5, 0, 0.0), (1, 2, 2, 1.0)]


def test_who_the_shoppers_are(shop):
    log, info, train, _ = shop
    assert rows(gender_ratio(info)) == [(3, 1, 3.0)]
    assert [r[0] for r in rows(demographics.young_user_events(log, info), "log_seq")] == [1, 2, 3, 4, 5, 6, 7, 11]
    assert rows(demographics.merchant_repeat_rate(train)) == [(100, 3, 1, THIRD), (200, 4, 1, 0.25)]
    assert rows(demographics.repeat_rate_by_demographics(train, info)) == [
        (None, None, 1, 0, 0.0), (0, 2, 1, 0, 0.0), (1, 0, 1, 1, 1.0), (2, 0, 1, 0, 0.0), (3, 1, 2, 1, 0.5), (4, 0, 1, 0, 0.0)]
    assert rows(demographics.merchant_audience_breakdown(log, info)) == [
        (100, True, 1, 0, 4, 1), (100, True, 3, 1, 1, 1), (200, True, None, None, 1, 1), (200, True, 0, 2, 1, 1),
        (200, True, 3, 1, 2, 1), (200, True, 4, 0, 2, 1)]


def test_packed_and_flat_counts_agree(shop):
    log, info, train, test = shop
    packed = packing.pack_user_log(log, info, train, test)
    assert rows(packing.packed_flat_reconciliation(packed, log, info)) == [(100, 4, 4, 0), (200, 1, 1, 0)]
