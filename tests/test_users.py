"""Accounts run together, kinds of buyers and inferred profiles, on small made-up logs."""

import random
from collections import Counter

import numpy as np
import pytest

from cartwise import schemas
from cartwise.operators.groups import linked_groups
from cartwise.plans import users


def make_log(spark, rows):
    """Log rows of (user, item, merchant, day, action)."""
    return spark.createDataFrame([(i + 1, u, item, 1, m, None, day, a) for i, (u, item, m, day, a) in enumerate(rows)],
                                 schemas.USER_LOG)


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


def plain_groups(links):
    """id -> smallest id reachable, by search."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    groups = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in groups:
                groups[node] = start
                todo.extend(near[node])
    return groups


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(9, 539)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b]
    found = dict(tuples(linked_groups(spark.createDataFrame(links + links[:5], "a long, b long"))))
    assert found == plain_groups(links)
    assert tuples(linked_groups(spark.createDataFrame([], "a long, b long"))) == []


# Accounts run together ----------------------------------------------------------------------

def plain_alike(actions):
    links = {}
    for u in actions:
        for v in actions:
            both = len(actions[u] & actions[v])
            if u != v and both >= 3 and 10 * both >= 3 * len(actions[u] | actions[v]):
                links.setdefault(u, set()).add(v)
    groups = plain_groups([(a, b) for a in links for b in links[a]])
    sizes = Counter(groups.values())
    return sorted((u, groups[u], sizes[groups[u]], len(links[u])) for u in links)


@pytest.mark.parametrize("common_users", [2, 20, 1000])
def test_accounts_equal_a_comparison_of_all(spark, common_users):
    rng = random.Random(common_users)
    actions = {}
    for user in range(150):
        popular = {(rng.randrange(6), 1111, rng.choice([1, 2])) for _ in range(rng.randrange(6))}
        own = {(rng.randrange(10, 400), rng.randrange(600, 604), 2) for _ in range(rng.randrange(8))}
        actions[user] = popular | own
    for user in range(150, 200):  # Copies of other accounts, some with a change.
        actions[user] = set(actions[user % 7 + 1]) | ({(user, 700, 3)} if user % 3 == 0 else set())
    rows = [(u, item, 5, day, a) for u, done in actions.items() for item, day, a in done]
    noise = [(None, 1, 5, 1111, 2), (1, None, 5, 1111, 2), (1, 1, 5, None, 2), (1, 1, 5, 1111, 0), (1, 1, 5, 1111, 9)]
    found = tuples(users.accounts_acting_alike(make_log(spark, rows + rows[:40] + noise), common_users=common_users))
    assert found == plain_alike(actions)
    assert len(found) > 50


def test_a_similarity_of_exactly_the_limit_links(spark):
    # Users 1 and 2 share 3 of 10 actions, users 2 and 3 share 3 of 11.
    shared = [(u, item, 5, 600, 2) for u in (1, 2, 3) for item in (1, 2, 3)]
    own = [(1, item, 5, 600, 2) for item in range(10, 14)] + [(2, item, 5, 600, 2) for item in range(20, 23)]
    own += [(3, item, 5, 600, 2) for item in range(30, 35)]
    assert tuples(users.accounts_acting_alike(make_log(spark, shared + own))) == [(1, 1, 2, 1), (2, 1, 2, 1)]
    with pytest.raises(ValueError):
        users.accounts_acting_alike(make_log(spark, shared), min_shared=1)


# Kinds of buyers ----------------------------------------------------------------------------

def test_buyers_fall_into_the_nearest_segment(spark):
    rng = random.Random(3)
    rows = []
    for user in range(300):
        kind = user % 5
        rows += [(user, 1, 5, 1111, 2)] * (1 + kind % 2 * 8)
        rows += [(user, 1, rng.randrange(1, 2 + kind * 5), rng.randrange(601, 602 + kind * 4), 0) for _ in range(kind * 12 + rng.randrange(3))]
    rows += [(900, 1, 5, 1110, 2), (901, 1, 5, 1111, 1), (None, 1, 5, 1111, 2), (7, 1, None, None, None)]
    got = users.buyer_segments(make_log(spark, rows)).toPandas()
    assert sorted(got["user_id"]) == list(range(300)) and set(got["segment"]) == {1, 2, 3, 4, 5}
    mine = [r for r in rows if r[0] == 7]
    assert got.set_index("user_id").loc[7, ["clicks", "purchases", "merchants", "days"]].tolist() == [
        sum(r[4] == 0 for r in mine), sum(r[4] == 2 for r in mine), len({r[2] for r in mine} - {None}), len({r[3] for r in mine} - {None})]
    points = np.log1p(got[["clicks", "purchases", "merchants", "days"]].to_numpy(float))
    points = (points - points.mean(0)) / points.std(0)
    segment = got["segment"].to_numpy()
    centres = np.array([points[segment == s].mean(0) for s in range(1, 6)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == segment).mean() >= 0.99
    assert centres.sum(1).tolist() == sorted(centres.sum(1))


def test_few_or_no_buyers(spark):
    same = tuples(users.buyer_segments(make_log(spark, [(u, 1, 5, 1111, 2) for u in range(4)])))
    assert same == [(u, 0, 1, 1, 1, 1) for u in range(4)]
    none = users.buyer_segments(make_log(spark, [(1, 1, 5, 1110, 2)]))
    assert none.collect() == [] and none.columns == ["user_id", "clicks", "purchases", "merchants", "days", "segment"]


# Missing profile codes ----------------------------------------------------------------------

def profile_of(user):
    return user % 8 + 1, int(user % 8 > 4)


def made_up_shop(spark, n, merchant_of):
    """n users with known profiles, except every seventh; each visits the merchants that ``merchant_of`` names."""
    info = [(u, *(profile_of(u) if u % 7 else (0, 2))) for u in range(n)]
    rows = [(u, 1, m, 700, 0) for u in range(n) for m in merchant_of(u)]
    return spark.createDataFrame(info, schemas.USER_INFO), make_log(spark, rows)


def test_profiles_follow_telling_merchants(spark):
    info, log = made_up_shop(spark, 3000, lambda u: [u % 8 * 10 + u % 3])
    result = users.complete_profiles(info, log)
    rows = {r["user_id"]: r for r in result.profiles.collect()}
    assert len(rows) == 3000
    right = [(rows[u]["age_range"], rows[u]["gender"]) == profile_of(u) for u in range(0, 3000, 7)]
    assert np.mean(right) >= 0.9
    assert all((r["age_range"], r["gender"]) == profile_of(u) and r["age_known"] and r["gender_known"] for u, r in rows.items() if u % 7)
    assert not any(rows[u]["age_known"] or rows[u]["gender_known"] for u in range(0, 3000, 7))
    assert [r["code"] for r in result.quality.collect()] == ["age_range", "gender"]
    assert all(r["share_right"] >= 0.9 and r["users_held_back"] > 400 for r in result.quality.collect())


def test_profiles_take_the_most_common_value_where_merchants_tell_nothing(spark):
    rng = random.Random(1)
    info, log = made_up_shop(spark, 1500, lambda u: {rng.randrange(30) for _ in range(4)})
    profiles = users.complete_profiles(info, log).profiles
    assert {r["gender"] for r in profiles.where("not gender_known").collect()} == {0}


def test_odd_profiles(spark):
    info = spark.createDataFrame([(1, 3, 0), (1, 3, None), (2, 3, 0), (2, 4, 0), (3, 9, 5), (None, 2, 1), (4, 0, 1)], schemas.USER_INFO)
    log = make_log(spark, [(5, 1, None, 700, 0), (1, 1, 5, 700, 0), (None, 1, 5, 700, 0)])
    found = tuples(users.complete_profiles(info, log).profiles)
    assert [(r[0], r[3], r[4]) for r in found] == [(1, True, True), (2, False, True), (3, False, False), (4, False, True), (5, False, False)]
    assert found[0][1:3] == (3, 0) and all(1 <= r[1] <= 8 and r[2] in (0, 1) for r in found)
    nothing = users.complete_profiles(info.where("user_id = 3"), log.where("user_id = 5"))
    assert [r[0] for r in tuples(nothing.profiles)] == [3, 5]
    assert [r["share_right"] for r in nothing.quality.collect()] == [None, None]
