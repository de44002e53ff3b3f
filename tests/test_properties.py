"""Randomised and skewed logs checked against a plain-Python brute force."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwise import schemas
from cartwise.operators.aggregates import pair_activity
from cartwise.plans import leaderboards as L
from cartwise.plans.features import training_features

small = st.one_of(st.none(), st.integers(1, 3))
row = st.tuples(small, small, small, small, st.sampled_from([None, 1110, 1111, 1111]),
                st.sampled_from([None, 0, 1, 2, 3, 9]))
logs = st.lists(row, min_size=0, max_size=40)


def as_log(spark, rows):
    # Made-up rows: (user, item, seller, brand, day, action); cat copies the brand.
    data = [(i + 1, u, it, b, s, b, d, a) for i, (u, it, s, b, d, a) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.USER_LOG)


def brute_first_seen_board(rows, day=1111):
    first = {}
    for seq, (u, it, s, b, d, a) in enumerate(rows):
        first.setdefault((u, it, a), (d, it, a))
    counts = Counter(it for d, it, a in first.values() if d == day and a != 0)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))
    return [(r + 1, k, c) for r, (k, c) in enumerate(order[:100])]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_first_seen_board_matches_brute_force(spark, rows):
    got = [tuple(r) for r in L.top_items_dedup(as_log(spark, rows)).orderBy("rank").collect()]
    assert got == brute_first_seen_board(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_pair_activity_matches_brute_force(spark, rows):
    expected = defaultdict(list)
    for u, it, s, b, d, a in rows:
        if u is not None and s is not None:
            expected[(u, s)].append((it, b, d, a))
    got = {(r["user_id"], r["merchant_id"]): r for r in pair_activity(as_log(spark, rows)).collect()}
    assert set(got) == set(expected)
    for key, items in expected.items():
        r = got[key]
        assert r["lognum"] == len(items)
        assert [r["click"], r["shoppingcart"], r["purchase"], r["favorite"]] == [
            sum(1 for x in items if x[3] == code) for code in range(4)]
        assert r["itemNum"] == len({x[0] for x in items})
        assert r["catNum"] == len({x[1] for x in items})
        assert r["dayNum"] == len({x[2] for x in items})


def test_hot_user_item_and_pair(spark):
    # A made-up log where one scripted user repeats one action on one item
    # of one merchant for a third of all rows.
    rows, seq = [], 0
    for i in range(3000):
        seq += 1
        rows.append((seq, 7, 500, 1, 900, 2, 1111 if i % 2 else 1110, 1))
    for i in range(6000):
        seq += 1
        rows.append((seq, 100 + i % 50, i % 40, 1, 900 + i % 3, 2, 1111, 1 + i % 3))
    log = spark.createDataFrame(rows, schemas.USER_LOG)
    info = spark.createDataFrame([(7, 2, 0)] + [(100 + u, 1 + u % 4, u % 2) for u in range(50)], schemas.USER_INFO)
    pairs = spark.createDataFrame([(7, 900, 1), (100, 900, 0), (101, 901, 1)], schemas.TRAIN_PAIRS)

    board = {r["item_id"]: r["cnt"] for r in L.top_items_dedup(log).collect()}
    # The scripted user's first cart on item 500 was on 1110, so it never counts.
    assert 500 not in board
    assert board == dict(Counter(
        it for (u, it, a), d in {(r[1], r[2], r[7]): r[6] for r in reversed(rows)}.items() if d == 1111).most_common())

    young = {r["merchant_id"]: r["cnt"] for r in L.top_young_merchants(log, info).collect()}
    young_users = {7} | {100 + u for u in range(50) if 1 + u % 4 <= 3}
    firsts = {}
    for r in rows:
        firsts.setdefault((r[1], r[2], r[7]), r)
    assert young == dict(Counter(r[4] for r in firsts.values() if r[6] == 1111 and r[1] in young_users))

    feats = {(r["user_id"], r["merchant_id"]): r for r in training_features(pairs, info, log).collect()}
    assert feats[(7, 900)]["lognum"] == 3000 + sum(1 for r in rows[3000:] if r[1] == 7 and r[4] == 900)
    assert feats[(7, 900)]["dayNum"] == 2


def test_valid_days_follow_the_calendar(spark):
    import datetime

    from cartwise.functions.columns import day_number, is_valid_day

    codes = list(range(0, 1300)) + [9999, None]
    df = spark.createDataFrame([(c,) for c in codes], "time_stamp int")
    got = {r[0]: (r[1], r[2]) for r in df.select("time_stamp", is_valid_day(), day_number()).collect()}

    def real(code):
        if code is None or not 511 <= code <= 1112:
            return False
        try:
            datetime.date(2001, code // 100, code % 100)
            return True
        except ValueError:
            return False

    for code in codes:
        valid, number = got[code]
        assert valid == real(code), code
        if valid:
            assert number == datetime.date(2001, code // 100, code % 100).timetuple().tm_yday - 1
        else:
            assert number is None
    assert df.where(~is_valid_day()).count() == sum(1 for c in codes if not real(c))


purchase_rows = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2),
                                   st.sampled_from([None, 0, 229, 1105, 1110, 1111, 1111, 1112, 1131, 9999]),
                                   st.sampled_from([2, 2, 1])), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=purchase_rows)
def test_first_time_buyers_match_brute_force(spark, rows):
    from cartwise.plans.activity import first_time_buyers

    # Made-up purchase rows: (user, merchant, day, action).
    data = [(i + 1, u, 10, 1, m, 1, d, a) for i, (u, m, d, a) in enumerate(rows)]
    log = spark.createDataFrame(data, schemas.USER_LOG)
    valid_earlier = {1105, 1110}
    expected = {}
    for seq, u, _, _, m, _, d, a in data:
        if a != 2:
            continue
        key = (u, m)
        cur = expected.setdefault(key, [0, None, False])
        if d == 1111:
            cur[0] += 1
            cur[1] = seq if cur[1] is None else min(cur[1], seq)
        elif d in valid_earlier:
            cur[2] = True
    want = sorted((u, m, n, s) for (u, m), (n, s, early) in expected.items() if n > 0 and not early)
    got = sorted(tuple(r) for r in first_time_buyers(log).collect())
    assert got == want
