"""A hand-sized shop made up for the tests: six profiles, twelve log rows, seven labelled pairs.

Users 1, 2 and 6 are young; 4 has both unknown codes; 5 has blank codes; 6
has no activity.  Log rows are in arrival order (log_seq 1..12): row 1 hides
row 2 under first-seen dedup (same user, item and action on an earlier
day); rows 3-4 and 8-12 are repeats; row 7 is an off-day purchase.
"""

from __future__ import annotations

from cartwise import schemas

PROFILES = [
    (1, 1, 0),
    (2, 3, 1),
    (3, 4, 0),
    (4, 0, 2),
    (5, None, None),
    (6, 2, 0),
]

# (user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type)
LOG = [
    (1, 10, 7, 100, 5, 1110, 2),
    (1, 10, 7, 100, 5, 1111, 2),
    (1, 11, None, 100, 5, 1111, 1),
    (1, 11, None, 100, 5, 1111, 1),
    (2, 10, 7, 100, 5, 1111, 3),
    (2, 10, 7, 100, 5, 1111, 0),
    (2, 20, 8, 200, None, 511, 2),
    (3, 20, 8, 200, None, 1111, 2),
    (4, 20, 8, 200, None, 1111, 2),
    (5, 21, 8, 200, 6, 1111, 3),
    (2, 21, 8, 200, 6, 1111, 2),
    (3, 20, 8, 200, None, 1111, 2),
]

PAIRS = [
    (1, 100, 1),
    (2, 100, 0),
    (2, 200, 1),
    (3, 200, 0),
    (4, 200, 0),
    (5, 200, 0),
    (6, 100, 0),
]


def tables(spark):
    log = spark.createDataFrame([(i + 1, *row) for i, row in enumerate(LOG)], schemas.USER_LOG)
    info = spark.createDataFrame(PROFILES, schemas.USER_INFO)
    train = spark.createDataFrame(PAIRS, schemas.TRAIN_PAIRS)
    test = spark.createDataFrame([(u, m, None) for u, m, _ in PAIRS], schemas.TEST_PAIRS)
    return log, info, train, test
