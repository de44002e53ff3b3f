"""Table schemas and value codes of the shop activity data."""

from __future__ import annotations

from pyspark.sql import types as T

# Action codes of user_log.action_type.
CLICK = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3
# Actions counted as engagement: add to cart, purchase, favourite.
ENGAGEMENT = (CART, PURCHASE, FAVOURITE)
# Names used for the per-action count columns of the pair features.
ACTION_COLUMNS = {CLICK: "click", CART: "shoppingcart", PURCHASE: "purchase", FAVOURITE: "favorite"}

# Age buckets (user_info.age_range): 1 under 18, 2 18-24, 3 25-29, 4 30-34,
# 5 35-39, 6 40-49, 7 and 8 50 and over, 0 unknown.  1 to 3 are "young".
YOUNG_AGES = (1, 2, 3)
UNKNOWN_AGE = 0
# Gender codes: 0 female, 1 male, 2 unknown.
FEMALE = 0
MALE = 1
UNKNOWN_GENDER = 2

# The promotion day the reports centre on (11 November, day code MMDD).
DOUBLE_ELEVEN = 1111
# First and last valid day codes of the season.
SEASON_START = 511
SEASON_END = 1112

# Model features: the seven the model trains on by default, then all ten.
MODEL_FEATURES = ("age_range", "gender", "lognum", "click", "shoppingcart", "purchase", "favorite")
ALL_FEATURES = MODEL_FEATURES + ("itemNum", "catNum", "dayNum")
ACTIVITY_COLUMNS = ("lognum", "click", "shoppingcart", "purchase", "favorite", "itemNum", "catNum", "dayNum")

USER_LOG = T.StructType([
    T.StructField("log_seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("time_stamp", T.IntegerType()),
    T.StructField("action_type", T.IntegerType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
])

TRAIN_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

TEST_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("prob", T.DoubleType()),
])

PACKED_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("activity_log", T.StringType()),
])

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "packed_log": PACKED_LOG,
}

LOG_COLUMNS = tuple(USER_LOG.fieldNames())
