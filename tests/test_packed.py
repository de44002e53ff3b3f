"""The packed log: unpacking, packing and their round trip."""

import os

from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.plans import packing as P
from cartwise.sources.tables import read_table


def test_unpack_parses_odd_entries(spark):
    # Made-up packed rows covering the dirty shapes: empty entries, a cut
    # last entry, a trailing '#', an empty list and a non-numeric age.
    rows = [
        (1, "2", "0", 7, 1, "10:5:3:1111:2##11:6::0511:1#"),
        (2, "x", "", 8, None, "12:1"),
        (3, "-1", "1", 9, -1, ""),
    ]
    packed = spark.createDataFrame(rows, schemas.PACKED_LOG)
    got = [tuple(r) for r in P.unpack_packed_log(packed).orderBy("user_id", "entry_pos").collect()]
    assert got == [
        (1, 7, 1, 2, 0, 1, 10, 5, 3, 1111, 2),
        (1, 7, 1, 2, 0, 2, 11, 6, None, 511, 1),
        (2, 8, None, None, None, 1, 12, None, None, None, 1),
    ]


def test_pack_then_unpack_gives_back_the_log(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log, info, train, test = (read_table(spark, folder, n)
                              for n in ("user_log", "user_info", "train_pairs", "test_pairs"))
    packed = P.pack_user_log(log, info, train, test)
    assert packed.count() == packed.select("user_id", "merchant_id").distinct().count()
    entries = P.unpack_packed_log(packed).select(
        "user_id", F.col("merchant_id").alias("seller_id"), "item_id", "cat_id", "brand_id", "time_stamp",
        "action_type")
    users = train.select("user_id").union(test.select("user_id")).distinct()
    expected = (log.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull())
                .join(users, "user_id", "left_semi")
                .select("user_id", "seller_id", "item_id", "cat_id", "brand_id", "time_stamp", "action_type"))
    assert entries.exceptAll(expected).count() == 0
    assert expected.exceptAll(entries).count() == 0


def test_packed_labels_follow_the_pair_lists(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    log, info, train, test = (read_table(spark, folder, n)
                              for n in ("user_log", "user_info", "train_pairs", "test_pairs"))
    packed = P.pack_user_log(log, info, train, test)
    labelled = packed.join(train.select("user_id", "merchant_id", F.col("label").alias("t")).distinct(),
                           ["user_id", "merchant_id"])
    assert labelled.where(F.col("label") != F.col("t")).count() == 0
    assert packed.where(~F.coalesce(F.col("label").isin(-1, 0, 1), F.lit(True))).count() == 0
