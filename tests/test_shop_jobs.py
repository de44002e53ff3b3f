"""Retention, recommendations, repair, context features, the submission and the text reports on small made-up logs."""

import os
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.__main__ import main
from cartwise.operators.numbering import rank_in_groups, with_positions
from cartwise.plans import features, recommend, retention, submission, text_reports
from cartwise.sources.sinks import publish_text_files
from tests import fixtures


def make_log(spark, rows):
    """Log rows of (user, item, merchant, day, action)."""
    return spark.createDataFrame([(i + 1, u, item, 1, m, None, day, a) for i, (u, item, m, day, a) in enumerate(rows)],
                                 schemas.USER_LOG)


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


# Numbering ----------------------------------------------------------------------------------

def test_positions_and_ranks_are_dense(spark):
    rows = [(i % 3, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(7)
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert tuples(with_positions(df, [F.col("v"), F.col("id")])) == sorted((*r, i + 1) for i, r in enumerate(order))
    seen = Counter()
    expected = []
    for r in order:
        seen[r[0]] += 1
        expected.append((*r, seen[r[0]]))
    assert tuples(rank_in_groups(df, ["g"], [F.col("v"), F.col("id")])) == sorted(expected)


# Recommendations ----------------------------------------------------------------------------

@pytest.mark.parametrize("block_items", [2, 500])
def test_items_bought_together(spark, block_items):
    baskets = {(1, 600): [1, 2, 3, 4, 5, 6, 7], (2, 600): [1, 2], (2, 601): [2, 1, 1], (3, 600): [2, 3], (4, 600): [9]}
    rows = [(u, item, 5, day, 2) for (u, day), items in baskets.items() for item in items]
    rows += [(2, 7, 5, 600, 1), (None, 1, 5, 600, 2), (2, None, 5, 600, 2), (2, 7, 5, None, 2)]
    found = tuples(recommend.items_bought_together(make_log(spark, rows), k=3, block_items=block_items))
    assert [r for r in found if r[0] < 4] == [(1, 1, 2, 3), (1, 2, 3, 1), (1, 3, 4, 1), (2, 1, 1, 3), (2, 2, 3, 2), (2, 3, 4, 1),
                                              (3, 1, 2, 2), (3, 2, 1, 1), (3, 3, 4, 1)]
    assert {r[0] for r in found} == set(range(1, 8))


def test_recommendations_follow_the_merchants_a_user_visits(spark):
    # Ten users buy items 1 and 2 of merchant 5; thirty buy item 100 of merchant 9, and each one more that nobody else buys.
    rows = [(u, item, 5, 701, 2) for u in range(10) for item in (1, 2)]
    rows += [(u, item, 9, 701, 2) for u in range(20, 50) for item in (100, 1000 + u)]
    rows += [(77, 2, 5, 701, 0), (88, 3, None, 1110, 0), (99, 4, 5, 1111, 2), (77, 55, 5, 230, 2), (None, 8, 5, 701, 2)]
    log = make_log(spark, rows)
    got = {}
    for user, rank, item, score in tuples(recommend.recommend_items(log, k=3)):
        got.setdefault(user, []).append((rank, item, score))
    # The visitor of merchant 5 sees its item first, and the shop's favourites after that.
    assert [item for _, item, _ in got[77]] == [1, 100, 1020]
    assert [item for _, item, _ in got[88]] == [100, 1, 2]
    assert set(got) == set(range(10)) | set(range(20, 50)) | {77, 88}
    for picks in got.values():
        assert [rank for rank, _, _ in picks] == list(range(1, len(picks) + 1))
        assert [score for *_, score in picks] == sorted((score for *_, score in picks), reverse=True)
    # Who knows most of the items gets the few that are left, even one that nobody bought.
    few = make_log(spark, [(1, 1, 5, 701, 2), (1, 2, 5, 701, 2), (2, 3, 6, 701, 0)])
    assert [r[:3] for r in tuples(recommend.recommend_items(few))] == [(1, 1, 3), (2, 1, 1), (2, 2, 2)]


# Retention ----------------------------------------------------------------------------------

def test_weeks_of_a_merchant(spark):
    bought = [(1, 511), (1, 517), (2, 518), (1, 525), (2, 1112), (3, 1108), (3, 1109), (2, 518)]
    rows = [(u, 1, 5, day, 2) for u, day in bought] + [(4, 1, 5, 512, 1), (4, 1, 5, 631, 2), (None, 1, 5, 511, 2), (4, 1, None, 511, 2)]
    weeks = tuples(retention.merchant_lifecycle(make_log(spark, rows)))
    assert [w[1] for w in weeks] == list(range(1, 28))
    # Week: new, returning and lapsed buyers.
    assert [w[2:] for w in weeks] == [(1, 0, 0), (1, 0, 1), (0, 1, 1), *[(0, 0, 2)] * 22, (1, 0, 2), (0, 2, 1)]
    for _, week, _, returning, lapsed in weeks:
        assert returning + lapsed == sum(w[2] for w in weeks[:week - 1])


def test_waiting_times_count_buyers_only_while_seen(spark):
    # Waits of 2 and 5 days; one buyer is seen for 3 days and one for 100 without buying again.
    bought = [(1, 601), (1, 603), (1, 604), (2, 601), (2, 606), (3, 1109), (4, 804)]
    found = tuples(retention.time_to_repeat_purchase(make_log(spark, [(u, 1, 5, day, 2) for u, day in bought])))
    assert [r[:4] for r in found] == [(5, 2, 1, 4), (5, 5, 1, 2)]
    assert [r[4] for r in found] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


# Repair and features ------------------------------------------------------------------------


def test_context_of_listed_pairs(spark):
    log, _, train, _ = fixtures.tables(spark)
    test = spark.createDataFrame([(1, 100, None), (9, 999, None)], schemas.TEST_PAIRS)
    found = {r[:2]: r[2:] for r in tuples(features.pair_context_features(train, test, log))}
    assert len(found) == len(fixtures.PAIRS) + 1
    # Of the user: rows, purchases, merchants; of the merchant: users, buyers, repeat buyers and their share.
    assert found[1, 100] == (4, 2, 1, 2, 1, 1, 1.0)
    assert found[2, 200] == (4, 2, 2, 4, 3, 1, pytest.approx(1 / 3))
    assert found[6, 100] == (0, 0, 0, 2, 1, 1, 1.0)
    assert found[9, 999] == (0, 0, 0, 0, 0, 0, None)


def test_new_buyers_of_earlier_promotions(spark):
    # (user, item, merchant, day, action): 1 comes back, 2 does not, 3 bought before, 4 has no known age.
    rows = [(1, 10, 5, 601, 0), (1, 10, 5, 618, 2), (1, 11, 5, 618, 2), (1, 12, 5, 700, 3), (1, 10, 5, 1112, 2), (2, 10, 5, 909, 2),
            (2, 10, 5, 910, 1), (3, 10, 5, 617, 2), (3, 10, 5, 618, 2), (4, 10, 5, 618, 2), (2, 10, 5, 431, 2)]
    info = spark.createDataFrame([(1, 2, 0), (1, 2, 0), (2, 3, 1), (3, 3, 1), (4, 0, 1)], schemas.USER_INFO)
    found = tuples(features.earlier_promotion_features(make_log(spark, rows), info))
    first = (618, 1, 5, 1, 2, 0, 3, 1, 0, 2, 0, 2, 1, 2)
    assert found == [first, first, (909, 2, 5, 0, 3, 1, 1, 0, 0, 1, 0, 1, 1, 1)]


# Submission ---------------------------------------------------------------------------------

def test_submission_scores_every_pair_with_the_saved_model(spark, tmp_path):
    # Made-up pairs: those who bought twice come back.
    users = range(400)
    log = make_log(spark, [(u, 1, 5, 1111, 2) for u in users for _ in range(1 + (u % 4 == 0))])
    info = spark.createDataFrame([(u, u % 9, u % 3) for u in users if u % 7] + [(1, None, None)], schemas.USER_INFO)
    train = spark.createDataFrame([(u, 5, int(u % 4 == 0)) for u in users if u % 5], schemas.TRAIN_PAIRS)
    test = spark.createDataFrame([(u, 5, 0.3) for u in users if u % 5 == 0] + [(5, 5, None), (-1, 77, None)], schemas.TEST_PAIRS)
    out = str(tmp_path / "run")
    got = {r["user_id"]: r["prob"] for r in submission.run_submission(train, test, info, log, out, single_file=True).collect()}
    assert len(got) == 81 and all(0 <= p <= 1 for p in got.values())
    assert min(got[u] for u in got if u >= 0 and u % 4 == 0) > max(got[u] for u in got if u % 4)
    settings = spark.read.csv(f"{out}/settings", header=True, inferSchema=True).collect()
    assert len(settings) == 7 and max(r["auc"] for r in settings) == next(r["auc"] for r in settings if r["best"])
    # A pair scored alone by the saved model gets the same value.
    alone = submission.complete_features(test.where("user_id = 35").select("user_id", "merchant_id"), info, log)
    assert submission.score_with(PipelineModel.load(f"{out}/model"), alone).first()["prob"] == got[35]
    part = next(f for f in os.listdir(f"{out}/submission") if f.startswith("part-"))
    with open(f"{out}/submission/{part}", encoding="utf-8") as file:
        assert file.readline() == "user_id,merchant_id,prob\n"


# Text reports -------------------------------------------------------------------------------

def write_raw(folder):
    log = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type\n"
    (folder / "log-1.csv").write_text(log + "".join(",".join("" if x is None else str(x) for x in r) + "\n" for r in fixtures.LOG[:5]))
    (folder / "log-2.csv").write_text(log + "".join(",".join("" if x is None else str(x) for x in r) + "\n" for r in fixtures.LOG[5:]))
    (folder / "users.csv").write_text("user_id,age_range,gender\n" + "".join(
        ",".join("" if x is None else str(x) for x in r) + "\n" for r in fixtures.PROFILES))
    packed = "user_id,age_range,gender,merchant_id,label,activity_log\n"
    (folder / "train.csv").write_text(packed + "1,1,0,100,1,11:::1111:1#10:7:5:1110:2\n")
    (folder / "test.csv").write_text(packed + "2,3,1,200,,21:8:6:1111:2#21:8:6:1111:3\n3,4,0,200,,20:8::1111:2\n")


def test_reports_from_the_command_line(spark, tmp_path):
    write_raw(tmp_path)
    out = tmp_path / "reports"
    command = ["reports", "--log", str(tmp_path / "log-*.csv"), "--info", str(tmp_path / "users.csv"),
               "--packed", str(tmp_path / "train.csv"), str(tmp_path / "test.csv"), "--out", str(out), "--k", "3"]
    assert main(command) == 0
    found = {name: (out / name).read_text().splitlines() for name in os.listdir(out) if not name.startswith(".")}
    assert found == {
        "top_items.txt": ["1:20,\t3", "2:10,\t2", "3:11,\t2"],
        "top_items_dedup.txt": ["0: 20,\t2", "1: 21,\t2", "2: 10,\t1"],
        "top_young_merchants_packed.txt": ["1:200,\t2", "2:100,\t1"],
        "top_young_merchants.txt": ["0: 100,\t2", "1: 200,\t1"],
        "gender_distribution.txt": ["('', 1)", "('0', 3)", "('1', 1)", "('2', 1)"],
        "age_distribution.txt": ["('', 1)", "('0', 1)", "('1', 1)", "('2', 1)", "('3', 1)", "('4', 1)"]}
    with pytest.raises(FileExistsError):
        main(command)


def test_a_failed_run_publishes_nothing(spark, tmp_path):
    write_raw(tmp_path)
    lines = text_reports.report_lines(*fixtures.tables(spark)[:2], spark.createDataFrame([], schemas.PACKED_LOG))
    broken = lines.withColumn("line", F.when(F.col("report") == "age_distribution", F.raise_error(F.lit("stop"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="stop"):
        publish_text_files(broken, str(tmp_path / "out" / "reports"), "report", "place")
    assert not (tmp_path / "out").exists() or os.listdir(tmp_path / "out") == []
