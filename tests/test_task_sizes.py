"""Steps that hold most of the log in memory run in all tasks, however well the log compresses."""

from cartwise import schemas
from cartwise.operators.aggregates import fine_activity
from cartwise.operators.joins import log_of_pairs
from cartwise.plans import users

KEPT_NUMBER = "REPARTITION_BY_NUM"


def one_click(spark):
    # Made-up row: only the plan matters.
    return spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1001, 0)], schemas.USER_LOG)


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_pair_activity_counts_in_all_tasks(spark, capsys):
    assert KEPT_NUMBER in plan_of(fine_activity(one_click(spark)), capsys)


def test_log_rows_meet_listed_pairs_in_all_tasks(spark, capsys):
    pairs = spark.createDataFrame([(1, 1, 0)], schemas.TRAIN_PAIRS)
    plan = plan_of(log_of_pairs(one_click(spark), pairs), capsys)
    assert KEPT_NUMBER in plan[plan.index("SortMergeJoin"):]


def test_visits_of_buyers_are_counted_in_all_tasks(spark, capsys, monkeypatch):
    kept = []
    monkeypatch.setattr(users, "materialize", lambda df: kept.append(df) or df)
    users.buyer_segments(one_click(spark))
    assert KEPT_NUMBER in plan_of(kept[0], capsys)
