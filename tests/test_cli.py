"""The command-line runner writes a job's result."""

import os

from cartwise.__main__ import available_jobs, main


def test_list_and_run(spark, data_root, tmp_path, capsys):
    assert "top_items" in available_jobs() and "pair_activity" in available_jobs()
    out = str(tmp_path / "gender")
    assert main(["run", "gender_distribution", os.path.join(data_root, "sf0.001"), out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["gender", "cnt"]
    assert back.agg({"cnt": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "user_info.parquet")).count()
