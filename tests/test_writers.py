"""Writers of the loading, packing, report and model jobs."""

import os

from pyspark.sql import functions as F

from cartwise.plans import demographics as D
from cartwise.plans import leaderboards as L
from cartwise.plans import modeling as M
from cartwise.plans import packing as P
from cartwise.plans.features import scoring_features, training_features
from cartwise.sources import sinks
from cartwise.sources.tables import read_table, table_path
from tests import fixtures


def lines_in(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_packed_parts_have_headers(spark, tmp_path):
    log, info, train, test = fixtures.tables(spark)
    packed = P.pack_user_log(log, info, train, test)
    P.write_packed_parts(packed, train, str(tmp_path / "packed"))
    from cartwise.sources.text import read_packed_union
    back = read_packed_union(spark, str(tmp_path / "packed" / "train"), str(tmp_path / "packed" / "test"))
    assert back.count() == packed.count()
    for part in ("train", "test"):
        first = lines_in(tmp_path / "packed" / part)
        assert first == [] or first[0] == "user_id,age_range,gender,merchant_id,label,activity_log"


def test_leaderboard_and_histogram_files(spark, tmp_path):
    log, info, *_ = fixtures.tables(spark)
    L.write_leaderboard_lines(L.leaderboard_lines(log, info), str(tmp_path / "boards"))
    assert lines_in(tmp_path / "boards" / "board=top_items" / "style=spaced") == [
        "0: 20,\t3", "1: 10,\t2", "2: 11,\t2", "3: 21,\t2"]
    assert lines_in(tmp_path / "boards" / "board=top_young_merchants" / "style=compact") == [
        "1:100,\t2", "2:200,\t1"]
    D.write_histogram_lines(D.histogram_lines(info), str(tmp_path / "hist"))
    assert "('', 1)" in lines_in(tmp_path / "hist" / "histogram=gender")


def test_report_from_raw_paths(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "report")
    L.leaderboards_report(spark, table_path(folder, "user_log"), table_path(folder, "user_info"),
                          [table_path(folder, "packed_log")], out)
    boards = sorted(p for p in os.listdir(out) if p.startswith("board="))
    assert len(boards) == 4
    got = lines_in(os.path.join(out, "board=top_items"))
    expected = L.top_items_job(spark, folder).orderBy("rank").collect()
    assert got == [f"{r['rank']}:{r['item_id']},\t{r['cnt']}" for r in expected]


def test_scored_pairs_export_and_saved_model(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    train, info, log, test = (read_table(spark, folder, n) for n in ("train_pairs", "user_info", "user_log",
                                                                      "test_pairs"))
    run = M.train_repeat_buyer_model(training_features(train, info, log))
    M.save_model(run, str(tmp_path / "model"))
    again = M.load_model(str(tmp_path / "model"))
    rows = scoring_features(test, info, log)
    scored = M.score_pairs(again, rows)
    sinks.write_csv(scored, str(tmp_path / "scored"), single_file=True)
    text = lines_in(tmp_path / "scored")
    assert text[0] == "user_id,merchant_id,prob"
    assert len(text) == rows.count() + 1
    direct = M.score_pairs(run, rows).where(F.col("prob").isNotNull()).orderBy("user_id", "merchant_id", "prob")
    reloaded = scored.where(F.col("prob").isNotNull()).orderBy("user_id", "merchant_id", "prob")
    assert [round(r["prob"], 9) for r in direct.collect()] == [round(r["prob"], 9) for r in reloaded.collect()]


def test_report_from_csv_exports(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    paths = {}
    for name in ("user_log", "user_info", "packed_log"):
        out = str(tmp_path / f"{name}_csv")
        read_table(spark, folder, name).write.option("header", True).csv(out)
        paths[name] = out
    report = str(tmp_path / "report")
    L.leaderboards_report(spark, paths["user_log"], paths["user_info"], [paths["packed_log"]], report,
                          file_format="csv")
    from_parquet = str(tmp_path / "report_parquet")
    L.leaderboards_report(spark, table_path(folder, "user_log"), table_path(folder, "user_info"),
                          [table_path(folder, "packed_log")], from_parquet)
    for board in ("top_items", "top_items_dedup", "top_young_merchants", "top_young_merchants_packed"):
        assert lines_in(os.path.join(report, f"board={board}")) == lines_in(os.path.join(from_parquet, f"board={board}"))
