"""Readers and writers round-trip through fresh folders."""

import os

import pytest
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.plans import leaderboards as L
from cartwise.sources.text import number_log_lines
from cartwise.sources import sinks, tables, text
from tests import fixtures


def read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_leaderboard_styles(spark, tmp_path):
    log, *_ = fixtures.tables(spark)
    board = L.top_items(log)
    sinks.write_leaderboard(board, str(tmp_path / "compact"), "item_id", "compact")
    sinks.write_leaderboard(board, str(tmp_path / "spaced"), "item_id", "spaced")
    assert read_lines(tmp_path / "compact") == ["1:20,\t3", "2:10,\t2", "3:11,\t2", "4:21,\t2"]
    assert read_lines(tmp_path / "spaced") == ["0: 20,\t3", "1: 10,\t2", "2: 11,\t2", "3: 21,\t2"]


def test_histogram_lines_show_null_as_empty(spark, tmp_path):
    _, info, *_ = fixtures.tables(spark)
    from cartwise.plans.demographics import gender_distribution
    sinks.write_histogram(gender_distribution(info), str(tmp_path / "h"), "gender")
    assert sorted(read_lines(tmp_path / "h")) == sorted(["('0', 3)", "('1', 1)", "('2', 1)", "('', 1)"])


def test_csv_with_repeated_headers_reads_typed(spark, tmp_path):
    header = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type,log_seq"
    # Two made-up files, the second with its header repeated mid-file.
    (tmp_path / "a.csv").write_text(header + "\n1,10,7,100,5,1111,2,1\n1,11,,100,5,1111,x,2\n")
    (tmp_path / "b.csv").write_text(header + "\n2,20,8,200,,0511,2,3\n" + header + "\n3,20,8,200,,1111,2,4\n")
    df = text.read_csv_typed(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], schemas.USER_LOG)
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 4
    assert (2, 1, 11, None, 100, 5, 1111, None) in rows
    assert (3, 2, 20, 8, 200, None, 511, 2) in rows


def test_read_lines_drops_every_header(spark, tmp_path):
    (tmp_path / "x.txt").write_text("h1,h2\n1,2\nh1,h2\n3,4\n")
    lines = text.read_lines(spark, str(tmp_path / "x.txt"))
    fields = text.split_fields(lines, {"a": 1, "last": -1})
    assert sorted(tuple(r) for r in fields.collect()) == [("1", "2"), ("3", "4")]


def test_packed_union_reads_both_files(spark, tmp_path):
    header = "user_id,age_range,gender,merchant_id,label,activity_log"
    (tmp_path / "train.csv").write_text(header + "\n1,2,0,7,1,10:5:3:1111:2\n")
    (tmp_path / "test.csv").write_text(header + "\n2,,1,8,,11:5:3:1111:1#\n")
    df = text.read_packed_union(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"))
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, "2", "0", 7, 1, "10:5:3:1111:2"), (2, "", "1", 8, None, "11:5:3:1111:1#")]


def test_csv_export_single_file_on_request(spark, tmp_path):
    log, *_ = fixtures.tables(spark)
    sinks.write_csv(log, str(tmp_path / "many"))
    sinks.write_csv(log.repartition(3), str(tmp_path / "one"), single_file=True)
    parts = [f for f in os.listdir(tmp_path / "one") if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.csv(str(tmp_path / "one"), header=True, schema=schemas.USER_LOG)
    assert back.count() == len(fixtures.LOG)


def test_report_writes_every_board(spark, tmp_path):
    log, info, train, test = fixtures.tables(spark)
    from cartwise.plans.packing import pack_user_log
    packed = pack_user_log(log, info, train, test)
    L.write_report(L.report_boards(log, info, packed), str(tmp_path / "report"))
    boards = sorted(p for p in os.listdir(tmp_path / "report") if p.startswith("board="))
    assert boards == ["board=top_items", "board=top_items_dedup", "board=top_young_merchants",
                      "board=top_young_merchants_packed"]
    assert read_lines(tmp_path / "report" / "board=top_items") == ["1:20,\t3", "2:10,\t2", "3:11,\t2", "4:21,\t2"]
    assert spark.read.text(str(tmp_path / "report")).where(F.col("board") == "top_young_merchants").count() == 2


def test_a_log_without_sequence_numbers_keeps_its_order(spark, tmp_path):
    # A made-up export whose first row of each repeated action is the one to keep.
    header = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
    lines = [f"{i % 7},{i % 3},{i},100,5,1111,2" for i in range(500)]
    (tmp_path / "log.csv").write_text("\n".join([header, *lines]) + "\n")
    log = tables.read_input(spark, str(tmp_path / "log.csv"), "user_log", "csv")
    assert [r["cat_id"] for r in log.orderBy("log_seq").collect()] == list(range(500))
    assert log.select("log_seq").distinct().count() == 500


def test_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "log.csv").write_text("log_seq,user_id\n1,2\n")
    with pytest.raises(ValueError, match="item_id"):
        tables.read_input(spark, str(tmp_path / "log.csv"), "user_log", "csv")


LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"


def made_up_lines(n):
    """Made-up log lines; every seventh repeats another, and every eleventh is empty."""
    return [",,,,,," if i % 11 == 0 else f"{i - i % 7},{i % 3},{i},100,,1111,2" for i in range(n)]


@pytest.mark.parametrize("sizes, split_bytes", [([800], "1g"), ([800], "2k"), ([100] * 8, "1g"), ([0, 700, 1, 0, 99], "3k")])
def test_log_lines_are_numbered_over_all_files(spark, tmp_path, sizes, split_bytes):
    lines, at = made_up_lines(800), 0
    columns = LOG_HEADER.split(",")
    for i, n in enumerate(sizes):
        some = [line.split(",") for line in lines[at:at + n]]
        order = list(range(7)) if i % 2 == 0 else [6, 0, 5, 1, 4, 2, 3]
        text = [[columns[j] for j in order], *([row[j] for j in order] for row in some)]
        (tmp_path / f"log-{i}.csv").write_text("".join(",".join(row) + "\n" for row in text))
        at += n
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = number_log_lines(spark, str(tmp_path))
        got = sorted((tuple(r) for r in rows.collect()), key=lambda r: r[0])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [(i + 1, *(int(x) if x else None for x in line.split(","))) for i, line in enumerate(lines)]
    assert got == expected


def test_repeated_headers_and_missing_columns_of_a_raw_log(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([LOG_HEADER, "1,2,3,4,5,1111,x", LOG_HEADER, "6,7,8,9,10,1111,1", ""]))
    rows = sorted(tuple(r) for r in number_log_lines(spark, str(tmp_path)).collect())
    assert rows == [(1, 1, 2, 3, 4, 5, 1111, None), (2, 6, 7, 8, 9, 10, 1111, 1)]
    (tmp_path / "b.csv").write_text("user_id,item_id,cat_id,seller_id,brand_id,time_stamp\n1,2,3,4,5,6\n")
    with pytest.raises(ValueError, match="b.csv has no column action_type"):
        number_log_lines(spark, str(tmp_path))
