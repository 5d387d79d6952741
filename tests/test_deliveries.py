"""CSV deliveries of several files, with records made up here."""

import csv

import pytest

from lendlake.sources import read_csv_delivery

ODD = ["a,b", ' "quoted" ', "back\\slash", "two\nlines", "cr\r\nlf", " spaces ", "é", "\\", '"', "NULL", "#x", "0"]


def deliver(folder, name, header, records):
    with open(folder / name, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *records])


def test_files_in_any_column_order_give_one_table(spark, tmp_path):
    deliver(tmp_path, "one.csv", ["id", "name", "town"], [(i, text, "") for i, text in enumerate(ODD)])
    deliver(tmp_path, "two 2.csv", ["town", "id", "name"], [("T", 100 + i, text) for i, text in enumerate(ODD)] + [("T", 7)])
    deliver(tmp_path, "three.csv", ["id", "town", "new", "name"], [(200, "T", "N", "x"), (201, "T", "N", "x", "over\nlong"), (200, "T", "N", "x"), ("", "", "", "")])
    deliver(tmp_path, "header only.csv", ["name", "town", "id"], [])
    (tmp_path / "empty.csv").write_text("")
    found = read_csv_delivery(spark, str(tmp_path), ["id", "name", "town"], multiline=True)
    expected = [(str(i), text, None, None) for i, text in enumerate(ODD)] + [(str(100 + i), text, "T", None) for i, text in enumerate(ODD)]
    expected += [("200", "x", "T", "N")] * 2 + [(None,) * 4]
    assert found.rows.columns == ["id", "name", "town", "new"]
    assert sorted(map(tuple, found.rows.collect()), key=str) == sorted(expected, key=str)
    assert found.rows.count() == len(expected) and found.rows.select("town").where("town = 'T'").count() == len(ODD) + 2
    apart = sorted((r.record, r.reason, r.file_name.rsplit("/", 1)[1]) for r in found.malformed.collect())
    assert apart == [('201,T,N,x,"over\nlong"', "5 fields instead of 4", "three.csv"), ("T,7", "2 fields instead of 3", "two%202.csv")]


def test_split_files_and_bad_headers(spark, tmp_path):
    deliver(tmp_path, "a.csv", ["id", "name"], [(i, "x" * 50) for i in range(2000)] + [(1, 2, 3)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        found = read_csv_delivery(spark, str(tmp_path), ["name", "id"])
        assert found.rows.distinct().count() == 2000 and found.malformed.count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    deliver(tmp_path, "b.csv", ["id", "nam"], [])
    with pytest.raises(ValueError, match="lacks columns"):
        read_csv_delivery(spark, str(tmp_path), ["name", "id"])
    deliver(tmp_path, "b.csv", ["id", "name", "id"], [])
    with pytest.raises(ValueError, match="twice"):
        read_csv_delivery(spark, str(tmp_path), ["name", "id"])
