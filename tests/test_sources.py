import csv
import os
import tempfile

from lendlake.plans import gold
from lendlake.plans.silver import Silver
from lendlake.sources import read_extracts, write_sorted_csv
from lendlake.sources.extracts import RAW_COLUMNS


def test_csv_extracts_give_same_metrics_as_parquet(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    parquet = read_extracts(spark, src)
    folder = tempfile.mkdtemp(dir="/tmp")
    for name, df in parquet.items():
        # Keep spaces and empty strings as delivered.
        (df.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, name + ".csv")))
    from_csv = read_extracts(spark, folder, fmt="csv")
    for name in RAW_COLUMNS:
        assert from_csv[name].columns == RAW_COLUMNS[name]
        assert from_csv[name].count() == parquet[name].count()
    a = gold.approval_rate(Silver.from_raw(parquet).loan_applications).collect()
    b = gold.approval_rate(Silver.from_raw(from_csv).loan_applications).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_sorted_csv_sink_writes_one_sorted_file_and_overwrites(spark):
    df = spark.createDataFrame([("total", "ALL", 1), ("product", "B", 2), ("channel", None, 3), ("product", "A", 4)],
                               "segment_type string, segment_value string, n int").repartition(3)
    out = os.path.join(tempfile.mkdtemp(dir="/tmp"), "metric")
    for _ in range(2):
        write_sorted_csv(df, out, ["segment_type", "segment_value"])
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["segment_type", "segment_value", "n"]
    assert [r[:2] for r in rows[1:]] == [["channel", ""], ["product", "A"], ["product", "B"], ["total", "ALL"]]
