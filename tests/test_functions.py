import datetime as dt

from pyspark.sql import functions as F

from lendlake.functions import (
    delinquent_at,
    is_blank_spaces,
    is_blank_whitespace,
    month_label,
    parse_iso_date,
    parse_mixed_date,
    rate,
    to_double,
    to_int,
)


def test_date_parsing_is_strict(spark):
    df = spark.createDataFrame(
        [("2025-02-20",), ("2025-02-30",), ("2025-3-9",), ("14/05/2025",), ("03/09/2025",), ("n/a",), (None,),
         (" 2025-02-20",)], "s string")
    got = df.select("s", parse_iso_date("s").alias("iso"), parse_mixed_date("s").alias("mixed")).collect()
    res = {r["s"]: (r["iso"], r["mixed"]) for r in got}
    assert res["2025-02-20"] == (dt.date(2025, 2, 20), dt.date(2025, 2, 20))
    assert res["2025-02-30"] == (None, None)
    assert res["2025-3-9"] == (None, None)
    assert res["14/05/2025"] == (None, dt.date(2025, 5, 14))
    # Day first: 3 September, never 9 March; and never an application date.
    assert res["03/09/2025"] == (None, dt.date(2025, 9, 3))
    assert res["n/a"] == (None, None)
    assert res[" 2025-02-20"] == (None, None)


def test_numbers(spark):
    df = spark.createDataFrame([("150000",), ("-5",), ("abc",), ("0",), ("12.7",), ("0,55",), ("100.0",), (None,)],
                               "s string")
    res = {r["s"]: (r["d"], r["i"]) for r in df.select("s", to_double("s").alias("d"), to_int("s").alias("i")).collect()}
    assert res["150000"] == (150000.0, 150000)
    assert res["-5"] == (-5.0, -5)
    assert res["abc"] == (None, None)
    assert res["0"] == (0.0, 0)
    assert res["12.7"] == (12.7, 12)
    assert res["0,55"] == (None, None)
    assert res["100.0"] == (100.0, 100)


def test_blank_rules(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), (" a ",)], "s string")
    res = [(r["s"], r["sp"], r["ws"]) for r in df.select(
        "s", is_blank_spaces("s").alias("sp"), is_blank_whitespace("s").alias("ws")).collect()]
    assert (None, True, False) in res
    assert ("", True, True) in res
    assert ("   ", True, True) in res
    # A tab is not blank for imputation, but is whitespace for profiling.
    assert ("\t", False, True) in res
    assert (" a ", False, False) in res


def test_delinquency_rule_at_cutoff(spark):
    t = dt.date(2026, 1, 15)
    rows = [
        ("due on cutoff unpaid", "2026-01-15", None, True),
        ("paid on cutoff", "2026-01-10", "2026-01-15", False),
        ("paid after cutoff", "2026-01-10", "2026-01-20", True),
        ("paid late before cutoff", "2025-12-01", "2026-01-02", False),
        ("not yet due", "2026-02-01", None, False),
        ("null due", None, None, False),
    ]
    df = spark.createDataFrame([(n, d, p) for n, d, p, _ in rows], "n string, d string, p string")
    got = {r["n"]: r["x"] for r in df.select(
        "n", delinquent_at(F.to_date("d"), F.to_date("p"), t).alias("x")).collect()}
    for n, _, _, expected in rows:
        assert got[n] is expected, n


def test_rate_rounds_half_up_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (0, 0), (None, 5)], "h long, n long")
    got = [r["r"] for r in df.select(rate("h", "n", 4).alias("r")).collect()]
    assert got == [0.0713, 0.3333, None, None]


def test_month_label(spark):
    df = spark.createDataFrame([(dt.date(2025, 9, 17),), (None,)], "d date")
    assert [r[0] for r in df.select(month_label("d")).collect()] == ["2025-09-01", None]
