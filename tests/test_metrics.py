import datetime as dt

from pyspark.sql import functions as F

from lendlake.plans import gold

from helpers import segment_map, typed_apps


def _disb(spark, rows):
    df = spark.createDataFrame(rows, "disbursement_id string, application_id string, disbursed_at string")
    return df.withColumn("disbursed_at", F.to_date("disbursed_at"))


def _inst(spark, rows):
    df = spark.createDataFrame(rows, "installment_id string, disbursement_id string, due_date string, paid_at string")
    return df.withColumn("due_date", F.to_date("due_date")).withColumn("paid_at", F.to_date("paid_at"))


def test_approval_rate_by_segment(spark):
    """Three of five card and car loans approved; an undecided one still counts below the line."""
    apps = typed_apps(spark, [
        ("x10", "CARD", "BRANCH", "2024-11-30", "PENDING"),
        ("x11", "CARD", "BRANCH", "2024-12-01", "APPROVED"),
        ("x12", "CARD", "PHONE", "2024-12-31", "APPROVED"),
        ("x13", "CAR", "PHONE", "2024-12-09", "APPROVED"),
        ("x14", "CAR", "PHONE", "2024-11-02", "REJECTED"),
    ])
    got = segment_map(gold.approval_rate(apps), "approved_count", "total_count", "approval_rate")
    assert got == {
        ("total", "ALL"): (3, 5, 0.6),
        ("product", "CARD"): (2, 3, 0.6667), ("product", "CAR"): (1, 2, 0.5),
        ("channel", "BRANCH"): (1, 2, 0.5), ("channel", "PHONE"): (2, 3, 0.6667),
        ("applied_month", "2024-11-01"): (0, 2, 0.0), ("applied_month", "2024-12-01"): (3, 3, 1.0),
    }


def test_approval_rate_null_category_and_case(spark):
    apps = typed_apps(spark, [
        ("A1", None, "C1", None, "APPROVED"),
        ("A2", "p1", "C1", "2025-01-15", "approved"),
        ("A3", "P1", "C1", "2025-01-15", "APPROVED "),
    ])
    got = segment_map(gold.approval_rate(apps), "approved_count", "total_count")
    assert got[("product", None)] == (1, 1)
    assert got[("applied_month", None)] == (1, 1)
    assert got[("product", "p1")] == (0, 1) and got[("product", "P1")] == (0, 1)
    assert got[("total", "ALL")] == (1, 3)


def test_empty_input_gives_total_row_only(spark):
    apps = typed_apps(spark, [])
    got = gold.approval_rate(apps).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["segment_type"], r["segment_value"], r["approved_count"], r["total_count"], r["approval_rate"]) == (
        "total", "ALL", None, 0, None)
    d = gold.delinquency_rate(apps, _disb(spark, []), _inst(spark, []))
    assert [(r["due_count"], r["delinquent_count"], r["delinquency_rate"]) for r in d.collect()] == [(0, None, None)]


def test_time_to_disbursement_by_segment(spark):
    """Payouts after 1, 2 and 31 days; those of rejected or unknown applications don't count."""
    apps = typed_apps(spark, [
        ("x20", "CAR", "PHONE", "2024-02-28", "APPROVED"),
        ("x21", "CARD", "PHONE", "2024-07-31", "APPROVED"),
        ("x22", "CARD", "BRANCH", "2024-07-01", "APPROVED"),
        ("x23", "CARD", "BRANCH", "2024-07-01", "REJECTED"),
    ])
    disb = _disb(spark, [("y1", "x20", "2024-03-01"), ("y2", "x21", "2024-08-01"), ("y3", "x22", "2024-08-01"),
                         ("y4", "x23", "2024-07-02"), ("y5", "x99", "2024-07-02")])
    got = segment_map(gold.time_to_disbursement(apps, disb), "disbursed_count", "avg_days_to_disbursement")
    assert got[("total", "ALL")] == (3, 11.33)
    assert got[("product", "CAR")] == (1, 2.0) and got[("product", "CARD")] == (2, 16.0)
    assert got[("channel", "PHONE")] == (2, 1.5) and got[("applied_month", "2024-07-01")] == (2, 16.0)


def test_time_to_disbursement_counts_null_dates_and_multiple_payouts(spark):
    apps = typed_apps(spark, [("A1", "P1", "C1", "2025-01-01", "APPROVED")])
    disb = _disb(spark, [("D1", "A1", "2025-01-05"), ("D2", "A1", None), ("D3", "A1", "2024-12-30")])
    got = segment_map(gold.time_to_disbursement(apps, disb), "disbursed_count", "avg_days_to_disbursement")
    # Days 4 and -2 (paid before applying, kept); the null date counts but is not averaged.
    assert got[("total", "ALL")] == (3, 1.0)


def test_delinquency_rate_moves_with_the_cutoff(spark):
    """One loan pays late on the cutoff day itself, the other stops paying."""
    apps = typed_apps(spark, [("x30", "CAR", "PHONE", "2024-05-05", "APPROVED"), ("x31", "CARD", "PHONE", "2024-06-06", "PENDING")])
    disb = _disb(spark, [("y6", "x30", "2024-05-06"), ("y7", "x31", "2024-06-07")])
    inst = _inst(spark, [
        ("z1", "y6", "2024-08-31", "2024-09-30"), ("z2", "y6", "2024-09-30", "2024-10-01"),
        ("z3", "y7", "2024-09-01", None), ("z4", "y7", "2024-10-01", None), ("z5", "y7", None, None), ("z6", "y0", "2024-01-01", None),
    ])
    at = lambda day: segment_map(gold.delinquency_rate(apps, disb, inst, day), "delinquent_count", "due_count", "delinquency_rate")
    september = at(dt.date(2024, 9, 30))
    assert september[("total", "ALL")] == (2, 3, 0.6667)
    assert september[("product", "CAR")] == (1, 2, 0.5) and september[("product", "CARD")] == (1, 1, 1.0)
    assert at(dt.date(2024, 9, 29))[("total", "ALL")] == (2, 2, 1.0)
    assert at("2024-10-01")[("total", "ALL")] == (2, 4, 0.5)


def test_delinquency_counts_each_application_row(spark):
    apps = typed_apps(spark, [("A1", "P1", "C1", "2025-01-10", "APPROVED"),
                              ("A1", "P1", "C1", "2025-01-10", "PENDING")])
    disb = _disb(spark, [("D1", "A1", "2025-01-20")])
    inst = _inst(spark, [("I1", "D1", "2025-06-01", None)])
    got = segment_map(gold.delinquency_rate(apps, disb, inst), "delinquent_count", "due_count")
    assert got[("total", "ALL")] == (2, 2)


def test_stacked_metrics_shape(spark):
    apps = typed_apps(spark, [("A1", "P1", "C1", "2025-01-10", "APPROVED")])
    disb = _disb(spark, [("D1", "A1", "2025-01-20")])
    inst = _inst(spark, [("I1", "D1", "2025-06-01", None)])
    st = gold.stack_metrics(gold.approval_rate(apps), gold.time_to_disbursement(apps, disb),
                            gold.delinquency_rate(apps, disb, inst))
    assert st.columns == gold.STACKED_COLUMNS
    assert st.where("metric = 'time_to_disbursement'").where("hit_count is not null").count() == 0
    assert st.count() == 12
