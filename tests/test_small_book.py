"""Every job here runs over one small loan book, made up so that results can be worked out by hand.

Two loans: l1 of 900 pays 345 three times (the last never came), l2 has no
product, paid 100 of its first installment and skips to an odd due date.  Loan l3
belongs to an application that only arrives later, through the change feed.
"""

import csv
import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake import jobs, streaming
from lendlake.sources.extracts import RAW_COLUMNS

BOOK = {
    "customers": [("c1", "2021-04-01", "1990-06-15", "Lima", "MASS"), ("c2", "2022-09-09", "1971-12-31", None, "PLUS")],
    "loan_applications": [
        ("a1", "c1", "2025-03-04", "PERSONAL", "APP", "1000", "3", "702", "APPROVED"),
        ("a2", "c1", "2025-03-20", "PERSONAL", "WEB", "500", "3", None, "REJECTED"),
        ("a3", "c2", "2025-05-11", None, "APP", "800", "6", "960", "APPROVED"),
        ("a4", "c2", "2025-05-30", "TARJETA", "WEB", "-1", "6", "640", "PENDING"),
    ],
    "disbursements": [
        ("l1", "a1", "2025-03-10", "900", "0.6", "3"),
        ("l2", "a3", "21/06/2025", "800", "0.5", "6"),
        ("l3", "a9", "2025-06-01", "100", "0.5", "3"),
    ],
    "installments": [
        ("p1", "l1", "1", "2025-04-09", "345", "2025-04-08", "345"),
        ("p2", "l1", "2", "2025-05-09", "345", "2025-06-20", "345"),
        ("p3", "l1", "3", "2025-06-08", "345", None, None),
        ("p4", "l2", "1", "2025-07-21", "166.67", "2025-07-21", "100"),
        ("p5", "l2", "2", "2026-03-01", "166.66", None, None),
        ("p6", "l3", "1", "2025-07-01", "34", None, None),
    ],
}
STATUS_CHANGES = [
    (1, "a4", "PENDING", dt.datetime(2026, 3, 1, 9), 20260301),
    (2, "a9", "PENDING", dt.datetime(2026, 3, 1, 10), 20260302),
    (3, "a4", "APPROVED", dt.datetime(2026, 3, 4, 8), 20260304),
    (4, "a9", "REJECTED", dt.datetime(2026, 3, 3, 23), 20260304),
    (4, "a9", "REJECTED", dt.datetime(2026, 3, 3, 23), 20260304),
    (5, "a1", "REJECTED", dt.datetime(2026, 3, 1, 1), 20260305),
]
STATUS_COLUMNS = ["change_id", "application_id", "status", "updated_at", "load_id"]
PAYMENT_CHANGES = [
    (7, "p3", "l1", "2026-03-02", "345", dt.datetime(2026, 3, 2, 9), 20260302),
    (8, "p7", "l8", None, None, dt.datetime(2026, 3, 2, 9), 20260303),
]
PAYMENT_COLUMNS = ["change_id", "installment_id", "disbursement_id", "paid_at", "paid_amount", "updated_at", "load_id"]


def write(folder, name, columns, rows, text=False):
    values = list(zip(*rows)) or [()] * len(columns)
    kinds = {"change_id": pa.int64(), "load_id": pa.int64(), "updated_at": pa.timestamp("us")}
    table = pa.table({c: pa.array(v, pa.string() if text else kinds.get(c, pa.string())) for c, v in zip(columns, values)})
    pq.write_table(table, f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    folder = tmp_path_factory.mktemp("book")
    for name, rows in BOOK.items():
        write(folder, name, RAW_COLUMNS[name], rows, text=True)
    write(folder, "application_updates", STATUS_COLUMNS, STATUS_CHANGES)
    write(folder, "installment_updates", PAYMENT_COLUMNS, PAYMENT_CHANGES)
    return str(folder)


def rows(df, *columns):
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}


def month(number, year=2025):
    return dt.date(year, number, 1)


EXPECTED = {
    "ingest_bronze": (["table_name", "row_count"], {("customers", 2), ("loan_applications", 4), ("disbursements", 3), ("installments", 6)}),
    "quarantine_orphan_disbursements": (["disbursement_id"], {("l3",)}),
    "quarantine_orphan_installments": (["installment_id"], {("p6",)}),
    "approval_rate_by_product_channel": ([], {
        ("PERSONAL", "APP", False, 1, 1, 1.0), ("PERSONAL", "WEB", False, 0, 1, 0.0), (None, "APP", False, 1, 1, 1.0),
        ("TARJETA", "WEB", False, 0, 1, 0.0), ("PERSONAL", None, True, 1, 2, 0.5), (None, None, True, 1, 1, 1.0),
        ("TARJETA", None, True, 0, 1, 0.0), (None, None, True, 2, 4, 0.5)}),
    "approval_rate_by_score_band": ([], {(700, 1, 1, 1.0), (None, 0, 1, 0.0), (950, 1, 1, 1.0), (600, 0, 1, 0.0)}),
    "approval_rate_by_customer_segment": (["segment", "approved_count", "total_count"], {("MASS", 1, 2), ("PLUS", 1, 2)}),
    "amount_weighted_delinquency": (["product", "is_total", "weighted_rate"], {("PERSONAL", False, 0.3333), (None, False, 0.0), (None, True, 0.2871)}),
    "expected_vs_collected_by_due_month": (["due_month", "collection_ratio"], {(month(4), 1.0), (month(5), 1.0), (month(6), 0.0), (month(7), 0.6)}),
    "loan_delinquency_rate": ([], {("PERSONAL", False, 1, 1, 1.0), (None, False, 0, 1, 0.0), (None, True, 1, 2, 0.5)}),
    "delinquency_rate_by_due_month": ([], {(month(4), 0, 1, 0.0), (month(5), 0, 1, 0.0), (month(6), 1, 1, 1.0), (month(7), 0, 1, 0.0)}),
    "next_due_installment": ([], {("l2", dt.date(2026, 3, 1), 1, 166.66)}),
    "fully_paid_loans": (["product", "is_total", "loans", "fully_paid"], {("PERSONAL", False, 1, 0), (None, False, 1, 0), (None, True, 2, 0)}),
    # One cent apart is no mismatch; the odd due date is one.
    "schedule_reconciliation": ([], {("l1", 3, 3, 0, 0, 0, 0, True), ("l2", 6, 2, 4, 0, 1, 0, False)}),
    "collections_by_month": (["paid_month", "payments", "collected_amount"], {(month(4), 1, 345.0), (month(6), 1, 345.0), (month(7), 1, 100.0)}),
    "late_payment_days_distribution": ([], {(-1, 1), (42, 1), (0, 1)}),
    "disbursement_lag_distribution": ([], {(6, 1), (41, 1)}),
    "first_payment_default": (["disbursed_month", "eligible_loans", "fpd_loans"], {(month(3), 1, 0), (month(6), 1, 0)}),
    "audit_foreign_keys": (["relation", "child_rows", "orphan_rows"], {
        ("applications_to_customers", 4, 0), ("disbursements_to_applications", 3, 1), ("installments_to_disbursements", 6, 1)}),
    "audit_parent_status": (["status", "is_orphan", "disbursement_rows"], {("APPROVED", False, 2), (None, True, 1)}),
    "check_row_conservation": ([], {
        ("customers", 2, 0, 2, 0, True), ("loan_applications", 4, 0, 4, 0, True), ("disbursements", 3, 0, 2, 1, True), ("installments", 6, 0, 5, 1, True)}),
    "check_metric_bounds": (["out_of_bounds"], {(0,)}),
    "multi_disbursement_applications": (["application_id"], set()),
    "application_funnel": (["product", "channel", "applications", "approved", "disbursed", "repaying"], {
        ("PERSONAL", "APP", 1, 1, 1, 1), ("PERSONAL", "WEB", 1, 0, 0, 0), (None, "APP", 1, 1, 1, 1), ("TARJETA", "WEB", 1, 0, 0, 0), (None, None, 4, 2, 2, 2)}),
    "late_change_report": ([], {
        ("application_updates", 20260301, 1, 0, 0), ("application_updates", 20260302, 1, 1, 1), ("application_updates", 20260304, 2, 1, 1),
        ("application_updates", 20260305, 1, 1, 4), ("installment_updates", 20260302, 1, 0, 0), ("installment_updates", 20260303, 1, 1, 1)}),
    "status_transition_counts": ([], {(None, "PENDING", 2), ("PENDING", "APPROVED", 1), ("PENDING", "REJECTED", 1), (None, "REJECTED", 1)}),
    "decision_time_distribution": ([], {("APPROVED", 2, 1), ("REJECTED", 2, 1)}),
    "stream_application_latest_status": (["application_id", "status", "changes"], {("a4", "APPROVED", 2), ("a9", "REJECTED", 2), ("a1", "REJECTED", 1)}),
    # The change of a1 came long after later loads had passed it.
    "stream_daily_decisions_watermarked": ([], {(dt.date(2026, 3, 4), "APPROVED", 1), (dt.date(2026, 3, 3), "REJECTED", 1)}),
    "stream_collected_by_load": ([], {(20260302, 1, 0, 345.0, 345.0), (20260303, 0, 1, 0.0, 345.0)}),
    "upsert_application_status": (["application_id", "status"], {("a1", "REJECTED"), ("a2", "REJECTED"), ("a3", "APPROVED"), ("a4", "APPROVED"), ("a9", "REJECTED")}),
    "upsert_installment_payments": (["installment_id", "is_paid"], {("p1", True), ("p2", True), ("p3", True), ("p4", True), ("p5", False)}),
    "top_customers_by_exposure": ([], {(1, "c1", 1, 900.0), (2, "c2", 1, 800.0)}),
    "repeat_applicants": ([], {(2, 2, 0)}),
    "pending_application_aging": ([], {("181_365", 1, None)}),
    "requested_vs_disbursed_gap": ([], {("PERSONAL", 1, 0.9, 1, 0), (None, 1, 1.0, 0, 0)}),
    "cure_rate": ([], {("PERSONAL", False, 1, 0, 0.0), (None, True, 1, 0, 0.0)}),
    "expected_interest_income": (["due_month", "scheduled_installments", "scheduled_amount"], {
        *((month(m), 1, 345.0) for m in (4, 5, 6)), *((month(m), 1, 166.67) for m in range(7, 13))}),
    "heavy_hitter_loans": (["disbursement_id", "rows_estimate"], {("l1", 3), ("l2", 2), ("l3", 1)}),
    "customer_360": ([], {("c1", "MASS", "Lima", 2, 1, 1, 900.0, 3, 1), ("c2", "PLUS", "UNKNOWN", 2, 1, 1, 800.0, 1, 0)}),
    "roll_rate_matrix": ([], {("current", "current", 1, 1.0), ("90_plus", "90_plus", 1, 1.0)}),
    "applicant_age_bands": ([], {("26_35", 2, 1, 3, 1), ("46_55", 2, 1, 1, 0)}),
    "strict_referential_cleaning": ([], {("loan_applications", 4, 0), ("disbursements", 2, 1), ("installments", 5, 1)}),
    "category_value_audit": (["column_name", "value", "is_valid"], {
        ("segment", "PLUS", True), ("segment", "MASS", True), ("product", "PERSONAL", True), ("product", "TARJETA", True), ("product", None, False),
        ("channel", "WEB", True), ("channel", "APP", True), ("status", "APPROVED", True), ("status", "REJECTED", True), ("status", "PENDING", True)}),
    "approx_days_to_disbursement_quantiles": ([], {("PERSONAL", 1, 6, 6, 6), (None, 1, 41, 41, 41)}),
    "approx_distinct_applicants_by_month": ([], {(month(3), 2, 1.0), (month(5), 2, 1.0)}),
    "approx_requested_amount_percentiles": ([], {("PERSONAL", "WEB", 1, *[500.0] * 3), ("PERSONAL", "APP", 1, *[1000.0] * 3), (None, "APP", 1, *[800.0] * 3)}),
    "interest_rate_stats_by_product": (["product", "term_months", "loans", "mean_rate", "amount_weighted_rate"], {("PERSONAL", 3, 1, 0.6, 0.6), (None, 6, 1, 0.5, 0.5)}),
    "date_format_profile": (["column_name", "format", "count"], {
        ("created_at", "iso", 2), ("birth_date", "iso", 2), ("applied_at", "iso", 4), ("disbursed_at", "iso", 2), ("disbursed_at", "day_first", 1),
        ("due_date", "iso", 6), ("paid_at", "iso", 3), ("paid_at", "null", 3)}),
    # Nothing fell due in the six months before, so there is no behaviour to go by.
    "collections_forecast": ([], {(None, month(3, 2026), 1, 166.66, None, None)}),
    # The feed says nothing before the snapshot.
    "snapshot_vs_feed_status_diff": ([], {("a1", "APPROVED", None), ("a2", "REJECTED", None), ("a3", "APPROVED", None), ("a4", "PENDING", None)}),
    # p3 has been paid since, and p5 fell due.
    "refreshed_delinquency_after_upserts": (["segment_type", "segment_value", "delinquent_count", "due_count"], {
        ("total", "ALL", 1, 5), ("product", "PERSONAL", 0, 3), ("product", None, 1, 2), ("channel", "APP", 1, 5),
        ("applied_month", "2025-03-01", 0, 3), ("applied_month", "2025-05-01", 1, 2)}),
    "requalify_quarantined_rows": ([], {("disbursements", "l3"), ("installments", "p6")}),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, book, name):
    columns, expected = EXPECTED[name]
    assert rows(getattr(jobs, name)(spark, book), *columns) == expected


def test_released_rows_move_between_the_stored_tables(spark, book):
    jobs.requalify_quarantined_rows(spark, book)
    root = jobs.job_dir(spark, book, "feeds/requalify")
    stored = lambda name, key: {row[key] for row in spark.read.parquet(f"{root}/{name}").collect()}
    assert stored("disbursements", "disbursement_id") == {"l1", "l2", "l3"}
    assert stored("installments", "installment_id") == {"p1", "p2", "p3", "p4", "p5", "p6"}
    assert not stored("quarantine_orphan_disbursements", "disbursement_id") | stored("quarantine_orphan_installments", "installment_id")


def test_cutoffs_side_by_side(spark, book):
    got = jobs.delinquency_rate_at_cutoff(spark, book, ["2025-05-31", "2026-01-15", "2026-01-15", "2020-01-01"])
    assert rows(got.where("segment_type = 'total'"), "cutoff", "delinquent_count", "due_count") == {
        (dt.date(2020, 1, 1), None, 0), (dt.date(2025, 5, 31), 1, 2), (dt.date(2026, 1, 15), 1, 4)}


def test_csv_extracts_give_the_same_metrics(spark, book, tmp_path):
    for name in RAW_COLUMNS:
        spark.read.parquet(f"{book}/{name}.parquet").write.option("header", True).csv(f"{tmp_path}/{name}.csv")
    assert rows(jobs.lending_batch_run(spark, str(tmp_path), fmt="csv")) == rows(jobs.lending_batch_run(spark, book))


def test_views_outlast_a_rebuild_and_an_empty_table_is_stored(spark, book, tmp_path):
    jobs.build_gold(spark, book).collect()
    jobs.build_silver(spark, book).collect()
    assert spark.table("fact_installment").count() == 5
    for name, values in BOOK.items():
        write(tmp_path, name, RAW_COLUMNS[name], [] if name == "installments" else values, text=True)
    assert ("installments", 0) in rows(jobs.build_silver(spark, str(tmp_path)))
    assert jobs.lending_batch_run(spark, str(tmp_path)).where("metric = 'delinquency_rate'").count() == 1


def test_streams_read_folders_and_split_loads_alike(spark, book, tmp_path):
    feed = spark.read.parquet(f"{book}/application_updates.parquet")
    expected = EXPECTED["stream_daily_decisions_watermarked"][1]
    folder = f"{tmp_path}/feed.parquet"
    for part in ("change_id <= 3", "change_id > 3"):  # load 20260304 comes in two parts
        feed.where(part).coalesce(1).write.mode("append").parquet(folder)
        got = streaming.daily_decisions_stream(spark, folder, feed.schema, f"{tmp_path}/state")
    assert rows(got) == expected


def test_loan_history_has_a_line_per_month_end(spark, book):
    got = jobs.loan_book_snapshot_history(spark, book)
    assert got.count() == 12 + 9
    at = lambda end: rows(got.where(f"month_end = '{end}'").drop("month_end"))
    assert at("2025-05-31") == {("l1", 3, 2, 1, 1, 345.0, 690.0, dt.date(2025, 4, 8))}
    assert at("2025-07-31") == {("l1", 3, 3, 2, 1, 345.0, 345.0, dt.date(2025, 6, 20)), ("l2", 2, 1, 1, 0, None, 166.66, dt.date(2025, 7, 21))}
    assert (dt.date(2025, 12, 31),) in rows(got, "month_end")


def test_a_replaced_extract_starts_the_merge_anew(spark, book, tmp_path):
    for name in [*RAW_COLUMNS, "application_updates"]:
        shutil.copy(f"{book}/{name}.parquet", tmp_path)
    assert jobs.upsert_application_status(spark, str(tmp_path)).count() == 5
    write(tmp_path, "loan_applications", RAW_COLUMNS["loan_applications"], BOOK["loan_applications"][:1], text=True)
    assert rows(jobs.upsert_application_status(spark, str(tmp_path)), "application_id", "status") == {("a1", "REJECTED"), ("a4", "APPROVED"), ("a9", "REJECTED")}


def test_odd_texts_survive_csv_files(spark, book, tmp_path):
    # Texts made up to hold whatever CSV treats as special.
    odd = [' a ', 'x,y', 'say "so"', 'back\\slash\\', '\\"', 'two\nlines', 'é\t', '"', None]
    for name, values in BOOK.items():
        if name == "loan_applications":
            values = [(f"a{i}", "c1", "2025-03-04", text, "APP", "1", "3", None, "APPROVED") for i, text in enumerate(odd)]
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([RAW_COLUMNS[name], *values])
    got = jobs.csv_metric_comparison(spark, str(tmp_path), multiline=True)
    assert got.where("not matches").count() == 0
    assert rows(got.where("metric = 'approval_rate' and segment_type = 'product'"), "segment_value") == {(text,) for text in odd}


def test_audit_sample_is_repeatable_and_covers_products(spark, data_root):
    source = f"{data_root}/sf0.1"
    drawn = rows(jobs.stratified_audit_sample(spark, source), "disbursement_id", "product")
    loans = {row[0] for row in rows(jobs.clean_disbursements(spark, source), "disbursement_id")}
    assert drawn == rows(jobs.stratified_audit_sample(spark, source), "disbursement_id", "product")
    assert 0.005 < len(drawn) / len(loans) < 0.015 and {loan for loan, _ in drawn} <= loans
    assert {product for _, product in drawn} >= {"PERSONAL", "CONSUMO", "TARJETA"}
