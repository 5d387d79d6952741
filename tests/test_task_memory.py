"""Where rows are dealt and summed, so that no task holds more the larger the tables are."""

from helpers import typed_apps

from lendlake.operators import dedup_by_key, dedup_exact
from lendlake.plans import captures, history


def _plan(df, capsys):
    """The lines of the physical plan, the result first and the scans last."""
    df.explain()
    return capsys.readouterr().out.splitlines()


def _deepest(lines, *words):
    return max(i for i, line in enumerate(lines) if all(word in line for word in words))


def test_rows_are_dealt_by_key_before_they_are_sorted_or_compared(spark, capsys):
    apps = typed_apps(spark, [("A1", "P", "WEB", "2025-01-01", "APPROVED"), ("A1", "P", "WEB", "2025-01-01", "APPROVED")])
    for deduped in (dedup_by_key(apps, "application_id"), dedup_exact(apps), dedup_exact(apps, "application_id")):
        lines = _plan(deduped, capsys)
        assert _deepest(lines, "Exchange") > _deepest(lines, "Aggregate")
        assert deduped.count() == 1


def test_extracts_are_compared_with_one_transfer(spark, capsys):
    earlier = typed_apps(spark, [("A1", "P", "WEB", "2025-01-01", "PENDING"), ("A2", "P", "WEB", "2025-01-01", "PENDING")])
    later = typed_apps(spark, [("A1", "P", "WEB", "2025-01-01", "APPROVED"), ("A2", "P", "WEB", "2025-01-01", "PENDING")])
    found = captures.changed_ids(earlier, later, "application_id")
    assert sum("Exchange" in line for line in _plan(found, capsys)) == 1
    assert [tuple(row) for row in found.collect()] == [("A1", "changed")]


def test_applicant_records_deal_the_changes_of_an_application_once(spark, capsys):
    apps = spark.sql("select * from values ('A1', 'C1', date'2025-01-01'), ('A2', 'C1', date'2025-03-01') as t(application_id, customer_id, applied_at)")
    loans = spark.sql("select 'D1' as disbursement_id, 'A1' as application_id, date'2025-01-05' as disbursed_at")
    installments = spark.sql("select 'D1' as disbursement_id, date'2025-02-01' as due_date, date'2025-03-02' as paid_at")
    feed = spark.sql("select 1L as change_id, 'A1' as application_id, 'APPROVED' as status, timestamp_ntz'2025-01-02 00:00:00' as updated_at")
    found = history.applicant_record_at_application(apps, loans, installments, feed)
    lines = _plan(found, capsys)
    # The sums per day and the running sums of an application need no deal of their own.
    deals = [line.split("hashpartitioning(")[1] for line in lines if "Exchange hashpartitioning(customer_id" in line]
    assert deals and not any("application_id" in deal and "day#" in deal for deal in deals)
    assert [tuple(row)[3:] for row in found.orderBy("applied_at").collect()] == [(0, None, 0, 0, 0), (1, 59, 0, 1, 1)]
