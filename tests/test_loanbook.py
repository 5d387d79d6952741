"""Loan-book queries against brute-force recomputations in pandas over the sf0.001 tables."""

import datetime as dt
import os

import pandas as pd
import pytest

from lendlake.plans import loanbook
from lendlake.plans.silver import Silver
from lendlake.sources import read_extracts

T = dt.date(2026, 1, 15)


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return Silver.from_raw(read_extracts(spark, os.path.join(data_root, "sf0.001")))


@pytest.fixture(scope="module")
def frames(silver):
    disb = silver.disbursements.toPandas()
    inst = silver.installments.toPandas()
    apps = silver.loan_applications.toPandas()
    return disb, inst, apps


def _open(paid, t):
    return paid.isna() | (paid > t)


def test_schedule_matches_loop(silver, frames):
    disb, _, _ = frames
    expected = set()
    for r in disb.itertuples():
        if pd.isna(r.term_months) or r.term_months < 1 or r.disbursed_at is None or pd.isna(r.disbursed_at):
            continue
        for n in range(1, int(r.term_months) + 1):
            expected.add((r.disbursement_id, n, r.disbursed_at + dt.timedelta(days=30 * n)))
    got = {(r.disbursement_id, r.installment_number, r.due_date)
           for r in loanbook.installment_schedule(silver.disbursements).collect()}
    assert got == expected


def test_vintage_curve_matches_loop(silver, frames):
    disb, inst, _ = frames
    got = {(r.cohort_month, r.months_on_book): (r.loans, r.delinquent_loans)
           for r in loanbook.vintage_delinquency_curve(silver.disbursements, silver.installments).collect()}
    loans = disb[disb.disbursed_at.notna()]
    expected = {}
    last = dt.date(2026, 1, 31)
    for cohort, group in loans.groupby(loans.disbursed_at.map(lambda d: d.replace(day=1))):
        k = 1
        while True:
            y, m = cohort.year + (cohort.month - 1 + k) // 12, (cohort.month - 1 + k) % 12 + 1
            tk = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
            if tk > last:
                break
            ids = set(group.disbursement_id)
            i = inst[inst.disbursement_id.isin(ids) & inst.due_date.notna()]
            i = i[(i.due_date <= tk) & _open(i.paid_at, tk)]
            expected[(cohort, k)] = (len(ids), i.disbursement_id.nunique())
            k += 1
    assert got == expected


def test_aging_and_snapshot_match_loop(silver, frames):
    disb, inst, _ = frames
    aging = {r.bucket: (r.loans, r.overdue_amount) for r in
             loanbook.days_past_due_aging(silver.disbursements, silver.installments).collect()}
    buckets = {b: [0, 0.0] for b in loanbook.BUCKETS}
    for loan, i in inst.groupby("disbursement_id"):
        if not (i.due_date.notna() & (i.due_date <= T)).any():
            continue
        late = i[i.due_date.notna() & (i.due_date <= T) & _open(i.paid_at, T)]
        days = (T - late.due_date.min()).days if len(late) else 0
        b = ("current" if days <= 0 else "1_30" if days <= 30 else "31_60" if days <= 60
             else "61_90" if days <= 90 else "90_plus")
        buckets[b][0] += 1
        buckets[b][1] += late.due_amount.sum()
    assert set(aging) == set(buckets)
    for b, (n, amt) in buckets.items():
        assert aging[b][0] == n
        assert aging[b][1] == pytest.approx(amt, rel=1e-9, abs=1e-6)
    snap = {r.disbursement_id: r for r in loanbook.loan_book_snapshot(silver.disbursements, silver.installments).collect()}
    assert set(snap) == set(disb.disbursement_id)
    for loan, i in inst.groupby("disbursement_id"):
        r = snap[loan]
        assert r.installments_total == len(i)
        assert r.installments_overdue == int((i.due_date.notna() & (i.due_date <= T) & _open(i.paid_at, T)).sum())
        assert r.installments_paid == int((i.paid_at.notna() & (i.paid_at <= T)).sum())


def test_portfolio_outstanding_matches_loop(silver, frames):
    disb, inst, _ = frames
    got = {r.month_end: (r.open_installments, r.open_amount) for r in
           loanbook.portfolio_outstanding_by_month_end(silver.disbursements, silver.installments).collect()}
    merged = inst.merge(disb[["disbursement_id", "disbursed_at"]], on="disbursement_id")
    for e in [dt.date(2025, 3, 31), dt.date(2025, 12, 31)]:
        m = merged[merged.disbursed_at.notna() & (merged.disbursed_at <= e) & _open(merged.paid_at, e)]
        assert got[e][0] == len(m)
        assert got[e][1] == pytest.approx(m.due_amount.sum(), rel=1e-9)


def test_schedule_reconciliation_flags_missing_and_repeats(spark):
    from pyspark.sql import functions as F

    disb = spark.createDataFrame(
        [("D1", "2025-01-01", 1200.0, 0.6, 3), ("D2", "2025-01-01", 1200.0, 0.6, 2)],
        "disbursement_id string, disbursed_at string, disbursed_amount double, annual_interest_rate double, term_months int",
    ).withColumn("disbursed_at", F.to_date("disbursed_at"))
    inst = spark.createDataFrame([
        ("I1", "D1", "1", "2025-01-31", 460.0), ("I2", "D1", "2", "2025-03-02", 460.0),
        ("I3", "D1", "2", "2025-03-02", 460.0), ("I4", "D1", "x", "2025-04-01", 460.0),
        ("I5", "D2", "1", "2025-01-31", 660.0), ("I6", "D2", "2", "2025-03-03", 660.0),
    ], "installment_id string, disbursement_id string, installment_number string, due_date string, due_amount double"
    ).withColumn("due_date", F.to_date("due_date"))
    got = {r.disbursement_id: r for r in loanbook.schedule_reconciliation(disb, inst).collect()}
    d1 = got["D1"]
    assert (d1.expected_count, d1.actual_count, d1.missing, d1.unexpected) == (3, 4, 1, 2)
    assert (d1.date_mismatches, d1.amount_mismatches, d1.reconciled) == (0, 0, False)
    d2 = got["D2"]
    assert (d2.missing, d2.unexpected, d2.date_mismatches, d2.amount_mismatches) == (0, 0, 1, 0)
