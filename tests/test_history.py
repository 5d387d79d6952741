"""Point-in-time queries against a plain restatement over small random tables."""

import datetime as dt
import random

import pytest

from lendlake.plans import history

START = dt.date(2025, 1, 1)


def day(draw, last=150):
    return START + dt.timedelta(days=draw.randrange(last))


@pytest.fixture(scope="module")
def book():
    """Few ids and days, so that repeats, ties and ids filed on several days occur often."""
    draw = random.Random(12)
    ids = [f"a{i}" for i in range(25)]
    apps = [(draw.choice(ids), draw.choice(["c1", "c1", "c2", "c3", None]), draw.choice([day(draw), day(draw, 5), None])) for _ in range(90)]
    loans = [(f"l{i}", draw.choice([*ids, "a99"]), draw.choice([day(draw), day(draw), None])) for i in range(40)]
    installments = [(f"l{draw.randrange(45)}", draw.choice([day(draw), None]), draw.choice([day(draw), None])) for _ in range(300)]
    moment = lambda: dt.datetime.combine(day(draw), dt.time(draw.randrange(0, 24, 12)))
    changes = [(i, draw.choice(ids[:-2]), draw.choice(["PENDING", "APPROVED", "REJECTED"]), moment()) for i in range(160)]
    changes += draw.sample(changes, 20)
    draw.shuffle(changes)
    return apps, loans, installments, changes


@pytest.fixture(scope="module")
def tables(spark, book):
    kinds = ["application_id string, customer_id string, applied_at date", "disbursement_id string, application_id string, disbursed_at date",
             "disbursement_id string, due_date date, paid_at date", "change_id long, application_id string, status string, updated_at timestamp_ntz"]
    return [spark.createDataFrame(rows, kind) for rows, kind in zip(book, kinds)]


def status_before(changes, application, moment):
    known = [(at, i, status) for i, a, status, at in changes if a == application and at < moment]
    return max(known)[2] if known else None


def midnight(date):
    return dt.datetime.combine(date, dt.time())


def test_applicant_record(book, tables):
    apps, loans, installments, changes = book
    expected = set()
    for own, customer, date in {row for row in apps if None not in row}:
        earlier = {}
        for other, c, d in apps:
            if c == customer and other != own and d and d < date:
                earlier[other] = max(d, earlier.get(other, d))
        held = {loan for loan, a, d in loans if a in earlier and d and d < date}
        overdue = [1 for loan, due, paid in installments if loan in held and due and due < date and (paid is None or paid >= date)]
        rejected = [a for a in earlier if status_before(changes, a, midnight(date)) == "REJECTED"]
        since = (date - max(earlier.values())).days if earlier else None
        expected.add((own, customer, date, len(earlier), since, len(rejected), len(held), len(overdue)))
    apps, loans, installments, changes = tables
    got = history.applicant_record_at_application(apps, loans, installments, changes).collect()
    assert len(got) == len(expected) > 40 and set(map(tuple, got)) == expected


def test_status_history(book, tables):
    changes = book[3]
    got = history.application_status_history(tables[3]).collect()
    assert {r.application_id for r in got if r.is_current} == {a for _, a, _, _ in changes}
    for r in got:
        following = [x for x in got if x.application_id == r.application_id and x.valid_from == r.valid_to]
        assert r.is_current == (r.valid_to is None) and len(following) == (not r.is_current) and all(x.status != r.status for x in following)
    for _, application, _, at in changes:
        held = [r.status for r in got if r.application_id == application and r.valid_from <= at and (r.valid_to is None or at < r.valid_to)]
        assert held == [status_before(changes, application, at + dt.timedelta(seconds=1))]


def test_approval_rates_mature(book, tables):
    apps, _, _, changes = book
    expected = set()
    cohorts = {(a, d.replace(day=1)) for a, _, d in apps if d}
    for month in {m for _, m in cohorts}:
        members = [a for a, m in cohorts if m == month]
        for after in range(month.month + 1, 8):
            end = dt.date(2025, after, 1)
            status = [status_before(changes, a, midnight(end)) for a in members]
            approved, undecided = status.count("APPROVED"), status.count("PENDING") + status.count(None)
            expected.add((month, end - dt.timedelta(days=1), len(members), approved, undecided))
    got = history.approval_rate_maturation(tables[0], tables[3], "2025-06-30").collect()
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(expected)
    assert all(abs(r.approval_rate - r.approved_count / r.total_count) <= 0.00005 + 1e-9 for r in got)


def test_without_rows(tables):
    none = [table.limit(0) for table in tables]
    assert history.application_status_history(none[3]).count() == 0
    assert history.approval_rate_maturation(none[0], tables[3]).count() == 0
    alone = history.applicant_record_at_application(tables[0], *none[1:]).collect()
    assert alone and all(r.prior_loans == r.prior_rejections == r.overdue_installments == 0 for r in alone)
