"""Account statements, returns, explained segments and extract comparison, on loans made up here."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from lendlake.plans.segments_explained import segment_gap_explained
from lendlake.plans.silver import Silver
from lendlake.sources import read_extracts

LOANS = [("l1", "a1", "2025-03-10", 900.0), ("l2", "a2", "2025-03-20", 800.0), ("l3", "a3", "2025-06-01", 100.0), ("l4", "a1", "2025-06-01", None), ("l5", "a1", "2026-02-01", 9.0)]
INSTALLMENTS = [
    ("l1", "2025-04-09", 345.0, "2025-04-08", 345.0), ("l1", "2025-05-09", 345.0, "2025-06-20", 345.0), ("l1", "2025-06-08", 345.0, None, None),
    ("l2", "2025-07-21", 166.67, "2025-07-21", 100.0), ("l2", "2026-03-01", 900.005, None, None), ("l2", None, 5.0, "2025-07-22", None),
    ("l2", "2025-08-01", None, "2025-08-01", 66.67), ("l3", "2025-05-01", 150.0, "2025-05-20", 150.0), ("l9", "2025-05-01", 1.0, None, None),
]


@pytest.fixture(scope="module")
def loans(spark):
    return spark.createDataFrame(LOANS, "disbursement_id string, application_id string, disbursed_at string, disbursed_amount double").selectExpr(
        "disbursement_id", "application_id", "to_date(disbursed_at) disbursed_at", "disbursed_amount")


@pytest.fixture(scope="module")
def installments(spark):
    return spark.createDataFrame(INSTALLMENTS, "disbursement_id string, due_date string, due_amount double, paid_at string, paid_amount double").selectExpr(
        "disbursement_id", "to_date(due_date) due_date", "due_amount", "to_date(paid_at) paid_at", "paid_amount")


def test_expected_values_are_those_of_the_peers(spark, data_root):
    s = Silver.from_raw(read_extracts(spark, f"{data_root}/sf0.001"))
    rows = segment_gap_explained(s.loan_applications, s.disbursements, s.installments).collect()
    sides = defaultdict(list)
    for r in rows:
        sides[r.metric, r.segment_type, r.overall].append((r.units, r.observed, r.expected))
    assert len(sides) == 9
    for (_, _, overall), found in sides.items():
        units, observed, expected = map(np.array, zip(*found))
        assert abs(observed @ units / units.sum() - overall) < 1e-9 and abs(expected @ units / units.sum() - overall) < 1e-9
    apps = [(a["product"], a.channel, a.applied_at and a.applied_at.replace(day=1), None if a.credit_score is None else min(a.credit_score // 50 * 50, 950), a.status == "APPROVED")
            for a in s.loan_applications.collect()]
    peers = defaultdict(list)
    for app in apps:
        peers[app[1:4]].append(app[4])
    for r in rows:
        if (r.metric, r.segment_type) == ("approval_rate", "product"):
            own = [np.mean(peers[app[1:4]]) for app in apps if app[0] == r.segment_value]
            assert r.units == len(own) and abs(np.mean(own) - r.expected) < 1e-9
