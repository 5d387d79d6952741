import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import models
from lendlake.plans.silver import Silver
from lendlake.sources import read_extracts


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.01")


def _auc(rows):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_approval_model_beats_credit_score_on_holdout(spark, src):
    s = Silver.from_raw(read_extracts(spark, src))
    scored = jobs.approval_propensity_model(spark, src)
    assert scored.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.count() == s.loan_applications.select("application_id").distinct().count()
    labels = s.loan_applications.groupBy("application_id").agg(
        F.count_distinct(F.coalesce("status", F.lit("?"))).alias("k"), F.first("status").alias("status"),
        F.first("credit_score").alias("credit_score"))
    hold = scored.where("in_holdout").join(labels.where("k = 1 and status in ('APPROVED', 'REJECTED')"),
                                           "application_id").collect()
    y = [1 if r.status == "APPROVED" else 0 for r in hold]
    model_auc = _auc([(r.score, t) for r, t in zip(hold, y)])
    base_auc = _auc([(r.credit_score if r.credit_score is not None else -1e9, t) for r, t in zip(hold, y)])
    assert model_auc >= base_auc - 0.01


def test_risk_model_scores_every_loan_and_keeps_up_with_the_credit_score(spark, src):
    s = Silver.from_raw(read_extracts(spark, src))
    scored = jobs.delinquency_risk_model(spark, src)
    assert scored.count() == s.disbursements.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    known = models.delinquency_features(s.customers, s.loan_applications, s.disbursements, s.installments).where("in_holdout and label is not null")
    held = scored.join(known.select("disbursement_id", "label", "credit_score"), "disbursement_id").collect()
    by_score = _auc([(-(r.credit_score or 0), r.label) for r in held])
    assert len(held) > 100 and _auc([(r.score, r.label) for r in held]) >= by_score - 0.01


def _observe_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}


def test_approval_scores_in_a_session_that_observed_a_query(spark):
    _observe_a_query(spark)
    rows = [(f"A{i}", "P", "APP", float(i), 12, 400 + 10 * i, 1, i % 10 == 0, float(i > 15)) for i in range(30)]
    df = spark.createDataFrame(rows, "application_id string, product string, channel string, requested_amount double, term_months int, "
                                     "credit_score int, applied_month_of_year int, in_holdout boolean, label double")
    scores = {r.application_id: r.score for r in models.fit_and_score(df, **models.APPROVAL_FEATURES).collect()}
    assert len(scores) == 30 and scores["A0"] < 0.5 < scores["A29"]


def test_delinquency_scores_in_a_session_that_observed_a_query(spark):
    _observe_a_query(spark)
    rows = [(f"D{i}", "P", "APP", "MASS", 900.0, 800.0, 0.5, 12, 900 - 10 * i, 40, i % 10 == 0, float(i > 15)) for i in range(30)]
    df = spark.createDataFrame(rows, "disbursement_id string, product string, channel string, segment string, requested_amount double, disbursed_amount double, "
                                     "annual_interest_rate double, term_months int, credit_score int, age int, in_holdout boolean, label double")
    scores = {r.disbursement_id: r.score for r in models.fit_and_score(df, **models.DELINQUENCY_FEATURES).collect()}
    assert len(scores) == 30 and scores["D0"] < 0.5 < scores["D29"]


def test_row_conservation_balanced_on_real_tables(spark, src):
    rows = jobs.check_row_conservation(spark, src).collect()
    assert len(rows) == 4 and all(r.balanced for r in rows)
    for r in rows:
        assert r.raw_rows == r.removed_rows + r.clean_rows + r.quarantined_rows
