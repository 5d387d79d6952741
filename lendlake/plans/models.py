"""Scoring models and the collections forecast.

Models are Spark ML pipelines (indexing, one-hot encoding, imputation flags,
logistic regression), trained on the labelled rows outside the holdout and
applied to every row, so training and scoring are distributed like any other
stage.  Ids ending in ``0`` form the holdout.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import as_date, delinquent_at, month_start
from lendlake.operators import dedup_by_key
from lendlake.plans.applications import age_in_years
from lendlake.plans.gold import DEFAULT_CUTOFF
from lendlake.sources import shared_dir


def _holdout(id_col: str) -> F.Column:
    return F.col(id_col).endswith("0")


def _with_numeric(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Null-safe numeric features: value (0 when null) plus a missing flag each."""
    out = []
    for c in cols:
        df = df.withColumn(f"__{c}_v", F.coalesce(F.col(c).cast("double"), F.lit(0.0))).withColumn(
            f"__{c}_m", F.col(c).isNull().cast("double"))
        out += [f"__{c}_v", f"__{c}_m"]
    return df, out


def fit_and_score(df: DataFrame, categorical: list[str], numeric: list[str], penalty: float = 0.01) -> DataFrame:
    """Train on the labelled rows outside the holdout and score every row by its id, the first column.

    The features are read for each step of the training, so store them first.  The
    classifier is stored and read back: a freshly trained one refers to its session,
    which can't be sent to tasks once the session has observed a query.
    """
    id_col = df.columns[0]
    df = df.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"__{c}_s")
                          for c in categorical])
    df, num_cols = _with_numeric(df, numeric)
    indexers = [StringIndexer(inputCol=f"__{c}_s", outputCol=f"__{c}_i", handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"__{c}_i" for c in categorical],
                            outputCols=[f"__{c}_o" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"__{c}_o" for c in categorical] + num_cols,
                                outputCol="__features")
    lr = LogisticRegression(featuresCol="__features", labelCol="label", standardization=True,
                            maxIter=100, regParam=penalty)
    train = df.where(F.col("label").isNotNull() & ~F.col("in_holdout"))
    *prepare, trained = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train).stages
    path = f"{shared_dir(df.sparkSession)}/lendlake/models/{uuid.uuid4().hex}"
    trained.save(path)
    scored = PipelineModel([*prepare, LogisticRegressionModel.load(path)]).transform(df)
    return scored.select(id_col, "in_holdout", vector_to_array("probability")[1].alias("score"))


APPROVAL_FEATURES = {"categorical": ["product", "channel"],
                     "numeric": ["requested_amount", "term_months", "credit_score", "applied_month_of_year"]}


def approval_features(applications: DataFrame) -> DataFrame:
    """Attributes and outcome of every application id; pending and contradictory ones have no label."""
    one = dedup_by_key(applications, "application_id")
    statuses = applications.groupBy("application_id").agg(
        F.count_distinct(F.coalesce(F.col("status"), F.lit("\u0000"))).alias("__n_status"))
    return one.join(statuses, "application_id").select(
        "application_id", "product", "channel", "requested_amount", "term_months", "credit_score",
        F.month("applied_at").alias("applied_month_of_year"),
        _holdout("application_id").alias("in_holdout"),
        F.when(F.col("__n_status") > 1, F.lit(None))
        .when(F.col("status") == "APPROVED", F.lit(1.0))
        .when(F.col("status") == "REJECTED", F.lit(0.0)).alias("label"),
    )


DELINQUENCY_FEATURES = {"categorical": ["product", "channel", "segment"],
                        "numeric": ["requested_amount", "disbursed_amount", "annual_interest_rate", "term_months", "credit_score", "age"]}


def delinquency_features(customers: DataFrame, applications: DataFrame, disbursements: DataFrame,
                         installments: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Attributes of every clean loan and whether it is delinquent at the cutoff (no label if nothing is due)."""
    t = as_date(cutoff)
    per_loan = (
        installments.where(F.col("due_date") <= t)
        .groupBy("disbursement_id")
        .agg(F.bool_or(delinquent_at("due_date", "paid_at", t)).alias("bad"))
    )
    app = dedup_by_key(applications, "application_id").select(
        "application_id", "customer_id", "product", "channel", "requested_amount", "credit_score", "applied_at")
    cust = customers.select("customer_id", "segment", "birth_date")
    return (
        disbursements.join(app, "application_id", "left")
        .join(cust, "customer_id", "left")
        .join(per_loan, "disbursement_id", "left")
        .select(
            "disbursement_id", "product", "channel", "segment", "requested_amount", "disbursed_amount",
            "annual_interest_rate", "term_months", "credit_score",
            age_in_years(F.col("birth_date"), F.col("applied_at")).alias("age"),
            _holdout("disbursement_id").alias("in_holdout"),
            F.col("bad").cast("double").alias("label"),
        )
    )


def collections_forecast(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                         as_of: dt.date | str = dt.date(2026, 2, 28), history_months: int = 6) -> DataFrame:
    """Next month's expected collections per product.

    Scheduled: money of installments falling due next month and unpaid at
    ``as_of``.  Behaviour: over the last ``history_months`` full months, the
    share of money due in a month that was collected by that month's end.
    Forecast = scheduled x that share (the product's own share, or the
    overall one when the product has no history).
    """
    a = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    month0 = dt.date(a.year, a.month, 1)
    next_month = dt.date(month0.year + (month0.month // 12), month0.month % 12 + 1, 1)
    hist_start = dt.date(month0.year, month0.month, 1)
    for _ in range(history_months):
        hist_start = dt.date(hist_start.year - (hist_start.month == 1), (hist_start.month - 2) % 12 + 1, 1)
    product = dedup_by_key(applications.select("application_id", "product"), "application_id")
    inst = (
        installments.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .join(product, "application_id", "left")
    )
    due_month = month_start("due_date")
    paid_in_month = F.col("paid_at") <= F.last_day("due_date")
    hist = inst.where((due_month >= F.lit(hist_start)) & (due_month < F.lit(month0)))
    behaviour = hist.groupBy("product").agg(
        F.sum("due_amount").alias("hist_due"), F.sum(F.when(paid_in_month, F.col("paid_amount"))).alias("hist_paid"))
    overall = hist.agg(F.try_divide(F.sum(F.when(paid_in_month, F.col("paid_amount"))), F.sum("due_amount"))
                       .alias("overall")).first()["overall"]
    upcoming = inst.where((due_month == F.lit(next_month))
                          & (F.col("paid_at").isNull() | (F.col("paid_at") > F.lit(a))))
    scheduled = upcoming.groupBy("product").agg(F.count(F.lit(1)).alias("scheduled_installments"),
                                                F.sum("due_amount").alias("scheduled_amount"))
    share = F.coalesce(F.try_divide(F.col("hist_paid"), F.col("hist_due")), F.lit(overall))
    return (
        scheduled.join(behaviour.withColumnRenamed("product", "__product"), F.col("product").eqNullSafe(F.col("__product")), "left")
        .select(
            "product", F.lit(next_month).alias("forecast_month"), "scheduled_installments", "scheduled_amount",
            F.round(share, 4).alias("collection_share"),
            F.round(F.col("scheduled_amount") * share, 2).alias("forecast_collected"),
        )
    )
