"""The three segmented lending metrics and the star schema behind them.

Each metric is reported in long format: a ``total`` row labelled ``ALL`` and
one row per product, channel and application month (the month's first day as
``yyyy-MM-dd`` text).  Product and channel are raw text, so case and spaces
make separate segments, and a null category is its own segment.  All three use
the *application's* attributes.

Rates are rounded half up: 4 places for rates, 2 for mean days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import as_date, delinquent_at, month_label, rate
from lendlake.operators import segmented_sums

APPROVED = "APPROVED"
DEFAULT_CUTOFF = dt.date(2026, 1, 15)

METRIC_SORT = ["segment_type", "segment_value"]


def is_approved(status: Column | str = "status") -> Column:
    """Status exactly ``APPROVED`` (case and spaces matter); never null."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c == F.lit(APPROVED), F.lit(False))


def segment_dimensions(frame: DataFrame | None = None) -> dict[str, Column]:
    """The three breakdowns, by the application's product, channel and month."""
    return {
        "product": F.col("product"),
        "channel": F.col("channel"),
        "applied_month": month_label("applied_at"),
    }


def approved_applications(applications: DataFrame) -> DataFrame:
    """Applications whose status is exactly ``APPROVED``."""
    return applications.where(F.col("status") == F.lit(APPROVED))


def approval_rate(applications: DataFrame) -> DataFrame:
    """Approved over all clean applications (pending and unknown in the denominator)."""
    sums = segmented_sums(
        applications.select("product", "channel", "applied_at", "status"),
        segment_dimensions(),
        {
            "approved_count": F.when(is_approved(), F.lit(1)).otherwise(F.lit(0)),
            "total_count": F.lit(1),
        },
        counts=["total_count"],
    )
    return with_approval_rate(sums)


def with_approval_rate(sums: DataFrame) -> DataFrame:
    """Segment sums of approved_count and total_count, with their rate."""
    return sums.select(
        "segment_type", "segment_value", "approved_count", "total_count",
        rate("approved_count", "total_count", 4).alias("approval_rate"),
    )


def disbursement_pairs(applications: DataFrame, disbursements: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Each clean disbursement paired with every clean approved application of its id.

    ``days`` is the signed calendar-day gap from application to disbursement; ``also``
    names further columns of the application to keep.
    """
    apps = approved_applications(applications).select(
        "application_id", "product", "channel", "applied_at", *also)
    return (
        disbursements.select("disbursement_id", "application_id", "disbursed_at")
        .join(apps, "application_id", "inner")
        .withColumn("days", F.datediff("disbursed_at", "applied_at"))
    )


def time_to_disbursement(applications: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Pair count and mean days to disbursement by segment (null dates count, not averaged)."""
    pairs = disbursement_pairs(applications, disbursements)
    sums = segmented_sums(
        pairs,
        segment_dimensions(),
        {
            "disbursed_count": F.lit(1),
            "__day_sum": F.col("days").cast("long"),
            "__day_n": F.when(F.col("days").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        },
        counts=["disbursed_count"],
    )
    return with_mean_days(sums)


def with_mean_days(sums: DataFrame) -> DataFrame:
    """Segment sums of disbursed_count, __day_sum and __day_n (rows that have days), with the mean."""
    return sums.select(
        "segment_type", "segment_value", "disbursed_count",
        rate("__day_sum", "__day_n", 2).alias("avg_days_to_disbursement"),
    )


def installment_status_per_loan(installments: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Due and delinquent installment counts per disbursement at ``cutoff``.

    Aggregating per loan before any join lets Spark collapse a loan with
    millions of installments to one row per input partition ahead of the
    shuffle, so the joins that follow move one row per loan.
    """
    t = as_date(cutoff)
    return (
        installments.where(F.col("due_date") <= t)
        .groupBy("disbursement_id")
        .agg(
            F.count(F.lit(1)).alias("due_n"),
            F.sum(F.when(delinquent_at("due_date", "paid_at", t), 1).otherwise(0)).alias("delinquent_n"),
        )
    )


def delinquent_loans_joined(applications: DataFrame, disbursements: DataFrame,
                            installments: DataFrame, cutoff: dt.date | str, also: Sequence[str] = ()) -> DataFrame:
    """Per-loan due/delinquent counts joined to the loan and to every row of its application."""
    per_loan = installment_status_per_loan(installments, cutoff)
    return (
        per_loan.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .join(applications.select("application_id", "product", "channel", "applied_at", *also),
              "application_id")
    )


def delinquency_rate(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                     cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Installments still unpaid at the cutoff over those due by it, by segment.

    A row counts per matching (installment, disbursement, application) triple;
    an installment with a null due date never counts.  Inner joins to the clean
    parents make the orphan check implicit.
    """
    joined = delinquent_loans_joined(applications, disbursements, installments, cutoff)
    sums = segmented_sums(
        joined,
        segment_dimensions(),
        {"delinquent_count": F.col("delinquent_n"), "due_count": F.col("due_n")},
        counts=["due_count"],
    )
    return with_delinquency_rate(sums)


def with_delinquency_rate(sums: DataFrame) -> DataFrame:
    """Segment sums of delinquent_count and due_count, with their rate."""
    return sums.select(
        "segment_type", "segment_value", "delinquent_count", "due_count",
        rate("delinquent_count", "due_count", 4).alias("delinquency_rate"),
    )


def delinquency_rate_at_cutoffs(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                                cutoffs: Iterable[dt.date | str]) -> DataFrame:
    """:func:`delinquency_rate` at each distinct cutoff, with the cutoff as a column.

    Installments are read once: each counts per loan for every cutoff by which it is due.
    """
    dates = sorted({c if isinstance(c, dt.date) else dt.date.fromisoformat(c) for c in cutoffs})
    counted = []
    for i, t in enumerate(dates):
        due = F.col("due_date") <= F.lit(t)
        counted += [F.count_if(due).alias(f"due{i}"), F.count_if(due & delinquent_at("due_date", "paid_at", t)).alias(f"delinquent{i}")]
    per_loan = installments.where(F.col("due_date") <= F.lit(dates[-1])).groupBy("disbursement_id").agg(*counted)
    cells = (
        per_loan.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .join(applications.select("application_id", "product", "channel", "applied_at"), "application_id")
    )
    names = [f"{kind}{i}" for i in range(len(dates)) for kind in ("delinquent", "due")]
    sums = segmented_sums(cells, segment_dimensions(), {n: F.col(n) for n in names}, counts=[n for n in names if n.startswith("due")])
    # A segment exists at a cutoff once something is due; the total always does.
    per_date = [F.struct(F.lit(t).alias("cutoff"), F.when(F.col(f"due{i}") > 0, F.col(f"delinquent{i}")).alias("delinquent_count"), F.col(f"due{i}").alias("due_count"))
                for i, t in enumerate(dates)]
    long = sums.select("segment_type", "segment_value", F.explode(F.array(*per_date)).alias("c")).select("segment_type", "segment_value", "c.*")
    present = long.where((F.col("due_count") > 0) | (F.col("segment_type") == "total"))
    return present.select("cutoff", "segment_type", "segment_value", "delinquent_count", "due_count",
                          rate("delinquent_count", "due_count", 4).alias("delinquency_rate"))


STACKED_COLUMNS = ["metric", "segment_type", "segment_value", "hit_count", "row_count", "value"]


def stack_metrics(approval: DataFrame, time_to_disb: DataFrame, delinquency: DataFrame) -> DataFrame:
    """The three metrics in one long table: hit_count, row_count and value per segment."""
    a = approval.select(
        F.lit("approval_rate").alias("metric"), "segment_type", "segment_value",
        F.col("approved_count").alias("hit_count"), F.col("total_count").alias("row_count"),
        F.col("approval_rate").alias("value"))
    t = time_to_disb.select(
        F.lit("time_to_disbursement").alias("metric"), "segment_type", "segment_value",
        F.lit(None).cast("long").alias("hit_count"), F.col("disbursed_count").alias("row_count"),
        F.col("avg_days_to_disbursement").alias("value"))
    d = delinquency.select(
        F.lit("delinquency_rate").alias("metric"), "segment_type", "segment_value",
        F.col("delinquent_count").alias("hit_count"), F.col("due_count").alias("row_count"),
        F.col("delinquency_rate").alias("value"))
    return a.unionByName(t).unionByName(d)


def register_star_schema(spark: SparkSession, customers: DataFrame, applications: DataFrame,
                         disbursements: DataFrame, installments: DataFrame) -> list[str]:
    """Publish one dimension, three facts and the approved applications as temp views."""
    frames = {
        "dim_customer": customers,
        "fact_loan_application": applications,
        "fact_loan_application_approved": approved_applications(applications),
        "fact_disbursement": disbursements,
        "fact_installment": installments,
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def gold_from_views(spark: SparkSession, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """The stacked metrics computed from the published views."""
    apps = spark.table("fact_loan_application")
    disb = spark.table("fact_disbursement")
    inst = spark.table("fact_installment")
    return stack_metrics(
        approval_rate(apps),
        time_to_disbursement(apps, disb),
        delinquency_rate(apps, disb, inst, cutoff),
    )
