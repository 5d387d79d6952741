"""What was known at a given moment: status periods, applicant records and maturing approval rates.

Each query turns facts into dated changes of a running sum.  So a customer or
application with very many rows is summed per day before its days are put in
order, and no row is paired with the other rows of its group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import month_start, rate
from lendlake.plans.gold import is_approved


def application_status_history(feed: DataFrame) -> DataFrame:
    """Validity periods of each application's status; ``valid_to`` is outside the period.

    Of changes at one moment only the one with the largest id counts, and
    neighbouring changes to the same status are one period.
    """
    moments = feed.groupBy("application_id", "updated_at").agg(F.max(F.struct("change_id", "status")).alias("c"))
    in_order = Window.partitionBy("application_id").orderBy("updated_at")
    changes = moments.select("application_id", "updated_at", "c.status", F.lag("c").over(in_order).alias("before"))
    starts = changes.where(F.col("before").isNull() | ~F.col("status").eqNullSafe(F.col("before.status")))
    end = F.lead("updated_at").over(in_order)
    return starts.select(
        "application_id", "status", F.col("updated_at").alias("valid_from"), end.alias("valid_to"), end.isNull().alias("is_current"))


def approval_rate_maturation(applications: DataFrame, feed: DataFrame,
                             last_month: dt.date | str = dt.date(2026, 3, 31)) -> DataFrame:
    """Approved and undecided applications of each application month at every month end up to ``last_month``'s.

    Only the change feed tells the status; an application without a change yet is undecided.
    """
    last = F.trunc(F.lit(last_month).cast("date"), "month")
    cohorts = (
        applications.select("application_id", month_start("applied_at").alias("applied_month"))
        .where(F.col("applied_month") <= last).distinct()
    )
    month = F.trunc(F.to_date("updated_at"), "month")
    at_month_end = feed.groupBy("application_id", month.alias("month")).agg(
        F.max(F.struct("updated_at", "change_id", "status")).alias("c"))
    approved = is_approved(F.col("c.status")).cast("int")
    undecided = F.coalesce(~F.col("c.status").isin("APPROVED", "REJECTED"), F.lit(True)).cast("int")
    in_order = Window.partitionBy("application_id").orderBy("month")
    moves = at_month_end.select(
        "application_id", "month",
        (approved - F.lag(approved, 1, 0).over(in_order)).alias("approved"),
        (undecided - F.lag(undecided, 1, 1).over(in_order)).alias("undecided"),
    )
    # Changes from before the application month are in force at its first month end.
    moved = (
        cohorts.join(moves, "application_id")
        .groupBy("applied_month", F.greatest("month", "applied_month").alias("month"))
        .agg(F.sum("approved").alias("approved"), F.sum("undecided").alias("undecided"))
    )
    totals = cohorts.groupBy("applied_month").agg(F.count("*").alias("total_count"))
    grid = totals.withColumn("month", F.explode(F.sequence("applied_month", last, F.expr("interval 1 month"))))
    so_far = Window.partitionBy("applied_month").orderBy("month")
    running = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    return (
        grid.join(moved, ["applied_month", "month"], "left")
        .select(
            "applied_month",
            F.last_day("month").alias("month_end"),
            "total_count",
            running("approved").alias("approved_count"),
            (F.col("total_count") + running("undecided")).alias("undecided_count"),
        )
        .withColumn("approval_rate", rate("approved_count", "total_count", 4))
    )


_COUNTS = ["applications", "rejections", "loans", "overdue"]


def _changes(df: DataFrame, day: str, name: str, by: Column, *keys: str) -> DataFrame:
    """Dated changes of one of the running counts; the others do not change."""
    return df.select("application_id", *keys, F.col(day).alias("day"), *[(by if c == name else F.lit(0)).cast("long").alias(c) for c in _COUNTS])


def _record_changes(disbursements: DataFrame, installments: DataFrame, feed: DataFrame) -> DataFrame:
    """When rejections, loans and overdue installments of each application begin and end to count.

    A change of a day counts from the next day on.
    """
    daily = feed.groupBy("application_id", F.to_date("updated_at").alias("day")).agg(
        F.max(F.struct("updated_at", "change_id", "status")).alias("c"))
    rejected = F.coalesce(F.col("c.status") == "REJECTED", F.lit(False)).cast("int")
    in_order = Window.partitionBy("application_id").orderBy("day")
    decisions = daily.withColumn("moved", rejected - F.lag(rejected, 1, 0).over(in_order)).where("moved <> 0")
    loans = disbursements.where("disbursed_at is not null").select("disbursement_id", "application_id", "disbursed_at")
    # A loan has few distinct pairs of dates, however many installments it holds.
    per_dates = installments.where("due_date is not null").groupBy("disbursement_id", "due_date", "paid_at").agg(F.count("*").alias("n"))
    due = loans.join(per_dates, "disbursement_id").withColumn("start", F.greatest("disbursed_at", "due_date"))
    unpaid = due.where("paid_at is null or paid_at > start")
    begins, ends = F.struct(F.col("start").alias("day"), F.col("n").alias("by")), F.struct(F.col("paid_at").alias("day"), (-F.col("n")).alias("by"))
    overdue = unpaid.select("application_id", F.inline(F.array(begins, ends))).where("day is not null")
    return (
        _changes(decisions, "day", "rejections", F.col("moved"))
        .unionByName(_changes(loans, "disbursed_at", "loans", F.lit(1)))
        .unionByName(_changes(overdue, "day", "overdue", F.col("by")))
        .groupBy("application_id", "day").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )


def applicant_record_at_application(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                                    feed: DataFrame) -> DataFrame:
    """Each applicant's earlier applications, and what had become of them, on the day of an application.

    One row per distinct (application_id, customer_id, applied_at) without nulls.
    Nothing dated that day or later counts.  Running sums per customer give the
    counts; those of the application itself, which may have been filed on several
    days, are taken off.
    """
    key = ["customer_id", "application_id"]
    rows = applications.select(*key, "applied_at").dropna().distinct()
    first = rows.groupBy(*key).agg(F.min("applied_at").alias("first_day"))
    # What happened before an application was filed by this customer counts from its first day.
    happened = first.join(_record_changes(disbursements, installments, feed), "application_id").select(
        *key, F.greatest("day", "first_day").alias("day"), *_COUNTS, F.lit(False).alias("filed"))
    filed = _changes(rows, "applied_at", "applications", F.lit(0), "customer_id").withColumn("filed", F.lit(True))
    started = _changes(first, "first_day", "applications", F.lit(1), "customer_id").withColumn("filed", F.lit(False))
    # Dealt by application once, for the sums per day and for the running sums over them.
    days = happened.unionByName(filed).unionByName(started).repartition(*key).groupBy(*key, "day").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.max("filed").alias("filed"))

    def before(window) -> list:
        return [F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) for c in _COUNTS]

    own = days.select(*key, "day", "filed", *[c.alias(f"own_{n}") for n, c in zip(_COUNTS, before(Window.partitionBy(*key).orderBy("day")))])
    applicant = F.when(F.col("filed"), F.col("application_id"))
    per_day = days.groupBy("customer_id", "day").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.min(applicant).alias("least"), F.max(applicant).alias("most"))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # The last earlier day with applications, its application if it was the only one, and, for
    # that case, the last day before it with any other application.
    only = F.when(F.col("least") == F.col("most"), F.col("least"))
    filing = F.when(F.col("least").isNotNull(), F.struct(F.col("day").alias("day"), only.alias("only")))
    seen = per_day.withColumn("filing", filing).withColumn("last", F.last("filing", ignorenulls=True).over(earlier))
    other = F.col("filing.only").isNull() | F.col("last.only").isNull() | (F.col("filing.only") != F.col("last.only"))
    seen = seen.withColumn("turn", F.when(F.col("filing").isNotNull() & other, F.struct(F.col("last.day").alias("day"))))
    customer = seen.select(
        "customer_id", "day", "filing", "last", F.last("turn", ignorenulls=True).over(earlier)["day"].alias("other_day"),
        *[c.alias(n) for n, c in zip(_COUNTS, before(in_order))]).where("filing is not null").drop("filing")  # only these days are asked for
    last_day = F.when(F.col("last.only").eqNullSafe(F.col("application_id")), F.col("other_day")).otherwise(F.col("last.day"))
    count = lambda name: F.col(name) - F.col(f"own_{name}")
    return own.where("filed").join(customer, ["customer_id", "day"]).select(
        "application_id", "customer_id", F.col("day").alias("applied_at"),
        count("applications").alias("prior_applications"),
        F.datediff("day", last_day).alias("days_since_last"),
        count("rejections").alias("prior_rejections"),
        count("loans").alias("prior_loans"),
        count("overdue").alias("overdue_installments"),
    )
