"""Loan-book analytics over the clean disbursements and installments.

Most measures are per loan first: installments are aggregated by
``disbursement_id`` before any join, so Spark's partial aggregation shrinks a
loan with a huge number of installment rows to one row per input partition
ahead of the shuffle, and the joins that follow move one row per loan.  Where
one pass can answer several cutoffs at once (month-end trends), the cutoffs
become conditional aggregates of that single pass instead of repeated scans.

Cutoff rules shared by every query:

* due at T: ``due_date <= T`` (a null due date is never due);
* open at T: ``paid_at`` null or after T;
* delinquent at T: due at T and open at T.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import as_date, delinquent_at, month_start, open_at, rate
from lendlake.operators import histogram, sums_with_total
from lendlake.plans.gold import DEFAULT_CUTOFF

BUCKETS = ["current", "1_30", "31_60", "61_90", "90_plus"]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


# --- schedules -----------------------------------------------------------------

def installment_schedule(disbursements: DataFrame) -> DataFrame:
    """Flat-interest repayment schedule of each loan; see :func:`_schedule`."""
    return _schedule(disbursements).drop("principal")


def _schedule(disbursements: DataFrame) -> DataFrame:
    """Flat-interest repayment schedule of each loan, with the principal in each payment.

    For n in 1..term: due ``disbursed_at + 30*n`` days and amount
    ``principal * (1 + rate * term / 12) / term`` rounded half up to cents (the
    last payment is not adjusted).  No rows for a null date or a term below 1.
    """
    d = disbursements.where((F.col("term_months") >= 1) & F.col("disbursed_at").isNotNull())
    amount = F.round(
        F.col("disbursed_amount") * (F.lit(1.0) + F.col("annual_interest_rate") * F.col("term_months") / F.lit(12.0))
        / F.col("term_months"),
        2,
    )
    return (
        d.select("disbursement_id", "disbursed_at", amount.alias("due_amount"),
                 (F.col("disbursed_amount") / F.col("term_months")).alias("principal"),
                 F.explode(F.sequence(F.lit(1), F.col("term_months"))).alias("installment_number"))
        .select(
            "disbursement_id",
            "installment_number",
            F.date_add("disbursed_at", F.col("installment_number") * 30).alias("due_date"),
            "due_amount",
            "principal",
        )
    )


def schedule_reconciliation(disbursements: DataFrame, installments: DataFrame) -> DataFrame:
    """Per clean loan: expected vs extracted installments and the mismatches.

    Extracted numbers are read as integers (non-integers null).  Each expected
    number is matched with the first extracted row of that number (smallest
    installment id); further rows of one number and rows with unexpected
    numbers are ``unexpected``.  Amounts match within 0.01.
    """
    expected = installment_schedule(disbursements).select(
        "disbursement_id", F.col("installment_number").alias("n"),
        F.col("due_date").alias("exp_due"), F.col("due_amount").alias("exp_amount"),
        F.lit(1).alias("__exp"))
    actual = (
        installments.select(
            "disbursement_id", F.col("installment_number").try_cast("int").alias("n"),
            F.struct("installment_id", "due_date", "due_amount").alias("row"))
        .groupBy("disbursement_id", "n")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    )
    both = expected.join(actual, ["disbursement_id", "n"], "full_outer")
    matched = F.col("__exp").isNotNull() & F.col("rows").isNotNull()
    date_bad = matched & ~F.col("first.due_date").eqNullSafe(F.col("exp_due"))
    diff = F.round(F.abs(F.col("first.due_amount") - F.col("exp_amount")), 2)  # in whole cents
    amount_bad = matched & F.coalesce(
        diff > F.lit(0.01),
        ~(F.col("first.due_amount").isNull() & F.col("exp_amount").isNull()),
    )
    per_loan = both.groupBy("disbursement_id").agg(
        F.count("__exp").alias("expected_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("actual_count"),
        F.count_if(F.col("__exp").isNotNull() & F.col("rows").isNull()).alias("missing"),
        F.sum(
            F.when(F.col("__exp").isNull(), F.col("rows"))
            .when(matched, F.col("rows") - 1)
            .otherwise(0)
        ).cast("long").alias("unexpected"),
        F.count_if(date_bad).alias("date_mismatches"),
        F.count_if(amount_bad).alias("amount_mismatches"),
    )
    counts = ["expected_count", "actual_count", "missing", "unexpected", "date_mismatches",
              "amount_mismatches"]
    out = disbursements.select("disbursement_id").join(per_loan, "disbursement_id", "left")
    out = out.select("disbursement_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return out.withColumn(
        "reconciled",
        (F.col("missing") + F.col("unexpected") + F.col("date_mismatches") + F.col("amount_mismatches")) == 0,
    )


def expected_interest_income(disbursements: DataFrame) -> DataFrame:
    """Scheduled installments, amount and interest per month of due date."""
    interest = F.col("due_amount") - F.col("principal")
    return (
        _schedule(disbursements).groupBy(month_start("due_date").alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("scheduled_installments"),
            F.sum("due_amount").alias("scheduled_amount"),
            F.sum(interest).alias("scheduled_interest"),
        )
    )


# --- per-loan status -------------------------------------------------------------

def _status_at(t: Column) -> dict[str, Column]:
    """Aggregates over a loan's installments that tell its status at ``t``."""
    paid = F.col("paid_at") <= t
    overdue = delinquent_at("due_date", "paid_at", t)
    return {
        "installments_total": F.count(F.lit(1)),
        "installments_due": F.count_if(F.col("due_date") <= t),
        "installments_paid": F.count_if(paid),
        "installments_overdue": F.count_if(overdue),
        "overdue_amount": F.sum(F.when(overdue, F.col("due_amount"))),
        "outstanding_amount": F.sum(F.when(open_at("paid_at", t), F.col("due_amount"))),
        "last_paid_at": F.max(F.when(paid, F.col("paid_at"))),
    }


def _status_columns(suffix: str = "") -> list[Column]:
    """The status of a loan after a left join: counts of a loan without installments are 0."""
    return [
        (F.coalesce(F.col(name + suffix), F.lit(0)) if name.startswith("installments") else F.col(name + suffix)).alias(name)
        for name in _status_at(as_date(DEFAULT_CUTOFF))
    ]


def loan_book_snapshot(disbursements: DataFrame, installments: DataFrame,
                       cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """One status line per clean loan at the cutoff."""
    per_loan = installments.groupBy("disbursement_id").agg(*[m.alias(n) for n, m in _status_at(as_date(cutoff)).items()])
    return disbursements.select("disbursement_id").join(per_loan, "disbursement_id", "left").select("disbursement_id", *_status_columns())


def loan_book_snapshot_history(disbursements: DataFrame, installments: DataFrame,
                               first: dt.date | str = dt.date(2025, 1, 31),
                               last: dt.date | str = dt.date(2026, 2, 28)) -> DataFrame:
    """The status line of each loan at every month end since its payout, from one pass over the installments."""
    ends = month_ends(as_cut(first), as_cut(last))
    per_loan = installments.groupBy("disbursement_id").agg(
        *[m.alias(f"{n}_{i}") for i, end in enumerate(ends) for n, m in _status_at(as_date(end)).items()])
    loans = disbursements.where(F.col("disbursed_at") <= as_date(ends[-1])).select("disbursement_id", "disbursed_at")
    lines = [
        F.when(F.col("disbursed_at") <= as_date(end), F.struct(F.lit(end).alias("month_end"), "disbursement_id", *_status_columns(f"_{i}")))
        for i, end in enumerate(ends)
    ]
    joined = loans.join(per_loan, "disbursement_id", "left")
    return joined.select(F.explode(F.array_compact(F.array(*lines))).alias("line")).select("line.*")


def _bucket(days: Column) -> Column:
    return (
        F.when(days <= 0, "current")
        .when(days <= 30, "1_30")
        .when(days <= 60, "31_60")
        .when(days <= 90, "61_90")
        .otherwise("90_plus")
    )


def loan_days_past_due(installments: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Per loan and cutoff index i: ``due_i`` (installments due) and ``dpd_i`` days past due.

    Days past due is the cutoff minus the earliest due date among installments
    delinquent at it, or 0.  One aggregation answers every cutoff.
    """
    aggs = []
    for i, c in enumerate(cutoffs):
        t = as_date(c)
        aggs.append(F.count_if(F.col("due_date") <= t).alias(f"due_{i}"))
        aggs.append(F.min(F.when(delinquent_at("due_date", "paid_at", t), F.col("due_date"))).alias(f"old_{i}"))
        aggs.append(F.sum(F.when(delinquent_at("due_date", "paid_at", t), F.col("due_amount"))).alias(f"amt_{i}"))
    per_loan = installments.groupBy("disbursement_id").agg(*aggs)
    cols = ["disbursement_id"]
    for i, c in enumerate(cutoffs):
        cols.append(F.col(f"due_{i}"))
        cols.append(F.coalesce(F.datediff(as_date(c), F.col(f"old_{i}")), F.lit(0)).alias(f"dpd_{i}"))
        cols.append(F.col(f"amt_{i}"))
    return per_loan.select(*cols)


def _bucket_frame(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(b, i) for i, b in enumerate(BUCKETS)], "bucket string, bucket_order int")


def days_past_due_aging(disbursements: DataFrame, installments: DataFrame,
                        cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Loans and overdue money per days-past-due bucket; all five buckets present."""
    dpd = loan_days_past_due(installments, [as_cut(cutoff)])
    loans = dpd.where(F.col("due_0") > 0).join(disbursements.select("disbursement_id"), "disbursement_id")
    per_bucket = loans.groupBy(_bucket(F.col("dpd_0")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amt_0").alias("overdue_amount"))
    return (
        _bucket_frame(loans).join(per_bucket, "bucket", "left")
        .select("bucket", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
                F.coalesce("overdue_amount", F.lit(0.0)).alias("overdue_amount"))
    )


def as_cut(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def roll_rate_matrix(disbursements: DataFrame, installments: DataFrame,
                     t1: dt.date | str = dt.date(2025, 12, 31),
                     t2: dt.date | str = dt.date(2026, 1, 31)) -> DataFrame:
    """Loans moving between days-past-due buckets from ``t1`` to ``t2``."""
    dpd = loan_days_past_due(installments, [as_cut(t1), as_cut(t2)])
    loans = dpd.where(F.col("due_0") > 0).join(disbursements.select("disbursement_id"), "disbursement_id")
    pairs = loans.groupBy(
        _bucket(F.col("dpd_0")).alias("from_bucket"), _bucket(F.col("dpd_1")).alias("to_bucket")
    ).agg(F.count(F.lit(1)).alias("loans"))
    totals = pairs.groupBy("from_bucket").agg(F.sum("loans").alias("__from_total"))
    return pairs.join(totals, "from_bucket").select(
        "from_bucket", "to_bucket", "loans", rate("loans", "__from_total", 4).alias("share"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def vintage_delinquency_curve(disbursements: DataFrame, installments: DataFrame,
                              last_month_end: dt.date | str = dt.date(2026, 1, 31)) -> DataFrame:
    """Share of each disbursement-month cohort delinquent after k months on book.

    ``T_k`` is the last day of the k-th month after the cohort month, for every k
    with ``T_k`` on or before ``last_month_end``.  An installment is delinquent
    at ``T_k`` exactly for k in ``[m(due) - c, m(paid) - c - 1]`` (month indexes,
    ``c`` the cohort), so each installment contributes a short range of k
    instead of being tested against every cutoff.
    """
    end = as_cut(last_month_end)
    end_index = end.year * 12 + end.month - 1
    loans = disbursements.where(F.col("disbursed_at").isNotNull()).select(
        "disbursement_id", _month_index(F.col("disbursed_at")).alias("c"))
    # A loan has few distinct pairs of months, however many installments it holds.
    months = installments.where(F.col("due_date").isNotNull()).select(
        "disbursement_id", _month_index(F.col("due_date")).alias("due"), _month_index(F.col("paid_at")).alias("paid")).distinct()
    inst = months.join(loans, "disbursement_id")
    lo = F.greatest(F.lit(1), F.col("due") - F.col("c"))
    hi_paid = F.when(F.col("paid").isNull(), F.lit(end_index) - F.col("c")).otherwise(F.col("paid") - F.col("c") - 1)
    hi = F.least(F.lit(end_index) - F.col("c"), hi_paid)
    delinquent = (
        inst.select("disbursement_id", "c", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select("disbursement_id", "c", F.explode(F.sequence("lo", "hi")).alias("k"))
        .distinct()
        .groupBy("c", "k").agg(F.count(F.lit(1)).alias("delinquent_loans"))
    )
    cohorts = (
        loans.groupBy("c").agg(F.count(F.lit(1)).alias("loans"))
        .where(F.lit(end_index) - F.col("c") >= 1)
        .select("c", "loans", F.explode(F.sequence(F.lit(1), F.lit(end_index) - F.col("c"))).alias("k"))
    )
    return (
        cohorts.join(delinquent, ["c", "k"], "left")
        .select(
            F.make_date((F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
            F.col("k").cast("int").alias("months_on_book"),
            "loans",
            F.coalesce("delinquent_loans", F.lit(0)).cast("long").alias("delinquent_loans"),
        )
        .withColumn("rate", rate("delinquent_loans", "loans", 4))
    )


def first_payment_default(disbursements: DataFrame, installments: DataFrame,
                          cutoff: dt.date | str = DEFAULT_CUTOFF, grace_days: int = 30) -> DataFrame:
    """Loans whose first installment was unpaid ``grace_days`` after falling due, by disbursement month."""
    t = as_cut(cutoff)
    first = (
        installments.where((F.col("installment_number") == F.lit("1")) & F.col("due_date").isNotNull())
        .groupBy("disbursement_id")
        .agg(F.min(F.struct("due_date", "paid_at")).alias("first"))
    )
    eligible = first.where(F.col("first.due_date") <= F.lit(t - dt.timedelta(days=grace_days)))
    defaulted = F.col("first.paid_at").isNull() | (
        F.col("first.paid_at") > F.date_add(F.col("first.due_date"), grace_days))
    loans = eligible.join(disbursements.select("disbursement_id", "disbursed_at"), "disbursement_id")
    return (
        loans.groupBy(month_start("disbursed_at").alias("disbursed_month"))
        .agg(F.count(F.lit(1)).alias("eligible_loans"), F.count_if(defaulted).alias("fpd_loans"))
        .withColumn("fpd_rate", rate("fpd_loans", "eligible_loans", 4))
    )


def collections_by_month(installments: DataFrame) -> DataFrame:
    """Cash collected per calendar month of payment, with full and partial payments."""
    return (
        installments.where(F.col("paid_at").isNotNull())
        .groupBy(month_start("paid_at").alias("paid_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("paid_amount").alias("collected_amount"),
            F.count_if(F.col("paid_amount") >= F.col("due_amount")).alias("full_payments"),
            F.count_if(F.col("paid_amount") < F.col("due_amount")).alias("partial_payments"),
        )
    )


def expected_vs_collected_by_due_month(installments: DataFrame,
                                       cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Money due by the cutoff versus money collected by it, per due month."""
    t = as_date(cutoff)
    return (
        installments.where(F.col("due_date") <= t)
        .groupBy(month_start("due_date").alias("due_month"))
        .agg(
            F.sum("due_amount").alias("due_amount_sum"),
            F.sum(F.when(F.col("paid_at") <= t, F.col("paid_amount"))).alias("collected_amount_sum"),
        )
        .withColumn("collection_ratio", rate(F.coalesce("collected_amount_sum", F.lit(0.0)), "due_amount_sum", 4))
    )


def late_payment_days_distribution(installments: DataFrame) -> DataFrame:
    """Installments per days between due date and payment (negative when early)."""
    paid = installments.where(F.col("due_date").isNotNull() & F.col("paid_at").isNotNull())
    return histogram(paid, F.datediff("paid_at", "due_date"), "days_late", "installments")


def next_due_installment(disbursements: DataFrame, installments: DataFrame,
                         cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Per loan, the first date after the cutoff with money due, and how much falls due then.

    Installments are summed per loan and day before they meet the loans.  (Spark would
    move a semi join ahead of the sums, and all installments of a loan into one task.)
    """
    t = as_date(cutoff)
    per_day = (
        installments.where(F.col("due_date") > t)
        .groupBy("disbursement_id", "due_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("due_amount").alias("amount"))
    )
    return (
        per_day.groupBy("disbursement_id")
        .agg(F.min(F.struct("due_date", "n", "amount")).alias("next"))
        .join(disbursements.select("disbursement_id").distinct(), "disbursement_id")
        .select(
            "disbursement_id",
            F.col("next.due_date").alias("next_due_date"),
            F.col("next.n").alias("installments_on_date"),
            F.col("next.amount").alias("amount_on_date"),
        )
    )


def portfolio_outstanding_by_month_end(disbursements: DataFrame, installments: DataFrame,
                                       first: dt.date | str = dt.date(2025, 1, 31),
                                       last: dt.date | str = dt.date(2026, 1, 31)) -> DataFrame:
    """Unpaid scheduled money of disbursed loans at each month end, in one pass."""
    ends = month_ends(as_cut(first), as_cut(last))
    aggs = []
    for i, e in enumerate(ends):
        t = as_date(e)
        is_open = open_at("paid_at", t)
        aggs += [
            F.count_if(is_open).alias(f"n_{i}"),
            F.sum(F.when(is_open, F.col("due_amount"))).alias(f"a_{i}"),
            F.sum(F.when(is_open & (F.col("due_date") <= t), F.col("due_amount"))).alias(f"o_{i}"),
        ]
    per_loan = installments.groupBy("disbursement_id").agg(*aggs).join(
        disbursements.select("disbursement_id", "disbursed_at"), "disbursement_id")
    totals = []
    for i, e in enumerate(ends):
        on_book = F.col("disbursed_at") <= as_date(e)
        totals += [
            F.sum(F.when(on_book, F.col(f"n_{i}")).otherwise(0)).alias(f"n_{i}"),
            F.sum(F.when(on_book, F.col(f"a_{i}"))).alias(f"a_{i}"),
            F.sum(F.when(on_book, F.col(f"o_{i}"))).alias(f"o_{i}"),
        ]
    wide = per_loan.agg(*totals)
    rows = [
        F.struct(F.lit(e).alias("month_end"), F.col(f"n_{i}").cast("long").alias("open_installments"),
                 F.col(f"a_{i}").alias("open_amount"), F.col(f"o_{i}").alias("overdue_amount"))
        for i, e in enumerate(ends)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fully_paid_loans(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                     cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Share of loans with every installment paid by the cutoff, by product and in total."""
    t = as_date(cutoff)
    per_loan = installments.groupBy("disbursement_id").agg(
        F.bool_and(F.coalesce(F.col("paid_at") <= t, F.lit(False))).alias("all_paid"))
    loans = (
        per_loan.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .join(applications.select("application_id", "product"), "application_id")
    )
    sums = sums_with_total(
        loans, ["product"],
        {"loans": F.lit(1), "fully_paid": F.when(F.col("all_paid"), 1).otherwise(0)},
        counts=["loans", "fully_paid"],
    )
    return sums.select("product", "is_total", "loans", "fully_paid", rate("fully_paid", "loans", 4).alias("share"))
