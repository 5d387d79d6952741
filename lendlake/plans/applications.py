"""Application, customer and portfolio views.

Customer-level measures are aggregated per ``customer_id`` before joining the
customer dimension, so an applicant with an outsized share of applications
reaches the join as one row per input partition.  Approximate statistics use
Spark's mergeable sketches (``percentile_approx``, HyperLogLog++), which
aggregate partially on each executor and never gather a group in one place.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import as_date, delinquent_at, month_start, rate
from lendlake.operators import histogram, sums_with_total
from lendlake.plans.gold import APPROVED, DEFAULT_CUTOFF, disbursement_pairs, is_approved
from lendlake.plans.loanbook import as_cut

SNAPSHOT_DATE = dt.date(2026, 2, 28)


def _approved_flag() -> Column:
    return F.when(is_approved(), 1).otherwise(0)


def approval_rate_by_product_channel(applications: DataFrame) -> DataFrame:
    """Approval rate per (product, channel), per product (subtotal) and overall."""
    cells = applications.groupBy("product", "channel").agg(
        F.sum(_approved_flag()).alias("approved_count"), F.count(F.lit(1)).alias("total_count"))
    sums = [F.sum("approved_count").alias("approved_count"), F.coalesce(F.sum("total_count"), F.lit(0)).alias("total_count")]
    none = F.lit(None).cast("string")
    # Subtotals are levels of their own, so a null product's is never mixed with the grand total.
    levels = [
        cells.withColumn("is_subtotal", F.lit(False)),
        cells.groupBy("product").agg(*sums).withColumns({"channel": none, "is_subtotal": F.lit(True)}),
        cells.agg(*sums).withColumns({"product": none, "channel": none, "is_subtotal": F.lit(True)}),
    ]
    out = reduce(DataFrame.unionByName, levels)
    return out.select("product", "channel", "is_subtotal", "approved_count", "total_count",
                      rate("approved_count", "total_count", 4).alias("approval_rate"))


def approval_rate_by_customer_segment(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Approval rate by the applicant's segment and (imputed) province."""
    per_customer = applications.groupBy("customer_id").agg(
        F.sum(_approved_flag()).alias("a"), F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(customers.select("customer_id", "segment", "province"), "customer_id", "left")
    return (
        joined.groupBy("segment", "province")
        .agg(F.sum("a").alias("approved_count"), F.sum("n").alias("total_count"))
        .withColumn("approval_rate", rate("approved_count", "total_count", 4))
    )


def score_band(width: int = 50, top: int = 950) -> Column:
    """The credit-score band of an application: its lower edge; the top band is open."""
    score = F.col("credit_score")
    return F.when(score.isNotNull(), F.least(F.floor(score / width) * width, F.lit(top))).cast("int")


def approval_rate_by_score_band(applications: DataFrame, width: int = 50, top: int = 950) -> DataFrame:
    """Approval rate per 50-point credit-score band."""
    return (
        applications.groupBy(score_band(width, top).alias("score_band"))
        .agg(F.sum(_approved_flag()).alias("approved_count"), F.count(F.lit(1)).alias("total_count"))
        .withColumn("approval_rate", rate("approved_count", "total_count", 4))
    )


def application_funnel(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                       cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Applications, approvals, disbursed and repaying applications per product and channel."""
    t = as_date(cutoff)
    disbursed_ids = disbursements.select("application_id").distinct().withColumn("__disb", F.lit(1))
    loans_due = installments.where(F.col("due_date") <= t).select("disbursement_id").distinct()
    repaying_ids = (
        loans_due.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .select("application_id").distinct().withColumn("__rep", F.lit(1))
    )
    flagged = (
        applications.select("application_id", "product", "channel", "status")
        .join(disbursed_ids, "application_id", "left")
        .join(repaying_ids, "application_id", "left")
    )
    sums = sums_with_total(
        flagged, ["product", "channel"],
        {
            "applications": F.lit(1),
            "approved": _approved_flag(),
            "disbursed": F.coalesce(F.col("__disb"), F.lit(0)),
            "repaying": F.coalesce(F.col("__rep"), F.lit(0)),
        },
        counts=["applications", "approved", "disbursed", "repaying"],
    )
    return sums.select("product", "channel", "is_total", "applications", "approved", "disbursed", "repaying")


def disbursement_lag_distribution(applications: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Approved (application, disbursement) pairs per day gap; null gap is its own row."""
    pairs = disbursement_pairs(applications, disbursements)
    return histogram(pairs, F.col("days"), "days", "pairs")


def requested_vs_disbursed_gap(applications: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Disbursed over requested amount per (disbursement, application row) pair, by product."""
    apps = applications.where(F.col("requested_amount") > 0).select(
        "application_id", "product", "requested_amount")
    pairs = (
        disbursements.where(F.col("disbursed_amount").isNotNull())
        .select("application_id", "disbursed_amount")
        .join(apps, "application_id")
        .withColumn("ratio", F.col("disbursed_amount") / F.col("requested_amount"))
    )
    return pairs.groupBy("product").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.round(F.avg("ratio"), 4).alias("mean_ratio"),
        F.count_if(F.col("ratio") < 1).alias("below_request"),
        F.count_if(F.col("ratio") > 1).alias("above_request"),
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _customer_loans(applications: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Distinct (customer_id, disbursement) links through the application id."""
    return (
        disbursements.select("disbursement_id", "application_id", "disbursed_amount")
        .join(applications.where(F.col("customer_id").isNotNull())
              .select("application_id", "customer_id").distinct(), "application_id")
        .select("customer_id", "disbursement_id", "disbursed_amount")
        .distinct()
    )


def customer_360(customers: DataFrame, applications: DataFrame, disbursements: DataFrame,
                 installments: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """One profile row per clean customer: applications, loans and repayment state."""
    t = as_date(cutoff)
    apps = applications.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"), F.sum(_approved_flag()).alias("approved"))
    per_loan = installments.groupBy("disbursement_id").agg(
        F.count_if(F.col("due_date") <= t).alias("due_n"),
        F.count_if(delinquent_at("due_date", "paid_at", t)).alias("del_n"))
    loans = (
        _customer_loans(applications, disbursements)
        .join(per_loan, "disbursement_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("disbursed_amount").alias("disbursed_total"),
             F.sum("due_n").alias("installments_due"), F.sum("del_n").alias("installments_delinquent"))
    )
    out = (
        customers.select("customer_id", "segment", "province")
        .join(apps, "customer_id", "left")
        .join(loans, "customer_id", "left")
    )
    return out.select("customer_id", "segment", "province", _zero("applications"), _zero("approved"),
                      _zero("loans"), "disbursed_total", _zero("installments_due"),
                      _zero("installments_delinquent"))


def top_customers_by_exposure(applications: DataFrame, disbursements: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most principal disbursed (ties by customer id)."""
    exposure = (
        _customer_loans(applications, disbursements)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("disbursed_amount").alias("exposure"))
        .where(F.col("exposure").isNotNull())
    )
    top = exposure.orderBy(F.desc("exposure"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("exposure"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "loans", "exposure")


def repeat_applicants(applications: DataFrame) -> DataFrame:
    """Customers by number of applications, and those who reapplied after a rejection."""
    per_app = (
        applications.where(F.col("customer_id").isNotNull() & F.col("applied_at").isNotNull())
        .groupBy("application_id")
        .agg(F.min("customer_id").alias("customer_id"), F.min("applied_at").alias("applied_at"),
             F.bool_or(F.coalesce(F.col("status") == F.lit("REJECTED"), F.lit(False))).alias("rejected"))
    )
    per_customer = per_app.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("rejected"), F.col("applied_at"))).alias("first_rejection"),
        F.max("applied_at").alias("last_applied"),
    )
    return per_customer.groupBy(F.col("n").alias("applications_per_customer")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("first_rejection") < F.col("last_applied")).alias("reapplied_after_rejection"),
    )


def pending_application_aging(applications: DataFrame, as_of: dt.date | str = SNAPSHOT_DATE) -> DataFrame:
    """Pending applications by waiting time at ``as_of``."""
    age = F.datediff(as_date(as_cut(as_of)), F.col("applied_at"))
    bucket = (
        F.when(age < 0, "future").when(age <= 30, "0_30").when(age <= 90, "31_90")
        .when(age <= 180, "91_180").when(age <= 365, "181_365").otherwise("365_plus")
    )
    return (
        applications.where((F.col("status") == F.lit("PENDING")) & F.col("applied_at").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("applications"), F.sum("requested_amount").alias("requested_total"))
    )


def multi_disbursement_applications(disbursements: DataFrame) -> DataFrame:
    """Applications paid out more than once, with their payouts.

    Counting first (partially aggregated) keeps the id lists to the
    applications that need them.
    """
    multi = disbursements.groupBy("application_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (
        disbursements.join(multi.select("application_id"), "application_id", "left_semi")
        .groupBy("application_id")
        .agg(
            F.count(F.lit(1)).alias("disbursements"),
            F.sum("disbursed_amount").alias("disbursed_total"),
            F.min("disbursed_at").alias("first_disbursed_at"),
            F.max("disbursed_at").alias("last_disbursed_at"),
            F.sort_array(F.collect_list("disbursement_id")).alias("disbursement_ids"),
        )
    )


def interest_rate_stats_by_product(applications: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Rate distribution per (product, term) over (loan, application row) pairs."""
    pairs = (
        disbursements.where(F.col("annual_interest_rate").isNotNull())
        .select("application_id", "annual_interest_rate", "disbursed_amount", "term_months")
        .join(applications.select("application_id", "product"), "application_id")
    )
    r, a = F.col("annual_interest_rate"), F.col("disbursed_amount")
    return pairs.groupBy("product", "term_months").agg(
        F.count(F.lit(1)).alias("loans"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.avg(r).alias("mean_rate"),
        F.stddev_samp(r).alias("stddev_rate"),
        F.try_divide(F.sum(F.when(a.isNotNull(), r * a)), F.sum(a)).alias("amount_weighted_rate"),
    )


def age_in_years(birth: Column, at: Column) -> Column:
    """Whole years from ``birth`` to ``at`` (the birthday must have been reached)."""
    before_birthday = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth)))
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


AGE_BANDS = [(18, 25, "18_25"), (26, 35, "26_35"), (36, 45, "36_45"), (46, 55, "46_55"), (56, 65, "56_65")]


def applicant_age_bands(customers: DataFrame, applications: DataFrame, disbursements: DataFrame,
                        installments: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Applications, approvals and installment delinquency by the applicant's age band."""
    t = as_date(cutoff)
    per_loan = (
        installments.where(F.col("due_date") <= t)
        .groupBy("disbursement_id")
        .agg(F.count(F.lit(1)).alias("due_n"), F.count_if(delinquent_at("due_date", "paid_at", t)).alias("del_n"))
    )
    per_app_id = (
        per_loan.join(disbursements.select("disbursement_id", "application_id"), "disbursement_id")
        .groupBy("application_id").agg(F.sum("due_n").alias("due_n"), F.sum("del_n").alias("del_n"))
    )
    age = age_in_years(F.col("birth_date"), F.col("applied_at"))
    age = F.when((age >= 18) & (age <= 100), age)
    band = F.lit("66_plus")
    for lo, hi, name in reversed(AGE_BANDS):
        band = F.when(age <= hi, F.lit(name)).otherwise(band)
    band = F.when(age.isNull(), F.lit("unknown")).otherwise(band)
    rows = (
        applications.select("application_id", "customer_id", "applied_at", "status")
        .join(customers.select("customer_id", "birth_date"), "customer_id", "left")
        .join(per_app_id, "application_id", "left")
    )
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(_approved_flag()).cast("long").alias("approved"),
        F.coalesce(F.sum("due_n"), F.lit(0)).cast("long").alias("due_installments"),
        F.coalesce(F.sum("del_n"), F.lit(0)).cast("long").alias("delinquent_installments"),
    )


# --- approximate statistics ----------------------------------------------------------

def approx_days_to_disbursement_quantiles(applications: DataFrame, disbursements: DataFrame,
                                          accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of days to disbursement by product (rank error 1/accuracy)."""
    pairs = disbursement_pairs(applications, disbursements).where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return pairs.groupBy("product").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "product", "pairs", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def approx_distinct_applicants_by_month(applications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Applications and an HyperLogLog++ estimate of distinct applicants per application month."""
    return (
        applications.where(F.col("customer_id").isNotNull())
        .groupBy(month_start("applied_at").alias("applied_month"))
        .agg(F.count(F.lit(1)).alias("applications"),
             F.approx_count_distinct("customer_id", rsd).cast("double").alias("applicants_estimate"))
    )


def approx_requested_amount_percentiles(applications: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of valid requested amounts per (product, channel)."""
    q = F.percentile_approx("requested_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        applications.where(F.col("requested_amount").isNotNull())
        .groupBy("product", "channel")
        .agg(F.count(F.lit(1)).alias("applications"), q.alias("q"))
        .select("product", "channel", "applications", F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def heavy_hitter_loans(raw_installments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Loans holding at least ``min_share`` of all installment rows (exact counts).

    Counting per key is a partially aggregated group-by, so it stays cheap even
    when one key holds a large share; the total row count is one scalar.
    """
    total = raw_installments.count()
    counts = raw_installments.groupBy("disbursement_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return (
        counts.where(F.col("rows_estimate") >= F.lit(min_share * total))
        .select("disbursement_id", "rows_estimate",
                (F.col("rows_estimate") / F.lit(float(max(total, 1)))).alias("share_estimate"))
    )


def stratified_audit_sample(applications: DataFrame, disbursements: DataFrame, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of clean loans, drawn independently per loan.

    Each loan's draw is a hash of (seed, disbursement id) mapped to [0, 1), so
    the sample does not depend on partitioning or task retries, and every
    product stratum is sampled at the same rate.
    """
    product = applications.groupBy("application_id").agg(F.min("product").alias("product"))
    u = F.xxhash64(F.lit(seed), F.col("disbursement_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (
        disbursements.where(u < F.lit(fraction))
        .join(product, "application_id", "left")
        .select("disbursement_id", "application_id", "product", "disbursed_at", "disbursed_amount",
                "annual_interest_rate", "term_months")
    )
