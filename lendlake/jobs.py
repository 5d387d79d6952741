"""Published queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw extracts (``customers``, ``loan_applications``,
``disbursements``, ``installments``, ``application_updates``,
``installment_updates``) as Parquet files named after the table.  Every job
reads the whole tables and returns a lazy DataFrame; jobs that store tables
write below the session's shared checkpoint folder (see
:mod:`lendlake.sources.workspace`) and overwrite their previous output.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake import streaming
from lendlake.plans import accounts, applications, batch, captures, daily, delinquency, feeds, gold, history, loanbook, models, quality
from lendlake.plans.segments_explained import segment_gap_explained as explain_segments
from lendlake.plans.silver import Silver
from lendlake.sources import RAW_COLUMNS, VersionedStore, job_dir, read_extract, read_extracts, read_feed, read_table, snapshot_version, write_table


def _silver(spark: SparkSession, source_dir: str) -> Silver:
    return Silver.from_raw(read_extracts(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str, job: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    path = job_dir(spark, source_dir, job)
    write_table(df, path, partition_by)
    return read_table(spark, path, df.schema).select(*df.columns)


# --- cleaning -----------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers deduplicated by id, dates typed, blank province imputed."""
    return _silver(spark, source_dir).customers


def clean_loan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications without exact repeats, typed, invalid amounts flagged."""
    return _silver(spark, source_dir).loan_applications


def clean_disbursements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disbursements deduplicated by id, typed, whose application exists."""
    return _silver(spark, source_dir).disbursements


def clean_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments deduplicated by id, typed, whose disbursement survived cleaning."""
    return _silver(spark, source_dir).installments


def quarantine_orphan_disbursements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed disbursements whose application is missing from the clean applications, stored."""
    return _stored(spark, source_dir, "quarantine/disbursements", _silver(spark, source_dir).quarantine_orphan_disbursements)


def quarantine_orphan_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed installments of missing or quarantined disbursements, stored."""
    return _stored(spark, source_dir, "quarantine/installments", _silver(spark, source_dir).quarantine_orphan_installments)


# --- metrics ------------------------------------------------------------------

def approval_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate in total and by product, channel and application month."""
    return gold.approval_rate(_silver(spark, source_dir).loan_applications)


def time_to_disbursement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean days from application to disbursement of approved loans, by segment."""
    s = _silver(spark, source_dir)
    return gold.time_to_disbursement(s.loan_applications, s.disbursements_typed)


def delinquency_rate(spark: SparkSession, source_dir: str, cutoff: dt.date | str = gold.DEFAULT_CUTOFF) -> DataFrame:
    """Share of installments due by the cutoff still unpaid at it, by segment."""
    s = _silver(spark, source_dir)
    return gold.delinquency_rate(s.loan_applications, s.disbursements_typed,
                                 s.installments_typed, cutoff)


def delinquency_rate_at_cutoff(spark: SparkSession, source_dir: str,
                               cutoffs: Sequence[dt.date | str] = ("2025-12-31", "2026-01-15", "2026-01-31")) -> DataFrame:
    """The segmented delinquency metric at each of several cutoffs."""
    s = _silver(spark, source_dir)
    return gold.delinquency_rate_at_cutoffs(s.loan_applications, s.disbursements_typed, s.installments_typed, cutoffs)


def segment_gap_explained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's metrics beside what its mix of products, channels, months and scores leads to expect."""
    s = _silver(spark, source_dir)
    return explain_segments(s.loan_applications, s.disbursements_typed, s.installments_typed)


# --- layers and end-to-end batch ----------------------------------------------------

def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each raw extract, read as text."""
    return batch.ingest_bronze(read_extracts(spark, source_dir))


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four clean tables and two quarantines; report their row counts."""
    root = job_dir(spark, source_dir, "silver")
    _, counts = batch.store_silver(spark, read_extracts(spark, source_dir), root)
    return batch.counts_frame(spark, counts)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver, publish the star schema views and stack the three metrics."""
    # A folder of its own, so the published views outlast later runs of build_silver.
    root = job_dir(spark, source_dir, "gold/silver")
    store, _ = batch.store_silver(spark, read_extracts(spark, source_dir), root)
    return batch.build_gold(spark, store)


def lending_batch_run(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                      cutoff: dt.date | str = gold.DEFAULT_CUTOFF, multiline: bool = False) -> DataFrame:
    """The whole batch: stored silver, quarantines, metric tables and sorted metric CSV files.

    ``fmt`` is "parquet" or "csv" (header files; ``multiline`` if values hold line breaks).
    """
    root = job_dir(spark, source_dir, "batch")
    raw = batch.load_deliveries(spark, source_dir, f"{root}/raw", multiline) if fmt == "csv" else read_extracts(spark, source_dir)
    return batch.run_batch(spark, raw, root, cutoff)


def csv_delivery_load(spark: SparkSession, source_dir: str, multiline: bool = False) -> DataFrame:
    """All raw tables loaded from their CSV files and stored, malformed records apart; returns every row."""
    return batch.stack_tables(batch.load_deliveries(spark, source_dir, job_dir(spark, source_dir, "raw"), multiline))


def lending_incremental_run(spark: SparkSession, source_dir: str, until_load: int | None = None) -> DataFrame:
    """The daily run: new feed loads merged, quarantined rows released, the three metrics refreshed at 2026-03-31."""
    return daily.run_daily(
        spark, read_extracts(spark, source_dir), read_feed(spark, source_dir, "application_updates"),
        read_feed(spark, source_dir, "installment_updates"), job_dir(spark, source_dir, "incremental"), until_load=until_load,
        snapshot=snapshot_version(spark, source_dir, RAW_COLUMNS))


def csv_metric_comparison(spark: SparkSession, source_dir: str, multiline: bool = False) -> DataFrame:
    """The whole batch from header CSV extracts, with its metric CSV files compared with the stored metrics."""
    root = job_dir(spark, source_dir, "csv_batch")
    batch.run_batch(spark, batch.load_deliveries(spark, source_dir, f"{root}/raw", multiline), root)
    return batch.compare_metric_files(spark, root)


def strict_referential_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stricter silver that also quarantines applications of unknown customers, cascading."""
    root = job_dir(spark, source_dir, "strict_silver")
    return batch.strict_referential_cleaning(spark, read_extracts(spark, source_dir), root)


# --- schedules and loan book ----------------------------------------------------------

def installment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat-interest repayment schedule of each clean loan."""
    return loanbook.installment_schedule(_silver(spark, source_dir).disbursements)


def schedule_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracted installments against the expected schedule, per clean loan."""
    s = _silver(spark, source_dir)
    return loanbook.schedule_reconciliation(s.disbursements, s.installments_typed)


def expected_interest_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled installments, amount and interest per due month."""
    return loanbook.expected_interest_income(_silver(spark, source_dir).disbursements)


def loan_book_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status line per clean loan at 2026-01-15."""
    s = _silver(spark, source_dir)
    return loanbook.loan_book_snapshot(s.disbursements, s.installments_typed)


def loan_book_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status line of every loan at each month end from its payout to 2026-02-28, stored by month end."""
    s = _silver(spark, source_dir)
    lines = loanbook.loan_book_snapshot_history(s.disbursements, s.installments_typed)
    return _stored(spark, source_dir, "loan_book_history", lines, ["month_end"])


def loan_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges, payments and running balance of every loan by day, up to 2026-01-15."""
    s = _silver(spark, source_dir)
    return accounts.loan_account_statement(s.disbursements, s.installments_typed)


def loan_return_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the money lent earns after unpaid installments, per disbursement month and product."""
    s = _silver(spark, source_dir)
    return accounts.loan_return_by_vintage(s.loan_applications, s.disbursements, s.installments_typed)


def days_past_due_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and overdue money per days-past-due bucket at 2026-01-15."""
    s = _silver(spark, source_dir)
    return loanbook.days_past_due_aging(s.disbursements, s.installments_typed)


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans moving between days-past-due buckets from 2025-12-31 to 2026-01-31."""
    s = _silver(spark, source_dir)
    return loanbook.roll_rate_matrix(s.disbursements, s.installments_typed)


def vintage_delinquency_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquent share per disbursement-month cohort and months on book."""
    s = _silver(spark, source_dir)
    return loanbook.vintage_delinquency_curve(s.disbursements, s.installments_typed)


def first_payment_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """First installments unpaid 30 days after falling due, by disbursement month."""
    s = _silver(spark, source_dir)
    return loanbook.first_payment_default(s.disbursements, s.installments_typed)


def collections_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash collected per payment month."""
    return loanbook.collections_by_month(_silver(spark, source_dir).installments)


def expected_vs_collected_by_due_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money due versus collected by 2026-01-15, per due month."""
    return loanbook.expected_vs_collected_by_due_month(_silver(spark, source_dir).installments)


def late_payment_days_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of payment days relative to the due date."""
    return loanbook.late_payment_days_distribution(_silver(spark, source_dir).installments)


def next_due_installment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next due date after 2026-01-15 and the money due then, per loan."""
    s = _silver(spark, source_dir)
    return loanbook.next_due_installment(s.disbursements, s.installments_typed)


def portfolio_outstanding_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid scheduled money on the book at each month end of 2025 and January 2026."""
    s = _silver(spark, source_dir)
    return loanbook.portfolio_outstanding_by_month_end(s.disbursements, s.installments_typed)


def fully_paid_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans paid in full by 2026-01-15, by product."""
    s = _silver(spark, source_dir)
    return loanbook.fully_paid_loans(s.loan_applications, s.disbursements, s.installments_typed)


# --- delinquency views ----------------------------------------------------------------

def delinquency_rate_by_due_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency at 2026-01-15 by the month installments fell due."""
    s = _silver(spark, source_dir)
    return delinquency.delinquency_rate_by_due_month(s.loan_applications, s.disbursements_typed,
                                                     s.installments_typed)


def amount_weighted_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money overdue over money due at 2026-01-15, by product."""
    s = _silver(spark, source_dir)
    return delinquency.amount_weighted_delinquency(s.loan_applications, s.disbursements_typed,
                                                   s.installments_typed)


def loan_delinquency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans with a delinquent installment at 2026-01-15, by product."""
    s = _silver(spark, source_dir)
    return delinquency.loan_delinquency_rate(s.loan_applications, s.disbursements_typed,
                                             s.installments_typed)


def delinquency_trend_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total delinquency rate at each month end from January 2025 to January 2026."""
    s = _silver(spark, source_dir)
    return delinquency.delinquency_trend_month_ends(s.loan_applications, s.disbursements_typed,
                                                    s.installments_typed)


def cure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments delinquent at 2025-12-31 paid by 2026-01-31, by product."""
    s = _silver(spark, source_dir)
    return delinquency.cure_rate(s.loan_applications, s.disbursements_typed, s.installments_typed)


# --- applications and customers ---------------------------------------------------------

def approval_rate_by_product_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate per product and channel, with product subtotals and a grand total."""
    return applications.approval_rate_by_product_channel(_silver(spark, source_dir).loan_applications)


def approval_rate_by_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate by the applicant's segment and province."""
    s = _silver(spark, source_dir)
    return applications.approval_rate_by_customer_segment(s.loan_applications, s.customers)


def approval_rate_by_score_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate per 50-point credit score band."""
    return applications.approval_rate_by_score_band(_silver(spark, source_dir).loan_applications)


def application_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, approvals, disbursed and repaying per product and channel."""
    s = _silver(spark, source_dir)
    return applications.application_funnel(s.loan_applications, s.disbursements, s.installments_typed)


def disbursement_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of days from application to disbursement for approved loans."""
    s = _silver(spark, source_dir)
    return applications.disbursement_lag_distribution(s.loan_applications, s.disbursements_typed)


def requested_vs_disbursed_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disbursed over requested amount, by product."""
    s = _silver(spark, source_dir)
    return applications.requested_vs_disbursed_gap(s.loan_applications, s.disbursements_typed)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per clean customer."""
    s = _silver(spark, source_dir)
    return applications.customer_360(s.customers, s.loan_applications, s.disbursements_typed,
                                     s.installments_typed)


def top_customers_by_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the most principal disbursed."""
    s = _silver(spark, source_dir)
    return applications.top_customers_by_exposure(s.loan_applications, s.disbursements_typed)


def repeat_applicants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by number of applications, and reapplications after a rejection."""
    return applications.repeat_applicants(_silver(spark, source_dir).loan_applications)


def pending_application_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending applications by days waited at the 2026-02-28 snapshot."""
    return applications.pending_application_aging(_silver(spark, source_dir).loan_applications)


def multi_disbursement_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications paid out more than once."""
    return applications.multi_disbursement_applications(_silver(spark, source_dir).disbursements)


def interest_rate_stats_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest-rate distribution per product and term."""
    s = _silver(spark, source_dir)
    return applications.interest_rate_stats_by_product(s.loan_applications, s.disbursements_typed)


def applicant_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval and delinquency by the applicant's age band."""
    s = _silver(spark, source_dir)
    return applications.applicant_age_bands(s.customers, s.loan_applications, s.disbursements_typed,
                                            s.installments_typed)


def approx_days_to_disbursement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of days to disbursement by product."""
    s = _silver(spark, source_dir)
    return applications.approx_days_to_disbursement_quantiles(s.loan_applications, s.disbursements_typed)


def approx_distinct_applicants_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct applicants per application month."""
    return applications.approx_distinct_applicants_by_month(_silver(spark, source_dir).loan_applications)


def approx_requested_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of requested amounts per product and channel."""
    return applications.approx_requested_amount_percentiles(_silver(spark, source_dir).loan_applications)


def heavy_hitter_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans holding at least 1% of the raw installment rows."""
    return applications.heavy_hitter_loans(read_extract(spark, source_dir, "installments"))


def stratified_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable 1% sample of clean loans, per product."""
    s = _silver(spark, source_dir)
    return applications.stratified_audit_sample(s.loan_applications, s.disbursements)


# --- quality ------------------------------------------------------------------------------

def profile_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeats, nulls, blanks, unparseable and negative values per raw table and column."""
    return quality.profile_quality(read_extracts(spark, source_dir))


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date values per column by written format."""
    return quality.date_format_profile(read_extracts(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphans per parent-child link, including applications without a customer."""
    s = _silver(spark, source_dir)
    return quality.audit_foreign_keys(s.customers, s.loan_applications, s.disbursements_typed,
                                      s.installments_typed, s.disbursements)


def audit_parent_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disbursements per status of their application, orphans apart."""
    s = _silver(spark, source_dir)
    return quality.audit_parent_status(s.disbursements_typed, s.loan_applications)


def check_row_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows = removed + clean + quarantined for every table; fails the run otherwise."""
    raw = read_extracts(spark, source_dir)
    s = Silver.from_raw(raw)
    return quality.check_row_conservation(raw, s.customers, s.loan_applications, s.disbursements_typed,
                                          s.installments_typed)


def _stacked_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return gold.stack_metrics(
        gold.approval_rate(s.loan_applications),
        gold.time_to_disbursement(s.loan_applications, s.disbursements_typed),
        gold.delinquency_rate(s.loan_applications, s.disbursements_typed, s.installments_typed),
    )


def check_segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metric breakdown sums to its total row; fails the run otherwise."""
    return quality.check_segment_totals(_stacked_metrics(spark, source_dir))


def check_metric_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric rows with rates outside [0, 1] or non-positive mean days."""
    return quality.check_metric_bounds(_stacked_metrics(spark, source_dir))


def duplicate_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated ids per raw table, exact repeats told from conflicting rows."""
    return quality.duplicate_conflict_report(read_extracts(spark, source_dir))


def category_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category values with counts and validity."""
    raw = read_extracts(spark, source_dir, ["customers", "loan_applications"])
    return quality.category_value_audit(raw["customers"], raw["loan_applications"])


def province_normalization_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw province spellings grouped by normalised form."""
    return quality.province_normalization_audit(read_extract(spark, source_dir, "customers"))


def extract_changes(spark: SparkSession, root: str, earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Store one full extract below ``root``, then apply what a later one changes; returns the changes."""
    store = VersionedStore(spark, root)
    captures.store_extract(store, earlier)
    return captures.capture_changes(store, later)


# --- change feeds ---------------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_feed(spark, source_dir, name)


def upsert_application_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status feed merged into the clean applications, resuming after the last applied load."""
    root = job_dir(spark, source_dir, "feeds/applications")
    return feeds.upsert_application_status(
        spark, _silver(spark, source_dir).loan_applications,
        _feed(spark, source_dir, "application_updates"), root, snapshot=snapshot_version(spark, source_dir, ["loan_applications"]))


def _merged_installments(spark: SparkSession, source_dir: str, s: Silver) -> DataFrame:
    root = job_dir(spark, source_dir, "feeds/installments")
    return feeds.upsert_installment_payments(
        spark, s.installments, s.quarantine_orphan_installments, s.disbursements,
        _feed(spark, source_dir, "installment_updates"), root,
        snapshot=snapshot_version(spark, source_dir, ["loan_applications", "disbursements", "installments"]))


def upsert_installment_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment feed merged into the clean installments, resuming after the last applied load."""
    return _merged_installments(spark, source_dir, _silver(spark, source_dir))


def refreshed_delinquency_after_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segmented delinquency at 2026-03-31 over the merged applications and installments."""
    s = _silver(spark, source_dir)
    apps = upsert_application_status(spark, source_dir)
    inst = _merged_installments(spark, source_dir, s)
    return feeds.refreshed_delinquency(apps, s.disbursements, inst)


def requalify_quarantined_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined disbursements and installments released once their parents arrived."""
    s = _silver(spark, source_dir)
    parents = upsert_application_status(spark, source_dir)
    root = job_dir(spark, source_dir, "feeds/requalify")
    return feeds.requalify(spark, root, parents, s.disbursements, s.installments,
                           s.quarantine_orphan_disbursements, s.quarantine_orphan_installments)


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and load: changes arriving after the day they happened, and how late."""
    return feeds.late_change_report({n: _feed(spark, source_dir, n)
                                     for n in ("application_updates", "installment_updates")})


def application_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each application had which status."""
    return history.application_status_history(_feed(spark, source_dir, "application_updates"))


def approval_rate_maturation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The approval rate of each application month at every month end up to 2026-03-31."""
    return history.approval_rate_maturation(_silver(spark, source_dir).loan_applications, _feed(spark, source_dir, "application_updates"))


def applicant_record_at_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about each applicant on the day of an application."""
    s = _silver(spark, source_dir)
    return history.applicant_record_at_application(
        s.loan_applications, s.disbursements_typed, s.installments_typed, _feed(spark, source_dir, "application_updates"))


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status transitions between consecutive changes of each application."""
    return feeds.status_transition_counts(_feed(spark, source_dir, "application_updates"))


def decision_time_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first pending to first decision, by decision."""
    return feeds.decision_time_distribution(_feed(spark, source_dir, "application_updates"))


def snapshot_vs_feed_status_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications whose snapshot status disagrees with the feed at the snapshot moment."""
    return feeds.snapshot_vs_feed_status_diff(_silver(spark, source_dir).loan_applications,
                                              _feed(spark, source_dir, "application_updates"))


# --- streaming --------------------------------------------------------------------------------

def _feed_stream_args(spark: SparkSession, source_dir: str, name: str, job: str):
    path = os.path.join(source_dir, name + ".parquet")
    return path, _feed(spark, source_dir, name).schema, job_dir(spark, source_dir, f"streams/{job}")


def stream_application_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming: current status of every application from the status feed."""
    return streaming.latest_status_stream(
        spark, *_feed_stream_args(spark, source_dir, "application_updates", "status_by_bucket"))


def stream_daily_decisions_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming: approvals and rejections per event day, late changes dropped."""
    return streaming.daily_decisions_stream(
        spark, *_feed_stream_args(spark, source_dir, "application_updates", "daily_decisions"))


def stream_collected_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming: money collected per feed load and the running total."""
    return streaming.collected_by_load_stream(
        spark, *_feed_stream_args(spark, source_dir, "installment_updates", "collected_by_load"))


# --- models and forecast -----------------------------------------------------------------------

def approval_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval probability for every application, from a model trained outside the holdout."""
    features = models.approval_features(_silver(spark, source_dir).loan_applications)
    return models.fit_and_score(_stored(spark, source_dir, "features/approval", features), **models.APPROVAL_FEATURES)


def delinquency_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency probability for every clean loan, from a model trained outside the holdout."""
    s = _silver(spark, source_dir)
    features = models.delinquency_features(s.customers, s.loan_applications, s.disbursements, s.installments_typed)
    return models.fit_and_score(_stored(spark, source_dir, "features/delinquency", features), **models.DELINQUENCY_FEATURES)


def collections_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's expected collections per product."""
    s = _silver(spark, source_dir)
    return models.collections_forecast(s.loan_applications, s.disbursements, s.installments_typed)
