"""The daily run: clean tables and metric sums that take in only what has changed.

The first run over an extract stores the clean tables and, for each product,
channel and application month, the sums behind the three metrics.  From then on
a run merges the feed loads that have arrived since into the buckets they touch,
releases quarantined rows whose parents are now known, and adds to the sums what
the changed buckets hold now and takes off what they held before.  Tables, sums
and the last applied load are published together, so a run that dies is simply
repeated and no change counts twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import dedup_by_key, segmented_sums
from lendlake.plans import batch, feeds, gold
from lendlake.plans.silver import (
    clean_loan_applications,
    flag_orphan_disbursements,
    flag_orphan_installments,
    type_installments,
    typed_disbursements,
)
from lendlake.sources import RAW_COLUMNS, VersionedStore
from lendlake.sources.extracts import check_columns

CELL = ["metric", "product", "channel", "applied_month"]
#: What the sums of a cell mean, by metric.
MEASURES = {
    "approval_rate": {"approved_count": "hits", "total_count": "units"},
    "time_to_disbursement": {"disbursed_count": "units", "__day_sum": "amount", "__day_n": "hits"},
    "delinquency_rate": {"delinquent_count": "hits", "due_count": "units"},
}


def _cells(metric: str, rows: DataFrame, hits: Column, units: Column, amount: Column | None = None, sign: int = 1) -> DataFrame:
    """Sums of one metric per cell, times ``sign``."""
    labels = [label.alias(name) for name, label in gold.segment_dimensions().items()]
    sums = {"hits": hits, "units": units, "amount": F.lit(0) if amount is None else amount}
    measured = rows.select(F.lit(metric).alias("metric"), *labels, *[(sign * value).cast("long").alias(name) for name, value in sums.items()])
    return measured.groupBy(*CELL).agg(*[F.sum(name).alias(name) for name in sums])


def _approvals(apps: DataFrame, sign: int = 1) -> DataFrame:
    return _cells("approval_rate", apps, gold.is_approved().cast("int"), F.lit(1), sign=sign)


def _payouts(apps: DataFrame, loans: DataFrame, sign: int = 1) -> DataFrame:
    pairs = gold.disbursement_pairs(apps, loans.where("not quarantined"))
    return _cells("time_to_disbursement", pairs, F.col("days").isNotNull().cast("int"), F.lit(1), F.coalesce("days", F.lit(0)), sign)


def _delinquencies(apps: DataFrame, loans: DataFrame, loan_sums: DataFrame) -> DataFrame:
    clean = loans.where("not quarantined").select("disbursement_id", "application_id")
    rows = loan_sums.join(clean, "disbursement_id").join(apps.select("application_id", "product", "channel", "applied_at"), "application_id")
    return _cells("delinquency_rate", rows, F.col("delinquent_n"), F.col("due_n"))


def _added(parts: list[DataFrame], keys: list[str], sums: list[str]) -> DataFrame:
    """The sum of signed sums per key; keys that come to nothing go."""
    total = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return total.where(reduce(Column.__or__, [F.col(c) != 0 for c in sums]))


def _loan_sums(rows: DataFrame, cutoff: dt.date | str, sign: int = 1) -> DataFrame:
    per_loan = gold.installment_status_per_loan(rows, cutoff)
    return per_loan.select("disbursement_id", *[(sign * F.col(c)).alias(c) for c in ("due_n", "delinquent_n")])


def _measure_all(store: VersionedStore, cutoff: dt.date | str) -> None:
    """Compute every sum from the whole tables."""
    apps, loans = store.read("applications"), store.read("loans")
    store.put("loan_sums", _loan_sums(store.read("installments"), cutoff), "disbursement_id")
    cells = [_approvals(apps), _payouts(apps, loans), _delinquencies(apps, loans, store.read("loan_sums"))]
    store.put("cells", reduce(DataFrame.unionByName, cells), "metric")


def _store_snapshot(store: VersionedStore, raw: dict[str, DataFrame]) -> None:
    """The clean tables as of the extract; orphans stay in their table, marked as quarantined."""
    store.put("applications", feeds.with_status_history(clean_loan_applications(raw["loan_applications"])), "application_id")
    store.put("loans", flag_orphan_disbursements(typed_disbursements(raw["disbursements"]), store.read("applications")), "application_id")
    clean, columns = store.read("loans").where("not quarantined"), RAW_COLUMNS["installments"]
    # Checked before repeats go, so that one deal serves for removing them and for storing the rest.
    checked = flag_orphan_installments(check_columns(raw["installments"], "installments", columns).select(*columns), clean)
    single = dedup_by_key(store.deal(checked, "installment_id"), ["bucket", "installment_id"], dealt=True)
    installments = feeds.with_payment_history(type_installments(single, "quarantined"), F.col("quarantined")).drop("quarantined")
    store.put("installments", installments, "installment_id", dealt=True)


def _apply(store: VersionedStore, statuses: DataFrame, payments: DataFrame, cutoff: dt.date | str) -> None:
    """Merge changes into the tables and the sums."""
    touched = store.touched(statuses, "application_id")
    old_apps, old_loans = store.read("applications", touched), store.read("loans", touched)
    store.put("applications", feeds.merge_application_status(old_apps, statuses), "application_id", touched)
    apps = store.read("applications", touched)
    # Loans share the buckets of their applications, so both sides of the check are at hand.
    store.put("loans", flag_orphan_disbursements(old_loans.drop("quarantined"), apps), "application_id", touched)
    loans = store.read("loans", touched)
    released = loans.where("not quarantined").join(old_loans.where("quarantined"), "disbursement_id", "left_semi")
    store.put("released", released.select("disbursement_id", "application_id", "quarantined"), "disbursement_id")
    released = store.read("released")

    freed = store.read("installments").where("__quarantined").join(released, "disbursement_id", "left_semi")
    touched = store.touched(payments.select("installment_id").union(freed.select("installment_id")), "installment_id")
    old = store.read("installments", touched)
    clean_loans = store.read("loans").where("not quarantined")
    # Only quarantined rows have to meet the released loans.
    free = released.select("disbursement_id", F.lit(True).alias("__free"))
    held = old.where("__quarantined").join(free, "disbursement_id", "left").withColumn("__quarantined", F.col("__free").isNull())
    freed_rows = old.where("not __quarantined").unionByName(held.select(*old.columns))
    merged = feeds.merge_installment_payments(freed_rows, payments, clean_loans, payments.select("installment_id").limit(0), store.deal)
    store.put("installments", merged.select(*old.columns), "installment_id", touched, dealt=True)

    sums = ["due_n", "delinquent_n"]
    changed = _added([_loan_sums(store.read("installments", touched), cutoff), _loan_sums(old, cutoff, -1)], ["disbursement_id"], sums)
    store.put("changed_loan_sums", changed, "disbursement_id")
    changed, of_released = store.read("changed_loan_sums"), store.read("loan_sums").join(released, "disbursement_id", "left_semi")
    every_app = store.read("applications")
    cells = [
        store.read("cells"),
        _approvals(apps), _approvals(old_apps, -1),
        _payouts(apps, loans), _payouts(old_apps, old_loans, -1),
        # Loans that were known before: what changed.  Released loans: all that they had before, too.
        _delinquencies(every_app, store.read("loans"), changed),
        _delinquencies(every_app, released, of_released),
    ]
    store.put("cells", _added(cells, CELL, ["hits", "units", "amount"]), "metric")
    touched = store.touched(changed, "disbursement_id")
    store.put("loan_sums", _added([store.read("loan_sums", touched), changed], ["disbursement_id"], sums), "disbursement_id", touched)


def metrics_from_sums(cells: DataFrame) -> DataFrame:
    """The three stacked metrics from their sums per product, channel and month."""
    finish = {"approval_rate": gold.with_approval_rate, "time_to_disbursement": gold.with_mean_days, "delinquency_rate": gold.with_delinquency_rate}
    found = []
    for metric, measures in MEASURES.items():
        named = {name: F.col(column) for name, column in measures.items()}
        counts = [name for name, column in measures.items() if column == "units"]
        sums = segmented_sums(cells.where(F.col("metric") == metric), {d: F.col(d) for d in CELL[1:]}, named, counts=counts)
        found.append(finish[metric](sums))
    return gold.stack_metrics(*found)


def run_daily(spark: SparkSession, raw: dict[str, DataFrame], status_feed: DataFrame, payment_feed: DataFrame, root: str,
              cutoff: dt.date | str = dt.date(2026, 3, 31), until_load: int | None = None, snapshot: str = "") -> DataFrame:
    """Merge the loads not applied yet and refresh the stored metrics; returns them.

    ``until_load`` stops at a load; the next run goes on from there.  Another ``snapshot``
    than the last run's starts anew from ``raw``, another ``cutoff`` computes the sums anew.
    """
    store = VersionedStore(spark, f"{root}/tables")
    last = store.facts.get("last_load", feeds.SNAPSHOT_LOAD)
    if store.facts.get("snapshot") != snapshot:
        _store_snapshot(store, raw)
        last = feeds.SNAPSHOT_LOAD
    if store.facts.get("snapshot") != snapshot or store.facts["cutoff"] != str(cutoff):
        _measure_all(store, cutoff)
    statuses, last_status = feeds.pending_loads(status_feed, last, until_load)
    payments, last_payment = feeds.pending_loads(payment_feed, last, until_load)
    if last_status or last_payment:
        _apply(store, statuses, payments, cutoff)
    store.publish(snapshot=snapshot, cutoff=str(cutoff), last_load=max(last, last_status or 0, last_payment or 0))
    return batch.store_metrics(metrics_from_sums(store.read("cells")), root)
