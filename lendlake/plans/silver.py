"""Clean ("silver") lending tables from the raw text extracts.

Order of work per table: dedup on the raw text, then typing, then the
foreign-key split.  So ``100`` and ``100.0`` are different raw rows, and an
id's clean/quarantine side follows its surviving row.

* customers: one row per ``customer_id``; dates typed; a null or all-space
  province becomes ``UNKNOWN`` with ``is_province_imputed``.
* loan_applications: exact repeats dropped (differing rows of one id all stay);
  dates and numbers typed; a null or negative requested amount is flagged and
  nulled, the row kept.
* disbursements: one row per id; ``yyyy-MM-dd`` or ``dd/MM/yyyy`` dates; kept
  only when the application id is among the clean applications, else
  quarantined.
* installments: one row per id; typed; ``is_paid``; kept only when the
  disbursement survived cleaning, so orphans cascade from loans to repayments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import (
    is_blank_spaces,
    parse_iso_date,
    parse_mixed_date,
    to_double,
    to_int,
)
from lendlake.operators import dedup_by_key, dedup_exact, flag_orphans, keep_with_parent, orphans_of

PROVINCE_DEFAULT = "UNKNOWN"

# Silver column order per table.
CUSTOMER_COLUMNS = ["customer_id", "created_at", "birth_date", "province", "segment",
                    "is_province_imputed"]
APPLICATION_COLUMNS = ["application_id", "customer_id", "applied_at", "product", "channel",
                       "requested_amount", "term_months", "credit_score", "status",
                       "is_requested_amount_invalid"]
DISBURSEMENT_COLUMNS = ["disbursement_id", "application_id", "disbursed_at", "disbursed_amount",
                        "annual_interest_rate", "term_months"]
INSTALLMENT_COLUMNS = ["installment_id", "disbursement_id", "installment_number", "due_date",
                       "due_amount", "paid_at", "paid_amount", "is_paid"]


def type_customers(deduped: DataFrame) -> DataFrame:
    """Type customer rows (no dedup): dates parsed, province imputed and flagged."""
    blank = is_blank_spaces("province")
    return deduped.select(
        "customer_id",
        parse_iso_date("created_at").alias("created_at"),
        parse_iso_date("birth_date").alias("birth_date"),
        F.when(blank, F.lit(PROVINCE_DEFAULT)).otherwise(F.col("province")).alias("province"),
        "segment",
        blank.alias("is_province_imputed"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One typed row per customer id; which raw row survives is fixed by a total order."""
    return type_customers(dedup_by_key(raw.select(*_raw_cols(raw, "customers")), "customer_id"))


def type_loan_applications(deduped: DataFrame) -> DataFrame:
    """Type application rows: dates, numbers, and the invalid-amount flag."""
    amount = to_double("requested_amount")
    valid_amount = F.when(amount >= 0, amount)
    return deduped.select(
        "application_id",
        "customer_id",
        parse_iso_date("applied_at").alias("applied_at"),
        "product",
        "channel",
        valid_amount.alias("requested_amount"),
        to_int("term_months").alias("term_months"),
        to_int("credit_score").alias("credit_score"),
        "status",
        valid_amount.isNull().alias("is_requested_amount_invalid"),
    )


def clean_loan_applications(raw: DataFrame) -> DataFrame:
    """Exact repeats dropped, then typed; one output row per distinct raw row."""
    return type_loan_applications(dedup_exact(raw.select(*_raw_cols(raw, "loan_applications")), "application_id"))


def typed_disbursements(raw: DataFrame) -> DataFrame:
    """Disbursements deduplicated by id and typed, before the foreign-key split."""
    deduped = dedup_by_key(raw.select(*_raw_cols(raw, "disbursements")), "disbursement_id")
    return deduped.select(
        "disbursement_id",
        "application_id",
        parse_mixed_date("disbursed_at").alias("disbursed_at"),
        to_double("disbursed_amount").alias("disbursed_amount"),
        to_double("annual_interest_rate").alias("annual_interest_rate"),
        to_int("term_months").alias("term_months"),
    )


def typed_installments(raw: DataFrame) -> DataFrame:
    """Installments deduplicated by id and typed, before the foreign-key split."""
    return type_installments(dedup_by_key(raw.select(*_raw_cols(raw, "installments")), "installment_id"))


def type_installments(deduped: DataFrame, *others: str) -> DataFrame:
    """Type installment rows (no dedup); ``others`` are further columns to keep."""
    paid_at = parse_iso_date("paid_at")
    return deduped.select(
        "installment_id",
        "disbursement_id",
        "installment_number",
        parse_iso_date("due_date").alias("due_date"),
        to_double("due_amount").alias("due_amount"),
        paid_at.alias("paid_at"),
        to_double("paid_amount").alias("paid_amount"),
        paid_at.isNotNull().alias("is_paid"),
        *others,
    )


def clean_disbursements(typed: DataFrame, clean_applications: DataFrame) -> DataFrame:
    """Typed disbursements whose application id is among the clean applications."""
    return keep_with_parent(typed, clean_applications, "application_id")


def quarantine_orphan_disbursements(typed: DataFrame, clean_applications: DataFrame) -> DataFrame:
    """Typed disbursements with a null or unknown application id."""
    return orphans_of(typed, clean_applications, "application_id")


def clean_installments(typed: DataFrame, clean_disbursements_: DataFrame) -> DataFrame:
    """Typed installments whose disbursement survived cleaning."""
    return keep_with_parent(typed, clean_disbursements_, "disbursement_id")


def quarantine_orphan_installments(typed: DataFrame, clean_disbursements_: DataFrame) -> DataFrame:
    """Typed installments of unknown or quarantined disbursements (orphans cascade)."""
    return orphans_of(typed, clean_disbursements_, "disbursement_id")


def flag_orphan_disbursements(typed: DataFrame, clean_applications: DataFrame) -> DataFrame:
    """Typed disbursements with ``quarantined`` true for orphans (one pass for both halves)."""
    return flag_orphans(typed, clean_applications, "application_id", flag="quarantined")


def flag_orphan_installments(typed: DataFrame, clean_disbursements_: DataFrame) -> DataFrame:
    """Typed installments with ``quarantined`` true for orphans (one pass for both halves)."""
    return flag_orphans(typed, clean_disbursements_, "disbursement_id", flag="quarantined", unique_parent=True)


def _raw_cols(raw: DataFrame, table: str) -> list[str]:
    from lendlake.sources.extracts import RAW_COLUMNS, check_columns

    check_columns(raw, table, RAW_COLUMNS[table])
    return RAW_COLUMNS[table]


@dataclass
class Silver:
    """Lazily built clean tables over four raw extracts.

    ``disbursements_typed`` and ``installments_typed`` are deduplicated and
    typed but not yet checked against their parents; metrics that reach them
    only through inner joins to clean parents can use them directly, since
    the join performs the same check.
    """

    customers: DataFrame
    loan_applications: DataFrame
    disbursements_typed: DataFrame
    installments_typed: DataFrame

    @classmethod
    def from_raw(cls, raw: dict[str, DataFrame]) -> "Silver":
        return cls(
            customers=clean_customers(raw["customers"]),
            loan_applications=clean_loan_applications(raw["loan_applications"]),
            disbursements_typed=typed_disbursements(raw["disbursements"]),
            installments_typed=typed_installments(raw["installments"]),
        )

    @property
    def disbursements(self) -> DataFrame:
        return clean_disbursements(self.disbursements_typed, self.loan_applications)

    @property
    def quarantine_orphan_disbursements(self) -> DataFrame:
        return quarantine_orphan_disbursements(self.disbursements_typed, self.loan_applications)

    @property
    def installments(self) -> DataFrame:
        return clean_installments(self.installments_typed, self.disbursements)

    @property
    def quarantine_orphan_installments(self) -> DataFrame:
        return quarantine_orphan_installments(self.installments_typed, self.disbursements)

    def tables(self) -> dict[str, DataFrame]:
        """The six silver outputs by name."""
        return {
            "customers": self.customers,
            "loan_applications": self.loan_applications,
            "disbursements": self.disbursements,
            "installments": self.installments,
            "quarantine_orphan_disbursements": self.quarantine_orphan_disbursements,
            "quarantine_orphan_installments": self.quarantine_orphan_installments,
        }
