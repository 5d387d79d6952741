import datetime as dt

from lendlake.plans import silver
from lendlake.plans.silver import Silver

from helpers import raw, rows_by


def test_customers_dedup_typing_and_imputation(spark):
    df = raw(spark, "customers", [
        ("C1", "2020-01-05", "1980-02-30", None, "MASS"),
        ("C1", "2020-01-05", "1980-02-30", None, "MASS"),
        ("C2", "05/01/2020", "1990-01-01", "   ", "PLUS"),
        ("C3", "2020-01-05", "1990-01-01", "\t", "premium"),
        ("C4", "2020-01-05", "1990-01-01", " Costa Azul ", None),
    ])
    out = rows_by(silver.clean_customers(df), "customer_id")
    assert len(out) == 4
    assert out["C1"]["created_at"] == dt.date(2020, 1, 5) and out["C1"]["birth_date"] is None
    assert out["C1"]["province"] == "UNKNOWN" and out["C1"]["is_province_imputed"] is True
    assert out["C2"]["created_at"] is None and out["C2"]["province"] == "UNKNOWN"
    # A tab is not blank; other values are kept untrimmed.
    assert out["C3"]["province"] == "\t" and out["C3"]["is_province_imputed"] is False
    assert out["C4"]["province"] == " Costa Azul "
    assert out["C3"]["segment"] == "premium"


def test_conflicting_duplicate_survivor_is_stable_under_partitioning(spark):
    rows = [("w5", "q%d" % i, "2024-06-1%d" % i, "81", "0.9", "6") for i in range(1, 10)]
    rows += [("w5", None, "2024-06-15", "81", "0.9", "6")]
    df = raw(spark, "disbursements", rows)
    survivors = set()
    for n in (1, 3, 7):
        r = silver.typed_disbursements(df.repartition(n)).collect()
        assert len(r) == 1
        survivors.add(tuple(r[0]))
    assert len(survivors) == 1


def test_applications_exact_dedup_and_amounts(spark):
    df = raw(spark, "loan_applications", [
        ("A1", "C1", "2025-01-10", "PERSONAL", "APP", "150000", "12", "700", "APPROVED"),
        ("A1", "C1", "2025-01-10", "PERSONAL", "APP", "150000", "12", "700", "APPROVED"),
        ("A1", "C1", "2025-01-10", "PERSONAL", "APP", "150000.0", "12", "700", "APPROVED"),
        ("A2", "C1", "2025-02-30", None, "APP", "-5", "12.0", None, "PENDING"),
        ("A3", "C1", "2025-01-10", "PERSONAL", "APP", "abc", "6", "650", "REJECTED"),
        ("A4", "C1", "2025-01-10", "PERSONAL", "APP", "0", "6", "650", "REJECTED"),
        ("A5", "C1", "2025-01-10", "PERSONAL", "APP", None, "6", "650", "approved"),
    ])
    out = silver.clean_loan_applications(df).collect()
    assert len(out) == 6  # 100 and 100.0 differ as raw text
    by = {}
    for r in out:
        by.setdefault(r["application_id"], []).append(r)
    assert len(by["A1"]) == 2
    a2 = by["A2"][0]
    assert a2["applied_at"] is None and a2["requested_amount"] is None and a2["is_requested_amount_invalid"]
    assert a2["term_months"] == 12
    assert by["A3"][0]["requested_amount"] is None and by["A3"][0]["is_requested_amount_invalid"]
    assert by["A4"][0]["requested_amount"] == 0.0 and not by["A4"][0]["is_requested_amount_invalid"]
    assert by["A5"][0]["is_requested_amount_invalid"]


def test_foreign_key_split_and_cascade(spark):
    tables = {
        "customers": raw(spark, "customers", [("k7", "2019-11-11", "1966-03-08", "Sur", "PREMIUM")]),
        "loan_applications": raw(spark, "loan_applications", [
            ("q4", "k7", "2024-08-08", "TARJETA", "WEB", "730", "9", "511", "APPROVED")]),
        "disbursements": raw(spark, "disbursements", [
            ("w1", "q4", "2024-08-19", "700", "1.1", "9"),
            ("w2", "q5", "31/12/2024", "44", "1,1", "9"),
            ("w3", None, "n/a", "44", "1.1", "9"),
        ]),
        "installments": raw(spark, "installments", [
            ("v8", "w1", "1", "2024-09-18", "142", "2024-10-02", "142"),
            ("v8", "w1", "1", "2024-09-18", "142", "2024-10-02", "142"),
            ("v9", "w2", "1", "2025-01-30", "8", None, None),
            ("v0", "w6", "1", "2025-01-30", "8", None, None),
        ]),
    }
    s = Silver.from_raw(tables)
    assert list(rows_by(s.disbursements, "disbursement_id")) == ["w1"]
    q = rows_by(s.quarantine_orphan_disbursements, "disbursement_id")
    assert sorted(q) == ["w2", "w3"]
    assert q["w2"]["disbursed_at"] == dt.date(2024, 12, 31) and q["w2"]["annual_interest_rate"] is None
    inst = rows_by(s.installments, "installment_id")
    assert list(inst) == ["v8"] and inst["v8"]["is_paid"] is True
    # Installments of a quarantined loan are quarantined too.
    assert sorted(rows_by(s.quarantine_orphan_installments, "installment_id")) == ["v0", "v9"]
