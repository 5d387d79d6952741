"""The core queries restated as DuckDB SQL over the raw extracts.

Each constant is a standalone statement over views named after the raw tables
(``customers``, ``loan_applications``, ``disbursements``, ``installments``).
They state the same rules as the DataFrame plans, including which raw row
survives a repeated id (the smallest by the remaining columns, nulls first),
so the two can be compared row for row.  Rounding half up is done in integer
arithmetic so it does not depend on either engine's floating-point rounding.
"""

from __future__ import annotations

# Clean tables as CTEs; a query appends its own SELECT.
SILVER_CTES = r"""
WITH
apps AS (
  SELECT DISTINCT application_id, customer_id, applied_at, product, channel,
         requested_amount, term_months, credit_score, status
  FROM loan_applications
),
clean_apps AS (
  SELECT application_id, customer_id,
         CASE WHEN regexp_full_match(applied_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(applied_at AS DATE) END AS applied_at,
         product, channel, status
  FROM apps
),
disb_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY disbursement_id
      ORDER BY application_id NULLS FIRST, disbursed_at NULLS FIRST, disbursed_amount NULLS FIRST,
               annual_interest_rate NULLS FIRST, term_months NULLS FIRST) AS rn
  FROM disbursements
),
disb_typed AS (
  SELECT disbursement_id, application_id,
         COALESCE(
           CASE WHEN regexp_full_match(disbursed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(disbursed_at AS DATE) END,
           CASE WHEN regexp_full_match(disbursed_at, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN TRY_CAST(TRY_STRPTIME(disbursed_at, '%d/%m/%Y') AS DATE) END) AS disbursed_at
  FROM disb_ranked WHERE rn = 1
),
clean_disb AS (
  SELECT * FROM disb_typed
  WHERE application_id IN (SELECT application_id FROM clean_apps WHERE application_id IS NOT NULL)
),
inst_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY installment_id
      ORDER BY disbursement_id NULLS FIRST, installment_number NULLS FIRST, due_date NULLS FIRST,
               due_amount NULLS FIRST, paid_at NULLS FIRST, paid_amount NULLS FIRST) AS rn
  FROM installments
),
inst_typed AS (
  SELECT installment_id, disbursement_id,
         CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(due_date AS DATE) END AS due_date,
         CASE WHEN regexp_full_match(paid_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(paid_at AS DATE) END AS paid_at
  FROM inst_ranked WHERE rn = 1
),
clean_inst AS (
  SELECT * FROM inst_typed
  WHERE disbursement_id IN (SELECT disbursement_id FROM clean_disb)
)
"""

_SEGMENT_LABELS = """
  CASE WHEN GROUPING(product) = 0 THEN 'product'
       WHEN GROUPING(channel) = 0 THEN 'channel'
       WHEN GROUPING(applied_month) = 0 THEN 'applied_month'
       ELSE 'total' END AS segment_type,
  CASE WHEN GROUPING(product) = 0 THEN product
       WHEN GROUPING(channel) = 0 THEN channel
       WHEN GROUPING(applied_month) = 0 THEN applied_month
       ELSE 'ALL' END AS segment_value
"""

_GROUPING_SETS = "GROUP BY GROUPING SETS ((), (product), (channel), (applied_month))"

_MONTH = "strftime(date_trunc('month', applied_at), '%Y-%m-%d')"


def _half_up(num: str, den: str, places: int) -> str:
    scale = 10 ** places
    return (
        f"CASE WHEN COALESCE({den}, 0) = 0 THEN NULL ELSE CAST(sign({num}) * "
        f"((2 * abs({num}) * {scale} + {den}) // (2 * {den})) AS DOUBLE) / {scale} END"
    )


APPROVAL_RATE_SQL = SILVER_CTES + f"""
, t AS (
  SELECT product, channel, {_MONTH} AS applied_month,
         CASE WHEN status = 'APPROVED' THEN 1 ELSE 0 END AS ok
  FROM clean_apps
), g AS (
  SELECT {_SEGMENT_LABELS},
         CAST(SUM(ok) AS BIGINT) AS approved_count, CAST(COUNT(*) AS BIGINT) AS total_count
  FROM t {_GROUPING_SETS}
)
SELECT segment_type, segment_value, approved_count, total_count,
       {_half_up('approved_count', 'total_count', 4)} AS approval_rate
FROM g
"""

TIME_TO_DISBURSEMENT_SQL = SILVER_CTES + f"""
, t AS (
  SELECT a.product, a.channel, strftime(date_trunc('month', a.applied_at), '%Y-%m-%d') AS applied_month,
         CAST(date_diff('day', a.applied_at, d.disbursed_at) AS BIGINT) AS days
  FROM clean_disb d JOIN clean_apps a ON d.application_id = a.application_id
  WHERE a.status = 'APPROVED'
), g AS (
  SELECT {_SEGMENT_LABELS},
         CAST(COUNT(*) AS BIGINT) AS disbursed_count,
         CAST(SUM(days) AS BIGINT) AS day_sum, CAST(COUNT(days) AS BIGINT) AS day_n
  FROM t {_GROUPING_SETS}
)
SELECT segment_type, segment_value, disbursed_count,
       {_half_up('day_sum', 'day_n', 2)} AS avg_days_to_disbursement
FROM g
"""

DELINQUENCY_RATE_SQL = SILVER_CTES + f"""
, t AS (
  SELECT a.product, a.channel, strftime(date_trunc('month', a.applied_at), '%Y-%m-%d') AS applied_month,
         CASE WHEN i.paid_at IS NULL OR i.paid_at > DATE '2026-01-15' THEN 1 ELSE 0 END AS late
  FROM clean_inst i
  JOIN clean_disb d ON i.disbursement_id = d.disbursement_id
  JOIN clean_apps a ON d.application_id = a.application_id
  WHERE i.due_date <= DATE '2026-01-15'
), g AS (
  SELECT {_SEGMENT_LABELS},
         CAST(SUM(late) AS BIGINT) AS delinquent_count, CAST(COUNT(*) AS BIGINT) AS due_count
  FROM t {_GROUPING_SETS}
)
SELECT segment_type, segment_value, delinquent_count, due_count,
       {_half_up('delinquent_count', 'due_count', 4)} AS delinquency_rate
FROM g
"""

CLEAN_DISBURSEMENT_IDS_SQL = SILVER_CTES + """
SELECT disbursement_id, application_id, disbursed_at FROM clean_disb
"""

CLEAN_INSTALLMENT_IDS_SQL = SILVER_CTES + """
SELECT installment_id, disbursement_id, due_date, paid_at FROM clean_inst
"""

# Query name -> SQL, for the queries that the statements above restate.
CHECKS = {
    "approval_rate": APPROVAL_RATE_SQL,
    "time_to_disbursement": TIME_TO_DISBURSEMENT_SQL,
    "delinquency_rate": DELINQUENCY_RATE_SQL,
}
