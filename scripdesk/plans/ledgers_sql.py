"""DuckDB reference queries for the ledger audit jobs."""

from scripdesk.plans.reconciliation_sql import (
    MATCHING_CTES,
    PAYMENTS_WITH_DIVIDEND_NUMBER,
)


def _cast_money(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(24, 2))"


_RECONCILED_ENTRIES = f"""
    WITH {MATCHING_CTES}
    SELECT *, paid IS DISTINCT FROM 1 AS is_open, entry_id IN (SELECT entry_id FROM pair) AS is_hit FROM entry
"""

CANONICAL_PAYMENT_METHODS = """
    SELECT code, description,
           (SELECT min(code) FROM payment_methods same WHERE same.description IS NOT DISTINCT FROM own.description)
               AS canonical_code,
           CAST(row_number() OVER (ORDER BY description NULLS FIRST, code) AS INTEGER) AS list_no
    FROM payment_methods own
"""

PAID_DIVIDENDS_BY_METHOD = f"""
    SELECT register_id, coalesce(canonical_code, ledger.method_code) AS method_code,
           coalesce(description, CAST(ledger.method_code AS VARCHAR)) AS method_label,
           count(*) AS paid_rows, {_cast_money("sum(amount)")} AS paid_amount
    FROM dividend_ledger ledger LEFT JOIN ({CANONICAL_PAYMENT_METHODS}) ON code = ledger.method_code
        AND description IS NOT NULL
    WHERE paid = 1 GROUP BY 1, 2, 3
"""

LEDGER_INTEGRITY_AUDIT = """
    SELECT register_id, ledger_no, count(*) AS row_count,
           count(*) FILTER (NOT has_key) AS null_key_rows,
           count(*) FILTER (dividend_no <> ledger_no) AS misfiled_rows,
           count(*) FILTER (has_key) - count(DISTINCT (shareholder_no, dividend_no)) FILTER (has_key) AS surplus_rows,
           count(*) FILTER (paid = 1 AND payment_date IS NULL) AS paid_without_date,
           count(*) FILTER (paid IS DISTINCT FROM 1 AND payment_date IS NOT NULL) AS dated_not_paid,
           count(method_code) FILTER (method_code NOT IN (SELECT code FROM payment_methods)) AS unknown_method_rows
    FROM (SELECT *, shareholder_no IS NOT NULL AND dividend_no IS NOT NULL AS has_key FROM dividend_ledger)
    GROUP BY register_id, ledger_no
"""

DUPLICATE_PAYMENT_REPORT = f"""
    SELECT register_id, sno, number AS dividend_no, count(*) AS payment_rows, count(DISTINCT batch_id) AS batch_count,
           count(DISTINCT pay_date) AS date_count, min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date,
           {_cast_money("sum(amount)")} AS total_amount
    FROM ({PAYMENTS_WITH_DIVIDEND_NUMBER}) WHERE sno IS NOT NULL AND number IS NOT NULL
    GROUP BY register_id, sno, number HAVING count(*) >= 2
"""

PAYMENT_AMOUNT_VARIANCE = f"""
    WITH {MATCHING_CTES}, owed AS (
        SELECT register_id, shareholder_no, dividend_no, count(*) AS ledger_rows, {_cast_money("sum(amount)")} AS owed_amount
        FROM entry WHERE entry_id IN (SELECT entry_id FROM pair) GROUP BY 1, 2, 3
    ), received AS (
        SELECT register_id, sno AS shareholder_no, number AS dividend_no, count(*) AS payment_rows,
               {_cast_money("sum(amount)")} AS paid_amount
        FROM payment GROUP BY 1, 2, 3
    )
    SELECT *, CAST(paid_amount - owed_amount AS DECIMAL(25, 2)) AS difference
    FROM owed JOIN received USING (register_id, shareholder_no, dividend_no) WHERE paid_amount <> owed_amount
"""

OUTSTANDING_DIVIDENDS = f"""
    SELECT register_id, dividend_no, count(*) AS ledger_rows,
           count(*) FILTER (is_open AND is_hit) AS cleared_rows,
           {_cast_money("sum(amount) FILTER (is_open AND is_hit)")} AS cleared_amount,
           count(*) FILTER (is_open AND NOT is_hit) AS outstanding_rows,
           {_cast_money("sum(amount) FILTER (is_open AND NOT is_hit)")} AS outstanding_amount,
           count(DISTINCT shareholder_no) FILTER (is_open AND NOT is_hit) AS outstanding_holders
    FROM ({_RECONCILED_ENTRIES}) GROUP BY register_id, dividend_no
"""

DORMANT_SHAREHOLDERS = f"""
    WITH held AS (FROM ({_RECONCILED_ENTRIES}) WHERE shareholder_no IS NOT NULL AND dividend_no IS NOT NULL), claimed AS (
        SELECT register_id, shareholder_no, max(dividend_no) AS last_claimed_no FROM held WHERE is_hit OR NOT is_open
        GROUP BY ALL
    )
    SELECT register_id, shareholder_no, last_claimed_no, min(dividend_no) AS first_unclaimed_no,
           count(DISTINCT dividend_no) AS unclaimed_dividends, {_cast_money("sum(amount)")} AS unclaimed_amount
    FROM held LEFT JOIN claimed USING (register_id, shareholder_no)
    WHERE last_claimed_no IS NULL OR dividend_no > last_claimed_no
    GROUP BY 1, 2, 3 HAVING unclaimed_dividends >= 3
"""

LINKED_SHAREHOLDER_ACCOUNTS = """
    WITH RECURSIVE paid AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY register_id, sno) AS holder, register_id, sno, bank_account
        FROM payments WHERE sno IS NOT NULL
    ), holders AS (
        SELECT DISTINCT holder, register_id, sno FROM paid
    ), links AS (
        SELECT DISTINCT a.holder AS one, b.holder AS other FROM paid a JOIN paid b USING (bank_account)
        WHERE bank_account <> ''
    ), reach(holder, reached) AS (
        SELECT holder, holder FROM holders UNION SELECT holder, other FROM reach JOIN links ON one = reached
    ), grouped AS (
        SELECT holder, min(reached) AS first_holder, count(*) AS group_size FROM reach GROUP BY holder
    )
    SELECT own.register_id, own.sno, leader.register_id AS group_register_id, leader.sno AS group_sno, group_size
    FROM holders own JOIN grouped USING (holder) JOIN holders leader ON leader.holder = first_holder
"""
