"""DuckDB SQL equivalents of the reconciliation jobs."""

_PARSED_DIVIDEND_NUMBER = r"""CASE WHEN regexp_full_match(trim(divno, ' '), '[0-9]{1,18}(\.0+)?')
    THEN TRY_CAST(regexp_extract(divno, '[0-9]+') AS BIGINT) END"""

PAYMENTS_WITH_DIVIDEND_NUMBER = (
    f"SELECT *, {_PARSED_DIVIDEND_NUMBER} AS number FROM payments"
)

_PAYMENT_COLUMNS = (
    "batch_id, register_id, sno, divno, pay_date, matched_flag, amount, bank_account"
)
_LEDGER_KEY_COLUMNS = "register_id, ledger_no, shareholder_no, dividend_no"


def _matching_ctes_sql(run_columns: str) -> str:
    """Build the CTEs ``payment`` and ``entry``, which add row IDs, and ``pair``, which lists the matching ID pairs."""
    same_run = " AND ".join(
        f"other.{name} = payment.{name}" for name in run_columns.split(", ")
    )
    return f"""
        payment AS MATERIALIZED (SELECT *, row_number() OVER () AS payment_id FROM ({PAYMENTS_WITH_DIVIDEND_NUMBER})),
        entry AS MATERIALIZED (SELECT *, row_number() OVER () AS entry_id FROM dividend_ledger),
        pair AS MATERIALIZED (
            SELECT payment_id, entry_id FROM payment JOIN entry
              ON entry.register_id = payment.register_id AND entry.shareholder_no = payment.sno
                  AND entry.dividend_no = payment.number
            WHERE EXISTS (FROM payment other WHERE {same_run} AND other.number = entry.ledger_no)
        )
    """


MATCHING_CTES = _matching_ctes_sql("register_id")
_BATCH_MATCHING_CTES = _matching_ctes_sql("register_id, batch_id")

_UPDATED_ENTRIES = f"""
    WITH {MATCHING_CTES}, hit AS (
        SELECT entry_id, true AS is_hit, max(pay_date) AS pay_date FROM pair JOIN payment USING (payment_id)
        GROUP BY entry_id
    )
    SELECT entry.*, is_hit,
           CASE WHEN is_hit THEN pay_date ELSE payment_date END AS new_payment_date,
           CASE WHEN is_hit AND keeps_method IS NOT TRUE THEN 35 ELSE method_code END AS new_method_code,
           CASE WHEN is_hit THEN 1 ELSE paid END AS new_paid
    FROM entry LEFT JOIN hit USING (entry_id) LEFT JOIN registers USING (register_id)
"""

RECONCILIATION_PREVIEW = f"""
    WITH {MATCHING_CTES}
    SELECT {_PAYMENT_COLUMNS}, CASE WHEN entry_id IS NULL THEN 'Unmatched' ELSE 'Matched' END AS match_status
    FROM payment LEFT JOIN pair USING (payment_id)
"""

DIVIDEND_RECONCILIATION = f"""
    SELECT {_LEDGER_KEY_COLUMNS}, amount, new_payment_date AS payment_date, new_method_code AS method_code,
           new_paid AS paid
    FROM ({_UPDATED_ENTRIES})
"""

DATE_AND_METHOD_UPDATE = f"""
    SELECT {_LEDGER_KEY_COLUMNS}, amount, new_payment_date AS payment_date, CAST(35 AS BIGINT) AS method_code, paid
    FROM ({_UPDATED_ENTRIES}) WHERE is_hit
"""

LEDGER_CHANGE_LOG = f"""
    SELECT {_LEDGER_KEY_COLUMNS}, payment_date AS old_payment_date, new_payment_date,
           method_code AS old_method_code, new_method_code, paid AS old_paid, new_paid,
           CASE WHEN paid IS DISTINCT FROM 1 THEN 'newly_paid'
                WHEN payment_date IS NOT NULL AND new_payment_date IS NULL THEN 'date_cleared'
                ELSE 'overwritten' END AS change_kind
    FROM ({_UPDATED_ENTRIES})
    WHERE payment_date IS DISTINCT FROM new_payment_date OR method_code IS DISTINCT FROM new_method_code
       OR paid IS DISTINCT FROM new_paid
"""

BATCH_BY_BATCH_RECONCILIATION = f"""
    WITH {_BATCH_MATCHING_CTES}, runs AS (
        SELECT entry_id, batch_id, received_at, method_code AS batch_method, max(pay_date) AS pay_date
        FROM pair JOIN payment USING (payment_id) JOIN payment_batches USING (batch_id) GROUP BY ALL
    ), last_run AS (
        SELECT *, count(*) OVER (PARTITION BY entry_id) AS times FROM runs
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY received_at DESC, batch_id DESC) = 1
    )
    SELECT {_LEDGER_KEY_COLUMNS}, amount,
           CASE WHEN times > 0 THEN pay_date ELSE payment_date END AS payment_date,
           CASE WHEN times > 0 AND keeps_method IS NOT TRUE THEN batch_method ELSE method_code END AS method_code,
           CASE WHEN times > 0 THEN 1 ELSE paid END AS paid,
           batch_id AS last_batch_id, coalesce(times, 0) AS times_updated
    FROM entry LEFT JOIN last_run USING (entry_id) LEFT JOIN registers USING (register_id)
"""

LEDGER_VERSION_HISTORY = f"""
    WITH {_BATCH_MATCHING_CTES}, runs AS (
        SELECT entry_id, batch_id, received_at, method_code AS batch_method, max(pay_date) AS pay_date
        FROM pair JOIN payment USING (payment_id) JOIN payment_batches USING (batch_id) GROUP BY ALL
    ), states AS (
        SELECT entry_id, payment_date, method_code, paid, NULL AS batch_id, NULL AS valid_from FROM entry
        UNION ALL
        SELECT entry_id, pay_date, CASE WHEN keeps_method THEN method_code ELSE batch_method END, 1, batch_id,
               received_at
        FROM runs JOIN entry USING (entry_id) LEFT JOIN registers USING (register_id)
    ), changes AS (
        FROM states QUALIFY (payment_date, method_code, paid) IS DISTINCT FROM lag((payment_date, method_code, paid))
            OVER (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST, batch_id)
    )
    SELECT {_LEDGER_KEY_COLUMNS}, amount, row_number() OVER history - 1 AS version_no, changes.* EXCLUDE (entry_id),
           lead(valid_from) OVER history AS valid_to
    FROM changes JOIN entry USING (entry_id)
    WINDOW history AS (PARTITION BY entry_id ORDER BY valid_from NULLS FIRST, batch_id)
"""

PAYMENT_MATCH_FLAGS = f"""
    WITH {MATCHING_CTES}
    SELECT * EXCLUDE (number, payment_id)
             REPLACE (CASE WHEN payment_id IN (SELECT payment_id FROM pair) THEN 1 ELSE matched_flag END
                 AS matched_flag)
    FROM payment
"""

LEFTOVER_PAYMENTS_EXPORT = f"""
    WITH {_BATCH_MATCHING_CTES}
    SELECT register_name, coalesce(description, CAST(method_code AS VARCHAR)) AS method_label,
           batch_id, register_id, sno, divno, pay_date, amount, bank_account
    FROM payment JOIN payment_batches USING (batch_id) LEFT JOIN registers USING (register_id)
    LEFT JOIN payment_methods ON code = method_code
    WHERE matched_flag IS NULL AND payment_id NOT IN (SELECT payment_id FROM pair)
"""

PAYMENT_BATCH_SUMMARY = f"""
    WITH {_BATCH_MATCHING_CTES}, checked AS (
        SELECT *, NOT is_hit AND matched_flag IS NULL AS is_left
        FROM (SELECT *, payment_id IN (SELECT payment_id FROM pair) AS is_hit FROM payment)
    )
    SELECT batch_id, received_at, method_code, coalesce(description, CAST(method_code AS VARCHAR)) AS method_label,
           count(payment_id) AS payment_rows, count(*) FILTER (is_hit) AS matched_payments,
           count(*) FILTER (is_left) AS leftover_rows,
           CAST(coalesce(sum(amount) FILTER (is_left), 0) AS DECIMAL(24, 2)) AS leftover_amount
    FROM payment_batches LEFT JOIN payment_methods ON code = method_code LEFT JOIN checked USING (batch_id)
    GROUP BY 1, 2, 3, 4
"""

DIVIDEND_NUMBER_VALIDATION = rf"""
    SELECT register_id, divno,
           CASE WHEN coalesce(trim(divno, ' '), '') = '' THEN 'missing'
                WHEN number IS NOT NULL THEN 'valid'
                WHEN regexp_full_match(divno, ' *-[0-9]+(\.[0-9]+)? *') THEN 'negative'
                WHEN regexp_full_match(divno, ' *[0-9]{{1,18}}\.[0-9]+ *') THEN 'fractional'
                ELSE 'malformed' END AS verdict,
           number AS dividend_no, count(*) AS payment_rows
    FROM ({PAYMENTS_WITH_DIVIDEND_NUMBER}) GROUP BY ALL
"""

_HAS_LEDGER = "EXISTS (FROM dividend_ledger l WHERE l.register_id = payment.register_id AND l.ledger_no = number)"

DIVIDEND_UPDATE_OUTCOMES = f"""
    SELECT *, count(*) AS payment_rows FROM (
        SELECT register_id, coalesce(CAST(number AS VARCHAR), divno) AS requested,
               CASE WHEN number IS NULL THEN 'invalid_number' WHEN {_HAS_LEDGER} THEN 'applied'
                   ELSE 'missing_ledger' END AS outcome,
               CASE WHEN number = 1 THEN 'Dividend' ELSE 'Dividend' || number END AS ledger_name
        FROM ({PAYMENTS_WITH_DIVIDEND_NUMBER}) payment WHERE divno IS NOT NULL
    ) GROUP BY ALL
"""

LEDGER_UPDATE_COUNTS = f"""
    WITH {MATCHING_CTES}, requested AS (
        SELECT register_id, ledger_no, entry_id IN (SELECT entry_id FROM pair) AS is_hit FROM entry
        WHERE EXISTS (FROM payment WHERE payment.register_id = entry.register_id AND number = ledger_no)
    )
    SELECT 'ledger' AS row_level, register_id, ledger_no, count(*) FILTER (is_hit) AS rows_updated
    FROM requested GROUP BY register_id, ledger_no
    UNION ALL SELECT 'register', register_id, NULL, count(*) FILTER (is_hit) FROM requested GROUP BY register_id
    UNION ALL SELECT 'total', NULL, NULL, count(*) FILTER (is_hit) FROM requested
"""

PREVIEW_MATCH_COUNTS = f"""
    WITH {MATCHING_CTES}
    SELECT register_id, count(entry_id) AS matched_rows,
           count(DISTINCT payment_id) FILTER (entry_id IS NOT NULL) AS matched_payments,
           count(*) FILTER (entry_id IS NULL) AS unmatched_rows
    FROM payment LEFT JOIN pair USING (payment_id) GROUP BY register_id
"""

UNMATCHED_PAYMENT_REASONS = f"""
    WITH {MATCHING_CTES}
    SELECT {_PAYMENT_COLUMNS},
           CASE WHEN divno IS NULL THEN 'no_dividend_no'
                WHEN number IS NULL THEN 'invalid_number'
                WHEN sno IS NULL THEN 'no_shareholder_no'
                WHEN EXISTS (FROM entry
                WHERE entry.register_id = payment.register_id AND shareholder_no = sno AND dividend_no = number)
                    THEN 'in_unrequested_ledger'
                WHEN NOT {_HAS_LEDGER} THEN 'missing_ledger'
                ELSE 'not_in_ledger' END AS reason
    FROM payment WHERE payment_id NOT IN (SELECT payment_id FROM pair)
"""

LEFTOVER_MATCH_SUGGESTIONS = f"""
    WITH {MATCHING_CTES}, candidates AS (
        SELECT DISTINCT payment.register_id, sno, dividend_no, payment.amount, shareholder_no AS suggested_no,
               CAST(sno AS VARCHAR) AS typed, CAST(shareholder_no AS VARCHAR) AS meant
        FROM payment JOIN entry ON entry.register_id = payment.register_id AND dividend_no = number
            AND entry.amount = payment.amount
        WHERE payment_id NOT IN (SELECT payment_id FROM pair) AND paid IS DISTINCT FROM 1
    )
    SELECT * EXCLUDE (typed, meant),
           count(*) OVER (PARTITION BY register_id, sno, dividend_no, amount) AS suggestion_count
    FROM candidates WHERE length(typed) = length(meant) AND levenshtein(typed, meant) = 1
"""
