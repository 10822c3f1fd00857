-- Every distinct state of each payment, with its span of validity.
WITH steps AS (
    SELECT payment_id, NULL AS change_id, timezone('UTC', loaded_at) AS valid_from,
           struct_pack(customer_id, paid_at, amount, status) AS state
    FROM payments
    UNION
    SELECT payment_id, change_id, timezone('UTC', changed_at),
           CASE WHEN op <> 'delete' THEN struct_pack(customer_id, paid_at, amount, status) END
    FROM payment_changes
    WHERE op IN ('insert', 'update', 'delete')
),
kept AS (
    SELECT *
    FROM steps
    WINDOW all_steps AS (PARTITION BY payment_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER all_steps = 1 OR state IS DISTINCT FROM lag(state) OVER all_steps
)
SELECT payment_id, (row_number() OVER in_order)::INT AS version_no, state IS NULL AS deleted,
       state.customer_id, state.paid_at, state.amount, state.status,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM kept
WINDOW in_order AS (PARTITION BY payment_id ORDER BY change_id NULLS FIRST)
