-- The payments after all corrections.
WITH deciding AS (
    SELECT *
    FROM payment_changes
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC) = 1
),
corrected AS (
    SELECT DISTINCT payment_id, customer_id, paid_at, amount, status, NULL::BIGINT AS last_change_id
    FROM payments
    WHERE payment_id NOT IN (SELECT payment_id FROM deciding)
    UNION ALL
    SELECT payment_id, customer_id, paid_at, amount, status, change_id
    FROM deciding
    WHERE op <> 'delete'
)
SELECT * FROM corrected
