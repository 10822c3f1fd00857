-- Every payment in its daily run, as loaded and corrected by 2024-07-01 00:00 UTC.
WITH deciding AS (
    SELECT *
    FROM payment_changes
    WHERE op IN ('insert', 'update', 'delete')
      AND changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_id DESC) = 1
),
held AS (
    SELECT DISTINCT payment_id, customer_id, paid_at, amount, status, NULL::BIGINT AS last_change_id
    FROM payments
    WHERE loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND payment_id NOT IN (SELECT payment_id FROM deciding)
    UNION ALL
    SELECT payment_id, customer_id, paid_at, amount, status, change_id
    FROM deciding
    WHERE op <> 'delete'
)
SELECT paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date, * FROM held WHERE paid_at IS NOT NULL
