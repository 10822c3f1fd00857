-- What the corrections add to, remove from and alter in each daily run.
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
),
earlier AS (
    SELECT DISTINCT payment_id, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date, amount,
           (customer_id, paid_at, amount, status) AS state
    FROM payments
    WHERE paid_at IS NOT NULL
),
later AS (
    SELECT payment_id, paid_at::DATE + (hour(paid_at) >= 17)::INT AS run_date, amount,
           (customer_id, paid_at, amount, status) AS state
    FROM corrected
    WHERE paid_at IS NOT NULL
)
SELECT run_date,
       count(*) FILTER (e.payment_id IS NULL) AS added,
       count(*) FILTER (l.payment_id IS NULL) AS removed,
       count(*) FILTER (e.payment_id = l.payment_id AND e.state IS DISTINCT FROM l.state)
           AS altered,
       sum(coalesce(l.amount, 0) - coalesce(e.amount, 0))::DECIMAL(22, 2) AS amount_change
FROM earlier e
FULL JOIN later l USING (payment_id, run_date)
GROUP BY run_date
HAVING added + removed + altered > 0
