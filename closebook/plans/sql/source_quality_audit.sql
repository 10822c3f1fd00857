-- The faults among each day's loaded rows.
WITH loaded AS (
    SELECT 'payments' AS source_table, payment_id AS id, paid_at AS moment, amount,
           customer_id AS parent, timezone('America/Chicago', loaded_at) AS loaded,
           parent IS NOT NULL AND parent NOT IN (SELECT customer_id FROM policyholders) AS orphan
    FROM payments
    UNION ALL
    SELECT 'claim_transactions', txn_id, booked_at, amount,
           claim_id, timezone('America/Chicago', loaded_at),
           claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims)
    FROM claim_transactions
)
SELECT source_table, loaded::DATE AS load_date, count(*) AS raw_rows,
       count(*) - count(DISTINCT id) AS repeated_rows,
       count(DISTINCT id) FILTER (moment IS NULL) AS null_times,
       count(DISTINCT id) FILTER (amount IS NULL) AS null_amounts,
       count(DISTINCT id) FILTER (parent IS NULL) AS null_parents,
       count(DISTINCT id) FILTER (orphan) AS unknown_parents,
       count(DISTINCT id) FILTER (moment > loaded) AS future_times,
       count(DISTINCT id) FILTER (
           moment <= loaded AND amount IS NOT NULL AND parent IS NOT NULL AND NOT orphan
       ) AS clean_rows
FROM loaded
GROUP BY ALL
