-- Each account's survivor, found hop by hop, with its own and its group's losses.
WITH RECURSIVE walk AS (
    SELECT customer_id, [customer_id] AS path, merged_into_id AS target FROM policyholders
    UNION ALL
    SELECT walk.customer_id, list_append(path, target), h.merged_into_id
    FROM walk
    JOIN policyholders h ON h.customer_id = target
    WHERE NOT list_contains(path, target)
),
ends AS (
    SELECT customer_id, coalesce(list_contains(path, target), false) AS looped,
           CASE WHEN looped THEN list_min(path[list_position(path, target):]) ELSE path[-1] END
               AS survivor_id
    FROM walk
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY len(path) DESC) = 1
),
losses AS (
    SELECT t.*, c.customer_id
    FROM (SELECT DISTINCT * FROM claim_transactions) t
    JOIN claims c USING (claim_id)
    WHERE booked_at IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, survivor_id, looped, coalesce(amount, 0)::DECIMAL(22, 2) AS own_amount,
       count(*) OVER same_survivor AS group_accounts,
       coalesce(sum(amount) OVER same_survivor, 0)::DECIMAL(22, 2) AS group_amount
FROM ends
LEFT JOIN (SELECT customer_id, sum(amount) AS amount FROM losses GROUP BY ALL) USING (customer_id)
WINDOW same_survivor AS (PARTITION BY survivor_id)
