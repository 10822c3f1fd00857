-- The ends of each customer's unbroken spells of cover, found day by day.
WITH days AS (
    SELECT DISTINCT customer_id,
           unnest(range(term_start, least(term_end, cancelled_on), INTERVAL 1 DAY))::DATE AS day
    FROM policies
    WHERE customer_id IS NOT NULL AND term_start < term_end
),
numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS spell
    FROM days
),
spells AS (
    SELECT customer_id, min(day) AS covered_since, max(day) + 1 AS lost_on,
           lead(min(day)) OVER (PARTITION BY customer_id ORDER BY spell) AS returned_on
    FROM numbered
    GROUP BY customer_id, spell
)
SELECT customer_id, lost_on, date_trunc('week', lost_on + INTERVAL 2 DAY)::DATE + 5 AS run_date,
       covered_since,
       CASE WHEN EXISTS (
           FROM policies p
           WHERE p.customer_id = spells.customer_id AND cancelled_on = lost_on
             AND term_start < cancelled_on AND cancelled_on < term_end
       ) THEN 'cancelled' ELSE 'expired' END AS reason,
       returned_on, coalesce(returned_on >= run_date, true) AS lost_at_run
FROM spells
WHERE lost_on < '2025-01-01'
