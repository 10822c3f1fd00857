WITH runs AS (
    SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS run_date
), dues AS (
    SELECT run_date, policy_id, customer_id,
           (((premium::DECIMAL(22, 2) * 100)::BIGINT * greatest(least(term_end, cancelled_on, run_date) - term_start, 0)
             // (term_end - term_start)) * 0.01)::DECIMAL(22, 2) AS earned
    FROM policies JOIN runs ON run_date > term_start
    WHERE premium > 0 AND term_start < term_end
), behind AS (
    SELECT run_date, d.policy_id, d.customer_id, earned, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS collected
    FROM dues d
    LEFT JOIN (SELECT DISTINCT * FROM payments WHERE status = 'settled') p
        ON p.policy_id = d.policy_id AND paid_at < run_date
    GROUP BY ALL
    HAVING earned > collected
), streaks AS (
    SELECT *, year(run_date) * 12 + month(run_date)
              - row_number() OVER (PARTITION BY policy_id ORDER BY run_date) AS streak
    FROM behind
)
SELECT run_date, policy_id, customer_id, earned, collected, (earned - collected)::DECIMAL(22, 2) AS arrears,
       min(run_date) OVER (PARTITION BY policy_id, streak) AS behind_since
FROM streaks
