-- Each accident month's paid loss, projected by chain ladder.
WITH aged AS (
    SELECT *, date_trunc('month', loss_at)::DATE AS loss_month,
           date_diff('month', loss_month, booked_at::DATE) AS age
    FROM (SELECT DISTINCT * FROM claim_transactions)
    JOIN claims USING (claim_id)
    WHERE age >= 0 AND kind = 'payment'
),
paid AS (
    SELECT loss_month, age, coalesce(amount, 0) AS amount,
           date_diff('month', loss_month, max(booked_at::DATE) OVER ())::INT AS latest_age
    FROM aged
),
factors AS (
    SELECT step,
           coalesce(sum(amount) FILTER (age <= step + 1)
               / nullif(sum(amount) FILTER (age <= step), 0), 1) AS factor
    FROM (SELECT *, unnest(range(latest_age)) AS step FROM paid)
    GROUP BY step
),
months AS (
    SELECT loss_month, latest_age, sum(amount)::DECIMAL(22, 2) AS paid_to_date
    FROM paid
    GROUP BY ALL
)
SELECT loss_month, latest_age, paid_to_date, coalesce(product(factor), 1) AS development_factor,
       paid_to_date * development_factor AS projected_amount
FROM months
LEFT JOIN factors ON step >= latest_age
GROUP BY loss_month, latest_age, paid_to_date
