-- Cumulative losses per accident month and age.
WITH aged AS (
    SELECT *, date_trunc('month', loss_at)::DATE AS loss_month,
           date_diff('month', loss_month, booked_at::DATE) AS age
    FROM (SELECT DISTINCT * FROM claim_transactions)
    JOIN claims USING (claim_id)
    WHERE age >= 0
),
ages AS (
    SELECT loss_month,
           unnest(generate_series(
               0, date_diff('month', loss_month, (SELECT max(booked_at)::DATE FROM aged))
           ))::INT AS age_months
    FROM (SELECT DISTINCT loss_month FROM aged)
)
SELECT ages.loss_month, age_months,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(22, 2) AS paid_to_date,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS incurred_to_date,
       count(DISTINCT claim_id) AS claims_to_date
FROM ages
LEFT JOIN aged ON aged.loss_month = ages.loss_month AND age <= age_months
GROUP BY ALL
