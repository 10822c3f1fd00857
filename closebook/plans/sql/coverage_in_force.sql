-- Policies and customers holding each coverage on the last day of every month.
WITH runs AS (
    SELECT unnest(generate_series(DATE '2023-02-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
        AS run_date,
           typecode
    FROM coverage_types
),
held AS (
    SELECT *, least(term_end, cancelled_on) AS cover_end, unnest(coverages) AS code
    FROM policies
    WHERE term_end IS NOT NULL
)
SELECT run_date, typecode, count(DISTINCT policy_id) AS policy_count,
       count(DISTINCT customer_id) AS customer_count
FROM runs
LEFT JOIN held ON code = typecode AND term_start <= run_date - 1 AND run_date - 1 < cover_end
GROUP BY ALL
